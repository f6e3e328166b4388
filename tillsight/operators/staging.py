"""Staging of raw till-export lines: one row per file line, typed values, current file versions.

A raw line is identified by (upload_id, line_no). Replayed deliveries are identical copies,
so keeping any one copy is exact. Deduplication runs first and brings the lines of a file together,
as the later steps need them, so that whole lines are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import (
    FILE_DATE_FORMATS,
    FILE_DATE_PRIORITY,
    coerce_quantity,
    parse_money,
    parse_ts,
    parse_with_format,
    strip_ws,
)

LINE_KEY = ["upload_id", "line_no"]

STAGED_COLUMNS = [
    "upload_id", "line_no", "shop_id", "file_name", "bill_no", "order_ts", "product", "category",
    "quantity", "unit_price", "revenue", "store", "ingested_at",
]


def distinct_lines(raw: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per line key; copies are identical, so any copy is the line.

    Lines are spread by the first column of the key before copies are looked for: a task then sorts one share of the
    lines, however many lines an input file packs.
    """
    return raw.repartition(key[0]).dropDuplicates(list(key))


def date_format_votes(lines: DataFrame, file_key: str = "upload_id", text: str = "order_date") -> DataFrame:
    """Per file, how many lines each candidate pattern parses (one pass, partial aggregation)."""
    v = F.col("_text")
    return lines.select(file_key, strip_ws(F.col(text)).alias("_text")).groupBy(file_key).agg(
        *[F.count_if(parse_ts(v, f).isNotNull()).alias(f"_n{i}") for i, f in enumerate(FILE_DATE_FORMATS)]
    )


def choose_date_format(lines: DataFrame, file_key: str = "upload_id", text: str = "order_date") -> DataFrame:
    """(file_key, date_format): the pattern that parses most of the file's lines.

    Ties go to month-first over day-first, then to the earlier pattern; null when no value
    of the file parses.
    """
    votes = date_format_votes(lines, file_key, text)
    candidates = [
        F.struct(
            F.col(f"_n{i}").alias("n"),
            F.lit(-FILE_DATE_PRIORITY.index(f)).alias("p"),
            F.lit(f).alias("f"),
        )
        for i, f in enumerate(FILE_DATE_FORMATS)
    ]
    best = F.greatest(*candidates)
    return votes.select(file_key, F.when(best["n"] > 0, best["f"]).alias("date_format"))


def stage_lines(shop_orders: DataFrame, upload_files: DataFrame | None = None) -> DataFrame:
    """Typed order lines: the per-file date pattern, money and quantity rules; text kept as given.

    Keeps the raw date and amount text as ``raw_date`` / ``raw_amount`` and the chosen
    ``date_format`` for validation reports. What a line tells by itself is read before lines are shuffled, in a step of
    its own: Java does not compile a step that parses everything and joins as well, and runs it many times slower.
    """
    lines = distinct_lines(shop_orders.withColumns({
        "_date": strip_ws(F.col("order_date")), "_quantity": coerce_quantity(F.col("qty")),
        "_revenue": parse_money(F.col("total_sales"))}))
    formats = choose_date_format(lines, text="_date")
    staged = lines.join(formats, "upload_id", "left").select(
        "upload_id",
        "line_no",
        "shop_id",
        "bill_no",
        parse_with_format(F.col("_date"), F.col("date_format")).alias("order_ts"),
        "product",
        "category",
        F.col("_quantity").alias("quantity"),
        "unit_price",
        F.col("_revenue").alias("revenue"),
        "store",
        "ingested_at",
        "date_format",
        F.col("order_date").alias("raw_date"),
        F.col("total_sales").alias("raw_amount"),
        F.col("qty").alias("raw_qty"),
    )
    if upload_files is None:
        return staged.withColumn("file_name", F.lit(None).cast("string"))
    names = upload_files.select("upload_id", "file_name")
    return staged.join(names, "upload_id", "left")


def current_uploads(upload_files: DataFrame) -> DataFrame:
    """(upload_id, is_current) for every received file.

    Per (shop_id, file_name) the latest uploaded_at wins, ties to the larger upload_id.
    File names compare exactly.
    """
    latest = upload_files.groupBy("shop_id", "file_name").agg(
        F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("_current")
    )
    return (
        upload_files.select("upload_id", "shop_id", "file_name")
        .join(latest, ["shop_id", "file_name"], "left")
        .select("upload_id", (F.col("upload_id") == F.col("_current")).alias("is_current"))
    )


def keep_current(staged: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Drop lines of replaced uploads; lines of unknown uploads count as current."""
    status = current_uploads(upload_files)
    return (
        staged.join(status, "upload_id", "left")
        .filter(F.col("is_current").isNull() | F.col("is_current"))
        .drop("is_current")
    )


def rejection_reasons(staged: DataFrame) -> DataFrame:
    """Adds ``reasons``: missing_date, bad_date, missing_amount, bad_amount, in that order."""
    raw_date_blank = F.col("raw_date").isNull() | (strip_ws(F.col("raw_date")) == "")
    raw_amount_blank = F.col("raw_amount").isNull() | (strip_ws(F.col("raw_amount")) == "")
    codes = F.array(
        F.when(raw_date_blank, F.lit("missing_date")),
        F.when(~raw_date_blank & F.col("order_ts").isNull(), F.lit("bad_date")),
        F.when(raw_amount_blank, F.lit("missing_amount")),
        F.when(~raw_amount_blank & F.col("revenue").isNull(), F.lit("bad_amount")),
    )
    return staged.withColumn("reasons", F.filter(codes, lambda x: x.isNotNull()))
