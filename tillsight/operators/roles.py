"""Binding the six sales roles to columns by header keywords, with type fallbacks.

Rules: a column's score for a role is how many of the role's keywords are substrings of
its lower-cased name; names starting with '_' are not scored. Roles are taken in the
order below; the highest positive score wins, ties to the leftmost column, and when the
winner already holds a role this role stays unbound. Without a date, the first column
whose values all read as dates is taken; without a revenue, the first unbound column
whose values all read as numbers.

The binding runs as one aggregation per file over a column-profile table, so any number
of files is bound in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tillsight.functions.parsing import MIXED_DATE_FORMATS, parse_first_format, parse_number

# Role keywords, in the order roles are bound.
ROLE_KEYWORDS = {
    "date": ["date", "time", "day", "month", "year", "period", "when", "dt", "created", "ordered", "sold",
             "invoice"],
    "revenue": ["revenue", "sales", "sale", "amount", "total", "income", "turnover", "price", "value", "gmv",
                "net", "gross", "payment", "receipt", "earning", "profit", "cost"],
    "quantity": ["qty", "quantity", "units", "count", "sold", "items", "pieces", "volume", "no", "number"],
    "product": ["product", "item", "name", "sku", "description", "goods", "article", "model", "title"],
    "category": ["category", "cat", "type", "segment", "group", "department", "section", "class", "genre"],
    "region": ["region", "city", "state", "location", "area", "zone", "store", "branch", "market", "territory"],
}
ROLES = list(ROLE_KEYWORDS)

_POS = "array<struct<column_no:int,column_name:string>>"


def keyword_score(name: Column, role: str) -> Column:
    """Number of the role's keywords inside the lower-cased name; 0 for names starting with '_'."""
    low = F.lower(name)
    score = sum(F.when(F.instr(low, F.lit(k)) > 0, 1).otherwise(0) for k in ROLE_KEYWORDS[role])
    return F.when(name.startswith("_"), F.lit(0)).otherwise(score).cast("int")


def profile_columns(cells: DataFrame) -> DataFrame:
    """(blob_id, column_no, column_name, all_dates, all_numbers) for columns with some value."""
    ts, _ = parse_first_format(F.col("value"), MIXED_DATE_FORMATS)
    return cells.groupBy("blob_id", "column_no", "column_name").agg(
        F.count("value").alias("_nn"),
        F.bool_and(F.when(F.col("value").isNotNull(), ts.isNotNull())).alias("all_dates"),
        F.bool_and(F.when(F.col("value").isNotNull(), parse_number(F.col("value")).isNotNull())).alias("all_numbers"),
    ).filter(F.col("_nn") > 0).drop("_nn")


def bind_roles(profiles: DataFrame, key: str = "blob_id") -> DataFrame:
    """(key, role, column_no, column_name, score, via) for every bound role.

    ``profiles`` has (key, column_no, column_name, all_dates, all_numbers).
    """
    scored = profiles.select("*", *[keyword_score(F.col("column_name"), r).alias(f"_s_{r}") for r in ROLES])
    pos = F.struct(F.col("column_no").cast("int").alias("column_no"), F.col("column_name"))
    aggs = []
    for r in ROLES:
        s = F.col(f"_s_{r}")
        aggs.append(F.max_by(F.struct(pos.alias("c"), s.alias("score")),
                             F.when(s > 0, F.struct(s, -F.col("column_no")))).alias(f"_w_{r}"))
    aggs.append(F.sort_array(F.collect_list(F.when(F.col("all_dates"), pos))).alias("_dates"))
    aggs.append(F.sort_array(F.collect_list(F.when(F.col("all_numbers"), pos))).alias("_numbers"))
    per = scored.groupBy(key).agg(*aggs)

    # Fold over the keyword winners in role order: a winner is bound unless an earlier
    # role already holds its column.
    pick_type = "struct<role:string,column_no:int,column_name:string,score:int,via:string>"
    winners = F.array(*[
        F.when(F.col(f"_w_{r}").isNotNull(), F.struct(
            F.lit(r).alias("role"), F.col(f"_w_{r}")["c"]["column_no"].alias("column_no"),
            F.col(f"_w_{r}")["c"]["column_name"].alias("column_name"), F.col(f"_w_{r}")["score"].alias("score"),
            F.lit("keyword").alias("via")))
        for r in ROLES
    ])
    start = F.struct(F.array().cast("array<int>").alias("used"), F.array().cast(f"array<{pick_type}>").alias("picks"))

    def step(acc, w):
        free = w.isNotNull() & ~F.array_contains(acc["used"], w["column_no"])
        return F.struct(
            F.when(free, F.array_union(acc["used"], F.array(w["column_no"]))).otherwise(acc["used"]).alias("used"),
            F.when(free, F.concat(acc["picks"], F.array(w))).otherwise(acc["picks"]).alias("picks"),
        )

    folded = per.select(key, "_dates", "_numbers", F.aggregate(winners, start, step).alias("_k"))
    by_type = folded.select(
        key, "_numbers", F.col("_k")["picks"].alias("picks"), F.col("_k")["used"].alias("used"),
        F.exists(F.col("_k")["picks"], lambda p: p["role"] == "date").alias("_has_date"),
        F.exists(F.col("_k")["picks"], lambda p: p["role"] == "revenue").alias("_has_rev"),
        F.get(F.col("_dates"), 0).alias("_d"),
    )
    date_fb = F.when(~F.col("_has_date") & F.col("_d").isNotNull(), F.struct(
        F.lit("date").alias("role"), F.col("_d")["column_no"].alias("column_no"),
        F.col("_d")["column_name"].alias("column_name"), F.lit(0).alias("score"), F.lit("type").alias("via")))
    with_date = by_type.select(
        key, "_numbers", "_has_rev",
        F.when(date_fb.isNotNull(), F.concat(F.col("picks"), F.array(date_fb))).otherwise(F.col("picks")).alias("picks"),
        F.when(date_fb.isNotNull(), F.array_union(F.col("used"), F.array(date_fb["column_no"])))
        .otherwise(F.col("used")).alias("used"),
    )
    free_numbers = F.filter(F.col("_numbers"), lambda c: ~F.array_contains(F.col("used"), c["column_no"]))
    rev = F.get(free_numbers, 0)
    rev_fb = F.when(~F.col("_has_rev") & rev.isNotNull(), F.struct(
        F.lit("revenue").alias("role"), rev["column_no"].alias("column_no"), rev["column_name"].alias("column_name"),
        F.lit(0).alias("score"), F.lit("type").alias("via")))
    picks = F.when(rev_fb.isNotNull(), F.concat(F.col("picks"), F.array(rev_fb))).otherwise(F.col("picks"))
    return with_date.select(key, F.inline(picks)).select(
        key, "role", "column_no", "column_name", F.col("score").cast("int").alias("score"), "via")


def schema_profile(spark: SparkSession, df: DataFrame, key_value: int = 0) -> DataFrame:
    """A one-file profile from a table's schema: date and numeric types stand in for the value checks."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        is_date = isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))
        rows.append((key_value, i, f.name, is_date, isinstance(f.dataType, NumericType)))
    return spark.createDataFrame(rows, "blob_id long, column_no int, column_name string, all_dates boolean, "
                                       "all_numbers boolean")
