"""The dashboard cleaning applied to raw uploaded files, each file with its own roles.

Input is the long cell table (one row per file line and header column) and the role
binding per file. Lines are pivoted to role columns with one aggregation, then follow the
same steps as shop lines with the file in place of the shop: drop all-empty lines, parse
dates with the file's best pattern, drop undated lines, parse money, fill with the file's
median, drop above its fence, coerce quantity, collapse lines equal in every column.
Steps whose role is unbound are skipped; a file without a date keeps all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import month_label, weekday_name
from tillsight.functions.parsing import coerce_quantity, parse_money, parse_with_format, strip_ws
from tillsight.operators.cleaning import revenue_stats
from tillsight.operators.joins import join_keys
from tillsight.operators.roles import ROLES
from tillsight.operators.staging import choose_date_format

FILE = ["blob_id"]


def file_lines(cells: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per non-empty file line: raw text of each role and the other cells in column order."""
    tags = roles.select("blob_id", "column_no", "role")
    tagged = cells.join(tags, ["blob_id", "column_no"], "left")
    lines = tagged.groupBy("blob_id", "row_no").agg(
        *[F.max(F.when(F.col("role") == r, F.col("value"))).alias(f"_{r}") for r in ROLES],
        F.count("value").alias("_cells"),
        F.sort_array(F.collect_list(F.when(F.col("role").isNull(), F.struct("column_no", "value")))).alias("_rest"),
    ).filter(F.col("_cells") > 0)
    bound = roles.groupBy("blob_id").agg(*[F.max(F.col("role") == r).alias(f"_has_{r}") for r in ROLES])
    return lines.join(bound, "blob_id", "left").fillna(False, subset=[f"_has_{r}" for r in ROLES])


def clean_file_lines(lines: DataFrame, k: float = 5.0) -> DataFrame:
    """(blob_id, order_ts, revenue, quantity, product, category, region, month, weekday)."""
    formats = choose_date_format(lines, "blob_id", "_date")
    typed = lines.join(formats, "blob_id", "left").select(
        "*",
        parse_with_format(strip_ws(F.col("_date")), F.col("date_format")).alias("order_ts"),
        F.when(F.col("_has_revenue"), parse_money(F.col("_revenue"))).alias("revenue"),
    )
    kept = typed.filter(~F.col("_has_date") | F.col("order_ts").isNotNull())
    stats = revenue_stats(kept.filter(F.col("_has_revenue")), FILE, "revenue", k)
    joined = join_keys(kept, stats.select("blob_id", "median", "fence"), FILE, "left")
    filled = joined.withColumn("revenue", F.when(F.col("_has_revenue"), F.coalesce("revenue", "median")))
    fenced = filled.filter(~F.col("_has_revenue") | (F.col("revenue") <= F.col("fence")))
    out = fenced.select(
        "blob_id", "order_ts", "revenue",
        F.when(F.col("_has_quantity"), coerce_quantity(F.col("_quantity"))).alias("quantity"),
        F.col("_product").alias("product"), F.col("_category").alias("category"),
        F.col("_region").alias("region"), "_rest",
    ).dropDuplicates()
    return out.select(
        "blob_id", "order_ts", "revenue", "quantity", "product", "category", "region",
        month_label(F.col("order_ts")).alias("month"), weekday_name(F.col("order_ts")).alias("weekday"),
    )
