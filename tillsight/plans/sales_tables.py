"""The tables every dashboard reads: each shop's current lines and its clean sales, built once and kept.

A refresh compares what was received of each shop with what its tables were built from, and builds
only the shops that changed. Layout under the tables' folder, which ``spark.tillsight.tables.dir`` names (without it
the tables last as long as the session)::

    current_lines/version=<v>/   typed lines of the current files of the shops built then
    clean_sales/version=<v>/     their clean sales with calendar columns
    shops/version=<v>/           every shop: which version holds it, from what, with which roles

``shops`` is written last and decides what the other two hold, so a refresh that stops half-way changes nothing.
Shops share files, so that the number of files follows the amount of data, not the number of shops.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.cleaning import clean_staged_lines
from tillsight.operators.staging import STAGED_COLUMNS, keep_current, stage_lines
from tillsight.session import checkpoint_dir
from tillsight.sources.tables import read_table, table_path
from tillsight.sources.versions import files_mark, latest_version, new_version, read_latest, write_version

TABLES_CONF = "spark.tillsight.tables.dir"

# The column of the order lines that each role of the cleaning reads.
ORDER_LINE_ROLES = {"date": "order_date", "revenue": "total_sales", "quantity": "qty", "product": "product",
                    "category": "category", "region": "store"}

# Shops spread over more versions than this are brought together in one.
MAX_VERSIONS = 20

LINES_SCHEMA = ("upload_id long, line_no long, file_name string, bill_no string, order_ts timestamp_ntz, product string, "
                "category string, quantity double, unit_price string, revenue double, store string, ingested_at timestamp_ntz, "
                "raw_amount string")
SALES_SCHEMA = ("bill_no string, order_ts timestamp_ntz, product string, category string, quantity double, unit_price string, "
                "revenue double, store string, month string, iso_week int, weekday string, year int, month_no int")
SALES_COLUMNS = ["shop_id", *(field.split()[0] for field in SALES_SCHEMA.split(", "))]


def tables_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of the tables built from ``data_dir``."""
    base = spark.conf.get(TABLES_CONF, None) or f"{checkpoint_dir(spark)}/tables"
    return f"{base.rstrip('/')}/{crc32(data_dir.rstrip('/').encode()):08x}"


def shop_marks(orders: DataFrame, files: DataFrame) -> DataFrame:
    """(shop_id, mark): the mark changes with any received line or file of the shop."""
    def hashes(rows: DataFrame) -> DataFrame:
        return rows.select("shop_id", F.xxhash64(*sorted(rows.columns)).alias("h"))
    # Both halves of the hashes are summed apart, as the sum of whole ones may be too large for a number.
    return hashes(orders).unionAll(hashes(files)).groupBy("shop_id").agg(
        F.concat_ws(" ", F.count(F.lit(1)), F.sum(F.shiftright("h", 32)), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF))).alias("mark"))


def refresh_sales(spark: SparkSession, data_dir: str) -> str:
    """Bring the tables up to date and return their folder; without new input nothing is written.

    All lines of an upload belong to one shop. Shops whose lines all vanish, or drop out in cleaning, have no rows.
    """
    folder = tables_dir(spark, data_dir)
    inputs = " ".join(files_mark(spark, table_path(data_dir, name)) for name in ("shop_orders", "upload_files"))
    built = read_latest(spark, f"{folder}/shops")
    known = built.select("inputs").first() if built else None
    if known and known["inputs"] == inputs:
        return folder
    orders, files = (read_table(spark, data_dir, name) for name in ("shop_orders", "upload_files"))
    version = new_version()
    marks = shop_marks(orders, files)
    if known and built.select("built").distinct().count() < MAX_VERSIONS:
        earlier = built.select("shop_id", F.col("mark").alias("_mark"), F.col("built").alias("_built"))
        same = F.col("mark").eqNullSafe(F.col("_mark"))
        marks = marks.join(earlier, "shop_id", "left").select(
            "shop_id", "mark", F.when(same, F.col("_built")).otherwise(version).alias("built"))
    else:
        marks = marks.withColumn("built", F.lit(version))
    roles = F.create_map(*[F.lit(x) for pair in ORDER_LINE_ROLES.items() for x in pair])
    write_version(marks.withColumns({"roles": roles, "inputs": F.lit(inputs)}), f"{folder}/marks", version)
    marks = read_latest(spark, f"{folder}/marks")
    if known:
        changed = marks.where(F.col("built") == version).select("shop_id")
        orders, files = (t.join(changed, "shop_id", "left_semi") for t in (orders, files))
    if not known or not changed.isEmpty():
        lines = keep_current(stage_lines(orders, files), files).select(*STAGED_COLUMNS, "raw_amount")
        write_version(lines, f"{folder}/current_lines", version)
        lines = spark.read.schema(f"{LINES_SCHEMA}, shop_id long").parquet(f"{folder}/current_lines/version={version}")
        write_version(clean_staged_lines(lines), f"{folder}/clean_sales", version)
    write_version(marks, f"{folder}/shops", version)
    return folder


def read_built(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """All shops of a table, each from the version that holds it."""
    latest = latest_version(spark, f"{folder}/shops")
    shops = spark.read.parquet(f"{folder}/shops/version={latest}")
    versions = [r["built"] for r in shops.select("built").distinct().collect()]  # at most MAX_VERSIONS
    if not versions:
        return spark.createDataFrame([], f"{schema}, shop_id long")
    rows = (spark.read.schema(f"{schema}, version string, shop_id long").option("basePath", f"{folder}/{table}")
            .parquet(*[f"{folder}/{table}/version={v}" for v in versions]))
    if versions != [latest]:  # else the newest version holds these shops and no others
        held = shops.select("shop_id", F.col("built").alias("version"))
        rows = rows.join(held, ["shop_id", "version"], "left_semi")
    return rows.drop("version")


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed line of every shop's current files, from the kept table."""
    return read_built(spark, refresh_sales(spark, data_dir), "current_lines", LINES_SCHEMA)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop's clean sales, from the kept table."""
    return read_built(spark, refresh_sales(spark, data_dir), "clean_sales", SALES_SCHEMA).select(*SALES_COLUMNS)
