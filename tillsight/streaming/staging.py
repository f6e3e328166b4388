"""Order lines staged as they arrive, losing and doubling none whatever their order.

The stream's own checkpoint records which files were read. Each micro-batch keeps its raw lines and
stages every upload that it touches again, from all lines received of it so far, because the date
format is chosen over a whole file. The latest result of an upload replaces earlier ones, so lines
that come late, twice or spread over several batches all end in one staged line each. A batch that
runs again after a stop overwrites its own folders.

Layout under the sink::

    received/batch_id=<k>/part=<p>/   raw lines of batch k, dealt by upload
    staged/batch_id=<k>/              typed lines of the uploads that batch k touched

A batch reads only those parts of the received lines that its uploads fall into.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.staging import STAGED_COLUMNS, stage_lines


# Parts that received lines are dealt into. The number may not change while a sink is in use.
PARTS = 32


def restage(batch: DataFrame, batch_id: int, sink: str, upload_files: DataFrame | None = None) -> None:
    spark = batch.sparkSession
    dealt = batch.withColumn("part", F.pmod(F.xxhash64("upload_id"), F.lit(PARTS)).cast("int")).hint("rebalance", "part")
    dealt.write.mode("overwrite").partitionBy("part").parquet(f"{sink}/received/batch_id={batch_id}")
    received = spark.read.schema(f"{batch.schema.toDDL()}, batch_id long, part int").parquet(f"{sink}/received")
    new = received.where(F.col("batch_id") == batch_id)
    parts = [r["part"] for r in new.select("part").distinct().collect()]  # at most PARTS
    lines = received.where((F.col("batch_id") <= batch_id) & F.col("part").isin(parts)).join(
        new.select("upload_id").distinct(), "upload_id", "left_semi").drop("batch_id", "part")
    stage_lines(lines, upload_files).select(*STAGED_COLUMNS).write.mode("overwrite").parquet(
        f"{sink}/staged/batch_id={batch_id}")


def as_pattern(source: str) -> str:
    """The path as a pattern that matches it alone: streams take a single file only that way, and folders as well."""
    source = source.rstrip("/")
    return f"{source[:-1]}[{source[-1]}]"


def start_staging(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                  upload_files: DataFrame | None = None, files_per_batch: int | None = None,
                  after: Callable[[SparkSession, int], None] | None = None) -> StreamingQuery:
    """Stage all order-line files now in ``source`` (a Parquet file or folder) that the checkpoint does not know."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        restage(batch, batch_id, sink, upload_files)
        if after:
            after(batch.sparkSession, batch_id)

    return (reader.parquet(as_pattern(source)).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_of_uploads(rows: DataFrame, up_to: int | None = None) -> DataFrame:
    """Of rows written batch by batch, those of each upload's last batch (up to batch ``up_to``)."""
    if up_to is not None:
        rows = rows.where(F.col("batch_id") <= up_to)
    latest = rows.groupBy("upload_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["upload_id", "batch_id"], "left_semi")


def staged_lines(spark: SparkSession, sink: str) -> DataFrame:
    """Every received line once, from the latest staging of its upload."""
    return latest_of_uploads(spark.read.parquet(f"{sink}/staged")).select(*STAGED_COLUMNS)
