"""Running revenue per shop and month, kept up to date by Structured Streaming as lines arrive.

Next to the staged lines, the sink holds each upload's monthly sums (``months/``), a row or a few for a file.
A micro-batch compares the totals before and after it from those alone and writes what changed (``changes/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.aggregates import money_sum
from tillsight.functions.calendar import month_label
from tillsight.streaming.staging import latest_of_uploads, start_staging


def upload_months(staged: DataFrame) -> DataFrame:
    """(upload_id, shop_id, month, revenue, lines) over readable lines; an upload without any has a row without month."""
    readable = F.col("order_ts").isNotNull() & F.col("revenue").isNotNull()
    return staged.groupBy("upload_id", "shop_id", F.when(readable, month_label(F.col("order_ts"))).alias("month")).agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def totals(spark: SparkSession, sink: str, up_to: int | None = None) -> DataFrame:
    """(shop_id, month, revenue, lines) from the latest sums of every upload (as of batch ``up_to``)."""
    return latest_of_uploads(spark.read.parquet(f"{sink}/months"), up_to).where(F.col("month").isNotNull()).groupBy(
        "shop_id", "month").agg(money_sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))


def write_changes(spark: SparkSession, sink: str, batch_id: int) -> None:
    upload_months(spark.read.parquet(f"{sink}/staged/batch_id={batch_id}")).write.mode("overwrite").parquet(
        f"{sink}/months/batch_id={batch_id}")
    new, key = totals(spark, sink, batch_id), ["shop_id", "month"]
    old = totals(spark, sink, batch_id - 1).select(*key, F.col("revenue").alias("_revenue"), F.col("lines").alias("_lines"))
    changed = ~(F.col("revenue").eqNullSafe(F.col("_revenue")) & F.col("lines").eqNullSafe(F.col("_lines")))
    # A month that lost its last line, as when a file's dates are read anew, is a change to nothing.
    new.join(old, key, "full").where(changed).select(
        *key, F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    ).write.mode("overwrite").parquet(f"{sink}/changes/batch_id={batch_id}")


def start_monthly_revenue(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Stage arriving lines and write the new totals of the months that each micro-batch changes."""
    return start_staging(spark, source, schema, sink, checkpoint, files_per_batch=files_per_batch,
                         after=lambda session, batch_id: write_changes(session, sink, batch_id))


def monthly_changes(spark: SparkSession, sink: str) -> DataFrame:
    """(batch_id, shop_id, month, revenue, lines): the new totals of the months that each micro-batch changed.

    A month left without lines appears once with 0 of both, so the feed alone gives the current totals.
    """
    return spark.read.parquet(f"{sink}/changes").select("batch_id", "shop_id", "month", "revenue", "lines")


def monthly_totals(spark: SparkSession, sink: str) -> DataFrame:
    """(shop_id, month, revenue, lines) over every line received so far, however late."""
    return totals(spark, sink)
