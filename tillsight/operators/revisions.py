"""How late and repeated files changed a shop's months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.functions.calendar import month_label
from tillsight.functions.labels import round_half_even


def month_revisions(staged: DataFrame, files: DataFrame) -> DataFrame:
    """One row for every upload that changed a shop's month, with the month's totals right after it.

    An upload takes effect when it was received and takes back all lines of the previous one with its file name. The lines
    are reduced to one row per upload and month first; what follows are windows over those.
    """
    dated = staged.where(F.col("order_ts").isNotNull())
    sums = dated.groupBy("shop_id", "upload_id", month_label(F.col("order_ts")).alias("month")).agg(
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    same_name = Window.partitionBy("shop_id", "file_name").orderBy("uploaded_at", "upload_id")
    replaced = files.select("upload_id", "uploaded_at", F.lag("upload_id").over(same_name).alias("_replaces"))
    unlisted = staged.groupBy("upload_id").agg(F.min("ingested_at").alias("uploaded_at")).join(files, "upload_id", "left_anti")
    received = replaced.select("upload_id", "uploaded_at").unionByName(unlisted)
    taken_back = sums.withColumnRenamed("upload_id", "_replaces").join(
        replaced.where(F.col("_replaces").isNotNull()), "_replaces").select(
        "shop_id", "upload_id", "month", (-F.col("revenue")).alias("revenue"), (-F.col("lines")).alias("lines"))
    changes = sums.select(*taken_back.columns).unionAll(taken_back).groupBy("shop_id", "month", "upload_id").agg(
        money_sum("revenue").alias("change"), F.sum("lines").alias("_lines")).join(received, "upload_id")
    order = Window.partitionBy("shop_id", "month").orderBy("uploaded_at", "upload_id")
    return changes.select(
        "shop_id", "month", F.row_number().over(order).alias("revision"), "upload_id", F.col("uploaded_at").alias("received_at"),
        round_half_even(money_sum("change", order), 2).alias("revenue"), F.sum("_lines").over(order).alias("lines"),
        round_half_even(F.col("change"), 2).alias("change"))
