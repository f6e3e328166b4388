"""Files of one shop that hold the same sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.operators.products import norm_name
from tillsight.session import materialize


def overlapping_uploads(staged: DataFrame, files: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of uploads that share at least ``min_share`` (above 0) of the sales of the one that has fewer.

    A sale is its day, product and revenue, and counts once per upload; lines lacking one of them are left out.

    Two files that share so much also share one of the smaller file's rarest sales: it has as many of those as it
    may have for itself, and one more. Only pairs that meet there are compared, so a sale that many files have by
    chance brings none together.
    """
    sales = materialize(
        staged.select("shop_id", "upload_id", F.to_date("order_ts").alias("day"), norm_name(F.col("product")).alias("product"), "revenue")
        .dropna().groupBy("shop_id", "upload_id", "day", "product", "revenue").agg(F.lit(1).alias("_one")).drop("_one"))
    sale = ["shop_id", "day", "product", "revenue"]
    sizes = sales.groupBy("shop_id", "upload_id").agg(F.count(F.lit(1)).alias("size"))
    # Sales of one file alone lead to no other; they only use up what it may have for itself.
    holders = sales.groupBy(*sale).agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    common = materialize(sales.join(holders, sale).join(sizes, ["shop_id", "upload_id"]))
    spread = Window.partitionBy("shop_id", "upload_id")
    own = F.col("size") - F.count(F.lit(1)).over(spread)
    rank = own + F.row_number().over(spread.orderBy("holders", "day", "product", "revenue"))
    rarest = common.withColumn("rank", rank).where(
        F.col("rank") <= F.col("size") - F.ceil(F.col("size") * min_share - 1e-9) + 1)
    small = rarest.select(*sale, F.col("upload_id").alias("small"), F.col("size").alias("small_size"))
    large = common.select(*sale, F.col("upload_id").alias("large"), F.col("size").alias("large_size"))
    pairs = materialize(small.join(large, sale).where(
        "small_size < large_size or (small_size = large_size and small < large)").select(
        "shop_id", "small", "large", "small_size").distinct())
    of_small = common.select(*sale, F.col("upload_id").alias("small"))
    of_large = common.select(*sale, F.col("upload_id").alias("large"))
    shared = pairs.join(of_small, ["shop_id", "small"]).join(of_large, [*sale, "large"]).groupBy(
        "shop_id", "small", "large", "small_size").agg(F.count(F.lit(1)).alias("shared"), money_sum("revenue").alias("revenue"))
    found = shared.withColumn("share", F.col("shared") / F.col("small_size")).where(F.col("share") >= min_share).select(
        "shop_id", F.least("small", "large").alias("upload_a"), F.greatest("small", "large").alias("upload_b"), "shared", "share", "revenue")
    names = files.groupBy("upload_id").agg(F.min("file_name").alias("name"))
    for side in "ab":
        found = found.join(names.select(F.col("upload_id").alias(f"upload_{side}"), F.col("name").alias(f"name_{side}")),
                           f"upload_{side}", "left")
    return found.select("shop_id", "upload_a", "upload_b", (F.col("name_a") == F.col("name_b")).alias("same_name"),
                        "shared", "share", "revenue")
