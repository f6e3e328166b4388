"""Approximate statistics with bounded memory per group, for very large shops.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``, rank error at most
1/accuracy of the group size); distinct counts use HyperLogLog++; frequent items are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(by..., _q array): values of the group at the given ranks, from a fixed-size sketch."""
    return df.groupBy(*by).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))


def approx_distinct_monthly(clean: DataFrame, by: Sequence[str], item: str = "product",
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    """(by..., month, products, lines): HyperLogLog++ distinct count of non-null items per month."""
    return clean.groupBy(*by, "month").agg(
        F.approx_count_distinct(item, rsd).alias("products"), F.count(F.lit(1)).alias("lines"))


def approx_monthly_median(clean: DataFrame, by: Sequence[str], value: str = "revenue",
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(by..., month, median_order, lines) from a quantile sketch per month."""
    return clean.groupBy(*by, "month").agg(
        F.percentile_approx(value, 0.5, accuracy).alias("median_order"), F.count(F.lit(1)).alias("lines"))


def frequent_items(df: DataFrame, item: str, k: int = 20) -> DataFrame:
    """(rank, item, n) for the k items on the most rows, ties to the smaller name; nulls do not count.

    The counts are exact. Spark adds them up before the shuffle and spills them, so memory stays bounded.
    """
    counts = df.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("n"))
    order = F.col("n").desc(), F.col("item").asc()
    return counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "item", "n")
