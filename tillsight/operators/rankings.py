"""Product, category, month and weekday rankings.

Ties always go to the smaller key (binary string order), so results never depend on
partitioning. Rankings run on aggregated rows per group (``row_number() <= n`` lets Spark
apply a per-group limit before the window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.aggregates import line_count, money_sum
from tillsight.functions.labels import short_name


def product_revenue(clean: DataFrame, by: Sequence[str] = ("shop_id",), product: str = "product",
                    revenue: str = "revenue") -> DataFrame:
    """(by..., product, revenue, lines, shop_products) for non-null products (exact text)."""
    per = clean.filter(F.col(product).isNotNull()).groupBy(*by, product).agg(
        money_sum(revenue).alias("revenue"), line_count(clean).alias("lines")
    )
    return per.withColumn("shop_products", F.count(F.lit(1)).over(Window.partitionBy(*by)))


def category_revenue(clean: DataFrame, by: Sequence[str] = ("shop_id",), category: str = "category",
                     revenue: str = "revenue") -> DataFrame:
    return clean.filter(F.col(category).isNotNull()).groupBy(*by, category).agg(
        money_sum(revenue).alias("revenue"), line_count(clean).alias("lines")
    )


def top_n(totals: DataFrame, by: Sequence[str], key: str, value: str = "revenue", n: int = 10,
          ascending: bool = False) -> DataFrame:
    """Adds ``rank`` 1..n per group by ``value`` (descending unless ``ascending``), ties to the smaller key."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*by).orderBy(order, F.col(key).asc())
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def top_products(products: DataFrame, by: Sequence[str] = ("shop_id",), n: int = 10) -> DataFrame:
    return top_n(products, by, "product", "revenue", n).select(*by, "rank", "product", "revenue")


def bottom_products(products: DataFrame, by: Sequence[str] = ("shop_id",), n: int = 3) -> DataFrame:
    return top_n(products, by, "product", "revenue", n, ascending=True).select(*by, "rank", "product", "revenue")


def top_categories(categories: DataFrame, by: Sequence[str] = ("shop_id",), n: int = 6) -> DataFrame:
    return top_n(categories, by, "category", "revenue", n).select(*by, "rank", "category", "revenue")


def top_product_share(products: DataFrame, by: Sequence[str] = ("shop_id",), n: int = 7) -> DataFrame:
    """The n best products and each one's share of those n (not of all revenue)."""
    top = top_products(products, by, n)
    return top.withColumn("share", F.try_divide(F.col("revenue"), money_sum("revenue", Window.partitionBy(*by))))


def best_product(products: DataFrame, by: Sequence[str] = ("shop_id",), n_chars: int = 22) -> DataFrame:
    """(by..., product, revenue, label): the top product and its card label with '…' when cut."""
    top = top_products(products, by, 1)
    return top.select(*by, "product", "revenue", short_name(F.col("product"), n_chars, True).alias("label"))


def most_frequent_product(products: DataFrame, by: Sequence[str] = ("shop_id",), n_chars: int = 22) -> DataFrame:
    """(by..., product, lines, label): the product on most lines; the label has no ellipsis."""
    top = top_n(products, by, "product", "lines", 1)
    return top.select(*by, "product", "lines", short_name(F.col("product"), n_chars, False).alias("label"))


def best_worst(totals: DataFrame, by: Sequence[str], key: str, value: str = "revenue",
               names=("best", "worst"), suffix: str = "") -> DataFrame:
    """Highest and lowest ``value`` per group; ties go to the smaller key."""
    best, worst = names
    return totals.groupBy(*by).agg(
        F.min_by(F.struct(F.col(key), F.col(value)), F.struct(-F.col(value), F.col(key))).alias("_b"),
        F.min_by(F.struct(F.col(key), F.col(value)), F.struct(F.col(value), F.col(key))).alias("_w"),
    ).select(
        *by,
        F.col("_b")[key].alias(f"{best}{suffix}"), F.col("_b")[value].alias(f"{best}_{value}"),
        F.col("_w")[key].alias(f"{worst}{suffix}"), F.col("_w")[value].alias(f"{worst}_{value}"),
    )


def best_worst_month(series: DataFrame, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    return best_worst(series, by, "month", suffix="_month")


def best_worst_weekday(weekdays: DataFrame, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    """Over observed weekdays only (not zero-filled); ties to the alphabetically smaller name."""
    return best_worst(weekdays, by, "weekday", suffix="_day")


def product_vs_all(products: DataFrame, by: Sequence[str] = ("shop_id",), only=None) -> DataFrame:
    """(by..., product, revenue, rank, share, vs_mean); ``only`` filters after computing."""
    w = Window.partitionBy(*by)
    out = products.select(
        *by, "product", "revenue",
        F.rank().over(Window.partitionBy(*by).orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
        F.try_divide(F.col("revenue"), money_sum("revenue", w)).alias("share"),
        F.try_divide(F.col("revenue"), money_sum("revenue", w) / F.count("revenue").over(w)).alias("vs_mean"),
    )
    return out.filter(F.col("product").isin(list(only))) if only is not None else out
