"""Regional views across shops: zone, state and city rollups of the clean sales table.

Cleaning statistics stay per shop; these operators only regroup clean lines. Location
text is trimmed and lower-cased so 'Hill Town' and ' hill town' meet; a null location
(or a shop missing from the shop table) is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.functions.parsing import strip_ws
from tillsight.operators.joins import join_keys
from tillsight.operators.trends import last_delta, monthly_series


def norm_place(c: Column) -> Column:
    return F.lower(strip_ws(c))


def with_location(clean: DataFrame, shops: DataFrame) -> DataFrame:
    """Clean lines with normalised zone, state and city of their shop (a small dimension join)."""
    loc = shops.select("shop_id", norm_place(F.col("zone")).alias("zone"), norm_place(F.col("state")).alias("state"),
                       norm_place(F.col("city")).alias("city")).dropDuplicates(["shop_id"])
    return clean.join(loc, "shop_id", "left")


def zone_monthly_revenue(located: DataFrame) -> DataFrame:
    """(level, zone, state, city, month, revenue, lines, shops): city rows and zone rows.

    One aggregation with two grouping sets; the grouping id tells a zone total from a
    city whose state and city happen to be null.
    """
    g = located.groupingSets(
        [["zone", "state", "city", "month"], ["zone", "month"]], "zone", "state", "city", "month"
    ).agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("shop_id").alias("shops"), F.grouping_id().alias("_g"),
    )
    return g.select(
        F.when(F.col("_g") == 0, F.lit("city")).otherwise(F.lit("zone")).alias("level"),
        "zone", "state", "city", "month", "revenue", "lines", "shops",
    )


def zone_kpi_summary(located: DataFrame) -> DataFrame:
    """(zone, total_revenue, orders, avg_order, shops, revenue_delta_pct, revenue_dir)."""
    tot = located.groupBy("zone").agg(
        money_sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("shop_id").alias("shops"),
    ).withColumn("avg_order", F.col("total_revenue") / F.col("orders"))
    delta = last_delta(monthly_series(located, ["zone"]), ["zone"]).select(
        "zone", F.col("pct").alias("revenue_delta_pct"), F.col("direction").alias("revenue_dir"))
    return join_keys(tot, delta, ["zone"], "left").select(
        "zone", "total_revenue", "orders", "avg_order", "shops", "revenue_delta_pct", "revenue_dir")


def category_share_by_zone(located: DataFrame) -> DataFrame:
    """(zone, category, revenue, share of the zone's revenue); categories trimmed and lower-cased."""
    cat = norm_place(F.col("category"))
    cells = located.select("zone", F.when(cat != "", cat).alias("category"), "revenue").groupBy(
        "zone", "category").agg(money_sum("revenue").alias("revenue"))
    return cells.withColumn("share", F.try_divide(F.col("revenue"), money_sum("revenue", Window.partitionBy("zone"))))
