"""Jobs over the wholesale orders: ``orders``, ``lineitem``, ``customer``, ``nation`` and ``region``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.functions.calendar import month_label
from tillsight.operators.forecast import revenue_forecast
from tillsight.sources.tables import read_table


def region_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per region and month of shipping; lines that lead to no region are a group of their own.

    Orders are placed by inner joins, which never shuffle missing keys; the lines then look up their order once.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    nations = table("nation").select("n_nationkey", "n_regionkey").dropDuplicates(["n_nationkey"])
    regions = table("region").dropDuplicates(["r_regionkey"])
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey")).select("n_nationkey", "r_name")
    placed = (table("orders").select("o_orderkey", "o_custkey")
              .join(table("customer").select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
              .join(places, F.col("c_nationkey") == F.col("n_nationkey")).select("o_orderkey", "r_name"))
    lines = table("lineitem").where(F.col("l_shipdate").isNotNull()).select("l_orderkey", "l_shipdate", "l_extendedprice")
    return lines.join(placed, F.col("l_orderkey") == F.col("o_orderkey"), "left").groupBy(
        F.col("r_name").alias("region"), month_label(F.col("l_shipdate")).alias("month")).agg(
        F.coalesce(money_sum("l_extendedprice"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def orders_revenue_forecast(spark: SparkSession, data_dir: str, periods: int = 3) -> DataFrame:
    """The dashboard's forecast for all orders together."""
    dated = read_table(spark, data_dir, "orders").where(F.col("o_orderdate").isNotNull())
    months = dated.groupBy(month_label(F.col("o_orderdate")).alias("month")).agg(
        F.coalesce(money_sum("o_totalprice"), F.lit(0.0)).alias("revenue"))
    return revenue_forecast(months, [], periods)
