"""KPI card records: numbers plus the display labels of the dashboard cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.aggregates import line_count, money_sum
from tillsight.functions.labels import count_label, currency_label, delta_label
from tillsight.operators.cells import SalesCells
from tillsight.operators.joins import join_keys
from tillsight.operators.rankings import best_product, product_revenue
from tillsight.operators.trends import last_delta, monthly_avg_order, monthly_series


def totals(clean: DataFrame, by: Sequence[str] = ("shop_id",), revenue: str = "revenue") -> DataFrame:
    """(by..., total_revenue, orders, avg_order): a row counts as one order."""
    return clean.groupBy(*by).agg(
        money_sum(revenue).alias("total_revenue"), line_count(clean).alias("orders")
    ).withColumn("avg_order", F.col("total_revenue") / F.col("orders"))


def kpi_cards(cells: SalesCells, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    """One card record per group: totals, last-month deltas, best product and labels."""
    t = totals(cells.days, by)
    series = monthly_series(cells.days, by)
    rev_delta = last_delta(series, by).select(*by, F.col("pct").alias("revenue_delta_pct"),
                                              F.col("direction").alias("revenue_dir"))
    avg_delta = last_delta(monthly_avg_order(cells.days, by), by, "avg_order").select(
        *by, F.col("pct").alias("avg_delta_pct"), F.col("direction").alias("avg_dir"))
    best = best_product(product_revenue(cells.products, by), by).select(*by, F.col("label").alias("best_product"))
    card = join_keys(join_keys(join_keys(t, rev_delta, by, "left"), avg_delta, by, "left"), best, by, "left")
    return card.select(
        *by, "total_revenue", "orders", "avg_order", "revenue_delta_pct", "revenue_dir", "avg_delta_pct",
        "avg_dir", "best_product",
        currency_label(F.col("total_revenue")).alias("revenue_label"),
        count_label(F.col("orders")).alias("orders_label"),
        currency_label(F.col("avg_order")).alias("avg_label"),
        delta_label(F.col("revenue_delta_pct")).alias("revenue_delta_label"),
        delta_label(F.col("avg_delta_pct")).alias("avg_delta_label"),
    )
