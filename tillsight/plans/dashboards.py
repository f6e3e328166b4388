"""Rebuild every shop's dashboard tables in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.operators.cells import sales_cells
from tillsight.operators.forecast import revenue_forecast
from tillsight.operators.insights import business_snapshot, snapshot_json
from tillsight.operators.kpis import kpi_cards
from tillsight.operators.rankings import product_revenue, top_product_share, top_products
from tillsight.operators.trends import category_month_matrix, monthly_series, moving_average, weekday_revenue
from tillsight.plans.sales_tables import clean_sales, tables_dir
from tillsight.sources.versions import replace_table

SHOP = ["shop_id"]


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight dashboard tables of all shops; return each one's rows and control sum by shop.

    The tables lie under ``dashboard/`` in the tables' folder, named as in ``output``; each run adds a complete new
    version that replaces the earlier one for readers. All but the category matrix are made from one reading of the sales.
    """
    clean = clean_sales(spark, data_dir)
    cells = sales_cells(clean, SHOP)
    series = monthly_series(cells.days, SHOP)
    products = product_revenue(cells.products, SHOP)
    snapshots = business_snapshot(cells, SHOP).select("shop_id", snapshot_json(F.col("snap")).alias("snapshot"))
    outputs = {
        "shop_kpi_cards": (kpi_cards(cells, SHOP), "total_revenue"),
        "monthly_revenue_trend": (
            moving_average(series, SHOP).select("shop_id", "month", "revenue", "ma3", "lines"), "revenue"),
        "weekday_revenue": (weekday_revenue(cells.days, SHOP), "revenue"),
        "category_month_matrix": (category_month_matrix(clean, SHOP), "revenue"),
        "top_products": (top_products(products, SHOP, 10), "revenue"),
        "top_product_share": (top_product_share(products, SHOP, 7), "revenue"),
        "shop_revenue_forecast": (revenue_forecast(series, SHOP, 3), "forecast"),
        "business_snapshots": (snapshots, F.get_json_object("snapshot", "$.total_revenue").cast("double")),
    }
    checks = []
    for name, (rows, amount) in outputs.items():
        written = replace_table(rows, f"{tables_dir(spark, data_dir)}/dashboard/{name}")
        checks.append(written.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows"), money_sum(amount).alias("amount"))
                      .select(F.lit(name).alias("output"), "shop_id", "rows", "amount"))
    return reduce(DataFrame.unionAll, checks)
