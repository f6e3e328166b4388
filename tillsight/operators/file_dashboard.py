"""The dashboard of every uploaded file, with the panels that the file's columns allow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.cells import sales_cells
from tillsight.operators.forecast import revenue_forecast
from tillsight.operators.joins import join_keys
from tillsight.operators.kpis import kpi_cards
from tillsight.operators.rankings import most_frequent_product, product_revenue, top_products
from tillsight.operators.trends import monthly_series, moving_average, period_coverage, weekday_revenue

FILE = ["blob_id"]
UNKNOWN = "—"
UNKNOWN_PERIOD = "Unknown period"


def panel(rows: DataFrame, name: str, item: str, value: str, lower: str | None = None, upper: str | None = None) -> DataFrame:
    def number(c: str | None) -> Column:
        return (F.col(c) if c else F.lit(None)).cast("double")

    return rows.select("blob_id", F.lit(name).alias("panel"), F.col(item).alias("item"), number(value).alias("value"),
                       number(lower).alias("lower"), number(upper).alias("upper"), F.lit(None).cast("string").alias("label"))


def file_dashboard(clean: DataFrame, roles: DataFrame) -> DataFrame:
    """(blob_id, panel, item, value, lower, upper, label) for every file with clean lines.

    ``roles`` has a row for each role that a file's columns take. Cards whose role is missing say so in their label;
    charts and rankings without a role that they need are left out.
    """
    has = roles.groupBy("blob_id").agg(F.bool_or(F.col("role") == "revenue").alias("priced"),
                                       F.bool_or(F.col("role") == "date").alias("dated"))
    lines = clean.join(has, "blob_id", "left").fillna(False, ["priced", "dated"])
    # Files keep their flags as part of the key, so that every table made from the cells has them.
    by = ["blob_id", "priced", "dated"]
    cells = sales_cells(lines, by)
    priced, charted = F.col("priced"), F.col("priced") & F.col("dated")
    products = product_revenue(cells.products, by)

    cards = join_keys(kpi_cards(cells, by), period_coverage(cells.days, by).select(*by, "date_range"), by, "left")
    frequent = most_frequent_product(products, by).select(*by, F.col("label").alias("frequent"))
    cards = join_keys(cards, frequent, by, "left")

    def card(item: str, value: Column | None, label: Column, shown: Column = F.lit(True)) -> Column:
        number = F.lit(None) if value is None else value
        return F.when(shown, F.struct(F.lit(item).alias("item"), number.cast("double").alias("value"), label.alias("label")))

    def delta(kind: str) -> Column:
        pct = F.col(f"{kind}_delta_pct")
        return card(f"{'average' if kind == 'avg' else kind}_delta", pct, F.col(f"{kind}_delta_label"), charted & pct.isNotNull())

    unknown = F.lit(UNKNOWN)
    shown = F.array(
        card("revenue", F.when(priced, F.col("total_revenue")), F.when(priced, F.col("revenue_label")).otherwise(unknown)),
        card("orders", F.col("orders"), F.col("orders_label")),
        card("average", F.when(priced, F.col("avg_order")), F.when(priced, F.col("avg_label")).otherwise(unknown)),
        delta("revenue"), delta("avg"),
        card("best_product", None, F.coalesce(F.when(priced, F.col("best_product")).otherwise(F.col("frequent")), unknown)),
        card("period", None, F.when(F.col("dated"), F.col("date_range")).otherwise(UNKNOWN_PERIOD)))
    cards = cards.select("blob_id", F.inline(F.array_compact(shown))).select(
        "blob_id", F.lit("card").alias("panel"), "item", "value", F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), "label")

    months = monthly_series(cells.days.where(charted), FILE)
    return (cards
            .unionAll(panel(months, "month", "month", "revenue"))
            .unionAll(panel(moving_average(months, FILE), "moving_average", "month", "ma3"))
            .unionAll(panel(weekday_revenue(cells.days.where(charted), FILE), "weekday", "weekday", "revenue"))
            .unionAll(panel(top_products(products.where(priced), FILE, 10), "product", "product", "revenue"))
            .unionAll(panel(revenue_forecast(months, FILE), "forecast", "month", "forecast", "lower", "upper")))
