"""Clean sales reduced once to the small tables that cards, charts and snapshots are made of."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.aggregates import money_sum
from tillsight.session import materialize


class SalesCells(NamedTuple):
    """Each table has the group's keys, ``revenue`` and ``lines``; operators take them in place of clean lines."""

    days: DataFrame  # by month and weekday, with the first and last time of sale
    products: DataFrame
    categories: DataFrame


def sales_cells(clean: DataFrame, by: Sequence[str] = ("shop_id",)) -> SalesCells:
    """Reads the clean lines once and adds them up by day, product and category."""
    by = list(by)
    keys = [*by, "month", "weekday", "product", "category"]
    cells = materialize(clean.groupingSets([[*by, "month", "weekday"], [*by, "product"], [*by, "category"]], *keys).agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"), F.min("order_ts").alias("order_ts"),
        F.max("order_ts").alias("last_ts"), F.grouping_id().alias("_set")))
    # The grouping id has a bit for every key that a set leaves out.
    return SalesCells(cells.where("_set = 3").select(*by, "month", "weekday", "order_ts", "last_ts", "revenue", "lines"),
                      cells.where("_set = 13").select(*by, "product", "revenue", "lines"),
                      cells.where("_set = 14").select(*by, "category", "revenue", "lines"))
