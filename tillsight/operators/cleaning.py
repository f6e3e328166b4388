"""The dashboard's cleaning step, per group (shop, file, ...) in one job.

Order matters and follows the dashboard: drop undated lines, fill missing revenue with the
group's exact median, drop lines above Q3 + k·IQR of the filled revenue (no lower fence,
so refunds stay), coerce quantity, collapse duplicate lines, add calendar columns.

Medians and quartiles are exact and found by rank (see ``quantiles``), so a group may hold any share of all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import add_calendar
from tillsight.operators.joins import join_keys
from tillsight.operators.quantiles import filled_quartiles
from tillsight.session import materialize

CLEAN_COLUMNS = [
    "shop_id", "bill_no", "order_ts", "product", "category", "quantity", "unit_price", "revenue", "store",
]


def revenue_stats(dated: DataFrame, by: Sequence[str], revenue: str = "revenue", k: float = 5.0) -> DataFrame:
    """(by..., dated_lines, median, filled, q1, q3, fence) for each group with dated lines.

    The fence is Q3 + ``k`` times the distance of the quartiles, which are taken after missing amounts are filled.
    """
    fence = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    return filled_quartiles(dated, by, revenue).select(
        *by, F.col("lines").alias("dated_lines"), "median", F.col("missing").alias("filled"), "q1", "q3", fence.alias("fence"))


def fill_and_fence(dated: DataFrame, stats: DataFrame, by: Sequence[str], revenue: str = "revenue") -> DataFrame:
    """Fill null revenue with the group median, then keep lines at or below the fence.

    A group without any non-null revenue has a null fence, so all its lines drop. The
    stats table has one row per group; adaptive execution broadcasts it when it is small
    and otherwise shuffles it with skew-join splitting of hot groups.
    """
    joined = join_keys(dated, stats.select(*by, "median", "fence"), by, "left")
    filled = joined.withColumn(revenue, F.coalesce(F.col(revenue), F.col("median")))
    return filled.filter(F.col(revenue) <= F.col("fence")).drop("median", "fence")


def distinct_sales(kept: DataFrame) -> DataFrame:
    """The clean columns without repeated rows.

    Rows are spread by ranges of their values first, so that a task remembers one share of them, however many an input
    file packs. Sales of a shop stay together, over several tasks if it has many: reports then add up most of them
    before they shuffle anything.
    """
    return kept.select(*CLEAN_COLUMNS).repartitionByRange(*CLEAN_COLUMNS).dropDuplicates()


def clean_staged_lines(staged: DataFrame, by: Sequence[str] = ("shop_id",), k: float = 5.0) -> DataFrame:
    """Clean staged shop lines into the clean sales table (see module doc)."""
    by = list(by)
    dated = staged.filter(F.col("order_ts").isNotNull())
    # Written first, so that Spark knows how small it is and does not shuffle all lines to join it.
    stats = materialize(revenue_stats(dated, by, "revenue", k))
    kept = fill_and_fence(dated, stats, by, "revenue")
    return add_calendar(distinct_sales(kept), "order_ts")
