"""Monthly, weekday and quarterly series and their window functions.

Every series is first reduced to one row per (by..., period) with one shuffle; windows then
run over those few rows per key, never over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.aggregates import line_count, money_sum
from tillsight.functions.calendar import WEEKDAYS, quarter_label, weekday_no
from tillsight.functions.labels import direction, round_half_even


def monthly_series(clean: DataFrame, by: Sequence[str] = ("shop_id",), revenue: str = "revenue") -> DataFrame:
    """(by..., month, revenue, lines) for every observed month; empty months are absent."""
    return clean.groupBy(*by, "month").agg(money_sum(revenue).alias("revenue"), line_count(clean).alias("lines"))


def moving_average(series: DataFrame, by: Sequence[str] = ("shop_id",), window: int = 3, value: str = "revenue",
                   out: str = "ma3") -> DataFrame:
    """Trailing mean over this and up to ``window - 1`` preceding observed months."""
    w = Window.partitionBy(*by).orderBy("month").rowsBetween(-(window - 1), 0)
    return series.withColumn(out, F.avg(value).over(w))


def monthly_avg_order(clean: DataFrame, by: Sequence[str] = ("shop_id",), revenue: str = "revenue") -> DataFrame:
    """(by..., month, avg_order, lines): mean revenue per line of each observed month."""
    return monthly_series(clean, by, revenue).select(
        *by, "month", (F.col("revenue") / F.col("lines")).alias("avg_order"), "lines"
    )


def weekday_revenue(clean: DataFrame, by: Sequence[str] = ("shop_id",), dense: bool = True,
                    revenue: str = "revenue") -> DataFrame:
    """(by..., weekday, day_no, revenue, lines).

    Dense: seven rows per group, missing days as 0, computed as seven conditional sums in
    one aggregation and then unpivoted. Not dense: observed weekdays only.
    """
    if not dense:
        return clean.groupBy(*by, "weekday").agg(
            money_sum(revenue).alias("revenue"), line_count(clean).alias("lines")
        ).withColumn("day_no", weekday_no(F.col("weekday"))).select(*by, "weekday", "day_no", "revenue", "lines")
    aggs = []
    for i, d in enumerate(WEEKDAYS):
        on_day = F.col("weekday") == F.lit(d)
        aggs.append(F.coalesce(money_sum(F.when(on_day, F.col(revenue))), F.lit(0.0)).alias(f"r{i}"))
        aggs.append(line_count(clean, on_day).alias(f"c{i}"))
    wide = clean.groupBy(*by).agg(*aggs)
    days = F.array(*[
        F.struct(F.lit(d).alias("weekday"), F.lit(i + 1).alias("day_no"), F.col(f"r{i}").alias("revenue"),
                 F.col(f"c{i}").alias("lines"))
        for i, d in enumerate(WEEKDAYS)
    ])
    return wide.select(*by, F.inline(days))


def quarterly_revenue(clean: DataFrame, by: Sequence[str] = ("shop_id",), ts: str = "order_ts",
                      revenue: str = "revenue") -> DataFrame:
    """(by..., quarter 'yyyy-Qn', revenue, lines)."""
    return clean.groupBy(*by, quarter_label(F.col(ts)).alias("quarter")).agg(
        money_sum(revenue).alias("revenue"), line_count(clean).alias("lines")
    )


def category_month_matrix(clean: DataFrame, by: Sequence[str] = ("shop_id",), category: str = "category",
                          revenue: str = "revenue") -> DataFrame:
    """Every (category, month) pair of each group, empty cells as 0.

    The grid is an equi-join of the group's categories with its observed months, which is
    exactly the output size; the cell sums come from one aggregation.
    """
    cells = clean.filter(F.col(category).isNotNull()).groupBy(*by, category, "month").agg(
        money_sum(revenue).alias("revenue")
    )
    cats = clean.filter(F.col(category).isNotNull()).select(*by, category).distinct()
    months = clean.select(*by, "month").distinct()
    if by:
        grid = cats.join(months, list(by))
    else:
        one = F.lit(0).alias("_k_all")
        grid = cats.select("*", one).join(months.select("*", one), "_k_all").drop("_k_all")
    return grid.join(cells, [*by, category, "month"], "left").select(
        *by, category, "month", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )


def recent_weekday_revenue(clean: DataFrame, by: Sequence[str] = ("shop_id",), months: int = 6,
                           revenue: str = "revenue") -> DataFrame:
    """(by..., month, weekday, revenue, lines) over each group's ``months`` latest observed months."""
    cells = clean.groupBy(*by, "month", "weekday").agg(
        money_sum(revenue).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy(*by).orderBy(F.col("month").desc())
    return cells.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= months).drop("_r")


def store_month_revenue(clean: DataFrame, by: Sequence[str] = ("shop_id",), store: str = "store",
                        revenue: str = "revenue") -> DataFrame:
    """(by..., store, month, revenue, lines, share of the group's month total)."""
    cells = clean.groupBy(*by, store, "month").agg(money_sum(revenue).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy(*by, "month")
    return cells.withColumn("share", F.try_divide(F.col("revenue"), money_sum("revenue", w)))


def peak_month_flags(series: DataFrame, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    """Flags every month whose revenue equals the group's best month."""
    w = Window.partitionBy(*by)
    return series.select(*by, "month", "revenue", (F.col("revenue") == F.max("revenue").over(w)).alias("is_peak"))


def _pct_change(last, prev):
    return F.when(prev == 0, F.lit(0.0)).otherwise((last - prev) / prev * 100.0)


def last_delta(series: DataFrame, by: Sequence[str] = ("shop_id",), value: str = "revenue") -> DataFrame:
    """(by..., prev_month, last_month, prev, last, pct, direction) over the last two observed months.

    pct is (last - prev) / prev * 100, 0 when prev is 0; a negative prev flips the sign.
    Groups with fewer than two months give no row.
    """
    w = Window.partitionBy(*by).orderBy("month")
    wd = Window.partitionBy(*by).orderBy(F.col("month").desc())
    tail = (
        series.select(*by, "month", F.col(value).alias("_y"))
        .withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev", F.lag("_y").over(w))
        .withColumn("_r", F.row_number().over(wd))
        .filter((F.col("_r") == 1) & F.col("prev_month").isNotNull())
    )
    pct = _pct_change(F.col("_y"), F.col("prev"))
    return tail.select(
        *by, "prev_month", F.col("month").alias("last_month"), "prev", F.col("_y").alias("last"),
        pct.alias("pct"), direction(pct).alias("direction"),
    )


def mom_growth(series: DataFrame, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    """(by..., month, prev_month, growth, growth_1) for pairs whose previous month is not 0."""
    w = Window.partitionBy(*by).orderBy("month")
    pairs = series.select(
        *by, "month", "revenue",
        F.lag("month").over(w).alias("prev_month"), F.lag("revenue").over(w).alias("_prev"),
    ).filter(F.col("_prev").isNotNull() & (F.col("_prev") != 0))
    growth = (F.col("revenue") - F.col("_prev")) / F.col("_prev") * 100.0
    return pairs.select(*by, "month", "prev_month", growth.alias("growth"),
                        round_half_even(growth, 1).alias("growth_1"))


def growth_summary(growth: DataFrame, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    """(by..., avg_growth, last_growth, pairs), both rates to one decimal, half-even."""
    return growth.groupBy(*by).agg(
        round_half_even(F.avg("growth"), 1).alias("avg_growth"),
        round_half_even(F.max_by("growth", "month"), 1).alias("last_growth"),
        F.count(F.lit(1)).alias("pairs"),
    )


def period_coverage(clean: DataFrame, by: Sequence[str] = ("shop_id",), ts: str = "order_ts") -> DataFrame:
    """(by..., first_ts, last_ts, date_range 'Jan 2024 – May 2024', n_months with gaps counted)."""
    agg = clean.groupBy(*by).agg(F.min(ts).alias("first_ts"), F.max("last_ts" if "last_ts" in clean.columns else ts).alias("last_ts"))
    first, last = F.col("first_ts"), F.col("last_ts")
    label = F.concat(F.date_format(first, "MMM yyyy"), F.lit(" – "), F.date_format(last, "MMM yyyy"))
    n = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first) + 1
    return agg.select(*by, "first_ts", "last_ts", label.alias("date_range"), n.cast("int").alias("n_months"))
