"""Straight-line trend plus positional seasonal residuals, fitted for every series at once.

With the n observed months of a series numbered x = 0..n-1 and L = min(12, n)::

    e[x]        = y[x] - (a + b·x)                    a, b by least squares
    forecast[h] = a + b·(n + h) + e[n - L + (h mod L)]
    lower/upper = forecast ∓ 1.5 · stddev_pop(e)     over all n residuals
    month[h]    = last observed month + (h + 1) calendar months

Fits are SQL aggregates (``regr_slope`` / ``regr_intercept``) over windows; the series
has one row per observed month, so they touch a few dozen rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import shift_month
from tillsight.functions.labels import round_half_even
from tillsight.operators.joins import join_keys

SEASON = 12
BAND = 1.5


def number_months(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds x (0-based position among observed months) and n (months in the series)."""
    w = Window.partitionBy(*by).orderBy("month")
    return series.withColumn("x", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*by)).cast("int")
    )


def linear_trend(series: DataFrame, by: Sequence[str] = ("shop_id",), min_months: int = 3) -> DataFrame:
    """(by..., n, slope, intercept) for series with at least ``min_months`` months."""
    numbered = number_months(series, by)
    return numbered.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.regr_slope("revenue", "x").alias("slope"),
        F.regr_intercept("revenue", "x").alias("intercept"),
    ).filter(F.col("n") >= min_months)


def fitted_months(series: DataFrame, by: Sequence[str], min_months: int = 3) -> DataFrame:
    """The months of every fitted series with its line (n, slope, intercept), ``residual``, ``spread`` and ``slot``.

    ``slot`` numbers the last twelve months (all, if fewer), which repeat as the season. Everything is a window
    over the same groups, so the series is shuffled once.
    """
    group = Window.partitionBy(*by)
    lines = number_months(series, by).withColumns({
        "slope": F.regr_slope("revenue", "x").over(group), "intercept": F.regr_intercept("revenue", "x").over(group)})
    start = F.col("n") - F.least(F.lit(SEASON), F.col("n"))
    return lines.where(F.col("n") >= min_months).withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("x")).withColumn(
        "residual", F.col("revenue") - F.col("fitted")).withColumns({
            "spread": F.stddev_pop("residual").over(group),
            "slot": F.when(F.col("x") >= start, F.col("x") - start).cast("int")})


def seasonal_residuals(series: DataFrame, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    """(by..., month, x, revenue, fitted, residual, slot, spread) for fitted series."""
    return fitted_months(series, by).select(*by, "month", "x", "revenue", "fitted", "residual", "slot", "spread")


def revenue_forecast(series: DataFrame, by: Sequence[str] = ("shop_id",), periods: int = 3) -> DataFrame:
    """(by..., month, forecast, lower, upper), rounded half-even to 2 decimals."""
    if not 1 <= periods <= 6:
        raise ValueError("periods must be between 1 and 6")
    months = fitted_months(series, by).withColumn("last", F.max("month").over(Window.partitionBy(*by)))
    # The month in slot s lends its residual to the steps s, s + L, s + 2L ... ahead, L being the season's length.
    steps = F.sequence(F.col("slot"), F.lit(periods - 1), F.least(F.lit(SEASON), F.col("n")))
    ahead = months.where(F.col("slot") < periods).select("*", F.explode(steps).alias("h"))
    value = F.col("intercept") + F.col("slope") * (F.col("n") + F.col("h")) + F.col("residual")
    return ahead.select(
        *by, shift_month(F.col("last"), F.col("h") + 1).alias("month"),
        round_half_even(value, 2).alias("forecast"),
        round_half_even(value - BAND * F.col("spread"), 2).alias("lower"),
        round_half_even(value + BAND * F.col("spread"), 2).alias("upper"),
    )


def forecast_backtest(series: DataFrame, by: Sequence[str] = ("shop_id",), min_months: int = 3) -> DataFrame:
    """Refit the one-month forecast at every cutoff c = 3..n-1 and compare with what followed.

    Each cutoff's fit uses the first c observed months. Least squares
    and the seasonal residual are closed forms of prefix sums (Σx, Σy, Σxy, Σx²), so
    one ordered window pass per series gives every cutoff at once, in O(n) rows.
    ``actual`` is the revenue of the calendar month after the c-th observed month, 0 when
    that month has no lines.
    """
    w = Window.partitionBy(*by).orderBy("month")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = number_months(series, by)
    x, y = F.col("x").cast("double"), F.col("revenue")
    pref = numbered.select(
        *by, "month", "x", "n", "revenue",
        F.sum(x).over(run).alias("sx"), F.sum(y).over(run).alias("sy"),
        F.sum(x * y).over(run).alias("sxy"), F.sum(x * x).over(run).alias("sxx"),
        F.first(y).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("y0"),
        F.lag(y, SEASON - 1).over(w).alias("y_season"),
    )
    # Row x closes the prefix of c = x + 1 months.
    c = (F.col("x") + 1).cast("double")
    slope = (c * F.col("sxy") - F.col("sx") * F.col("sy")) / (c * F.col("sxx") - F.col("sx") * F.col("sx"))
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / c
    fits = pref.filter((F.col("x") + 1 >= min_months) & (F.col("x") + 1 < F.col("n"))).withColumn(
        "slope", slope
    ).withColumn("intercept", intercept)
    a, b = F.col("intercept"), F.col("slope")
    # Seasonal slot 0 is position c - L: the first month while c < 12, else 11 months back.
    L = F.least(F.lit(float(SEASON)), c)
    y_slot = F.when(c < SEASON, F.col("y0")).otherwise(F.col("y_season"))
    e_slot = y_slot - (a + b * (c - L))
    raw = a + b * c + e_slot
    fc = fits.select(
        *by, (F.col("x") + 1).cast("int").alias("cutoff"),
        shift_month(F.col("month"), 1).alias("month"),
        round_half_even(raw, 2).alias("forecast"),
    )
    actual = series.select(*by, "month", F.col("revenue").alias("_actual"))
    out = join_keys(fc, actual, [*by, "month"], "left").select(
        *by, "cutoff", "month", "forecast", F.coalesce(F.col("_actual"), F.lit(0.0)).alias("actual"),
    )
    return out.withColumn("error", F.col("actual") - F.col("forecast"))

