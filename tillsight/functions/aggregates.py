"""Aggregate expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# Amounts from here on are no money, but for instance a barcode typed into the amount column.
TOO_LARGE = 1e15


def money_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """The sum as a double, exact to six decimals, so that it does not depend on partitioning or row order.

    Whole units and millionths are summed apart as whole numbers, which costs far less than decimals. Amounts that are
    ``TOO_LARGE`` make it a plain sum of doubles.
    """
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    amount = F.when(F.abs(c) < TOO_LARGE, c)
    whole = amount.cast("bigint")
    part = (amount - whole) * 1e6
    parts = [F.try_sum(whole), F.sum((part + F.signum(part) * 0.5).cast("bigint")),
             F.count_if(c.isNotNull() & amount.isNull()), F.sum(c)]
    units, millionths, too_large, plain = [p.over(over) for p in parts] if over is not None else parts
    # Whole numbers below 2^53 are exact as doubles, so that one division rounds once; larger sums take decimals.
    small = (F.abs(units) < 8_000_000_000) & (F.abs(millionths) < 1_000_000_000_000_000)
    exact = F.when(small, (units * 1_000_000 + millionths) / F.lit(1e6)).otherwise(
        (units.cast("decimal(19,0)") + millionths.cast("decimal(19,0)") * F.lit("0.000001").cast("decimal(6,6)")).cast("double"))
    return F.when((too_large == 0) & (units.isNotNull() | plain.isNull()), exact).otherwise(plain)


def line_count(rows: DataFrame, where: Column | None = None) -> Column:
    """How many sale lines ``rows`` stand for: each counts as one unless the column ``lines`` says how many it adds up."""
    lines = F.col("lines") if "lines" in rows.columns else F.lit(1).cast("long")
    return F.coalesce(F.sum(lines if where is None else F.when(where, lines)), F.lit(0).cast("long"))


def money_avg(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(money_sum(c), F.count(c))
