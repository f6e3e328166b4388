"""Display labels of the KPI cards, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"
CRORE, LAKH, THOUSAND = 1e7, 1e5, 1e3


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even (Spark's ``round`` is half-up)."""
    return F.bround(x, digits)


def _one_decimal_plain(x: Column) -> Column:
    # format_number adds thousands separators; the scaled labels have none.
    return F.regexp_replace(F.format_number(round_half_even(x, 1), 1), ",", "")


def currency_label(x: Column) -> Column:
    """'₹1.2Cr' from 1e7, '₹1.2L' from 1e5, '₹1.2K' from 1e3, else '₹' and the whole
    number with thousands commas. Negatives always take the last form."""
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x >= CRORE, F.concat(F.lit(RUPEE), _one_decimal_plain(x / CRORE), F.lit("Cr")))
        .when(x >= LAKH, F.concat(F.lit(RUPEE), _one_decimal_plain(x / LAKH), F.lit("L")))
        .when(x >= THOUSAND, F.concat(F.lit(RUPEE), _one_decimal_plain(x / THOUSAND), F.lit("K")))
        .otherwise(F.concat(F.lit(RUPEE), F.format_number(round_half_even(x, 0), 0)))
    )


def count_label(x: Column) -> Column:
    """Whole number with thousands commas."""
    return F.format_number(x, 0)


def delta_label(pct: Column) -> Column:
    """'▲ 12.3% vs prev month', or '▼' when negative; absolute value, one decimal."""
    arrow = F.when(pct >= 0, F.lit("▲")).otherwise(F.lit("▼"))
    return F.when(
        pct.isNotNull(),
        F.concat(arrow, F.lit(" "), _one_decimal_plain(F.abs(pct)), F.lit("% vs prev month")),
    )


def direction(pct: Column) -> Column:
    return F.when(pct.isNull(), F.lit(None).cast("string")).when(pct >= 0, "up").otherwise("down")


def short_name(name: Column, n: int = 22, ellipsis: bool = True) -> Column:
    """First ``n`` characters; with ``ellipsis`` a '…' marks a cut name."""
    cut = F.substring(name, 1, n)
    if not ellipsis:
        return cut
    return F.when(F.length(name) > n, F.concat(cut, F.lit("…"))).otherwise(name)
