"""Calendar columns and month arithmetic on ``yyyy-MM`` labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def weekday_name(ts: Column) -> Column:
    """Full English day name (``dayname`` would give 'Mon')."""
    return F.date_format(ts, "EEEE")


def weekday_no(name: Column) -> Column:
    """1 for Monday ... 7 for Sunday."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), name).cast("int")


def add_calendar(df: DataFrame, ts: str = "order_ts") -> DataFrame:
    """Add month (yyyy-MM), ISO week, English weekday, calendar year and month number."""
    t = F.col(ts)
    return df.withColumns({
        "month": month_label(t),
        "iso_week": F.weekofyear(t).cast("int"),
        "weekday": weekday_name(t),
        "year": F.year(t).cast("int"),
        "month_no": F.month(t).cast("int"),
    })


def month_start(label: Column) -> Column:
    """First day of a ``yyyy-MM`` label as a date."""
    return F.to_date(F.concat(label, F.lit("-01")))


def shift_month(label: Column, months: Column | int) -> Column:
    """``yyyy-MM`` label moved by a number of calendar months."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.date_format(F.add_months(month_start(label), m.cast("int")), "yyyy-MM")


def month_index(label: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return (F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1)


def quarter_label(ts: Column) -> Column:
    return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))
