"""Dates in any of the notations that shops type, read by one grammar.

A date is year-month-day or eight digits (``iso``), two numbers before the year (``numeric``, whose order the
text alone does not tell), or names its month (``named``). A time in hours and minutes may follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import strip_ws
from tillsight.session import materialize

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]

_NAME = f"(?<name>{'|'.join(f'{m}|{m[:3]}' for m in MONTHS)})"
_YEAR, _MONTH, _DAY = "(?<year>[0-9]{4})", "(?<month>[0-9]{1,2})", "(?<day>[0-9]{1,2})"
_TIME = "(?:[ T](?<hour>[01]?[0-9]|2[0-3]):(?<minute>[0-5][0-9])(?::(?<second>[0-5][0-9]))?)?"

# Each notation with the parts it yields: kind, year, two numbers or names, hour, minute, second.
_NOTATIONS = [
    ("iso", f"{_YEAR}(?<sep>[-/.]){_MONTH}\\k<sep>{_DAY}", "${month}:${day}"),
    ("iso", "(?<year>[0-9]{4})(?<month>[0-9]{2})(?<day>[0-9]{2})", "${month}:${day}"),
    ("numeric", f"(?<first>[0-9]{{1,2}})(?<sep>[-/.])(?<other>[0-9]{{1,2}})\\k<sep>{_YEAR}", "${first}:${other}"),
    ("named", f"{_DAY},?(?<sep>[ -]){_NAME}\\k<sep>{_YEAR}", "${name}:${day}"),
    ("named", f"{_NAME}(?<sep>[ -]){_DAY},?\\k<sep>{_YEAR}", "${name}:${day}"),
]


def date_parts(text: Column) -> Column:
    """The parts of a trimmed date as texts (kind, year, two numbers, hour, minute, second), null if it is none."""
    found = None
    for kind, notation, numbers in _NOTATIONS:
        whole = f"(?i)^{notation}{_TIME}$"
        parts = F.regexp_replace(text, whole, f"{kind}:${{year}}:{numbers}:${{hour}}:${{minute}}:${{second}}")
        found = F.when(text.rlike(whole), parts) if found is None else found.when(text.rlike(whole), parts)
    return F.split(found, ":")


def whole_number(part: Column) -> Column:
    """A part as a number; an empty one is null without a try, as failing to read a number is slow."""
    return F.when(part != "", part.try_cast("int"))


def existing_date(parts: Column, month: Column, day: Column) -> Column:
    """The date and time of ``parts``, null for one that the calendar does not have."""
    hour, minute, second = (F.coalesce(whole_number(parts[i]), F.lit(0)) for i in (4, 5, 6))
    # Impossible numbers are sorted out first, as failing to make a date of them is slow.
    return F.when(month.between(1, 12) & day.between(1, 31),
                  F.try_make_timestamp_ntz(parts[1].try_cast("int"), month, day, hour, minute, second))


def read_any_date(lines: DataFrame, file_key: str, text: str) -> DataFrame:
    """Adds ``day_first`` and ``order_ts`` to the lines of many files.

    The numeric dates of one file share an order, day first or month first: the one that reads more of its
    lines as existing dates, month first if both read as many. ``day_first`` is null where neither reads any.
    """
    parts = F.col("_parts")
    kind, two = parts[0], whole_number(parts[3])
    one = F.when(kind != "named", whole_number(parts[2]))
    month_name = F.array_position(F.array(*[F.lit(m[:3]) for m in MONTHS]), F.lower(F.substring(parts[2], 1, 3))).cast("int")
    read = lines.withColumn("_parts", date_parts(strip_ws(F.col(text)))).withColumns({
        "_month_first": existing_date(parts, one, two),
        "_day_first": F.when(kind == "numeric", existing_date(parts, two, one)),
        "_named": F.when(kind == "named", existing_date(parts, month_name, two))})
    # Written once, as both the vote of a file and its lines need what was read.
    read = materialize(read.withColumn("_kind", kind).drop("_parts"))
    kind = F.col("_kind")
    votes = read.where(kind == "numeric").groupBy(F.col(file_key).alias("_file")).agg(
        F.count("_day_first").alias("d"), F.count("_month_first").alias("m"))
    votes = votes.select("_file", F.when((F.col("d") > 0) | (F.col("m") > 0), F.col("d") > F.col("m")).alias("day_first"))
    joined = read.join(votes, F.col(file_key) == F.col("_file"), "left")
    chosen = (F.when(kind == "named", F.col("_named")).when((kind == "numeric") & F.col("day_first"), F.col("_day_first"))
              .otherwise(F.col("_month_first")))
    return joined.select(*lines.columns, "day_first", chosen.alias("order_ts"))
