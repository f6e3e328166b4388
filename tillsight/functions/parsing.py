"""Parsing of values as people type them into till exports and spreadsheets.

Everything here is a native Spark column expression, so it stays inside whole-stage
code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats a single uploaded file may use, in the order they are listed to users.
FILE_DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "MM/dd/yyyy", "MMM d, yyyy"]

# Tie-break order when two formats parse equally many lines of one file:
# month-first beats day-first, otherwise the order of FILE_DATE_FORMATS.
FILE_DATE_PRIORITY = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "dd/MM/yyyy", "MMM d, yyyy"]

# Per-value fallback order when every line may use its own format (day-first wins).
MIXED_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "MMM d, yyyy"]

_YEAR, _MONTH, _DAY = "[+-]?[0-9]{4,}", "(0[1-9]|1[0-2])", "(0[1-9]|[12][0-9]|3[01])"

# What every date of a format looks like. Parsing a text of another shape costs many times as much as this test.
_SHAPES = {
    "yyyy-MM-dd": f"^{_YEAR}-{_MONTH}-{_DAY}$",
    "yyyy-MM-dd HH:mm:ss": f"^{_YEAR}-{_MONTH}-{_DAY} [0-9:]+$",
    "dd/MM/yyyy": f"^{_DAY}/{_MONTH}/{_YEAR}$",
    "MM/dd/yyyy": f"^{_MONTH}/{_DAY}/{_YEAR}$",
    "MMM d, yyyy": "^[A-Za-z]+ [0-9]+, ",
}

# Cell tokens that mean "no value" in uploaded files.
MISSING_TOKENS = ["NA", "N/A", "null", "n/a"]

_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_ts(text: Column, fmt: str) -> Column:
    """Parse ``text`` under one pattern; a partial match or an impossible date gives null."""
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(text.rlike(_SHAPES[fmt]), parsed) if fmt in _SHAPES else parsed


def parse_with_format(text: Column, fmt: Column, formats=FILE_DATE_FORMATS) -> Column:
    """Parse ``text`` with the pattern named in the column ``fmt``.

    A CASE over literal patterns keeps one compiled formatter per pattern instead of
    building a formatter for every row.
    """
    out = None
    for f in formats:
        branch = parse_ts(text, f)
        out = F.when(fmt == F.lit(f), branch) if out is None else out.when(fmt == F.lit(f), branch)
    return out


def parse_first_format(text: Column, formats=MIXED_DATE_FORMATS) -> tuple[Column, Column]:
    """Parse with the first pattern that fits; returns (timestamp, matched pattern)."""
    ts = F.coalesce(*[parse_ts(text, f) for f in formats])
    fmt = None
    for f in formats:
        cond = parse_ts(text, f).isNotNull()
        fmt = F.when(cond, F.lit(f)) if fmt is None else fmt.when(cond, F.lit(f))
    return ts, fmt


def money_text(c: Column) -> Column:
    """Strip currency signs, commas, white space and every other character that is not
    an ASCII digit, '.' or '-'."""
    return F.regexp_replace(c, r"[^0-9.\-]", "")


def parse_money(c: Column) -> Column:
    """Money text to double with the dashboard's stripping rule.

    '₹1,23,456.50' -> 123456.5, '(500)' -> 500, 'Rs. 1,200' -> 0.12 (the 's.' leaves a
    leading point), 'free' / '' / '1.2.3' -> null.
    """
    s = money_text(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_number(c: Column) -> Column:
    """Plain decimal number (sign, digits, fraction, exponent) or null; no symbols stripped.
    Infinite results are null, so NaN and infinity never appear."""
    s = strip_ws(c)
    v = s.try_cast("double")
    return F.when(s.rlike(_NUMBER) & (F.abs(v) != F.lit(float("inf"))), v)


def coerce_quantity(c: Column) -> Column:
    """Quantity text to double; unreadable, missing or infinite values become 0."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def null_missing_token(c: Column) -> Column:
    """Empty cells and the NA-style tokens become null; other text is kept as written."""
    return F.when(~(c.isin(*MISSING_TOKENS) | (c == "")), c)
