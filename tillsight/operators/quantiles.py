"""Exact medians and quartiles of groups of any size, by rank.

The distinct values of all groups, with their counts, are sorted across tasks. Adding up the counts gives
every value the ranks it covers; a quantile is then the value that covers the wanted rank. No task ever
holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import join_keys
from tillsight.operators.ranks import sort_into_ranges


def value_at(rank: Column) -> Column:
    """Aggregate: the value of the row that covers ``rank``, null for a null rank."""
    return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_to")), F.col("_v")))


def between(position: Column, lower: Column, upper: Column) -> Column:
    """The value at a fractional ``position`` between the values at the whole ranks around it."""
    return F.when(lower == upper, lower).otherwise(
        (F.ceil(position) - position) * lower + (position - F.floor(position)) * upper)


def filled_quartiles(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., lines, missing, median, q1, q3) for every group of ``rows``.

    ``median`` is that of the group's known values; the quartiles, linearly interpolated, are those of
    all its lines once each missing value is replaced by the median. All three are null in a group without values.
    """
    by = list(by)
    counted = rows.groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranges = sort_into_ranges(counted, by, ["_v"])  # missing values come first and take no rank
    known = F.when(F.col("_v").isNotNull(), F.col("_n")).otherwise(0)
    within = F.sum(known).over(Window.partitionBy(*by, "_range").orderBy("_at"))
    # At most as many rows as ranges and groups together.
    runs = ranges.groupBy(*by, "_range").agg(F.sum(known).alias("_known"), F.sum("_n").alias("_lines"))
    group, earlier = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("_range")
    runs = runs.select(
        *by, "_range", (F.sum("_known").over(earlier) - F.col("_known")).alias("_before"),
        F.sum("_known").over(group).alias("_total"), F.sum("_lines").over(group).alias("lines"))

    def ranked(runs: DataFrame) -> DataFrame:
        to = F.col("_before") + F.col("_within")
        return join_keys(ranges.withColumn("_within", within), runs, [*by, "_range"]).withColumns(
            {"_from": to - known, "_to": to})

    middle = (F.col("_total") - 1) / 2
    low, high = F.floor(middle), F.ceil(middle)
    medians = ranked(runs).groupBy(*by).agg(
        F.first("lines").alias("lines"), F.first("_total").alias("_total"),
        value_at(low).alias("_low"), value_at(high).alias("_high"))
    medians = medians.select(*by, "lines", "_total", (F.col("lines") - F.col("_total")).alias("missing"),
                             between(middle, F.col("_low"), F.col("_high")).alias("median"))

    # The replaced values stand together just before the upper middle one.
    def rank_among_known(rank: Column) -> Column:
        return F.when(rank < high, rank).when(rank >= high + F.col("missing"), rank - F.col("missing"))

    wanted = {}
    for name, share in (("q1", 0.25), ("q3", 0.75)):
        position = (F.col("lines") - 1) * share
        wanted[f"_{name}_low"], wanted[f"_{name}_high"] = (rank_among_known(r(position)) for r in (F.floor, F.ceil))
    found = ranked(join_keys(runs.drop("lines", "_total"), medians.withColumns(wanted).drop("median"), by)).groupBy(*by).agg(
        *[value_at(F.col(c)).alias(c) for c in wanted])
    out = join_keys(medians, found, by)

    def quartile(name: str, share: float) -> Column:
        low, high = (F.coalesce(F.col(f"_{name}_{end}"), F.col("median")) for end in ("low", "high"))
        return between((F.col("lines") - 1) * share, low, high).alias(name)

    return out.select(*by, "lines", "missing", "median", quartile("q1", 0.25), quartile("q3", 0.75))
