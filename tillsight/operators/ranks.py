"""Number the rows of every group in order, however large a group is.

A window that is ordered within each group sorts a whole group in one task. Here the rows are sorted
across all tasks instead: each task takes a range of (group, order), counts its rows, and a row's
number is its place in the task plus the rows of its group in earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import join_keys
from tillsight.session import materialize


def sort_into_ranges(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``_range`` (number of the range that holds the row) and ``_at`` (rises by one from row to row in it)."""
    keys = [F.col(c).asc_nulls_first() for c in (*by, *order)]
    return materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))


def number_rows(rows: DataFrame, by: Sequence[str], order: Sequence[str], column: str = "position") -> DataFrame:
    """Adds ``column``: the row's place in its group, from 0, in ascending order of ``order``, nulls first.

    Null keys in ``by`` form a group of their own; without ``by`` all rows are one group. Rows equal in
    ``order`` get different numbers, in any order among themselves, but the same at every reading of the result.
    """
    by = list(by)
    ranges = sort_into_ranges(rows, by, order)
    # One row for each range and group in it: at most as many as ranges and groups together.
    runs = ranges.groupBy(*by, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(*by).orderBy("_range")) - F.col("_n")
    runs = runs.select(*by, "_range", "_first", earlier.alias("_before"))
    return join_keys(ranges, runs, [*by, "_range"]).withColumn(
        column, F.col("_before") + F.col("_at") - F.col("_first")).drop("_range", "_at", "_first", "_before")
