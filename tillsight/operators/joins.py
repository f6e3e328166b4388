"""Joins on group keys, where a null key is a group like any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``by`` with null keys matching each other; right-side key copies are dropped."""
    by = list(by)
    if not by:
        # One group: join on a constant key (an equi-join against a one-row table).
        one = F.lit(0).alias("_k_all")
        return left.select("*", one).join(right.select("*", one), "_k_all", how).drop("_k_all")
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in by], *[c for c in right.columns if c not in by])
    cond = None
    for k in by:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in by])
