"""Join helpers: lookups and NULL-matching pair joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Mark a side for broadcast whose size has a proven bound.

    Use it only for tables whose row count cannot grow with the data: the
    calendar (one row per day between two purchase dates), the category
    translation (a fixed list), zip centroids (one row per five-digit zip
    prefix) and per-partition counters.
    """
    return F.broadcast(df)


def lookup_join(left: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join ``left`` to a lookup table on equal columns; Spark broadcasts it when its bytes allow."""
    return left.join(lookup, on, how)


def null_safe_pair_join(
    left: DataFrame,
    right: DataFrame,
    pair: tuple[str, str],
    how: str = "left",
) -> DataFrame:
    """Join on two columns where NULL matches NULL; right-side pair columns are dropped.

    Spark broadcasts the right side when its bytes allow; otherwise adaptive
    execution splits the partition of a hot pair.
    """
    a, b = pair
    r = right.withColumnsRenamed({a: f"_r_{a}", b: f"_r_{b}"})
    cond: Column = left[a].eqNullSafe(r[f"_r_{a}"]) & left[b].eqNullSafe(r[f"_r_{b}"])
    return left.join(r, cond, how).drop(f"_r_{a}", f"_r_{b}")
