"""Merges into existing tables: key upserts, type-2 history and key-stable dimensions.

These are the DataFrame forms of MERGE: the new state is computed from the
old table and the incoming rows with joins on the business key, then written
as a new version of the table. Each is one or two shuffles on the key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_key
from starmart.session import materialize


def merge_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: incoming rows replace target rows with the same key; new keys are added.

    Incoming rows are reduced to one per key first, so a key never appears
    twice in the result (copies of a row are identical, so any one may stay).
    """
    incoming = updates.dropDuplicates(list(keys))
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def _stamp(day: _dt.date) -> F.Column:
    return F.date_format(F.lit(day), "dd/MM/yyyy")


def open_history(snapshot: DataFrame, key: str, tracked: Sequence[str], as_of: _dt.date, days: int = 3650) -> DataFrame:
    """First history of a snapshot: version 1 of every member, open from ``as_of``."""
    return snapshot.select(
        key,
        F.lit(1).alias("version"),
        *tracked,
        _stamp(as_of).alias("effective_date"),
        _stamp(as_of + _dt.timedelta(days=days)).alias("end_date"),
        F.lit(True).alias("is_current"),
    )


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    as_of: _dt.date,
    days: int = 3650,
) -> DataFrame:
    """Merge a full snapshot into type-2 history as of ``as_of``.

    Unchanged members keep their current row. A changed member's current row
    is closed (end_date ``as_of``, not current) and a new version opens. A
    member missing from the snapshot is closed. A new member opens version 1,
    or the next version if it had closed history. Closed rows pass through.
    """
    cols = history.columns
    closed_before = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    incoming = snapshot.select(key, *[F.col(c).alias(f"_new_{c}") for c in tracked]).withColumn("_seen", F.lit(True))
    j = current.join(incoming, key, "full_outer")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    present_before = F.col("version").isNotNull()
    present_now = F.col("_seen").isNotNull()
    j = j.withColumn("_state", F.when(present_before & present_now & same, "same")
                     .when(present_before & present_now, "changed")
                     .when(present_before, "vanished")
                     .otherwise("new"))
    close = {"end_date": _stamp(as_of), "is_current": F.lit(False)}
    kept = j.where(F.col("_state") == "same").select(*cols)
    closed_now = j.where(F.col("_state").isin("changed", "vanished")).withColumns(close).select(*cols)
    last_closed = closed_before.groupBy(key).agg(F.max("version").alias("_last"))
    opened = (
        j.where(F.col("_state").isin("changed", "new"))
        .join(last_closed, key, "left")
        .select(
            key,
            (F.greatest(F.coalesce(F.col("version"), F.lit(0)), F.coalesce(F.col("_last"), F.lit(0))) + 1)
            .cast("int")
            .alias("version"),
            *[F.col(f"_new_{c}").alias(c) for c in tracked],
            _stamp(as_of).alias("effective_date"),
            _stamp(as_of + _dt.timedelta(days=days)).alias("end_date"),
            F.lit(True).alias("is_current"),
        )
    )
    return closed_before.unionByName(kept).unionByName(closed_now).unionByName(opened)


def merge_dimension_keys(existing: DataFrame, rows: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Upsert dimension rows by natural id, keeping existing surrogate keys stable.

    Members already keyed keep their key; new members are numbered after the
    largest existing key, in ``id_col`` order. Attributes come from ``rows``.
    """
    keys = existing.select(id_col, key_col)
    known = rows.join(keys, id_col, "inner")
    fresh = rows.join(keys, id_col, "left_anti")
    largest = existing.agg(F.max(key_col)).first()[0] or 0
    numbered = with_dense_key(fresh, key_col, [F.col(id_col).asc()], start=int(largest) + 1)
    return known.select(key_col, *rows.columns).unionByName(numbered.select(key_col, *rows.columns))


def continue_keys(matched: DataFrame, key: str, order_by: Sequence[Column], existing: DataFrame) -> DataFrame:
    """Number the rows whose ``key`` is NULL after the largest key of ``existing``, in ``order_by`` order.

    ``matched`` is written once, as its new rows are read apart from the others.
    """
    matched = materialize(matched, f"matched-{key}")
    largest = existing.agg(F.max(key)).first()[0] or 0
    fresh = with_dense_key(matched.where(F.col(key).isNull()).drop(key), key, order_by, start=int(largest) + 1)
    return matched.where(F.col(key).isNotNull()).unionByName(fresh)
