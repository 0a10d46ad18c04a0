"""Dense surrogate keys 1..N in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted on the order columns, each row
records its partition and its position inside it, and the result is
written once to the checkpoint folder so that both uses below see the same
rows. The per-partition
row counts (one row per partition, so bounded by the partition count) are
turned into starting offsets, once, and broadcast to every read of the keys;
the key is offset + position + 1. Every step is distributed and the data crosses the network
once, in the range shuffle. The range shuffle uses
``spark.sql.shuffle.partitions`` parts, which adaptive execution may merge
for small inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

_PART = "_dense_part"
_ROW = "_dense_row"


def with_dense_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    partitions: int | None = None,
    start: int = 1,
) -> DataFrame:
    """Prepend ``key`` numbering the rows start..start+N-1 in ``order_by`` order.

    Rows that tie on every ``order_by`` column get consecutive numbers in an
    unspecified order among themselves, so ``order_by`` should identify a row
    up to exact copies. The tagged rows are written once under the session's
    checkpoint folder, which keeps the numbering stable if tasks are retried.
    """
    columns = df.columns
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # of a small input into fewer partitions; merged ranges keep their order.
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    tagged = (
        ranged.sortWithinPartitions(*order_by)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ROW))
    )
    tagged = materialize(tagged, f"dense-{key}")
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_ROW).alias("_first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # Worked out here, as every later read of the keys would count the rows again.
    offsets = df.sparkSession.createDataFrame(offsets.collect(), offsets.schema)
    numbered = tagged.join(F.broadcast(offsets), _PART)
    dense = (F.col("_offset") + (F.col(_ROW) - F.col("_first")) + F.lit(start)).cast("bigint")
    return numbered.select(dense.alias(key), *columns)
