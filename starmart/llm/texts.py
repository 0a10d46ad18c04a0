"""Helpers for operators that work through texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_CHARS = 1_000_000


def keyed_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text, with null texts read as empty."""
    return df.select(key, F.coalesce(F.col(text), F.lit("")).alias(text))


def sliced(batches: Iterator[pa.RecordBatch], column: int, chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut batches where their texts reach ``chars`` characters, so that work per slice stays small.

    Yields each slice with the texts of its ``column`` as Python values. A single
    longer text makes a slice of its own.
    """
    for batch in batches:
        start, size, held = 0, 0, []
        for at, value in enumerate(batch.column(column)):
            text = value.as_py()
            length = len(text or "")
            if held and size + length > chars:
                yield batch.slice(start, at - start), held
                start, size, held = at, 0, []
            held.append(text)
            size += length
        if held:
            yield batch.slice(start), held
