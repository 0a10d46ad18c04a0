"""Weighted word shingles of texts, and what all documents contribute to their weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.suffix_arrays import MIX, StringHashes

SHINGLE_WORDS = 5
WORD_BUCKETS = 1 << 16

#: Bytes as they enter word hashes: A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word of a text: what white space separates, A-Z in lower case."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = data > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return StringHashes(LOWER[data]).of(edges[::2], edges[1::2])


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.zeros(count, np.uint64)
    for at in range(size):
        out = (out ^ (out >> np.uint64(32))) * MIX + words[at : at + count]
    out *= MIX
    return out ^ (out >> np.uint64(32))


def document_frequencies(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Weight of each of WORD_BUCKETS hashed words, from how many documents have it.

    Counts cover all documents. Words share a fixed number of buckets, so the
    table never grows. Weights go from 1 (in every document) to 2 (in none).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents = np.zeros(WORD_BUCKETS + 1, np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                held[np.unique(word_hashes(value.as_py()) >> np.uint64(48)).astype(np.int64)] += 1
                documents += 1
        held[WORD_BUCKETS] = documents
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["bucket", "n"])

    counted = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(WORD_BUCKETS + 1)
    found[counted.bucket] = counted.n
    total = found[WORD_BUCKETS] + 2
    return (1 + np.log(total / (found[:WORD_BUCKETS] + 1)) / np.log(total)).astype(np.float32)


def weighted_shingles(text: str, word_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of a text and their weights.

    A shingle weighs the mean weight of its words, times one plus the logarithm of
    its count. The words' weights keep a shingle's own weight independent of how many
    copies of the text there are.
    """
    words = word_hashes(text)
    shingles = shingle_hashes(words)
    if not len(shingles):
        return shingles, np.zeros(0, np.float32)
    sums = np.concatenate([[0], np.cumsum(word_weights[(words >> np.uint64(48)).astype(np.int64)], dtype=np.float64)])
    size = min(SHINGLE_WORDS, len(words))
    means = (sums[size:] - sums[:-size]) / size
    found, first, count = np.unique(shingles, return_index=True, return_counts=True)
    return found, (means[first] * (1 + np.log(count))).astype(np.float32)
