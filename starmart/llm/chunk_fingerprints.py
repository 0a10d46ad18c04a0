"""Document fingerprints from content-defined chunks.

A gear hash over a short sliding window of bytes picks chunk borders by content,
so an edit moves only the borders beside it. Chunk sizes are normalised: the
condition for a border is strict before the usual size and loose after it. A
fingerprint is the set of chunk digests with their lengths; how much of one
text another contains is the shared length over the text's own length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.texts import keyed_texts

WINDOW_STEPS = 4  # doubling steps of the gear window: 16 bytes
SHORTEST, USUAL, LONGEST = 16, 32, 128
STRICT_BITS, LOOSE_BITS = 6, 3
DIGEST_BYTES = 6
ROWS_PER_RANGE = 1_500
MOST_RANGES = 20_000


@lru_cache(maxsize=1)
def byte_values() -> tuple[np.ndarray, np.ndarray]:
    """Fixed pseudo-random numbers for each byte: for the gear hash and for digests."""
    drawn = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 512, np.uint64)
    return (drawn[:256] >> np.uint64(31)).astype(np.uint32), drawn[256:]


@lru_cache(maxsize=1)
def offset_factors(length: int) -> np.ndarray:
    """Powers of an odd factor, by which a byte's place in its chunk enters the digest."""
    return np.cumprod(np.full(length, 0x9E3779B97F4A7C15, np.uint64))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """End of each content-defined chunk of ``data`` (bytes)."""
    size = len(data)
    gear = byte_values()[0][data]
    for step in range(WINDOW_STEPS):
        reach = 1 << step
        gear[reach:] += gear[:-reach] << np.uint32(reach)
    gear >>= np.uint32(16 - STRICT_BITS)
    places = np.arange(1, size + 1, dtype=np.int32)

    def following(bits: int) -> np.ndarray:
        """For each place, the first border at or after it under a condition of ``bits`` bits."""
        borders = np.where(gear & np.uint32((1 << bits) - 1) == 0, places, np.int32(size))
        return np.minimum.accumulate(borders[::-1])[::-1]

    strict, loose = following(STRICT_BITS), following(LOOSE_BITS)
    ends, at = [], 0
    strict_at, loose_at = memoryview(np.ascontiguousarray(strict)), memoryview(np.ascontiguousarray(loose))
    while size - at > SHORTEST:
        end = strict_at[at + SHORTEST - 1]
        if end > at + USUAL:
            end = min(loose_at[at + USUAL - 1], at + LONGEST) if size - at >= USUAL else size
        ends.append(end)
        at = end
    if at < size:
        ends.append(size)
    return np.array(ends, np.int64)


def fingerprint(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted chunk digests of a text's bytes and the total length of the chunks behind each."""
    if not raw:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.frombuffer(raw, np.uint8)
    ends = chunk_ends(data)
    lengths = np.diff(ends, prepend=0)
    factors = offset_factors(LONGEST)
    within = np.arange(len(data)) - np.repeat(ends - lengths, lengths)
    sums = np.add.reduceat(byte_values()[1][data] * factors[within], ends - lengths)
    sums ^= sums >> np.uint64(29)
    sums *= np.uint64(0xBF58476D1CE4E5B9)
    digests = sums >> np.uint64(64 - 8 * DIGEST_BYTES)
    order = np.argsort(digests, kind="stable")
    digests, lengths = digests[order], lengths[order]
    first = np.flatnonzero(np.diff(digests, prepend=digests[0] ^ np.uint64(1)) != 0)
    return digests[first], np.add.reduceat(lengths, first)


def contained(own: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Share of the first text, by length, whose chunks the second one has too; 1.0 for two empty texts."""
    if not len(own[0]) or not len(other[0]):
        return float(len(own[0]) == len(other[0]))
    at = np.minimum(np.searchsorted(other[0], own[0]), len(other[0]) - 1)
    shared = np.minimum(own[1], other[1][at])[other[0][at] == own[0]]
    return float(shared.sum() / own[1].sum())


def written(print_: tuple[np.ndarray, np.ndarray]) -> str:
    """A fingerprint as text: base64 of all digests (6 bytes each), a dot, base64 of their lengths (4 bytes each, without leading zeros where all fit one byte)."""
    digests, lengths = print_
    packed = digests.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGEST_BYTES :].tobytes()
    width = "u1" if not len(lengths) or lengths.max() < 256 else "<u4"
    return base64.b64encode(packed).decode() + "." + base64.b64encode(lengths.astype(width).tobytes()).decode()


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of the following text."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def in_ranges(texts: DataFrame, key: str, text: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Deal rows to partitions of descending keys, each ending with a copy of the row that follows it.

    The range limits are keys that occur, so the first row of each range is known
    without another pass: it is copied to the end of the range before, and the
    first row of all to the end of the last range. ``is_copy`` marks the copies.
    """
    lowest = F.lit(-(2**63)).cast("long")
    numbered = texts.withColumn("order_key", F.coalesce(F.col(key).cast("long"), lowest))
    rows, top = numbered.agg(F.count(F.lit(1)), F.max("order_key")).first()
    if not rows:
        return numbered.withColumn("is_copy", F.lit(False))
    ranges = max(1, min(MOST_RANGES, rows // rows_per_range))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = numbered.agg(F.percentile_approx("order_key", shares, max(10_000, 10 * ranges))).first()[0]
    cuts = sorted({cut for cut in cuts if cut < top and ranges > 1} | {top})
    limits = F.array(*map(F.lit, cuts)) if len(cuts) < 100 else F.from_json(F.lit(str(cuts)), "array<bigint>")
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))))
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(limits, at + step - 1) < F.col("order_key"), step).otherwise(0))
    placed = numbered.withColumn("place", below)
    before = F.when(F.col("place") == len(cuts) - 1, 0).otherwise(F.col("place") + 1)
    own = F.struct(F.col("place").alias("place"), F.lit(False).alias("is_copy"))
    copy = F.struct(before.alias("place"), F.lit(True).alias("is_copy"))
    is_first = F.get(limits, F.col("place")) == F.col("order_key")
    dealt = placed.withColumn("at", F.explode(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))))
    return (
        dealt.select(key, text, "order_key", "at.place", "at.is_copy")
        .repartitionById(len(cuts), F.col("place"))
        .sortWithinPartitions("is_copy", F.desc("order_key"), F.xxhash64(text))
    )


def fingerprint_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare with the next document.

    The edited text ends with the beginning of the next document by descending key
    (after the last comes the first) in place of its own last third. One row per
    input row: the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the share of the text that the edited text
    (``near_edited``) and the next document (``near_next``) contain.

    Null texts count as empty; two empty texts are alike (1.0), an empty and a full
    one are not (0.0). Rows with equal keys follow each other by a hash of their
    text; null keys come last. A single document follows itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for own_key, own_text, is_copy in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))):
                if held and held[3]:
                    break
                now = own_key, own_text, fingerprint(own_text.encode()), is_copy
                if held:
                    rows.append(compared(held, now))
                held = now
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def compared(own: tuple, following: tuple) -> dict:
        changed = edited(own[1], following[1]).encode()
        changed_print = fingerprint(changed)
        return {
            key: own[0],
            "n_chars": len(own[1]),
            "edited_sha256": hashlib.sha256(changed).hexdigest(),
            "fingerprint": written(own[2]),
            "edited_fingerprint": written(changed_print),
            "near_edited": contained(own[2], changed_print),
            "near_next": contained(own[2], following[2]),
        }

    texts = keyed_texts(df, key, text)
    kind = texts.schema[key].dataType
    schema = pa.schema(
        [(key, to_arrow_type(kind)), ("n_chars", pa.int64())]
        + [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [(name, pa.float64()) for name in ("near_edited", "near_next")]
    )
    columns = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_ranges(texts, key, text).select(key, text, "is_copy").mapInArrow(run, f"`{key}` {kind.simpleString()}, {columns}")
