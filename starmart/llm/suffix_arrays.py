"""Removal of long byte strings that occur more than once, with sharded suffix arrays.

Candidates come from anchors: of the hashes of all substrings of three quarters
of the length, every window keeps its smallest. Equal strings of the full length
keep equal anchors at equal places, so a repeated string always repeats an
anchor, and text without a repeated anchor needs no sorting. Where the whole
surroundings of an anchor repeat, they are repeated text. Other surroundings go
to shards by anchor. Each shard sorts their suffixes by rank doubling and reads
repeated strings off the common prefixes of neighbours. Anchors too frequent for
one shard are spread over many, and their sorted strings are merged between
shards by binary search.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.session import materialize, shuffle_partitions

MIX = np.uint64(0xBF58476D1CE4E5B9)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
BLOCK = 1 << 14  # bytes hashed with one table of powers
SHARD_CONTEXTS = 2_000  # surroundings sorted at a time; an anchor with more of them is spread over shards
EIGHTHS = 8
CODE_BYTES = 8  # of the code that stands for a word

#: Characters of scripts without spaces, which count as a word each.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fff\u3001-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,40}}")


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed pseudo-random number for each byte."""
    return np.random.Generator(np.random.PCG64(20240608)).integers(1, 2**63, 256, np.uint64)


@lru_cache(maxsize=1)
def block_powers() -> tuple[np.ndarray, np.ndarray]:
    """The first BLOCK powers of an odd factor and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(BLOCK - 1, base, np.uint64))) for base in (FACTOR, INVERSE))


def leaps(base: int, count: int) -> np.ndarray:
    """Powers of ``base`` ** BLOCK, one for each of ``count`` blocks."""
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, count - 1), pow(base, BLOCK, 2**64), np.uint64)))


class StringHashes:
    """Hashes of any substrings of one text, from prefix sums.

    A power is the product of one inside a block and one for the block, so no table grows with the text.
    """

    def __init__(self, data: np.ndarray):
        blocks = len(data) // BLOCK + 1
        self.leaps = leaps(INVERSE, blocks)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        if blocks == 1:
            np.multiply(byte_values()[data], block_powers()[0][: len(data)], out=self.sums[1:])
        else:
            for block, leap in enumerate(leaps(FACTOR, blocks)):
                part = data[block * BLOCK : (block + 1) * BLOCK]
                self.sums[1 + block * BLOCK : 1 + block * BLOCK + len(part)] = byte_values()[part] * block_powers()[0][: len(part)] * leap
        np.cumsum(self.sums, out=self.sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * block_powers()[1][starts % BLOCK]
        if len(self.leaps) > 1:
            found *= self.leaps[starts // BLOCK]
        found ^= found >> np.uint64(31)
        found *= MIX
        return found ^ (found >> np.uint64(29)) ^ (ends - starts).astype(np.uint64) * MIX


def sliding(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text: start and end of their surroundings, their place in them, their hash, and the surroundings' hash.

    Every string of ``length`` bytes has one anchor, the leftmost smallest hash in it,
    at a place that depends on the string alone. The surroundings of an anchor are all
    adjacent strings that have it.
    """
    core = anchor_length(length)
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = StringHashes(data)
    starts = np.arange(len(data) - core + 1)
    own = hashes.of(starts, starts + core)
    order = (own & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    places = (sliding(order, length - core + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1) != 0)
    ends = np.append(first[1:], len(places)) - 1 + length
    return first, ends, places[first] - first, own[places[first]], hashes.of(first, ends)


def anchor_length(length: int) -> int:
    """Bytes hashed for an anchor."""
    return max(1, length * 3 // 4)


def suffix_order(laid: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Suffix array of all rows, with rows and starts flattened; equal suffixes keep the order of rows.

    Ranks by prefixes of h bytes give ranks by 2h bytes (Larsson and Sadakane);
    groups of one suffix are final and leave the sorting.
    """
    rows, width = laid.shape
    inside = np.arange(width) < lengths[:, None]
    ranks = np.where(inside, laid + np.uint8(1), 0).astype(np.uint64)  # UTF-8 has no byte 255, so 0 is free for the end
    for step in (1, 2, 4):  # eight bytes at once
        bits = np.uint64(8 * step)
        ranks[:, :-step] = (ranks[:, :-step] << bits) | ranks[:, step:]
        ranks[:, -step:] <<= bits
    flat = ranks.ravel()
    ends = np.repeat(np.arange(rows) * width + lengths, width)
    order = np.argsort(flat)
    places = np.arange(1, len(order) + 1)
    border = np.append(True, np.diff(flat[order]) != 0)
    ranked = np.maximum.accumulate(np.where(border, places, 0))
    reach = 8
    while True:
        flat = np.zeros(rows * width + width, np.int64)
        flat[order] = ranked
        open_ = np.flatnonzero(~(border & np.append(border[1:], True)))
        if reach >= width or not len(open_):
            break
        some = order[open_]
        # Past its end a suffix ranks 0 in rows of any length, or equal suffixes would lose the order of rows.
        later = np.where(some + reach < ends[some], flat[some + reach], 0)
        keys = ranked[open_] * (len(order) + 1) + later
        inner = np.argsort(keys)
        order[open_], keys = some[inner], keys[inner]
        # Ranks are places in the order, so those of finished groups stay comparable.
        border[open_] = np.diff(keys, prepend=-1) != 0
        ranked = np.maximum.accumulate(np.where(border, places, 0))
        reach *= 2
    if len(open_):
        order[open_] = order[open_][np.argsort(ranked[open_] * (len(order) + 1) + order[open_])]
    return order


def common_prefixes(laid: np.ndarray, lengths: np.ndarray, order: np.ndarray, starts: int, depth: int) -> np.ndarray:
    """Common prefix, up to ``depth``, of each suffix with the one before it in the order.

    Kasai's rule in text order, for all rows at once: a suffix shares at least one
    byte less with its neighbour than the suffix one place earlier did. Only the
    first ``starts`` suffixes of each row are measured; the others count as 0.
    """
    rows, width = laid.shape
    before = np.full(rows * width, -1, np.int64)
    before[order[1:]] = order[:-1]
    before = before.reshape(rows, width)
    padded = np.concatenate([laid.ravel(), np.zeros(1, np.uint8)])
    out = np.zeros((rows, width), np.int32)
    shared = np.zeros(rows, np.int64)
    for start in range(starts):
        other = before[:, start]
        row, place = np.divmod(np.maximum(other, 0), width)
        room = np.where(other < 0, 0, np.minimum(np.minimum(lengths - start, lengths[row] - place), depth))
        shared = np.minimum(shared, np.maximum(room, 0))
        going = np.flatnonzero(shared < room)
        while len(going):
            own = going * width + start + shared[going]
            same = padded[own] == padded[other[going] + shared[going]]
            going = going[same]
            shared[going] += 1
            going = going[shared[going] < room[going]]
        out[:, start] = shared
        shared = np.maximum(shared - 1, 0)
    return out.ravel()


def repeated_starts(contexts: list[bytes], identity: np.ndarray, length: int) -> np.ndarray:
    """Which starts of which contexts begin a string that occurs at another place too.

    ``identity`` numbers the place of each context's first byte, so that overlapping
    contexts of one text aren't taken for repetition. Returns a matrix of rows and starts.
    """
    lengths = np.array([len(c) for c in contexts], np.int64)
    width = int(lengths.max())
    starts = width - length + 1
    laid = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in contexts), np.uint8).reshape(-1, width)
    order = suffix_order(laid, lengths)
    shared = common_prefixes(laid, lengths, order, starts, length)
    row, place = np.divmod(order, width)
    full = lengths[row] - place >= length
    order, row, place = order[full], row[full], place[full]
    # Suffixes that reach the full length lie together, as equal strings are neighbours in the order.
    group = np.cumsum(shared[order] < length)
    where = identity[row] + place
    first = np.flatnonzero(np.diff(group, prepend=-1) != 0)
    several = np.minimum.reduceat(where, first) != np.maximum.reduceat(where, first)
    out = np.zeros((len(contexts), starts), bool)
    flags = several[np.searchsorted(first, np.arange(len(order)), side="right") - 1]
    out[row[flags], place[flags]] = True
    return out


def near_repeats(contexts: list[bytes], leads: np.ndarray, length: int) -> np.ndarray:
    """Contexts that share with another one nearly a whole string of ``length`` around their anchor.

    What such a string has beyond the anchor lies before and after it. Counted in
    eighths, rounded down, both parts make up at least seven of them, so one of
    eight strings is equal too. Contexts that fail here can't hold a repetition.
    """
    core = anchor_length(length)
    step = (length - core) // EIGHTHS
    ends = np.cumsum([len(c) for c in contexts])
    starts = ends - [len(c) for c in contexts]
    hashes = StringHashes(np.frombuffer(b"".join(contexts), np.uint8))
    out = np.zeros(len(contexts), bool)
    for before in range(EIGHTHS):
        first = starts + leads - before * step
        last = starts + leads + core + (EIGHTHS - 1 - before) * step
        fits = np.flatnonzero((first >= starts) & (last <= ends))
        _, group, count = np.unique(hashes.of(first[fits], last[fits]), return_inverse=True, return_counts=True)
        out[fits] |= count[group] > 1
    return out


def joined_spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Stretches covered by strings of ``length`` at the given ascending starts."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + length).tolist()))


def repeated_spans(texts: DataFrame, length: int, shard_contexts: int = SHARD_CONTEXTS, *, coder: Callable[[], Callable[[str], bytes]] = lambda: str.encode) -> DataFrame:
    """Stretches of each text (columns ``key``, ``text_hash``, ``text``) that repeated strings cover.

    ``coder`` makes what turns the texts of a batch into the bytes to search. Returns ``key``,
    ``text_hash`` and ``spans``, an array of start and end bytes that may overlap, for texts that have any.
    """
    spark = texts.sparkSession
    kind = texts.schema["key"].dataType
    key_field = ("key", to_arrow_type(kind))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, code = batch.column(0), batch.column(1), coder()
            for start in range(0, len(batch), 200):
                found = [anchors(np.frombuffer(code(text.as_py()), np.uint8), length) for text in batch.column(2)[start : start + 200]]
                rows = pa.array(np.repeat(np.arange(start, start + len(found)), [len(f[0]) for f in found]))
                columns = [np.concatenate([f[i] for f in found]) for i in range(5)]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(rows), hashes.take(rows), *(pa.array(c.astype(np.int32)) for c in columns[:3]), *(pa.array(c.view(np.int64)) for c in columns[3:])],
                    names=["key", "text_hash", "start", "end", "lead", "anchor", "around"],
                )

    key_type = f"key {kind.simpleString()}, text_hash long"
    anchored = texts.select("key", "text_hash", "text").mapInArrow(find_anchors, f"{key_type}, start int, end int, lead int, anchor long, around long")
    repeated = anchored.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    hits = materialize(anchored.join(repeated, "anchor"), "repeated-anchors")

    kinds = hits.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "text_hash", "start", "end", "lead")).alias("first"))
    kinds = materialize(kinds, "anchor-surroundings")
    whole = hits.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "key", "text_hash", "start", "end"
    )

    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    shards = F.ceil(F.col("kinds") / shard_contexts).cast("int")
    sought = kinds.join(mixed, "anchor").select("first.*", F.struct("start", "end", "lead", "anchor", F.pmod(F.xxhash64("around"), shards).cast("int").alias("shard"), shards.alias("shards")).alias("place"))
    per_text = sought.groupBy(F.col("key").alias("own_key"), F.col("text_hash").alias("own_hash")).agg(F.collect_list("place").alias("places"))

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = coder()
            for key, text_hash, text, places in zip(*(batch.column(i) for i in range(4))):
                raw = code(text.as_py())
                rows = [
                    {"key": key.as_py(), "text_hash": text_hash.as_py(), "from": p["start"], "context": raw[p["start"] : p["end"]], **p}
                    for p in places.as_py()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=context_schema)

    context_schema = pa.schema(
        [key_field, ("text_hash", pa.int64()), ("anchor", pa.int64()), ("shard", pa.int32()), ("shards", pa.int32()), ("from", pa.int32()), ("lead", pa.int32()), ("context", pa.binary())]
    )
    # A text that occurs in several equal rows needs its surroundings only once.
    wanted = texts.join(per_text, F.col("key").eqNullSafe(F.col("own_key")) & (F.col("text_hash") == F.col("own_hash"))).select("key", "text_hash", "text", "places")
    contexts = materialize(wanted.mapInArrow(cut_contexts, f"{key_type}, anchor long, shard int, shards int, `from` int, lead int, context binary"), "anchor-contexts")
    sharded = contexts.repartition(shuffle_partitions(spark), "anchor", "shard").sortWithinPartitions("anchor", "shard")

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= shard_contexts and (held[-1]["anchor"], held[-1]["shard"]) != (row["anchor"], row["shard"]):
                    yield from sorted_shard(held)
                    held = []
                held.append(row)
        if held:
            yield from sorted_shard(held)

    def sorted_shard(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        keep = near_repeats([row["context"] for row in rows], np.array([row["lead"] for row in rows]), length)
        own = [row for row, near in zip(rows, keep) if near]
        found = []
        if own:
            texts_seen: dict[tuple, int] = {}
            identity = np.array([texts_seen.setdefault((row["key"], row["text_hash"]), len(texts_seen)) << 40 | row["from"] for row in own])
            for row, flags in zip(own, repeated_starts([row["context"] for row in own], identity, length)):
                for start, end in joined_spans(np.flatnonzero(flags), length):
                    found.append({"key": row["key"], "text_hash": row["text_hash"], "start": row["from"] + start, "end": row["from"] + end})
        yield pa.RecordBatch.from_pylist(found, schema=span_schema)

    span_schema = pa.schema([key_field, ("text_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
    span_type = f"{key_type}, start int, end int"
    from_shards = sharded.mapInArrow(sort_shards, span_type)

    def sorted_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each batch, its strings sorted by hash, dealt to as many parts as the anchor has shards."""
        for batch in batches:
            rows = batch.to_pylist()
            groups: dict[tuple[int, int], list[dict]] = {}
            for row in rows:
                groups.setdefault((row["anchor"], row["shards"]), []).append(row)
            for (anchor, parts), own in groups.items():
                strings, owners, starts = [], [], []
                for at, row in enumerate(own):
                    places = np.arange(max(0, len(row["context"]) - length + 1))
                    strings.append(StringHashes(np.frombuffer(row["context"], np.uint8)).of(places, places + length))
                    owners.append(np.full(len(places), at))
                    starts.append(places + row["from"])
                strings, owners, starts = map(np.concatenate, (strings, owners, starts))
                order = np.lexsort((strings, strings % np.uint64(parts)))
                strings, owners, starts = strings[order], owners[order], starts[order]
                part_of = strings % np.uint64(parts)
                for part in np.unique(part_of).tolist():
                    inner = slice(np.searchsorted(part_of, part, "left"), np.searchsorted(part_of, part, "right"))
                    used, index = np.unique(owners[inner], return_inverse=True)
                    yield pa.RecordBatch.from_pylist(
                        [{
                            "anchor": anchor, "part": part, "strings": strings[inner].tobytes(), "owners": index.astype(np.int32).tobytes(), "starts": starts[inner].astype(np.int32).tobytes(),
                            "keys": [own[i]["key"] for i in used.tolist()], "text_hashes": [own[i]["text_hash"] for i in used.tolist()],
                        }],
                        schema=run_schema,
                    )

    def merge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (held[0]["anchor"], held[0]["part"]) != (row["anchor"], row["part"]):
                    yield merged_runs(held)
                    held = []
                held.append(row)
        if held:
            yield merged_runs(held)

    def merged_runs(runs: list[dict]) -> pa.RecordBatch:
        """Places whose string is in these sorted runs at another place too, found by binary search."""
        strings = [np.frombuffer(run["strings"], np.uint64) for run in runs]
        owners, starts = ([np.frombuffer(run[name], np.int32) for run in runs] for name in ("owners", "starts"))
        places = [np.array(run["text_hashes"], np.int64)[own].view(np.uint64) * MIX + start.astype(np.uint64) for run, own, start in zip(runs, owners, starts)]
        together, where = np.concatenate(strings), np.concatenate(places)
        order = np.lexsort((where, together))
        together, where = together[order], where[order]
        repeated = np.unique(together[1:][(together[1:] == together[:-1]) & (where[1:] != where[:-1])])
        found = []
        for run, own_strings, own, start in zip(runs, strings, owners, starts):
            at = np.searchsorted(repeated, own_strings)
            hits = np.flatnonzero(np.append(repeated, np.uint64(0))[at] == own_strings) if len(repeated) else []
            by_owner: dict[int, list[int]] = {}
            for hit in hits:
                by_owner.setdefault(int(own[hit]), []).append(int(start[hit]))
            for owner, own_starts in by_owner.items():
                for first, last in joined_spans(np.array(sorted(own_starts)), length):
                    found.append({"key": run["keys"][owner], "text_hash": run["text_hashes"][owner], "start": first, "end": last})
        return pa.RecordBatch.from_pylist(found, schema=span_schema)

    run_schema = pa.schema(
        [("anchor", pa.int64()), ("part", pa.int64()), ("strings", pa.binary()), ("owners", pa.binary()), ("starts", pa.binary()), ("keys", pa.list_(key_field[1])), ("text_hashes", pa.list_(pa.int64()))]
    )
    run_type = f"anchor long, part long, strings binary, owners binary, starts binary, keys array<{kind.simpleString()}>, text_hashes array<long>"
    runs = contexts.where("shards > 1").mapInArrow(sorted_strings, run_type)
    across = runs.repartition(shuffle_partitions(spark), "anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(merge_strings, span_type)
    spans = whole.unionByName(from_shards).unionByName(across)
    return spans.groupBy("key", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Spans as ascending stretches that don't touch, within ``size`` bytes."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], min(span["end"], size)) for span in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def with_spans(df: DataFrame, key: str, text: str, length: int, **options: Callable) -> DataFrame:
    """Each row of ``df`` as ``row``, with the ``spans`` of its text that repeated strings cover (null: none).

    ``options`` are those of :func:`repeated_spans`.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    texts = df.select(F.col(key).alias("key"), F.xxhash64(own).alias("text_hash"), own.alias("text"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(key).alias("own_key"), F.xxhash64(own).alias("own_hash"))
    spans = repeated_spans(texts, length, **options)
    return rows.join(spans, F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_hash") == F.col("text_hash")), "left").select("row", "spans")


def with_text(found: DataFrame, df: DataFrame, text: str, cut: Callable[[Column, str], Column]) -> DataFrame:
    """The rows of ``df`` out of ``found``, with their texts ``cut`` where there are spans."""
    own = F.col(f"row.`{text}`")
    # Spark would run a deterministic function twice where rows are then filtered by their text, in two workers at once.
    shortened = F.when(F.col("spans").isNull(), own).otherwise(cut.asNondeterministic()(own, "spans"))
    return found.select(*[(shortened if c == text else F.col(f"row.`{c}`")).alias(c) for c in df.columns])


def repeated_bytes(df: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text, as UTF-8 bytes, without strings of ``length`` bytes that occur elsewhere too.

    Every byte covered by such a string goes, wherever else the string starts, in the
    same text or another. One row per input row: the key, ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches removed), ``kept_sha256`` of the bytes left, and these as ``text``,
    without characters that a cut split. Null texts count as empty; texts shorter than ``length``
    stay whole. Repeated rows repeat each other. A very long text is searched and cut by one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own_key, own_text, spans in zip(*(batch.column(i) for i in range(3))):
                raw = own_text.as_py().encode()
                gone = merged(spans.as_py(), len(raw))
                edges = [0, *(edge for span in gone for edge in span), len(raw)]
                parts = [raw[start:end] for start, end in zip(edges[::2], edges[1::2])]
                digest = hashlib.sha256(b"".join(parts)).hexdigest()
                left = "".join(part.decode(errors="ignore") for part in parts)
                rows.append((own_key, len(raw), len(raw) - sum(map(len, parts)), len(gone), digest, left))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, list(zip(*rows))[1:])], schema=schema)

    kind = df.schema[key].dataType
    schema = pa.schema([(key, to_arrow_type(kind)), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())])
    found = with_spans(df.select(key, text), key, text, length)
    texts = found.select(F.col(f"row.`{key}`"), F.coalesce(F.col(f"row.`{text}`"), F.lit("")).alias("whole"), "spans")
    return texts.mapInArrow(cut, f"`{key}` {kind.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def without_repeats(df: DataFrame, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with repeated strings of ``length`` bytes cut out of its texts; all other columns and rows stay.

    Characters that a cut would split stay whole. Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for own, gone in zip(texts, spans):
            if gone is None or own is None:
                out.append(own)
                continue
            raw = own.encode()
            kept, at = [], 0
            for start, end in merged([{"start": span["start"], "end": span["end"]} for span in gone], len(raw)):
                while start < end and raw[start] & 0xC0 == 0x80:
                    start += 1
                while start < end < len(raw) and raw[end] & 0xC0 == 0x80:
                    end -= 1
                kept.append(raw[at:start])
                at = end
            out.append((b"".join(kept) + raw[at:]).decode())
        return pd.Series(out, dtype=object)

    found = with_spans(df, key, text, length)
    return with_text(found, df, text, cut)


def word_coder() -> Callable[[str], bytes]:
    """Writes texts as CODE_BYTES bytes for each word; remembers the words met so far."""
    codes: dict[str, bytes] = {}

    def code(text: str) -> bytes:
        words = WORD.findall(text)
        for word in set(words).difference(codes):
            codes[word] = base64.b64encode(hashlib.blake2b(word.encode(), digest_size=CODE_BYTES * 3 // 4).digest())
        return b"".join(map(codes.__getitem__, words))

    return code


def without_passages(df: DataFrame, most_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without passages of more than ``most_words`` words that occur elsewhere too; all other columns and rows stay.

    Every word is searched for by a code of fixed length, so that passages of short
    and of long words count alike. Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for own, gone in zip(texts, spans):
            if gone is None or own is None:
                out.append(own)
                continue
            starts = [word.start() for word in WORD.finditer(own)] + [len(own)]
            kept, at = [], 0
            for start, end in merged(list(gone), (len(starts) - 1) * CODE_BYTES):
                first, last = -(-start // CODE_BYTES), end // CODE_BYTES  # words that are covered whole
                if last - first > most_words:
                    kept.append(own[at : starts[first]])
                    at = starts[last]
            out.append("".join(kept) + own[at:])
        return pd.Series(out, dtype=object)

    return with_text(with_spans(df, key, text, (most_words + 1) * CODE_BYTES, coder=word_coder), df, text, cut)
