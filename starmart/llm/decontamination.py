"""Benchmark decontamination by edit distance.

A random walk reads a sequence word by word: each step notes the word it stands on, and a
hash of the step and the word decides whether to go on to the next. Walks over equal
words stay together, and after an edit they soon meet again, so the edit distance of two
sequences shows as the number of steps that differ (Chakraborty, Goldenberg and Koucky). The words
noted at a few sampled steps make a key. An item is cut into one piece more than it may have edits, so
one piece stays whole wherever they are. Walks begin at each piece and at every word of the
documents, are as long as pieces suggest, and are repeated with other hashes as often as the
wanted recall takes. Where a document shares a key with an item, the
edit distance between the item and all windows of its size around there is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.shingles import word_hashes
from starmart.llm.suffix_arrays import MIX
from starmart.llm.texts import sliced
from starmart.session import materialize

MOST_EDITS = 0.2  # of an item's words
RECALL = 0.99  # of items with as many edits as allowed, at the worst places
LONGEST_PIECE = 8  # words; of longer pieces the beginning is enough
GAP = 2 * LONGEST_PIECE  # zeros after each text, so that no walk goes on to the next
FILTER_BITS = 22
ITEMS_PER_PASS = 5_000
WORD_BITS = 12  # by which an item's words are told from others before edits are counted
CELLS = 2_000_000  # words of candidate windows looked at together


@lru_cache(maxsize=2 * LONGEST_PIECE)
def walks_for(piece: int, steps: int, recall: float = RECALL) -> list[tuple[list[int], np.ndarray]]:
    """Sampled steps and hash factors of each walk that pieces of this length need.

    A walk of at most as many steps as there are words stays on them, a longer one mostly does. The chance of that
    gives the number of walks of which one does with probability ``recall``.
    """
    stays = sum(comb(steps - 1, moves) for moves in range(piece)) / 2 ** (steps - 1)
    count = 1 if stays == 1 else ceil(log(1 - recall) / log(1 - stays))
    random = np.random.Generator(np.random.PCG64(20240611 + 64 * piece + steps))
    walks = []
    for _ in range(count):
        between = random.choice(np.arange(1, steps - 1), max(0, steps - 2 - piece // 4), replace=False) if steps > 2 else []
        walks.append((sorted({0, steps - 1, *map(int, between)}), random.integers(1, 2**63, steps, np.uint64) * np.uint64(2) + np.uint64(1)))
    return walks


def walk_keys(words: np.ndarray, piece: int, steps: int) -> Iterator[np.ndarray]:
    """For each walk, the keys of all its starts in ``words``, which end with GAP zeros."""
    starts = np.arange(len(words) - GAP)
    for number, (sampled, factors) in enumerate(walks_for(piece, steps)):
        at, keys = starts.copy(), np.full(len(starts), piece * 64 + number, np.uint64)
        for step, factor in enumerate(factors):
            under = words[at]
            if step in sampled:
                keys = (keys ^ (keys >> np.uint64(29))) * MIX + under
            at += ((under * factor) >> np.uint64(63)).view(np.int64)
        yield keys ^ (keys >> np.uint64(32))


class ItemWalks:
    """The keys of all items' walks by the length of their pieces, and the search for texts that share them."""

    def __init__(self, items: list[np.ndarray], most_edits: float):
        self.sizes = np.array([len(item) for item in items], np.int64)
        self.most = (most_edits * self.sizes).astype(np.int64)
        self.has = np.zeros((len(items), 1 << WORD_BITS), bool)
        for number, item in enumerate(items):
            self.has[number, (item >> np.uint64(64 - WORD_BITS)).view(np.int64)] = True
        found: dict[tuple[int, int, int], list[tuple[np.ndarray, ...]]] = {}
        for number, (item, most) in enumerate(zip(items, self.most.tolist())):
            starts = np.array([len(item) * n // (most + 1) for n in range(most + 1)])
            size = min(len(item) // (most + 1), LONGEST_PIECE)
            steps = size + size // 2 if most else size  # short items without edits are found for certain
            for walk, keys in enumerate(walk_keys(np.append(item, np.zeros(GAP, np.uint64)), size, steps)):
                found.setdefault((size, steps, walk), []).append((keys[starts], np.full(len(starts), number), starts))
        self.tables = {}
        for own, parts in found.items():
            keys, numbers, starts = map(np.concatenate, zip(*parts))
            order = np.argsort(keys)
            marked = np.zeros(1 << FILTER_BITS, bool)
            marked[(keys >> np.uint64(64 - FILTER_BITS)).view(np.int64)] = True
            self.tables[own] = keys[order], numbers[order], starts[order], marked

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where walks share keys: the item, the place, and where the item would begin if nothing before were changed."""
        found = [np.zeros((3, 0), np.int64)]
        for size, steps in sorted({own[:2] for own in self.tables}):
            for walk, own in enumerate(walk_keys(words, size, steps)):
                keys, numbers, starts, marked = self.tables[size, steps, walk]
                some = np.flatnonzero(marked[(own >> np.uint64(64 - FILTER_BITS)).view(np.int64)])
                first, end = np.searchsorted(keys, own[some], "left"), np.searchsorted(keys, own[some], "right")
                count = end - first
                index = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
                place = np.repeat(some, count)
                found.append(np.stack([numbers[index], place, place - starts[index]]))
        items, places, begins = np.concatenate(found, axis=1)
        return items, places, begins

    def plausible(self, words: np.ndarray, numbers: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Which candidates have enough of the item's words around them to be within its edits.

        A window within ``most`` edits shares all but ``most`` of the item's words, so no match is lost.
        """
        short = (words >> np.uint64(64 - WORD_BITS)).view(np.int64)
        first = np.maximum(begins - self.most[numbers], 0)
        count = np.maximum(np.minimum(begins + self.sizes[numbers] + self.most[numbers], len(words)) - first, 1)
        ends, out, start = np.cumsum(count), np.zeros(len(numbers), bool), 0
        while start < len(numbers):
            done = ends[start] - count[start]
            stop = max(start + 1, int(np.searchsorted(ends, done + CELLS, "right")))
            own, offsets = count[start:stop], ends[start:stop] - count[start:stop] - done
            at = np.arange(own.sum()) + np.repeat(first[start:stop] - offsets, own)
            shared = np.add.reduceat(self.has[np.repeat(numbers[start:stop], own), short[at]].astype(np.int32), offsets)
            out[start:stop] = shared >= (self.sizes - self.most)[numbers[start:stop]]
            start = stop
        return out


def window_edits(item: list[int], words: list[int]) -> list[int]:
    """For each start in ``words``, the edit distance between the item and the best-fitting window from there.

    Columns of the distance table are kept as bits of their differences (Myers), from
    the last word to the first, so a window may end anywhere.
    """
    size = len(item)
    whole, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = {}
    for at, word in enumerate(reversed(item)):
        where[word] = where.get(word, 0) | 1 << at
    more, less, edits, out = whole, 0, size, []
    for word in reversed(words):
        same = where.get(word, 0)
        down = same | less
        across = (((same & more) + more) ^ more) | same
        rises, falls = less | whole & ~(across | more), more & across
        edits += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & whole, falls << 1 & whole
        more, less = falls | whole & ~(down | rises), rises & down
        out.append(edits)
    return out[::-1]


def matches_in(words: np.ndarray, ends: np.ndarray, items: list[np.ndarray], walks: ItemWalks) -> Iterator[tuple[int, int, int, int]]:
    """Document, item, fewest edits and number of matching windows, for documents that end at ``ends`` in ``words`` with GAP zeros each."""
    numbers, places, begins = walks.places(words)
    likely = walks.plausible(words, numbers, begins)
    numbers, places, begins = numbers[likely], places[likely], begins[likely]
    documents = np.searchsorted(ends, places, "right")
    order = np.lexsort((begins, numbers, documents))
    numbers, documents, begins = numbers[order], documents[order], begins[order]
    most = walks.most[numbers]
    # Starts up to as many words away as there may be edits are tried; stretches of them that overlap are tried together.
    new = np.flatnonzero((np.diff(numbers, prepend=-1) != 0) | (np.diff(documents, prepend=-1) != 0) | (np.diff(begins, prepend=0) > 2 * most))
    last = np.append(new[1:], len(numbers))[: len(new)] - 1
    borders = np.append(0, ends)
    for number, document, limit, first, final in zip(*(a.tolist() for a in (numbers[new], documents[new], most[new], begins[new], begins[last]))):
        start, end = max(first - limit, int(borders[document])), int(borders[document + 1]) - GAP
        item = items[number]
        stop = min(final + limit + 1, end)
        edits = window_edits(item.tolist(), words[start : min(stop + len(item) + limit, end)].tolist())[: max(0, stop - start)]
        near = [n for n in edits if n <= limit]
        if near:
            yield document, number, min(near), len(near)


def benchmark_matches(df: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, whole or with few words changed.

    One row per document and item: both keys, ``edits`` (words inserted, left out or
    replaced in the best window, at most ``most_edits`` of the item's words) and
    ``windows``, the number of places from which a window matches so. Items without
    edits are always found, those with as many as allowed with probability RECALL at least. Documents without a match have no row. Null and empty
    texts match nothing. Items are searched for in passes of ITEMS_PER_PASS, each done before the next is
    read, so the part of the benchmark that the driver and tasks hold is bounded. A very long text is read by one task.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null").dropDuplicates()
    fields = [(key, to_arrow_type(df.schema[key].dataType)), (item_key, to_arrow_type(benchmark.schema[item_key].dataType)), ("edits", pa.int32()), ("windows", pa.int64())]
    schema = pa.schema(fields)
    columns = f"`{key}` {df.schema[key].dataType.simpleString()}, `{item_key}` {benchmark.schema[item_key].dataType.simpleString()}, edits int, windows long"
    texts = df.select(key, F.coalesce(text, F.lit("")).alias(text))

    def search(names: list, words_of: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            walks = ItemWalks(words_of, most_edits)
            for batch, own_texts in sliced(batches, 1):
                words = [np.append(word_hashes(own), np.zeros(GAP, np.uint64)) for own in own_texts]
                matches = matches_in(np.concatenate(words), np.cumsum([len(w) for w in words]), words_of, walks)
                found = [{key: batch.column(0)[document].as_py(), item_key: names[item], "edits": edits, "windows": windows} for document, item, edits, windows in matches]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

        return run

    matches, held = None, []

    def add_pass() -> None:
        nonlocal matches, held
        own = texts.mapInArrow(search([name for name, _ in held], [words for _, words in held]), columns)
        matches, held = own if matches is None else matches.unionByName(own), []

    for row in items.toLocalIterator():
        words = word_hashes(row.text)
        if len(words):
            held.append((row.item, words))
        if len(held) == ITEMS_PER_PASS:
            add_pass()
            matches = materialize(matches, "benchmark-matches")
    if held or matches is None:
        add_pass()
    return matches.groupBy(key, item_key).agg(F.min("edits").alias("edits"), F.sum("windows").alias("windows"))
