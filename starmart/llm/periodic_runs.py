"""Stretches of text that repeat with a period, found by string synchronising sets.

At each dyadic scale t a position is selected if, among the t + 1 word strings of length t
that begin at it and after it, the least hash is at the first or the last. That depends on
the next 2t words only, so equal contexts are selected alike. Inside a run of period q,
t <= q < 2t, each window of t positions has a selected one, and the next selected position
with the same context lies exactly q words on: such pairs propose the periods. Small periods
are read off directly; positions inside these highly periodic regions are left out of the
sets, which keeps the sets sparse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import keyed_texts, sliced

LEAST_WORDS = 6
LEAST_PERIODS = 4
SMALL = 7  # periods up to this are read off directly
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
LAST = np.uint64(2**64 - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def equal_stretches(words: np.ndarray, period: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of all maximal stretches of at least ``least`` words with ``period``."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(same))
    begin, end = edges[::2], edges[1::2] + period
    long = end - begin >= least
    return begin[long], end[long]


def reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How far positions from ``at`` on, in direction ``step``, equal those ``period`` later."""
    done, size = 0, 64
    while True:
        if step > 0:
            room = min(size, len(words) - period - at - done)
            begin = at + done
        else:
            room = min(size, at - done + 1)
            begin = at - done - room + 1
        if room <= 0:
            return done
        differ = words[begin : begin + room] != words[begin + period : begin + period + room]
        if differ.any():
            return done + int(np.argmax(differ if step > 0 else differ[::-1]))
        done += room
        size *= 2


def synchronising_set(hashes: np.ndarray, scale: int, regions: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Selected positions, from the hash of the ``scale`` words at each position.

    Strings inside ``regions`` (begin, end, period) whose period is at most a third of the scale don't compete.
    """
    inside = np.zeros(len(hashes) + 1, np.int32)
    for begin, end, period in regions:
        if period <= scale // 3:
            fits = end - begin >= scale
            np.add.at(inside, begin[fits], 1)
            np.add.at(inside, end[fits] - scale + 1, -1)
    values = np.where(np.cumsum(inside[:-1]) > 0, LAST, hashes)
    least, width = values, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = values[:-scale], values[scale:]
    least = np.minimum(least[: len(last)], last)
    return np.flatnonzero(((least == first) | (least == last)) & (least != LAST))


def find_runs(words: np.ndarray, longest: int, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows (begin, end, period) of all runs in a sequence of word numbers, sorted.

    A run has at least ``least_words`` words and LEAST_PERIODS periods, its period is its smallest one, and
    no neighbouring word extends it. ``longest`` bounds the length of a run.
    """
    found, regions = [], []
    for period in range(1, min(SMALL, len(words) - 1) + 1):
        begin, end = equal_stretches(words, period, max(least_words, 3 * period))
        regions.append((begin, end, period))
        full = end - begin >= LEAST_PERIODS * period
        found.append(np.stack([begin[full], end[full], np.full(full.sum(), period)], 1))
    hashes, scale = mixed(words.astype(np.uint64) + FACTOR), 1
    while LEAST_PERIODS * scale <= longest and len(hashes) > scale:
        contexts = mixed(hashes[:-scale] * FACTOR + hashes[scale:])
        if scale > SMALL:
            found.append(runs_at_scale(words, hashes, contexts, scale, regions, least_words))
        hashes, scale = contexts, 2 * scale
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort(runs.T[::-1])]
    again = np.zeros(len(runs), bool)  # the same stretch with a multiple of its period
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_at_scale(words: np.ndarray, hashes: np.ndarray, contexts: np.ndarray, scale: int, regions: list, least_words: int) -> np.ndarray:
    """Runs with periods from ``scale`` to twice that, proposed by selected positions with equal contexts."""
    chosen = synchronising_set(hashes, scale, regions)
    chosen = chosen[chosen < len(contexts)]
    order = np.argsort(contexts[chosen], kind="stable")
    places, keys = chosen[order], contexts[chosen[order]]
    apart = np.diff(places)
    proposed = (keys[1:] == keys[:-1]) & (apart >= scale) & (apart < 2 * scale)
    at, period = places[:-1][proposed], apart[proposed]
    out, known, covered = [], 0, 0
    for place, step in sorted(zip(at.tolist(), period.tolist()), key=lambda pair: pair[::-1]):
        if step == known and place < covered:
            continue
        ahead = reach(words, place, step, 1)
        behind = reach(words, place - 1, step, -1)
        known, covered = step, place + ahead
        begin, end = place - behind, covered + step
        if ahead and end - begin >= max(least_words, LEAST_PERIODS * step):
            out.append((begin, end, step))
    return np.array(out, np.int64).reshape(-1, 3)


def numbered_words(texts: list[str]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Words of each text, one number for each different word over all texts, and where texts begin.

    A number that occurs once stands after each text, so that no run crosses a border.
    """
    split = [text.encode().split() for text in texts]
    starts = np.concatenate([[0], np.cumsum([len(words) + 1 for words in split])])
    numbers, known = np.empty(starts[-1], np.int64), {}
    for words, start in zip(split, starts.tolist()):
        numbers[start : start + len(words)] = np.fromiter(map(known.setdefault, words, range(start, start + len(words))), np.int64, len(words))
        numbers[start + len(words)] = start + len(words)
    return split, numbers, starts


COLLAPSED = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of each text, and the text with each run cut to its first period.

    Words are what ASCII white space separates; ``start`` counts them from 0. Returns ``key``,
    ``runs`` by start and period, and ``collapsed``, the words left joined by one space. Null
    and empty texts have no runs and collapse to an empty text. Each row is judged alone, so
    repeated rows and keys stay. A task holds one slice of texts at a time, or one longer text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, 1):
            split, numbers, starts = numbered_words(texts)
            runs = find_runs(numbers, int(np.diff(starts).max()) - 1)
            begin, end, period = runs.T
            change = np.zeros(len(numbers) + 1, np.int32)
            np.add.at(change, begin + period, 1)
            np.add.at(change, end, -1)
            dropped = np.cumsum(change[:-1]) > 0
            owner = np.searchsorted(starts, begin, "right") - 1
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
            kept = []
            for words, start, some in zip(split, starts.tolist(), np.diff(offsets).tolist()):
                if some:
                    words = [words[i] for i in np.flatnonzero(~dropped[start : start + len(words)]).tolist()]
                kept.append(b" ".join(words).decode())
            items = pa.StructArray.from_arrays([pa.array(begin - starts[owner]), pa.array(end - begin), pa.array(period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(kept, pa.string())], names=[key, "runs", "collapsed"])

    return keyed_texts(df, key, text).mapInArrow(find, f"`{key}` {df.schema[key].dataType.simpleString()}, {COLLAPSED}")


def run_report(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs of each text, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period; without runs its columns are null.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapsed.select(key, "runs", "collapsed", top.alias("top"))
    length, period = F.col("top.length"), -F.col("top.less")
    return rows.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
