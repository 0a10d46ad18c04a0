"""Token counts at every prefix of a text, by dynamic programming over prefixes.

The byte-pair encoding of a prefix ends in exactly one token: the one that
stays whole beside the last token of the shorter prefix before it. So the
number of tokens at each prefix follows from one earlier prefix, and a text's
counts answer where to truncate it and whether it fits a budget without
encoding anything again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starmart.llm.texts import keyed_texts, sliced
from starmart.llm.vocabulary import SPLIT_PATTERN

KNOWN_PREFIXES = 1_500_000
KNOWN_PAIRS = 1_000_000
LONG_PIECE = 64
FOREVER = 1 << 60


class PrefixCounter:
    """Exact token counts at prefixes for one vocabulary of ordered merges."""

    def __init__(self, merges: tuple[tuple[bytes, bytes], ...], special: tuple[str, ...] = ()):
        self.ids = {bytes([b]): b for b in range(256)}
        self.born = [-1] * 256
        self.halves: list[tuple[int, int] | None] = [None] * 256
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = self.ids[left], self.ids[right]
            self.merged.setdefault(pair, rank)
            if left + right not in self.ids:
                self.ids[left + right] = len(self.born)
                self.born.append(rank)
                self.halves.append(pair)
        self.longest = max(map(len, self.ids))
        self.edges: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        self.whole: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, tuple[int, int]] = {b"": (0, -1)}
        self.units: dict[str, int] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.unit = regex.compile(r"\s*\S+|\s+").findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.specials = frozenset(special)

    def edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """Tokens that stand at one edge of ``token`` while it is built: (token, from rank, to rank)."""
        if (token, side) not in self.edges:
            found, end, at = [], FOREVER, token
            while True:
                found.append((at, self.born[at], end))
                if self.halves[at] is None:
                    break
                end, at = self.born[at], self.halves[at][side]
            self.edges[token, side] = found
        return self.edges[token, side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge reaches across the border of two adjacent tokens while they are built."""
        known = self.whole.get((left, right))
        if known is None:
            if len(self.whole) >= KNOWN_PAIRS:
                self.whole.clear()
            known = True
            for a, a_from, a_to in self.edge(left, 1):
                for b, b_from, b_to in self.edge(right, 0):
                    rank = self.merged.get((a, b))
                    if rank is not None:
                        at = max(rank, a_from, b_from)
                        if at < a_to and at <= b_to:
                            known = False
                            break
                if not known:
                    break
            self.whole[left, right] = known
        return known

    def last_token(self, piece: bytes, end: int, before) -> tuple[int, int]:
        """Count and last token of ``piece[:end]``, given those of shorter prefixes by their length."""
        for start in range(max(0, end - self.longest), end):
            token = self.ids.get(piece[start:end])
            if token is not None:
                count, last = before(start)
                if last < 0 or self.stay_apart(last, token):
                    return count + 1, token
        raise ValueError("the vocabulary lacks single bytes")

    def piece_count(self, piece: bytes) -> int:
        """Tokens of one piece of the split pattern."""
        if len(piece) > LONG_PIECE:
            table = [(0, -1)]
            for end in range(1, len(piece) + 1):
                table.append(self.last_token(piece, end, table.__getitem__))
            return table[-1][0]
        known, done = self.prefixes, len(piece)
        while piece[:done] not in known:
            done -= 1
        for end in range(done + 1, len(piece) + 1):
            known[piece[:end]] = self.last_token(piece, end, lambda start: known[piece[:start]])
        return known[piece][0]

    def unit_count(self, unit: str) -> int:
        """Tokens of one run of white space with the word after it; no token reaches from a word into later white space."""
        found = self.units.get(unit)
        if found is None:
            if len(self.prefixes) > KNOWN_PREFIXES:
                self.prefixes = {b"": (0, -1)}
                self.units = {}
            found = 1 if unit in self.specials else sum(self.piece_count(piece.encode()) for piece in self.split(unit))
            if len(unit) <= LONG_PIECE:
                self.units[unit] = found
        return found

    def cut(self, text: str) -> list[str]:
        """The units of a text; special strings are units of their own."""
        if self.special is None or not self.special.search(text):
            return self.unit(text)
        return [unit for part in self.special.split(text) for unit in ([part] if part in self.specials else self.unit(part))]

    def table(self, text: str) -> PrefixTable:
        """Counts of all prefixes of ``text``."""
        units = self.cut(text)
        return PrefixTable(self, units, list(accumulate(map(self.unit_count, units), initial=0)))


class PrefixTable:
    """Token counts at the prefixes of one text.

    Counts at unit borders are stored; those inside a unit are looked up among
    the prefixes of its pieces, which the counter keeps.
    """

    def __init__(self, counter: PrefixCounter, units: list[str], counts: list[int]):
        self.counter, self.units, self.counts = counter, units, counts
        self._ends: list[int] | None = None

    @property
    def total(self) -> int:
        return self.counts[-1]

    @property
    def ends(self) -> list[int]:
        """Code points before each unit border."""
        if self._ends is None:
            self._ends = list(accumulate(map(len, self.units), initial=0))
        return self._ends

    def tokens_at(self, chars: int) -> int:
        """Exact token count of the first ``chars`` code points."""
        at = bisect_right(self.ends, chars) - 1
        if at >= len(self.units):
            return self.total
        part = self.units[at][: chars - self.ends[at]]
        return self.counts[at] + sum(self.counter.piece_count(piece.encode()) for piece in self.counter.split(part))

    def fits(self, limit: int) -> int:
        """Code points of the longest prefix, ending at a unit border, with at most ``limit`` tokens."""
        at = bisect_right(self.counts, limit) - 1
        return self.ends[at] if at < len(self.units) else self.ends[-1]


@lru_cache(maxsize=2)
def counter(merges: tuple[tuple[bytes, bytes], ...], special: tuple[str, ...]) -> PrefixCounter:
    """One counter per worker process and vocabulary."""
    return PrefixCounter(merges, special)


def count_tokens(df: DataFrame, merges: list[tuple[bytes, bytes]], special: list[str], limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts of every text, and where a budget of ``limit`` tokens cuts it.

    One row per input row: the key, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    and ``fits_chars``, the code points of the longest prefix of whole words within
    the limit. Special strings inside texts count as one token. Null texts count as
    empty: no tokens. Repeated rows and null keys stay.
    """
    vocabulary = tuple(merges), tuple(special)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(*vocabulary)
        for batch, texts in sliced(batches, 1):
            tables = [own.table(text) for text in texts]
            totals = [table.total for table in tables]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array([total > limit for total in totals], pa.bool_()),
                    pa.array([table.fits(limit) if table.total > limit else len(text) for table, text in zip(tables, texts)], pa.int64()),
                ],
                names=[key, "n_bytes", "n_tokens", "over_limit", "fits_chars"],
            )

    texts = keyed_texts(df, key, text)
    kind = texts.schema[key].dataType.simpleString()
    return texts.mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fits_chars long")
