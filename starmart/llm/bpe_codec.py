"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are split by the vocabulary's pattern. New pieces are laid out as padded
matrices of byte tokens, one matrix per length class. In each round every row
merges its leftmost pair of lowest rank; rows without a pair left are done and
leave the matrix. Ranks of pairs come from a hash table in numpy arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from starmart.llm.texts import keyed_texts, sliced
from starmart.llm.vocabulary import SPLIT_PATTERN

NO_PAIR = np.int32(2**31 - 1)
WIDTHS = (4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 128, 256)
CACHED_PIECES = 250_000
MATRIX_CELLS = 1_000_000


class PairTable:
    """Rank of the token that two adjacent tokens make, in an open-addressed hash table."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        found = [
            (ids[token[:cut]] << 32 | ids[token[cut:]], rank)
            for rank, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        ]
        keys = np.array([k for k, _ in found], np.uint64)
        ranks = np.array([r for _, r in found], np.int32)
        self.bits = max(4, int(4 * len(keys) + 1).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == np.uint64(2**64 - 1)
            _, first = np.unique(slots, return_index=True)
            put = first[free[first]]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, ranks, slots = keys[left], ranks[left], (slots[left] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, NO_PAIR where they make no token; negative tokens are padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        slots = self._slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((held != keys) & (held != np.uint64(2**64 - 1)))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != np.uint64(2**64 - 1))]
        return out


class Codec:
    """Encoder and decoder for one vocabulary, with the pieces met so far kept ready."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str):
        self.tokens = list(tokens)
        self.pairs = PairTable(self.tokens)
        self.split = regex.compile(pattern).findall
        ids = {token: rank for rank, token in enumerate(self.tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit little-endian arrays."""
        pieces = [self.split(text) for text in texts]
        new = set().union(*pieces)
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = {piece: self.known[piece] for piece in new & self.known.keys()}
        self.learn(list(new - self.known.keys()))
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, own)), "<u4") for own in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces by length class and keep their ids."""
        raw = [piece.encode() for piece in pieces]
        lengths = np.array([len(r) for r in raw], np.int64)
        classes = np.searchsorted(WIDTHS, lengths)
        for width_class in np.unique(classes).tolist():
            at = np.flatnonzero(classes == width_class)
            if width_class == len(WIDTHS):
                for i in at.tolist():
                    self.known[pieces[i]] = self.merge_long(raw[i]).astype("<u4").tobytes()
                continue
            width = WIDTHS[width_class]
            step = MATRIX_CELLS // width
            for start in range(0, len(at), step):
                some = at[start : start + step].tolist()
                laid = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in some), np.uint8).reshape(-1, width)
                ids, counts = self.merge_rows(laid, lengths[some])
                flat = ids.astype("<u4").tobytes()
                ends = (np.arange(len(some)) * width + counts) * 4
                for row, (i, end) in enumerate(zip(some, ends.tolist())):
                    self.known[pieces[i]] = flat[row * width * 4 : end]

    def merge_rows(self, laid: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each padded row of bytes, left-aligned, and how many there are."""
        width = laid.shape[1]
        columns = np.arange(width, dtype=np.int32)
        ids = np.where(columns < lengths[:, None], self.byte_ids[laid], np.int32(-1))
        out, counts = ids.copy(), lengths.copy()
        rows = np.arange(len(ids))
        ranks = np.full(ids.shape, NO_PAIR, np.int32)
        inner = ids[:, 1:] >= 0
        ranks[:, :-1][inner] = self.pairs.lookup(ids[:, :-1][inner], ids[:, 1:][inner])
        while len(rows):
            best = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), best]
            going = merged != NO_PAIR
            if not going.all():
                out[rows[~going], : ids.shape[1]] = ids[~going]
                ids, ranks, rows, best, merged = ids[going], ranks[going], rows[going], best[going], merged[going]
                if not len(rows):
                    break
            at = np.arange(len(rows))
            later = columns[None, : ids.shape[1] - 1] > best[:, None]
            ids = np.concatenate([np.where(later, ids[:, 1:], ids[:, :-1]), np.full((len(rows), 1), -1, np.int32)], axis=1)
            ranks = np.concatenate([np.where(later, ranks[:, 1:], ranks[:, :-1]), np.full((len(rows), 1), NO_PAIR, np.int32)], axis=1)
            ids[at, best] = merged
            counts[rows] -= 1
            for left in (best - 1, best):
                some = np.flatnonzero((left >= 0) & (left + 1 < ids.shape[1]))
                some = some[ids[some, left[some] + 1] >= 0]
                ranks[some, left[some]] = self.pairs.lookup(ids[some, left[some]], ids[some, left[some] + 1])
            last = np.flatnonzero(best + 1 >= counts[rows])
            ranks[last, best[last]] = NO_PAIR
        return out, counts

    def merge_long(self, raw: bytes) -> np.ndarray:
        """Ids of one very long piece: each round merges all places of its lowest pair, left to right."""
        ids = self.byte_ids[np.frombuffer(raw, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.lookup(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == NO_PAIR:
                break
            at = np.flatnonzero(ranks == lowest)
            run = np.concatenate([[True], np.diff(at) != 1])
            start = np.maximum.accumulate(np.where(run, at, 0))
            at = at[(at - start) % 2 == 0]
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
        return ids


@lru_cache(maxsize=2)
def codec(tokens: tuple[bytes, ...], pattern: str) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(tokens, pattern)


def encode_digests(df: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row per input row: the key, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded
    bytes). Null texts count as empty: no tokens. Repeated rows and null keys stay.
    """
    vocabulary = tuple(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary, pattern)
        for batch, texts in sliced(batches, 1):
            found = own.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(ids) for ids in found], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in found], pa.string()),
                    pa.array([hashlib.sha256(own.decode(ids)).hexdigest() for ids in found], pa.string()),
                ],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        own.known.clear()  # the worker may go on to other work

    texts = keyed_texts(df, key, text)
    return texts.mapInArrow(run, f"`{key}` {texts.schema[key].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_column(df: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of ``text`` as an array column; all other columns stay as they are.

    A column already named ``ids`` is replaced. Null texts give an empty array.
    """
    vocabulary = tuple(tokens)
    others = df.drop(ids)
    at = others.columns.index(text)
    schema = StructType([*others.schema.fields, StructField(ids, ArrayType(IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary, pattern)
        for batch, texts in sliced(batches, at):
            found = own.encode([value or "" for value in texts])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)
        own.known.clear()

    return others.mapInArrow(run, schema)
