"""Quality classifier: perplexity under an n-gram model of trusted text.

Two tables hold what trusted text contains, and neither is ever held whole. How words are spelled is an
interpolated modified Kneser-Ney model over characters in a small alphabet; the probabilities of each
order come from joining its counts with those of the next shorter one. Which words there are is a table of word
counts: the words that are spelled unusually are joined to it, and a known one is as likely as it is frequent.
A document is rejected if its perplexity, or that of its most surprising word, is above a high quantile of the
trusted documents in its language.

Texts are long and are never shuffled. They are written once in numbered blocks, only the distinct sequences of
each block are joined to the model, and the tasks that read a block again find their probabilities in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import exp
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.shingles import LOWER
from starmart.llm.storage import read_folder
from starmart.llm.suffix_arrays import StringHashes
from starmart.llm.texts import sliced
from starmart.session import intermediate_path, materialize

ORDER = 4
SYMBOLS = 64
KEPT_SHARE = 0.995  # of the trusted documents of each language
HELD_OUT = 5
PRIOR_CHARS = 80  # typical text that each document's mean starts from, which steadies short ones
WORD_PRIOR_CHARS = 4  # the same for a single word
UNUSUAL = 1.5  # times as surprising as typical text; less surprising words count as that
UNKNOWN_SHARE = 0.1  # of words, whose likelihood is that of their spelling
COUNTED_CHARS = 4_000_000  # at once

#: What a block needs to know of the model.
SPELLING = pa.schema([("gram", pa.int64()), ("log_p", pa.float64())])

#: Marks that each have a symbol of their own, after the 26 small letters.
MARKS = " !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def byte_symbols() -> np.ndarray:
    """Symbol of each byte: small letters and marks their own, and one each for capitals, digits, control bytes, and first and later bytes of other characters."""
    out = np.full(256, SYMBOLS - 1, np.int32)
    out[:32], out[127], out[192:] = SYMBOLS - 2, SYMBOLS - 2, SYMBOLS - 3
    out[48:58], out[65:91] = SYMBOLS - 4, 26 + len(MARKS)
    out[97:123] = np.arange(26)
    out[[ord(mark) for mark in MARKS]] = 26 + np.arange(len(MARKS))
    return np.minimum(out, SYMBOLS - 1)


BYTE_SYMBOLS = byte_symbols()


def grams(text: str) -> np.ndarray:
    """Number of each sequence of ORDER symbols in a text, which starts after blanks."""
    symbols = BYTE_SYMBOLS[np.frombuffer(b" " * (ORDER - 1) + text.encode(), np.uint8)]
    size = len(symbols) - ORDER + 1
    out = symbols[:size]
    for at in range(1, ORDER):
        out = out * SYMBOLS + symbols[at : at + size]
    return out


#: Bytes that words consist of: letters, digits and all bytes of other characters than ASCII.
IN_WORDS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of a text, A-Z in lower case."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORDS[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return StringHashes(LOWER[data]).of(starts, ends).view(np.int64), starts, ends


def in_blocks(documents: DataFrame) -> DataFrame:
    """``block``, ``doc_id``, ``lang``, ``text_hash`` and ``text`` of every row, written once."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    return materialize(documents.select(F.spark_partition_id().alias("block"), "doc_id", "lang", text_hash, "text"), "texts", compression="zstd")


def write_for_blocks(rows: DataFrame, order: str, purpose: str) -> str:
    """Write the rows of each ``block`` to a folder of its own, sorted by ``order``; returns the path that holds the folders."""
    path = intermediate_path(rows.sparkSession, purpose)
    rows.repartition("block").sortWithinPartitions("block", order).write.partitionBy("block").parquet(path)
    return path


def block_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each block, which is the first column, with its rows in the order in which they are read."""

    def cut() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            for start, end in zip(edges[:-1], edges[1:]):
                yield int(blocks[start]), batch.slice(start, end - start)

    for block, found in groupby(cut(), itemgetter(0)):
        yield block, (batch for _, batch in found)


class Tally:
    """Counts of numbers, in order."""

    def __init__(self) -> None:
        self.values, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, found: list[np.ndarray], weight: int = 1) -> None:
        """Count each number found ``weight`` times; with 0 it is only listed."""
        if found:
            values, n = np.unique(np.concatenate(found), return_counts=True)
            self.values, at = np.unique(np.concatenate([self.values, values]), return_inverse=True)
            self.n = np.bincount(at, np.concatenate([self.n, n * weight]), len(self.values)).astype(np.int64)


def count_parts(texts: DataFrame, trusted: str) -> DataFrame:
    """``part``, ``is_word``, ``n`` and ``blocks`` for all words of trusted texts and all sequences of ORDER symbols.

    ``trusted`` holds the ``doc_id`` of the trusted texts of each block. Sequences that only other texts have are counted 0 times.
    """
    ids = pa.schema([("doc_id", to_arrow_type(texts.schema["doc_id"].dataType))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in block_slices(batches):
            known = read_folder(f"{trusted}/block={block}", ids).column(0)
            spelled, words = Tally(), Tally()
            for batch, own in sliced(found, 2, COUNTED_CHARS):
                is_trusted = pc.is_in(batch.column(1), value_set=known).to_pylist()
                good = [text for text, is_good in zip(own, is_trusted) if text and is_good]
                spelled.add([grams(text) for text in good])
                spelled.add([grams(text) for text, is_good in zip(own, is_trusted) if text and not is_good], 0)
                words.add([word_places(text)[0] for text in good])
            for tally, is_word in ((spelled, False), (words, True)):
                size = len(tally.values)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), pa.array(tally.values), pa.array(np.full(size, is_word)), pa.array(tally.n)], names=["block", "part", "is_word", "n"])

    counted = texts.select("block", "doc_id", "text").mapInArrow(count, "block long, part long, is_word boolean, n long")
    return counted.repartition("part", "is_word").groupBy("part", "is_word").agg(F.sum("n").alias("n"), F.collect_set(F.when(~F.col("is_word"), F.col("block"))).alias("blocks"))


def discounts(counts: DataFrame) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("n") == n) for n in (1, 2, 3, 4))).first()
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 0.9
    base = n1 / (n1 + 2 * n2)
    return tuple(min(max(value, 0.05), size) for value, size in ((1 - 2 * base * n2 / n1, 1), (2 - 3 * base * n3 / n2, 2), (3 - 4 * base * n4 / n3, 3)))


def log_probabilities(counts: DataFrame) -> DataFrame:
    """``gram`` and ``log_p``, the natural logarithm of the probability of its last symbol, for every row of ``counts``.

    Sequences of ORDER symbols that are counted 0 times get theirs from shorter ones.
    """
    levels = {ORDER: counts.where("n > 0").select("gram", "n")}
    for size in range(ORDER - 1, 0, -1):  # shorter orders count in how many contexts a sequence occurs
        levels[size] = materialize(levels[size + 1].groupBy((F.col("gram") % SYMBOLS**size).alias("gram")).agg(F.count(F.lit(1)).alias("n")), "gram-counts")
    lower = None
    for size in range(1, ORDER + 1):
        one, two, more = discounts(levels[size])
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.floor(F.col("gram") / SYMBOLS)
        contexts = levels[size].groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(discount).alias("discounted"))
        seen = levels[size].select(F.col("gram").alias("seen"), (F.col("n") - discount).alias("own"))
        asked = counts.select((F.col("gram") % SYMBOLS**size).alias("gram")).distinct()
        level = asked.join(contexts, context == F.col("context"), "left").join(seen, F.col("gram") == F.col("seen"), "left")
        shorter_p = F.lit(1 / SYMBOLS)
        if lower is not None:
            level = level.join(lower, F.col("gram") % SYMBOLS ** (size - 1) == F.col("shorter"))
            shorter_p = F.col("shorter_p")
        p = F.coalesce((F.coalesce("own", F.lit(0)) + F.col("discounted") * shorter_p) / F.col("total"), shorter_p)
        lower = materialize(level.select(F.col("gram").alias("shorter"), p.alias("shorter_p")), "gram-probabilities")
    return lower.select(F.col("shorter").alias("gram"), F.log("shorter_p").alias("log_p"))


@dataclass
class QualityModel:
    """What trusted text contains, for texts in blocks."""

    spelling: str  # path of ``gram`` and ``log_p`` for each block
    typical: float  # mean surprise of a character of trusted text
    words: DataFrame  # ``known`` (hash) and ``n``
    total: int  # words counted

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """``doc_id``, ``lang``, ``text_hash``, ``perplexity`` per character and ``word_perplexity`` of the most surprising word.

        One row per input row. Both are null for texts that are null or empty.
        """
        read = materialize(self._read(texts), "unusual-words")
        unusual = read.select("doc_id", "text_hash", F.inline("words")).distinct().join(self.words, F.col("word") == F.col("known"), "left")
        likely = (1 - UNKNOWN_SHARE) * F.coalesce(F.col("n"), F.lit(0)) / max(1, self.total) + UNKNOWN_SHARE * F.exp(-F.col("surprise"))
        surprise = (-F.log(likely) + WORD_PRIOR_CHARS * self.typical) / (F.col("size") + WORD_PRIOR_CHARS)
        worst = unusual.groupBy(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")).agg(F.exp(F.max(surprise)).alias("worst"))
        joined = read.join(worst, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")), "left")
        least = F.lit(exp(UNUSUAL * self.typical))
        word = F.when(F.col("perplexity").isNotNull(), F.greatest(F.coalesce("worst", least), least))
        return joined.select("doc_id", "lang", "text_hash", "perplexity", word.alias("word_perplexity"))

    def _read(self, texts: DataFrame) -> DataFrame:
        """Perplexity of each text by its spelling, and its unusual ``words`` with their surprise and size."""
        spelling, typical = self.spelling, self.typical
        fields = texts.select("doc_id", "lang", "text_hash")
        word = pa.struct([("word", pa.int64()), ("surprise", pa.float64()), ("size", pa.int32())])
        schema = pa.schema([*((name, to_arrow_type(fields.schema[name].dataType)) for name in fields.columns), ("perplexity", pa.float64()), ("words", pa.list_(word))])

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, rows in block_slices(batches):
                known, logs = (column.to_numpy() for column in read_folder(f"{spelling}/block={block}", SPELLING).columns)
                for batch, own in sliced(rows, 4):
                    yield pa.RecordBatch.from_arrays([*batch.columns[1:4], *judge(own, known, logs)], schema=schema)

        def judge(own: list, known: np.ndarray, logs: np.ndarray) -> tuple[pa.Array, pa.Array]:
            means, counts, found = [], [0], [[np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]]
            for text in own:
                if not text:
                    means.append(None)
                    counts.append(0)
                    continue
                sums = np.append(0, np.cumsum(-logs[np.searchsorted(known, grams(text))]))
                means.append(exp((sums[-1] + PRIOR_CHARS * typical) / (len(sums) - 1 + PRIOR_CHARS)))
                hashes, starts, ends = word_places(text)
                surprise, size = sums[ends] - sums[starts], ends - starts
                some = np.flatnonzero(surprise + WORD_PRIOR_CHARS * typical > UNUSUAL * typical * (size + WORD_PRIOR_CHARS))
                counts.append(len(some))
                for held, values in zip(found, (hashes[some], np.minimum(surprise[some], 600), size[some])):  # exp(-600) is still above 0
                    held.append(values)
            hashes, surprise, size = map(np.concatenate, found)
            items = pa.StructArray.from_arrays([pa.array(hashes), pa.array(surprise), pa.array(size.astype(np.int32))], fields=list(word))
            return pa.array(means, pa.float64()), pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), items)

        kinds = ", ".join(f"{name} {fields.schema[name].dataType.simpleString()}" for name in fields.columns)
        return texts.select("block", *fields.columns, "text").mapInArrow(read, f"{kinds}, perplexity double, words array<struct<word: long, surprise: double, size: int>>")


def fit_quality_model(texts: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Learn from all ``texts`` (see :func:`in_blocks`) whose ``doc_id`` is in ``trusted_ids``."""
    # There are as many labels as the corpus has, so they are never broadcast.
    trusted = texts.select("block", "doc_id").join(trusted_ids.hint("merge"), "doc_id", "left_semi").distinct()
    counts = materialize(count_parts(texts, write_for_blocks(trusted, "doc_id", "trusted-ids")), "part-counts")
    spelled = counts.where("NOT is_word").select(F.col("part").alias("gram"), "n", "blocks")
    logs = spelled.join(log_probabilities(spelled), "gram")
    typical = logs.agg(-F.sum(F.col("n") * F.col("log_p")) / F.greatest(F.sum("n"), F.lit(1))).first()[0] or 0.0
    spelling = write_for_blocks(logs.select(F.explode("blocks").alias("block"), "gram", "log_p"), "gram", "block-probabilities")
    words = counts.where("is_word").select(F.col("part").alias("known"), "n")
    return QualityModel(spelling, typical, words, words.agg(F.sum("n")).first()[0] or 0)


def classify_quality(documents: DataFrame, labels: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Perplexity of every document, by itself and by its most surprising word, and whether it is kept.

    The model learns from all documents that ``labels`` call good and not toxic, but for one in HELD_OUT of
    them, which sets the limits: of these documents, ``kept_share`` in each language is within both.
    Languages without any take the limits of all; without trusted text only empty documents are rejected.

    One row per input row: ``doc_id``, ``lang``, ``text_hash``, ``perplexity``, ``word_perplexity`` (null for empty and
    null texts, which are rejected) and ``keep``. Repeated rows repeat each other, other columns are ignored, and a very long text is read by one task.
    """
    trusted_ids = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    texts = in_blocks(documents)
    model = fit_quality_model(texts, trusted_ids.where(~is_held_out))
    scored = materialize(model.perplexities(texts), "perplexities")
    judged = scored.join(trusted_ids.where(is_held_out), "doc_id", "left_semi")
    measures, share = ("perplexity", "word_perplexity"), 1 - (1 - kept_share) / 2
    quantiles = [F.percentile_approx(name, share, 10_000).alias(name) for name in measures]
    own = judged.groupBy("lang").agg(*quantiles).collect()
    every = judged.agg(*quantiles).first()

    def within(name: str) -> Column:
        limit = F.lit(float("inf") if every[name] is None else every[name])
        for row in own:
            if row[name] is not None:
                limit = F.when(F.col("lang").eqNullSafe(F.lit(row.lang)), row[name]).otherwise(limit)
        return F.coalesce(F.col(name) <= limit, F.lit(False))

    return scored.withColumn("keep", within(measures[0]) & within(measures[1]))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`classify_quality` keeps, with all their columns."""
    rejected = classify_quality(documents, labels).where("NOT keep").select("doc_id", "text_hash").distinct()
    own_hash = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    return documents.join(rejected, documents["doc_id"].eqNullSafe(rejected["doc_id"]) & (own_hash == rejected["text_hash"]), "left_anti")
