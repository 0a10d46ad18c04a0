"""Near-duplicate groups by consistent weighted sampling over word shingles.

Improved consistent weighted sampling draws, for each of a fixed number of
samples, one shingle of a text by weight, so that two texts draw the same one as
often as their weighted Jaccard similarity says. Texts that agree on a band of
samples are candidates; candidates are linked only after their exact similarity
has been measured, and links make groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.shingles import document_frequencies, weighted_shingles
from starmart.llm.suffix_arrays import MIX
from starmart.session import materialize, shuffle_partitions

BANDS, BAND_SAMPLES = 14, 4
DRAWS = 1 << 12  # random numbers per sample
ROUNDING = np.float32(1e-4)  # more than single precision loses in a value
SIMILARITY = 0.8
TYPICAL_CHARS = 8000  # a text of this length counts as two short ones
BLOCK_SIZE = 500  # short texts in a block of leaders or of texts compared with them
LATER_LEADERS = 256  # of a band in the second round; sixteen times as many in each later one


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, ...]:
    """Fixed random numbers of each sample: hash factors, r, 1/r, beta, and ln c - r."""
    random = np.random.Generator(np.random.PCG64(20240609))
    samples = BANDS * BAND_SAMPLES
    factors = random.integers(1, 2**63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
    shape = samples, DRAWS
    r, c, beta = random.gamma(2, 1, shape), random.gamma(2, 1, shape), random.random(shape)
    return factors[:, None], *(x.astype(np.float32).ravel() for x in (r, 1 / r, beta, np.log(c) - r))


def band_keys(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per band from the shingles that consistent weighted sampling draws.

    A shingle's value is at least ``ln c - r - ln weight``. So only shingles whose bound
    is under the value of the one with the least bound are valued exactly.
    """
    factors, r, inverse, beta, base = draws()
    samples = len(factors)
    offsets = np.arange(samples)[:, None] * DRAWS
    logs = np.log(weights)
    least, drawn, steps = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64), np.zeros(samples, np.float32)
    rows = np.arange(samples)

    def valued(at: np.ndarray, log: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        level = np.floor(log * inverse[at] + beta[at])
        return base[at] - r[at] * (level - beta[at]), level

    for start in range(0, len(shingles), 1000):
        part, log = shingles[start : start + 1000], logs[start : start + 1000]
        at = part * factors
        at >>= np.uint64(52)
        at = at.view(np.int64)
        at += offsets
        bound = base.take(at, mode="clip")
        bound -= log
        first = bound.argmin(axis=1)
        limit = np.minimum(valued(at[rows, first], log[first])[0], least) + ROUNDING
        close = np.flatnonzero(bound <= limit[:, None])
        column = close % len(part)
        value = valued(at.ravel()[close], log[column])[0]
        bound.fill(np.inf)
        bound.ravel()[close] = value
        best = bound.argmin(axis=1)
        found = bound[rows, best]
        better = np.flatnonzero(found < least)
        best = best[better]
        least[better], drawn[better] = found[better], part[best]
        steps[better] = valued(at[better, best], log[best])[1]
    tokens = (drawn ^ steps.astype(np.int64).view(np.uint64)) * MIX
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in tokens.reshape(BANDS, BAND_SAMPLES).T:
        keys = (keys ^ (keys >> np.uint64(29))) * MIX + column
    return keys.view(np.int64)


def sampled_bands(texts: DataFrame, word_weights: np.ndarray) -> DataFrame:
    """``node``, ``size`` and ``band`` for each distinct text and band; texts without words have none."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for text in batch.column(2):
                shingles = weighted_shingles(text.as_py(), word_weights)
                keys.append(band_keys(*shingles) if len(shingles[0]) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], names=["node", "size", "bands"])

    size = (1 + F.length("text") / TYPICAL_CHARS).alias("size")
    sampled = texts.select("node", size, "text").mapInArrow(sample, "node binary, size double, bands array<long>")
    return sampled.select("node", "size", F.explode("bands").alias("band")).distinct()


class LeaderBlock:
    """Leaders by their shingles, so that a text is compared with all of them at once."""

    def __init__(self, nodes: list[bytes], components: list[bytes], shingles: list[tuple[np.ndarray, np.ndarray]]):
        self.nodes = nodes
        self.first_of = {component: at for at, component in reversed(list(enumerate(components)))}
        self.sets = np.array([self.first_of[component] for component in components])
        self.totals = np.array([weights.sum(dtype=np.float64) for _, weights in shingles])
        found = np.concatenate([own for own, _ in shingles])
        order = np.argsort(found, kind="stable")
        self.shingles = found[order]
        self.weights = np.concatenate([weights for _, weights in shingles])[order]
        self.owners = np.repeat(np.arange(len(nodes)), [len(own) for own, _ in shingles])[order]

    def similarities(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity of a text to each leader."""
        start = np.searchsorted(self.shingles, shingles, "left")
        counts = np.searchsorted(self.shingles, shingles, "right") - start
        at = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[at], np.minimum(self.weights[at], np.repeat(weights, counts)), len(self.nodes))
        return shared / (self.totals + weights.sum(dtype=np.float64) - shared)

    def links(self, component: bytes, similar: np.ndarray) -> list[bytes]:
        """One similar leader of each set that doesn't hold the text's component yet; these sets become one."""
        own = self.sets[self.first_of[component]] if component in self.first_of else -1
        similar = similar[self.sets[similar] != own]
        sets, first = np.unique(self.sets[similar], return_index=True)
        if len(sets):
            self.sets[np.isin(self.sets, [*sets, own])] = sets[0]
        return [self.nodes[at] for at in similar[first]]


def similar_pairs(texts: DataFrame, leaders: DataFrame, members: DataFrame, word_weights: np.ndarray, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join all members to the leaders of their group that are similar enough.

    Both tables have ``group``, ``node``, ``size`` and ``component``; texts of one component
    are joined already. Every member meets every leader, in blocks: a group with many
    texts is cut into blocks of leaders and of members, and each pair of blocks is a
    piece of work. Links that others of the same piece imply are left out.
    """
    blocks = F.ceil(F.sum("size") / BLOCK_SIZE).cast("int")
    cut = leaders.groupBy("group").agg(blocks.alias("leader_blocks")).join(members.groupBy("group").agg(blocks.alias("member_blocks")), "group")

    def dealt(rows: DataFrame, own: str, other: str, leads: bool) -> DataFrame:
        placed = F.pmod(F.xxhash64("node"), F.col(f"{own}_blocks")).cast("int").alias(own)
        copied = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return rows.join(cut, "group").select("group", "node", "component", placed, copied, F.lit(leads).alias("leads"))

    everyone = dealt(leaders, "leader", "member", True).unionByName(dealt(members, "member", "leader", False))
    piece = F.xxhash64("group", "leader", "member").alias("piece")
    needed = texts.join(everyone, "node").select(piece, "leads", "node", "component", "text")
    together = needed.repartition(shuffle_partitions(texts.sparkSession), "piece").sortWithinPartitions("piece", F.desc("leads"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, block = None, [], None
        for batch in batches:
            found = []
            for piece, leads, node, component, text in zip(*batch.columns):
                if piece.as_py() != current:
                    current, held, block = piece.as_py(), [], None
                node, component = node.as_py(), component.as_py()
                own = weighted_shingles(text.as_py(), word_weights)
                if leads.as_py():
                    held.append((node, component, own))
                elif held or block:
                    if block is None:
                        block, held = LeaderBlock(*map(list, zip(*held))), []
                    similar = np.flatnonzero(block.similarities(*own) >= similarity)
                    found += [{"a": leader, "b": node} for leader in block.links(component, similar)]
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("a", pa.binary()), ("b", pa.binary())]))

    return together.mapInArrow(compare, "a binary, b binary")


def linked_texts(texts: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of all texts (columns ``key``, ``node``, ``text``) that are linked to different ones.

    In each band of equal keys the text with most matches in all bands leads and is
    compared with all others; in a group of copies that is the original or close to it. While
    texts that never led are still apart from the band's largest component, some of
    them lead next, more in each round. So every candidate pair is compared unless
    other links join it already, and most texts are compared with one other.
    """
    word_weights = document_frequencies(texts)
    bands = sampled_bands(texts, word_weights)
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    matched = materialize(bands.join(shared, "band"), "open-bands")
    matches = matched.groupBy("node").agg(F.sum("n").alias("matches"))
    open_ = materialize(matched.join(matches, "node").select("band", "node", "size", "matches", F.col("node").alias("component")), "open-bands")
    one_each = texts.groupBy("node").agg(F.min("key").alias("first_key")).join(open_.select("node").distinct(), "node", "left_semi").withColumnRenamed("node", "first_node")
    is_first = (F.col("node") == F.col("first_node")) & F.col("key").eqNullSafe(F.col("first_key"))
    candidates = materialize(texts.join(one_each, is_first, "left_semi").select("node", "text").dropDuplicates(["node"]), "candidate-texts")
    order = F.struct(-F.col("matches"), "node")  # the text that most others are like comes first
    led = materialize(open_.groupBy("band").agg(F.min(order).getField("node").alias("node")), "leaders")
    # Most leaders lead in several bands, and meet a text that shares some of them once.
    met = open_.join(led.withColumnRenamed("node", "group"), "band").select("group", "node", "size", "component").distinct()
    edges = materialize(similar_pairs(candidates, met.where("node = group"), met.where("node != group"), word_weights, similarity), "similar-texts")
    most_leaders = LATER_LEADERS
    while True:
        components = connected_components(edges)
        rest = open_.select("band", "node", "size", "matches").join(led, ["band", "node"], "left_anti").join(components, "node", "left")
        rest = materialize(rest.withColumn("component", F.coalesce("component", "node")), "open-bands")
        sizes = rest.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("components")).where("components > 1")
        open_ = rest.join(largest.select("band", "largest"), "band")
        apart = open_.where("component != largest").groupBy("band", F.pmod(F.xxhash64("node"), F.lit(most_leaders)).alias("part")).agg(F.min(order).getField("node").alias("node"))
        # A text leads in all its bands at once, so no pair is compared again in another round.
        leaders = materialize(open_.join(apart.select("node").distinct(), "node").withColumnRenamed("band", "group"), "leaders")
        if leaders.isEmpty():
            return components
        found = similar_pairs(candidates, leaders, open_.withColumnRenamed("band", "group"), word_weights, similarity)
        edges = materialize(edges.unionByName(found), "similar-texts")
        led = leaders.select(F.col("group").alias("band"), "node")
        most_leaders *= 16


def near_duplicate_groups(df: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal or linked by near-duplicate texts.

    One row per input row: the key, ``group_id`` (smallest key of the group),
    ``group_size`` in rows, and ``text_id``, a digest that equal texts share. Null
    texts count as empty; texts without words group only with equal ones. Rows with
    null keys take part, and a group of them alone has a null id.
    """
    texts = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), text_digest(F.col(text)).alias("node"))
    members = texts.select("key", "node")
    linked = linked_texts(texts, similarity)
    named = members.join(linked, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    groups = named.groupBy("component").agg(F.min("key").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, "component").select(F.col("key").alias(key), "group_id", "group_size", F.hex("node").alias("text_id"))


def text_digest(text: Column) -> Column:
    """A digest that only equal texts share; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def one_per_group(df: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest key of each near-duplicate group, with all its columns."""
    groups = near_duplicate_groups(df, similarity, key, text)
    first = groups.where(F.col(key).eqNullSafe(F.col("group_id"))).groupBy("group_id").agg(F.min("text_id").alias("text_id"))
    alone = groups.where("group_id is null").select("group_id", "text_id")
    kept = first.where("group_id is not null").unionByName(alone).select(F.col("group_id").alias("kept_key"), F.unhex("text_id").alias("kept_text")).distinct()
    kept = kept.select(F.coalesce(F.col("kept_key").cast("string"), F.lit("")).alias("kept_key"), "kept_text")
    named = F.coalesce(F.col(key).cast("string"), F.lit("")).alias("own_key"), text_digest(F.col(text)).alias("own_text")
    rows = df.select(*named, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    found = rows.join(kept, (F.col("own_key") == F.col("kept_key")) & (F.col("own_text") == F.col("kept_text")), "left_semi")
    return found.dropDuplicates(["own_key", "own_text"]).select(*[F.col(f"row.`{c}`").alias(c) for c in df.columns])
