"""Merkle manifest of a dataset: a digest for each row, each group and the whole, with a proof for each row.

The rows of a group are the leaves of a tree in which each ``FANOUT`` consecutive nodes
become one, and the groups' roots are the leaves of the tree above. Leaves are cut into
aligned blocks, each small enough for one task. Then the blocks exchange roots as in a
butterfly: in each round the blocks of ``FANOUT`` neighbouring subtrees, which all know
their own subtree's root, swap these with partners in the other subtrees, and every block
hashes the common ancestor itself. So after the last round each block has the proof up to the
root of its group, and nothing has to be handed down.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmart.operators import with_dense_key
from starmart.session import materialize

FANOUT = 3
BLOCK_LEVELS = 8  # levels hashed inside a block: 6,561 leaves
#: A proof: for each level upwards, the joined digests of the siblings before and after the node.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def block_proofs(digests: list[str], levels: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """Root of a block and, for each level, the siblings before and after each of its nodes."""
    steps = []
    for _ in range(levels):
        runs = [digests[at : at + FANOUT] for at in range(0, len(digests), FANOUT)]
        before = ["".join(run[:place]) for run in runs for place in range(len(run))]
        after = ["".join(run[place + 1 :]) for run in runs for place in range(len(run))]
        steps.append((before, after))
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return digests[0], steps


def levels_below(size: int, most: int) -> int:
    """Levels that a block of at most ``most`` levels goes through on its own, in a tree with ``size`` leaves."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def exchange_roots(blocks: DataFrame) -> DataFrame:
    """Give each block the proof from its own root up to the root of its tree.

    ``blocks`` has ``tree``, ``block``, ``count`` (blocks of the tree) and ``node`` (the block's root). A subtree at
    the end may hold fewer blocks than its neighbours; its blocks then each serve several partners.
    Returns ``tree``, ``block``, ``subroot`` and ``upper``.
    """
    most = blocks.agg(F.max("count")).first()[0] or 0
    state, width = blocks.withColumn("upper", F.array().cast(PROOF)), 1
    while width < most:
        block, count = F.col("block"), F.col("count")
        own = F.floor(block / width)  # this block's subtree, among those of its level
        size = lambda subtree: F.least(F.lit(width).cast("long"), count - subtree * width)
        partners = [F.array(block)]
        for place in range(FANOUT):
            subtree = own - own % FANOUT + place
            first = subtree * width + block % width
            meets = (subtree != own) & (block % width < size(subtree))
            partners.append(F.when(meets, F.sequence(first, subtree * width + size(subtree) - 1, size(own))).otherwise(F.array().cast("array<long>")))
        sent = state.select("tree", "count", "node", "upper", own.alias("subtree"), block.alias("sender"), F.explode(F.concat(*partners)).alias("block"))
        met = sent.groupBy("tree", "block", "count").agg(
            F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("run"),
            F.first(F.when(F.col("sender") == F.col("block"), F.col("upper")), ignorenulls=True).alias("upper"),
        )
        joined = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda n: n["node"]), "")
        level = F.struct(joined(lambda n: n["subtree"] < own).alias("before"), joined(lambda n: n["subtree"] > own).alias("after"))
        rooted = count <= width
        state = met.select(
            "tree",
            "block",
            "count",
            F.when(rooted, F.col("run")[0]["node"]).otherwise(F.sha2(joined(lambda n: F.lit(True)), 256)).alias("node"),
            F.when(rooted, F.col("upper")).otherwise(F.concat("upper", F.array(level))).alias("upper"),
        )
        width *= FANOUT
    return state.select("tree", "block", F.col("node").alias("subroot"), "upper")


def blocks_of(leaves: DataFrame, levels: int) -> DataFrame:
    """Leaves (``tree``, ``place`` from 0, ``size`` of the tree, ``digest``, ``row``) with their block and the tree's block count."""
    reach = FANOUT**levels
    return leaves.withColumns({"block": F.floor(F.col("place") / reach), "count": F.ceil(F.col("size") / reach)})


def upper_proofs(leaves: DataFrame, levels: int) -> DataFrame:
    """For each block of the leaves' trees: ``tree``, ``block``, ``subroot`` and ``upper``, the proof above the block."""

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        node, _ = block_proofs(table["digest"].to_pylist(), levels_below(table["size"][0].as_py(), levels))
        return table.slice(0, 1).select(["tree", "block", "count"]).append_column("node", pa.array([node]))

    narrow = blocks_of(leaves, levels).select("tree", "block", "count", "place", "size", "digest")
    roots = narrow.groupBy("tree", "block").applyInArrow(root, "tree long, block long, count long, node string")
    return materialize(exchange_roots(materialize(roots, "block-roots")), "block-proofs")


def leaf_proofs(leaves: DataFrame, upper: DataFrame, levels: int) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``proof`` of each leaf, given these for each block (``upper`` being its proof)."""

    def complete(table: pa.Table, above: pa.Table) -> pa.Table:
        table, above = table.sort_by("place"), above.to_pylist()[0]
        _, steps = block_proofs(table["digest"].to_pylist(), levels_below(table["size"][0].as_py(), levels))
        count, height = table.num_rows, len(steps) + len(above["upper"])
        siblings = np.empty((2, count, height), object)
        for level, sides in enumerate(steps):
            siblings[:, :, level] = np.array(sides, object)[:, np.arange(count) // FANOUT**level]
        for level, step in enumerate(above["upper"], len(steps)):
            siblings[:, :, level] = [[step["before"]], [step["after"]]]
        pairs = pa.StructArray.from_arrays([pa.array(side.ravel(), pa.string()) for side in siblings], ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * height, pa.int32()), pairs)
        roots = [pa.array([above[name]] * count, pa.string()) for name in ("subroot", "root")]
        return pa.table([table["row"], *roots, proof], ["row", "subroot", "root", "proof"])

    grouped = blocks_of(leaves, levels).groupBy("tree", "block").cogroup(upper.groupBy("tree", "block"))
    texts = [StructField(name, StringType()) for name in ("subroot", "root")]
    proof = StructField("proof", upper.schema["upper"].dataType)
    return grouped.applyInArrow(complete, StructType([leaves.schema["row"], *texts, proof]))


def build_manifest(rows: DataFrame, group: str, key: str, digest: str = "leaf", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest tree over ``rows``, each of which has its own ``digest``, by group and over all groups.

    Rows of a group are ordered by ``key`` and groups by their name, nulls first and texts by their bytes;
    rows with equal keys follow by digest, so the order in which they are read doesn't matter. Returns ``row`` (all columns
    of the row), ``subroot`` (the group's root), ``root`` and ``proof``, which leads from the row to ``root``.
    An empty table gives no rows. A large group is shared by as many tasks as it has blocks of FANOUT ** ``levels`` rows.
    """
    carried = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    numbered = with_dense_key(carried, "number", [F.col(c).asc_nulls_first() for c in ("group", "key", "digest")])
    sizes = numbered.groupBy(F.col("group").alias("name")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = with_dense_key(sizes, "tree", [F.col("first").asc()])
    leaves = numbered.join(groups, F.col("group").eqNullSafe(F.col("name"))).select("tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "row")
    upper = upper_proofs(leaves, levels)
    tops = upper.where("block = 0").select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(groups.count()).cast("long").alias("size"), F.col("subroot").alias("digest"), F.struct("tree").alias("row")
    )
    above = upper_proofs(tops, levels).withColumn("root", F.col("subroot"))
    top = leaf_proofs(tops, above, levels).select(F.col("row.tree").alias("tree"), "root", "proof")
    joined = upper.join(top, "tree").select("tree", "block", "subroot", "root", F.concat("upper", "proof").alias("upper"))
    return leaf_proofs(leaves, joined, levels)


def audit_copy(documents: DataFrame, received: str = "received") -> DataFrame:
    """Check the texts of a copy (column ``received``) against the manifest of the documents it was made from.

    The manifest covers doc_id, source, lang, n_chars and text; a null differs from an empty text, and other
    columns don't count. Returns for each row ``doc_id``, its digests and proof as in the manifest,
    ``folded_root`` (the root that follows from the received text) and ``verified``, whether that is ``root``.
    """
    head = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select("doc_id", "source", row_digest(*head, F.col("text")).alias("leaf"), row_digest(*head, F.col(received)).alias("found"))
    proven = build_manifest(rows, "source", "doc_id")
    folded = proven.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), fold_proof(F.col("row.found"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
