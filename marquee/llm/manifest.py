"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every source has a tree over its rows, and the roots of the sources have one above
them.  Trees are written as logs in postorder: a builder takes an aligned block of
leaves and appends each node when it is complete, children before their parent.  The
number of nodes complete before a given one follows from the sizes of the subtrees
before it, so a proof finds its siblings by their places in the log and never searches.

A tree taller than one builder goes on in the next stratum, whose leaves are the tops
of the blocks below.  No task ever holds more than one block, however large a source is.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import workspace
from marquee.shipping import ship_by_value

#: Children of a node, and levels that one builder adds to its leaves.
FAN, HEIGHT = 16, 3
_NODES = "tree string, block long, block_leaves long, blocks long, first_position long, nodes binary, top string"
_PROOF = "subroot string, before array<string>, after array<string>"


def combined(digests: list[str]) -> str:
    """Digest of a run of nodes, from their digests as hexadecimal text."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def postorder(leaves: list[str], height: int) -> list[str]:
    """Nodes of a subtree in the order of their completion; the last is its top."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        if level < height:
            runs[level].append(digest)
            if len(runs[level]) == FAN:
                close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        complete(level + 1, combined(run))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int, height: int) -> int:
    """Place in the log of a subtree's node: how many nodes are complete before it."""
    done = min((index + 1) * FAN**level, leaves)
    up_to_level = sum(-(-done // FAN**k) for k in range(level + 1))
    above = sum(index // FAN ** (k - level) for k in range(level + 1, height + 1))
    return up_to_level + above - 1


def _levels(leaves: int, height: int) -> int:
    """Levels above the leaves in a builder's part of a tree of so many leaves."""
    level = 0
    while level < height and leaves > FAN**level:
        level += 1
    return level


class Manifest(NamedTuple):
    """Logs by stratum, the lowest first; each row is what one builder appended."""

    strata: list[DataFrame]
    height: int

    def roots(self) -> DataFrame:
        """``(tree, top)``: the root of every tree."""
        ends = [stratum.where("blocks = 1").select("tree", "top") for stratum in self.strata]
        return ends[0] if len(ends) == 1 else ends[0].unionByName(Manifest(self.strata[1:], self.height).roots())


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with ``rank``, their place in their ``tree`` by ``order``, and ``leaves``, the tree's number of rows.

    Rows are sorted over the whole cluster, and each part of that order is numbered on
    its own.  Only the counts of its trees go on, so a tree of any size is spread evenly.
    """
    in_order = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The high bits of this number are the part, the low ones the place in it.
    numbered = workspace.materialize(in_order.withColumn("at", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = numbered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    return numbered.join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def build(leaves: DataFrame, log: str, height: int = HEIGHT) -> Manifest:
    """Write the trees over ``(tree, rank, leaves, digest)`` to a log folder."""
    size = FAN**height

    def append(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        total, block = int(rows["leaves"].iloc[0]), int(rows["rank"].iloc[0]) // size
        nodes = postorder(rows["digest"].tolist(), _levels(total, height))
        full = position(height, 0, size, height) + 1
        return pd.DataFrame({
            "tree": rows["tree"].iloc[:1].tolist(), "block": block, "block_leaves": len(rows), "blocks": -(-total // size),
            "first_position": block * full, "nodes": [bytes.fromhex("".join(nodes))], "top": nodes[-1],
        })

    spark, strata, open_trees = leaves.sparkSession, [], leaves
    while True:
        folder = f"{log}/stratum={len(strata)}"
        blocks = open_trees.select("tree", "rank", "leaves", "digest").groupBy("tree", F.expr(f"rank div {size}"))
        blocks.applyInPandas(append, _NODES).write.parquet(folder)
        strata.append(spark.read.schema(_NODES).parquet(folder))
        open_trees = _tops(strata[-1])
        if open_trees.isEmpty():
            return Manifest(strata, height)


def _tops(stratum: DataFrame) -> DataFrame:
    """Leaves of the next stratum: the tops of blocks of trees that have more than one."""
    return stratum.where("blocks > 1").select("tree", F.col("block").alias("rank"), F.col("blocks").alias("leaves"), F.col("top").alias("digest"))


def proofs(leaves: DataFrame, manifest: Manifest, above: DataFrame) -> DataFrame:
    """Leaves with the siblings on their way to the root.

    ``above`` has ``(tree, subroot, before, after)``: what is to be added at the end of
    every proof in a tree.  ``before`` and ``after`` hold for each level the joined
    digests of the siblings on either side, so that a node's parent is the digest of
    before, node and after.  Other columns of ``leaves`` are kept.
    """
    size, height = FAN**manifest.height, manifest.height

    def prove(rows: pd.DataFrame, log: pd.DataFrame) -> pd.DataFrame:
        log = log.iloc[0]
        count, total = int(log["block_leaves"]), int(rows["leaves"].iloc[0])
        levels = _levels(total, height)
        texts = log["nodes"].hex()
        runs: dict[tuple[int, int], str] = {}

        def run(level: int, parent: int) -> str:
            if (level, parent) not in runs:
                nodes = range(parent * FAN, min(parent * FAN + FAN, -(-count // FAN**level)))
                places = (64 * position(level, node, count, levels) for node in nodes)
                runs[level, parent] = "".join(texts[place : place + 64] for place in places)
            return runs[level, parent]

        before, after = [], []
        for rank in rows["rank"]:
            index, left, right = rank % size, [], []
            for level in range(levels):
                siblings, own = run(level, index // FAN), 64 * (index % FAN)
                left.append(siblings[:own])
                right.append(siblings[own + 64 :])
                index //= FAN
            before.append([*left, *log["before"]])
            after.append([*right, *log["after"]])
        return rows.assign(subroot=log["subroot"], before=before, after=after)

    def proven(rows: DataFrame, stratum: int) -> DataFrame:
        blocks = manifest.strata[stratum]
        ends = blocks.where("blocks = 1").join(above, "tree")
        if stratum + 1 < len(manifest.strata):
            higher = proven(_tops(blocks), stratum + 1).select("tree", F.col("rank").alias("block"), "subroot", "before", "after")
            ends = ends.unionByName(blocks.where("blocks > 1").join(higher, ["tree", "block"]))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        logs = ends.select("tree", "block", "block_leaves", "nodes", "subroot", "before", "after").groupBy("tree", "block")
        return rows.groupBy("tree", F.expr(f"rank div {size}")).cogroup(logs).applyInPandas(prove, f"{fields}, {_PROOF}")

    return proven(leaves, 0)


def siblings(before: str = "before", after: str = "after") -> Column:
    """All siblings of a proof as one text, from the leaf's level up and from left to right."""
    return F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), "")


def folded(digest: Column | str, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf and its proof lead to."""
    steps = F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after"))
    leaf = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values; lengths before them keep neighbours apart, and NULL is no text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def verified_documents(spark: SparkSession, tables: str, log: str | None = None, height: int = HEIGHT) -> DataFrame:
    """Manifest of all documents, with each document's proof checked against the root.

    To show that changes are found, the texts of a fifth of the documents are put in
    lower case (A to Z only) before the check.  Rows without a source form a tree of
    their own.  Repeated rows are leaves of their own; rows with the same id are in the
    order of their digests.
    """
    log = log or workspace.fresh_folder(spark, "manifest")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    about = ["doc_id", "source", "lang", "n_chars"]
    changed = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & (F.col("text") != lowered)
    leaves = workspace.materialize(docs.select(
        # Sorts as the sources do, those without one first.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long"), leaf_digest(*about, "text").alias("digest"),
        F.when(changed, leaf_digest(*about, lowered)).alias("changed"),
    ))
    rows = workspace.materialize(ranked(leaves, "doc_id", "digest"))
    by_source = build(rows, f"{log}/documents", height)

    sources = by_source.roots().select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("digest"))
    source_rows = workspace.materialize(ranked(sources, "source_tree"))
    over_sources = build(source_rows, f"{log}/sources", height)
    root = next((r.top for r in over_sources.roots().collect()), None)

    end = spark.createDataFrame([("", "", [], [])], f"tree string, {_PROOF}")
    above = proofs(source_rows, over_sources, end).select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "before", "after"
    )
    proven = proofs(rows, by_source, workspace.materialize(above))
    result = folded(F.coalesce("changed", "digest"))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), F.sha2(siblings(), 256).alias("proof_sha256"),
        result.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


ship_by_value(__name__)
