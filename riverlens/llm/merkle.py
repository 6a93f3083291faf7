"""A Merkle manifest of a dataset: digests that prove, row by row, that a copy is unchanged.

Each row is a leaf. Per group (say, a language) the leaves form a tree in key
order, every eight nodes hashed into one, and the groups' roots form one more
tree, whose root stands for the whole dataset. Only every third level is
written. A proof needs the levels between as well: they are computed again
from the stored nodes below, 512 at a time, give their siblings and are gone.
No task holds more than one such block, however large a group is.

On disk, ``groups`` holds the trees of the groups and ``top`` the tree of
their roots, each with its ``leaves`` and the levels stored above them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riverlens.operators.ordering import positions

#: Nodes hashed together, levels between stored ones, and so the nodes below each stored node.
FANOUT, STEP = 8, 3
BLOCK = f"position div {FANOUT**STEP}"
#: What a manifest digests of each document, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values in lowercase hex: each as its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(nodes: list[str], count: int | None = None) -> list[list[str]]:
    """The nodes and ``count`` levels above them; without a count, all levels up to a single node."""
    levels = [nodes]
    while len(levels[-1]) > 1 if count is None else len(levels) <= count:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _parent(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    """The node stored above a block: in a larger tree, and in case the block is the whole tree."""
    nodes = block.sort_by("position").column("hash").to_pylist()
    hashes = {"hash": [levels_above(nodes, STEP)[-1][0]], "alone": [levels_above(nodes)[-1][0]]}
    return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], **hashes})


def _siblings(block: pa.Table) -> pa.Table:
    """Add ``runs``: what each node is hashed with on its way to the stored node above, a dot in its own place."""
    block = block.sort_by("position")
    levels = levels_above(block.column("hash").to_pylist(), STEP)
    runs = []
    for i in range(block.num_rows):
        own = []
        for level in levels[:-1]:
            start = i - i % FANOUT
            own.append("".join(level[start:i]) + "." + "".join(level[i + 1 : start + FANOUT]))
            i //= FANOUT
        runs.append("/".join(own))
    return block.append_column("runs", pa.array(runs, pa.string()))


def _by_size(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes that are alone in their tree, and those of the other trees."""
    larger = nodes.filter("position > 0").select("tree").distinct()
    return nodes.join(larger, "tree", "left_anti"), nodes.join(larger, "tree", "left_semi")


def _grow(spark: SparkSession, out: str) -> DataFrame:
    """Store every third level above the leaves in ``out``; returns tree and hash of each tree's root."""
    nodes, roots = spark.read.parquet(f"{out}/leaves").select("tree", "position", "hash"), []
    while True:
        level = f"{out}/levels/level={len(roots)}"
        parents = nodes.withColumn("block", F.expr(BLOCK)).groupBy("tree", "block")
        parents.applyInArrow(_parent, "tree string, position long, hash string, alone string").write.parquet(level)
        alone, nodes = _by_size(spark.read.parquet(level))
        roots.append(alone.select("tree", F.col("alone").alias("hash")))
        if nodes.isEmpty():
            return reduce(DataFrame.union, roots)


def _write_leaves(rows: DataFrame, order: Sequence[str], out: str) -> None:
    """Write the leaves (tree, hash, row) with their positions in ``order`` from 0 within each tree."""
    placed = positions(rows, order, ["tree"])
    placed.select("tree", (F.col("position") - 1).alias("position"), "hash", "row").write.parquet(f"{out}/leaves")


def write_manifest(
    documents: DataFrame, out: str, group: str = "lang", key: str = "doc_id", fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()
) -> None:
    """Write the manifest of all rows below the new folder ``out``.

    Rows are leaves in the order of ``key`` within their ``group``, and groups
    ascend bytewise. Nulls come first in both; rows with equal keys follow
    each other by digest. ``keep`` names columns to store with the leaves
    besides the key, whatever they are called; other columns play no part.
    """
    spark = documents.sparkSession
    row = F.struct(*dict.fromkeys([key, *keep])).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    _write_leaves(documents.select(tree, F.col(key).alias("key"), row_digest(*fields).alias("hash"), row), ["key", "hash"], f"{out}/groups")
    roots = _grow(spark, f"{out}/groups")
    _write_leaves(roots.select(F.lit("").alias("tree"), "hash", F.struct("tree").alias("row")), ["row.tree"], f"{out}/top")
    _grow(spark, f"{out}/top").write.parquet(f"{out}/root")


def dataset_root(spark: SparkSession, out: str) -> str:
    """The digest of the whole dataset; an empty text for an empty one."""
    root = spark.read.parquet(f"{out}/root").first()
    return root["hash"] if root else ""


def _with_siblings(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Add to nodes the root of their tree and the runs on the way up, given those of the stored parents."""
    blocks = nodes.withColumn("block", F.expr(BLOCK))
    schema = StructType([*blocks.schema.fields, StructField("runs", StringType())])
    # Above the root of a tree of one block, nothing is hashed: its runs of one node are cut off.
    own = F.when(F.col("whole"), F.regexp_replace("runs", r"(^|/)\.(/\.)*$", "")).otherwise(F.col("runs"))
    runs = F.concat_ws("/", F.nullif(own, F.lit("")), F.nullif("above", F.lit(""))).alias("runs")
    above = parents.select("tree", F.col("position").alias("block"), "whole", F.col("runs").alias("above"), "subroot")
    return blocks.groupBy("tree", "block").applyInArrow(_siblings, schema).join(above, ["tree", "block"]).select(*nodes.columns, "subroot", runs)


def _climb_down(spark: SparkSession, out: str, roots: DataFrame) -> DataFrame:
    """The leaves in ``out`` with their siblings; ``roots`` has tree, subroot and the runs above it."""
    stored = spark.read.parquet(f"{out}/levels")
    parents = None
    for level in range(stored.agg(F.max("level")).first()[0] or 0, -1, -1):
        alone, others = _by_size(stored.filter(F.col("level") == level).select("tree", "position", "hash"))
        own = alone.join(roots, "tree").select("tree", "position", "subroot", "runs", F.lit(True).alias("whole"))
        if parents is not None:
            below = _with_siblings(others, parents).select("tree", "position", "subroot", "runs", F.lit(False).alias("whole"))
            own = own.union(below)
        parents = own
    return _with_siblings(spark.read.parquet(f"{out}/leaves"), parents)


def proofs(spark: SparkSession, out: str) -> DataFrame:
    """For every row of the manifest in ``out``: key and kept columns in ``row``, leaf, subroot and ``runs``, its proof.

    ``runs`` holds what the row's digest is hashed with, level by level from
    its group's tree to the dataset's root: the siblings left of it, a dot in
    its place and the siblings right of it, levels parted by slashes.
    """
    root = spark.read.parquet(f"{out}/root").select("tree", F.col("hash").alias("subroot"), F.lit("").alias("runs"))
    groups = _climb_down(spark, f"{out}/top", root).select(F.col("row.tree").alias("tree"), F.col("hash").alias("subroot"), "runs")
    return _climb_down(spark, f"{out}/groups", groups).select("row", F.col("hash").alias("leaf"), "subroot", "runs")


def proof_digest(runs: str | Column) -> Column:
    """SHA-256 of a proof's siblings, in order."""
    return F.sha2(F.translate(runs, "./", ""), 256)


def folded(digest: str | Column, runs: str | Column) -> Column:
    """The dataset root that follows from a row's digest and its proof: equal to the true one if the row is unchanged."""
    levels = F.filter(F.split(runs, "/"), lambda run: run != "")
    return F.aggregate(levels, F.col(digest) if isinstance(digest, str) else digest, lambda node, run: F.sha2(F.replace(run, F.lit("."), node), 256))
