"""Link vectors of nearly the same direction, within groups that a label names.

Iterative quantisation learns a rotation after which the signs of a vector's
components are a balanced binary code. Vectors meet in several tables, each
keyed by some bits of the code; there the whole codes are compared, and only
vectors with a near code are fetched for the exact cosine. The number of tables
follows from the data: pairs at the threshold are simulated from a sample, and
tables are added until nearly all of them meet.

Equal vectors are counted once and stand for each other. Vectors that meet are
compared as blocks in a matrix product, which returns numbers of links and a
tree of links for each connected set, never all pairs. A crowded bucket is cut
into blocks, and every two of them are compared in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.llm.components import components
from riverlens.session import materialize

#: Vectors that the rotation is learned from, and the share of simulated pairs that must meet.
SAMPLE, RECALL = 5_000, 0.995
#: Longest code, most tables, and the vectors compared at once.
BITS, TABLES, BLOCK = 64, 128, 1024
#: What a vector must be to be linked.
USABLE = """embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))
    and exists(embedding, x -> x != 0)"""


class Index(NamedTuple):
    """``(vector - mean) @ rotation`` has the signs of the code; each table is keyed by the bits of a mask."""

    mean: np.ndarray
    rotation: np.ndarray
    masks: np.ndarray
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        signs = (unit - self.mean) @ self.rotation > 0
        return signs.astype(np.uint64) @ (np.uint64(1) << np.arange(signs.shape[1], dtype=np.uint64))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares within range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_index(sample: np.ndarray, rows: int, threshold: float, rounds: int = 50, seed: int = 7) -> Index:
    """The rotation by iterative quantisation of the sample, and tables for ``rows`` vectors.

    Keys have three quarters of the bits it takes to number the vectors: buckets grow slowly, and few tables do.
    """
    draw = np.random.default_rng(seed)
    unit = unit_rows(sample)
    mean = unit.mean(axis=0)
    bits = min(BITS, unit.shape[1])
    axes = np.linalg.eigh(np.cov(unit.T).reshape(unit.shape[1], -1))[1][:, ::-1][:, :bits]
    flat = (unit - mean) @ axes
    turn = np.linalg.qr(draw.standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    index = Index(mean, axes @ turn, np.zeros(0, np.uint64), 0)

    # Simulated partners: each vector of the sample turned by the angle of the threshold in a random direction.
    base = np.tile(unit, (math.ceil(SAMPLE / len(unit)), 1))
    away = draw.standard_normal(base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) * base
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    differ = index.codes(base) ^ index.codes(threshold * base + math.sqrt(1 - threshold**2) * away)
    width = min(bits, max(8, math.ceil(0.75 * math.log2(rows + 1))))
    while (masks := _tables(differ, bits, width, draw)) is None:
        width -= 1
    return index._replace(masks=np.array(masks, np.uint64), radius=int(np.quantile(np.bitwise_count(differ), 0.999)))


def _tables(differ: np.ndarray, bits: int, width: int, draw: np.random.Generator) -> list[int] | None:
    """Masks of ``width`` bits such that nearly all differences miss one of them; None if TABLES do not reach that.

    A mask without bits is missed by all, so short codes end there at last.
    """
    masks, apart = [], np.ones(len(differ), bool)
    for _ in range(TABLES):
        mask = sum(1 << int(b) for b in draw.permutation(bits)[:width])
        still = apart & ((differ & np.uint64(mask)) != 0)
        if still.sum() < apart.sum():
            masks.append(mask)
            apart = still
        if apart.mean() <= 1 - RECALL:
            return masks
    return None


def _numpy(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The columns as arrays, a column of lists as one row of numbers each."""
    return [
        c.flatten().to_numpy().reshape(len(c), -1) if pa.types.is_list(c.type) else c.to_numpy(zero_copy_only=False) for c in batch.columns
    ]


def _buckets(batches: Iterator[pa.RecordBatch], keys: int, most: int) -> Iterator[tuple[bool, list[np.ndarray]]]:
    """The rows of each run of equal keys (the first ``keys`` columns), those of over ``most`` rows in parts.

    The first value says whether a part ends its run.
    """
    held: list[np.ndarray] = []
    for batch in batches:
        rows = _numpy(batch)
        if not len(rows[0]):
            continue
        if held and any(h[-1] != r[0] for h, r in zip(held[:keys], rows[:keys])):
            yield True, held
            held = []
        cuts = np.flatnonzero(np.any([r[1:] != r[:-1] for r in rows[:keys]], axis=0)) + 1
        start = 0
        for end in cuts.tolist():
            part = [r[start:end] for r in rows]
            yield True, [np.concatenate(p) for p in zip(held, part)] if held else part
            held, start = [], end
        part = [r[start:] for r in rows]
        held = [np.concatenate(p) for p in zip(held, part)] if held else part
        while len(held[0]) > most:
            yield False, [h[:most] for h in held]
            held = [h[most:] for h in held]
    if held:
        yield True, held


def _members(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Members (key, block, node) of each bucket that have a near code in it; all members of crowded buckets."""
    found: list[tuple[np.ndarray, ...]] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["key", "block", "node"])

    block = 0
    for ends, (key, node, code) in _buckets(batches, 1, BLOCK):
        keep = np.ones(len(key), bool)
        if ends and not block:
            if len(key) == 1:
                continue
            code = code.astype(np.uint64)
            keep = (np.bitwise_count(code[:, None] ^ code) <= radius).sum(axis=1) > 1
        if keep.any():
            found.append((key[keep], np.full(keep.sum(), block), node[keep]))
        block = 0 if ends else block + 1
        if len(found) == 1000:
            yield batch()
            found.clear()
    if found:
        yield batch()


def tree_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Positions of links that connect all that the matrix connects: a tree for each connected set."""
    left = np.flatnonzero(linked.any(axis=1))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = linked[at, left]
            yield from ((at, other) for other in left[hit])
            reached.extend(left[hit])
            left = left[~hit]


def _links(batches: Iterator[pa.RecordBatch], masks: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """Per cell, rows (a, null, n): n vectors linked to class a that no earlier table finds; and tree links (a, b, 0)."""
    for _, (key, i, j, block, node, group, code, copies, vectors) in _buckets(batches, 3, 2 * BLOCK):
        unit, code = unit_rows(vectors), code.astype(np.uint64)
        linked = (unit @ unit.T >= threshold) & (group[:, None] == group)
        np.fill_diagonal(linked, False)
        if i[0] != j[0]:
            linked &= block[:, None] != block
        table = int(key[0]) & 255
        for t, mask in enumerate(masks[: table + 1]):
            own = code & mask
            linked &= (own[:, None] == own) == (t == table)
        number = linked @ copies
        some = np.flatnonzero(number)
        if len(some):
            pairs = np.array(list(tree_links(linked)))
            a = np.concatenate([node[some], node[pairs[:, 0]]])
            b = pa.array(np.concatenate([np.zeros(len(some), np.int64), node[pairs[:, 1]]]), mask=np.arange(len(a)) < len(some))
            yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(np.concatenate([number[some], np.zeros(len(pairs), np.int64)]))], names=["a", "b", "n"])


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two rows are linked when their labels are equal and the cosine of their
    ``embedding``s is at least ``threshold``. Vectors that are null, empty or zero, hold
    null or non-finite components or have no label link with nothing, nor do
    vectors of different lengths. ``component_id`` is the smallest ``vec_id``
    reachable over links; repeated ids are rows of their own, and a null id
    names a component only if there is no other.
    """
    usable = F.coalesce(F.expr(f"label is not null and {USABLE}"), F.lit(False))
    rows = vectors.filter(usable).select("vec_id", "label", "embedding", F.size("embedding").alias("length"))
    count, longest = rows.agg(F.count("*"), F.max("length")).first()
    alone = vectors.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    element = rows.schema["embedding"].dataType.elementType.simpleString()
    padded = F.expr(f"concat(embedding, array_repeat(cast(0 as {element}), {longest} - length))")
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(2**20)) < 2**20 * SAMPLE / count).select(padded.alias("v")).toArrow()
    index = learn_index(drawn.column("v").combine_chunks().flatten().to_numpy().reshape(len(drawn), -1), count, threshold)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                codes = index.codes(unit_rows(_numpy(part)[-1])).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codes)], names=[*part.schema.names, "code"])

    # Equal vectors have equal 128-bit digests; ``group`` holds the vectors that may be linked.
    digests = (F.xxhash64("embedding").alias("d1"), F.xxhash64(F.reverse("embedding")).alias("d2"))
    digested = rows.select("vec_id", F.xxhash64("label", "length").alias("group"), *digests, padded.alias("embedding"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, group long, d1 long, d2 long, embedding array<{element}>, code long"
    coded = materialize(digested.mapInArrow(encode, schema).withColumn("node", F.monotonically_increasing_id()))

    first = F.min(F.struct(F.col("vec_id").isNull().alias("no_id"), "vec_id", "node", "code"))
    classes = coded.groupBy("group", "d1", "d2").agg(first.alias("first"), F.count("*").alias("copies"))
    classes = materialize(classes.select("group", "d1", "d2", "copies", "first.no_id", "first.vec_id", "first.node", "first.code"))

    # The last byte of a key names its table.
    bits = [F.xxhash64("group", F.col("code").bitwiseAND(F.lit(m))) for m in index.masks.view(np.int64).tolist()]
    keys = F.explode(F.array(*[b.bitwiseAND(F.lit(-256)) + t for t, b in enumerate(bits)]))
    buckets = classes.select(keys.alias("key"), "node", "code").repartition("key").sortWithinPartitions("key")
    members = materialize(buckets.mapInArrow(lambda b: _members(b, index.radius), "key long, block long, node long"))

    last = members.filter("block > 0").groupBy("key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("last", F.lit(0)))).alias("other")
    cells = members.join(last, "key", "left").select("key", "block", "node", other)
    cells = cells.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node")
    cells = cells.join(classes.select("node", "copies"), "node").join(coded.select("node", "group", "code", "embedding"), "node")
    cells = cells.select("key", "i", "j", "block", "node", "group", "code", "copies", "embedding")
    cells = cells.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    found = materialize(cells.mapInArrow(lambda b: _links(b, index.masks, threshold), "a long, b long, n long"))

    number = found.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("more"))
    joined = classes.join(number, "node", "left").join(components(found.filter("b is not null").select("a", "b")), "node", "left")
    joined = joined.withColumn("root", F.coalesce("root", "node"))
    lowest = joined.groupBy("root").agg(F.min(F.struct("no_id", "vec_id")).alias("lowest"))
    links = (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("n_links")
    results = joined.join(lowest, "root").select("group", "d1", "d2", links, F.col("lowest.vec_id").alias("component_id"))
    linked = coded.select("vec_id", "group", "d1", "d2").join(results, ["group", "d1", "d2"])
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")).union(alone)
