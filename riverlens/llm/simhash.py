"""Near-duplicate groups by SimHash, with pigeonring filtering of candidate pairs.

A 64-bit fingerprint is a ring of eight segments. If two fingerprints differ
in at most three bits, there is a segment from which every chain of L
consecutive segments differs in at most 3 * L / 8 bits, rounded down: the first
two segments are equal, the first five differ in at most one bit, the first
seven in at most two. So two of the third to fifth segment are equal as well,
and fingerprints only meet where these 32 bits agree. Equal fingerprints count
once, and a bucket yields just enough links to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.llm.components import components
from riverlens.session import materialize

#: Fingerprints of one bucket that a task compares with each other; larger buckets are cut in blocks.
BLOCK = 20_000
SEGMENTS, SEGMENT_BITS, MAX_BITS = 8, 8, 3
#: After two equal segments, the ones among the next three that must also be equal.
CHAINS = ((2, 3), (2, 4), (3, 4))
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words: int, seed: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, of all words if there are fewer; A-Z lower-cased."""
    w = (text or "").encode("utf-8", "replace").lower().split()
    if not w:
        return np.zeros(0, np.uint64)
    runs = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64)


def fingerprints(hashes: list[np.ndarray]) -> np.ndarray:
    """A bit is set where it is set in over half of a document's hashes; no hashes give 0.

    Bits are counted in byte lanes of 64-bit sums, over at most 255 hashes at a time.
    """
    sizes = np.array([len(h) for h in hashes])
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    flat, sizes = np.concatenate([hashes[i] for i in full]), sizes[full]
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    for bit in range(8):
        sums = np.add.reduceat(flat >> np.uint64(bit) & LANES, starts).view(np.uint8).reshape(-1, 8)
        most = np.add.reduceat(sums.astype(np.int64), first) * 2 > sizes[:, None]
        places = np.arange(bit, 64, 8, dtype=np.uint64)
        out[full] |= (most.astype(np.uint64) << places).sum(1, dtype=np.uint64)
    return out


def fingerprint_rows(documents: DataFrame, words: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                prints = fingerprints([shingle_hashes(t, words, seed) for t in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(prints.view(np.int64))], names=["doc_id", "row", "print"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    return rows.mapInArrow(run, "doc_id long, row long, print long")


def turned(prints: np.ndarray, segment: int) -> np.ndarray:
    """The fingerprints rotated so that ``segment`` comes first."""
    if not segment:
        return prints
    by = np.uint64(segment * SEGMENT_BITS)
    return prints << by | prints >> (np.uint64(64) - by)


def chain_keys(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint the 24 bucket keys: which chain, and the 32 bits that must agree."""
    keys = []
    for start in range(SEGMENTS):
        ring = turned(prints, start)
        segment = [ring >> np.uint64(56 - 8 * i) & np.uint64(255) for i in range(5)]
        for one, two in CHAINS:
            key = np.uint64(len(keys))
            for part in (segment[0], segment[1], segment[one], segment[two]):
                key = key << np.uint64(8) | part
            keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def near(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether rotated differences keep each chain's budget, and at last the whole distance."""
    ok = (np.bitwise_count(differ >> np.uint64(24)) <= 1) & (np.bitwise_count(differ >> np.uint64(8)) <= 2)
    return ok & (np.bitwise_count(differ) <= max_bits)


def links_within(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Positions of linked pairs that connect all near fingerprints: a tree for each connected set."""
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = near(prints[left] ^ prints[at], max_bits)
            if hit.any():
                new = left[hit]
                yield from zip(repeat(int(at)), new.tolist())
                reached.extend(new)
                left = left[~hit]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, block: int) -> Iterator[pa.RecordBatch]:
    """Links of the buckets in a partition sorted by key; buckets over ``block`` come out in numbered blocks."""
    names = ["a", "b", "key", "block"]

    def batch_of(a, b, key=None, number=None) -> pa.RecordBatch:
        a = np.asarray(a, np.uint64).view(np.int64)
        none = pa.nulls(len(a), pa.int64())
        b = none if b is None else pa.array(np.asarray(b, np.uint64).view(np.int64))
        more = [none, none] if key is None else [pa.array(np.full(len(a), v, np.int64)) for v in (key, number)]
        return pa.RecordBatch.from_arrays([pa.array(a), b, *more], names=names)

    key = np.zeros(0, np.int64)
    prints = np.zeros(0, np.uint64)
    crowded: list[int] = []  # key and next block number of a bucket that is being cut up

    def bucket(k: int, own: np.ndarray) -> Iterator[pa.RecordBatch]:
        ring = turned(own, (k >> 32) // len(CHAINS))
        if pairs := list(links_within(ring, max_bits)):
            a, b = np.array(pairs).T
            yield batch_of(own[a], own[b])

    def whole(key: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(key)))
        two = starts[sizes == 2]
        for start in range(SEGMENTS):  # most buckets with company hold a pair: compare them together
            own = two[(key[two] >> 32) // len(CHAINS) == start]
            hit = own[near(turned(prints[own] ^ prints[own + 1], start), max_bits)]
            if len(hit):
                yield batch_of(prints[hit], prints[hit + 1])
        for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            yield from bucket(int(key[s]), prints[s : s + n])

    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.concatenate([key, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if crowded:
            same = int(np.searchsorted(key, crowded[0], "right"))
            if same:
                yield batch_of(prints[:same], None, *crowded)
                crowded[1] += 1
                key, prints = key[same:], prints[same:]
            if len(key):
                crowded = []
            else:
                continue
        last = int(np.searchsorted(key, key[-1]))
        yield from whole(key[:last], prints[:last])
        key, prints = key[last:], prints[last:]
        if len(key) > block:
            yield batch_of(prints, None, int(key[0]), 0)
            crowded, key, prints = [int(key[0]), 1], key[:0], prints[:0]
    yield from whole(key, prints)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``max_bits`` bits of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            keys = chain_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(own, keys.shape[1]))], names=["key", "print"])

    buckets = prints.mapInArrow(keyed, "key long, print long").repartition("key").sortWithinPartitions("key", "print")
    schema = "a long, b long, key long, block long"
    found = materialize(buckets.mapInArrow(lambda b: _links(b, max_bits, block), schema))
    crowded = found.filter("key is not null")
    if crowded.isEmpty():
        return found.select("a", "b")

    # Every two blocks of a crowded bucket meet in a cell of their own.
    blocks = crowded.groupBy("key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    cells = crowded.join(blocks, "key").select("key", F.col("a").alias("print"), "block", other)
    cells = cells.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "print")

    def cell(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = table.column("print").to_numpy().view(np.uint64)
        ring = turned(own, (key[0].as_py() >> 32) // len(CHAINS))
        pairs = np.array(list(links_within(ring, max_bits)), np.int64).reshape(-1, 2)
        return pa.table({"a": own[pairs[:, 0]].view(np.int64), "b": own[pairs[:, 1]].view(np.int64)})

    return found.filter("key is null").select("a", "b").union(cells.groupBy("key", "i", "j").applyInArrow(cell, "a long, b long"))


def near_groups(documents: DataFrame, words: int = 3, max_bits: int = MAX_BITS, seed: int = 42) -> DataFrame:
    """One row per document row: doc_id, row (hash of the text), print (64-bit fingerprint as a long), component_id.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits, the document's own included; null
    ids never name a component that has another id. Texts without words, null
    ones too, have fingerprint 0 and are linked like any other.
    """
    rows = materialize(fingerprint_rows(documents, words, seed))
    distinct = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(distinct.select("print"), max_bits))
    joined = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(joined.join(lowest, "root").select("print", "component_id"), "print").select("doc_id", "row", "print", "component_id")


def one_of_each_group(documents: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents whose ``doc_id`` names their near-duplicate group, one row each; columns as given."""
    groups = near_groups(documents, words, max_bits).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = groups.groupBy("component_id").agg(F.min("row").alias("row"), F.count("*").alias("rows"))
    on = documents["doc_id"].cast("long").eqNullSafe(kept["component_id"]) & (F.xxhash64(documents["text"]) == kept["row"])
    rows = documents.join(kept, on, "left_semi")
    return rows if kept.filter("rows > 1").isEmpty() else rows.dropDuplicates(["doc_id"])
