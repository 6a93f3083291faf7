"""Ward clustering of any number of points, in rounds over blocks of near clusters.

Each round cuts space into blocks of about ``BLOCK_SIZE`` clusters. A task takes
one block and merges clusters that are each other's nearest neighbour, as long as
the faces of the block are farther away than that neighbour, so that no cluster
outside can be nearer. Ward's distance never shrinks by merging such pairs, so
their order does not matter and the result is the one of always merging the
closest pair. The next round cuts what is left elsewhere; the last has one block.

A cluster is named by its smallest leaf and its size, which no two clusters share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.functions.columns import INDEX_PARAMETERS
from riverlens.operators.describe import site_profiles
from riverlens.operators.ordering import positions
from riverlens.operators.samples import check_parameters
from riverlens.session import materialize

#: Clusters per block; a task's time grows with its square.
BLOCK_SIZE = 2000
#: Blocks per round. They are cut by a sample of 16 clusters for each, which the driver holds.
MAX_BLOCKS = 2048

CLUSTER = "leaf long, size long, height double, centre array<double>"
MERGE = "left_leaf long, left_size long, right_leaf long, right_size long"


def cut_space(sample: np.ndarray, blocks: int, draw: np.random.Generator):
    """A tree of cuts (axis, value, below, above) near the medians of the widest axes; None is a block."""
    if blocks < 2 or len(sample) < 2:
        return None
    axis = int(np.argmax(sample.std(axis=0)))
    values = np.unique(sample[:, axis])
    if len(values) < 2:
        return None
    cut = max(float(np.quantile(sample[:, axis], draw.uniform(0.4, 0.6))), float(values[1]))
    below = sample[:, axis] < cut
    return axis, cut, cut_space(sample[below], blocks - blocks // 2, draw), cut_space(sample[~below], blocks // 2, draw)


def locate(tree, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block number of each point and its distance to the nearest face of that block."""
    block, margin = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.inf)
    todo = [(tree, np.arange(len(points)), 1)]
    while todo:
        node, rows, number = todo.pop()
        if node is None:
            block[rows] = number
            continue
        axis, cut, below, above = node
        x = points[rows, axis]
        margin[rows] = np.minimum(margin[rows], np.abs(x - cut))
        todo += [(below, rows[x < cut], 2 * number), (above, rows[x >= cut], 2 * number + 1)]
    return block, margin


def merge_block(block: pd.DataFrame) -> pd.DataFrame:
    """Merges within one block that no cluster outside it can forestall, and the clusters then left.

    Follows nearest neighbours from cluster to cluster until two name each other.
    A chain that reaches a cluster whose nearest neighbour may lie outside waits for the next round.
    """
    block = block.sort_values(["leaf"], ignore_index=True)
    leaf, size, height = (block[c].to_numpy().copy() for c in ("leaf", "size", "height"))
    margin, centre = block["margin"].to_numpy().copy(), np.stack(block["centre"].to_numpy()).copy()
    live, waiting = np.ones(len(leaf), dtype=bool), np.zeros(len(leaf), dtype=bool)
    merges, chain = [], []
    while chain or (live & ~waiting).any():
        if not chain:
            chain = [int(np.argmax(live & ~waiting))]
        a = chain[-1]
        gap = np.sqrt(2.0 * size[a] * size / (size[a] + size)) * np.linalg.norm(centre - centre[a], axis=1)
        gap[~live] = gap[a] = np.inf
        b = int(np.argmin(gap))
        if len(chain) > 1 and gap[chain[-2]] <= gap[b]:
            b = chain[-2]
        # The nearest that a single leaf beyond the faces could be; larger clusters are farther.
        beyond = np.sqrt(2.0 * size[a] / (size[a] + 1.0)) * margin[a]
        if waiting[b] or not gap[b] < np.inf or gap[b] > beyond:
            waiting[chain] = True
            chain = []
        elif len(chain) > 1 and b == chain[-2]:
            del chain[-2:]
            both = size[a] + size[b]
            children = (leaf[a], size[a], leaf[b], size[b])
            # The merged centre lies between the two, so its margin is at least their weighted mean.
            margin[a] = min(margin[a], margin[b]) if np.isinf(margin[a]) else (size[a] * margin[a] + size[b] * margin[b]) / both
            centre[a] = (size[a] * centre[a] + size[b] * centre[b]) / both
            # Rounding must not put a merge before the ones it is made of.
            height[a] = max(gap[b], height[a], height[b])
            leaf[a], size[a], live[b] = min(leaf[a], leaf[b]), both, False
            merges.append((leaf[a], both, height[a], None, *children))
        else:
            chain.append(b)
    left = [(leaf[i], size[i], height[i], centre[i], None, None, None, None) for i in np.flatnonzero(live)]
    columns = ["leaf", "size", "height", "centre", "left_leaf", "left_size", "right_leaf", "right_size"]
    return pd.DataFrame(merges + left, columns=columns).astype({c: "Int64" for c in columns[4:]})


def merge_copies(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clusters, merges): points at one place become one cluster, joined one after the other at distance 0."""
    clusters = points.groupBy("centre").agg(F.min("leaf").alias("first"), F.count("*").alias("size"))
    ranked = positions(points, ["centre", "leaf"])
    starts = ranked.groupBy("centre").agg(F.min("position").alias("start"), F.min("leaf").alias("first"), F.count("*").alias("n"))
    later = ranked.join(starts.filter("n > 1"), "centre").filter("position > start")
    merges = later.selectExpr(
        "first leaf", "position - start + 1 size", "0D height", "first left_leaf", "position - start left_size", "leaf right_leaf", "1L right_size"
    )
    return clusters.selectExpr("first leaf", "size", "0D height", "centre"), merges


def merge_table(points: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Ward merges of ``points`` (leaf 0..n-1, centre) by distance: step, left_id, right_id, distance, size.

    Merge i creates cluster n + i. A round that merges fewer than a tenth of its
    clusters doubles the size of the next blocks, so the rounds always end.
    """
    clusters, merges = merge_copies(points)
    clusters = materialize(clusters)
    count, n, draw = clusters.count(), points.count(), np.random.default_rng(0)
    while count > 1:
        blocks = min(-(-count // block_size), MAX_BLOCKS)
        tree = None
        if blocks > 1:
            some = clusters.orderBy(F.xxhash64("leaf", F.lit(count))).limit(16 * blocks).select("centre").collect()
            tree = cut_space(np.array([r["centre"] for r in some]), blocks, draw)

        def place(frames: Iterator[pd.DataFrame], tree=tree) -> Iterator[pd.DataFrame]:
            for f in frames:
                if len(f):
                    block, margin = locate(tree, np.stack(f["centre"].to_numpy()))
                    yield f.assign(block=block, margin=margin)

        placed = clusters.mapInPandas(place, f"{CLUSTER}, block long, margin double")
        done = materialize(placed.groupBy("block").applyInPandas(merge_block, f"{CLUSTER}, {MERGE}"))
        merges = merges.union(done.filter("centre is null").drop("centre"))
        clusters = done.filter("centre is not null").select("leaf", "size", "height", "centre")
        left = clusters.count()
        if tree is None and left > 1:
            raise ValueError("points must be finite")
        if left > 0.9 * count:
            block_size *= 2
        count = left
    # A merge is larger than those it is made of, so size settles equal distances.
    numbered = materialize(positions(merges, ["height", "size", "leaf"]))
    ids = numbered.select("leaf", "size", (F.col("position") - 1 + n).alias("id"))
    for side in ("left", "right"):
        names = ids.select(F.col("leaf").alias(f"{side}_leaf"), F.col("size").alias(f"{side}_size"), F.col("id").alias(f"{side}_made"))
        numbered = numbered.join(names, [f"{side}_leaf", f"{side}_size"], "left")
    a, b = F.coalesce("left_made", "left_leaf"), F.coalesce("right_made", "right_leaf")
    return numbered.select(
        (F.col("position") - 1).cast("int").alias("step"),
        F.least(a, b).cast("int").alias("left_id"),
        F.greatest(a, b).cast("int").alias("right_id"),
        F.col("height").alias("distance"),
        F.col("size").cast("int").alias("size"),
    )


def ward_linkage(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Ward hierarchy of site names, in binary order, over their unscaled mean profiles."""
    params = check_parameters(parameters, default=INDEX_PARAMETERS, minimum=2)
    profiles = positions(site_profiles(samples, sites, params), ["site_name"])
    return merge_table(materialize(profiles.select((F.col("position") - 1).alias("leaf"), F.array(*params).alias("centre"))))
