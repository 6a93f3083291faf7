"""Ward merges against always merging the closest pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riverlens.operators import describe, ward
from riverlens.plans import jobs
from riverlens.sources import tables


def naive_ward(points):
    clusters = {i: [i] for i in range(len(points))}
    merges, new = [], len(points)
    while len(clusters) > 1:
        keys = sorted(clusters)
        size = np.array([len(clusters[k]) for k in keys], dtype=float)
        centre = np.array([points[clusters[k]].mean(axis=0) for k in keys])
        gap = np.linalg.norm(centre[:, None] - centre[None], axis=2) * np.sqrt(2 * size[:, None] * size / (size[:, None] + size))
        gap[np.tril_indices(len(keys))] = np.inf
        i, j = np.unravel_index(np.argmin(gap), gap.shape)
        clusters[new] = clusters.pop(keys[i]) + clusters.pop(keys[j])
        merges.append((keys[i], keys[j], float(gap[i, j]), len(clusters[new])))
        new += 1
    return merges


def merged(spark, points, **kw):
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "leaf long, centre array<double>")
    return [tuple(r)[1:] for r in ward.merge_table(table.repartition(3), **kw).orderBy("step").collect()]


def assert_same_merges(got, expected):
    assert [(a, b, s) for a, b, _, s in got] == [(a, b, s) for a, b, _, s in expected]
    assert all(math.isclose(g[2], e[2], rel_tol=1e-9) for g, e in zip(got, expected))


def test_four_points_on_a_line(spark):
    got = merged(spark, [(0, 0), (1, 0), (5, 0), (20, 0)])
    assert [(a, b, round(d, 6), s) for a, b, d, s in got] == [(0, 1, 1.0, 2), (2, 4, 5.196152, 3), (3, 5, 22.045408, 4)]


@pytest.mark.parametrize("block_size", [12, 2000])
def test_blocks_of_any_size_give_the_merges_of_the_closest_pairs(spark, block_size):
    points = np.random.default_rng(5).normal(size=(150, 3)) * [50, 5, 1]
    assert_same_merges(merged(spark, points, block_size=block_size), naive_ward(points))


def test_copies_join_first_at_distance_zero(spark):
    points = np.array([(1, 1), (4, 4), (1, 1), (9, 0), (1, 1), (4, 4)], dtype=float)
    got = merged(spark, points, block_size=2)
    assert sorted(d for _, _, d, _ in got)[:3] == [0, 0, 0] and got[-1][3] == 6
    assert np.allclose([d for _, _, d, _ in got], [d for _, _, d, _ in naive_ward(points)])
    made = {i: 1 for i in range(6)} | {6 + i: s for i, (_, _, _, s) in enumerate(got)}
    assert all(a < b < 6 + i and made[a] + made[b] == s for i, (a, b, _, s) in enumerate(got))


def test_fewer_than_two_points_merge_nothing(spark):
    assert merged(spark, []) == [] and merged(spark, [(1, 2)]) == []


def test_site_names_on_tables(spark, sf001):
    profiles = describe.site_profiles(tables.water_samples(spark, sf001)).collect()
    points = np.array([r[1:] for r in sorted(profiles, key=lambda r: r["site_name"].encode())])
    assert_same_merges([tuple(r)[1:] for r in jobs.ward_linkage(spark, sf001).orderBy("step").collect()], naive_ward(points))
