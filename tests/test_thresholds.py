"""Minimum sizes of the per-series analyses, at the minimum and one below."""

from __future__ import annotations

import datetime as dt

import numpy as np

from riverlens.operators import cluster
from tests.samples_factory import make_samples


def monthly_rows(n_months, start=2010, value=lambda m: float(m % 5 + m)):
    return [{"sampled_at": dt.datetime(start + m // 12, m % 12 + 1, 3), "tds": value(m)} for m in range(n_months)]


def daily_rows(n, value=lambda i: float((i * 7) % 11)):
    return [{"sampled_at": dt.datetime(2020, 1, 1) + dt.timedelta(days=i), "tds": value(i)} for i in range(n)]


def test_kmeans_needs_more_than_ten_rows(spark):
    rng = np.random.default_rng(2)
    rows = [{"tds": float(x), "nitrate": float(y)} for x, y in rng.normal(size=(11, 2))]
    eleven = cluster.kmeans_clusters(make_samples(spark, rows), parameters=["tds", "nitrate"]).collect()
    assert {r.cluster for r in eleven} == {0, 1, 2}
    ten = cluster.kmeans_clusters(make_samples(spark, rows[:10]), parameters=["tds", "nitrate"]).collect()
    assert len(ten) == 10 and all(r.cluster is None for r in ten)


def test_kmeans_recovers_blobs_and_leaves_incomplete_rows_unlabelled(spark):
    rng = np.random.default_rng(4)
    rows = []
    for cx, cy in ((0, 0), (50, 50), (-50, 60)):
        for x, y in rng.normal(size=(10, 2)):
            rows.append({"tds": cx + float(x), "nitrate": cy + float(y)})
    rows.append({"tds": 1.0, "nitrate": None})
    out = cluster.kmeans_clusters(make_samples(spark, rows), parameters=["tds", "nitrate"]).orderBy("sample_id").collect()
    labels = [r.cluster for r in out]
    assert labels[-1] is None
    groups = [set(labels[i:i + 10]) for i in (0, 10, 20)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3
