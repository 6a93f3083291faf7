"""PCA against NumPy, and k-means validity."""

from __future__ import annotations

import math

import numpy as np

from riverlens.operators import cluster
from riverlens.plans import jobs
from tests.conftest import duck
from tests.samples_factory import make_samples

IDX = ["tds", "nitrate", "oxygen", "ph", "turbidity"]


def complete_matrix(folder, need_name=True):
    rows = duck(folder).execute(
        "SELECT sample_id, tds, nitrate, oxygen, ph, turbidity FROM (SELECT * FROM water_samples "
        "QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at) = 1) WHERE "
        + ("site_name IS NOT NULL AND " if need_name else "")
        + "tds IS NOT NULL AND nitrate IS NOT NULL AND NOT isnan(nitrate) AND oxygen IS NOT NULL AND ph IS NOT NULL "
        "AND turbidity IS NOT NULL AND NOT isnan(turbidity)"
    ).fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[1:] for r in rows], dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    return ids, z


def test_pca_matches_numpy(spark, sf001):
    ids, z = complete_matrix(sf001)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    for c in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] *= -1
    ratios = {r.component: r.ratio for r in jobs.pca_explained_variance(spark, sf001).collect()}
    assert math.isclose(ratios[1], vals[0] / vals.sum(), rel_tol=1e-9)
    assert math.isclose(ratios[2], vals[1] / vals.sum(), rel_tol=1e-9)
    got = {r.sample_id: (r.pc1, r.pc2) for r in jobs.pca_scores(spark, sf001).collect()}
    scores = z @ vecs[:, :2]
    assert len(got) == len(ids)
    for i, s in zip(ids, scores):
        assert math.isclose(got[i][0], s[0], abs_tol=1e-9) and math.isclose(got[i][1], s[1], abs_tol=1e-9)


def test_pca_on_a_line(spark):
    rows = [{"tds": float(x), "nitrate": 2.0 * x, "oxygen": 1.0, "ph": 7.0, "turbidity": 3.0} for x in range(10)]
    df = make_samples(spark, rows)
    ratios = {r.component: r.ratio for r in cluster.pca_explained_variance(df, parameters=["tds", "nitrate"]).collect()}
    assert math.isclose(ratios[1], 1.0) and abs(ratios[2]) < 1e-12
    x = np.arange(10.0)
    zx = (x - x.mean()) / x.std()
    got = sorted(r.pc1 for r in cluster.pca_scores(df, parameters=["tds", "nitrate"]).collect())
    assert np.allclose(got, sorted(math.sqrt(2) * zx))
    assert cluster.pca_scores(make_samples(spark, rows[:9]), parameters=["tds", "nitrate"]).count() == 0


def test_kmeans_assignment_is_stable(spark, sf001):
    out = jobs.kmeans_clusters(spark, sf001)
    ids, z = complete_matrix(sf001, need_name=False)
    rows = {r.sample_id: r.cluster for r in out.collect()}
    labelled = {i: c for i, c in rows.items() if c is not None}
    assert set(labelled.values()) == {0, 1, 2}
    pos = {i: k for k, i in enumerate(ids)}
    common = [i for i in labelled if i in pos]
    zz = np.array([z[pos[i]] for i in common])
    lab = np.array([labelled[i] for i in common])
    means = np.array([zz[lab == c].mean(axis=0) for c in range(3)])
    d = ((zz[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(lab)), lab] <= d.min(axis=1) + 1e-9)
