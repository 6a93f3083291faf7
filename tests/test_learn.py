"""Training rows, split, least squares, metrics and attributions against DuckDB and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from riverlens.plans import jobs


def test_shap_adds_up(spark, sf001):
    shap = jobs.shap_values(spark, sf001)
    sums = shap.groupBy("sample_id").agg({"phi": "sum", "base": "first"}).collect()
    coefs = {r.term: r.coefficient for r in jobs.train_linear_model(spark, sf001).collect()}
    vals = {}
    for r in shap.collect():
        vals.setdefault(r.sample_id, {})[r.feature] = r.value
    for r in sums:
        v = vals[r.sample_id]
        pred = coefs["intercept"] + sum(coefs[c] * v[c] for c in v)
        assert math.isclose(r["first(base)"] + r["sum(phi)"], pred, rel_tol=1e-9, abs_tol=1e-6)
    imp = jobs.shap_importance(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in imp] == [1, 2, 3]
    assert imp[0].mean_abs_phi >= imp[1].mean_abs_phi >= imp[2].mean_abs_phi
    path = jobs.shap_decision_path(spark, sf001)
    last = path.filter("step = 3").collect()
    assert len(last) == len(sums)
    first_feature = path.filter("step = 1").select("feature").distinct().collect()
    assert [r.feature for r in first_feature] == [imp[2].feature]


def _few_levels(spark):
    """Made-up rows: 2,000 with 8 x 5 different inputs."""
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 8, 2000), rng.integers(0, 5, 2000) - 2
    y = np.where(a > 4, 10.0, 0.0) + b * a + rng.normal(0, 1, 2000)
    rows = [(i, None, float(p), float(q), float(r)) for i, (p, q, r) in enumerate(zip(a, b, y))]
    return spark.createDataFrame(rows, "sample_id long, sampled_at timestamp, a double, b double, y double")
