"""Monthly series, positions and autocorrelation against DuckDB and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from riverlens.plans import jobs
from riverlens.sources import tables


def _decompose(v):
    """Classical additive decomposition with a centred 2x12 average (NumPy statement)."""
    v = np.asarray(v, dtype=float)
    n = len(v)
    trend = np.full(n, np.nan)
    w = np.r_[0.5, np.ones(11), 0.5] / 12
    for t in range(6, n - 6):
        trend[t] = np.dot(w, v[t - 6:t + 7])
    d = v - trend
    phase = np.array([np.nanmean(d[i::12]) for i in range(12)])
    phase -= phase.mean()
    seasonal = np.tile(phase, n // 12 + 1)[:n]
    return trend, seasonal, v - trend - seasonal


def test_decomposition_matches_numpy_on_tables(spark, sf001):
    got = {}
    for r in jobs.seasonal_decomposition(spark, sf001, parameters=["tds", "oxygen"]).collect():
        got.setdefault((r.site_name, r.parameter), []).append(r)
    assert got
    for key, rows in got.items():
        rows.sort(key=lambda r: r.month_end)
        trend, seasonal, resid = _decompose([r.value for r in rows])
        for r, t, s, e in zip(rows, trend, seasonal, resid):
            assert (r.trend is None) == np.isnan(t)
            assert abs(r.seasonal - s) < 1e-7
            if r.trend is not None:
                assert abs(r.trend - t) < 1e-7 and abs(r.resid - e) < 1e-7
