"""Regional views: basin summaries against DuckDB, trend map against the trend test."""

from __future__ import annotations

import pytest

from riverlens.operators import regional
from riverlens.plans import jobs
from tests.conftest import assert_same_rows, oracle_rows, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_basin_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_rows(jobs.basin_summary(spark, folder)), oracle_rows(folder, regional.BASIN_SUMMARY_SQL))


def test_site_trend_map_keeps_registered_sites(spark, sf001):
    trends = {(r.site_id, r.parameter): r.trend for r in jobs.mann_kendall_trend(spark, sf001, parameters=["tds"]).collect()}
    registered = {r[0] for r in oracle_rows(sf001, "SELECT site_id FROM monitoring_sites")}
    got = jobs.site_trend_map(spark, sf001, parameters=["tds"]).collect()
    assert {(r.site_id, r.parameter) for r in got} == {k for k in trends if k[0] in registered}
    assert all(trends[(r.site_id, r.parameter)] == r.trend for r in got)
