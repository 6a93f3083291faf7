"""Counts above regulatory limits, and constant parameters, whose tiny rounding errors must not count as variation."""

from __future__ import annotations

import pytest

from riverlens.operators import compliance, correlate, quality
from riverlens.plans import jobs
from tests.conftest import assert_same_rows, oracle_rows, spark_rows
from tests.samples_factory import day, make_samples


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exceedance_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_rows(jobs.exceedance_counts(spark, folder)), oracle_rows(folder, compliance.EXCEEDANCE_COUNTS_SQL))


def test_a_value_at_the_limit_complies_and_resent_samples_count_once(spark):
    rows = [{"sampled_at": day(i), "tds": v, "ph": 7} for i, v in enumerate([499, 500, 501, float("nan")])]
    rows += [rows[2], {"sampled_at": None, "tds": 900}]
    limits = spark.createDataFrame([("tds", 500.0), ("ph", float("nan")), ("flow", None)], "parameter string, upper_limit double")
    assert [tuple(r) for r in compliance.exceedance_counts(make_samples(spark, rows), limits).collect()] == [(1, "tds", 2020, 500.0, 3, 1)]


def test_constant_parameters_have_no_spread(spark):
    coalesced = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        samples = make_samples(spark, [{"sampled_at": day(i), "tds": i * i % 97, "ph": 7.3} for i in range(517)]).repartition(5)
        z = quality.standardize_parameters(samples, parameters=["tds", "ph"]).filter("parameter = 'ph'").collect()
        assert len(z) == 517 and {r.z for r in z} == {0.0}
        for table, value in ((correlate.correlation_matrix, "r"), (correlate.rank_correlation, "rho")):
            cells = {(r.parameter_1, r.parameter_2): r[value] for r in table(samples, parameters=["tds", "ph"]).collect()}
            assert cells[("ph", "ph")] is None and cells[("tds", "ph")] is None and abs(cells[("tds", "tds")] - 1) < 1e-9
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
