"""Physical plans: filters and projections reach the scan, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from riverlens.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_site_filter_and_projection_reach_the_scan(spark, sf001):
    df = jobs.summary_stats(spark, sf001, sites=[20417, 100000], parameters=["tds"])
    text = plan_text(df)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("In(site_id, [100000,20417])" in line or "In(site_id, [20417,100000])" in line for line in pushed)
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]
    assert scan and all("nitrate" not in line and "source_file" not in line for line in scan)


@pytest.mark.parametrize(
    "name",
    [
        "summary_stats",
        "boxplot_stats",
        "correlation_matrix",
        "water_quality_index",
        "rolling_mean",
        "autocorrelation",
        "seasonal_decomposition",
        "delivery_validation_report",
    ],
)
def test_no_row_at_a_time_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_sample_windows_are_partitioned(spark, sf001):
    text = plan_text(jobs.series_positions(spark, sf001))
    for line in text.splitlines():
        if line.strip().startswith("Window") or "+- Window" in line:
            assert "site_id" in line and "parameter" in line, line


@pytest.mark.parametrize("name", ["rolling_mean", "seasonal_decomposition", "training_rows"])
def test_site_choice_of_series_jobs_reaches_the_scan(spark, sf001, name):
    pushed = [x for x in plan_text(getattr(jobs, name)(spark, sf001, sites=[20417])).splitlines() if "PushedFilters" in x]
    assert pushed and all("EqualTo(site_id,20417)" in x or "In(site_id, [20417])" in x for x in pushed)


@pytest.mark.parametrize("name", ["autocorrelation", "partial_autocorrelation"])
def test_a_large_series_is_spread_over_tasks(spark, sf001, name):
    """With broadcasts off, samples are only ever joined within a key range, never gathered by series."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [x for x in plan_text(getattr(jobs, name)(spark, sf001)).splitlines() if "Join" in x]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert joins and all("_pid" in x for x in joins)


@pytest.mark.parametrize("name", ["monthly_means", "annual_means"])
def test_cross_tabs_read_the_samples_once(spark, sf001, name):
    """Periods and sites come from the means, which are written down, not from the samples again."""
    assert "FileScan" not in plan_text(getattr(jobs, name)(spark, sf001))
