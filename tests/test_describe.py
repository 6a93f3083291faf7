"""Descriptive statistics against DuckDB statements of the same questions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverlens.operators import describe
from riverlens.plans import jobs
from riverlens.sources import tables
from tests.conftest import assert_same_rows, oracle_rows, spark_rows

CASES = [
    ("summary_stats", describe.SUMMARY_STATS_SQL),
    ("boxplot_stats", describe.BOXPLOT_STATS_SQL),
    ("boxplot_outliers", describe.BOXPLOT_OUTLIERS_SQL),
    ("monthly_means", describe.MONTHLY_MEANS_SQL),
    ("annual_means", describe.ANNUAL_MEANS_SQL),
    ("seasonal_means", describe.SEASONAL_MEANS_SQL),
    ("site_month_means", describe.SITE_MONTH_MEANS_SQL),
    ("site_profiles", describe.SITE_PROFILES_SQL),
    ("parameter_coverage", describe.PARAMETER_COVERAGE_SQL),
    ("time_series_points", describe.TIME_SERIES_POINTS_SQL),
    ("dashboard_overview", describe.DASHBOARD_OVERVIEW_SQL),
    ("flow_vs_parameter", describe.FLOW_VS_PARAMETER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, name)(spark, folder))
    assert_same_rows(got, oracle_rows(folder, sql))


def test_box_plots_meet_a_site_in_few_tasks(spark, sf001):
    samples = tables.water_samples(spark, sf001)
    rows = describe._box_obs(samples, None, None).select("site_name", F.spark_partition_id().alias("task"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.distinct().count() < rows.select("site_name").distinct().count() + tasks
