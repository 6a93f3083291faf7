"""Correlations, scaling, index and site operators against DuckDB statements."""

from __future__ import annotations

import pytest

from riverlens.operators import correlate, quality, sites
from riverlens.plans import jobs
from tests.conftest import assert_same_rows, oracle_rows, spark_rows

CASES = [
    ("correlation_matrix", correlate.CORRELATION_MATRIX_SQL),
    ("correlation_pairs", correlate.CORRELATION_PAIRS_SQL),
    ("strong_correlations", correlate.STRONG_CORRELATIONS_SQL),
    ("top_correlated_pairs", correlate.TOP_CORRELATED_PAIRS_SQL),
    ("rank_correlation", correlate.RANK_CORRELATION_SQL),
    ("minmax_normalize", quality.MINMAX_NORMALIZE_SQL),
    ("water_quality_index", quality.WATER_QUALITY_INDEX_SQL),
    ("wqi_site_ranking", quality.WQI_SITE_RANKING_SQL),
    ("wqi_monthly", quality.WQI_MONTHLY_SQL),
    ("radar_profile", quality.RADAR_PROFILE_SQL),
    ("standardize_parameters", quality.STANDARDIZE_PARAMETERS_SQL),
    ("site_catalog", sites.SITE_CATALOG_SQL),
    ("site_name_conflicts", sites.SITE_NAME_CONFLICTS_SQL),
    ("selected_site_locations", sites.SELECTED_SITE_LOCATIONS_SQL),
    ("default_sites", sites.DEFAULT_SITES_SQL),
    ("dedupe_samples", sites.DEDUPE_SAMPLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, name)(spark, folder))
    assert_same_rows(got, oracle_rows(folder, sql))
