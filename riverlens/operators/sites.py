"""Site dimension: catalog, name conflicts, registry locations, default choice, deduplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverlens.functions.columns import PARAMETERS, site_label
from riverlens.operators.samples import choose_sites

SAMPLE_COLUMNS = (
    "sample_id", "site_id", "site_name", "sampled_at", *PARAMETERS, "source_file", "loaded_at",
)


def site_catalog(samples: DataFrame) -> DataFrame:
    """Distinct (site_id, site_name) pairs with their pick-list label and distinct sample count."""
    return samples.groupBy("site_id", "site_name").agg(F.count_distinct("sample_id").alias("n_samples")).select(
        "site_id", "site_name", site_label(F.col("site_id"), F.col("site_name")).alias("label"), "n_samples"
    )


SITE_CATALOG_SQL = """
SELECT site_id, site_name, site_id::VARCHAR || ' - ' || site_name AS label, count(DISTINCT sample_id) AS n_samples
FROM water_samples GROUP BY site_id, site_name
"""


def site_name_conflicts(samples: DataFrame, registry: DataFrame) -> DataFrame:
    """Site ids recorded under two or more exact spellings, with use counts and the registered name."""
    uses = (
        samples.filter(F.col("site_name").isNotNull())
        .groupBy("site_id", "site_name")
        .agg(F.count_distinct("sample_id").alias("n_samples"))
    )
    # A site id has few spellings, so this window partition stays small.
    spellings = uses.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy("site_id")))
    conflicts = spellings.filter(F.col("n_names") >= 2).drop("n_names")
    reg = registry.select("site_id", F.col("site_name").alias("registered_name"))
    return conflicts.join(reg, "site_id", "left").select(
        "site_id",
        "site_name",
        "n_samples",
        "registered_name",
        (F.col("site_name") == F.col("registered_name")).alias("matches_registry"),
    )


SITE_NAME_CONFLICTS_SQL = """
WITH u AS (SELECT site_id, site_name, count(DISTINCT sample_id) AS n_samples FROM water_samples
           WHERE site_name IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM u WHERE site_id IN (SELECT site_id FROM u GROUP BY site_id HAVING count(*) >= 2))
SELECT c.site_id, c.site_name, c.n_samples, m.site_name AS registered_name, c.site_name = m.site_name AS matches_registry
FROM c LEFT JOIN monitoring_sites m USING (site_id)
"""


def selected_site_locations(samples: DataFrame, registry: DataFrame, sites: Iterable[int] | None = None) -> DataFrame:
    """Registry rows of the chosen sites that have samples; coordinates copied unchanged."""
    sampled = choose_sites(samples, sites).select("site_id").distinct()
    return registry.join(sampled, "site_id", "left_semi").select("site_id", "description", "longitude", "latitude")


SELECTED_SITE_LOCATIONS_SQL = """
SELECT site_id, description, longitude, latitude FROM monitoring_sites
WHERE site_id IN (SELECT site_id FROM water_samples)
"""


def default_sites(samples: DataFrame, n: int = 2) -> DataFrame:
    """The first n distinct named (site_id, site_name) pairs in load order (loaded_at, sample_id)."""
    if n < 0:
        raise ValueError("n must not be negative")
    firsts = (
        samples.filter(F.col("site_name").isNotNull())
        .groupBy("site_id", "site_name")
        .agg(F.min(F.struct("loaded_at", "sample_id")).alias("first_row"))
    )
    top = firsts.orderBy("first_row").limit(n)
    # Only n rows remain after the distributed top-n, so this window is tiny.
    return top.select(
        F.row_number().over(Window.orderBy("first_row")).cast("int").alias("rank"), "site_id", "site_name"
    )


DEFAULT_SITES_SQL = """
SELECT row_number() OVER (ORDER BY min(loaded_at), min(sample_id))::INT AS rank, site_id, site_name
FROM (SELECT site_id, site_name, loaded_at, sample_id,
      row_number() OVER (PARTITION BY site_id, site_name ORDER BY loaded_at, sample_id) AS k FROM water_samples
      WHERE site_name IS NOT NULL) WHERE k = 1
GROUP BY site_id, site_name ORDER BY rank LIMIT 2
"""


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per distinct sample: repeated loads and re-sent copies collapse to the earliest load.

    Rows agreeing on site, name, time and all eight parameters (NULL equals
    NULL, NaN equals NaN) are one sample; the row with the earliest loaded_at,
    then smallest sample_id, is kept. One hash aggregate with ``min_by`` does
    it: exact copies under one sample_id fall in the same group too.
    """
    key = ["site_id", "site_name", "sampled_at", *PARAMETERS]
    kept = samples.groupBy(*key).agg(
        F.min_by(F.struct(*SAMPLE_COLUMNS), F.struct("loaded_at", "sample_id")).alias("row")
    )
    return kept.select(*[F.col(f"row.{c}").alias(c) for c in SAMPLE_COLUMNS])


DEDUPE_SAMPLES_SQL = """
SELECT sample_id, site_id, site_name, sampled_at, tds, nitrate, oxygen, ph, turbidity, flow, conductivity,
       water_temp, source_file, loaded_at FROM water_samples
QUALIFY row_number() OVER (PARTITION BY site_id, site_name, sampled_at, tds, nitrate, oxygen, ph, turbidity,
        flow, conductivity, water_temp ORDER BY loaded_at, sample_id) = 1
"""
