"""Regional views: river-basin summaries and trend verdicts placed on the map.

Samples are reduced per (site, parameter) before they meet the site registry,
so the join handles one row per site and parameter instead of every sample,
and a site holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.operators.samples import SAMPLES_CTE, check_parameters, observations


def basin_summary(samples: DataFrame, registry: DataFrame, parameters: Sequence[str] | None = None) -> DataFrame:
    """Per river basin and parameter: sites with values, values, mean, min and max.

    Sites missing from the registry are gathered under a NULL basin.
    """
    params = check_parameters(parameters)
    obs = observations(samples, None, params, present_only=True)
    per_site = obs.groupBy("site_id", "parameter").agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    basins = registry.select("site_id", "basin")
    joined = per_site.join(basins, "site_id", "left")
    return joined.groupBy("basin", "parameter").agg(
        F.count_distinct("site_id").alias("n_sites"),
        F.sum("n").alias("n_values"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.min("lo").alias("min"),
        F.max("hi").alias("max"),
    )


BASIN_SUMMARY_SQL = f"""
WITH {SAMPLES_CTE},
o AS (SELECT site_id, parameter, value FROM s
      UNPIVOT (value FOR parameter IN (tds, nitrate, oxygen, ph, turbidity, flow, conductivity, water_temp)))
SELECT m.basin, o.parameter, count(DISTINCT o.site_id) AS n_sites, count(*) AS n_values, avg(o.value) AS mean,
       min(o.value) AS min, max(o.value) AS max
FROM o LEFT JOIN monitoring_sites m USING (site_id)
GROUP BY m.basin, o.parameter
"""


def site_trend_map(trends: DataFrame, registry: DataFrame) -> DataFrame:
    """Trend verdicts of registered sites with their coordinates and basin, for mapping."""
    return trends.join(registry.select("site_id", "site_name", "basin", "longitude", "latitude"), "site_id").select(
        "site_id", "site_name", "basin", "longitude", "latitude", "parameter", "n", "z", "p", "trend"
    )
