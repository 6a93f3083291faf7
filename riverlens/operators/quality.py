"""Min-max scaling, the relative water quality index, radar profiles and z-scores.

Scaling bounds and weights are global one-row aggregates (one column per
parameter). They enter the row expressions as scalar subqueries: Spark merges
them into one aggregate job, evaluates it once and uses the values as
constants, so the sample rows are neither joined nor shuffled for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.functions.columns import INDEX_PARAMETERS, month_start
from riverlens.operators.ordering import positions
from riverlens.operators.samples import (
    SAMPLES_CTE,
    check_parameters,
    complete_rows,
    dated,
    long_form,
    named,
    prepare,
)


def _bounds(df: DataFrame, params: Sequence[str]) -> DataFrame:
    """One row: min_<p> and max_<p> of every parameter over present values."""
    return df.agg(*[F.min(p).alias(f"min_{p}") for p in params], *[F.max(p).alias(f"max_{p}") for p in params])


def _scalar(one_row: DataFrame, name: str) -> F.Column:
    """A column of a one-row DataFrame as a scalar subquery."""
    return one_row.select(name).scalar()


def _scaled(p: str, bounds: DataFrame) -> F.Column:
    lo, hi = _scalar(bounds, f"min_{p}"), _scalar(bounds, f"max_{p}")
    return F.try_divide(F.col(p) - lo, hi - lo)


def minmax_normalize(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """(value - min) / (max - min) per parameter over all chosen samples; NULL when max = min."""
    params = check_parameters(parameters)
    prepared = prepare(samples, sites, params)
    bounds = _bounds(prepared, params)
    scaled = prepared.select(
        "sample_id", *[F.struct(F.col(p).alias("value"), _scaled(p, bounds).alias("scaled")).alias(p) for p in params]
    )
    return (
        long_form(scaled, params, ids=["sample_id"])
        .filter(F.col("value.value").isNotNull())
        .select("sample_id", "parameter", F.col("value.value").alias("value"), F.col("value.scaled").alias("scaled"))
    )


MINMAX_NORMALIZE_SQL = f"""
WITH {SAMPLES_CTE},
o AS (SELECT sample_id, parameter, value FROM s
      UNPIVOT (value FOR parameter IN (tds, nitrate, oxygen, ph, turbidity, flow, conductivity, water_temp))),
b AS (SELECT parameter, min(value) AS lo, max(value) AS hi FROM o GROUP BY parameter)
SELECT sample_id, parameter, value, CASE WHEN hi > lo THEN (value - lo) / (hi - lo) END AS scaled
FROM o JOIN b USING (parameter)
"""


def index_weights(catalog: DataFrame) -> DataFrame:
    """One row with w_<p>: the catalog's index weight of each index parameter."""
    return catalog.agg(
        *[F.max(F.when(F.col("parameter") == p, F.col("index_weight"))).alias(f"w_{p}") for p in INDEX_PARAMETERS]
    )


def water_quality_index(samples: DataFrame, catalog: DataFrame, sites: Iterable[int] | None = None) -> DataFrame:
    """Relative index per sample: sum of weight * min-max scaled value over the index parameters.

    A missing value or a constant parameter adds 0 and weights are not
    rescaled, so the index is relative to the chosen sites and rises with
    pollutant levels; higher is not better.
    """
    params = list(INDEX_PARAMETERS)
    prepared = prepare(samples, sites, params)
    bounds = _bounds(prepared, params)
    weights = index_weights(catalog)
    terms = [F.coalesce(_scalar(weights, f"w_{p}") * _scaled(p, bounds), F.lit(0.0)) for p in params]
    wqi = terms[0]
    for t in terms[1:]:
        wqi = wqi + t
    return prepared.select("sample_id", "site_id", "site_name", "sampled_at", wqi.alias("wqi"))


_WQI_CTE = f"""{SAMPLES_CTE},
b AS (SELECT min(tds) AS a1, max(tds) AS b1, min(nitrate) AS a2, max(nitrate) AS b2, min(oxygen) AS a3,
      max(oxygen) AS b3, min(ph) AS a4, max(ph) AS b4, min(turbidity) AS a5, max(turbidity) AS b5 FROM s),
q AS (SELECT s.sample_id, s.site_id, s.site_name, s.sampled_at,
      coalesce(0.2 * CASE WHEN b1 > a1 THEN (tds - a1) / (b1 - a1) END, 0)
    + coalesce(0.2 * CASE WHEN b2 > a2 THEN (nitrate - a2) / (b2 - a2) END, 0)
    + coalesce(0.2 * CASE WHEN b3 > a3 THEN (oxygen - a3) / (b3 - a3) END, 0)
    + coalesce(0.2 * CASE WHEN b4 > a4 THEN (ph - a4) / (b4 - a4) END, 0)
    + coalesce(0.2 * CASE WHEN b5 > a5 THEN (turbidity - a5) / (b5 - a5) END, 0) AS wqi FROM s, b)"""

WATER_QUALITY_INDEX_SQL = f"WITH {_WQI_CTE} SELECT * FROM q"


def wqi_site_ranking(samples: DataFrame, catalog: DataFrame, sites: Iterable[int] | None = None) -> DataFrame:
    """Site names by mean index, rank 1 highest; ties by name."""
    scored = named(water_quality_index(samples, catalog, sites))
    means = scored.groupBy("site_name").agg(F.avg("wqi").alias("wqi"))
    ranked = positions(means, [F.desc("wqi"), F.asc("site_name")], out="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "site_name", "wqi")


WQI_SITE_RANKING_SQL = f"""WITH {_WQI_CTE}
SELECT row_number() OVER (ORDER BY avg(wqi) DESC, site_name)::INT AS rank, site_name, avg(wqi) AS wqi
FROM q WHERE site_name IS NOT NULL GROUP BY site_name"""


def wqi_monthly(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean index per site id and month, over all sites' bounds; undated samples left out."""
    scored = dated(water_quality_index(samples, catalog, None))
    return scored.groupBy("site_id", month_start(F.col("sampled_at")).alias("month_start")).agg(
        F.avg("wqi").alias("wqi"), F.count(F.lit(1)).alias("n_samples")
    )


WQI_MONTHLY_SQL = f"""WITH {_WQI_CTE}
SELECT site_id, date_trunc('month', sampled_at)::DATE AS month_start, avg(wqi) AS wqi, count(*) AS n_samples
FROM q WHERE sampled_at IS NOT NULL GROUP BY ALL"""


def radar_profile(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Site mean profiles rescaled 0-1 across the remaining sites per parameter."""
    params = check_parameters(parameters, default=INDEX_PARAMETERS, minimum=3)
    prepared = named(prepare(samples, sites, params))
    means = prepared.groupBy("site_name").agg(*[F.avg(p).alias(p) for p in params]).dropna(how="any", subset=params)
    bounds = _bounds(means, params)
    scored = means.select(
        "site_name", *[F.struct(F.col(p).alias("mean"), _scaled(p, bounds).alias("score")).alias(p) for p in params]
    )
    return long_form(scored, params, ids=["site_name"]).select(
        "site_name", "parameter", F.col("value.mean").alias("mean"), F.col("value.score").alias("score")
    )


RADAR_PROFILE_SQL = f"""
WITH {SAMPLES_CTE},
m AS (SELECT * FROM (SELECT site_name, avg(tds) AS tds, avg(nitrate) AS nitrate, avg(oxygen) AS oxygen,
      avg(ph) AS ph, avg(turbidity) AS turbidity FROM s WHERE site_name IS NOT NULL GROUP BY site_name)
      WHERE tds IS NOT NULL AND nitrate IS NOT NULL AND oxygen IS NOT NULL AND ph IS NOT NULL AND turbidity IS NOT NULL),
l AS (SELECT site_name, parameter, mean FROM m UNPIVOT (mean FOR parameter IN (tds, nitrate, oxygen, ph, turbidity))),
b AS (SELECT parameter, min(mean) AS lo, max(mean) AS hi FROM l GROUP BY parameter)
SELECT site_name, parameter, mean, CASE WHEN hi > lo THEN (mean - lo) / (hi - lo) END AS score
FROM l JOIN b USING (parameter)
"""


def _with_z(df: DataFrame, params: Sequence[str]) -> tuple[DataFrame, dict]:
    """z expressions per parameter, with the mean and population sd as scalar subqueries."""
    # The deviation of equal values is often just above 0, depending on how they were added up.
    spread = [F.when(F.min(p) < F.max(p), F.stddev_pop(p)).otherwise(0.0).alias(f"sd_{p}") for p in params]
    stats = df.agg(*[F.avg(p).alias(f"mu_{p}") for p in params], *spread)
    zs = {}
    for p in params:
        mu, sd = _scalar(stats, f"mu_{p}"), _scalar(stats, f"sd_{p}")
        zs[p] = F.when(sd == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(p) - mu, sd))
    return df, zs


def standardize(df: DataFrame, params: Sequence[str]) -> DataFrame:
    """Replace each parameter by its z-score over ``df`` (population sd; 0 when sd = 0)."""
    wide, zs = _with_z(df, params)
    keep = [c for c in df.columns if c not in params]
    return wide.select(*keep, *[zs[p].alias(p) for p in params])


def standardize_parameters(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Z-scores of the chosen parameters over complete samples, one row per sample and parameter."""
    params = check_parameters(parameters, default=INDEX_PARAMETERS, minimum=2)
    complete = complete_rows(prepare(samples, sites, params), params).select("sample_id", *params)
    wide, zs = _with_z(complete, params)
    packed = wide.select("sample_id", *[F.struct(F.col(p).alias("value"), zs[p].alias("z")).alias(p) for p in params])
    return long_form(packed, params, ids=["sample_id"]).select(
        "sample_id", "parameter", F.col("value.value").alias("value"), F.col("value.z").alias("z")
    )


STANDARDIZE_PARAMETERS_SQL = f"""
WITH {SAMPLES_CTE},
c AS (SELECT * FROM s WHERE tds IS NOT NULL AND nitrate IS NOT NULL AND oxygen IS NOT NULL AND ph IS NOT NULL
      AND turbidity IS NOT NULL),
l AS (SELECT sample_id, parameter, value FROM c UNPIVOT (value FOR parameter IN (tds, nitrate, oxygen, ph, turbidity))),
b AS (SELECT parameter, avg(value) AS mu, CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 0 END AS sd
      FROM l GROUP BY parameter)
SELECT sample_id, parameter, value, CASE WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z
FROM l JOIN b USING (parameter)
"""
