"""Samples above regulatory limits, counted for yearly compliance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.functions.columns import PARAMETERS
from riverlens.operators.samples import long_form


def exceedance_counts(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """Per site, limited parameter and calendar year: samples with a value, and those strictly above the limit.

    A sample sent again, under its own or a new id, counts once; undated ones
    are left out. A parameter without a limit gives no rows. The yearly counts
    of all parameters come from one aggregate, so only one row per site and
    year is split up by parameter.
    """
    def limit(p: str) -> F.Column:
        given = (F.col("parameter") == p) & ~F.isnan("upper_limit")
        return limits.agg(F.max(F.when(given, F.col("upper_limit"))).alias("limit")).scalar()

    distinct = samples.filter("sampled_at is not null").select("site_id", "site_name", "sampled_at", *PARAMETERS).distinct()
    present = {p: F.col(p).isNotNull() & ~F.isnan(p) for p in PARAMETERS}
    counts = []
    for p in PARAMETERS:
        counts += [F.count_if(present[p]).alias(f"n_{p}"), F.count_if(present[p] & (F.col(p) > limit(p))).alias(f"above_{p}")]
    yearly = distinct.groupBy("site_id", F.year("sampled_at").alias("year")).agg(*counts)
    packed = yearly.select(
        "site_id",
        "year",
        *[F.struct(limit(p).alias("upper"), F.col(f"n_{p}").alias("n"), F.col(f"above_{p}").alias("above")).alias(p) for p in PARAMETERS],
    )
    rows = long_form(packed, PARAMETERS, ids=["site_id", "year"]).filter("value.upper is not null and value.n > 0")
    return rows.select(
        "site_id",
        "parameter",
        "year",
        F.col("value.upper").alias("upper_limit"),
        F.col("value.n").alias("n_samples"),
        F.col("value.above").alias("n_above"),
    )


EXCEEDANCE_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT site_id, site_name, sampled_at, {", ".join(PARAMETERS)} FROM water_samples WHERE sampled_at IS NOT NULL),
l AS (SELECT site_id, sampled_at, parameter, value FROM s UNPIVOT (value FOR parameter IN ({", ".join(PARAMETERS)})) WHERE NOT isnan(value))
SELECT site_id, parameter, year(sampled_at)::INT AS year, upper_limit, count(*) AS n_samples,
       count(*) FILTER (WHERE value > upper_limit) AS n_above
FROM l JOIN parameter_limits USING (parameter) WHERE upper_limit IS NOT NULL AND NOT isnan(upper_limit)
GROUP BY ALL
"""
