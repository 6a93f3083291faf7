"""Descriptive statistics and calendar cross-tabs per site and parameter.

All statistics are grouped aggregates over the long form. Partial aggregation
runs before the shuffle, so a site holding a large share of the rows still
sends one small buffer per task. Exact medians and quartiles use Spark's
``percentile``, whose buffer is a map from distinct value to count; measured
values are delivered rounded, which keeps those maps small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverlens.functions.columns import PARAMETERS, month_label, month_name, month_start
from riverlens.operators.samples import (
    LONG_CTE,
    SAMPLES_CTE,
    check_parameters,
    choose_sites,
    dated,
    long_form,
    named,
    observations,
    prepare,
)
from riverlens.session import materialize

# Quantile sketches are built with this accuracy: rank error at most n / 10000.
APPROX_ACCURACY = 10000


def summary_stats(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Mean, exact median, sample std, min, max and count per site name and parameter.

    Every (site name, parameter) of the chosen rows gets a row, with count 0
    and NULL statistics when no value is present. Undated rows count.
    """
    params = check_parameters(parameters)
    obs = named(observations(samples, sites, params, present_only=False))
    return obs.groupBy("site_name", "parameter").agg(
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("count"),
    )


SUMMARY_STATS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE}
SELECT site_name, parameter, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max, count(value) AS count
FROM o WHERE site_name IS NOT NULL GROUP BY site_name, parameter
"""


def approx_summary_stats(
    samples: DataFrame,
    sites: Iterable[int] | None = None,
    parameters: Sequence[str] | None = None,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Like summary_stats, with a sketch-based median (a value of the group within n/accuracy ranks)."""
    params = check_parameters(parameters)
    obs = named(observations(samples, sites, params, present_only=False))
    return obs.groupBy("site_name", "parameter").agg(
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("count"),
    )


def _value_counts(obs: DataFrame) -> DataFrame:
    """How often each value occurs per group: few rows even for a site with a large share of the samples."""
    return obs.groupBy("site_name", "parameter", "value").agg(F.count("value").alias("copies"))


def _quartiles(counts: DataFrame) -> DataFrame:
    q = F.percentile("value", [0.25, 0.5, 0.75], F.col("copies"))
    return (
        counts.groupBy("site_name", "parameter")
        .agg(q.alias("q"), F.sum("copies").alias("n"))
        .select(
            "site_name",
            "parameter",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
            "n",
        )
        .withColumn("fence_low", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
        .withColumn("fence_high", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    )


def _by_site_name(samples: DataFrame) -> DataFrame:
    """Samples dealt by ranges of (name, id): a task meets few sites, so it counts most of their values on its own."""
    partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return named(samples).repartitionByRange(partitions, "site_name", "sample_id")


def _box_obs(samples: DataFrame, sites: Iterable[int] | None, parameters: Sequence[str] | None) -> DataFrame:
    params = check_parameters(parameters)
    return observations(_by_site_name(choose_sites(samples, sites)), None, params, present_only=True)


def boxplot_stats(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Linear-interpolation quartiles, 1.5 IQR whiskers and outlier counts per site name and parameter.

    Samples are counted per value first; quartiles, whiskers and outliers all
    come from these counts, so no task ever holds all samples of a large site.
    """
    counts = _value_counts(_box_obs(samples, sites, parameters))
    quart = _quartiles(counts)
    v = F.col("value")
    whiskers = (
        counts.join(quart.select("site_name", "parameter", "fence_low", "fence_high"), ["site_name", "parameter"])
        .groupBy("site_name", "parameter")
        .agg(
            F.min(F.when(v >= F.col("fence_low"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("fence_high"), v)).alias("whisker_high"),
            F.sum(F.when((v < F.col("fence_low")) | (v > F.col("fence_high")), F.col("copies")).otherwise(0)).alias("n_outliers"),
        )
    )
    return quart.join(whiskers, ["site_name", "parameter"]).select(
        "site_name", "parameter", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers", "n"
    )


BOXPLOT_STATS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE},
p AS (SELECT * FROM o WHERE site_name IS NOT NULL AND value IS NOT NULL),
q AS (SELECT site_name, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, count(*) AS n FROM p GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.site_name, f.parameter, q1, median, q3,
       min(CASE WHEN value >= lo THEN value END) AS whisker_low,
       max(CASE WHEN value <= hi THEN value END) AS whisker_high,
       count(CASE WHEN value < lo OR value > hi THEN 1 END) AS n_outliers, n
FROM f JOIN p USING (site_name, parameter)
GROUP BY f.site_name, f.parameter, q1, median, q3, n
"""


def approx_boxplot_stats(
    samples: DataFrame,
    sites: Iterable[int] | None = None,
    parameters: Sequence[str] | None = None,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Quartiles from one mergeable quantile sketch per group, for series too large to sort."""
    obs = _box_obs(samples, sites, parameters)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        obs.groupBy("site_name", "parameter")
        .agg(q.alias("q"), F.count("value").alias("n"))
        .select(
            "site_name",
            "parameter",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
            "n",
        )
    )


def boxplot_outliers(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Samples whose value lies outside the whiskers of their site name and parameter."""
    params = check_parameters(parameters)
    rows = prepare(_by_site_name(choose_sites(samples, sites)), None, params)
    counts = _value_counts(long_form(rows, params, ["site_name"], present_only=True))
    # One row per site name, so that the fences meet the samples before these become a row per value.
    fence = F.struct("fence_low", "fence_high")
    fences = _quartiles(counts).groupBy("site_name").agg(*[F.max(F.when(F.col("parameter") == p, fence)).alias(f"fence_{p}") for p in params])
    outside = [F.when((F.col(p) < F.col(f"fence_{p}.fence_low")) | (F.col(p) > F.col(f"fence_{p}.fence_high")), F.col(p)).alias(p) for p in params]
    ids = ["sample_id", "site_name", "sampled_at"]
    found = long_form(rows.join(fences, "site_name").select(*ids, *outside), params, ids, present_only=True)
    return found.select("sample_id", "site_name", "parameter", "value", "sampled_at")


BOXPLOT_OUTLIERS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE},
p AS (SELECT * FROM o WHERE site_name IS NOT NULL AND value IS NOT NULL),
q AS (SELECT site_name, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM p GROUP BY ALL)
SELECT sample_id, site_name, parameter, value, sampled_at
FROM p JOIN q USING (site_name, parameter)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""


def _cross_tab(samples: DataFrame, sites: Iterable[int] | None, parameters: Sequence[str], period: str, of: Column) -> DataFrame:
    """Full (parameter, period, site_name) cross-tab in long form, NULL where no value.

    The samples are read once, for a row of means per period and site name,
    which is written down. The periods that occur are gathered from these rows
    into one small array (at most 12 months or one entry per year), a scalar
    subquery, and exploded onto each site.
    """
    rows = dated(named(prepare(samples, sites, parameters)))
    means = materialize(rows.groupBy(of.alias(period), "site_name").agg(*[F.avg(p).alias(p) for p in parameters]))
    periods = means.agg(F.array_sort(F.collect_set(period)).alias("periods")).scalar()
    grid = means.select("site_name").distinct().select(F.explode(periods).alias(period), "site_name")
    return grid.join(means, [period, "site_name"], "left").unpivot([period, "site_name"], list(parameters), "parameter", "mean")


def monthly_means(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Mean per calendar month (all years pooled) and site name: the month by site cross-tab, long form."""
    params = check_parameters(parameters)
    return _cross_tab(samples, sites, params, "month", F.month("sampled_at")).select(
        "parameter", "month", month_name(F.col("month")).alias("month_name"), "site_name", "mean"
    )


MONTHLY_MEANS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE},
d AS (SELECT *, month(sampled_at)::INT AS month FROM o WHERE site_name IS NOT NULL AND sampled_at IS NOT NULL),
g AS (SELECT p.parameter, m.month, n.site_name FROM (SELECT DISTINCT parameter FROM d) p,
      (SELECT DISTINCT month FROM d) m, (SELECT DISTINCT site_name FROM d) n)
SELECT g.parameter, g.month, strftime(make_date(2000, g.month, 1), '%b') AS month_name, g.site_name,
       avg(d.value) AS mean
FROM g LEFT JOIN d USING (parameter, month, site_name)
GROUP BY ALL
"""


def annual_means(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Mean per calendar year and site name: the year by site cross-tab, long form."""
    params = check_parameters(parameters)
    return _cross_tab(samples, sites, params, "year", F.year("sampled_at")).select("parameter", "year", "site_name", "mean")


ANNUAL_MEANS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE},
d AS (SELECT *, year(sampled_at)::INT AS year FROM o WHERE site_name IS NOT NULL AND sampled_at IS NOT NULL),
g AS (SELECT p.parameter, y.year, n.site_name FROM (SELECT DISTINCT parameter FROM d) p,
      (SELECT DISTINCT year FROM d) y, (SELECT DISTINCT site_name FROM d) n)
SELECT g.parameter, g.year, g.site_name, avg(d.value) AS mean
FROM g LEFT JOIN d USING (parameter, year, site_name)
GROUP BY ALL
"""


def seasonal_means(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Mean and count per site name, parameter and meteorological season."""
    from riverlens.functions.columns import season

    params = check_parameters(parameters)
    obs = dated(named(observations(samples, sites, params, present_only=True)))
    return obs.groupBy("site_name", "parameter", season(F.col("sampled_at")).alias("season")).agg(
        F.avg("value").alias("mean"), F.count("value").alias("count")
    )


SEASONAL_MEANS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE}
SELECT site_name, parameter,
       CASE WHEN month(sampled_at) IN (12, 1, 2) THEN 'Winter' WHEN month(sampled_at) IN (3, 4, 5) THEN 'Spring'
            WHEN month(sampled_at) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       avg(value) AS mean, count(value) AS count
FROM o WHERE site_name IS NOT NULL AND sampled_at IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
"""


def site_month_means(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Unrounded mean per site name, parameter and month of each year (no gap filling)."""
    params = check_parameters(parameters)
    obs = dated(named(observations(samples, sites, params, present_only=True)))
    return (
        obs.groupBy("site_name", "parameter", month_start(F.col("sampled_at")).alias("month_start"))
        .agg(F.avg("value").alias("mean"))
        .select("site_name", "parameter", "month_start", month_label(F.col("month_start")).alias("month_label"), "mean")
    )


SITE_MONTH_MEANS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE}
SELECT site_name, parameter, date_trunc('month', sampled_at)::DATE AS month_start,
       strftime(date_trunc('month', sampled_at), '%b %Y') AS month_label, avg(value) AS mean
FROM o WHERE site_name IS NOT NULL AND sampled_at IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
"""


def site_profiles(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Mean of each parameter per site name; sites lacking any mean are left out."""
    from riverlens.functions.columns import INDEX_PARAMETERS

    params = check_parameters(parameters, default=INDEX_PARAMETERS)
    prepared = named(prepare(samples, sites, params))
    return prepared.groupBy("site_name").agg(*[F.avg(p).alias(p) for p in params]).dropna(how="any", subset=params)


SITE_PROFILES_SQL = f"""
WITH {SAMPLES_CTE}
SELECT * FROM (SELECT site_name, avg(tds) AS tds, avg(nitrate) AS nitrate, avg(oxygen) AS oxygen,
       avg(ph) AS ph, avg(turbidity) AS turbidity FROM s WHERE site_name IS NOT NULL GROUP BY site_name)
WHERE tds IS NOT NULL AND nitrate IS NOT NULL AND oxygen IS NOT NULL AND ph IS NOT NULL AND turbidity IS NOT NULL
"""


def parameter_coverage(samples: DataFrame) -> DataFrame:
    """Per site id and parameter: samples, present values, NaN count, missing share, first and last time."""
    cols = ["sample_id", "site_id", "sampled_at", *PARAMETERS]
    unique = samples.select(*cols).dropDuplicates(["sample_id"])
    obs = unique.unpivot(["sample_id", "site_id", "sampled_at"], list(PARAMETERS), "parameter", "raw")
    present = F.col("raw").isNotNull() & ~F.isnan("raw")
    timed = F.when(present, F.col("sampled_at"))
    return (
        obs.groupBy("site_id", "parameter")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count(F.when(present, F.lit(1))).alias("n_values"),
            F.count(F.when(F.isnan("raw"), F.lit(1))).alias("n_nan"),
            F.min(timed).alias("first_at"),
            F.max(timed).alias("last_at"),
        )
        .select(
            "site_id",
            "parameter",
            "n_samples",
            "n_values",
            "n_nan",
            (F.lit(1.0) - F.col("n_values") / F.col("n_samples")).alias("missing_share"),
            "first_at",
            "last_at",
        )
    )


PARAMETER_COVERAGE_SQL = """
WITH s AS (SELECT * FROM water_samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at) = 1),
o AS (SELECT sample_id, site_id, sampled_at, parameter, raw FROM s
      UNPIVOT INCLUDE NULLS (raw FOR parameter IN (tds, nitrate, oxygen, ph, turbidity, flow, conductivity, water_temp)))
SELECT site_id, parameter, count(*) AS n_samples,
       count(CASE WHEN raw IS NOT NULL AND NOT isnan(raw) THEN 1 END) AS n_values,
       count(CASE WHEN isnan(raw) THEN 1 END) AS n_nan,
       1.0 - count(CASE WHEN raw IS NOT NULL AND NOT isnan(raw) THEN 1 END) / count(*) AS missing_share,
       min(CASE WHEN raw IS NOT NULL AND NOT isnan(raw) THEN sampled_at END) AS first_at,
       max(CASE WHEN raw IS NOT NULL AND NOT isnan(raw) THEN sampled_at END) AS last_at
FROM o GROUP BY site_id, parameter
"""


def time_series_points(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Raw dated values placed at the first day of their month; not averaged."""
    params = check_parameters(parameters)
    obs = dated(observations(samples, sites, params, present_only=True))
    return obs.select(
        "sample_id", "site_id", "site_name", "parameter", month_start(F.col("sampled_at")).alias("month_start"), "value"
    )


TIME_SERIES_POINTS_SQL = f"""
WITH {SAMPLES_CTE}, {LONG_CTE}
SELECT sample_id, site_id, site_name, parameter, date_trunc('month', sampled_at)::DATE AS month_start, value
FROM o WHERE sampled_at IS NOT NULL AND value IS NOT NULL
"""


def dashboard_overview(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Number of chosen parameters and sites, and the date range of the whole table."""
    from riverlens.operators.samples import choose_sites

    params = check_parameters(parameters)
    span = samples.agg(
        F.to_date(F.min("sampled_at")).alias("first_date"), F.to_date(F.max("sampled_at")).alias("last_date")
    )
    return choose_sites(samples, sites).agg(F.count_distinct("site_id").alias("n_sites")).select(
        F.lit(len(params)).cast("int").alias("n_parameters"),
        "n_sites",
        span.select("first_date").scalar().alias("first_date"),
        span.select("last_date").scalar().alias("last_date"),
    )


DASHBOARD_OVERVIEW_SQL = """
SELECT 8::INT AS n_parameters, count(DISTINCT site_id) AS n_sites,
       min(sampled_at)::DATE AS first_date, max(sampled_at)::DATE AS last_date
FROM water_samples
"""


def flow_vs_parameter(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Flow paired with each other chosen parameter per sample, where both are present."""
    others = [p for p in PARAMETERS if p != "flow"]
    params = check_parameters(parameters, default=others)
    if "flow" in params:
        raise ValueError("flow is the x axis; choose the other parameters")
    prepared = named(prepare(samples, sites, ["flow", *params]))
    obs = long_form(prepared, params, ids=["sample_id", "site_name", "flow"], present_only=True)
    return obs.filter(F.col("flow").isNotNull()).select("sample_id", "site_name", "parameter", "flow", "value")


FLOW_VS_PARAMETER_SQL = """
WITH s AS (SELECT sample_id, site_name,
       CASE WHEN isnan(flow) THEN NULL ELSE flow END AS flow,
       tds, CASE WHEN isnan(nitrate) THEN NULL ELSE nitrate END AS nitrate, oxygen, ph,
       CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, conductivity, water_temp
       FROM water_samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at) = 1)
SELECT sample_id, site_name, parameter, flow, value FROM s
UNPIVOT (value FOR parameter IN (tds, nitrate, oxygen, ph, turbidity, conductivity, water_temp))
WHERE site_name IS NOT NULL AND flow IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""
