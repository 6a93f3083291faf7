"""Pearson and Spearman correlation between parameters over complete samples.

The Pearson matrix is one global aggregate: a sample covariance and two
standard deviations per pair, all computed in a single pass with partial
aggregation. ``try_divide`` turns a constant column (zero deviation) into
NULL instead of an error. Spearman ranks come from value counts and a
range-partitioned running total, so no task ever sorts a whole column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverlens.functions.columns import round_half_even
from riverlens.operators.ordering import running_total_before
from riverlens.operators.samples import SAMPLES_CTE, check_parameters, complete_rows, long_form, prepare


def _complete(samples: DataFrame, sites: Iterable[int] | None, params: Sequence[str]) -> DataFrame:
    return complete_rows(prepare(samples, sites, params), params)


def _matrix_from(df: DataFrame, params: Sequence[str], value_name: str) -> DataFrame:
    """Pearson r for every ordered pair of columns of ``df``, as long rows."""
    aggs = []
    for i, a in enumerate(params):
        # NULL for a constant column: the deviation of equal values is often just above 0.
        aggs.append(F.when(F.min(a) < F.max(a), F.stddev_samp(a)).alias(f"sd_{i}"))
        for j in range(i, len(params)):
            aggs.append(F.covar_samp(a, params[j]).alias(f"cov_{i}_{j}"))
    one = df.agg(*aggs)
    cells = []
    for i, a in enumerate(params):
        for j, b in enumerate(params):
            lo, hi = min(i, j), max(i, j)
            r = F.try_divide(F.col(f"cov_{lo}_{hi}"), F.col(f"sd_{lo}") * F.col(f"sd_{hi}"))
            cells.append(
                F.struct(
                    F.lit(a).alias("parameter_1"),
                    F.lit(b).alias("parameter_2"),
                    F.lit(i + 1).alias("pos_1"),
                    F.lit(j + 1).alias("pos_2"),
                    r.alias(value_name),
                )
            )
    return one.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _rounded_matrix(samples: DataFrame, sites: Iterable[int] | None, parameters: Sequence[str] | None) -> DataFrame:
    params = check_parameters(parameters, minimum=2)
    m = _matrix_from(_complete(samples, sites, params), params, "r_raw")
    return m.withColumn("r", round_half_even(F.col("r_raw"), 2)).drop("r_raw")


def correlation_matrix(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Pearson r (2 places, half to even) for every ordered pair, diagonal included."""
    return _rounded_matrix(samples, sites, parameters).select("parameter_1", "parameter_2", "r")


def correlation_pairs(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Each unordered pair once, in list order, with r and |r|; NULL r is left out."""
    m = _rounded_matrix(samples, sites, parameters)
    return m.filter((F.col("pos_1") < F.col("pos_2")) & F.col("r").isNotNull()).select(
        "parameter_1", "parameter_2", "r", F.abs("r").alias("abs_r")
    )


def strong_correlations(
    samples: DataFrame,
    sites: Iterable[int] | None = None,
    parameters: Sequence[str] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Off-diagonal cells, both triangles, whose rounded |r| is at least the threshold."""
    m = _rounded_matrix(samples, sites, parameters)
    return m.filter((F.col("pos_1") != F.col("pos_2")) & (F.abs("r") >= F.lit(threshold))).select(
        "parameter_1", "parameter_2", "r"
    )


def top_correlated_pairs(
    samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None, k: int = 5
) -> DataFrame:
    """The k pairs with the largest rounded |r|, sign kept; ties by list position."""
    m = _rounded_matrix(samples, sites, parameters)
    cand = m.filter((F.col("pos_1") < F.col("pos_2")) & F.col("r").isNotNull())
    # At most p(p-1)/2 candidate rows: this window ranks a handful of rows.
    w = Window.orderBy(F.desc(F.abs("r")), "pos_1", "pos_2")
    return (
        cand.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "parameter_1", "parameter_2", "r")
    )


def rank_correlation(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None) -> DataFrame:
    """Spearman rho: Pearson r of tie-averaged ranks over complete samples, unrounded."""
    params = check_parameters(parameters, minimum=2)
    complete = _complete(samples, sites, params).select("sample_id", *params)
    values = long_form(complete, params, ids=["sample_id"])
    counts = values.groupBy("parameter", "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_total_before(counts, ["parameter"], ["value"], "c").select(
        "parameter", "value", (F.col("before") + (F.col("c") + 1) / 2.0).alias("rank")
    )
    # One join ranks the values of all parameters; each sample's ranks then meet again by its id.
    by_sample = values.join(ranked, ["parameter", "value"]).groupBy("sample_id")
    ranks = by_sample.agg(*[F.max(F.when(F.col("parameter") == p, F.col("rank"))).alias(p) for p in params])
    m = _matrix_from(ranks, params, "rho")
    return m.select("parameter_1", "parameter_2", "rho")


_PAIRS = "(VALUES " + ", ".join(
    f"('{a}', '{b}', {i + 1}, {j + 1})"
    for i, a in enumerate(("tds", "nitrate", "oxygen", "ph", "turbidity", "flow", "conductivity", "water_temp"))
    for j, b in enumerate(("tds", "nitrate", "oxygen", "ph", "turbidity", "flow", "conductivity", "water_temp"))
) + ") AS t(parameter_1, parameter_2, pos_1, pos_2)"

_COMPLETE_CTE = (
    f"{SAMPLES_CTE}, c AS (SELECT * FROM s WHERE tds IS NOT NULL AND nitrate IS NOT NULL AND oxygen IS NOT NULL "
    "AND ph IS NOT NULL AND turbidity IS NOT NULL AND flow IS NOT NULL AND conductivity IS NOT NULL "
    "AND water_temp IS NOT NULL), "
    "l AS (SELECT sample_id, parameter, value FROM c UNPIVOT (value FOR parameter IN "
    "(tds, nitrate, oxygen, ph, turbidity, flow, conductivity, water_temp))), "
    f"p AS (SELECT * FROM {_PAIRS}), "
    "j AS (SELECT p.*, a.value AS x, b.value AS y FROM p JOIN l a ON a.parameter = p.parameter_1 "
    "JOIN l b ON b.parameter = p.parameter_2 AND b.sample_id = a.sample_id), "
    "m AS (SELECT parameter_1, parameter_2, pos_1, pos_2, "
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r_raw "
    "FROM j GROUP BY ALL), "
    "r AS (SELECT *, round_even(r_raw * 100, 0) / 100 + 0.0 AS r FROM m)"
)

CORRELATION_MATRIX_SQL = f"WITH {_COMPLETE_CTE} SELECT parameter_1, parameter_2, r FROM r"

CORRELATION_PAIRS_SQL = (
    f"WITH {_COMPLETE_CTE} SELECT parameter_1, parameter_2, r, abs(r) AS abs_r FROM r "
    "WHERE pos_1 < pos_2 AND r IS NOT NULL"
)

STRONG_CORRELATIONS_SQL = (
    f"WITH {_COMPLETE_CTE} SELECT parameter_1, parameter_2, r FROM r WHERE pos_1 <> pos_2 AND abs(r) >= 0.8"
)

TOP_CORRELATED_PAIRS_SQL = (
    f"WITH {_COMPLETE_CTE} SELECT * FROM (SELECT row_number() OVER (ORDER BY abs(r) DESC, pos_1, pos_2)::INT AS rank, "
    "parameter_1, parameter_2, r FROM r WHERE pos_1 < pos_2 AND r IS NOT NULL) WHERE rank <= 5"
)

RANK_CORRELATION_SQL = (
    f"WITH {SAMPLES_CTE}, c AS (SELECT * FROM s WHERE tds IS NOT NULL AND nitrate IS NOT NULL AND oxygen IS NOT NULL "
    "AND ph IS NOT NULL AND turbidity IS NOT NULL AND flow IS NOT NULL AND conductivity IS NOT NULL "
    "AND water_temp IS NOT NULL), "
    "l AS (SELECT sample_id, parameter, rank() OVER (PARTITION BY parameter ORDER BY value) "
    "+ (count(*) OVER (PARTITION BY parameter, value) - 1) / 2.0 AS value FROM c UNPIVOT (value FOR parameter IN "
    "(tds, nitrate, oxygen, ph, turbidity, flow, conductivity, water_temp))), "
    f"p AS (SELECT * FROM {_PAIRS}), "
    "j AS (SELECT p.*, a.value AS x, b.value AS y FROM p JOIN l a ON a.parameter = p.parameter_1 "
    "JOIN l b ON b.parameter = p.parameter_2 AND b.sample_id = a.sample_id) "
    "SELECT parameter_1, parameter_2, "
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS rho "
    "FROM j GROUP BY ALL"
)
