"""Sample preparation: site choice, one row per sample, missing values, long form.

Every analysis starts from the same steps:

1. keep the chosen sites (a filter on ``site_id`` that reaches the Parquet scan),
2. keep one row per ``sample_id`` (a file loaded twice repeats its rows exactly),
3. turn NaN into NULL, so aggregates skip it,
4. optionally unpivot the wide parameter columns into ``(parameter, value)`` rows.

Deduplication is a hash aggregate on ``sample_id``. Sample ids are hash-like, so
that shuffle is even however skewed the sites are, and only the columns the
query needs travel through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlens.functions.columns import PARAMETERS, missing_as_null

KEY_COLUMNS = ("sample_id", "site_id", "site_name", "sampled_at")


class SharedSamples:
    """Samples that several analyses read: one row per sample, NaN as NULL, in ranges of (site, time, id).

    Analyses take them in place of raw samples. They then neither look for
    copies nor deal the rows again, and tables that several of them start from
    are made once. ``release`` frees the disk that all of this takes.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows.persist(StorageLevel.DISK_ONLY)
        self.tables: dict[object, DataFrame] = {}

    @property
    def sparkSession(self) -> SparkSession:
        return self.rows.sparkSession

    def table(self, name: object, make: Callable[[], DataFrame]) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = make().persist(StorageLevel.DISK_ONLY)
        return self.tables[name]

    def release(self) -> None:
        for kept in (*self.tables.values(), self.rows):
            kept.unpersist()


def check_parameters(parameters: Iterable[str] | None, default: Sequence[str] = PARAMETERS, minimum: int = 1) -> list[str]:
    """Validate a parameter choice against the known parameter columns."""
    chosen = list(default if parameters is None else parameters)
    unknown = [p for p in chosen if p not in PARAMETERS]
    if unknown:
        raise ValueError(f"unknown parameters: {unknown}")
    if len(set(chosen)) != len(chosen):
        raise ValueError("parameters must not repeat")
    if len(chosen) < minimum:
        raise ValueError(f"at least {minimum} parameters are needed")
    return chosen


def choose_sites(samples: DataFrame, sites: Iterable[int] | None) -> DataFrame:
    """Keep rows of the chosen site ids; None keeps all, an empty list keeps none."""
    if sites is None:
        return samples
    chosen = [int(s) for s in sites]
    if not chosen:
        return samples.filter(F.lit(False))
    return samples.filter(F.col("site_id").isin(chosen))


def one_per_sample(samples: DataFrame) -> DataFrame:
    """One row per sample_id.

    Rows sharing a sample_id are identical copies (a file loaded twice), so
    ``distinct`` over the projected columns keeps one of each. Unlike a
    ``first()`` per column, grouping keys of any type run in the hash
    aggregate, and the hash of the whole row (sample_id included) spreads the
    shuffle evenly.
    """
    return samples.distinct()


def prepare(
    samples: DataFrame | SharedSamples,
    sites: Iterable[int] | None = None,
    parameters: Sequence[str] = PARAMETERS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Chosen sites, one row per sample, NaN as NULL; keeps keys, parameters and ``extra``."""
    cols = list(dict.fromkeys([*KEY_COLUMNS, *extra, *parameters]))
    if isinstance(samples, SharedSamples):
        return choose_sites(samples.rows, sites).select(*cols)
    chosen = choose_sites(samples, sites).select(*cols)
    unique = one_per_sample(chosen)
    return unique.select(
        *[missing_as_null(F.col(c)).alias(c) if c in PARAMETERS else F.col(c) for c in cols]
    )


def named(df: DataFrame) -> DataFrame:
    """Rows with a site name (groupings by name leave NULL names out)."""
    return df.filter(F.col("site_name").isNotNull())


def dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sampled_at").isNotNull())


def long_form(df: DataFrame, parameters: Sequence[str], ids: Sequence[str] | None = None, present_only: bool = False) -> DataFrame:
    """Unpivot parameter columns into (parameter, value) rows; NULL values are kept unless present_only."""
    id_cols = list(ids) if ids is not None else [c for c in df.columns if c not in parameters]
    out = df.unpivot(id_cols, list(parameters), "parameter", "value")
    if present_only:
        out = out.filter(F.col("value").isNotNull())
    return out


def observations(
    samples: DataFrame | SharedSamples,
    sites: Iterable[int] | None = None,
    parameters: Sequence[str] = PARAMETERS,
    present_only: bool = True,
) -> DataFrame:
    """Long rows (sample_id, site_id, site_name, sampled_at, parameter, value)."""
    prepared = prepare(samples, sites, parameters)
    return long_form(prepared, parameters, ids=list(KEY_COLUMNS), present_only=present_only)


def complete_rows(df: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Rows where every chosen parameter is present."""
    return df.dropna(how="any", subset=list(parameters))


def series_values(samples: DataFrame | SharedSamples, parameters: Sequence[str] = PARAMETERS, key: str = "site_id") -> DataFrame:
    """Present, dated values of each (key, parameter) series."""
    obs = observations(samples, None, parameters)
    obs = dated(obs)
    if key == "site_name":
        obs = named(obs)
    return obs


# DuckDB statement of the same preparation, used by the SQL test oracles: one
# row per sample_id and NaN as NULL, under the name ``s``.
SAMPLES_CTE = (
    "s AS (SELECT sample_id, site_id, site_name, sampled_at, "
    + ", ".join(f"CASE WHEN isnan({p}) THEN NULL ELSE {p} END AS {p}" for p in PARAMETERS)
    + ", source_file, loaded_at FROM water_samples "
    "QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at) = 1)"
)

# The same samples in long form, NULL values kept, under the name ``o``.
LONG_CTE = (
    "o AS (SELECT sample_id, site_id, site_name, sampled_at, parameter, value FROM s "
    "UNPIVOT INCLUDE NULLS (value FOR parameter IN (" + ", ".join(PARAMETERS) + ")))"
)
