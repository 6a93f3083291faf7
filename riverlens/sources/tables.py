"""Readers for the monitoring tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WATER_SAMPLES = "water_samples"
SAMPLE_FILES = "sample_files"
MONITORING_SITES = "monitoring_sites"
PARAMETER_CATALOG = "parameter_catalog"
PARAMETER_LIMITS = "parameter_limits"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds the files of a table, which is one file or a folder of them.

    A pattern, because a stream takes a plain path for a folder.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def water_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WATER_SAMPLES)


def sample_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SAMPLE_FILES)


def monitoring_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MONITORING_SITES)


def parameter_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PARAMETER_CATALOG)


def parameter_limits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PARAMETER_LIMITS)
