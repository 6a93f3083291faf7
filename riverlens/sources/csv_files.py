"""Folders of plain CSV sample files, each read by its own header line.

A file names ``Site ID``, ``Site Name``, ``Date`` and any of the parameter
headers in its first line, in any order, and is Latin-1 encoded. Lines are
accepted, rejected and typed by the rules for delivery lines. Large files are
read in several blocks: each file's header is found first and joined to its
lines, so columns never mix between files of different order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverlens.functions.columns import PARAMETERS
from riverlens.session import materialize
from riverlens.sources import deliveries

# Header text of each parameter column in delivered CSV files (as in parameter_catalog.csv_header).
CSV_HEADERS = {
    "tds": "TDS",
    "nitrate": "Nitrate (µg/L)",
    "oxygen": "DO",
    "ph": "pH",
    "turbidity": "Turbidity",
    "flow": "Flow (CFS)",
    "conductivity": "Conductivity",
    "water_temp": "Temp (°C)",
}

_MASK_63 = (1 << 63) - 1


class CsvSamples(NamedTuple):
    """``accepted``: typed samples with source_file and a line_id; ``rejected``: source_file, reason and line_text."""

    accepted: DataFrame
    rejected: DataFrame


def read_csv_folder(spark: SparkSession, path: str, catalog: DataFrame) -> CsvSamples:
    """The data lines of all files under ``path``; ``catalog`` maps parameters to header texts (parameter, csv_header).

    Every accepted line is a row of its own, equal lines too. Empty files and
    files of only a header give no rows. ``line_id`` is unique and ascends
    within each part of a file.
    """
    # The text source splits at newlines only and keeps each line's bytes, whatever their encoding.
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").cast("binary").alias("line"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
    )
    raw = materialize(raw)  # the ids of lines must not change between finding the headers and reading the rest
    opening = raw.filter("block = 0")
    first = opening.groupBy("file_id").agg(F.min("line_id").alias("line_id"))
    opening = opening.join(first, ["file_id", "line_id"], "left_semi").withColumn("line_no", F.lit(1))
    head = deliveries.headers(deliveries.decoded(opening), catalog)
    # Number 1 means a header line to the delivery rules, so line ids start at 2 for them.
    lines = deliveries.decoded(raw.withColumn("line_no", F.col("line_id") + 2))
    head = head.join(first.select("file_id", (F.col("line_id") + 2).alias("header_no")), "file_id")
    # Accepted and rejected lines are read from the same fields, split once.
    classified = materialize(deliveries.classify_lines(lines, head).filter("line_no != header_no"))
    accepted = deliveries.typed_rows(classified.withColumn("file_id", F.col("file_name"))).select(
        F.col("file_id").alias("source_file"), "site_id", "site_name", "sampled_at", *PARAMETERS, (F.col("line_no") - 2).alias("line_id")
    )
    rejected = deliveries.rejected_lines(classified).select(F.col("file_name").alias("source_file"), "reason", "line_text")
    return CsvSamples(accepted, rejected)


def read_samples_csv(spark: SparkSession, path: str, headers: Mapping[str, str] = CSV_HEADERS) -> DataFrame:
    """The accepted lines of CSV files in the layout of the sample history, each with an id of its own."""
    catalog = spark.createDataFrame(list(headers.items()), "parameter string, csv_header string")
    return read_csv_folder(spark, path, catalog).accepted.select(
        F.xxhash64("source_file", "line_id").bitwiseAND(F.lit(_MASK_63)).alias("sample_id"),
        "site_id",
        "site_name",
        "sampled_at",
        *PARAMETERS,
        "source_file",
        F.localtimestamp().alias("loaded_at"),
    )


LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
    ]
)


def site_locations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A location table (site_id, description, longitude, latitude) from the caller's rows."""
    return spark.createDataFrame(list(rows), LOCATION_SCHEMA)
