"""Continuous ingest of CSV delivery lines with Structured Streaming.

New delivery lines arrive as Parquet files of (file_id, file_name, arrived_at,
line_no, line). Each micro-batch

1. appends the headers (line 1 of a file) it carries to a headers table,
2. puts data lines whose header has not arrived yet into a waiting table,
3. classifies the others, and the waiting lines of the headers it brings, and
4. writes typed rows and quarantined lines.

Every write goes to a folder named by the batch id and replaces it, and a
batch reads only what earlier batches wrote. So a batch replayed after a
failure rewrites the same output instead of adding to it; the checkpoint
records which batches are done. Together these give exactly-once output
across a stop and restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riverlens.session import materialize
from riverlens.sources import deliveries


WAITING = "file_id long, file_name string, arrived_at timestamp_ntz, line_no int, text string"


def earlier(spark: SparkSession, path: str, schema: str | StructType, batch_id: int) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote below ``path``."""
    none = spark.createDataFrame([], schema)
    none.write.mode("ignore").parquet(f"{path}/batch_id=-1")  # so that the first batch finds a table
    return spark.read.schema(StructType([*none.schema, StructField("batch_id", LongType())])).parquet(path).filter(F.col("batch_id") < batch_id).drop("batch_id")


def with_headers(spark: SparkSession, batch: DataFrame, catalog: DataFrame, out: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The lines that can be read now, with those that waited for a header of this batch, and all headers known.

    The batch's headers and the lines that go on waiting are written below ``out``.
    """
    lines = materialize(deliveries.decoded(batch))
    arrived = materialize(deliveries.headers(lines, catalog))
    known = arrived.unionByName(earlier(spark, f"{out}/headers", arrived.schema, batch_id))
    released = earlier(spark, f"{out}/waiting", WAITING, batch_id).join(arrived, "file_id", "left_semi")
    waiting = lines.join(known, "file_id", "left_anti").select("file_id", "file_name", "arrived_at", "line_no", "text")
    arrived.write.mode("overwrite").parquet(f"{out}/headers/batch_id={batch_id}")
    waiting.write.mode("overwrite").parquet(f"{out}/waiting/batch_id={batch_id}")
    return lines.join(known, "file_id", "left_semi").unionByName(released), known


def _batch_writer(spark: SparkSession, catalog: DataFrame, out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        c = materialize(deliveries.classify_lines(*with_headers(spark, batch, catalog, out, batch_id)))
        deliveries.typed_rows(c).write.mode("overwrite").parquet(f"{out}/typed/batch_id={batch_id}")
        deliveries.rejected_lines(c).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    return process


def run(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
    process: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process every line file available in the folder ``source`` (optionally only names matching ``file_filter``) and stop.

    ``process`` handles a batch of lines in place of the typed and quarantine tables.
    """
    batch_reader = spark.read
    reader = spark.readStream
    if file_filter:
        batch_reader = batch_reader.option("pathGlobFilter", file_filter)
        reader = reader.option("pathGlobFilter", file_filter)
    reader = reader.schema(batch_reader.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(process or _batch_writer(spark, catalog, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def typed_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/typed").drop("batch_id")


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines; lines whose header has not arrived count as such until it does."""
    headers = spark.read.parquet(f"{out}/headers").drop("batch_id")
    waiting = spark.read.parquet(f"{out}/waiting").drop("batch_id").join(headers, "file_id", "left_anti")
    rejected = deliveries.rejected_lines(deliveries.classify_lines(waiting, headers))
    return spark.read.parquet(f"{out}/quarantine").drop("batch_id").unionByName(rejected)
