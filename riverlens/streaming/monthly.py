"""Monthly means per site and parameter, maintained as sample rows are loaded.

The stream of loaded rows is deduplicated on sample_id. Files may arrive in
any order and months late, so the state keeps every id it has seen, eight bytes
each: a watermark would drop the rows of a late file. Each
micro-batch then adds its new rows' per-(site, parameter, month) sums and
counts to a delta table, in a folder named by the batch id (replaced on
replay). The current means are the totals of all deltas, so rows that arrive
years after they were sampled still update their month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlens.functions.columns import PARAMETERS, missing_as_null, month_start

KEYS = ["site_id", "parameter", "month_start"]


def month_deltas(rows: DataFrame) -> DataFrame:
    """Sum and count of present values per (site_id, parameter, month) for one batch of rows."""
    cells = F.explode(F.array(*[F.struct(F.lit(p).alias("parameter"), missing_as_null(F.col(p)).alias("value")) for p in PARAMETERS]))
    long = rows.filter(F.col("sampled_at").isNotNull()).select(
        "site_id", month_start(F.col("sampled_at")).alias("month_start"), cells.alias("c")
    )
    present = long.select("site_id", "c.parameter", "month_start", "c.value").filter(F.col("value").isNotNull())
    return present.groupBy(*KEYS).agg(F.sum("value").alias("total"), F.count("value").alias("n"))


def run(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
) -> None:
    """Process every sample file available in the folder ``source`` (optionally only names matching ``file_filter``) and stop."""
    batch_reader = spark.read
    reader = spark.readStream
    if file_filter:
        batch_reader = batch_reader.option("pathGlobFilter", file_filter)
        reader = reader.option("pathGlobFilter", file_filter)
    reader = reader.schema(batch_reader.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).dropDuplicates(["sample_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        month_deltas(batch).write.mode("overwrite").parquet(f"{out}/deltas/batch_id={batch_id}")

    query = (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_means(spark: SparkSession, out: str) -> DataFrame:
    """Mean and count per (site_id, parameter, month) over all processed batches."""
    deltas = spark.read.parquet(f"{out}/deltas")
    return deltas.groupBy(*KEYS).agg((F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n")).select(
        "site_id", "parameter", "month_start", "mean", "n"
    )
