"""One alert for each delivered measurement above its regulatory limit, raised as lines arrive.

The lines of a file may be spread over batches in any order: lines that come
before their header wait in a table until the batch that brings it. Each batch
writes to folders named by its id and reads only those of earlier batches, so a
batch replayed after a failure writes the same alerts again in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlens.functions.columns import PARAMETERS
from riverlens.sources import deliveries
from riverlens.streaming import ingest

KEYS = ["site_id", "sampled_at", "parameter"]
ALERTS = "site_id long, sampled_at timestamp_ntz, parameter string, value double, upper_limit double"


def exceedances(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """The largest value above the limit per site, time and parameter; undated rows and missing limits give none."""
    cells = rows.filter("sampled_at is not null").unpivot(["site_id", "sampled_at"], list(PARAMETERS), "parameter", "value")
    limits = limits.filter("not isnan(upper_limit)").select("parameter", "upper_limit")
    above = cells.join(limits, "parameter").filter("value > upper_limit and not isnan(value)")
    return above.groupBy(*KEYS).agg(F.max("value").alias("value"), F.max("upper_limit").alias("upper_limit"))


def run(spark: SparkSession, source: str, catalog: DataFrame, limits: DataFrame, out: str, checkpoint: str, **options) -> None:
    """Process every line file available in ``source`` and stop; ``options`` as for the continuous ingest."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ready, known = ingest.with_headers(spark, batch, catalog, out, batch_id)
        alerts = exceedances(deliveries.typed_rows(deliveries.classify_lines(ready, known)), limits)
        raised = ingest.earlier(spark, f"{out}/alerts", ALERTS, batch_id)
        alerts.join(raised, KEYS, "left_anti").write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    ingest.run(spark, source, catalog, out, checkpoint, process=process, **options)


def alert_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts").select(*KEYS, "value", "upper_limit")
