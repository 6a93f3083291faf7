"""Distributed running totals and positions without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers range-partition the rows instead: each task handles one key
range, adds up its own rows in order, and a small table of per-partition
totals (one row per partition and group) supplies the offset of every range.
Callers pass rows that are already reduced (distinct values with counts,
per-site means, per-day counts) wherever the question allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverlens.session import materialize


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    weight: str | Column,
    out: str = "before",
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over earlier rows of the same group.

    Rows must be unique in (group_cols, order_cols) for the order to be total.
    """
    group = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    w = F.col(weight) if isinstance(weight, str) else weight
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(_partitions(df), *[F.col(g) for g in group], *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local",
        F.coalesce(
            F.sum("_w").over(
                Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    # Range bounds come from a sample, so a second evaluation could draw other
    # bounds. A reliable checkpoint in the shared folder fixes one assignment of
    # rows to ranges for both the local sums and the per-range totals.
    local = materialize(local)
    totals = local.groupBy("_pid", *group).agg(F.sum("_w").alias("_tot"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_tot").over(Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", *group, "_off")
    return (
        local.join(offsets, ["_pid", *group], "left")
        .withColumn(out, F.col("_local") + F.coalesce(F.col("_off"), F.lit(0)))
        .drop("_pid", "_w", "_local", "_off")
    )


def positions(df: DataFrame, order_cols: Sequence[str | Column], group_cols: Sequence[str] = (), out: str = "position") -> DataFrame:
    """Add ``out`` = 1..n in the given total order within each group, computed in parallel."""
    return running_total_before(df, group_cols, order_cols, F.lit(1), out="_before").withColumn(
        out, (F.col("_before") + 1).cast("long")
    ).drop("_before")
