"""Monthly means that a merge of deliveries changes, so published reports can be corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.functions.columns import month_start
from riverlens.operators.samples import one_per_sample
from riverlens.operators.sites import SAMPLE_COLUMNS
from riverlens.session import materialize
from riverlens.sources.deliveries import merge_into_history
from riverlens.streaming.monthly import KEYS, month_deltas


def restated_month_means(history: DataFrame, deliveries: DataFrame, files: DataFrame) -> DataFrame:
    """Count and mean before and after the merge, for every site's month with a dated delivery row.

    A delivery only replaces samples of its own site and time, so the merge is
    done on the touched months alone. Months whose sides agree stay listed; a
    side without values has count 0 and no mean.
    """
    month = month_start(F.col("sampled_at"))
    dated = materialize(deliveries.filter("sampled_at is not null"))
    touched = dated.select("site_id", month.alias("month_start")).distinct()
    samples = history.select(*SAMPLE_COLUMNS).withColumn("month_start", month)
    before = materialize(one_per_sample(samples.join(touched, ["site_id", "month_start"], "left_semi").select(*SAMPLE_COLUMNS)))
    after = merge_into_history(before, dated, files)
    sides = month_deltas(before).withColumn("side", F.lit("before")).union(month_deltas(after).withColumn("side", F.lit("after")))
    columns = []
    for side in ("before", "after"):
        here = F.col("side") == side
        columns += [F.coalesce(F.sum(F.when(here, F.col("n"))), F.lit(0)).alias(f"n_{side}")]
        columns += [F.sum(F.when(here, F.col("total") / F.col("n"))).alias(f"mean_{side}")]
    return sides.groupBy(*KEYS).agg(*columns)
