"""Build small water_samples tables inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from riverlens.functions.columns import PARAMETERS

SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType(), False),
        T.StructField("site_id", T.LongType(), False),
        T.StructField("site_name", T.StringType(), True),
        T.StructField("sampled_at", T.TimestampNTZType(), True),
        *[T.StructField(p, T.DoubleType(), True) for p in PARAMETERS],
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)


def make_samples(spark, rows):
    """rows: dicts with site_id, site_name, sampled_at and any parameters; ids are assigned in order."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("sample_id", i + 1),
                r.get("site_id", 1),
                r.get("site_name", "A"),
                r.get("sampled_at"),
                *[None if r.get(p) is None else float(r.get(p)) for p in PARAMETERS],
                r.get("source_file", "f.csv"),
                r.get("loaded_at", dt.datetime(2030, 1, 1)),
            )
        )
    return spark.createDataFrame(out, SCHEMA)


def day(i: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=i)
