"""Column functions: rounding, normal distribution, parsing and labels."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from riverlens.functions import columns


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,), (8.345,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(columns.round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 2.68, 1.01, 8.35, 0.0]
    assert math.copysign(1.0, got[-1]) == 1.0


def test_parse_sample_time(spark):
    # Made-up cell texts covering the four delivery formats and unreadable dates.
    cells = ["1/5/2020", " 2020-01-05 ", "12/31/2020 7:05", "2021-02-03 04:05:06", "31/02/2026", "bad", "TBD", "2021-2-3", None]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(columns.parse_sample_time(F.col("t"))).collect()]
    assert got == [
        dt.datetime(2020, 1, 5),
        dt.datetime(2020, 1, 5),
        dt.datetime(2020, 12, 31, 7, 5),
        dt.datetime(2021, 2, 3, 4, 5, 6),
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_decimal_and_labels(spark):
    cells = ["12", " 3.5 ", "-0.25", ".5", "NA", "<0.5", "1..2", "", "nan", "see note"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(columns.parse_decimal(F.col("t"))).collect()]
    assert got == [12.0, 3.5, -0.25, 0.5, None, None, None, None, None, None]
    row = spark.createDataFrame([(7, None), (8, "X")], "id long, name string").select(
        columns.site_label(F.col("id"), F.col("name"))
    ).collect()
    assert [r[0] for r in row] == [None, "8 - X"]
    d = spark.createDataFrame([(dt.date(2020, 1, 31),)], "d date")
    r = d.select(columns.month_label(F.col("d")), columns.date_ordinal(F.col("d")), columns.season(F.col("d"))).first()
    assert tuple(r) == ("Jan 2020", dt.date(2020, 1, 31).toordinal(), "Winter")
