"""Distributed positions and running totals equal a plain sort, whatever the partition count."""

from __future__ import annotations

import numpy as np
import pytest

from riverlens.operators.ordering import positions, running_total_before


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_positions_match_sorting(spark, parts):
    rng = np.random.default_rng(parts)
    rows = [(int(g), float(v), i) for i, (g, v) in enumerate(zip(rng.integers(0, 4, 500), rng.integers(0, 20, 500)))]
    df = spark.createDataFrame(rows, "g long, v double, id long")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = {r.id: r.position for r in positions(df, ["v", "id"], ["g"]).collect()}
        counts = df.groupBy("g", "v").count()
        before = {(r.g, r.v): r.before for r in running_total_before(counts, ["g"], ["v"], "count").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for g in range(4):
        members = sorted((v, i) for gg, v, i in rows if gg == g)
        for k, (v, i) in enumerate(members):
            assert got[i] == k + 1
        seen = 0
        for v in sorted({v for v, _ in members}):
            assert before[(g, v)] == seen
            seen += sum(1 for vv, _ in members if vv == v)
