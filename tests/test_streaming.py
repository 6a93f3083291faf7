"""Streaming jobs: results across a stop and restart equal the batch results."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riverlens.plans import jobs
from riverlens.sources import tables
from riverlens.streaming import ingest, monthly
from tests.conftest import assert_same_rows, oracle_rows, spark_rows


def write_chunks(table: pa.Table, order: list[str], folder, n_chunks: int) -> list[str]:
    t = table.sort_by([(c, "ascending") for c in order]) if order else table
    size = -(-t.num_rows // n_chunks)
    paths = []
    for i in range(n_chunks):
        p = folder / f"part-{i:03d}.parquet"
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


MONTHLY_SQL = """
WITH s AS (SELECT * FROM water_samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at) = 1)
SELECT site_id, parameter, date_trunc('month', sampled_at)::DATE AS month_start, avg(value) AS mean, count(*) AS n
FROM s UNPIVOT (value FOR parameter IN (tds, nitrate, oxygen, ph, turbidity, flow, conductivity, water_temp))
WHERE sampled_at IS NOT NULL AND NOT isnan(value) GROUP BY ALL
"""


def test_monthly_stream_counts_each_sample_once_when_old_files_arrive_last(spark, sf001, tmp_path):
    src_all = pq.read_table(tables.table_path(sf001, "water_samples"))
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = write_chunks(src_all, ["loaded_at", "sample_id"], staged, 5)
    src = tmp_path / "src"
    src.mkdir()
    for p in paths[3:]:
        p.rename(src / p.name)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    monthly.run(spark, str(src), out, ckpt, max_files_per_trigger=1)
    for p in paths[:3]:
        p.rename(src / p.name)
    monthly.run(spark, str(src), out, ckpt, max_files_per_trigger=1)
    assert_same_rows(spark_rows(monthly.current_means(spark, out)), oracle_rows(sf001, MONTHLY_SQL), rel=1e-9, abs_=1e-9)


def test_registered_stream_jobs(spark, sf0001, tmp_path):
    for _ in range(2):  # the second run finds nothing new and publishes the same means
        got = spark_rows(jobs.stream_site_month_means(spark, sf0001, str(tmp_path / "m")))
        assert_same_rows(got, oracle_rows(sf0001, MONTHLY_SQL))
    typed = jobs.stream_ingest_sample_files(spark, sf0001, str(tmp_path / "i"))
    assert typed.count() == jobs.ingest_sample_files(spark, sf0001, str(tmp_path / "b")).count()
