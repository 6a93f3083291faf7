"""Exports: written CSV files read back equal the returned rows; the bundle is complete."""

from __future__ import annotations

import csv
import glob
import math
import os
import time

import pandas as pd

from riverlens.plans import jobs
from tests.conftest import assert_same_rows, oracle_rows, spark_rows


def read_partitioned(path):
    frames = []
    for d in sorted(glob.glob(f"{path}/parameter=*")):
        for f in glob.glob(f"{d}/*.csv"):
            df = pd.read_csv(f, encoding="utf-8", keep_default_na=False, na_values=[""])
            df["parameter"] = d.rsplit("=", 1)[1]
            frames.append(df)
    return pd.concat(frames, ignore_index=True)


def test_summary_csv_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "summary")
    rows = {(r.parameter, r.site_name): r for r in jobs.export_summary_csv(spark, sf001, out_dir=out).collect()}
    back = read_partitioned(out)
    assert len(back) == len(rows)
    for rec in back.to_dict("records"):
        r = rows[(rec["parameter"], rec["site_name"])]
        for c in ("mean", "median", "std"):
            v = rec[c]
            assert (r[c] is None and (v is None or (isinstance(v, float) and math.isnan(v)))) or math.isclose(v, r[c])


def test_monthly_csv_pivots_sites(spark, sf001, tmp_path):
    out = str(tmp_path / "monthly")
    rows = jobs.export_monthly_csv(spark, sf001, out_dir=out).collect()
    back = read_partitioned(out)
    sites = {r.site_name for r in rows}
    assert set(back.columns) - {"month", "parameter"} == sites
    assert len(back) == len({(r.parameter, r.month) for r in rows})


def test_bundle_manifest(spark, sf001, tmp_path):
    out = str(tmp_path / "bundle")
    manifest = {(r.kind, r.parameter): r for r in jobs.export_bundle(spark, sf001, out_dir=out).collect()}
    assert len(manifest) == 3 * 8 + 1
    written = pd.concat([pd.read_csv(f) for f in glob.glob(f"{out}/manifest/*.csv")])
    assert dict(zip(written["path"], written["n_rows"])) == {r.path: r.n_rows for r in manifest.values()}
    rows = manifest[("rows", None)]
    n_samples = oracle_rows(sf001, "SELECT count(DISTINCT sample_id) FROM water_samples")[0][0]
    assert rows.n_rows == n_samples
    assert os.path.isdir(f"{out}/summary/parameter=tds") and os.path.isdir(f"{out}/rows")
    assert not glob.glob(f"{tmp_path}/_staging-*")
    back = sum(len(pd.read_csv(f)) for f in glob.glob(f"{out}/rows/*.csv"))
    assert back == n_samples


def test_filtered_rows_calendar_columns(spark, sf001, tmp_path):
    df = jobs.export_filtered_rows(spark, sf001, out_dir=str(tmp_path / "rows"), sites=[20417])
    got = spark_rows(df.select("sample_id", "month", "season"))
    exp = oracle_rows(
        sf001,
        "SELECT DISTINCT sample_id, month(sampled_at)::INT, CASE WHEN sampled_at IS NULL THEN NULL "
        "WHEN month(sampled_at) IN (12,1,2) THEN 'Winter' WHEN month(sampled_at) IN (3,4,5) THEN 'Spring' "
        "WHEN month(sampled_at) IN (6,7,8) THEN 'Summer' ELSE 'Fall' END FROM water_samples WHERE site_id = 20417",
    )
    assert_same_rows(got, exp)


def test_dashboard_refresh_returns_summary(spark, sf001, tmp_path):
    got = spark_rows(jobs.dashboard_refresh(spark, sf001, out_dir=str(tmp_path / "dash")))
    assert_same_rows(got, spark_rows(jobs.summary_stats(spark, sf001)))
    assert os.path.isdir(str(tmp_path / "dash" / "points"))


def test_annual_csv_holds_the_annual_means(spark, sf001, tmp_path):
    out = str(tmp_path / "annual")
    rows = {(r.parameter, r.year, r.site_name): r.mean for r in jobs.export_annual_csv(spark, sf001, out_dir=out).collect()}
    wide = read_partitioned(out).melt(["parameter", "year"], var_name="site_name").dropna()
    assert {(p, y, s): float(v) for p, y, s, v in wide.itertuples(index=False)} == {k: m for k, m in rows.items() if m is not None}
