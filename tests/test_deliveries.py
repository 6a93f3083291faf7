"""Delivery parsing against an independent Python csv reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from riverlens.plans import jobs

PARAMS = ["tds", "nitrate", "oxygen", "ph", "turbidity", "flow", "conductivity", "water_temp"]
NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def parse_time(t):
    t = t.strip()
    for fmt, pat in (
        ("%m/%d/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$"),
        ("%Y-%m-%d", r"^\d{4}-\d{2}-\d{2}$"),
        ("%m/%d/%Y %H:%M", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"),
        ("%Y-%m-%d %H:%M:%S", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ):
        if re.match(pat, t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


def python_csv_parse(folder):
    files = pq.read_table(f"{folder}/sample_files.parquet").to_pylist()
    cat = {r["csv_header"].strip(): r["parameter"] for r in pq.read_table(f"{folder}/parameter_catalog.parquet").to_pylist()}
    by_file = {}
    for r in files:
        by_file.setdefault(r["file_id"], {})[r["line_no"]] = r
    typed, rejected, bad = {}, {}, {}
    tokens = {"NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A", "<NA>"}
    for fid, lines in by_file.items():
        text = {n: r["line"].decode("latin-1") for n, r in lines.items()}
        text = {n: (t[:-1] if t.endswith("\r") else t) for n, t in text.items()}
        head_text = text.get(1)
        names = [h.strip() for h in next(csv.reader([head_text]))] if head_text is not None else []
        for n, t in text.items():
            if n == 1:
                continue
            fields = next(csv.reader([t])) if t else [""]
            if t == "":
                reason = "blank"
            elif t == head_text:
                reason = "header"
            elif head_text is None or len(fields) != len(names):
                reason = "field_count"
            else:
                sid = fields[names.index("Site ID")].strip() if "Site ID" in names else None
                reason = None if sid is not None and re.match(r"^[+-]?\d+$", sid) else "site_id"
            if reason:
                rejected[(fid, n)] = reason
                continue
            row = dict(zip(names, fields))
            out = {"site_id": int(row["Site ID"].strip())}
            name = row.get("Site Name")
            out["site_name"] = name if name not in (None, "") else None
            out["sampled_at"] = parse_time(row["Date"]) if "Date" in row else None
            for h, p in cat.items():
                v = row.get(h)
                out[p] = float(v.strip()) if v is not None and NUM.match(v.strip()) else None
                if v is not None and v.strip() and v.strip() not in tokens and not NUM.match(v.strip()):
                    bad[fid] = bad.get(fid, 0) + 1
            typed[(fid, n)] = out
    return typed, rejected, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_and_quarantine(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    exp_typed, exp_rej, _ = python_csv_parse(folder)
    got = {(r.file_id, r.line_no): r.asDict() for r in jobs.ingest_sample_files(spark, folder, str(tmp_path / "a")).collect()}
    assert set(got) == set(exp_typed)
    for k, e in exp_typed.items():
        g = got[k]
        for c, v in e.items():
            assert g[c] == v, (k, c, g[c], v)
    rej = {(r.file_id, r.line_no): r.reason for r in jobs.quarantine_sample_lines(spark, folder, str(tmp_path / "b")).collect()}
    assert rej == exp_rej


def test_validation_report_counts(spark, sf001):
    exp_typed, exp_rej, exp_bad = python_csv_parse(sf001)
    rep = {r.file_id: r for r in jobs.delivery_validation_report(spark, sf001).collect()}
    for fid, r in rep.items():
        acc = sum(1 for k in exp_typed if k[0] == fid)
        rejn = sum(1 for k in exp_rej if k[0] == fid)
        assert (r.accepted, r.rejected, r.data_lines) == (acc, rejn, acc + rejn)
        assert r.undated == sum(1 for k, v in exp_typed.items() if k[0] == fid and v["sampled_at"] is None)
        assert r.bad_values == exp_bad.get(fid, 0)


RESTATED_SQL = """
WITH sides AS (SELECT *, 0 AS side FROM before UNION ALL SELECT *, 1 FROM after),
o AS (SELECT site_id, parameter, date_trunc('month', sampled_at)::DATE AS month_start, value, side
      FROM sides UNPIVOT (value FOR parameter IN (tds, nitrate, oxygen, ph, turbidity, flow, conductivity, water_temp))
      WHERE sampled_at IS NOT NULL AND NOT isnan(value))
SELECT site_id, parameter, month_start, count(*) FILTER (side = 0) AS n_before, avg(value) FILTER (side = 0) AS mean_before,
       count(*) FILTER (side = 1) AS n_after, avg(value) FILTER (side = 1) AS mean_after
FROM o WHERE (site_id, month_start) IN (SELECT (site_id, date_trunc('month', sampled_at)::DATE) FROM typed WHERE sampled_at IS NOT NULL)
GROUP BY ALL
"""
