"""Reading a dirty Latin-1 sample CSV file and the small location table."""

from __future__ import annotations

import math

from riverlens.operators import describe
from riverlens.sources import csv_files

# A small made-up delivery with missing tokens, an unreadable date and a site without values.
DIRTY = """Site ID,Site Name,Date,TDS,Nitrate (µg/L),pH,Flow (CFS)
1,A,1/5/2020,100,10,7,8
1,A,1/20/2020,300,30,7,6
1,A,4/1/2020,500,NA,7,4
1,A,6/15/2020,700,70,7,2
1,A,bad,400,40,7,5
2,B,1/5/2020,200,20,7,7
2,B,12/31/2020,,50,7,3
2,B,1/10/2021,600,60,7,1
3,C,3/3/2020,,,,9
"""


def test_dirty_csv_summary(spark, tmp_path):
    path = tmp_path / "samples.csv"
    path.write_bytes(DIRTY.encode("latin-1"))
    df = csv_files.read_samples_csv(spark, str(path))
    assert df.count() == 9
    assert df.filter("sampled_at IS NULL").count() == 1
    assert df.filter("nitrate IS NULL").count() == 2
    stats = {r.site_name: r for r in describe.summary_stats(df, parameters=["tds"]).collect()}
    a, b, c = stats["A"], stats["B"], stats["C"]
    assert (a.mean, a.median, round(a.std, 2), a.min, a.max, a["count"]) == (400, 400, 223.61, 100, 700, 5)
    assert (b.mean, b.median, round(b.std, 2), b.min, b.max, b["count"]) == (400, 400, 282.84, 200, 600, 2)
    assert c["count"] == 0 and c.mean is None
    corr = {(r.parameter_1, r.parameter_2): r.r for r in describe_corr(df)}
    assert corr[("tds", "nitrate")] == 1.0 and corr[("tds", "flow")] == -0.97 and corr[("ph", "ph")] is None


def describe_corr(df):
    from riverlens.operators import correlate

    return correlate.correlation_matrix(df, parameters=["tds", "nitrate", "ph", "flow"]).collect()


def test_site_locations(spark):
    # Made-up coordinates.
    df = csv_files.site_locations(spark, [(1, "Creek at bridge", -97.5, 30.1), (2, None, None, None)])
    rows = {r.site_id: r for r in df.collect()}
    assert rows[1].description == "Creek at bridge" and math.isclose(rows[1].latitude, 30.1)
    assert rows[2].longitude is None


def test_equal_lines_stay_two_samples(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("Site ID,Site Name,Date,TDS\n1,A,1/2/2020,5\n1,A,1/2/2020,5\n")
    rows = csv_files.read_samples_csv(spark, str(tmp_path)).collect()
    assert len({r.sample_id for r in rows}) == 2


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up files: other column orders, a quoted comma, accents, equal lines, carriage returns, rejected lines, odd names.
    files = {
        "a.csv": "Site ID,Site Name,Date,TDS,pH\n1,A,1/2/2020,5,7\n1,A,1/2/2020,5,7\n",
        "b é.csv": 'pH,TDS,Date,Site Name,Site ID\r\n8,6,2020-01-03,"Crève, B",2\r\n\r\n8,6,2020-01-03\r\npH,TDS,Date,Site Name,Site ID\r\n9,ND,bad,,x\r\n',
        "only header.csv": "Site ID,Site Name,Date\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    catalog = spark.createDataFrame(list(csv_files.CSV_HEADERS.items()), "parameter string, csv_header string")
    found = csv_files.read_csv_folder(spark, str(tmp_path), catalog)
    rows = sorted((r.source_file, r.site_id, r.site_name, r.tds, r.ph) for r in found.accepted.collect())
    assert rows == [("a.csv", 1, "A", 5, 7), ("a.csv", 1, "A", 5, 7), ("b é.csv", 2, "Crève, B", 6, 8)]
    rejected = sorted((r.reason, r.line_text) for r in found.rejected.collect())
    assert rejected == [("blank", ""), ("field_count", "8,6,2020-01-03"), ("header", "pH,TDS,Date,Site Name,Site ID"), ("site_id", "9,ND,bad,,x")]


def test_a_file_read_in_many_blocks(spark, tmp_path):
    lines = [f"{i % 9},Site {i % 9},2020-01-01,{i}" for i in range(20_000)]
    (tmp_path / "long.csv").write_text("\n".join(["Site ID,Site Name,Date,TDS", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = csv_files.read_samples_csv(spark, str(tmp_path)).select("sample_id", "tds").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.tds for r in rows) == list(range(20_000)) and len({r.sample_id for r in rows}) == 20_000


def test_lines_are_split_once_for_accepted_and_rejected(spark, tmp_path):
    # Made-up lines for this test.
    (tmp_path / "a.csv").write_text("Site ID,Site Name,Date,TDS\n1,Ford,2020-01-02,5\nx,Ford,2020-01-02,5\n", encoding="latin-1")
    catalog = spark.createDataFrame([("tds", "TDS")], "parameter string, csv_header string")
    found = csv_files.read_csv_folder(spark, str(tmp_path), catalog)
    for rows in found:
        assert rows.count() == 1
        assert "split(" not in rows._jdf.queryExecution().optimizedPlan().toString()
