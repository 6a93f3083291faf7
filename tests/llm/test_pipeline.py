"""Pipeline stages on small invented documents whose columns are named like the operators' own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["keep_bitmap", "n_lines", "n_dropped", "kept_text", "toxicity", "row", "print", "component_id", "cosine", "item_id", "rows", "root"]
SHARED = "A line that several invented documents share"
TEXTS = [(1, f"one two three\n{SHARED}"), (2, f"{SHARED}\nother words here"), (3, f"{SHARED}\nthe third text"), (4, None), (None, "no id, but a text of its own"), (3, f"{SHARED}\nthe third text")]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns_and_clean_documents(spark, sf0001, name, stage):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in NAMES})
    out = stage(spark, docs, sf0001)
    rows = out.collect()
    assert out.columns == docs.columns
    assert all(r[n] == (None if r["doc_id"] is None else f"{n}{r['doc_id']}") for r in rows for n in NAMES)
    assert {r["doc_id"] for r in rows} == {1, 2, 3, 4, None} and len(rows) == (5 if name == "near-duplicates" else 6)
    if name == "line dedup":
        assert {r["doc_id"]: r["text"] for r in rows}[1] == "one two three"
    assert stage(spark, docs.limit(0), sf0001).count() == 0
