"""Manifests of small invented tables against a plain Merkle tree held in lists."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riverlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position string, hash string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each node what it is hashed with, in the notation of the manifest."""
    runs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, i in zip(runs, at):
            own.append("".join(nodes[i - i % 8 : i]) + "." + "".join(nodes[i + 1 : i - i % 8 + 8]))
        nodes, at = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], ["/".join(r) for r in runs]


@pytest.fixture(scope="module")
def rows():
    """Groups of 1, 9, 64 and 700 invented rows, one without a language, with nulls and repeated rows."""
    sizes = {None: 9, "de": 1, "en": 700, "ça": 64}
    own = [(i, f"s{i % 3}", lang, i, f"Text {i} ß") for lang, n in sizes.items() for i in range(n)]
    return own + [(None, None, "en", None, None)] * 2


def test_every_proof_leads_to_the_root(spark, tmp_path, rows):
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(5)
    merkle.write_manifest(table, f"{tmp_path}/m", keep=["text", "hash"])
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0, row_digest(r)), r[4]))
    trees = {g: plain_tree([key[2] for key, _ in sorted(own, key=lambda x: x[0])]) for g, own in groups.items()}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, above = plain_tree([trees[g][0] for g in order])
    expected = []
    for g, up in zip(order, above):
        for (key, text), runs in zip(sorted(groups[g], key=lambda x: x[0]), trees[g][1]):
            expected.append((text, key[2], trees[g][0], "/".join(filter(None, (runs, up)))))
    found = merkle.proofs(spark, f"{tmp_path}/m").withColumn("root", merkle.folded("leaf", "runs"))
    found = found.withColumn("changed", merkle.folded(F.sha2("leaf", 256), "runs")).collect()
    assert sorted(map(str, expected)) == sorted(str((r["row"]["text"], r["leaf"], r["subroot"], r["runs"])) for r in found)
    assert merkle.dataset_root(spark, f"{tmp_path}/m") == root == found[0]["root"]
    assert {r["root"] for r in found} == {root} and root not in {r["changed"] for r in found}
    assert {r["row"]["hash"] for r in found} == {"c"}


def test_one_row_is_its_own_root_and_an_empty_table_has_none(spark, tmp_path):
    one = spark.createDataFrame([(1, "s", "en", 1, "x", "", "", "")], SCHEMA)
    merkle.write_manifest(one, f"{tmp_path}/one")
    proof = merkle.proofs(spark, f"{tmp_path}/one").withColumn("root", merkle.folded("leaf", "runs")).first()
    assert proof["leaf"] == proof["root"] == merkle.dataset_root(spark, f"{tmp_path}/one") and proof["runs"] == ""
    merkle.write_manifest(one.limit(0), f"{tmp_path}/none")
    assert merkle.dataset_root(spark, f"{tmp_path}/none") == "" and merkle.proofs(spark, f"{tmp_path}/none").count() == 0
