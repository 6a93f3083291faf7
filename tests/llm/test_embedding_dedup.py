"""Links between invented vectors against all cosines, hot groups and odd vectors included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riverlens.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, code string, node string"


def plain(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of each vector, from every pair."""
    ids = [r[0] for r in rows]
    unit = np.array([r[1] for r in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    lowest = np.array(ids)
    while True:
        new = np.minimum(lowest, np.where(linked, lowest, max(ids)).min(axis=1))
        if (new == lowest).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), lowest)}
        lowest = new


@pytest.fixture(scope="module")
def rows():
    """Single vectors, pairs across labels, exact copies, and a group larger than a block."""
    draw = np.random.default_rng(3)

    def near(base: np.ndarray, n: int) -> np.ndarray:
        return base + draw.standard_normal((n, 32)) * 0.012 * np.linalg.norm(base)

    single = draw.standard_normal((300, 32))
    hot = near(draw.standard_normal(32), embedding_dedup.BLOCK + 200)
    vectors = np.concatenate([single, near(single[0], 5), np.repeat(single[1:2], 40, axis=0), hot]).astype(np.float32)
    order = draw.permutation(len(vectors))
    return [(i, vectors[k].tolist(), 1 if k > 345 else int(k % 2)) for i, k in enumerate(order)]


def test_links_and_groups_match_all_cosines(spark, rows):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(6)
    found = {r["vec_id"]: r for r in embedding_dedup.near_vectors(table).collect()}
    expected = plain(rows)
    assert found.keys() == expected.keys()
    assert all(found[i]["n_links"] <= n for i, (n, _) in expected.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * sum(n for n, _ in expected.values())
    assert np.mean([found[i]["component_id"] == c for i, (_, c) in expected.items()]) >= 0.99
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_vectors_without_a_direction_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [(i, v, 1, "", "") for i, v in enumerate(odd * 2)]
    rows += [(20, [1.0, 1.0], None, "", ""), (21, [1.0, 1.0], None, "", "")]
    rows += [(30, [1.0, 1.0], 1, "", ""), (31, [1.0, 1.0, 0.0], 1, "", ""), (32, [2.0, 2.0], 1, "", ""), (32, [2.0, 2.0], 1, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in embedding_dedup.near_vectors(table).collect())
    assert found == [(i, 0, i) for i in range(12)] + [(20, 0, 20), (21, 0, 21), (30, 2, 30), (31, 0, 31), (32, 2, 30), (32, 2, 30)]
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0
