"""Vector duplicates and components against brute force."""

from __future__ import annotations

import numpy as np

from fanin.llm import graph, vector_dedup
from fanin.llm.graph import components
from plans_util import plan_text


def test_linked_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    vectors = [(c + 0.25 * rng.normal(size=32) * (k > 0)).tolist() for c in centres for k in range(6)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, vectors[0], vectors[0], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_dedup.linked_vectors(rows).collect()}
    units = np.array([*vectors, vectors[0], vectors[0]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids = [*range(360), 366, 367]
    true = (units @ units.T >= 0.9).sum(axis=1) - 1
    links = np.array([found[i].n_links for i in ids])
    assert (links <= true).all() and links.sum() >= 0.97 * true.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (360, 361, 362, 363, 364, 365, 368))
    assert found[366].component_id == found[0].component_id == 0
    assert vector_dedup.linked_vectors(rows.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 9), (200, 200)]
    found = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 3: 3, 7: 3, 9: 3}


def test_few_links_are_searched_without_a_shuffle(spark, monkeypatch):
    """Each pass over links that fit into one partition stays there; more links give the same components."""
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] * 2 + [(50, i) for i in range(60, 80)], "a long, b long")
    plans, cut = [], graph.cut
    monkeypatch.setattr(graph, "cut", lambda rows: plans.append(plan_text(rows)) or cut(rows))
    for size, shuffled in ((graph.PARTITION, False), (20, True)):
        monkeypatch.setattr(graph, "PARTITION", size)
        plans.clear()
        found = [(r.id, r.component) for r in components(links).collect()]
        assert sorted(found) == [(i, 0) for i in range(31)] + [(i, 50) for i in (50, *range(60, 80))]
        assert any("Exchange" in plan for plan in plans) == shuffled
