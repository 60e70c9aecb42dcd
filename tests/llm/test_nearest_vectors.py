"""Neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricepanel.llm import nearest_vectors
from pricepanel.llm.nearest_vectors import nearest

VECTOR = "vec_id long, embedding array<float>"


def test_few_vectors_are_compared_exactly_with_ties_by_id(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (3, [1.0, 5.0]), (2, [1.0, 9.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0])]
    found = nearest(spark.createDataFrame(rows, VECTOR), F.col("vec_id") == 0, neighbours=2).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 2.0), (2, 2, 1.0)]


def test_recall_and_work_of_the_forest(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)
    compare = nearest_vectors._of_shelf

    def counted(members, queries, neighbours):
        sizes = members["leaf"].value_counts()
        compared.add(int(sum(sizes.get(leaf, 0) for visited in queries["leaves"] for leaf in visited)))
        return compare(members, queries, neighbours)

    monkeypatch.setattr(nearest_vectors, "_of_shelf", counted)
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 24))
    vectors = (centres[random.integers(0, 40, 12_000)] + 0.7 * random.standard_normal((12_000, 24))).astype(np.float32)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], VECTOR)
    found: dict[int, set[int]] = {}
    for row in nearest(rows, F.col("vec_id") % 100 == 0, neighbours=10).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    assert len(found) == 120
    scores = vectors[::100].astype(float) @ vectors.T.astype(float)
    scores[np.arange(120), np.arange(0, 12_000, 100)] = -np.inf
    hits = sum(len(found[100 * k] & set(np.argsort(-row)[:10].tolist())) for k, row in enumerate(scores))
    assert hits / 1200 >= 0.9
    assert 0 < compared.value < 0.5 * 120 * 12_000  # far fewer comparisons than all of them


def test_shelves_and_slices_of_bounded_size(spark, monkeypatch):
    compare = nearest_vectors._of_shelf

    def bounded(members, queries, neighbours):
        assert len(queries) <= 60 and len(members) <= 150
        return compare(members, queries, neighbours)

    monkeypatch.setattr(nearest_vectors, "SLICE_NUMBERS", 20 * 8)
    monkeypatch.setattr(nearest_vectors, "SHELF_NUMBERS", 80 * 8)
    monkeypatch.setattr(nearest_vectors, "_of_shelf", bounded)
    vectors = np.random.default_rng(4).standard_normal((400, 8)).astype(np.float32)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], VECTOR)
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest(rows, F.col("vec_id") < 200, neighbours=3).collect()}
    scores = vectors[:200].astype(float) @ vectors.T.astype(float)
    scores[np.arange(200), np.arange(200)] = -np.inf
    assert found == {(k, n + 1): v for k, row in enumerate(scores) for n, v in enumerate(np.argsort(-row)[:3].tolist())}
