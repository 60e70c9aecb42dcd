"""Targets by hand, and the mix against what its targets promise."""

from __future__ import annotations

import pytest

from pricepanel.llm.source_mix import mix_sources, source_targets, with_copies
from tests.llm.samples import documents, invented_words


def test_targets_reshare_what_a_source_cannot_take(spark):
    # 1,800 wanted by weights 5, 2, 1: "a" stops at 200, then "b" and "c" share 1,600 by 2 to 1 and "b" stops at 1,000.
    sizes = spark.createDataFrame([("a", 100), ("b", 500), ("c", 600)], "source string, source_size long")
    assert {r.source: r.target for r in source_targets(sizes).collect()} == pytest.approx({"a": 200, "b": 1000, "c": 600})


def test_each_source_comes_near_its_target(spark):
    rows = [(k, " ".join(invented_words(k, 5 + k % 40)), (None, "a", "b", "b", "b")[k % 5]) for k in range(1500)]
    docs = documents(spark, [*rows, (9000, None, "a"), (9001, " ", None)])
    sized = spark.createDataFrame([(i, len(t.split()), s) for i, t, s in rows], "doc_id long, size long, source string")
    taken, targets = {}, {}
    for row in with_copies(sized).collect():
        assert 0 <= row.copies <= 2
        taken[row.source] = taken.get(row.source, 0) + row.copies * row.size
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(len(t.split()) for _, t, _ in rows))
    assert all(abs(taken[s] - targets[s]) <= 100 for s in targets)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in mix_sources(docs.repartition(7)).collect())
