"""Toxicity and quality scores on documents that the models haven't seen."""

from __future__ import annotations

import numpy as np

from pricepanel.llm.compression_quality import score_quality
from tests.llm.samples import documents, invented_words

INSULT = "you are a vile gromp and a snarg"  # invented insults


def held_out_accuracy(scored, truth: dict[int, int]) -> float:
    rows = [row for row in scored.collect() if row.held_out]
    assert len(rows) > 30
    assert all(0 <= row.score <= 1 for row in rows)
    return sum(row.predicted == truth[row.doc_id] for row in rows) / len(rows)


def test_quality_is_learned_from_compressed_sizes(spark):
    texts, truth = {}, {}
    for k in range(400):
        words = invented_words(k, 150)
        truth[k] = int(k % 2)
        texts[k] = " ".join(words if truth[k] else [w[::-1].upper() for w in words])
    docs = documents(spark, [(k, text, "a") for k, text in texts.items()])
    scored = score_quality(docs, spark.createDataFrame(list(truth.items()), "doc_id long, quality int"))
    assert held_out_accuracy(scored, truth) > 0.95
