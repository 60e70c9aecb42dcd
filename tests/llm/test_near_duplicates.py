"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from pricepanel.llm import near_duplicates
from pricepanel.llm.near_duplicates import near_duplicate_groups
from tests.llm.samples import documents, invented_words


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups_by_pairs(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {i: shingles(text, width) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_those_of_all_pairs(spark):
    texts: dict[int, str | None] = {}
    for family in range(12):
        words = invented_words(family, 120 + 10 * family)
        for version in range(8):  # each differs from the last by some words, so that the ends are only linked by steps
            words = [w if k % 97 != 11 * version + family else "new" + str(version) for k, w in enumerate(words)]
            texts[100 * family + version] = " ".join(words)
    texts |= {5000: "", 5001: None, 5002: "One two", 5003: "one  TWO\n", 5004: "  \t", 5005: texts[3]}
    found = near_duplicate_groups(documents(spark, [(i, text, "a") for i, text in texts.items()]), width=4).collect()
    assert {row.doc_id: row.component_id for row in found} == groups_by_pairs(texts, 4)
    assert all(row.n_shingles == len(shingles(texts[row.doc_id], 4)) for row in found)
    assert all(row.kept == (row.component_id == row.doc_id) for row in found)


def test_a_large_group_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    words = invented_words(5, 300)
    texts = {i: " ".join([*words[:i], f"only{i}", *words[i:]]) for i in range(90)}
    found = near_duplicate_groups(documents(spark, [(i, text, "a") for i, text in texts.items()]))
    assert {row.component_id for row in found.collect()} == {0}


def test_work_in_a_cluster_of_near_copies_grows_with_its_size(spark, monkeypatch):
    """Copies of one text with small changes are joined by comparing each with one other; no pairs are left to compare."""
    blocks, made = [], near_duplicates._open_blocks
    monkeypatch.setattr(near_duplicates, "_open_blocks", lambda *tables: blocks.append(made(*tables)) or blocks[-1])
    words = invented_words(8, 400)
    texts = {i: " ".join([*words[: 2 * i], f"only{i}", *words[2 * i :]]) for i in range(150)}
    found = near_duplicate_groups(documents(spark, [(i, text, "a") for i, text in texts.items()])).collect()
    assert {row.component_id for row in found} == {0}
    assert blocks[0].count() == 0


@pytest.mark.parametrize(("block", "shingles_at_once"), [(6, 2_000_000), (1000, 300)])
def test_texts_outside_the_largest_core_meet_all_others(spark, monkeypatch, block, shingles_at_once):
    """Chains of texts whose ends don't resemble each other, in blocks of few texts or few shingles."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles_at_once)
    texts = {}
    for family in range(3):
        words = invented_words(70 + family, 330)
        order = np.random.default_rng(family).permutation(24)
        texts |= {100 * family + int(k): " ".join(words[9 * at : 9 * at + 100]) for at, k in enumerate(order)}
    found = near_duplicate_groups(documents(spark, [(i, text, "a") for i, text in texts.items()]), width=4).collect()
    assert {row.doc_id: row.component_id for row in found} == groups_by_pairs(texts, 4)


def test_near_copies_among_documents_of_common_lines(spark):
    lines = [invented_words(k, 8) for k in range(100)]
    random = np.random.default_rng(3)
    texts = {i: " ".join(w for k in np.sort(random.permutation(100)[:40]) for w in lines[k]) for i in range(2000)}
    for i in range(0, 2000, 20):  # each copy has an ending of its own
        texts[10_000 + i] = " ".join([texts[i], *invented_words(1000 + i, 50)])
    found = near_duplicate_groups(documents(spark, [(i, text, "a") for i, text in texts.items()]), width=4).collect()
    group = {row.doc_id: row.component_id for row in found}
    assert [i for i in range(0, 2000, 20) if group[i] != group[10_000 + i]] == []


@pytest.mark.parametrize("block", [20, 1000])
def test_a_bucket_links_pairs_that_its_smallest_document_does_not_resemble(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    random = np.random.default_rng(5)
    rows = []
    for k in range(1, 41):
        bits = bytearray(random.bytes(near_duplicates.BANDS * near_duplicates.ROWS * near_duplicates.BITS // 8))
        rows += [(k, bits, [7]), (100 + k, bits, [7])]
    classes = spark.createDataFrame([(0, bytearray(32), [7]), *rows], "id long, bits binary, bands array<long>")
    assert {(r.low, r.high) for r in near_duplicates._loose_links(classes).collect()} >= {(k, 100 + k) for k in range(1, 41)}
