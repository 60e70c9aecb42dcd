"""Runs against a comparison of all words with those one period on."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm.periodic_runs import find_runs, report_runs
from tests.llm.samples import documents


def plain_runs(words: list[int], least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if end > start and len(part) >= max(least, 3 * period) and not smaller:
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


text = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)), max_size=5)


@settings(max_examples=300, deadline=None)
@given(st.lists(text, min_size=1, max_size=3), st.sampled_from([2, 5, 24]))
def test_runs_equal_a_plain_search(texts, least):
    texts = [[word for part, times in parts for word in part * times] for parts in texts]
    expected, start = [], 0
    for words in texts:
        expected += [(start + a, n, q) for a, n, q in plain_runs(words, least)]
        start += len(words)
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    found = find_runs(np.array([word for words in texts for word in words], dtype=np.int64), owner, least)
    assert [tuple(run) for run in found.tolist()] == expected


def test_report(spark):
    looped = "start " + "a b c " * 10 + "end"
    rows = {r.doc_id: r for r in report_runs(documents(spark, [(1, looped, "a"), (2, None, "a"), (3, "a b c", None)])).collect()}
    assert tuple(rows[1])[1:6] == (1, 1, 30, 3, 10_000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    short = documents(spark, [(1, "start  a b c\nend", "a"), (2, "", "a")])
    plain = {r.doc_id: r for r in report_runs(short).collect()}
    assert all(plain[k].collapsed_sha256 == rows[k].collapsed_sha256 for k in (1, 2))
