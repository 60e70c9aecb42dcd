"""Measures against a plain count in Python, and the order of the cascade."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from pricepanel.llm.quality_rules import cascade_order, judge, passes, rules
from tests.llm.samples import documents, invented_words


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_verdicts(spark):
    prose = " ".join(invented_words(3, 80))
    texts = [prose, f"{prose}\n{prose}", "a b c d e " * 5, "# " * 40 + prose, "\n\n x \n x \n", "", None, "so so so so " + prose, "é \x1c 中 " * 3]
    found = {r.doc_id: r for r in judge(documents(spark, [(k, t, "a") for k, t in enumerate(texts)])).collect()}
    for k, text in enumerate(texts):
        row, expected = found[k], counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert [found[k].kept for k in (0, 1, 3, 5, 6, 7)] == [True, False, False, False, False, False]


def test_order_changes_no_verdict_and_puts_useful_rules_first(spark):
    rows = spark.range(2000).select((F.col("id") % 10).alias("n"), F.lit("text").alias("text"))
    conditions = {"never": F.col("n") > 90, "mostly": F.col("n") > 1}
    assert cascade_order(rows, conditions) == ["mostly", "never"]
    assert rows.where(passes(conditions, ["never", "mostly"])).count() == rows.where(passes(conditions, ["mostly", "never"])).count() == 400
    assert len(rules()) == 5
