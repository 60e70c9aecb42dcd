"""Quality rules in a short-circuit cascade that is ordered by what each rule saves.

A document is kept if it passes all rules, so the order doesn't change the verdict, only
the work: a document that one rule rejects is not shown to the next. The cost of each rule
and the share of documents it rejects are measured on a sample; rules that reject most per
unit of cost come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.common import BLANKS, WORD, let, stored, table, text_or_empty

WINDOW = 5
SAMPLE_DOCUMENTS = 2_000
REPEATS = 3


def repeated_words(words: Column) -> Column:
    """Words that lie in five-word windows found twice or more in the same list of words.

    Windows are compared by a 64-bit hash. Only texts with a repeated window go on to the
    sort that brings equal windows together and to the count of the words they cover.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

        def again(rows: Column) -> Column:
            def same(i: Column) -> Column:
                return F.get(rows, i)["hash"]

            twice = F.filter(
                rows, lambda r, i: F.coalesce(r["hash"] == same(i - 1), F.lit(False)) | F.coalesce(r["hash"] == same(i + 1), F.lit(False))
            )
            return F.array_sort(F.transform(twice, lambda r: r["place"]))

        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            let(placed, again),
            nothing,
            lambda done, at: F.struct(
                (done["words"] + at + WINDOW - F.greatest(done["end"], at)).alias("words"), (at + WINDOW).alias("end")
            ),
            lambda done: done["words"],
        )

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) > WINDOW, let(windows, counted)).otherwise(0)


def measures(text: Column) -> Column:
    """Counts of a whole text that the rules build on, as one struct of longs."""

    def of_words(words: Column) -> list[Column]:
        return [
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ]

    def of_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def all_of(whole: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
        symbols = F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", ""))
        return let(
            F.filter(F.split(whole, BLANKS), lambda word: word != ""),
            lambda words: F.struct(
                *of_words(words), symbols.cast("long").alias("n_symbols"), let(lines, of_lines).cast("long").alias("n_dup_lines")
            ),
        )

    return let(text, all_of)


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Conditions on a measured text (with its ``text``) that each reject a document."""
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    return {
        "too many symbols": 100 * F.col("n_symbols") > 25 * F.col("n_words"),
        "mostly repeated lines": 100 * F.col("n_dup_lines") > 50 * F.size(F.split("text", "\n")),
        "words too short or too long": ~(F.col("word_chars") / F.col("n_words")).between(2, 15),
        "few letters": 100 * letters < 40 * F.col("word_chars"),
        "a word four times in a row": F.col("text").rlike(r"(?:^|\s)(\S+)(?:\s\1){3}(?:\s|$)"),
    }


def cascade_order(sample: DataFrame, rejects: dict[str, Column]) -> list[str]:
    """The names of the rules by share of the sample rejected per second, most first.

    Each time is the shortest of a few runs, less that of a run which only reads.
    """

    def timed(condition: Column) -> tuple[float, int]:
        best, rejected = float("inf"), 0
        for _ in range(REPEATS):
            began = time.perf_counter()
            rejected = sample.select(F.count_if(condition)).first()[0]
            best = min(best, time.perf_counter() - began)
        return best, rejected

    reading, _ = timed(F.length("text") < 0)
    measured = {name: timed(condition) for name, condition in rejects.items()}
    return sorted(rejects, key=lambda name: -measured[name][1] / max(measured[name][0] - reading, 1e-3))


def passes(rejects: dict[str, Column], order: list[str]) -> Column:
    """Whether a row passes all rules; none after the first that rejects it is computed."""
    return reduce(lambda rest, name: F.when(rejects[name], F.lit(False)).otherwise(rest), reversed(order), F.lit(True))


def judge(
    docs: DataFrame, rejects: Callable[[], dict[str, Column]] = rules, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Measure every whole text and decide whether the document is kept.

    Returns ``doc_id``, the measures, ``base_failed`` and ``kept`` for each row. A null
    text counts as empty and fails, as it has fewer than ten words.
    """

    def measured(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", text_or_empty().alias("text"), measures(text_or_empty()).alias("of")).select(
            "doc_id", "text", "of.*"
        )

    # A share of each partition, so that no task gets rows of all of them.
    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = stored(measured(docs.sample(share, seed=1)).where(~base_failed()), "rule-sample")
    order = cascade_order(sample, rejects())
    return measured(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        F.when(base_failed(), F.lit(False)).otherwise(passes(rejects(), order)).alias("kept"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document in ``folder``."""
    return judge(table(spark, folder, "documents"))
