"""Periodic runs in texts: stretches of words that repeat the same few words again and again.

Generated pages, broken scrapes and looping model output hold stretches such as a b c a b c a b c.
A run has a smallest period q (words q apart are identical), lasts at least three periods and
can't be extended on either side. It is found with a dictionary of basic factors:

1. Every stretch of 1, 2, 4, 8, ... words gets a name, so that equal stretches of a text have
   equal names. The names of one length follow from pairs of names of half the length.
   Stretches that occur once in their text are dropped, since longer ones that hold them occur
   once too; little is left of ordinary prose after a few steps.
2. For each length L, the next occurrence of every stretch is looked up. If it begins at most L
   words on, the distance is proposed as a period. Positions in a row with the same distance
   are one progression, and its ends tell how far the period reaches, so nothing has to be
   compared again. Each period is looked for at one length only (the power of two from which
   on a stretch can't recur sooner), so no run is found twice.

Time and memory grow in proportion to the words of a batch, times the logarithm of its longest
repeated stretch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.common import limit_batches, text_or_empty

LEAST_WORDS = 24
LEAST_PERIODS = 3
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _names(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small numbers for the keys that occur twice or more, and the positions that have them."""
    _, names, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = times[names] > 1
    return names[again], at[again]


def _progressions(names: np.ndarray, at: np.ndarray, length: int, shortest: int) -> np.ndarray:
    """Start, length and period of stretches whose parts recur after ``shortest`` to ``length`` words."""
    order = np.argsort(names, kind="stable")  # positions ascend within each name
    names, at = names[order], at[order]
    distance = at[1:] - at[:-1]
    near = (names[1:] == names[:-1]) & (distance >= shortest) & (distance <= length)
    at, distance = at[:-1][near], distance[near]
    order = np.argsort(at)
    at, distance = at[order], distance[order]
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(distance) != 0)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]]) - 1
    return np.column_stack([at[first], at[last] - at[first] + length + distance[first], distance[first]])


def find_runs(
    words: np.ndarray, owner: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> np.ndarray:
    """Start, length and period of all runs, by start and then by period.

    ``words`` are word numbers of several texts, one after the other, and ``owner`` tells the
    text of each. At least two words and two periods are needed to call anything a run;
    the search relies on three periods.
    """
    if least_periods < 3 or least_words < 2:
        raise ValueError("a run has at least three periods and two words")
    found = [np.zeros((0, 3), dtype=np.int64)]
    # From this length on, runs of any smaller period are long enough to show at it.
    first = 1 << ((least_words // 2).bit_length() - 1)
    length, at = 1, np.arange(len(words))
    names, at = _names(owner.astype(np.int64) * (int(words.max(initial=0)) + 1) + words, at)
    while len(at):
        if length >= first:
            found.append(_progressions(names, at, length, 1 if length == first else length // 2 + 1))
        # A stretch of double length is a pair of names; it ends with its text.
        name_at = np.full(len(words) + length, -1, dtype=np.int64)
        name_at[at] = names
        after = name_at[at + length]
        whole = (after >= 0) & (owner[np.minimum(at + length, len(words) - 1)] == owner[at])
        names, at = _names(names[whole] * (len(words) + 1) + after[whole], at[whole])
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _of_batch(texts: pd.Series) -> pd.DataFrame:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [text.encode("utf-8", "replace").split() for text in texts]  # of bytes: at ASCII blanks only
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    words = np.fromiter((numbers[word] for of_text in split for word in of_text), np.int64, total)
    runs = find_runs(words, np.repeat(np.arange(len(split)), sizes))
    bounds = np.searchsorted(runs[:, 0], np.append(starts, total))
    rows = []
    for k, of_text in enumerate(split):
        own = runs[bounds[k] : bounds[k + 1]] - [starts[k], 0, 0] if len(of_text) else runs[:0]
        if len(own):
            change = np.zeros(len(of_text) + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            of_text = [of_text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        found = [{"start": a, "length": n, "period": q} for a, n, q in own.tolist()]
        rows.append((found, b" ".join(of_text).decode("utf-8")))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """Per whole text a struct of its ``runs`` and of its ``collapsed`` text.

    Runs count words from 0. The collapsed text holds each run's first period only; its words
    are joined by single spaces.
    """

    @F.pandas_udf(FOUND)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _of_batch(texts)

    return of(text)


def strongest(runs: str) -> Column:
    """The run with most periods, compared exactly; ties go to the earlier start, then to the smaller period."""

    def order(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        later = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, -more).otherwise(later)).cast("int")

    return F.get(F.array_sort(runs, order), 0)


def report_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of all runs and of the collapsed text, for each row.

    Null texts count as empty. Texts without a run have nulls for the strongest one.
    """
    limit_batches(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(text_or_empty()).alias("of")).select("doc_id", "of.*")
    best = found.withColumn("best", strongest("runs"))
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
