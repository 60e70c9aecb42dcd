"""Text quality judged by how well good and bad example texts help to compress a text.

Two Zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. A text that the good dictionary shortens more than the bad one resembles
the good texts. The difference of the two compressed sizes, normalised by their sum and
by the length of the text, is turned into a probability by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.common import fit_logistic, id_remainder, labelled_texts, share_with_workers, table, text_or_empty

DICTIONARY_BYTES = 64_000
SAMPLE_BYTES = 1_000
# A dictionary is built from at most this many times its own size, taken evenly from all example texts.
EXAMPLES_PER_DICTIONARY = 100
LEVEL = 3
THRESHOLD = 0.3


class CompressionModel(NamedTuple):
    """Both dictionaries as bytes, and the weights that turn compressed sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [raw[at : at + SAMPLE_BYTES] for raw in map(_encoded, texts) for at in range(0, len(raw), SAMPLE_BYTES)]
    step = max(1, len(pieces) * SAMPLE_BYTES // (EXAMPLES_PER_DICTIONARY * DICTIONARY_BYTES))
    pieces = pieces[::step]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few examples to choose from: they are the dictionary themselves
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _encoded(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**options)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **options)


def _features(texts: list[str], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: difference over the sum of both sizes, difference over the length, and how well it compresses."""
    raw = list(map(_encoded, texts))
    with_good = np.array([len(good.compress(x)) for x in raw], dtype=float)
    with_bad = np.array([len(bad.compress(x)) for x in raw], dtype=float)
    length = np.array([len(x) + 1 for x in raw], dtype=float)
    gain, both = with_bad - with_good, with_bad + with_good
    return np.column_stack([10 * gain / both, 20 * gain / length, np.log(both / length)])


def train(texts: list[str], labels: np.ndarray) -> CompressionModel:
    """Build both dictionaries from half of the texts and calibrate on the other half.

    Texts that went into a dictionary compress too well with it, so they can't calibrate.
    With labels of one kind only, every text gets the share of good labels as its score.
    """
    good, bad = (
        _dictionary([t for t, y in zip(texts[::2], labels[::2], strict=True) if y == kind]) for kind in (1, 0)
    )
    rest = (texts[1::2], labels[1::2]) if len(texts) > 1 else (texts, labels)
    if not texts:
        return CompressionModel(good, bad, (0.0, 0.0, 0.0, 0.0))
    return CompressionModel(
        good, bad, tuple(fit_logistic(_features(rest[0], _compressor(good), _compressor(bad)), rest[1]))
    )


def quality_score(model: CompressionModel, text: Column, spark: SparkSession) -> Column:
    """The probability, from 0 to 1, that each whole text is good; the empty text gets a score too."""
    shared = share_with_workers(spark, tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad, weights = shared.value
        compressors = _compressor(good), _compressor(bad)
        for texts in batches:
            z = _features(list(texts), *compressors) @ np.array(weights[:-1]) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document's quality with a model learned from its labelled part.

    One document in five (by id) is held out and never learned from. Returns one row per
    row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on). Nulls count as empty texts; without usable labels all scores are 0.5.
    """
    texts, kinds = labelled_texts(docs, labels.where(id_remainder("doc_id", 5) != 0), "quality")
    scored = docs.select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        quality_score(train(texts, kinds), text_or_empty(), docs.sparkSession).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents in ``folder``, learned from its labels."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
