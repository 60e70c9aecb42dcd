"""Small tables of invented words that the tests of the training-data operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def invented_words(seed: int, count: int, kinds: int = 400) -> list[str]:
    """``count`` made-up words of two or three syllables, drawn from ``kinds`` different ones."""
    syllables = ["ba", "lo", "mi", "tu", "ker", "san", "vol", "ne", "ri", "dop"]
    known = np.random.default_rng(1)
    words = ["".join(known.choice(syllables, known.integers(2, 4))) for _ in range(kinds)]
    return list(np.random.default_rng(seed).choice(words, count))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of documents from rows of id, text and source."""
    full = [(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows]
    return spark.createDataFrame(full, DOCUMENT)
