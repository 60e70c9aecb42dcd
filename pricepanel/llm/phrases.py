"""Collocations: phrases whose words stand together far more often than their parts do.

Texts are cut at punctuation and mined per language with an FM-index over word numbers:

1. Each task gathers texts up to a bounded number of words and makes a shard of those in each
   language. Two Burrows-Wheeler transforms of a shard hold the words before each stretch of
   text, sorted by what follows, and the words after it, sorted by what precedes. A phrase is
   an interval in both, and each word that extends it on one side gives an interval again.
2. All pairs of words are counted that way. The pairs' counts are summed over all shards by a
   hash; since a phrase isn't more frequent than its pairs, each shard only needs to know which
   of its own pairs are frequent overall.
3. From these the shards extend their intervals to the left and to the right, up to the
   longest phrase, as long as all pairs in it are frequent. Counts by phrase are summed across shards.
4. Each phrase is scored at its weakest cut, by the share of its parts' occurrences that are
   the phrase, and dropped if a longer one that holds it is nearly as frequent.

No phrase, pair or word list passes through the driver or is sent to all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.common import limit_batches, stored, table, text_or_empty

LONGEST = 4
LEAST_COUNT = 30
TOP = 2_000
# A phrase is dropped if a longer one has at least this percentage of its occurrences.
NEARLY = 80
SHARD_WORDS = 5_000_000
# Occurrences of phrases that are extended at once.
PLACES_AT_ONCE = 500_000
# Texts are cut into words in parts of about so many bytes, where a piece ends.
PART_BYTES = 4_000_000

# A byte that no UTF-8 text holds stands for the end of a piece.
END = b"\xff"
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
SHARD = "shard long, lang string, words binary, before binary, after binary"
COUNTED = "lang string, phrase string, n_words int, count long"
PHRASE_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("count", pa.int64())])


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in lower case (A to Z only), with ``END`` between its pieces."""
    marked = text.encode("utf-8", "replace").lower().translate(MARKS)
    at = 0
    while at < len(marked):
        cut = marked.find(END, at + PART_BYTES)
        cut = len(marked) if cut < 0 else cut + 1
        yield marked[at:cut].replace(END, b" \xff ").split()
        at = cut


class Index(NamedTuple):
    """Words (0 for the end of a piece) before and after each place of a text, in two sorted orders."""

    before: np.ndarray  # by what follows
    after: np.ndarray  # by what precedes, read backwards


class Phrases(NamedTuple):
    """Phrases of one length: their words, and the interval of each in both orders."""

    words: np.ndarray  # phrase, word
    start: tuple[np.ndarray, np.ndarray]  # in ``before`` and in ``after``
    size: np.ndarray


def build_index(text: np.ndarray, longest: int = LONGEST) -> Index:
    """Both transforms of word numbers that end with a 0. Places are sorted by ``longest`` words."""

    def transform(numbers: np.ndarray) -> np.ndarray:
        rank, width = numbers.astype(np.int64), int(numbers.max(initial=0)) + 1
        for k in range(1, longest):
            key = rank * width + np.roll(numbers, -k)
            rank = np.unique(key, return_inverse=True)[1] if k < longest - 1 else key
        return np.roll(numbers, 1)[np.argsort(rank, kind="stable")]

    return Index(transform(text), transform(text[::-1]))


def single_words(index: Index) -> Phrases:
    """All words of an index as phrases of one word."""
    words, size = np.unique(index.before, return_counts=True)
    start = np.cumsum(size) - size
    real = words > 0
    return Phrases(words[real, None], (start[real], start[real]), size[real])


def extend(index: Index, phrases: Phrases, left: bool) -> Phrases:
    """All phrases that one more word before (``left``) or after each phrase gives.

    Phrases are taken in parts with a bounded number of occurrences, so that a shard needs little more
    memory than its index and the result.
    """
    near, far = phrases.start if left else phrases.start[::-1]
    symbols = index.before if left else index.after
    width = int(symbols.max(initial=0)) + 1
    # In the sorted order of this side, the new phrases follow the earlier places with the same word.
    moved = np.empty(len(symbols), dtype=np.int32)
    moved[np.argsort(symbols, kind="stable")] = np.arange(len(symbols), dtype=np.int32)
    part = np.cumsum(phrases.size) // PLACES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    found = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        held = phrases.size[a:b]
        ends = np.cumsum(held)
        owner = np.repeat(np.arange(b - a), held)
        rows = np.arange(len(owner)) + np.repeat(near[a:b] - (ends - held), held)
        keys, first, size = np.unique(owner * width + symbols[rows], return_index=True, return_counts=True)
        owner, word = keys // width, keys % width
        # On the other side they divide the phrase's interval, in the order of their words.
        inside = np.cumsum(size) - size - (ends - held)[owner]
        starts = moved[rows[first]], far[a:b][owner] + inside
        real = word > 0
        found.append([x[real].astype(np.int32) for x in (owner + a, word, *starts, size)])
    owner, word, *starts, size = (np.concatenate(x) for x in zip(*found, strict=True))
    words = [word[:, None], phrases.words[owner]]
    return Phrases(np.hstack(words if left else words[::-1]), tuple(starts if left else starts[::-1]), size)


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype(np.int32).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int32)


def shards(docs: DataFrame) -> DataFrame:
    """Indexes of all texts, each with its language and its words in the order of their numbers."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers: dict[str, defaultdict[bytes, int]] = {}
        parts: defaultdict[str, list[np.ndarray]] = defaultdict(list)
        held, shard = 0, count(TaskContext.get().partitionId() << 32)

        def finished() -> Iterator[pd.DataFrame]:
            for lang, texts in parts.items():
                index = build_index(np.concatenate(texts))
                words = zstandard.compress(b"\n".join(list(numbers[lang])[1:]), 1)
                row = (next(shard), lang, words, _packed(index.before), _packed(index.after))
                yield pd.DataFrame([row], columns=["shard", "lang", "words", "before", "after"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if lang not in numbers:
                    numbers[lang] = defaultdict(count().__next__)
                    numbers[lang][END]  # gets number 0
                for words in words_of(text):
                    parts[lang].append(np.fromiter(map(numbers[lang].__getitem__, [*words, END]), np.int32, len(words) + 1))
                    held += len(words)
                if held >= SHARD_WORDS:
                    yield from finished()
                    numbers.clear()
                    parts.clear()
                    held = 0
        yield from finished()

    limit_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    return texts.mapInPandas(build, SHARD)


def _read(row: pd.Series) -> tuple[list[bytes], Index]:
    words = zstandard.decompress(row["words"])
    return words.split(b"\n") if words else [], Index(_unpacked(row["before"]), _unpacked(row["after"]))


def _pair_keys(lang: str, words: list[bytes], pairs: np.ndarray) -> np.ndarray:
    """A hash of each pair of words that is the same in all shards."""
    seed = xxhash.xxh3_64_intdigest(lang.encode("utf-8", "replace"))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in [b"", *words]), np.uint64, len(words) + 1)
    mixed = hashes[pairs[:, 0]] * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) + hashes[pairs[:, 1]]).view(np.int64)


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, row in batch.iterrows():
            words, index = _read(row)
            pairs = extend(index, single_words(index), left=False)
            keys = _pair_keys(row["lang"], words, pairs.words)
            yield pd.DataFrame({"shard": row["shard"], "pair": keys, "count": pairs.size})


def _joined(pairs: np.ndarray, width: int) -> np.ndarray:
    """Pairs of word numbers below ``width`` as single numbers."""
    return pairs[:, 0].astype(np.int64) * width + pairs[:, 1]


def _phrases(shard: pa.Table, frequent: pa.Table) -> pa.Table:
    """Counts of single words, and of the phrases whose pairs are all frequent.

    A shard has millions of phrases, which as Arrow strings take a fraction of the memory of Python's.
    """
    tables = []
    for _, row in shard.to_pandas().iterrows():
        words, index = _read(row)
        names = pa.array([b"", *words], pa.binary()).cast(pa.string())
        width = len(names)
        single = single_words(index)
        pairs = extend(index, single, left=False)
        known = np.isin(_pair_keys(row["lang"], words, pairs.words), frequent["pair"].to_numpy())
        pairs = Phrases(pairs.words[known], tuple(s[known] for s in pairs.start), pairs.size[known])
        keys = np.sort(_joined(pairs.words, width))
        found = single
        while len(found.size):
            n = found.words.shape[1]
            text = pc.binary_join_element_wise(*(names.take(pa.array(found.words[:, k])) for k in range(n)), " ")
            lang, length = pa.repeat(pa.scalar(row["lang"], pa.string()), len(text)), pa.repeat(pa.scalar(n, pa.int32()), len(text))
            tables.append(pa.table([lang, text, length, pa.array(found.size, pa.int64())], schema=PHRASE_COUNTS))
            if n == LONGEST:
                break
            if n == 1:
                found = pairs
                continue
            left = n % 2 == 0  # longer ones grow on both sides in turn
            longer = extend(index, found, left)
            new = longer.words[:, :2] if left else longer.words[:, -2:]
            kept = np.isin(_joined(new, width), keys)
            found = Phrases(longer.words[kept], tuple(s[kept] for s in longer.start), longer.size[kept])
    return pa.concat_tables(tables) if tables else PHRASE_COUNTS.empty_table()


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and exact ``count`` of all words, and of phrases found ``least`` times or more."""
    index = stored(shards(docs), "phrase-index")
    pairs = index.mapInPandas(_pairs, "shard long, pair long, count int")
    # A pair has one row for each shard at most, however frequent it is.
    in_all = F.sum("count").over(Window.partitionBy("pair"))
    frequent = pairs.withColumn("all", in_all).where(F.col("all") >= least).select("shard", "pair")
    counted = index.groupBy("shard").cogroup(frequent.groupBy("shard")).applyInArrow(_phrases, COUNTED)
    return (
        counted.groupBy("lang", "phrase", "n_words")
        .agg(F.sum("count").alias("count"))
        .where((F.col("n_words") == 1) | (F.col("count") >= least))
    )


def _part(words: str, first: Column | int, length: Column | int) -> Column:
    return F.concat_ws(" ", F.slice(words, first, length))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of the two parts at its weakest cut, the number ``n`` of all words of the language, and
    ``score``, which is 1,000,000 for parts that only occur together. Null texts count as empty.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    total = counts.where("n_words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = counts.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    # The longer phrases that matter have one more word, since they are no more frequent than what lies between.
    inner = phrases.where("n_words > 2").select(
        "lang",
        F.explode(F.array(_part("words", 1, F.col("n_words") - 1), _part("words", 2, F.col("n_words") - 1))).alias("phrase"),
        "count",
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("count").cast("decimal(20,0)") * NEARLY)
    )
    cuts = kept.select(
        "lang", "phrase", F.col("count").alias("a"), "words", "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    )
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias("of_part"))
    sides = cuts.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("left"), _part("words", 1, F.col("k")).alias("part")),
                F.struct(F.lit(False).alias("left"), _part("words", F.col("k") + 1, F.col("n_words")).alias("part")),
            )
        ).alias("side"),
    ).select("lang", "phrase", "a", "k", "side.*")
    scored = (
        sides.join(part, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("left"), F.col("of_part"))).alias("l"), F.max(F.when(~F.col("left"), F.col("of_part"))).alias("r"))
        .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)"))
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .join(total, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents in ``folder``."""
    return collocations(table(spark, folder, "documents"))
