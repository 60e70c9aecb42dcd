"""Near-duplicate documents: b-bit MinHash to find them, full shingle sets to confirm them.

1. Each text becomes a set of word shingles. Documents with equal sets are one class, which
   is represented by its smallest id, so that copies cost nothing from here on.
2. The smallest hash of a set under each of many hash functions is computed (MinHash). Bands
   of neighbouring minima are keys: classes that share a key are candidates. Of each minimum
   only the low bits are kept, packed side by side; they estimate the similarity of two sets
   from the number of equal groups of bits, corrected for groups that are equal by chance.
3. In each bucket of classes with one key, every class is linked to the smallest if the
   estimate isn't far too low. Classes so close to the smallest that it is linked to all that
   resemble them are done; the others are compared with each other. Connected, these loose
   links form clusters, outside of which no similar pair is expected.
4. Each class is compared exactly with the one class that it is linked to most closely. The
   confirmed links form cores. Most clusters of near copies are a single core and done, at a
   cost that grows with their size.
5. In the other clusters, whatever is outside the largest core is compared with the whole
   cluster, in blocks of bounded size. Pairs of different cores whose estimate could reach the
   threshold are confirmed by exact intersections. A block returns only the links that hold
   its groups together, never all pairs.
6. Confirmed links are connected; each component is named by its smallest document.

Two sets of similarity 0.8 share no key with a probability of 5e-8. A link is also lost if its
estimate is wrong by more than 0.2, which is five standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from pricepanel.llm.common import stored, table, text_or_empty
from pricepanel.llm.components import smallest_reachable

BANDS, ROWS = 32, 4
BITS = 2
# Estimates of a pair's similarity stray by 0.04 (one standard deviation).
LOOSE, DOUBTFUL = 0.4, 0.2
BLOCK = 1_000
# Shingles in half a block, which bounds blocks of very long texts.
BLOCK_SHINGLES = 2_000_000
# Rows of small buckets that one task compares at once, each bucket by itself.
BUCKET_ROWS = 20_000
# Shingles hashed at once, which bounds a worker's memory whatever the texts.
AT_ONCE = 400_000
COLUMNS = 4_096
SKETCH = "n_shingles long, same_set binary, bits binary, bands array<long>"

_random = np.random.default_rng(20_240_607)
_XOR = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_TIMES = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words as sorted 64-bit hashes.

    Letters A to Z count as lower case. Shorter texts are one shingle; no words, no shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()  # of bytes: ASCII letters and blanks only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        joined = _mixed(joined * _MIX[0] + hashes[k : len(words) - width + 1 + k])
    return np.unique(joined)


def _sketches(sets: list[np.ndarray]) -> Iterator[tuple[int, bytes | None, bytes | None, np.ndarray | None]]:
    """Size, fingerprint, packed low bits and band keys of each set; only the size for an empty one."""
    full = [s for s in sets if len(s)]
    if full:
        every = np.concatenate(full)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in full])[:-1]])
        high = (every >> np.uint64(32)).astype(np.uint32)
        minima = np.empty((len(full), len(_XOR)), dtype=np.uint32)
        scratch = np.empty_like(high)
        for k, (xor, times) in enumerate(zip(_XOR, _TIMES, strict=True)):
            np.bitwise_xor(high, xor, out=scratch)
            np.multiply(scratch, times, out=scratch)
            minima[:, k] = np.minimum.reduceat(scratch, starts)
        sums = np.add.reduceat(every, starts), np.add.reduceat(_mixed(every), starts)
        keys = np.zeros((len(full), BANDS), dtype=np.uint64)
        for k in range(ROWS):
            keys = _mixed(keys * _MIX[0] + minima[:, k::ROWS].astype(np.uint64))
        # The lowest bits of products with odd numbers depend on few bits, so higher ones are mixed in first.
        low = _mixed(minima.astype(np.uint64)).astype(np.uint8)[..., None] >> np.arange(BITS, dtype=np.uint8) & 1
        packed = np.packbits(low.reshape(len(full), -1).astype(np.uint8), axis=1)
    at = 0
    for s in sets:
        if not len(s):
            yield 0, None, None, None
            continue
        yield len(s), sums[0][at].tobytes() + sums[1][at].tobytes(), packed[at].tobytes(), keys[at].view(np.int64)
        at += 1


def sketch(text: Column, width: int) -> Column:
    """Per whole text a struct of set size, fingerprint of the set, low bits of minima, and band keys."""

    @F.pandas_udf(SKETCH)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, waiting, held = [], [], 0
            for text in texts:
                waiting.append(shingle_set(text, width))
                held += len(waiting[-1])
                if held > AT_ONCE:
                    rows += _sketches(waiting)
                    waiting, held = [], 0
            rows += _sketches(waiting)
            yield pd.DataFrame(rows, columns=["n_shingles", "same_set", "bits", "bands"])

    return of(text)


def estimated(bits: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of packed bits (one row) with others: equal groups, corrected for chance."""
    differ = np.bitwise_xor(bits, other)
    differ = (differ | differ >> 1) & 0x55  # one bit for each group of two
    equal = 1 - np.bitwise_count(differ).sum(axis=-1) / (BANDS * ROWS)
    return (equal - 0.5**BITS) / (1 - 0.5**BITS)


@F.pandas_udf(DoubleType())
def similarity(bits: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated similarity of two columns of packed bits."""
    if not len(bits):
        return pd.Series(dtype=float)
    return pd.Series(estimated(*(np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (bits, other))))


def bucket_links(ids: np.ndarray, bits: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join all classes which pairs with an estimate of ``least`` connect, as few as possible."""
    links, rest, waiting = [], np.arange(len(ids)), []
    while len(rest):
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
        here = waiting.pop()
        near = estimated(bits[here], bits[rest]) >= least
        links += [(int(ids[here]), int(ids[k])) for k in rest[near]]
        waiting += rest[near].tolist()
        rest = rest[~near]
    return links


def _parts_that_meet(members: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """``id`` and ``group`` of members in blocks ``a`` and ``b`` of bounded size, in which all pairs of a group meet.

    ``sizes`` has the number of ``parts`` of each group. Parts i and j meet in block (i, j).
    Part i goes to all its blocks; a single part meets itself.
    """
    others = F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))
    return (
        members.join(sizes, group)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .select("id", group, "part", F.explode(others).alias("other"), "parts")
        .where((F.col("parts") == 1) | (F.col("part") != F.col("other")))
        .select("id", group, F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    )


def _loose_links(classes: DataFrame, percent: int = 80) -> DataFrame:
    """Links that connect any two classes of a bucket whose estimate could reach ``percent``.

    Their ``estimate`` is exact for links to a bucket's smallest class and a lower bound for others.
    """
    # As 1 - estimate is a distance, a class this close to the smallest one has no similar class
    # that isn't linked to the smallest one as well.
    least = percent / 100 - DOUBTFUL
    close = LOOSE + 1 - least
    members = classes.select("id", F.explode("bands").alias("band_key"))
    # An aggregate finds the smallest id, so that no task has to hold a whole bucket.
    first = members.groupBy("band_key").agg(F.min("id").alias("low"), F.count("*").alias("size")).where("size > 1")
    others = members.join(first, "band_key").where("id != low").select("band_key", "low", F.col("id").alias("high"), "size")
    bits = classes.select("id", "bits")
    compared = stored(
        others.select("low", "high")
        .distinct()
        .join(bits.select(F.col("id").alias("low"), F.col("bits").alias("low_bits")), "low")
        .join(bits.select(F.col("id").alias("high"), "bits"), "high")
        .select("low", "high", similarity("low_bits", "bits").alias("estimate")),
        "first-links",
    )
    # A bucket of two has no other pair.
    rest = others.where("size > 2").join(compared.where(F.col("estimate") < close), ["low", "high"], "left_semi")
    rest = stored(rest.select(F.col("high").alias("id"), "band_key"), "bucket-rest")
    sizes = rest.groupBy("band_key").agg(F.count("*").alias("size")).where("size > 1")
    sizes = sizes.select("band_key", F.ceil(F.when(F.col("size") > BLOCK, F.col("size") / (BLOCK // 2)).otherwise(1)).alias("parts"))
    blocks = _parts_that_meet(rest, "band_key", sizes)
    tasks = F.lit(1 + rest.count() // BUCKET_ROWS)
    # Large buckets have tasks of their own, small ones share them.
    task = F.when(F.col("a") == F.col("b"), F.pmod(F.xxhash64("band_key"), tasks)).otherwise(F.xxhash64("band_key", "a", "b"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band_key", "id"])
        keys, ids = rows["band_key"].to_numpy(), rows["id"].to_numpy()
        every = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(rows)]
        links = {link for a, b in zip(cuts, cuts[1:], strict=False) for link in bucket_links(ids[a:b], every[a:b], least)}
        return pd.DataFrame(sorted(links), columns=["low", "high"], dtype="int64")

    later = (
        blocks.withColumn("task", task).join(bits, "id").select("task", "band_key", "id", "bits")
        .groupBy("task").applyInPandas(compare, "low long, high long")
    )
    return compared.where(F.col("estimate") >= LOOSE).union(later.withColumn("estimate", F.lit(least)))


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of blocks of a membership table."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        member = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        common += member @ member.T
    return common


def similar_texts(low: Column, high: Column, width: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts are similar enough to be linked."""

    @F.pandas_udf(BooleanType())
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, first = None, np.zeros(0, dtype=np.uint64)
        for lows, highs in batches:
            found = []
            for text, other in zip(lows, highs, strict=True):
                if text != last:  # pairs with the same text follow each other
                    last, first = text, shingle_set(text, width)
                second = shingle_set(other, width)
                common = len(np.intersect1d(first, second, assume_unique=True))
                found.append(100 * common >= percent * (len(first) + len(second) - common))
            yield pd.Series(found, dtype=bool)

    return of(low, high)


def _closest_confirmed(loose: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Of each class's loose links the closest one, if the full sets confirm it."""
    closest = (
        loose.where(F.col("estimate") >= percent / 100 - DOUBTFUL)
        .groupBy("high")
        .agg(F.max_by("low", F.struct("estimate", -F.col("low"))).alias("low"))
    )
    # Thousands may be closest to the same class; its text is copied so that they needn't share a task.
    slices = closest.groupBy("low").agg(F.ceil(F.count("*") / BLOCK).alias("slices"))
    lows = texts.select(F.col("doc_id").alias("low"), F.col("text").alias("low_text")).join(slices, "low")
    lows = lows.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).drop("slices")
    highs = closest.join(slices, "low").withColumn("slice", F.pmod(F.xxhash64("high"), "slices")).drop("slices")
    pairs = highs.join(texts.select(F.col("doc_id").alias("high"), "text"), "high").join(lows, ["low", "slice"])
    return pairs.where(similar_texts(F.col("low_text"), F.col("text"), width, percent)).select("low", "high")


def confirmed_links(
    ids: np.ndarray, cores: np.ndarray, bits: np.ndarray, texts: list[str], width: int, percent: int
) -> list[tuple[int, int]]:
    """Links that join all documents of a block which confirmed pairs of different cores connect, as few as possible."""
    least = percent / 100 - DOUBTFUL
    near = [((estimated(row, bits) >= least) & (cores != core)).any() for row, core in zip(bits, cores, strict=True)]
    chosen = np.flatnonzero(near)
    if len(chosen) < 2:
        return []
    sets = [shingle_set(texts[k], width) for k in chosen]
    sizes = np.array([len(s) for s in sets])
    common = _intersections(sets)
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    links, unseen = [], np.ones(len(chosen), dtype=bool)
    for start in range(len(chosen)):
        waiting = [start] if unseen[start] else []
        unseen[start] = False
        while waiting:
            here = waiting.pop()
            found = np.flatnonzero(similar[here] & unseen)
            unseen[found] = False
            links += [(int(ids[chosen[here]]), int(ids[chosen[k]])) for k in found]
            waiting += found.tolist()
    return links


def _open_blocks(classes: DataFrame, members: DataFrame, cores: DataFrame) -> DataFrame:
    """``id``, ``component`` and ``core`` of clusters with several cores, in blocks ``a`` and ``b`` of bounded size.

    Every two members meet in a block, unless both belong to the cluster's largest core.
    """
    members = (
        members.join(cores.select("id", F.col("component").alias("core")), "id", "left")
        .withColumn("core", F.coalesce("core", "id"))
        .join(classes.select("id", "n_shingles"), "id")
    )
    sizes = members.groupBy("component", "core").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("held"))
    largest = F.max(F.struct("n", "held", "core"))
    sizes = sizes.groupBy("component").agg(
        largest.alias("main"), (F.sum("n") - largest["n"]).alias("n"), (F.sum("held") - largest["held"]).alias("held")
    )

    def parts(n: str, held: str) -> Column:
        return F.greatest(F.ceil(F.col(n) / (BLOCK // 2)), F.ceil(F.col(held) / BLOCK_SHINGLES))

    sizes = sizes.where("n > 0").select(
        "component", F.col("main.core").alias("main"), parts("main.n", "main.held").alias("inner"), parts("n", "held").alias("outer")
    )
    # Parts of the largest core come first. They meet only the parts behind them, which meet all others.
    inside, spread = F.col("core") == F.col("main"), F.xxhash64("id")
    part = F.when(inside, F.pmod(spread, "inner")).otherwise(F.col("inner") + F.pmod(spread, "outer"))
    first = F.when(inside, F.col("inner")).otherwise(0)
    return (
        members.join(sizes, "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(first, F.col("inner") + F.col("outer") - 1)))
        .where("part != other")
        .select("id", "component", "core", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    )


def _confirmed(classes: DataFrame, texts: DataFrame, loose: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links that hold the groups of similar classes together."""
    clusters = smallest_reachable(loose, "clusters")
    members = clusters.union(clusters.select("component", "component")).distinct()
    # Most documents are in no cluster, so the texts of the others are picked out once for both comparisons.
    texts = stored(texts.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), "clustered-texts")
    cores = smallest_reachable(_closest_confirmed(loose, texts, width, percent), "cores")
    blocks = _open_blocks(classes, members, cores)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        bits = np.array([np.frombuffer(x, np.uint8) for x in block["bits"]])
        ids, cores = block["id"].to_numpy(), block["core"].to_numpy()
        links = confirmed_links(ids, cores, bits, list(block["text"]), width, percent)
        return pd.DataFrame(links, columns=["low", "high"], dtype="int64")

    rows = blocks.join(classes.select("id", "bits"), "id").join(texts.withColumnRenamed("doc_id", "id"), "id")
    later = rows.groupBy("component", "a", "b").applyInPandas(compare, "low long, high long")
    return cores.select(F.col("component").alias("low"), F.col("id").alias("high")).union(later)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: those it is connected to by pairs of similar texts.

    Two texts are linked if their common shingles of ``width`` words are at least
    ``percent`` in a hundred of all their shingles. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (true for that document)
    for each row of ``docs``. Texts that are null or hold no words are alone in their group.
    Rows with the same id count as one document.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    made = texts.select("doc_id", sketch(F.col("text"), width).alias("of")).select("doc_id", "of.*")
    sketches = stored(made, "sketches")
    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("same_set")
        .agg(F.min("doc_id").alias("id"), F.min_by(F.struct("n_shingles", "bits", "bands"), "doc_id").alias("of"))
        .select("id", "same_set", "of.*"),
        "classes",
    )
    loose = stored(_loose_links(classes, percent), "loose-links")
    links = smallest_reachable(_confirmed(classes, texts, loose, width, percent), "groups")
    by_class = classes.join(links, "id", "left").select("same_set", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "same_set")
        .join(by_class, "same_set", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in ``folder``, by shingles of four words."""
    return near_duplicate_groups(table(spark, folder, "documents"), width=4)
