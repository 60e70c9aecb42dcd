"""Mixing documents of several sources to target shares by systematic sampling.

Each source gets a target number of words. A document's expected copies are its source's
target over the source's size. They are added up document by document within the source,
from one random offset; a document is taken once for each whole number that the running
sum crosses at it. So every document is taken its expected number of times, rounded up or
down, and the source as a whole comes within a few documents of its target. Documents are
summed in order of length, which spreads the rounding evenly over short and long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.common import BLANKS, stored, table, text_or_empty

WEIGHTS = (5, 2, 1)
WANTED, MOST = 1.5, 2.0
# Expected copies are whole multiples of one part in so many: sums are exact in any order.
PARTS = 10_000_000
# Each source is summed in cells: by length in steps of a quarter power of two, and so many slices of each.
SLICES = 64
CELL = ("source", "length_class", "slice")


def word_count(text: str = "text") -> Column:
    """Words of a text; none for a null."""
    trimmed = F.regexp_replace(text_or_empty(text), f"^{BLANKS}|{BLANKS}$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BLANKS))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The target of each source, from ``source`` and ``source_size`` (one row per source).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``WANTED``
    times all words. None gets more than ``MOST`` times its own; what it can't take goes to
    the others by weight. That is the level at which the smaller of weight times level and
    the source's limit add up to the whole, found from running sums over the sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn(
        "full_at", MOST * F.col("source_size") / F.col("weight")
    )
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = MOST * F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (WANTED * F.sum("source_size").over(everything) - full_before) / open_weight
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("weight") * F.col("level"), MOST * F.col("source_size")).alias("target"),
        )
    )


def with_copies(sized: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``doc_id``, ``source`` and ``size``.

    No source is summed by one task: its cells are summed side by side and joined by the
    totals of the cells before them, of which there is a bounded number per source.
    """
    rows = sized.withColumns(
        {
            "length_class": F.floor(4 * F.log2(F.col("size") + 1)),
            "slice": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)),
        }
    )
    cells = rows.groupBy(*CELL).agg(F.count("*").alias("documents"), F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("length_class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull()), F.lit(PARTS))
    parts = F.when(F.col("source_size") > 0, F.floor(PARTS * F.col("target") / F.col("source_size"))).otherwise(0)
    starts = (
        cells.join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("parts", parts)
        .withColumn("start", offset + F.coalesce(F.sum(F.col("documents") * F.col("parts")).over(before), F.lit(0)))
        .select(*(F.col(name).alias(f"start_{name}") for name in CELL), "source_size", "target", "parts", "start")
    )
    same_cell = [F.col(name).eqNullSafe(F.col(f"start_{name}")) for name in CELL]
    within = Window.partitionBy(*CELL).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(starts, same_cell)
        .withColumn("reached", F.col("start") + F.sum("parts").over(within))
        .withColumn("copies", F.expr(f"reached div {PARTS} - (reached - parts) div {PARTS}"))
        .select(*sized.columns, "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns.

    Rows without a source form a source of their own. Texts that are null or have no
    words count nothing towards a target and are taken like the others of their source.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"))
    taken = with_copies(sized).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document in ``folder``."""
    docs = table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return with_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
