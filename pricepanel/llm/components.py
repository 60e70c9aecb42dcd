"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.common import stored


def _to_smallest(links: DataFrame, label: str) -> tuple[DataFrame, int]:
    """One round: link the neighbours of each node, and the node itself, to its smallest neighbour.

    First each node passes its larger neighbours on (which shortens paths), then its smaller ones.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.col("node")).alias("least"))
    larger = (
        both.where("low > high")
        .join(least, F.col("high") == F.col("node"))
        .select("least", F.col("low").alias("high"))
        .select(F.col("least").alias("low"), "high")
    )
    smallest = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    smaller = larger.join(smallest, F.col("high") == F.col("node"))
    shorter = smaller.select(F.col("least").alias("low"), F.col("low").alias("high")).union(
        smallest.select(F.col("least").alias("low"), F.col("node").alias("high"))
    )
    links = stored(shorter.where("low < high").distinct(), label)
    # A node that still has two smaller neighbours, or a smaller neighbour with one of its own, needs more rounds.
    open_nodes = links.groupBy("high").count().where("count > 1").select("high").union(
        links.join(links.select(F.col("high").alias("low")), "low", "left_semi").select("high")
    )
    return links, open_nodes.count()


def smallest_reachable(links: DataFrame, label: str = "components") -> DataFrame:
    """For each ``high`` and ``low`` in ``links`` its ``component``: the smallest id it is connected to.

    The number of rounds grows with the logarithm of the longest path, and each round is
    written to the shared folder, so that a lost executor costs one round at most. Returns
    ``id`` and ``component`` for all ids but the components' smallest.
    """
    links = links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).where("low < high")
    links, rest = stored(links.distinct(), label), 1
    while rest:
        links, rest = _to_smallest(links, label)
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
