"""Nearest vectors by inner product, found by a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on a random direction. The
directions and medians come from a bounded sample; then every vector is sent to its leaf of
each tree. A query visits the leaves of all trees in the order of one shared priority queue:
the less it has to cross the borders on the way to a leaf, the sooner that leaf comes. The
vectors of the visited leaves are compared with the query exactly.

How many leaves are visited is measured, not guessed: for a bounded number of queries the true
neighbours are found among all vectors, and all queries visit as many leaves as those needed to
find the wanted share of them. In clustered data these are few. Vectors without any structure
need most leaves; if it were more than one tree has, that tree is searched completely, so that
no query is ever compared with more vectors than there are.

Leaves are stored on shelves of bounded size. A shelf with very many visitors is copied, once
for each slice of its queries, and returns one list of nearest vectors for each query. So no
task holds more than a few thousand vectors at once, however many lie close together or ask.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.common import stored, table

NEIGHBOURS = 20
TREES = 4
# Rows of a leaf on average; the forest has as many levels as that takes, within what the sample can tell.
LEAF_ROWS = 500
SAMPLE_VECTORS = 20_000
LEAST_SAMPLED_LEAF = 20
# Share of the true neighbours that the measured queries must find, and how many are measured.
RECALL = 0.93
MEASURED_QUERIES = 256
# Components of all vectors on a shelf, and of all queries that are compared with it at once.
SHELF_NUMBERS = 2_000_000
SLICE_NUMBERS = 500_000
# Queries whose scores are held at once.
AT_ONCE = 128


class Forest(NamedTuple):
    """Complete binary trees: a direction and a border for each inner node, and places on shelves for each leaf."""

    directions: np.ndarray  # tree, node, dimension
    borders: np.ndarray  # tree, node
    places: np.ndarray  # tree, leaf: where its part of all shelves begins; one more entry for the end

    @property
    def leaves(self) -> int:
        return self.borders.shape[1] + 1

    def shelves(self, tree: int, leaf: int) -> range:
        """The shelves that may hold vectors of a leaf; a large leaf has several."""
        first, end = self.places[tree, leaf : leaf + 2]
        return range(int(first), max(int(first) + 1, int(np.ceil(end))))


def plant(sample: np.ndarray, rows: int, seed: int = 7) -> Forest:
    """Build the forest for ``rows`` vectors from a sample of them."""
    random = np.random.default_rng(seed)
    fewest = min(rows / LEAF_ROWS, len(sample) / LEAST_SAMPLED_LEAF)
    nodes = 2 ** (max(0, int(np.ceil(np.log2(fewest)))) if fewest > 1 else 0) - 1
    directions = random.standard_normal((TREES, nodes, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    borders, places = np.zeros((TREES, nodes)), np.zeros((TREES, nodes + 2))
    full_shelves = rows * sample.shape[1] / SHELF_NUMBERS
    for tree in range(TREES):
        members = {0: sample}
        for node in range(nodes):
            along = members[node] @ directions[tree, node]
            borders[tree, node] = np.median(along) if len(along) else 0
            side = along > borders[tree, node]
            members[2 * node + 1], members[2 * node + 2] = members[node][~side], members.pop(node)[side]
        share = np.array([len(members[node]) for node in range(nodes, 2 * nodes + 1)]) / max(1, len(sample))
        # Each tree begins with a new shelf.
        places[tree] = tree * (int(full_shelves) + 1) + np.append(0, np.minimum(np.cumsum(share), 1)) * full_shelves
    return Forest(directions, borders, places)


def leaves(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector (row) in each tree (column)."""
    found = np.zeros((len(vectors), len(forest.borders)), dtype=np.int32)
    for tree in range(len(forest.borders)):
        node = np.zeros(len(vectors), dtype=int)
        for _ in range(forest.leaves.bit_length() - 1):
            side = np.einsum("ij,ij->i", vectors, forest.directions[tree, node]) > forest.borders[tree, node]
            node = 2 * node + 1 + side
        found[:, tree] = node - forest.borders.shape[1]
    return found


def nearest_leaves(forest: Forest, vector: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """The first ``visits`` trees and leaves in the order of the shared queue."""
    inner = forest.borders.shape[1]
    beyond = forest.directions @ vector - forest.borders  # by tree and node: how far on the right side
    queue = [(0.0, tree, 0) for tree in range(len(beyond))]
    found: list[tuple[int, int]] = []
    while queue and len(found) < visits:
        crossed, tree, node = heapq.heappop(queue)
        if node >= inner:
            found.append((tree, node - inner))
            continue
        far = float(beyond[tree, node])
        near = 2 * node + 1 + (far > 0)
        heapq.heappush(queue, (crossed, tree, near))
        heapq.heappush(queue, (crossed + far * far, tree, 4 * node + 3 - near))
    return found


def visits_needed(forest: Forest, queries: np.ndarray, neighbours: pd.DataFrame, recall: float) -> int:
    """Leaves that each query has to visit so that the ``recall`` share of all true neighbours is found.

    ``neighbours`` has the ``place`` of a query and the neighbour's ``leaves``.
    """
    every = len(forest.borders) * forest.leaves
    orders = [{at: k for k, at in enumerate(nearest_leaves(forest, query, every))} for query in queries]
    found = sorted(
        min(orders[place][tree, leaf] for tree, leaf in enumerate(of))
        for place, of in zip(neighbours["place"], neighbours["leaves"], strict=True)
    )
    return found[min(len(found) - 1, int(recall * len(found)))] + 1 if found else 1


def _usable(vector: str) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _best(rough: np.ndarray, ids: np.ndarray, vectors: np.ndarray, vector: np.ndarray, keep: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the ``keep`` nearest vectors by rough scores, without the query's ``own`` id."""
    wanted = min(keep + 1, len(ids))
    least = np.partition(rough, -wanted)[-wanted]
    near = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least))) & (rough > -np.inf) & (ids != own))
    exact = (vectors[near] * vector).sum(axis=1)  # the same sum for equal vectors, whatever their places
    best = np.lexsort((ids[near], -exact))[:keep]
    return near[best], exact[best]


def _of_shelf(members: pd.DataFrame, queries: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The nearest vectors in the leaves of a shelf that each query visits."""
    parts = []
    if len(members) and len(queries):
        members = members.sort_values("leaf", kind="stable")
        of_leaf, starts = np.unique(members["leaf"], return_index=True)
        bounds = dict(zip(of_leaf.tolist(), zip(starts, [*starts[1:], len(members)], strict=True), strict=True))
        ids, vectors = members["vec_id"].to_numpy(), np.stack(members["vector"]).astype(float)
        for start in range(0, len(queries), AT_ONCE):
            some = queries.iloc[start : start + AT_ONCE]
            asked = np.stack(some["vector"]).astype(float)
            visitors: defaultdict[int, list[int]] = defaultdict(list)
            for k, visited in enumerate(some["leaves"]):
                for leaf in visited.tolist():
                    visitors[leaf].append(k)
            rough = np.full((len(some), len(ids)), -np.inf)
            for leaf in visitors.keys() & bounds.keys():
                a, b = bounds[leaf]
                rough[visitors[leaf], a:b] = asked[visitors[leaf]] @ vectors[a:b].T
            for query, vector, row in zip(some["vec_id"], asked, rough, strict=True):
                found, scores = _best(row, ids, vectors, vector, neighbours, query)
                parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[found], "score": scores}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def true_neighbours(placed: DataFrame, ids: np.ndarray, queries: np.ndarray, neighbours: int) -> pd.DataFrame:
    """``place`` of a query and ``leaves`` of its nearest vectors, by a comparison of a few queries with all rows."""
    shared = placed.sparkSession.sparkContext.broadcast((ids, queries))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, asked = shared.value
        for batch in batches:
            if not len(batch):
                continue
            known, vectors = batch["vec_id"].to_numpy(), np.stack(batch["vector"]).astype(float)
            rough = asked @ vectors.T
            for place, (query, row) in enumerate(zip(own, rough, strict=True)):
                found, scores = _best(row, known, vectors, asked[place], neighbours, query)
                if len(found):
                    of_leaves = batch["leaves"].iloc[found].tolist()
                    yield pd.DataFrame({"place": place, "vec_id": known[found], "score": scores, "leaves": of_leaves})

    found = placed.select("vec_id", "vector", "leaves").mapInPandas(compare, "place int, vec_id long, score double, leaves array<int>")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("place", "leaves").toPandas()


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest other vectors of each query by inner product, from ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores are ranked by
    id. Vectors that are null, zero or not finite take no part, nor do those whose length
    differs from the commonest one. With few vectors, all of them are compared.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull())
    usable = usable.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks"))
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("count"))
    lengths = lengths.orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == lengths["length"])

    def some(rows: DataFrame, limit: int) -> pd.DataFrame:
        return rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(limit).select("vec_id", "vector").toPandas()

    forest = plant(np.stack(some(usable, SAMPLE_VECTORS)["vector"]).astype(float), lengths["count"])
    planted = spark.sparkContext.broadcast(tuple(forest))

    @F.pandas_udf("array<int>")
    def home(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(list(leaves(Forest(*planted.value), np.stack(rows).astype(float))) if len(rows) else [], dtype=object)

    placed = stored(usable.withColumn("leaves", home("vector")), "placed-vectors")
    measured = some(placed.where("asks"), MEASURED_QUERIES)
    asked = np.stack(measured["vector"]).astype(float) if len(measured) else np.zeros((0, lengths["length"]))
    visits = visits_needed(forest, asked, true_neighbours(placed, measured["vec_id"].to_numpy(), asked, neighbours), RECALL)
    if visits >= forest.leaves:
        forest, visits = Forest(*(part[:1] for part in forest)), forest.leaves
    shared = spark.sparkContext.broadcast((*forest, visits))

    @F.pandas_udf("array<struct<shelf: int, leaf: int>>")
    def shelves(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        of = Forest(*shared.value[:-1])
        trees = np.arange(len(of.borders))
        for ids, rows in batches:
            if not len(ids):
                yield pd.Series([], dtype=object)
                continue
            at = np.stack(rows)[:, : len(trees)]
            spread = ((ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) / 2.0**24
            first, end = of.places[trees, at], of.places[trees, at + 1]
            on = np.minimum(first + spread[:, None] * (end - first), np.maximum(np.ceil(end) - 1, first)).astype(int)
            numbers = at + of.leaves * trees
            yield pd.Series([[{"shelf": s, "leaf": n} for s, n in zip(*row, strict=True)] for row in zip(on.tolist(), numbers.tolist(), strict=True)])

    @F.pandas_udf("array<struct<shelf: int, leaves: array<int>>>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = Forest(*shared.value[:-1])
        for rows in batches:
            found = []
            for vector in rows:
                on: defaultdict[int, list[int]] = defaultdict(list)
                for tree, leaf in nearest_leaves(of, vector.astype(float), shared.value[-1]):
                    for shelf in of.shelves(tree, leaf):
                        on[shelf].append(tree * of.leaves + leaf)
                found.append([{"shelf": shelf, "leaves": numbers} for shelf, numbers in on.items()])
            yield pd.Series(found, dtype=object)

    queries = placed.where("asks").select("vec_id", "vector", F.explode(visited("vector")).alias("at")).select("vec_id", "vector", "at.*")
    queries = stored(queries, "shelf-visits")
    size = max(1, SLICE_NUMBERS // lengths["length"])
    slices = queries.groupBy("shelf").agg(F.ceil(F.count("*") / size).cast("int").alias("slices"))
    queries = queries.join(slices, "shelf").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int")).drop("slices")
    members = placed.select("vec_id", "vector", F.explode(shelves("vec_id", "leaves")).alias("at")).select("vec_id", "vector", "at.*")
    copies = slices.select("shelf", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    members = members.join(copies, "shelf")
    found = (
        members.groupBy("shelf", "slice")
        .cogroup(queries.groupBy("shelf", "slice"))
        .applyInPandas(lambda m, q: _of_shelf(m, q, neighbours), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")  # several trees may lead to the same vector
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding (by id) in ``folder``."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
