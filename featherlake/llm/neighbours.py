"""Approximate nearest neighbours with a hierarchical k-means tree.

A bounded sample of vectors is clustered into a tree of centres, and every row descends to a
leaf. A query visits leaves best bin first: a priority queue always opens the branch whose
centre is nearest. How many leaves it takes is calibrated, not guessed: for some queries the
exact neighbours are found among all rows, and visits widen until the leaves hold the wanted
share of them. Distances are exact, in double precision.

Leaves are small, so that a query is compared with few rows beyond its neighbours' leaves. Leaves
below one branch form a group, and a query is sent once to each group it visits, with the leaves to
search there. Groups with many rows or queries are split between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featherlake.llm.batches import stored

SAMPLE_ROWS = 20_000  # vectors the tree is built from
CALIBRATION_QUERIES = 200
RECALL = 0.93  # share of true neighbours that the visited leaves must hold
BRANCHES = 8
LEAF_ROWS = 12  # of the sample, at most
GROUP_SHARE = 0.04  # of the sample; so a query passes on equally many candidates at every table size
PART_ROWS = 32_768  # rows of a group searched in one task
PART_QUERIES = 8_192  # queries that search them there


@dataclass
class Node:
    """A node of the tree: either a numbered leaf or centres with a child each."""

    leaf: int = -1
    group: int = -1  # of a leaf
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``, from exact differences."""
    step = max(1, 2_000_000 // max(1, b.size))
    return np.vstack([np.sqrt(((a[i:i + step, None, :] - b[None]) ** 2).sum(axis=2))
                      for i in range(0, len(a), step)])


def build_tree(vectors: np.ndarray, seed: int = 7) -> tuple[Node, list[int]]:
    """A tree whose leaves hold at most ``LEAF_ROWS`` distinct ``vectors``, and the group of each leaf,
    a branch with at most ``GROUP_SHARE`` of them."""
    random, groups = np.random.default_rng(seed), []
    most, count = GROUP_SHARE * len(vectors), 0

    def leaf(group: int) -> Node:
        groups.append(group)
        return Node(leaf=len(groups) - 1, group=group)

    def grow(x: np.ndarray, group: int) -> Node:
        nonlocal count
        distinct = np.unique(x, axis=0) if len(x) > LEAF_ROWS else x[:1]
        if group < 0 and (len(x) <= most or len(distinct) < BRANCHES):
            group, count = count, count + 1
        if len(distinct) < BRANCHES:
            return leaf(group)
        centres = distinct[random.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(10):
            near = distances(x, centres).argmin(axis=1)
            centres = np.array([x[near == j].mean(axis=0) if (near == j).any() else centres[j]
                                for j in range(BRANCHES)])
        near = distances(x, centres).argmin(axis=1)
        used = np.unique(near)
        if len(used) == 1:
            if group < 0:
                group, count = count, count + 1
            return leaf(group)
        return Node(centres=centres[used], children=[grow(x[near == j], group) for j in used])

    return grow(vectors, -1), groups


def leaf_of(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that every vector reaches by following the nearest centre."""
    found, work = np.zeros(len(vectors), np.int32), [(root, np.arange(len(vectors)))]
    while work:
        node, rows = work.pop()
        if node.leaf >= 0:
            found[rows] = node.leaf
        elif len(rows):
            near = distances(vectors[rows], node.centres).argmin(axis=1)
            work.extend((child, rows[near == j]) for j, child in enumerate(node.children))
    return found


def leaves_by_nearness(root: Node, query: np.ndarray, most: int) -> list[int]:
    """The first ``most`` leaves in best-bin-first order."""
    found, order, heap = [], 0, [(0.0, 0, root)]
    while heap and len(found) < most:
        _, _, node = heapq.heappop(heap)
        if node.leaf >= 0:
            found.append(node.leaf)
            continue
        for far, child in zip(distances(query[None], node.centres)[0].tolist(), node.children):
            order += 1
            heapq.heappush(heap, (far, order, child))
    return found


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows of doubles; all lists are equally long."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
            k: int) -> pa.Table:
    """The ``k`` nearest ids of every query, itself excepted; ties go to smaller ids.

    An id with several rows counts once, by its nearest.
    """
    found, repeated = [], len(np.unique(row_ids)) < len(row_ids)
    by_id = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[by_id], row_ids[by_id]
    for query, own in zip(queries, query_ids):
        far = distances(query[None], rows)[0]
        far[row_ids == own] = np.inf
        best = np.argsort(far, kind="stable")
        if repeated:
            best = best[np.sort(np.unique(row_ids[best], return_index=True)[1])]
        best = best[:k]
        best = best[np.isfinite(far[best])]
        found.append((np.full(len(best), own), row_ids[best], far[best]))
    parts = [np.concatenate(x) if found else np.zeros(0) for x in zip(*found)] or [np.zeros(0)] * 3
    return pa.table({"query_id": parts[0].astype(np.int64), "vec_id": parts[1].astype(np.int64),
                     "score": parts[2].astype(np.float64)})


def nearest_in_leaves(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of every query among those in the query's own ``leaves``."""
    rows = rows.sort_by("leaf")
    leaf, points, ids = rows.column("leaf").to_numpy(), matrix(rows.column("v").combine_chunks()), rows.column("id").to_numpy()
    found = []
    for own, query, leaves in zip(queries.column("id").to_numpy(), matrix(queries.column("v").combine_chunks()),
                                  queries.column("leaves").to_pylist()):
        held = np.concatenate([np.arange(a, b) for a, b in zip(np.searchsorted(leaf, leaves),
                                                               np.searchsorted(leaf, leaves, side="right"))])
        if len(held):
            found.append(nearest(query[None], np.array([own]), points[held], ids[held], k))
    return pa.concat_tables(found) if found else nearest(np.zeros((0, 1)), np.zeros(0), np.zeros((0, 1)), np.zeros(0), k)


FOUND = "query_id long, vec_id long, score double"


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ids of every query, ranked from 1; an id found more than once counts by its best score."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def usable(vectors: DataFrame, is_query, id_column: str, vector_column: str) -> DataFrame:
    """``(id, v, asks)`` of vectors that have a direction: no nulls, only finite components, not all 0."""
    v = F.col(vector_column)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & fine & F.exists("v", lambda x: x != 0))


def exact_neighbours(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The true neighbours of a few queries, by comparing them with all ``rows (id, v)``."""
    ids, points = queries.column("id").to_numpy(), matrix(queries.column("v").combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from nearest(points, ids, matrix(batch.column("v")), batch.column("id").to_numpy(),
                                   k).to_batches()

    return top(rows.select("id", "v").mapInArrow(run, FOUND), k)


def search(vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id",
           vector_column: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows found for every row where ``is_query`` holds.

    One row ``(query_id, rank, vec_id, score)`` per neighbour, ranked from 1; ``score`` is the
    Euclidean distance, ties go to smaller ids, and fewer rows than ``k`` give them all.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    those whose length is not the most frequent one, nor rows without an id. Equal vectors are
    indexed ``k + 1`` times at most, by their smallest ids, which cannot change a result.
    Rows that repeat an id and its vector count once, and no neighbour takes two ranks: where an
    id has several vectors, the nearest pair gives the score.
    Without usable rows or queries the result is empty.
    """
    rows = usable(vectors, is_query, id_column, vector_column)
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == width["n"])
    wanted, rows = rows.where("asks").select("id", "v").distinct(), rows.select("id", "v").distinct()
    copies = Window.partitionBy("v").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    root, groups = build_tree(matrix(sample.column("v").combine_chunks()))
    leaves, group_of = len(groups), np.array(groups, np.int32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = leaf_of(root, matrix(batch.column("v")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array(leaf), pa.array(group_of[leaf])],
                    ["id", "v", "leaf", "group"])

    element = rows.schema["v"].dataType.simpleString()
    index = stored(rows.mapInArrow(place, f"id long, v {element}, leaf int, group int"), "leaf-index")

    probes = wanted.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toArrow()
    truth = exact_neighbours(index, probes, k).join(index.select(F.col("id").alias("vec_id"), "leaf"), "vec_id")
    homes = truth.select("query_id", "leaf").toPandas().groupby("query_id")["leaf"].apply(list)
    needed = []
    for own, point in zip(probes.column("id").to_pylist(), matrix(probes.column("v").combine_chunks())):
        order = {leaf: i + 1 for i, leaf in enumerate(leaves_by_nearness(root, point, leaves))}
        needed.extend(order[leaf] for leaf in homes.get(own, []))
    visits = int(np.quantile(needed, recall, method="higher")) if needed else leaves

    visit = pa.list_(pa.struct([("group", pa.int32()), ("leaves", pa.list_(pa.int32()))]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = []
            for query in matrix(batch.column("v")):
                found: dict[int, list[int]] = {}
                for leaf in leaves_by_nearness(root, query, visits):
                    found.setdefault(groups[leaf], []).append(leaf)
                visited.append([{"group": g, "leaves": ls} for g, ls in found.items()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(visited, visit)],
                                             ["id", "v", "visits"])

    routed = stored(wanted.mapInArrow(route, f"id long, v {element}, visits array<struct<group int, leaves array<int>>>")
                    .select("id", "v", F.inline("visits")), "leaf-visits")
    # one row per group, of which a tree from a bounded sample has few
    parts = lambda df, most, name: df.groupBy("group").agg(F.ceil(F.count("id") / most).cast("int").alias(name))
    split = F.broadcast(parts(index, PART_ROWS, "parts").join(parts(routed, PART_QUERIES, "turns"), "group"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    asked = routed.join(split, "group").withColumn("turn", own("turns")).withColumn("part", each("parts"))
    held = index.join(split, "group").withColumn("part", own("parts")).withColumn("turn", each("turns"))
    keys = ["group", "part", "turn"]
    return top(asked.select(*keys, "id", "v", "leaves").groupBy(*keys).cogroup(
        held.select(*keys, "id", "v", "leaf").groupBy(*keys)).applyInArrow(
            lambda left, right: nearest_in_leaves(left, right, k), FOUND), k)
