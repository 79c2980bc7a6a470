"""Hard negatives for contrastive training, with scores bounded along a spanning tree of anchors.

For every anchor vector and each of its positives (its best-scoring rows of the same label), the
hard negatives are the best rows of other labels whose score lies in a window below the positive's.

Anchors are compared with all rows, in blocks. The anchors of a block form a minimum spanning tree.
A row's score at an anchor differs from its score at the parent anchor by at most the length of the
edge times the row's norm. So from the scores at the root on, every anchor starts with bounds for all
rows, and only rows whose bounds reach into the range that matters are scored; those scores then
bound the anchors further down. The results are exact. How much this saves depends on how close the
anchors lie to each other: bounds from edges as long as the vectors themselves exclude nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlake.llm.batches import stored

SCALE = 256  # components are rounded down to this fraction, so that scores are whole numbers
POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95  # the window, in percent of the positive's score
BLOCK_ANCHORS = 1024
BLOCK_ROWS = 16_384
DENSE = 0.2  # with more than this share of rows to score, scoring all is faster than choosing


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Parent and edge length of each vector in their minimum spanning tree, and its levels; vector 0
    is the root."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    parent, depth = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    edge, waiting = np.full(len(vectors), np.inf), np.ones(len(vectors), bool)
    at = 0
    for _ in range(len(vectors)):
        waiting[at] = False
        away = np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0)
        nearer = waiting & (away < edge)
        edge[nearer], parent[nearer], depth[nearer] = away[nearer], at, depth[at] + 1
        at = int(np.argmin(np.where(waiting, edge, np.inf)))
    edge[0] = 0
    return parent, np.sqrt(edge), [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def tree_scores(anchors: np.ndarray, rows: np.ndarray,
                wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Level by level of the anchors' tree: the anchors, their scores with ``rows``, and which of these
    were wanted and are exact. ``wanted(anchors, low, high)`` decides that from the scores' bounds."""
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows)) * (1 + 1e-9)
    if len(rows) and np.sqrt(np.einsum("ij,ij->i", anchors, anchors).max()) * norms.max() >= 2 ** 52:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)  # floats would round such scores
    parent, edge, levels = spanning_tree(anchors.astype(float))
    place = np.zeros(len(anchors), np.int64)
    low = high = None
    for level in levels:
        if low is None:
            low = high = anchors[level] @ rows.T
            exact = wanted(level, low, high)
        else:
            reach = (edge[level] * (1 + 1e-9) + 1e-3)[:, None] * norms
            low, high = low[place[parent[level]]] - reach, high[place[parent[level]]] + reach
            exact = wanted(level, low, high)
            if exact.mean() > DENSE:
                low = high = anchors[level] @ rows.T
            else:
                a, r = np.nonzero(exact)
                for at in range(0, len(a), 100_000):
                    own = slice(at, at + 100_000)
                    low[a[own], r[own]] = high[a[own], r[own]] = np.einsum(
                        "ij,ij->i", anchors[level[a[own]]], rows[r[own]])
        place[level] = np.arange(len(level))
        yield level, low, exact


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().astype(float).reshape(len(flat), -1)


def _best(scores: np.ndarray, ids: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``found`` places by score, highest first, ties by id."""
    return found[np.lexsort((ids[found], -scores[found]))]


def block_positives(anchors: pa.Table, rows: pa.Table, k: int) -> dict[str, np.ndarray]:
    """The best ``k`` rows of the same label in one block of rows, for every anchor."""
    own, ids, own_label, label = (t.column(c).to_numpy() for c in ("id", "label") for t in (anchors, rows))
    mine = lambda level: (own_label[level][:, None] == label) & (own[level][:, None] != ids)

    def wanted(level: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        allowed = mine(level)
        if len(ids) <= k:
            return allowed
        sure = np.partition(np.where(allowed, low, -np.inf), -k, axis=1)[:, -k]  # k rows score at least this
        return allowed & (high >= sure[:, None])

    out = []
    for level, scores, exact in tree_scores(_vectors(anchors["vector"]), _vectors(rows["vector"]), wanted):
        for at, line, right in zip(level, scores, exact):
            found = np.flatnonzero(right)
            if len(found) > k:
                least = np.partition(line[found], -k)[-k]
                found = found[line[found] >= least]
            best = _best(line, ids, found)[:k]
            out.append((np.full(len(best), own[at]), ids[best], line[best].astype(np.int64)))
    anchor, row, score = map(np.concatenate, zip(*out))
    return {"anchor_id": anchor, "row_id": row, "score": score}


def block_negatives(anchors: pa.Table, rows: pa.Table, k: int, lowest: int, highest: int) -> dict[str, np.ndarray]:
    """The best ``k`` rows of other labels within the window of each positive, in one block of rows."""
    own, ids, own_label, label = (t.column(c).to_numpy() for c in ("id", "label") for t in (anchors, rows))
    positives = [[(p["id"], p["score"], -(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in ps]
                 for ps in anchors["positives"].to_pylist()]
    least = np.array([min((p[2] for p in ps), default=1) for ps in positives], float)
    most = np.array([max((p[3] for p in ps), default=0) for ps in positives], float)

    def wanted(level: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (own_label[level][:, None] != label) & (high >= least[level][:, None]) & (low <= most[level][:, None])

    out = [(np.zeros(0, np.int64),) * 5]
    for level, scores, exact in tree_scores(_vectors(anchors["vector"]), _vectors(rows["vector"]), wanted):
        for at, line, right in zip(level, scores, exact):
            found = _best(line, ids, np.flatnonzero(right & (line >= least[at]) & (line <= most[at])))
            falling = -line[found]
            for positive, score, low, high in positives[at]:
                first = int(np.searchsorted(falling, -high))
                best = found[first:min(first + k, int(np.searchsorted(falling, -low, side="right")))]
                out.append((np.full(len(best), own[at]), np.full(len(best), positive), ids[best],
                            np.full(len(best), score), line[best].astype(np.int64)))
    return dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"),
                    map(np.concatenate, zip(*out))))


def _in_blocks(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], dict], names: list[str]) -> DataFrame:
    """``compare`` each block of anchors with each block of rows of the same vector length."""
    sizes = [max(1, -(-table.count() // most)) for table, most in ((anchors, BLOCK_ANCHORS), (rows, BLOCK_ROWS))]
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    length = F.size("vector").alias("dims")
    left = anchors.select("*", length, own(sizes[0]).alias("a")).select("*", numbers(sizes[1]).alias("r"))
    right = rows.select("*", length, own(sizes[1]).alias("r")).select("*", numbers(sizes[0]).alias("a"))
    schema = ", ".join(f"{n} long" for n in names)

    def run(a: pa.Table, r: pa.Table) -> pa.Table:
        if not a.num_rows or not r.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        return pa.table(compare(a, r)).select(names)

    keys = ["dims", "a", "r"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _first(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that
    ``is_anchor`` picks.

    A score is the inner product of two vectors whose components were multiplied by ``SCALE`` and
    rounded down; higher comes first, ties by smaller id. An anchor's positives are its best
    ``positives`` other rows of the same label, and each gets the best ``negatives`` rows of other
    labels that score from ``lowest`` to ``highest`` percent of it; there may be fewer, or none.

    Rows without an id or label, and vectors that are null or hold a null or a number that is not
    finite, take no part. Rows equal in all three columns count once. Vectors are compared with those of
    their own length. Ids must be whole numbers; labels are compared by a 64-bit hash. Other columns are
    ignored.
    """
    bad = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
                                & F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & ~bad).select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
        is_anchor.alias("anchor")).distinct(), "scaled-vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    best = _first(_in_blocks(anchors, rows, lambda a, r: block_positives(a, r, positives), ["anchor_id", "row_id", "score"]),
                  ["anchor_id"], [F.desc("score"), F.col("row_id")], positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("row_id").alias("id"), "score")).alias("positives"))
    ready = stored(anchors.join(best.withColumnRenamed("anchor_id", "id"), "id"), "anchors")
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = _in_blocks(ready, rows, lambda a, r: block_negatives(a, r, negatives, lowest, highest), names)
    return _first(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
