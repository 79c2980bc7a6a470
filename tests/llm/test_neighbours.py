"""The nearest-neighbour tree against comparing everything; vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from featherlake.llm import neighbours


def clustered(n, dims=16, clusters=40):
    rng = np.random.default_rng(2)
    return rng.normal(size=(clusters, dims))[rng.integers(0, clusters, n)] + 0.3 * rng.normal(size=(n, dims))


def test_most_rows_are_not_compared(spark):
    """Distances per query stay a small share of the table while recall holds."""
    for n in (4000, 12_000):
        points = clustered(n)
        root, groups = neighbours.build_tree(points)
        leaf = neighbours.leaf_of(root, points)
        far = neighbours.distances(points[:100], points)
        truth = far.argsort(axis=1)[:, 1:11]
        orders = [neighbours.leaves_by_nearness(root, q, len(groups)) for q in points[:100]]
        needed = [order.index(leaf[t]) + 1 for order, ts in zip(orders, truth) for t in ts]
        visits = int(np.quantile(needed, neighbours.RECALL, method="higher"))
        compared = np.mean([np.isin(leaf, order[:visits]).mean() for order in orders])
        assert compared < 0.2, (n, compared)
        assert len(set(groups)) < 120


def test_split_groups_give_the_same_neighbours(spark, monkeypatch):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(clustered(3000))], "vec_id long, embedding array<double>")
    ask = F.col("vec_id") % 20 == 0
    whole = sorted(map(tuple, neighbours.search(table, ask).collect()))
    monkeypatch.setattr(neighbours, "PART_ROWS", 50)
    monkeypatch.setattr(neighbours, "PART_QUERIES", 7)
    assert sorted(map(tuple, neighbours.search(table, ask).collect())) == whole
    points = clustered(3000)
    far = neighbours.distances(points[::20], points)
    np.fill_diagonal(far[:, ::20], np.inf)
    truth = {(i * 20, int(j)) for i, row in enumerate(far.argsort(axis=1)[:, :10]) for j in row}
    assert len(truth & {(q, v) for q, _, v, _ in whole}) >= 0.9 * len(truth)
