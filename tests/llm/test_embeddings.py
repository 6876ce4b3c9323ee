"""Clusters and hard negatives of embeddings against brute force."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from traction.llm import clustering, hard_negatives, queries
from traction.llm.hard_negatives import hard_negatives as mine


def usable(vector, size=None):
    return vector and len(vector) == (size or len(vector)) and all(x is not None and math.isfinite(x) for x in vector)


def plain_clusters(rows, size=64, scale=64, k=16, rounds=3):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if usable(v, size)]
    points = np.array([v for _, v in kept], np.int64)
    order = sorted(range(len(kept)), key=lambda r: (hashlib.sha256(f"1:{kept[r][0]}".encode()).hexdigest(), kept[r][1]))
    centroids = points[order[:k]]
    for turn in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        best = distance.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([points[best == c].sum(axis=0) // max(1, (best == c).sum()) if (best == c).any() else x for c, x in enumerate(centroids)])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = distance[np.arange(len(points)), best]
    return sorted((i, int(c), int(d), int(own[best == c].sum()), int(own.sum()), digests[c]) for (i, _), c, d in zip(kept, best, own, strict=True))


def plain_negatives(rows, every=50, positives=5, negatives=3, scale=256):
    kept = [(i, label, np.array([math.floor(scale * x) for x in v])) for i, v, label in rows if label is not None and usable(v)]
    found = []
    for anchor, label, vector in (r for r in kept if r[0] % every == 0):
        ranked = sorted((-int(vector @ v), i, other) for i, other, v in kept if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(t, i) for t, i, other in ranked if other != label and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
            found += [(anchor, positive, n, i, -s, -t) for n, (t, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = pq.read_table(os.path.join(path, "embeddings.parquet")).to_pydict()
    rows = list(zip(table["vec_id"], table["embedding"], table["label"], strict=True))
    assert sorted(map(tuple, queries.embedding_clusters(spark, path).collect())) == plain_clusters([r[:2] for r in rows])
    moved = [(i, v, (n + 1) % 10 if n is not None and i % 7 == 0 else n) for i, v, n in rows]
    expected = plain_negatives(moved)
    assert expected and sorted(map(tuple, queries.embedding_hard_negatives(spark, path).collect())) == expected


ROWS = "vec_id long, embedding array<double>, label int, text string, cluster int, chunk int"


def test_odd_vectors(spark):
    """Copies, ties, and vectors that take no part; columns named like the operators' own."""
    rng = np.random.default_rng(5)
    vectors = [rng.integers(-3, 4, 4).astype(float).tolist() for _ in range(120)] + [[1.0, 2.0, 0.0, -1.0]] * 60
    bad = [None, [], [1.0, None, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, i % 3 if i % 11 else None, "x", 7, 7) for i, v in enumerate(vectors + bad)]
    df = spark.createDataFrame(rows, ROWS)
    found = clustering.cluster(df, size=4, scale=2, k=5, rounds=2).collect()
    assert sorted(map(tuple, found)) == plain_clusters([r[:2] for r in rows], 4, 2, 5, 2)
    expected = plain_negatives([r[:3] for r in rows if r[1] and len(r[1]) == 4], every=10, scale=2)
    assert sorted(map(tuple, mine(df, df.vec_id % 10 == 0, scale=2).collect())) == expected
    repeated = df.union(df).union(spark.createDataFrame([(None, [1.0, 2.0, 0.0, -1.0], 1, "x", 7, 7)], ROWS))
    assert sorted(map(tuple, mine(repeated, df.vec_id % 10 == 0, scale=2).collect())) == expected
    assert clustering.cluster(repeated, size=4).count() == 2 * len(found) + 1


def test_fewer_vectors_than_clusters_or_none(spark):
    rows = [(1, [0.0, 1.0], 1, "", 0, 0), (2, [0.0, 1.0], 1, "", 0, 0)]
    df = spark.createDataFrame(rows, ROWS)
    assert sorted(map(tuple, clustering.cluster(df, size=2).collect())) == plain_clusters([r[:2] for r in rows], 2)
    none = df.where("vec_id > 9")
    assert clustering.cluster(none).count() == 0 and mine(none, none.vec_id > 0).count() == 0
    assert mine(df, df.vec_id > 9).count() == 0


def test_projection_rules_centroids_out_and_keeps_the_nearest():
    rng = np.random.default_rng(1)
    centers = rng.integers(-300, 300, (16, 64))
    points = centers[rng.integers(0, 16, 500)] + rng.integers(-9, 9, (500, 64))
    simplex = clustering.Simplex(centers)
    a, b = simplex.apexes(points), simplex.apexes(centers)
    low = np.sqrt(((a[:, None] - b) ** 2).sum(axis=2))
    true = np.sqrt(((points[:, None] - centers) ** 2).sum(axis=2))
    b[:, -1] *= -1
    high = np.sqrt(((a[:, None] - b) ** 2).sum(axis=2))
    assert (low <= true + 1e-6).all() and (true <= high + 1e-6).all()
    assert (low <= high.min(axis=1)[:, None]).sum() < low.size / 2


def test_tree_over_many_chunks_and_blocks(spark, monkeypatch):
    """Small chunks, blocks and leaves, and one vector that makes up a third of all rows."""
    for name, value in {"CHUNK": 100, "BLOCK": 7, "LEAF": 8, "AT_ONCE": 5}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(9, 8))
    vectors = [(centers[i % 9] + 0.2 * rng.normal(size=8) if i % 3 else centers[0]).tolist() for i in range(900)]
    rows = [(i, v, i % 4) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    groups = defaultdict(list)
    for row in mine(df, df.vec_id % 50 == 0).collect():
        groups[row.anchor_id].append(tuple(row))
    assert sorted(r for g in groups.values() for r in g) == plain_negatives(rows)


@pytest.mark.parametrize("same", [True, False])
def test_tree_passes_over_branches_and_loses_nothing(same):
    rng = np.random.default_rng(4)
    centers = rng.integers(-90, 90, (30, 6))
    points = np.concatenate([centers[rng.integers(0, 30, 4000)] + rng.integers(-4, 5, (4000, 6)), np.repeat(centers[:1], 900, axis=0)])
    ids, labels = np.arange(len(points)), rng.integers(0, 3, len(points))
    tree = hard_negatives.Tree(points, ids, labels, float((points**2).sum(axis=1).max()))
    asked = np.arange(0, len(points), 400)
    products = points[asked] @ points.T
    least, most = products.max(axis=1) // 2, products.max(axis=1) * 9 // 10
    best = hard_negatives.Best(points[asked], asked, labels[asked], least, most, 4, same)
    seen = []
    best.offer = lambda rows, part, *rest: (seen.append(len(rows) * len(part)), hard_negatives.Best.offer(best, rows, part, *rest))
    tree.search(best, np.arange(len(asked)))
    for n, anchor in enumerate(asked):
        fits = (labels == labels[anchor]) == same
        fits &= (products[n] >= least[n]) & (products[n] <= most[n]) & (ids != anchor)
        expected = sorted((-s, i) for s, i in zip(products[n][fits].tolist(), ids[fits].tolist(), strict=True))[:4]
        assert [(-s, i) for s, i in zip(best.scores[n].tolist(), best.others[n].tolist(), strict=True) if s != hard_negatives.NOTHING] == expected
    assert sum(seen) < 0.7 * len(asked) * len(points)
