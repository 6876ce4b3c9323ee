"""Hard negatives for embedding vectors, found with multiway hyperplane trees.

Every node of such a tree has a few split points; a vector belongs to the nearest,
and the node stores the range of distances from each split point to the vectors
of each branch. A search asks for inner products within a window. Vectors are
given one more component that makes them all equally long, which turns the window
into an annulus around the query, and a branch is passed over when its range from
any split point cannot meet that annulus.

The top node is split over the cluster: its branches are dealt to tasks in chunks
of bounded size, however many vectors lie in one place. Each task grows the rest
of the tree over its chunk and compares exact integers in the leaves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from traction.llm.vectors import matrix, scaled, schema_with, values
from traction.operators.common import stored, top_k_per_group

WAYS, LEAF = 16, 256
CHUNK, BLOCK = 1 << 15, 1 << 12  # vectors and queries that meet in one task
AT_ONCE = 512
NOTHING = np.iinfo(np.int64).min + 1  # below any product, and can be negated
HITS = "anchor_id long, window long, other_id long, score long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in floating point while that is exact."""
    if a.size and b.size and a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class Node:
    """Split points and the distance range from each of them to each branch."""

    def __init__(self, splits: np.ndarray, longest: float):
        self.splits, self.longest = splits, longest
        self.pads = self.padding(splits)
        self.low = np.full((len(splits), len(splits)), np.inf)
        self.high = np.full((len(splits), len(splits)), -np.inf)

    def padding(self, points: np.ndarray) -> np.ndarray:
        """The added component, which brings every vector's squared length to ``longest``."""
        return np.sqrt(np.maximum(self.longest - (points.astype(float) ** 2).sum(axis=1), 0))

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The branch of every point, and its distances to all split points."""
        inner = products(points, self.splits) + np.outer(self.padding(points), self.pads)
        distances = np.sqrt(np.maximum(2 * (self.longest - inner), 0))
        return distances.argmin(axis=1), distances

    def widen(self, branch: np.ndarray, distances: np.ndarray) -> None:
        for b in np.unique(branch):
            inside = distances[branch == b]
            self.low[:, b] = np.minimum(self.low[:, b], inside.min(axis=0))
            self.high[:, b] = np.maximum(self.high[:, b], inside.max(axis=0))

    def open_branches(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which branches can hold vectors whose product with the query lies in ``least`` to ``most``."""
        base = (queries.astype(float) ** 2).sum(axis=1) + self.longest
        to_split = np.sqrt(np.maximum(base[:, None] - 2 * products(queries, self.splits), 0))[:, :, None]
        inner, outer = (np.sqrt(np.maximum(base - 2.0 * s, 0))[:, None, None] for s in (most, least))
        slack = 1e-6 * np.sqrt(base.max(initial=1.0)) + 1e-6
        return (
            (self.low <= to_split + outer + slack)
            & (self.high >= to_split - outer - slack)
            & (self.high >= inner - to_split - slack)
        ).all(axis=1)


class Tree:
    """The vectors of one chunk; leaves hold at most ``LEAF`` of them, or copies of one vector."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray, longest: float):
        self.points, self.ids, self.labels, self.branches = points, ids, labels, []
        if len(points) <= LEAF:
            return
        # Evenly spaced over the ids, whose order says nothing about the vectors.
        splits = np.unique(points[np.linspace(0, len(points) - 1, WAYS).astype(int)], axis=0)
        self.node = Node(splits, longest)
        branch, distances = self.node.place(points)
        if (branch == branch[0]).all():
            return
        self.node.widen(branch, distances)
        self.branches = [(b, Tree(points[at], ids[at], labels[at], longest)) for b in np.unique(branch) for at in [branch == b]]

    def search(self, found: Best, rows: np.ndarray) -> None:
        """Offer ``found`` every vector here that the queries ``rows`` may still want."""
        if not self.branches:
            for start in range(0, len(self.points), LEAF):
                found.offer(rows, *(x[start : start + LEAF] for x in (self.points, self.ids, self.labels)))
            return
        for b, branch in self.branches:
            wanted = self.node.open_branches(found.queries[rows], found.least[rows], found.most[rows])[:, b]
            if wanted.any():
                branch.search(found, rows[wanted])


class Best:
    """The ``k`` highest products within its window for every query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, least: np.ndarray, most: np.ndarray, k: int, same: bool):
        self.queries, self.ids, self.labels, self.most, self.same = queries, ids, labels, most, same
        self.least = least.copy()  # rises to the k-th best product found so far
        self.scores = np.full((len(queries), k), NOTHING)
        self.others = np.zeros((len(queries), k), np.int64)

    def offer(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        scores = products(self.queries[rows], points)
        fits = (self.labels[rows, None] == labels) == self.same
        fits &= (scores >= self.least[rows, None]) & (scores <= self.most[rows, None]) & (self.ids[rows, None] != ids)
        some = fits.any(axis=1)
        rows, scores = rows[some], np.where(fits, scores, NOTHING)[some]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        others = np.concatenate([self.others[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        first = np.lexsort((others, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows], self.others[rows] = (np.take_along_axis(x, first, axis=1) for x in (scores, others))
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])


class Index:
    """All vectors, placed under the branches of one top node and dealt in chunks."""

    def __init__(self, rows: DataFrame):
        """``rows``: a stored table with one row per ``id``, and ``label`` and ``point``."""
        longest = F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        splits = np.array([r.point for r in rows.orderBy(F.xxhash64("id"), "id").limit(WAYS).collect()], np.int64)
        self.longest = rows.agg(F.max(longest)).first()[0]
        self.node = node = Node(np.unique(splits, axis=0), self.longest)

        def place(batches):
            for batch in batches:
                if batch.num_rows:
                    branch, _ = node.place(matrix(batch["point"]))
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(branch, pa.int32())], [*batch.schema.names, "branch"])

        def ranges(batches):
            for batch in batches:
                if batch.num_rows:
                    node.widen(*node.place(matrix(batch["point"])))
            split, branch = np.isfinite(node.low).nonzero()
            yield pa.RecordBatch.from_pydict({"split": split, "branch": branch, "low": node.low[split, branch], "high": node.high[split, branch]})

        placed = stored(rows.mapInArrow(place, schema_with(rows, "branch", IntegerType())), "branches")
        found = placed.mapInArrow(ranges, "split long, branch long, low double, high double")
        for r in found.groupBy("split", "branch").agg(F.min("low"), F.max("high")).collect():  # WAYS * WAYS rows at most
            node.low[r.split, r.branch], node.high[r.split, r.branch] = r[2], r[3]
        sizes = dict(placed.groupBy("branch").count().collect())  # WAYS rows at most
        chunks = [-(-sizes.get(b, 0) // CHUNK) for b in range(len(node.splits))]
        self.first = np.cumsum([0, *chunks])
        first, count = (F.array(*map(F.lit, x))[F.col("branch")] for x in (self.first.tolist(), [max(1, c) for c in chunks]))
        self.rows = placed.select("id", "label", "point", (first + F.pmod(F.xxhash64("id"), count)).cast("int").alias("chunk"))

    def search(self, queries: DataFrame, k: int, same: bool, only_nearest: bool = False) -> DataFrame:
        """The ``k`` highest products for each query, as ``anchor_id``, ``window``, ``other_id`` and ``score``.

        ``queries`` is a stored table with ``anchor_id``, ``label``, ``point``,
        ``window`` (a number that tells an anchor's queries apart) and the products
        ``least`` and ``most`` that bound it. Wanted are vectors of the ``same`` label
        or of others. ``only_nearest`` searches one chunk per query, for a first bound.
        """
        node, first, longest = self.node, self.first, self.longest

        def route(batches):
            for whole in batches:
                for start in range(0, whole.num_rows, AT_ONCE):
                    batch = whole.slice(start, AT_ONCE)
                    points = matrix(batch["point"])
                    if only_nearest:
                        query, chunk = np.arange(len(points)), first[products(points, node.splits).argmax(axis=1)]
                    else:
                        wanted = node.open_branches(points, values(batch["least"]), values(batch["most"]))
                        query, chunk = np.repeat(wanted, np.diff(first), axis=1).nonzero()
                    taken = batch.take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(chunk, pa.int32())], [*taken.schema.names, "chunk"])

        blocks = -(-queries.count() // BLOCK)
        routed = queries.mapInArrow(route, schema_with(queries, "chunk", IntegerType()))
        routed = routed.withColumn("block", F.pmod(F.xxhash64("anchor_id", "window"), F.lit(max(1, blocks))).cast("int"))
        rows = self.rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))

        def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
            hits = []
            if asked.num_rows and held.num_rows:
                tree = Tree(matrix(held["point"]), values(held["id"]), values(held["label"]), longest)
                for start in range(0, asked.num_rows, AT_ONCE):
                    part = asked.slice(start, AT_ONCE)
                    ids, labels, least, most, window = (values(part[c]) for c in ("anchor_id", "label", "least", "most", "window"))
                    best = Best(matrix(part["point"]), ids, labels, least, most, k, same)
                    tree.search(best, np.arange(len(ids)))
                    query, at = (best.scores != NOTHING).nonzero()
                    hits.append((ids[query], window[query], best.others[query, at], best.scores[query, at]))
            columns = map(np.concatenate, zip(*hits, strict=True)) if hits else [np.zeros(0, np.int64)] * 4
            return pa.table(dict(zip(("anchor_id", "window", "other_id", "score"), columns, strict=True)))

        pairs = routed.groupBy("chunk", "block").cogroup(rows.groupBy("chunk", "block"))
        return top_k_per_group(
            pairs.applyInArrow(compare, HITS), ["anchor_id", "window"], [F.desc("score"), F.asc("other_id")], k
        )


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """The rows of other labels that come close to, but stay below, an anchor's nearest rows of its label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; component x counts as the
    integer floor(``scale`` * x), and rows are compared by inner product. ``anchors``
    says which rows are anchors. Positives of an anchor are the ``positives`` other
    rows of its label with the highest products. For each, the ``negatives`` highest
    products of other labels between ``window`` percent of the positive's are
    returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller id.

    Rows without an id, a label or a wholly finite vector take no part, nor do
    vectors of another length than most have. Rows with the same id count as one,
    the smallest by label and vector. An empty table gives no rows.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        scaled(F.col("embedding"), scale).alias("point"), anchors.alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND point IS NOT NULL")
    first = usable.groupBy("id").agg(F.min(F.struct("label", "point")).alias("row"), F.max("anchor").alias("anchor"))
    rows = first.select("id", "row.label", "row.point", "anchor")
    rows = stored(rows, "vectors")
    lengths = rows.groupBy(F.size("point").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    rows = rows.where(F.size("point") == lengths.size)
    index = Index(rows)
    limits = F.lit(-(1 << 62)).alias("least"), F.lit(1 << 62).alias("most")
    asked = stored(
        rows.where("anchor").select(F.col("id").alias("anchor_id"), "label", "point", F.lit(0).cast("long").alias("window"), *limits),
        "anchors",
    )
    # The k-th best row of one chunk bounds the search for the k best of all.
    near = index.search(asked, positives, same=True, only_nearest=True)
    bound = near.groupBy("anchor_id").agg(F.min("score").alias("bound"), F.count("*").alias("found")).where(F.col("found") == positives)
    bounded = asked.join(bound, "anchor_id", "left").withColumn("least", F.coalesce("bound", "least")).select(*asked.columns)
    positive = stored(index.search(stored(bounded, "bounded-anchors"), positives, same=True), "positives").select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    score = F.col("positive_score")
    windows = asked.select("anchor_id", "label", "point").join(positive, "anchor_id").select(
        "anchor_id", "label", "point", F.col("positive_id").alias("window"),
        (-_hundredths(-score * window[0])).alias("least"), _hundredths(score * window[1]).alias("most"),
    ).where("least <= most")
    found = index.search(stored(windows, "windows"), negatives, same=False)
    return _ranked(found).join(positive, ["anchor_id", "positive_id"]).select(*[c.split()[0] for c in RESULT.split(", ")])


def _hundredths(value: Column) -> Column:
    """A hundredth of a long, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def _ranked(found: DataFrame) -> DataFrame:
    """Number each window's few rows by score."""
    hits = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "other_id")))
    listed = found.groupBy("anchor_id", F.col("window").alias("positive_id")).agg(hits.alias("hits"))
    return listed.select("anchor_id", "positive_id", F.posexplode("hits").alias("at", "hit")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"),
        F.col("hit.other_id").alias("negative_id"), (-F.col("hit.below")).alias("negative_score"),
    )


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
