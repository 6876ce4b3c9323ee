"""Near-duplicate documents by SimHash, comparing fingerprints exactly.

Every pair of different fingerprints whose numbers of set bits differ by no more
than the radius is compared: numbers of set bits that lie further apart cannot
belong to fingerprints within the radius. Fingerprints are gathered in tiles of
equal population count; a task compares two tiles with numpy and returns links
that connect the same fingerprints as all close pairs would, never more links
than fingerprints. The work grows with the square of the number of different
fingerprints, as any exact comparison of this kind does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.llm.pretokens import slices
from traction.operators.common import cut_lineage
from traction.operators.components import connected_components

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42
TILE = 1 << 16
MOST_TASKS = 20_000
SEGMENT_BYTES = 1 << 20


def shingles(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Runs of ``size`` words joined by blanks, in lists; a text of fewer words is one run."""
    text, start, carried, found = text.lower(), 0, [], False
    while start < len(text):
        stop = start + SEGMENT_BYTES
        while stop < len(text) and not text[stop : stop + 1].isspace():
            stop += 1
        carried += text[start:stop].split()
        start = stop
        if len(carried) >= size:
            ends = np.cumsum([len(w) + 1 for w in carried])
            starts, joined = [0, *ends[:-size].tolist()], b" ".join(carried)
            yield [joined[a:b] for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)]
            carried, found = carried[len(carried) - size + 1 :], True
    if carried and not found:
        yield [b" ".join(carried)]


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the shingles' XXH64 hashes. No words: zero."""
    ones, total = np.zeros(64, np.int64), 0
    for part in shingles(text or b"", size):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row; null texts have no words."""

    def hashed(batches):
        for batch in slices(batches):
            values = np.array([fingerprint(t, size) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, docs.select("doc_id").schema.add("fingerprint", "long"))


class Forest:
    """Sets of connected numbers; every number points at the smallest of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def close_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` followed by ``b``, linked so that all values within ``radius`` bits are connected.

    All values of ``a`` have one population count, and so have those of ``b``.
    Sorted by the population of their lower half, the values of ``b`` that can be
    close to a block of ``a`` are one slice.
    """
    half = np.uint64(0xFFFFFFFF)
    order_a, order_b = (np.argsort(np.bitwise_count(x & half), kind="stable") for x in (a, b))
    a, b = a[order_a], b[order_b]
    low_a, low_b = (np.bitwise_count(x & half).astype(int) for x in (a, b))
    more = int(np.bitwise_count(b[0])) - int(np.bitwise_count(a[0]))
    forest = Forest(len(a) + len(b))
    rows, columns = 64, 4096
    for i in range(0, len(a), rows):
        block = a[i : i + rows, None]
        # Both halves' differences add up to at most the radius, and in sum they are ``more``.
        first = np.searchsorted(low_b, low_a[i] + -((radius - more) // 2))
        last = np.searchsorted(low_b, low_a[min(i + rows, len(a)) - 1] + (radius + more) // 2, side="right")
        for j in range(first, last, columns):
            near = np.bitwise_count(block ^ b[j : min(j + columns, last)]) <= radius
            if near.any():
                x, y = near.nonzero()
                forest.connect(order_a[x + i], order_b[y + j] + len(a))
    child = np.flatnonzero(forest.root != np.arange(len(forest.root)))
    return forest.root[child], child


def linked_fingerprints(points: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between ids whose fingerprints are connected through steps within ``radius`` bits.

    ``points`` has one row per different ``fingerprint``, with an ``id``; it is read
    twice, so it should be a stored table. Tiles hold about ``tile`` fingerprints.
    """
    population = F.bit_count("fingerprint").cast("int")
    sizes = dict(points.groupBy(population.alias("p")).count().collect())  # 65 rows at most
    chunks = [-(-sizes.get(p, 0) // tile) for p in range(65)]
    first = np.cumsum([0, *chunks]).tolist()  # number of the first tile of each population count
    bounds = F.array(*[F.struct(F.lit(first[p]).alias("first"), F.lit(max(1, chunks[p])).alias("chunks"),
                                F.lit(first[max(0, p - radius)]).alias("low"),
                                F.lit(first[min(65, p + radius + 1)] - 1).alias("high")) for p in range(65)])
    placed = points.withColumn("_of", bounds[population])
    number = F.col("_of.first") + F.pmod(F.xxhash64("fingerprint"), F.col("_of.chunks"))
    tiles = placed.groupBy(number.cast("int").alias("tile"), "_of.low", "_of.high").agg(
        F.collect_list("fingerprint").alias("values"), F.collect_list("id").alias("ids")
    )
    pairs = sum(first[min(65, p + radius + 1)] * chunks[p] - sum(range(first[p], first[p + 1])) for p in range(65))
    meeting = tiles.select("tile", "values", "ids", F.explode(F.sequence("low", "high")).alias("_other")).select(
        F.least("tile", "_other").alias("one"), F.greatest("tile", "_other").alias("two"), "tile", "values", "ids"
    )

    def compared(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["tile", "values", "ids"]).to_batches(), key=lambda b: b.num_rows)
        found = [(b["tile"][i].as_py(), b["values"][i].values, b["ids"][i].values) for b in rows for i in range(b.num_rows)]
        found.sort(key=lambda x: x[0])
        (_, values_a, ids_a), (_, values_b, ids_b) = found[0], found[-1]
        a, b = (v.to_numpy(zero_copy_only=False).view(np.uint64) for v in (values_a, values_b))
        ids = np.concatenate([x.to_numpy(zero_copy_only=False) for x in (ids_a, ids_b)])
        one, two = close_links(a, b, radius)
        return pa.table({"a": pa.array(ids[one], pa.int64()), "b": pa.array(ids[two], pa.int64())})

    dealt = meeting.repartition(int(min(max(pairs, 1), MOST_TASKS)), "one", "two")
    return dealt.groupBy("one", "two").applyInArrow(compared, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over documents
    whose fingerprints differ in at most ``radius`` bits. Copies share one
    fingerprint and enter the comparison once. Ids are integers; rows without one
    get a fingerprint and, unless a document with an id is linked, no component.
    """
    hashed = cut_lineage(fingerprints(docs, size))
    points = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")))
    components = connected_components(cut_lineage(linked_fingerprints(points.where("id IS NOT NULL"), radius)))
    labels = points.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return hashed.join(cut_lineage(labels), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
