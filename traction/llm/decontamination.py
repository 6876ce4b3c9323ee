"""Benchmark passages in training documents, found through a positional inverted index.

The documents' words that occur in the benchmark are stored as postings: for each
document its terms and, for each term, the positions. A passage is then looked up
from its rarest terms: their position lists, each moved back by the term's place
in the passage, are intersected until nothing or the passage's starts are left.

The index is partitioned by document, so every list that an intersection needs
lies in one row and no word of the corpus is shuffled. A benchmark too large for
one vocabulary in memory is looked up in blocks, each with an index of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from traction.llm.pretokens import slices
from traction.session import scratch_path

WINDOW_WORDS = 13
BLOCK_WORDS = 300_000
MATCH = "doc_id long, item_id string, start int, stop int, exact boolean"

# Bytes of words keep their value, A-Z in lower case; all others become blanks.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters (in lower case) and all characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


class Block(NamedTuple):
    """Benchmark items whose vocabulary fits in memory: term numbers, and the items as term numbers."""

    vocabulary: dict[bytes, int]
    items: list[tuple[str, list[int]]]


def blocks(benchmark: DataFrame, most_words: int = BLOCK_WORDS) -> Iterator[Block]:
    """The benchmark in blocks of about ``most_words`` words; items without words are in none."""
    vocabulary: dict[bytes, int] = {}
    items, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    for item_id, text in rows.toLocalIterator():
        if words := words_of(text):
            items.append((item_id, [vocabulary.setdefault(w, len(vocabulary)) for w in words]))
            size += len(words)
        if size >= most_words:
            yield Block(vocabulary, items)
            vocabulary, items, size = {}, [], 0
    if items:
        yield Block(vocabulary, items)


def build_index(docs: DataFrame, vocabulary: Broadcast, folder: str) -> DataFrame:
    """Store and return postings of the vocabulary's terms, one row per document.

    ``terms`` are ascending; the positions of ``terms[k]`` are
    ``positions[ends[k-1]:ends[k]]``. ``n_words`` counts all words.
    """

    def postings(batches):
        known = vocabulary.value
        for batch in slices(batches):
            n_words, columns = [], ([], [], [])
            for text in batch["text"].to_pylist():
                words = words_of(text)
                n_words.append(len(words))
                ids = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                places = np.flatnonzero(ids >= 0).astype(np.int32)
                found = ids[places]
                order = np.argsort(found, kind="stable")
                found = found[order]
                last = np.flatnonzero(np.diff(found, append=-1)).astype(np.int32)
                for column, values in zip(columns, (found[last], last + 1, places[order]), strict=True):
                    column.append(values)
            lists = [_lists(column) for column in columns]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), *lists], ["doc_id", "n_words", "terms", "ends", "positions"]
            )

    schema = docs.select("doc_id").schema.add("n_words", "long")
    for name in ("terms", "ends", "positions"):
        schema = schema.add(name, ArrayType(IntegerType()))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(postings, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).astype(np.int32)))


def passages(block: Block, frequency: dict[int, int], window: int) -> dict[int, list[tuple[int, int, list[tuple[int, int]]]]]:
    """All windows by their rarest term: item, length, and ``(place, term)`` from the rarest on."""
    found = defaultdict(list)
    for number, (_, terms) in enumerate(block.items):
        length = min(window, len(terms))
        for first in range(len(terms) - length + 1):
            part = list(enumerate(terms[first : first + length]))
            part.sort(key=lambda x: (frequency.get(x[1], 0), x[1]))
            if part[0][1] in frequency:  # else a term of the window is in no document
                found[part[0][1]].append((number, length, part))
    return dict(found)


def find_passages(index: DataFrame, block: Block, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where windows of ``window`` consecutive item words occur; shorter items are one window.

    Returns ``doc_id``, ``item_id`` and word spans ``start``..``stop``, touching
    ones joined. With ``slop`` over 0 it adds proximity matches (``exact`` false):
    each word lies within ``slop`` places of where the window's rarest word puts it.
    """
    spark = index.sparkSession
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    frequency = {row["term"]: row["count"] for row in counted.collect()}  # the block's vocabulary at most
    by_rarest = passages(block, frequency, window)
    rarest = np.zeros(len(block.vocabulary), bool)
    rarest[list(by_rarest)] = True
    shared = spark.sparkContext.broadcast((by_rarest, rarest, [item_id for item_id, _ in block.items]))

    def matched(batches):
        by_rarest, rarest, names = shared.value
        for batch in slices(batches, 2000):
            rows = []
            terms = batch["terms"]
            offsets, flat = terms.offsets.to_numpy(), terms.values.to_numpy()
            hits = np.flatnonzero(rarest[flat[offsets[0] : offsets[-1]]]) + offsets[0]
            lookup, row_of = None, np.searchsorted(offsets, hits, side="right") - 1
            for row, at in zip(row_of.tolist(), hits.tolist(), strict=True):
                if lookup is None or lookup.row != row:
                    lookup = _Postings(batch, row)
                for number, length, part in by_rarest[int(flat[at])]:
                    exact = lookup.starts(part, 0)
                    rows += [(row, number, s, s + length, True) for s in exact]
                    if slop:
                        rows += [(row, number, s, s + length, False) for s in lookup.starts(part, slop) - exact]
            yield _spans(batch["doc_id"], rows, names)

    schema = index.select("doc_id").schema.add("item_id", "string").add("start", "integer").add("stop", "integer")
    return index.select("doc_id", "terms", "ends", "positions").mapInArrow(matched, schema.add("exact", "boolean"))


class _Postings:
    """The position lists of one document."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.row = row
        terms, ends, self.positions = (batch[c][row].values.to_numpy() for c in ("terms", "ends", "positions"))
        self.bounds = dict(zip(terms.tolist(), zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True), strict=True))

    def starts(self, part: list[tuple[int, int]], slop: int) -> set[int]:
        """Starts at which all terms of the window are in place, intersecting from the rarest on."""
        found: set[int] | None = None
        for place, term in part:
            if term not in self.bounds:
                return set()
            first, last = self.bounds[term]
            moved = set((self.positions[first:last] - place).tolist())
            if found is None:
                found = moved
            elif slop:
                found = {s for s in found if not moved.isdisjoint(range(s - slop, s + slop + 1))}
            else:
                found &= moved
            if not found:
                break
        return found or set()


def _spans(doc_ids: pa.Array, rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Matches of one item that touch or overlap in a document, joined."""
    joined: list[list] = []
    for row, number, start, stop, exact in sorted(rows, key=lambda r: (r[0], r[1], r[4], r[2])):
        last = joined[-1] if joined else None
        if last and (last[0], last[1], last[4]) == (row, number, exact) and start <= last[3]:
            last[3] = max(last[3], stop)
        else:
            joined.append([row, number, start, stop, exact])
    row, number, start, stop, exact = zip(*joined, strict=True) if joined else ([],) * 5
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(row, pa.int64())), pa.array([names[n] for n in number], pa.string()),
         pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(exact, pa.bool_())],
        ["doc_id", "item_id", "start", "stop", "exact"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, one_in: int = 20) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found.

    ``contaminated`` means that at least one word in ``one_in``, and at least one at
    all, is hit. One row per row of ``docs``; only ``doc_id`` and ``text`` are
    read. Rows with the same id, or with none, share what is found in any of them.
    Null texts and items have no words. An item that is repeated counts once.
    """
    spark = docs.sparkSession
    found, words = [], None
    for block in blocks(benchmark):
        vocabulary = spark.sparkContext.broadcast(block.vocabulary)
        index = build_index(docs, vocabulary, scratch_path(spark, "postings"))
        words = words or index.select("doc_id", "n_words")
        found.append(find_passages(index, block, window))
    if words is None:  # a benchmark without words: an index without terms still counts the documents'
        words = build_index(docs, spark.sparkContext.broadcast({}), scratch_path(spark, "postings")).select("doc_id", "n_words")
        found = [spark.createDataFrame([], MATCH)]
    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    # Word by word, count what lies beyond the spans before.
    hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], s["stop"]).alias("reach"),
        ),
        lambda a: a["n"].cast("long"),
    )
    by_doc = (
        reduce(DataFrame.unionByName, found)
        .groupBy(F.col("doc_id").alias("_id")).agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("_id", hit.alias("n_hit"), "items")
    )
    joined = words.join(by_doc, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
