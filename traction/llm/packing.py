"""Best-fit packing of documents into training sequences of a fixed length.

Only the histogram of lengths is planned: at most one entry per length, however
many documents there are. The plan hands out slots (sequence and offset) to the
ranks within each length, and every piece takes the slot of its own rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traction.llm.pretokens import slices, token_ids

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def cut_pieces(docs: DataFrame, definition: str, end_id: int, size: int = 4096, with_ids: bool = False) -> DataFrame:
    """Encode every text, append ``end_id`` and cut what is longer than ``size`` into pieces.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` and, on request, the ``ids`` themselves as
    little-endian unsigned 32-bit integers. Null texts are empty; every row of
    ``docs`` gives at least one piece, also if its id is null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end, width = end_id.to_bytes(4, "little"), 4 * size
    schema = PIECES.append(pa.field("ids", pa.binary())) if with_ids else PIECES

    def cut(batches):
        table = token_ids(shared.value)
        for batch in slices(batches):
            columns = [[] for _ in schema]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = table.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)
                    for column, value in zip(columns, row, strict=False):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    names = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, names)


def plan_slots(histogram: dict[int, int], size: int) -> np.ndarray:
    """Best-fit decreasing over counts: slots for every rank within every length.

    Sequences with equally much room form groups of consecutive numbers, so one
    row of the plan serves a run of ranks: rank ``r`` of ``length`` goes to
    sequence ``first_sequence + (r - first_rank) // each`` at offset ``offset +
    (r - first_rank) % each * length``. Every group met at least halves its room,
    so the plan has some tens of rows per length at most, not one per document.
    """
    room: list[int] = []  # sorted; what is left in each open group
    groups: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, sequences)
    plan, sequences = [], 0

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in groups:
                insort(room, space)
            groups.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            at = bisect_left(room, length)
            if at < len(room):
                space = room[at]
                first, count = groups[space].pop()
                if not groups[space]:
                    del groups[space], room[at]
            else:
                space, first = size, sequences
                count = -(-(total - rank) // (size // length))
                sequences += count
            each = min(space // length, total - rank)
            used = min(count, (total - rank) // each)
            plan.append((length, rank, first, each, size - space))
            rank += used * each
            leave(space - each * length, first, used)
            leave(space, first + used, count - used)
    kinds = [(n, "<i8") for n in ("length", "first_rank", "first_sequence", "each", "offset")]
    return np.sort(np.array(plan, kinds), order=["length", "first_rank"])


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences as best fit gives, without gaps.

    Reads ``pieces`` three times, so it should be a stored table. ``length`` must
    lie in 1..``size``. Ranks are counted in salted parts of each length, so that
    one very common length is numbered by many tasks.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["doc_id", "piece", "ids_crc32"]
    salted = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    counts = salted.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_slots(histogram, size))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slots, lengths, ranks = plan.value, length.to_numpy(), rank.to_numpy()
        span = int(max(ranks.max(initial=0), slots["first_rank"].max(initial=0))) + 1
        at = np.searchsorted(slots["length"] * span + slots["first_rank"], lengths * span + ranks, side="right") - 1
        run = slots[at]
        nth = ranks - run["first_rank"]
        return pd.DataFrame({"sequence_id": run["first_sequence"] + nth // run["each"], "offset": run["offset"] + nth % run["each"] * lengths})

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy(*keys)
    ranked = salted.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_part"])
    placed = ranked.withColumn("_slot", slot("length", F.col("_before") + F.col("_rank")))
    return placed.select(*[F.col(c) for c in pieces.columns], "_slot.sequence_id", "_slot.offset")
