"""Passages that repeat across documents, found by prefix-free parsing and suffix order.

Texts are taken as bytes. A rolling hash runs over them, and the place where it is
lowest within a window is a trigger. Windows that share a trigger form a phrase, so
phrases depend on the text around them alone, and every window of the corpus lies in
exactly one. Equal windows have equal triggers.

1. The parse: hashes of trigger and phrase travel, never texts. Sorted over the
   cluster, a phrase that an earlier document has is repeated as a whole, and a
   trigger that only one document has rules all its windows out.
2. The dictionary: what is left are the first occurrences of phrases that share a
   trigger with others. Their suffixes are sorted, up to the window's length, and
   the earliest document of each group of equal ones comes from the parse.

Sorting by trigger, phrase and document splits a phrase found in a third of all
documents over tasks. The few triggers with very many different phrases are settled
window by window instead, where Spark combines equal ones before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.llm.vectors import values
from traction.operators.common import stored

LENGTH, TRIGGER = 50, 16
SEGMENT = 1 << 17  # windows hashed at once
MOST_PHRASES = 50_000  # of one trigger, about 4 MB, to be sorted in one task
SLICE_BYTES = 1 << 20
COVERED, UNSURE, CROWDED, AT_EDGE = 0, 1, 2, 3


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class RollingHash:
    """Hashes of any stretch of a text from running sums, modulo 2**64."""

    def __init__(self, base: int, size: int):
        self.codes = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        self.power = np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(base, -1, 1 << 64), np.uint64)])

    def over(self, text: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(self.codes[text] * self.inverse[: len(text)])]

    def of(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (sums[stop] - sums[start]) * self.power[start]


class Parser:
    """Cuts texts into phrases."""

    def __init__(self, length: int, trigger: int = TRIGGER):
        self.length, self.trigger, self.segment = length, min(trigger, length), SEGMENT
        # Two hashes, as the low bits of one repeat for some regular texts.
        self.hashes = [RollingHash(base, SEGMENT + length) for base in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)]

    def lowest(self, hashed: np.ndarray) -> np.ndarray:
        """Where the lowest hash of each window stands; the first one if several are equal."""
        # The upper half of a hash decides, and the place in the lower half settles ties.
        packed = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashed), dtype=np.uint64)
        covered, width = 1, self.length - self.trigger + 1
        while covered < width:
            step = min(covered, width - covered)
            packed = np.minimum(packed[:-step], packed[step:])
            covered += step
        return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def within(self, ends: np.ndarray, first: int, size: int) -> np.ndarray:
        """Which of the ``size`` windows from ``first`` on lie in one text: those before its last bytes."""
        near = np.arange(*np.searchsorted(ends, [first + 1, first + size + self.length]))
        start, stop = np.maximum(ends[near] - self.length + 1, ends[near - 1]), ends[near]
        crossing = np.zeros(size + 1, np.int32)
        np.add.at(crossing, np.clip(start - first, 0, size), 1)
        np.add.at(crossing, np.clip(stop - first, 0, size), -1)
        return np.cumsum(crossing[:-1]) == 0

    def phrases(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Text number, first window, number of windows, trigger and phrase hash of every phrase.

        ``data`` holds texts one after another; ``ends`` are their bounds, from 0.
        """
        for first in range(0, len(data) - self.length + 1, self.segment):
            part = data[first : first + self.segment + self.length - 1]
            one, two = (h.over(part) for h in self.hashes)
            size = len(part) - self.trigger + 1
            triggers = _mixed((one[self.trigger :] - one[:size]) * self.hashes[0].power[:size])
            at = self.lowest(triggers)
            inside = np.flatnonzero(self.within(ends, first, len(at)))
            if len(inside):
                new = np.flatnonzero(np.r_[True, (np.diff(inside) > 1) | (np.diff(at[inside]) != 0)])
                start, count = inside[new], np.diff(np.r_[new, len(inside)])
                stop = start + count + self.length - 1
                whole = _mixed(self.hashes[0].of(one, start, stop)) + self.hashes[1].of(two, start, stop)
                text = np.searchsorted(ends, first + start, side="right") - 1
                yield text, first + start - ends[text], count, triggers[at[start]], _mixed(whole)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and their bounds."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def parse(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The phrases of all texts: ``doc``, ``first`` window, ``windows``, and the hashes ``trigger`` and ``phrase``."""
    parser = Parser(length)

    def cut(batches):
        for batch in batches:
            for number, first, windows, trigger, phrase in parser.phrases(*_joined(batch["text"])):
                yield pa.RecordBatch.from_pydict({
                    "doc": batch["doc"].take(pa.array(number)), "first": first, "windows": windows.astype(np.int32),
                    "trigger": trigger.view(np.int64), "phrase": phrase.view(np.int64),
                })

    return docs.mapInArrow(cut, "doc long, first long, windows int, trigger long, phrase long")


def judged(phrases: DataFrame) -> DataFrame:
    """The phrases that may repeat, each with its ``state``.

    COVERED: an earlier document has the phrase. UNSURE: it is the first, but other
    documents have the trigger. CROWDED: so it is, but the trigger has very many
    phrases.
    """
    order = ["trigger", "phrase", "doc", "first"]

    def judge(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        trigger, phrase, doc = (values(table[c]) for c in order[:3])
        new_trigger = np.r_[True, np.diff(trigger) != 0]
        start = np.flatnonzero(new_trigger | np.r_[True, np.diff(phrase) != 0])
        covered = doc > np.repeat(doc[start], np.diff(np.r_[start, len(doc)]))
        group = np.flatnonzero(new_trigger)
        shared = np.minimum.reduceat(doc, group) < np.maximum.reduceat(doc, group)
        open_state = np.where(np.add.reduceat(~covered, group) > MOST_PHRASES, CROWDED, UNSURE)
        open_state[[0, -1]] = AT_EDGE  # the neighbouring tasks may have more of these
        shared |= open_state == AT_EDGE
        shared, open_state = (np.repeat(x, np.diff(np.r_[group, len(doc)])) for x in (shared, open_state))
        state = np.where(covered, COVERED, open_state).astype(np.int32)
        found = table.append_column("state", pa.array(state)).filter(pa.array(shared))
        yield from found.select(["doc", "first", "windows", "trigger", "state"]).to_batches()

    ordered = phrases.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ordered.mapInArrow(judge, "doc long, first long, windows int, trigger long, state int"), "phrases")
    # A task has two triggers at its edges, so this list is short.
    at_edge = found.where(F.col("state") == AT_EDGE).groupBy("trigger").agg(
        F.when(F.count("*") > MOST_PHRASES, CROWDED).otherwise(UNSURE).alias("settled")
    )
    state = F.when(F.col("state") == AT_EDGE, F.col("settled")).otherwise(F.col("state"))
    return found.join(F.broadcast(at_edge), "trigger", "left").select("doc", "first", "windows", "trigger", state.alias("state"))


def _with_bytes(docs: DataFrame, length: int) -> DataFrame:
    """A row for each of a document's ``phrases``, with its ``bytes`` out of the ``text``."""

    def cut(batches):
        for batch in batches:
            phrases = batch["phrases"].flatten()
            row = np.repeat(np.arange(batch.num_rows), values(pc.list_value_length(batch["phrases"])))
            first = values(phrases.field("first"))
            stop, parts, at, text = first + values(phrases.field("windows")) + (length - 1), [], -1, b""
            for number, a, b in zip(row.tolist(), first.tolist(), stop.tolist(), strict=True):
                if number != at:
                    at, text = number, batch["text"][number].as_py()
                parts.append(text[a:b])
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(row)), *phrases.flatten(), pa.array(parts, pa.binary())], names)

    names = ["doc", "first", "windows", "trigger", "state", "bytes"]
    return docs.select("doc", "text", "phrases").mapInArrow(cut, "doc long, first long, windows int, trigger long, state int, bytes binary")


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers that order the suffixes at ``starts`` by their first ``length`` bytes; equal ones get the same.

    Ranks of short stretches are packed side by side into ranks of longer ones.
    """
    ranks, known = data.astype(np.uint64), 1
    while known < length:
        if known > 1:
            ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        bits = max(1, int(ranks.max()).bit_length())
        parts = min(64 // bits, -(-length // known))
        reach = min(length, parts * known)
        packed = np.zeros(len(starts) if reach == length else len(data) - reach + 1, np.uint64)
        for part in range(parts):
            offset = min(part * known, reach - known)  # the last part may overlap the one before, to end at ``reach``
            packed = (packed << np.uint64(bits)) | (
                ranks[starts + offset] if reach == length else ranks[offset : offset + len(packed)]
            )
        if reach == length:
            return packed
        ranks, known = packed, reach
    return ranks[starts]


def _compared(unsure: DataFrame, length: int) -> DataFrame:
    """The windows of these phrases that an earlier document has, as ``doc``, ``start`` and ``stop``."""

    def compare(batches):
        for table in _whole_triggers(batches, SLICE_BYTES):
            data, ends = _joined(table["bytes"].combine_chunks())
            count = np.diff(ends) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            ranks = suffix_ranks(data, ends[row] + inside, length)
            doc, first = values(table["doc"])[row], values(table["first"])[row] + inside
            order = np.argsort(ranks)
            new = np.flatnonzero(np.r_[True, np.diff(ranks[order]) != 0])
            earliest = np.empty_like(doc)
            earliest[order] = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.r_[new, len(order)]))
            hit = np.flatnonzero(earliest < doc)
            if len(hit):
                new = np.r_[True, (np.diff(row[hit]) != 0) | (np.diff(inside[hit]) != 1)]
                last = np.r_[new[1:], True]
                yield pa.RecordBatch.from_pydict({"doc": doc[hit][new], "start": first[hit][new], "stop": first[hit][last] + length})

    ordered = unsure.repartition("trigger").sortWithinPartitions("trigger")
    return ordered.mapInArrow(compare, "doc long, start long, stop long")


def _whole_triggers(batches, most_bytes: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of bounded size that never split the rows of one trigger."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > most_bytes:
            table = pa.Table.from_batches(held)
            trigger = values(table["trigger"])
            cut = int(np.searchsorted(trigger, trigger[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if size:
        yield pa.Table.from_batches(held)


def _counted(crowded: DataFrame, length: int) -> DataFrame:
    """As ``_compared``, window by window over the cluster."""
    window = F.explode(F.transform(F.sequence(F.lit(0), F.col("windows") - 1), lambda i: F.struct(
        (F.col("first") + i).alias("start"), F.substring("bytes", i + 1, F.lit(length)).alias("bytes"))))
    windows = crowded.select("doc", window.alias("w")).select(
        "doc", "w.start", F.xxhash64("w.bytes").alias("h1"), F.xxhash64(F.lit(1), "w.bytes").alias("h2")
    )
    earliest = windows.groupBy("h1", "h2").agg(F.min("doc").alias("earliest"))
    hits = windows.join(earliest, ["h1", "h2"]).where("earliest < doc")
    return hits.select("doc", "start", (F.col("start") + length).alias("stop"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per ``doc_id`` the sorted ``spans`` (``start``, ``stop``, in bytes) that an earlier document has.

    A byte is repeated if a string of ``length`` bytes around it also starts in a
    document with a smaller id. Only documents with such bytes have a row. Spans may
    overlap or touch. Rows without an id take no part; rows with the same id count as
    one document and should hold the same text.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text")
    )
    found = judged(parse(texts, length))
    size = F.col("windows") + (length - 1)
    open_ones = found.where(F.col("state") != COVERED).groupBy("doc").agg(
        F.collect_list(F.struct("first", "windows", "trigger", "state")).alias("phrases")
    )
    dictionary = stored(_with_bytes(texts.join(stored(open_ones, "open-phrases"), "doc"), length), "dictionary")
    spans = (
        found.where(F.col("state") == COVERED).select("doc", F.col("first").alias("start"), (F.col("first") + size).alias("stop"))
        .union(_compared(dictionary.where(F.col("state") == UNSURE), length))
        .union(_counted(dictionary.where(F.col("state") == CROWDED), length))
    )
    listed = spans.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    return listed.select(F.col("doc").alias("doc_id"), "spans")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row of ``docs``.

    Removed are the bytes that ``repeated_spans`` names; ``n_spans`` counts the
    unbroken runs of them. A null text is empty. A cut may fall within a character,
    so what is kept is binary. Rows without an id keep all their bytes.
    """
    spans = stored(repeated_spans(docs, length), "spans")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                text = text.as_py()
                removed, parts, at, runs = 0, [], 0, 0
                for start, stop in _runs(found, len(text)):
                    parts.append(text[at:start])
                    removed, at, runs = removed + stop - start, stop, runs + 1
                rows.append((len(text), removed, runs, b"".join([*parts, text[at:]])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    result = texts.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return texts.join(spans, "doc_id", "left").mapInArrow(cut, result)


def _runs(spans: pa.ListScalar, size: int) -> list[list[int]]:
    """Sorted spans as runs that neither overlap nor touch, within a text of this size."""
    if not spans.is_valid:
        return []
    start, stop = (np.minimum(values(spans.values.field(i)), size) for i in (0, 1))
    reached = np.maximum.accumulate(stop)
    new = np.flatnonzero(np.r_[True, start[1:] > reached[:-1]])
    return [[a, b] for a, b in zip(start[new].tolist(), reached[np.r_[new[1:] - 1, len(reached) - 1]].tolist(), strict=True) if a < b]
