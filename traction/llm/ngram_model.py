"""A character n-gram model with modified Kneser-Ney smoothing, counted and kept by Spark.

An n-gram is one integer: a hash of its language and then its characters, ten bits
each. Shortening an n-gram or splitting off its last character is a shift or a
mask, in Spark as in numpy. The model is a table of all n-grams, however many there
are. Texts are scored in blocks: a block gets the part of the model that continues
its own character sequences, as sorted arrays searched by bisection, so no task and
no broadcast ever holds the model of the whole corpus.

Marks of tables, markup and noise are outside the alphabet: however often a corpus
has them, they never become likely, so texts full of them stay improbable.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traction.operators.common import join_skewed, stored

ORDER, BITS = 4, 10
CODES = (1 << (ORDER * BITS)) - 1  # the bits of an n-gram that hold its characters
OUTSIDE, SYMBOLS = 0, "#*$%&|<>"
EDGE = 1  # stands before each text; never predicted
UNKNOWN = -BITS * np.log(2)  # log probability of a character that the model does not know
STRETCH = 64
PIECE = STRETCH << 14  # characters held as n-grams at a time


@lru_cache(maxsize=1)
def alphabet() -> np.ndarray:
    """The code of every code point: Latin letters have codes 2..1023 of their own, all others share the rest.

    ``SYMBOLS`` have the code ``OUTSIDE``.
    """
    points = np.arange(0x110000)
    codes = np.where(points < 0x250, points, 0x250 + points % (1023 - 0x252))
    codes = 2 + codes % ((1 << BITS) - 2)
    codes[[ord(c) for c in SYMBOLS]] = OUTSIDE
    return codes.astype(np.uint16)


def characters(text: str) -> np.ndarray:
    return alphabet()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]


def language_key(lang: str | None) -> int:
    return (zlib.crc32((lang or "").encode()) & 0xFFFF) << (ORDER * BITS)


def grams(texts: list[str], langs: list[str | None], most: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-gram that ends at each character, for about ``most`` characters at a time.

    Yields the numbers of the texts, the n-grams, and where each text's end. A longer
    text comes in several parts; each begins at a multiple of ``STRETCH`` characters
    if ``most`` is one.
    """
    owners, parts, size = [], [], 0
    for k, text in enumerate(texts):
        codes = np.concatenate([np.full(ORDER - 1, EDGE, np.uint16), characters(text)])
        for start in range(0, len(codes) - ORDER + 1, most):
            part = codes[start : start + most + ORDER - 1]
            if parts and size + len(part) > most:
                yield _joined(owners, parts, langs)
                owners, parts, size = [], [], 0
            owners.append(k)
            parts.append(part)
            size += len(part)
    if parts:
        yield _joined(owners, parts, langs)


def _joined(owners: list[int], parts: list[np.ndarray], langs: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts], np.int64)
    flat = np.concatenate(parts).astype(np.int64)
    keys = np.repeat(np.array([language_key(langs[k]) for k in owners], np.int64), sizes)
    for k in range(ORDER):
        keys[k:] += flat[: len(flat) - k] << (k * BITS)
    predicted = np.ones(len(keys), bool)
    predicted[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return np.array(owners), keys[predicted], np.cumsum(sizes - ORDER + 1)


def to_frame(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_frame(frame: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(frame.as_buffer()).read_next_batch()


def count_grams(frames: DataFrame) -> DataFrame:
    """``block``, ``gram`` and ``n``: how often each block of texts has each n-gram of the highest order.

    ``frames`` has Arrow batches with ``text`` and ``lang``, and the ``block`` of each.
    Symbols count as what stands before a character, not as characters to predict.
    """

    def counted(batches):
        for rows in batches:
            for block, frame in zip(rows["block"].to_pylist(), rows["frame"], strict=True):
                batch = from_frame(frame)
                texts = [t or "" for t in batch["text"].to_pylist()]
                for _, keys, _ in grams(texts, batch["lang"].to_pylist(), 4 * PIECE):
                    found, times = np.unique(keys[last_code(keys) != OUTSIDE], return_counts=True)
                    same = pa.array(np.full(len(found), block))
                    yield pa.RecordBatch.from_arrays([same, pa.array(found), pa.array(times)], ["block", "gram", "n"])

    found = frames.select("block", "frame").mapInArrow(counted, "block long, gram long, n long")
    return found.groupBy("block", "gram").agg(F.sum("n").alias("n"))


class Part(NamedTuple):
    """For each length: n-grams, their log probabilities, contexts and what is left to shorter ones.

    ``usual`` has the mean log probability of a character in each language.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    usual: dict[int, float]

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Of the last character of each n-gram given those before it."""
        outside = last_code(keys) == OUTSIDE
        total, open_ = np.where(outside, UNKNOWN, 0.0), np.flatnonzero(~outside)
        for found, logs, contexts, left, length in (
            (*self.levels[length - 1], length) for length in range(ORDER, 0, -1) if len(self.levels[length - 1][0])
        ):
            gram = shortened(keys[open_], length)
            at = np.minimum(np.searchsorted(found, gram), len(found) - 1)
            known = found[at] == gram
            total[open_[known]] += logs[at[known]]
            open_, gram = open_[~known], gram[~known]
            if not len(open_):
                return total
            context = without_last(gram)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            total[open_] += np.where(contexts[at] == context, left[at], 0.0)
        total[open_] += UNKNOWN
        return total

    def text_sums(self, keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each text, or part of one, of ``grams``; a text may change its language.

        Stretches far less likely than is usual in the text's language count in the
        language that fits them best, so only what fits none makes a text improbable.
        """
        sizes = np.diff(ends, prepend=0)
        starts = np.flatnonzero((np.arange(len(keys)) - np.repeat(ends - sizes, sizes)) % STRETCH == 0)
        if not len(starts):
            return np.zeros(len(ends))
        lengths = np.diff(starts, append=len(keys))
        sums = np.add.reduceat(self.log_probabilities(keys), starts)
        usual = np.array([self.usual.get(k, 0.0) for k in language_of(keys[starts]).tolist()])
        # The mean over n characters strays by about one unit over the root of n.
        odd = np.flatnonzero(sums / lengths < usual - 2 / np.sqrt(lengths))
        if len(odd) and len(self.usual) > 1:
            found = keys[np.repeat(np.isin(np.arange(len(starts)), odd), lengths)]
            found, at = found - language_of(found), np.cumsum(lengths[odd]) - lengths[odd]
            for language in self.usual:
                sums[odd] = np.maximum(sums[odd], np.add.reduceat(self.log_probabilities(found | language), at))
        return np.diff(np.concatenate([[0.0], np.cumsum(sums)])[np.searchsorted(starts, ends)], prepend=0.0)


def language_of(keys: np.ndarray) -> np.ndarray:
    return keys >> (ORDER * BITS) << (ORDER * BITS)


def shortened(keys: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` characters of each n-gram, with the language."""
    return language_of(keys) | keys & ((1 << (length * BITS)) - 1)


def last_code(keys: np.ndarray) -> np.ndarray:
    return keys & ((1 << BITS) - 1)


def without_last(keys: np.ndarray) -> np.ndarray:
    language = language_of(keys)
    return language | (keys - language) >> BITS


def discounts(times: dict[int, int]) -> list[float]:
    """What modified Kneser-Ney takes from n-grams seen once, twice, and more often.

    ``times`` has how many n-grams of one length occur one to four times.
    """
    n = [max(1, times.get(k, 0)) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def _shortened(length: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit(~CODES | (1 << (length * BITS)) - 1))


def _context(length: int) -> Column:
    """The characters before the last of an n-gram, without the language, behind a 1 that tells how many they are."""
    before = F.shiftright(F.col("gram").bitwiseAND(F.lit((1 << (length * BITS)) - 1)), BITS)
    return before.bitwiseOR(F.lit(1 << ((length - 1) * BITS)))


def fit(counts: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """The interpolated model of all n-grams of ``count_grams``, and the mean log probability in each language.

    The model has one row for each n-gram of every length: ``length``, ``gram``,
    ``times``, ``log`` and ``left``, the log of what its context leaves to shorter
    n-grams. Shorter n-grams count the different characters seen before them. At most
    1,022 n-grams share a context or an ending, so no group here is large.
    """
    table = counts.groupBy("gram").agg(F.sum("n").alias("times"))
    tables = [table.select(F.lit(ORDER).alias("length"), "gram", "times")]
    for length in range(ORDER - 1, 0, -1):
        table = table.groupBy(_shortened(length).alias("gram")).agg(F.count("*").alias("times"))
        tables.append(table.select(F.lit(length).alias("length"), "gram", "times"))
    table = stored(reduce(DataFrame.union, tables), "ngram-counts")
    rare: dict[int, dict[int, int]] = {length: {} for length in range(1, ORDER + 1)}
    for row in table.where("times <= 4").groupBy("length", "times").count().collect():
        rare[row["length"]][row["times"]] = row["count"]
    levels: list[DataFrame] = []
    for length in range(1, ORDER + 1):
        taken = [F.lit(d) for d in discounts(rare[length])]
        context = Window.partitionBy(F.col("gram").bitwiseAND(F.lit(~CODES)), _context(length))
        total = F.sum("times").over(context)
        seen = [F.sum(F.when(is_so, 1).otherwise(0)).over(context) for is_so in (F.expr("times = 1"), F.expr("times = 2"), F.expr("times > 2"))]
        level = table.where(F.col("length") == length).select(
            "*", total.alias("total"), (sum(d * n for d, n in zip(taken, seen, strict=True)) / total).alias("rest")
        )
        shorter = F.lit(2.0**-BITS)
        if levels:
            lower = levels[-1].select(F.col("gram").alias("ending"), F.col("share").alias("shorter"))
            level, shorter = level.join(lower, _shortened(length - 1) == F.col("ending")), F.col("shorter")
        discount = F.when(F.col("times") == 1, taken[0]).when(F.col("times") == 2, taken[1]).otherwise(taken[2])
        share = (F.col("times") - discount) / F.col("total") + F.col("rest") * shorter
        levels.append(level.select("length", "gram", "times", share.alias("share"), "rest"))
    model = reduce(DataFrame.union, levels).select("length", "gram", "times", F.log("share").alias("log"), F.log("rest").alias("left"))
    model = stored(model, "ngram-model")
    language = F.col("gram").bitwiseAND(F.lit(~CODES)).alias("language")
    means = model.where(F.col("length") == ORDER).groupBy(language).agg((F.sum(F.col("times") * F.col("log")) / F.sum("times")).alias("mean"))
    return model, {row["language"]: row["mean"] for row in means.collect()}


def parts_for_blocks(model: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``block`` all n-grams, in any language, that continue its sequences.

    Columns: ``length`` and the arrays ``grams``, ``logs`` and ``left``. Sorted arrays of
    plain numbers take a fraction of the bytes that rows or structures would.
    """
    contexts = F.array(*(_context(length) for length in range(1, ORDER + 1)))
    wanted = counts.select("block", F.explode(contexts).alias("context")).distinct()
    context = F.element_at(contexts, F.col("length"))
    entry = F.struct("gram", F.col("log").cast("float").alias("log"), F.col("left").cast("float").alias("left"))
    known = model.groupBy(context.alias("context"), "length").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    arrays = [F.col(f"entries.{field}").alias(name) for field, name in (("gram", "grams"), ("log", "logs"), ("left", "left"))]
    known = known.select("context", "length", *arrays)
    return join_skewed(wanted, known, "context", "block").select("block", "length", "grams", "logs", "left")


def part_of(rows: pa.Table, usual: dict[int, float]) -> Part:
    """The sorted arrays of one block, from its rows of ``parts_for_blocks``."""
    lengths, levels = rows["length"].to_numpy(), []
    for length in range(1, ORDER + 1):
        chosen = rows.filter(pa.array(lengths == length))
        found, logs, left = (chosen[name].combine_chunks().flatten().to_numpy() for name in ("grams", "logs", "left"))
        order = np.argsort(found)
        found, logs, left = found[order], logs[order], left[order]
        contexts, first = np.unique(without_last(found), return_index=True)
        levels.append((found, logs, contexts, left[first]))
    return Part(levels, usual)
