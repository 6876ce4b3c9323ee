"""Quality rules for documents: counts that show junk, and bands of perplexity.

A text that is far less, or far more, predictable than others of its language is
noise, a table, or boilerplate. The bands come from the quartiles of each language
over all documents, and widen for short texts, whose mean is less certain. Texts in
two languages are as predictable as others, as each part counts in its own language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.llm import ngram_model
from traction.operators.common import stored, stored_by

BLANKS = " \t\n\x0b\x0c\r"
REPEAT_WORDS, LEAST_WORDS, MOST_REPEATED = 8, 20, 30
BELOW, ABOVE = 3.0, 3.0  # spreads from the quartiles to the ends of a band
BLOCK = 16_000_000  # characters scored with one part of the model
BUCKETS = 4  # buckets for each block, so that few blocks share one
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """Words inside runs of ``size`` words that the text has at least twice."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (hashes[k : k + len(runs)] ^ (hashes[k : k + len(runs)] >> np.uint64(29)))
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    covered[again] += 1
    covered[again + size] -= 1
    return int((np.cumsum(covered) > 0).sum())


def counts_of(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS``. A word is a run of anything but ASCII blanks."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, ngram_model.SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


def in_blocks(docs: DataFrame, most: int = BLOCK) -> DataFrame:
    """All rows in compressed Arrow frames (column ``frame``), and the ``block`` of each frame, stored by block.

    A frame has about a quarter of ``most`` characters at most, or one longer text, and a
    block has about ``most``. The table is bucketed by block, so the texts of a block are
    read where they are scored: they are on disk once and never shuffled.
    """
    blocks = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // most
    stride = round(0.618 * blocks)  # sends the runs of one task, and those of its neighbours, to different blocks

    def framed(batches):
        partition, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths, dtype=np.int64)
            starts = np.flatnonzero(np.diff(ends // max(1, most // 4), prepend=-1))
            for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                block = (partition + before // most * stride) % blocks
                before += int(lengths[start:stop].sum())
                frame = ngram_model.to_frame(batch.slice(start, stop - start))
                yield pa.RecordBatch.from_pydict({"block": [block], "frame": [frame]})

    frames = docs.select("doc_id", "lang", "text").mapInArrow(framed, "block long, frame binary")
    return stored_by(frames, "block", BUCKETS * blocks, "framed-documents")


def measure(docs: DataFrame, most: int = BLOCK) -> DataFrame:
    """``doc_id``, ``lang``, the ``COUNTS``, ``n_chars`` and ``log_perplexity`` per character of every row.

    The values do not depend on ``most``, the characters in a block.
    """
    frames = in_blocks(docs, most)
    grams = stored(ngram_model.count_grams(frames), "ngrams-of-blocks")
    model, usual = ngram_model.fit(grams)
    schema = docs.select("doc_id", "lang").schema
    for name in (*COUNTS, "n_chars"):
        schema = schema.add(name, "long")
    schema = schema.add("log_perplexity", "double")

    def measured(rows: pa.Table, entries: pa.Table) -> pa.Table:
        part, found = ngram_model.part_of(entries, usual), []
        for frame in rows["frame"]:
            batch = ngram_model.from_frame(frame)
            texts = [t or "" for t in batch["text"].to_pylist()]
            sizes, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for owners, keys, ends in ngram_model.grams(texts, batch["lang"].to_pylist()):
                np.add.at(sizes, owners, np.diff(ends, prepend=0))
                np.add.at(sums, owners, part.text_sums(keys, ends))
            counts = [pa.array(c, pa.int64()) for c in zip(*map(counts_of, texts), strict=True)]
            columns = [batch["doc_id"], batch["lang"], *counts, pa.array(sizes), pa.array(-sums / np.maximum(sizes, 1))]
            found.append(pa.RecordBatch.from_arrays(columns, schema.names))
        return pa.Table.from_batches(found)

    parts = ngram_model.parts_for_blocks(model, grams)
    return frames.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(measured, schema)


def judge(docs: DataFrame, below: float = BELOW, above: float = ABOVE) -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs.
    ``kept``: not failed, and the perplexity lies at most ``below`` spreads under
    the language's lower quartile and ``above`` spreads over the upper one. Reads ``doc_id``, ``text`` and ``lang``; one row per row
    of ``docs``. Null texts have no words, and null languages form one of their own.
    """
    measured = stored(measure(docs), "perplexities")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.withColumn("base_failed", base_failed)
    quartiles = judged.where("NOT base_failed").groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000).alias("_q")
    )
    joined = judged.join(quartiles, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    # The mean over n characters strays by about one unit over the root of n.
    spread = F.greatest(F.col("_q")[2] - F.col("_q")[0], F.lit(0.01)) + 1 / F.sqrt(F.greatest("n_chars", F.lit(1)))
    inside = F.col("log_perplexity").between(F.col("_q")[0] - below * spread, F.col("_q")[2] + above * spread)
    return joined.select(
        *measured.columns, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")
    )
