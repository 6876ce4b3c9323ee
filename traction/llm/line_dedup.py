"""Lines that repeat across documents, kept only in the first document that has them.

Only 128-bit hashes of lines travel, never their text. They are range-partitioned
and sorted by document and position, so a task streams over them and keeps the
lines of the first document of each hash. This runs twice: first within salted
parts of each hash, which leaves a line found in a third of all documents at a few
rows, then over all parts. What comes back per document is a compressed keep
bitmap: the runs of lines to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traction.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
LEAST_CHARS = 10


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, least_chars: int, folder: str) -> DataFrame:
    """Store and return a row for each line: its place and the hashes of its key.

    The key is the line without blanks at both ends and with A-Z in lower case.
    Lines with a shorter key than ``least_chars`` have no hash.
    """
    key = F.btrim("line", F.lit(BLANKS))
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", lines_of(F.translate("text", UPPER, LOWER)).alias("lines"))
    rows = lines.select("doc_id", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("position", "line"))
    keyed = rows.select("doc_id", "n_lines", "position", F.when(F.length(key) >= least_chars, key).alias("key"))
    # A column before the key seeds its hash; one after it would only hash the first hash again.
    hashes = [F.when(F.col("key").isNotNull(), h) for h in (F.xxhash64("key"), F.xxhash64(F.lit(1), "key"))]
    keyed.select("doc_id", "n_lines", "position", hashes[0].alias("h1"), hashes[1].alias("h2")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _first_documents(lines: DataFrame, *keys: str) -> DataFrame:
    """The rows that belong to the first document of their ``keys``."""
    first = Window.partitionBy(*keys).orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    in_order = lines.repartitionByRange(*keys).sortWithinPartitions(*keys, "doc_id", "position")
    return in_order.withColumn("_first", F.first("doc_id").over(first)).where("doc_id = _first").drop("_first")


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_kept`` and ``keep``, the runs (``start``, ``count``) of lines to keep.

    A line goes if its key has at least ``least_chars`` characters and also occurs
    in a document with a smaller id. Repeats within the first document stay. There
    is one row per id; rows with the same id count as one document and should hold
    the same text. Rows without an id have no bitmap.
    """
    spark = docs.sparkSession
    lines = hashed_lines(docs, least_chars, scratch_path(spark, "lines"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = lines.where("h1 IS NOT NULL").withColumn("part", F.pmod(F.hash("doc_id"), F.lit(parts)))
    firsts = _first_documents(_first_documents(salted, "h1", "h2", "part"), "h1", "h2")
    # Lines without a hash stay; a document's first line also stands for the document itself.
    others = lines.where("h1 IS NULL OR position = 0")
    kept = firsts.select("doc_id", "n_lines", "position").union(
        others.select("doc_id", "n_lines", F.when(F.col("h1").isNull(), F.col("position")))
    )
    by_doc = kept.groupBy("doc_id").agg(
        F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("position")).alias("at")
    )
    starts = F.filter("at", lambda p, i: (i == 0) | (F.get("at", i - 1) != p - 1))
    ends = F.filter("at", lambda p, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != p + 1))
    runs = F.zip_with("starts", "ends", lambda s, e: F.struct(s.alias("start"), (e - s + 1).alias("count")))
    return by_doc.select("doc_id", "n_lines", F.size("at").alias("n_kept"), starts.alias("starts"), ends.alias("ends")).select(
        "doc_id", "n_lines", "n_kept", runs.alias("keep")
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The text's lines in the runs ``keep``, joined again; unchanged where there is no bitmap."""
    chosen = F.flatten(F.transform(keep, lambda run: F.slice(lines_of(text), run["start"] + 1, run["count"])))
    return F.when(keep.isNull(), text).otherwise(F.array_join(chosen, "\n"))


def deduplicate_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, counts: str | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all other columns stay as they are.

    ``counts`` names a column to add, with ``n_lines`` (before) and ``n_dropped``.
    Rows without an id keep their text.
    """
    bitmaps = keep_bitmaps(docs, least_chars)
    joined = docs.join(bitmaps, docs["doc_id"] == bitmaps["doc_id"], "left")
    text = kept_text(docs["text"], bitmaps["keep"]).alias("text")
    columns = [text if name == "text" else docs[name] for name in docs.columns]
    if counts:
        n_lines = F.coalesce(bitmaps["n_lines"], F.size(lines_of(docs["text"]))).cast("long")
        dropped = n_lines - F.coalesce(bitmaps["n_kept"], n_lines)
        columns.append(F.struct(n_lines.alias("n_lines"), dropped.cast("long").alias("n_dropped")).alias(counts))
    return joined.select(*columns)
