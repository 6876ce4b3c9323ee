"""Streaming jobs over continuously landing posts.

Both jobs read posts as a file stream with a declared schema and keep their
progress in a checkpoint, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.functions.text import handle_tokens
from traction.operators.common import join_few
from traction.operators.sentiment import Lexicon, score_texts
from traction.schemas import POSTS
from traction.session import keep_stream_state_on_disk


def read_posts_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Landed posts as a stream of Parquet files."""
    reader = spark.readStream.schema(POSTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def item_handles_table(items: DataFrame) -> DataFrame:
    """Distinct lower-cased, non-empty handles of stored items."""
    return (
        items.where(F.col("twitter").isNotNull() & (F.col("twitter") != ""))
        .select(F.lower("twitter").alias("handle"))
        .distinct()
    )


def stream_mention_pairs(
    posts: DataFrame, items: DataFrame, pairs_path: str, checkpoint: str, available_now: bool = True
):
    """Append each new ``(handle, post_id)`` naming to a table as posts land; returns the query.

    Posts are joined to the static handle set on their tokens (a stream-static
    equi-join) and the pairs are deduplicated in streaming state, so a post
    landed twice, or naming a handle twice, adds one pair. The file sink
    commits each micro-batch exactly once, so a restart from the checkpoint
    never double counts. ``mention_counts`` turns the pairs into counts.
    """
    keep_stream_state_on_disk(posts.sparkSession)
    pairs = posts.select("post_id", F.explode(handle_tokens(F.col("text"))).alias("handle"))
    named = (
        join_few(pairs, item_handles_table(items), "handle", "post_id")
        .dropDuplicates(["handle", "post_id"])
        .select("handle", "post_id")
    )
    writer = named.writeStream.format("parquet").outputMode("append").option("path", pairs_path).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def mention_counts(pairs: DataFrame) -> DataFrame:
    """The running count of distinct posts per handle, over the appended pairs."""
    return pairs.groupBy("handle").agg(F.count(F.lit(1)).alias("posts"))


def stream_post_sentiment(
    posts: DataFrame, lexicon: Lexicon, table_path: str, checkpoint: str, available_now: bool = True
):
    """Score posts as they land and append ``post_id, pos_count, neg_count, sentiment``.

    Scoring is a per-row expression (the lexicon is part of it), so the stream is
    stateless; the file sink with a checkpoint writes every row exactly once.
    """
    scored = score_texts(posts, lexicon).select("post_id", "pos_count", "neg_count", "sentiment")
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", table_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
