"""Ratings that follow the posts as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.functions.text import handle_tokens
from traction.operators.common import join_dimension, join_few
from traction.operators.posts import latest_posts_from, with_creation_time
from traction.operators.scoring import AS_OF, features_from_terms, mention_terms, rating_from_features
from traction.operators.sentiment import Lexicon, score_texts


def stream_scored_posts(posts: DataFrame, lexicon: Lexicon, table_path: str, checkpoint: str, available_now: bool = True):
    """Append every landed copy of a post with its sentiment; returns the query.

    Texts are scored once, when they land. Each row depends on its post alone, so the
    stream holds no state, and its file sink writes every row exactly once, whenever
    it is stopped.
    """
    scored = score_texts(posts, lexicon).select(*posts.columns, "sentiment")
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_ratings(scored: DataFrame, items: DataFrame, profiles: DataFrame, as_of=AS_OF) -> DataFrame:
    """``uuid, mentions, rating`` of every item, from the posts scored so far.

    Of a post landed several times the preferred copy counts, so neither order nor
    batches matter. Posts are summed up per handle before they meet the items, which
    may share one.
    """
    posts = with_creation_time(latest_posts_from(scored)).select(
        "post_id", F.col("created_date").alias("twit_creation_date"), F.col("sentiment").alias("twit_sentiment"),
        F.explode(handle_tokens(F.col("text"))).alias("handle"),
    )
    keyed = items.select("*", F.lower("twitter").alias("handle"))
    named = join_few(posts, keyed.select("handle").where("handle IS NOT NULL").distinct(), "handle", "post_id")
    by_handle = mention_terms(named.withColumnRenamed("handle", "uuid"), as_of).withColumnRenamed("uuid", "handle")
    by_item = join_dimension(keyed.select("uuid", "handle"), by_handle, "handle", "uuid").drop("handle")
    return features_from_terms(items, profiles, by_item).select(
        "uuid", F.col("total_tweets").alias("mentions"), rating_from_features(as_of).alias("rating")
    )
