"""Bursts of posts about a project: many people at once, without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traction.operators.common import stored
from traction.operators.posts import handle_hits

PAUSE_HOURS = 3
LEAST_AUTHORS = 3


def mention_bursts(posts: DataFrame, items: DataFrame, pause_hours: int = PAUSE_HOURS, least_authors: int = LEAST_AUTHORS) -> DataFrame:
    """``handle, started, ended, posts, authors`` of every burst.

    A handle's posts belong to one run while no two in a row lie more than
    ``pause_hours`` apart; a run with ``least_authors`` different authors is a burst.
    ``posts`` is the deduplicated frame of ``latest_posts``.

    Posts of one hour are always of one run, so they are first counted per handle,
    hour and author. Runs are then found among hours, of which a handle has few
    however often it is named.
    """
    handles = items.where("twitter IS NOT NULL").select(F.lower("twitter").alias("handle"))
    named = handle_hits(posts.where("created_ts IS NOT NULL"), handles, "user_id")
    counted = named.groupBy("handle", F.date_trunc("hour", "created_ts").alias("hour"), "user_id").agg(
        F.min("created_ts").alias("first"), F.max("created_ts").alias("last"), F.count("*").alias("posts")
    )
    counted = stored(counted, "hourly-authors")
    hours = counted.groupBy("handle", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("handle").orderBy("hour")
    before = F.lag("last").over(in_time)
    starts = hours.withColumn("start", F.when(before.isNull() | (F.col("first") > before + F.make_dt_interval(hours=F.lit(pause_hours))), F.col("first")))
    runs = starts.select("handle", "hour", F.last("start", ignorenulls=True).over(in_time).alias("started"))
    bursts = counted.join(runs, ["handle", "hour"]).groupBy("handle", "started").agg(
        F.max("last").alias("ended"), F.sum("posts").alias("posts"), F.count_distinct("user_id").alias("authors")
    )
    return bursts.where(F.col("authors") >= least_authors)
