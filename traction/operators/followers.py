"""What follower listings tell: followers won and lost, and audiences that projects share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traction.operators.accounts import lookup_handles
from traction.operators.common import join_dimension, stored
from traction.operators.signals import current_followers


def follower_changes(followers: DataFrame) -> DataFrame:
    """``account_id, fetched_at, previous_at, followers, won, lost`` of each listing but an account's first.

    Every follower is compared with its own last appearance, so a listing of any
    length is spread over the cluster, and only counts meet per account.
    """
    seen = followers.groupBy("account_id", "follower_id").agg(F.array_sort(F.collect_set("fetched_at")).alias("times"))
    appearances = F.transform("times", lambda t, i: F.struct(t.alias("at"), F.get("times", i - 1).alias("before")))
    counts = seen.select("account_id", F.explode(appearances).alias("a")).groupBy("account_id", "a.at", "a.before").agg(F.count("*").alias("n"))
    listings = counts.groupBy("account_id", F.col("at").alias("fetched_at")).agg(
        F.sum("n").alias("followers"), F.collect_list(F.struct("before", "n")).alias("kept")
    )
    in_time = Window.partitionBy("account_id").orderBy("fetched_at")
    pairs = listings.withColumns({"previous_at": F.lag("fetched_at").over(in_time), "previous": F.lag("followers").over(in_time)})
    stayed = F.aggregate(
        F.filter("kept", lambda k: k["before"] == F.col("previous_at")), F.lit(0).cast("bigint"), lambda total, k: total + k["n"]
    )
    return pairs.where("previous_at IS NOT NULL").withColumn("stayed", stayed).select(
        "account_id", "fetched_at", "previous_at", "followers",
        (F.col("followers") - F.col("stayed")).alias("won"), (F.col("previous") - F.col("stayed")).alias("lost"),
    )


def shared_audience(items: DataFrame, accounts: DataFrame, followers: DataFrame, least_percent: int = 10) -> DataFrame:
    """``account_a, account_b, shared, similarity`` of projects that share at least ``least_percent`` of their followers.

    Compared are the accounts of stored items and their current followers. Two
    accounts that similar also share one of their rarer followers: all but the
    ``least_percent`` of each account's followers who follow the most projects. Only
    these name candidates, so someone who follows every project pairs up nothing.
    Candidates that can still be similar, if all their other followers are common too,
    are then counted exactly.
    """
    owned = lookup_handles(items, accounts).where("matched").select(F.col("id").alias("account_id")).distinct()
    audience = current_followers(followers).where("account_id <> follower_id").join(owned, "account_id", "left_semi")
    sizes = audience.groupBy("account_id").agg(F.count("*").alias("size"))
    follows = audience.groupBy("follower_id").agg(F.count("*").alias("follows"))
    audience = join_dimension(join_dimension(audience, sizes, "account_id", "follower_id"), follows, "follower_id", "account_id")
    audience = stored(audience.select("account_id", "follower_id", "size", "follows"), "audience")

    # Per account, the number of projects that its last rare follower follows, and its followers beyond.
    steps = audience.groupBy("account_id", "size", "follows").agg(F.count("*").alias("n"))
    rarer = F.sum("n").over(Window.partitionBy("account_id").orderBy("follows")) - F.col("n")
    needed = F.col("size") - F.ceil(F.col("size") * least_percent / 100) + 1
    limits = steps.withColumn("rarer", rarer).where(F.col("rarer") < needed).groupBy("account_id").agg(
        F.max("follows").alias("limit"), F.min(F.col("size") - F.col("rarer") - F.col("n")).alias("rest")
    )
    rare = join_dimension(audience, limits, "account_id", "follower_id").where("follows <= limit")

    one = rare.select("follower_id", F.struct("size", "account_id", "rest").alias("small"))
    other = rare.select("follower_id", F.struct("size", "account_id", "rest").alias("large"))
    alike = one.join(other, "follower_id").where((F.col("small") < F.col("large")) & (F.col("small.size") * 100 >= F.col("large.size") * least_percent))
    most = F.count("*") + F.greatest("small.rest", "large.rest")
    possible = alike.groupBy("small", "large").agg(most.alias("most"))
    least = (F.col("small.size") + F.col("large.size") - F.col("most")) * least_percent
    candidates = possible.where(F.col("most") * 100 >= least).select("small", "large")
    # The smaller audience of a pair is looked up in the larger one.
    listed = candidates.withColumn("account_id", F.col("small.account_id")).join(audience.select("account_id", "follower_id"), "account_id")
    common = listed.withColumn("account_id", F.col("large.account_id")).join(
        audience.select("account_id", "follower_id"), ["account_id", "follower_id"], "left_semi"
    )
    shared = common.groupBy("small", "large").agg(F.count("*").alias("shared"))
    either = F.col("small.size") + F.col("large.size") - F.col("shared")
    ends = [f("small.account_id", "large.account_id") for f in (F.least, F.greatest)]
    return shared.where(F.col("shared") * 100 >= either * least_percent).select(
        ends[0].alias("account_a"), ends[1].alias("account_b"), "shared", (F.col("shared") / either).alias("similarity")
    )
