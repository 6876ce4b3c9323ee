"""Item signals that discovery leaves empty: account, new posts, popular followers, influencers, features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.text import handle_tokens
from traction.operators.accounts import current_accounts, lookup_handles
from traction.operators.common import join_dimension

POPULAR_FOLLOWERS = 10_000
# Words of a description that name what a project offers beside the collectible.
FUNCTIONALITY_WORDS = ("game", "gaming", "performance", "series", "stacking", "staking")


def current_followers(followers: DataFrame) -> DataFrame:
    """Distinct ``account_id, follower_id`` of each account's newest listing."""
    seen = followers.groupBy("account_id", "follower_id").agg(F.max("fetched_at").alias("seen"))
    newest = followers.groupBy("account_id").agg(F.max("fetched_at").alias("newest"))
    return join_dimension(seen, newest, "account_id", "follower_id").where("seen = newest").select("account_id", "follower_id")


def item_popular_followers(
    items: DataFrame, accounts: DataFrame, followers: DataFrame, min_followers: int = POPULAR_FOLLOWERS
) -> DataFrame:
    """``uuid, popular_followers``: how many other popular projects follow the item's account.

    A popular project is the account of a stored item with at least
    ``min_followers`` followers now. NULL where the followers are unknown: the item
    has no account, or the account no listing.
    """
    owned = lookup_handles(items, accounts).select("uuid", F.col("id").alias("account_id"))
    large = current_accounts(accounts).where(F.col("followers_count") >= min_followers)
    popular = large.select(F.col("id").alias("follower_id")).join(
        owned.select(F.col("account_id").alias("follower_id")).distinct(), "follower_id", "left_semi"
    )
    promoting = join_dimension(current_followers(followers), popular, "follower_id", "account_id")
    counts = promoting.where("follower_id <> account_id").groupBy("account_id").agg(F.count("*").alias("n"))
    known = followers.select("account_id").distinct().join(counts, "account_id", "left").select(
        "account_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("popular_followers")
    )
    return join_dimension(owned, known, "account_id", "uuid", "left").select("uuid", "popular_followers")


def functionality(description: Column) -> Column:
    """The functionality words of a description, comma-joined; NULL when it has none."""
    words = F.array_intersect(F.array(*map(F.lit, FUNCTIONALITY_WORDS)), handle_tokens(description))
    return F.when(F.size(words) > 0, F.array_join(words, ","))


def fill_item_signals(
    items: DataFrame, accounts: DataFrame, new_posts: DataFrame, popular: DataFrame, influencers: DataFrame
) -> DataFrame:
    """``items`` with their five signal columns computed, whatever they held before.

    ``new_posts``, ``popular`` and ``influencers`` hold ``uuid`` and a count each.
    """
    account = lookup_handles(items, accounts).select("uuid", F.col("id").alias("twitter_user_id"))
    names = ("new_twits", "twitter_popular_followers", "twitter_mentions")
    filled = items.drop("twitter_user_id", *names, "additional_functionality").join(account, "uuid", "left")
    for name, counts in zip(names, (new_posts, popular, influencers), strict=True):
        filled = filled.join(counts.toDF("uuid", name), "uuid", "left")
    return filled.withColumn("additional_functionality", functionality(F.col("description"))).select(*items.columns)
