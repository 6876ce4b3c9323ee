"""Named queries over a folder of tables.

Each function takes a session and a folder holding the tables as
``<name>.parquet`` files, reads what it needs with declared schemas, and
returns the result DataFrame. Jobs that write (appends, sinks, streams) write
under a fresh folder inside the shared checkpoint location and return what
they read back.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.functions.dates import to_date
from traction.operators import (
    bursts,
    consolidation,
    followers,
    influence,
    listings,
    names,
    posts,
    projects,
    scoring,
    sentiment,
    sentiment_model,
    signals,
)
from traction.operators.common import spread, stored
from traction.plans import jobs
from traction.session import scratch_path
from traction.sources import serving
from traction.sources.landed import read_landed
from traction.streaming import messages
from traction.streaming import posts as post_streams
from traction.streaming import ratings as rating_streams

# The run number given to profile snapshots written by this run.
RUN_ID = 92
# Mentions on or after this date are selected by the SQL-source example.
SQL_SOURCE_SINCE = "2024-01-24"

AS_OF = scoring.AS_OF


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the folder, with its declared schema."""
    return read_landed(spark, base, name)


def load_posts(spark: SparkSession, base: str) -> DataFrame:
    """Landed posts, spread over the cluster's cores when the files have fewer splits than cores.

    Used where CPU-heavy per-row work (tokenising, pattern matching) comes
    before any shuffle; jobs that first deduplicate posts shuffle anyway.
    """
    return spread(load(spark, base, "posts"), ["post_id"])


def stream_source(base: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter to stream table ``name`` from.

    A table stored as a folder of part files is streamed from that folder; a
    single ``<name>.parquet`` file is streamed from its folder, filtered by name.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    if os.path.isdir(path):
        return path, None
    return base, f"{name}.parquet"


def stored_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored items, profiles and mentions of the folder."""
    return load(spark, base, "nft_items"), load(spark, base, "profiles"), load(spark, base, "mentions")


# ---------------------------------------------------------------- rating


def rate_items(spark: SparkSession, base: str) -> DataFrame:
    """One traction rating per stored item."""
    return scoring.rate_items(*stored_tables(spark, base), as_of=AS_OF)


def rating_features(spark: SparkSession, base: str) -> DataFrame:
    """The six inputs of the rating for every stored item."""
    f = scoring.rating_features(*stored_tables(spark, base), as_of=AS_OF)
    return f.drop("_has_mentions", "_has_profile")


def profile_first(spark: SparkSession, base: str) -> DataFrame:
    """Registration date and followers of each item's first stored snapshot (lowest run)."""
    return scoring.profile_first(load(spark, base, "profiles"))


def statuses_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum of stored status counts over all of an item's snapshots, as the rating uses it."""
    return scoring.statuses_sum(load(spark, base, "profiles"))


def sentiment_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean stored mention sentiment per item."""
    return scoring.sentiment_avg(load(spark, base, "mentions"))


def mention_count(spark: SparkSession, base: str) -> DataFrame:
    """Stored mention rows per item, repeats included."""
    return scoring.mention_count(load(spark, base, "mentions"))


def mention_count_recent(spark: SparkSession, base: str) -> DataFrame:
    """Stored mention rows per item dated less than seven days before the run date."""
    return scoring.mention_count_recent(load(spark, base, "mentions"), AS_OF)


def mentions_limit(spark: SparkSession, base: str) -> DataFrame:
    """The first 1,000 stored mentions in a fixed order (the capped input of the live scorer)."""
    return scoring.mentions_limit(load(spark, base, "mentions"), 1000)


def rate_items_capped_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Ratings scored on only the first 1,000 mention rows of the whole table."""
    items, profiles, mentions = stored_tables(spark, base)
    return scoring.rate_items(items, profiles, scoring.mentions_limit(mentions, 1000), as_of=AS_OF)


def rate_items_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Ratings with all profile terms from each item's newest snapshot."""
    return scoring.rate_items(*stored_tables(spark, base), as_of=AS_OF, snapshot="latest")


def rate_items_missing_sentiment_zero(spark: SparkSession, base: str) -> DataFrame:
    """Ratings where items without scored mentions count as neutral."""
    return scoring.rate_items(*stored_tables(spark, base), as_of=AS_OF, missing_sentiment=0.0)


def top_rated_items(spark: SparkSession, base: str) -> DataFrame:
    """The 100 highest-rated items, ranked."""
    return scoring.top_rated_items(scoring.rate_items(*stored_tables(spark, base), as_of=AS_OF), 100)


def item_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per item type: items, and how many lack a handle, a profile or mentions, or are rated."""
    return scoring.item_coverage_report(*stored_tables(spark, base), as_of=AS_OF)


def ratings_by_item_type(spark: SparkSession, base: str) -> DataFrame:
    """Rating distribution per item type."""
    rated = scoring.rate_items(*stored_tables(spark, base), as_of=AS_OF, extra_item_columns=("item_type",))
    return scoring.ratings_by_item_type(rated)


# ---------------------------------------------------------------- listing discovery


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return listings.listing_extract(load(spark, base, "listing_pages"))


def listing_extract(spark: SparkSession, base: str) -> DataFrame:
    """Every listing row of the captured pages: name, description and links in page order."""
    return _listings(spark, base)


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Each listing row's Discord link, Twitter handle and project site (last of each class)."""
    return listings.listing_links(_listings(spark, base))


def link_carry_forward(spark: SparkSession, base: str) -> DataFrame:
    """Listing links with missing ones filled from the nearest row above on the same page."""
    return listings.link_carry_forward(stored(listings.listing_links(_listings(spark, base)), "listing-links"))


def listing_handles_clean(spark: SparkSession, base: str) -> DataFrame:
    """Listing handles with query strings and trailing path parts removed."""
    return listings.listing_handles_clean(listings.listing_links(_listings(spark, base)))


def listing_items(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows shaped as items of type '1'."""
    return listings.listing_items(_listings(spark, base))


# ---------------------------------------------------------------- marketplace discovery


# ---------------------------------------------------------------- stored items


# ---------------------------------------------------------------- accounts


# ---------------------------------------------------------------- posts


def post_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each landed post's UTC creation date, the sentinel when unreadable."""
    return posts.post_dates(load_posts(spark, base))


def post_date_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose creation time cannot be read, written to their own table and read back."""
    path = f"{scratch_path(spark, 'post_date_quarantine')}/quarantine"
    posts.post_date_quarantine(load_posts(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def item_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (item, account, handle) triples of items with a stored profile."""
    return posts.item_accounts(load(spark, base, "nft_items"), load(spark, base, "profiles"))


def _item_accounts_and_posts(spark: SparkSession, base: str):
    acc = posts.item_accounts(load(spark, base, "nft_items"), load(spark, base, "profiles"))
    return acc, posts.latest_posts(load(spark, base, "posts"))


def enrich_timelines(spark: SparkSession, base: str) -> DataFrame:
    """Each item account's 20 newest landed posts."""
    return posts.enrich_timelines(*_item_accounts_and_posts(spark, base), per_account=20)


def search_mentions(spark: SparkSession, base: str) -> DataFrame:
    """For each item handle, its 15 newest landed posts naming it, joined back to the items."""
    acc, landed = _item_accounts_and_posts(spark, base)
    return posts.search_mentions(stored(acc, "item-accounts"), stored(landed, "posts"), per_query=15)


def score_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each landed post's opinion counts and score in [-1, 1]."""
    landed = load_posts(spark, base)
    scored = sentiment.score_sentiment(landed, load(spark, base, "opinion_words"))
    return scored.select("post_id", "pos_count", "neg_count", "sentiment")


# ---------------------------------------------------------------- mention analytics


# ---------------------------------------------------------------- warehouse jobs


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Load the whole items table and register it as the view ``nft_items``."""
    load(spark, base, "nft_items").createOrReplaceTempView("nft_items")
    return spark.table("nft_items")


def sql_source(spark: SparkSession, base: str) -> DataFrame:
    """Mentions since a date, selected by SQL text with the date bound by name."""
    for table in ("nft_items", "profiles", "mentions", "statuses"):
        load(spark, base, table).createOrReplaceTempView(table)
    return spark.sql(
        "SELECT * FROM mentions WHERE twit_creation_date >= :since",
        args={"since": to_date(SQL_SOURCE_SINCE)},
    )


# ---------------------------------------------------------------- serving and the topic


def _ratings_for_serving(spark: SparkSession, base: str) -> DataFrame:
    return scoring.rate_items(*stored_tables(spark, base), as_of=AS_OF).withColumnRenamed("project_url", "url")


def ratings_sink(spark: SparkSession, base: str) -> DataFrame:
    """Ratings written to a fresh serving table (typed, checked, rounded) and read back."""
    root = scratch_path(spark, "ratings_sink")
    serving.ratings_sink(spark, _ratings_for_serving(spark, base), f"{root}/ratings", f"{root}/ratings_rejects")
    return spark.read.schema(serving.RATINGS).parquet(f"{root}/ratings")


def publish_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Publish ratings as messages, then read the messages back and decode them."""
    root = scratch_path(spark, "publish_ratings")
    messages.publish_ratings(_ratings_for_serving(spark, base), f"{root}/messages", rejects_path=f"{root}/rejects")
    sent = spark.read.parquet(f"{root}/messages")
    decoded = messages.decode_messages(sent)
    return decoded.select("uuid", "item_name", "twitter", "url", "rating")


def _topic(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "rating_messages")


def consume_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Accepted rating messages; rejected ones are routed to their own table."""
    accepted, rejected = messages.consume_ratings(_topic(spark, base))
    rejected.write.parquet(f"{scratch_path(spark, 'consume_ratings')}/message_rejects")
    return accepted.select("msg_partition", "msg_offset", "uuid", "item_name", "twitter", "url", "rating")


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rating messages the consumer cannot accept, each with its reason."""
    _, rejected = messages.consume_ratings(_topic(spark, base))
    return rejected


def stream_ratings_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Rating messages streamed into a serving table, read back when the stream is done."""
    root = scratch_path(spark, "stream_ratings")
    stream = messages.read_topic_stream(spark, *stream_source(base, "rating_messages"))
    for query in messages.stream_ratings_to_table(stream, f"{root}/serving", f"{root}/rejects", f"{root}/checkpoint"):
        query.awaitTermination()
    return spark.read.parquet(f"{root}/serving")


def stream_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream posts into naming pairs, then write the per-handle counts to a table."""
    root = scratch_path(spark, "stream_mention_counts")
    stream = post_streams.read_posts_stream(spark, *stream_source(base, "posts"))
    query = post_streams.stream_mention_pairs(
        stream, load(spark, base, "nft_items"), f"{root}/pairs", f"{root}/checkpoint"
    )
    query.awaitTermination()
    post_streams.mention_counts(spark.read.parquet(f"{root}/pairs")).write.parquet(f"{root}/counts")
    return spark.read.parquet(f"{root}/counts")


def stream_post_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Landed posts scored as a stream into a table, read back when the stream is done."""
    root = scratch_path(spark, "stream_post_sentiment")
    lexicon = sentiment.load_lexicon(load(spark, base, "opinion_words"))
    stream = post_streams.read_posts_stream(spark, *stream_source(base, "posts"))
    query = post_streams.stream_post_sentiment(stream, lexicon, f"{root}/scores", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/scores")


# ---------------------------------------------------------------- models and graphs


def sentiment_model_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit the text sentiment model on stored mentions; predict every stored status post."""
    root = scratch_path(spark, "sentiment_model")
    model, report = sentiment_model.fit_and_report(load(spark, base, "mentions"), f"{root}/model")
    report.write.json(f"{root}/report")
    return sentiment_model.status_predictions(model, load(spark, base, "statuses"))


def influence_rank(spark: SparkSession, base: str) -> DataFrame:
    """Accounts ranked by PageRank over who names whom in landed posts."""
    landed = posts.latest_posts(load(spark, base, "posts"))
    return influence.influence_rank(landed, load(spark, base, "accounts"))


def influencer_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Per stored item, landed posts naming it that were written by the 100 most influential accounts."""
    landed = posts.latest_posts(load(spark, base, "posts"))
    return influence.influencer_mentions(
        load(spark, base, "nft_items"), landed, load(spark, base, "accounts"), authors=load(spark, base, "post_authors")
    )


# ---------------------------------------------------------------- projects, their market and their signals


def resolve_projects(spark: SparkSession, base: str) -> DataFrame:
    """The project that each stored item belongs to."""
    return projects.resolve_projects(load(spark, base, "nft_items"))


def item_popular_followers(spark: SparkSession, base: str) -> DataFrame:
    """How many other popular projects follow each stored item's account."""
    return signals.item_popular_followers(*[load(spark, base, t) for t in ("nft_items", "accounts", "followers")])


# ---------------------------------------------------------------- people and markets around projects


def mention_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Runs of posts about a project by several people without a long pause."""
    return bursts.mention_bursts(posts.latest_posts(load(spark, base, "posts")), load(spark, base, "nft_items"))


def follower_changes(spark: SparkSession, base: str) -> DataFrame:
    """Followers that each account won and lost between successive listings."""
    return followers.follower_changes(load(spark, base, "followers"))


def shared_audience(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of projects of whose followers at least a tenth follow both."""
    return followers.shared_audience(*[load(spark, base, t) for t in ("nft_items", "accounts", "followers")])


def similar_project_names(spark: SparkSession, base: str) -> DataFrame:
    """Stored project names that differ by one or two letters."""
    projects_of = stored(resolve_projects(spark, base), "projects")
    return names.similar_project_names(load(spark, base, "nft_items"), projects_of)


def consolidate_projects(spark: SparkSession, base: str) -> DataFrame:
    """Fold the stored evidence into consolidated tables of one key per project, and rate the projects."""
    members = stored(resolve_projects(spark, base), "projects")
    tables = [
        stored(consolidation.consolidated(load(spark, base, t), members, t), f"consolidated-{t}") for t in consolidation.EVIDENCE
    ]
    return consolidation.project_report(load(spark, base, "nft_items"), members, *tables, as_of=AS_OF)


def stream_item_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Stream posts into a table of scored posts, then bring the table of current ratings up to date."""
    root = scratch_path(spark, "stream_item_ratings")
    lexicon = sentiment.load_lexicon(load(spark, base, "opinion_words"))
    stream = post_streams.read_posts_stream(spark, *stream_source(base, "posts"))
    rating_streams.stream_scored_posts(stream, lexicon, f"{root}/scored", f"{root}/checkpoint").awaitTermination()
    scored = spark.read.parquet(f"{root}/scored")
    rated = rating_streams.current_ratings(scored, load(spark, base, "nft_items"), load(spark, base, "profiles"), AS_OF)
    return stored(rated, "current-ratings")
