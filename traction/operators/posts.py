"""Landed posts: dating, quarantine, deduplication, timelines and search.

Posts are the largest input and heavily skewed (one alert account writes a
tenth of them). Deduplication is a ``max_by`` aggregate combined map-side;
the newest-n selections are ``row_number() <= n`` windows, which Spark plans
with a partial group limit before the shuffle, so a hot account or handle
ships at most n rows per input partition.

Search matches handles against the tokens of each post with an equi-join on
the token, never a substring (nested-loop) join. Only ``(post_id, token)``
pairs are exploded; texts are joined back after the newest posts are chosen,
so a very long thread is never copied once per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.functions.dates import SENTINEL_TEXT, sentinel_date, social_timestamp, utc_date
from traction.functions.text import handle_tokens
from traction.operators.common import join_few, join_skewed, latest_of_copies, top_k_per_group
from traction.operators.sentiment import Lexicon, score_texts
from traction.schemas import KEYED_TABLES

# Order in which a repeated post's copies are preferred: newest fetch first,
# then the greater text, then the greater creation text.
POST_COPY_ORDER = KEYED_TABLES["posts_landed"][1]


def post_dates(posts: DataFrame) -> DataFrame:
    """Each post's UTC creation date (0001-01-01 when unreadable) and whether it parsed."""
    ts = social_timestamp(F.col("created_at"))
    return posts.select(
        "post_id",
        "created_at",
        F.coalesce(utc_date(ts), sentinel_date()).alias("created_date"),
        ts.isNotNull().alias("parsed"),
    )


def quarantine_reason(created_at: Column) -> Column:
    """'missing' for a NULL or blank creation text, else 'unreadable'."""
    return F.when(
        created_at.isNull() | created_at.rlike(r"^\s*$"), F.lit("missing")
    ).otherwise(F.lit("unreadable"))


def post_date_quarantine(posts: DataFrame) -> DataFrame:
    """Posts whose creation time cannot be read, with reason 'missing' or 'unreadable'."""
    ts = social_timestamp(F.col("created_at"))
    return posts.where(ts.isNull()).select(
        "post_id", "user_id", "created_at", quarantine_reason(F.col("created_at")).alias("reason")
    )


def with_creation_time(posts: DataFrame) -> DataFrame:
    """Add ``created_ts`` (the social timestamp, NULL when unreadable) and its UTC ``created_date``."""
    return posts.withColumn("created_ts", social_timestamp(F.col("created_at"))).withColumn(
        "created_date", utc_date(F.col("created_ts"))
    )


def latest_posts_from(posts: DataFrame) -> DataFrame:
    """One row per post_id: the preferred copy (all columns kept)."""
    return latest_of_copies(posts, "post_id", POST_COPY_ORDER)


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id (the preferred copy), with parsed ``created_ts`` and ``created_date``."""
    one = latest_posts_from(posts.select("post_id", "user_id", "text", "created_at", "lang", "fetched_at"))
    return with_creation_time(one)


def _newest_first() -> list[Column]:
    return [F.col("created_ts").desc_nulls_last(), F.col("post_id").desc()]


def item_accounts(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct (item, account, handle) triples of items that have a stored profile."""
    return (
        items.select("uuid", "twitter")
        .join(profiles.select("uuid", "twitter_user_id"), "uuid")
        .select("uuid", "twitter_user_id", "twitter")
        .distinct()
    )


def enrich_timelines(
    item_accounts: DataFrame, posts: DataFrame, per_account: int = 20, lexicon: Lexicon | None = None
) -> DataFrame:
    """Each item account's ``per_account`` newest posts: the stand-in for a timeline fetch.

    ``posts`` is the deduplicated frame of ``latest_posts``. Unreadable dates
    rank after readable ones; ties go to the greater post_id. An account may stand
    for very many items, such as the assets of its collection. With a ``lexicon`` the
    ``sentiment`` is added; each post is scored once, before it meets the items.
    """
    acc = item_accounts.select(
        "uuid", "twitter_user_id", F.col("twitter_user_id").try_cast("bigint").alias("account_id")
    )
    # Ranked before the join, so a busy author ships only a few posts per input partition.
    newest = top_k_per_group(posts, ["user_id"], _newest_first(), per_account).withColumnRenamed("user_id", "account_id")
    if lexicon:
        newest = score_texts(newest.join(acc.select("account_id").distinct(), "account_id", "left_semi"), lexicon)
    return join_skewed(acc, newest, "account_id", "uuid").select(
        "uuid",
        "twitter_user_id",
        "post_id",
        F.col("text").alias("twitter_status"),
        F.coalesce("created_date", sentinel_date()).alias("status_creation_date"),
        *(["sentiment"] if lexicon else []),
    )


def handle_hits(posts: DataFrame, handles: DataFrame, *columns: str) -> DataFrame:
    """``(handle, post_id, created_ts)`` and these ``columns`` for every post naming one of ``handles``.

    A common word may be a handle: its posts are matched in many tasks.
    """
    tokens = posts.select("post_id", "created_ts", *columns, F.explode(handle_tokens(F.col("text"))).alias("handle"))
    return join_few(tokens, handles.select("handle").distinct(), "handle", "post_id")


def search_mentions(
    item_accounts: DataFrame, posts: DataFrame, per_query: int = 15, lexicon: Lexicon | None = None
) -> DataFrame:
    """For each item handle, its ``per_query`` newest naming posts, joined back to every item with it.

    ``twitter_user_id`` is the item's account, not the post's author. Both inputs are
    read twice, so they should be stored tables. With a ``lexicon`` the ``sentiment`` is
    added; each post is scored once per handle, before it meets the items.
    """
    keyed = item_accounts.where(F.col("twitter").isNotNull()).withColumn("handle", F.lower("twitter"))
    hits = handle_hits(posts, keyed.select("handle"))
    newest = top_k_per_group(hits, ["handle"], _newest_first(), per_query).select("handle", "post_id")
    # The few columns of the newest posts are hashed, so the texts of all posts are never sorted.
    found = newest.hint("shuffle_hash").join(posts.select("post_id", "text", "created_date"), "post_id")
    if lexicon:
        found = score_texts(found, lexicon)
    return keyed.join(found, "handle").select(
        "uuid",
        "twitter_user_id",
        "post_id",
        F.col("text").alias("twit_text"),
        F.coalesce("created_date", sentinel_date()).alias("twit_creation_date"),
        *(["sentiment"] if lexicon else []),
    )


def handle_post_pairs(posts: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``(handle, post_id)`` pairs: posts naming a stored item's handle."""
    handles = (
        items.where(F.col("twitter").isNotNull() & (F.col("twitter") != ""))
        .select(F.lower("twitter").alias("handle"))
        .distinct()
    )
    pairs = posts.select("post_id", F.explode(handle_tokens(F.col("text"))).alias("handle"))
    return join_few(pairs, handles, "handle", "post_id").select("handle", "post_id").distinct()


# ---------------------------------------------------------------- the same questions in SQL (DuckDB), checked by the tests

# A social date as DuckDB reads it: exact shape, English abbreviations, +0000.
_SOCIAL_TS_SQL = """
CASE WHEN regexp_full_match({c},
  '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+]0000 [0-9]{{4}}')
THEN try_strptime(substr({c}, 5), '%b %d %H:%M:%S +0000 %Y') END
"""


def social_ts_sql(column: str) -> str:
    """The social-date reading of ``column`` as DuckDB SQL."""
    return _SOCIAL_TS_SQL.format(c=column)


POST_DATES_SQL = f"""
SELECT post_id, created_at,
       COALESCE(CAST({social_ts_sql('created_at')} AS DATE), DATE '{SENTINEL_TEXT}') AS created_date,
       ({social_ts_sql('created_at')}) IS NOT NULL AS parsed
FROM posts
"""

POST_DATE_QUARANTINE_SQL = f"""
SELECT post_id, user_id, created_at,
       CASE WHEN created_at IS NULL OR regexp_full_match(created_at, '\\s*') THEN 'missing'
            ELSE 'unreadable' END AS reason
FROM posts WHERE ({social_ts_sql('created_at')}) IS NULL
"""

ITEM_ACCOUNTS_SQL = """
SELECT DISTINCT i.uuid, p.twitter_user_id, i.twitter
FROM nft_items i JOIN profiles p ON p.uuid = i.uuid
"""
