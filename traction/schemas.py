"""Declared schemas of every landed input and warehouse table.

Every reader in the library passes one of these to ``spark.read.schema``
so that a drifting file never changes a column's type silently.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


S, L, I, D, DT, TS, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
    T.BinaryType(),
)

# ---------------------------------------------------------------- landed inputs

LISTING_PAGES = T.StructType(
    [_f("page_id", L, False), _f("captured_at", TS), _f("url", S), _f("html", S)]
)

ASSET_PAGES = T.StructType(
    [
        _f("page_id", L, False),
        _f("crawl_id", L),
        _f("page_no", I),
        _f("fetched_at", TS),
        _f("body", S),
    ]
)

ACCOUNTS = T.StructType(
    [
        _f("id", L),
        _f("screen_name", S),
        _f("followers_count", L),
        _f("friends_count", L),
        _f("favourites_count", L),
        _f("statuses_count", L),
        _f("created_at", S),
        _f("status", T.StructType([_f("created_at", S), _f("text", S)])),
        _f("fetched_at", TS),
    ]
)

POSTS = T.StructType(
    [
        _f("post_id", L),
        _f("user_id", L),
        _f("text", S),
        _f("created_at", S),
        _f("lang", S),
        _f("fetched_at", TS),
    ]
)

RATING_MESSAGES = T.StructType(
    [
        _f("msg_partition", I),
        _f("msg_offset", L),
        _f("msg_time", TS),
        _f("value", B),
    ]
)

OPINION_WORDS = T.StructType([_f("word", S), _f("polarity", I)])

# The marketplace response body: only the keys the discovery job reads.
# ``_corrupt_record`` catches bodies that are not valid JSON.
ASSET_BODY = T.StructType(
    [
        _f(
            "assets",
            T.ArrayType(
                T.StructType(
                    [
                        _f("name", S),
                        _f("description", S),
                        _f("permalink", S),
                        _f("collection", T.StructType([_f("twitter_username", S)])),
                        _f(
                            "asset_contract",
                            T.StructType([_f("address", S), _f("created_date", S)]),
                        ),
                    ]
                )
            ),
        ),
        _f("_corrupt_record", S),
    ]
)

# The keys that tell an asset's sales.
SALES_BODY = T.StructType(
    [
        _f(
            "assets",
            T.ArrayType(
                T.StructType(
                    [
                        _f("id", S),
                        _f("asset_contract", T.StructType([_f("address", S)])),
                        _f("last_sale", T.StructType([_f("total_price", S), _f("event_timestamp", S)])),
                    ]
                )
            ),
        ),
        _f("_corrupt_record", S),
    ]
)

# ---------------------------------------------------------------- warehouse

ITEMS = T.StructType(
    [
        _f("uuid", S, False),
        _f("item_name", S, False),
        _f("item_type", S, False),
        _f("item_token", S),
        _f("description", S),
        _f("twitter", S),
        _f("project_url", S),
        _f("opensea_url", S),
        _f("discord", S),
        _f("project_reg_date", DT),
        _f("twitter_user_id", L),
        _f("new_twits", L),
        _f("twitter_popular_followers", L),
        _f("twitter_mentions", L),
        _f("additional_functionality", S),
    ]
)

PROFILES = T.StructType(
    [
        _f("uuid", S, False),
        _f("twitter_user_id", S, False),
        _f("twitter_followers_count", L),
        _f("twitter_friends_count", L),
        _f("twitter_favourites_count", L),
        _f("twitter_statuses_count", L),
        _f("twitter_reg_date", DT),
        _f("days_from_reg", L),
        _f("run_id", L),
    ]
)

STATUSES = T.StructType(
    [
        _f("uuid", S, False),
        _f("twitter_user_id", S, False),
        _f("twitter_status", S, False),
        _f("status_creation_date", DT),
        _f("status_sentiment", D),
        _f("post_id", L),
    ]
)

MENTIONS = T.StructType(
    [
        _f("uuid", S, False),
        _f("twitter_user_id", S, False),
        _f("twit_text", S, False),
        _f("twit_creation_date", DT),
        _f("twit_sentiment", D),
        _f("post_id", L),
    ]
)

# The serving table. Text limits are enforced before writing (see ``sources.serving``).
RATINGS = T.StructType(
    [
        _f("uuid", S, False),
        _f("item_name", S, False),
        _f("twitter", S),
        _f("url", S, False),
        _f("rating", T.DecimalType(10, 2)),
    ]
)

RATINGS_DDL = (
    "uuid VARCHAR(100) NOT NULL, item_name VARCHAR(255) NOT NULL, "
    "twitter VARCHAR(100), url VARCHAR(255) NOT NULL, rating DECIMAL(10,2)"
)

# Cleaned, deduplicated posts (one row per post_id).
LANDED_POSTS = T.StructType(
    [
        _f("post_id", L, False),
        _f("user_id", L),
        _f("text", S),
        _f("created_at", S),
        _f("created_ts", TS),
        _f("created_date", DT),
        _f("lang", S),
        _f("fetched_at", TS),
    ]
)

# Newest snapshot per account id.
CURRENT_ACCOUNTS = T.StructType(
    [
        _f("id", L, False),
        _f("screen_name", S),
        _f("followers_count", L),
        _f("friends_count", L),
        _f("favourites_count", L),
        _f("statuses_count", L),
        _f("created_at", S),
        _f("status_created_at", S),
        _f("fetched_at", TS),
    ]
)

# Keyed tables: key columns, and the order whose greatest row is a key's current
# row (NULL lowest).
KEYED_TABLES = {
    "posts_landed": (("post_id",), ("fetched_at", "text", "created_at")),
    "posts_quarantine": (("post_id",), ("fetched_at", "created_at")),
    "accounts_current": (("id",), ("fetched_at", "followers_count", "statuses_count", "screen_name")),
}

# Landed posts whose creation time cannot be read, kept for inspection and replay.
POSTS_QUARANTINE = T.StructType(
    [
        _f("post_id", L, False),
        _f("user_id", L),
        _f("created_at", S),
        _f("reason", S),
        _f("fetched_at", TS),
    ]
)

# Required (NOT NULL) columns per warehouse table, checked before every append.
REQUIRED = {
    "nft_items": ("uuid", "item_name", "item_type"),
    "profiles": ("uuid", "twitter_user_id"),
    "statuses": ("uuid", "twitter_user_id", "twitter_status"),
    "mentions": ("uuid", "twitter_user_id", "twit_text"),
    "ratings": ("uuid", "item_name", "url"),
}

WAREHOUSE_TABLES = {
    "nft_items": ITEMS,
    "profiles": PROFILES,
    "statuses": STATUSES,
    "mentions": MENTIONS,
}

POST_AUTHORS = T.StructType([_f("user_id", L), _f("screen_name", S), _f("fetched_at", TS)])
FOLLOWERS = T.StructType([_f("account_id", L), _f("follower_id", L), _f("fetched_at", TS)])

LANDED_TABLES = {
    "listing_pages": LISTING_PAGES,
    "asset_pages": ASSET_PAGES,
    "accounts": ACCOUNTS,
    "posts": POSTS,
    "post_authors": POST_AUTHORS,
    "followers": FOLLOWERS,
    "rating_messages": RATING_MESSAGES,
    "opinion_words": OPINION_WORDS,
}

ALL_TABLES = {**LANDED_TABLES, **WAREHOUSE_TABLES}
