"""The traction rating and its inputs.

For each stored item the rating combines five terms, with ``d`` the days from
the account's registration date to ``as_of`` (replaced by 1 only when it is 0;
negative ages and the 0001-01-01 sentinel stay)::

    rating = followers*0.2/d + statuses*0.2/d + avg_sentiment*0.3
             + mentions*0.1/d + mentions_7d*0.2

The per-item inputs are aggregates over the item's profile snapshots and
mentions. They are computed as one grouped aggregate per side and two left
joins on ``uuid``, so the whole table is rated in a single plan whose work
does not depend on the number of items. Both aggregates combine map-side, so
an item holding a third of all mentions never lands in one task whole.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traction.functions.dates import days_between, sentinel_date, to_date

AS_OF = _dt.date(2024, 1, 30)


@dataclass(frozen=True)
class Weights:
    """Weights of the five rating terms."""

    followers: float = 0.2
    statuses: float = 0.2
    sentiment: float = 0.3
    mentions: float = 0.1
    mentions_recent: float = 0.2


DEFAULT_WEIGHTS = Weights()

ITEM_COLUMNS = ("uuid", "item_name", "twitter", "project_url")

# ---------------------------------------------------------------- per-side aggregates


def profile_first(profiles: DataFrame) -> DataFrame:
    """Registration date and followers of each item's first profile snapshot.

    First = lowest ``run_id``; ties go to the greatest followers count, then the
    latest registration date (NULL lowest in both).
    """
    order = F.struct(-F.col("run_id"), F.col("twitter_followers_count"), F.col("twitter_reg_date"))
    picked = F.max_by(F.struct("twitter_reg_date", "twitter_followers_count"), order)
    return (
        profiles.groupBy("uuid")
        .agg(picked.alias("f"))
        .select("uuid", "f.twitter_reg_date", "f.twitter_followers_count")
    )


def statuses_sum(profiles: DataFrame) -> DataFrame:
    """Sum of the stored status counts over all of an item's snapshots (NULLs skipped)."""
    return profiles.groupBy("uuid").agg(
        F.sum("twitter_statuses_count").cast("bigint").alias("statuses_since_reg")
    )


def _profile_terms(profiles: DataFrame, snapshot: str) -> DataFrame:
    """uuid, twitter_reg_date, followers, statuses_since_reg in one aggregate."""
    if snapshot == "first":
        order = F.struct(
            -F.col("run_id"), F.col("twitter_followers_count"), F.col("twitter_reg_date")
        )
        picked = F.max_by(F.struct("twitter_reg_date", "twitter_followers_count"), order)
        return profiles.groupBy("uuid").agg(
            picked.alias("f"),
            F.sum("twitter_statuses_count").cast("bigint").alias("statuses_since_reg"),
        ).select(
            "uuid",
            "f.twitter_reg_date",
            F.col("f.twitter_followers_count").alias("followers"),
            "statuses_since_reg",
            F.lit(True).alias("_has_profile"),
        )
    if snapshot == "latest":
        # Ties beyond the counts go to the latest registration date.
        order = F.struct(
            F.col("run_id"),
            F.col("twitter_followers_count"),
            F.col("twitter_statuses_count"),
            F.col("twitter_reg_date"),
        )
        picked = F.max_by(
            F.struct("twitter_reg_date", "twitter_followers_count", "twitter_statuses_count"), order
        )
        return profiles.groupBy("uuid").agg(picked.alias("f")).select(
            "uuid",
            "f.twitter_reg_date",
            F.col("f.twitter_followers_count").alias("followers"),
            F.col("f.twitter_statuses_count").alias("statuses_since_reg"),
            F.lit(True).alias("_has_profile"),
        )
    raise ValueError(f"unknown snapshot rule {snapshot!r}: use 'first' or 'latest'")


def _recent(as_of, days: int) -> Column:
    d = F.col("twit_creation_date")
    return d.isNotNull() & (days_between(as_of, d) < days)


def sentiment_avg(mentions: DataFrame) -> DataFrame:
    """Mean non-NULL mention sentiment per item (stored zeros count)."""
    return mentions.groupBy("uuid").agg(F.avg("twit_sentiment").alias("avg_twits_sentiment"))


def mention_count(mentions: DataFrame) -> DataFrame:
    """Mention rows per item, exact repeats included."""
    return mentions.groupBy("uuid").agg(F.count(F.lit(1)).alias("total_tweets"))


def mention_count_recent(mentions: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Mention rows per item dated less than ``days`` before ``as_of`` (later dates count)."""
    return mentions.groupBy("uuid").agg(
        F.count_if(_recent(as_of, days)).alias("total_tweets_7days")
    )


def mention_terms(mentions: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Mean sentiment, mention rows and recent mention rows per item."""
    return mentions.groupBy("uuid").agg(
        F.avg("twit_sentiment").alias("avg_twits_sentiment"),
        F.count(F.lit(1)).alias("total_tweets"),
        F.count_if(_recent(as_of, days)).alias("total_tweets_7days"),
    )


def mentions_limit(mentions: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` mention rows in a fixed order (all columns ascending, NULLs first).

    Planned as a top-n (``TakeOrderedAndProject``): each task keeps its own
    first ``n`` and only those are merged, so no full sort happens.
    """
    order = [
        F.col(c).asc_nulls_first()
        for c in ("post_id", "uuid", "twitter_user_id", "twit_creation_date", "twit_sentiment", "twit_text")
    ]
    return mentions.orderBy(*order).limit(n)


# ---------------------------------------------------------------- features and rating


def rating_features(
    items: DataFrame,
    profiles: DataFrame,
    mentions: DataFrame,
    as_of=AS_OF,
    snapshot: str = "first",
    extra_item_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The six inputs of the rating attached to every item.

    Items without profiles get NULL profile terms; items without mentions get a
    NULL mean and 0 for both counts.
    """
    return features_from_terms(items, profiles, mention_terms(mentions, as_of), snapshot, extra_item_columns)


def features_from_terms(
    items: DataFrame, profiles: DataFrame, m: DataFrame, snapshot: str = "first", extra_item_columns: tuple[str, ...] = ()
) -> DataFrame:
    """As ``rating_features``, for ``mention_terms`` that are already counted per item."""
    p = _profile_terms(profiles, snapshot)
    base = items.select(*ITEM_COLUMNS, *extra_item_columns)
    return (
        base.join(p, "uuid", "left")
        .join(m, "uuid", "left")
        .select(
            *ITEM_COLUMNS,
            *extra_item_columns,
            "twitter_reg_date",
            "followers",
            "statuses_since_reg",
            "avg_twits_sentiment",
            F.coalesce("total_tweets", F.lit(0)).cast("bigint").alias("total_tweets"),
            F.coalesce("total_tweets_7days", F.lit(0)).cast("bigint").alias("total_tweets_7days"),
            F.col("total_tweets").isNotNull().alias("_has_mentions"),
            F.coalesce("_has_profile", F.lit(False)).alias("_has_profile"),
        )
    )


def rating_expr(
    as_of=AS_OF,
    weights: Weights = DEFAULT_WEIGHTS,
    sentiment: Column | None = None,
    mentions: Column | None = None,
) -> Column:
    """The five-term rating over ``rating_features`` columns, in double arithmetic."""
    age = days_between(as_of, "twitter_reg_date")
    d = F.when(age == 0, F.lit(1)).otherwise(age)
    sentiment = F.col("avg_twits_sentiment") if sentiment is None else sentiment
    mentions = F.col("total_tweets") if mentions is None else mentions
    return (
        F.col("followers") * weights.followers / d
        + F.col("statuses_since_reg") * weights.statuses / d
        + sentiment * weights.sentiment
        + mentions * weights.mentions / d
        + F.col("total_tweets_7days") * weights.mentions_recent
    )


def rate_items(
    items: DataFrame,
    profiles: DataFrame,
    mentions: DataFrame,
    as_of=AS_OF,
    weights: Weights = DEFAULT_WEIGHTS,
    snapshot: str = "first",
    missing_sentiment: float | None = None,
    extra_item_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One rating per item: ``uuid, item_name, twitter, project_url, rating``.

    The rating is NULL when the item has no profile or no mention (or any
    term is NULL). ``missing_sentiment`` scores items without scored mentions
    with that sentiment instead; ``snapshot='latest'`` takes all profile terms
    from the newest snapshot instead of summing status counts over reruns.
    """
    f = rating_features(items, profiles, mentions, as_of, snapshot, extra_item_columns)
    return f.select(
        *ITEM_COLUMNS,
        *extra_item_columns,
        rating_from_features(as_of, weights, missing_sentiment).alias("rating"),
    )


def rating_from_features(
    as_of=AS_OF, weights: Weights = DEFAULT_WEIGHTS, missing_sentiment: float | None = None
) -> Column:
    """The rating over a ``rating_features`` row, with the missing-mention rule applied."""
    if missing_sentiment is not None:
        sent = F.coalesce("avg_twits_sentiment", F.lit(float(missing_sentiment)))
        n = F.col("total_tweets")
    else:
        sent = F.col("avg_twits_sentiment")
        n = F.when(F.col("_has_mentions"), F.col("total_tweets"))
    return rating_expr(as_of, weights, sentiment=sent, mentions=n)


def top_rated_items(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest non-NULL ratings (ties by uuid), ranked from 1.

    The limit is planned as a top-n, so only ``k`` rows per task are merged; the
    final window ranks at most ``k`` rows.
    """
    top = (
        ratings.where(F.col("rating").isNotNull())
        .orderBy(F.col("rating").desc(), F.col("uuid").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("rating").desc(), F.col("uuid").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "uuid", "item_name", "twitter", "rating"
    )


def item_coverage_report(
    items: DataFrame, profiles: DataFrame, mentions: DataFrame, as_of=AS_OF
) -> DataFrame:
    """Per item type: how many items can be rated, and why the others cannot."""
    f = rating_features(items, profiles, mentions, as_of, extra_item_columns=("item_type",))
    flags = f.withColumn("rating", rating_from_features(as_of))
    is_rated = F.col("rating").isNotNull()
    return flags.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("twitter").isNull() | (F.col("twitter") == "")).alias("no_handle"),
        F.count_if(F.col("_has_profile")).alias("with_profile"),
        F.count_if(F.col("_has_mentions")).alias("with_mentions"),
        F.count_if(is_rated).alias("rated"),
        F.count_if(is_rated & (F.col("twitter_reg_date") == sentinel_date())).alias("sentinel_dates"),
    )


def ratings_by_item_type(ratings: DataFrame) -> DataFrame:
    """Rating distribution per item type over non-NULL ratings."""
    return ratings.groupBy("item_type").agg(
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


# ---------------------------------------------------------------- the same questions in SQL (DuckDB), checked by the tests

# Profile and mention terms by window ranking and plain aggregates: an
# independent formulation of the first-snapshot rule and the counts.
_FEATURES_SQL = """
WITH pr AS (
  SELECT uuid, twitter_reg_date, twitter_followers_count,
         row_number() OVER (PARTITION BY uuid ORDER BY run_id ASC,
              twitter_followers_count DESC NULLS LAST, twitter_reg_date DESC NULLS LAST) AS rn
  FROM profiles
), p AS (
  SELECT pr.uuid, pr.twitter_reg_date, pr.twitter_followers_count AS followers, s.statuses_since_reg
  FROM pr JOIN (SELECT uuid, CAST(SUM(twitter_statuses_count) AS BIGINT) AS statuses_since_reg
                FROM profiles GROUP BY uuid) s ON s.uuid = pr.uuid
  WHERE pr.rn = 1
), m AS (
  SELECT uuid, AVG(twit_sentiment) AS avg_twits_sentiment, COUNT(*) AS total_tweets,
         COUNT(*) FILTER (WHERE twit_creation_date IS NOT NULL
                          AND DATE '2024-01-30' - twit_creation_date < 7) AS total_tweets_7days
  FROM mentions GROUP BY uuid
), f AS (
  SELECT i.uuid, i.item_name, i.twitter, i.project_url, i.item_type,
         p.twitter_reg_date, p.followers, p.statuses_since_reg,
         m.avg_twits_sentiment, m.total_tweets AS n, m.total_tweets_7days AS n7,
         CASE WHEN DATE '2024-01-30' - p.twitter_reg_date = 0 THEN 1
              ELSE DATE '2024-01-30' - p.twitter_reg_date END AS d
  FROM nft_items i LEFT JOIN p ON p.uuid = i.uuid LEFT JOIN m ON m.uuid = i.uuid
)
"""

RATE_ITEMS_SQL = _FEATURES_SQL + """
SELECT uuid, item_name, twitter, project_url,
       followers * 0.2e0 / d + statuses_since_reg * 0.2e0 / d + avg_twits_sentiment * 0.3e0
       + n * 0.1e0 / d + n7 * 0.2e0 AS rating
FROM f
"""

RATING_FEATURES_SQL = _FEATURES_SQL + """
SELECT uuid, item_name, twitter, project_url, twitter_reg_date, followers, statuses_since_reg,
       avg_twits_sentiment, COALESCE(n, 0) AS total_tweets, COALESCE(n7, 0) AS total_tweets_7days
FROM f
"""

RATE_ITEMS_MISSING_SENTIMENT_ZERO_SQL = _FEATURES_SQL + """
SELECT uuid, item_name, twitter, project_url,
       followers * 0.2e0 / d + statuses_since_reg * 0.2e0 / d
       + COALESCE(avg_twits_sentiment, 0.0) * 0.3e0
       + COALESCE(n, 0) * 0.1e0 / d + COALESCE(n7, 0) * 0.2e0 AS rating
FROM f
"""

RATE_ITEMS_LATEST_SNAPSHOT_SQL = """
WITH pr AS (
  SELECT uuid, twitter_reg_date, twitter_followers_count, twitter_statuses_count,
         row_number() OVER (PARTITION BY uuid ORDER BY run_id DESC,
              twitter_followers_count DESC NULLS LAST, twitter_statuses_count DESC NULLS LAST,
              twitter_reg_date DESC NULLS LAST) AS rn
  FROM profiles
), m AS (
  SELECT uuid, AVG(twit_sentiment) AS s, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE twit_creation_date IS NOT NULL
                          AND DATE '2024-01-30' - twit_creation_date < 7) AS n7
  FROM mentions GROUP BY uuid
), f AS (
  SELECT i.uuid, i.item_name, i.twitter, i.project_url,
         pr.twitter_followers_count AS followers, pr.twitter_statuses_count AS statuses, m.s, m.n, m.n7,
         CASE WHEN DATE '2024-01-30' - pr.twitter_reg_date = 0 THEN 1
              ELSE DATE '2024-01-30' - pr.twitter_reg_date END AS d
  FROM nft_items i LEFT JOIN pr ON pr.uuid = i.uuid AND pr.rn = 1 LEFT JOIN m ON m.uuid = i.uuid
)
SELECT uuid, item_name, twitter, project_url,
       followers * 0.2e0 / d + statuses * 0.2e0 / d + s * 0.3e0 + n * 0.1e0 / d + n7 * 0.2e0 AS rating
FROM f
"""

MENTIONS_LIMIT_SQL = """
SELECT * FROM mentions
ORDER BY post_id ASC NULLS FIRST, uuid ASC NULLS FIRST, twitter_user_id ASC NULLS FIRST,
         twit_creation_date ASC NULLS FIRST, twit_sentiment ASC NULLS FIRST, twit_text ASC NULLS FIRST
LIMIT 1000
"""

RATE_ITEMS_CAPPED_MENTIONS_SQL = RATE_ITEMS_SQL.replace(
    "FROM mentions GROUP BY uuid", "FROM (" + MENTIONS_LIMIT_SQL + ") capped GROUP BY uuid"
)

PROFILE_FIRST_SQL = """
SELECT uuid, twitter_reg_date, twitter_followers_count FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY run_id ASC,
            twitter_followers_count DESC NULLS LAST, twitter_reg_date DESC NULLS LAST) AS rn
  FROM profiles) WHERE rn = 1
"""

STATUSES_SUM_SQL = """
SELECT uuid, CAST(SUM(twitter_statuses_count) AS BIGINT) AS statuses_since_reg
FROM profiles GROUP BY uuid
"""

SENTIMENT_AVG_SQL = "SELECT uuid, AVG(twit_sentiment) AS avg_twits_sentiment FROM mentions GROUP BY uuid"

MENTION_COUNT_SQL = "SELECT uuid, COUNT(*) AS total_tweets FROM mentions GROUP BY uuid"

MENTION_COUNT_RECENT_SQL = """
SELECT uuid, COUNT(*) FILTER (WHERE twit_creation_date IS NOT NULL
                              AND DATE '2024-01-30' - twit_creation_date < 7) AS total_tweets_7days
FROM mentions GROUP BY uuid
"""

TOP_RATED_ITEMS_SQL = """
WITH r AS (""" + RATE_ITEMS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY rating DESC, uuid ASC) AS INTEGER) AS rank,
       uuid, item_name, twitter, rating
FROM r WHERE rating IS NOT NULL
ORDER BY rating DESC, uuid ASC LIMIT 100
"""

RATINGS_BY_ITEM_TYPE_SQL = """
WITH r AS (""" + RATE_ITEMS_SQL + """)
SELECT i.item_type, COUNT(r.rating) AS rated, AVG(r.rating) AS avg_rating,
       MIN(r.rating) AS min_rating, MAX(r.rating) AS max_rating
FROM r JOIN nft_items i ON i.uuid = r.uuid GROUP BY i.item_type
"""

ITEM_COVERAGE_REPORT_SQL = """
WITH r AS (""" + RATE_ITEMS_SQL + """), fp AS (""" + PROFILE_FIRST_SQL + """)
SELECT i.item_type, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE i.twitter IS NULL OR i.twitter = '') AS no_handle,
       COUNT(*) FILTER (WHERE i.uuid IN (SELECT uuid FROM profiles)) AS with_profile,
       COUNT(*) FILTER (WHERE i.uuid IN (SELECT uuid FROM mentions)) AS with_mentions,
       COUNT(*) FILTER (WHERE r.rating IS NOT NULL) AS rated,
       COUNT(*) FILTER (WHERE r.rating IS NOT NULL AND fp.twitter_reg_date = DATE '0001-01-01') AS sentinel_dates
FROM nft_items i JOIN r ON r.uuid = i.uuid LEFT JOIN fp ON fp.uuid = i.uuid
GROUP BY i.item_type
"""
