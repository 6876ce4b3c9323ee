"""The scheduled jobs: discovery, enrichment, collection, scoring and delivery.

Each job reads DataFrames, writes to a ``Warehouse`` and returns what it
wrote. Where one computed frame feeds several sinks (accepted rows, rejects,
the returned result), it is stored in the shared checkpoint folder
first, so the input is parsed once and a lost executor starts again from the
stored rows, not from the raw pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.functions.dates import to_date
from traction.operators import accounts as acc_ops
from traction.operators import assets as asset_ops
from traction.operators import items as item_ops
from traction.operators import listings as listing_ops
from traction.operators import posts as post_ops
from traction.operators import scoring
from traction.operators.common import first_failing, stored
from traction.operators.sentiment import load_lexicon
from traction.sources import serving
from traction.sources.warehouse import Warehouse, validate, write_rejects
from traction.streaming import messages

LISTING_RESULT_COLUMNS = (
    "uuid", "page_id", "pos", "item_name", "item_type", "description", "twitter", "project_url", "discord",
)
ASSET_RESULT_COLUMNS = (
    "uuid", "page_id", "pos", "item_name", "item_type", "item_token", "description", "twitter",
    "project_url", "project_reg_date",
)


def _unstored(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Items whose key no earlier run has stored; keys depend on the source, not on the run."""
    return _stage(items.join(warehouse.table("nft_items").select("uuid"), "uuid", "left_anti").select(*items.columns))


def _stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    return stored(df, "stage")


# ---------------------------------------------------------------- discovery


def discover_listing_items(
    warehouse: Warehouse,
    listing_pages: DataFrame,
    carry_links: bool = False,
    clean_handles: bool = False,
    only_new: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse captured pages into type-1 items, key them, validate and append them.

    Returns ``(accepted, rejected)``; rejected rows carry a ``reason``
    ('missing item_name' for a row without a name). ``only_new`` leaves out items
    that are already stored.
    """
    rows = listing_ops.listing_items(
        listing_ops.listing_extract(listing_pages), carry_links=carry_links, clean_handles=clean_handles
    )
    keyed = item_ops.assign_item_ids(rows, item_ops.LISTING_SOURCE)
    checked = _stage(validate(keyed, "nft_items"))
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    warehouse.create_if_missing("nft_items")
    if only_new:
        accepted = _unstored(warehouse, accepted)
    warehouse.append("nft_items", accepted)
    write_rejects(rejected, warehouse.path("listing_rejects"))
    return accepted.select(*LISTING_RESULT_COLUMNS), rejected


def discover_asset_items(
    warehouse: Warehouse,
    asset_pages: DataFrame,
    quota: int | None = None,
    max_age_days: int | None = None,
    as_of=scoring.AS_OF,
    only_new: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse landed responses into filtered, keyed type-2 items and append them.

    ``quota`` applies the per-crawl page quota; ``max_age_days`` the young-
    contract filter; ``only_new`` leaves out items that are already stored. Returns ``(accepted, rejected)``; unusable bodies are
    rejected as pages with reason 'unparseable body' (or 'missing assets array').
    """
    parsed = _stage(
        asset_ops.parse_bodies(asset_pages).select(
            "page_id", "crawl_id", "page_no", "parse_error", F.col("j.assets").alias("assets")
        )
    )
    rejected = parsed.where(F.col("parse_error").isNotNull()).select(
        "page_id", "crawl_id", "page_no", F.col("parse_error").alias("reason")
    )
    exploded = asset_ops.asset_extract(parsed.withColumn("j", F.struct("assets")))
    passing = asset_ops.asset_filter(asset_ops.asset_flatten(exploded))
    if max_age_days is not None:
        passing = asset_ops.asset_age_filter(passing, as_of, max_age_days)
    if quota is not None:
        passing = asset_ops.asset_page_quota(parsed, passing, quota).drop("crawl_id", "page_no")
    keyed = item_ops.assign_item_ids(asset_ops.asset_items(passing), item_ops.ASSET_SOURCE)
    checked = validate(keyed, "nft_items")
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason")
    warehouse.create_if_missing("nft_items")
    if only_new:
        accepted = _unstored(warehouse, accepted)
    warehouse.append("nft_items", accepted)
    write_rejects(rejected, warehouse.path("asset_rejects"))
    return accepted.select(*ASSET_RESULT_COLUMNS), rejected


# ---------------------------------------------------------------- enrichment


def enrich_item_profiles(
    warehouse: Warehouse,
    items: DataFrame,
    accounts: DataFrame,
    run_id: int,
    as_of=scoring.AS_OF,
    reg_from: str = "status",
) -> tuple[DataFrame, DataFrame]:
    """Look every item's handle up, date the account and append one snapshot per found item.

    Returns ``(profiles, failed)``. Rerunning with the same ``run_id`` appends
    the same rows again; nothing is deduplicated.
    """
    looked = _stage(acc_ops.lookup_handles(items, accounts))
    profiles, failed = acc_ops.enriched_profiles(looked, to_date(as_of), run_id, reg_from)
    warehouse.create_if_missing("profiles")
    warehouse.append_validated("profiles", profiles, key="uuid")
    write_rejects(failed, warehouse.path("failed_lookups"))
    return profiles, failed


def land_posts(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Merge raw posts into the deduplicated ``posts_landed`` table; quarantine unreadable dates.

    One row per post_id (the preferred copy: newest fetch, then greater text,
    then greater creation text); rerunning over the same input leaves both
    tables unchanged. Posts whose preferred copy has no readable creation
    time are in ``posts_quarantine`` with their raw ``created_at``, and leave it
    when a readable copy lands.
    """
    parsed = post_ops.with_creation_time(
        posts.select("post_id", "user_id", "text", "created_at", "lang", "fetched_at")
    )
    landed = warehouse.merge_latest("posts_landed", parsed, ["post_id"], post_ops.POST_COPY_ORDER, few_copies=True)
    unreadable = landed.where(F.col("created_ts").isNull())
    warehouse.replace("posts_quarantine", unreadable.withColumn("reason", post_ops.quarantine_reason(F.col("created_at"))))
    return landed


def accounts_current_upsert(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Upsert the newest snapshot per account id into ``accounts_current``."""
    batch = acc_ops.current_accounts(accounts)
    return warehouse.merge_latest("accounts_current", batch, ["id"], acc_ops.CURRENT_ACCOUNT_ORDER)


def collect_item_statuses(
    warehouse: Warehouse,
    items: DataFrame,
    profiles: DataFrame,
    landed_posts: DataFrame,
    opinion_words: DataFrame,
    per_account: int = 20,
    item_accounts: DataFrame | None = None,
) -> DataFrame:
    """Each item account's newest posts, dated and scored, appended to ``statuses``.

    ``item_accounts`` may pass precomputed (item, account, handle) triples.
    """
    accs = item_accounts if item_accounts is not None else post_ops.item_accounts(items, profiles)
    scored = post_ops.enrich_timelines(accs, landed_posts, per_account, load_lexicon(opinion_words))
    rows = scored.select(
        "uuid", "twitter_user_id", "twitter_status", "status_creation_date",
        F.col("sentiment").alias("status_sentiment"), "post_id",
    )
    warehouse.create_if_missing("statuses")
    warehouse.append_validated("statuses", rows)
    return rows


def collect_item_mentions(
    warehouse: Warehouse,
    items: DataFrame,
    profiles: DataFrame,
    landed_posts: DataFrame,
    opinion_words: DataFrame,
    per_query: int = 15,
    item_accounts: DataFrame | None = None,
) -> DataFrame:
    """Posts naming each item's handle, dated and scored, appended to ``mentions``.

    ``item_accounts`` may pass precomputed (item, account, handle) triples.
    """
    accs = item_accounts if item_accounts is not None else _stage(post_ops.item_accounts(items, profiles))
    scored = post_ops.search_mentions(accs, landed_posts, per_query, load_lexicon(opinion_words))
    rows = scored.select(
        "uuid", "twitter_user_id", "twit_text", "twit_creation_date",
        F.col("sentiment").alias("twit_sentiment"), "post_id",
    )
    warehouse.create_if_missing("mentions")
    warehouse.append_validated("mentions", rows)
    return rows


# ---------------------------------------------------------------- the whole run


@dataclass
class RunInputs:
    """Landed inputs of one scheduled run."""

    listing_pages: DataFrame
    asset_pages: DataFrame
    accounts: DataFrame
    posts: DataFrame
    opinion_words: DataFrame


def rating_run(
    spark: SparkSession,
    warehouse: Warehouse,
    inputs: RunInputs,
    run_id: int,
    as_of=scoring.AS_OF,
    message_path: str | None = None,
) -> DataFrame:
    """Discover, enrich, collect, score and deliver, in the order of the schedule.

    The warehouse must already hold the history of earlier runs (or be
    empty). Returns the ratings delivered to the serving table.
    """
    as_of = to_date(as_of)
    warehouse.init()
    discover_listing_items(warehouse, inputs.listing_pages, only_new=True)
    discover_asset_items(warehouse, inputs.asset_pages, only_new=True)
    # Like every scheduled run, enrichment covers all stored items, old ones included.
    items = warehouse.table("nft_items")
    enrich_item_profiles(warehouse, items, inputs.accounts, run_id, as_of)
    landed = land_posts(warehouse, inputs.posts)
    profiles = warehouse.table("profiles")
    accs = _stage(post_ops.item_accounts(items, profiles))
    collect_item_statuses(warehouse, items, profiles, landed, inputs.opinion_words, item_accounts=accs)
    collect_item_mentions(warehouse, items, profiles, landed, inputs.opinion_words, item_accounts=accs)
    ratings = scoring.rate_items(
        warehouse.table("nft_items"), warehouse.table("profiles"), warehouse.table("mentions"), as_of
    ).withColumnRenamed("project_url", "url")
    ratings = _stage(ratings)
    if message_path:  # then only what travels as a message is served
        messages.publish_ratings(ratings, message_path, rejects_path=warehouse.path("message_rejects"))
        ratings = ratings.where(first_failing(messages.message_checks()).isNull())
    serving.ratings_sink(spark, ratings, warehouse.path("ratings"), warehouse.path("ratings_rejects"))
    return spark.read.schema(serving.RATINGS).parquet(warehouse.path("ratings"))


def run_counts(warehouse: Warehouse, message_path: str) -> DataFrame:
    """``stage, appended, rejected``: the rows that runs wrote to this warehouse, in the order of the stages.

    History attached to the warehouse does not count, so in a new warehouse
    folder these are the rows of its only run.
    """
    def stored(path: str) -> DataFrame:
        return warehouse.spark.read.parquet(path)

    items = stored(warehouse.path("nft_items"))
    stages = [
        ("listing_items", items.where("item_type = '1'"), "listing_rejects"),
        ("asset_items", items.where("item_type = '2'"), "asset_rejects"),
        ("profiles", stored(warehouse.path("profiles")), "failed_lookups"),
        ("statuses", stored(warehouse.path("statuses")), "statuses_rejects"),
        ("mentions", stored(warehouse.path("mentions")), "mentions_rejects"),
        ("messages", stored(message_path), "message_rejects"),
        ("ratings", stored(warehouse.path("ratings")), "ratings_rejects"),
    ]
    # One row per stage without counts, so that stages without rows are listed too.
    rows = warehouse.spark.createDataFrame([(k, s[0], 0, 0) for k, s in enumerate(stages)], "nth int, stage string, a int, r int")
    for k, (stage, appended, rejects) in enumerate(stages):
        for table, a, r in ((appended, 1, 0), (stored(warehouse.path(rejects)), 0, 1)):
            rows = rows.union(table.select(F.lit(k), F.lit(stage), F.lit(a), F.lit(r)))
    counts = rows.groupBy("nth", "stage").agg(F.sum("a").alias("appended"), F.sum("r").alias("rejected"))
    return counts.orderBy("nth").drop("nth")
