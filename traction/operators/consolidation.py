"""One record per project: evidence of reruns and of marketplace assets under one key, each piece once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.operators.common import join_dimension, latest_by_key
from traction.operators.scoring import AS_OF, rate_items

# Key of a piece of evidence, and the order whose greatest row is kept (NULL lowest).
EVIDENCE = {
    "profiles": (("uuid", "twitter_user_id", "run_id"), ("twitter_followers_count", "twitter_statuses_count", "twitter_reg_date")),
    "mentions": (("uuid", "post_id"), ("twit_creation_date", "twit_sentiment")),
    "statuses": (("uuid", "post_id"), ("status_creation_date", "status_sentiment")),
}


def consolidated(evidence: DataFrame, projects: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` with their item's project as ``uuid``, each piece of evidence once.

    ``projects`` holds ``uuid`` and ``project_id``; rows of other items are left out.
    """
    keys, order = EVIDENCE[table]
    moved = join_dimension(evidence, projects.select("uuid", "project_id"), "uuid", keys[-1])
    rows = moved.withColumn("uuid", F.col("project_id")).select(*evidence.columns)
    # What the order leaves open, the other columns decide, so that repeating the job changes nothing.
    rest = [c for c in evidence.columns if c not in keys + order]
    return latest_by_key(rows, keys, [*order, *rest]).select(*evidence.columns)


def project_report(
    items: DataFrame, projects: DataFrame, profiles: DataFrame, mentions: DataFrame, statuses: DataFrame, as_of=AS_OF
) -> DataFrame:
    """Per project: name, handle and site of its first item, its items and consolidated evidence, and one rating."""
    first = items.join(projects.select(F.col("project_id").alias("uuid")).distinct(), "uuid", "left_semi")
    rated = rate_items(first, profiles, mentions, as_of, snapshot="latest")
    counts = {"items": projects.select(F.col("project_id").alias("uuid")), "profiles": profiles, "mentions": mentions, "statuses": statuses}
    for name, rows in counts.items():
        rated = rated.join(rows.groupBy("uuid").agg(F.count("*").alias(name)), "uuid", "left")
    return rated.select(
        F.col("uuid").alias("project_id"), "item_name", "twitter", "project_url",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counts], "rating",
    )
