"""Worked rating cases and plan checks."""

import datetime

import pytest

from traction.operators import scoring
from traction.plans import queries

D = datetime.date

ITEMS = "uuid string, item_name string, item_type string, twitter string, project_url string"
PROFILES = (
    "uuid string, twitter_user_id string, twitter_followers_count bigint, twitter_statuses_count bigint, "
    "twitter_reg_date date, run_id bigint"
)
MENTIONS = "uuid string, twitter_user_id string, twit_text string, twit_creation_date date, twit_sentiment double, post_id bigint"

# Made-up items, snapshots and mentions worked by hand from the formula.
CASES = {
    "edge_of_window": (D(2024, 1, 20), [(1000, 50, 1)], [(D(2024, 1, 30), 0.5), (D(2024, 1, 24), 0.25), (D(2024, 1, 23), -0.25), (D(2024, 1, 10), 0.5)], 21.515),
    "age_zero": (D(2024, 1, 30), [(10, 5, 1)], [(D(2024, 1, 30), 0.0)], 3.3),
    "sentinel": (D(1, 1, 1), [(1000, 50, 1)], [(D(2024, 1, 1), 1.0)], 0.300284336),
    "future": (D(2024, 1, 31), [(10, 5, 1)], [(D(2024, 2, 5), -1.0)], -3.2),
    "two_snapshots": (D(2024, 1, 20), [(100, 10, 1), (200, 12, 2)], [(D(2024, 1, 29), 0.5)], 2.8),
    "no_profile": (None, [], [(D(2024, 1, 29), 0.5)], None),
    "no_mentions": (D(2024, 1, 20), [(100, 10, 1)], [], None),
}


def _frames(spark):
    items, profiles, mentions = [], [], []
    post = 0
    for uuid, (reg, snaps, ments, _) in CASES.items():
        items.append((uuid, uuid.title(), "1", "h_" + uuid, f"https://{uuid}.example/"))
        for followers, statuses, run in snaps:
            profiles.append((uuid, "1", followers, statuses, reg, run))
        for day, sentiment in ments:
            post += 1
            mentions.append((uuid, "1", "text", day, sentiment, post))
    return (
        spark.createDataFrame(items, ITEMS),
        spark.createDataFrame(profiles, PROFILES),
        spark.createDataFrame(mentions, MENTIONS),
    )


def test_worked_ratings(spark):
    got = {r.uuid: r.rating for r in scoring.rate_items(*_frames(spark), as_of=D(2024, 1, 30)).collect()}
    for uuid, (_, _, _, want) in CASES.items():
        if want is None:
            assert got[uuid] is None, uuid
        else:
            assert got[uuid] == pytest.approx(want, abs=1e-9), uuid


def test_missing_sentiment_zero_scores_items_without_mentions(spark):
    got = {
        r.uuid: r.rating
        for r in scoring.rate_items(*_frames(spark), as_of=D(2024, 1, 30), missing_sentiment=0.0).collect()
    }
    # 100*0.2/10 + 10*0.2/10 + 0 + 0 + 0
    assert got["no_mentions"] == pytest.approx(2.2)
    assert got["no_profile"] is None


def test_result_does_not_depend_on_partitioning(spark):
    items, profiles, mentions = _frames(spark)
    one = sorted(map(tuple, scoring.rate_items(items, profiles, mentions).collect()), key=str)
    many = sorted(
        map(tuple, scoring.rate_items(items.repartition(5), profiles.repartition(3), mentions.repartition(7)).collect()),
        key=str,
    )
    assert one == many


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_dimension_join_deals_a_hot_key_over_many_parts(spark):
    from traction.operators.common import join_dimension

    rows = spark.range(1000).selectExpr("id", "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 'rare' ELSE 'hot' END AS k")
    names = spark.createDataFrame([("hot", 1), ("unused", 2)], "k string, n int")
    joined = join_dimension(rows, names.hint("shuffle_merge"), "k", "id", "left")
    assert joined.columns == ["k", "id", "n"]
    assert joined.count() == 1000 and joined.where("n = 1").count() == 800
    assert join_dimension(rows, names, "k", "id").count() == 800


def test_spread_only_adds_partitions(spark):
    from traction.operators.common import spread

    one = spark.range(100).coalesce(1)
    assert spread(one, ["id"], min_partitions=4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, ["id"], min_partitions=4).rdd.getNumPartitions() == 6


@pytest.mark.parametrize("name", ["rate_items", "item_coverage_report", "search_mentions"])
def test_job_count_does_not_grow_with_items(spark, sf0001, sf001, name):
    # Adaptive execution adds a job when it turns a join into a broadcast, which depends on timing.
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {key: spark.conf.get(key) for key in fixed}
    for key, value in fixed.items():
        spark.conf.set(key, value)
    tracker = spark.sparkContext.statusTracker()
    counts = []
    for i, base in enumerate((sf0001, sf001)):
        group = f"jobs-{name}-{i}"
        spark.sparkContext.setJobGroup(group, "count jobs")
        getattr(queries, name)(spark, base).write.format("noop").mode("overwrite").save()
        counts.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("", "")
    for key, value in usual.items():
        spark.conf.set(key, value)
    assert counts[0] == counts[1]
