"""Projects, sales, rating history and item signals against plain Python."""

import datetime
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from traction.operators import influence, signals
from traction.plans import queries


@pytest.fixture(params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def rows(spark, base, name):
    return queries.load(spark, base, name).collect()


def test_resolve_projects(spark, base):
    items = rows(spark, base, "nft_items")
    project = {r.uuid: {r.uuid} for r in items}
    holder = {}
    for r in items:
        handle = re.split("[?/#]", r.twitter or "")[0].lower()
        for key in enumerate([handle, (r.item_token or "").lower(), r.discord, r.project_url]):
            if key[1]:
                one, other = project[r.uuid], project[holder.setdefault(key, r.uuid)]
                if one is not other:
                    one |= other
                    for uuid in other:
                        project[uuid] = one
    types = {r.uuid: r.item_type for r in items}
    want = set()
    for r in items:
        members = project[r.uuid]
        kinds = {types[u] for u in members}
        want.add((r.uuid, min(members), len(members), "1" in kinds, "2" in kinds))
    got = [tuple(r) for r in queries.resolve_projects(spark, base).collect()]
    assert len(got) == len(items) and set(got) == want


def test_signals_leave_other_columns_as_they_are(spark, base):
    items = queries.load(spark, base, "nft_items")
    counts = items.select("uuid", F.lit(3).cast("bigint").alias("n"))
    filled = signals.fill_item_signals(items, queries.load(spark, base, "accounts"), counts, counts, counts)
    assert filled.columns == items.columns
    computed = ("twitter_user_id", "new_twits", "twitter_popular_followers", "twitter_mentions", "additional_functionality")
    assert sorted(map(str, filled.drop(*computed).collect())) == sorted(map(str, items.drop(*computed).collect()))


def test_authors_without_a_landed_account_can_be_influential(spark):
    """Made-up posts: everyone names an author who is only known from their own posts."""
    posts = spark.createDataFrame([(i, i, "hear @Sage") for i in range(1, 6)] + [(9, 99, "good")], "post_id long, user_id long, text string")
    accounts = queries.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "accounts").where("false")
    authors = spark.createDataFrame([(99, "sage", datetime.datetime(2024, 1, 1))], "user_id long, screen_name string, fetched_at timestamp")
    assert influence.mention_edges(posts, accounts).count() == 0
    edges = influence.mention_edges(posts, accounts, authors)
    assert {(r.src, r.dst) for r in edges.collect()} == {(i, 99) for i in range(1, 6)}
    top = influence.pagerank(edges).orderBy(F.desc("rank")).first()
    assert top.id == 99
