"""Handle owners, bursts, followers and shared audiences against plain Python."""

import datetime
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from traction.operators import bursts, followers
from traction.operators.posts import latest_posts
from traction.plans import queries


@pytest.fixture(params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def rows(spark, base, name):
    return queries.load(spark, base, name).collect()


def dated_posts(spark, base):
    return latest_posts(queries.load(spark, base, "posts")).where("created_ts IS NOT NULL").collect()


def tokens(text):
    return set(re.findall("[a-z0-9_]+", (text or "").lower()))


def plain_bursts(named, pause, least):
    found = set()
    for handle, posts in named.items():
        run = []
        for post in [*sorted(posts), None]:
            if post is None or run and post[0] - run[-1][0] > pause:
                if len({author for _, author in run}) >= least:
                    found.add((handle, run[0][0], run[-1][0], len(run), len({author for _, author in run})))
                run = []
            run.append(post)
    return found


def test_mention_bursts(spark, base):
    handles = {r.twitter.lower() for r in rows(spark, base, "nft_items") if r.twitter is not None}
    named = defaultdict(list)
    for p in dated_posts(spark, base):
        for handle in tokens(p.text) & handles:
            named[handle].append((p.created_ts, p.user_id))
    want = plain_bursts(named, datetime.timedelta(hours=3), 3)
    got = [tuple(r) for r in queries.mention_bursts(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_pause_of_exactly_three_hours_does_not_end_a_burst(spark):
    at = lambda s: datetime.datetime(2024, 1, 1, 23, 30) + datetime.timedelta(seconds=s)
    times = [0, 3 * 3600, 6 * 3600, 9 * 3600 + 1, 9 * 3600 + 2, 12 * 3600]
    posts = spark.createDataFrame([(i, i % 4, "about @One", at(s)) for i, s in enumerate(times)], "post_id long, user_id long, text string, created_ts timestamp")
    items = spark.createDataFrame([("ONE",), (None,)], "twitter string")
    got = {tuple(r) for r in bursts.mention_bursts(posts, items).collect()}
    assert got == {("one", at(0), at(6 * 3600), 3, 3), ("one", at(times[3]), at(times[5]), 3, 3)}


def test_follower_changes(spark, base):
    listings = defaultdict(lambda: defaultdict(set))
    for r in rows(spark, base, "followers"):
        listings[r.account_id][r.fetched_at].add(r.follower_id)
    want = set()
    for account, times in listings.items():
        for before, at in zip(sorted(times), sorted(times)[1:], strict=False):
            now, then = times[at], times[before]
            want.add((account, at, before, len(now), len(now - then), len(then - now)))
    got = [tuple(r) for r in queries.follower_changes(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want and want


def plain_audience(sets, percent=10):
    found = set()
    for a, b in combinations(sorted(sets), 2):
        shared, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared and shared * 100 >= either * percent:
            found.add((a, b, shared, round(shared / either, 12)))
    return found


def current_sets(listed):
    newest = {}
    for r in listed:
        newest[r.account_id] = max(r.fetched_at, newest.get(r.account_id, r.fetched_at))
    sets = defaultdict(set)
    for r in listed:
        if r.fetched_at == newest[r.account_id] and r.follower_id != r.account_id:
            sets[r.account_id].add(r.follower_id)
    return sets


def test_followers_of_everyone_hide_no_pair(spark):
    """A few made-up accounts follow every project; pairs at exactly a tenth are found too."""
    sets = {a: set(range(100 * a, 100 * a + 5 * a)) | {1, 2, 3} for a in range(10, 40)}
    sets[50], sets[51] = set(range(9000, 9055)), set(range(9045, 9100))  # 10 of 100
    sets[52] = set(range(9046, 9147))  # 9 of 147 with the first
    at = datetime.datetime(2024, 1, 1)
    listed = spark.createDataFrame([(a, f, at) for a, s in sets.items() for f in s], "account_id long, follower_id long, fetched_at timestamp")
    items = spark.createDataFrame([(str(a), f"h{a}") for a in sets], "uuid string, twitter string")
    accounts = spark.createDataFrame(
        [(a, f"H{a}", 1, 1, 1, 1, None, (None, None), at) for a in sets],
        "id long, screen_name string, followers_count long, friends_count long, favourites_count long, statuses_count long,"
        " created_at string, status struct<created_at string, text string>, fetched_at timestamp",
    )
    got = followers.shared_audience(items, accounts, listed).withColumn("similarity", F.round("similarity", 12))
    assert {tuple(r) for r in got.collect()} == plain_audience(sets)
    assert any(r[:3] == (50, 51, 10) for r in plain_audience(sets))
