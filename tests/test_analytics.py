"""Approximate summaries, the sentiment model and influence ranking."""

import math

import pytest
from pyspark.sql import functions as F

from traction.operators import influence, posts as post_ops
from traction.plans import queries


def test_sentiment_model_quality(spark, sf001):
    preds = queries.sentiment_model_fit(spark, sf001)
    statuses = queries.load(spark, sf001, "statuses")
    assert preds.count() == statuses.select("post_id").distinct().count()
    joined = statuses.where("status_sentiment IS NOT NULL").join(preds, "post_id")
    mean_label = queries.load(spark, sf001, "mentions").agg(F.avg("twit_sentiment")).first()[0]
    row = joined.agg(
        F.avg(F.abs(F.col("predicted") - F.col("status_sentiment"))).alias("mae"),
        F.avg(F.abs(F.lit(mean_label) - F.col("status_sentiment"))).alias("base"),
        F.min("predicted").alias("lo"),
        F.max("predicted").alias("hi"),
    ).first()
    assert row.mae <= 0.25
    assert row.mae <= 0.7 * row.base
    assert -1.0 <= row.lo and row.hi <= 1.0
    again = sorted(map(tuple, queries.sentiment_model_fit(spark, sf001).collect()))
    assert sorted(map(tuple, preds.collect())) == again


def brute_pagerank(edges, damping=0.85, iterations=10):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    n = len(nodes)
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0) + w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(iterations):
        inflow = {v: 0.0 for v in nodes}
        for s, d, w in edges:
            inflow[d] += rank[s] * w / out[s]
        dangling = sum(rank[v] for v in nodes if v not in out)
        rank = {v: (1 - damping) / n + damping * (inflow[v] + dangling / n) for v in nodes}
    return rank


def test_pagerank_matches_brute_force(spark):
    # A made-up graph for the test: a cycle, a hub, and a node naming no one.
    edges = [(1, 2, 1), (2, 3, 2), (3, 1, 1), (4, 1, 3), (4, 2, 1), (5, 4, 1), (2, 6, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.id: r.rank for r in influence.pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0)


def test_influence_rank_orders_accounts(spark, sf0001):
    ranked = queries.influence_rank(spark, sf0001).collect()
    ids = {r.id for r in queries.load(spark, sf0001, "accounts").select("id").collect()}
    assert ids <= {r.id for r in ranked}
    scores = [r.rank for r in ranked]
    assert scores == sorted(scores, reverse=True)
    assert sum(scores) == pytest.approx(1.0)


def test_influencer_mentions_counts_posts_by_top_accounts(spark, sf0001):
    import re

    got = {r.uuid: r.influencer_posts for r in queries.influencer_mentions(spark, sf0001).collect()}
    items = queries.load(spark, sf0001, "nft_items").collect()
    assert set(got) == {r.uuid for r in items}
    ranked = queries.influence_rank(spark, sf0001).collect()
    leaders = {r.id for r in ranked[:100]}
    posts = post_ops.latest_posts(queries.load(spark, sf0001, "posts")).collect()
    for item in items:
        handle = (item.twitter or "").lower()
        want = 0
        if handle:
            want = len({
                p.post_id for p in posts
                if p.user_id in leaders and handle in set(re.findall(r"[a-z0-9_]+", p.text.lower()))
            })
        assert got[item.uuid] == want, item.uuid
