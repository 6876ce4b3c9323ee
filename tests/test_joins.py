"""Joins whose sizes Spark cannot see for itself. All rows are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from traction.operators import common, names, posts
from traction.operators.sentiment import Lexicon, score_texts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def low_threshold(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_repeated_dimension_is_not_broadcast_beyond_the_threshold(spark, low_threshold):
    rows = spark.range(200_000).select((F.col("id") % 7000).alias("key"), F.col("id").alias("n"))
    dimension = spark.range(5000).select(F.col("id").alias("key"))  # 40 kB, and over 1 MB when repeated
    joined = common.join_dimension(rows, dimension, "key", "n")
    assert "BroadcastHashJoin" not in _plan(joined)
    assert joined.count() == rows.where("key < 5000").count()


def test_name_remainders_are_not_broadcast(spark):
    found = names.similar_pairs(spark.createDataFrame([("silentcats",), ("silentbats",), ("goldenowls",)], "name string"))
    assert "BroadcastHashJoin" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("silentbats", "silentcats", 1)]


@pytest.mark.parametrize("words", [1, common.FIELD_WORDS])
def test_join_few_finds_every_match(spark, monkeypatch, words):
    monkeypatch.setattr(common, "FIELD_WORDS", words)
    rows = spark.createDataFrame([(k, f"w{k % 300}") for k in range(3000)] + [(3000, None)], "n int, word string")
    dimension = spark.createDataFrame([(f"w{k}",) for k in range(0, 600, 5)] + [(None,)], "word string")
    found = common.join_few(rows, dimension, "word", "n")
    assert sorted(r.n for r in found.collect()) == [k for k in range(3000) if k % 300 % 5 == 0]


def test_posts_are_scored_before_they_meet_the_items(spark):
    landed = spark.createDataFrame(
        [(1, 7, "good @cats"), (2, 7, "bad good bad bad"), (3, 8, "good")], "post_id long, user_id long, text string"
    ).withColumns({"created_ts": F.lit(None).cast("timestamp"), "created_date": F.lit(None).cast("date")})
    accounts = spark.createDataFrame([("a", "7", "cats"), ("b", "7", "Cats")], "uuid string, twitter_user_id string, twitter string")
    lexicon = Lexicon(("good",), ("bad",))
    timeline = posts.enrich_timelines(accounts, landed, lexicon=lexicon)
    assert sorted((r.uuid, r.post_id, r.sentiment) for r in timeline.collect()) == [("a", 1, 1.0), ("a", 2, -0.5), ("b", 1, 1.0), ("b", 2, -0.5)]
    found = posts.search_mentions(accounts, landed, lexicon=lexicon)
    assert sorted((r.uuid, r.post_id, r.sentiment) for r in found.collect()) == [("a", 1, 1.0), ("b", 1, 1.0)]


def test_latest_row_carries_each_column_once(spark):
    """The greatest row wins, NULL lowest, and its text is not copied for the comparison."""
    rows = [(1, 5, "b", "x"), (1, 5, "c", None), (1, None, "z", "y"), (2, None, None, "w"), (2, None, "a", "v")]
    df = spark.createDataFrame(rows, "id int, at int, text string, lang string")
    found = common.latest_by_key(df, ["id"], ["at", "text"])
    assert sorted(map(tuple, found.collect())) == [(1, 5, "c", None), (2, None, "a", "v")]
    combined = re.search(r"functions=\[partial_.*", _plan(found)).group()
    assert len(re.findall(r"\btext#", combined)) == 1


def test_only_repeated_posts_are_combined(spark):
    """Posts with one copy, a NULL key included, pass by the aggregate that compares texts."""
    rows = [(1, 5, "b"), (1, 6, "a"), (2, 5, "c"), (None, 5, "d"), (3, 5, "e"), (3, 5, "f"), (3, None, "g"), (4, None, None)]
    df = spark.createDataFrame(rows, "post_id long, fetched_at int, text string").withColumn("created_at", F.lit("x"))
    found = posts.latest_posts_from(df)
    assert {(r.post_id, r.text) for r in found.collect()} == {(1, "a"), (2, "c"), (None, "d"), (3, "f"), (4, None)}
    assert found.count() == 5
    single = found._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "text#" in single and not re.search(r"Aggregate.*text#", single)


def test_a_text_is_split_once_for_scoring(spark):
    lexicon = Lexicon(("good", "not bad", "to the moon"), ("bad", "rug pull"))
    df = spark.createDataFrame([("Not bad, not  BAD!",), ("to the moon to the",), (None,), ("badly rug-pull",)], "text string")
    scored = score_texts(df, lexicon)
    assert [(r.pos_count, r.neg_count, r.sentiment) for r in scored.collect()] == [(2, 2, 0.0), (1, 0, 1.0), (0, 0, 0.0), (0, 1, -1.0)]
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
