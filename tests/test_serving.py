"""Serving table, rating topic and streams."""

import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pyarrow.parquet as pq

from traction.operators import scoring
from traction.plans import queries
from traction.sources import serving
from traction.streaming import messages
from traction.streaming import posts as post_streams

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def brute_decode(value):
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "invalid_utf8"
    fields = text.split("|")
    if len(fields) != 5:
        return None, "field_count"
    rating = None
    if fields[4] != "":
        if not NUMBER.fullmatch(fields[4]) or not math.isfinite(float(fields[4])):
            return None, "bad_rating"
        rating = float(fields[4])
    return (fields[0], fields[1], fields[2] or None, fields[3], rating), None


def test_consume_and_rejects(spark, odd):
    path = os.path.join(odd, "rating_messages.parquet")
    msgs = {}
    for part, offset, value in duckdb.sql(f"SELECT msg_partition, msg_offset, value FROM '{path}'").fetchall():
        msgs[(part, offset)] = value
    want_ok, want_bad = {}, {}
    for key, value in msgs.items():
        row, reason = brute_decode(value)
        if reason:
            want_bad[key] = reason
        else:
            want_ok[key] = row
    got_ok = {
        (r.msg_partition, r.msg_offset): (r.uuid, r.item_name, r.twitter, r.url, r.rating)
        for r in queries.consume_ratings(spark, odd).collect()
    }
    got_bad = {(r.msg_partition, r.msg_offset): r.reason for r in queries.message_rejects(spark, odd).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_publish_round_trip(spark, odd):
    ratings = scoring.rate_items(*queries.stored_tables(spark, odd)).withColumnRenamed("project_url", "url")
    encoded, rejected = messages.encode_ratings(ratings)
    decoded = messages.decode_messages(encoded)
    assert decoded.where("reason IS NOT NULL").count() == 0
    sent = sorted(map(tuple, decoded.select("uuid", "item_name", "twitter", "url", "rating").collect()), key=str)
    accepted = ratings.join(rejected.select("uuid"), "uuid", "left_anti")
    want = sorted(map(tuple, accepted.select("uuid", "item_name", "twitter", "url", "rating").collect()), key=str)
    assert sent == want
    assert accepted.count() + rejected.count() == ratings.count()


def test_ratings_sink_rounds_and_rejects(spark, tmp_path):
    # Made-up rows for the test: an apostrophe, a too-long name, an overflowing rating.
    rows = [
        ("a", "It's fine", None, "https://x.example/", 2.675),
        ("b", "n" * 256, "h", "https://x.example/", 1.0),
        ("c", "ok", "h", "https://x.example/", 1e8),
        ("d", "ok", "h", None, 1.0),
        ("e", "ok", "h", "https://x.example/", -0.125),
        ("f", "ok", "h", "https://x.example/", None),
    ]
    df = spark.createDataFrame(rows, "uuid string, item_name string, twitter string, url string, rating double")
    rejected = serving.ratings_sink(spark, df, str(tmp_path / "r"), str(tmp_path / "rej"))
    assert {r.uuid: r.reason for r in rejected.collect()} == {
        "b": "item_name too long", "c": "rating out of range", "d": "missing url"
    }
    got = {r.uuid: r for r in spark.read.parquet(str(tmp_path / "r")).collect()}
    assert got["a"].item_name == "It's fine"
    assert got["a"].rating == Decimal("2.68")
    assert got["e"].rating == Decimal("-0.13")
    assert got["f"].rating is None
    assert Decimal(str(2.675)).quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("2.68")


def _split_parquet(src, dst_dir, parts):
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), os.path.join(dst_dir, f"part-{i}.parquet"))


def test_stream_ratings_resumes_without_loss_or_repeats(spark, odd, tmp_path):
    src = os.path.join(odd, "rating_messages.parquet")
    staged = tmp_path / "all"
    _split_parquet(src, str(staged), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, rej, ckpt = (str(tmp_path / d) for d in ("serving", "rejects", "ckpt"))
    for i in range(4):
        os.link(staged / f"part-{i}.parquet", landing / f"part-{i}.parquet")
        stream = messages.read_topic_stream(spark, str(landing), max_files=1)
        for query in messages.stream_ratings_to_table(stream, out, rej, ckpt):
            query.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    accepted, _ = messages.consume_ratings(queries.load(spark, odd, "rating_messages"))
    checked = serving.check_ratings(accepted)
    want = sorted(map(tuple, serving.to_serving_rows(checked, extra=messages.MESSAGE_KEY).collect()), key=str)
    assert got == want
    rejected = {(r.msg_partition, r.msg_offset): r.reason for r in spark.read.parquet(rej).collect()}
    routed = messages.route_messages(messages.distinct_messages(queries.load(spark, odd, "rating_messages")))
    assert rejected == {
        (r.msg_partition, r.msg_offset): r.reason for r in routed.where("reason IS NOT NULL").collect()
    }


def test_stream_post_sentiment_matches_batch(spark, odd, tmp_path):
    from traction.operators import sentiment

    staged = tmp_path / "posts"
    _split_parquet(os.path.join(odd, "posts.parquet"), str(staged), 3)
    lexicon = sentiment.load_lexicon(queries.load(spark, odd, "opinion_words"))
    out, ckpt = str(tmp_path / "scores"), str(tmp_path / "ckpt")
    for _ in range(2):
        stream = post_streams.read_posts_stream(spark, str(staged), max_files=1)
        post_streams.stream_post_sentiment(stream, lexicon, out, ckpt).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    want = sorted(map(tuple, queries.score_sentiment(spark, odd).collect()), key=str)
    assert got == want


def test_messages_reject_separators_and_missing_fields(spark):
    # Made-up ratings for the test: a pipe, a line break, a missing url, a NULL handle.
    rows = [
        ("a", "Pipe | Punks", "h", "https://a.example/", 1.5),
        ("b", "Line\nBreak", "h", "https://b.example/", 1.5),
        ("c", "No Url", "h", None, 1.5),
        ("d", "Fine's", None, "https://d.example/", None),
        ("e", "Ünïcode ✨", "h", "https://e.example/", 1e-4),
    ]
    df = spark.createDataFrame(rows, "uuid string, item_name string, twitter string, url string, rating double")
    encoded, rejected = messages.encode_ratings(df)
    assert {r.uuid: r.reason for r in rejected.collect()} == {
        "a": "item_name has a separator", "b": "item_name has a separator", "c": "missing url"
    }
    texts = sorted(bytes(r.value).decode("utf-8") for r in encoded.collect())
    assert texts[0] == "d|Fine's||https://d.example/|"
    decoded = {r.uuid: r for r in messages.decode_messages(encoded).collect()}
    assert decoded["d"].twitter is None and decoded["d"].rating is None
    assert decoded["e"].item_name == "Ünïcode ✨" and decoded["e"].rating == 1e-4
