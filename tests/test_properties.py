"""Property tests: many generated inputs checked in one Spark job each."""

import datetime
import math
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from traction.functions.dates import social_timestamp, utc_date
from traction.operators import sentiment
from traction.streaming import messages

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun", "mon", "Xyz"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "jan", "Foo"]
OFFSETS = ["+0000", "+0000", "+0200", "-0000", "Z"]


def _python_social(text):
    m = re.fullmatch(
        r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})",
        text,
    )
    if not m:
        return None
    try:
        return datetime.datetime.strptime(text[4:], "%b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


date_texts = st.builds(
    lambda d, mo, day, h, mi, s, off, y: f"{d} {mo} {day} {h:02d}:{mi:02d}:{s:02d} {off} {y}",
    st.sampled_from(DAYS), st.sampled_from(MONTHS), st.integers(0, 32), st.integers(0, 24),
    st.integers(0, 59), st.integers(0, 60), st.sampled_from(OFFSETS), st.integers(1999, 2030),
)


@SETTINGS
@given(st.lists(date_texts, min_size=50, max_size=200))
def test_social_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", social_timestamp(F.col("t")).alias("ts"), utc_date(social_timestamp(F.col("t"))).alias("d")).collect()
    for row in got:
        want = _python_social(row.t)
        if want is None:
            assert row.ts is None, row.t
        else:
            assert row.d == want.date(), row.t


WORDS = ["good", "bad", "not", "rug", "pull", "to", "the", "moon", "gm", "wagmi", "Bad", "MOON", "émoi", "x1"]
SEPARATORS = [" ", "  ", "!", ", ", "\n", "🚀", "-", "_"]


def _brute(text, entries):
    toks = regex.findall(r"[\p{L}\p{Nd}_]+", text.lower())
    pos = neg = 0
    for phrase, polarity in entries:
        n = len(phrase)
        hits = sum(1 for i in range(len(toks) - n + 1) if tuple(toks[i: i + n]) == phrase)
        pos, neg = (pos + hits, neg) if polarity == 1 else (pos, neg + hits)
    return pos, neg


texts = st.lists(
    st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), min_size=0, max_size=25
).map(lambda parts: "".join(w + s for w, s in parts))


@SETTINGS
@given(st.lists(texts, min_size=30, max_size=100))
def test_inline_counts_match_brute_force(spark, generated):
    # A made-up lexicon for the test, with phrases, a repeat and a two-sided word.
    lexicon_rows = [
        ("good", 1), ("bad", -1), ("not bad", 1), ("rug pull", -1), ("rug", -1), ("to the moon", 1),
        ("Good", 1), ("wagmi", 1), ("wagmi", -1),
    ]
    words = spark.createDataFrame(lexicon_rows, "word string, polarity int")
    entries = {(tuple(regex.findall(r"[\p{L}\p{Nd}_]+", w.lower())), p) for w, p in lexicon_rows}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(generated)], "post_id long, text string")
    got = {r.post_id: (r.pos_count, r.neg_count) for r in sentiment.score_sentiment(df, words).collect()}
    for i, t in enumerate(generated):
        assert got[i] == _brute(t, entries), t


field = st.text(alphabet=st.characters(blacklist_characters="|\r\n", blacklist_categories=("Cs",)), max_size=12)


@SETTINGS
@given(
    st.lists(
        st.tuples(
            field.filter(bool), field, st.one_of(st.none(), field.filter(bool)), field,
            st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
        ),
        min_size=20,
        max_size=60,
    )
)
def test_messages_round_trip(spark, rows):
    df = spark.createDataFrame(
        [(f"{i}-{u}", n, t, url, r) for i, (u, n, t, url, r) in enumerate(rows)],
        "uuid string, item_name string, twitter string, url string, rating double",
    )
    encoded, rejected = messages.encode_ratings(df)
    assert rejected.count() == 0
    back = {r.uuid: r for r in messages.decode_messages(encoded).collect()}
    for r in df.collect():
        b = back[r.uuid]
        assert b.reason is None
        assert (b.item_name, b.twitter, b.url) == (r.item_name, r.twitter, r.url)
        assert (b.rating is None and r.rating is None) or math.isclose(b.rating, r.rating, rel_tol=0, abs_tol=0)
