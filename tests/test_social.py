"""Timelines, search, sentiment and dates checked against brute-force Python."""

import datetime
import os
import re

import duckdb
import regex
import pytest

from traction.plans import queries

SOCIAL = re.compile(
    r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{1,2} \d{2}:\d{2}:\d{2} \+0000 \d{4}"
)
SENTINEL = datetime.date(1, 1, 1)


def social_ts(text):
    if text is None or not SOCIAL.fullmatch(text):
        return None
    try:
        return datetime.datetime.strptime(text[4:], "%b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


def _table(base, name, cols="*"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT {cols} FROM '{os.path.join(base, name + '.parquet')}'").fetchall()


def _latest_posts(base):
    best = {}
    for post_id, user_id, text, created_at, fetched_at in _table(base, "posts", "post_id, user_id, text, created_at, fetched_at"):
        key = (fetched_at, text, created_at or "")
        if post_id not in best or key > best[post_id][0]:
            best[post_id] = (key, user_id, text, created_at)
    return {pid: (uid, text, social_ts(ca)) for pid, (_, uid, text, ca) in best.items()}


def _item_accounts(base):
    rows = duckdb.sql(
        f"SELECT DISTINCT i.uuid, p.twitter_user_id, i.twitter FROM '{os.path.join(base, 'nft_items.parquet')}' i "
        f"JOIN '{os.path.join(base, 'profiles.parquet')}' p ON p.uuid = i.uuid"
    ).fetchall()
    return rows


def _newest(post_ids, latest, k):
    def key(pid):
        ts = latest[pid][2]
        return (ts is None, -(ts.timestamp() if ts else 0), -pid)

    return sorted(post_ids, key=key)[:k]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_enrich_timelines(spark, request, which):
    base = request.getfixturevalue(which)
    latest = _latest_posts(base)
    by_user = {}
    for pid, (uid, _, _) in latest.items():
        by_user.setdefault(uid, []).append(pid)
    want = set()
    for uuid, account, _ in _item_accounts(base):
        acct = int(account) if account and account.lstrip("-").isdigit() else None
        for pid in _newest(by_user.get(acct, []), latest, 20):
            ts = latest[pid][2]
            want.add((uuid, account, pid, latest[pid][1], ts.date() if ts else SENTINEL))
    got = {tuple(r) for r in queries.enrich_timelines(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_search_mentions(spark, request, which):
    base = request.getfixturevalue(which)
    latest = _latest_posts(base)
    tokens = {pid: set(re.findall(r"[a-z0-9_]+", text.lower())) for pid, (_, text, _) in latest.items()}
    accounts = _item_accounts(base)
    handles = {t.lower() for _, _, t in accounts if t is not None}
    newest = {h: _newest([p for p, toks in tokens.items() if h in toks], latest, 15) for h in handles}
    want = set()
    for uuid, account, twitter in accounts:
        if twitter is None:
            continue
        for pid in newest[twitter.lower()]:
            ts = latest[pid][2]
            want.add((uuid, account, pid, latest[pid][1], ts.date() if ts else SENTINEL))
    got = {tuple(r) for r in queries.search_mentions(spark, base).collect()}
    assert got == want


WORD = regex.compile(r"[\p{L}\p{Nd}_]+")


def brute_sentiment(text, entries):
    if text is None:
        return 0, 0, 0.0
    toks = WORD.findall(text.lower())
    pos = neg = 0
    for phrase, polarity in entries:
        n = len(phrase)
        hits = sum(1 for i in range(len(toks) - n + 1) if tuple(toks[i: i + n]) == phrase)
        if polarity == 1:
            pos += hits
        else:
            neg += hits
    return pos, neg, (0.0 if pos + neg == 0 else (pos - neg) / (pos + neg))


def test_score_sentiment(spark, odd):
    entries = set()
    for word, polarity in _table(odd, "opinion_words", "word, polarity"):
        toks = tuple(WORD.findall(word.lower()))
        if toks and polarity in (1, -1):
            entries.add((toks, polarity))
    want = sorted(
        (pid,) + brute_sentiment(text, entries) for pid, text in _table(odd, "posts", "post_id, text")
    )
    got = sorted(tuple(r) for r in queries.score_sentiment(spark, odd).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and abs(g[3] - w[3]) < 1e-12


def test_phrases_overlap_and_repeat():
    # Made-up texts for the test.
    entries = {(("not", "bad"), 1), (("bad",), -1), (("to", "the", "moon"), 1)}
    assert brute_sentiment("Not bad at all", entries) == (1, 1, 0.0)
    assert brute_sentiment("to the moon, to the moon!", entries)[:2] == (2, 0)


def test_a_large_lexicon_scores_alike_in_batch_and_stream(spark, tmp_path):
    from traction.operators import sentiment
    from traction.streaming import posts as post_streams

    # Made-up words and texts for the test.
    words = [(f"word{i}" if i % 5 else f"word{i} twice", 1 if i % 2 else -1) for i in range(5000)]
    texts = [(i, f"Word{i} and word{i * 7} twice, word{i + 1}!") for i in range(0, 5000, 50)]
    lexicon = spark.createDataFrame(words, "word string, polarity int")
    source = str(tmp_path / "posts")
    spark.createDataFrame(texts, "post_id long, text string").write.parquet(source)
    batch = sentiment.score_sentiment(spark.read.parquet(source), lexicon).drop("text")
    stream = post_streams.read_posts_stream(spark, source)
    out = str(tmp_path / "scores")
    post_streams.stream_post_sentiment(stream, sentiment.load_lexicon(lexicon), out, str(tmp_path / "ckpt")).awaitTermination()
    entries = {(tuple(word.split()), polarity) for word, polarity in words}
    want = sorted((i, *brute_sentiment(text, entries)) for i, text in texts)
    assert sorted(map(tuple, batch.collect())) == want
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == want
