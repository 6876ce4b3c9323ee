"""Repeated passages against a plain search for every window."""

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from traction.llm import passages, queries


def plain(rows, length=50):
    """Per document: bytes, removed bytes, runs of them and what stays."""
    texts = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i, t in sorted(texts.items()):
        for at in range(len(t) - length + 1):
            first.setdefault(t[at : at + length], i)
    found = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - length + 1):
            if first[t[at : at + length]] < i:
                gone[at : at + length] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        found[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = pq.read_table(os.path.join(path, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    rows = dict(zip(table["doc_id"], table["text"], strict=True))
    expected = {i: (*r[:3], hashlib.sha256(r[3]).hexdigest()) for i, r in plain(rows.items()).items()}
    found = queries.repeated_passages(spark, path).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(table["doc_id"])


def made_up(seed=3):
    """Texts that share passages of many lengths, repeat themselves, or are copies."""
    rng = np.random.default_rng(seed)
    word = lambda n: "".join(rng.choice(list("abé \0"), n))  # noise for the test
    shared = [word(n) for n in (5, 19, 20, 21, 40, 90, 400)]
    texts = [word(30) + "".join(shared[i] + word(int(rng.integers(0, 9))) for i in rng.integers(0, 7, 5)) for _ in range(60)]
    texts += [texts[4]] * 40 + ["a" * 300, "a" * 19, "a" * 20, "ab" * 70, "", None, shared[6][3:50]]
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("most_phrases, segment, slice_bytes", [(50_000, 1 << 17, 1 << 20), (2, 64, 500)])
def test_shared_passages_of_all_lengths(spark, monkeypatch, most_phrases, segment, slice_bytes):
    for name, value in {"MOST_PHRASES": most_phrases, "SEGMENT": segment, "SLICE_BYTES": slice_bytes}.items():
        monkeypatch.setattr(passages, name, value)
    rows = made_up()
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, first int, spans string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.without_repeats(df, 20).collect()}
    assert found == plain(rows, 20)


def test_only_triggers_with_very_many_phrases_are_crowded(spark, monkeypatch):
    """However many tasks the phrases of a trigger lie in, their number decides."""
    df = spark.createDataFrame([(i, (t or "").encode()) for i, t in made_up()], "doc long, text binary")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for most in (1_000, 2):
            monkeypatch.setattr(passages, "MOST_PHRASES", most)
            rows = passages.judged(passages.parse(df, 20)).where(f"state <> {passages.COVERED}")
            found = rows.groupBy("trigger").agg(F.count("*").alias("n"), F.collect_set("state").alias("states")).collect()
            assert len(found) > 20
            assert all(r.states == [passages.CROWDED if r.n > most else passages.UNSURE] for r in found)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_without_id_and_empty_table(spark):
    text = "a passage that is long enough to be found again, whatever comes behind it"
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (3, None)], "doc_id int, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in passages.without_repeats(df).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, len(text)), (3, 0)]
    assert passages.without_repeats(df.where("doc_id > 9")).count() == 0


def test_suffix_order():
    data = np.random.default_rng(0).integers(0, 3, 400).astype(np.uint8) * 127
    for length in (1, 3, 8, 13, 50, 120):
        ranks = passages.suffix_ranks(data, np.arange(len(data) - length + 1), length)
        windows = [bytes(data[i : i + length]) for i in range(len(data) - length + 1)]
        order = {w: n for n, w in enumerate(sorted(set(windows)))}
        found = {w: int(r) for w, r in zip(windows, ranks, strict=True)}
        assert sorted(found, key=found.get) == sorted(order, key=order.get) and len(set(ranks.tolist())) == len(order)


def test_very_long_text(spark):
    """Two texts of a few million characters, the second with a stretch of the first."""
    rng = np.random.default_rng(8)
    one, two = ("".join(map(chr, rng.integers(97, 123, 2_500_000))) for _ in range(2))
    df = spark.createDataFrame([(1, one), (2, two[:1_000_000] + one[1_200_000:1_900_000] + two[1_000_000:])], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in passages.without_repeats(df).collect()}
    assert found == {1: (0, 0), 2: (700_000, 1)} or 0 <= found[2][0] - 700_000 <= 4  # letters beside it may agree by chance
