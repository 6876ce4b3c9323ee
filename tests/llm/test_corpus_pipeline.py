"""The corpus pipeline on made-up documents, each planted for one stage."""

import random

import pytest

import corpus_pipeline
from traction.session import scratch_path

# The extra columns bear names that stages use for their own.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, _id string, keep string, "
    "component_id string, n_lines string, items string, length string, lines string"
)


def prose(seed, words=160, per_line=None):
    """Random words in lines, from a vocabulary that all texts share."""
    pick = random.Random(seed)
    per_line = per_line or pick.choice([5, 10, 40, 160])
    syllables = ["ba", "ne", "ti", "ro", "lu", "sa", "me", "ki"]
    found = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(found[k : k + per_line]) for k in range(0, words, per_line))


PASSAGE = prose("passage", 20, 20)
CLEAN = {i: prose(i) for i in range(60)}
LONG = prose("long", 30_000, 30_000)
SHARED = "this line stands in two documents"
PLANTED = {
    100: None,
    101: "",
    102: "too short",
    108: prose(108).replace(" ", " ####### "),
    103: f"{prose(103)}\n{PASSAGE}",
    104: LONG,
    105: LONG.replace(" ", " extra ", 1),
    106: f"{prose(106)}\n{SHARED}",
    107: f"{prose(107)}\n {SHARED.upper()} ",
}


def stored(spark, texts):
    folder = scratch_path(spark, "test-corpus")
    rows = [(i, t, "xx", "made up", len(t or ""), *["x"] * 7) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", PASSAGE), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def stages(spark):
    """What each stage returns, by name."""
    folder = stored(spark, [*CLEAN.items(), *PLANTED.items(), (None, prose("no id")), (7, CLEAN[7])])
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = found[name] = spark.read.parquet(path)
    return found


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_drops_what_it_should_and_nothing_else(stages):
    left = {*CLEAN, *PLANTED, None}
    for name, gone in [
        ("quality rules", {100, 101, 102, 108}),
        ("line deduplication", set()),
        ("near-duplicate removal", {105}),
        ("benchmark decontamination", {103}),
        ("packing", set()),
    ]:
        left -= gone
        assert ids(stages[name]) == left, name


def test_filtering_stages_return_the_columns_of_documents(stages):
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    assert all(docs.columns == names for name, docs in stages.items() if name != "packing")


def test_repeated_lines_leave_the_text(stages):
    rows = {r.doc_id: r for r in stages["line deduplication"].collect()}
    assert rows[106].text == PLANTED[106] and rows[107].text == prose(107)
    assert rows[107].n_chars == len(prose(107)) and rows[7].text == CLEAN[7]


def test_every_kept_document_is_packed_whole(stages):
    rows = stages["packing"].where("doc_id = 104").orderBy("piece").collect()
    assert len(rows) > 2 and [r.start for r in rows] == [4096 * k for k in range(len(rows))]


def test_run_takes_an_empty_table(spark):
    assert corpus_pipeline.run(spark, stored(spark, [])).isEmpty()
