"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents,
with the columns they came with; the last returns the packing. ``run`` stores every
stage before the next one starts, so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.llm import decontamination, line_dedup, packing, quality_rules, simhash
from traction.llm.pretokens import tokenizer_json
from traction.operators.common import cut_lineage
from traction.session import scratch_path

END_ID = 1


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids. Rows without an id cannot be rejected and stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality_rules.judge(docs).where("NOT kept"))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that an earlier document has out of the texts, and count characters anew."""
    found = line_dedup.deduplicate_lines(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.contamination(docs, benchmark).where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    pieces = packing.cut_pieces(docs, tokenizer_json(name="word_bpe_49k.json"), END_ID)
    return packing.pack(cut_lineage(pieces))


STAGES = [
    ("quality rules", quality),
    ("line deduplication", repeated_lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packing."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
