"""The corpus jobs as named queries over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traction.llm import (
    clustering, decontamination, hard_negatives, licenses, line_dedup, packing, passages, quality_rules, secrets,
    simhash, token_counts, token_files, toxicity,
)
from traction.llm.pretokens import tokenizer_json
from traction.operators.common import cut_lineage
from traction.session import scratch_path

END_ID_BYTES, END_ID_WORDS = 2, 1


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_json())


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and the items' digest."""
    found = decontamination.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files and report what the files hold."""
    folder = scratch_path(spark, "token-files")
    manifest = token_files.write_token_files(_table(spark, sf_dir, "documents"), tokenizer_json(), END_ID_BYTES, folder)
    return token_files.read_token_files(manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document, 4096 tokens a sequence."""
    definition = tokenizer_json(name="word_bpe_49k.json")
    pieces = packing.cut_pieces(_table(spark, sf_dir, "documents"), definition, END_ID_WORDS)
    return packing.pack(cut_lineage(pieces))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has: counts and the digest of what stays."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = line_dedup.deduplicate_lines(docs, counts="lines")
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality counts of every document and whether the rules keep it."""
    found = quality_rules.judge(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "log_perplexity")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never trained on, to measure accuracy."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    classifier = toxicity.fit(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in every document: counts and digest of the known forms, and all spans."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(secrets.KINDS) if name != "random"
    ]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.span_list(known), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document states, and the sentences that state them."""
    return licenses.find_licenses(_table(spark, sf_dir, "documents"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid, and how tight the clusters are."""
    return clustering.cluster(_table(spark, sf_dir, "embeddings"))


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh has its label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, sf_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages of 50 bytes or more that an earlier one has: counts and digest."""
    found = passages.without_repeats(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
