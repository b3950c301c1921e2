"""Queries that run the operators with production settings on the tables in a corpus directory.

Each query returns one compact row per document, piece or page, with checksums instead of text and token ids.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from shoppulse.llm.corpus import held_out, read_corpus_table, read_training_labels
from shoppulse.llm.decontamination import find_contamination
from shoppulse.llm.near_duplicates import find_near_duplicates
from shoppulse.llm.packing import SequenceLimits, split_into_pieces, pack_pieces
from shoppulse.llm.quality_classifier import score_quality, train_quality_model
from shoppulse.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    with_text_stats,
)
from shoppulse.llm.sharding import ShardTree, assign_shards
from shoppulse.llm.token_store import read_token_store, write_token_store
from shoppulse.llm.tokenizer import Encoding
from shoppulse.llm.toxicity import score_toxicity, train_toxicity
from shoppulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    extract_page_links,
    create_rule_table,
)
from shoppulse.llm.workers import encode_utf8
from shoppulse.locations import resolve_output_folder
from shoppulse.plans.lineage import stage

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SHARD_TREE = ShardTree.uniform(regions=3, racks_per_region=2, shards_per_rack=4)
RECORD_HEADER_BYTES = 8


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for query ``name``, excluding columns that depend on a model or link graph."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the position of each piece of ``docs`` in the 1,024-token sequences, with the CRC-32 of its token ids."""
    limits = SequenceLimits()
    pieces = split_into_pieces(docs, Encoding.default(), limits.longest_piece)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), limits)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its minimum id, and flag the representative to keep."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", col("is_representative").alias("kept"))


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page, treating the pages' own links and crawler ``redirects`` as aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    links = (
        extract_page_links(pages)
        if redirects is None
        else extract_page_links(pages).unionByName(redirects)
    )
    verdicts = apply_url_rules(pages, create_rule_table(spark, URL_RULES), links)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "reason", "alias_class"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by id alone, and also report its shard after a 25th is added."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(encode_utf8("text")).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, SHARD_TREE).withColumn(
        "grown_shard", SHARD_TREE.grown().shard_of(col("doc_id"))
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and CRC-32."""
    path = resolve_output_folder(spark, out_dir).path
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), path, Encoding.default()
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a model co-trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "kept",
        "content_score",
        "metadata_score",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and its language's cutoffs."""
    doc_stats = stage(
        with_text_stats(read_corpus_table(spark, data_dir, "documents")).drop("text")
    )
    verdicts = apply_cutoffs(
        doc_stats,
        calibrate_cutoffs(doc_stats, read_corpus_table(spark, data_dir, "labels")),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)
