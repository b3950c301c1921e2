"""Build packed training sequences: apply quality and toxicity filters, deduplicate, decontaminate, then pack.

Every stage except packing only filters rows. Null and empty texts fail the quality rules, exact
duplicates are removed along with near-duplicates, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.llm.corpus import read_corpus_table, read_training_labels
from shoppulse.llm.decontamination import remove_contaminated
from shoppulse.llm.near_duplicates import remove_near_duplicates
from shoppulse.llm.quality_rules import remove_low_quality
from shoppulse.llm.queries import build_packing_plan
from shoppulse.llm.toxicity import remove_toxic, train_toxicity
from shoppulse.plans.lineage import scratch_tables, stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and per-language thresholds. A null language is its own stratum."""
    return remove_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags. Keep all if none is labelled toxic."""
    return remove_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near-duplicates. Null and empty texts form one cluster."""
    return remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences. A null or empty text counts as one token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, filter_stage in filter_stages:
            docs = materialize(filter_stage(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
