"""The low-quality and toxic documents in these tests are synthetic."""

from __future__ import annotations

import corpus_pipeline
from shoppulse.llm.corpus import held_out, read_corpus_table, read_training_labels
from shoppulse.plans.lineage import stage
from tests.llm.texts import create_df, generate_text, with_clashing_columns

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def write_corpus(spark, folder, docs, labels):
    with_clashing_columns(
        create_df(spark, docs, DOCS_SCHEMA), "score", "kept"
    ).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(
        spark, [(1, generate_text("exam", 20))], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = {
        **{n: generate_text(n, 80) for n in range(400)},
        400: generate_text("long", 30_000),
        None: generate_text("no id", 80),
    }
    low_quality = {
        **{n: generate_text(n, 80).upper() for n in range(500, 540)},
        540: None,
        541: "",
        542: "la " * 99,
    }
    toxic = {n: f"{generate_text(n, 80)} zorx grrzt" for n in range(600, 660)}
    duplicates = {700: clean[0], 701: f"{clean[1]} and more"}
    contaminated = {800: f"{generate_text(800, 80)} {generate_text('exam', 20)}"}
    texts = clean | low_quality | toxic | duplicates | contaminated
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in texts
        if n is not None and n % 10
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [(n, texts[n], None) for n in (*texts, 2)], labels
    )

    docs_df = source_df = read_corpus_table(spark, corpus_dir, "documents")
    remaining_ids = set(texts)
    for (_, run_stage), removed in zip(
        corpus_pipeline.STAGES,
        [low_quality, toxic, duplicates, contaminated, {}],
        strict=True,
    ):
        assert (
            docs_df.dtypes == source_df.dtypes
            and docs_df.exceptAll(source_df).isEmpty()
        )
        docs_df = stage(run_stage(spark, docs_df, corpus_dir))
        remaining_ids -= set(removed)
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    assert docs_df.filter("piece = 0").count() == len(clean)
    assert read_training_labels(spark, corpus_dir).filter(held_out()).isEmpty()


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    plan_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert plan_df.isEmpty() and "sequence_id" in plan_df.columns
