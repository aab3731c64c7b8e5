"""Tests for the corpus jobs and pipeline, using the sample tables and synthetic cases."""

import os
import random
from pathlib import Path

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from staycast.llm import jobs
from staycast.llm.inputs import read_corpus_table
from staycast.sources.scratch import materialize
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sorted_tuples,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, roc_auc, to_tuples

SQL_PATHS = sorted(Path(jobs.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("statement", SQL_PATHS, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, sample_dir, statement):
    actual = getattr(jobs, statement.stem)(spark, sample_dir).toArrow()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(statement.read_text(encoding="utf-8")).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir).toArrow().to_pandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.score.sum() > held_out.base_score.sum()


def test_toxicity_model_predicts_held_out_labels(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (
        jobs.toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    )
    predictions = held_out.toArrow().to_pandas()
    assert roc_auc(predictions.toxic, predictions.score) > 0.9
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.8
    assert predictions.toxic[predictions.predicted == 1].mean() > 0.9


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the ids each filter should drop."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean = [random_text(rng, 120) for _ in range(80)]
    benchmark_item = random_text(rng, 30)
    toxic = [
        (n, f"{random_text(rng, 50)}. You grolp! {random_text(rng, 50)}")
        for n in range(100, 120)
    ]
    duplicates = [(200, f" {clean[0]}"), (201, clean[1]), (202, f"{clean[2]} more")]
    duplicates.append((-1, clean[3].upper()))
    rows = [
        *enumerate(clean),
        *toxic,
        *duplicates,
        (300, f"{random_text(rng, 99)} {benchmark_item}"),
        *edge_case_rows(rng),
    ]
    labels = [(n, 0) for n in range(80)] + [(n, 1) for n in range(100, 115)]
    tables = {
        "documents": with_clashing_columns(
            make_docs_df(spark, rows), "predicted", "contaminated"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), [
        range(100, 120),
        [0, 201, 9000, 9001, 9004, None],
        [202, 3],
        [300],
    ]


def test_each_stage_drops_exactly_the_expected_docs(spark, planted):
    data_dir, dropped_ids_by_stage = planted
    docs = source_df = read_corpus_table(spark, data_dir)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(filters, dropped_ids_by_stage, strict=True):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == source_df.dtypes
        assert sorted_tuples(
            row[:1] for row in docs.exceptAll(filtered_df).collect()
        ) == sorted_tuples(zip(dropped_ids))
        docs = filtered_df

    tokenizer = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    encoded = ((row.doc_id, tokenizer.encode(row.text)) for row in docs.collect())
    expected = [(doc_id, len(token_ids), token_ids) for doc_id, token_ids in encoded]
    assert sorted_tuples(encode(spark, docs, data_dir).collect()) == sorted_tuples(
        expected
    )


def test_pipeline_runs_on_empty_tables(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, planted[0], name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
