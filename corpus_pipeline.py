"""Pipeline that filters, deduplicates and tokenizes raw documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
materialized as Parquet in shared storage, so losing an executor never requires recomputing more
than one stage.

Every stage treats null text as empty, processes texts without truncation, and returns an empty
result for empty input. The filter stages preserve all input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from staycast.llm.decontamination import BenchmarkIndex
from staycast.llm.exact_dedup import drop_exact_duplicates
from staycast.llm.inputs import is_held_out, read_corpus_table
from staycast.llm.jaccard import JaccardJoin
from staycast.llm.piece_encoding import SentencePieceCodec
from staycast.llm.toxicity import ToxicityModel
from staycast.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `labels`, with a 20% test holdout.

    Duplicate rows get the same prediction. Rows with a null id are scored but not trained on.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out(5, 0))
    return ToxicityModel.train(docs, labels).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace.

    Keeps the longest text, breaking ties by smallest id (nulls last). Blank texts collapse to a
    single row, as do duplicate rows.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using a Jaccard threshold of 0.8 on five-word shingles.

    Keeps the smallest id in each cluster (nulls last). Texts with no words match nothing and are
    retained. Duplicate rows collapse to a single row.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that match an 80-character window of a `benchmark` item within 8 edits."""
    index = BenchmarkIndex.build(read_corpus_table(spark, sf_dir, "benchmark"))
    return index.drop_contaminated(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and SentencePiece `token_ids`. Empty text has no tokens."""
    encoded = SentencePieceCodec(spark).encode(docs.select("doc_id", "text"))
    return encoded.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
