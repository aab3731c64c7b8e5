"""Jobs that each apply one corpus operator to a full table in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size

from staycast.llm.columns import text_bytes
from staycast.llm.decontamination import BenchmarkIndex
from staycast.llm.exact_dedup import find_exact_duplicates
from staycast.llm.inputs import is_held_out, read_corpus_table
from staycast.llm.jaccard import JaccardJoin
from staycast.llm.language_model import KneserNeyModel
from staycast.llm.line_dedup import remove_common_lines
from staycast.llm.piece_encoding import SentencePieceCodec
from staycast.llm.repeats import RepeatFinder
from staycast.llm.revisits import resolve_revisits
from staycast.llm.sharding import SHARD_BYTES, write_shards
from staycast.llm.toxicity import ToxicityModel
from staycast.llm.warc import read_warc


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at Jaccard similarity >= 0.9 on 3-word shingles."""
    jaccard_join = JaccardJoin(shingle_words=3, threshold=0.9)
    return jaccard_join.components(read_corpus_table(spark, data_dir))


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write documents to size-bounded shards and return each document's shard assignment."""
    shards, manifest = write_shards(
        read_corpus_table(spark, data_dir), output, max_bytes
    )
    assignments = shards.join(manifest, "shard")
    return assignments.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_rows", "shard_bytes"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("identity")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels from four of five folds, then score every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(5, 0)
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a Kneser-Ney trigram model on six of seven folds, then score every document."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out(7, 2).alias("held_out"), "text"
    )
    model = KneserNeyModel.train(docs.filter(~col("held_out")), output=output)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    deduplicated = RepeatFinder().remove(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = length(text_bytes("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents and return per-document removal statistics."""
    deduplicated = remove_common_lines(read_corpus_table(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and locate the matching passages."""
    index = BenchmarkIndex.build(read_corpus_table(spark, data_dir, "benchmark"))
    results = index.find(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return results.select(
        "doc_id", "contaminated", size("matches").alias("n_matches"), "matches"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document and check whether its token ids decode to the original text."""
    codec = SentencePieceCodec(spark, model_file)
    decoded = codec.decode(
        codec.encode(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    )
    is_lossless = (text_bytes("decoded") == text_bytes("text")).alias("round_trip")
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "token_ids", is_lossless)


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the response for each not-modified revisit record in a directory of WARC files."""
    return resolve_revisits(read_warc(spark, data_dir))
