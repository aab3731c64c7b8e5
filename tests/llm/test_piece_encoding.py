import itertools
import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from staycast.llm.piece_encoding import SentencePieceCodec, best_path
from tests.llm.corpus import (
    make_docs_df,
    edge_case_rows,
    sorted_tuples,
    with_clashing_columns,
)


def write_model_file(directory, pieces, model_type):
    """Write a SentencePiece model of (text, score, type) pieces that trims and collapses spaces."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    entries = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for text, score, piece_type in [
            ("<unk>", 0, 2),
            ("<s>", 0, 3),
            ("</s>", 0, 3),
            *pieces,
        ]
    ]
    path = directory / "made.model"
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, bytes([24, model_type]))
        + encode_field(3, b"")
    )
    return str(path)


def edge_case_texts(rng):
    """Return texts with long words, single-character runs and byte-fallback characters."""
    parts = [" ", "   ", " " * 23, "\n", "a" * 21, "=" * 37]
    parts += ["the", "ing", "nation", "漢字", "🙂", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(60)]
    return [*texts, "a" * 333, " " * 150, "".join(rng.choices("etaoin", k=900)), "x▁y"]


@pytest.mark.parametrize(
    "giant_bytes, chunk_chars", [(0, 16), (200, 41), (1 << 30, 16)]
)
def test_encoding_matches_sentencepiece_and_round_trips(
    spark, giant_bytes, chunk_chars
):
    path = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=str(path))
    rng = random.Random(chunk_chars)
    rows = [*enumerate(edge_case_texts(rng)), *edge_case_rows(rng, long_words=2000)]
    docs = with_clashing_columns(make_docs_df(spark, rows), "token_ids", "giant")
    codec = SentencePieceCodec(spark)
    encoded = codec.encode(docs, giant_bytes=giant_bytes, chunk_chars=chunk_chars)
    assert encoded.columns == docs.columns

    actual = (
        codec.decode(encoded)
        .select("doc_id", "token_ids", "decoded", "giant")
        .collect()
    )
    expected = [
        (n, reference.encode(x or ""), (x or "").replace("▁", " "), "giant")
        for n, x in rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


@pytest.mark.parametrize("model_type, letters", [(1, "ab"), (1, "ab▁"), (2, "ab▁")])
def test_custom_models_match_sentencepiece_with_unknown_characters(
    spark, tmp_path, model_type, letters
):
    rng = random.Random(model_type)
    ngrams = [
        "".join(x)
        for size in (2, 3, 4)
        for x in itertools.product(letters, repeat=size)
    ]
    vocab = [*"ab▁", *rng.sample(ngrams, len(ngrams) * 2 // 3)]
    path = write_model_file(
        tmp_path, [(piece, -rng.uniform(1, 9), 1) for piece in vocab], model_type
    )
    reference = SentencePieceProcessor(model_file=path)
    rows = [
        (n, "".join(rng.choices("aaabbb  ??", k=rng.randrange(80)))) for n in range(60)
    ]

    encoded = SentencePieceCodec(spark, path).encode(
        make_docs_df(spark, rows), giant_bytes=0, chunk_chars=7
    )
    for row in encoded.collect():
        actual = row.token_ids
        expected = reference.encode(row.text)
        # Unigram paths that order the same pieces differently are equally likely.
        assert (
            (sorted(actual) == sorted(expected))
            if model_type == 1
            else (actual == expected)
        )
        assert reference.decode(actual) == reference.decode(expected)


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7])
def test_best_path_matches_brute_force(length):
    sizes = [1, *[3] * (length - 1), 1]
    rng = np.random.default_rng(length)
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def score_path(path):
        return sum(
            matrix[step] for matrix, step in zip(matrices, itertools.pairwise(path))
        )

    assert tuple(best_path(matrices)) == max(
        itertools.product(*map(range, sizes)), key=score_path
    )


def test_invalid_ids_and_empty_tables(spark):
    codec = SentencePieceCodec(spark)
    rows = [[None], [[]], [[32_000]], [[-1]], [[5, None]], [[1, 272, 2]]]
    decoded = codec.decode(
        spark.createDataFrame(rows, "token_ids array<int>")
    ).collect()
    assert [row.decoded for row in decoded] == [None, "", None, None, None, "the"]
    assert codec.decode(codec.encode(make_docs_df(spark, []))).count() == 0


def test_rejects_models_with_user_defined_pieces(spark, tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceCodec(
            spark, write_model_file(tmp_path, [("a", -1, 1), ("<mask>", 0, 4)], 2)
        )
