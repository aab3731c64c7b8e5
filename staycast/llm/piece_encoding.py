"""SentencePiece encoding and decoding, with large texts encoded in parallel by a max-plus scan.

A large text is split into chunks at fixed offsets, even mid-word. The state at a chunk boundary is
the token that spans it. Each chunk yields a transition matrix that scores every pair of start and
end states. The matrices are multiplied in the max-plus semiring, where associativity allows a tree
reduction, and a down-sweep of the tree resolves the state at every boundary. Each chunk then
recovers the tokens between its two states independently of the other chunks.

For a unigram model this is the Viterbi path. Byte-pair encoding (BPE) does not maximise a score,
but its output is the only sequence in which every pair of adjacent tokens is unchanged when encoded
in isolation (Berglund and van der Merwe, 2023). All other transitions score negative infinity, so
the scan finds exactly the ids that SentencePiece produces for the whole text.
"""

from __future__ import annotations

import itertools
import os
import re
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from staycast.llm.columns import text_bytes
from staycast.llm.piece_model import (
    SPACE_MARKER,
    SentencePieceModel,
    load_model,
    require_splittable,
)
from staycast.llm.tasks import ship_package, with_computed_columns
from staycast.sources.scratch import materialize

CHUNK_CHARS = 1 << 14
LARGE_TEXT_BYTES = 1 << 15
MAX_MODEL_BYTES = 64 << 20
_DEFAULT_MODEL = "piece_bpe_32k.model"

# A state is encoded as lookback * _LOOKBACK + lookahead, the number of characters its token extends
# before and after the boundary. Both ends of a text have state 0.
_LOOKBACK = 1 << 12
_INNER_WORDS_PATTERN = re.compile(
    f"(?<=[^{SPACE_MARKER}]){SPACE_MARKER}.*[^{SPACE_MARKER}](?={SPACE_MARKER})",
    re.DOTALL,
)


class SentencePieceCodec:
    """Encodes text to SentencePiece token ids and decodes ids back to text.

    `model_file` is read on the driver, by default from the `TOKENIZER_DIR` directory.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None) -> None:
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL
        )
        if os.path.getsize(model_file) > MAX_MODEL_BYTES:
            raise ValueError(f"{model_file} is too large to be a SentencePiece model")
        with open(model_file, "rb") as file:
            model_proto = file.read()
        require_splittable(model_proto)
        ship_package(spark)
        self._content = spark.sparkContext.broadcast(model_proto)

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        giant_bytes: int = LARGE_TEXT_BYTES,
        chunk_chars: int = CHUNK_CHARS,
    ) -> DataFrame:
        """Add a `token_ids` column, replacing any existing column of that name.

        Texts of up to `giant_bytes` are encoded as a single chunk, without a shuffle. Null or empty
        text yields no tokens. Special token names are treated as ordinary text. Document ids are
        not used, so duplicate rows are each encoded. When unigram paths tie, a large text may get a
        different path from the one SentencePiece picks.
        """
        if chunk_chars < self._model.longest:
            raise ValueError(
                f"a chunk must hold the longest piece, of {self._model.longest}"
            )

        def encode_batch(texts: list[bytes]) -> list:
            return [self._model.encode(self._normalized(texts))]

        is_large = length(text_bytes(text_col)) > giant_bytes
        small_df = with_computed_columns(
            docs.filter(~is_large), encode_batch, "token_ids array<int>", text_col
        )
        return small_df.union(
            self._encode_giants(docs.filter(is_large), text_col, chunk_chars)
        )

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Decode the token ids in `ids_col` into the text column `output_col`.

        This restores the normalised text, with U+2581 replaced by a space. The result is null if
        the array is null or contains a null or out-of-range id.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(
                    [self._decoded(tokens.values) for tokens in batch], pa.string()
                )

        decode_udf = arrow_udf(decode_batches, "string").asNondeterministic()
        return df.withColumn(output_col, decode_udf(col(ids_col).cast("array<int>")))

    @property
    def _model(self) -> SentencePieceModel:
        return load_model(self._content.value)

    def _normalized(self, texts: list[bytes]) -> list[str]:
        normalize = self._model.processor.normalize
        return [normalize(text.decode(errors="replace")) for text in texts]

    def _decoded(self, tokens: pa.Array | None) -> str | None:
        if tokens is None or tokens.null_count:
            return None
        ids, model = tokens.to_numpy(), self._model
        if ids.view(np.uint32).max(initial=0) >= len(model.lengths):
            return None
        return model.processor.decode(ids.tolist()) if len(ids) else ""

    def _encode_giants(
        self, docs: DataFrame, text_col: str, chunk_chars: int
    ) -> DataFrame:
        def split_into_chunks(texts: list[bytes]) -> list:
            context_chars = self._model.longest
            return [
                [
                    _split_with_context(text, chunk_chars, context_chars)
                    for text in self._normalized(texts)
                ]
            ]

        def compute_transitions(bodies: list[bytes], *context: list[str]) -> list:
            chunks = zip(map(bytes.decode, bodies), *context)
            return [[_transitions(self._model, *chunk) for chunk in chunks]]

        def backtrace_chunks(bodies: list[bytes], *context: list) -> list:
            return [
                _backtrace(self._model, [body.decode() for body in bodies], *context)
            ]

        large_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        schema = "chunks array<struct<body: string, before: string, after: string>>"
        large_df = with_computed_columns(
            large_df, split_into_chunks, schema, "text"
        ).drop("text")
        large_df = materialize(
            large_df.withColumn("giant", monotonically_increasing_id())
        )

        chunks_df = large_df.select(
            "giant", posexplode("chunks").alias("place", "chunk")
        )
        chunks_df = chunks_df.select("giant", "place", "chunk.*").repartition(
            "giant", "place"
        )
        schema = "matrix array<struct<source: int, target: int, score: double>>"
        matrices_df = with_computed_columns(
            chunks_df, compute_transitions, schema, "body", col("before"), col("after")
        )
        # A text is under 2 GB, which bounds the number of small matrices in each group.
        by_document = matrices_df.select("giant", "place", "matrix").groupBy("giant")
        states_df = by_document.applyInArrow(
            _scan, "giant long, place int, source int, target int"
        )

        context_cols = [col(name) for name in ("before", "source", "target")]
        # Force sort-merge joins: Spark knows only the compressed size of the texts and ids, which
        # does not bound the size of a broadcast.
        resolved_df = chunks_df.join(states_df.hint("merge"), ["giant", "place"])
        chunk_tokens_df = with_computed_columns(
            resolved_df, backtrace_chunks, "ids array<int>", "body", *context_cols
        )
        sorted_chunks = sort_array(collect_list(struct("place", "ids")))
        doc_tokens_df = chunk_tokens_df.groupBy("giant").agg(
            flatten(sorted_chunks["ids"]).alias("ids")
        )
        encoded_df = large_df.join(doc_tokens_df.hint("merge"), "giant")
        row = col("row").withField("token_ids", col("ids"))
        return encoded_df.select(row.alias("row")).select("row.*")


def _split_with_context(
    text: str, chunk_chars: int, context_chars: int
) -> list[tuple[str, str, str]]:
    """Split text into chunks, each with the left and right context that one token could span."""
    return [
        (
            text[i : i + chunk_chars],
            text[max(i - context_chars, 0) : i],
            text[i + chunk_chars : i + chunk_chars + context_chars],
        )
        for i in range(0, len(text) or 1, chunk_chars)
    ]


def _transitions(
    model: SentencePieceModel, body: str, left_context: str, right_context: str
) -> list[tuple]:
    """Return a chunk's finite transition matrix entries as (source state, target state, score)."""
    if model.splits_at_words:
        # Skip complete interior words, since they add the same score to every entry.
        body = _INNER_WORDS_PATTERN.sub("", body, count=1)
    text = left_context + body + right_context
    left = len(left_context)
    right = len(left_context) + len(body)
    starts = {start for start, _ in _token_spans_at(model, text, left)}
    right_spans = (
        _token_spans_at(model, text, right) if right_context else [(right, right)]
    )
    ends = {end if model.merges_pairs else start for start, end in right_spans}

    entries = []
    spans = sorted(itertools.product(starts, ends))
    for (start, end), ids in zip(
        spans, model.encode_spans([text[a:b] for a, b in spans])
    ):
        source = (left - start) * _LOOKBACK
        target = (right - end) * _LOOKBACK
        if model.merges_pairs and left_context:
            source += (lookahead := start + int(model.lengths[ids[0]]) - left)
            if lookahead <= 0:
                continue
        if model.merges_pairs and right_context:
            lookback = right - end + int(model.lengths[ids.pop()])
            target = lookback * _LOOKBACK + end - right
            if lookback < 0:
                continue
        entries.append((source, target, float(model.scores[ids].sum())))
    return entries


def _token_spans_at(
    model: SentencePieceModel, text: str, position: int
) -> list[tuple[int, int]]:
    """Return the spans of all candidate tokens that cover the character at `position`."""
    return [(position, position + 1)] + [
        (start, end)
        for start in range(max(position - model.longest + 1, 0), position + 1)
        for end in range(position + 1, min(start + model.longest, len(text)) + 1)
        if text[start:end] in model.pieces
    ]


def _scan(chunks: pa.Table) -> pa.Table:
    """Return each chunk's source and target state on the best path through one text."""
    chunks = chunks.sort_by("place")
    entries = [
        [x.to_numpy() for x in matrix.values.flatten()] for matrix in chunks["matrix"]
    ]
    states = [*(np.unique(sources) for sources, _, _ in entries), np.zeros(1, np.int32)]
    matrices = []
    for (sources, targets, scores), rows, columns in zip(entries, states, states[1:]):
        matrix, has_successor = np.full((len(rows), len(columns)), -np.inf), np.isin(
            targets, columns
        )
        indices = np.searchsorted(rows, sources[has_successor]), np.searchsorted(
            columns, targets[has_successor]
        )
        matrix[indices] = scores[has_successor]
        matrices.append(matrix)
    path = pa.array(
        [candidates[i] for candidates, i in zip(states, best_path(matrices))],
        pa.int32(),
    )
    chunk_keys = chunks.select(["giant", "place"])
    return chunk_keys.append_column("source", path[:-1]).append_column(
        "target", path[1:]
    )


def best_path(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the highest-scoring path from state 0 to state 0.

    Multiplies adjacent matrices pairwise, recursively finds the path through the products, and then
    recovers the state in the middle of each pair from the states on either side.
    """
    if len(matrices) == 1:
        if matrices[0][0, 0] == -np.inf:
            raise ValueError("no path leads through the matrices")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    coarse_path = best_path(products + matrices[2 * len(pairs) :])
    path = []
    for (left, right), source, target in zip(pairs, coarse_path, coarse_path[1:]):
        path += [source, int(np.argmax(left[source] + right[:, target]))]
    return path + coarse_path[len(pairs) :]


def _backtrace(
    model: SentencePieceModel,
    bodies: list[str],
    left_contexts: list[str],
    sources: list[int],
    targets: list[int],
) -> list[np.ndarray]:
    """Return each chunk's ids, including the token spanning its start but not the one at its end."""
    spans, previous_chars = [], []
    for body, left_context, source, target in zip(
        bodies, left_contexts, sources, targets
    ):
        start = len(left_context) - source // _LOOKBACK
        spans.append(left_context[start:] + body[: len(body) - target // _LOOKBACK])
        previous_chars.append(left_context[:start][-1:])
    ids_per_chunk = []
    for tokens, previous_ids in zip(
        model.encode(spans), model.encode_spans(previous_chars)
    ):
        ids = tokens.values.to_numpy()
        continues_unknown_run = previous_ids == [model.unknown] == ids[:1].tolist()
        ids_per_chunk.append(ids[1:] if continues_unknown_run else ids)
    return ids_per_chunk
