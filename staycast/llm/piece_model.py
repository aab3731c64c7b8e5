"""Executor-side SentencePiece model for normalising text and encoding pre-normalised text."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from staycast.llm.kernels import distinct, sizes_to_offsets

SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER_SPEC, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5
# A serialised normaliser spec with no character map, dummy prefix or whitespace trimming. Appending
# it to a model file overrides the model's own spec.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class SentencePieceModel:
    """A unigram or BPE model loaded from its serialised protobuf."""

    def __init__(self, model_proto: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )
        self.merges_pairs = _read_model_type(model_proto) == _BPE
        self.unknown = self.processor.unk_id()

        ids = list(range(self.processor.get_piece_size()))
        predicates = (
            self.processor.is_byte,
            self.processor.is_control,
            self.processor.is_unknown,
        )
        is_special = np.any([predicate(ids) for predicate in predicates], axis=0)
        vocab = self.processor.id_to_piece(ids)
        self.pieces = set(itertools.compress(vocab, ~is_special))
        self.lengths = np.where(is_special, 1, [len(piece) for piece in vocab])
        self.longest = int(self.lengths.max())
        self.scores = np.array(self.processor.get_score(ids))
        self.splits_at_words = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def encode_spans(self, spans: list[str]) -> list[list[int]]:
        """Encode each span of normalised text independently and return its token ids."""
        return self._verbatim.encode(spans, num_threads=1) if spans else []

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Like `encode_spans`, but encode each distinct word once if no piece spans two words."""
        utf8_texts = [text.encode() for text in texts]
        buffer = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        word_offsets = distinct(
            np.append(
                text_offsets, _word_starts(buffer if self.splits_at_words else b"")
            )
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, buffer))
        )
        words = words.dictionary_encode()
        word_tokens = pa.array(
            self.encode_spans(words.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        word_tokens = word_tokens.take(words.indices)
        ids = word_tokens.flatten().to_numpy()
        token_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]

        # Collapse consecutive unknown tokens into one, even across word boundaries.
        repeated_unknowns = (
            np.flatnonzero((ids[1:] == self.unknown) & (ids[:-1] == self.unknown)) + 1
        )
        repeated_unknowns = np.setdiff1d(repeated_unknowns, token_offsets)
        token_offsets = token_offsets - np.searchsorted(
            repeated_unknowns, token_offsets
        )
        return pa.ListArray.from_arrays(
            token_offsets, np.delete(ids, repeated_unknowns)
        )


load_model = functools.lru_cache(4)(SentencePieceModel)


def require_splittable(model_proto: bytes) -> None:
    """Raise ValueError unless a text's encoding can be reconstructed from overlapping spans."""
    model_type = _read_model_type(model_proto)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    pieces = (
        dict(_iter_protobuf_fields(value))
        for field, value in _iter_protobuf_fields(model_proto)
        if field == _PIECE
    )
    if model_type == _BPE and any(
        p.get(_TYPE) in (_USER_DEFINED, _UNUSED) for p in pieces
    ):
        raise ValueError(
            "BPE models with user-defined or unused pieces are not supported"
        )


def _word_starts(buffer: bytes) -> np.ndarray:
    """Return the byte offset at which each run of space markers begins."""
    data = np.frombuffer(buffer, np.uint8)
    marker = SPACE_MARKER.encode()
    offsets = np.flatnonzero(data == marker[0])
    offsets = offsets[
        (data[offsets + 1] == marker[1]) & (data[offsets + 2] == marker[2])
    ]
    return offsets[np.diff(offsets, prepend=offsets[:1]) != len(marker)]


def _read_model_type(model_proto: bytes) -> int:
    trainer_spec = b"".join(
        value
        for field, value in _iter_protobuf_fields(model_proto)
        if field == _TRAINER_SPEC
    )
    return dict(_iter_protobuf_fields(trainer_spec)).get(_TYPE, _UNIGRAM)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    stream = iter(message)
    while tag := _read_varint(stream):
        if tag & 7 == 0:
            yield tag >> 3, _read_varint(stream)
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or _read_varint(stream)
            yield tag >> 3, bytes(itertools.islice(stream, size))


def _read_varint(stream: Iterator[int]) -> int:
    value = 0
    for byte_index, byte in enumerate(stream):
        value |= (byte & 127) << 7 * byte_index
        if byte < 128:
            break
    return value
