"""Find and remove long repeated byte strings with sharded enhanced suffix arrays.

Every window of `min_bytes` has an anchor, its minimizer (the substring with the smallest hash;
Roberts et al., 2004), so equal windows have equal anchors. Consecutive windows that share an anchor
form a segment. A segment whose anchor is unique in the corpus cannot contain a repeat. The other
segments are grouped by anchor, and a suffix array over each shard of groups yields their maximal
repeats with all occurrences. Hashes are only used to partition and prune candidates; repeats are
confirmed by comparing bytes.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from staycast.llm.columns import row_key, temp_column_name
from staycast.llm.frequencies import UNIQUE, FrequencyLookup, map_with_frequencies
from staycast.llm.kernels import (
    GroupIndex,
    SubstringHashes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from staycast.llm.packing import group_by_partition, partition_count_for_texts
from staycast.llm.suffix_array import LEFT_DIVERSE, find_maximal_repeats
from staycast.llm.tasks import arrow_schema, with_computed_columns
from staycast.operators.relational import null_safe_join, with_group_totals
from staycast.sources.scratch import materialize

_POSITION_BITS = 24
_WINDOW_BATCH_SIZE = 1 << 18
_SHARD_BYTES = 2 << 20
_BAND_FAN_OUT = 20

# Each string to scan has its `text`, the preceding byte if any (`before`) and an occurrence count
# (`copies`). Strings that may share a repeat have the same `group`; `scope` controls how it splits.
_STRING_FIELDS = ("group", "scope", "before", "text")
_MATCH_SCHEMA = "digest binary, offset int, length int, opens boolean, repeat binary"


@dataclass(frozen=True)
class RepeatFinder:
    """Finds substrings of at least `min_bytes` UTF-8 bytes that occur more than once in a corpus.

    Occurrences may overlap or be in the same text, but a match never spans two texts. Null texts
    are treated as empty. Duplicate rows count as repeats regardless of their ids, and empty input
    gives empty results. Identical strings are scanned once, and groups with more than `max_group`
    distinct strings are split by content, so even a passage found in most documents is spread over
    many tasks.
    """

    min_bytes: int = 400
    id_col: str = "doc_id"
    text: str = "text"
    max_group: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= _WINDOW_BATCH_SIZE:
            raise ValueError(f"min_bytes must be from 1 to {_WINDOW_BATCH_SIZE}")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove every occurrence of every repeat from the texts.

        Adds `removed`, the merged removed spans as `start` and `end` byte offsets, and
        `kept_bytes`, the remaining content. `kept_bytes` is binary because a span boundary may fall
        inside a multi-byte character. Existing columns with these names are replaced.
        """

        def remove_spans(texts: list[bytes], matches: list) -> list:
            spans = [_merge_repeat_spans(text_matches) for text_matches in matches]
            cleaned_texts = []
            for text, removed in zip(texts, spans):
                bounds = [0, *itertools.chain(*removed), len(text)]
                cleaned_texts.append(
                    b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                )
            return [spans, cleaned_texts]

        schema = "removed array<struct<start: long, end: long>>, kept_bytes binary"
        return self._with_findings(docs, remove_spans, schema)

    def maximal_repeats(self, docs: DataFrame) -> DataFrame:
        """Return one row per occurrence of each maximal repeat.

        A repeat is maximal if extending it in either direction would lose an occurrence. The result
        has `repeat_sha256`, `n_bytes`, `n_occurrences`, the id and the `start` byte offset. The
        segment scan finds where repeats start; scanning the suffixes there gives the full lengths.
        """

        def extract_start_suffixes(texts: list[bytes], matches: list) -> list:
            return [
                [list(_repeat_start_suffixes(*pair)) for pair in zip(texts, matches)]
            ]

        schema = "suffixes array<struct<start: long, before: binary, text: binary>>"
        doc_suffixes = self._with_findings(
            docs.select(self.id_col, self.text), extract_start_suffixes, schema
        )
        scope = _length_scope(lit(self.min_bytes), lit(1 << 31))
        suffixes = doc_suffixes.select(col(self.id_col).alias("id"), inline("suffixes"))
        suffixes = materialize(
            _prepare_suffixes(suffixes.withColumn("copies", lit(1)), scope)
        )

        suffix_matches = self._scan(suffixes, _scan_suffixes, _split_suffix_groups)
        occurrences = null_safe_join(
            suffixes.select("id", "start", "digest"),
            suffix_matches,
            ["digest"],
            "inner",
        )
        repeats = occurrences.select(
            lower(F.hex("repeat")).alias("repeat_sha256"),
            col("length").cast("long").alias("n_bytes"),
            col("id").alias(self.id_col),
            "start",
        )
        return with_group_totals(repeats, ["repeat_sha256"], n_occurrences=count("*"))

    @property
    def _anchor_bytes(self) -> int:
        return max(1, self.min_bytes // 4)

    def _with_findings(
        self, docs: DataFrame, compute: Callable, schema: str
    ) -> DataFrame:
        """Compute columns from each text and its matches, as flat (start, end, opens) triples."""
        segments = map_with_frequencies(
            docs,
            lambda texts: self._segments(texts)[-1].view(np.uint64),
            self._repeated_segments,
            "starts array<long>, digest binary, group long, lead int, before binary, text binary",
            self.id_col,
            self.text,
        )
        scope = _band_scope(col("lead"), lit(self.min_bytes - self._anchor_bytes + 1))
        strings = segments.withColumns({"copies": size("starts"), "scope": scope})
        matches = self._scan(strings, self._scan_segments, self._divide_segments)

        segment_matches = null_safe_join(
            segments.select("key", "starts", "digest"), matches, ["digest"], "inner"
        )
        start = col("segment_start") + col("offset")
        triple = array(start, start + col("length"), col("opens").cast("long"))
        key_col = temp_column_name()
        matches_col = temp_column_name()
        by_text = segment_matches.withColumn(
            "segment_start", explode("starts")
        ).groupBy("key")
        text_matches = by_text.agg(flatten(collect_set(triple))).toDF(
            key_col, matches_col
        )
        joined = null_safe_join(
            docs.withColumn(key_col, row_key(self.id_col, self.text)),
            text_matches,
            [key_col],
        )
        computed = with_computed_columns(
            joined, compute, schema, self.text, col(matches_col)
        )
        return computed.drop(key_col, matches_col)

    def _segments(self, texts: list[bytes]) -> np.ndarray:
        """Return a column per segment: text index, start, window count, anchor offset and hash."""
        segment_batches = [np.zeros((5, 0), np.int64)]
        for index, text in enumerate(texts):
            for offset in range(0, len(text) - self.min_bytes + 1, _WINDOW_BATCH_SIZE):
                chunk = np.frombuffer(text, np.uint8)[offset:][
                    : _WINDOW_BATCH_SIZE + self.min_bytes - 1
                ]
                hashes = SubstringHashes(chunk).sliding(self._anchor_bytes)
                anchors = _sliding_argmin(
                    hashes, self.min_bytes - self._anchor_bytes + 1
                )
                starts, sizes = find_runs(anchors)
                text_indices = np.full(len(starts), index)
                keys = hashes[anchors[starts]].view(np.int64)
                segment_batches.append(
                    [
                        text_indices,
                        offset + starts,
                        sizes,
                        offset + anchors[starts],
                        keys,
                    ]
                )
        segments = np.concatenate(segment_batches, axis=1)
        segments[-1] = mix64(segments[-1]).view(np.int64)
        return segments

    def _repeated_segments(
        self, texts: list[bytes], frequency_lookup: FrequencyLookup
    ) -> list[tuple]:
        """Return one row per text and distinct segment whose anchor is not unique.

        Only the first row for each digest carries the segment's bytes and metadata.
        """
        segments = self._segments(texts)
        repeated = segments[:, frequency_lookup(segments[-1].view(np.uint64)) != UNIQUE]
        starts, fields_by_digest = defaultdict(list), {}
        for index, start, n_windows, anchor, group in map(
            np.ndarray.tolist, repeated.T
        ):
            prev_byte = texts[index][max(start - 1, 0) : start]
            content = texts[index][start : start + n_windows + self.min_bytes - 1]
            digest = hashlib.sha256(
                bytes([len(prev_byte)]) + prev_byte + content
            ).digest()[:16]
            starts[index, digest].append(start)
            fields_by_digest[digest] = group, anchor - start, prev_byte, content
        return [
            (index, offsets, digest, *fields_by_digest.pop(digest, [None] * 4))
            for (index, digest), offsets in starts.items()
        ]

    def _scan(
        self,
        strings: DataFrame,
        scan_fn: Callable[[pa.Table], Iterator[tuple]],
        split_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return `_MATCH_SCHEMA` rows per distinct string, recursively splitting skewed groups."""
        field_aggs = [
            first(name, ignorenulls=True).alias(name) for name in _STRING_FIELDS
        ]
        copies = F.sum("copies").alias("copies")
        strings = materialize(strings.groupBy("digest").agg(copies, *field_aggs))
        group_sizes = strings.filter("scope.divisible").groupBy("group").count()
        skewed_groups = materialize(
            group_sizes.filter(col("count") > self.max_group).select("group")
        )
        if skewed_groups.isEmpty():
            return _scan_shards(strings, scan_fn)

        matches = _scan_shards(
            strings.join(skewed_groups, "group", "left_anti"), scan_fn
        )
        parents = strings.join(skewed_groups, "group", "left_semi").withColumnRenamed(
            "digest", "parent"
        )
        children = materialize(split_fn(parents))
        child_matches = self._scan(children, scan_fn, split_fn)
        joined = null_safe_join(
            children.select("parent", "shift", "digest"),
            child_matches,
            ["digest"],
            "inner",
        )
        parent_cols = {"digest": col("parent"), "offset": col("offset") + col("shift")}
        return matches.unionByName(
            joined.withColumns(parent_cols).select(*matches.columns)
        )

    def _scan_segments(self, segments: pa.Table) -> Iterator[tuple]:
        """Return the longest match for each suffix that starts with a maximal repeat.

        Matches are truncated at the segment boundary. `opens` marks those that are left-maximal.
        """
        texts = segments["text"].to_pylist()
        segment_ids, offsets, prev_bytes, left_maximal = self._sparse_suffixes(
            segments, texts
        )
        suffixes = [
            texts[segment_id][offset:]
            for segment_id, offset in zip(segment_ids, offsets)
        ]
        max_lengths = {}
        for length, members in find_maximal_repeats(
            suffixes, prev_bytes, self.min_bytes
        ):
            for i in members:
                max_lengths.setdefault(i, length)
        return iter(
            {
                (segment_ids[i], offsets[i], n, left_maximal[i], None)
                for i, n in max_lengths.items()
            }
        )

    def _sparse_suffixes(self, segments: pa.Table, texts: list[bytes]) -> list[list]:
        """Select the suffixes for the sparse suffix array.

        A suffix qualifies if its first window is repeated, and that window is left-maximal or
        starts a segment.
        """
        content = np.frombuffer(b"".join(texts), np.uint8)
        bounds = sizes_to_offsets([len(text) for text in texts])
        n_windows = np.diff(bounds) - self.min_bytes + 1
        positions = concat_ranges(bounds[:-1], n_windows)
        segment_ids = np.repeat(np.arange(len(texts)), n_windows)
        offsets = positions - bounds[segment_ids]
        prev_bytes = content[positions - 1].astype(np.int16)
        prev_bytes[offsets == 0] = [
            _preceding_symbol(byte) for byte in segments["before"].to_pylist()
        ]

        windows = GroupIndex(
            SubstringHashes(content).between(positions, positions + self.min_bytes)
        )
        min_prev, max_prev = (
            windows.reduce(prev_bytes, ufunc) for ufunc in (np.minimum, np.maximum)
        )
        left_maximal = (min_prev != max_prev) | (min_prev == LEFT_DIVERSE)
        # Add a duplicated segment twice so that it matches itself.
        entry_counts = 1 + (
            (offsets == 0) & (segments["copies"].to_numpy()[segment_ids] > 1)
        )
        starts_segment = windows.reduce(offsets, np.minimum) == 0
        is_candidate = (windows.reduce(entry_counts) > 1) & (
            left_maximal | starts_segment
        )
        selected = np.repeat(
            np.arange(len(positions)), entry_counts * windows.spread(is_candidate)
        )
        prev_bytes[offsets == 0] = LEFT_DIVERSE
        return [
            x[selected].tolist()
            for x in (segment_ids, offsets, prev_bytes, windows.spread(left_maximal))
        ]

    def _divide_segments(self, segments: DataFrame) -> DataFrame:
        """Split segments into narrower bands of windows, by each window's distance to the anchor.

        All windows in a band share a core substring much longer than the anchor, which gives the
        new group key. At a width of one window, a group's strings differ only in the preceding byte.
        """
        anchor_offset = col("scope.lead")
        last_start = F.length("text") - self.min_bytes
        width = ceil(col("scope.width") / _BAND_FAN_OUT)
        bands = sequence(
            floor((anchor_offset - last_start) / width), floor(anchor_offset / width)
        )
        core_start = anchor_offset - col("band") * width
        low = greatest(core_start - width + 1, lit(0))
        high = least(core_start, last_start)
        subsegments = segments.withColumn("band", explode(bands)).select(
            "parent",
            "copies",
            low.cast("int").alias("shift"),
            xxhash64("band", _slice_text(core_start, self.min_bytes - width + 1)).alias(
                "group"
            ),
            _band_scope(anchor_offset - low, width).alias("scope"),
            when(low > 0, _slice_text(low - 1, lit(1)))
            .otherwise(col("before"))
            .alias("before"),
            _slice_text(low, high - low + self.min_bytes).alias("text"),
        )
        return subsegments.withColumn("digest", _digest())


def _scan_shards(
    strings: DataFrame, scan_fn: Callable[[pa.Table], Iterator[tuple]]
) -> DataFrame:
    """Apply `scan_fn` to shards of whole groups. Each match starts with its string's row index."""
    output_schema = arrow_schema(_MATCH_SCHEMA)

    def scan_shard(shard: pa.Table) -> pa.Table:
        if not (matches := list(scan_fn(shard))):
            return output_schema.empty_table()
        row_indices, *columns = map(list, zip(*matches))
        return pa.table(
            [shard["digest"].take(row_indices), *columns], schema=output_schema
        )

    partition_id = pmod(
        "group", lit(partition_count_for_texts(strings, _SHARD_BYTES))
    ).cast("int")
    return group_by_partition(strings.withColumn("part", partition_id)).applyInArrow(
        scan_shard, _MATCH_SCHEMA
    )


def _scan_suffixes(shard: pa.Table) -> Iterator[tuple]:
    """Yield every occurrence of each maximal repeat whose length is within its group's scope."""
    rows = shard.to_pylist()
    for _, row_indices in GroupIndex(shard["group"].to_numpy().view(np.uint64)):
        entries = [
            i for i in row_indices.tolist() for _ in range(min(rows[i]["copies"], 2))
        ]
        scope = rows[entries[0]]["scope"]
        texts = [rows[i]["text"] for i in entries]
        prev_bytes = [_preceding_symbol(rows[i]["before"]) for i in entries]
        for length, members in find_maximal_repeats(texts, prev_bytes, scope["low"]):
            if length < scope["high"]:
                repeat_digest = hashlib.sha256(texts[members[0]][:length]).digest()
                yield from {
                    (entries[member], 0, length, True, repeat_digest)
                    for member in members
                }


def _split_suffix_groups(suffixes: DataFrame) -> DataFrame:
    """Split the length range: short repeats use truncated suffixes, long ones smaller groups."""
    low = col("scope.low")
    high = col("scope.high")
    split_point = least(floor((low + high) / 2), 2 * low)
    subranges = explode(
        array(_length_scope(low, split_point), _length_scope(split_point, high))
    )
    return _prepare_suffixes(suffixes.withColumn("half", subranges), col("half"))


def _prepare_suffixes(strings: DataFrame, scope: Column) -> DataFrame:
    """Filter, truncate and key strings to search for common prefixes with lengths in `scope`."""
    scoped = strings.withColumn("scope", scope).filter(
        F.length("text") >= col("scope.low")
    )
    group = xxhash64("scope", _slice_text(lit(0), col("scope.low")))
    text = _slice_text(lit(0), least("scope.high", F.length("text")))
    grouped = scoped.withColumns({"group": group, "text": text, "shift": lit(0)})
    return grouped.withColumn("digest", _digest())


def _band_scope(anchor_offset: Column, width: Column) -> Column:
    """Build a segment's scope from its anchor offset and its group's maximum windows per segment."""
    return struct(
        anchor_offset.alias("lead"),
        width.alias("width"),
        (width > 1).alias("divisible"),
    )


def _length_scope(low: Column, high: Column) -> Column:
    bounds = low.cast("long").alias("low"), high.cast("long").alias("high")
    return struct(*bounds, (high - low > 1).alias("divisible"))


def _slice_text(start: Column, length: Column) -> Column:
    return col("text").substr((start + 1).cast("int"), length.cast("int"))


def _digest() -> Column:
    context = concat_ws(" ", "group", F.hex("before"), lit("")).cast("binary")
    return unhex(substring(sha2(concat(context, "text"), 256), 1, 32))


def _preceding_symbol(prev_byte: bytes) -> int:
    return prev_byte[0] if prev_byte else LEFT_DIVERSE


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each window, using range doubling."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while step := min(span, width - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & ((1 << _POSITION_BITS) - 1)).view(np.int64)


def _merge_repeat_spans(matches: list[int] | None) -> list[tuple[int, int]]:
    """Merge a text's overlapping or adjacent matches into disjoint spans."""
    spans = []
    for start, end in sorted(zip(matches[::3], matches[1::3])) if matches else ():
        if spans and start <= spans[-1][1]:
            start = spans[-1][0]
            end = max(end, spans.pop()[1])
        spans.append((start, end))
    return spans


def _repeat_start_suffixes(text: bytes, matches: list[int] | None) -> Iterator[tuple]:
    """Yield the suffix at each left-maximal match, truncated at the end of its merged span."""
    ends = np.array([end for _, end in _merge_repeat_spans(matches)])
    for start in (
        set(itertools.compress(matches[::3], matches[2::3])) if matches else ()
    ):
        end = ends[np.searchsorted(ends, start, "right")]
        yield start, text[max(start - 1, 0) : start], text[start:end]
