"""Detect benchmark contamination by approximate string matching with a q-gram lemma filter.

A window of m characters that matches a text with at most k edits shares at least m + 1 - q(k + 1)
of its q-grams with it, all within k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen,
Stoye and Myers, 2006). Shared q-grams are counted in overlapping bands of diagonals, and only bands
that meet this bound are aligned, so the filter has no false negatives. The benchmark is indexed in
blocks that workers memory-map; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from staycast.llm.columns import text_bytes
from staycast.llm.kernels import (
    GroupIndex,
    SubstringHashes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from staycast.llm.letters import SEPARATOR_CODE, to_code_points, fold
from staycast.llm.packing import group_by_partition
from staycast.llm.task_files import (
    map_arrays,
    downcast_unsigned,
    unique_dir_path,
    save_arrays,
)
from staycast.llm.tasks import with_computed_columns

BLOCK_BYTES = 2 << 20

# Adjacent windows of an item overlap, so their hits are counted together as one segment.
_WINDOWS_PER_SEGMENT = 16
# Each hit is packed into one integer: (segment << _DIAGONAL_BITS) + diagonal + _DIAGONAL_OFFSET.
_DIAGONAL_BITS = 36
_DIAGONAL_OFFSET = 1 << 32
_HIT_BATCH_SIZE = 1 << 21
_ALIGNMENT_BATCH_SIZE = 1 << 12
# Each alignment cell is encoded as edits * _EDIT_COST + starting diagonal.
_EDIT_COST = 1 << 12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item in a text.

    Matching is case-insensitive and collapses runs of punctuation and whitespace to one space.
    Items are split into sliding windows of `window` characters with stride `step`; a shorter item
    is a single window. An item matches if any window has at most `error_rate` edits per character,
    capped so that one q-gram stays intact. Items shorter than `min_chars` are skipped because they
    are insufficient evidence of contamination.
    """

    window: int = 80
    step: int = 16
    error_rate: float = 0.1
    q: int = 7
    min_chars: int = 30

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.window <= 1000 or self.step < 1:
            raise ValueError(
                "need 1 <= q <= min_chars <= window <= 1000, and a positive step"
            )
        if self.error_rate < 0:
            raise ValueError("the error rate cannot be negative")

    def edit_budget(self, length: int) -> int:
        return min(int(self.error_rate * length + 1e-9), length // self.q - 1)

    def window_starts(self, item_length: int) -> list[int]:
        last = max(item_length - self.window, 0)
        return (
            [*range(0, last, self.step), last] if item_length >= self.min_chars else []
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Inverted q-gram index of a benchmark, stored in blocks of bounded size."""

    folder: str
    n_blocks: int
    rule: MatchRule

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        rule: MatchRule = MatchRule(),
        id_col: str = "item_id",
        text_col: str = "text",
        output_dir: str | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> BenchmarkIndex:
        """Index all items in a new directory under `output_dir`.

        Ids must be integers or null. Null items, empty items and an empty benchmark produce no
        matches. Duplicate rows are indexed once.
        """
        item_id = col(id_col).cast("long").alias("id")
        items = benchmark.select(item_id, text_bytes(text_col).alias("text")).distinct()
        n_blocks = (
            items.agg(F.sum(F.length("text"))).first()[0] or 0
        ) // block_bytes + 1
        index = cls(unique_dir_path(benchmark.sparkSession, output_dir), n_blocks, rule)
        partitioned = items.withColumn(
            "part", pmod(F.hash("id", "text"), lit(n_blocks))
        )
        blocks = group_by_partition(partitioned, n_blocks)
        write_stats = blocks.applyInArrow(
            lambda key, rows: index._write(key, rows), "windows long"
        )
        write_stats.agg(F.sum("windows")).first()
        return index

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `contaminated` and `matches` columns, replacing any existing ones.

        Each match has an `item_id`, the `start` and `end` character offsets of the span covered by
        its matching windows, and the minimum `edits` across those windows. Null and empty texts
        never match, and identical texts get identical results.
        """
        match_type = "struct<item_id: long, start: int, end: int, edits: int>"
        schema = f"contaminated boolean, matches array<{match_type}>"
        return with_computed_columns(
            docs, self._match_texts, schema, text_col, batch_bytes=1 << 19
        )

    def drop_contaminated(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Drop rows that match a benchmark item, preserving the input columns."""
        wrapped = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        return self.find(wrapped).filter(~col("contaminated")).select("row.*")

    @property
    def _band(self) -> int:
        """Band width: the maximum number of diagonals that a valid alignment can span."""
        return self.rule.edit_budget(self.rule.window) + 1

    def _write(self, partition_key: tuple[pa.Scalar], items: pa.Table) -> pa.Table:
        rule = self.rule
        items = items.filter(items["text"].is_valid())
        texts = _NormalizedTexts(items["text"].to_pylist(), margin=0)
        windows, segments = [], []
        for item_idx, (offset, size) in enumerate(
            zip(texts.starts.tolist(), texts.sizes.tolist())
        ):
            starts, length = rule.window_starts(size), min(size, rule.window)
            for i in range(0, len(starts), _WINDOWS_PER_SEGMENT):
                chunk = [
                    offset + start for start in starts[i : i + _WINDOWS_PER_SEGMENT]
                ]
                segments.append(
                    (
                        item_idx,
                        length,
                        rule.edit_budget(length),
                        len(windows),
                        len(chunk),
                    )
                )
                windows += chunk
        windows = np.array(windows, np.int64)
        item_idx, length, budget, first, n_windows = (
            np.array(segments, np.int64).reshape(-1, 5).T
        )

        n_grams = windows[first + n_windows - 1] + length - windows[first] - rule.q + 1
        positions = concat_ranges(windows[first], n_grams)
        segment_ids = np.repeat(np.arange(len(item_idx)), n_grams)
        slot_bits = len(positions).bit_length() + 2
        slots = _slots(
            SubstringHashes(texts.symbols).sliding(rule.q)[positions], slot_bits
        )
        postings = (segment_ids << _DIAGONAL_BITS) + _DIAGONAL_OFFSET - positions
        slot_sizes = np.bincount(slots, minlength=1 << slot_bits)
        save_arrays(
            f"{self.folder}/{partition_key[0].as_py()}",
            symbols=texts.symbols,
            slot_sizes=downcast_unsigned(slot_sizes),
            slot_starts=downcast_unsigned(sizes_to_offsets(slot_sizes)),
            postings=postings[np.argsort(slots)],
            window_starts=windows,
            first_window=first,
            n_windows=n_windows,
            length=length,
            budget=budget,
            least_hits=length + 1 - rule.q * (budget + 1),
            item_id=items["id"].fill_null(0).to_numpy()[item_idx],
            has_id=items["id"].is_valid().to_numpy()[item_idx].astype(np.uint8),
        )
        return pa.table({"windows": [len(windows)]})

    def _match_texts(self, texts: list[bytes]) -> list:
        # Pad the texts so that no alignment within the edit budget can span two of them.
        normalized = _NormalizedTexts(texts, margin=self._band)
        hashes = SubstringHashes(normalized.symbols).sliding(self.rule.q)
        matches = [[] for _ in texts]
        for block in (map_arrays(f"{self.folder}/{n}") for n in range(self.n_blocks)):
            for hits in self._hits(block, hashes):
                bands = self._bands(block, hits)
                for segment, start, end, edits in self._align(block, normalized, bands):
                    text_idx, start, end = normalized.locate(start, end)
                    item_id = (
                        int(block["item_id"][segment])
                        if block["has_id"][segment]
                        else None
                    )
                    matches[text_idx].append((item_id, start, end, edits))
        return [
            [bool(windows) for windows in matches],
            [_merge_overlapping_windows(windows) for windows in matches],
        ]

    def _hits(
        self, block: dict[str, np.ndarray], hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted q-gram hits in overlapping batches to bound memory on repetitive texts."""
        slots = _slots(hashes, len(block["slot_sizes"]).bit_length() - 1)
        sizes = block["slot_sizes"].take(slots)
        offsets = np.flatnonzero(sizes)
        starts = block["slot_starts"].take(slots[offsets])
        sizes = sizes[offsets].astype(np.int64)
        for first, count in zip(*find_runs(np.cumsum(sizes) // _HIT_BATCH_SIZE)):
            batch = slice(first, first + count + self.rule.window + self._band)
            hits = block["postings"].take(concat_ranges(starts[batch], sizes[batch]))
            hits += np.repeat(offsets[batch], sizes[batch])
            hits.sort()
            yield hits

    def _bands(self, block: dict[str, np.ndarray], hits: np.ndarray) -> np.ndarray:
        """Return the distinct starts of bands with enough hits, rounded down to band boundaries."""
        min_hits = int(block["least_hits"].min())
        ends = hits[min_hits - 1 :]
        starts = np.flatnonzero(ends - hits[: len(ends)] < self._band)
        segment_ids = hits[starts] >> _DIAGONAL_BITS
        ends = starts + block["least_hits"][segment_ids] - 1
        in_budget = (
            hits.take(ends, mode="clip") - hits[starts] <= block["budget"][segment_ids]
        )
        return (
            np.unique(hits[starts[in_budget & (ends < len(hits))]] // self._band)
            * self._band
        )

    def _align(
        self, block: dict[str, np.ndarray], texts: _NormalizedTexts, bands: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (segment, start, end, edits) for each window that matches near a candidate band."""
        segment_ids = bands >> _DIAGONAL_BITS
        n_windows = block["n_windows"][segment_ids]
        windows = block["window_starts"][
            concat_ranges(block["first_window"][segment_ids], n_windows)
        ]
        diagonals = np.repeat(
            bands - (segment_ids << _DIAGONAL_BITS) - _DIAGONAL_OFFSET, n_windows
        )
        segment_ids = np.repeat(segment_ids, n_windows)
        for length, indices in GroupIndex(block["length"][segment_ids]):
            budget = self.rule.edit_budget(length)
            for batch in np.array_split(
                indices, len(indices) // _ALIGNMENT_BATCH_SIZE + 1
            ):
                region_starts = windows[batch] + diagonals[batch] - budget
                offsets = np.arange(length + 2 * budget + self._band - 1)[:, None]
                patterns = block["symbols"][windows[batch] + offsets[:length]]
                regions = texts.symbols.take(region_starts + offsets, mode="clip")
                starts, ends, edits = _banded_alignments(patterns, regions)
                columns = (
                    segment_ids[batch],
                    region_starts + starts,
                    region_starts + ends,
                    edits,
                )
                yield from zip(
                    *(column[edits <= budget].tolist() for column in columns)
                )


class _NormalizedTexts:
    """Case-folded texts without punctuation, concatenated with `margin` zeros around each."""

    def __init__(self, texts: list[bytes], margin: int) -> None:
        code_points, self._offsets = to_code_points(texts)
        folded = fold(code_points)
        keep_mask = folded != SEPARATOR_CODE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self._kept = np.flatnonzero(keep_mask)
        self._bounds = np.searchsorted(self._kept, self._offsets)
        # Each text containing a word now has one trailing separator, which its size excludes.
        self.sizes = np.maximum(np.diff(self._bounds) - 1, 0)
        symbols = folded[self._kept]
        symbols[self._bounds[1:][self.sizes > 0] - 1] = 0
        self.symbols = np.insert(symbols, np.repeat(self._bounds, margin), 0)
        self.starts = self._bounds[:-1] + margin * np.arange(1, len(texts) + 1)

    def locate(self, start: int, end: int) -> tuple[int, int, int]:
        """Map a span of symbols to its text index and original start and end character offsets."""
        idx = int(np.searchsorted(self.starts, end - 1, "right")) - 1
        local_span = np.clip(
            np.array([start, end - 1]) - self.starts[idx], 0, self.sizes[idx] - 1
        )
        first, last = (
            self._kept[self._bounds[idx] + local_span] - self._offsets[idx]
        ).tolist()
        return idx, first, last + 1


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def _banded_alignments(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, end and edit distance of each pattern's best alignment in its region.

    Each column is one pattern-region pair. The band width is `len(regions) - len(patterns) + 1`.
    """
    width = len(regions) - len(patterns) + 1
    diagonals = np.arange(width, dtype=np.int32)[:, None]
    costs = np.repeat(diagonals, patterns.shape[1], axis=1)
    gap_costs = diagonals * _EDIT_COST
    for i, symbols in enumerate(patterns):
        next_costs = costs + (regions[i : i + width] != symbols) * np.int32(_EDIT_COST)
        np.minimum(next_costs[:-1], costs[1:] + _EDIT_COST, out=next_costs[:-1])
        costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
    edits, starts = np.divmod(costs.min(axis=0), _EDIT_COST)
    return starts, len(patterns) + costs.argmin(axis=0), edits


def _merge_overlapping_windows(windows: list[tuple]) -> list[tuple]:
    """Merge each item's overlapping windows into spans, sorted by start offset."""
    spans, last_span_by_item = [], {}
    for item_id, start, end, edits in sorted(windows, key=lambda w: (w[1:], str(w[0]))):
        span = last_span_by_item.get(item_id)
        if span and start <= span[2]:
            span[2:] = max(span[2], end), min(span[3], edits)
        else:
            last_span_by_item[item_id] = [item_id, start, end, edits]
            spans.append(last_span_by_item[item_id])
    return list(map(tuple, spans))
