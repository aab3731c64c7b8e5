"""A lookup table from 64-bit hashes to integer records, in sharded, sorted, memory-mapped arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from staycast.llm.kernels import GroupIndex, hash_columns, sizes_to_offsets
from staycast.llm.task_files import map_arrays, downcast_unsigned, save_arrays

_SEARCH_BITS = 4


@dataclass(frozen=True)
class ShardedHashTable:
    """Maps each hash to a record of `width` non-negative integers, with one file per shard.

    Hashes are sorted within a shard. Their leading bits select a bucket of about a dozen entries
    through an offset array, so only the next 32 bits are stored as a fingerprint. This gives about
    3 false positives per billion lookups of missing keys. Set `whole_keys` to store all 64 bits.
    Records are dictionary-encoded because they are highly repetitive.
    """

    folder: str
    n_shards: int
    width: int
    whole_keys: bool = False

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return keys % self.n_shards

    def write(
        self, shard: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write one shard. `keys` must be sorted and distinct."""
        bucket_bits = max(1, len(keys).bit_length() - _SEARCH_BITS)
        buckets, fingerprints = self._split(keys, bucket_bits)
        record_groups = GroupIndex(hash_columns(columns))
        save_arrays(
            f"{self.folder}/{shard}",
            offsets=downcast_unsigned(
                sizes_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
            ),
            tails=fingerprints,
            numbers=record_groups.spread(
                downcast_unsigned(np.arange(len(record_groups.keys)))
            ),
            records=downcast_unsigned(
                np.concatenate([column[record_groups.first] for column in columns])
            ),
            uses=downcast_unsigned(record_groups.sizes),
        )

    def records(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct records in columnar form, and the number of keys per record."""
        arrays = map_arrays(f"{self.folder}/{shard}")
        return arrays["records"].reshape(self.width, -1), arrays["uses"]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up `keys` and return their records in columnar form, with zeros for missing keys."""
        shard_groups = GroupIndex(self.shard_of(keys))
        record_chunks = [np.zeros((self.width, 1), np.uint8)]
        n_records = 1
        record_indices = np.zeros(len(keys), np.int64)
        for shard, key_indices in shard_groups:
            arrays = map_arrays(f"{self.folder}/{shard}")
            hits, entries = self._search(
                arrays["offsets"], arrays["tails"], keys[key_indices]
            )
            record_chunks.append(
                self.records(shard)[0].take(arrays["numbers"][entries], axis=1)
            )
            record_indices[key_indices[hits]] = np.arange(
                n_records, n_records + len(entries)
            )
            n_records += len(entries)
        return np.concatenate(record_chunks, axis=1).take(record_indices, axis=1)

    def _search(
        self, offsets: np.ndarray, fingerprints: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and entry indices of matches, using a vectorised binary search of buckets."""
        buckets, targets = self._split(keys, (len(offsets) - 1).bit_length() - 1)
        entries = offsets[buckets].astype(np.int64)
        sizes = offsets[buckets + 1] - entries
        key_indices = np.flatnonzero(sizes)
        entries = entries[key_indices]
        sizes = sizes[key_indices]
        targets = targets[key_indices]
        for _ in range(int(sizes.max(initial=1) - 1).bit_length()):
            half = sizes >> 1
            entries += half * (fingerprints[entries + half] <= targets)
            sizes -= half
        is_match = fingerprints[entries] == targets
        return key_indices[is_match], entries[is_match]

    def _split(
        self, keys: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = (
            keys if self.whole_keys else (keys << bucket_bits >> 32).astype(np.uint32)
        )
        return (keys >> (64 - bucket_bits)).view(np.int64), fingerprints
