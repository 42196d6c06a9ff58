"""Counts keyed by 64-bit hash, stored as sorted arrays in files that workers memory-map.

Adjacent sorted hashes share their leading bits, so those bits are not stored. The highest bits
select the file (*bucket*), the next select a *slot* in the bucket's directory, and a binary search
within the slot compares the bits that follow (*tail*). Most keys share a few distinct rows of
counts, so rows are dictionary-encoded and each key stores only a *code*. This uses about six bytes
per key.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np

from landledger.llm.support.array_files import mmap_arrays, write_arrays
from landledger.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from landledger.llm.support.words import ODD_MULTIPLIER, mix64

KEYS_PER_SLOT = 16
MAX_MAPPED_FILES = 4096

# Takes a table and distinct keys in ascending order; returns arrays of non-negative values for them.
SearchFn = Callable[["HashArrays", np.ndarray], np.ndarray]


def sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, and the offsets of the sorted runs of equal hashes.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low
    bits of its key. A second sort corrects the few keys that differ only in those bits.
    """
    index_bits = len(keys).bit_length()
    packed = (keys >> index_bits << index_bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (2**index_bits - 1)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        fixup_order = np.argsort(keys, kind="stable")
        order = order.take(fixup_order)
        keys = keys.take(fixup_order)
    return order, run_offsets(keys)


def distinct_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and each input key's dense rank."""
    order, offsets = sort_hashes(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = parent_indices(np.diff(offsets))
    return order.take(offsets[:-1]), ranks


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key and the sum of its values, in ascending key order."""
    order, offsets = sort_hashes(keys)
    starts = offsets[:-1]
    return order[starts], np.add.reduceat(
        values.take(order, axis=0), starts, dtype=np.int64
    )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of an integer matrix."""
    hashes = np.full(len(rows), ODD_MULTIPLIER, np.uint64)
    for column in rows.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


class HashArrays:
    """A model lookup table with ``n_counts`` counts per key, in ``2 ** bucket_bits`` buckets.

    With 32-bit tails, the false match rate is about 1 in 2 ** 28, regardless of table size. With
    64-bit tails, lookups are exact.

    Empty buckets have no file. To distinguish them from missing files, ``manifest`` is a bitmap of
    the written buckets, least significant bit first. Without it, every bucket is assumed to exist.
    """

    def __init__(
        self,
        uri: str,
        bucket_bits: int,
        n_counts: int = 1,
        tail_bits: int = 32,
        manifest: bytes | None = None,
    ) -> None:
        self.uri = uri
        self.bucket_bits = bucket_bits
        self.n_counts = n_counts
        self.tail_bits = tail_bits
        self.manifest = manifest
        self._keeps_copies = True
        self._mapped: dict[int, dict[str, np.ndarray]] = {}

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self.bucket_bits)).view(np.int64)

    def write(self, bucket: int, sorted_keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a bucket file with one row of counts per key. Idempotent across task retries."""
        n_slots = 2 ** (len(sorted_keys) // KEYS_PER_SLOT).bit_length()
        slots, tails = self._split(sorted_keys, n_slots)
        unique_idx, codes = distinct_hashes(hash_rows(counts))
        write_arrays(
            self._file(bucket),
            directory=lengths_to_offsets(np.bincount(slots, minlength=n_slots)).astype(
                np.int32
            ),
            tails=tails,
            codes=codes.astype(np.min_scalar_type(len(unique_idx) - 1)),
            counts=counts[unique_idx].ravel(),
        )

    def has_file(self, bucket: int) -> bool:
        if self.manifest is None:
            return True
        byte, bit = divmod(bucket, 8)
        return byte < len(self.manifest) and bool(self.manifest[byte] >> bit & 1)

    def read(self, bucket: int) -> dict[str, np.ndarray]:
        """Return a bucket's memory-mapped arrays (zero-copy). Raises if its file is missing."""
        if bucket not in self._mapped:
            if len(self._mapped) == MAX_MAPPED_FILES:
                self._mapped.popitem()
            self._mapped[bucket] = mmap_arrays(self._file(bucket), self._keeps_copies)
        return self._mapped[bucket]

    @contextmanager
    def briefly_mapped(self) -> Iterator["HashArrays"]:
        """Release the files mapped within this context, and their local copies, on exit."""
        self._keeps_copies = False
        try:
            yield self
        finally:
            self._keeps_copies = True
            self._mapped.clear()

    def counts_in(self, bucket: int, rows: np.ndarray | slice) -> np.ndarray:
        """Return the counts for the given rows of a non-empty bucket."""
        arrays = self.read(bucket)
        return (
            arrays["counts"]
            .reshape(-1, self.n_counts)
            .take(arrays["codes"][rows], axis=0)
        )

    def look_up(self, keys: np.ndarray, search_fn: SearchFn) -> np.ndarray:
        """Apply ``search_fn`` to the sorted, deduplicated keys and return results in input order."""
        unique_idx, inverse_idx = distinct_hashes(keys)
        return search_fn(self, keys.take(unique_idx)).T.take(inverse_idx, axis=0).T

    def look_up_sorted(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's row index within its bucket, and one array per count.

        Missing keys get row -1 and zero counts.
        """
        rows = np.full(len(sorted_keys), -1)
        counts = np.zeros((len(sorted_keys), self.n_counts), np.int64)
        buckets = self.bucket_of(sorted_keys)
        for start, stop in pairwise(run_offsets(buckets).tolist()):
            bucket = int(buckets[start])
            if self.has_file(bucket):
                matched_idx, positions = self._search(
                    sorted_keys[start:stop], self.read(bucket)
                )
                rows[start + matched_idx] = positions
                counts[start + matched_idx] = self.counts_in(bucket, positions)
        return rows, counts.T

    def _search(
        self, keys: np.ndarray, arrays: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return matched key indices and their bucket positions, using vectorised binary search."""
        directory = arrays["directory"]
        stored_tails = arrays["tails"]
        slots, tails = self._split(keys, len(directory) - 1)
        first = directory.take(slots)
        last = directory[1:].take(slots) - np.int64(1)
        positions = first.astype(np.int64)
        for power in reversed(range(int((last - first).max()).bit_length())):
            probes = np.minimum(positions + 2**power, last)
            probes *= stored_tails.take(probes, mode="clip") <= tails
            np.maximum(positions, probes, out=positions)
        matched_idx = np.flatnonzero(
            (first <= last) & (stored_tails.take(positions, mode="clip") == tails)
        )
        return matched_idx, positions[matched_idx]

    def _split(self, keys: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        slot_bits = n_slots.bit_length() - 1
        shifted_keys = keys << self.bucket_bits
        tails = (shifted_keys << slot_bits) >> (64 - self.tail_bits)
        return (shifted_keys >> (64 - slot_bits)).view(np.int64), tails.astype(
            f"uint{self.tail_bits}"
        )

    def _file(self, bucket: int) -> str:
        return f"{self.uri}/{bucket:08d}.arrow"


def find_counts(table: HashArrays, sorted_keys: np.ndarray) -> np.ndarray:
    """A ``SearchFn`` that returns each key's counts, or zeros for missing keys."""
    return table.look_up_sorted(sorted_keys)[1]


def find_rows_and_counts(table: HashArrays, sorted_keys: np.ndarray) -> np.ndarray:
    """A ``SearchFn`` that returns each key's 1-based row number (0 if missing), then its counts."""
    rows, counts = table.look_up_sorted(sorted_keys)
    return np.column_stack([rows + 1, *counts]).T
