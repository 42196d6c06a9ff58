"""Exact filters that prune candidate line pairs without comparing their tokens.

Implements the length, positional and bitmap (Sandes et al., 2020) filters. Each token toggles one
bit of its line's bitmap. Shared tokens toggle the same bits, so the Hamming distance of two bitmaps
is a lower bound on the number of differing tokens. The bitmap filter prunes pairs the others miss:
lines built from the same few phrases, such as filled-in forms.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from landledger.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)

# Bitmap width in 64-bit words is a power of two. It is capped because the bitmap is shuffled with
# every prefix token. At the cap the filter prunes fewer pairs, but never drops a true match.
TOKENS_PER_WORD = 48
MAX_BITMAP_WORDS = 64

PAIRS_PER_BATCH = 2**16


def build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a bitmap for each token set."""
    sizes = np.diff(offsets)
    target_words = np.clip(sizes / TOKENS_PER_WORD, 1, MAX_BITMAP_WORDS)
    n_bits = 64 * 2 ** np.ceil(np.log2(target_words)).astype(np.int64)
    bit_offsets = lengths_to_offsets(n_bits)
    bit_positions = tokens.view(np.int64) & np.repeat(n_bits - 1, sizes)
    flip_counts = np.bincount(
        bit_positions + np.repeat(bit_offsets[:-1], sizes), minlength=bit_offsets[-1]
    )
    return to_binary_array(np.packbits(flip_counts & 1), bit_offsets // 8)


def build_narrow_bitmaps(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Build a 64-bit bitmap for each token set. All sets must be non-empty."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (tokens & 63), starts).view(np.int64)


def is_similar(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, similarity: Fraction
) -> Column | np.ndarray:
    """Check ``overlap / (total_size - overlap) >= similarity`` using integer arithmetic."""
    numerator, denominator = similarity.as_integer_ratio()
    return overlap * (numerator + denominator) >= total_size * numerator


def generate_candidate_pairs(
    tiles: pa.RecordBatch, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Pair each probe ``line_id`` with the ``earlier`` targets in its tile that pass the filters.

    The batch must contain complete tiles, each sorted by line, with a line's probe row before its
    target (``is_offer``) row. The positional bound is valid at the first token two lines share, so
    every true match passes at that token.
    """
    ids, sizes, positions = (
        tiles[name].to_numpy() for name in ("line_id", "size", "position")
    )
    remaining_tokens = sizes - positions
    bitmaps = _FoldedBitmaps(tiles["bitmap"])
    for probes, targets in _iter_pair_batches(tiles):
        probe_sizes = sizes.take(probes)
        target_sizes = sizes.take(targets)
        length_mask = is_similar(
            np.minimum(probe_sizes, target_sizes),
            probe_sizes + target_sizes,
            similarity,
        )
        max_overlap = np.minimum(
            remaining_tokens.take(probes), remaining_tokens.take(targets)
        )
        passed = np.flatnonzero(
            length_mask
            & is_similar(max_overlap, probe_sizes + target_sizes, similarity)
        )

        probes = probes[passed]
        targets = targets[passed]
        total_sizes = probe_sizes[passed] + target_sizes[passed]
        max_overlap = (total_sizes - bitmaps.differing_bits(probes, targets)) // 2
        passed = is_similar(max_overlap, total_sizes, similarity)
        yield pa.record_batch(
            {"line_id": ids[probes[passed]], "earlier": ids[targets[passed]]}
        )


def has_candidate(postings: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return a mask of the postings that pass the filters with another posting of the same token.

    Postings must be sorted by ``token`` and also have ``size``, ``position`` and a 64-bit ``bitmap``.
    """
    rows = np.arange(2 * len(postings)) // 2
    tiles = {
        "tile": postings["token"][rows],
        "is_offer": np.arange(len(rows)) % 2 == 1,
        "line_id": rows,
        "size": postings["size"][rows].astype(np.int64),
        "position": postings["position"][rows],
        "bitmap": to_binary_array(postings["bitmap"][rows], np.arange(len(rows) + 1)),
    }
    mask = np.zeros(len(postings), bool)
    for pairs in (
        generate_candidate_pairs(pa.record_batch(tiles), similarity)
        if len(rows)
        else ()
    ):
        mask[np.concatenate(pairs.columns)] = True
    return mask


def _iter_pair_batches(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices pairing each probe with earlier targets in its tile."""
    is_target = tiles["is_offer"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(~is_target)
    targets = np.flatnonzero(is_target)
    target_offsets = lengths_to_offsets(is_target)
    tile_offsets = run_offsets(tiles["tile"].to_numpy())
    starts = np.repeat(target_offsets[tile_offsets[:-1]], np.diff(tile_offsets))[probes]
    counts = target_offsets[probes] - starts
    for batch in slices_by_weight(counts, PAIRS_PER_BATCH):
        yield np.repeat(probes[batch], counts[batch]), targets[
            concat_ranges(starts[batch], counts[batch])
        ]


class _FoldedBitmaps:
    """Bitmaps precomputed at each width. XORing a bitmap's halves gives the half-width bitmap."""

    def __init__(self, bitmaps: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(bitmaps)
        self._widths = np.diff(offsets) // 8
        words = np.zeros((len(bitmaps), self._widths.max()), np.uint64)
        words[np.arange(words.shape[1]) < self._widths[:, None]] = data.view(np.uint64)
        self._by_width = {words.shape[1]: words}
        while words.shape[1] > self._widths.min():
            words = np.bitwise_xor(*np.hsplit(words, 2))
            self._by_width[words.shape[1]] = words

    def differing_bits(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the Hamming distance for each pair of rows, at the narrower bitmap's width."""
        widths = np.minimum(self._widths.take(rows), self._widths.take(others))
        distances = np.empty(len(rows), np.int64)
        for width, words in self._by_width.items():
            pairs = np.flatnonzero(widths == width)
            diff_bits = words.take(rows[pairs], axis=0) ^ words.take(
                others[pairs], axis=0
            )
            distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances
