"""Approximate passage search within an edit budget, using the Rasmussen et al. (2006) filter.

By the q-gram lemma, a passage of ``m`` characters shares at least ``m + 1 - q * (k + 1)`` q-grams
with any string within edit distance ``k``. These lie on ``k + 1`` adjacent diagonals of the
alignment matrix, so bands of twice that width, overlapping by half, fully contain every such
alignment. A window slides along each band, and a passage is aligned from every item offset at which
the window has enough shared q-grams. No match is missed, regardless of where it starts in the item.

Periodic text shares q-grams with a periodic item on every diagonal. Two optimisations keep that
case cheap: a repeated substring is searched only at its first occurrence in a text, and windows
that cannot beat the current best match are pruned before alignment. Neither affects the result,
because ties resolve to the earliest match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from unicodedata import category, east_asian_width

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landledger.llm.support.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from landledger.llm.support.words import is_space, mix64

HITS_AT_ONCE = 2**20
BANDS_AT_ONCE = 2**12
SCOUTS_PER_MATCH = 128
ROWS_PER_BATCH = 16
GRAM_MULTIPLIER = 0x9E3779B1
MAX_TABLE_BITS = 23

# Above this many hits per character, it is cheaper to filter out repeated substrings first.
DENSE_HITS = 2

# Score = length - EDIT_WEIGHT * edits. The penalty discourages extending a match past a quote.
EDIT_WEIGHT = 4


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds that define when a text leaks a benchmark item.

    A passage is any substring of an item with ``excerpt_chars`` to ``passage_chars`` characters; a
    shorter item is a single passage. Its edit budget is ``edit_percent`` of its length, rounded
    down and capped so that at least one q-gram stays intact. A longer quote with the same edit
    rate contains such a passage if ``passage_chars`` is twice ``excerpt_chars``.
    Items shorter than ``min_chars`` would produce false positives under fuzzy matching, so they
    must match exactly, starting and ending on word boundaries.
    """

    q: int = 8
    edit_percent: int = 10
    passage_chars: int = 128
    min_chars: int = 24
    excerpt_chars: int = 64

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or self.edit_percent < 0
        ):
            raise ValueError(
                "Need 1 <= q <= min_chars <= passage_chars and edit_percent >= 0"
            )
        if self.excerpt_chars < self.q:
            raise ValueError("Need q <= excerpt_chars")

    def edit_budget(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)

    def shortest_passage(self, item_lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(item_lengths, min(self.excerpt_chars, self.passage_chars))

    def min_shared(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams a match requires, per item length."""
        thresholds = self._lemma_bounds()
        min_length = self.shortest_passage(self.passage_chars)
        thresholds[min_length:] = np.minimum.accumulate(thresholds[min_length:])
        return thresholds.take(item_lengths, mode="clip")

    def longest_passage(self, n_shared: np.ndarray) -> np.ndarray:
        """Return the maximum passage length that can match with ``n_shared`` shared q-grams."""
        thresholds = np.minimum.accumulate(self._lemma_bounds()[::-1])[::-1]
        return np.searchsorted(thresholds, n_shared, side="right") - 1

    def _lemma_bounds(self) -> np.ndarray:
        """Return the q-gram lemma bound, indexed by length. It drops when the edit budget grows."""
        lengths = np.arange(self.passage_chars + 1)
        return lengths + 1 - self.q * (self.edit_budget(lengths) + 1)


@dataclass(frozen=True)
class FoldedTexts:
    """Lowercased texts, with leading whitespace removed and other runs collapsed to one space.

    ``origins`` maps each code point in ``codes`` to its offset in the original texts.
    ``grams`` holds the hash of the q-gram starting at each position.
    """

    codes: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    original_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, q: int) -> "FoldedTexts":
        lowered = str(get_bytes_and_offsets(pc.utf8_lower(texts))[0], "utf-8")
        codes = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
        original_bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        space_mask = is_space(codes)
        follows_word = np.concatenate([[False], ~space_mask])
        follows_word[original_bounds] = False
        origins = np.flatnonzero(~space_mask | follows_word[:-1])
        codes = np.maximum(codes, space_mask * np.uint32(ord(" ")))[origins]
        bounds = np.searchsorted(origins, original_bounds)
        return cls(codes, _hash_qgrams(codes, q), bounds, origins, original_bounds)

    def slots(self, n_slots: int) -> np.ndarray:
        """Map q-grams to slots in a power-of-two hash table. Collisions only add extra hits."""
        return self.grams >> (33 - n_slots.bit_length())

    def in_new_stretches(self, text: int, length: int) -> np.ndarray:
        """Flag positions in a text covered by the first occurrence of a substring of ``length``."""
        codes = self.codes[self.bounds[text] : self.bounds[text + 1]]
        hashes = mix64(codes.astype(np.uint64) + 1)
        hashed_length = 1
        while hashed_length < length:
            step = min(hashed_length, length - hashed_length)
            hashes = mix64(hashes[:-step] * GRAM_MULTIPLIER + hashes[step:])
            hashed_length = hashed_length + step
        _, first_indices = np.unique(hashes, return_index=True)
        span_ends = np.zeros(len(codes), np.int64)
        span_ends[first_indices] = first_indices + length
        return np.maximum.accumulate(span_ends) > np.arange(len(codes))

    @cached_property
    def word_edges(self) -> np.ndarray:
        """Word boundary mask, with one entry before each code point and one after the last."""
        is_present = np.bincount(self.codes) > 0
        word_char_lookup = np.zeros_like(is_present)
        word_char_lookup[is_present] = [
            _is_word_character(chr(code)) for code in np.flatnonzero(is_present)
        ]
        is_word_char = word_char_lookup.take(self.codes)
        is_boundary = np.ones(len(self.codes) + 1, bool)
        is_boundary[1:-1] = ~(is_word_char[:-1] & is_word_char[1:])
        is_boundary[self.bounds] = True
        return is_boundary


@dataclass(frozen=True)
class PassageIndex:
    """A hash index over a batch of benchmark items, with one entry per q-gram occurrence.

    Item ``i`` occupies ``codes[bounds[i]:bounds[i + 1]]``, and ``items`` maps each position to its
    item. Q-grams are sorted by slot. ``short_items`` have no indexed q-grams and are sorted by the
    hash of their full text. All arrays are flat so that they can be memory-mapped.
    """

    matching: MatchingConfig
    codes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    min_shared: np.ndarray
    gram_starts: np.ndarray
    slot_bounds: np.ndarray
    slot_is_used: np.ndarray
    short_items: np.ndarray
    short_hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, matching: MatchingConfig) -> "PassageIndex":
        folded = FoldedTexts.of(pc.ascii_trim_whitespace(texts), matching.q)
        lengths = np.diff(folded.bounds)
        n_grams = np.where(lengths >= matching.min_chars, lengths - matching.q + 1, 0)
        n_slots = 2 ** min(int(n_grams.sum()).bit_length() + 4, MAX_TABLE_BITS)
        gram_starts = concat_ranges(folded.bounds[:-1], n_grams)
        slots = folded.slots(n_slots)[gram_starts]
        slot_sizes = np.bincount(slots, minlength=n_slots)
        short_items = np.flatnonzero((lengths > 0) & (lengths < matching.min_chars))
        short_hashes = np.zeros(len(short_items), np.uint32)
        for length, hashes in _prefix_hashes(
            folded.codes, folded.bounds[short_items], lengths[short_items]
        ):
            np.copyto(short_hashes, hashes, where=lengths[short_items] == length)
        hash_order = np.argsort(short_hashes)
        return cls(
            matching,
            folded.codes,
            folded.bounds,
            items=parent_indices(lengths).astype(np.int32),
            min_shared=matching.min_shared(lengths),
            gram_starts=gram_starts[np.argsort(slots)].astype(np.int32),
            slot_bounds=lengths_to_offsets(slot_sizes).astype(np.int32),
            slot_is_used=(slot_sizes > 0).view(np.uint8),
            short_items=short_items[hash_order],
            short_hashes=short_hashes[hash_order],
        )

    @cached_property
    def half_band(self) -> int:
        return int(self.matching.edit_budget(self.matching.passage_chars)) + 1

    @cached_property
    def is_short(self) -> np.ndarray:
        """Whether each item is too short for fuzzy matching."""
        return np.diff(self.bounds) < self.matching.min_chars

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the array attributes by name, excluding the matching config."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }

    def search(self, folded: FoldedTexts) -> np.ndarray:
        """Return the best match per text and item as (text, item, edits, start, stop) rows.

        Matches are ranked by highest score, then fewest edits, then earliest start. Spans are code
        point offsets into the original text.
        """
        best_matches = np.empty((0, 6), np.int64)
        for candidates in self.promising_bands(folded):
            for windows in self._most_promising_first(candidates):
                windows = windows[:, self._may_beat(best_matches, folded, *windows)]
                best_matches = _select_best_matches(
                    np.concatenate([best_matches, self._align(folded, *windows)])
                )
        matches = [
            best_matches,
            *map(_select_best_matches, self._exact_matches(folded)),
        ]
        return np.delete(_select_best_matches(np.concatenate(matches)), 2, axis=1)

    def promising_bands(self, folded: FoldedTexts) -> Iterator[np.ndarray]:
        """Yield batches of candidate windows that meet the q-gram lemma bound.

        Each window holds the text index, the start offset in ``codes``, the maximum passage length
        from there, and the band's lowest diagonal, given as the position in ``folded`` that it
        aligns with the start.
        """
        slots = folded.slots(len(self.slot_is_used))
        positions = np.flatnonzero(self.slot_is_used.view(bool).take(slots))
        slots = slots[positions]
        slot_starts = self.slot_bounds.take(slots)
        n_hits = self.slot_bounds.take(slots + 1) - slot_starts
        keep_mask = self._outside_repeats(folded, positions, n_hits)
        if not keep_mask.all():
            positions = positions[keep_mask]
            slot_starts = slot_starts[keep_mask]
            n_hits = n_hits[keep_mask]

        # Pad between the texts on a shared axis so that no window spans two of them.
        padding = self.matching.passage_chars + 2 * self.half_band
        shifts = padding * np.arange(1, len(folded.bounds))
        padded_positions = positions + np.repeat(
            shifts, np.diff(np.searchsorted(positions, folded.bounds))
        )

        # Each batch emits the windows that start in it and looks ahead for their remaining hits.
        batch_end = -1
        for batch in slices_by_weight(n_hits, HITS_AT_ONCE):
            prev_end = batch_end
            batch_end = padded_positions[batch.stop - 1]
            batch = slice(
                batch.start, np.searchsorted(padded_positions, batch_end + padding)
            )
            gram_starts = self.gram_starts[
                concat_ranges(slot_starts[batch], n_hits[batch])
            ]
            half_bands = (
                np.repeat(padded_positions[batch], n_hits[batch]) - gram_starts
            ) // self.half_band
            for bands, starts, max_lengths in self._full_windows(
                half_bands, gram_starts
            ):
                band_starts = bands * self.half_band + starts
                text_ids = np.searchsorted(
                    folded.bounds[1:] + shifts, band_starts, side="right"
                )
                windows = np.stack(
                    [text_ids, starts, max_lengths, band_starts - shifts[text_ids]]
                )
                yield windows[:, (prev_end < band_starts) & (band_starts <= batch_end)]

    def _outside_repeats(
        self, folded: FoldedTexts, positions: np.ndarray, n_hits: np.ndarray
    ) -> np.ndarray:
        """Flag positions that may belong to a match with no earlier duplicate in the same text."""
        max_match_length = self.matching.passage_chars + self.half_band
        offsets = np.searchsorted(positions, folded.bounds)
        lengths = np.diff(folded.bounds)
        is_dense = np.diff(lengths_to_offsets(n_hits)[offsets]) > DENSE_HITS * lengths
        keep_mask = np.ones(len(positions), bool)
        for text_id in np.flatnonzero(is_dense & (lengths > max_match_length)):
            text_slice = slice(offsets[text_id], offsets[text_id + 1])
            is_new = folded.in_new_stretches(text_id, max_match_length)
            keep_mask[text_slice] = is_new[
                positions[text_slice] - folded.bounds[text_id]
            ]
        return keep_mask

    def _most_promising_first(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield growing batches of windows, longest and earliest first for each text and item."""
        text_ids, starts, max_lengths, band_starts = windows
        order = np.lexsort((band_starts, -max_lengths, self.items[starts], text_ids))
        n_windows = np.diff(run_offsets(text_ids[order], self.items[starts[order]]))
        order = order[np.argsort(concat_ranges(0, n_windows), kind="stable")]
        batch_size = min(SCOUTS_PER_MATCH * len(n_windows), BANDS_AT_ONCE)
        while len(order):
            yield windows[:, order[:batch_size]]
            order = order[batch_size:]
            batch_size = min(4 * batch_size, BANDS_AT_ONCE)

    def _may_beat(
        self,
        best_matches: np.ndarray,
        folded: FoldedTexts,
        text_ids: np.ndarray,
        starts: np.ndarray,
        max_lengths: np.ndarray,
        band_starts: np.ndarray,
    ) -> np.ndarray:
        """Flag windows that could tie or beat the current best match, assuming zero edits."""
        sentinel = np.array([[len(folded.bounds), 0, 0, 0, 0, 0]])
        best_text_ids, best_items, costs, edits, best_starts, _ = np.concatenate(
            [best_matches, sentinel]
        ).T
        best_keys = best_text_ids * len(self.bounds) + best_items
        window_keys = text_ids * len(self.bounds) + self.items[starts]
        indices = np.searchsorted(best_keys, window_keys)
        earliest_starts = np.clip(
            band_starts, folded.bounds[text_ids], folded.bounds[text_ids + 1] - 1
        )
        is_later = (
            folded.origins[earliest_starts] - folded.original_bounds[text_ids]
            > best_starts[indices]
        )
        loses_ties = is_later & (edits[indices] == 0)
        return (best_keys[indices] != window_keys) | (
            max_lengths - loses_ties >= -costs[indices]
        )

    def _exact_matches(self, folded: FoldedTexts) -> Iterator[np.ndarray]:
        """Yield exact matches of short items that start and end on word boundaries in one text."""
        if not len(self.short_items):
            return
        lengths = self.bounds[self.short_items + 1] - self.bounds[self.short_items]
        boundaries = np.flatnonzero(folded.word_edges[:-1] & ~is_space(folded.codes))
        for length, hashes in _prefix_hashes(folded.codes, boundaries, lengths):
            length_mask = lengths == length
            item_hashes = self.short_hashes[length_mask]
            candidate_items = self.short_items[length_mask]
            ends_on_boundary = folded.word_edges.take(boundaries + length, mode="clip")
            positions = boundaries[ends_on_boundary]
            offsets = np.searchsorted(item_hashes, hashes[ends_on_boundary])
            counts = (
                np.searchsorted(item_hashes, hashes[ends_on_boundary], side="right")
                - offsets
            )
            for batch in slices_by_weight(counts, HITS_AT_ONCE):
                items = candidate_items[concat_ranges(offsets[batch], counts[batch])]
                starts = np.repeat(positions[batch], counts[batch])
                text_ids = np.searchsorted(folded.bounds, starts, side="right") - 1
                is_match = starts + length <= folded.bounds[text_ids + 1]
                for offset in range(length):
                    item_codes = self.codes[self.bounds[items] + offset]
                    is_match &= (
                        folded.codes.take(starts + offset, mode="clip") == item_codes
                    )
                text_ids = text_ids[is_match]
                items = items[is_match]
                starts = starts[is_match]
                spans = np.stack([starts, starts + length - 1])
                yield _build_match_rows(
                    folded, text_ids, items, length, np.zeros_like(starts), spans
                )

    def _full_windows(
        self, half_bands: np.ndarray, gram_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the band, start and maximum passage length of windows with enough q-gram hits.

        A band spans two adjacent half-bands and is identified by the lower one.
        """
        q = self.matching.q
        window_size = self.matching.passage_chars
        band_length = len(self.codes) + window_size
        hits = half_bands * band_length + gram_starts
        hits = np.sort(np.concatenate([hits - band_length, hits]))
        hits = hits[run_offsets(hits)[:-1]]
        bands, gram_starts = np.divmod(hits, band_length)
        items = self.items[gram_starts]

        # Try each hit as the first in a window; the last required hit must fit in the same window.
        last_indices = np.arange(len(hits)) + self.min_shared[items] - 1
        extents = (
            np.append(hits, hits[-1] + window_size).take(last_indices, mode="clip")
            + q
            - hits
        )
        first_indices = np.flatnonzero(extents <= window_size)
        bands = bands[first_indices]
        gram_starts = gram_starts[first_indices]
        items = items[first_indices]
        n_shared = (
            np.searchsorted(hits, hits[first_indices] + window_size - q, side="right")
            - first_indices
        )
        max_lengths = self.matching.longest_passage(n_shared)
        gaps = np.where(
            first_indices > 0,
            hits[first_indices] - hits[first_indices - 1] - 1,
            window_size,
        )

        item_starts = self.bounds[items]
        item_ends = self.bounds[items + 1]
        min_starts = np.maximum(
            gram_starts - np.minimum(gaps, max_lengths - extents[first_indices]),
            item_starts,
        )
        max_starts = np.minimum(
            gram_starts,
            item_ends - self.matching.shortest_passage(item_ends - item_starts),
        )
        counts = np.maximum(max_starts + 1 - min_starts, 0)
        for batch in slices_by_weight(counts, HITS_AT_ONCE):
            starts = concat_ranges(min_starts[batch], counts[batch])
            indices = batch.start + parent_indices(counts[batch])
            yield bands[indices], starts, np.minimum(
                max_lengths[indices], item_ends[indices] - starts
            )

    def _align(
        self,
        folded: FoldedTexts,
        text_ids: np.ndarray,
        starts: np.ndarray,
        max_lengths: np.ndarray,
        band_starts: np.ndarray,
    ) -> np.ndarray:
        """Run a vectorised banded alignment and return each window's best match within budget."""
        items = self.items[starts]
        width = 2 * self.half_band
        edit_budget = self.matching.edit_budget
        min_lengths = self.matching.shortest_passage(
            self.bounds[items + 1] - self.bounds[items]
        )
        text_starts = folded.bounds[text_ids]
        text_ends = folded.bounds[text_ids + 1]
        lengths, edits, first_diagonals, last_diagonals = np.zeros(
            (4, len(starts)), np.int64
        )

        active = np.arange(len(starts))
        cells = np.repeat(
            np.arange(width, dtype=np.int32)[:, None], len(starts), axis=1
        )
        n_aligned = 0
        while len(active):
            rows = n_aligned + np.arange(ROWS_PER_BATCH + width)[:, None]
            positions = band_starts[active] + rows
            text_codes = folded.codes.take(positions, mode="clip").view(np.int32)
            text_codes[
                (positions < text_starts[active]) | (positions >= text_ends[active])
            ] = -1
            item_codes = self.codes.take(
                starts[active] + rows[:ROWS_PER_BATCH], mode="clip"
            )
            active_min = min_lengths[active]
            active_max = max_lengths[active]
            for row, codes in enumerate(item_codes.view(np.int32)):
                cells = _next_alignment_row(
                    cells, text_codes[row : row + width] != codes
                )
                n_aligned += 1
                if n_aligned < active_min.min():
                    continue
                distances, start_diagonals = np.divmod(cells.min(axis=0), width)
                is_valid = (
                    (active_min <= n_aligned)
                    & (n_aligned <= active_max)
                    & (distances <= edit_budget(n_aligned))
                )
                score_gain = (
                    n_aligned
                    - lengths[active]
                    - EDIT_WEIGHT * (distances - edits[active])
                )
                improved = np.flatnonzero(
                    is_valid & ((lengths[active] == 0) | (score_gain > 0))
                )
                indices = active[improved]
                lengths[indices], edits[indices], first_diagonals[indices] = (
                    n_aligned,
                    distances[improved],
                    start_diagonals[improved],
                )
                last_diagonals[indices] = cells[:, improved].argmin(axis=0)
            can_extend = (n_aligned < active_max) & (
                cells.min(axis=0) // width <= edit_budget(active_max)
            )
            active = active[can_extend]
            cells = cells.compress(can_extend, axis=1)

        spans = np.clip(
            band_starts + [first_diagonals, last_diagonals + lengths - 1],
            text_starts,
            text_ends - 1,
        )
        return _build_match_rows(folded, text_ids, items, lengths, edits, spans)[
            lengths > 0
        ]


def _build_match_rows(
    folded: FoldedTexts,
    text_ids: np.ndarray,
    items: np.ndarray,
    lengths: np.ndarray | int,
    edits: np.ndarray,
    spans: np.ndarray,
) -> np.ndarray:
    """Build (text, item, negated score, edits, start, stop) rows from inclusive folded spans."""
    starts, last_positions = folded.origins[spans] - folded.original_bounds[text_ids]
    return np.column_stack(
        [
            text_ids,
            items,
            EDIT_WEIGHT * edits - lengths,
            edits,
            starts,
            last_positions + 1,
        ]
    )


def _next_alignment_row(cells: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Advance every alignment by one passage character. ``cells`` has one row per diagonal.

    Each cell encodes its best path as ``edits * number of diagonals + start diagonal``.
    """
    edit_cost = np.int32(len(cells))
    next_cells = cells + edit_cost * mismatches
    np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
    for gap in (2**power for power in range((len(cells) - 1).bit_length())):
        np.minimum(
            next_cells[gap:], next_cells[:-gap] + edit_cost * gap, out=next_cells[gap:]
        )
    return next_cells


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the lexicographically smallest row per (text, item) key, the first two columns."""
    matches = matches[np.lexsort(matches.T[::-1])]
    return matches[run_offsets(matches[:, 0], matches[:, 1])[:-1]]


def _is_word_character(character: str) -> bool:
    """Check for a letter, mark or digit, excluding East Asian scripts with no word separators."""
    return category(character)[0] in "LMN" and east_asian_width(character) != "W"


def _prefix_hashes(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct length with the hashes of the substrings of that length at ``starts``."""
    hashes = np.zeros(len(starts), np.uint32)
    for length in range(1, lengths.max(initial=0) + 1):
        hashes = (
            hashes + codes.take(starts + length - 1, mode="clip")
        ) * GRAM_MULTIPLIER
        if length in lengths:
            yield length, hashes


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    n_grams = max(len(codes) - q + 1, 0)
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + n_grams]
        hashes *= GRAM_MULTIPLIER
    return hashes
