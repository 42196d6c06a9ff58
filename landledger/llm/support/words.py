"""Whitespace tokenization, as Spark expressions and as vectorised views of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger.llm.support.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ODD_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
VECTORISED_WORD_BYTES = 32


def split_words(text: Column) -> Column:
    """Split a text into words. A null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def has_words(text: Column) -> Column:
    """Check whether a text contains any words.

    Unlike a regex, this avoids decoding the text and stops at the first word.
    """
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) != ""


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` contains the words from ``bounds[t]``
    to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = get_bytes_and_offsets(texts)
        in_word = ~is_space(data)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[:-1] & in_word[1:]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def single_spaced(self) -> "Words":
        """Return a copy with one space after each word, so a phrase is a contiguous slice."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[in_word] = self.data[~is_space(self.data)]
        return Words(data, offsets[:-1], offsets[1:] - 1, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word.

        Words of up to ``VECTORISED_WORD_BYTES`` are hashed eight bytes at a time. Longer words
        fall back to xxHash.
        """
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        prefixes = windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64((lengths.astype(np.uint64) * ODD_MULTIPLIER) ^ prefixes)
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, VECTORISED_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            block = (
                windows[self.starts[active] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ block)
            active = active[remaining > 8]
        for i in active:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and stop indices of all ``size``-word shingles, and the count per text.

        A text with fewer than ``size`` words yields one shingle, or none if it has no words.
        """
        widths = np.minimum(self.counts, size)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return starts, starts + np.repeat(widths, counts), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which is bijective."""
    mixed = values >> 30
    mixed ^= values
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def phrase_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a position-independent polynomial hash of each word range ``[start, stop)``."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes), base, np.uint64))
        for base in (ODD_MULTIPLIER, pow(ODD_MULTIPLIER, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])
