"""Tokenization of lines into token sets, sorted by ascending corpus-wide frequency."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landledger.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from landledger.llm.support.shuffles import count_over_corpus
from landledger.llm.support.words import Words, phrase_hashes

# A token is a hot key if its counter exceeds the median by more than this.
CROWD_SIZE = 2**17


@dataclass(frozen=True)
class TokenOrder:
    """Encodes word shingles as integer tokens that sort by ascending frequency.

    The low bits of a shingle's hash select a counter. The token is that counter's rank followed by
    the remaining hash bits, so the encoding adds no collisions. Tokens at or above ``crowded_from``
    are hot keys that may be too frequent to process in a single task.
    """

    shingle_words: int
    counter_bits: int
    ranks: Broadcast
    n_lines: int
    n_tokens: int
    crowded_from: int

    @classmethod
    def count(
        cls, texts: DataFrame, shingle_words: int, counter_bits: int
    ) -> "TokenOrder":
        """Build the ordering from shingle counts. An extra counter tracks lines with shingles."""

        def update_counters(counters: np.ndarray, chunk: pa.Array) -> None:
            hashes, shingles_per_line = _hash_shingles(
                split_lines(chunk).flatten(), shingle_words
            )
            np.add.at(
                counters, hashes.view(np.int64) & (2**counter_bits - 1), np.int32(1)
            )
            counters[-1] += np.count_nonzero(shingles_per_line)

        counts, (n_lines,) = np.split(
            count_over_corpus(texts, 2**counter_bits + 1, update_counters), [-1]
        )
        ranks = np.empty(len(counts), np.uint32)
        ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        min_hot_rank = int(np.sum(counts <= np.median(counts) + CROWD_SIZE))
        return cls(
            shingle_words,
            counter_bits,
            texts.sparkSession.sparkContext.broadcast(ranks),
            n_lines=int(n_lines),
            n_tokens=int(counts.sum()),
            crowded_from=min_hot_rank << (64 - counter_bits),
        )

    def token_sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct tokens of each line, rarest first, and the line offsets."""
        hashes, counts = _hash_shingles(lines, self.shingle_words)
        bits = self.counter_bits
        ranks = self.ranks.value[hashes.view(np.int64) & (2**bits - 1)]
        tokens = (ranks.astype(np.uint64) << (64 - bits)) | (hashes >> bits)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        unique_idx = run_offsets(tokens, parent_indices(counts))[:-1]
        return tokens[unique_idx], np.searchsorted(unique_idx, offsets)


def split_lines(texts: pa.Array) -> pa.ListArray:
    """Split each text into lines, returned as bytes."""
    return pc.split_pattern(texts.cast(pa.binary()), b"\n")


def _hash_shingles(
    lines: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(lines)
    starts, stops, counts = words.shingles(shingle_words)
    return phrase_hashes(words.hashes(), starts, stops), counts
