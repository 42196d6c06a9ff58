"""Executor-side suffix sampling and subtree construction for substring deduplication."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landledger.llm.support.arrays import lengths_to_offsets, concat_ranges, run_offsets
from landledger.llm.support.words import Words, phrase_hashes

POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Anchors:
    """The suffixes sampled for the tree, as positions in the flattened words of a batch of texts.

    A window is represented by the suffix at its *anchor*, the start of its minimizer (*stem*): the
    n-gram of ``stem_words`` words with the lowest hash. This depends only on the window's content,
    so identical windows have the same anchor offset. Adjacent windows usually share an anchor, and
    together span its passage, from ``starts`` to ``stops`` (exclusive).
    """

    positions: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, words: Words, window_words: int, stem_words: int) -> "Anchors":
        stem_starts = np.arange(len(words.starts) - stem_words + 1)
        stems = phrase_hashes(words.hashes(), stem_starts, stem_starts + stem_words)
        sort_keys = (stems & ~POSITION_MASK) | stem_starts.astype(np.uint64)
        minimizers = _sliding_minimum(sort_keys, window_words - stem_words + 1)
        windows = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
        )
        window_anchors = (minimizers[windows] & POSITION_MASK).astype(np.int64)
        runs = run_offsets(window_anchors)
        positions = window_anchors[runs[:-1]]
        stops = windows[runs[1:] - 1] + window_words
        return cls(
            positions, stems[positions].view(np.int64), windows[runs[:-1]], stops
        )


class Subtrees:
    """Compacted tries over word ids, as sorted leaves and a longest common prefix (LCP) array.

    An internal node of depth ``d`` is a maximal run of leaves with adjacent LCPs of at least ``d``.
    """

    def __init__(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        """Build leaf ``i`` from ``lengths[i]`` words read from ``starts[i]`` in direction ``step``."""
        depths = np.arange(lengths.max() + 1, dtype=np.int32)
        labels = word_ids.take(starts[:, None] + step * depths, mode="clip")
        labels[depths >= lengths[:, None]] = -1
        self._leaves = np.argsort(labels.view(f"V{labels[0].nbytes}").ravel())
        labels = labels[self._leaves]
        is_mismatch = (labels[1:] != labels[:-1]) | (labels[1:] < 0)
        self._parting_depths = is_mismatch.argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the id of its highest ancestor at ``depth`` or deeper."""
        nodes = np.empty(len(self._leaves), np.int64)
        nodes[self._leaves] = lengths_to_offsets(self._parting_depths < depth)
        return nodes


def find_shared_repeats(leaves: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Find the spans of each leaf's passage that occur in two or more documents.

    ``leaves`` holds complete subtrees: ``leaf``, ``passage``, its ``anchor`` offset, and the
    ``first_doc`` and ``last_doc`` containing that passage. An internal node of depth ``d`` is a
    repeat of ``d`` words starting at the anchor. It extends to a full window for the leaves that
    also match on the ``window_words - d`` words before the anchor, which is checked using a trie of
    the reversed left contexts.

    Returns maximal runs of such windows: ``leaf``, ``start``, ``stop`` and their ``first_doc``.
    """
    passages = pc.split_pattern(leaves["passage"].cast(pa.binary()), b" ")
    word_ids = passages.flatten().dictionary_encode().indices.to_numpy()
    offsets = passages.offsets.to_numpy()
    context_lengths = leaves["anchor"].to_numpy()
    suffix_lengths = np.diff(offsets) - context_lengths
    suffixes = Subtrees(word_ids, offsets[:-1] + context_lengths, suffix_lengths, 1)
    contexts = Subtrees(
        word_ids, offsets[:-1] + context_lengths - 1, context_lengths, -1
    )
    first_docs = leaves["first_doc"].to_numpy()
    last_docs = leaves["last_doc"].to_numpy()

    windows = []
    for context_depth in range(context_lengths.max() + 1):
        suffix_depth = window_words - context_depth
        nodes = suffixes.nodes_at(suffix_depth) * len(leaves) + contexts.nodes_at(
            context_depth
        )
        candidates = np.flatnonzero(
            (context_lengths >= context_depth) & (suffix_lengths >= suffix_depth)
        )
        candidates = candidates[np.argsort(nodes[candidates])]
        runs = run_offsets(nodes[candidates])
        first_doc = np.repeat(
            np.minimum.reduceat(first_docs[candidates], runs[:-1]), np.diff(runs)
        )
        is_repeat = first_doc < last_docs[candidates]
        windows.append(
            np.stack(
                [candidates, context_lengths[candidates] - context_depth, first_doc]
            )[:, is_repeat]
        )

    windows = np.hstack(windows)
    leaf, start, first_doc = windows[:, np.lexsort((windows[1], windows[0]))]
    runs = run_offsets(leaf, first_doc, start - np.arange(len(start)))
    return pa.record_batch(
        {
            "leaf": leaves["leaf"].take(leaf[runs[:-1]]),
            "start": start[runs[:-1]].astype(np.int32),
            "stop": start[runs[1:] - 1].astype(np.int32) + window_words,
            "first_doc": first_doc[runs[:-1]],
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
