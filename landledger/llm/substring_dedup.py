"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The corpus defines one word-level generalized suffix tree, which is never fully materialized. Its
suffixes are partitioned by variable-length prefixes into groups that fit in memory, as in ERa
(Mansour et al., 2011). A task builds each group's subtree and extracts repeats from its deep
internal nodes.

1. The tree is sparse: it holds only the suffixes at *anchors*, about one word in twenty, which are
   chosen so that no repeated window can be missed (see ``suffix_trees.Anchors``).
2. The shortest prefix (the *stem*) is a fifth of a window. A prefix unique to one document cannot
   yield a cross-document repeat, so its passages are never fetched.
3. Identical suffixes are merged into one leaf before the shuffle. A prefix that still has too many
   leaves is extended, at most to a full window, at which point it has exactly one leaf.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.suffix_trees import Anchors, find_shared_repeats
from landledger.llm.support.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    to_struct_array,
)
from landledger.llm.support.corpus import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_texts,
    map_text_chunks,
    iter_text_chunks,
    with_struct_fields,
)
from landledger.llm.support.shuffles import checkpoint_and_clean_shuffles
from landledger.llm.support.words import Words
from landledger.operators.joins import join_summary

SUFFIX_SCHEMA = (
    "doc_id long, text_hash int, passage string, anchor int, places array<int>"
)
SPANS_SCHEMA = "array<struct<start: int, stop: int>>"

# When a prefix is extended, each of its suffixes is split into at most this many new suffixes.
SPLIT_FACTOR = 7


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, max_leaves: int = 20_000
) -> DataFrame:
    """Remove from each ``text`` every window that also occurs in a document with a smaller id.

    A window is ``window_words`` consecutive words, matched against the original input. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (as word positions). A span is
    removed with its trailing whitespace; all other whitespace is preserved. ``max_leaves`` limits
    the size of a subtree.

    Repeats within a document are kept, so rows with the same id do not affect each other. Rows with
    a null id are excluded from matching. A null text stays null and has no words.
    """
    span = F.struct("start", "stop")
    spans = find_repeated_passages(docs, window_words, max_leaves).groupBy(
        *DOCUMENT_KEY
    )
    spans = spans.agg(F.sort_array(F.collect_set(span)).alias("removed_spans"))
    with_spans = join_results(docs, spans.hint("shuffle_hash"))
    result_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, text string"
    )
    result = map_text_chunks(_remove_spans, result_schema, "removed_spans")
    result = result.withField("text", F.coalesce(result["text"], "text"))
    return with_struct_fields(
        with_spans, result, ["n_words", "n_removed", "removed_spans", "text"]
    )


def find_repeated_passages(
    docs: DataFrame, window_words: int = 50, max_leaves: int = 20_000
) -> DataFrame:
    """Return each document's runs of duplicate windows as word ranges [``start``, ``stop``).

    ``first_doc`` is the smallest id of the documents containing those windows. Runs may overlap.
    """
    if window_words < 1 or max_leaves < 1:
        raise ValueError("window_words and max_leaves must be positive")
    texts = select_keyed_texts(docs).where(F.col("doc_id").isNotNull())
    prefix_words = ceil(window_words / 5)
    suffixes = _suffixes_with_shared_prefix(texts, window_words, prefix_words)
    results = []
    while True:
        prefix = F.slice(F.split("passage", " "), F.col("anchor") + 1, prefix_words)
        leaf = F.unhex(F.sha2(F.concat_ws(" ", "anchor", "passage"), 256))
        suffixes = checkpoint_and_clean_shuffles(
            suffixes.withColumns({"prefix": F.xxhash64(prefix), "leaf": leaf})
        )
        leaf_counts = suffixes.groupBy("prefix").agg(
            F.count_distinct("leaf").alias("n_leaves")
        )
        can_extend = F.lit(prefix_words < window_words)
        oversized_prefixes = checkpoint_and_clean_shuffles(
            leaf_counts.where(can_extend & (F.col("n_leaves") > max_leaves))
        )
        within_limit = join_summary(
            suffixes, oversized_prefixes, ["prefix"], "left_anti"
        )
        results.append(
            checkpoint_and_clean_shuffles(
                _repeats_in_subtrees(within_limit, window_words)
            )
        )
        if oversized_prefixes.isEmpty():
            return reduce(DataFrame.unionByName, results)
        windows_per_suffix = ceil((window_words - prefix_words + 1) / SPLIT_FACTOR)
        prefix_words = window_words - windows_per_suffix + 1
        over_limit = join_summary(suffixes, oversized_prefixes, ["prefix"], "left_semi")
        suffixes = _split_suffixes(over_limit, window_words, windows_per_suffix)


def _suffixes_with_shared_prefix(
    texts: DataFrame, window_words: int, stem_words: int
) -> DataFrame:
    """Return suffixes whose prefix also starts one in another document, as ``SUFFIX_SCHEMA`` rows.

    Each row holds the ``passage`` spanned by the suffix's windows, the position of its ``anchor``
    in that passage, and the passage's start positions in the document (``places``).
    """

    def extract_stems(chunk: pa.Array) -> pa.Array:
        words = Words.of(chunk)
        anchors = Anchors.of(words, window_words, stem_words)
        return to_list_array(
            anchors.stems, np.searchsorted(anchors.positions, words.bounds)
        )

    def fetch_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"]).single_spaced()
            yield _extract_passages(
                chunk, words, Anchors.of(words, window_words, stem_words)
            )

    distinct_stems = F.array_distinct(map_text_chunks(extract_stems, "array<long>"))
    stems = checkpoint_and_clean_shuffles(
        texts.select("doc_id", distinct_stems.alias("stems"))
    )
    stems = stems.select("doc_id", F.explode("stems").alias("stem"))
    stem_flags = stems.groupBy("stem").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_stems = join_summary(
        stems, stem_flags.where("is_shared"), ["stem"], "left_semi"
    )
    stems_by_doc = shared_stems.groupBy("doc_id").agg(
        F.collect_set("stem").alias("stems")
    )
    return texts.join(stems_by_doc.hint("shuffle_hash"), "doc_id").mapInArrow(
        fetch_passages, SUFFIX_SCHEMA
    )


def _extract_passages(
    chunk: pa.RecordBatch, words: Words, anchors: Anchors
) -> pa.RecordBatch:
    is_shared = np.isin(anchors.stems, chunk["stems"].flatten().to_numpy())
    starts = anchors.starts[is_shared]
    stops = anchors.stops[is_shared]
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    byte_spans = words.starts[starts], words.ends[stops - 1]
    offsets = anchors.positions[is_shared] - starts, starts - words.bounds[rows]

    data = words.data.tobytes()
    positions = defaultdict(list)
    for row, begin, end, anchor, position in np.column_stack(
        [rows, *byte_spans, *offsets]
    ).tolist():
        positions[row, data[begin:end], anchor].append(position)
    rows, passages, offsets = ([key[field] for key in positions] for field in range(3))
    return (
        chunk.select(DOCUMENT_KEY)
        .take(pa.array(rows, pa.int64()))
        .append_column("passage", pa.array(passages, pa.binary()).view(pa.string()))
        .append_column("anchor", pa.array(offsets, pa.int32()))
        .append_column("places", pa.array(positions.values(), pa.list_(pa.int32())))
    )


def _split_suffixes(
    suffixes: DataFrame, window_words: int, windows_per_suffix: int
) -> DataFrame:
    """Split each suffix into several that start earlier and represent fewer windows each.

    With fewer windows, more words from the start of the suffix are common to all of them, so the
    prefix can be longer without sending identical windows to different partitions.
    """
    first = F.col("first_window")
    last = F.col("last_window")
    passage = F.slice("words", first + 1, last - first + window_words)
    return (
        suffixes.withColumn("words", F.split("passage", " "))
        .withColumn(
            "anchor",
            F.explode(F.sequence("anchor", F.lit(0), F.lit(-windows_per_suffix))),
        )
        .withColumn(
            "first_window",
            F.greatest(F.col("anchor") - windows_per_suffix + 1, F.lit(0)),
        )
        .withColumn("last_window", F.least("anchor", F.size("words") - window_words))
        .where(first <= last)
        .select(
            *DOCUMENT_KEY,
            F.concat_ws(" ", passage).alias("passage"),
            (F.col("anchor") - first).alias("anchor"),
            F.transform("places", lambda position: position + first).alias("places"),
        )
    )


def _repeats_in_subtrees(suffixes: DataFrame, window_words: int) -> DataFrame:
    """Build each prefix's subtree and join its repeats to documents with ids above ``first_doc``."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in _rebatch_by_prefix(batches):
            yield find_shared_repeats(subtrees, window_words)

    repeats = (
        suffixes.groupBy("prefix", "leaf", "passage", "anchor")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(find_repeats, "leaf binary, start int, stop int, first_doc long")
    )
    occurrences = suffixes.select(
        *DOCUMENT_KEY, "leaf", F.explode("places").alias("place")
    )
    duplicates = occurrences.join(repeats, "leaf").where(
        F.col("first_doc") < F.col("doc_id")
    )
    absolute_bounds = [
        (F.col("place") + F.col(bound)).alias(bound) for bound in ("start", "stop")
    ]
    return duplicates.select(*DOCUMENT_KEY, *absolute_bounds, "first_doc")


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``prefix`` so that no prefix spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        prefixes = batch["prefix"].to_numpy()
        last_prefix_start = np.searchsorted(prefixes, prefixes[-1])
        if last_prefix_start:
            yield batch[:last_prefix_start]
        pending = [batch[last_prefix_start:]]
    yield from pending


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    """Merge and remove the spans of each text. The output ``text`` is null if it has no spans."""
    words = Words.of(texts)
    text_offsets = get_bytes_and_offsets(texts)[1]
    merged = [_merge_spans(spans or []) for spans in sorted_spans.to_pylist()]

    def build_cleaned_text(row: int) -> bytes:
        begin, end = text_offsets[row : row + 2]
        word_starts = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]], end
        )
        boundaries = [begin, *word_starts[np.ravel(merged[row])], end]
        return b"".join(
            words.data[a:b].tobytes() for a, b in zip(boundaries[::2], boundaries[1::2])
        )

    cleaned_texts = [
        build_cleaned_text(row) if spans else None for row, spans in enumerate(merged)
    ]
    start, stop = (
        np.array([span for spans in merged for span in spans], np.int32)
        .reshape(-1, 2)
        .T
    )
    span_offsets = lengths_to_offsets([len(spans) for spans in merged])
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(stop - start)[span_offsets]),
        removed_spans=to_list_array(
            to_struct_array(start=start, stop=stop), span_offsets
        ),
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
    )


def _merge_spans(sorted_spans: list[dict[str, int]]) -> list[list[int]]:
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span["stop"])
        else:
            merged.append([span["start"], span["stop"]])
    return merged
