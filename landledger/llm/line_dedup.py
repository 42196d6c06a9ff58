"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of *tokens* (hashed word shingles). The join follows PPJoin (Xiao
et al., 2008): tokens are sorted by ascending frequency, and two lines can be similar only if their
prefixes share a token, their lengths are close, and enough tokens follow the shared one. The
remaining candidate pairs are verified by computing their Jaccard similarity.

Lines with identical token sets are deduplicated first, and full token sets are materialized only
for lines that share a prefix token. ``line_matches`` then generates and verifies the pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.line_filters import (
    build_bitmaps,
    build_narrow_bitmaps,
    has_candidate,
)
from landledger.llm.line_matches import LINE_KEY, find_lines_with_earlier_match
from landledger.llm.line_tokens import TokenOrder, split_lines
from landledger.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_weight,
    to_struct_array,
)
from landledger.llm.support.corpus import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_texts,
    let,
    map_text_chunks,
    iter_text_chunks,
    with_struct_fields,
)
from landledger.llm.support.shuffles import (
    BLOCK_SCHEMA,
    bucket_count,
    map_buckets,
    checkpoint_and_clean_shuffles,
    to_blocks,
)
from landledger.llm.support.words import has_words, mix64
from landledger.operators.joins import CountedSummary, broadcast_if_small

LINE_FIELDS = "doc_id long, text_hash int, line_no int"
POSTING_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("text_hash", np.int32),
        ("line_no", np.int32),
        ("size", np.int32),
        ("position", np.int32),
        ("token", np.int64),
        ("bitmap", np.int64),
    ]
)
POSTINGS_PER_BUCKET = 2**19

# Posting lists up to this size are filtered pairwise during the prefix filter stage.
SHORT_POSTING_LIST_SIZE = 32


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    counter_bits: int = 20,
) -> DataFrame:
    """Remove lines from ``text`` whose similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then by 0-based line number. The
    earlier line may be in the same document and may itself be removed. Adds ``n_lines``, the number
    of input lines that contain a word, and ``removed_lines``, the removed line numbers.

    A line shorter than ``shingle_words`` words is one token; use 1 to compare plain word sets.
    Frequencies are estimated with ``2 ** counter_bits`` counters, which affects only performance.

    Lines without words are kept. Duplicate rows count as one document and get the same result. Rows
    with a null id are neither modified nor matched against. A null text stays null.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(docs).where(F.col("doc_id").isNotNull())
    token_order = TokenOrder.count(texts, shingle_words, counter_bits)

    unique_lines = _deduplicate_by_token_set(texts, token_order, similarity)
    postings = checkpoint_and_clean_shuffles(
        _find_shared_prefix_tokens(unique_lines, token_order, similarity)
    )
    candidate_lines = checkpoint_and_clean_shuffles(
        _build_token_sets(texts, postings.where("is_shared"), token_order)
    )
    duplicate_lines = broadcast_if_small(
        find_lines_with_earlier_match(candidate_lines, similarity)
    )
    retained_by_doc = (
        postings.where(F.col("position") == 0)
        .join(duplicate_lines, list(LINE_KEY), "left_anti")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("line_no").alias("n_lines"))
    )
    # The retained line numbers reuse an output column name to avoid overwriting any other column.
    joined = join_results(docs, retained_by_doc.hint("shuffle_hash"))
    deduplicated = let(
        F.split("text", "\n"),
        lambda lines: _remove_duplicate_lines(lines, F.col("n_lines")),
    )
    return with_struct_fields(
        joined, deduplicated, ["n_lines", "removed_lines", "text"]
    )


def _deduplicate_by_token_set(
    texts: DataFrame, token_order: TokenOrder, similarity: Fraction
) -> DataFrame:
    """Return the earliest line per token set with its ``size``, 64-bit ``bitmap`` and ``prefix``."""
    max_distance = 1 - similarity
    output_cols = [*LINE_KEY, "size", "bitmap", "prefix"]

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            lines = split_lines(chunk["text"])
            n_lines = lines.value_lengths().to_numpy()
            tokens, offsets = token_order.token_sets(lines.flatten())
            nonempty_idx = np.flatnonzero(np.diff(offsets))
            starts = offsets[nonempty_idx]
            sizes = np.diff(offsets)[nonempty_idx]
            prefix_sizes = (
                sizes * max_distance.numerator // max_distance.denominator + 1
            )
            columns = [
                *chunk.select(DOCUMENT_KEY)
                .take(parent_indices(n_lines)[nonempty_idx])
                .columns,
                concat_ranges(0, n_lines)[nonempty_idx].astype(np.int32),
                sizes.astype(np.int32),
                build_narrow_bitmaps(tokens, starts),
                to_binary_array(
                    tokens[concat_ranges(starts, prefix_sizes)],
                    lengths_to_offsets(prefix_sizes),
                ),
                np.add.reduceat(tokens, starts).view(np.int64),
                np.add.reduceat(mix64(tokens), starts).view(np.int64),
            ]
            yield pa.record_batch(columns, [*output_cols, "sum_a", "sum_b"])

    schema = (
        f"{LINE_FIELDS}, size int, bitmap long, prefix binary, sum_a long, sum_b long"
    )
    lines = texts.mapInArrow(compute_signatures, schema)
    earliest = F.min(F.struct(output_cols)).alias("earliest")
    return lines.groupBy("sum_a", "sum_b").agg(earliest).select("earliest.*")


def _find_shared_prefix_tokens(
    lines: DataFrame, token_order: TokenOrder, similarity: Fraction
) -> DataFrame:
    """Apply the prefix filter: emit a row per line and ``token`` shared with another prefix.

    Most posting lists are short, and get ``is_shared`` only where the other filters also pass. Hot
    tokens are salted across all buckets and flagged unconditionally. The token at ``position`` 0
    is always emitted, so that every line appears in the result.
    """
    n_postings = token_order.n_tokens * (1 - similarity) + token_order.n_lines
    n_buckets = bucket_count(lines.sparkSession, n_postings, POSTINGS_PER_BUCKET)
    min_hot_token = token_order.crowded_from

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix_sizes = pc.binary_length(batch["prefix"]).to_numpy() // 8
            for rows in slices_by_weight(prefix_sizes, POSTINGS_PER_BUCKET):
                postings = _build_postings(batch[rows], prefix_sizes[rows])
                is_hot = postings["token"].view(np.uint64) >= min_hot_token
                salted = (
                    postings["token"]
                    + (postings["doc_id"] + postings["line_no"]) * is_hot
                )
                yield to_blocks(postings, mix64(salted.view(np.uint64)) % n_buckets)

    def filter_postings(_: int, postings: np.ndarray) -> pa.RecordBatch:
        tokens = np.ascontiguousarray(postings["token"]).view(np.uint64)
        sort_idx = np.argsort(tokens)
        tokens = tokens[sort_idx]
        list_sizes = np.diff(run_offsets(tokens))
        list_sizes = np.where(
            tokens < min_hot_token,
            np.repeat(list_sizes, list_sizes),
            SHORT_POSTING_LIST_SIZE + 1,
        )
        is_shared = np.empty(len(postings), bool)
        is_shared[sort_idx] = list_sizes > SHORT_POSTING_LIST_SIZE
        short_list_idx = sort_idx[
            (list_sizes > 1) & (list_sizes <= SHORT_POSTING_LIST_SIZE)
        ]
        is_shared[short_list_idx] = has_candidate(postings[short_list_idx], similarity)
        keep_mask = is_shared | (postings["position"] == 0)
        columns = {
            name: postings[name][keep_mask] for name in (*LINE_KEY, "position", "token")
        }
        return pa.record_batch(columns | {"is_shared": is_shared[keep_mask]})

    schema = f"{LINE_FIELDS}, position int, token long, is_shared boolean"
    return map_buckets(
        lines.mapInArrow(emit_postings, BLOCK_SCHEMA),
        POSTING_DTYPE,
        filter_postings,
        schema,
    )


def _build_postings(lines: pa.RecordBatch, prefix_sizes: np.ndarray) -> np.ndarray:
    postings = np.empty(prefix_sizes.sum(), POSTING_DTYPE)
    for name in (*LINE_KEY, "size", "bitmap"):
        postings[name] = np.repeat(lines[name].to_numpy(), prefix_sizes)
    postings["position"] = concat_ranges(0, prefix_sizes)
    postings["token"] = get_bytes_and_offsets(lines["prefix"])[0].view(np.int64)
    return postings


def _build_token_sets(
    texts: DataFrame, postings: DataFrame, token_order: TokenOrder
) -> DataFrame:
    """Tokenize the lines that passed the prefix filter into the schema ``line_matches`` expects."""

    def tokenize(lines: pa.Array) -> pa.Array:
        tokens, offsets = token_order.token_sets(lines)
        token_sets = to_list_array(tokens.view(np.int64), offsets)
        return to_struct_array(tokens=token_sets, bitmap=build_bitmaps(tokens, offsets))

    def select_candidate_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("text", lines[line["line_no"]])
        )

    token_counts = postings.groupBy("token").agg(F.count("*").alias("n_holders"))
    candidates_by_doc = (
        CountedSummary(token_counts, "token", "n_holders")
        .join_salted(postings, LINE_KEY)
        .repartition(*DOCUMENT_KEY)
        .groupBy(*LINE_KEY)
        .agg(F.collect_list(F.struct("position", "n_holders")).alias("shared"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("line_no", "shared")).alias("wanted"))
    )
    doc_keys = broadcast_if_small(postings.select(*DOCUMENT_KEY).distinct())
    documents = texts.join(
        doc_keys.hint("shuffle_hash"), list(DOCUMENT_KEY), "left_semi"
    )
    documents = documents.join(
        candidates_by_doc.hint("shuffle_hash"), list(DOCUMENT_KEY)
    )
    lines = documents.select(
        *DOCUMENT_KEY, F.inline(let(F.split("text", "\n"), select_candidate_lines))
    ).distinct()
    token_sets = map_text_chunks(tokenize, "tokens array<long>, bitmap binary")
    lines_with_id = lines.withColumn("line_id", F.monotonically_increasing_id())
    return with_struct_fields(lines_with_id, token_sets, ["tokens", "bitmap"]).drop(
        "text"
    )


def _remove_duplicate_lines(lines: Column, retained_idx: Column) -> Column:
    empty_array = F.array().cast("array<int>")
    all_idx = F.transform(lines, lambda _, i: i)
    nonempty_idx = F.coalesce(
        F.filter(all_idx, lambda i: has_words(lines[i])), empty_array
    )
    duplicate_idx = F.array_except(nonempty_idx, F.coalesce(retained_idx, empty_array))

    def build_result(removed_idx: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(all_idx, removed_idx), lambda i: lines[i]
        )
        return F.struct(
            F.size(nonempty_idx).alias("n_lines"),
            removed_idx.alias("removed_lines"),
            F.array_join(remaining_lines, "\n").alias("text"),
        )

    return let(
        F.when(F.col("doc_id").isNull(), empty_array).otherwise(duplicate_idx),
        build_result,
    )
