"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within the Hamming radius of each other share a *variant* halfway between them.
Each distinct fingerprint therefore emits all variants within half the radius, and fingerprints
whose variants collide are connected.

The shuffle key is a hash of the variant that is linear under XOR. The variants that a fingerprint
sends to a bucket can thus be derived from the fingerprint and bucket id, so they are shuffled as a
single record and expanded on the reduce side: a few dozen records instead of 2,081 at radius 4.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landledger.llm.support.arrays import parent_indices, concat_ranges, run_offsets
from landledger.llm.support.components import find_connected_components
from landledger.llm.support.corpus import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_texts,
    map_text_chunks,
)
from landledger.llm.support.shuffles import (
    BLOCK_SCHEMA,
    bucket_count,
    map_buckets,
    checkpoint_and_clean_shuffles,
    to_blocks,
)
from landledger.llm.support.words import Words
from landledger.operators.joins import join_summary

SHINGLE_SEED = 42
VARIANTS_PER_BUCKET = 2**20
BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` and ``component_id``, the connected component's smallest id.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A text
    with no words has fingerprint 0 and is matched like any other. Duplicate rows get the same
    result. Rows with a null id can connect other rows but never supply the ``component_id``, which
    is null for a component made up only of such rows.
    """
    return join_results(docs, _assign_components(docs, shingle_words, max_distance))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the rows with the smallest id in each component, and all rows with a null id."""
    components = _assign_components(docs, shingle_words, max_distance)
    duplicates = components.where(F.col("component_id") < F.col("doc_id")).select(
        *DOCUMENT_KEY
    )
    return join_results(docs, duplicates, "left_anti")


def simhash_fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text`` by bitwise majority vote over the XXH64 of its shingles.

    ASCII letters are lowercased first. Every occurrence of a shingle counts, and ties resolve to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts)).single_spaced()
        starts, stops, counts = words.shingles(shingle_words)
        data = words.data.tobytes()
        spans = zip(memoryview(words.starts[starts]), memoryview(words.ends[stops - 1]))
        digests = (
            xxh64_intdigest(data[start:end], SHINGLE_SEED) for start, end in spans
        )
        hash_bytes = (
            np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        bin_offsets = parent_indices(counts) * 256
        votes = [
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ BYTE_TO_BITS
            for byte in hash_bytes.T
        ]
        bits = 2 * np.hstack(votes) > counts[:, None]
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return map_text_chunks(compute_fingerprints, "long").alias("fingerprint")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Build edges (``high``, ``low``) connecting ``fingerprint`` values within ``max_distance``.

    Fingerprints that share a variant are paired only with the one nearest to it, and a pair that
    collides at several variants is emitted only at its midpoint. Every pair within the distance is
    still connected: if a third fingerprint is nearest to their midpoint, it forms a closer pair, or
    an equally close but smaller one, with each of them.
    """
    distinct = checkpoint_and_clean_shuffles(
        fingerprints.select("fingerprint").distinct()
    )
    masks = _flip_masks(ceil(max_distance / 2))
    n_variants = distinct.count() * len(masks)
    bucket_bits = max(
        1,
        ceil(
            log2(bucket_count(distinct.sparkSession, n_variants, VARIANTS_PER_BUCKET))
        ),
    )
    masks = masks[np.argsort(_xor_fold(masks, bucket_bits))]
    mask_offsets = run_offsets(_xor_fold(masks, bucket_bits))
    bucket_deltas = _xor_fold(masks[mask_offsets[:-1]], bucket_bits)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            buckets = _xor_fold(values, bucket_bits)[:, None] ^ bucket_deltas
            yield to_blocks(np.repeat(values, len(bucket_deltas)), buckets.ravel())

    def find_bucket_edges(bucket: int, values: np.ndarray) -> pa.RecordBatch:
        delta_indices = np.searchsorted(
            bucket_deltas, _xor_fold(values, bucket_bits) ^ bucket
        )
        n_masks = np.diff(mask_offsets)[delta_indices]
        sources = np.repeat(values, n_masks)
        variants = sources ^ masks[concat_ranges(mask_offsets[delta_indices], n_masks)]
        return _verify_candidate_pairs(sources, variants, max_distance)

    blocks = distinct.mapInArrow(emit_blocks, BLOCK_SCHEMA)
    return map_buckets(
        blocks, np.dtype(np.int64), find_bucket_edges, "high long, low long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 8:
        raise ValueError("shingle_words must be positive, and max_distance from 0 to 8")
    fingerprints = checkpoint_and_clean_shuffles(
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, simhash_fingerprint(shingle_words))
        .distinct()
    )
    roots = find_connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    )
    with_roots = join_summary(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    with_components = join_summary(with_roots, component_ids, ["root"])
    return with_components.select(*DOCUMENT_KEY, "fingerprint", "component_id")


def _flip_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    bit_sets = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    """XOR-fold 64-bit values to ``n_bits`` bits. Flipping one input bit flips one output bit."""
    folded = np.zeros(len(values), np.uint64)
    for shift in range(0, 64, n_bits):
        folded ^= values.view(np.uint64) >> shift
    return (folded & (2**n_bits - 1)).view(np.int64)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _midpoint_variant(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return the variant that takes the lower half of the differing bits from ``high``."""
    half_distance = _hamming_distance(high, low) // 2
    upper_bits = high ^ low
    for n_cleared in range(half_distance.max(initial=0)):
        upper_bits = np.where(
            n_cleared < half_distance, upper_bits & (upper_bits - 1), upper_bits
        )
    return high ^ upper_bits


def _verify_candidate_pairs(
    sources: np.ndarray, variants: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    order = np.argsort(variants)
    run_lengths = np.diff(run_offsets(variants[order]))
    colliding = order[np.repeat(run_lengths > 1, run_lengths)]
    sources = sources[colliding]
    variants = variants[colliding]

    sources = sources[
        np.lexsort((sources, _hamming_distance(sources, variants), variants))
    ]
    offsets = run_offsets(variants)
    nearest = np.repeat(sources[offsets[:-1]], np.diff(offsets))
    is_match = (sources != nearest) & (
        _hamming_distance(sources, nearest) <= max_distance
    )
    high = np.maximum(sources, nearest)
    low = np.minimum(sources, nearest)
    is_edge = is_match & (variants == _midpoint_variant(high, low))
    return pa.record_batch({"high": high[is_edge], "low": low[is_edge]})
