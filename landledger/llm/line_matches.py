"""Candidate pair generation and verification for lines that share prefix tokens.

One earlier match is enough to mark a line as a duplicate. Each token's posting list is therefore
ordered pseudo-randomly and compared in growing batches (*targets*) with the still unmatched lines
(*probes*). A cluster of near-duplicates then costs a few comparisons per line, not one per pair.

Posting lists are split into blocks, and a *tile* pairs a probe block with a target block. A hot
token's tiles are distributed across all tasks. ``line_filters`` prunes the pairs within each tile,
and only the remaining pairs are joined to their token sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.line_filters import generate_candidate_pairs, is_similar
from landledger.llm.support.corpus import DOCUMENT_KEY
from landledger.llm.support.shuffles import (
    checkpoint_and_clean_shuffles,
    rebatch_by_key,
)
from landledger.operators.joins import join_targets

# Lines are ordered by this key.
LINE_KEY = (*DOCUMENT_KEY, "line_no")

INITIAL_BATCH_SIZE = 4
BATCH_GROWTH_FACTOR = 8
BLOCK_LINES = 256


def find_lines_with_earlier_match(lines: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the ``LINE_KEY`` of each line that matches an earlier one, with no false negatives.

    ``lines`` must have ``line_id``, ``tokens``, ``bitmap`` and ``shared``: the ``position`` and
    posting list size (``n_holders``) of each token that also occurs in another prefix.
    """
    max_list_size = F.array_max("shared.n_holders")
    global_max_list_size = lines.agg(F.max(max_list_size)).first()[0] or 0
    matched = lines.select("line_id", *LINE_KEY).limit(0)
    ranks = range(INITIAL_BATCH_SIZE)
    while ranks.start < global_max_list_size:
        active_lines = lines.where(max_list_size > ranks.start)
        unmatched = _project_shared_tokens(active_lines).join(
            matched, "line_id", "left_anti"
        )
        tiles = _assign_tiles(
            _build_postings(unmatched),
            _build_postings(_project_shared_tokens(active_lines)),
            ranks,
        )
        pairs = checkpoint_and_clean_shuffles(_find_candidate_pairs(tiles, similarity))
        if not pairs.isEmpty():
            matched = checkpoint_and_clean_shuffles(
                matched.union(_verify(pairs, active_lines, similarity))
            )
        ranks = range(ranks.stop, ranks.stop * BATCH_GROWTH_FACTOR)
    return matched.drop("line_id")


def _project_shared_tokens(lines: DataFrame) -> DataFrame:
    """Replace ``tokens`` with its ``size`` and a ``token`` field on each ``shared`` entry."""
    tokens = F.col("tokens")
    shared = F.transform(
        "shared", lambda entry: entry.withField("token", tokens[entry["position"]])
    )
    size = F.size(tokens).cast("long")
    return lines.select(
        "line_id", *LINE_KEY, "bitmap", size.alias("size"), shared.alias("shared")
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    """Explode shared tokens, adding the line's rank (``place``) and ``block`` in the posting list.

    A line has about the same relative rank in all its lists, so a pair is compared in few batches.
    """
    relative_rank = F.pmod(F.xxhash64(*LINE_KEY), F.lit(2**52)) / 2**52
    return (
        lines.select("*", F.inline("shared"))
        .withColumn("place", F.floor(relative_rank * F.col("n_holders")))
        .withColumn("block", _block_index(F.col("place")))
        .drop("shared")
    )


def _block_index(rank: Column) -> Column:
    return F.floor(rank / BLOCK_LINES)


def _assign_tiles(probes: DataFrame, postings: DataFrame, ranks: range) -> DataFrame:
    """Replicate the probes and targets (the postings within ``ranks``) to each of their tiles."""
    max_rank = F.col("n_holders") - 1
    max_target_rank = F.least(max_rank, F.lit(ranks[-1]))
    target_blocks = F.sequence(
        _block_index(F.lit(ranks.start)), _block_index(max_target_rank)
    )
    probes = probes.where(max_rank >= ranks.start).withColumnRenamed(
        "block", "seeker_block"
    )
    probes = probes.withColumn("offer_block", F.explode(target_blocks))

    tile_key = ["token", "offer_block", "seeker_block"]
    targets = postings.where(F.col("place").between(ranks.start, ranks[-1]))
    targets = targets.withColumnRenamed("block", "offer_block")
    if ranks.stop <= BLOCK_LINES:
        all_blocks = F.sequence(F.lit(0), _block_index(max_rank))
        targets = targets.withColumn("seeker_block", F.explode(all_blocks))
    else:
        # Replicate large target batches only to the blocks that still contain a probe.
        targets = targets.join(
            probes.select(tile_key).distinct(), ["token", "offer_block"]
        )

    columns = [
        F.xxhash64(*tile_key).alias("tile"),
        *LINE_KEY,
        "line_id",
        "size",
        "position",
        "bitmap",
    ]
    probes = probes.select(*columns, F.lit(False).alias("is_offer"))
    return probes.union(targets.select(*columns, F.lit(True)))


def _find_candidate_pairs(tiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the distinct (``line_id``, ``earlier``) pairs that pass all filters."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield from generate_candidate_pairs(batch, similarity)

    # Tiles are compute-heavy relative to their size, so the partitions must not be coalesced.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartition(n_partitions, "tile")
    sorted_tiles = partitioned.sortWithinPartitions("tile", *LINE_KEY, "is_offer").drop(
        *LINE_KEY
    )
    return sorted_tiles.mapInArrow(
        generate_pairs, "line_id long, earlier long"
    ).distinct()


def _verify(pairs: DataFrame, lines: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the later line of each similar pair. The ``earlier`` join key may be heavily skewed."""
    earlier = lines.select(
        F.col("line_id").alias("earlier"), F.col("tokens").alias("others")
    )
    joined = join_targets(pairs, earlier, "line_id", "earlier").join(lines, "line_id")
    overlap = F.size(F.array_intersect("tokens", "others")).cast("long")
    total_size = F.size("tokens").cast("long") + F.size("others")
    return (
        joined.where(is_similar(overlap, total_size, similarity))
        .select("line_id", *LINE_KEY)
        .distinct()
    )
