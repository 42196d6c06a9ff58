"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores close to a positive. Vectors are
quantised and scored by their exact integer inner product; see ``residue_products``. Results,
including ties, are therefore independent of hardware and summation order.

Anchors and candidates are hash-partitioned by id into blocks of bounded size, and each pair of
blocks forms a *tile* processed by one task. This avoids skew from frequent labels or duplicate
vectors. Each tile returns only its top-k candidates per *window* (score range). The first pass
finds the positives, whose scores define the windows for the second pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.residue_products import (
    ResidueMatrix,
    may_overflow,
    overflow_mask,
    select_primes,
)
from landledger.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_weight,
)
from landledger.llm.support.shuffles import checkpoint_and_clean_shuffles

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
BLOCK_COMPONENTS = 2**22
SCORES_PER_BATCH = 2**21

# A tile with fewer rows would emit a large fraction of its scores as hits.
MIN_BLOCK_ROWS = 1024

HIT_COLUMNS = ("anchor_id", "window_no", "vec_id", "score")
HITS_SCHEMA = ", ".join(f"{name} long" for name in HIT_COLUMNS)


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each component ``x`` is quantised to ``floor(scale * x)``. A negative must score between
    ``min_percent`` and ``max_percent`` of its positive's score: lower scores are easy negatives,
    and higher scores are likely mislabelled positives.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives) < 1 or self.scale <= 0:
            raise ValueError("n_positives, n_negatives and scale must be positive")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("Need 0 <= min_percent <= max_percent <= 100")


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = DEFAULT_MINING_CONFIG,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine triplets for the anchors in a DataFrame of ``vec_id``, ``embedding`` and ``label``.

    Candidates are ranked by descending score against the anchor, then by id. Positives are the top
    candidates with the anchor's label, excluding the anchor itself. Each positive is paired with
    the top candidates of other labels in its score window. The output has ``anchor_id``,
    ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores. There may be fewer
    positives or negatives than requested, or none. A score below 0 has an empty window when
    ``min_percent`` and ``max_percent`` differ.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest label and vector. Shorter vectors are zero-padded.
    Other columns are ignored, and empty input yields no triplets. To avoid overflow, a pair is
    skipped if the absolute values of its inner product terms sum to 2 ** 63 or more.
    """
    candidates = checkpoint_and_clean_shuffles(_get_valid_vectors(vectors, is_anchor))
    grid = _Grid.fitting(candidates, block_components)
    anchors = candidates.where("is_anchor")

    unbounded_windows = F.array(F.array(F.lit(LOWEST_SCORE), F.lit(HIGHEST_SCORE)))
    search = _TopKSearch(mining.n_positives, mining.scale, same_label=True)
    positive_hits = grid.search(
        anchors.withColumn("windows", unbounded_windows), candidates, search
    )
    positive = F.struct("rank", "vec_id", "score")
    positives = checkpoint_and_clean_shuffles(
        positive_hits.groupBy("anchor_id").agg(
            F.sort_array(F.collect_list(positive)).alias("positives")
        )
    )

    windows = F.transform(
        "positives.score", lambda score: _negative_score_bounds(score, mining)
    )
    anchor_windows = positives.select(
        F.col("anchor_id").alias("vec_id"), windows.alias("windows")
    )
    search = _TopKSearch(mining.n_negatives, mining.scale, same_label=False)
    negatives = grid.search(anchors.join(anchor_windows, "vec_id"), candidates, search)
    positive = F.get("positives", F.col("window_no").cast("int"))
    return negatives.join(positives, "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _get_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    row = F.struct("label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor"))
    return (
        vectors.where(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )


def _negative_score_bounds(score: Column, mining: MiningConfig) -> Column:
    """Return a negative's inclusive integer score bounds, using decimals to avoid overflow."""
    one_percent = score.cast("decimal(19)") / 100
    bounds = F.ceil(one_percent * mining.min_percent), F.floor(
        one_percent * mining.max_percent
    )
    return F.array(*[bound.cast("long") for bound in bounds])


@dataclass(frozen=True)
class _TopKSearch:
    """Search for the top ``n_best`` candidates per anchor and window, excluding self-matches.

    ``same_label`` selects whether candidate labels must match or differ from the anchor's.
    """

    n_best: int
    scale: float
    same_label: bool

    def in_tile(self, anchors: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
        """Yield one matrix of hits per batch of anchors, with the columns of ``HITS_SCHEMA``."""
        # Sorting by label lets a same-label search score only the candidates in a batch's label range.
        sort_keys = ("label", "vec_id") if self.same_label else ("vec_id",)
        anchors, candidates = (
            table.sort_by([(k, "ascending") for k in sort_keys])
            for table in (anchors, candidates)
        )
        anchor_ids = anchors["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        anchor_labels, candidate_labels = _rank_labels(anchors, candidates)
        matrices = self._quantised(anchors, candidates)
        primes = select_primes(*matrices)
        needs_overflow_check = may_overflow(*matrices)
        left, right = (ResidueMatrix.of(matrix, primes) for matrix in matrices)
        windows = anchors["windows"].combine_chunks()
        n_windows = windows.value_lengths().to_numpy()
        window_offsets = lengths_to_offsets(n_windows)
        score_bounds = windows.flatten().flatten().to_numpy().reshape(-1, 2)

        for batch in slices_by_weight(
            n_windows, ceil(SCORES_PER_BATCH / len(candidates))
        ):
            batch_labels = anchor_labels[batch]
            candidate_slice = slice(0, len(candidates))
            if self.same_label:
                candidate_slice = slice(
                    *np.searchsorted(
                        candidate_labels, [batch_labels[0], batch_labels[-1] + 1]
                    )
                )
            eligible = (
                batch_labels[:, None] == candidate_labels[candidate_slice]
            ) == self.same_label
            eligible &= anchor_ids[batch, None] != candidate_ids[candidate_slice]
            if needs_overflow_check:
                eligible &= ~overflow_mask(
                    matrices[0][batch], matrices[1][candidate_slice]
                )

            anchor_idx = parent_indices(n_windows[batch])
            scores = left[batch].inner_products(right[candidate_slice])[anchor_idx]
            low, high = score_bounds[
                window_offsets[batch.start] : window_offsets[batch.stop]
            ].T
            in_window = (
                eligible[anchor_idx]
                & (low[:, None] <= scores)
                & (scores <= high[:, None])
            )
            rows, cols = _top_k_per_row(scores, in_window, self.n_best)
            window_anchor_ids = anchor_ids[batch][anchor_idx]
            window_numbers = concat_ranges(0, n_windows[batch])
            hits = (
                window_anchor_ids[rows],
                window_numbers[rows],
                candidate_ids[candidate_slice][cols],
                scores[rows, cols],
            )
            yield np.column_stack(hits)

    def _quantised(self, *tables: pa.Table) -> list[np.ndarray]:
        embeddings = [table["embedding"].combine_chunks() for table in tables]
        n_dims = max(vectors.value_lengths().to_numpy().max() for vectors in embeddings)
        # Clipping is safe: any larger component overflows anyway, unless multiplied by zero.
        max_abs = 2.0**64 / self.scale
        return [
            np.floor(_pad_vectors(vectors, n_dims).clip(-max_abs, max_abs) * self.scale)
            for vectors in embeddings
        ]


@dataclass(frozen=True)
class _Grid:
    """Tile grid defined by the number of anchor blocks and candidate blocks."""

    anchor_blocks: int
    row_blocks: int

    @classmethod
    def fitting(cls, candidates: DataFrame, block_components: int) -> "_Grid":
        """Build a grid with bounded block size and, given enough rows, a tile per shuffle partition."""
        aggregates = F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
        n_candidates, n_anchors, n_dims = candidates.agg(*aggregates).first()
        rows_per_block = max(block_components // (n_dims or 1), 1)
        anchor_blocks = max(ceil(n_anchors / rows_per_block), 1)
        n_partitions = int(
            candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks_for_parallelism = min(
            n_partitions / anchor_blocks, n_candidates / MIN_BLOCK_ROWS
        )
        return cls(
            anchor_blocks,
            ceil(max(n_candidates / rows_per_block, blocks_for_parallelism, 1)),
        )

    def search(
        self, anchors: DataFrame, candidates: DataFrame, search: _TopKSearch
    ) -> DataFrame:
        """Return the top-k hits per anchor and window across all tiles, with their ``rank``."""

        def search_tile(tile: pa.Table) -> pa.Table:
            tables = tile.filter(tile["windows"].is_valid()), tile.filter(
                tile["windows"].is_null()
            )
            hit_batches = search.in_tile(*tables) if all(map(len, tables)) else ()
            hits = np.concatenate(
                [np.empty((0, len(HIT_COLUMNS)), np.int64), *hit_batches]
            )
            return pa.table(list(hits.T), HIT_COLUMNS)

        hits = (
            self.tiles(anchors, candidates)
            .groupBy("tile")
            .applyInArrow(search_tile, HITS_SCHEMA)
        )
        rank_window = Window.partitionBy("anchor_id", "window_no").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= search.n_best)

    def tiles(self, anchors: DataFrame, candidates: DataFrame) -> DataFrame:
        """Replicate each anchor and candidate to every ``tile`` of its block.

        Only anchors have ``windows``. Tiles are compute-heavy for their size, so each gets its own
        partition.
        """

        def replicate(
            df: DataFrame,
            first_tile: Column,
            step: int,
            count: int,
            *extra_columns: str,
        ) -> DataFrame:
            tile_ids = F.explode(
                F.sequence(first_tile, first_tile + step * (count - 1), F.lit(step))
            )
            return df.select(
                tile_ids.alias("tile"), "vec_id", "label", "embedding", *extra_columns
            )

        def assign_block(n_blocks: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")

        grid_width = self.row_blocks
        grid_height = self.anchor_blocks
        anchors = replicate(
            anchors, assign_block(grid_height) * grid_width, 1, grid_width, "windows"
        )
        candidates = replicate(
            candidates, assign_block(grid_width), grid_width, grid_height
        )
        combined = anchors.unionByName(candidates, allowMissingColumns=True)
        return combined.repartitionById(grid_width * grid_height, "tile")


def _rank_labels(anchors: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
    """Encode both tables' labels, of any type, as dense integer ranks that preserve their order."""
    labels = pa.chunked_array([*anchors["label"].chunks, *candidates["label"].chunks])
    ranks = pc.rank(labels, tiebreaker="dense").to_numpy().astype(np.int64)
    return np.split(ranks, [len(anchors)])


def _pad_vectors(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _top_k_per_row(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of the top ``k`` eligible scores per row. Ties go to the lowest column."""
    if scores.shape[1] <= k:
        return np.nonzero(eligible)
    masked = np.where(eligible, scores, LOWEST_SCORE)
    kth_score = np.partition(masked, -k, axis=1)[:, -k, None]
    above = masked > kth_score
    tied = eligible & (masked == kth_score)
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )
