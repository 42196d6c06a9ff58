"""Mixing sources to target weights, by Pareto order sampling (Rosén, 1997).

A source that has to give 1.4 times its size gives every document once for certain, and a sample
for the rest. Documents differ so much in size that a sample of so many of them could miss the
target by far. They are therefore put in *strata* of similar size, and the number to draw from each
is fixed beforehand, so that rounding among long documents is made up for among shorter ones.

Within a stratum, inclusion probabilities are in proportion to size. A document's rank is the odds
of a uniform draw divided by its inclusion odds, and the sample is those with the lowest ranks.

The last rank of each sample is found through a histogram, so only one bin of a stratum is sorted,
however large its source. Everything is done with built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.joins import CountedSummary
from landledger.operators.ranking import number_rows
from landledger.storage.scratch import checkpoint

# The sizes in a stratum differ by less than the square root of 2. A source has at most 127 strata.
STRATA_PER_DOUBLING = 2
DOCUMENTS_PER_BIN = 256


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give each ``source`` the next ``weight`` of a repeating pattern, by code point, null last."""
    sources = docs.select(F.lit(0).alias("all"), "source").distinct()
    numbered = number_rows(sources, ["all"], [F.asc_nulls_last("source")], "number")
    place = ((F.col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", F.get(F.lit([*map(float, pattern)]), place).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add how many ``copies`` of each document the mix takes, with ``size`` as its measure.

    The sources share ``total_ratio`` times the size of the corpus by their ``weight``. None gives
    over ``max_epochs`` times its own size; the others share the excess, as far as they can. Also
    adds ``size``, and the ``source_size`` and ``target`` of the document's source.

    A null source is a source like any other. One without a positive weight gives nothing, and the
    weights of one that is listed twice add up. A null size is 0, and such documents get only the
    certain copies. Draws depend on the seed, ``doc_id``, source and size alone: reruns agree, and
    rows that agree in all of these, such as repeated rows, are drawn together.
    """
    if total_ratio < 0 or max_epochs <= 0:
        raise ValueError(
            "total_ratio must not be negative, and max_epochs must be positive"
        )
    rows = docs.withColumn("size", F.greatest(size.cast("long"), F.lit(0)))
    rows = rows.drop("source_size", "target", "copies")
    rows = rows.select(
        F.struct("*").alias("row"), "source", "size", *_stratum_and_draw(seed)
    )
    draws = checkpoint(rows.drop("row"))

    strata = _compute_sample_sizes(
        _compute_source_targets(draws, weights, total_ratio, max_epochs)
    )
    strata = CountedSummary(strata, "stratum", "n_docs")
    last_ranks = _compute_rank_cutoffs(strata.join(draws, ["draw"]))
    plans = CountedSummary(
        strata.summary.join(last_ranks, "stratum", "left"), "stratum", "n_docs"
    )
    is_drawn = (_pareto_rank() <= F.col("last_rank")).eqNullSafe(True)
    copies = (F.col("certain_copies") + is_drawn.cast("long")).alias("copies")
    return plans.join(rows, ["draw"]).select("row.*", "source_size", "target", copies)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say, with ``copy_no`` from 1."""
    numbers = F.sequence(F.lit(1), F.col("copies"))
    return mixed.where(F.col("copies") > 0).withColumn("copy_no", F.explode(numbers))


def _stratum_and_draw(seed: int) -> list[Column]:
    """``size_class``, the ``stratum`` as a digest, and a ``draw`` strictly between 0 and 1."""
    size = F.col("size")
    size_class = F.when(
        size > 0, F.floor(F.log2(size) * STRATA_PER_DOUBLING)
    ).otherwise(-1)
    stratum = F.unhex(F.sha2(F.concat_ws(":", size_class, "source"), 224))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", size), 12)
    draw = (bits + 0.5) / 2**52
    return [
        size_class.alias("size_class"),
        stratum.alias("stratum"),
        draw.alias("draw"),
    ]


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    """Per source: ``strata`` from the longest documents down, ``source_size`` and ``target``."""
    strata = draws.groupBy("source", "size_class", "stratum").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("stratum_size")
    )
    stratum = F.struct("size_class", "stratum", "n_docs", "stratum_size")
    sources = strata.groupBy("source").agg(
        F.sort_array(F.collect_list(stratum), asc=False).alias("strata"),
        F.sum("stratum_size").alias("source_size"),
    )
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = sources.join(
        weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
    )
    sources = checkpoint(
        sources.select("strata", "source_size", weight.alias("weight"))
    )
    return sources.withColumn("target", _capped_share(sources, total_ratio, max_epochs))


def _capped_share(sources: DataFrame, total_ratio: float, max_epochs: float) -> Column:
    """Raise the share per unit of weight until it pushes no further source to its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    share, n_capped = 0.0, -1
    while True:
        is_capped = cap <= share * weight
        to_share = F.col("source_size") * float(total_ratio) - F.when(
            is_capped, cap
        ).otherwise(0)
        sums = F.count_if(is_capped), F.sum(to_share), F.sum(F.when(~is_capped, weight))
        now_capped, left, free_weight = sources.agg(*sums).first()
        if now_capped == n_capped or not free_weight:
            return F.least(cap, share * weight)
        share = max(share, left / free_weight)
        n_capped = now_capped


def _compute_sample_sizes(sources: DataFrame) -> DataFrame:
    """Per stratum: the ``certain_copies`` of its documents, and ``n_drawn`` for one more copy."""
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def allot(so_far: Column, stratum: Column) -> Column:
        """Draw what comes closest to the stratum's own due plus what longer ones left owing."""
        due = so_far["owing"] + (epochs - F.floor(epochs)) * stratum["stratum_size"]
        mean_size = stratum["stratum_size"] / stratum["n_docs"]
        closest = F.rint(F.try_divide(due, mean_size)).cast("long")
        n_drawn = F.least(F.greatest(closest, F.lit(0)), stratum["n_docs"])
        return _allocation_state(
            due - n_drawn * mean_size, F.array_append(so_far["sizes"], n_drawn)
        )

    nothing = _allocation_state(F.lit(0.0), F.array().cast("array<long>"))
    sized = sources.withColumn(
        "n_drawn", F.aggregate("strata", nothing, allot)["sizes"]
    )
    per_source = ["source_size", "target", F.floor(epochs).alias("certain_copies")]
    strata = sized.select(*per_source, F.inline(F.arrays_zip("strata", "n_drawn")))
    return strata.select("strata.*", "*").drop("strata", "size_class")


def _allocation_state(owing: Column, sizes: Column) -> Column:
    return F.struct(owing.alias("owing"), sizes.alias("sizes"))


def _pareto_rank() -> Column:
    """The odds of the draw over the inclusion odds, on a scale that spreads documents evenly.

    Multiplying by the stratum's average odds keeps the order, and as a probability the result is
    nearly uniform from 0 to 1. Documents that are sure to be included rank below 0.
    """

    def odds(probability: Column) -> Column:
        return F.try_divide(probability, 1 - probability)

    n_drawn, draw = F.col("n_drawn"), F.col("draw")
    inclusion = F.try_divide("size", "stratum_size") * n_drawn
    ratio = F.try_divide(odds(draw), odds(inclusion)) * odds(n_drawn / F.col("n_docs"))
    is_sure = (inclusion >= 1) | (n_drawn == F.col("n_docs"))
    return F.when(is_sure, draw - 1).otherwise(ratio / (1 + ratio))


def _compute_rank_cutoffs(draws: DataFrame) -> DataFrame:
    """The ``last_rank`` that is drawn, for each stratum from which anything is."""
    n_bins = F.ceil(F.col("n_docs") / DOCUMENTS_PER_BIN)
    ranked = (
        draws.where(F.col("n_drawn") > 0)
        .withColumn("rank", _pareto_rank())
        .select(
            "stratum", "n_drawn", "rank", F.floor(F.col("rank") * n_bins).alias("bin")
        )
    )
    so_far = F.sum("count").over(Window.partitionBy("stratum").orderBy("bin"))
    last_bins = (
        ranked.groupBy("stratum", "bin", "n_drawn")
        .count()
        .withColumn("n_left", F.col("n_drawn") - (so_far - F.col("count")))
        .where(F.col("n_left").between(1, F.col("count")))
        .select("stratum", "bin", "n_left")
    )
    place = F.row_number().over(Window.partitionBy("stratum", "bin").orderBy("rank"))
    return (
        ranked.join(last_bins, ["stratum", "bin"])
        .withColumn("place", place)
        .where(F.col("place") == F.col("n_left"))
        .select("stratum", F.col("rank").alias("last_rank"))
    )
