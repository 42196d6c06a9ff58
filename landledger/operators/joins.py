"""Join strategies for skewed keys."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.columns import ColumnOrName
from landledger.operators.sizing import UNBUFFERED_PARTITIONS, estimate_task_count
from landledger.storage.scratch import checkpoint

MAX_BROADCAST_KEYS = 1_000_000
PARTITION_COUNT_UPPER_BOUND = 2**24

# Keep salt buckets small enough that a few extra in one partition do not cause skew.
SPLITS_PER_PARTITION = 8


class CountedSummary:
    """A narrow per-key aggregate, with row counts in ``count``, to join back to its source rows.

    The counts identify hot keys before the shuffle. This does not rely on adaptive query execution
    (AQE), which measures compressed bytes and so underestimates hot keys. Keys must be non-null
    numbers or digests.

    With ``by_rows``, the task count of a shuffle join is derived from the total row count.
    """

    def __init__(
        self, summary: DataFrame, key: str, count: str, by_rows: bool = False
    ) -> None:
        self.key = key
        self.count = count
        self.summary = checkpoint(summary)
        self.n_keys, n_rows = self.summary.agg(F.count("*"), F.sum(count)).first()
        conf = summary.sparkSession.conf
        shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        self.n_tasks = None
        if by_rows:
            estimated_tasks = estimate_task_count(summary.sparkSession, n_rows or 0)
            self.n_tasks = max(
                estimated_tasks, min(shuffle_partitions, UNBUFFERED_PARTITIONS)
            )
        n_buckets = SPLITS_PER_PARTITION * (self.n_tasks or shuffle_partitions)
        self.piece_rows = ceil((n_rows or 1) / n_buckets)
        broadcast_disabled = conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.fits_broadcast = (
            self.n_keys <= MAX_BROADCAST_KEYS and not broadcast_disabled
        )

    def join(
        self,
        df: DataFrame,
        salt_cols: Sequence[ColumnOrName],
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Join ``df`` to the summary, by broadcast if there are few keys and otherwise by salting.

        ``filter_fn`` restricts the summary to the keys to keep. Filtering here rather than up front
        preserves skew detection for the excluded keys.
        """
        summary = filter_fn(self.summary) if filter_fn else self.summary
        if self.fits_broadcast:
            return df.join(F.broadcast(summary), self.key)
        return self._join_salted(df, salt_cols, summary)

    def join_salted(
        self, df: DataFrame, salt_cols: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Shuffle-join ``df`` to the summary, salting hot keys by a hash of ``salt_cols``.

        Only the summary rows of hot keys are replicated. The salt depends only on a row's values,
        so a retried task sends each row to the same partition.
        """
        return self._join_salted(df, salt_cols, self.summary)

    def hot_keys(self, n_rows: Column) -> dict[object, int]:
        """Map each key whose ``n_rows`` exceeds one salt bucket to the number of buckets it needs.

        ``n_rows`` is at most a key's row count, so the total bucket count bounds the result size.
        """
        skewed = self.summary.where(n_rows > self.piece_rows)
        return dict(skewed.select(self.key, F.ceil(n_rows / self.piece_rows)).collect())

    def _join_salted(
        self, df: DataFrame, salt_cols: Sequence[ColumnOrName], summary: DataFrame
    ) -> DataFrame:
        n_buckets = self._n_pieces()
        salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), n_buckets))
        replicas = summary.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        on = [self.key, "_salt"]
        if self.n_tasks:
            salted, replicas = (
                side.repartition(self.n_tasks, *on) for side in (salted, replicas)
            )
        return salted.join(replicas, on).drop("_salt")

    def _n_pieces(self) -> Column:
        """Return each key's bucket count, rounded up to a power of two to limit ``isin`` checks."""
        keys_by_buckets = defaultdict(list)
        for key, n_buckets in self.hot_keys(F.col(self.count)).items():
            keys_by_buckets[2 ** (n_buckets - 1).bit_length()].append(key)
        cases = [
            F.when(F.col(self.key).isin(keys), n) for n, keys in keys_by_buckets.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over the same keys while letting AQE split skewed partitions.

    AQE only optimizes a skewed join if both sides come directly from a shuffle. An aggregate is
    already partitioned, which would leave a hot key in one task. Coalescing to more partitions
    than exist moves no data, but discards the known output partitioning.
    """
    return df.join(summary.coalesce(PARTITION_COUNT_UPPER_BOUND), list(on), how)


def join_targets(
    edges: DataFrame,
    facts: DataFrame,
    source_col: str,
    target_col: str,
    salts: int = 1024,
) -> DataFrame:
    """Join each edge to all matching facts on ``target_col``.

    Edges are narrow but have high fan-out, so a hot target overloads a task well before AQE detects
    skew. Edges are therefore salted by ``source_col``. Facts are replicated only for the salts in
    use, so replication never produces more rows than the result has.
    """
    salted = edges.withColumn("_salt", F.pmod(F.xxhash64(source_col), F.lit(salts)))
    replicas = facts.join(salted.select(target_col, "_salt").distinct(), target_col)
    return salted.join(replicas, [target_col, "_salt"]).drop("_salt")


def broadcast_if_small(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize a DataFrame of numeric keys and broadcast it if it has at most ``max_rows`` rows.

    AQE would only switch to a broadcast join after shuffling the other side, which would leave a
    hot key in one task.
    """
    keys_df = checkpoint(keys_df)
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df
