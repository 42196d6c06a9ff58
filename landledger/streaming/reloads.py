"""Streaming reports over feeds in which a run can be reloaded with different files, or with none.

Streams are append-only and cannot represent deletes. Instead, each row carries its load number, and
a separate stream of load events lists the runs in each load. As soon as a higher load number is
seen for a run, in either stream, all of that run's older rows are retracted.

The state tracks each run's highest load number, so late rows from a superseded load are ignored.
The result is independent of arrival order and batch size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.exports import newest_first
from landledger.operators.joins import join_summary
from landledger.operators.ranking import first_per_group
from landledger.storage.keyed_table import KeyedTable
from landledger.storage.scratch import checkpoint
from landledger.streaming.runner import Pace, run_streaming_upsert

RUN_LOAD_KEY = ("run_id", "load_no")


@dataclass(frozen=True)
class LiveReport:
    """A per-run report that is maintained incrementally from deduplicated feed rows.

    ``slot`` is the deduplication key within a run: only the last row of the latest file is kept for
    each key. ``report`` computes the output for a set of runs from all of their retained rows.
    """

    slot: Sequence[str]
    report: Callable[[DataFrame], DataFrame]

    def follow(
        self, rows: DataFrame, load_events: DataFrame, output: str, trigger: Pace
    ) -> DataFrame:
        """Maintain the report in ``output/table`` from streams of feed rows and load events.

        Retained rows are stored in ``output/state``. The state is committed first and merging a
        batch into it is idempotent, so the stream can safely stop at any point.
        """

        def merge_batch(batch_df: DataFrame, _: KeyedTable) -> DataFrame:
            return self.merge(
                batch_df,
                KeyedTable(batch_df.sparkSession, f"{output}/state", ["run_id"]),
            )

        def build_report(state_df: DataFrame) -> DataFrame:
            return self.report(state_df.where(F.isnotnull("file_id")))

        updates = rows.unionByName(load_events, allowMissingColumns=True)
        return run_streaming_upsert(
            updates, ["run_id"], output, trigger, merge_batch, build_report
        )

    def merge(self, batch_df: DataFrame, state: KeyedTable) -> DataFrame:
        """Merge rows and load events into the state and return the new state of the affected runs."""
        deduped_df = checkpoint(self._newest(batch_df))
        if not state.exists():
            return state.replace(_filter_latest_loads(deduped_df))
        existing_df = join_summary(
            state.read(), deduped_df.select("run_id").distinct(), ["run_id"], "semi"
        )
        return state.replace(
            self._newest(_filter_latest_loads(deduped_df.unionByName(existing_df)))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(
            df, [*RUN_LOAD_KEY, *self.slot], [*newest_first(), F.desc("row_no")]
        )


def _filter_latest_loads(df: DataFrame) -> DataFrame:
    latest_loads = df.groupBy("run_id").agg(F.max("load_no").alias("load_no"))
    return join_summary(df, latest_loads, RUN_LOAD_KEY, "semi")
