"""Streaming writes to a table, with exactly-once semantics across restarts.

These streams have no watermark because exports can arrive months late and must still be counted.
State therefore never expires, so it is limited to a few numbers per key and stored on disk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from landledger.storage.keyed_table import KeyedTable


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    Without an ``interval``, the query processes all available data and terminates. With one, such
    as ``"1 minute"``, it polls for new data until it is stopped.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run(writer: DataStreamWriter, output: str, trigger: Pace) -> None:
    """Run a streaming query, resuming from the checkpoint in ``output/progress``."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_streaming_upsert(
    updates: DataFrame,
    keys: Sequence[str],
    output: str,
    trigger: Pace,
    merge: Callable[[DataFrame, KeyedTable], DataFrame] | None = None,
    build_report: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert a stream of updates into ``output/table`` and return the table when the query ends.

    Each micro-batch is upserted by key, either directly or after ``merge`` combines it with the
    existing table. If ``build_report`` is given, its result for those rows is upserted instead, and
    any of their keys that it omits are deleted. The batch ID is committed with the data, so a
    replayed batch is not applied twice.
    """
    spark = updates.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, f"{output}/table", keys)
        if table.note("batch_id") == batch_id:
            # Spark only commits a batch's state once its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        rows = merge(batch_df, table) if merge else batch_df
        if build_report:
            table.replace(build_report(rows), covering=rows, batch_id=batch_id)
        else:
            table.replace(rows, batch_id=batch_id)

    run(
        updates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        trigger,
    )
    table = KeyedTable(spark, f"{output}/table", keys)
    if not table.exists():
        upsert_batch(spark.createDataFrame([], updates.schema), batch_id=-1)
    return table.read()
