"""Progress tracking for running scenarios, based only on file metadata."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.audits.files import (
    INPUTS,
    STATE_INPUTS,
    is_required_input,
    get_yearly_inputs,
)
from landledger.operators.aggregates import pivot_aggregates
from landledger.sources.tables import Tables
from landledger.storage.keyed_table import KeyedTable
from landledger.storage.scratch import new_scratch_path
from landledger.streaming.runner import AVAILABLE_NOW, Pace, run_streaming_upsert
from landledger.vocabulary import BASE_YEAR, RUN_YEAR_KEY

SESSION_GAP = timedelta(minutes=30)


def compute_readiness(files: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute ``inputs_seen`` and ``ready_at`` (first time all inputs existed) per run and year."""
    first_seen = pivot_aggregates(
        "input_name", {name: name for name in INPUTS}, "written_at", F.min
    )
    seen_count = F.array_size(F.array_compact(F.array(*INPUTS)))
    required_count = F.when(F.col("model_year") > base_year, len(INPUTS)).otherwise(
        len(STATE_INPUTS)
    )
    return (
        get_yearly_inputs(files)
        .where(is_required_input(base_year))
        .groupBy(*RUN_YEAR_KEY)
        .agg(*first_seen)
        .select(
            *RUN_YEAR_KEY,
            seen_count.alias("inputs_seen"),
            F.when(seen_count == required_count, F.greatest(*INPUTS)).alias("ready_at"),
        )
    )


def compute_activity_spans(files: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each run's files into one span per time bucket of width ``gap``.

    Files in the same bucket always share a session. A run has one span per non-empty bucket,
    regardless of its file count, which keeps the window partitions small during sessionization.
    """
    time_bucket = F.floor(F.unix_seconds("written_at") / gap.total_seconds()).alias(
        "stretch"
    )
    return (
        files.groupBy("run_id", time_bucket)
        .agg(
            F.min("written_at").alias("session_start"),
            F.max("written_at").alias("session_end"),
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .drop("stretch")
    )


def sessionize_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each run's spans into sessions where they overlap or are at most ``gap`` apart."""
    run_window = Window.partitionBy("run_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", F.col("session_start") > prev_max_end + F.lit(gap)
        )
        .withColumn("session_no", F.count_if("after_pause").over(run_window))
        .groupBy("run_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("session_no")
    )


def stream_year_ready(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of when each run and year has all the inputs that its reports require."""
    files = Tables(spark, data_dir).stream("run_files", pace.files_per_batch)
    return run_streaming_upsert(
        compute_readiness(files),
        RUN_YEAR_KEY,
        output or new_scratch_path(spark, "ready"),
        pace,
    )


def stream_export_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of each run's export sessions, used to detect stalls and late exports.

    Spark's session windows either drop late files or emit every session in every batch. Instead,
    the table acts as the state: each micro-batch is merged into the stored sessions of its runs.
    """
    files = Tables(spark, data_dir).stream("run_files", pace.files_per_batch)

    def merge_sessions(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
        spans = compute_activity_spans(batch_df)
        if table.exists():
            spans = spans.unionByName(table.read().join(spans, "run_id", "left_semi"))
        return sessionize_spans(spans)

    file_metadata = files.select("run_id", "written_at", "size_bytes")
    output = output or new_scratch_path(spark, "sessions")
    return run_streaming_upsert(
        file_metadata, ["run_id"], output, pace, merge=merge_sessions
    )
