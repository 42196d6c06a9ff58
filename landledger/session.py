"""SparkSession setup and default configuration. Queries never modify the session themselves."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that can be changed at runtime. None of them affects results.
RUNTIME_DEFAULTS = {
    # One run or file can skew a join; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cells join to one row per file. Prefer a hash join to a sort-merge join if that side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Cell tables compress to about three bytes per row, so a few megabytes justify a task.
    "spark.sql.files.openCostInBytes": "256k",
    # The streaming queries never evict state, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full build compiles far more stages than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is keyed by source and class loader. Omit stage IDs from class names and
    # share one loader across sessions, so identical stages of any report or stream compile once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    app_name: str = "landledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The caller is responsible for configuring the master."""
    options = {**STARTUP_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply ``RUNTIME_DEFAULTS`` without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
