"""Shuffle partition sizing based on row counts.

Spark sizes tasks by compressed bytes. A cell takes a few bytes compressed but over a hundred in a
hash table or sort buffer, so tasks with small inputs can need gigabytes of memory.
"""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000

# Above this partition count, shuffle map tasks have to buffer and sort their output.
UNBUFFERED_PARTITIONS = 200
MAX_TASK_LOAD_FACTOR = 8


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and limits each task to a few million rows.

    A task may take up to ``MAX_TASK_LOAD_FACTOR`` times ``ROWS_PER_TASK`` rows if that keeps the
    shuffle unbuffered.
    """
    target_tasks = ceil(n_rows / ROWS_PER_TASK)
    max_tasks = max(UNBUFFERED_PARTITIONS, ceil(target_tasks / MAX_TASK_LOAD_FACTOR))
    return max(min(target_tasks, max_tasks), spark.sparkContext.defaultParallelism)
