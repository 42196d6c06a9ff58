"""Helpers for building small test datasets and comparing results."""

import csv
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from statistics import median
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from landledger.definitions import prepend_dependency_ctes
from landledger.sources.schemas import SCHEMAS
from landledger.sources.standard_lookups import STANDARD_ROWS
from landledger.storage.editions import SnapshotStore

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def at_minute(minute: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Columns missing from a mapping are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Atomically append a Parquet part file to a table in the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(part_path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables, defaulting omitted ones to their standard lookup rows or to empty."""
    for name in SCHEMAS:
        append_parquet_file(
            data_dir, name, tables.get(name, STANDARD_ROWS.get(name, []))
        )
    return str(data_dir)


def write_tree(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write the given files, keyed by relative path, under the root directory."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def current_snapshot_folder(spark: SparkSession, output_dir: Path) -> Path:
    return Path(SnapshotStore(spark, str(output_dir)).require_current().folder)


def drop_last_batch_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "progress/commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_partition_skew(df: DataFrame) -> None:
    """Assert there are at least 32 non-empty partitions and none exceeds 3x the median row count."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 32 and max(sizes) <= 3 * median(sizes), sorted(sizes)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recording_plans(spark: SparkSession) -> Iterator[Callable[..., list[str]]]:
    """Record the physical plan of every checkpoint and Parquet write, keyed by job description."""
    plans = defaultdict(list)

    def spy_on(cls: type, method_name: str, get_df: Callable):
        original = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            description = spark.sparkContext.getLocalProperty("spark.job.description")
            plans[description].append(physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        return patch.object(cls, method_name, record_plan)

    with (
        spy_on(type(spark.range(0)), "checkpoint", lambda df: df),
        spy_on(DataFrameWriter, "parquet", lambda writer: writer._df),
    ):
        yield lambda description=None: plans[description]


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_dependency_ctes(query)).fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, comparing float columns last to tolerate rounding errors."""
    table = _to_arrow_table(result)
    table = table.select(columns) if columns else table
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert the result has the same columns, types and rows as the query run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = _to_arrow_table(result)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = sorted(
        range(len(rows[0]) if rows else 0), key=float_indices.__contains__
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, int | float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
