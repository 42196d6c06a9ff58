"""Small synthetic corpora and related test helpers."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.definitions import get_query_sql
from tests.helpers import collect_sorted_rows

# Column names that collide with the operators' intermediate columns or need quoting.
EDGE_CASE_COLUMNS = [
    "text_hash",
    "docs",
    "results",
    "row",
    "group",
    "line",
    "others",
    "a.b",
    "x`y",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    " two\x0bwords\r\n",
    "ÉCOLE École école İstanbul STRASSE straße",
    "no\xa0break\u2003or\u0085line\u2028here \x1c\x00 𝔘𝔫𝔦 😀😀 日本語のテキスト",
    "x" * 40 + " " + "x" * 39 + "y " + "z" * 100_000,
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from words of 2 to 40 bytes, sampled uniformly from a vocabulary."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"w{n}" + "é" * (n % 19 if n % 7 == 3 else 0) for n in word_ids)


def apply_word_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, insertions or deletions."""
    words = split_on_whitespace(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            make_random_text(rng, 1)
        ] * rng.randrange(2)
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_edge_case_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the edge-case columns and any extra ones, each with its own name as the value."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*EDGE_CASE_COLUMNS, *extra_columns)]
    )


def collect_with_edge_case_columns(result: DataFrame, *columns: str) -> list[tuple]:
    """Assert the edge-case columns are preserved, then return the given columns as sorted rows."""
    table = result.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    for name in EDGE_CASE_COLUMNS:
        assert table[name].to_pylist() == [name] * len(table)
    return collect_sorted_rows(table, *columns)


def assert_shuffles_no_text(result: DataFrame, capsys) -> None:
    result.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any(
        re.search(r"\b(text|row)#", shuffle) for shuffle in shuffles
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_sample_rows(
    data_dir: str, table: str = "documents", *columns: str
) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table}.parquet"), *columns or ("doc_id", "text")
    )


def assert_matches_statement(result: DataFrame, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(get_query_sql(query_name)).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
