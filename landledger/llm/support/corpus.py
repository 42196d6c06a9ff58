"""Helpers for applying functions to corpus texts and joining the results back to documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.support.arrays import slices_by_weight

CHUNK_BYTES = 2**20

# The hash distinguishes rows that have the same id but different texts.
DOCUMENT_KEY = ("doc_id", "text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and the text, to avoid conflicts with other columns."""
    return docs.select(*_document_key(), "text")


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Add the non-key columns of ``results``, which must have one row per ``DOCUMENT_KEY``."""
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    # Precompute the join key so the text is shuffled only if the caller uses it downstream.
    keyed_docs = docs.drop(*result_cols).select(
        F.struct("*").alias("row"), *_document_key()
    )
    condition = [
        F.col(f"docs.{key}").eqNullSafe(F.col(f"found.{key}")) for key in DOCUMENT_KEY
    ]
    joined = keyed_docs.alias("docs").join(results.alias("found"), condition, how)
    return joined.select("row.*", *result_cols)


def with_struct_fields(
    docs: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    tmp_col = fields[0]
    return docs.withColumn(tmp_col, struct).withColumns(
        {n: F.col(tmp_col)[n] for n in fields}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of text.

    Null texts are replaced with empty strings.
    """
    for batch in batches:
        texts = batch["text"].fill_null("")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        for row_slice in slices_by_weight(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def map_text_chunks(
    function: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column by calling ``function(texts, *extra_cols)`` per chunk in an Arrow UDF."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield function(*chunk.columns)

    return F.arrow_udf(apply_to_chunks, return_type)(F.struct("text", *extra_cols))


def _document_key() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.hash("text").alias("text_hash")]
