"""Helpers for reading the text tables in a data directory and locating the tokenizer model."""

import os

from pyspark.sql import DataFrame, SparkSession

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {PIECE_MODEL_FILE}, or set TOKENIZER_DIR"
        )
    return f"{tokenizer_dir}/{PIECE_MODEL_FILE}"
