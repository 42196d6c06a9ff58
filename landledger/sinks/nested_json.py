"""Nested chart series as JSON: ``[{"name": ..., "data": [{"name": ..., "value": ...}]}]``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.sinks.text_files import repartition_by_path, fragment, to_fragments

SERIES_SCHEMA = (
    "array<struct<name: string, data: array<struct<name: string, value: double>>>>"
)


def render(series: DataFrame, path: Column, name_column: str) -> DataFrame:
    """Render rows with a ``data`` column as one JSON array per path, in name-sorted fragments."""
    name_window = Window.partitionBy("path").orderBy(name_column)
    numbered = repartition_by_path(series.withColumn("path", path)).withColumns(
        {
            "series_no": F.row_number().over(name_window),
            "following": F.lead(name_column).over(name_window),
        }
    )
    text = F.concat_ws(
        "",
        F.when(F.col("series_no") == 1, "[").otherwise(",\n"),
        F.to_json(F.struct(F.col(name_column).alias("name"), "data")),
        F.when(F.col("following").isNull(), "]\n"),
    )
    return to_fragments(numbered, fragment(text, F.col("series_no")))


def parse(files: DataFrame) -> DataFrame:
    """Parse ``file_text`` into one row per point, with series and point numbers, names and value."""
    parsed = F.from_json("file_text", SERIES_SCHEMA, {"mode": "FAILFAST"})
    series = files.select("*", F.posexplode(parsed).alias("_outer", "_series")).drop(
        "file_text"
    )
    return series.select(
        "*", F.posexplode("_series.data").alias("_inner", "_point")
    ).select(
        *[name for name in files.columns if name != "file_text"],
        (F.col("_outer") + 1).alias("series_no"),
        (F.col("_inner") + 1).alias("point_no"),
        F.col("_series.name").alias("series_name"),
        F.col("_point.name").alias("point_name"),
        "_point.value",
    )
