"""Embed report files in their site's HTML pages so that the pages work without a server."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.functions import paths
from landledger.functions.markup import escape
from landledger.jobs.concurrency import run_concurrently
from landledger.operators.joins import join_summary
from landledger.sinks.pages import (
    DATA_DIV_ID,
    FILE_ATTRIBUTE,
    split_page_column,
    read_blocks,
)
from landledger.sinks.text_files import fragment, to_fragments, write_files
from landledger.sources.sites import load_sites
from landledger.storage.editions import SnapshotStore
from landledger.storage.locations import Location
from landledger.storage.scratch import checkpoint, new_scratch_path, store

SECTION_KEY = ["site_id", "page_keyword"]

DATA_DIV_START = f'<div id="{DATA_DIV_ID}" style="display: none;">'
DATA_BLOCK_TEMPLATE = f'<pre id="%s" {FILE_ATTRIBUTE}="%d">%s%s</pre>'

# Guard against path traversal: match a null character or an empty, "." or ".." segment.
UNSAFE_PATH_PATTERN = r"\x00|(\A|/)\.{0,2}(/|\z)"
MAX_NAME_BYTES = 255


def filter_pages(site_files: DataFrame) -> DataFrame:
    """Return the files that have a page keyword, with ``file_id`` renamed to ``page_id``."""
    return site_files.dropna(subset="page_keyword").withColumnRenamed(
        "file_id", "page_id"
    )


def filter_data_files(site_files: DataFrame) -> DataFrame:
    """Return the files that have no page keyword."""
    return site_files.where(F.isnull("page_keyword")).drop("page_keyword")


def match_files_to_keywords(data_files: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each data file to every ``page_keyword`` of its site that occurs in its file name.

    The join uses distinct keywords because a site has few keywords but may have many pages. Files
    with ``html`` in their name are tables that a page links to, so they are excluded.
    """
    file_name = paths.file_name("file_path")
    keywords = pages.select(*SECTION_KEY).distinct()
    candidates = data_files.where(~file_name.contains("html")).join(keywords, "site_id")
    return candidates.where(file_name.contains(F.col("page_keyword")))


def split_pages(pages: DataFrame) -> DataFrame:
    """Split pages into ``head`` and ``tail`` at the data insertion point, or set a ``reason``."""
    reason = F.when(F.isnull("file_text"), "no_text").when(
        F.isnull("cut.head"), "no_content_div"
    )
    page_parts = pages.withColumn("cut", split_page_column("file_text"))
    return page_parts.select(*pages.columns, "cut.*", reason.alias("reason"))


def build_page_fragments(page_parts: DataFrame, data_files: DataFrame) -> DataFrame:
    """Build fragments for each split page's ``path``, embedding its site's matching data files."""
    wrappers = to_fragments(
        page_parts,
        fragment(F.concat("head", F.lit(DATA_DIV_START)), 0, 0),
        fragment(F.concat(F.lit("</div>"), "tail"), 2, 0),
    )
    matched = match_files_to_keywords(data_files, page_parts).join(
        page_parts.select(*SECTION_KEY, "path"), SECTION_KEY
    )
    return wrappers.union(
        to_fragments(matched, fragment(_format_data_block(), 1, F.col("file_id")))
    )


def block_id(file_name: Column) -> Column:
    """Return the HTML element ID that a page uses to look up an embedded data file."""
    return F.concat(F.substring_index(file_name, ".", 1), F.lit("_csv"))


def embed(site_files: DataFrame, output: str) -> DataFrame:
    """Publish pages with embedded data and return the data blocks read back from them.

    The snapshot stores pages under ``sites/site_id=<id>/``. The ``skipped_pages`` table lists pages
    with no text or no content div. ``renamed_pages`` lists pages with an invalid or duplicate
    path, along with the reason and the new path.
    """
    spark = site_files.sparkSession
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("site_id", "file_path").orderBy("page_id")
        )
        > 1
    )
    page_parts = checkpoint(split_pages(filter_pages(site_files)).drop("file_text"))
    valid_pages = (
        page_parts.where(F.isnull("reason"))
        .withColumn(
            "reason", F.coalesce(_path_error(), F.when(is_duplicate, "path_taken"))
        )
        .withColumn("path", _site_path(_page_path()))
    )
    audit_columns = ["page_id", *SECTION_KEY, "file_path", "reason"]
    skipped = page_parts.dropna(subset="reason").select(audit_columns)
    renamed = valid_pages.dropna(subset="reason").select(*audit_columns, "path")

    fragments = build_page_fragments(valid_pages, filter_data_files(site_files))
    with SnapshotStore(spark, output).publishing() as snapshot:
        sites_dir = Location(spark, snapshot.folder) / "sites"
        actions = {
            "pages": partial(write_files, fragments, sites_dir.path),
            "skipped": partial(store, skipped, f"{snapshot.folder}/skipped_pages"),
            "renamed": partial(store, renamed, f"{snapshot.folder}/renamed_pages"),
        }
        run_concurrently(spark, actions)
    return read_blocks(valid_pages, sites_dir)


def embed_report_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Embed each site's report files in its pages, replacing any previously embedded data.

    ``data_dir`` contains either the ``site_files`` table or one directory per site.
    """
    return embed(
        load_sites(spark, data_dir), output or new_scratch_path(spark, "sites")
    )


def route_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest with the count and ``|``-delimited paths of each page's data files."""
    site_files = load_sites(spark, data_dir)
    joined_paths = F.array_join(F.sort_array(F.collect_list("file_path")), "|")
    sections = (
        match_files_to_keywords(filter_data_files(site_files), filter_pages(site_files))
        .groupBy(*SECTION_KEY)
        .agg(F.count("*").alias("n_files"), joined_paths.alias("data_paths"))
    )
    return (
        join_summary(filter_pages(site_files), sections, SECTION_KEY, "left")
        .select("page_id", *SECTION_KEY, "n_files", "data_paths")
        .fillna({"n_files": 0, "data_paths": ""})
    )


def _path_error() -> Column:
    """Return the validation error for ``file_path``, or null if the path is valid."""
    path = F.col("file_path")
    too_long = F.exists(
        F.split(path, "/"), lambda name: F.octet_length(name) > MAX_NAME_BYTES
    )
    return F.when(path.rlike(UNSAFE_PATH_PATTERN), "unsafe_path").when(
        too_long, "name_too_long"
    )


def _page_path() -> Column:
    fallback_path = F.format_string("renamed_pages/%d.html", "page_id")
    return F.when(F.isnull("reason"), F.col("file_path")).otherwise(fallback_path)


def _site_path(relative_path: Column) -> Column:
    return F.format_string("site_id=%d/%s", "site_id", relative_path)


def _format_data_block() -> Column:
    element_id = escape(block_id(paths.file_name("file_path")))
    # Browsers strip a newline directly after <pre>, so insert an empty comment to preserve it.
    prefix = F.when(F.col("file_text").startswith("\n"), "<!---->").otherwise("")
    return F.format_string(
        DATA_BLOCK_TEMPLATE, element_id, "file_id", prefix, escape("file_text")
    )
