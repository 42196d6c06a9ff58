"""Load published report site files from a table or from one folder per site."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.sources.folders import list_files, with_text
from landledger.sources.run_files import list_subfolder_files
from landledger.sources.tables import Tables
from landledger.storage.locations import Location

# Maps each page's site-relative path regex to the keyword that identifies its data files.
DEFAULT_PAGES = {
    rf"\Apages/[^/]*{keyword}[^/]*\.html\z": keyword
    for keyword in ("production", "area", "GHG", "water")
}


@dataclass(frozen=True)
class Assets:
    """Static files under ``root`` to copy to every site, listed by ``path`` and ``size_bytes``."""

    root: Location
    listing: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Assets":
        """List all files under a folder as assets, including empty and hidden files."""
        root = Location(spark, folder)
        return cls(root, list_files(root))


def load_sites(
    spark: SparkSession, data_dir: str, pages: Mapping[str, str] = DEFAULT_PAGES
) -> DataFrame:
    """Load the ``site_files`` table if it exists; otherwise treat each subfolder as a site."""
    reader = Tables(spark, data_dir)
    if reader.has("site_files"):
        return reader.read("site_files")
    path = F.col("file_path")
    listing_df = list_subfolder_files(reader.folder, "site_id")
    return with_text(
        listing_df, reader.folder, F.concat_ws("/", "folder", path)
    ).select("file_id", "site_id", path, _page_keyword(path, pages), "file_text")


def load_templates(
    spark: SparkSession, folder: str, pages: Mapping[str, str] = DEFAULT_PAGES
) -> tuple[DataFrame, Assets | None]:
    """Load the ``page_templates`` table if it exists; otherwise read the folder as a template site.

    A template site stores its pages in ``pages/``. All of its files are also returned as assets.
    """
    reader = Tables(spark, folder)
    if reader.has("page_templates"):
        return reader.read("page_templates"), None
    if not (reader.folder / "pages").exists():
        raise FileNotFoundError(
            f"{folder} has neither a page_templates table nor a pages folder"
        )
    path = F.col("path")
    assets = Assets.open(spark, folder)
    pages_df = assets.listing.select("*", _page_keyword(path, pages)).dropna(
        subset="page_keyword"
    )
    templates_df = with_text(pages_df, reader.folder, path).select(
        F.xxhash64(path).alias("template_id"),
        path.alias("file_path"),
        "page_keyword",
        "file_text",
    )
    return templates_df, assets


def _page_keyword(path: Column, pages: Mapping[str, str]) -> Column:
    matches = [
        F.when(path.rlike(pattern), keyword) for pattern, keyword in pages.items()
    ]
    return F.coalesce(*matches).alias("page_keyword")
