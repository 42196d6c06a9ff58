"""Build a complete static site for each run from its raw files, with reports embedded in the pages.

Output directory layout::

    build/                             reports and fact tables, see :mod:`landledger.jobs.reports`
    sites/<snapshot>/run_id=<id>/       pages, static files, and the 32 reports in ``data/``
    sites/<snapshot>/skipped_pages/     templates that could not embed data, with the reason
    sites/<snapshot>/assets/            static files copied from a directory, with checksums
    sites/<snapshot>/unreadable_assets/ static files that could not be copied, with the reason
    latest/run_id=<id>.html             a redirect to the run's current site

Published sites are immutable. Republishing writes a new site before updating the run's redirect in
``latest``, so that URL always points to a complete site.
"""

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions import paths
from landledger.jobs.chart_files import build_chart_reports
from landledger.jobs.embed import block_id, split_pages, build_page_fragments
from landledger.jobs.site_assets import copy_assets, cross_join_runs
from landledger.operators.aggregates import require_unique
from landledger.operators.evaluation import with_columns_evaluated_once
from landledger.sinks.pages import read_blocks
from landledger.sinks.run_reports import (
    SITE_FILE_NAMES,
    read_reports,
    report_path,
    extract_report_values,
)
from landledger.sinks.text_files import fragment, to_fragments, write_files
from landledger.sources.run_files import RunFiles
from landledger.sources.sites import Assets, load_templates
from landledger.sources.standard_lookups import load_lookups
from landledger.sources.tables import Tables
from landledger.storage.editions import Snapshot, SnapshotStore
from landledger.storage.locations import Location
from landledger.storage.scratch import checkpoint, new_scratch_path, store
from landledger.vocabulary import BASE_YEAR

REPORT_FOLDER = "data/"
START_PAGE = "index.html"
REDIRECT_PAGE_TEMPLATE = (
    '<meta http-equiv="refresh" content="0; url=../sites/%s/run_id=%d/%s">\n'
)
REDIRECT_TARGET_PATTERN = re.compile(r"url=\.\./(sites/[^/]+/run_id=[^/]+)")


def publish_run_sites(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    templates: str | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Build each run's reports and publish its site; list the reports and the pages embedding them.

    ``data_dir`` contains either the ``run_files`` table or one directory tree per run.
    ``templates`` is a site template directory or a data directory with the ``page_templates``
    table, and defaults to ``data_dir``.
    """
    output = output or new_scratch_path(spark, "run-sites")
    pages, assets = load_templates(spark, templates or data_dir)
    files = RunFiles.open(spark, data_dir)
    lookups = load_lookups(Tables(spark, data_dir))
    reports = build_chart_reports(files, lookups, f"{output}/build", base_year).read()
    return publish_sites(files.listing, reports, pages, output, assets)


def publish_sites(
    runs: DataFrame,
    reports: DataFrame,
    templates: DataFrame,
    output: str,
    assets: Assets | None = None,
) -> DataFrame:
    """Publish a site for each ``run_id`` in ``runs`` and return a summary of the reports read back.

    ``reports`` has the columns ``run_id``, ``report_file`` and ``file_text``. Pages that cannot
    embed data are recorded in ``skipped_pages`` and copied unchanged so links to them still work.
    ``assets`` are copied only to paths that have no template text. Templates and assets at report
    paths are excluded, as they could be mistaken for real results if a run lacks that report.
    """
    spark = runs.sparkSession
    runs = checkpoint(runs.select("run_id").distinct())
    templates = split_pages(templates.withColumnRenamed("template_id", "page_id"))
    templates = require_unique(
        checkpoint(templates.where(~_is_report("file_path"))), ["file_path"]
    )
    site_paths = templates.where(F.isnotnull("file_text")).select("file_path")
    is_page = F.isnotnull("page_keyword")
    can_embed = is_page & F.isnull("reason")

    run_templates = cross_join_runs(templates, runs).withColumns(
        {"site_id": F.col("run_id"), "path": report_path(F.col("file_path"))}
    )
    data_files = checkpoint(reports).select(
        "run_id",
        F.col("run_id").alias("site_id"),
        F.xxhash64("run_id", "report_file").alias("file_id"),
        F.concat(F.lit(REPORT_FOLDER), "report_file").alias("file_path"),
        "file_text",
    )
    file_columns = [report_path(F.col("file_path")).alias("path"), "file_text"]
    passthrough = (
        run_templates.where(~can_embed)
        .select(file_columns)
        .union(data_files.select(file_columns))
    )
    fragments = to_fragments(passthrough, fragment(F.col("file_text"), 0))
    fragments = fragments.union(
        build_page_fragments(run_templates.where(can_embed), data_files)
    )
    skipped = templates.where(is_page & ~can_embed).select(
        F.col("page_id").alias("template_id"), "page_keyword", "file_path", "reason"
    )

    with SnapshotStore(spark, f"{output}/sites").publishing() as snapshot:
        write_files(fragments, snapshot.folder)
        store(skipped, f"{snapshot.folder}/skipped_pages")
        if assets:
            static_files = assets.listing.where(~_is_report("path"))
            static_files = static_files.join(
                site_paths.toDF("path"), "path", "left_anti"
            )
            copied_assets = copy_assets(
                Assets(assets.root, static_files), runs, snapshot.folder
            )
            site_paths = site_paths.union(copied_assets.select("source_path"))
    _write_redirects(snapshot, runs, site_paths, f"{output}/latest")
    return _read_published_reports(run_templates.where(can_embed), snapshot.folder)


def resolve_current_site(spark: SparkSession, output: str, run_id: int) -> str:
    """Return the site directory that a run's redirect page points to."""
    redirect = Location(spark, output) / f"latest/run_id={run_id}.html"
    if not redirect.exists():
        raise FileNotFoundError(
            f"No site of run {run_id} has been published in {output}"
        )
    return (
        Location(spark, output)
        / REDIRECT_TARGET_PATTERN.search(redirect.read_text())[1]
    ).path


def _is_report(path_column: str) -> Column:
    return F.col(path_column).isin(
        [REPORT_FOLDER + name for name in SITE_FILE_NAMES.values()]
    )


def _write_redirects(
    snapshot: Snapshot, runs: DataFrame, site_paths: DataFrame, folder: str
) -> None:
    """Write a redirect for each run to its site's start page in the given snapshot."""
    path = F.col("file_path")
    pages = site_paths.where(path.endswith(".html"))
    start_page = (
        pages.agg(F.min_by(path, F.struct(path != START_PAGE, path))).first()[0] or ""
    )
    html = F.format_string(
        REDIRECT_PAGE_TEMPLATE, F.lit(snapshot.name), "run_id", F.lit(quote(start_page))
    )
    redirects = runs.withColumn("path", F.format_string("run_id=%d.html", "run_id"))
    write_files(
        to_fragments(redirects, fragment(html, 0)),
        folder,
        f"{snapshot.folder}/addresses",
    )


def _read_published_reports(pages: DataFrame, folder: str) -> DataFrame:
    """Return each published report's control totals and the pages that embed its exact text.

    Values stay in one array per report; exploding them would hash the full text once per value.
    """
    spark = pages.sparkSession
    file_name = paths.file_name("path")
    in_report_folder = F.col("path") == report_path(
        F.concat(F.lit(REPORT_FOLDER), file_name)
    )
    is_report = in_report_folder & file_name.isin(*SITE_FILE_NAMES.values())
    report_files = read_reports(spark, folder, where=is_report)
    parsed = with_columns_evaluated_once(
        report_files, values=extract_report_values(file_name, F.col("file_text"))
    )
    reports = parsed.where(F.size("values") > 0).select(
        "run_id",
        file_name.alias("report_file"),
        block_id(file_name).alias("block_id"),
        F.sha2("file_text", 256).alias("digest"),
        F.size("values").cast("long").alias("n_values"),
        F.aggregate("values", F.lit(0.0), lambda acc, x: acc + F.abs(x)).alias(
            "abs_sum"
        ),
    )
    join_keys = ["run_id", "block_id", "digest"]
    page_ids = F.sort_array(F.collect_set("page_id")).cast("array<string>")
    embedded_blocks = (
        read_blocks(pages, Location(spark, folder))
        .withColumns({"run_id": F.col("site_id"), "digest": F.sha2("block_text", 256)})
        .groupBy(join_keys)
        .agg(F.array_join(page_ids, "|").alias("page_ids"))
    )
    return (
        reports.join(embedded_blocks, join_keys, "left")
        .select("run_id", "report_file", "n_values", "abs_sum", "page_ids")
        .fillna("", "page_ids")
    )
