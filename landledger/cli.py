"""The command line: ``python -m landledger COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landledger.audits.reconciliation import reconcile
from landledger.audits.restatements import publish_restatements
from landledger.jobs.chart_files import write_chart_files
from landledger.jobs.embed import embed
from landledger.jobs.feeds import load_feed_tables
from landledger.jobs.incremental import upsert_quantity_exports, refresh_net_emissions
from landledger.jobs.reports import build_all
from landledger.jobs.run_sites import resolve_current_site, publish_run_sites
from landledger.jobs.site_assets import publish_assets
from landledger.queries import QUERIES
from landledger.session import get_session
from landledger.sources.run_files import RunFiles
from landledger.sources.sites import DEFAULT_PAGES, load_sites
from landledger.sources.standard_lookups import load_lookups
from landledger.sources.tables import Tables
from landledger.sources.written_reports import WrittenReports
from landledger.storage.editions import SnapshotStore
from landledger.streaming.board import load_and_refresh_board
from landledger.streaming.runner import Pace
from landledger.vocabulary import BASE_YEAR


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    if (
        options.command == "query"
        and options.output
        and not _accepts_parameter(options.name, "output")
    ):
        parser.error(
            f"{options.name} writes nothing of its own; use --save to keep its result"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.run(get_session(f"landledger {options.command}"), options)
    if result is not None:
        result.show(truncate=40)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the catalog, facts and all reports of every run."""
    lookups = load_lookups(Tables(spark, options.lookups or options.input))
    files = RunFiles.open(spark, options.input)
    names = dict(options.rename)
    titles = {report: leading for report, *leading in options.titles}
    return build_all(files, lookups, options.output, options.base_year, names, titles)


def _charts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build all reports under the file names and column titles of the standard pages."""
    return write_chart_files(spark, options.input, options.output, options.base_year)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check that written reports add up, and show the years in which they do not."""
    findings = reconcile(
        WrittenReports.open(spark, options.reports, options.build), options.output
    )
    return findings.where("status != 'match'")


def _restated(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the figures that differ between two editions of written reports."""
    old = WrittenReports.open(spark, options.old, options.old_build)
    new = WrittenReports.open(spark, options.new, options.new_build)
    return publish_restatements(old, new, options.output)


def _assets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Give every run a copy of a folder of static files."""
    runs = RunFiles.open(spark, options.input).listing
    return publish_assets(runs, options.static, options.output)


def _embed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Embed the data files of existing sites in their pages."""
    site_files = load_sites(spark, options.input, dict(options.page or DEFAULT_PAGES))
    return embed(site_files, options.output)


def _sites(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the reports of every run, and publish a site for each."""
    arguments = options.input, options.output, options.templates, options.base_year
    return publish_run_sites(spark, *arguments)


def _feeds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the files of runs into feed tables, on which the other queries can run."""
    return load_feed_tables(spark, options.input, options.output)


def _board(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load runs, or load them again, and bring the board of emissions and alerts up to date."""
    lookups = load_lookups(Tables(spark, options.input))
    return load_and_refresh_board(
        RunFiles.open(spark, options.input), lookups, options.output
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the net-emission report for the runs that have new files."""
    return refresh_net_emissions(RunFiles.open(spark, options.input), options.output)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a delivery of quantity lines into the table of newest exports."""
    delivery = Tables(spark, options.input).read("quantity_rows")
    return upsert_quantity_exports(delivery, options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a stream from where it last stopped."""
    pace = Pace(options.interval, options.files_per_batch)
    return QUERIES[options.name](spark, options.input, options.output, pace)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run any query by name."""
    writing = {"output": options.output} if options.output else {}
    result = QUERIES[options.name](spark, options.input, **writing)
    if not options.save:
        return result
    result.write.parquet(options.save)
    return None


def _current(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folder that holds the current edition of an output, or a run's current site."""
    if options.run_id is None:
        print(SnapshotStore(spark, options.output).require_current().folder)
    else:
        print(resolve_current_site(spark, options.output, options.run_id))


def _accepts_parameter(query: str, parameter: str) -> bool:
    return parameter in inspect.signature(QUERIES[query]).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "landledger", description="Reports on land-use scenario runs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List all queries.")

    def command(
        run, *folders: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        if names:
            added.add_argument("name", choices=names, metavar="name")
        for folder in folders:
            added.add_argument(folder, help=f"the {folder} folder")
        return added

    build = command(_build, "input", "output")
    build.add_argument("--base-year", type=int, default=BASE_YEAR)
    build.add_argument(
        "--lookups", help="the folder of lookup tables, if not the input folder"
    )
    build.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("REPORT", "FILE"),
        help="write a report file under another name",
    )
    build.add_argument(
        "--titles",
        nargs="+",
        action="append",
        default=[],
        metavar=("REPORT", "TITLE"),
        help="give the leading columns of a CSV report other titles",
    )
    command(_charts, "input", "output").add_argument(
        "--base-year", type=int, default=BASE_YEAR
    )

    earlier_build = {
        "type": int,
        "help": "the number of a build in that folder, if not the latest",
    }
    command(_reconcile, "reports", "output").add_argument("--build", **earlier_build)
    restated = command(_restated, "old", "new", "output")
    restated.add_argument("--old-build", **earlier_build)
    restated.add_argument("--new-build", **earlier_build)

    command(_embed, "input", "output").add_argument(
        "--page", nargs=2, action="append", metavar=("PATH_PATTERN", "KEYWORD")
    )
    sites = command(_sites, "input", "output")
    sites.add_argument(
        "--templates", help="a blank site, if the input has no page_templates table"
    )
    sites.add_argument("--base-year", type=int, default=BASE_YEAR)
    command(_assets, "input", "static", "output")
    command(_feeds, "input", "output")
    command(_board, "input", "output")
    command(_refresh, "input", "output")
    command(_merge, "input", "output")

    streams = [name for name in QUERIES if _accepts_parameter(name, "pace")]
    stream = command(_stream, "input", "output", names=streams)
    stream.add_argument(
        "--interval", help='keep running and look for input every, say, "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)

    query = command(_query, "input", names=list(QUERIES))
    query.add_argument(
        "--output", help="where the query keeps its tables, files or model"
    )
    query.add_argument("--save", help="write the result to this new Parquet folder")

    command(_current, "output").add_argument(
        "--run-id", type=int, help="find this run's site"
    )
    return parser
