"""Clean and analyse employers' work-visa filings on Apache Spark."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visadocket.jobs.clean import (
    clean_release_rows,
    clean_workbook_files,
    save_clean_table,
)
from visadocket.jobs.dashboard import clean_and_report, publish_dashboard
from visadocket.jobs.incremental import FilingStore, ReleaseLoader
from visadocket.jobs.validate import validate_and_publish_rows
from visadocket.operators.conform import repair_cells, tag_sources
from visadocket.operators.enrich import correct_biweekly_wages
from visadocket.operators.selection import Selection
from visadocket.plans.catalog import named_queries
from visadocket.schema import CALENDAR, FISCAL
from visadocket.session import build_session, use_job_settings
from visadocket.sources.tables import STORED_FILINGS, load_filings, read_table
from visadocket.sources.workbooks import read_tagged_files
from visadocket.streaming.cases import LatestFilings, MonthlyTrend
from visadocket.streaming.ingest import RowHistory, WorkbookIngest
from visadocket.streaming.monitors import EmployerBursts, SelectionAlerts, StateWindows
from visadocket.streaming.sources import release_row_stream, workbook_stream
from visadocket.workspace import save_named

Command = Callable[[SparkSession, Namespace], None]

_YEAR_TYPES = {"calendar": CALENDAR, "fiscal": FISCAL}

# Each streaming job, the source that it reads, and the tables of a data folder that it needs.
_STREAM_JOBS = {
    "workbooks": (WorkbookIngest, workbook_stream, ()),
    "history": (RowHistory, release_row_stream, ("releases",)),
    "latest": (LatestFilings, release_row_stream, ()),
    "monthly-trend": (MonthlyTrend, release_row_stream, ()),
    "alerts": (SelectionAlerts, release_row_stream, ("selections",)),
    "state-windows": (StateWindows, release_row_stream, ()),
    "bursts": (EmployerBursts, release_row_stream, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Row counts, rejections and model quality are logged."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("visadocket").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def clean_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Clean workbook files into one row per case, saved as Parquet and CSV."""
    clean_workbook_files(read_tagged_files(spark, args.source), args.output)


def clean_releases(spark: SparkSession, args: Namespace) -> None:
    """Clean already extracted sheet rows into one row per case, saved as Parquet and CSV."""
    clean_release_rows(*_read_release_tables(spark, args), args.output)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Save every table of a dashboard page, and the CSV export of its selection."""
    filings = load_filings(spark, args.data, args.table)
    if args.fix_biweekly:
        filings = correct_biweekly_wages(filings)
    _show_kpis(publish_dashboard(filings, _build_selection(args), args.output).panels)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Clean the sheet rows, then compute the dashboard's panels from the saved table."""
    _show_kpis(
        clean_and_report(
            *_read_release_tables(spark, args), _build_selection(args), args.output
        )
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new releases into a store, which starts as a copy of the stored filings."""
    store = FilingStore(spark, args.output)
    if not store.table.commits():
        store.start_from(load_filings(spark, args.data))
    store.merge(*_read_release_tables(spark, args)).groupBy(
        "merge_action"
    ).count().show()
    if args.publish:
        save_clean_table(store.filings(), args.publish)


def retract(spark: SparkSession, args: Namespace) -> None:
    """Take a release out of a store again; its cases fall back to their other versions."""
    store = FilingStore(spark, args.output)
    stored = load_filings(spark, args.data)
    changes = store.retract(args.release, stored, *_read_release_tables(spark, args))
    changes.groupBy("retract_action").count().show()
    if args.publish:
        save_clean_table(store.filings(), args.publish)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine faulty sheet rows, and publish each case's latest sound version."""
    outcomes = validate_and_publish_rows(
        *_read_release_tables(spark, args), args.output
    )
    outcomes.groupBy("outcome").count().show()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load releases one by one, skipping those that the ledger shows as finished."""
    loader = ReleaseLoader(spark, args.output)
    release_rows, releases = _read_release_tables(spark, args)
    loader.load(release_rows, args.stop_after)
    loader.ledger().show(1000)
    if args.publish:
        save_clean_table(tag_sources(loader.table.read(), releases), args.publish)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have arrived in a folder since its last run."""
    job_type, open_stream, tables = _STREAM_JOBS[args.job]
    if tables and not args.data:
        raise SystemExit(
            f"The {args.job} job needs --data, a folder with: {', '.join(tables)}"
        )
    readers = (partial(read_table, spark, args.data, name) for name in tables)
    job = job_type(spark, args.output, *readers)
    stream = open_stream(spark, args.folder)
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query with its default settings, and save the result as Parquet."""
    run = named_queries()[args.name]
    saves_more = "output_dir" in inspect.signature(run).parameters
    options = {"output_dir": f"{args.output}/{args.name}"} if saves_more else {}
    result = run(spark, args.data, **options)
    with use_job_settings(spark):
        save_named(result, args.name, args.output).show()


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(prog="visadocket", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, reads_data: bool = True) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        if reads_data:
            options.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
        options.add_argument("--output", required=True, help="folder for the results")
        return options

    add(clean_workbooks, reads_data=False).add_argument(
        "--source",
        action="append",
        required=True,
        type=_tagged_path,
        metavar="TAG=PATH",
        help="a release's file, folder or glob; repeat for each release, oldest first",
    )
    _add_repair_option(add(clean_releases))
    page = _add_filter_options(add(dashboard))
    page.add_argument(
        "--table", default=STORED_FILINGS, help="its name without .parquet or .csv"
    )
    page.add_argument(
        "--fix-biweekly", action="store_true", help="count bi-weekly pay 26 times"
    )
    _add_filter_options(_add_repair_option(add(refresh)))
    _add_repair_option(add(validate))
    _add_publish_option(_add_repair_option(add(merge)))
    _add_publish_option(_add_repair_option(add(retract))).add_argument(
        "--release",
        type=int,
        required=True,
        metavar="ID",
        help="the release to take out",
    )
    _add_publish_option(_add_repair_option(add(load))).add_argument(
        "--stop-after", type=int, metavar="N", help="releases to load at most"
    )
    watching = add(watch, reads_data=False)
    watching.add_argument("job", choices=list(_STREAM_JOBS))
    watching.add_argument(
        "--folder", required=True, help="where .xlsx or Parquet files arrive"
    )
    watching.add_argument(
        "--data", help="folder with the releases or selections, if needed"
    )
    watching.add_argument(
        "--every", help="keep running, and look this often, e.g. '5 minutes'"
    )
    names = list(named_queries())
    add(query).add_argument(
        "name", choices=names, metavar="NAME", help=", ".join(names)
    )
    return parser


def _add_repair_option(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "--repair", action="store_true", help="read cells like $1,000 as well"
    )
    return options


def _add_publish_option(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "--publish", metavar="FOLDER", help="also save the table for reports"
    )
    return options


def _add_filter_options(options: ArgumentParser) -> ArgumentParser:
    filters = options.add_argument_group("filters")
    filters.add_argument("--year-type", choices=list(_YEAR_TYPES), default="calendar")
    filters.add_argument(
        "--year", type=int, help="default: the latest year in the table"
    )
    filters.add_argument("--state", help="exact worksite state")
    filters.add_argument(
        "--employer", default="", help="pattern to find in the employer name"
    )
    filters.add_argument("--job", default="", help="pattern to find in the job title")
    filters.add_argument(
        "--literal", action="store_true", help="take both patterns as plain text"
    )
    filters.add_argument(
        "--job-title", action="append", default=[], help="normalized job title"
    )
    filters.add_argument(
        "--soc-prefix", default="", help="start of the occupation code"
    )
    filters.add_argument(
        "--soc-title", action="append", default=[], help="normalized occupation"
    )
    return options


def _build_selection(args: Namespace) -> Selection:
    return Selection(
        year_type=_YEAR_TYPES[args.year_type],
        year=args.year,
        state=args.state,
        employer_query=args.employer,
        job_query=args.job,
        job_titles=args.job_title,
        soc_prefix=args.soc_prefix,
        soc_titles=args.soc_title,
        literal=args.literal,
    )


def _tagged_path(text: str) -> tuple[str, str]:
    tag, _, path = text.partition("=")
    if not (tag and path):
        raise ArgumentTypeError(f"expected TAG=PATH: {text!r}")
    return tag, path


def _read_release_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, args.data, "release_rows")
    return repair_cells(rows) if args.repair else rows, read_table(
        spark, args.data, "releases"
    )


def _show_kpis(panels: DataFrame) -> None:
    panels.filter("panel = 'kpi'").select("label", "amount").show()
