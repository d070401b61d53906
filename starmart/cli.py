"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, trim

from starmart.changes.curation import curate_mart
from starmart.changes.revisions import REPORTS_TABLE, merge_revisions, store_reports
from starmart.errors import AuditError, StarmartError
from starmart.feed.responses import fetch_responses
from starmart.feed.retention import expire_responses
from starmart.feed.staging import CATALOG_TABLE, STAGING_TABLE
from starmart.plans.audit import audit_mart
from starmart.plans.export import export_district_months
from starmart.plans.mart import resume_mart
from starmart.plans.publish import publish_mart
from starmart.plans.refresh import refresh_from_archive, refresh_mart
from starmart.quality.validation import validate_reports
from starmart.registry import all_queries
from starmart.session import create_session
from starmart.sources.database import DatabaseStore
from starmart.sources.folder import FolderStore
from starmart.sources.http import FetchPolicy
from starmart.sources.namespace import NamespaceStore
from starmart.sources.store import Store
from starmart.streaming import reports, responses
from starmart.streaming.runner import await_queries

_STORE_HELP = "a folder, namespace:NAME, or database:FILE with JDBC options as JSON"
_TABLE_HELP = "a Parquet table"

_STREAM_JOBS = {
    "mart_refresh": responses.mart_refresh_job,
    "fetch_health": responses.fetch_health_job,
    "province_daily": reports.province_daily_job,
    "dim_district": reports.district_dimension_job,
    "report_dedup": reports.distinct_reports_job,
    "revision_upsert": reports.revisions_job,
    "incidence_alerts": reports.incidence_alerts_job,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand. Returns the exit status: 1 if the job refused its input."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        options.run(options)
    except StarmartError as error:
        print(f"starmart: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        print(f"starmart: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def open_store(spark: SparkSession, location: str) -> Store:
    """The store at a location. Database options come from a file, never from the command line."""
    kind, _, rest = location.partition(":")
    if kind == "namespace":
        return NamespaceStore(spark, rest)
    if kind == "database":
        return DatabaseStore(spark, json.loads(Path(rest).read_text()))
    return FolderStore(spark, location)


def _nightly(options: argparse.Namespace) -> None:
    """Do a whole night's work: fetch, refresh and audit."""
    _fetch(options)
    spark = create_session()
    staging = open_store(spark, options.staging)
    mart = open_store(spark, options.mart)
    refresh_from_archive(
        FolderStore(spark, options.store), staging, mart, options.date_formats
    )
    _audit(options)


def _fetch(options: argparse.Namespace) -> None:
    """Fetch feed addresses and add the answers to the store's api_responses table."""
    spark = create_session()
    lines = spark.read.text(options.addresses).select(trim("value").alias("url"))
    addresses = lines.filter(col("url") != "")
    policy = FetchPolicy(tasks=options.tasks, deadline_seconds=options.deadline)
    fetch_responses(
        addresses, FolderStore(spark, options.store), options.run_date, policy
    )


def _expire(options: argparse.Namespace) -> None:
    """Take the responses that no recent night depends on out of the store's archive."""
    expire_responses(FolderStore(create_session(), options.store), int(options.nights))


def _refresh(options: argparse.Namespace) -> None:
    """Stage each url's latest usable response and rebuild the mart."""
    spark = create_session()
    staging = open_store(spark, options.staging)
    mart = open_store(spark, options.mart)
    refresh_mart(
        spark.read.parquet(options.responses), staging, mart, options.date_formats
    )


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild the mart from staging, skipping the tables that this run has already finished."""
    spark = create_session()
    staging = open_store(spark, options.staging)
    mart = open_store(spark, options.mart)
    staged = staging.read(STAGING_TABLE)
    catalog = staging.read(CATALOG_TABLE)
    run = FolderStore(spark, options.progress), options.run_id
    built = resume_mart(staged, catalog, mart, *run, date_formats=options.date_formats)
    print(f"built {', '.join(built) or 'nothing'}")


def _audit(options: argparse.Namespace) -> None:
    """Check the mart against its dimensions and staging, and fail if a rule is broken."""
    spark = create_session()
    staging = open_store(spark, options.staging)
    mart = open_store(spark, options.mart)
    findings = audit_mart(
        staging.read(STAGING_TABLE), staging.read(CATALOG_TABLE), mart
    )
    # There is one finding per fact and rule, however large the mart is.
    if broken := sorted(findings.filter(col("failed") > 0).collect()):
        raise AuditError(
            "; ".join(f"{f.fact} breaks {f.rule} {f.failed} times" for f in broken)
        )


def _publish(options: argparse.Namespace) -> None:
    """Copy the mart's eight tables to another store, such as a database."""
    spark = create_session()
    publish_mart(open_store(spark, options.mart), open_store(spark, options.to))


def _validate(options: argparse.Namespace) -> None:
    """Sort reports into those that meet every rule and those to quarantine."""
    spark = create_session()
    staged = spark.read.parquet(options.reports)
    register = spark.read.parquet(options.register)
    validate_reports(staged, register, FolderStore(spark, options.store))


def _revise(options: argparse.Namespace) -> None:
    """Merge a log of revisions into the store's reports, storing those first if it has none."""
    spark = create_session()
    store = FolderStore(spark, options.store)
    if not store.exists(REPORTS_TABLE):
        store_reports(spark.read.parquet(options.reports), store)
    merge_revisions(spark.read.parquet(options.revisions), store)


def _curate(options: argparse.Namespace) -> None:
    """Build a mart that counts each report once, revised and validated."""
    spark = create_session()
    inputs = map(
        spark.read.parquet, (options.reports, options.revisions, options.register)
    )
    curate_mart(
        *inputs, FolderStore(spark, options.store), open_store(spark, options.mart)
    )


def _export(options: argparse.Namespace) -> None:
    """Write the district monthly totals of staging as CSV files."""
    staged = open_store(create_session(), options.staging).read(STAGING_TABLE)
    export_district_months(staged, options.to)


def _stream(options: argparse.Namespace) -> None:
    """Run a stream job on the Parquet files that arrive in a landing folder."""
    spark = create_session()
    inputs = []
    if options.job == "incidence_alerts":
        if not options.register:
            raise StarmartError("incidence_alerts needs --register")
        inputs.append(spark.read.parquet(options.register))
    elif options.buckets and options.job == "dim_district":
        inputs.append(options.buckets)
    job = _STREAM_JOBS[options.job](*inputs)
    store = FolderStore(spark, options.store)
    limit = (
        {"maxFilesPerTrigger": options.files_per_batch}
        if options.files_per_batch
        else {}
    )
    await_queries(job.start(options.landing, store, options.interval, **limit))


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = all_queries()[options.name](create_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    """Name the ready-made queries and say what each does."""
    for name, query in all_queries().items():
        print(f"{name:25} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[argparse.Namespace], None], **required: str):
        name = run.__name__.lstrip("_")
        summary = run.__doc__.splitlines()[0]
        subparser = commands.add_parser(name, help=summary, description=run.__doc__)
        subparser.set_defaults(run=run)
        for option, meaning in required.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=meaning
            )
        return subparser

    feed = {
        "addresses": "a text file with one URL per line",
        "store": "a folder for the answers",
    }
    stores = {"staging": _STORE_HELP, "mart": _STORE_HELP}
    nightly = command(_nightly, **feed, **stores)
    for fetching in (nightly, command(_fetch, **feed)):
        fetching.add_argument(
            "--run-date", type=date.fromisoformat, default=date.today()
        )
        fetching.add_argument(
            "--tasks", type=int, help="limits the load on the feed's hosts"
        )
        fetching.add_argument(
            "--deadline", type=float, default=300, help="seconds for one attempt"
        )
    refresh = command(_refresh, responses=_TABLE_HELP, **stores)
    rebuild = command(
        _rebuild,
        **stores,
        progress="a folder for the record of finished tables",
        run_id="the same id resumes a run, a new one starts over",
    )
    for building in (nightly, refresh, rebuild):
        building.add_argument(
            "--date-formats",
            nargs="+",
            default=(),
            help="beside yyyy-MM-dd, such as dd/MM/yyyy",
        )
    command(_audit, **stores)
    command(_publish, mart=_STORE_HELP, to=_STORE_HELP)
    command(_validate, reports=_TABLE_HELP, register=_TABLE_HELP, store="a folder")
    command(_revise, reports=_TABLE_HELP, revisions=_TABLE_HELP, store="a folder")
    tables = dict.fromkeys(("reports", "revisions", "register"), _TABLE_HELP)
    command(
        _curate, **tables, store="a folder for every row's outcome", mart=_STORE_HELP
    )
    command(
        _expire,
        store="the folder of the answers",
        nights="how many nights to keep whole",
    )
    command(_export, staging=_STORE_HELP, to="a folder")

    stream = command(
        _stream, landing="where files arrive", store="a folder, also for progress"
    )
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="bounds the size of a batch"
    )
    stream.add_argument(
        "--register", help="for incidence_alerts: the district register"
    )
    stream.add_argument(
        "--buckets", type=int, help="for dim_district: the number of folders"
    )

    query = command(_query, data="the folder of the input tables")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )
    command(_list)
    return parser
