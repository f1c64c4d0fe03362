"""Command-line interface. Exits with 1 if an input is missing or a check fails, otherwise 0."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import CheckFailed
from tallyworks.operators.alerts import Threshold
from tallyworks.operators.conversion import TIMESTAMP_FORMAT
from tallyworks.operators.filters import Facets
from tallyworks.operators.intake import failed_checks
from tallyworks.operators.strict_csv import ENCODINGS
from tallyworks.operators.validation import validate_dataset
from tallyworks.plans.catalog import Job, discover_jobs
from tallyworks.plans.ingestion import strict_loads, uploads
from tallyworks.plans.ingestion.pick_rates import process_pick_log
from tallyworks.plans.ingestion.sales_feed import refresh_sales
from tallyworks.plans.kpis import dashboard
from tallyworks.plans.kpis.scorecards import kpi_target_report
from tallyworks.plans.quality.repeats import drop_duplicate_forms
from tallyworks.session import build_session
from tallyworks.sources import storage
from tallyworks.sources.files import read_dataset, collect_report_rows, write_parquet
from tallyworks.sources.landing import read_landing_folder
from tallyworks.sources.schemas import SALES_COLUMNS, SALES_FILE
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder
from tallyworks.streaming import (
    clean_sales,
    daily_revenue,
    failure_alerts,
    ledger,
    spells,
)
from tallyworks.streaming.arrivals import (
    BATCH_BYTES,
    Batching,
    read_payment_stream,
    read_sales_file_stream,
)
from tallyworks.streaming.weekly_sales import ingest_sales_files

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

UPLOAD_STEPS = {
    "audit": uploads.audit_files,
    "load-csv": uploads.load_csv_files,
    "load-json": uploads.load_json_files,
}
DASHBOARD_PAGES = {
    "overview": dashboard.dashboard_overview,
    "trends": dashboard.dashboard_trends,
    "segments": dashboard.dashboard_segments,
    "order-values": dashboard.dashboard_order_values,
}
PAYMENT_STREAMS = {
    "ledger": ledger.start_ledger,
    "daily-metrics": ledger.start_daily_metrics,
    "daily-revenue": daily_revenue.start_daily_revenue,
    "failure-alerts": failure_alerts.start_failure_alerts,
    "spells": spells.start_spells,
}

# Parsers for ``--set`` values, keyed by the job parameter's type annotation.
_OPTION_PARSERS = {
    bool: json.loads,
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_job_options(job: Job, settings: Sequence[str]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise ValueError(f"{job.__name__} has no option {name}")
        options[name] = _OPTION_PARSERS.get(parameters[name].annotation, str)(raw_value)
    return options


def _execute_job(
    spark: SparkSession, job: Job, args: Arguments, options: dict[str, object]
) -> DataFrame:
    """Run a job and write its result to ``--output``, if set, unless the job writes its own."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data, output_dir=args.output, **options)
    result = job(spark, args.data, **options)
    return (
        write_parquet(result, f"{args.output}/{job.__name__}")
        if args.output
        else result
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one job on the source tables."""
    job = discover_jobs()[args.job]
    return _execute_job(spark, job, args, _parse_job_options(job, args.set))


def _refresh_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean sales CSV files and aggregate them by segment."""
    return refresh_sales(spark, args.input, args.output, args.multiline)


def _pick_rates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Derive picking rates from a CSV log."""
    return process_pick_log(spark, args.input, args.output, args.multiline)


def _gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a sales CSV file or folder, and fail if any file is invalid."""
    folder = resolve_output_folder(spark, "gate", args.output)
    validation_df = uploads.validate_sales_files(
        read_landing_folder(spark, args.input), folder
    )
    if failed_count := validation_df.filter("NOT passed").count():
        failed_checks(validation_df).show(truncate=False)
        raise CheckFailed(
            f"{failed_count} files fail; all findings are in {folder}/failed_checks"
        )
    return validation_df


def _gate_dataset(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate sales CSV files of any size as one dataset, and fail if it is invalid."""
    sales_df = read_dataset(spark, args.input, SALES_FILE, args.multiline)
    checks_df = materialize(validate_dataset(sales_df, SALES_COLUMNS))
    if failures := collect_report_rows(checks_df.filter("NOT passed")):
        raise CheckFailed(
            "; ".join("{check} ({detail})".format(**check) for check in failures)
        )
    return checks_df


def _parse_column_types(settings: Sequence[str]) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in settings)


def _load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV files with an explicit dialect, and report all rejected data."""
    files_df = read_landing_folder(spark, args.input)
    column_types = _parse_column_types(args.type) or strict_loads.SALES_TYPES
    return strict_loads.load_declared_csv(
        files_df,
        args.output,
        column_types,
        args.delimiter,
        args.encoding,
        args.all_or_nothing,
    )


def _cast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a Parquet table with new column types, and fail if a value cannot be cast."""
    df = spark.read.parquet(args.input)
    column_types = _parse_column_types(args.type)
    return strict_loads.publish_typed(
        df, column_types, args.output, args.timestamp_format, must_convert=True
    )


def _drop_copies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate intake forms that were resubmitted unchanged."""
    forms_df = load_table(spark, args.data, "intake_records")
    return drop_duplicate_forms(forms_df, args.output, args.keep)


def _weekly_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new sales files from a landing folder, and update the weekly report."""
    return ingest_sales_files(read_landing_folder(spark, args.input), args.output)


def _uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit or load the files in a landing folder."""
    return UPLOAD_STEPS[args.step](read_landing_folder(spark, args.input), args.output)


def _kpi_targets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the core KPIs with the target ranges in a JSON file."""
    return kpi_target_report(spark, args.data, args.output, args.targets)


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute a dashboard page for the payments that match the filters."""
    filters = {"customer_type": args.segment, "payment_status": args.status}
    facets = Facets(
        args.first_day, args.last_day, args.min_amount, args.max_amount, filters
    )
    options = {"facets": facets}
    if args.thresholds and args.page == "overview":
        rules = json.loads(storage.read_text(spark, args.thresholds))
        options["thresholds"] = [Threshold(**rule) for rule in rules]
    return _execute_job(spark, DASHBOARD_PAGES[args.page], args, options)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates its output as files arrive in a folder."""
    if args.name in PAYMENT_STREAMS:
        payments_df = read_payment_stream(spark, args.input, args.batch_bytes)
        query = PAYMENT_STREAMS[args.name](
            payments_df, args.output, Batching(args.interval)
        )
    else:
        sales_df = read_sales_file_stream(
            spark, args.input, args.batch_bytes, args.multiline
        )
        query = clean_sales.start_clean_sales(sales_df, args.output, args.interval)
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, action: Callable, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for option in dict.fromkeys([*required, "--output"]):
            subparser.add_argument(option, metavar="PATH", required=option in required)
        return subparser

    run_parser = add_command("run", _run, "--data")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    csv_parsers = [
        add_command("refresh-sales", _refresh_sales, "--input", "--output"),
        add_command("pick-rates", _pick_rates, "--input", "--output"),
        add_command("gate-dataset", _gate_dataset, "--input"),
    ]
    add_command("gate", _gate, "--input")
    add_command("weekly-sales", _weekly_sales, "--input", "--output")
    add_command("uploads", _uploads, "--input", "--output").add_argument(
        "step", choices=UPLOAD_STEPS
    )
    add_command("kpi-targets", _kpi_targets, "--data", "--targets")

    dedup_parser = add_command("drop-copies", _drop_copies, "--data", "--output")
    dedup_parser.add_argument(
        "--keep", choices=["first", "last", "none"], default="first"
    )

    load_parser = add_command("load-csv", _load_csv, "--input", "--output")
    load_parser.add_argument(
        "--type", action="append", default=[], metavar="COLUMN=TYPE"
    )
    load_parser.add_argument("--delimiter", default=",")
    load_parser.add_argument("--encoding", choices=ENCODINGS, default="utf-8")
    load_parser.add_argument(
        "--all-or-nothing", action="store_true", help="fail on any reject"
    )

    cast_parser = add_command("cast", _cast, "--input", "--output")
    cast_parser.add_argument(
        "--type", action="append", required=True, metavar="COLUMN=TYPE"
    )
    cast_parser.add_argument("--timestamp-format", default=TIMESTAMP_FORMAT)

    dashboard_parser = add_command("dashboard", _dashboard, "--data")
    dashboard_parser.add_argument("--page", choices=DASHBOARD_PAGES, default="overview")
    dashboard_parser.add_argument("--first-day", type=date.fromisoformat)
    dashboard_parser.add_argument("--last-day", type=date.fromisoformat)
    dashboard_parser.add_argument("--min-amount", type=float)
    dashboard_parser.add_argument("--max-amount", type=float)
    dashboard_parser.add_argument("--segment", action="append")
    dashboard_parser.add_argument("--status", action="append")
    dashboard_parser.add_argument(
        "--thresholds", metavar="PATH", help="the overview's alert rules, as JSON"
    )

    stream_parser = add_command("stream", _stream, "--input", "--output")
    stream_parser.add_argument("name", choices=[*PAYMENT_STREAMS, "clean-sales"])
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream_parser.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)
    for command_parser in (*csv_parsers, stream_parser):
        command_parser.add_argument(
            "--multiline", action="store_true", help="CSV fields hold line breaks"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:28} {_get_docstring_summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
    except (
        CheckFailed,
        FileNotFoundError,
        ValueError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    if result is not None:
        result.show()
    return 0
