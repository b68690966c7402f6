"""Command-line interface. The master and all other Spark settings come from spark-submit."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from roomsweep.catalog import TABLE_JOBS
from roomsweep.config import DEFAULT_CONFIG, ConflictMode, PlanConfig
from roomsweep.dataset import RUN_DATE_SETTING, Dataset
from roomsweep.functions.times import DATE_FORMATS
from roomsweep.operators.cleaning import Spelling
from roomsweep.plans.jobs import PlanInputs, run_one_week, run_two_week
from roomsweep.plans.publishing import Publication
from roomsweep.plans.standard import compute_one_week_picks
from roomsweep.session import build_session
from roomsweep.sources.dialects import Dialect
from roomsweep.sources.exports import (
    BOOKINGS_LAYOUT,
    ROOMS_LAYOUT,
    SHIFTS_LAYOUT,
    build_malformed_csv_report,
)
from roomsweep.sources.tables import overwrite_table
from roomsweep.streaming.bookings import LiveBookings, PlanAlerts, RoomTotals
from roomsweep.streaming.checks import CheckSessions, WeeklyCoverage
from roomsweep.streaming.feeds import read_feed
from roomsweep.streaming.shifts import LivePlan

# Raw source table for each streaming job.
STREAM_SOURCES = {
    "room-totals": "class_bookings",
    "bookings": "booking_changes",
    "alerts": "booking_changes",
    "plan": "worker_shifts",
    "coverage": "room_checks",
    "check-rounds": "room_checks",
}
LINE_TERMINATORS = {"lf": "\n", "cr": "\r"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, building a Spark session if ``spark`` is not provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in TABLE_JOBS.items()
            )
        )
        return
    try:
        config = PlanConfig(
            **{field.name: getattr(args, field.name) for field in fields(PlanConfig)}
        )
        if args.command == "run":
            args.job_options = _build_job_options(args, config)
        if "delimiter" in args:
            args.dialect = Dialect(
                args.delimiter,
                args.encoding,
                LINE_TERMINATORS[args.line_end],
                args.strict,
            )
    except ValueError as error:
        parser.error(str(error))
    args.action(spark or build_session(), args, config)


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    add_option = common_parser.add_argument
    add_option("--check-minutes", type=int, help="time per room (10)")
    add_option(
        "--time-factor",
        type=float,
        help="share of that time in the two-week rota (0.5)",
    )
    add_option("--buffer-minutes", type=int, help="time taken off each shift (0)")
    add_option(
        "--urgent-priority", type=int, help="largest priority that counts as urgent (2)"
    )
    add_option("--conflict-mode", type=ConflictMode, choices=list(ConflictMode))
    add_option(
        "--run-date", type=date.fromisoformat, help="date of shift times that name none"
    )
    add_option("--output", required=True, help="folder to write to")
    common_parser.set_defaults(**vars(DEFAULT_CONFIG))

    csv_parser = ArgumentParser(add_help=False)
    for name in ("bookings", "shifts", "rooms"):
        csv_parser.add_argument(
            f"--{name}", required=True, help=f"CSV file or folder of the {name}"
        )
    formats_help = "such as M/d/yy, d-MMM-yyyy or 'MMMM d, yyyy' (yyyy-MM-dd M/d/yyyy)"
    csv_parser.add_argument(
        "--date-formats", nargs="+", default=DATE_FORMATS, help=formats_help
    )
    csv_parser.add_argument("--delimiter", default=",", help="sign between cells (,)")
    csv_parser.add_argument(
        "--encoding", default="utf-8", help="such as cp1252 or mac_roman (utf-8)"
    )
    csv_parser.add_argument(
        "--line-end",
        choices=LINE_TERMINATORS,
        default="lf",
        help="where large files are divided (lf)",
    )
    csv_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a damaged record before writing anything",
    )

    parser = ArgumentParser(
        prog="roomsweep", description="Plans room inspections on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, help_text in (
        ("one-week", "write the one-week plan and its unchecked rooms"),
        ("two-week", "write the two-week rota and its unchecked rooms"),
        ("publish", "write all four sheets, resuming an unfinished run"),
    ):
        report_parser = subparsers.add_parser(
            name, parents=[csv_parser, common_parser], help=help_text
        )
        report_parser.set_defaults(action=_write_reports)
    check_parser = subparsers.add_parser(
        "check-exports",
        parents=[csv_parser, common_parser],
        help="list the damaged records",
    )
    check_parser.set_defaults(action=_validate_exports)

    subparsers.add_parser("list", help="name the jobs that 'run' knows")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on Parquet tables"
    )
    run_parser.add_argument("job", choices=TABLE_JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the raw tables")
    run_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the moment a job looks from"
    )
    run_parser.set_defaults(action=_run_job)

    follow_parser = subparsers.add_parser(
        "follow", parents=[common_parser], help="keep a table current"
    )
    follow_parser.add_argument("stream", choices=STREAM_SOURCES)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    follow_parser.add_argument(
        "--data", default=".", help="folder of the tables that stay fixed"
    )
    follow_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    follow_parser.set_defaults(action=_run_stream)
    return parser


def _write_reports(spark: SparkSession, args: Namespace, config: PlanConfig) -> None:
    inputs = PlanInputs.from_csv(
        spark, args.bookings, args.shifts, args.rooms, args.run_date, args.dialect
    )
    inputs = inputs.spelt(Spelling(date_formats=args.date_formats))
    if args.command == "publish":
        for name in Publication(spark, args.output).steps(inputs, config):
            print(f"published {name}")
    else:
        (run_one_week if args.command == "one-week" else run_two_week)(
            inputs, args.output, config
        )


def _validate_exports(spark: SparkSession, args: Namespace, _: PlanConfig) -> None:
    paths = {
        BOOKINGS_LAYOUT.table: args.bookings,
        SHIFTS_LAYOUT.table: args.shifts,
        ROOMS_LAYOUT.table: args.rooms,
    }
    errors_df = overwrite_table(
        build_malformed_csv_report(spark, paths, args.dialect),
        args.output,
        "damaged_records",
    )
    print(f"flaws found: {errors_df.count()}")


def _build_job_options(args: Namespace, config: PlanConfig) -> dict[str, object]:
    """Build the job's keyword arguments, rejecting options that it would silently ignore."""
    job_params = inspect.signature(TABLE_JOBS[args.job]).parameters
    if config != DEFAULT_CONFIG and "config" not in job_params:
        raise ValueError(f"{args.job} does not use the planning constants")
    if args.now and "now" not in job_params:
        raise ValueError(f"{args.job} does not use --now")
    options = {"config": config, "now": args.now, "output_dir": args.output}
    return {
        name: value for name, value in options.items() if name in job_params and value
    }


def _run_job(spark: SparkSession, args: Namespace, _: PlanConfig) -> None:
    _set_run_date(spark, args)
    overwrite_table(
        TABLE_JOBS[args.job](spark, args.data, **args.job_options),
        args.output,
        args.job,
    )


def _run_stream(spark: SparkSession, args: Namespace, config: PlanConfig) -> None:
    _set_run_date(spark, args)
    dataset = Dataset(spark, args.data)
    output_path = args.output
    match args.stream:
        case "room-totals":
            job = RoomTotals(spark, output_path)
        case "bookings":
            job = LiveBookings(spark, output_path, dataset.raw("class_bookings"))
        case "alerts":
            job = PlanAlerts(
                spark,
                output_path,
                compute_one_week_picks(dataset, config),
                config.conflict_mode,
            )
        case "plan":
            job = LivePlan(
                spark,
                output_path,
                dataset.rooms,
                dataset.bookings,
                dataset.run_date,
                config,
            )
        case "coverage":
            job = WeeklyCoverage(spark, output_path, dataset.rooms)
        case _:
            job = CheckSessions(spark, output_path)
    job.follow(
        read_feed(spark, STREAM_SOURCES[args.stream], args.inbox), args.every
    ).awaitTermination()


def _set_run_date(spark: SparkSession, args: Namespace) -> None:
    if args.run_date:
        spark.conf.set(RUN_DATE_SETTING, args.run_date.isoformat())
