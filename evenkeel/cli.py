"""Keep destination tables in sync with their source, and verify that they match.

Commands that report a pass/fail result exit with code 1 on failure.
"""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from evenkeel.feed.control import STREAMS_CONTROL_TABLE, ControlRecords
from evenkeel.feed.ingest import ingest_files
from evenkeel.jobs import discover_jobs
from evenkeel.logs.verification import extract_table_summaries
from evenkeel.migration import CUTOVER_TABLE, evaluate_cutover, migrate, prepare_store
from evenkeel.plans.copies import DESTINATION, CopiedTable
from evenkeel.plans.selection import JobRequest
from evenkeel.plans.table_order import check_mappings
from evenkeel.reconcile.destination import read_destinations
from evenkeel.reconcile.passes import PASS_NO, run_passes
from evenkeel.session import build_session, scratch_scope
from evenkeel.sources.dataset import Dataset
from evenkeel.sources.export import write_records
from evenkeel.sources.landing import read_requests, stream_requests
from evenkeel.sources.log_files import read_log_files
from evenkeel.sources.store import TableStore, summarize_writes
from evenkeel.streaming.shadows import ShadowStream
from evenkeel.verify.jobs import SUCCEEDED, repeat_job, request_stop, run_job
from evenkeel.verify.moving import Retries

_OPTIONS = {
    "job": {"help": "the name of a ready-made job"},
    "--data": {"required": True, "help": "the dataset folder"},
    "--store": {
        "required": True,
        "help": "the folder with shadows, destination changes and progress",
    },
    "--out": {"required": True, "help": "the output folder, which must be new"},
    "--logs": {"required": True, "help": "the folder with the log files"},
    "--report": {"help": "a new folder for the whole report as JSON"},
    "--recheck": {
        "type": int,
        "default": 0,
        "help": "how many further tries a differing key gets",
    },
    "--runs": {"type": int, "default": 1, "help": "the number of the last run"},
    "--landing": {"help": "the folder with landed requests, if not the dataset's"},
    "--request": {
        "type": Path,
        "help": "a JSON file that selects databases and tables",
    },
    "--version": {"type": int, "help": "the version of the store, if not the latest"},
    "--waves": {
        "type": int,
        "default": 1,
        "help": "into how many waves the databases are divided",
    },
    "--passes": {"type": int, "default": 1, "help": "how many passes to run"},
    "--incremental": {
        "action": "store_true",
        "help": "compare only keys that changed since the last pass",
    },
    "--interval": {
        "type": float,
        "default": 0,
        "help": "seconds from one batch, pass or run to the next",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="evenkeel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made jobs.")
    for name, (handler, *options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command_parser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    if args.command == "run" and args.job not in discover_jobs():
        parser.error(f"there is no job {args.job}; see the list command")
    spark = build_session(f"evenkeel {args.command}")
    with scratch_scope(spark):
        return _COMMANDS[args.command][0](spark, args) or 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job and write its result as Parquet."""
    discover_jobs()[args.job](spark, args.data).write.parquet(args.out)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate all mappings against the destination catalog without making changes."""
    return _report_failures(
        check_mappings(Dataset(spark, args.data).plan),
        "problem IS NOT NULL",
        args.report,
    )


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest, reconcile and verify. Rerun with the same store to resume after an interruption."""
    data = Dataset(spark, args.data)
    store = TableStore(spark, args.store)
    tables, paths = _get_mapped_tables(data)
    counters = migrate(store, data.plan, _get_landing_path(data, args), tables, paths)
    return _report_failures(
        counters,
        "NOT reconciled OR num_success < num_verified OR num_extraneous > 0",
        args.report,
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest newly landed requests into the shadow tables. Runs as a streaming query if --interval is set."""
    data = Dataset(spark, args.data)
    store = TableStore(spark, args.store)
    if args.interval:
        requests = stream_requests(spark, _get_landing_path(data, args))
        ShadowStream(store, data.plan).start(
            requests, f"{args.interval} seconds"
        ).awaitTermination()
    else:
        ingest_files(store, data.plan, _get_landing_path(data, args))


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run reconciliation passes at the given interval. Ingestion can run concurrently."""
    data = Dataset(spark, args.data)
    store = TableStore(spark, args.store)
    _, paths = _get_mapped_tables(data)
    last_pass = (
        prepare_store(store, data.plan, paths).notes.get(PASS_NO, 0) + args.passes
    )
    run_passes(
        store,
        data.plan,
        last_pass,
        interval_seconds=args.interval,
        incremental=args.incremental,
    )


def _run_cutover(spark: SparkSession, args: argparse.Namespace) -> int:
    """Evaluate cutover readiness from a store, report any blockers, and save the results to the store."""
    data = Dataset(spark, args.data)
    store = TableStore(spark, args.store)
    tables, _ = _get_mapped_tables(data)
    commit = store.begin("cutover")
    commit.replace(
        CUTOVER_TABLE,
        evaluate_cutover(
            store,
            data.plan,
            read_requests(spark, _get_landing_path(data, args)),
            tables,
        ),
    )
    return _report_failures(
        commit.publish().read(CUTOVER_TABLE), "NOT ready", args.report
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a store's destination tables as plain Parquet, one directory per table."""
    snapshot = TableStore(spark, args.store).snapshot(args.version)
    for label, df in read_destinations(
        snapshot, Dataset(spark, args.data).plan
    ).items():
        df.write.parquet(f"{args.out}/{quote(label, safe='')}")


def _run_verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare source and destination, and write findings, counters and pass/fail results."""
    data = Dataset(spark, args.data)
    result = run_job(
        _load_job_request(args),
        data.catalog(),
        data.all_tables(),
        args.out,
        args.waves,
        recheck=_get_retry_policy(args),
    )
    return _report_failures(result, f"status <> '{SUCCEEDED}'")


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run verification repeatedly, saving each run's findings and the counter history. Can be resumed."""
    data = Dataset(spark, args.data)
    options = {"pause_seconds": args.interval, "recheck": _get_retry_policy(args)}
    _print_json_lines(
        repeat_job(
            _load_job_request(args),
            data.catalog(),
            lambda _: data.all_tables(),
            args.out,
            args.runs,
            **options,
        )
    )


def _run_stop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stop the verification job that writes to the given output directory."""
    request_stop(spark, args.out)


def _run_summarize_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract table summaries from verification logs and write them as JSON."""
    write_records(extract_table_summaries(read_log_files(spark, args.logs)), args.out)


def _run_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a store's watermarks, table errors and write metrics."""
    store = TableStore(spark, args.store)
    if store.snapshot().has_data(STREAMS_CONTROL_TABLE):
        records = ControlRecords.from_snapshot(store.snapshot())
        _print_json_lines(records.streams.orderBy("mapping_id"))
        _print_json_lines(
            records.tables.select("mapping_id", "table_label", "last_error")
            .dropna()
            .orderBy("mapping_id")
        )
    _print_json_lines(summarize_writes(store).orderBy("table_name", "operation"))


def _get_mapped_tables(data: Dataset) -> tuple[list[CopiedTable], dict[str, str]]:
    """Return the tables that have data and appear in a mapping, along with their destination paths."""
    tables = [table for table in data.all_tables() if table.label in data.plan.labels]
    return tables, data.paths(DESTINATION, (table.label for table in tables))


def _get_landing_path(data: Dataset, args: argparse.Namespace) -> str:
    return args.landing or data.path("feed_requests")


def _load_job_request(args: argparse.Namespace) -> JobRequest:
    return JobRequest.from_json(
        json.loads(args.request.read_text()) if args.request else {}
    )


def _get_retry_policy(args: argparse.Namespace) -> Retries | None:
    return Retries(args.recheck) if args.recheck else None


def _report_failures(
    report: DataFrame, failure_condition: str, path: str | None = None
) -> int:
    """Write the full report if ``path`` is set, print the failures and their count, and return the exit code."""
    failure_count = _print_json_lines(
        (write_records(report, path) if path else report).filter(failure_condition)
    )
    print(f"{failure_count} failed" if failure_count else "passed")
    return int(failure_count > 0)


def _print_json_lines(rows: DataFrame) -> int:
    """Print all rows as JSON lines and return the row count. The driver holds one partition at a time."""
    row_count = 0
    for (line,) in rows.select(to_json(struct("*"))).toLocalIterator():
        print(line)
        row_count += 1
    return row_count


_COMMANDS = {
    "run": (_run, "job", "--data", "--out"),
    "check": (_run_check, "--data", "--report"),
    "migrate": (_run_migrate, "--data", "--store", "--landing", "--report"),
    "ingest": (_run_ingest, "--data", "--store", "--landing", "--interval"),
    "reconcile": (
        _run_reconcile,
        "--data",
        "--store",
        "--passes",
        "--interval",
        "--incremental",
    ),
    "cutover": (_run_cutover, "--data", "--store", "--landing", "--report"),
    "export": (_run_export, "--data", "--store", "--out", "--version"),
    "verify": (_run_verify, "--data", "--out", "--request", "--waves", "--recheck"),
    "watch": (
        _run_watch,
        "--data",
        "--out",
        "--request",
        "--recheck",
        "--runs",
        "--interval",
    ),
    "stop": (_run_stop, "--out"),
    "summarize-logs": (_run_summarize_logs, "--logs", "--out"),
    "status": (_run_status, "--store"),
}
