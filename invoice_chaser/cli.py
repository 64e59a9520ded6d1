"""Follow up electronic supplier invoices: run the daily jobs on a store, or a query on a folder of tables."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, time
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame

from invoice_chaser import schemas
from invoice_chaser.analytics.ledger_history import summarize_daily_changes
from invoice_chaser.operators.conform import clean_rows, clean_snapshots
from invoice_chaser.params import RunParams
from invoice_chaser.plans import backlog, daily, deliveries, loading, queue, upkeep
from invoice_chaser.plans.intake import WriteMode
from invoice_chaser.queries import catalog
from invoice_chaser.session import build_session
from invoice_chaser.sources.files import read_grid
from invoice_chaser.sources.store import Store
from invoice_chaser.sources.workbooks import read_sheet_strict
from invoice_chaser.streaming.arrivals import StreamRun, read_snapshot_stream
from invoice_chaser.streaming.runs import start_daily_run_stream

Arguments = argparse.Namespace
GRID_PATH_HELP = "a file, folder or glob whose name ends in .csv, .json or .parquet"
SHEET_PATH_HELP = "like --orders, or an .xlsx workbook"


def init(args: Arguments) -> None:
    """Start a store, empty or from an existing ledger and snapshot history."""
    store = _store(args)
    if store.ledger.days():
        raise SystemExit(f"{args.store} already has a ledger")
    ledger = store.spark.read.schema(schemas.LEDGER).parquet(*args.ledger)
    snapshots = store.spark.read.schema(schemas.SNAPSHOT).parquet(*args.snapshots)
    loading.import_snapshots(store, clean_snapshots(snapshots))
    loading.import_ledger(store, clean_rows(ledger), args.as_of)


def run_day(args: Arguments) -> None:
    """Load a day's export, orders and contact sheets, and follow up every open invoice."""
    store = _store(args)
    daily.run_day(
        store,
        _read_grid(args.export, schemas.EXPORT_HEADERS),
        _read_lists(args),
        _params(args),
    )
    print(store.report_folder(args.at))


def load_export(args: Arguments) -> None:
    """Store an export as the snapshot of the day of --at, for a later catch-up."""
    loading.ingest_export(
        _store(args), _read_grid(args.export, schemas.EXPORT_HEADERS), _params(args)
    )


def catch_up(args: Arguments) -> None:
    """Work the stored snapshots that have had no run yet, from the day of --at on."""
    store, params = _store(args), _params(args)
    backlog.catch_up(
        store,
        store.snapshots.read(),
        loading.load_directory(store, _read_lists(args), params),
        params,
    )


def correct_day(args: Arguments) -> None:
    """Replace the snapshot of the day of --at, and run that day and the later ones again."""
    store, load = _store(args), _params(args)
    runs = replace(
        load,
        run_ts=datetime.combine(load.run_date, args.run_time or load.run_ts.time()),
    )
    export = _read_grid(args.export, schemas.EXPORT_HEADERS)
    backlog.correct_day(store, export, loading.stored_directory(store), load, runs)


def follow_inbox(args: Arguments) -> None:
    """Store and work the snapshot files that arrive in a folder, from the day of --at on."""
    store = _store(args)
    run = StreamRun(args.checkpoint, args.every)
    arriving = read_snapshot_stream(store.spark, args.inbox)
    directory = partial(loading.stored_directory, store)
    start_daily_run_stream(
        arriving, store, directory, _params(args), run, args.stored_days
    ).awaitTermination()


def record_queue(args: Arguments) -> None:
    """Send and record other desks' work items. Runs that an item comes late for are replayed for its invoice."""
    store, params = _store(args), _params(args)
    queue.ingest_queue(
        store,
        clean_rows(store.spark.read.schema(schemas.QUEUE).parquet(*args.items)),
        params,
    )
    backlog.apply_journal(store, params, backlog.load_stored_inputs(store))


def reconcile_deliveries(args: Arguments) -> None:
    """Take back the queue's bounced reminders, replay their invoices, and write out the undelivered messages."""
    store = _store(args)
    log = clean_rows(store.spark.read.schema(schemas.DELIVERY_LOG).parquet(*args.log))
    deliveries.reconcile_deliveries(store, log, _params(args)).write.parquet(
        args.output
    )


def counted_bounces(args: Arguments) -> None:
    """Write out the bounced reminders that are too old to be taken back, with the standing of their invoices."""
    deliveries.counted_bounces(_store(args), _params(args)).write.parquet(args.output)


def close_ledger(args: Arguments) -> None:
    """Close what is at a cap or settled in the stored snapshot of the day of --at, without waiting for a run."""
    store = _store(args)
    upkeep.close_stored_ledger(store, store.snapshots.read(), _params(args))


def export_ledger(args: Arguments) -> None:
    """Write out the whole ledger as a worked day left it, or with --changes what each day did to each invoice."""
    ledger = _store(args).ledger
    rows = (
        summarize_daily_changes(ledger.versions().changes(), ledger.days()[0])
        if args.changes
        else ledger.read(args.as_of)
    )
    rows.write.parquet(args.output)


def compact_ledger(args: Arguments) -> None:
    """Fold the newest ledger version to one row per invoice."""
    upkeep.compact_stored_ledger(_store(args))


def update_history(args: Arguments) -> None:
    """Add new and corrected snapshot days to the status history, which outlives them."""
    store = _store(args)
    upkeep.update_status_history(store, store.snapshots.read())


def unused_folders(args: Arguments) -> None:
    """List the store's folders that housekeeping may remove."""
    for folder in _store(args).unused_folders():
        print(folder)


def list_queries(_: Arguments) -> None:
    """List the ready-made queries."""
    for name, function in catalog().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def query(args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables."""
    function = catalog()[args.name]
    if args.at and "params" not in inspect.signature(function).parameters:
        raise SystemExit(f"{args.name} does not depend on a run time")
    result = function(
        build_session(), args.data, **({"params": _params(args)} if args.at else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _store(args: Arguments) -> Store:
    return Store(build_session(), args.store)


def _params(args: Arguments) -> RunParams:
    if not args.settings:
        return RunParams(args.at)
    with open(args.settings, "rb") as file:
        return RunParams.from_settings(args.at, tomllib.load(file))


def _read_lists(args: Arguments) -> loading.RawLists:
    return loading.RawLists(
        order_grid=_read_grid(args.orders, schemas.ORDER_HEADERS),
        warehouse_sheet=_read_sheet(
            args.warehouses, schemas.WAREHOUSE_SHEET, schemas.WAREHOUSE_HEADERS
        ),
        exception_sheet=_read_sheet(
            args.exceptions, schemas.EXCEPTION_SHEET, schemas.EXCEPTION_HEADERS
        ),
    )


def _read_grid(path: str, headers: Collection[str]) -> DataFrame:
    return read_grid(
        build_session(), path, headers, file_format=path.rstrip("/").rpartition(".")[2]
    )


def _read_sheet(path: str, sheet: str, headers: Collection[str]) -> DataFrame:
    if path.endswith(".xlsx"):
        return read_sheet_strict(build_session(), path, sheet, list(headers))
    return _read_grid(path, headers)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="invoice-chaser", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, on_store: bool = True) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        if on_store:
            options.add_argument(
                "--store", required=True, help="the root folder of the stored tables"
            )
        return options

    def timed(
        options: argparse.ArgumentParser, required: bool = True
    ) -> argparse.ArgumentParser:
        options.add_argument(
            "--at",
            required=required,
            type=datetime.fromisoformat,
            help="local time of the run",
        )
        options.add_argument(
            "--settings",
            help="a TOML file with windows, caps, mailboxes and other run settings",
        )
        return options

    def with_lists(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument("--orders", required=True, help=GRID_PATH_HELP)
        options.add_argument("--warehouses", required=True, help=SHEET_PATH_HELP)
        options.add_argument("--exceptions", required=True, help=SHEET_PATH_HELP)
        return options

    options = command(init)
    options.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the last day already worked",
    )
    options.add_argument(
        "--ledger", nargs="+", default=[], help="Parquet files of the existing ledger"
    )
    options.add_argument(
        "--snapshots",
        nargs="+",
        default=[],
        help="Parquet files of the existing snapshots",
    )

    with_lists(timed(command(run_day))).add_argument(
        "--export", required=True, help=GRID_PATH_HELP
    )
    timed(command(load_export)).add_argument(
        "--export", required=True, help=GRID_PATH_HELP
    )
    with_lists(timed(command(catch_up)))

    options = timed(command(correct_day))
    options.add_argument("--export", required=True, help=GRID_PATH_HELP)
    options.add_argument(
        "--run-time",
        type=time.fromisoformat,
        help="hour of the runs, if not that of --at",
    )

    timed(command(record_queue)).add_argument(
        "--items", nargs="+", required=True, help="Parquet files of work items"
    )

    options = timed(command(reconcile_deliveries))
    options.add_argument(
        "--log",
        nargs="+",
        required=True,
        help="Parquet files of the mailer's whole delivery log",
    )
    options.add_argument(
        "--output", required=True, help="a new folder for the undelivered messages"
    )

    timed(command(counted_bounces)).add_argument(
        "--output", required=True, help="a new folder for the rows"
    )

    options = timed(command(follow_inbox))
    options.add_argument(
        "--inbox",
        required=True,
        help="the folder in which Parquet files of snapshot rows arrive",
    )
    options.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    options.add_argument(
        "--every",
        help="time between batches, such as '10 minutes'; without it, stop when done",
    )
    options.add_argument(
        "--stored-days",
        choices=get_args(WriteMode),
        default="add",
        help="what rows do to a day that others stored",
    )

    options = command(export_ledger)
    options.add_argument("--output", required=True, help="a new folder for the rows")
    which = options.add_mutually_exclusive_group()
    which.add_argument(
        "--as-of", type=date.fromisoformat, help="a worked day; by default the last"
    )
    which.add_argument("--changes", action="store_true")

    timed(command(close_ledger))
    command(compact_ledger)
    command(update_history)
    command(unused_folders)
    command(list_queries, on_store=False)

    options = timed(command(query, on_store=False), required=False)
    options.add_argument("name", choices=catalog(), metavar="name")
    options.add_argument("--data", required=True, help="the folder of input tables")
    options.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "settings", None) and not args.at:
        parser.error("--settings needs --at")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("invoice_chaser").setLevel(logging.INFO)
    args.action(args)
