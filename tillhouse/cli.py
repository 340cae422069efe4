"""The command line: run the load, look after the store, and run single jobs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import discover_jobs
from tillhouse.marts.current import CURRENT_CUSTOMER
from tillhouse.marts.refresh import read_marts, refresh_marts
from tillhouse.marts.versions import CUSTOMER_DAYS, CUSTOMER_VERSIONS
from tillhouse.operators.conform import conform_or_fail
from tillhouse.plans.compaction import compact_bronze
from tillhouse.plans.erasure import erase_customers, inactive_customers
from tillhouse.plans.extract import backfill, set_watermark, stored_watermark
from tillhouse.plans.gold import roll_back_star
from tillhouse.plans.publish import STAGED_SALES
from tillhouse.plans.run import run_load
from tillhouse.plans.standardize import SPELLINGS, STANDARDIZED_SALES, standardize
from tillhouse.schemas import BUSINESS_COLUMNS, TRANSACTION
from tillhouse.session import build_session
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.database import Connection, read_transactions
from tillhouse.sources.dataset import SCHEMAS
from tillhouse.sources.folders import exists
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.layers import (
    BRONZE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    LEDGER,
    RAW,
    SILVER,
    SILVER_REJECTS,
)
from tillhouse.sources.store import ROWS_PER_FILE, Store
from tillhouse.streaming import alerts, layers, views
from tillhouse.streaming.runtime import StreamOptions, read_file_stream

# Maps JDBC options to environment variables, keeping credentials off the command line.
CREDENTIAL_ENV_VARS = {"user": "TILLHOUSE_DB_USER", "password": "TILLHOUSE_DB_PASSWORD"}

# Stream name -> (start function, input schema name, lakehouse lookup tables).
STREAMS = {
    "bronze": (layers.start_bronze, "landed_txn", {"ledger": LEDGER}),
    "silver": (layers.start_silver, "bronze_txn", {}),
    "star": (layers.start_star, "source_txn", {}),
    "hourly-revenue": (
        views.start_hourly_revenue,
        "source_txn",
        {"products": DIM_PRODUCT},
    ),
    "customer-totals": (views.start_customer_totals, "source_txn", {}),
    "buying-spells": (views.start_buying_spells, "source_txn", {}),
    "double-charges": (alerts.start_double_charge_alerts, "source_txn", {}),
}

LIVE_VIEWS = (
    views.HOURLY_REVENUE,
    views.CUSTOMER_TOTALS,
    views.BUYING_SESSIONS,
    alerts.ALERTS,
)

# All tables that contain customer names or contact details.
PII_TABLES = (
    *(
        RAW,
        BRONZE,
        layers.STREAMED_BRONZE,
        SILVER,
        SILVER_REJECTS,
        STAGED_SALES,
        STANDARDIZED_SALES,
    ),
    *(DIM_CUSTOMER, CURRENT_CUSTOMER, CUSTOMER_DAYS, CUSTOMER_VERSIONS),
)


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    if not exists(spark, root):
        raise SystemExit(f"There is no store at {root}; make one with init or load.")
    return Store(spark, root)


def _read_source(
    spark: SparkSession, args: argparse.Namespace, watermark: str | None = None
) -> DataFrame:
    if not args.source.startswith("jdbc:"):
        source_df = spark.read.parquet(args.source).select(*BUSINESS_COLUMNS)
        return conform_or_fail(source_df, TRANSACTION)
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return read_transactions(
        spark,
        Connection(args.source, credentials),
        args.table,
        args.split_column,
        args.connections,
        balance_after=watermark,
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _cmd_init(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    if args.watermark:
        try:
            set_watermark(store, args.watermark)
        except ValueError as error:
            raise SystemExit(str(error)) from None
    Catalog(store, args.prefix).create_tables()


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store, args.rows_per_file)
    run_load(
        store,
        _read_source(spark, args, stored_watermark(store)),
        quarantine=args.quarantine,
    )
    Catalog(store, args.prefix).create_tables()


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    landed_count = backfill(
        store, _read_source(spark, args), held_elsewhere=[store.read(BRONZE)]
    )
    print(f"{landed_count} rows landed; the next load takes them in.")


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    compact_bronze(store, store.read(BRONZE, args.batches))
    Catalog(store, args.prefix).create_tables()


def _cmd_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    roll_back_star(store, args.last_good_batch)
    Catalog(store, args.prefix).create_tables()


def _cmd_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, batch_ids in refresh_marts(
        _open_existing_store(spark, args.store)
    ).items():
        print(f"{name}: {len(batch_ids)} batches added")


def _cmd_standardize(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    unparsed = standardize(store, store.read(SILVER))
    print(f"{unparsed.dates} dates and {unparsed.times} more times stayed unreadable.")


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    tables = [table for table in PII_TABLES if exists(spark, store.folder(table))]
    pii_dfs = [store.read(table) for table in PII_TABLES]
    txn_dfs = [df for df in pii_dfs if "txn_date" in df.columns]
    inactive_df = inactive_customers(
        pii_dfs, [*txn_dfs, _read_source(spark, args)], args.since
    )
    erase_customers(
        store, tables, inactive_df, expire=lambda folder: print(f"remove {folder}")
    )


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start, schema_name, lookups = STREAMS[args.name]
    if lookups and not args.lakehouse:
        raise SystemExit(
            f"The {args.name} stream needs --lakehouse for its {', '.join(lookups)}."
        )
    for arg_name, table in lookups.items():
        start = partial(
            start, **{arg_name: _open_existing_store(spark, args.lakehouse).read(table)}
        )
    stream_df = read_file_stream(
        spark, args.inbox, SCHEMAS[schema_name], args.max_bytes
    )
    start(
        stream_df, Store(spark, args.store), options=StreamOptions(args.interval)
    ).awaitTermination()


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    history_df = _open_existing_store(spark, args.store).history()
    if args.table:
        history_df = history_df.where(history_df.table_name == args.table)
    _write_or_show(
        history_df.orderBy("committed_at", "batch_id", "table_name", ascending=False),
        args,
    )


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog = Catalog(_open_existing_store(spark, args.store), args.prefix)
    catalog.create_tables()
    live_dfs = {
        table.name: KeyedTable(catalog.store, table).read() for table in LIVE_VIEWS
    }
    standardized_dfs = {
        table.name: catalog.store.read(table)
        for table in (STANDARDIZED_SALES, SPELLINGS)
    }
    for name, df in (read_marts(catalog.store) | live_dfs | standardized_dfs).items():
        df.createOrReplaceTempView(name)
    try:
        result_df = catalog.sql(args.statement)
    except AnalysisException as error:
        raise SystemExit(f"Not a valid query: {error}") from None
    _write_or_show(result_df, args)


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(discover_jobs()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("store", help="root folder of the lakehouse")
    store.add_argument("--prefix", default="", help="put before the SQL namespaces")

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("source", help="JDBC URL, or the path of a Parquet export")
    source.add_argument("--table", default="transactions", help="table in the database")
    source.add_argument(
        "--split-column", default="txn_id", help="numeric column to read in ranges"
    )
    source.add_argument(
        "--connections", type=int, default=8, help="ranges read at once"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    init = add_command("init", _cmd_init, "create the layer tables", store)
    init.add_argument("--watermark", help="extract only rows dated after this")
    load = add_command(
        "load", _cmd_load, "run extract, bronze, silver and gold", store, source
    )
    load.add_argument(
        "--quarantine", action="store_true", help="keep what cleansing drops"
    )
    load.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="most for one file"
    )
    add_command(
        "backfill",
        _cmd_backfill,
        "land rows that the watermark passed over",
        store,
        source,
    )
    compact = add_command(
        "compact", _cmd_compact, "rewrite bronze batches as few sorted files", store
    )
    compact.add_argument("--batches", type=int, nargs="+", help="only these batch ids")
    rollback = add_command(
        "rollback", _cmd_rollback, "withdraw the later batches from the star", store
    )
    rollback.add_argument("last_good_batch", type=int)
    add_command("marts", _cmd_marts, "bring the marts up to date with silver", store)
    add_command(
        "standardize",
        _cmd_standardize,
        "store silver with typed dates and tidy labels",
        store,
    )
    erase = add_command(
        "erase", _cmd_erase, "erase the details of inactive customers", store, source
    )
    erase.add_argument(
        "since", type=date.fromisoformat, help="customers seen from this day stay"
    )
    stream = add_command(
        "stream", _cmd_stream, "keep a store of its own fed from arriving files", store
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox", help="folder in which Parquet files arrive")
    stream.add_argument(
        "--interval", help='such as "5 minutes"; without it, catch up and stop'
    )
    stream.add_argument("--max-bytes", type=int, help="most input for one micro-batch")
    stream.add_argument(
        "--lakehouse", help="store with the file ledger or the products"
    )
    history = add_command(
        "history", _history, "list the commits, newest first", store, output
    )
    history.add_argument("--table", help="only those of this table")
    sql = add_command(
        "sql", _cmd_sql, "query layers, marts and live views by name", store, output
    )
    sql.add_argument("statement")
    job = add_command("job", _cmd_job, "run one job on a dataset folder", output)
    job.add_argument(
        "name", choices=sorted(discover_jobs()), metavar="name", help="%(choices)s"
    )
    job.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    # Stop PySpark from logging query errors a second time with the full JVM stack trace.
    logging.getLogger("SQLQueryContextLogger").disabled = True
    args.action(SparkSession.getActiveSession() or build_session(), args)
