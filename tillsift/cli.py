"""Turn raw retail transaction feeds into checked, segmented tables."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillsift.operators.checks import GateFailure
from tillsift.plans import bronze, gold, incremental, silver
from tillsift.plans.refresh import RefreshPipeline
from tillsift.queries.index import QUERIES
from tillsift.retail.segmentation import TRANSACTION_MODEL
from tillsift.retail.tables import (
    DAILY_LAYOUT,
    MONTHLY_LAYOUT,
    CLEAN,
    FEED_SCHEMA,
    MERGE_LAYOUT,
    RAW,
    SEGMENTS,
)
from tillsift.session import build_session
from tillsift.sources.catalog import create_cataloged_warehouse, register_table
from tillsift.sources.csv import UnsoundCsv
from tillsift.sources.warehouse import ConcurrentPublish, TableNotPublished, Warehouse
from tillsift.streaming.backfill import MAX_BATCH_BYTES
from tillsift.streaming.bronze import store_records, watch_folder
from tillsift.streaming.gold import adapt_centroids, profile_clusters, score_records
from tillsift.streaming.silver import (
    count_rejections,
    keep_current,
    keep_daily_totals,
    route_records,
)

_LAYOUTS = {"day": DAILY_LAYOUT, "month": MONTHLY_LAYOUT, "merging": MERGE_LAYOUT}
_EXPECTED_ERRORS = (
    ConcurrentPublish,
    FileNotFoundError,
    GateFailure,
    TableNotPublished,
    UnsoundCsv,
)


def _with_current_model(job: Callable) -> Callable:
    return lambda warehouse, *rest: job(
        warehouse, TRANSACTION_MODEL.load(warehouse), *rest
    )


# Each streaming job, and the schema of the Parquet files that it follows.
_STREAMS = {
    "records": (store_records, FEED_SCHEMA),
    "routing": (route_records, FEED_SCHEMA),
    "current": (keep_current, FEED_SCHEMA),
    "totals": (keep_daily_totals, FEED_SCHEMA),
    "rejections": (count_rejections, FEED_SCHEMA),
    "scoring": (_with_current_model(score_records), FEED_SCHEMA),
    "profile": (_with_current_model(profile_clusters), CLEAN.schema),
    "centroids": (adapt_centroids, CLEAN.schema),
}


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild every layer, the model and the reports from a full CSV extract."""
    options = {"run_id": args.run_id} if args.run_id else {}
    layout = _LAYOUTS.get(args.layout)
    job = RefreshPipeline(
        warehouse, strict_source=not args.lenient, layout=layout, **options
    )
    job.from_csv(args.csv)


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Replace Bronze by a full CSV extract, and hold it to the source contract."""
    bronze.load_snapshot(warehouse, args.csv)
    bronze.audit_bronze(warehouse)


def cleanse(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the clean and the rejected table from Bronze."""
    silver.build_silver(warehouse, warehouse.read(RAW), _LAYOUTS.get(args.layout))


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a new model version on the clean table."""
    gold.train_model(warehouse, warehouse.read(CLEAN), args.seed)


def score(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild Gold from the clean table and the current model."""
    model = TRANSACTION_MODEL.load(warehouse)
    gold.publish_segments(
        warehouse, warehouse.read(CLEAN), model, _LAYOUTS.get(args.layout)
    )


def audit(warehouse: Warehouse, args: Namespace) -> None:
    """Check a published layer against what it was built from."""
    audits = {
        "bronze": bronze.audit_bronze,
        "silver": silver.audit_silver,
        "gold": gold.audit_gold,
    }
    audits[args.layer](warehouse)


def land(warehouse: Warehouse, args: Namespace) -> None:
    """Append the CSV files that have landed in a folder since the last run."""
    if args.every:
        watch_folder(warehouse, args.folder, args.every).awaitTermination()
    else:
        bronze.append_landing(warehouse, args.folder)


def update(warehouse: Warehouse, args: Namespace) -> None:
    """Carry newly landed CSV files through Bronze and Silver into Gold, without retraining."""
    incremental.refresh_from_landing(warehouse, args.folder)


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge Parquet feed records into the clean table, and into Gold if that is published."""
    feed = warehouse.spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    silver.merge_feed(warehouse, feed)
    if warehouse.exists(SEGMENTS):
        gold.merge_feed_into_gold(warehouse, feed, gold.load_scoring_model(warehouse))


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job, schema = _STREAMS[args.job]
    reader = warehouse.spark.readStream.option("maxBytesPerTrigger", args.batch_bytes)
    rows = reader.schema(schema).parquet(args.folder)
    job(warehouse, rows, args.every).awaitTermination()


def show(warehouse: Warehouse, args: Namespace) -> None:
    """Print the first rows of a published table, or list all the tables."""
    if args.table:
        warehouse.read(warehouse.table(args.table)).show(args.rows, truncate=False)
    else:
        print(
            *(f"{table}: {table.description}" for table in warehouse.tables()), sep="\n"
        )


def register(warehouse: Warehouse, args: Namespace) -> None:
    """Offer every published table to a catalog that has not seen it being published."""
    for table in warehouse.tables():
        register_table(warehouse, table, args.catalog_prefix)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a table into fewer files, and list the folders that it no longer uses."""
    table = warehouse.table(args.table)
    warehouse.compact(table)
    print(*warehouse.unreleased_folders(table), sep="\n")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillsift", description=__doc__)
    parser.add_argument(
        "--catalog-prefix", default="", help="put before the layers' names in SQL"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    arguments = {
        "warehouse": {"help": "the folder that holds the published tables"},
        "csv": {"help": "a CSV file, or a folder or glob of them"},
        "feed": {"help": "the path of the feed records"},
        "folder": {"help": "the folder to read"},
        "job": {"choices": _STREAMS},
        "layer": {"choices": ["bronze", "silver", "gold"]},
        "name": {
            "choices": QUERIES,
            "metavar": "name",
            "help": "one of `tillsift queries`",
        },
        "table": {"help": "as <layer>.<table>"},
        "--table": {"help": "as <layer>.<table>"},
        "--batch-bytes": {
            "type": int,
            "default": MAX_BATCH_BYTES,
            "help": "the most for one batch",
        },
        "--every": {"help": 'keep running at this interval, such as "5 minutes"'},
        "--layout": {
            "choices": _LAYOUTS,
            "help": "partition by the day or month of purchase",
        },
        "--lenient": {
            "action": "store_true",
            "help": "go on if the source contract is broken",
        },
        "--output": {"help": "a new folder to write the whole result to"},
        "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
        "--run-id": {
            "help": "give the same one again to resume a refresh that stopped"
        },
        "--seed": {"type": int, "default": 0, "help": "for the random starts"},
    }

    def add(run: Callable, *names: str) -> None:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in names:
            command.add_argument(name, **arguments[name])

    add(refresh, "warehouse", "csv", "--run-id", "--layout", "--lenient")
    add(load, "warehouse", "csv")
    add(cleanse, "warehouse", "--layout")
    add(train, "warehouse", "--seed")
    add(score, "warehouse", "--layout")
    add(audit, "warehouse", "layer")
    add(land, "warehouse", "folder", "--every")
    add(update, "warehouse", "folder")
    add(merge, "warehouse", "feed")
    add(stream, "warehouse", "job", "folder", "--every", "--batch-bytes")
    add(show, "warehouse", "--table", "--rows")
    add(register, "warehouse")
    add(compact, "warehouse", "table")
    add(query, "name", "folder", "--output", "--rows")
    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data was refused."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsift").setLevel(logging.INFO)
    spark = build_session()
    try:
        if "warehouse" in args:
            args.run(
                create_cataloged_warehouse(spark, args.warehouse, args.catalog_prefix),
                args,
            )
        else:
            args.run(spark, args)
    except _EXPECTED_ERRORS as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0
