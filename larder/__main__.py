"""Command-line interface. See ``python -m larder --help``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from larder.plans import corrections
from larder.plans.lakehouse import Lakehouse
from larder.plans.run import row_counts, run
from larder.registry import QUERIES
from larder.session import create_cluster_session, create_local_session
from larder.sources.landing import LandingFolder, LoadMetadata
from larder.streaming.loads import start_watch


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    spark = (
        create_local_session(options.cores)
        if options.cores
        else create_cluster_session()
    )
    options.action(spark, options)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _build_lakehouse(spark, options)
    landing = LandingFolder(spark, options.landing)
    load_metadata = LoadMetadata(options.load_date, options.batch_id)
    run(
        lakehouse, landing, load_metadata, options.incremental, options.keep_new_columns
    )
    row_counts(lakehouse).show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = _build_lakehouse(spark, options)
    landing = LandingFolder(spark, options.landing)
    stream = start_watch(
        lakehouse, landing, options.state, options.every, options.keep_new_columns
    )
    stream.awaitTermination()


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    repairs = spark.read.parquet(options.repairs)
    changes = corrections.release_repaired(_build_lakehouse(spark, options), repairs)
    changes.groupBy("change_type").count().show()


def _run_withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    changes = corrections.withdraw_delivery(
        _build_lakehouse(spark, options), options.batch_id
    )
    changes.groupBy("change_type").count().show()


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    users = spark.read.parquet(options.users)
    for folder in corrections.erase_users(_build_lakehouse(spark, options), users):
        print(f"still to be deleted or rebuilt: {folder}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        spark, options.bronze, options.silver, options.gold, options.format
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="A lakehouse for grocery orders."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores, not on a cluster"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    layer_parser = argparse.ArgumentParser(add_help=False)
    for layer in ("bronze", "silver", "gold"):
        layer_parser.add_argument(
            f"--{layer}", required=True, help=f"the root of the {layer} tables"
        )
    layer_parser.add_argument("--format", default="parquet", choices=("parquet", "orc"))

    load_parser = argparse.ArgumentParser(add_help=False, parents=[layer_parser])
    load_parser.add_argument(
        "--landing", required=True, help="the folder that CSV files arrive in"
    )
    load_parser.add_argument(
        "--keep-new-columns", action="store_true", help="pass them on to silver"
    )

    batch = commands.add_parser(
        "run", parents=[load_parser], help="take new files through to gold"
    )
    batch.add_argument(
        "--load-date", type=date.fromisoformat, help="the date for all new rows"
    )
    batch.add_argument("--batch-id", type=int, help="the delivery for all new rows")
    batch.add_argument(
        "--incremental", action="store_true", help="write only what changes"
    )
    batch.set_defaults(action=_run_pipeline)

    watch = commands.add_parser(
        "watch", parents=[load_parser], help="stream new files through to gold"
    )
    watch.add_argument(
        "--state", required=True, help="the folder for the stream's checkpoint"
    )
    watch.add_argument(
        "--every", help="keep polling at this interval, such as '30 seconds'"
    )
    watch.set_defaults(action=_run_stream)

    repair = commands.add_parser(
        "repair", parents=[layer_parser], help="release repaired products"
    )
    repair.add_argument("--repairs", required=True, help="a Parquet table of repairs")
    repair.set_defaults(action=_run_repair)

    withdraw = commands.add_parser(
        "withdraw", parents=[layer_parser], help="take a delivery back"
    )
    withdraw.add_argument("--batch-id", type=int, required=True, help="the delivery")
    withdraw.set_defaults(action=_run_withdraw)

    erase = commands.add_parser(
        "erase", parents=[layer_parser], help="remove users from every layer"
    )
    erase.add_argument(
        "--users", required=True, help="a Parquet table with a column user_id"
    )
    erase.set_defaults(action=_run_erase)

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="the data folder")
    query.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    query.set_defaults(action=_run_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser


if __name__ == "__main__":
    main()
