"""Command-line interface: ``python -m logloom <command>``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logloom import streaming
from logloom.jobs import (
    CleanTable,
    DailySummary,
    HostRegistry,
    RetainedLog,
    run_log_analysis,
)
from logloom.operators import IntegrityError, clean_access_log
from logloom.plans import named_queries
from logloom.schemas import NAMED_LINES
from logloom.session import build_session
from logloom.sources import read_log_lines, write_export

STREAM_JOBS = {
    "ingest": streaming.CleanIngest,
    "statuses": streaming.StatusFrequency,
    "hourly": streaming.HourlyNotFound,
    "hosts": streaming.DailyUniqueHosts,
    "leaderboard": streaming.TopNotFoundEndpoints,
    "sessions": streaming.HostSessions,
    "bursts": streaming.NotFoundBursts,
}

MERGED_TABLES = {"summary": DailySummary, "registry": HostRegistry}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logloom").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(args.master, {"spark.log.level": args.spark_log_level})
    try:
        args.run(spark, args)
    except FileExistsError as error:
        raise SystemExit(f"logloom: {error} already exists") from error
    except (AnalysisException, IntegrityError) as error:
        raise SystemExit(f"logloom: {error}") from error


def _run_analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(run_log_analysis(spark, _lines(spark, args), args.output), args)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        "published"
        if CleanTable(spark, args.output).publish(_lines(spark, args))
        else "already published"
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    table = CleanTable(spark, args.output)
    if args.parquet:
        n_loaded = table.load_new_logs(_lines(spark, args))
    else:
        n_loaded = table.load_new_files(args.input, args.name_from)
    print(f"new logs loaded: {n_loaded}")


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    table = MERGED_TABLES[args.table](spark, args.output)
    print(
        "merged"
        if table.merge(clean_access_log(_lines(spark, args)), args.delivery)
        else "already merged"
    )


def _run_retain(spark: SparkSession, args: argparse.Namespace) -> None:
    table = RetainedLog(spark, args.output)
    print(
        "stored"
        if table.add(clean_access_log(_lines(spark, args)), args.delivery)
        else "already stored"
    )


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    table = RetainedLog(spark, args.table)
    if not table.deliveries.version():
        raise SystemExit(f"logloom: {args.table} holds no retained log")
    logging.getLogger("logloom").info("requests expired: %d", table.expire(args.before))
    for row in table.expired_folders().orderBy("folder").toLocalIterator():
        print(row.folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = named_queries()[args.name](spark, args.data)
    if args.output is None:
        _show(result, args)
    elif args.format == "parquet":
        result.write.parquet(args.output)
    else:
        write_export(result, args.output, args.format)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAM_JOBS[args.job](spark, args.output)
    feed = streaming.read_feed(spark, args.inbox, args.files_per_batch)
    if args.every:
        job.start(feed, args.every).awaitTermination()
    else:
        job.catch_up(feed)
        result = job.read()
        _show(result.orderBy(*result.columns), args)


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.parquet:
        return spark.read.schema(NAMED_LINES).parquet(*args.input)
    return read_log_lines(spark, args.input, args.name_from)


def _show(result: DataFrame, args: argparse.Namespace) -> None:
    result.show(args.rows, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logloom", description="Analyse web server access logs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit doesn't set it"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=200,
        help="rows of a result to print (default: %(default)s)",
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=["ERROR", "WARN", "INFO"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    def add_log_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, help_text)
        subparser.add_argument(
            "--input", nargs="+", required=True, help="log files, folders or globs"
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--parquet",
            action="store_true",
            help="the input is a table of log_name and value",
        )
        subparser.add_argument(
            "--name-from",
            choices=["path", "file", "folder"],
            default="path",
            help="what names a log: its file with the folder that holds it (the default), its file, or its folder",
        )
        return subparser

    add_log_command(
        "analyze",
        _run_analyze,
        "audit and clean logs, deliver every standard report and export the lines",
    )
    add_log_command(
        "publish", _run_publish, "make these logs the whole content of a clean table"
    )
    add_log_command(
        "load", _run_load, "add the logs that a clean table doesn't have yet"
    )
    merge = add_log_command(
        "merge", _run_merge, "merge logs into a daily summary or a host registry"
    )
    merge.add_argument("table", choices=MERGED_TABLES)
    merge.add_argument(
        "--delivery",
        required=True,
        help="a name for these logs; a name is merged only once",
    )

    retain = add_log_command(
        "retain", _run_retain, "add logs to a table whose old requests are to expire"
    )
    retain.add_argument(
        "--delivery",
        required=True,
        help="a name for these logs; a name is stored only once",
    )
    expire = add_command(
        "expire",
        _run_expire,
        "fold old requests into a monthly roll-up and print the folders to erase",
    )
    expire.add_argument("--table", required=True, help="the folder that 'retain' wrote")
    expire.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first date that stays",
    )

    add_command("list", None, "list the named queries")
    query = add_command("query", _run_query, "run a named query on a data folder")
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="folder with the standard Parquet tables"
    )
    query.add_argument(
        "--output",
        help="write the whole result to this new folder instead of printing it",
    )
    query.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )

    stream = add_command(
        "stream", _run_stream, "keep a table up to date from arriving feed files"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's Parquet files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's table and checkpoint"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser
