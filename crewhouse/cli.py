"""Command-line interface with one subcommand per job, for use with any scheduler. Failed commands are safe to retry."""

import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewhouse.errors import NotReady
from crewhouse.operators.lexicon import Lexicon, build_word_table
from crewhouse.operators.strikes import Cooldown
from crewhouse.plans import chat, intake, leave, notices, pay, staff
from crewhouse.queries.catalog import QUERIES
from crewhouse.session import build_session
from crewhouse.sources.extracts import stream_files
from crewhouse.sources.feeds import LEAVE, TIMEFRAME
from crewhouse.sources.landing import Landing
from crewhouse.sources.topic import read_folder, stream_folder, stream_topic
from crewhouse.sources.word_files import read_word_files
from crewhouse.streaming import chat_metrics, feeds, strikes
from crewhouse.streaming.monitor import archive_topic, monitor_messages
from crewhouse.streaming.reader import CATCH_UP, LIVE, Reader
from crewhouse.warehouse import JdbcDatabase, Warehouse, layout, tables

LAYOUTS = {"coarse": layout.COARSE, "fine": layout.FINE}
CHAT_METRICS = {
    "counts": chat_metrics.count_flagged,
    "flag-rate": chat_metrics.watch_flag_rate,
    "replies": chat_metrics.detect_flagged_replies,
    "conversations": chat_metrics.track_conversations,
}
# Read credentials from environment variables to keep them out of the process list.
CREDENTIALS = {"user": "CREWHOUSE_JDBC_USER", "password": "CREWHOUSE_JDBC_PASSWORD"}

_OPTIONS = {
    "--master": {"help": "where Spark runs, unless spark-submit decides"},
    "--warehouse": {"required": True, "help": "the folder of the tables"},
    "--database": {"default": "workforce", "help": "their database in Spark's catalog"},
    "--site": {"type": int, "default": 0, "help": "the site id for run records"},
    "--layout": {
        "choices": LAYOUTS,
        "default": "coarse",
        "help": "how finely a new warehouse divides its tables",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
        "help": "the first run date",
    },
    "--source": {
        "required": True,
        "help": "the folder in which the rows arrive as Parquet files",
    },
    "--landing": {"required": True, "help": "the folder in which CSV files arrive"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--jdbc-url": {
        "help": "a relational database that gets copies of the pay tables and the strike queue"
    },
    "--outbox": {"required": True, "help": "the folder for notices"},
    "--cooldown": {
        "type": Cooldown,
        "choices": list(Cooldown),
        "default": Cooldown.MONTHLY,
    },
    "--topic": {
        "required": True,
        "help": "a Kafka topic or, without --kafka, a folder of its records in Parquet",
    },
    "--kafka": {"metavar": "SERVERS", "help": "Kafka's bootstrap servers"},
    "--skip-lost": {
        "action": "store_true",
        "help": "go on if Kafka has deleted records that were not read yet",
    },
    "--vocab": {"required": True, "help": "the file of known words"},
    "--marked": {"required": True, "help": "the file of reserved words"},
    "--live": {
        "action": "store_true",
        "help": "keep running instead of stopping once caught up",
    },
    "--with-pay": {
        "action": "store_true",
        "help": "apply strikes and cooldown to pay instead of queueing them",
    },
    "--partitions": {
        "nargs": "+",
        "metavar": "FOLDER",
        "help": "only these, such as period=2024-09-01",
    },
    "--data": {"required": True, "help": "the folder of Parquet extracts"},
    "--output": {
        "help": "a new folder for the whole result in Parquet; without it the first rows are shown"
    },
    "jdbc_url": {"help": "the address of the relational database"},
    "metric": {"choices": CHAT_METRICS},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "table": {
        "choices": tables.BY_NAME,
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
}
_WAREHOUSE = ("--warehouse", "--database", "--site", "--layout")
_TOPIC = ("--topic", "--kafka", "--skip-lost", "--live")

type Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with EX_TEMPFAIL (retry later) if an upstream job has not finished."""
    parser = ArgumentParser(prog="crewhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in (*options, "--master"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.run(build_session(args.master), args)
    except NotReady as exc:
        print(f"not ready: {exc}", file=sys.stderr)
        sys.exit(os.EX_TEMPFAIL)


def _register_command(*options: str) -> Callable[[Command], Command]:
    def decorator(func: Command) -> Command:
        _COMMANDS[func] = options
        return func

    return decorator


@_register_command(*_WAREHOUSE, "--run-date", "--landing", "--multiline", "--jdbc-url")
def staff_day(spark: SparkSession, args: Namespace) -> None:
    """Load employees and time frames, publish salary updates and report headcount."""
    landing = Landing(spark, args.landing, args.multiline)
    staff.run_staff_day(
        _create_warehouse(spark, args), landing, args.run_date, _get_jdbc_database(args)
    )


@_register_command(*_WAREHOUSE, "--run-date", "--landing", "--multiline")
def leave_day(spark: SparkSession, args: Namespace) -> None:
    """Load quotas, holidays and leave, and rebuild the leave reports that are due."""
    leave.run_leave_day(
        _create_warehouse(spark, args),
        Landing(spark, args.landing, args.multiline),
        args.run_date,
    )


@_register_command(*_WAREHOUSE, "--run-date")
def leave_flags(spark: SparkSession, args: Namespace) -> None:
    """Compare each employee's upcoming leave with the working days remaining in the year."""
    leave.report_upcoming_leave_flags(_create_warehouse(spark, args), args.run_date)


@_register_command(*_WAREHOUSE, "--since", "--run-date", "--landing", "--multiline")
def backfill_leave(spark: SparkSession, args: Namespace) -> None:
    """Backfill the upcoming-leave report, using only the files available as of each run date."""
    warehouse = _create_warehouse(spark, args)
    landing = Landing(spark, args.landing, args.multiline)
    leave_df = landing.read(LEAVE, landing.files(LEAVE, args.run_date))
    leave.backfill_upcoming_leave(
        warehouse, leave_df, warehouse.read(tables.HOLIDAY), args.since, args.run_date
    )


@_register_command(*_WAREHOUSE, "--run-date", "--outbox")
def quota_notices(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly notices about employees who exceed the quota limit."""
    notices.write_monthly_notices(
        _create_warehouse(spark, args), args.outbox, args.run_date
    )


@_register_command(
    *_WAREHOUSE,
    *_TOPIC,
    "--vocab",
    "--marked",
    "--with-pay",
    "--cooldown",
    "--jdbc-url",
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Flag chat messages, store the message history and issue strikes for flagged messages."""
    monitor_args = (
        _create_warehouse(spark, args),
        _read_topic_stream(spark, args),
        _load_lexicon(spark, args),
        _reader(args),
    )
    if args.with_pay:
        strikes.run_chat_monitor(
            *monitor_args,
            cooldown=args.cooldown,
            database=_get_jdbc_database(args),
            keep_stored_counts=True,
        )
    else:
        monitor_messages(*monitor_args, _get_jdbc_database(args))


@_register_command("metric", *_WAREHOUSE, *_TOPIC, "--vocab", "--marked")
def track_chat(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming chat metric: flagged counts, flag rate, flagged-reply alerts or conversations."""
    CHAT_METRICS[args.metric](
        _create_warehouse(spark, args),
        _read_topic_stream(spark, args),
        _load_lexicon(spark, args),
        _reader(args),
    )


@_register_command(*_WAREHOUSE, *_TOPIC)
def land_topic(spark: SparkSession, args: Namespace) -> None:
    """Archive each raw topic record exactly once."""
    archive_topic(
        _create_warehouse(spark, args), _read_topic_stream(spark, args), _reader(args)
    )


@_register_command(*_WAREHOUSE, "--source", "--live", "--cooldown")
def track_strikes(spark: SparkSession, args: Namespace) -> None:
    """Update each sender's active strikes from a strike queue, without changing pay."""
    queue_df = stream_files(spark, args.source, "strike_queue")
    strikes.track_strikes(
        _create_warehouse(spark, args), queue_df, _reader(args), cooldown=args.cooldown
    )


@_register_command(*_WAREHOUSE, "--landing", "--multiline", "--live")
def track_positions(spark: SparkSession, args: Namespace) -> None:
    """Update each employee's designation, salary and status as time frames arrive."""
    timeframes_df = Landing(spark, args.landing, args.multiline).stream(TIMEFRAME)
    feeds.track_positions(_create_warehouse(spark, args), timeframes_df, _reader(args))


@_register_command(*_WAREHOUSE, "--landing", "--multiline", "--live")
def track_leave(spark: SparkSession, args: Namespace) -> None:
    """Update monthly leave totals as applications and cancellations arrive."""
    warehouse = _create_warehouse(spark, args)
    leave_df = Landing(spark, args.landing, args.multiline).stream(LEAVE)
    feeds.track_leave_totals(
        warehouse, leave_df, warehouse.read(tables.HOLIDAY), _reader(args)
    )


@_register_command(*_WAREHOUSE, "--topic", "--vocab", "--marked")
def store_history(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of chat records into the history used for lookups by employee."""
    chat.store_chat_history(
        _create_warehouse(spark, args),
        read_folder(spark, args.topic),
        _load_lexicon(spark, args),
    )


@_register_command(*_WAREHOUSE, "--live", "--jdbc-url")
def consume_strikes(spark: SparkSession, args: Namespace) -> None:
    """Apply the newly queued strikes to the pay table."""
    strikes.consume_queue(
        _create_warehouse(spark, args), _reader(args), _get_jdbc_database(args)
    )


@_register_command(*_WAREHOUSE, "--run-date", "--jdbc-url")
def sweep_strikes(spark: SparkSession, args: Namespace) -> None:
    """Expire consumed strikes once they are 30 days old."""
    warehouse = _create_warehouse(spark, args)
    pay.sweep_strikes(warehouse, args.run_date)
    pay.copy_pay(warehouse, _get_jdbc_database(args))


@_register_command(*_WAREHOUSE, "--run-date", "--cooldown", "--jdbc-url")
def recount_strikes(spark: SparkSession, args: Namespace) -> None:
    """Recompute all counts and deductions from the full queue under a cooldown policy. Use instead of sweep-strikes."""
    warehouse = _create_warehouse(spark, args)
    pay.recount_strikes(
        warehouse, warehouse.read(tables.STRIKE_QUEUE), args.run_date, args.cooldown
    )
    pay.copy_pay(warehouse, _get_jdbc_database(args))


@_register_command(*_WAREHOUSE, "--run-date", "--jdbc-url")
def reconcile_salaries(spark: SparkSession, args: Namespace) -> None:
    """Take the morning snapshot and merge the day's salary updates into the pay table."""
    warehouse = _create_warehouse(spark, args)
    strikes.reconcile_with_queue(warehouse, args.run_date)
    pay.copy_pay(warehouse, _get_jdbc_database(args))


@_register_command(*_WAREHOUSE, "--landing", "--live")
def check_files(spark: SparkSession, args: Namespace) -> None:
    """Validate new landing files line by line, storing valid rows and quarantining the rest."""
    feeds.validate_new_files(
        _create_warehouse(spark, args), Landing(spark, args.landing), _reader(args)
    )


@_register_command(*_WAREHOUSE, "--landing")
def archive_files(spark: SparkSession, args: Namespace) -> None:
    """Copy ingested landing files to the archive."""
    intake.archive_landing(_create_warehouse(spark, args), Landing(spark, args.landing))


@_register_command("jdbc_url", *_WAREHOUSE)
def import_pay(spark: SparkSession, args: Namespace) -> None:
    """Import the pay table, including strike counts, from a relational database."""
    pay.import_pay(
        _create_warehouse(spark, args),
        _get_jdbc_database(args).read(spark, tables.PAY.name, "emp_id"),
    )


@_register_command("table", "jdbc_url", *_WAREHOUSE)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a table to a relational database, overwriting the existing copy."""
    _get_jdbc_database(args).replace(
        args.table, _create_warehouse(spark, args).read(tables.BY_NAME[args.table])
    )


@_register_command("table", "--partitions", *_WAREHOUSE)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files or change log. The table must have no concurrent writers."""
    spec = tables.BY_NAME[args.table]
    partition_args = [args.partitions] if spec.partition_by else []
    _create_warehouse(spark, args).table(spec).compact(*partition_args)


@_register_command("query", "--data", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over Parquet extracts."""
    result_df = QUERIES[args.query](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.database, args.site, LAYOUTS[args.layout]
    )


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return stream_topic(spark, args.kafka, args.topic, skip_lost=args.skip_lost)
    return stream_folder(spark, args.topic)


def _reader(args: Namespace) -> Reader:
    return LIVE if args.live else CATCH_UP


def _load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return Lexicon(build_word_table(read_word_files(spark, args.vocab, args.marked)))


def _get_jdbc_database(args: Namespace) -> JdbcDatabase | None:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIALS.items()
        if env_var in os.environ
    }
    return JdbcDatabase(args.jdbc_url, credentials) if args.jdbc_url else None
