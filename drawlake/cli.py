"""The command line: long-running ingestion and monitoring, lake upkeep, and any job by name."""

import inspect
import logging
import posixpath
import typing
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from drawlake.functions.logfields import full_value, short_value
from drawlake.ingest import changes, deliveries, firewall
from drawlake.jobs import Job, find_jobs
from drawlake.lake.backfill import backfill_days
from drawlake.lake.catalog import LakeCatalog, refresh_catalog
from drawlake.lake.inventory import FolderLake
from drawlake.lake.publish import sync, quarantine_uncommitted
from drawlake.session import create_session, session_settings
from drawlake.sinks.partitioned import write_daily_partitions
from drawlake.sources.connectors import ChangeStream, LogTopic
from drawlake.sources.files import read_json_inferred, read_lines, stream_lines
from drawlake.sources.tables import read_table, stream_table
from drawlake.streaming.job import StreamJob
from drawlake.streaming.monitors import start_monitors

MAX_DISPLAY_ROWS = 100

DATA_DIR_HELP = "folder of the input tables, each named <table>.parquet"
KEEP_DELETES_HELP = (
    "fill a delete from its old image, so that it reaches a dated partition"
)


def _require_args(args: Namespace, *names: str) -> None:
    if missing := [name for name in names if not getattr(args, name)]:
        raise SystemExit(
            "drawlake: missing "
            + ", ".join("--" + name.replace("_", "-") for name in missing)
        )


def _output_reports(args: Namespace, **reports: DataFrame) -> None:
    """Save or show whole reports. They have a row per day or column, not per record."""
    for name, report in reports.items():
        if args.save:
            report.write.parquet(posixpath.join(args.save, name))
        else:
            report.show(report.count(), truncate=False)


def _read_change_records(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.stream:
        _require_args(args, "data_dir")
        return stream_table(spark, args.data_dir, "entry_changes", args.files_per_batch)
    _require_args(args, "endpoint", "region")
    return ChangeStream(args.stream, args.endpoint, args.region).read(spark)


def _read_log_records(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.topic:
        _require_args(args, "data_dir")
        return stream_table(spark, args.data_dir, "firewall_log", args.files_per_batch)
    _require_args(
        args,
        "servers",
        "user",
        "password_file",
        "truststore",
        "truststore_password_file",
    )
    return LogTopic(
        name=args.topic,
        servers=args.servers,
        user=args.user,
        password=args.password_file.read_text().rstrip("\n"),
        truststore=args.truststore,
        truststore_password=args.truststore_password_file.read_text().rstrip("\n"),
        records_per_batch=args.records_per_batch,
    ).read(spark)


def ingest_changes(spark: SparkSession, args: Namespace) -> None:
    """Stream change records into launch-entries/ of the staging zone."""
    records = _read_change_records(spark, args)
    locations = args.job_name, args.temp_dir, args.output_dir
    changes.ingest_changes(
        records, *locations, args.interval, args.keep_deletes
    ).awaitTermination()


def ingest_log(spark: SparkSession, args: Namespace) -> None:
    """Stream the firewall's entry lines into a table folder of the staging zone."""
    records = _read_log_records(spark, args)
    if args.from_latest and not args.topic:
        records = firewall.skip_backlog(
            records, read_table(spark, args.data_dir, "firewall_log"), args.checkpoint
        )
    log_format = firewall.LogFormat(
        args.account_header, full_value if args.strict else short_value
    )
    firewall.ingest_log(
        records, args.output, args.checkpoint, args.interval, log_format
    ).awaitTermination()


def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Stream entries that are delivered as files of JSON lines into a date-partitioned folder."""
    lines = stream_lines(spark, args.input, "item_json")
    deliveries.ingest_deliveries(
        lines, args.output, args.checkpoint, args.interval
    ).awaitTermination()


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add the stored change records to an archive of text files."""
    changes.archive_changes(
        read_table(spark, args.data_dir, "entry_changes"), args.archive
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Flatten an archive of change records into a new date-partitioned folder."""
    write_daily_partitions(
        changes.replay_changes(spark, args.archive, args.keep_deletes), args.output
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace a range of days of the published launch_entries table from an archive."""
    report = backfill_days(
        read_lines(spark, args.archive, "data"),
        args.published,
        args.first_day,
        args.last_day,
    )
    _output_reports(args, days=report.filter("backfilled"))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy new and changed files of both tables from the staging zone to the published zone."""
    lake = FolderLake(spark, args.staging, args.published)
    if args.withdraw:
        quarantine_uncommitted(lake, args.published)
    actions = sync(lake, args.published, args.committed_only or args.withdraw)
    actions.groupBy("action").agg({"object_key": "count", "copied_bytes": "sum"}).show()


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Declare both external tables, register new partitions, and show vanished ones and schema drift."""
    vanished, drift = refresh_catalog(LakeCatalog(spark, args.published, args.database))
    _output_reports(args, vanished=vanished, drift=drift)


def load_json(spark: SparkSession, args: Namespace) -> None:
    """Load files of JSON lines without a declared schema; show the inferred one, and save the records if asked."""
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        records = read_json_inferred(spark, *args.paths)
        records.printSchema()
        if args.save:
            records.write.parquet(args.save)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep the live tables and alerts current from both feeds."""
    job = StreamJob(spark, args.work_dir, args.interval)
    start_monitors(
        job, _read_change_records(spark, args), _read_log_records(spark, args)
    )
    job.wait()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one job, and show or save its result."""
    source = args.data_dir
    if not source:
        _require_args(args, "staging", "published")
        source = FolderLake(spark, args.staging, args.published)
    result = args.job(
        spark,
        source,
        **{
            option.name: getattr(args, option.name)
            for option in _get_job_parameters(args.job)
        },
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _add_job_arguments(parser: ArgumentParser, job: Job) -> None:
    """Offer a job's own parameters as options."""
    takes_lake = "source" in inspect.signature(job).parameters
    parser.add_argument("--data-dir", required=not takes_lake, help=DATA_DIR_HELP)
    if takes_lake:
        parser.add_argument(
            "--staging",
            help="with --published: read these zones instead of inventory tables",
        )
        parser.add_argument("--published")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    for option in _get_job_parameters(job):
        kind = next(iter(typing.get_args(option.annotation)), option.annotation)
        parser.add_argument(
            "--" + option.name.replace("_", "-"),
            type={date: date.fromisoformat, datetime: _instant}.get(kind, kind),
            default=option.default,
            help=(
                "default: a new one for this run"
                if option.default is None
                else "default: %(default)s"
            ),
        )
    parser.set_defaults(job=job)


def _add_trigger_arguments(parser: ArgumentParser, interval: str) -> None:
    parser.add_argument(
        "--interval",
        default=interval,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once", dest="interval", action="store_const", help="catch up, then stop"
    )


def _add_feed_arguments(
    parser: ArgumentParser, stream: bool = False, topic: bool = False
) -> None:
    stored = parser.add_argument_group("stored feed")
    stored.add_argument("--data-dir", help=DATA_DIR_HELP)
    stored.add_argument("--files-per-batch", type=int)
    if stream:
        live = parser.add_argument_group("live change stream (Kinesis)")
        for name in ("--stream", "--endpoint", "--region"):
            live.add_argument(name)
    if topic:
        live = parser.add_argument_group("live log topic (Kafka)")
        for name in ("--topic", "--servers", "--user", "--truststore"):
            live.add_argument(name)
        live.add_argument("--password-file", type=Path)
        live.add_argument("--truststore-password-file", type=Path)
        live.add_argument("--records-per-batch", type=int)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each takes its help from the function that it runs."""
    parser = ArgumentParser(prog="drawlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def described(parsers, name: str, function: Callable) -> ArgumentParser:
        text = inspect.getdoc(function)
        return parsers.add_parser(
            name, help=text.splitlines()[0].replace("%", "%%"), description=text
        )

    def command(function: Callable, *required: str) -> ArgumentParser:
        subparser = described(commands, function.__name__.replace("_", "-"), function)
        subparser.set_defaults(command=function)
        for name in required:
            subparser.add_argument(
                name,
                required=True,
                type=date.fromisoformat if name.endswith("-day") else str,
            )
        return subparser

    changes_parser = command(ingest_changes, "--job-name", "--temp-dir", "--output-dir")
    changes_parser.add_argument(
        "--keep-deletes", action="store_true", help=KEEP_DELETES_HELP
    )
    _add_feed_arguments(changes_parser, stream=True)
    _add_trigger_arguments(changes_parser, changes.BATCH_INTERVAL)

    log_parser = command(ingest_log, "--output", "--checkpoint")
    log_parser.add_argument(
        "--from-latest",
        action="store_true",
        help="skip a stored log's backlog on the first run",
    )
    log_parser.add_argument(
        "--account-header", default=firewall.ACCOUNT_HEADER, help="default: %(default)s"
    )
    log_parser.add_argument(
        "--strict",
        action="store_true",
        help="keep brackets inside values, and match whole keys",
    )
    _add_feed_arguments(log_parser, topic=True)
    _add_trigger_arguments(log_parser, firewall.BATCH_INTERVAL)

    _add_trigger_arguments(
        command(ingest_files, "--input", "--output", "--checkpoint"),
        changes.BATCH_INTERVAL,
    )
    command(archive, "--data-dir", "--archive")
    command(replay, "--archive", "--output").add_argument(
        "--keep-deletes", action="store_true", help=KEEP_DELETES_HELP
    )
    backfill_parser = command(
        backfill, "--archive", "--published", "--first-day", "--last-day"
    )
    for reporting in (backfill_parser, command(catalog, "--published", "--database")):
        reporting.add_argument(
            "--save",
            help="write the reports as Parquet into this folder instead of showing them",
        )

    publish_parser = command(publish, "--staging", "--published")
    publish_parser.add_argument(
        "--committed-only", action="store_true", help="leave uncommitted files behind"
    )
    publish_parser.add_argument(
        "--withdraw", action="store_true", help="also set aside those published earlier"
    )

    json_parser = command(load_json)
    json_parser.add_argument("paths", nargs="+", help="files or folders")
    json_parser.add_argument(
        "--save", help="write the records to this new Parquet folder"
    )

    monitor_parser = command(monitor, "--work-dir")
    _add_feed_arguments(monitor_parser, stream=True, topic=True)
    _add_trigger_arguments(monitor_parser, changes.BATCH_INTERVAL)

    jobs = command(run).add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        _add_job_arguments(described(jobs, name, job), job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(spark or create_session(f"drawlake {args.command.__name__}"), args)
