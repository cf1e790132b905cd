"""The command line for the jobs that a scheduler or an analyst runs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptrail import jobs
from shoptrail.plans.etl.batch import load_all_files
from shoptrail.plans.etl.cleaning import to_silver
from shoptrail.plans.etl.incremental import load_history, load_new_files
from shoptrail.plans.etl.publishing import (
    control_totals,
    load_and_publish,
    publish_reports,
)
from shoptrail.plans.maintenance.backfill import backfill_day
from shoptrail.plans.maintenance.compaction import TARGET_FILE_BYTES, compact
from shoptrail.plans.maintenance.erasure import erase_users
from shoptrail.plans.maintenance.evolution import add_columns
from shoptrail.plans.maintenance.expiry import RETENTION, expire_bronze
from shoptrail.plans.maintenance.merge import merge_new_events
from shoptrail.plans.quality.files import file_count_reconciliation
from shoptrail.plans.quality.quarantine import (
    blank_kept_lines,
    quarantine,
    read_quarantine,
    repair_lines,
    merge_repaired_events,
)
from shoptrail.plans.quality.verification import compare_partitions
from shoptrail.session import build_session
from shoptrail.sources.added_columns import (
    ADDED_STRUCT,
    AddedColumn,
    read_added_columns,
    with_added_values,
)
from shoptrail.sources.bronze import (
    landing_key,
    read_lines,
    read_lines_with_lineage,
    stream_lines,
)
from shoptrail.sources.catalog import register_views
from shoptrail.sources.erased_users import exclude_erased_users
from shoptrail.sources.json_lines import parse_records
from shoptrail.sources.silver import read_silver, read_time_range
from shoptrail.sources.tables import TABLE_SCHEMAS

_MAX_DISPLAY_ROWS = 100
_TIME_RANGE = {"nargs": 2, "type": datetime.fromisoformat, "metavar": ("START", "END")}

_OPTIONS = {
    "--bronze": {"required": True, "help": "folder of landed JSON-Lines files"},
    "--silver": {"required": True, "help": "folder of the cleaned table"},
    "--gold": {"required": True, "help": "folder for the published reports"},
    "--quarantine": {"required": True, "help": "folder of rejected lines"},
    "--namespace": {"required": True, "help": "prefix of the database names"},
    "--progress": {
        "required": True,
        "help": "folder that records which files are loaded",
    },
    "--home": {
        "required": True,
        "help": "folder for the job's progress, state and result",
    },
    "--receipts": {
        "required": True,
        "help": "Parquet table of object_key and event_count",
    },
    "--users": {
        "required": True,
        "help": "Parquet table with the user_id of each user to erase",
    },
    "--disposal": {
        "required": True,
        "help": "folder for superseded files, for you to empty",
    },
    "--column": {
        "required": True,
        "action": "append",
        "nargs": 3,
        "metavar": ("NAME", "KEY[.KEY]", "TYPE"),
        "help": "a new column, the JSON keys that lead to its value, and its SQL type",
    },
    "--keep-days": {
        "type": int,
        "default": RETENTION.days,
        "help": "how long raw files stay",
    },
    "--force": {
        "action": "store_true",
        "help": "go on even if rows could be lost or doubled",
    },
    "--catalog": {"help": "Parquet table of product_id and category"},
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "event day, as YYYY-MM-DD",
    },
    "--cut-off": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "learn up to here",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "file size to aim at",
    },
    "--every": {
        "help": 'keep running, with a batch at an interval such as "5 minutes"'
    },
    "--between": {**_TIME_RANGE, "help": "only events from START up to END"},
    "--landed": {**_TIME_RANGE, "help": "only files landed from START up to END"},
    "--output": {
        "help": "new folder for the whole result as Parquet; else its start is printed"
    },
    "report": {"choices": [*jobs.EVENT_REPORTS, *jobs.CATALOG_REPORTS]},
    "prediction": {"choices": list(jobs.PREDICTIONS)},
    "audit": {"choices": [*jobs.LINE_AUDITS, *jobs.RECORD_AUDITS]},
    "stream": {"choices": [*jobs.RECORD_STREAMS, *jobs.EVENT_STREAMS]},
    "statement": {"help": "Spark SQL over the views bronze_events and silver_events"},
}


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _read_silver_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.between:
        return read_time_range(spark, args.silver, *args.between)
    return read_silver(spark, args.silver)


def _build_expected_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the expected Silver events from Bronze and, optionally, repaired quarantine lines."""
    lines = with_added_values(
        read_lines(spark, args.bronze), read_added_columns(spark, args.silver)
    )
    events = to_silver(parse_records(lines, [ADDED_STRUCT]), [ADDED_STRUCT])
    if args.quarantine:
        events = merge_repaired_events(
            events, read_quarantine(spark, args.quarantine, "string")
        )
    return exclude_erased_users(events, args.silver)


def _load_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean all landed files into the Silver table."""
    load_all_files(spark, args.bronze, args.silver, args.namespace, args.force)


def _load_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the files that landed since the last run."""
    locations = (args.bronze, args.silver, args.namespace, args.progress)
    load_new_files(spark, *locations, every=args.every, force=args.force)


def _show_load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the record counts of past loads, newest first."""
    _write_or_show(
        load_history(spark, args.progress).orderBy("batch", ascending=False),
        args.output,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the five Gold reports and print their control totals."""
    publish_reports(_read_silver_events(spark, args), args.gold)
    _write_or_show(control_totals(spark, args.gold))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all landed files and publish the five Gold reports."""
    load_and_publish(
        spark, args.bronze, args.silver, args.namespace, args.gold, args.force
    )
    _write_or_show(control_totals(spark, args.gold))


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the hours in which the Silver table differs from the landed files."""
    comparison = compare_partitions(
        _build_expected_events(spark, args), read_silver(spark, args.silver)
    )
    _write_or_show(comparison.filter(comparison["status"] != "equal"), args.output)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one event day from the landed files."""
    backfill_day(
        _build_expected_events(spark, args),
        args.silver,
        args.day,
        args.namespace,
        args.force,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of each hour partition."""
    compact(spark, args.silver, args.target_bytes, args.namespace)


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the raw files that are past their retention out of Bronze."""
    now = datetime.now(timezone.utc)
    expire_bronze(
        spark, args.bronze, args.namespace, now, timedelta(days=args.keep_days)
    )


def _erase_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove users from the Silver table, and keep them out of later loads."""
    erase_users(
        spark.read.parquet(args.users), args.silver, args.disposal, args.namespace
    )


def _add_columns(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the Silver table more columns, which later loads fill."""
    columns = [
        AddedColumn(name, tuple(json_path.split(".")), sql_type)
        for name, json_path, sql_type in args.column
    ]
    add_columns(spark, args.silver, args.namespace, columns)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set aside the lines that the loads reject."""
    lines = read_lines_with_lineage(
        spark, args.bronze, args.landed, shorten=blank_kept_lines
    )
    quarantine(lines, args.quarantine)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the quarantined lines that only had a renamed key into the Silver table."""
    rejected = read_quarantine(spark, args.quarantine, file_id_type="string")
    merge_new_events(repair_lines(rejected), args.silver, args.namespace)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one report from the Silver table."""
    events = _read_silver_events(spark, args)
    if args.report in jobs.CATALOG_REPORTS:
        catalog = spark.read.schema(TABLE_SCHEMAS["product_catalog"]).parquet(
            args.catalog
        )
        _write_or_show(jobs.CATALOG_REPORTS[args.report](events, catalog), args.output)
    else:
        _write_or_show(jobs.EVENT_REPORTS[args.report](events), args.output)


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train one model on the events before a cut-off, and apply it."""
    _write_or_show(
        jobs.PREDICTIONS[args.prediction](
            _read_silver_events(spark, args), args.cut_off
        ),
        args.output,
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one audit of the landed files."""
    lines = read_lines_with_lineage(spark, args.bronze, args.landed)
    if args.audit in jobs.LINE_AUDITS:
        _write_or_show(jobs.LINE_AUDITS[args.audit](lines), args.output)
    else:
        _write_or_show(
            jobs.RECORD_AUDITS[args.audit](parse_records(lines, ["landed_at"])),
            args.output,
        )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the producer's receipts with the landed files."""
    receipts = spark.read.schema("object_key string, event_count bigint").parquet(
        args.receipts
    )
    receipts = receipts.withColumn("file_id", landing_key("object_key"))
    lines = read_lines_with_lineage(spark, args.bronze)
    _write_or_show(file_count_reconciliation(receipts, lines), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored result of one streaming job up to date with the landed files."""
    records = parse_records(stream_lines(spark, args.bronze))
    if args.stream in jobs.RECORD_STREAMS:
        job = jobs.RECORD_STREAMS[args.stream](spark, args.home)
        stream_df = records
    else:
        job = jobs.EVENT_STREAMS[args.stream](spark, args.home)
        stream_df = to_silver(records)
    job.start(stream_df, args.every).awaitTermination()
    _write_or_show(job.result(), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the raw and the cleaned data."""
    register_views(spark, args.namespace, args.bronze, args.silver)
    _write_or_show(spark.sql(args.statement), args.output)


_TABLE_OPTIONS = ("--bronze", "--silver", "--namespace")
_REPROCESS_OPTIONS = ("--bronze", "--silver", "[--quarantine]")
# An option in brackets is not required for that command.
_COMMANDS = {
    "load-all": (_load_all, (*_TABLE_OPTIONS, "--force")),
    "load-new": (
        _load_incremental,
        (*_TABLE_OPTIONS, "--progress", "--every", "--force"),
    ),
    "load-history": (_show_load_history, ("--progress", "--output")),
    "publish": (_publish, ("--silver", "--gold", "--between")),
    "rebuild": (_rebuild, (*_TABLE_OPTIONS, "--gold", "--force")),
    "verify": (_verify, (*_REPROCESS_OPTIONS, "--output")),
    "backfill": (_backfill, (*_REPROCESS_OPTIONS, "[--namespace]", "--day", "--force")),
    "compact": (_compact, ("--silver", "[--namespace]", "--target-bytes")),
    "expire": (_expire, ("--bronze", "--namespace", "--keep-days")),
    "erase": (_erase_users, ("--silver", "[--namespace]", "--users", "--disposal")),
    "add-columns": (_add_columns, ("--silver", "--namespace", "--column")),
    "quarantine": (_quarantine, ("--bronze", "--quarantine", "--landed")),
    "repair": (_repair, ("--quarantine", "--silver", "[--namespace]")),
    "report": (_report, ("report", "--silver", "--catalog", "--between", "--output")),
    "predict": (
        _predict,
        ("prediction", "--silver", "--cut-off", "--between", "--output"),
    ),
    "audit": (_audit, ("audit", "--bronze", "--landed", "--output")),
    "reconcile": (_reconcile, ("--bronze", "--receipts", "--output")),
    "stream": (_stream, ("stream", "--bronze", "--home", "--every", "--output")),
    "sql": (_sql, ("statement", *_TABLE_OPTIONS, "--output")),
}


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            flag = option.strip("[]")
            overrides = {"required": False} if flag != option else {}
            subparser.add_argument(flag, **_OPTIONS[flag] | overrides)
    args = parser.parse_args(argv)
    if (
        args.command == "report"
        and args.report in jobs.CATALOG_REPORTS
        and not args.catalog
    ):
        parser.error(f"{args.report} needs --catalog")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    args.job(build_session(f"shoptrail {args.command}"), args)
