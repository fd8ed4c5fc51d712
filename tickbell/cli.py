"""Market-data alerting on Spark. Each command runs one job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickbell.operators import requests
from tickbell.operators.feeds import accepted_ticks, parse_lines
from tickbell.operators.ticks import TICKS_PER_FILE
from tickbell.operators.upsample import DEFAULT_SEED
from tickbell.plans import feeds, history, replay
from tickbell.queries.catalog import named_queries
from tickbell.session import build_session
from tickbell.sources.quote_service import url_fetcher
from tickbell.sources.tables import SCHEMAS
from tickbell.sources.text import read_lines
from tickbell.streaming import alerts, mailer
from tickbell.streaming.triggers import DEFAULT_INTERVAL

Args = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command, on the active session if there is one."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_symbol_master(spark: SparkSession, args: Args) -> None:
    """Merge exchange listing files into the symbol master."""
    history.build_symbol_master(
        read_lines(spark, *args.listings), args.out, args.header
    )


def _backfill(spark: SparkSession, args: Args) -> None:
    """Fetch and store the daily bars of every symbol in the master."""
    windows = (
        requests.half_years(args.years, overlap=False) or requests.STANDARD_WINDOWS
    )
    plan = requests.plan_backfill(
        history.read_symbol_master(spark, args.master), windows
    )
    history.backfill(plan, url_fetcher(args.url), args.out, args.connections)


def _refetch(spark: SparkSession, args: Args) -> None:
    """Retry the requests still pending from earlier backfills, ingests and refetches."""
    plan = history.get_pending_requests(spark, args.earlier)
    history.backfill(plan, url_fetcher(args.url), args.out, args.connections)


def _ingest(spark: SparkSession, args: Args) -> None:
    """Ingest daily bars from a Parquet table of recorded responses."""
    responses = spark.read.schema(SCHEMAS["quote_responses"]).parquet(args.responses)
    history.ingest_responses(responses, args.out)


def _snapshot(spark: SparkSession, args: Args) -> None:
    """Publish each symbol's opening tick, derived from its latest bar line."""
    feeds.snapshot_opening_ticks(read_lines(spark, args.bars), args.out, args.set_aside)


def _upsample(spark: SparkSession, args: Args) -> None:
    """Expand the latest bar lines into ordered intraday tick lines."""
    feeds.write_upsampled_ticks(
        read_lines(spark, args.bars), args.total, args.out, args.seed
    )


def _publish_ticks(spark: SparkSession, args: Args) -> None:
    """Split the valid tick lines into files and publish them to the watched tick folder."""
    lines = read_lines(spark, args.ticks).selectExpr(
        "*", "'ticks' AS feed", "0L AS batch_no"
    )
    feeds.publish_tick_files(
        accepted_ticks(parse_lines(lines)), args.out, args.file_size
    )


def _submit_rules(spark: SparkSession, args: Args) -> None:
    """Assign rule IDs to lines of email,symbol,delay_ms,op,field,threshold and publish them."""
    feeds.take_in_rules(_read_submissions(spark, args.file, "rule"), args.out, args.ids)


def _submit_portfolios(spark: SparkSession, args: Args) -> None:
    """Encode lines of name,symbol,shares,... and publish them."""
    feeds.take_in_portfolios(_read_submissions(spark, args.file, "portfolio"), args.out)


def _run_alerts(spark: SparkSession, args: Args) -> None:
    """Watch the tick, rule and portfolio folders and write alerts."""
    folders = args.ticks, args.rules, args.portfolios, args.out
    options = args.interval, args.pick, args.hold_off, args.recorded, args.archive
    alerts.start_feed_alerts(spark, *folders, *options).awaitTermination()


def _run_mailer(spark: SparkSession, args: Args) -> None:
    """Convert the alert job's firings to emails and write them to an outbox table."""
    firings = alerts.watch_firings(spark, args.alerts)
    mailer.start_mailer(firings, args.out, args.interval).awaitTermination()


def _mail_files(spark: SparkSession, args: Args) -> None:
    """Watch a folder of fired-alert text files and write one email per line to an outbox table."""
    options = args.fired, args.out, args.interval, args.archive
    mailer.start_file_mailer(spark, *options).awaitTermination()


def _export_alerts(spark: SparkSession, args: Args) -> None:
    """Write every alert of a stored session as fired-alert text files."""
    start = args.start if args.start.tzinfo else args.start.replace(tzinfo=timezone.utc)
    session = replay.read_session(spark, args.data_dir)
    replay.write_fired_lines(session, args.out, round(1000 * start.timestamp()))


def _replay(spark: SparkSession, args: Args) -> None:
    """Write every alert of a stored session."""
    session = replay.read_session(spark, args.data_dir, pick=args.pick)
    replay.write_firings(session, args.out, args.hold_off)


def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a named query over a folder of stored tables; show its first rows, or store them all."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _read_submissions(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return read_lines(spark, path).selectExpr(
        "line_id AS submission_id", "now() AS submitted_at", f"'{kind}' AS kind", "line"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tickbell", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, run: Callable, *inputs: str, out: str
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(run)
        sub = commands.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(run=run)
        for input_name in inputs:
            sub.add_argument(input_name)
        sub.add_argument(
            "--out", required=run is not _run_query, metavar="FOLDER", help=out
        )
        return sub

    new_folder_help = "a folder that does not exist yet"
    master = add_command("symbol-master", _build_symbol_master, out=new_folder_help)
    master.add_argument("listings", nargs="+")
    master.add_argument(
        "--header",
        action="append",
        default=[],
        help="skip the lines with this first field",
    )

    backfill = add_command("backfill", _backfill, "master", out=new_folder_help)
    backfill.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=[],
        help="default: 2005 to 2014 and half of 2016",
    )
    refetch = add_command("refetch", _refetch, out=new_folder_help)
    refetch.add_argument("earlier", nargs="+", help="the output folders of those runs")
    for sub in (backfill, refetch):
        sub.add_argument(
            "--url", required=True, help="the service's URL, with {request} in it"
        )
        sub.add_argument("--connections", type=int, help="most calls at a time")
    add_command("ingest", _ingest, "responses", out=new_folder_help)

    snapshot = add_command("snapshot", _snapshot, "bars", out="the watched tick folder")
    snapshot.add_argument(
        "--set-aside", required=True, help="a new folder for unusable lines"
    )
    upsample = add_command("upsample", _upsample, "bars", out=new_folder_help)
    upsample.add_argument(
        "--total", type=int, required=True, help="least number of ticks"
    )
    upsample.add_argument("--seed", type=int, default=DEFAULT_SEED)
    publish = add_command(
        "publish-ticks", _publish_ticks, "ticks", out="the watched tick folder"
    )
    publish.add_argument("--file-size", type=int, default=TICKS_PER_FILE)
    rules = add_command(
        "submit-rules", _submit_rules, "file", out="the watched rule folder"
    )
    rules.add_argument(
        "--ids", required=True, help="the folder that keeps the next free rule id"
    )
    add_command(
        "submit-portfolios",
        _submit_portfolios,
        "file",
        out="the watched portfolio folder",
    )

    job_folder_help = "the job's folder; a second start on it resumes"
    live = add_command(
        "alerts", _run_alerts, "ticks", "rules", "portfolios", out=job_folder_help
    )
    live.add_argument(
        "--recorded", action="store_true", help="lines carry their batch and id"
    )
    mail_files = add_command("mail-files", _mail_files, "fired", out=job_folder_help)
    for sub in (live, mail_files):
        sub.add_argument(
            "--archive", metavar="FOLDER", help="move consumed files there"
        )
    for sub in (
        live,
        mail_files,
        add_command("mailer", _run_mailer, "alerts", out=job_folder_help),
    ):
        sub.add_argument("--interval", default=DEFAULT_INTERVAL)
        sub.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            help="handle what has arrived and stop",
        )
    for sub in (live, add_command("replay", _replay, "data_dir", out=new_folder_help)):
        sub.add_argument("--pick", choices=["earliest", "latest"], default="earliest")
        sub.add_argument(
            "--hold-off", action="store_true", help="honour each rule's delay"
        )

    export = add_command(
        "export-alerts", _export_alerts, "data_dir", out=new_folder_help
    )
    export.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="when the session began (UTC)",
    )
    query = add_command("query", _run_query, out=new_folder_help)
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    return parser
