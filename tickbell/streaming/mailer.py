"""Write an email to an outbox table exactly once for each fired alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tickbell.operators import notifications
from tickbell.session import cached
from tickbell.sources.text import watch_lines
from tickbell.streaming import triggers
from tickbell.streaming.triggers import DEFAULT_INTERVAL

_EMAIL_COLUMNS = ["recipient", "subject", "body"]
_EMAIL_SCHEMA = "recipient STRING, subject STRING, body STRING"


def start_mailer(
    firings: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append an email to ``folder/outbox`` for each alert fired by the streaming alert job."""
    emails = notifications.build_emails(firings).select(
        "symbol", "rule_id", "batch_no", "observed", *_EMAIL_COLUMNS
    )
    return triggers.append_to_table(
        emails, f"{folder}/outbox", f"{folder}/checkpoint", interval
    )


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the emails written by :func:`start_mailer`, with their alert details."""
    schema = f"symbol STRING, rule_id BIGINT, batch_no BIGINT, observed DOUBLE, {_EMAIL_SCHEMA}"
    return spark.read.schema(schema).parquet(f"{folder}/outbox")


def start_line_mailer(
    firing_lines: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append an email for each fired-alert row; invalid lines go to ``folder/quarantine``.

    Rows can be redelivered at any time, so every ``line_id`` (only the ID) stays in state
    indefinitely. A null ID fails the query; use :func:`start_file_mailer` for lines without IDs.
    """
    line_id = coalesce("line_id", raise_error("a fired-alert line has no line_id"))
    # Deduplicate per input partition first, so a heavily duplicated line does not cause skew.
    deduplicated = (
        firing_lines.withColumns({"line_id": line_id, "lane": spark_partition_id()})
        .dropDuplicates(["line_id", "lane"])
        .drop("lane")
        .dropDuplicates(["line_id"])
    )
    return _start_email_query(deduplicated, ["line_id"], folder, interval)


def read_line_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the emails written by :func:`start_line_mailer`."""
    return triggers.read_appended(
        spark, f"{folder}/outbox", f"line_id BIGINT, {_EMAIL_SCHEMA}"
    )


def start_file_mailer(
    spark: SparkSession,
    input_folder: str,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    archive: str | None = None,
) -> StreamingQuery:
    """Append an email for each line of new ``part-`` files anywhere under ``input_folder``.

    Each file is processed once, then moved to ``archive`` if set. Lines are not deduplicated. Each
    email records its source ``file`` and ``run_no``, which counts the job's starts on ``folder``.
    """
    run_no = lit(triggers.increment_run_count(spark, f"{folder}/checkpoint")).cast(
        "bigint"
    )
    lines = watch_lines(spark, input_folder, archive=archive, names="part-*")
    lines = lines.select(run_no.alias("run_no"), "file", "line")
    return _start_email_query(lines, ["run_no", "file"], folder, interval)


def read_file_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the emails written by :func:`start_file_mailer`."""
    schema = f"run_no BIGINT, file STRING, {_EMAIL_SCHEMA}"
    return triggers.read_appended(spark, f"{folder}/outbox", schema)


def _start_email_query(
    lines: DataFrame, source_columns: list[str], folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that reads each micro-batch once to write both the outbox and quarantine."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(notifications.build_emails_from_lines(batch_df)) as emails:
            outputs = {
                "quarantine": emails.filter("NOT usable").select(lines.columns),
                "outbox": emails.filter("usable").select(
                    *source_columns, *_EMAIL_COLUMNS
                ),
            }
            for name, df in outputs.items():
                if not triggers.append_idempotent(df, f"{folder}/{name}", batch_id):
                    triggers.force_evaluation(df)

    return triggers.for_each_trigger(
        lines, append_batch, f"{folder}/checkpoint/progress", interval
    )
