"""Tests for streaming jobs: crash recovery, restarts, trigger boundaries and state size."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    table,
)
from tickbell.queries import feeds_sql, live_sql
from tickbell.session import overriding
from tickbell.sources import folders
from tickbell.sources.tables import read_table
from tickbell.streaming import mailer, market, monitors
from tickbell.streaming.playback import Playback
from tickbell.streaming.triggers import run_available_now


@pytest.fixture
def crash_once_after(monkeypatch):
    """Inject a one-time failure right after a job publishes a path with the given suffix."""
    original_publish = folders.publish
    crash_suffixes = []

    def publish_then_crash(spark, writer, path, *options):
        written = original_publish(spark, writer, path, *options)
        for suffix in crash_suffixes:
            if path.endswith(suffix):
                crash_suffixes.remove(suffix)
                raise RuntimeError("planned crash")
        return written

    monkeypatch.setattr(folders, "publish", publish_then_crash)
    return crash_suffixes.append


@pytest.fixture(
    params=[{}, LARGE_DATA_SETTINGS], ids=["broadcast joins", "salted joins"]
)
def either_join(spark, request):
    with overriding(spark, request.param):
        yield


def test_quote_board_does_not_double_count_after_crash(
    spark, odd_dir, tmp_path, crash_once_after
):
    job_dir = str(tmp_path)
    playback = Playback(spark, job_dir, cuts=[4])
    ticks_df = playback.table("ticks", read_table(spark, odd_dir, "ticks"))
    for batch_id in playback.waves():
        crash_once_after(f"{batch_id}-changes")
        with pytest.raises(StreamingQueryException, match="planned crash"):
            run_available_now(market.start_quote_board, ticks_df, job_dir)
        run_available_now(market.start_quote_board, ticks_df, job_dir)
    assert_matches_sql(
        market.read_quote_board(spark, job_dir), live_sql.QUOTE_BOARD, odd_dir
    )


def test_line_mailer_deduplicates_across_restarts(spark, tmp_path):
    # The email address and truncated line are synthetic.
    line = "(7,a@example.com,AAA,true,0,2015-01-01T00:00:00.000Z,>,P,1.0E7)"
    rows = [
        (1, "0", line),
        (2, "0", line[:20]),
        (1, "1", line),
        (2, "1", line[:20]),
        (3, "1", line),
    ]
    playback = Playback(spark, str(tmp_path), cuts=[0], arrival="int(folder)")
    lines_df = playback.table("fired", table(spark, "firing_lines", rows))
    playback.run(mailer.start_line_mailer, lines_df, str(tmp_path))
    email = ("a@example.com", "Alert triggered!", "AAA>1.0E7")
    assert_same_rows(
        mailer.read_line_outbox(spark, str(tmp_path)).collect(),
        [(1, *email), (3, *email)],
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_id"
    ) == [(2,)]


def test_line_mailer_raises_on_null_line_id(spark, tmp_path):
    playback = Playback(spark, str(tmp_path), cuts=[])
    lines_df = playback.table(
        "fired", table(spark, "firing_lines", [(None, "0", "a line")])
    )
    with pytest.raises(StreamingQueryException, match="has no line_id"):
        playback.run(mailer.start_line_mailer, lines_df, str(tmp_path))


def test_file_mailer_emails_each_duplicate_line_once_and_archives_files(
    spark, tmp_path, crash_once_after
):
    # The email address and truncated line are synthetic.
    line = "(7,a@example.com,AAA,true,0,2015-01-01T00:00:00.000Z,>,P,100.0)"
    job_args = spark, f"{tmp_path}/fired", f"{tmp_path}/job"

    def run_mailer(**files):
        for name, lines in files.items():
            (tmp_path / "fired" / name).mkdir(parents=True)
            (tmp_path / "fired" / name / "part-0").write_text("\n".join(lines))
            (tmp_path / "fired" / name / "notes.txt").write_text(line)
        run_available_now(
            mailer.start_file_mailer, *job_args, archive=f"{tmp_path}/archive"
        )
        return [
            run_no
            for (run_no,) in collect_sorted_rows(
                mailer.read_file_outbox(spark, job_args[2]), "run_no"
            )
        ]

    assert run_mailer(a=[line, line, line[:20]], b=[line]) == run_mailer() == [1, 1, 1]
    crash_once_after("outbox/trigger=1")
    with pytest.raises(StreamingQueryException, match="planned crash"):
        run_mailer(c=[line])
    assert run_mailer() == [1, 1, 1, 3]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job_args[2]}/quarantine"), "line"
    ) == [(line[:20],)]
    assert [path.name for path in tmp_path.glob("job/quarantine/*")] == ["trigger=0"]
    deadline = time.monotonic() + 10
    while list(tmp_path.glob("fired/[ab]/part-0")) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert {path.parent.name for path in tmp_path.glob("archive/**/part-0")} >= {
        "a",
        "b",
    }


def test_tick_preview_is_independent_of_trigger_boundaries(spark, odd_dir, tmp_path):
    playback = Playback(spark, str(tmp_path), cuts=[0, 1], arrival="pmod(tick_id, 3)")
    ticks_df = playback.table("ticks", read_table(spark, odd_dir, "ticks"))
    playback.run(monitors.start_tick_preview, ticks_df, str(tmp_path))
    preview_df = monitors.read_tick_preview(spark, str(tmp_path))
    assert_matches_sql(preview_df, feeds_sql.TICK_PREVIEW, odd_dir)
