"""Replay stored tables into watched folders, to run the streaming jobs over a past session."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tickbell.operators.feeds import FEEDS
from tickbell.operators.skew import shuffle_partitions
from tickbell.session import overriding
from tickbell.sources import folders
from tickbell.sources.text import recorded_line
from tickbell.streaming.triggers import READ_SETTINGS, run_available_now, watch_table

_ROWS_PER_PARTITION = 250_000


class Playback:
    """Replay rows in *waves*: consecutive ranges of ``arrival``, split at ``cuts``.

    Rows with equal ``arrival`` (by default the same batch) always share a wave. Inputs are staged
    as they are added, and a wave is published by renaming its folders. ``settings`` overrides the
    Spark configuration for the jobs that :meth:`run` starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        cuts: Sequence[int],
        arrival: str = "batch_no",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._n_waves = len(cuts) + 1
        self._wave = sum(
            ((expr(arrival) > cutoff).cast("int") for cutoff in cuts), lit(0)
        )
        self._settings = {**READ_SETTINGS, **(settings or {})}
        self._inputs: list[str] = []

    @classmethod
    def spanning(
        cls, df: DataFrame, base_dir: str, arrival: str = "batch_no", n_waves: int = 3
    ) -> Playback:
        """Create a playback that splits the range of ``arrival`` in ``df`` into equal-width waves.

        Spark never coalesces streaming state partitions, so shuffle partitions are capped at the
        number the row count needs or the number of cores, whichever is larger.
        """
        spark = df.sparkSession
        lower, upper, count = df.selectExpr(
            f"min({arrival})", f"max({arrival})", "count(*)"
        ).first()
        cuts = {
            lower + (upper - lower) * i // n_waves for i in range(1, n_waves) if count
        }
        max_partitions = max(
            count // _ROWS_PER_PARTITION, spark.sparkContext.defaultParallelism
        )
        settings = {
            "spark.sql.shuffle.partitions": str(
                min(max_partitions, shuffle_partitions(df))
            )
        }
        return cls(spark, base_dir, sorted(cuts), arrival, settings)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a table and return a streaming DataFrame that reads its published waves."""
        self._stage(df, name, "parquet")
        self._inputs.append(name)
        return watch_table(self._spark, self._watched(name), df.schema.toDDL())

    def text_feeds(self, feed_lines: DataFrame) -> list[str]:
        """Stage recorded lines and return the watched tick, rule and portfolio folders."""
        lines_df = feed_lines.filter(col("feed").isin(*FEEDS)).withColumn(
            "line", recorded_line()
        )
        self._stage(
            lines_df, "feeds", "text", columns=["feed", "line"], folders_by=["feed"]
        )
        names = [f"feeds/feed={feed}" for feed in FEEDS]
        self._inputs.extend(names)
        return [self._watched(name) for name in names]

    def waves(self) -> Iterator[int]:
        """Publish one wave of all inputs per iteration and yield its number."""
        for wave in range(self._n_waves):
            for name in self._inputs:
                self._deliver(name, wave)
            yield wave

    def run(self, start: Callable, *args, **options) -> None:
        """Publish the waves in order, running a ``start_*`` job to completion after each."""
        with overriding(self._spark, self._settings):
            for _ in self.waves():
                run_available_now(start, *args, **options)

    def _stage(
        self,
        df: DataFrame,
        name: str,
        file_format: str,
        columns: Sequence[str] = ("*",),
        folders_by: Sequence[str] = (),
    ) -> None:
        writer = df.select(*columns, self._wave.alias("wave")).write.format(file_format)
        writer.partitionBy(*folders_by, "wave").save(f"{self._folder}/staged/{name}")

    def _deliver(self, name: str, wave: int) -> None:
        staged_path = f"{self._folder}/staged/{name}/wave={wave}"
        if folders.exists(self._spark, staged_path):
            folders.move(self._spark, staged_path, f"{self._watched(name)}/wave-{wave}")

    def _watched(self, name: str) -> str:
        return f"{self._folder}/watched/{name}"


def trickle_feeds(
    feed_lines: DataFrame, staging_dir: str, watch_dir: str, pause_s: float
) -> None:
    """Publish each feed batch as a text file under ``watch_dir/<feed>``, ``pause_s`` apart."""
    spark = feed_lines.sparkSession
    (
        feed_lines.filter(col("feed").isin(*FEEDS))
        .repartition(shuffle_partitions(feed_lines), "batch_no", "feed")
        .sortWithinPartitions("batch_no", "feed", "line_id")
        .select("batch_no", "feed", "line")
        .write.partitionBy("batch_no", "feed")
        .text(staging_dir)
    )
    for batch in sorted(
        folders.children(spark, staging_dir), key=lambda name: int(name.split("=")[1])
    ):
        for feed in folders.children(spark, f"{staging_dir}/{batch}"):
            target_path = f"{watch_dir}/{feed.removeprefix('feed=')}/{batch}"
            folders.move(spark, f"{staging_dir}/{batch}/{feed}", target_path)
            time.sleep(pause_s)
