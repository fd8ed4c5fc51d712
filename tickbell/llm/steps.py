"""Helpers for reading input tables and materializing an operator's intermediate results.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
Joining materialized tables also lets adaptive query execution (AQE) split skewed keys, which it
cannot do when one side of the join comes directly from an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit

from tickbell.session import overriding
from tickbell.sources.folders import Publisher
from tickbell.sources.scratch import materialize, create_scratch_folder

_STEP_SETTINGS = {
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow steps write many small files; avoid scheduling one task per file.
    "spark.sql.files.openCostInBytes": "128k",
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select("doc_id", coalesce("text", lit("")).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table that persists for the lifetime of the application."""
    with overriding(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, label)


class Workspace:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, label)
        self._publisher = Publisher(spark, self._folder)
        self._n_tables = 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._publisher.withdraw_before(self._next_name())

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame backed by the written files."""
        name = self._next_name()
        # These tables are mostly hashes, which do not benefit from dictionary encoding.
        writer = df.write.format("parquet").option("parquet.enable.dictionary", "false")
        with overriding(self._spark, _STEP_SETTINGS):
            self._publisher.publish(writer, name)
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def store_measuring(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        return self.store(df.observe(observation, *metric_columns)), observation.get

    def _next_name(self) -> str:
        self._n_tables += 1
        return f"step-{self._n_tables:06d}"
