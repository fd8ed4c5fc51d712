"""Start streaming queries, and write each micro-batch's output exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickbell.session import overriding
from tickbell.sources import folders
from tickbell.sources.tables import partitioned_writer

DEFAULT_INTERVAL = "2 seconds"

# Read in small splits, because a cached micro-batch is over ten times the size of its Parquet
# files. A file source takes these settings from the session that defined the stream.
READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "64k",
}

# Keyed state outgrows the heap, so use RocksDB unless the session configures a state store.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_trigger(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A call is retried after a crash."""
    writer = stream.writeStream.foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def for_each_update(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with the rows that a stateful stream updated in each micro-batch.

    ``write_batch`` returns False if it already wrote that micro-batch before a crash.
    """

    def write_or_evaluate(df: DataFrame, trigger_no: int) -> None:
        if not write_batch(df, trigger_no):
            force_evaluation(df)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_or_evaluate)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a retried micro-batch, since Spark only updates state as its rows are computed."""
    df.write.format("noop").mode("append").save()


def append_to_table(
    stream: DataFrame, table_path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's built-in exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", table_path)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def run_available_now(
    start: Callable[..., StreamingQuery | list[StreamingQuery]], *args, **options
) -> None:
    """Run a ``start_*`` job over all available data and wait for it to terminate."""
    started = start(*args, interval=None, **options)
    queries = started if isinstance(started, list) else [started]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def trigger_folder(folder: str, trigger_no: int) -> str:
    """Return the path where :func:`append_idempotent` writes a micro-batch."""
    return f"{folder}/trigger={trigger_no}"


def append_idempotent(
    df: DataFrame, folder: str, trigger_no: int, partition_cols: Sequence[str] = ()
) -> bool:
    """Append a micro-batch to ``folder``; return False if an earlier attempt already wrote it.

    An empty micro-batch leaves no folder, so an idle job adds no file listing overhead for readers.
    """
    observation = Observation()
    writer = partitioned_writer(df, partition_cols, observation)
    path = trigger_folder(folder, trigger_no)
    return folders.publish(
        df.sparkSession, writer, path, lambda: observation.get["n_rows"] > 0
    )


def increment_run_count(spark: SparkSession, checkpoint: str) -> int:
    """Record a job start under ``checkpoint`` and return its 1-based run number."""
    run_no = len(folders.children(spark, f"{checkpoint}/runs")) + 1
    folders.create_folder(spark, f"{checkpoint}/runs/{run_no}")
    return run_no


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows that :func:`append_idempotent` has written under ``folder``."""
    return spark.read.schema(schema).parquet(
        folders.create_folder(spark, folder), recursiveFileLookup=True
    )


def watch_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, processing each file once."""
    reader = spark.readStream.schema(schema)
    return reader.parquet(
        folders.create_folder(spark, folder), recursiveFileLookup=True
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_SETTINGS.items()
    }
    with overriding(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
