"""Batch and streaming I/O for folders of line-delimited text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    split,
    struct,
)

from tickbell.functions.fields import integer
from tickbell.functions.text import replace_each
from tickbell.sources import folders
from tickbell.sources.tables import partitioned_writer

# Percent-encode line breaks so that each record occupies a single line in the file.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
_UNESCAPES = {code: character for character, code in reversed(_ESCAPES.items())}


def read_lines(
    spark: SparkSession, *paths: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as ``line`` and a ``line_id`` that sorts by file path, then line position."""
    raw_lines = spark.read.text(list(paths), lineSep=line_end, recursiveFileLookup=True)
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    return raw_lines.select(line_id.alias("line_id"), col("value").alias("line"))


def write_lines(
    df: DataFrame, line: Column, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one ``line`` per row to a new folder, partitioned by ``partition_by``."""
    partitioned_writer(df.select(*partition_by, line.alias("line")), partition_by).text(
        path
    )


def publish_lines(df: DataFrame, line: Column, path: str) -> None:
    """Atomically write lines to a new ``path`` inside a streaming source folder."""
    folders.publish(
        df.sparkSession, df.select(line.alias("line")).write.format("text"), path
    )


def recorded_line() -> Column:
    """Serialize a line for replay as tab-separated ``batch_no``, ``line_id`` and escaped text."""
    return concat_ws("\t", "batch_no", "line_id", replace_each(col("line"), _ESCAPES))


def watch_lines(
    spark: SparkSession,
    folder: str,
    recorded: bool = False,
    archive: str | None = None,
    names: str | None = None,
) -> DataFrame:
    """Stream new files under ``folder`` as ``line_id``, ``batch_no``, ``line`` and ``file``.

    Recorded files use the :func:`recorded_line` format. For plain files the first two columns are
    null. ``names`` is a glob for the files to read. If ``archive`` is set to a separate folder on
    the same file system, Spark moves processed files there to avoid listing them on every trigger.
    """
    reader = spark.readStream
    if archive:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive)
    raw_lines = reader.text(
        folders.create_folder(spark, folder),
        pathGlobFilter=names,
        recursiveFileLookup=True,
    )
    file_path = col("_metadata.file_path").alias("file")
    if not recorded:
        null_columns = (
            lit(None).cast("bigint").alias(name) for name in ("line_id", "batch_no")
        )
        return raw_lines.select(*null_columns, col("value").alias("line"), file_path)
    return raw_lines.select(split("value", "\t", 3).alias("parts"), file_path).select(
        integer(get("parts", 1)).alias("line_id"),
        integer(get("parts", 0)).alias("batch_no"),
        replace_each(get("parts", 2), _UNESCAPES).alias("line"),
        "file",
    )
