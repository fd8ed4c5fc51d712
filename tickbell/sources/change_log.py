"""Versioned Parquet tables backed by a change log.

Each version is a folder written atomically and at most once, so retrying a micro-batch after a
crash is idempotent. Write cost is proportional to the size of the changes. Versions are
periodically compacted into a snapshot to keep reads cheap. Obsolete folders are deleted by the
instance that wrote them; the few left over from a previous run are never cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tickbell.sources import folders

MAX_PARTS = 16


class ChangeLog:
    """A versioned log of rows. ``compact`` drops rows that later rows supersede."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._fold = compact
        self._publisher = folders.Publisher(spark, folder)
        self._last_read: tuple[list[str], DataFrame] | None = None

    def last_version(self) -> int | None:
        """Return the latest version number, or ``None`` if nothing has been written."""
        return max(map(_parse_version, self._parts()), default=None)

    def rows(self, through: int | None = None) -> DataFrame:
        """Read all versions, or only those up to and including ``through``."""
        return self._read_again(self._parts(through))

    def rows_as_appended(self, version: int) -> DataFrame:
        """Read :meth:`rows` through the last appended ``version``, leaving its rows uncompacted."""
        return self._read_again(
            [*self._parts(version - 1), _part_name(version, "changes")]
        )

    def version(self, version: int) -> DataFrame:
        """Read only the rows of the last appended ``version``."""
        return self._read([_part_name(version, "changes")])

    def append(self, df: DataFrame, version: int) -> bool:
        """Append ``df`` as ``version`` unless it exists. Return whether this call wrote it."""
        written = self._write(df, _part_name(version, "changes"))
        if len(self._parts(version)) > MAX_PARTS:
            self.replace(self._fold(self.rows(version)), version)
        return written

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the full snapshot at ``version``, unless that snapshot exists."""
        superseded = self._parts(version - 1)
        self._write(df, _part_name(version, "whole"))
        # Retain the newly superseded parts: readers and retries of this version still need them.
        self._publisher.withdraw_before(min(superseded, default=""))

    def _parts(self, through: int | None = None) -> list[str]:
        """List the latest snapshot and the changes after it, in version order."""
        names = folders.children(self._spark, self._folder)
        names = [
            name for name in names if through is None or _parse_version(name) <= through
        ]
        latest_snapshot = max(
            (name for name in names if name.endswith("-whole")), default=""
        )
        return [name for name in names if name >= latest_snapshot]

    def _read_again(self, parts: list[str]) -> DataFrame:
        """Memoize the last read. Parts are immutable, so their files need not be listed again."""
        if self._last_read is None or self._last_read[0] != parts:
            self._last_read = parts, self._read(parts)
        return self._last_read[1]

    def _read(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self._folder}/{part}" for part in parts]
        if not paths:
            empty_query = (
                f"SELECT CAST(NULL AS STRUCT<{self._schema}>) AS fields WHERE false"
            )
            return self._spark.sql(empty_query).select("fields.*")
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, part: str) -> bool:
        return self._publisher.publish(df.write.format("parquet"), part)


class KeyedTable:
    """A persisted table with one row per key, updated by upserts."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        self._key = list(key)
        self._log = ChangeLog(spark, folder, f"{schema}, version BIGINT", self._newest)

    def next_version(self) -> int:
        """Return the version number for the next upsert, or 0 for an empty table."""
        last_version = self._log.last_version()
        return 0 if last_version is None else last_version + 1

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df``, which must have one row per key. Return False if ``version`` exists."""
        return self._log.append(df.selectExpr("*", f"{version}L AS version"), version)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table, optionally as of version ``through``, with each row's ``version``."""
        return self._newest(self._log.rows(through))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_record = max_by(struct(*df.drop(*self._key).columns), "version").alias(
            "newest"
        )
        return df.groupBy(*self._key).agg(latest_record).select(*self._key, "newest.*")


def _part_name(version: int, kind: str) -> str:
    return f"{version:012d}-{kind}"


def _parse_version(part: str) -> int:
    return int(part.partition("-")[0])
