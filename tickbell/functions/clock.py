"""Session time helpers. A session has numbered batches; tick times are offsets from its start."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, timestamp_millis

BATCH_MS = 2_000
OPENING_TICK_TIME = -1

# Watermarks need timestamps after 1970, so session time is anchored at 2100-01-01 and clamped to
# within a century of that date.
_ORIGIN_MS = 4_102_444_800_000
_CENTURY_MS = 3_155_760_000_000


def batch_start_ms() -> Column:
    """Return the start of a row's batch, in milliseconds of session time."""
    return col("batch_no") * BATCH_MS


def event_time(session_ms: Column) -> Column:
    """Convert session time to an event timestamp suitable for watermarking."""
    clamped = greatest(least(session_ms, lit(_CENTURY_MS)), lit(-_CENTURY_MS))
    return timestamp_millis(clamped + _ORIGIN_MS)
