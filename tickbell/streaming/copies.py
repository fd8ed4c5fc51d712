"""Deduplicate a stream.

A state store entry costs far more than the few bytes of a key, and most keys occur only once.
Keys are therefore stored in groups, with one entry per event-time slot and hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickbell.streaming import triggers

# Changing either value breaks compatibility with existing checkpoints.
SLOT_MS = 2_000
NUM_BUCKETS = 16

_FRAMES_PER_MERGE = 20


def append_deduplicated(
    stream: DataFrame,
    key: Sequence[str],
    time_column: str,
    table_path: str,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Append one row per ``key`` to ``table_path``, in the micro-batch where it first appears.

    Among duplicates in that micro-batch, the row that sorts first by the other columns is kept.
    ``time_column`` is used to expire old keys; it must have a watermark and be equal across
    duplicates. Null values are not supported.
    """
    deduplicate = partial(
        _deduplicate_with_state, list(key), stream.drop(*key, time_column).columns
    )
    group_columns = {
        "slot": expr(f"unix_millis({time_column}) div {SLOT_MS}"),
        "lane": pmod(xxhash64(*key), lit(NUM_BUCKETS)),
    }
    # The pandas round trip would convert timestamps to local time, and it turns NaN into null.
    with_micros = stream.withColumn("micros", unix_micros(time_column))
    double_columns = [name for name, dtype in stream.dtypes if dtype == "double"]
    deduplicated = (
        with_micros.withColumns(group_columns)
        .groupBy(*group_columns)
        .applyInPandasWithState(
            deduplicate,
            with_micros.drop(time_column).schema,
            "seen BINARY",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns({name: coalesce(name, lit(np.nan)) for name in double_columns})
        .withColumn(time_column, timestamp_micros("micros"))
        .drop("micros")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return triggers.append_idempotent(batch_df, table_path, batch_id)

    return triggers.for_each_update(
        deduplicated, append_batch, checkpoint_path, interval
    )


def _deduplicate_with_state(
    key: list[str],
    order: list[str],
    group_key: tuple[int, int],
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Yield the first row for each unseen key in a group, and add those keys to its state."""
    if state.hasTimedOut:
        state.remove()
        return
    columns, merged = [*key, *order, "micros"], []
    while chunk := list(islice(pdf_iter, _FRAMES_PER_MERGE)):
        tables = (pa.table({name: pdf[name] for name in columns}) for pdf in chunk)
        rows = pa.concat_tables([*merged, *tables]).sort_by(
            [(name, "ascending") for name in order]
        )
        rows = rows.take(_first_occurrence_indices(rows.select(key)))
        merged = [rows]
    seen_keys = rows.select(key)
    if state.exists:
        old_keys = pa.ipc.open_stream(state.get[0]).read_all()
        seen_keys = pa.concat_tables([old_keys, seen_keys])
        indices = _first_occurrence_indices(seen_keys)
        seen_keys = seen_keys.take(indices)
        rows = rows.take(indices[len(old_keys) :] - len(old_keys))
    state.update((_serialize_keys(seen_keys),))
    slot_end_ms = (int(group_key[0]) + 1) * SLOT_MS - 1
    state.setTimeoutTimestamp(max(slot_end_ms, state.getCurrentWatermarkMs()))
    if len(rows):
        yield rows.to_pandas(use_threads=False)


def _first_occurrence_indices(keys: pa.Table) -> np.ndarray:
    """Return the first index of each distinct row, sorted. Adding 0.0 normalizes -0.0 to 0.0."""
    columns = [
        pc.add(col, 0.0) if col.type == pa.float64() else col for col in keys.columns
    ]
    indexed = pa.table([*columns, np.arange(len(keys))], [*keys.column_names, "place"])
    grouped = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("place", "min")]
    )
    return np.sort(grouped["place_min"].to_numpy())


def _serialize_keys(keys: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, keys.schema, options=options) as writer:
        writer.write_table(keys)
    return sink.getvalue().to_pybytes()
