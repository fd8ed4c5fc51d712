"""Call a quote service from the executors, once per planned request."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

# Takes one row of a request plan, as a mapping of its columns, and returns the response body.
Fetcher = Callable[[Mapping[str, Any]], str]

FAILURE_MARKER = "INVALID"

_PASSTHROUGH_COLUMNS = ["chunk_no", "start_date", "end_date", "symbols"]
# Response bodies are large, so they are emitted in small batches.
_CHARACTERS_PER_BLOCK = 1_000_000


def url_fetcher(template: str, timeout_s: float = 30) -> Fetcher:
    """Build a fetcher that formats a URL with a row's columns, e.g. ``.../quotes?q={request}``."""

    def fetch_url(request: Mapping[str, Any]) -> str:
        with urlopen(template.format_map(request), timeout=timeout_s) as response:
            return response.read().decode("utf-8")

    return fetch_url


def fetch(
    requests: DataFrame, fetcher: Fetcher, concurrency: int | None = None
) -> DataFrame:
    """Return each request's chunk, date range and symbols with its response ``body``.

    Calls that raise are not retried; their body is ``INVALID`` followed by the symbols. At most
    ``concurrency`` calls run at a time, by default one per core. The calls are made every time the
    result is evaluated, so materialize it before reuse.
    """
    concurrency = concurrency or requests.sparkSession.sparkContext.defaultParallelism
    schema = requests.select(_PASSTHROUGH_COLUMNS).schema.toDDL() + ", body STRING"
    repartitioned = requests.repartition(concurrency, "chunk_no", "start_date")
    return repartitioned.mapInArrow(partial(_fetch_batches, fetcher), schema)


def _fetch_batches(
    fetcher: Fetcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies, buffered_chars = [], 0
        for row_index in range(len(batch)):
            request = {
                name: batch[name][row_index].as_py() for name in batch.column_names
            }
            bodies.append(_fetch_body(fetcher, request))
            buffered_chars += len(bodies[-1] or "")
            if buffered_chars >= _CHARACTERS_PER_BLOCK or row_index == len(batch) - 1:
                fetched_indices = list(
                    range(row_index + 1 - len(bodies), row_index + 1)
                )
                output_batch = batch.select(_PASSTHROUGH_COLUMNS).take(fetched_indices)
                yield output_batch.append_column("body", pa.array(bodies, pa.string()))
                bodies, buffered_chars = [], 0


def _fetch_body(fetcher: Fetcher, request: Mapping[str, Any]) -> str:
    try:
        return fetcher(request)
    except Exception as error:
        logging.getLogger(__name__).info(
            "request for %s failed: %r", request["symbols"], error
        )
        return ",".join([FAILURE_MARKER, *request["symbols"]])
