"""Extract article text from web pages by wrapper induction.

Pages from the same host share a few templates. Each host's pages are grouped into cohorts of
bounded size, and large hosts are salted across as many tasks as needed. Within a cohort, DOM trees
are aligned by simple tree matching: constant parts are template, and varying parts are content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickbell.llm.words import slice_batches
from tickbell.llm.wrappers import extract_articles
from tickbell.operators.skew import shuffle_partitions

COHORT_PAGES = 40
COHORT_CHARS = 4 << 20
MAX_SPLIT_HOSTS = 1 << 17
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each page's ``html``.

    The text has one line per block, with character references decoded and whitespace collapsed.
    Scripts, forms and elements marked up as menus, ads, comments or similar are dropped even if
    they vary between pages. For a host with a single page, only these markup heuristics apply.

    Null or textless pages yield empty text. Pages without a parsable host are treated as one host.
    Rows with null or duplicate ids each get their own result. Other columns are ignored.
    """
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    html = coalesce("html", lit(""))
    pages_with_host = pages.select(
        "page_id", "url", html.alias("html"), xxhash64(host).alias("host")
    )
    # At most MAX_SPLIT_HOSTS hosts can each exceed this many pages, which bounds the broadcast.
    pages_per_salt = max(cohort_pages, math.ceil(pages.count() / MAX_SPLIT_HOSTS))
    salt_counts = pages_with_host.groupBy("host").agg(
        ceil(count("*") / pages_per_salt).alias("lanes")
    )
    salted_pages = (
        pages_with_host.join(broadcast(salt_counts.where("lanes > 1")), "host", "left")
        .withColumn("lot", xxhash64("page_id", "url", "html"))
        .withColumn("lane", pmod("lot", coalesce("lanes", lit(1))))
        .repartition(shuffle_partitions(pages), "host", "lane")
        .sortWithinPartitions("host", "lane", "lot")
    )
    schema = pages.select("page_id", "url", lit("").alias("text")).schema
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
        )
        for _, group_rows in groupby(rows, itemgetter("host", "lane")):
            for cohort in _split_into_cohorts(group_rows, cohort_pages):
                texts = extract_articles([row["html"] for row in cohort])
                output_rows = [
                    {**row, "text": text} for row, text in zip(cohort, texts)
                ]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return salted_pages.mapInArrow(extract_partition, schema)


def _split_into_cohorts(
    rows: Iterable[dict], cohort_pages: int
) -> Iterator[list[dict]]:
    """Split the pages of one host and salt into cohorts, merging any remainder into the last."""
    previous, current, n_chars = [], [], 0
    for row in rows:
        current.append(row)
        n_chars += len(row["html"])
        if len(current) >= cohort_pages or n_chars >= COHORT_CHARS:
            if previous:
                yield previous
            previous, current, n_chars = current, [], 0
    yield previous + current
