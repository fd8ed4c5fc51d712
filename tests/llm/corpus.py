"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "é\u00a0😀 \u3000x\x00y\x1fz",
    "a\nb\r\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_no node bucket shard block lot lane line kept new pool start".split()
)
_SYLLABLES = "ka lo mi ne su ra ti vo be du fé gü ho ja ñu pe qui ze".split()


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a single line of random words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in a single-line text."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), n_edits):
        parts[index] = random_text(rng, 1) + "x"
    return " ".join(parts)


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (i, text, "en", (*rest, "web")[0], len(text or "")) for i, text, *rest in rows
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of documents using :func:`make_document_table`."""
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def write_corpus_tables(path, **tables: pa.Table) -> str:
    """Write each table to ``<path>/<name>.parquet``, the layout the queries expect."""
    for name, table in tables.items():
        pq.write_table(table, f"{path}/{name}.parquet")
    return str(path)


def read_document_texts(data_dir: str) -> dict[int, str]:
    """Read the documents table into a mapping from ``doc_id`` to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_clashes(rows: DataFrame, *more: str) -> DataFrame:
    """Add columns that conflict with the operators' column names, plus one that needs quoting."""
    return rows.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "a.b", *more)}
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
