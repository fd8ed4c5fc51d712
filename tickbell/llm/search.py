"""Exact top-k search by inner product.

Queries are partitioned into blocks and the corpus into shards, both by id hash, so duplicate vectors
cause no skew. A task multiplies one block by one shard and keeps ``k`` rows per query. The per-shard
results are then merged by tree reduction. Nothing is broadcast, and no task holds more than one tile.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegralType

from tickbell.operators.skew import shuffle_partitions

VALUES_PER_BLOCK = 1 << 20
FAN_IN = 32
_MAX_SCORES_PER_BATCH = 1 << 21
_INT64_LIMITS = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = False,
    side_values: int = VALUES_PER_BLOCK,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    Ties go to the smaller id. With ``exclude_self``, a query skips corpus rows with the same id. A
    block or shard holds about ``side_values`` numbers, and ``fan_in`` lists are merged at a time.

    If both sides hold integers, the scores are exact longs clamped to the int64 range; otherwise
    they are doubles. Rows are dropped if the id, the vector or a component is null, or a component
    is not finite. Shorter vectors are zero-padded. Duplicate corpus rows are separate hits; queries
    are deduplicated by id, keeping the lexicographically smallest vector. If either input is empty,
    the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    sql_type = "bigint" if is_integral else "double"
    corpus = _prepare_vectors(corpus, sql_type)
    queries = (
        _prepare_vectors(queries, sql_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_blocks, n_shards = (_num_partitions(df, side_values) for df in (queries, corpus))
    n_tasks = max(shuffle_partitions(corpus), n_shards)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(bucket_col, pmod(F.hash("vec_id"), lit(n_buckets)))
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.repartition(n_tasks, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard.sort_by("vec_id"), k, exclude_self)

    hits = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(corpus, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            search_tile, f"query_id BIGINT, shard INT, vec_id BIGINT, score {sql_type}"
        )
    )
    sort_key = bitwise_not("score") if is_integral else -col("score")
    entry = struct(sort_key.alias("worse"), "vec_id", "score")
    candidates = hits.select("query_id", "shard", array(entry).alias("best"))
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while True:
        candidates = candidates.groupBy(
            "query_id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged)
        n_shards = math.ceil(n_shards / fan_in)
        if n_shards == 1:
            break
    ranked = candidates.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return the rows whose ``embedding`` is non-null and contains only finite numbers."""
    return df.filter(forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf))


def _prepare_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    return filter_finite_vectors(df.filter(col("vec_id").isNotNull())).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{sql_type}>")
    )


def _num_partitions(df: DataFrame, side_values: int) -> int:
    n_values = df.select(F.sum(size("embedding") + 1)).first()[0]
    return math.ceil((n_values or 1) / side_values)


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` shard rows for each query in a block. The shard must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    left, right = _to_matrix(block), _to_matrix(shard)
    batch_hits = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, right.dtype))
    ]
    score_type = right.dtype
    dim = min(left.shape[1], right.shape[1])
    product_type = _dot_product_dtype(left, right, dim)
    left = left[:, :dim].astype(product_type)
    right = right[:, :dim].astype(product_type)
    # Self-matches are dropped after selection, so select extra candidates to compensate.
    n_self_matches = np.searchsorted(vec_ids, query_ids, "right") - np.searchsorted(
        vec_ids, query_ids
    )
    n_candidates = min(
        len(vec_ids), k + (n_self_matches.max(initial=0) if exclude_self else 0)
    )
    batch_size = math.ceil(_MAX_SCORES_PER_BATCH / max(len(vec_ids), 1))
    for start in range(0, len(left) if n_candidates else 0, batch_size):
        scores = left[start : start + batch_size] @ right.T
        if product_type is object:
            scores = scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(
                score_type
            )
        rows, columns = _top_n_indices(scores, n_candidates)
        batch_hits.append(
            (rows + start, columns, scores[rows, columns].astype(score_type))
        )
    rows, columns, scores = map(np.concatenate, zip(*batch_hits))
    hits = pa.table(
        [query_ids[rows], shard["shard"].take(columns), vec_ids[columns], scores],
        ["query_id", "shard", "vec_id", "score"],
    )
    return hits.filter(query_ids[rows] != vec_ids[columns]) if exclude_self else hits


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    values = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _dot_product_dtype(left: np.ndarray, right: np.ndarray, dim: int) -> type:
    """Choose the product dtype, preferring float64 for speed when it holds every sum exactly."""
    bound = dim * math.prod(
        np.abs(m.astype(float)).max(initial=0) for m in (left, right)
    )
    if right.dtype.kind == "f" or bound < 2**52:
        return np.float64
    return np.int64 if bound < 2**62 else object


def _top_n_indices(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the indices of each row's top ``n`` scores without sorting. Ties go to the lower index."""
    cutoff = np.partition(scores, -n, axis=1)[:, [-n]]
    above, tied = scores > cutoff, scores == cutoff
    n_remaining = n - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )
