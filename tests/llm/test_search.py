"""Tests for exact top-k vector search against SQL and brute-force references."""

import duckdb
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import INF, NAN, assert_same_rows
from tickbell.llm import queries
from tickbell.llm.queries_sql import NEAREST_VECTORS
from tickbell.llm.search import top_k


def brute_force(query_rows, rows, k, exclude_self):
    for query_id, query in query_rows:
        scored = [
            (
                -max(
                    -(2**63), min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if not (exclude_self and vec_id == query_id)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_vectors_df(spark, rows, element_type="BIGINT"):
    return spark.createDataFrame(
        rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


def assert_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    result_df = queries.nearest_vectors(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = connection.execute(NEAREST_VECTORS).fetchall()
    assert_same_rows(result_df.collect(), expected)
    return len(expected)


def test_nearest_vectors_matches_reference_sql(spark, larger_dir):
    assert assert_matches_reference_sql(spark, larger_dir) > 0


def test_excludes_invalid_vectors(spark, tmp_path):
    valid = {0: [0.5, -0.001], -50: [0.0, 0.0], 1: [-0.3, 0.9], 2: [-0.3, 0.9]}
    invalid = {
        50: None,
        100: [NAN, 1.0],
        3: [INF, 1.0],
        4: [-INF, 1.0],
        150: [None, 1.0],
    }
    rows = valid | invalid
    table = pa.table({"vec_id": list(rows), "embedding": list(rows.values())})
    assert (
        assert_matches_reference_sql(
            spark, corpus.write_corpus_tables(tmp_path, embeddings=table)
        )
        == 6
    )


@pytest.mark.parametrize("exclude_self", [True, False])
def test_handles_ties_and_duplicates_across_tiles_and_merge_levels(
    spark, rng, exclude_self
):
    rows = [
        (i, rng.choices([-1, 0, 1], k=rng.choice([0, 2, 3, 3]))) for i in range(200)
    ]
    rows += [*rows[:20], *((i, [1, 1, 1]) for i in range(200, 300))]
    query_rows = rows[:200:5]
    input_dfs = (
        make_vectors_df(spark, [*side, (None, [9])]) for side in (query_rows * 2, rows)
    )
    result_df = top_k(
        *map(corpus.with_clashes, input_dfs), 7, exclude_self, side_values=60, fan_in=3
    )
    assert_same_rows(
        result_df.collect(), brute_force(query_rows, rows, 7, exclude_self)
    )


@pytest.mark.parametrize("scale", [2**29, 2**40])
def test_large_integer_scores_are_exact_or_saturate(spark, scale):
    rows = [(i, [sign * scale, i]) for i, sign in enumerate([1, 1, 1, -1, 0])]
    result_df = top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 9)
    assert_same_rows(result_df.collect(), brute_force(rows, rows, 9, False))


def test_handles_double_vectors_and_empty_inputs(spark, rng):
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(50)]
    df = make_vectors_df(spark, rows, "DOUBLE")
    empty_df = make_vectors_df(spark, [], "DOUBLE")
    assert_same_rows(top_k(df, df, 3).collect(), brute_force(rows, rows, 3, False))
    assert top_k(df, empty_df, 3).collect() == top_k(empty_df, df, 3).collect() == []
