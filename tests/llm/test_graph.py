"""Tests for star edges, connected components and intermediate table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

from tests.llm.corpus import reference_components
from tests.support import collect_sorted_rows
from tickbell.llm.graph import connected_components, build_star_edges
from tickbell.llm.steps import Workspace


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    edges = [(n, n + 1) for n in range(200)] + [(5000, n) for n in range(1000, 1400)]
    edges += [(rng.randrange(-600, 0), rng.randrange(-600, 0)) for _ in range(350)]
    edges += [(9000, 9000), (1, 0), (0, 1)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with Workspace(spark, "test") as workspace:
        actual = connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT"), workspace
        )
        assert collect_sorted_rows(actual) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )


def test_star_edges_use_min_node_as_hub_for_large_and_small_buckets(spark):
    large_bucket = [(1, node) for node in range(3000)]
    small_buckets = [(2, 30), (2, 10), (2, 20), (3, 1), (3, -2), (4, 8)]
    members = spark.createDataFrame(
        large_bucket + small_buckets, "bucket BIGINT, node BIGINT"
    )
    expected = [(1, node, 0) for node in range(1, 3000)] + [
        (2, 20, 10),
        (2, 30, 10),
        (3, 1, -2),
    ]
    with Workspace(spark, "test") as workspace:
        assert collect_sorted_rows(build_star_edges(members, workspace)) == expected


def test_workspace_deletes_its_tables_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        files = [
            Path(urlparse(uri).path)
            for uri in workspace.store(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
