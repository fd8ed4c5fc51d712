"""Star-shaped candidate edges and distributed union-find, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    max_by,
    when,
)

from tickbell.llm.steps import Workspace
from tickbell.operators.skew import SALTS_PER_PARTITION, shuffle_partitions

TILE_KEY = ["group", "row", "column"]
_SKEW_SAMPLE_FRACTION = 0.02
_EDGES_PER_TASK = 500_000


def build_star_edges(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one edge from each ``node`` in a ``bucket`` to the bucket's minimum node, the ``hub``.

    Self-loops are dropped. Skewed buckets find their hub by partial aggregation, so they are never
    shuffled to a single partition. Sampling only decides which buckets are treated as skewed.
    """
    n_salts = SALTS_PER_PARTITION * shuffle_partitions(members)
    sample_counts = (
        members.select("bucket")
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("bucket")
        .count()
    )
    # Fewer than n_salts buckets can each hold over 1/n_salts of the rows, which bounds the broadcasts.
    is_skewed = col("count") * n_salts > sample_counts.select(F.sum("count")).scalar()
    skewed_buckets = broadcast(
        workspace.store(sample_counts.filter(is_skewed).repartition(1))
    )
    skewed_members = members.join(skewed_buckets, "bucket", "semi")
    skewed_hubs = skewed_members.groupBy("bucket").agg(F.min("node").alias("hub"))
    return (
        members.join(skewed_buckets, "bucket", "anti")
        .withColumn("hub", F.min("node").over(Window.partitionBy("bucket")))
        .union(members.join(broadcast(skewed_hubs), "bucket"))
        .filter("node != hub")
    )


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``input_edges`` has two node columns. In each iteration, every node takes its minimum neighbour
    as parent and shortcuts to its grandparent, and all other edges are rewired to the parents of
    their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). The edge count never grows, and path lengths halve until each component is
    a single star.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges, counts = workspace.store_measuring(
        edges.filter("node != root"), moved=count("*")
    )
    n_tasks = counts["moved"] // _EDGES_PER_TASK + 1
    while counts["moved"]:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        parents = workspace.store(parents.coalesce(n_tasks))
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("root_parent", "root")
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "root_parent"), "root", "left")
            .filter(src != dst)
            .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
            .agg(bool_or((src != col("node")) | (dst != col("root"))).alias("moved"))
        )
        edges, counts = workspace.store_measuring(
            updated_edges.coalesce(n_tasks), moved=count_if("moved")
        )
    return edges.select("node", "root")


def merge_components(
    roots: DataFrame, new_edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Update a :func:`connected_components` result with ``new_edges``."""
    new_edges, counts = workspace.store_measuring(new_edges, found=count("*"))
    return (
        connected_components(roots.union(new_edges), workspace)
        if counts["found"]
        else roots
    )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the root of ``node_col``, defaulting to the node itself.

    ``roots`` is a result of :func:`connected_components`.
    """
    joined = df.join(roots.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def assign_grid_blocks(
    members: DataFrame, size: Column, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return the members of each ``group`` that spans several components, with its grid dimensions.

    Any missing edge has an endpoint outside the group's ``largest`` component, so grid rows cover
    only the members outside it, while grid columns cover all members. Both are split into blocks
    of about ``block_size``.
    """
    component_sizes = members.groupBy("group", "component").agg(
        F.sum(size).alias("size")
    )
    grids = component_sizes.groupBy("group").agg(
        max_by("component", "size").alias("largest"),
        ceil((F.sum("size") - F.max("size")) / block_size).alias("n_rows"),
        ceil(F.sum("size") / block_size).alias("n_columns"),
    )
    return members.join(workspace.store(grids.filter("n_rows > 0")), "group")


def replicate_to_tiles(
    grid_members: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a tiled join from the output of :func:`assign_grid_blocks`.

    The first replicates members outside the largest component to every tile in their grid row.
    The second replicates all members to every tile in their grid column.
    """
    probes = grid_members.filter("component != largest").selectExpr(
        "group",
        "pmod(xxhash64(node), n_rows) AS row",
        "explode(sequence(0L, n_columns - 1)) AS column",
        *columns,
    )
    targets = grid_members.selectExpr(
        "group",
        "explode(sequence(0L, n_rows - 1)) AS row",
        "pmod(xxhash64(node), n_columns) AS column",
        *columns,
    )
    return probes, targets
