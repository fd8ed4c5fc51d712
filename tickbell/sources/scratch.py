"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tickbell.sources import folders
from tickbell.sources.tables import store


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, accessible to all executors, that is deleted on application exit."""
    return folders.create_temp_folder(spark, _shared_root(spark), f"tickbell-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The result survives executor loss."""
    return store(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickbell-"))
    return sc.getCheckpointDir()
