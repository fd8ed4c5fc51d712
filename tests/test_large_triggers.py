"""Tests for how streaming jobs store and read large micro-batches of ticks."""

from tickbell.streaming import portfolios, triggers
from tickbell.streaming.playback import Playback


def test_large_micro_batch_is_read_in_bounded_partitions(spark, tmp_path):
    hash_exprs = (f"xxhash64(id, {n}) AS c{n}" for n in range(10))
    playback = Playback(spark, str(tmp_path), cuts=[])
    stream_df = playback.table(
        "rows", spark.range(500_000, numPartitions=10).selectExpr(*hash_exprs)
    )
    sizes = []

    def record_partition_sizes(batch_df, _):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        sizes.extend(count for _, count in counts_df.collect())

    playback.run(
        triggers.for_each_trigger,
        stream_df,
        record_partition_sizes,
        f"{tmp_path}/checkpoint",
    )
    assert sum(sizes) == 500_000 and max(sizes) <= 100_000
