"""Skew-resistant joins for data in which one key holds a large share of the rows.

Rules, holdings and ticks are skewed toward popular symbols, and they are joined to per-symbol data
that comes directly from a window or an aggregate. Adaptive query execution does not split a skewed
join in that position, and it sizes tasks by their input, which is a poor estimate for a fan-out
join. Hot keys are therefore salted here: each gets a number of salt buckets proportional to its
share of the rows, and only its matching rows on the other side are replicated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col

BROADCAST_LIMIT_SETTING = "spark.tickbell.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
SALTS_PER_PARTITION = 4
# Upper bound on the size of a field in a row, excluding its string data.
FIELD_BYTES = 24


class JoinSizeEstimates(NamedTuple):
    """Upper bounds on the size in bytes of each side of a :func:`fan_out_join`, where known."""

    members: int | None = None
    series: int | None = None


def shuffle_partitions(df: DataFrame) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_bytes_sql(df: DataFrame) -> str:
    """Return SQL for an upper bound on the in-memory size of a row of scalar columns."""
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return " + ".join([f"{FIELD_BYTES * len(df.columns)}L", *string_sizes])


def fits_broadcast(df: DataFrame, n_bytes: int | None) -> bool:
    """Return whether the size bound ``n_bytes`` is known and within the broadcast threshold."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return n_bytes is not None and n_bytes <= int(threshold)


def fan_out_join(
    members: DataFrame,
    series: DataFrame,
    join_key: str,
    time_col: str,
    sizes: JoinSizeEstimates = JoinSizeEstimates(),
) -> DataFrame:
    """Join each member (e.g. a rule or holding) to every row of its key's time series.

    If the series is known to be small, broadcast it to avoid shuffling the members. If the members
    are small, broadcast them and repartition the series evenly by ``join_key`` and ``time_col``.
    Otherwise, salt the hot keys. If neither size is known, compute the size of the members.
    """
    if fits_broadcast(series, sizes.series):
        return members.join(broadcast(series), join_key)
    if sizes == JoinSizeEstimates():
        sizes = JoinSizeEstimates(
            members.selectExpr(f"coalesce(sum({row_bytes_sql(members)}), 0)").first()[0]
        )
    n_partitions = shuffle_partitions(members)
    if fits_broadcast(members, sizes.members):
        return series.repartition(n_partitions, join_key, time_col).join(
            broadcast(members), join_key
        )
    members, series = (
        df.repartition(n_partitions, join_key, "lane")
        for df in _salt_join_sides(members, series, join_key)
    )
    return members.join(series.hint("merge"), [join_key, "lane"]).drop("lane")


def lookup_join(df: DataFrame, lookup: DataFrame, *join_keys: str) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which has one row per key, salting hot keys."""
    df, lookup = _salt_join_sides(df, lookup, *join_keys)
    return df.join(lookup, [*join_keys, "lane"], "left").drop("lane")


def _salt_join_sides(
    skewed: DataFrame, other: DataFrame, *join_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``lane`` to both sides so each matching pair still joins exactly once."""
    n_salts = SALTS_PER_PARTITION * shuffle_partitions(skewed)
    key_counts = skewed.groupBy(*join_keys).count()
    row_fraction = col("count") / key_counts.selectExpr("sum(count)").scalar()
    salts_per_key = key_counts.select(
        *join_keys, ceil(row_fraction * n_salts).alias("lanes")
    )
    # Fewer than n_salts keys can need more than one salt bucket, which bounds the broadcast size.
    hot_keys = broadcast(salts_per_key.filter("lanes > 1"))
    # Null keys match nothing, but an outer join would still shuffle them all to one partition.
    has_null_key = " OR ".join(f"{name} IS NULL" for name in join_keys)
    salt_count_sql = f"IF({has_null_key}, {n_salts}, coalesce(lanes, 1))"
    hashed_salt_sql = (
        f"pmod(xxhash64({', '.join(skewed.columns)}), {salt_count_sql}) AS lane"
    )
    exploded_salts_sql = "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane"
    return (
        skewed.join(hot_keys, list(join_keys), "left").selectExpr(
            *skewed.columns, hashed_salt_sql
        ),
        other.join(hot_keys, list(join_keys), "left").selectExpr(
            *other.columns, exploded_salts_sql
        ),
    )
