"""Mix sources by temperature sampling to fill a token budget. No Python workers are used.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``: 1 keeps the natural
distribution and 0 makes it uniform. Each source is hashed into blocks, and its quota is filled
from a new permutation of those blocks per epoch. Only block totals are sorted across a source, so
the job scales to any degree of source skew and any number of sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from tickbell.llm.expressions import WORD_PATTERN
from tickbell.llm.steps import Workspace, stored
from tickbell.operators.ordering import aggregate_earlier

BLOCK_TOKENS = 20_000
_BISECTION_STEPS = 16
_ADDED_COLUMNS = ("n_tokens", "epoch", "position", "weight", "exponent")


@dataclass(frozen=True)
class MixTarget:
    """Token budget, entropy target and repetition limit for a source mix.

    ``budget_share`` is the number of tokens to sample, as a multiple of the corpus size.
    ``entropy_share`` is the target entropy, as a fraction of the entropy of uniform weights.
    ``max_epochs`` limits how often any source is repeated, and overrides the entropy target.
    """

    budget_share: float = 1.0
    entropy_share: float = 0.95
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if not 0 <= self.budget_share <= self.max_epochs:
            raise ValueError(
                "the budget must be between nothing and max_epochs times the corpus"
            )


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``quota`` to a table of ``tokens`` per source.

    Entropy and repetition both decrease as the exponent increases. Bisection finds the smallest
    exponent in [0, 1] at which neither exceeds its target. A corpus that is already balanced
    enough keeps its natural distribution.
    """
    n_sources, total_tokens, min_tokens = sources.selectExpr(
        "count(*)", "sum(tokens)", "min(tokens)"
    ).first()
    log_share = log(col("tokens") / (total_tokens or 1))

    def compute_norm_and_entropy(exponent: float) -> tuple[float, float]:
        raw_weight = exp(exponent * log_share)
        norm, moment = sources.select(
            F.sum(raw_weight), F.sum(raw_weight * log_share)
        ).first()
        return norm, math.log(norm) - exponent * moment / norm

    def exceeds_target(exponent: float) -> bool:
        norm, entropy = compute_norm_and_entropy(exponent)
        epochs = (
            target.budget_share * (min_tokens / total_tokens) ** (exponent - 1) / norm
        )
        return (
            entropy > target.entropy_share * math.log(n_sources)
            or epochs > target.max_epochs
        )

    low, exponent, norm = 0.0, 1.0, 1.0
    if n_sources > 1 and not exceeds_target(exponent):
        for _ in range(_BISECTION_STEPS):
            mid = (low + exponent) / 2
            low, exponent = (mid, exponent) if exceeds_target(mid) else (low, mid)
        norm, _ = compute_norm_and_entropy(exponent)
    weight = exp(exponent * log_share) / norm
    quota = F.round(weight * target.budget_share * (total_tokens or 0)).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Sample documents and add ``n_tokens``, ``epoch``, ``position``, ``weight`` and ``exponent``.

    ``tokens`` gives a document's token count and defaults to its word count. A document is sampled
    whole if its midpoint falls within the quota, so each source is off by at most half a document.
    All of a source's documents are sampled in ``epoch`` 0 before any is repeated in epoch 1.
    ``position`` runs from 0 to 1 in every source, so sorting by it interleaves the sources evenly.

    A null ``source`` is treated as a separate source. Documents without tokens are never sampled,
    and empty input returns no rows. Duplicate rows and rows with null ids are treated as ordinary
    documents. The sample depends on ``seed`` but not on partitioning. Existing columns with the
    same names as the added ones are replaced.
    """
    sampled = _sample_by_quota(docs, target, tokens, seed, block_tokens)
    return sampled.withColumn("row", col("row").dropFields(*_ADDED_COLUMNS)).select(
        "row.*", *_ADDED_COLUMNS
    )


def sample_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`mix_sources` samples, with only their input columns, unchanged."""
    return _sample_by_quota(docs, target, None, seed, BLOCK_TOKENS).select("row.*")


def _sample_by_quota(
    docs: DataFrame,
    target: MixTarget,
    tokens: Column | None,
    seed: int,
    block_tokens: int,
) -> DataFrame:
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    docs_with_counts = docs.select(
        struct("*").alias("row"),
        concat_ws(":", lit(""), col("source").cast("string")).alias("source"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
    ).withColumn("lot", xxhash64(lit(seed), "row.doc_id", "n_tokens"))

    with Workspace(docs.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.store(docs_with_counts.drop("row")).filter("n_tokens > 0")
        sources = workspace.store(
            doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
        )
        n_blocks = math.ceil(
            (sources.selectExpr("max(tokens)").first()[0] or 1) / block_tokens
        )
        block = pmod("lot", lit(n_blocks)).alias("block")
        blocks = workspace.store(
            doc_sizes.groupBy("source", block).agg(F.sum("n_tokens").alias("size"))
        )
        schedule = stored(
            _schedule_blocks(blocks, compute_source_weights(sources, target), seed),
            "schedule",
        )

    block_window = Window.partitionBy("source", "block").orderBy("lot")
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = col("start") + col("so_far") - col("n_tokens") / 2
    return (
        docs_with_counts.withColumn("block", block)
        .withColumn("so_far", cumulative_tokens)
        .join(schedule, ["source", "block"])
        .filter((col("n_tokens") > 0) & (midpoint < col("quota")))
        .withColumn("position", midpoint / col("quota"))
        .select("row", *_ADDED_COLUMNS)
    )


def _schedule_blocks(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return a row per block and epoch whose ``start`` token offset is within the source's quota."""
    block_epochs = (
        blocks.join(weights.filter("quota > 0"), "source")
        .withColumn("epoch", expr("explode(sequence(0, int((quota - 1) div tokens)))"))
        .withColumn("turn", xxhash64(lit(seed), "source", "epoch", "block"))
    )
    order_cols = ["epoch", "turn", "block"]
    block_offsets = aggregate_earlier(
        block_epochs, ["source"], order_cols, "sum", "size", "start"
    )
    return block_offsets.filter("start < quota").drop("turn", "size", "tokens")
