"""Tests for temperature-based source mixing: exponent, token budget and sample order."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_sorted_rows
from tickbell.llm import queries
from tickbell.llm.mixing import MixTarget, mix_sources, compute_source_weights

SOURCE_SIZES = {"huge": 3000, "middling": 600, None: 300, "": 100}


@pytest.fixture
def skewed(spark, rng):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (i, "word " * rng.randint(1, 20), source) for i, source in enumerate(sources)
    ]
    return make_documents_df(spark, rows)


def collect_source_weights(spark, target):
    sources = spark.createDataFrame(
        [(size,) for size in SOURCE_SIZES.values()], "tokens BIGINT"
    )
    return compute_source_weights(sources.coalesce(1), target).collect()


def test_exponent_meets_entropy_target(spark):
    rows = collect_source_weights(spark, MixTarget(entropy_share=0.9, max_epochs=100))
    entropy = -sum(row.weight * math.log(row.weight) for row in rows)
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert entropy == pytest.approx(0.9 * math.log(4), abs=1e-4)
    assert [row.weight for row in rows] == pytest.approx(
        [w / sum(raw_weights) for w in raw_weights]
    )


def test_enforces_max_epochs_and_leaves_balanced_corpus_unchanged(spark):
    rows = collect_source_weights(spark, MixTarget(entropy_share=1, max_epochs=2))
    assert max(row.quota / row.tokens for row in rows) == 2
    assert all(
        row.quota == row.tokens
        for row in collect_source_weights(spark, MixTarget(entropy_share=0.3))
    )
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget_share=3, max_epochs=2)


def test_sampling_fills_quotas_by_epoch_and_interleaves_sources_evenly(skewed):
    samples = mix_sources(skewed, block_tokens=500).orderBy("position").collect()
    docs = skewed.collect()
    budget = sum(doc.n_chars // 5 for doc in docs)
    sample_counts = Counter(sample.doc_id for sample in samples)

    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    assert max(sample_counts.values()) == 4
    for source in SOURCE_SIZES:
        source_samples = [sample for sample in samples if sample.source == source]
        assert sum(s.n_tokens for s in source_samples) == pytest.approx(
            source_samples[0].weight * budget, abs=11
        )
        first_decile_tokens = sum(
            s.n_tokens for s in source_samples if s.position < 0.1
        )
        assert first_decile_tokens == pytest.approx(
            source_samples[0].weight * budget / 10, abs=11
        )
        counts = {sample_counts[doc.doc_id] for doc in docs if doc.source == source}
        assert max(counts) - min(counts) <= 1


def test_sampling_depends_on_seed_but_not_on_partitioning(skewed):
    def collect_samples(docs, seed):
        mixed = mix_sources(
            docs, MixTarget(0.5, 0.1), col("n_chars"), seed, block_tokens=5000
        )
        return collect_sorted_rows(mixed, "doc_id", "epoch", "position")

    assert (
        collect_samples(skewed.repartition(7), 1)
        == collect_samples(skewed, 1)
        != collect_samples(skewed, 2)
    )


def test_fills_token_budget_on_sample_data(spark, data_dir):
    total_tokens = sum(
        len(corpus.words(text))
        for text in corpus.read_document_texts(data_dir).values()
    )
    sampled_tokens = (
        queries.source_mix(spark, data_dir).agg(F.sum("n_tokens")).first()[0]
    )
    assert sampled_tokens == pytest.approx(total_tokens, rel=0.03)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "twice over")] * 2,
        (51, "w " * 300_000),
    ]
    docs = corpus.with_clashes(
        make_documents_df(spark, rows), "epoch", "weight", "quota"
    )
    mixed = mix_sources(docs)
    assert sorted(mixed.columns) == sorted(
        [*docs.columns, "n_tokens", "position", "exponent"]
    )
    expected = [(doc_id, 0, "mine") for doc_id in (None, 4, 5, 6, 50, 50, 51)]
    assert collect_sorted_rows(mixed, "doc_id", "epoch", "quota") == expected
    assert mix_sources(make_documents_df(spark, [])).collect() == []
