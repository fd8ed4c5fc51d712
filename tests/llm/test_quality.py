"""Tests for quality signals against a pure Python reference, and for rule cascade ordering."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import raise_error, repeat, sha2

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, words
from tests.support import collect_sorted_rows
from tickbell.llm import quality, queries
from tickbell.llm.quality import (
    RuleStats,
    QualityRule,
    evaluate_quality,
    drop_low_quality,
    plan_cascade,
)


def brute_force(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_signals_match_reference_on_sample_edge_case_and_long_texts(
    spark, data_dir, rng, tmp_path
):
    texts = [
        *corpus.read_document_texts(data_dir).values(),
        *EDGE_CASE_TEXTS,
        random_text(rng, 200_000),
    ]
    texts += [
        "a a a",
        "a a a a",
        "a b c 1 a b c1 a b c",
        "x\n \nx\n \nx \n",
        "ha " * 100_000,
    ]
    texts += [
        " ".join(rng.choices(["a", "a\x01", "a!", "1", "10"], k=40)) for _ in range(50)
    ]
    corpus_dir = corpus.write_corpus_tables(
        tmp_path, documents=corpus.make_document_table(enumerate(texts))
    )
    actual = collect_sorted_rows(queries.quality_verdicts(spark, corpus_dir))
    assert [row[1:-1] for row in actual] == list(map(brute_force, texts))
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_quality_results_match_labels(spark, larger_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, larger_dir).collect()
    }
    labels = pq.read_table(f"{larger_dir}/labels.parquet").to_pylist()
    eligible_labels = [
        label for label in labels if results[label["doc_id"]].n_words >= 50
    ]
    matches = [
        results[label["doc_id"]].kept == label["quality"] for label in eligible_labels
    ]
    assert sum(matches) >= 0.99 * len(matches) > 100


def test_each_rule_rejects_matching_low_quality_text(spark, rng):
    valid_text = random_text(rng, 100)
    text_by_reason = {
        None: valid_text,
        "too_short": random_text(rng, 49),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "repeated_lines": valid_text + "\nhome" * 5,
        "symbols": valid_text.replace(" ", "# ", 11),
        "shouting": valid_text.upper(),
        "few_letters": f"{valid_text} {' '.join(map(str, range(1000, 1030)))}",
        "word_length": valid_text.replace(" ", "abcdefgh "),
    }
    evaluated = evaluate_quality(
        make_documents_df(spark, enumerate(text_by_reason.values()))
    )
    expected = [(i, reason, reason is None) for i, reason in enumerate(text_by_reason)]
    assert collect_sorted_rows(evaluated, "doc_id", "rejected_by", "kept") == expected


def test_rules_are_ordered_by_rejections_per_cost(spark, rng):
    def slow_predicate(signals):
        return sha2(repeat(signals["text"], 20_000), 512) != ""

    rules = [
        QualityRule("idle", lambda s: s["n_words"] < 0),
        QualityRule("slow", slow_predicate),
        quality.TOO_SHORT,
    ]
    docs = make_documents_df(
        spark, [(i, random_text(rng, 10 + 50 * (i % 2))) for i in range(100)]
    )
    plan = [(stats.rule.name, stats.selectivity) for stats in plan_cascade(docs, rules)]
    assert plan == [("too_short", 0.5), ("slow", 1.0), ("idle", 0.0)]


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    raising_rule = QualityRule("trap", lambda s: raise_error(s["text"]).cast("boolean"))
    plan = [RuleStats(quality.TOO_SHORT, 1, 1), RuleStats(raising_rule, 0, 1)]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: plan)
    assert (
        drop_low_quality(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))).collect()
        == []
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark, rng
):
    rows = [(None, random_text(rng, 60)), *[(1, random_text(rng, 60))] * 2, (2, None)]
    docs = corpus.with_clashes(make_documents_df(spark, rows), "n_words", "rejected_by")
    assert collect_sorted_rows(drop_low_quality(docs)) == collect_sorted_rows(
        docs.filter("text IS NOT NULL")
    )
    evaluated = evaluate_quality(docs, report=["n_words"])
    assert sorted(evaluated.columns) == sorted(docs.columns)
    assert collect_sorted_rows(evaluated, "n_words", "kept") == [
        (0, False),
        *[(60, True)] * 3,
    ]
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
