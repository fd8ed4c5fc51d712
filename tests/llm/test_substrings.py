"""Tests for substring deduplication against a brute-force n-gram count."""

from collections import Counter
from hashlib import sha256

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, words
from tests.support import assert_same_rows, collect_sorted_rows
from tickbell.llm import queries
from tickbell.llm.substrings import dedup_substrings


def brute_force(rows, width=35):
    def ngrams(tokens):
        return [" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    counts = Counter(ngram for _, text in rows for ngram in ngrams(words(text)))
    for doc_id, text in rows:
        tokens = words(text)
        starts = [i for i, ngram in enumerate(ngrams(tokens)) if counts[ngram] > 1]
        removed_indices = {i + offset for i in starts for offset in range(width)}
        retained_words = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
        yield doc_id, len(tokens), len(removed_indices), " ".join(retained_words)


def assert_matches_brute_force(result_df, rows, width=35):
    actual = result_df.collect()
    assert all(
        sum(s.end - s.start for s in row.spans) == row.n_removed for row in actual
    )
    normalized = [(*row[:3], " ".join(words(row.text))) for row in actual]
    assert_same_rows(normalized, brute_force(rows, width))


def test_repeated_passages_returns_digest_of_deduplicated_text(
    spark, larger_dir, tmp_path
):
    rows = [
        *corpus.read_document_texts(larger_dir).items(),
        *enumerate(EDGE_CASE_TEXTS, 10**6),
    ]
    corpus_dir = corpus.write_corpus_tables(
        tmp_path, documents=corpus.make_document_table(rows)
    )
    expected = [
        (*counts, sha256(text.encode()).hexdigest())
        for *counts, text in brute_force(rows)
    ]
    assert_same_rows(
        queries.repeated_passages(spark, corpus_dir).drop("spans").collect(), expected
    )


def test_minimum_passage_length_applies_at_every_alignment(spark, rng):
    texts = []
    for shift in range(40):
        for passage in (random_text(rng, 34), random_text(rng, 35)):
            texts += [
                f"a{shift} {passage} x {random_text(rng, shift)}",
                f"{random_text(rng, 3)} b {passage}",
            ]
    texts += ["again " * 35, "over " * 36, f"{random_text(rng, 60_000)} {texts[2]}"]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        dedup_substrings(make_documents_df(spark, rows), shard_bytes=20_000), rows
    )


@pytest.mark.parametrize("width", [1, 4, 9])
def test_custom_window_widths_on_repetitive_text(spark, rng, width):
    rows = [(i, " ".join(rng.choices("abc", k=rng.randrange(40)))) for i in range(40)]
    assert_matches_brute_force(
        dedup_substrings(make_documents_df(spark, rows), width, shard_bytes=500),
        rows,
        width,
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, " x\ty\n\na b c  z\n"), (2, "a b\nc")]
    assert collect_sorted_rows(
        dedup_substrings(make_documents_df(spark, rows), 3), "doc_id", "text", "spans"
    ) == [
        (1, " x\ty\n\nz\n", [(2, 5)]),
        (2, "", [(0, 3)]),
    ]


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark, rng):
    rows = [
        (None, random_text(rng, 50)),
        *[(1, random_text(rng, 50))] * 2,
        (None, None),
    ]
    assert_matches_brute_force(
        dedup_substrings(
            corpus.with_clashes(make_documents_df(spark, rows), "n_words")
        ),
        rows,
    )
    assert_matches_brute_force(
        dedup_substrings(make_documents_df(spark, [(1, None)])), [(1, None)]
    )
    assert dedup_substrings(make_documents_df(spark, [])).collect() == []
