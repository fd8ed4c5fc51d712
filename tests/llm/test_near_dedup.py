"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import collect_sorted_rows
from tickbell.llm import queries, shingles
from tickbell.llm.near_dedup import drop_near_duplicates, find_near_duplicates

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text):
    words = corpus.words((text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force(texts):
    sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (n_shared := len(sets[a] & sets[b]))
        and 4 * n_shared >= 3 * len(sets[a] | sets[b])
    ]
    roots = corpus.reference_components(sets, edges)
    return [(i, len(sets[i]), roots[i], roots[i] == i) for i in sorted(sets)]


def test_matches_reference_on_sample_data(spark, larger_dir):
    expected = brute_force(corpus.read_document_texts(larger_dir))
    assert collect_sorted_rows(queries.duplicate_groups(spark, larger_dir)) == expected


def test_finds_non_hub_matches_across_tiles(spark, rng):
    """The most frequent text is the hub of most buckets but just misses the match threshold."""
    base = random_text(rng, 120)
    variants = [replace_random_words(rng, base, rng.randint(2, 5)) for _ in range(150)]
    texts = [*variants, *(replace_random_words(rng, text, 3) for text in variants[:60])]
    texts += [f"{base} {random_text(rng, 45)}" for _ in range(30)] * 3
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += chain
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = find_near_duplicates(
        make_documents_df(spark, texts.items()), block_bytes=40_000
    )
    assert collect_sorted_rows(actual) == brute_force(texts)


def test_handles_edge_case_texts_case_folding_and_exact_threshold(spark, rng):
    long_text = random_text(rng, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "b a",
        long_text,
        f"{long_text} end",
    ]
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "p q r s t u", "p q r s t u v"]
    texts = dict(enumerate(texts))
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts.items()))
    ) == brute_force(texts)


def test_handles_null_and_duplicate_ids_with_conflicting_columns(spark, rng):
    text_a = random_text(rng, 60)
    text_b = random_text(rng, 60)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(rng, text_a, 1)),
        (3, text_b),
        (4, text_b),
    ]
    docs = corpus.with_clashes(
        make_documents_df(spark, rows), "component_id", "n_shingles"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (i, "mine") for i in (None, 1, 1, 3)
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_words", [12, 60, 900])
def test_minhash_signatures_estimate_jaccard_similarity(rng, n_words):
    pairs = [
        (t := random_text(rng, n_words), f"{t} {random_text(rng, n_words // 4)}")
        for _ in range(200)
    ]
    sets = shingles.shingle_sets(pa.array([text for pair in pairs for text in pair]), 5)
    signatures = shingles.minhash_signatures(sets)
    similarity = (n_words - 4) / (n_words - 4 + n_words // 4)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        similarity, abs=0.015
    )
