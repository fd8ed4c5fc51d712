"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import math
import struct
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import array, raise_error
from xxhash import xxh64_intdigest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import collect_sorted_rows
from tickbell.llm import line_dedup, queries
from tickbell.llm.line_dedup import dedup_lines
from tickbell.llm.steps import Workspace


def shingle_set(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def brute_force(texts):
    first_seen = {}
    for doc_id in sorted(texts):
        for line_no, line in enumerate((texts[doc_id] or "").split("\n")):
            if corpus.words(line):
                first_seen.setdefault(line, (doc_id, line_no))
    sets = {position: shingle_set(line) for line, position in first_seen.items()}
    edges = [
        (a, b)
        for a, b in combinations(
            sorted(sets, key=lambda position: len(sets[position])), 2
        )
        if 5 * len(sets[a]) >= 4 * len(sets[b])
        and jaccard_similarity(sets[a], sets[b]) >= 0.8
    ]
    roots = set(corpus.reference_components(sets, edges).values())
    rows = []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for i, x in enumerate(lines)
            if (doc_id, i) in roots or not corpus.words(x)
        ]
        rows.append(
            (
                doc_id,
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return rows


def hash_longs(*numbers):
    digest = 42
    for number in numbers:
        digest = xxh64_intdigest(struct.pack("<q", number), digest)
    return digest


def buckets_of(line):
    """Compute a line's reference LSH buckets from its shingle set, without skipping any hashes."""
    encoded = line.encode("utf-16-be")
    shingles = {encoded[i : i + 16] for i in range(0, max(len(encoded) - 15, 1), 2)}
    bands = defaultdict(list)
    for round_no in range(math.ceil(180 / len(shingles))):
        for shingle in shingles:
            shingle_hash = xxh64_intdigest(shingle, hash_longs(round_no)) >> 16
            bands[shingle_hash % 12].append(
                shingle_hash % 5 << 56 | round_no << 48 | shingle_hash
            )
    return {
        hash_longs(*(min(value ^ row << 56 for value in values) for row in range(5)))
        for values in bands.values()
    }


def run_line_dedup(docs):
    return collect_sorted_rows(dedup_lines(docs), "doc_id", "n_removed_lines", "text")


def test_matches_reference_on_sample_data(spark, data_dir):
    expected = brute_force(corpus.read_document_texts(data_dir))
    assert collect_sorted_rows(queries.unique_lines(spark, data_dir)) == expected


def test_handles_transitive_matches_common_lines_edge_cases_and_long_texts(spark, rng):
    chain = [random_text(rng, 90)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 2))
    rng.shuffle(chain)
    long_text = random_text(rng, 100_000)
    texts = [
        f"All rights reserved.\n\n{line}\n{random_text(rng, 9)}\nok\nok"
        for line in chain
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_random_words(rng, long_text, 500),
        long_text,
        "😀" * 40,
        "😀" * 30,
    ]
    texts += [(phrase := random_text(rng, 30)), f"{phrase} {phrase} {phrase}"]
    texts = dict(enumerate(texts))
    assert run_line_dedup(make_documents_df(spark, texts.items())) == brute_force(texts)


def test_repetitive_lines_match_regardless_of_length(spark, rng):
    # The separators and spam are synthetic test data.
    lines = ["-" * 10, "-" * 80, "-" * 200_000, "buy now " * 3, "buy now " * 30]
    lines += ["😀" * 9, "😀" * 300]
    for _ in range(40):
        phrase = random_text(rng, 3) + " "
        suffix = random_text(rng, rng.randint(1, 60))
        lines += [
            phrase * 3,
            phrase * 12,
            phrase * 100,
            "=" * 8 + suffix,
            "=" * 500 + suffix,
        ]
    texts = dict(enumerate(lines))
    assert run_line_dedup(make_documents_df(spark, texts.items())) == brute_force(texts)


def test_signatures_of_unrelated_lines_do_not_materialize_shingles(
    spark, rng, monkeypatch
):
    def fail_if_evaluated(encoded, *_):
        return array(raise_error(F.hex(encoded)).cast("long"))

    monkeypatch.setattr(line_dedup, "_encoded_hashes", fail_if_evaluated)
    texts = dict(
        enumerate(random_text(rng, 900)[:size] for size in [140, 300, 500, 3000] * 10)
    )
    assert run_line_dedup(make_documents_df(spark, texts.items())) == [
        (n, 0, x) for n, x in texts.items()
    ]


def test_lsh_buckets_match_reference_across_line_lengths(spark, rng):
    lines = [
        random_text(rng, size)[:size]
        for size in [*range(1, 700), *range(700, 9000, 200)]
    ]
    lines += [
        (random_text(rng, size) + " ") * repeats
        for size in range(1, 90)
        for repeats in (2, 3, 20)
    ]
    lines += [random_text(rng, size).replace(" ", "😀") for size in range(2, 120)]
    # These separators are synthetic test data.
    lines = sorted({*lines, "-" * 200_000, "=+" * 50_000, "😀" * 30_000})
    docs = make_documents_df(spark, enumerate(lines))
    hashed_docs = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(text) AS row"
    )
    actual = defaultdict(set)
    with Workspace(spark, "buckets") as workspace:
        positions, members = line_dedup._build_sketches(
            line_dedup._distinct_lines(hashed_docs), 8, workspace
        )
        for doc_id, bucket in collect_sorted_rows(
            positions.join(members, "node"), "doc_id", "bucket"
        ):
            actual[doc_id].add(bucket % 2**64)
    assert actual == dict(enumerate(map(buckets_of, lines)))


def test_line_lookup_shuffles_only_documents_with_candidate_lines(
    spark, rng, monkeypatch
):
    shuffled_counts = []
    original_join = line_dedup._by_document

    def join_spy(left, right, how):
        shuffled_counts.append(left.count())
        return original_join(left, right, how)

    monkeypatch.setattr(line_dedup, "_by_document", join_spy)
    texts = [f"{random_text(rng, 60)}\n{random_text(rng, 60)}" for _ in range(100)]
    texts = dict(enumerate([*texts, *(text + "!" for text in texts[:5])]))
    assert run_line_dedup(make_documents_df(spark, texts.items())) == brute_force(texts)
    assert shuffled_counts == [10, len(texts)]


def test_handles_documents_with_hundreds_of_lines(spark, rng):
    lines = [random_text(rng, 20) for _ in range(200)]
    variants = [
        *lines[:70],
        *(rng.choice([x, x + "s", "", random_text(rng, 20)]) for x in lines),
    ]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(variants),
        3: "\n".join(x + "!" for x in lines),
    }
    assert run_line_dedup(make_documents_df(spark, texts.items())) == brute_force(texts)


def test_finds_non_hub_matches_across_tiles(spark, rng, monkeypatch):
    """The most frequent line is its variants' bucket hub but just misses the match threshold."""
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 10)
    base = random_text(rng, 80)
    variants = [replace_random_words(rng, base, 6) for _ in range(60)]
    texts = dict(
        enumerate(
            [
                *[base] * 8,
                *variants,
                *(replace_random_words(rng, line, 1) for line in variants),
            ]
        )
    )
    assert run_line_dedup(make_documents_df(spark, texts.items())) == brute_force(texts)


def test_high_recall_at_threshold_and_no_false_positives(spark, rng):
    pairs = [
        (t := random_text(rng, rng.randint(12, 70)), replace_random_words(rng, t, 2))
        for _ in range(3000)
    ]
    results = run_line_dedup(make_documents_df(spark, enumerate(map("\n".join, pairs))))
    outcomes = defaultdict(list)
    for pair, (_, n_removed, _) in zip(pairs, results):
        similarity = jaccard_similarity(*map(shingle_set, pair))
        outcomes[(similarity >= 0.8) + (similarity >= 0.85)].append(n_removed)
    below, at_threshold, above = (sum(outcomes[n]) / len(outcomes[n]) for n in range(3))
    assert below == 0 and at_threshold >= 0.98 and above >= 0.998


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "b\nc"), (1, "a\nb"), (1, "a\nb"), (2, "d\na"), (2, "e\nc")]
    docs = corpus.with_clashes(
        make_documents_df(spark, rows), "text_hash", "n_removed_lines"
    )
    deduplicated = dedup_lines(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", "n_removed_lines", "row"
    ) == [
        (None, "b\nc", 0, "mine"),
        *(
            (doc_id, text, 1, "mine")
            for doc_id, text in [(1, "a"), (1, "a"), (2, "d"), (2, "e")]
        ),
    ]


def test_handles_empty_input(spark):
    assert run_line_dedup(make_documents_df(spark, [])) == []
