"""Tests for PII detection against a regex reference. All addresses and numbers are synthetic."""

import hashlib
import re

from pyspark.sql.functions import col

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import collect_sorted_rows
from tickbell.llm import queries
from tickbell.llm.pii import detect_pii, redact


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def brute_force(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
    ]
    serialized_spans = ",".join(span for matches in spans for span in matches)
    return (
        *map(len, spans),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    ), serialized_spans


def collect_discovered_identifiers(spark, texts, seeds=None):
    detections = detect_pii(make_documents_df(spark, enumerate(texts)), seeds).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in detections
        for span in row.spans
        if span.kind == "identifier"
    }


def test_formats_match_reference_on_sample_edge_case_and_random_texts(
    spark, larger_dir, rng, tmp_path
):
    parts = [
        *"1.. -+@(é😀\n_",
        "a@b.c",
        "0255",
        "256",
        "1.2.3",
        "+44 20",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *corpus.read_document_texts(larger_dir).values(),
        "a@b.cd 1.1.1.1 " * 5000,
    ]
    corpus_dir = corpus.write_corpus_tables(
        tmp_path, documents=corpus.make_document_table(enumerate(texts))
    )
    for row, text in zip(
        collect_sorted_rows(queries.personal_data(spark, corpus_dir)),
        texts,
        strict=True,
    ):
        counts_and_digest, serialized_spans = brute_force(text)
        assert row[1:6] == counts_and_digest and row[6].startswith(
            serialized_spans
        ), text


def test_long_runs_do_not_cause_stack_overflow_or_catastrophic_backtracking(spark):
    runs = [
        "7" * 300_000,
        "7 " * 150_000,
        "x" * 300_000,
        "x." * 150_000,
        "+1" + "(" * 300_000,
    ]
    detections = detect_pii(
        make_documents_df(spark, enumerate([*runs, "a@b" + ".c" * 150_000]))
    )
    assert [spans for _, spans in collect_sorted_rows(detections)] == [[]] * 5 + [
        [("email", 0, 300_003)]
    ]


def test_bootstraps_additional_patterns_from_seeds(spark, rng):
    handles = [f"user_{n}x9" for n in range(100, 106)]
    lines = [f"reach me at name{n}@example.com" for n in range(20)]
    lines += [
        f"{prefix} {handle}"
        for handle in handles
        for prefix in ("reach me at", "login:")
    ]
    lines += ["login: ZX-4471-B", "reach me at 999.1.1.1", "reach me at 2020-01-31"]
    lines += [f"part number AB{n}" for n in range(1000, 1010)] + [
        "part number a@example.com"
    ]
    lines += ["signed by one@example.com"] * 30 + ["signed by R2D2-C3PO"]
    texts = [f"{random_text(rng, 5)}. {line} {random_text(rng, 5)}" for line in lines]
    assert collect_discovered_identifiers(spark, texts) == {*handles, "ZX-4471-B"}


def test_accepts_custom_seeds(spark):
    texts = [f"Badge no. B-{n} was used" for n in range(7000, 7005)]
    seeds = spark.createDataFrame(
        [(f"B-{n}",) for n in range(7000, 7004)], "badge STRING"
    )
    assert collect_discovered_identifiers(spark, texts) == set()
    assert "B-7004" in collect_discovered_identifiers(spark, texts, seeds)


def test_redaction_merges_overlapping_spans(spark):
    texts = ["é😀 a@1.2.3.4 or +1 (555) 010-9999", "1.1.1.1!", "clean", None]
    docs = make_documents_df(spark, enumerate(texts))
    redacted = docs.join(detect_pii(docs), "doc_id").select(
        "doc_id", redact(col("text"), col("spans"), "#")
    )
    assert collect_sorted_rows(redacted) == list(
        enumerate(["é😀 # or #", "#!", "clean", None])
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = make_documents_df(
        spark, [(None, "a@b.c"), (1, "1.1.1.1"), (1, "1.1.1.1"), (1, None)]
    )
    assert collect_sorted_rows(detect_pii(corpus.with_clashes(docs, "spans"))) == [
        (None, [("email", 0, 5)]),
        (1, []),
        *[(1, [("ip", 0, 7)])] * 2,
    ]
    assert detect_pii(make_documents_df(spark, [])).collect() == []
