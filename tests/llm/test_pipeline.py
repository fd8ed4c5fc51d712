"""Tests for the corpus pipeline, checking each stage against its own input."""

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.llm.test_packing import brute_force, count_valid_sequences
from tickbell.llm.steps import stored
from tickbell.llm.tokenizing import tokenizer_file


def test_each_stage_produces_expected_output(spark, rng):
    def wrap_lines(text, n_words):
        words = text.split()
        return "\n".join(
            " ".join(words[i : i + n_words]) for i in range(0, len(words), n_words)
        )

    clean_texts = {i: wrap_lines(random_text(rng, 120), 30) for i in range(100)}
    dirty_texts = {
        100: clean_texts[0].upper(),
        101: clean_texts[1],
        102: f"{clean_texts[2].splitlines()[0]}\n{(unique_line := random_text(rng, 80))}",
        103: wrap_lines(clean_texts[3], 7),
    }
    rows = [
        (i, text, "big" if i % 5 else None)
        for i, text in (clean_texts | dirty_texts).items()
    ]
    docs = corpus.with_clashes(
        make_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 200)]), "epoch"
    )
    outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes
        docs = stored(result, name)
        outputs[name] = {row.doc_id: row.text for row in docs.collect()}
        assert docs.filter("n_chars = length(text)").count() == len(outputs[name])

    assert outputs["quality_rules"].keys() == {*clean_texts, 101, 102, 103}
    assert outputs["line_dedup"] == {
        **clean_texts,
        102: unique_line,
        103: dirty_texts[103],
    }
    assert outputs["near_dedup"] == {**clean_texts, 102: unique_line}
    assert len(outputs["source_mixing"]) == pytest.approx(81, abs=1)
    assert outputs["source_mixing"].keys() >= set(range(0, 100, 5))
    pieces = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, "").collect()
    expected = brute_force(outputs["source_mixing"], tokenizer_file(), 2048)
    assert sorted(row[:5] for row in pieces) == list(expected)


def test_packs_sample_data_into_nearly_full_sequences(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        sum(row.length for row in pieces)
        > 0.95 * 2048 * count_valid_sequences(pieces, 2048)
        > 0
    )


def test_handles_empty_input(spark, tmp_path):
    corpus_dir = corpus.write_corpus_tables(
        tmp_path, documents=corpus.make_document_table([])
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
