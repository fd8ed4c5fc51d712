"""Tests for PieceAutomaton against a backtracking greedy longest-match tokenizer."""

import base64
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, words
from tests.support import collect_sorted_rows
from tickbell.llm import queries
from tickbell.llm.token_counts import PieceAutomaton, count_tokens
from tickbell.llm.tokenizing import tokenizer_file

PIECES = st.sets(st.text("abc", min_size=1, max_size=4).map(str.encode), max_size=25)


def count_greedy_pieces(word, initial, continuing):
    """Count the pieces in a greedy longest-match split, or return 0 if matching fails."""
    offset, n_pieces = 0, 0
    while offset < len(word):
        vocab = continuing if offset else initial
        ends = (
            end
            for end in range(min(len(word), offset + 128), offset, -1)
            if word[offset:end] in vocab
        )
        if not (offset := next(ends, 0)):
            return 0
        n_pieces += 1
    return n_pieces


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=12).map(str.encode))
)
def test_automaton_matches_greedy_reference_for_any_vocabulary(
    initial, continuing, input_words
):
    automaton = PieceAutomaton(initial, continuing)
    assert list(map(automaton.count, input_words)) == [
        count_greedy_pieces(w, initial, continuing) for w in input_words
    ]


def test_counts_pieces_in_stored_edge_case_and_long_texts(spark, data_dir, tmp_path):
    vocab_lines = (
        Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    )
    pieces = {base64.b64decode(line.split()[0]) for line in vocab_lines}
    texts = [
        *corpus.read_document_texts(data_dir).values(),
        *EDGE_CASE_TEXTS,
        "unbelievably" * 20_000,
    ]
    corpus_dir = corpus.write_corpus_tables(
        tmp_path, documents=corpus.make_document_table(enumerate(texts))
    )
    assert collect_sorted_rows(queries.word_piece_counts(spark, corpus_dir)) == [
        (
            i,
            len(doc_words),
            sum(
                count_greedy_pieces(f" {word}".encode(), pieces, pieces)
                for word in doc_words
            ),
            0,
        )
        for i, doc_words in enumerate(map(words, texts))
    ]


def test_handles_unknown_words_null_ids_duplicates_and_empty_input(spark):
    automaton = PieceAutomaton.from_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    docs_df = make_documents_df(
        spark, [(None, "abcdz abcz"), (1, "abcdx b"), (1, "abcdx b"), (2, None)]
    )
    result_df = count_tokens(corpus.with_clashes(docs_df, "n_tokens"), automaton)
    assert collect_sorted_rows(result_df) == [
        (None, 2, 5, 1),
        (1, 2, 2, 1),
        (1, 2, 2, 1),
        (2, 0, 0, 0),
    ]
    assert count_tokens(make_documents_df(spark, []), automaton).collect() == []
