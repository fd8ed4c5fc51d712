"""Tests for tokenization and packing: exact round trips and sequence counts vs. the lower bound."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import collect_sorted_rows
from tickbell.llm import packing, queries
from tickbell.llm.tokenizing import ID_TYPE, tokenize_documents, tokenizer_file


def brute_force(texts, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -max_length))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], ID_TYPE
            ).tobytes()


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_packs_sample_data_within_one_sequence_of_lower_bound(spark, larger_dir):
    rows = queries.packed_pieces(spark, larger_dir).collect()
    expected = brute_force(
        corpus.read_document_texts(larger_dir), tokenizer_file(), 2048
    )
    assert sorted(row[:5] for row in rows) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    lower_bound = math.ceil(sum(row.length for row in rows) / 2048)
    assert count_valid_sequences(rows, 2048) <= lower_bound + 1


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding_regardless_of_whitespace(
    spark, rng, vocabulary
):
    parts = [
        *" \n\t\r.,'s!7é…\u00a0\u0085\u2003\u3000\u1680\x1f😀",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, random_text(rng, 30_000), " a" * 15, " a" * 16]
        )
    )
    path = tokenizer_file(vocabulary)
    actual = tokenize_documents(
        corpus.with_clashes(make_documents_df(spark, texts.items())), path, 16
    )
    assert collect_sorted_rows(actual) == list(brute_force(texts, path, 16))


def test_assembled_sequences_match_piece_offsets_across_pools(spark, rng):
    rows = [(i, random_text(rng, rng.randrange(30))) for i in range(300)]
    docs = make_documents_df(spark, [*rows, *rows[:5], (None, "no id"), (None, None)])
    pieces = corpus.with_clashes(
        tokenize_documents(docs, tokenizer_file(), 64), "offset", "sequence_id"
    )
    packed = packing.pack_pieces(pieces, 64, pool_pieces=100)
    packed_rows = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }

    assert len(packed_rows) == pieces.count() and count_valid_sequences(
        packed_rows, 64
    ) == len(sequences)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert row.offset in sequence.offsets and row.pool == "mine"


def test_local_search_uses_fewer_bins_than_best_fit(rng):
    assert len(packing.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert packing.assign_bins([4, 4, 3, 3, 3, 3], 10)[0].max() == 1

    lengths = [rng.randint(400, 900) for _ in range(3000)]
    bins = packing.best_fit_decreasing(lengths, 2048)
    n_bins_before = len(bins)
    sum_squares_before = sum(sum(items) ** 2 for items in bins)
    bins = packing.improve_packing(bins, 2048)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert max(map(sum, bins)) <= 2048 and len(bins) <= 0.98 * n_bins_before
    assert sum(sum(items) ** 2 for items in bins) > sum_squares_before


def test_handles_null_and_out_of_range_lengths_and_empty_input(spark):
    schema = "doc_id BIGINT, piece INT, length BIGINT"
    packed = packing.pack_pieces(
        spark.createDataFrame([(1, None, None), (2, 0, 8)], schema), 8
    )
    assert count_valid_sequences(packed.collect(), 8) == 1
    with pytest.raises(ValueError, match="between 0 and 8"):
        packing.assign_bins([9], 8)
    assert (
        packing.pack_pieces(
            tokenize_documents(make_documents_df(spark, []), tokenizer_file())
        ).collect()
        == []
    )
