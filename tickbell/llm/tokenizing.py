"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickbell.llm.steps import select_texts
from tickbell.llm.words import (
    binary_array,
    dictionary_encode_segments,
    is_space,
    sizes_to_offsets,
    slice_batches,
    segment_sums,
    text_bytes,
)

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")
_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_LENGTH = 64
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = sorted(
    {chr(c).encode()[-2] for c in range(0x80, 0x3001) if chr(c).isspace()}
)


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` into pieces of at most ``max_tokens`` tokens.

    Returns one row per piece, with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and
    ``ids``.

    ``eos_id`` is appended to each document's token ids. Only documents longer than ``max_tokens``
    are split: the first piece holds the remainder and the others are full. ``start`` is the piece's
    token offset in the document, and ``ids`` is packed as little-endian uint32.

    Null or empty text yields only ``eos_id``. Rows with null or duplicate ids are tokenized
    independently, and other columns are ignored. The ``tokenizers`` file is read on the driver and
    broadcast.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in slice_batches(batches, "text"):
            ids, sizes = encoder_bc.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), eos_id)
            sizes = sizes + 1
            n_pieces = -(-sizes // max_tokens)
            row = np.repeat(np.arange(len(sizes)), n_pieces)
            piece = np.arange(len(row)) - sizes_to_offsets(n_pieces)[row]
            end = sizes[row] - (n_pieces[row] - 1 - piece) * max_tokens
            start = np.maximum(end - max_tokens, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": binary_array(ids, sizes_to_offsets(end - start)),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_texts(docs).mapInArrow(tokenize_batches, schema)


def _splits_after_words(config: dict) -> bool:
    """Return True if no token can span a word and the whitespace or punctuation after it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when words are encoded independently."""

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text("utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_after_words(json.loads(config_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, offsets = text_bytes(texts)
        chunk_offsets = self._cuts(data, offsets)
        codes, chunks = dictionary_encode_segments(data, chunk_offsets)
        encoded = self._encode_chunks(chunks)
        distinct_sizes = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
        sizes = distinct_sizes[codes]
        shifts = sizes_to_offsets(distinct_sizes)[codes] - sizes_to_offsets(sizes)[:-1]
        gather_indices = np.repeat(shifts, sizes) + np.arange(sizes.sum())
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)[gather_indices]
        return ids, segment_sums(sizes, np.searchsorted(chunk_offsets, offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split ``data`` into chunks.

        Always splits at text boundaries. If the tokenizer allows it, also splits at whitespace
        after a visible character and at a period or comma after a lowercase ASCII letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            spaces = np.flatnonzero(is_space(data[2:]) & (data[1:-1] > 0x20)) + 2
            may_follow_unicode_space = (data[spaces - 1] >= 0x80) & np.isin(
                data[spaces - 2], _UNICODE_SPACE_BYTES
            )
            is_boundary[spaces[~may_follow_unicode_space]] = True
            punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
            is_boundary[
                punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
            ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: np.ndarray) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        texts = [chunk.decode(errors="replace") for chunk in chunks[cache_misses]]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for i, encoding in zip(cache_misses, encodings):
            encoded[i] = np.array(encoding.ids, ID_TYPE).tobytes()
            if (
                len(self._known) < _MAX_CACHED_CHUNKS
                and len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH
            ):
                self._known[chunks[i]] = encoded[i]
        return encoded
