"""Remove every substring of ``min_words`` words that occurs more than once in the corpus.

Texts are split into non-overlapping blocks of half that length, so each such substring contains a
full block. The blocks form an index, which is probed with every sliding window of block length.
The full-length windows around each hit are then compared by fingerprint, and overlapping duplicates
merge into maximal spans. Occurrences are never compared pairwise, so the cost per copy is constant.

Documents are hash-partitioned into shards of bounded size, so every step can be recomputed
deterministically after executor loss. Each shard sends its distinct hashes, packed as binary, to
the buckets that own them, and receives the duplicates in response. Neither the index nor the
occurrences of a substring are ever collected in one place.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tickbell.llm.steps import select_texts
from tickbell.llm.words import (
    Words,
    binary_array,
    run_bounds,
    split_words,
    segment_sums,
    text_bytes,
    window_hashes,
)
from tickbell.operators.skew import shuffle_partitions

MIN_WORDS = 35
SHARD_BYTES = 4 << 20

# A block collision only costs extra work, so block keys are short. Window keys determine what is
# removed, so they are long and are paired with an independent hash that selects the bucket.
_BLOCK_KEY, _WINDOW_KEY = np.uint32, np.uint64
# The two lowest bits of each key in a request hold flags set by the sending shard.
_INDEXED, _SEEN_TWICE, _FLAGS = 1, 2, 3
_MESSAGE_SCHEMA = "shard INT, bucket INT, keys BINARY"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def dedup_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_words`` words from ``docs``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the
    remaining ``text``.

    A word is removed if it lies in a window of ``min_words`` words that also occurs elsewhere,
    even within the same document. All occurrences are removed, including the first. Words are
    split on ASCII whitespace and compared exactly. ``spans`` lists the removed word index ranges
    (end exclusive). Whitespace following a removed word is also removed; all other text is
    preserved.

    Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Each row is
    a separate document, so repeated rows count as duplicates of each other and ids may be null.
    Other columns are ignored.
    """
    texts = select_texts(docs)
    n_bytes = texts.select(F.sum(octet_length("text") + 64)).first()[0]
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    block_words = (min_words + 1) // 2

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(min(n_shards, shuffle_partitions(docs)), key).groupBy(key)

    def build_block_keys(words: Words) -> _ShardKeys:
        hashes = window_hashes(words.hashes(), block_words)
        return _ShardKeys(
            words.room() >= block_words, hashes, hashes.astype(_BLOCK_KEY), n_shards
        )

    def build_window_keys(words: Words, mask: np.ndarray | bool = True) -> _ShardKeys:
        bucket_hashes, keys = (
            window_hashes(words.hashes(seed), min_words) for seed in (1, 2)
        )
        return _ShardKeys(
            mask & (words.room() >= min_words), bucket_hashes, keys, n_shards
        )

    def probe_blocks(shard: pa.Table) -> pa.Table:
        words = _split_shard_words(shard)
        # Blocks are aligned to the end of each text, which works as well as aligning to the start.
        return build_block_keys(words).ask(
            shard, indexed=words.room() % block_words == 0
        )

    def probe_windows(shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = _split_shard_words(shard)
        hits = build_block_keys(words).confirmed_by(responses)
        lookback = min_words - block_words
        is_candidate = _coverage_mask(
            np.maximum(hits - lookback, 0), hits + 1, len(words.codes)
        )
        return build_window_keys(words, is_candidate).ask(shard, indexed=is_candidate)

    def remove_duplicates(shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = _split_shard_words(shard)
        starts = build_window_keys(words).confirmed_by(responses)
        return _remove_words(
            shard, words, _coverage_mask(starts, starts + min_words, len(words.codes))
        )

    def resolve_requests(requests: DataFrame, key_type: type) -> GroupedData:
        def resolve_bucket(bucket: pa.Table) -> pa.Table:
            return _find_duplicate_keys(bucket, key_type)

        return repartition_and_group(
            repartition_and_group(requests, "bucket").applyInArrow(
                resolve_bucket, _MESSAGE_SCHEMA
            ),
            "shard",
        )

    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
    shards = repartition_and_group(texts.withColumn("shard", shard_id), "shard")
    hits = resolve_requests(
        shards.applyInArrow(probe_blocks, _MESSAGE_SCHEMA), _BLOCK_KEY
    )
    duplicates = resolve_requests(
        shards.cogroup(hits).applyInArrow(probe_windows, _MESSAGE_SCHEMA), _WINDOW_KEY
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words BIGINT, "
        "n_removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text STRING"
    )
    return shards.cogroup(duplicates).applyInArrow(remove_duplicates, schema)


class _ShardKeys:
    """Keys and bucket assignments for the word positions in a shard selected by ``mask``."""

    def __init__(
        self,
        mask: np.ndarray,
        bucket_hashes: np.ndarray,
        keys: np.ndarray,
        n_buckets: int,
    ) -> None:
        self._places = np.flatnonzero(mask)
        self._buckets = ((bucket_hashes[mask] >> 32) * n_buckets >> 32).astype(np.int32)
        self._keys = keys[mask] | _FLAGS

    def ask(self, shard: pa.Table, indexed: np.ndarray) -> pa.Table:
        """Build one request per bucket, containing its distinct keys and their flags."""
        global_keys = _global_keys(self._buckets, self._keys)
        order = np.argsort(global_keys)
        bounds = run_bounds(global_keys[order])
        flags = _INDEXED * (segment_sums(indexed[self._places][order], bounds) > 0)
        flags |= _SEEN_TWICE * (np.diff(bounds) > 1)
        distinct_indices = order[bounds[:-1]]
        keys = self._keys[distinct_indices] ^ _FLAGS | flags.astype(self._keys.dtype)
        bucket_order = np.argsort(self._buckets[distinct_indices], kind="stable")
        buckets = self._buckets[distinct_indices][bucket_order]
        bounds = run_bounds(buckets)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(bounds) - 1),
                "bucket": buckets[bounds[:-1]],
                "keys": binary_array(keys[bucket_order], bounds),
            }
        )

    def confirmed_by(self, responses: pa.Table) -> np.ndarray:
        """Return the word positions whose keys are reported as duplicates in ``responses``."""
        keys, bounds = _unpack_keys(responses, self._keys.dtype)
        duplicate_keys = _global_keys(
            np.repeat(responses["bucket"].to_numpy(), np.diff(bounds)), keys
        )
        is_duplicate = pc.is_in(
            _global_keys(self._buckets, self._keys), pa.array(duplicate_keys)
        )
        return self._places[is_duplicate.to_numpy(zero_copy_only=False)]


def _find_duplicate_keys(requests: pa.Table, key_type: type) -> pa.Table:
    """Filter a bucket's requests to keys that are indexed in any shard and occur more than once."""
    keys, bounds = _unpack_keys(requests, key_type)
    order = np.argsort(keys)
    runs = run_bounds(keys[order] | _FLAGS)
    indexed = segment_sums(keys[order] & _INDEXED > 0, runs) > 0
    repeated = (np.diff(runs) > 1) | (
        segment_sums(keys[order] & _SEEN_TWICE > 0, runs) > 0
    )
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order] = np.repeat(indexed & repeated, np.diff(runs))
    bounds = np.searchsorted(np.flatnonzero(is_duplicate), bounds)
    responses = requests.select(["shard", "bucket"]).append_column(
        "keys", binary_array(keys[is_duplicate] | _FLAGS, bounds)
    )
    return responses.filter(np.diff(bounds) > 0)


def _global_keys(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Combine keys with their bucket ids so they can be compared across buckets."""
    return keys ^ (buckets.astype(np.uint64) << 32)


def _unpack_keys(messages: pa.Table, key_type: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(messages["keys"].combine_chunks())
    return data.view(key_type), offsets // np.dtype(key_type).itemsize


def _split_shard_words(shard: pa.Table) -> Words:
    return split_words(shard["text"].combine_chunks())


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_words(shard: pa.Table, words: Words, removal_mask: np.ndarray) -> pa.Table:
    """Build a shard's output rows, dropping the words flagged in ``removal_mask``."""
    data, offsets = text_bytes(shard["text"].combine_chunks())
    n_removed = segment_sums(removal_mask, words.bounds)
    texts, spans = [], []
    for row, (word_start, word_end) in enumerate(pairwise(words.bounds.tolist())):
        span_bounds, byte_end = [], offsets[row + 1]
        if n_removed[row]:
            span_bounds = np.flatnonzero(
                np.diff(removal_mask[word_start:word_end], prepend=False, append=False)
            )
        byte_bounds = (
            words.starts[word_start + i] if word_start + i < word_end else byte_end
            for i in span_bounds
        )
        byte_bounds = [offsets[row], *byte_bounds, byte_end]
        texts.append(
            b"".join(data[a:b] for a, b in zip(byte_bounds[::2], byte_bounds[1::2]))
        )
        spans.append(list(zip(span_bounds[::2], span_bounds[1::2])))
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": n_removed,
            "spans": pa.array(spans, _SPANS_TYPE),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
