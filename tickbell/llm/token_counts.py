"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

WordPiece tokenization repeatedly takes the longest vocabulary piece that is a prefix of the rest of
the word. A naive implementation backtracks. Here the vocabulary is a trie in which each node stores
a failure link, followed when the next byte has no edge, and the number of pieces popped by
following it (Song et al., "Fast WordPiece Tokenization", 2021). Each byte is therefore read once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickbell.llm.steps import select_texts
from tickbell.llm.words import slice_batches, split_words, segment_sums

_WORD_START, _IN_WORD, _DEAD_END = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class PieceAutomaton:
    """A vocabulary trie with failure links and failure pop counts.

    ``initial`` pieces start a word and ``continuation`` pieces follow. An empty initial piece
    represents a standalone word-start token, which lets a word begin with any continuation piece.
    """

    def __init__(self, initial: Iterable[bytes], continuation: Iterable[bytes]) -> None:
        self._edges: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[], []]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial),
            (_IN_WORD, filter(None, continuation)),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    child = self._edges.setdefault(node << 8 | byte, len(children))
                    if child == len(children):
                        children[node].append((byte, child))
                        children.append([])
                    node = child
                terminal_nodes.add(node)
        nodes = range(len(children))
        self._failure = [
            _IN_WORD if node in terminal_nodes else _DEAD_END for node in nodes
        ]
        self._popped = [int(node in terminal_nodes) for node in nodes]

        # Failure links point to shallower nodes, so breadth-first order resolves those nodes first.
        queue = deque([_WORD_START, _IN_WORD])
        while queue:
            parent = queue.popleft()
            for byte, child in children[parent]:
                queue.append(child)
                if child not in terminal_nodes:
                    self._failure[child], n_popped = self._walk(
                        self._failure[parent], (byte,)
                    )
                    self._popped[child] = self._popped[parent] + n_popped

    @classmethod
    def from_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> PieceAutomaton:
        """Build from a WordPiece vocabulary whose continuation pieces start with ``prefix``."""
        pieces = list(pieces)
        return cls(
            (piece.encode() for piece in pieces if not piece.startswith(prefix)),
            (
                piece[len(prefix) :].encode()
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def from_byte_level_file(cls, path: str) -> PieceAutomaton:
        """Build from a byte-level ``tokenizers`` file whose initial pieces start with a space."""
        # These files encode visible Latin-1 bytes as themselves and map the rest to U+0100 onward.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
        vocabulary = json.loads(Path(path).read_bytes())["model"]["vocab"]
        pieces = [
            piece.translate(codepoint_to_byte).encode("latin-1") for piece in vocabulary
        ]
        return cls(
            (piece[1:] for piece in pieces if piece.startswith(b" ")),
            (piece for piece in pieces if not piece.startswith(b" ")),
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a non-empty word, or 0 if greedy matching fails."""
        node, n_pieces = self._walk(_WORD_START, word)
        while node not in (_IN_WORD, _DEAD_END):
            n_pieces += self._popped[node]
            node = self._failure[node]
        return n_pieces if node == _IN_WORD else 0

    def _walk(self, node: int, data: Iterable[int]) -> tuple[int, int]:
        """Consume ``data`` and return the node reached and the number of pieces popped."""
        get_child, n_popped = self._edges.get, 0
        for byte in data:
            while (child := get_child(node << 8 | byte)) is None:
                if node == _DEAD_END:
                    return node, n_popped
                n_popped += self._popped[node]
                node = self._failure[node]
            node = child
        return node, n_popped


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row of ``docs``.

    Words are split on ASCII whitespace and have no length limit. An unmatched word counts as one
    unknown token. Null and empty texts have zero counts, rows with null or duplicate ids are
    counted independently, and other columns are ignored. No shuffle is needed; only the vocabulary
    is broadcast.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)
    schema = docs.select(
        "doc_id", *(lit(0).cast("long").alias(name) for name in _COUNT_COLUMNS)
    ).schema

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            piece_counts = np.fromiter(
                map(automaton_bc.value.count, words.vocabulary), np.int64
            )[words.codes]
            n_unknown = segment_sums(piece_counts == 0, words.bounds)
            n_tokens = segment_sums(piece_counts, words.bounds) + n_unknown
            columns = [batch["doc_id"], np.diff(words.bounds), n_tokens, n_unknown]
            yield pa.record_batch(columns, schema.names)

    return select_texts(docs).mapInArrow(count_batch_tokens, schema)
