"""Pack document pieces into as few fixed-size training sequences as possible.

Spark hash-partitions the pieces into pools of bounded size, each with a representative length
distribution. Each pool is packed with best-fit decreasing and then improved by local search: an
underfull bin swaps zero, one or two of its pieces for a piece from another bin whenever that raises
the sum of squared loads. This concentrates free space in a few bins until they are empty.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickbell.llm.steps import stored
from tickbell.llm.tokenizing import SEQUENCE_TOKENS
from tickbell.operators.skew import shuffle_partitions

POOL_PIECES = 20_000


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Every row is assigned once, including duplicates and null ids, and ties in length are broken by
    id. A null length is treated as 0; a length below 0 or above ``capacity`` raises an error. Other
    columns are preserved, and existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "piece",
        coalesce("length", lit(0)).alias("length"),
        struct("*").alias("row"),
    )
    numbered = stored(numbered, "pieces")
    n_pools = max(1, math.ceil(numbered.count() / pool_pieces))
    pool = pmod(xxhash64("row_no"), lit(n_pools))

    def pack_pool(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "row_no")]
        )
        bin_ids, offsets = assign_bins(rows["length"].to_pylist(), capacity)
        sequence_ids = (key[0].as_py() << 32) + bin_ids
        return pa.table(
            {"row_no": rows["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        numbered.select(pool.alias("pool"), "row_no", "doc_id", "piece", "length")
        .repartition(shuffle_partitions(pieces), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, "row_no BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return numbered.join(assignments, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
        )
    )


def assign_bins(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and the offset within that bin for each piece in a pool."""
    if lengths and not 0 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"piece lengths must be between 0 and {capacity}")
    indices_by_length = defaultdict(list)
    for i in reversed(range(len(lengths))):
        indices_by_length[lengths[i]].append(i)
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_id, items in enumerate(
        improve_packing(best_fit_decreasing(lengths, capacity), capacity)
    ):
        load = 0
        for length in items:
            i = indices_by_length[length].pop()
            bin_ids[i], offsets[i] = bin_id, load
            load += length
    return bin_ids, offsets


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(by_free_space, (length, 0))
        free_space, bin_id = (
            by_free_space.pop(idx)
            if idx < len(by_free_space)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(length)
        insort(by_free_space, (free_space - length, bin_id))
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Swap pieces between underfull bins until no swap helps or the bin count hits its lower bound."""
    min_bins = max(1, math.ceil(sum(map(sum, bins)) / capacity))
    while len(bins) > min_bins and _RebalancePass(bins, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _RebalancePass:
    """A local search pass over underfull bins, fullest first, swapping pieces with unvisited bins."""

    def __init__(self, bins: list[list[int]], capacity: int) -> None:
        self._capacity = capacity
        self._bins = sorted(
            (items for items in bins if sum(items) < capacity), key=sum, reverse=True
        )
        self._holders: dict[int, list[int]] = defaultdict(list)
        for bin_id, items in enumerate(self._bins):
            for length in items:
                self._holders[length].append(bin_id)
        self._on_offer = sorted(self._holders)

    def run(self) -> bool:
        """Rebalance the bins in place and return whether any swap was made."""
        swapped = False
        for bin_id, items in enumerate(self._bins):
            for length in items:
                self._withdraw(length, bin_id)
            while items and (swap := self._best_trade(items)):
                self._trade(items, *swap)
                swapped = True
        return swapped

    def _best_trade(self, items: list[int]) -> tuple[int, tuple[int, ...]] | None:
        """Return the incoming length and outgoing lengths that maximize this bin's load, or None."""
        load = sum(items)
        free_space = self._capacity - load
        distinct = sorted(set(items))
        equal_pairs = [
            (length, length) for length in distinct if items.count(length) > 1
        ]
        best_swap, best_gain = None, 0
        for outgoing in [
            (),
            *combinations(distinct, 2),
            *equal_pairs,
            *combinations(distinct, 1),
        ]:
            if best_gain == free_space:
                break
            idx = bisect_right(self._on_offer, sum(outgoing) + free_space)
            gain = self._on_offer[idx - 1] - sum(outgoing) if idx else 0
            if gain > best_gain:
                incoming = self._on_offer[idx - 1]
                # The sum of squared loads grows iff this bin ends up fuller than the other bin was.
                if load + gain > sum(self._bins[self._holders[incoming][-1]]):
                    best_swap, best_gain = (incoming, outgoing), gain
        return best_swap

    def _trade(
        self, items: list[int], incoming: int, outgoing: tuple[int, ...]
    ) -> None:
        other_bin_id = self._holders[incoming][-1]
        self._withdraw(incoming, other_bin_id)
        self._bins[other_bin_id].remove(incoming)
        items.append(incoming)
        for length in outgoing:
            items.remove(length)
            self._bins[other_bin_id].append(length)
            if not self._holders[length]:
                insort(self._on_offer, length)
            insort(self._holders[length], other_bin_id)

    def _withdraw(self, length: int, bin_id: int) -> None:
        bin_ids = self._holders[length]
        del bin_ids[bisect_left(bin_ids, bin_id)]
        if not bin_ids:
            del self._on_offer[bisect_left(self._on_offer, length)]
