"""Find groups of nearly equal documents by MinHash.

1. Every document is sketched once, and documents with equal shingle sets are folded into one node.
2. Nodes that agree in a band share a bucket. Each is compared, on full sets, with the bucket's hub
   only, so a bucket costs one comparison per member. Union-find joins the confirmed links.
3. Stars can miss two members that resemble each other but not their hub. So buckets that still span
   several components are gathered into neighbourhoods and settled exactly, in tiles of bounded size
   that return only links which join components. A bucket within one component costs nothing here.

A pair at 75 per cent is lost only if it agrees in fewer than ``LEAST_SHARED_BANDS`` of the 64
bands, which happens about once in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    row_number,
)

from tickbell.llm import shingles
from tickbell.llm.graph import (
    TILE_KEY,
    connected_components,
    assign_grid_blocks,
    merge_components,
    build_star_edges,
    replicate_to_tiles,
    with_root,
)
from tickbell.llm.steps import Workspace, stored, select_texts
from tickbell.llm.words import slice_batches

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MIN_SHARED_BANDS = 5
BLOCK_BYTES = 1 << 20
_LINKABLE_FILTER = "doc_id IS NOT NULL AND n_shingles > 0"


def find_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``shingle_words`` consecutive words, in ASCII lower case,
    overlap by ``percent`` of their union. ``component_id`` is the least id that links lead to, and
    that document is ``kept``. A shorter text is one shingle; a null or wordless text has none and
    stays alone, as does a row with a null id. Rows that share an id share a component. Other
    columns are ignored. The bands are sized for a ``percent`` of 75 or more.
    """
    texts = select_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        sketches = work.store(_build_sketches(texts, shingle_words))
        nodes = work.store(_dedup_by_fingerprint(sketches))
        banded = nodes.select(explode("bands").alias("bucket"), "node")
        edges = work.store(build_star_edges(banded, work))
        tied = edges.select(explode(array("node", "hub")).alias("node")).distinct()
        candidates = work.store(
            texts.toDF("node", "text").join(tied, "node", "semi").distinct()
        )
        pairs = edges.select("node", "hub").distinct()
        roots = connected_components(
            _verify_pairs(pairs, candidates, percent, shingle_words), work
        )

        members = edges.select("bucket", "node").union(
            edges.select("bucket", "hub").distinct()
        )
        members = work.store(with_root(members, roots, "node", "component"))
        unsettled = work.store(
            _find_candidate_groups(members, work).join(candidates, "node")
        )
        missed = _find_missing_edges(
            unsettled, work, percent, shingle_words, block_bytes
        )
        roots = merge_components(roots, missed, work)
        result = stored(_assign_component_ids(sketches, nodes, roots), "groups")
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """The rows whose id :func:`near_duplicates` keeps, with all their columns unchanged."""
    # Stored by themselves, few copies are known to be few, and the texts need not be shuffled.
    copies = stored(
        find_near_duplicates(docs, percent).filter("NOT kept").select("doc_id"),
        "copies",
    )
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "anti")


def _build_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = shingles.shingle_sets(batch["text"], width)
            keys = shingles.band_keys(shingles.minhash_signatures(sets))
            offsets = np.arange(0, keys.size + 1, shingles.N_BANDS, np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.fromiter(map(len, sets), np.int64),
                    "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                    "bands": pa.ListArray.from_arrays(offsets, keys.ravel()),
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, bands ARRAY<BIGINT>"
    return texts.mapInArrow(sketch, schema)


def _dedup_by_fingerprint(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter(_LINKABLE_FILTER)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), any_value("bands").alias("bands"))
    )


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Every document with the root of the node that it was folded into, or else its own id."""
    labels = with_root(
        nodes.select("fingerprint", "node"), roots, "node", "component_id"
    )
    return (
        sketches.filter(_LINKABLE_FILTER)
        .join(labels, "fingerprint")
        .select("doc_id", "n_shingles", "component_id")
        .union(
            sketches.filter(f"NOT ({_LINKABLE_FILTER})").select(
                "doc_id", "n_shingles", "doc_id"
            )
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """The pairs of ``node`` and ``hub`` whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", "hub_text"):
            distinct = pa.concat_arrays(
                [batch["text"], batch["hub_text"]]
            ).dictionary_encode()
            sets = shingles.shingle_sets(distinct.dictionary, width)
            own, hub = distinct.indices.to_numpy().reshape(2, -1)
            sizes = np.fromiter(map(len, sets), np.int64)
            common = (np.intersect1d(sets[a], sets[b], True) for a, b in zip(own, hub))
            shared = np.fromiter(map(len, common), np.int64)
            similar = shingles.are_similar(shared, sizes[own], sizes[hub], percent)
            yield batch.select(["node", "hub"]).filter(similar)

    both = pairs.join(texts, "node").join(texts.toDF("hub", "hub_text"), "hub")
    return both.mapInArrow(confirm, "node BIGINT, hub BIGINT")


def _find_candidate_groups(members: DataFrame, work: Workspace) -> DataFrame:
    """Each ``node`` that may lack a link, with its ``component`` and neighbourhood ``group``.

    The ends of such a link share ``LEAST_SHARED_BANDS`` buckets that span components. They still
    meet if each node leaves its largest few, where common passages bring strangers together.
    """
    spanning = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            (F.min("component") < F.max("component")).alias("spans"),
        )
        .filter("spans")
    )
    largest_first = Window.partitionBy("node").orderBy(desc("size"), "bucket")
    remaining = work.store(
        members.join(work.store(spanning), "bucket")
        .withColumn("place", row_number().over(largest_first))
        .filter(col("place") >= MIN_SHARED_BANDS)
        .select("bucket", "node", "component")
    )
    least = work.store(
        remaining.groupBy("bucket").agg(F.min("component").alias("least"))
    )
    touching = remaining.join(least, "bucket").select("component", "least").distinct()
    nodes = remaining.select("node", "component").distinct()
    return with_root(nodes, connected_components(touching, work), "component", "group")


def _find_missing_edges(
    unsettled: DataFrame, work: Workspace, percent: int, width: int, block_bytes: int
) -> DataFrame:
    """Links between the components of each ``group``, enough to join all that belong together."""
    placed = assign_grid_blocks(unsettled, octet_length("text"), block_bytes, work)
    probes, others = replicate_to_tiles(placed, "component", "text")

    def settle(tile: pa.Table) -> pa.Table:
        sets = shingles.shingle_sets(tile["text"].combine_chunks(), width)
        probing = tile["probes"].to_numpy()
        links = _spanning_forest_edges(
            sets, tile["component"].to_numpy(), probing, percent
        )
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    tiles = probes.withColumn("probes", lit(True)).union(others.select("*", lit(False)))
    return tiles.groupBy(TILE_KEY).applyInArrow(settle, "node BIGINT, root BIGINT")


def _spanning_forest_edges(
    sets: list[np.ndarray], labels: np.ndarray, probing: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """A spanning forest of the components that a tile's probes link to its other sets."""
    probes = np.flatnonzero(probing)
    others = np.flatnonzero(~probing)
    if not len(others):
        return []
    sizes, labels, links = np.fromiter(map(len, sets), np.int64), labels.copy(), []
    found = shingles.count_shared_shingles(
        [sets[i] for i in probes], [sets[i] for i in others]
    )
    for probe, shared in zip(probes, found):
        similar = shingles.are_similar(shared, sizes[probe], sizes[others], percent)
        joined = np.unique(labels[others[similar & (labels[others] != labels[probe])]])
        links.extend((labels[probe], label) for label in joined)
        labels[np.isin(labels, joined)] = labels[probe]
    return links
