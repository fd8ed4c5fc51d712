"""Remove exact and near-duplicate lines across the corpus. No Python workers are used.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character
shingles, where each shingle is hashed once and assigned to one of 60 bins. Lines with too few
distinct shingles to fill the bins get extra hashing rounds (Dahlgaard et al., "Fast Similarity
Sketching", 2017), so equal sets get equal signatures regardless of line length.
Lines with Jaccard similarity ``j`` match in a band of five bins with probability about ``j ** 5``:
at 0.8 they share one of the 12 bands 99% of the time, and at 0.9 almost always. Each member of an
LSH bucket is compared exactly with the bucket's hub, and union-find merges the verified pairs.
If a bucket still spans several components, these are compared with each other in bounded tiles, so
similar lines that share a band always end up in the same component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tickbell.llm.expressions import WORD_PATTERN, bind_once
from tickbell.llm.graph import (
    TILE_KEY,
    connected_components,
    assign_grid_blocks,
    merge_components,
    build_star_edges,
    replicate_to_tiles,
    with_root,
)
from tickbell.llm.steps import Workspace, stored
from tickbell.operators.skew import shuffle_partitions
from tickbell.session import overriding

SHINGLE_CHARS = 8
SIMILARITY_PERCENT = 80
N_BANDS = 12
BAND_ROWS = 5
# A line is hashed for enough rounds to produce about three distinct values per bin.
_MIN_HASH_VALUES = 3 * N_BANDS * BAND_ROWS
# Long lines keep only their smallest hashes, about ten per bin, which almost always fill every bin.
_MAX_HASH_VALUES = 10 * N_BANDS * BAND_ROWS
# Pairs that share fewer bands are rarely similar, so they are prefiltered by bitmap.
_LIKELY_BANDS = 3
_TILE_LINES = 2_000
_BITMAP_WORDS = 16
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(_BITMAP_WORDS)]
_BUCKET_COLUMNS = [f"bucket_{band}" for band in range(N_BANDS)]
_POSITION_COLUMNS = ("doc_id", "text_hash", "line_no")
# The document prefilter bitmap has at most 2 ** 19 words, regardless of the number of documents.
_MARK_WORD_BITS = 19
# Shingle aggregations have many small groups; these settings keep them in Spark's fast hash map.
_SHINGLE_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}
# Edge tables are narrow, so avoid tiny partitions: each task recompiles the stage's generated code.
_LINK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4m",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def dedup_lines(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_chars: int = SHINGLE_CHARS,
) -> DataFrame:
    """Deduplicate similar lines across ``docs`` and add an ``n_removed_lines`` column.

    Text is split on ``\\n``. Two lines match if their sets of ``shingle_chars``-character shingles
    have a Jaccard similarity of at least ``percent``; a shorter line counts as a single shingle.
    Each connected component keeps its first line, ordered by ``doc_id`` and position. Lines without
    words are never removed.

    Null and empty texts are unchanged. Null ids sort first, and different texts with the same id
    are distinguished by hash. Rows with the same id and text count as one document and get the same
    result. Other columns are preserved, and an existing ``n_removed_lines`` is replaced.
    """
    deduplicated = _remove_similar_lines(
        docs.drop("n_removed_lines"), percent, shingle_chars
    )
    return deduplicated.select("row.*", "n_removed_lines")


def drop_repeated_lines(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Like :func:`dedup_lines`, but add no column and drop documents that lose all their words."""
    deduplicated = _remove_similar_lines(docs, percent, SHINGLE_CHARS)
    return deduplicated.filter("keeps_a_line OR n_removed_lines = 0").select("row.*")


def _remove_similar_lines(docs: DataFrame, percent: int, width: int) -> DataFrame:
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    with Workspace(docs.sparkSession, "lines") as workspace:
        first_positions, members = _build_sketches(
            _distinct_lines(rows), width, workspace
        )
        edges = workspace.store(build_star_edges(members, workspace))
        pairs = workspace.store(
            edges.groupBy("node", "hub").agg(count("*").alias("n_bands"))
        )
        candidate_nodes = first_positions.join(
            _distinct_endpoints(pairs).hint("shuffle_hash"), "node", "semi"
        )
        candidate_lines = workspace.store(
            _with_lines(workspace.store(candidate_nodes), rows)
        )
        with overriding(docs.sparkSession, _LINK_SETTINGS):
            roots = _cluster_similar_lines(
                edges, pairs, candidate_lines, percent, width, workspace
            )
            duplicates = _duplicate_line_positions(roots, candidate_lines, workspace)
        retained_lines = stored(
            _retained_line_numbers(first_positions, duplicates), "kept-lines"
        )
    return _rebuild_documents(rows, retained_lines)


def _sketch_settings(df: DataFrame) -> dict[str, str]:
    """Return settings for smaller partitions, as building bands takes several times the text size."""
    return {
        "spark.sql.shuffle.partitions": str(3 * shuffle_partitions(df)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        **_SHINGLE_SETTINGS,
    }


def _has_word(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)


def _shingle_starts(encoded: Column, width: int, char_bytes: int) -> Column:
    """Return the byte offsets of a line's shingles. A fixed-width encoding avoids scanning for them."""
    last_start = greatest(length(encoded) - char_bytes * width + 1, lit(1))
    return sequence(lit(1), last_start, lit(char_bytes))


def _encoded_hashes(encoded: Column, width: int, char_bytes: int) -> Column:
    def hash_shingles(line_bytes: Column) -> Column:
        starts = _shingle_starts(line_bytes, width, char_bytes)
        n_bytes = char_bytes * width
        return transform(
            starts, lambda start: xxhash64(substring(line_bytes, start, n_bytes))
        )

    return bind_once(encoded, hash_shingles)


def _shingle_hashes(line_col: str, width: int) -> Column:
    return _encoded_hashes(encode(line_col, "UTF-32"), width, 4)


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer does not recompute it for each use."""
    return explode(array(value))


def _n_rounds(n_shingles: Column) -> Column:
    return ceil(_MIN_HASH_VALUES / n_shingles)


def _explode_rounds(n_shingles: Column) -> Column:
    return explode(sequence(lit(0), _n_rounds(n_shingles) - 1))


def _count_shingles(encoded: Column, width: int) -> Column:
    """Count the shingles in a UTF-16 line, including duplicates."""
    return greatest(length(encoded) / 2 - width + 1, lit(1))


def _distinct_lines(rows: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its ``key``, first position and ``rarity`` (0 to 15)."""
    lines = rows.select(
        "doc_id",
        "text_hash",
        posexplode(split("row.text", "\n")).alias("line_no", "line"),
    )
    return (
        lines.filter(_has_word(col("line")))
        .groupBy(xxhash64("line").alias("key"))
        .agg(
            F.min(struct(*_POSITION_COLUMNS, "line")).alias("first"),
            expr("greatest(15 - int(log2(count(*))), 0) AS rarity"),
        )
        .select("key", "first.*", "rarity")
        # Always true. Prevents the count from being pruned, so all consumers reuse one shuffle.
        .filter("rarity >= 0")
    )


def _build_sketches(
    lines: DataFrame, width: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the position of each line's ``node``, and its ``bucket`` for each non-empty band.

    The rare characters encoded as UTF-16 surrogate pairs count as two characters here, but as one
    in the exact comparison.
    """
    with overriding(lines.sparkSession, _sketch_settings(lines)):
        signatures = workspace.store(_signatures_by_length(lines, width))
    incomplete = signatures.filter("wide IS NOT NULL").selectExpr("node AS key", "wide")
    with overriding(lines.sparkSession, _SHINGLE_SETTINGS):
        recomputed = workspace.store(
            _signatures_by_shingle_set(incomplete, width).select(
                "key", *_BUCKET_COLUMNS
            )
        )
    sketches = (
        signatures.filter("wide IS NULL")
        .select("node", *_BUCKET_COLUMNS)
        .union(recomputed)
    )
    members = sketches.select(explode(array(*_BUCKET_COLUMNS)).alias("bucket"), "node")
    return signatures.select("node", *_POSITION_COLUMNS), members.filter(
        "bucket IS NOT NULL"
    )


def _signatures_by_length(lines: DataFrame, width: int) -> DataFrame:
    """Return each line's ``node``, position and buckets, choosing the hash count by line length.

    The high bits of a node id hold the line's rarity, so a bucket's hub is the likeliest original.
    Buckets are final if every bin is filled, or if no hash was filtered out and the distinct
    shingles need no more rounds. The signature alone usually proves this, which avoids a distinct
    count. All other lines keep their UTF-16 text in ``wide`` so their signature can be recomputed.
    """
    encoded = encode("line", "UTF-16BE")
    min_distinct = col("n_proven")
    n_starts = _count_shingles(encoded, width)

    def needs_more_rounds(n_shingles: Column) -> Column:
        return _n_rounds(n_shingles) > _n_rounds(n_starts)

    n_distinct = size(array_distinct(_encoded_hashes(encoded, width, 2)))
    max_starts = greatest(octet_length("line") - width + 1, lit(1))
    may_lack_hashes = (max_starts > _MAX_HASH_VALUES) | (
        _n_rounds(min_distinct) > _n_rounds(max_starts)
    )
    lacks_hashes = (n_starts > _MAX_HASH_VALUES) | (
        needs_more_rounds(min_distinct) & needs_more_rounds(n_distinct)
    )
    signatures = _aggregate_signatures(
        _candidate_min_hashes(lines.select("key", encoded.alias("wide")), width)
    )
    # A long line with very few distinct shingles may have had all its hashes filtered out.
    all_bins_filled = coalesce("filled", lit(False))
    return lines.join(signatures.hint("merge"), "key", "left").select(
        expr("shiftleft(bigint(rarity - 8), 60) | shiftrightunsigned(key, 4) AS node"),
        *_POSITION_COLUMNS,
        *_BUCKET_COLUMNS,
        when(~all_bins_filled & may_lack_hashes, when(lacks_hashes, encoded)).alias(
            "wide"
        ),
    )


def _candidate_min_hashes(lines: DataFrame, width: int) -> DataFrame:
    """Return the hashes expected to fill each UTF-16 line's bins, assuming few duplicate shingles."""
    n_starts = _count_shingles(col("wide"), width)
    lines_with_limit = lines.withColumn(
        "limit", ceil((_MAX_HASH_VALUES << 48) / n_starts)
    )
    shingles = _with_shingles(
        lines_with_limit.withColumn("round", _explode_rounds(n_starts)), width
    )
    # Raising the limit is harmless. Making it nondeterministic stops the optimizer hashing twice.
    limit = greatest("limit", spark_partition_id()).alias("limit")
    return shingles.select("key", "round", _round_hash(), limit).filter("draw < limit")


def _signatures_by_shingle_set(lines: DataFrame, width: int) -> DataFrame:
    """Compute signatures of UTF-16 lines from all the hashes their distinct shingles require."""
    lines = lines.repartition(shuffle_partitions(lines), "key")
    first_starts = (
        _with_shingles(lines, width)
        .groupBy("key", xxhash64("shingle"))
        .agg(F.min("start").alias("start"))
        .groupBy("key")
        .agg(collect_list("start").alias("starts"))
    )
    lines_with_starts = lines.join(first_starts.hint("shuffle_hash"), "key")
    rounds = lines_with_starts.withColumn("round", _explode_rounds(size("starts")))
    return _aggregate_signatures(
        _shingles_at(rounds, col("starts"), width).select("key", "round", _round_hash())
    )


def _with_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Explode the UTF-16 text in ``wide`` into one row per ``shingle``."""
    return _shingles_at(lines, _shingle_starts(col("wide"), width, 2), width)


def _shingles_at(lines: DataFrame, starts: Column, width: int) -> DataFrame:
    exploded = lines.withColumn("start", explode(starts))
    return exploded.withColumn("shingle", substring("wide", col("start"), 2 * width))


def _round_hash() -> Column:
    """Return a 48-bit hash of ``round`` and ``shingle``, aliased as ``draw``."""
    return shiftrightunsigned(xxhash64("round", "shingle"), 16).alias("draw")


def _aggregate_signatures(hashes: DataFrame) -> DataFrame:
    """Return each ``key`` with its buckets, whether all its bins are ``filled``, and ``n_proven``.

    In the first round, each shingle sets one of its band's 64 bits. Equal shingles set the same
    bit, so ``n_proven``, the number of set bits, is a lower bound on the distinct shingle count.
    """
    # Each value packs bin, round and hash, from high bits to low. XOR with a bin's index makes that
    # bin's own values sort first, and falls back to another bin if it is empty (densification).
    value = f"shiftleft(draw % {BAND_ROWS}, 56) | shiftleft(round, 48) | draw"
    min_hashes = [
        expr(f"min(value ^ {bin_index << 56}L)") for bin_index in range(BAND_ROWS)
    ]
    bucket_exprs = (
        f"max(IF(band = {band}, bucket, NULL)) AS {name}"
        for band, name in enumerate(_BUCKET_COLUMNS)
    )
    return (
        hashes.withColumn("value", expr(value))
        .groupBy("key", expr(f"draw % {N_BANDS} AS band"))
        .agg(
            xxhash64(*min_hashes).alias("bucket"),
            (greatest(*min_hashes) < 1 << 56).alias("filled"),
            expr("bit_or(IF(round = 0, 1L << int(draw >> 42), 0)) AS bits"),
        )
        .groupBy("key")
        .agg(
            *map(expr, bucket_exprs),
            expr(f"count_if(filled) = {N_BANDS} AS filled"),
            expr("sum(bit_count(bits)) AS n_proven"),
        )
    )


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("node", "hub")).alias("node")).distinct()


def _by_document(rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a lookup table with at most one row per document."""
    lookup = lookup.withColumnsRenamed({"doc_id": "own_id", "text_hash": "own_hash"})
    same_document = expr("doc_id <=> own_id AND text_hash = own_hash")
    return rows.join(lookup.hint("shuffle_hash"), same_document, how)


def _prefilter_documents(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Filter to the documents where ``nodes`` first occur, allowing a few false positives.

    A broadcast bitmap avoids shuffling the documents.
    """
    word_index = shiftrightunsigned("text_hash", 64 - _MARK_WORD_BITS)
    bit_mask = "1L << int(text_hash & 63)"
    bitmap = nodes.groupBy(word_index.alias("word")).agg(
        expr(f"bit_or({bit_mask}) AS marks")
    )
    in_bitmap = (word_index == col("word")) & expr(f"(marks & {bit_mask}) != 0")
    return rows.join(broadcast(bitmap), in_bitmap, "semi")


def _with_lines(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Fetch each node's ``line`` from the document where it first occurs."""
    nodes_by_doc = (
        nodes.repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(collect_list(struct("node", "line_no")).alias("wanted"))
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["line_no"]])
        )

    node_lines = inline(bind_once(split("row.text", "\n"), attach_lines))
    matched_docs = _by_document(
        _prefilter_documents(rows, nodes), nodes_by_doc, "inner"
    )
    return matched_docs.select("doc_id", "text_hash", node_lines).distinct()


def _cluster_similar_lines(
    edges: DataFrame,
    pairs: DataFrame,
    lines: DataFrame,
    percent: int,
    width: int,
    workspace: Workspace,
) -> DataFrame:
    """Cluster similar lines that share a bucket, comparing with its hub and then across components."""
    unlikely_pairs = pairs.filter(col("n_bands") < _LIKELY_BANDS)
    with overriding(lines.sparkSession, _SHINGLE_SETTINGS):
        bitmaps = workspace.store(
            _build_bitmaps(_distinct_endpoints(unlikely_pairs), lines, width)
        )
    likely_pairs = pairs.filter(col("n_bands") >= _LIKELY_BANDS).select("node", "hub")
    candidate_pairs = workspace.store(
        likely_pairs.union(_filter_pairs_by_bitmap(unlikely_pairs, bitmaps, percent))
    )
    roots = connected_components(
        _verify_pairs(candidate_pairs, lines, percent, width), workspace
    )

    members = with_root(
        edges.selectExpr("bucket AS group", "node"), roots, "node", "component"
    )
    grid_members = workspace.store(
        assign_grid_blocks(workspace.store(members), lit(1), _TILE_LINES, workspace)
    )
    missing = grid_members.select("node").distinct().join(bitmaps, "node", "anti")
    with overriding(lines.sparkSession, _SHINGLE_SETTINGS):
        grid_members = workspace.store(
            grid_members.join(
                bitmaps.union(_build_bitmaps(missing, lines, width)), "node"
            )
        )
    cross_component_pairs = workspace.store(
        _cross_component_candidates(grid_members, percent)
    )
    return merge_components(
        roots, _verify_pairs(cross_component_pairs, lines, percent, width), workspace
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def similarity_predicate(hub_size: str) -> str:
        return f"100L * (n_own - n_union + {hub_size}) >= {percent}L * n_union"

    line_pairs = pairs.join(lines.select("node", "line"), "node").join(
        lines.selectExpr("node AS hub", "line AS hub_line"), "hub"
    )
    node_hashes = _shingle_hashes("line", width)
    hub_hashes = _shingle_hashes("hub_line", width)
    hash_arrays = struct(node_hashes.alias("own"), hub_hashes.alias("other"))
    # array_union preserves order, so a sentinel after the first array also gives its distinct count.
    return (
        line_pairs.select("node", "hub", inline(array(hash_arrays)))
        .withColumn(
            "joined", _evaluate_once(expr("array_union(concat(own, array(0L)), other)"))
        )
        .selectExpr(
            "*", "array_position(joined, 0) - 1 AS n_own", "size(joined) - 1 AS n_union"
        )
        .filter(similarity_predicate("size(other)"))
        .filter(similarity_predicate("size(array_distinct(other))"))
        .select("node", "hub")
    )


def _build_bitmaps(nodes: DataFrame, lines: DataFrame, width: int) -> DataFrame:
    """Return each node's shingle set ``size`` and a bitmap in which each shingle toggles one bit."""
    word_exprs = (
        f"bit_or(IF(word = {i}, bits, 0)) AS {name}"
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        lines.join(nodes.hint("shuffle_hash"), "node", "semi")
        .select("node", _evaluate_once(_shingle_hashes("line", width)).alias("hashes"))
        .select("node", _evaluate_once(array_distinct("hashes")).alias("shingles"))
        .selectExpr("node", "explode(shingles) AS shingle")
        .groupBy(
            "node", expr(f"shiftrightunsigned(shingle, 6) % {_BITMAP_WORDS} AS word")
        )
        .agg(expr("count(*) AS size"), expr("bit_xor(1L << int(shingle & 63)) AS bits"))
        .groupBy("node")
        .agg(expr("sum(size) AS size"), *map(expr, word_exprs))
    )


def _bitmap_filter_sql(percent: int) -> str:
    """Build a SQL predicate that compares the bitmaps aliased as ``own`` and ``other``.

    Their Hamming distance is a lower bound on the number of shingles in which the sets differ, so
    the predicate rejects nearly all dissimilar pairs and never a similar one.
    """
    hamming_distance = " + ".join(
        f"bit_count(own.{name} ^ other.{name})" for name in _BITMAP_COLUMNS
    )
    return f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (own.size + other.size)"


def _filter_pairs_by_bitmap(
    pairs: DataFrame, bitmaps: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs that pass the bitmap filter."""
    return (
        pairs.join(bitmaps.alias("own"), "node")
        .join(bitmaps.withColumnRenamed("node", "hub").alias("other"), "hub")
        .filter(_bitmap_filter_sql(percent))
        .select("node", "hub")
    )


def _cross_component_candidates(grid_members: DataFrame, percent: int) -> DataFrame:
    """Return the same-bucket pairs from different components that pass the bitmap filter."""
    probes, targets = replicate_to_tiles(
        grid_members, "node", "component", "size", *_BITMAP_COLUMNS
    )
    return (
        probes.alias("own")
        .join(targets.alias("other"), TILE_KEY)
        .filter("own.component != other.component")
        .filter(_bitmap_filter_sql(percent))
        .selectExpr(
            "greatest(own.node, other.node) AS node",
            "least(own.node, other.node) AS hub",
        )
        .distinct()
    )


def _duplicate_line_positions(
    roots: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the positions of all lines except the first in each component."""
    members = workspace.store(with_root(lines.drop("line"), roots, "node", "root"))
    first_nodes = members.groupBy("root").agg(
        min_by("node", struct(*_POSITION_COLUMNS)).alias("node")
    )
    return members.join(first_nodes, "node", "anti").select(*_POSITION_COLUMNS)


def _retained_line_numbers(
    first_positions: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the non-duplicate line numbers of each document that retains at least one line.

    They are aggregated into 64-bit bitmaps, which is much cheaper than collecting a list row by row.
    """
    positions = first_positions.selectExpr(*_POSITION_COLUMNS, "false AS later").union(
        duplicates.selectExpr(*_POSITION_COLUMNS, "true")
    )
    bit_mask = "1L << (line_no & 63)"
    line_numbers = "filter(sequence(base, last), n -> bit_get(bits, n & 63) = 1)"
    return (
        positions.repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash", expr("line_no & ~63 AS base"))
        .agg(
            expr(f"bit_or({bit_mask}) & ~bit_or(IF(later, {bit_mask}, 0)) AS bits"),
            F.max("line_no").alias("last"),
        )
        .filter("bits != 0")
        .groupBy("doc_id", "text_hash")
        .agg(expr(f"flatten(collect_list({line_numbers})) AS kept"))
    )


def _rebuild_documents(rows: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each document's text from its retained lines and its blank lines."""

    def rebuild_text(lines: Column) -> Column:
        blank_line_numbers = F.filter(
            sequence(lit(0), size(lines) - 1), lambda i: ~_has_word(lines[i])
        )

        def join_lines(line_numbers: Column) -> Column:
            return struct(
                array_join(transform(line_numbers, lambda i: lines[i]), "\n").alias(
                    "text"
                ),
                (size(lines) - size(line_numbers))
                .cast("long")
                .alias("n_removed_lines"),
            )

        unchanged = struct("row.text", lit(0).cast("long").alias("n_removed_lines"))
        rebuilt = bind_once(
            sort_array(concat(coalesce("kept", array()), blank_line_numbers)),
            join_lines,
        )
        return when(size("kept") == size(lines), unchanged).otherwise(rebuilt)

    lines = split(coalesce("row.text", lit("")), "\n")
    text = when(col("row.text").isNotNull(), col("new.text"))
    return (
        _by_document(rows, retained_lines, "left")
        .withColumn("new", _evaluate_once(bind_once(lines, rebuild_text)))
        .withColumn("row", col("row").withField("text", text))
        .selectExpr("row", "new.n_removed_lines", "kept IS NOT NULL AS keeps_a_line")
    )
