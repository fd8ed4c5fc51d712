"""Queries that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tickbell.llm import pii, quality
from tickbell.llm.html_extraction import extract_main_text
from tickbell.llm.line_dedup import dedup_lines
from tickbell.llm.mixing import mix_sources
from tickbell.llm.near_dedup import find_near_duplicates
from tickbell.llm.packing import pack_pieces
from tickbell.llm.search import top_k, filter_finite_vectors
from tickbell.llm.steps import read_corpus_table
from tickbell.llm.substrings import dedup_substrings
from tickbell.llm.token_counts import PieceAutomaton, count_tokens
from tickbell.llm.tokenizing import tokenize_documents, tokenizer_file

QUANTIZATION_STEPS = 256
QUERY_ID_STEP = 50
N_NEIGHBOURS = 5
_REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized word budget from the sources at 95% of the maximum entropy."""
    sampled = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return sampled.select(
        "doc_id", "source", "epoch", "n_tokens", "position", "weight", "exponent"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours, excluding self, of each quantized vector with id divisible by 50."""
    quantized = transform(
        "embedding", lambda x: floor(QUANTIZATION_STEPS * x.cast("double"))
    )
    vectors = filter_finite_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return top_k(queries, vectors, N_NEIGHBOURS, exclude_self=True)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its token id checksum, sequence id and offset."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, a too-short-or-repetitive flag, and whether it passes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = quality.evaluate_quality(docs, report=_REPORTED_SIGNALS)
    base_failed = quality.TOO_SHORT.rejects(
        evaluated
    ) | quality.REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *_REPORTED_SIGNALS, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate spans and a digest of the remaining words."""
    deduped = dedup_substrings(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s\s++|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest, "spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind, and a digest of the format-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.FORMATS
        ),
        sha2(serialize_spans(filter_spans(*pii.FORMATS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(pii.DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduped = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", "n_removed_lines", "text")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy word-piece tokenization."""
    automaton = PieceAutomaton.from_byte_level_file(tokenizer_file())
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), automaton)
