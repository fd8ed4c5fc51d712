"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last preserve the input
schema. The last returns one row per piece with its token ids and its position in a packed sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tickbell.llm.line_dedup import drop_repeated_lines
from tickbell.llm.mixing import MixTarget, sample_documents
from tickbell.llm.near_dedup import drop_near_duplicates
from tickbell.llm.packing import pack_pieces
from tickbell.llm.quality import drop_low_quality
from tickbell.llm.steps import read_corpus_table, stored
from tickbell.llm.tokenizing import tokenize_documents, tokenizer_file

# Mixing follows deduplication, so downsample large sources and never repeat a document.
MIX = MixTarget(budget_share=0.8, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents left with no words."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using temperature-scaled source weights."""
    return sample_documents(docs, MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 2,048 tokens."""
    pieces = tokenize_documents(docs, tokenizer_file())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``sf_dir/documents.parquet``, storing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
