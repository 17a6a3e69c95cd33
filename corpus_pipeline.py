"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns;
the last returns the position of each document's tokens in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.decontamination import drop_contaminated
from feedscope.llm.language import drop_unidentified
from feedscope.llm.lines import strip_repeated_lines
from feedscope.llm.packing import pack_documents
from feedscope.llm.queries import (
    train_language_model,
    read_table,
    resolve_tokenizer_path,
)
from feedscope.llm.simhash import drop_near_duplicates
from feedscope.llm.tables import store
from feedscope.llm.tokens import count_prefix_tokens


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages labelled in `sf_dir`."""
    return drop_unidentified(docs, train_language_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in its first document, and recompute `n_chars` if present."""
    deduplicated = strip_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per SimHash cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens in the remaining documents and pack them into sequences."""
    return pack_documents(count_prefix_tokens(docs, resolve_tokenizer_path()))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
