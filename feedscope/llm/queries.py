"""Queries that run the corpus operators on a data directory, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.chat import render_perspectives
from feedscope.llm.decontamination import flag_contaminated
from feedscope.llm.language import LanguageModel, fit_language_model, identify_languages
from feedscope.llm.lines import dedup_lines
from feedscope.llm.packing import pack_documents
from feedscope.llm.quality import score_quality
from feedscope.llm.sharding import assign_shards
from feedscope.llm.simhash import group_near_duplicates
from feedscope.llm.texts import text_bytes
from feedscope.llm.tokens import count_prefix_tokens
from feedscope.llm.toxicity import fit_toxicity_model, score_toxicity
from feedscope.queries.dataset import table_path

SHARDS, TOKEN_LIMIT, FOLDS = 40, 1024, 5
TOKENIZER = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out() -> Column:
    """Flag the 20% of documents held out from training. Null ids are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return (F.zeroifnull(fold) == 0).alias("held_out")


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on the training split."""
    return fit_language_model(read_table(spark, data_dir).filter(~held_out()))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with roles as speakers."""
    return render_perspectives(
        read_table(spark, data_dir, "conversations"), speaker="role"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    digest = F.sha2(text_bytes(), 256).alias("kept_sha256")
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out(), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality probability and filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_quality(read_table(spark, data_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with spans for multilingual documents."""
    predictions_df = identify_languages(
        read_table(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", "score", "accepted", "spans"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size."""
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(read_table(spark, data_dir), SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(read_table(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the characters that fit within the token limit."""
    counts_df = count_prefix_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(), TOKEN_LIMIT
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "chars_in_budget"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token placements in training sequences of five allowed lengths."""
    return pack_documents(
        count_prefix_tokens(read_table(spark, data_dir), resolve_tokenizer_path())
    )
