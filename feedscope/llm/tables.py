"""Shared join and intermediate storage helpers for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.operators.joins import broadcast_if_small
from feedscope.session import get_shuffle_partitions
from feedscope.workspace import new_scratch_path


def store(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write a large DataFrame to the shared scratch directory as Parquet and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a large lookup table with one row per `join_key`.

    The salt is derived from the `salt_by` column. Lookup rows are replicated only for salts
    that occur with their key, so rare keys add no overhead. `df` is scanned twice.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], how).drop("_salt")


def exclude_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is not in `ids_df`, using a null-safe anti join."""
    return _filter_by_ids(docs, ids_df, "left_anti")


def keep_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is in `ids_df`, using a null-safe semi join."""
    return _filter_by_ids(docs, ids_df, "left_semi")


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(ids_df.select(F.col("doc_id").alias("listed_id")))
    return docs.join(lookup_df, docs["doc_id"].eqNullSafe(lookup_df["listed_id"]), how)
