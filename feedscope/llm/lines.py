"""Deduplicate lines across documents to remove boilerplate such as menus and licences."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.line_runs import HASH_COLUMNS, LineHashIndex
from feedscope.llm.tables import store
from feedscope.workspace import new_scratch_path

MIN_KEY_CHARACTERS = 10
BATCHES, FANOUT = 4, 2


def dedup_lines(
    docs: DataFrame,
    min_characters: int = MIN_KEY_CHARACTERS,
    batches: int = BATCHES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `n_dropped` columns.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose
    key has at least `min_characters` are kept only in the smallest `doc_id` containing that key,
    including any repeats within that document. Keys are compared by a 128-bit hash.

    All rows and columns are preserved, but existing `n_lines` and `n_dropped` are overwritten.
    A null or empty text counts as one empty line and is left unchanged. Rows that share an id
    count as one document, and null ids sort last.

    The corpus is processed in `batches` id ranges against a new index; use `dedup_batch` to
    deduplicate incrementally against a persistent one.
    """
    return _flatten_with_counts(_dedup_corpus(docs, min_characters, batches, fanout))


def strip_repeated_lines(
    docs: DataFrame, min_characters: int = MIN_KEY_CHARACTERS
) -> DataFrame:
    """Like `dedup_lines`, but return only the input columns."""
    return _dedup_corpus(docs, min_characters, BATCHES, FANOUT).select("row.*")


def dedup_batch(
    docs: DataFrame,
    index: LineHashIndex,
    batch_id: int,
    min_characters: int = MIN_KEY_CHARACTERS,
) -> DataFrame:
    """Like `dedup_lines`, but also drop lines indexed by earlier batches, regardless of id."""
    lines = store(_hash_lines(docs, min_characters), "lines")
    return _flatten_with_counts(
        _rebuild_documents(docs, lines, index.add(batch_id, lines))
    )


def _dedup_corpus(
    docs: DataFrame, min_characters: int, batches: int, fanout: int
) -> DataFrame:
    spark = docs.sparkSession
    ids = docs.select(F.col("doc_id").cast("long"))
    bounds = ids.approxQuantile("doc_id", [n / batches for n in range(batches)], 0.01)[
        1:
    ]
    batch_id = sum(((F.col("owner") > bound).cast("int") for bound in bounds), F.lit(0))
    lines = store(
        _hash_lines(docs, min_characters).withColumn("batch", batch_id),
        "lines",
        "batch",
    )
    index = LineHashIndex(spark, new_scratch_path(spark, "line-runs"), fanout)
    first_seen_dfs = [
        index.add(n, lines.filter(F.col("batch") == n)) for n in range(len(bounds) + 1)
    ]
    return _rebuild_documents(docs, lines, reduce(DataFrame.union, first_seen_dfs))


def _identity_columns() -> list[Column]:
    """Return `owner` and `version`, a text hash that distinguishes rows sharing an id."""
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [owner.alias("owner"), F.xxhash64("text").alias("version")]


def _hash_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    split_df = docs.select(*_identity_columns(), F.split("text", "\n").alias("lines"))
    lines = split_df.select(
        "owner", "version", F.posexplode("lines").alias("no", "line")
    )
    trimmed_df = lines.withColumn("line", F.btrim("line", F.lit(whitespace)))
    # `lower` is much faster than `translate`, but would also change letters beyond A-Z.
    key = F.when(F.octet_length("line") == F.length("line"), F.lower("line"))
    key = key.otherwise(F.translate("line", ascii_uppercase, ascii_lowercase))
    keyed_df = trimmed_df.filter(F.length("line") >= min_characters).withColumn(
        "key", key
    )
    hashes = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(HASH_COLUMNS)
    ]
    return keyed_df.select(*hashes, "owner", "version", "no")


def _rebuild_documents(
    docs: DataFrame, lines: DataFrame, first_seen_df: DataFrame
) -> DataFrame:
    """Return each deduplicated document as a `row` struct, with `n_lines` and `n_dropped`."""
    # Including the owner in the join key avoids skew by spreading very common lines across tasks.
    duplicates_df = lines.join(first_seen_df, [*HASH_COLUMNS, "owner"], "left_anti")
    dropped_df = duplicates_df.groupBy("owner", "version").agg(
        F.collect_set("no").alias("dropped")
    )
    keyed_df = docs.select(*_identity_columns(), F.struct("*").alias("row"))
    joined_df = keyed_df.join(
        dropped_df.hint("shuffle_hash"), ["owner", "version"], "left"
    )

    split_df = joined_df.withColumn(
        "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return split_df.select(
        F.col("row")
        .withField("text", F.coalesce(deduped_text, "row.text"))
        .alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
    )


def _flatten_with_counts(deduped_df: DataFrame) -> DataFrame:
    row = F.col("row")
    for count_col in ("n_lines", "n_dropped"):
        row = row.withField(count_col, F.col(count_col))
    return deduped_df.select(row.alias("row")).select("row.*")
