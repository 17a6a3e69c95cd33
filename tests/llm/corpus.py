"""Small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import io
import random
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "th in er an re ed on es st en at nt ha nd ou ea ing ly".split(),
    "south": "ción que os as do ra ta co mi ñe ló ga bo ue ja ez".split(),
    "east": "ка ло ми ра ту не во да зи пу".split(),
}

# Names that collide with the operators' internal and output columns.
CLASHING_COLUMNS = (
    "owner version row lines dropped batch key count n_lines n_tokens n_words score label votes "
    "size shard slot digest place fingerprint component_id terms item_id listed_id _salt"
).split()

Rows = list[tuple[int | None, str | None]]


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    lengths = rng.choices([1, 2, 3, 4], [3, 3, 3, 1], k=count)
    return ["".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths]


def random_prose(rng: random.Random, count: int, language: str = "north") -> str:
    """Generate `count` random words, grouped into ten-word sentences."""
    tokens = words(rng, count, language)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def random_unspaced_text(
    rng: random.Random, count: int, start_char: str = "一", size: int = 2000
) -> str:
    """Generate `count` unspaced characters from the `size` code points starting at `start_char`."""
    return "".join(chr(ord(start_char) + rng.randrange(size)) for _ in range(count))


def make_edge_case_rows() -> Rows:
    """Return edge cases: nulls, empty and very long texts, duplicate rows and IDs, and extremes."""
    return [
        (-(2**63), None),
        (-3, ""),
        (-2, " \t\r\n\v\f"),
        (-1, "12345 ... 67890!"),
        (9001, random_prose(random.Random(0), 30_000)),
        (9002, "a" * 20_000),
        *[(9003, "A row that comes twice.\nIt has two lines.")] * 2,
        (9004, "One id, first text.\nIt has two lines."),
        (9004, "It has two lines.\nOne id, second text."),
        (None, "No id at all.\nIt has two lines."),
        (None, None),
        (2**63 - 1, "Ünï\0cödé İ \u212a 漢字 😀 e\u0301 \u00a0\u2028 end"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys([*CLASHING_COLUMNS, "dotted.name"], F.lit("extra"))
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def run_documents_sql(sql: str, documents: pa.Table) -> pa.Table:
    """Run a DuckDB query against a table of documents."""
    with duckdb.connect() as connection:
        connection.register("documents", documents.select(["doc_id", "text"]))
        return pa.table(connection.sql(sql))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
