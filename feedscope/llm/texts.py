"""Vectorised NumPy processing of whole texts inside Spark tasks, in batches of about 1 MB."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedscope.llm.scripts import get_word_break_classes

# A task's arrays take tens of times this size, or the size of its longest text if that is larger.
CHUNK_BYTES = 2**20


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks of about CHUNK_BYTES, grouping values of similar length."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        order = np.argsort(-sizes, kind="stable")
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes[order]) // CHUNK_BYTES)) + 1
        )
        yield from (
            batch.take(indices)
            for indices in np.split(order, split_points)
            if len(indices)
        )


def map_texts(
    docs: DataFrame,
    map_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    fields_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the `fields_ddl` columns computed by `map_fn` for each row."""
    input_df = docs.select(*keep, text_bytes().alias("text"))
    result_schema = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            result = map_fn(chunk["text"].to_pylist())
            new_columns = {
                field.name: pa.array(result[field.name], field.type)
                for field in arrow_schema
            }
            yield pa.record_batch({name: chunk[name] for name in keep} | new_columns)

    return input_df.mapInArrow(
        map_batches, StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Return rows whose text satisfies `predicate`, keeping all columns. Does not shuffle."""

    def compute_mask(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for chunk in rebatch_by_bytes(
            [pa.record_batch({"text": texts, "place": np.arange(len(texts))})]
        ):
            mask[chunk["place"].to_numpy()] = predicate(chunk["text"].to_pylist())
        return pa.array(mask)

    return docs.where(F.arrow_udf(compute_mask, "boolean")(text_bytes()))


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Return a text function that each worker builds with `factory` and reuses across tasks.

    Workers retain their copy of a broadcast variable, so the function and its state are cached there.
    """
    worker_cache = spark.sparkContext.broadcast({"arguments": args})

    def wrapper(texts: list[bytes]) -> object:
        if "function" not in worker_cache.value:
            worker_cache.value["function"] = factory(*worker_cache.value["arguments"])
        return worker_cache.value["function"](texts)

    return wrapper


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class PackedStrings(NamedTuple):
    """Strings packed into one code point array. String `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> PackedStrings:
        """Pack a sequence of strings."""
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_offsets([len(string) for string in strings]))

    @classmethod
    def of_texts(cls, texts: Sequence[bytes]) -> PackedStrings:
        """Pack UTF-8 texts, appending a newline to each so that words cannot span texts."""
        return cls.of([text.decode(errors="replace") + "\n" for text in texts])

    def joined(self) -> str:
        """Return the concatenation of all strings."""
        return str(self.codes.data, "utf-32-le")

    def to_list(self) -> list[str]:
        """Unpack into a list of Python strings."""
        joined = self.joined()
        return [joined[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_arrow(self) -> pa.Array:
        """Return the strings as UTF-32 binary values for use in Arrow's hash tables."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.codes.itemsize),
            pa.py_buffer(self.codes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def map_characters(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `function` over all characters, calling it once per distinct character."""
        unique_codes = [*range(128), *np.unique(self.codes[self.codes > 127]).tolist()]
        lookup = np.zeros(unique_codes[-1] + 1, dtype)
        lookup[unique_codes] = [function(chr(code)) for code in unique_codes]
        return lookup.take(self.codes)

    def distinct(self) -> tuple[PackedStrings, np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return (
            PackedStrings(*unpack_binary(encoded.dictionary, np.uint32)),
            encoded.indices.to_numpy(),
        )


def unpack_binary(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary values into a flat `dtype` array and the values' offsets in it."""
    _, offsets, data = pa.concat_arrays([values]).cast(pa.large_binary()).buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(values) + 1) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data or b"", dtype, offsets[-1]), offsets


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, encoded as vocabulary `ids`.

    The words of text `i` are `ids[bounds[i]:bounds[i + 1]]`. `starts` and `ends` are code point
    offsets into the concatenated texts, where text `i` begins at `origins[i]`.
    """

    vocabulary: PackedStrings
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray


def find_words(texts: PackedStrings, char_classes: np.ndarray) -> TokenizedTexts:
    """Tokenize into runs of the same nonzero character class. Each text must end in class 0."""
    in_word = char_classes.astype(bool, copy=False)
    boundaries = np.flatnonzero(char_classes != np.roll(char_classes, 1))
    starts = boundaries[in_word[boundaries]]
    ends = boundaries[in_word[boundaries - 1]]
    vocabulary, ids = PackedStrings(
        texts.codes[in_word], lengths_to_offsets(ends - starts)
    ).distinct()
    return TokenizedTexts(
        vocabulary,
        ids,
        starts,
        ends,
        np.searchsorted(starts, texts.bounds),
        texts.bounds,
    )


def tokenize_lowercase(texts: PackedStrings, categories: str) -> TokenizedTexts:
    """Tokenize into lowercased runs of characters in the major Unicode `categories`, e.g. "LN".

    Text without spaces is split at script changes and after each Han character.
    """

    def normalize_character(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )

    codes = texts.map_characters(normalize_character, np.uint32)
    return find_words(PackedStrings(codes, texts.bounds), get_word_break_classes(codes))
