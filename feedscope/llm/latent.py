"""Latent semantic analysis of TF-IDF passages using randomised SVD (Halko et al. 2011).

The passage-term matrix is never materialised in full. Each task multiplies its own passages by a
tall-and-skinny matrix, and Spark sums the partial products. Term ids are one-based indices into a
given vocabulary; id 0 is reserved for out-of-vocabulary words and padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedscope.llm.tables import store
from feedscope.llm.texts import (
    PackedStrings,
    TokenizedTexts,
    rebatch_by_bytes,
    tokenize_lowercase,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)

PASSAGE_WORDS = 16
RANK, OVERSAMPLING, PASSES = 128, 8, 1

_PASSAGE_BATCH_SIZE = 256


def tokenize_words(texts: list[bytes]) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    return tokenize_lowercase(PackedStrings.of_texts(texts), "LMN")


class TokenizedCorpus:
    """A corpus persisted in `stored` (`doc_id`, `terms`), so that texts are read only once."""

    def __init__(self, docs: DataFrame, vocabulary: PackedStrings) -> None:
        self.terms = len(vocabulary.bounds)
        self.dtype = dtype = np.promote_types(np.min_scalar_type(self.terms), np.uint16)
        broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
            vocabulary.to_arrow()
        )

        def encode(texts: list[bytes]) -> dict[str, list[bytes]]:
            words = tokenize_words(texts)
            indices = pc.index_in(
                words.vocabulary.to_arrow(), broadcast_vocabulary.value
            )
            lengths = np.diff(words.bounds)
            bounds = lengths_to_offsets(-(-lengths // PASSAGE_WORDS) * PASSAGE_WORDS)
            padded = np.zeros(bounds[-1], dtype)
            padded[concat_ranges(bounds[:-1], lengths)] = (
                indices.fill_null(-1).to_numpy() + 1
            )[words.ids]
            return {
                "terms": [
                    padded[start:end].tobytes() for start, end in pairwise(bounds)
                ]
            }

        self.stored = store(map_texts(docs, encode, "terms binary"), "passages")

    def total(
        self, map_fn: Callable[[np.ndarray], np.ndarray], width: int
    ) -> np.ndarray:
        """Sum `map_fn` over the corpus. It maps passages to a matrix with one row per term."""
        dtype, shape = self.dtype, (self.terms, width)
        value_cols = [f"value_{n}" for n in range(width)]

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for chunk in rebatch_by_bytes(batches, "terms"):
                sums += map_fn(
                    to_passage_matrix(unpack_binary(chunk["terms"], dtype)[0])
                )
            nonzero_terms = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [nonzero_terms, *sums[nonzero_terms].T], ["term", *value_cols]
            )

        schema = ", ".join(["term long", *(f"{name} double" for name in value_cols)])
        totals = (
            self.stored.mapInArrow(sum_partition, schema)
            .groupBy("term")
            .sum(*value_cols)
            .toArrow()
        )
        terms, *columns = (column.to_numpy() for column in totals.columns)
        sums = np.zeros(shape)
        sums[terms] = np.column_stack(columns)
        return sums


def fit_latent_space(
    corpus: TokenizedCorpus, queries: np.ndarray, rank: int = RANK, passes: int = PASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's IDF and the vector it contributes to a passage's embedding.

    The matrix contains all corpus passages and the `queries`. The queries are upweighted to match
    the corpus, which would otherwise dominate the components that distinguish them. The random
    sketch gets one power iteration over the queries and `passes` over the full matrix.
    """
    n_terms = corpus.terms
    sc = corpus.stored.sparkSession.sparkContext
    doc_freq = corpus.total(lambda passages: _holders(passages, n_terms), 1) + _holders(
        queries, n_terms
    )
    idf = np.log((doc_freq[0] + 1) / (doc_freq + 0.5))
    idf[0] = 0
    query_weight = max(doc_freq[0, 0] / len(queries) - 1, 1)

    def run_power_iteration(basis: np.ndarray) -> np.ndarray:
        broadcast_basis = sc.broadcast(np.ascontiguousarray(idf * basis, np.float32))
        product = corpus.total(
            lambda passages: _multiply_gram_matrix(passages, broadcast_basis.value),
            basis.shape[1],
        )
        return idf * (
            product
            + query_weight * _multiply_gram_matrix(queries, broadcast_basis.value)
        )

    random_matrix = np.random.default_rng(0).standard_normal(
        (n_terms, rank + OVERSAMPLING)
    )
    sketch = idf * _multiply_gram_matrix(queries, idf * random_matrix)
    for _ in range(passes):
        sketch = run_power_iteration(np.linalg.qr(sketch)[0])
    components, singular_values, _ = np.linalg.svd(sketch, full_matrices=False)

    # Whitening downweights the components of common words, along which all passages are similar.
    # Floor the singular values at one query's energy, as smaller ones would only amplify noise.
    query_energy = query_weight * project(queries, idf**2).mean()
    scaled = components[:, :rank] * np.sqrt(
        query_energy / np.maximum(singular_values[:rank], query_energy)
    )
    return idf[:, 0], np.ascontiguousarray(idf * scaled, np.float32)


def to_passage_matrix(terms: np.ndarray) -> np.ndarray:
    """Reshape `terms` to one row per passage, replacing duplicates within a row with 0."""
    passages = np.sort(terms.reshape(-1, PASSAGE_WORDS), axis=1)
    passages[:, 1:] *= passages[:, 1:] != passages[:, :-1]
    return passages


def project(passages: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each row of `passages`, sum the rows of `vectors` that it indexes."""
    sums = np.zeros((len(passages), vectors.shape[1]), np.float32)
    for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
        block = sums[start : start + _PASSAGE_BATCH_SIZE]
        for terms in passages[start : start + _PASSAGE_BATCH_SIZE].T:
            block += vectors.take(terms, axis=0)
    return sums


def _holders(passages: np.ndarray, n_terms: int) -> np.ndarray:
    """Count the passages containing each term. Row 0 stores the total passage count instead."""
    counts = np.bincount(passages.ravel(), minlength=n_terms)
    counts[0] = len(passages)
    return counts[:, None]


def _multiply_gram_matrix(passages: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `C.T @ C @ matrix`, where C is the passage-term count matrix."""
    projections = np.vstack([project(passages, matrix), np.zeros_like(matrix[:1])])
    term_counts = np.bincount(passages.ravel(), minlength=len(matrix))
    postings = (
        np.argsort(passages.ravel(), kind="stable")[term_counts[0] :] // PASSAGE_WORDS
    )
    # Lay out each term's posting list like passages, so that `project` can also multiply by C.T.
    terms = np.flatnonzero(term_counts[1:]) + 1
    row_offsets = lengths_to_offsets(-(-term_counts[terms] // PASSAGE_WORDS))
    padded_postings = np.full(row_offsets[-1] * PASSAGE_WORDS, len(passages))
    padded_postings[
        concat_ranges(row_offsets[:-1] * PASSAGE_WORDS, term_counts[terms])
    ] = postings
    partial_sums = project(padded_postings.reshape(-1, PASSAGE_WORDS), projections)
    product = np.zeros(matrix.shape)
    for term, (start, end) in zip(terms, pairwise(row_offsets)):
        product[term] = partial_sums[start:end].sum(axis=0)
    return product
