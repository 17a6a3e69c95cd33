"""Detect documents that contain benchmark items, either verbatim or paraphrased.

Candidates are generated by cosine similarity between each two-passage corpus window and the
benchmark passages in a latent semantic space. Unrelated words in a window dilute the similarity,
increasingly so for larger benchmarks, so two exact searches also add every window with sufficient
term coverage or a matching n-gram. The context around each candidate is then verified against the
full item using the word-level longest common subsequence (LCS) and the presence of the answer.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedscope.llm.latent import (
    PASSAGE_WORDS,
    TokenizedCorpus,
    to_passage_matrix,
    fit_latent_space,
    project,
    tokenize_words,
)
from feedscope.llm.overlap import (
    find_covered_passages,
    index_ngrams,
    index_terms,
    find_ngram_matches,
)
from feedscope.llm.tables import exclude_doc_ids
from feedscope.llm.texts import (
    rebatch_by_bytes,
    offsets_to_segment_ids,
    text_bytes,
    unpack_binary,
)
from feedscope.sources.tables import create_empty_df

# The benchmark is processed in blocks of about this size to bound the broadcast size.
BLOCK_BYTES = 2**20

# Longer items are split into equal sections; a match on any section counts as a leak of the item.
SECTION_WORDS = 256

_EVIDENCE_FIELDS = (
    "lcs_share double, longest_run int, answer_found boolean, cosine double"
)
_COSINE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting candidate windows and confirming them as leaks.

    An exact match of `verbatim_words` consecutive words is always a leak. Other candidates must
    cover `min_coverage` of an item passage, either by exact terms or in the latent space (where
    `min_cosine` also applies). Confirmation requires IDF-weighted item coverage of `min_weight` and
    an LCS ratio of `min_lcs`, or `min_lcs_with_answer` if IDF-weighted answer coverage reaches
    `min_answer`. At coverage of `min_weight_reordered` or more, the LCS may span two copies of the
    context, which detects items with reordered parts. Items with fewer than `min_item_words` words
    across text and answer are too short for paraphrase detection: the text must appear as an exact
    phrase, and so must the answer, nearby.
    """

    min_cosine: float = 0.45
    min_coverage: float = 0.4
    verbatim_words: int = 13
    min_weight: float = 0.5
    min_lcs: float = 0.6
    min_lcs_with_answer: float = 0.4
    min_answer: float = 0.8
    min_weight_reordered: float = 0.7
    min_item_words: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`) pair, with its strongest evidence.

    `benchmark` has `item_id`, `text` and an optional `answer`, which defaults to the last quarter
    of the item's words. Matching ignores case and punctuation. The evidence columns are
    `lcs_share`, `longest_run`, `answer_found` and `cosine`. Answers are searched for in the same
    way as item text. Documents and items with no words never match, and pairs are deduplicated.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    answer = F.coalesce(answer.cast("string"), F.lit("")).cast("binary").alias("answer")
    items = benchmark.select("item_id", text_bytes().alias("text"), answer).distinct()
    total_bytes = (
        items.agg(F.sum(64 + F.length("text") + F.length("answer"))).first()[0] or 1
    )
    num_blocks = -(-total_bytes // BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))

    evidence_schema = StructType.fromDDL(_EVIDENCE_FIELDS)
    schema = StructType(
        [docs.schema["doc_id"], items.schema["item_id"], *evidence_schema]
    )
    block_matches = [
        _search_corpus(
            docs,
            items.where(block_id == n).orderBy(*items.columns).collect(),
            rules,
            schema,
        )
        for n in range(num_blocks)
    ]
    matches_by_pair = reduce(DataFrame.union, block_matches).groupBy(
        "doc_id", "item_id"
    )
    best_matches = matches_by_pair.agg(
        F.max(F.struct(*evidence_schema.names)).alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match's `item_id` and `lcs_share`.

    The result has one row per input row. Rows sharing an id, including null, count as one document.
    """
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy(
        F.struct("doc_id").alias("key")
    )
    best_match = F.max(F.struct("lcs_share", "item_id")).alias("closest")
    summary = leaks_by_doc.agg(F.count("*").alias("n_items"), best_match)
    joined = docs.select(F.struct("doc_id").alias("key")).join(summary, "key", "left")
    return joined.select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "closest.item_id",
        "closest.lcs_share",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_doc_ids(docs, find_leaks(docs, benchmark, rules))


class _BenchmarkIndex(NamedTuple):
    """Search index for one block of the benchmark.

    `sections` holds (item id, section terms, answer terms) tuples. `places` maps each passage to
    its section and word offset within that section. `by_term` and `runs` are inverted indexes that
    look up passages by their terms and by the n-grams that start in them.
    """

    sections: list[tuple[object, list[int], list[int]]]
    places: list[tuple[int, int]]
    by_term: tuple
    runs: list[tuple]
    passage_vectors: np.ndarray
    term_vectors: np.ndarray
    idf: list[float]


def _search_corpus(
    docs: DataFrame, items: list[Row], rules: LeakRules, schema: StructType
) -> DataFrame:
    tokenized = tokenize_words(
        [bytes(item[name]) for item in items for name in ("text", "answer")]
    )
    terms = [
        (tokenized.ids[begin:end] + 1).tolist()
        for begin, end in pairwise(tokenized.bounds)
    ]
    sections, locations, ngrams = [], [], []
    for item, text, answer in zip(items, terms[::2], terms[1::2]):
        item_terms, starts = text + answer, []
        for offset, variant in _get_search_variants(text, answer, rules.min_item_words):
            for section in _split_sections(variant):
                for start in _passage_starts(len(section)):
                    starts.append((offset + start, len(locations)))
                    locations.append((len(sections), start))
                sections.append(
                    (
                        item["item_id"],
                        section,
                        answer or section[len(section) * 3 // 4 :],
                    )
                )
                offset += len(section)
        if len(item_terms) >= rules.min_item_words:
            starts.sort()
            for ngram, position in _get_distinct_ngrams(
                item_terms, rules.verbatim_words
            ).items():
                ngrams.append(
                    (
                        ngram,
                        starts[bisect_right(starts, (position, len(locations))) - 1][1],
                    )
                )
        elif item_terms:
            ngrams.append((tuple(text or answer), len(locations) - 1))
    if not sections:
        return create_empty_df(docs.sparkSession, schema)
    texts = [text for _, text, _ in sections]
    passages = [texts[n][start : start + PASSAGE_WORDS] for n, start in locations]
    queries = to_passage_matrix(
        np.array(
            [passage + [0] * (PASSAGE_WORDS - len(passage)) for passage in passages]
        )
    )

    corpus = TokenizedCorpus(docs, tokenized.vocabulary)
    idf, vectors = fit_latent_space(corpus, queries)
    exact_indexes = index_terms(queries, idf**2, rules.min_coverage), index_ngrams(
        ngrams
    )
    index = _BenchmarkIndex(
        sections,
        locations,
        *exact_indexes,
        project(queries, vectors),
        vectors,
        idf.tolist(),
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
    dtype = corpus.dtype
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "terms"):
            doc_ids, unpacked = chunk["doc_id"].to_pylist(), unpack_binary(
                chunk["terms"], dtype
            )
            leaks = _find_confirmed_leaks(
                *unpacked, _BenchmarkIndex(*broadcast_index.value), rules
            )
            if rows := [(doc_ids[doc_index], *rest) for doc_index, *rest in leaks]:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return corpus.stored.mapInArrow(search_partition, schema)


def _get_search_variants(
    text: list[int], answer: list[int], min_words: int
) -> list[tuple[int, list[int]]]:
    """Return an item's search variants as (offset, terms), with offsets into `text + answer`.

    A text or answer with at least `min_words` words is searched for on its own. Shorter text is
    concatenated with its answer, unless the result would still be too short.
    """
    standalone = [
        (offset, terms)
        for offset, terms in [(0, text), (len(text), answer)]
        if len(terms) >= min_words
    ]
    if 0 < len(text) < min_words <= len(text) + len(answer):
        return [(0, text + answer), *standalone]
    return standalone or [(0, text or answer)]


def _split_sections(text: list[int]) -> list[list[int]]:
    count = -(-len(text) // SECTION_WORDS)
    return [
        text[len(text) * n // count : len(text) * (n + 1) // count]
        for n in range(count)
    ]


def _passage_starts(num_words: int) -> list[int]:
    """Return passage offsets with 50% overlap, aligning the last passage to the section's end."""
    last_start = max(num_words - PASSAGE_WORDS, 0)
    return [*range(0, last_start, PASSAGE_WORDS // 2), last_start]


def _get_distinct_ngrams(terms: list[int], n: int) -> dict[tuple[int, ...], int]:
    """Map each distinct n-gram to the start offset of its last occurrence."""
    return {
        tuple(terms[start : start + n]): start for start in range(len(terms) - n + 1)
    }


def _find_candidates(
    terms: np.ndarray, doc_offsets: np.ndarray, index: _BenchmarkIndex, rules: LeakRules
) -> Iterator[tuple[int, int, float, int]]:
    """Yield candidates as (window, benchmark passage, cosine, known verbatim match length)."""
    passage_norms = np.linalg.norm(index.passage_vectors, axis=1) + 1e-9
    unit_vectors = np.ascontiguousarray(index.passage_vectors.T / passage_norms)
    passages = to_passage_matrix(terms)
    doc_indices = offsets_to_segment_ids(doc_offsets // PASSAGE_WORDS)
    next_in_same_doc = (np.diff(doc_indices, append=-1) == 0)[:, None]
    window_terms = np.hstack(
        [passages, np.roll(passages, -1, axis=0) * next_in_same_doc]
    )
    batch_size = max(_COSINE_BATCH_SIZE // len(passage_norms), 256)
    for start in range(0, len(passages), batch_size):
        batch_slice = slice(start, start + batch_size + 1)
        window_vectors = project(passages[batch_slice], index.term_vectors)
        window_vectors[:-1] += window_vectors[1:] * next_in_same_doc[batch_slice][:-1]
        projections = window_vectors[:batch_size] @ unit_vectors
        window_norms = np.linalg.norm(window_vectors[:batch_size], axis=1) + 1e-9
        is_candidate = projections >= rules.min_coverage * passage_norms
        is_candidate &= projections >= rules.min_cosine * window_norms[:, None]
        is_candidate[
            find_covered_passages(
                window_terms[start : start + batch_size], index.by_term
            )
        ] = True
        window, passage = divmod(np.flatnonzero(is_candidate), len(passage_norms))
        candidates = (
            start + window,
            passage,
            projections[window, passage] / window_norms[window],
        )
        yield from (
            (*candidate, 0)
            for candidate in zip(*(column.tolist() for column in candidates))
        )

    ngram_matches = find_ngram_matches(terms, doc_offsets, index.runs)
    for window, window_matches in groupby(
        ngram_matches, lambda match: match[0] // PASSAGE_WORDS
    ):
        vector = index.term_vectors[window_terms[window]].sum(axis=0)
        vector /= np.linalg.norm(vector) + 1e-9
        for passage, verbatim_length in {match[1:] for match in window_matches}:
            yield window, passage, float(
                vector @ unit_vectors[:, passage]
            ), verbatim_length


def _find_confirmed_leaks(
    terms: np.ndarray, doc_offsets: np.ndarray, index: _BenchmarkIndex, rules: LeakRules
) -> list[tuple]:
    """Verify candidates and return (document index, item id, *evidence) for each confirmed leak."""
    doc_indices = offsets_to_segment_ids(doc_offsets // PASSAGE_WORDS)
    best_evidence = {}

    def get_context(window: int, lookback: int, lookahead: int) -> list[int]:
        start = window * PASSAGE_WORDS - lookback
        end = (window + 1) * PASSAGE_WORDS + lookahead
        doc_index = doc_indices[window]
        return terms[
            max(start, doc_offsets[doc_index]) : min(end, doc_offsets[doc_index + 1])
        ].tolist()

    for window, passage, cosine, verbatim_length in _find_candidates(
        terms, doc_offsets, index, rules
    ):
        doc_index, (section, passage_offset) = (
            doc_indices[window],
            index.places[passage],
        )
        item_id, text, answer = index.sections[section]
        # A paraphrase may be up to 50% longer than the item, and the answer may follow it.
        lookback = (passage_offset + PASSAGE_WORDS // 2) * 3 // 2
        context = get_context(
            window, lookback, (len(text) - passage_offset) * 3 // 2 + len(answer)
        )
        evidence = _compute_leak_evidence(
            text, answer, context, index.idf, rules, verbatim_length
        )
        if not evidence:
            context = get_context(window, len(text), len(text) + PASSAGE_WORDS)
            if (
                _compute_idf_coverage(text, set(context), index.idf)
                >= rules.min_weight_reordered
            ):
                evidence = _compute_leak_evidence(
                    text, answer, [*context, 0, *context], index.idf, rules
                )
        if evidence:
            best_evidence[doc_index, item_id] = max(
                best_evidence.get((doc_index, item_id), ()), (*evidence, cosine)
            )
    return [(*pair, *evidence) for pair, evidence in best_evidence.items()]


def _compute_leak_evidence(
    text: list[int],
    answer: list[int],
    context: list[int],
    idf: list[float],
    rules: LeakRules,
    verbatim_length: int = 0,
) -> tuple[float, int, bool] | None:
    """Return (`lcs_share`, `longest_run`, `answer_found`) if `context` is a leak, otherwise None.

    `verbatim_length` is the word count of a known exact match, which may extend past the section.
    """
    if len(text) < rules.min_item_words:
        is_exact_match = all(
            compute_lcs_lengths(phrase, context)[1] == len(phrase)
            for phrase in (text, answer)
        )
        return (1.0, len(text), True) if is_exact_match else None
    context_terms = set(context)
    meets_min_weight = (
        _compute_idf_coverage(text, context_terms, idf) >= rules.min_weight
    )
    if (
        not (meets_min_weight or verbatim_length)
        and sum(term in context_terms for term in text) < rules.verbatim_words
    ):
        return None
    lcs_length, longest_run = compute_lcs_lengths(text, context)
    longest_run = max(longest_run, verbatim_length)
    answer_found = _compute_idf_coverage(answer, context_terms, idf) >= rules.min_answer
    lcs_share = lcs_length / len(text)
    lcs_threshold = rules.min_lcs_with_answer if answer_found else rules.min_lcs
    is_leak = longest_run >= rules.verbatim_words or (
        meets_min_weight and lcs_share >= lcs_threshold
    )
    return (lcs_share, longest_run, answer_found) if is_leak else None


def _compute_idf_coverage(
    terms: list[int], context_terms: set[int], idf: list[float]
) -> float:
    return sum(idf[term] for term in terms if term in context_terms) / sum(
        idf[term] for term in terms
    )


def compute_lcs_lengths(left: list[int], right: list[int]) -> tuple[int, int]:
    """Return the lengths of the longest common subsequence and the longest common substring.

    Both are bit-parallel, with one bit per term of `left`; the first follows Hyyrö (2004).
    """
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    match_masks = [position_masks.get(term, 0) for term in right]
    unmatched = full_mask = (1 << len(left)) - 1
    for mask in match_masks:
        new_matches = unmatched & mask
        unmatched = ((unmatched + new_matches) | (unmatched - new_matches)) & full_mask
    longest_run = 0
    while any(match_masks):
        match_masks = [
            (previous << 1) & current for previous, current in pairwise(match_masks)
        ]
        longest_run += 1
    return len(left) - unmatched.bit_count(), longest_run
