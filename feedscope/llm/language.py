"""Span-level and document-level language identification.

A word's script narrows the candidates to the languages that use it. Each candidate scores the
word by naive Bayes over its character n-grams, and the Viterbi algorithm finds the best labelling
of all words, with a penalty for every language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.scripts import SCRIPT_COUNT, get_script_ids
from feedscope.llm.texts import (
    PackedStrings,
    TokenizedTexts,
    rebatch_by_bytes,
    filter_texts,
    tokenize_lowercase,
    map_texts,
    offsets_to_segment_ids,
    text_bytes,
)

UNDETERMINED = "und"
SWITCH_PENALTY, MIN_SCORE = 10.0, 0.3

# The model has one row of BUCKETS weights per language, so at most 64 MB.
MAX_LANGUAGES = 256
BUCKETS = 2**16
LONGEST_NGRAM = 4

# A language is a candidate for a script if at least this fraction of its words use the script.
MIN_SCRIPT_SHARE = 0.01

# Cap each word's evidence against a language so that a single name cannot force a switch.
_MAX_WORD_EVIDENCE = 6.0
_SMOOTHING = 1e-7
_HASH_FACTOR = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Per-language log priors, n-gram log probabilities and script usage."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    uses_script: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit n-gram and script frequencies on `labelled_df` (`text`, `lang`), skipping null labels."""
    train_df = labelled_df.filter(F.col("lang").isNotNull())
    train_df = train_df.select(F.col("lang").cast("string"), text_bytes().alias("text"))
    doc_counts = dict(sorted(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)

    partial_counts = train_df.mapInArrow(
        _count_features, "lang string, feature long, count double"
    )
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    totals = partial_counts.groupBy(language_index, "feature").sum("count").toArrow()
    language, feature, count = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(languages), BUCKETS + SCRIPT_COUNT))
    counts[language, feature] = count

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / np.maximum(values.sum(axis=-1, keepdims=True), 1)

    weights = np.log(normalize(counts[:, :BUCKETS]) + _SMOOTHING) / LONGEST_NGRAM
    uses_script = normalize(counts[:, BUCKETS:]) >= MIN_SCRIPT_SHARE
    priors = np.log(normalize(np.array(list(doc_counts.values()))))
    return LanguageModel(languages, priors, weights.astype(np.float32), uses_script)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `spans` and `accepted` for every row.

    `spans` lists the single-language spans as zero-based, end-exclusive code point offsets; words
    in a script that no language uses are "und". `lang_pred` is the model language covering the most
    letters, and `score` is its fraction of the letters times its probability given its own spans.
    A text is accepted if its score is at least `min_score`.

    Null texts and texts without letters are "und" with a score of 0, as are all texts if the model
    has no languages. Ties go to the more common language. Duplicate rows are preserved.
    """
    fields = "lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"
    labelled_df = map_texts(docs, _build_labeller(docs, model, switch_penalty), fields)
    return labelled_df.withColumn("accepted", F.col("score") >= min_score)


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, preserving all input columns."""
    labeller = _build_labeller(docs, model, switch_penalty)
    return filter_texts(docs, lambda texts: labeller(texts)["score"] >= min_score)


def viterbi(
    scores: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return each word's state on the best path, given emission scores `scores[state, ids[word]]`.

    Decoding is vectorised across texts, one word per step. Since the switch penalty is constant,
    a path either stays in its state or transitions from the highest-scoring one.
    """
    order = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.repeat(priors.astype(np.float32)[:, None], len(starts), axis=1)
    backpointers = []
    for step, n_active in enumerate(active_counts):
        words = starts[:n_active] + step
        prev_scores = path_scores[:, :n_active]
        deltas = prev_scores - prev_scores.max(axis=0)
        backpointers.append((words, deltas >= -penalty, prev_scores.argmax(axis=0)))
        path_scores[:, :n_active] = np.maximum(deltas, -penalty) + scores.take(
            ids[words], axis=1
        )

    path = np.empty(len(ids), np.int64)
    state = path_scores.argmax(axis=0)
    text_ids = np.arange(len(starts))
    for words, stays, best_prev in reversed(backpointers):
        path[words] = current = state[: len(words)]
        state[: len(words)] = np.where(
            stays[current, text_ids[: len(words)]], current, best_prev
        )
    return path


def _get_word_scripts(vocabulary: PackedStrings) -> np.ndarray:
    return get_script_ids(vocabulary.codes[vocabulary.bounds[:-1]])


def _hash_ngrams(vocabulary: PackedStrings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hash buckets, word ids) per n-gram length, padding words with a space on each side."""
    padded = np.insert(vocabulary.codes, vocabulary.bounds, ord(" "))
    space_offsets = vocabulary.bounds + np.arange(len(vocabulary.bounds))
    word_ids = offsets_to_segment_ids(space_offsets)
    remaining_chars = space_offsets[word_ids + 1] - np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint32)
    for shift in range(LONGEST_NGRAM):
        hashes = (hashes + np.roll(padded, -shift)[:-1]) * _HASH_FACTOR
        in_bounds = remaining_chars >= shift
        yield (hashes[in_bounds] // (2**32 // BUCKETS)).astype(np.intp), word_ids[
            in_bounds
        ]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by language. Script features follow the n-gram buckets."""
    counts = defaultdict(lambda: np.zeros(BUCKETS + SCRIPT_COUNT))
    for chunk in rebatch_by_bytes(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            words = tokenize_lowercase(PackedStrings.of_texts(texts), "LM")
            word_counts = np.bincount(words.ids)
            for buckets, word_ids in _hash_ngrams(words.vocabulary):
                counts[language][:BUCKETS] += np.bincount(
                    buckets, word_counts[word_ids], BUCKETS
                )
            scripts = _get_word_scripts(words.vocabulary)
            counts[language][BUCKETS:] += np.bincount(
                scripts, word_counts, SCRIPT_COUNT
            )
    for language, count in counts.items():
        if len(seen := np.flatnonzero(count)):
            columns = {
                "lang": [language] * len(seen),
                "feature": seen,
                "count": count[seen],
            }
            yield pa.record_batch(columns)


def _score_words(
    vocabulary: PackedStrings, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate languages, by descending prior, and their scores for each word.

    The scores have an extra row for "und", the only label allowed for words without candidates.
    """
    scripts = _get_word_scripts(vocabulary)
    is_candidate = model.uses_script[:, np.unique(scripts)].any(axis=1)
    by_prior = np.argsort(-model.priors, kind="stable")
    candidates = np.concatenate(
        [by_prior[:1], by_prior[1:][is_candidate[by_prior[1:]]]]
    )

    scores = np.zeros((len(candidates) + 1, len(scripts)), np.float32)
    for buckets, word_ids in _hash_ngrams(vocabulary):
        for row, language in zip(scores, candidates):
            row += np.bincount(
                word_ids, model.weights[language].take(buckets), len(scripts)
            )
    allowed = model.uses_script[candidates][:, scripts]
    allowed = np.vstack([allowed, ~allowed.any(axis=0)])
    scores -= scores.max(axis=0, where=allowed, initial=-np.inf)
    return candidates, np.where(
        allowed, np.maximum(scores, -_MAX_WORD_EVIDENCE), -np.inf
    )


def _build_labeller(
    docs: DataFrame, model: LanguageModel, penalty: float
) -> Callable[[list], dict]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return lambda texts: _label_texts(
        texts, LanguageModel(*broadcast_model.value), penalty
    )


def _label_texts(
    texts: list[bytes], model: LanguageModel, penalty: float
) -> dict[str, object]:
    words = tokenize_lowercase(PackedStrings.of_texts(texts), "LM")
    candidates, scores = _score_words(words.vocabulary, model)
    labels = pa.array([*(model.languages[index] for index in candidates), UNDETERMINED])
    priors = np.append(model.priors[candidates], model.priors.min(initial=0))
    path = viterbi(scores, words.ids, words.bounds, priors, penalty)

    is_letter = words.vocabulary.map_characters(str.isalpha, np.int32)
    n_letters = np.add.reduceat(is_letter, words.vocabulary.bounds[:-1])[words.ids]
    text_ids = offsets_to_segment_ids(words.bounds)
    shape = (len(texts), len(labels))
    coverage = np.bincount(
        text_ids * len(labels) + path, n_letters, np.prod(shape)
    ).reshape(shape)
    best = coverage[:, : max(len(candidates), 1)].argmax(axis=1)
    best[coverage.sum(axis=1) == 0] = len(candidates)

    in_best_language = path == best[text_ids]
    best_text_ids = text_ids[in_best_language]
    best_word_ids = words.ids[in_best_language]
    logits = priors + np.stack(
        [np.bincount(best_text_ids, row[best_word_ids], len(texts)) for row in scores],
        1,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = (
        coverage
        * odds
        / np.maximum(coverage.sum(axis=1) * odds.sum(axis=1), 1)[:, None]
    )
    confidence[:, -1] = 0
    score = confidence[np.arange(len(texts)), best]
    return {
        "lang_pred": labels.take(best),
        "score": score,
        "spans": _build_spans(words, path, labels),
    }


def _build_spans(words: TokenizedTexts, path: np.ndarray, labels: pa.Array) -> pa.Array:
    span_bounds = np.union1d(np.flatnonzero(np.diff(path)) + 1, words.bounds)
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    text_starts = words.origins[
        np.searchsorted(words.bounds, first_words, side="right") - 1
    ]
    columns = [
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
    ]
    languages = labels.take(path[first_words])
    spans = pa.StructArray.from_arrays([*columns, languages], ["start", "end", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans)
