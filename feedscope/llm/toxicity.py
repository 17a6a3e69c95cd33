"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the sum of the kernels between their words, so an obfuscated
insult still resembles the original. The Nystroem method (Williams and Seeger 2001) approximates
the kernel with a finite feature map over landmark words, on which a linear SVM is trained.
Logistic regression then calibrates a document's sentence margins into a probability.

Scoring also detects insults obfuscated by whitespace, punctuation or regular padding, and counts
them as words of the sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.disguises import ObfuscatedWordMatcher
from feedscope.llm.sentences import (
    Sentences,
    compute_cue_strength,
    label_sentences,
    split_sentences,
)
from feedscope.llm.string_kernel import SubsequenceKernel
from feedscope.llm.texts import (
    PackedStrings,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
)
from feedscope.workspace import materialize

# Size limits for the labelled training sample. They do not apply to scoring.
MAX_DOCUMENTS = 12_000
MAX_TOXIC_SENTENCES = 4_000
MAX_CLEAN_SENTENCES = 24_000
MAX_SENTENCE_BYTES = 1_000

LANDMARKS, MISTAKE_COST = 512, 3.0
CACHED_WORDS = 2**22

_SENTENCES_AT_ONCE, _LONE_WORD_EVERY = 500, 32


class SentenceClassifier(NamedTuple):
    """Sentence-level SVM whose margin is `bias` plus a weighted sum of word-landmark kernels.

    `harmless` is an allowlist of phrases from clean documents that accidentally spell an insult.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    harmless: frozenset[str] = frozenset()


class ToxicityModel(NamedTuple):
    """A sentence classifier and the logistic weights that map its margins to a document score."""

    machine: SentenceClassifier
    calibration: list[float]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Train on up to `max_documents` documents from `labels` (`doc_id`, `toxic`), sampled by hash.

    Null labels are skipped, and a document is toxic if any of its labels is. Unless the sample
    has both toxic and clean examples, the model gives every text the same score.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = (
        doc_labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    sampled_labels = sampled_labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    train_df = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    train_df = materialize(
        train_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    classifier = fit_sentence_classifier(label_sentences(train_df))
    classifier = classifier._replace(
        harmless=_find_joined_insults(train_df.filter("label = 0"), classifier)
    )

    margins_df = _with_margins(train_df, classifier, ["doc_id", "label"])
    rows = sorted(margins_df.select("doc_id", "label", *_document_features()).collect())
    train_data = np.array([row[1:] for row in rows], float).reshape(
        len(rows), 1 + len(_document_features())
    )
    return ToxicityModel(
        classifier, _fit_logistic(train_data[:, 1:], train_data[:, 0]).tolist()
    )


def fit_sentence_classifier(
    sentences: DataFrame,
    num_landmarks: int = LANDMARKS,
    max_toxic: int = MAX_TOXIC_SENTENCES,
    max_clean: int = MAX_CLEAN_SENTENCES,
) -> SentenceClassifier:
    """Train on labelled sentences (`text`, `label`) of at most MAX_SENTENCE_BYTES.

    Up to `max_toxic` toxic and `max_clean` clean sentences are sampled by hash. To teach the
    classifier how much obfuscation to tolerate, the data is augmented by inserting a letter into
    each toxic sentence's most predictive word and adding it to a clean sentence. Single clean
    words are also added, so that a lack of ordinary words is not mistaken for toxicity.
    """
    eligible_df = materialize(
        sentences.filter(F.octet_length("text") <= MAX_SENTENCE_BYTES)
    )

    def sample_texts(label: int, limit: int) -> list[str]:
        texts = eligible_df.filter(F.col("label") == label).select("text").distinct()
        return [row[0] for row in texts.orderBy(F.xxhash64("text"), "text").take(limit)]

    return _train_classifier(
        sample_texts(1, max_toxic), sample_texts(0, max_clean), num_landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `top_margin` and `toxic_sentences` for each row.

    Every sentence of a text is scored. Texts without words, including nulls, are scored as if
    all their sentences were clean. Duplicate rows and null ids each produce an output row.
    """
    logit = sum(
        weight * feature
        for weight, feature in zip(model.calibration, _document_features())
    )
    score = (1 / (1 + F.exp(-logit))).alias("score")
    margins_df = _with_margins(docs, model.machine, ["doc_id"])
    return margins_df.select("doc_id", score, "top_margin", "toxic_sentences")


def _document_features() -> list[Column]:
    """Return the calibration features: intercept, top margin, total toxicity and length."""
    log_length = F.log(F.greatest("n_words", F.lit(100)) / 100)
    return [F.lit(1.0), F.tanh("top_margin"), F.log1p("toxic_mass"), log_length]


def _find_joined_insults(
    docs: DataFrame, classifier: SentenceClassifier
) -> frozenset[str]:
    """Return the phrases in `docs` that match an insult when their words are concatenated."""

    def find_phrases(texts: list[bytes]) -> dict[str, list[list[str]]]:
        sentences = split_sentences(texts)
        phrases = [[] for _ in texts]
        for sentence_id, _, phrase in _MarginScorer(*classifier).joined_insults(
            sentences
        ):
            phrases[sentences.text[sentence_id]].append(phrase)
        return {"phrases": phrases}

    phrases_df = map_texts(docs, find_phrases, "phrases array<string>").select(
        F.explode("phrases")
    )
    return frozenset(row[0] for row in phrases_df.distinct().collect())


def _with_margins(
    docs: DataFrame, classifier: SentenceClassifier, keep: list[str]
) -> DataFrame:
    fields_ddl = (
        "n_words long, top_margin double, toxic_sentences long, toxic_mass double"
    )
    return map_texts(
        docs,
        cache_per_worker(docs.sparkSession, _MarginScorer, *classifier),
        fields_ddl,
        keep,
    )


class _MarginScorer:
    """Score sentences. Margins are sums of word scores, so the kernel is evaluated once per word."""

    def __init__(
        self,
        landmarks: list[str],
        weights: np.ndarray,
        bias: float,
        harmless: frozenset[str],
    ) -> None:
        self._kernel = SubsequenceKernel(landmarks)
        self._weights = weights
        self._bias = bias
        self._cache = np.zeros(CACHED_WORDS, [("hash", np.int64), ("share", float)])
        scores = self._kernel.matrix(landmarks) @ weights
        insult_indices = np.flatnonzero(bias + scores > 0)
        self._insults = ObfuscatedWordMatcher([landmarks[i] for i in insult_indices])
        self._insult_shares = scores[insult_indices]
        self._harmless = harmless

    def __call__(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        sentences = split_sentences(texts)
        num_texts = len(texts)
        word_scores = self._word_shares(sentences.vocabulary)[sentences.ids]
        margins = self._bias + np.add.reduceat(word_scores, sentences.bounds[:-1])
        # An obfuscated insult replaces the sentence's top-scoring word, which may be the same word.
        max_word_scores = np.maximum.reduceat(word_scores, sentences.bounds[:-1]).clip(
            0
        )
        margins += (self._hidden_shares(sentences) - max_word_scores).clip(0)
        top_margins = np.full(num_texts, -1.0)
        np.maximum.at(top_margins, sentences.text, margins)
        return {
            "n_words": np.bincount(
                sentences.text, np.diff(sentences.bounds), num_texts
            ).astype(int),
            "top_margin": top_margins,
            "toxic_sentences": np.bincount(
                sentences.text[margins > 0], minlength=num_texts
            ),
            "toxic_mass": np.bincount(
                sentences.text, np.clip(margins + 0.5, 0, 1), num_texts
            ),
        }

    def joined_insults(self, sentences: Sentences) -> Iterator[tuple[int, float, str]]:
        """Yield (sentence index, score, phrase) for each insult formed by adjacent parts."""
        text_starts = sentences.origins[np.diff(sentences.text, prepend=-1) > 0]
        text_offsets = np.append(text_starts, len(sentences.parts.codes))
        for position, insult_id, phrase in self._insults.joined(
            sentences.parts, text_offsets
        ):
            yield sentences.sentence_at(position), self._insult_shares[
                insult_id
            ], phrase

    def _hidden_shares(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's top score among insults split across parts or embedded in a word."""
        parts = sentences.parts
        max_scores = np.zeros(len(sentences.text))
        starts = parts.bounds[sentences.glued]
        lengths = np.diff(parts.bounds)[sentences.glued]
        subwords, ids = PackedStrings(
            parts.codes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).distinct()
        scores = self._word_shares(subwords.to_list())[ids]
        np.maximum.at(
            max_scores,
            sentences.sentence_at(starts),
            scores * (self._bias + scores > 0),
        )
        for sentence_id, score, phrase in self.joined_insults(sentences):
            if phrase not in self._harmless:
                max_scores[sentence_id] = max(max_scores[sentence_id], score)
        return max_scores

    def _word_shares(self, words: list[str]) -> np.ndarray:
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        entries = self._cache.take(hashes % CACHED_WORDS)
        misses = np.flatnonzero(entries["hash"] != hashes)
        uncached_words = [words[i] for i in misses.tolist()]
        scores = np.concatenate(
            [block @ self._weights for block in self._kernel.blocks(uncached_words)]
        )
        for word_indices, insult_ids in self._insults.padded(
            PackedStrings.of(uncached_words)
        ):
            np.maximum.at(scores, word_indices, self._insult_shares[insult_ids])
        entries["share"][misses] = scores
        entries["hash"] = hashes
        self._cache[hashes[misses] % CACHED_WORDS] = entries[misses]
        return entries["share"]


def _train_classifier(
    toxic: list[str], clean: list[str], num_landmarks: int
) -> SentenceClassifier:
    sentences = _read([*toxic, *clean])
    words = np.array(sentences.vocabulary, object)
    is_toxic = sentences.text < len(toxic)
    if is_toxic.all() or not is_toxic.any():
        return SentenceClassifier([], np.zeros(0, np.float32), -1.0)
    word_counts = np.bincount(sentences.ids)
    toxic_counts = np.bincount(
        sentences.ids, np.repeat(is_toxic, np.diff(sentences.bounds))
    )
    cue_strength = compute_cue_strength(toxic_counts, word_counts, is_toxic.mean())

    landmarks = _choose_landmarks(
        words, cue_strength, word_counts - toxic_counts, num_landmarks
    )
    kernel = SubsequenceKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    toxic_word_ids = np.split(sentences.ids, sentences.bounds[1:])[: is_toxic.sum()]
    insults = [words[ids[cue_strength[ids].argmax()]] for ids in toxic_word_ids]
    positives = [*toxic, *map(" ".join, zip(_obfuscate_words(insults), cycle(clean)))]
    examples = [*positives, *clean, *" ".join(clean).split()[::_LONE_WORD_EVERY]]
    features = np.ones((len(examples), whitening.shape[1] + 1), np.float32)
    for batch in _get_batch_slices(len(examples)):
        features[batch, :-1] = _compute_kernel_sums(examples[batch], kernel) @ whitening
    coefficients = _fit_svm(
        features, np.where(np.arange(len(examples)) < len(positives), 1, -1)
    )
    return SentenceClassifier(
        landmarks, whitening @ coefficients[:-1], float(coefficients[-1])
    )


def _get_batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _SENTENCES_AT_ONCE)
        for start in range(0, count, _SENTENCES_AT_ONCE)
    ]


def _read(sentences: list[str]) -> Sentences:
    return split_sentences([sentence.encode() for sentence in sentences])


def _choose_landmarks(
    words: np.ndarray,
    cue_strength: np.ndarray,
    clean_counts: np.ndarray,
    num_landmarks: int,
) -> list[str]:
    """Select the words most predictive of toxicity and similar clean words as hard negatives."""
    top_cues = np.argsort(-cue_strength, kind="stable")[: num_landmarks // 2]
    blocks = SubsequenceKernel(words[top_cues].tolist()).blocks(words.tolist())
    similarity = np.concatenate([block @ cue_strength[top_cues] for block in blocks])
    hard_negatives = np.argsort(-similarity * np.sqrt(clean_counts), kind="stable")[
        : num_landmarks - len(top_cues)
    ]
    return words[np.union1d(top_cues, hard_negatives)].tolist()


def _obfuscate_words(words: list[str]) -> list[str]:
    rng = np.random.default_rng(0)
    positions = rng.integers(1, [max(len(word), 2) for word in words])
    letters = rng.choice(list(ascii_lowercase), len(words))
    return [
        word[:pos] + letter + word[pos:]
        for word, pos, letter in zip(words, positions, letters)
    ]


def _compute_kernel_sums(examples: list[str], kernel: SubsequenceKernel) -> np.ndarray:
    """Return the example-by-landmark kernel matrix, summing over each example's words."""
    sentences = _read(examples)
    word_kernels = kernel.matrix(sentences.vocabulary)
    split_points = sentences.bounds[
        np.searchsorted(sentences.text, np.arange(1, len(examples)))
    ]
    return np.array(
        [word_kernels[ids].sum(axis=0) for ids in np.split(sentences.ids, split_points)]
    )


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise ||w||^2 + MISTAKE_COST * sum(hinge^2) using damped Newton steps (Chapelle 2007)."""

    def loss(weights: np.ndarray) -> float:
        hinge = np.maximum(1 - labels * (features @ weights), 0)
        return weights @ weights + MISTAKE_COST * hinge @ hinge

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        is_support = labels * (features @ weights) < 1
        hessian = np.eye(len(weights)) / MISTAKE_COST
        for batch in _get_batch_slices(len(features)):
            support_vectors = features[batch][is_support[batch]]
            hessian += support_vectors.T @ support_vectors
        newton_weights = np.linalg.solve(
            hessian, (labels * is_support).astype(np.float32) @ features
        )
        candidates = [
            weights + (newton_weights.astype(np.float32) - weights) / 2**n
            for n in range(6)
        ]
        best_weights = min(candidates, key=loss)
        if loss(best_weights) > loss(weights) * (1 - 1e-5):
            return weights
        weights = best_weights


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit ridge logistic regression using Newton's method. The first feature is the constant 1."""
    weights = np.zeros(features.shape[1])
    if len(set(labels)) < 2:
        weights[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
        return weights
    while True:
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            return weights
