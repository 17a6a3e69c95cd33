"""Quality filtering by weak supervision, with rule accuracies estimated from the corpus.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy
on good and bad texts from the agreement between rules (Dawid and Skene 1979), without labels.
Texts are filtered by posterior probability, so one can fail an unreliable rule and still be kept.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.texts import (
    PackedStrings,
    TokenizedTexts,
    find_words,
    map_texts,
    offsets_to_segment_ids,
)
from feedscope.workspace import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»…。！？')

# Fitting collects one row per distinct vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Pseudo-counts that give each rule a prior accuracy of 80%.
_PRIOR_RIGHT, _PRIOR_WRONG = 0.8, 0.2
_TOLERANCE = 1e-11

_KINDS = _SPACE, _SYMBOL, _EXCLAMATION, _DIGIT, _OTHER, _CAPITAL, _LETTER = range(7)
STATISTICS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_distinct_words n_letter_words "
    "n_letters n_capitals n_digits n_exclamations n_lines n_ended_lines"
).split()


class QualityRule(NamedTuple):
    """A rule on the ratio of two statistics: good inside `good`, bad outside `tolerable`."""

    name: str
    numerator: str
    denominator: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    least_evidence: int = 10

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad, or 0 if in between or the denominator is too small."""
        ratio = F.try_divide(self.numerator, self.denominator)
        return (
            F.when(F.col(self.denominator) < self.least_evidence, 0)
            .when(ratio.between(*self.good), 1)
            .when(~ratio.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.03), (0, 0.1)),
    QualityRule("letters", "n_letters", "word_chars", (0.9, 1), (0.75, 1)),
    QualityRule("real_words", "n_letter_words", "n_words", (0.95, 1), (0.8, 1)),
    QualityRule("word_length", "word_chars", "n_words", (3.5, 9), (3, 12)),
    QualityRule("capitals", "n_capitals", "n_letters", (0, 0.15), (0, 0.5)),
    QualityRule("digits", "n_digits", "word_chars", (0, 0.05), (0, 0.3)),
    QualityRule("exclamations", "n_exclamations", "n_words", (0, 0.05), (0, 0.3)),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.2), (0, 0.5)),
    QualityRule("variety", "n_distinct_words", "n_words", (0.4, 1), (0.15, 1)),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.4), least_evidence=4
    ),
    QualityRule(
        "ended_lines", "n_ended_lines", "n_lines", (0.8, 1), (0.3, 1), least_evidence=2
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior of good texts and each rule's per-class accuracy, excluding abstentions."""

    rules: Sequence[QualityRule]
    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the weights of good and bad votes."""
        tpr = self.accuracy_on_good
        tnr = self.accuracy_on_bad
        prior = np.log(self.share_good / (1 - self.share_good))
        return float(prior), np.log(tpr / (1 - tnr)), np.log((1 - tpr) / tnr)

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes."""
        logit, good_weights, bad_weights = self.log_odds()
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            logit += F.lit([bad_weight, 0.0, good_weight])[votes[i] + 1]
        return 1 / (1 + F.exp(-logit))


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's text statistics, `votes`, `quality` probability, `base_failed` and `kept`.

    A text fails the base filter if it has fewer than MIN_WORDS words (including null and empty
    texts) or over half its words are in repeated trigrams. Otherwise it is kept if `quality` is
    at least `min_probability`. Accuracies are fitted on all rows, including duplicates and null ids.
    """
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = materialize(compute_text_statistics(docs).withColumn("votes", votes))
    quality = fit_label_model(votes_df, rules).posterior(F.col("votes"))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = votes_df.withColumns({"quality": quality, "base_failed": base_failed})
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts in STATISTICS, splitting words on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    the words covered by word trigrams that occur more than once in the text.
    """
    return map_texts(
        docs,
        _compute_batch_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from the `votes` column, using pattern counts aggregated in Spark."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row[0] for row in patterns]).reshape(-1, len(rules))
    counts = np.array([row[1] for row in patterns], float)
    good_votes, bad_votes = votes > 0, votes < 0

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        total_votes = weights @ (good_votes | bad_votes)
        return (weights @ is_correct + _PRIOR_RIGHT) / (
            total_votes + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    # Initialise close to an all-rules-must-pass filter to fix which latent class means good.
    p_good = 0.3 ** bad_votes.sum(axis=1)
    while True:
        share_good = (counts @ p_good + 1) / (counts.sum() + 2)
        tpr = estimate_accuracy(counts * p_good, good_votes)
        tnr = estimate_accuracy(counts * (1 - p_good), bad_votes)
        model = LabelModel(rules, share_good, tpr, tnr)
        prior, good_weights, bad_weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-prior - good_votes @ good_weights - bad_votes @ bad_weights)
        )
        if counts @ (p_good - prev_p_good) ** 2 <= _TOLERANCE * counts.sum():
            return model


def _kind(character: str) -> int:
    overrides = {" \t\n\v\f\r": _SPACE, SYMBOLS: _SYMBOL, "!?": _EXCLAMATION}
    category = unicodedata.category(character)
    category_kind = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _OTHER)
    default_kind = _CAPITAL if category == "Lu" else category_kind
    return next(
        (kind for chars, kind in overrides.items() if character in chars), default_kind
    )


def _compute_batch_statistics(raw: list[bytes]) -> dict[str, Sequence[int]]:
    texts = PackedStrings.of_texts(raw)
    char_kinds = texts.map_characters(_kind, np.uint8)
    words = find_words(texts, char_kinds != _SPACE)
    text_ids = offsets_to_segment_ids(words.bounds)
    text_word_ids = pd.factorize(text_ids << 32 | words.ids)[0]
    is_first = np.diff(np.maximum.accumulate(text_word_ids), prepend=-1) > 0
    is_letter = words.vocabulary.map_characters(_kind, np.uint8) >= _CAPITAL
    has_letter = np.logical_or.reduceat(is_letter, words.vocabulary.bounds[:-1])
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw
    ]

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.bounds[:-1], dtype=np.int32)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[mask], minlength=len(raw))

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": count_chars(char_kinds != _SPACE),
        "n_symbols": count_chars(char_kinds == _SYMBOL),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": count_words(
            _flag_repeated_phrases(words, text_ids, text_word_ids)
        ),
        "n_distinct_words": count_words(is_first),
        "n_letter_words": count_words(has_letter[words.ids]),
        "n_letters": count_chars(char_kinds >= _CAPITAL),
        "n_capitals": count_chars(char_kinds == _CAPITAL),
        "n_digits": count_chars(char_kinds == _DIGIT),
        "n_exclamations": count_chars(char_kinds == _EXCLAMATION),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_ended_lines": [
            sum(x.rstrip().endswith(SENTENCE_ENDS) for x in lines)
            for lines in lines_per_text
        ],
    }


def _flag_repeated_phrases(
    words: TokenizedTexts, text_ids: np.ndarray, text_word_ids: np.ndarray
) -> np.ndarray:
    """Flag the words in repeated trigrams. `text_word_ids` identifies each (text, word) pair."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids = pd.factorize(text_word_ids[starts] << 32 | words.ids[starts + 1])[0]
    trigram_ids = pd.factorize(bigram_ids << 32 | words.ids[starts + 2])[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(text_word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
