"""Split texts into sentences (as word sets) and derive sentence labels from document labels."""

from __future__ import annotations

import unicodedata
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.texts import (
    PackedStrings,
    find_words,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

Counts = TypeVar("Counts", Column, np.ndarray)

MAX_SENTENCE_WORDS = 32

# Sentences are selected using the top CUES words and stems associated with positive documents.
CUES, STEM_LETTERS = 1024, 5

_SKIPPED, _STOP, _BLANK, _BLANK_AFTER_STOP, _LINE_BREAK = range(5)


class Sentences(NamedTuple):
    """Sentence `i` has the distinct words `ids[bounds[i]:bounds[i + 1]]` and belongs to `text[i]`.

    `parts` holds all letters in order, split at non-letters. Sentence `i` starts at letter offset
    `origins[i]`. `glued` holds the indices of parts that are fragments of a longer word.
    """

    vocabulary: list[str]
    ids: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    parts: PackedStrings
    origins: np.ndarray
    glued: np.ndarray

    def sentence_at(self, offsets: np.ndarray | int) -> np.ndarray:
        """Return the sentence index for each letter offset into `parts`."""
        return np.searchsorted(self.origins, offsets, "right") - 1


def split_sentences(raw: list[bytes]) -> Sentences:
    """Split texts at line breaks, after `.!?` and after MAX_SENTENCE_WORDS words.

    Words are lowercased and stripped of non-letters, and runs of three or more single letters
    are merged, so "W.o-r_d" and "w o r d" both normalise to "word".
    """
    texts = PackedStrings.of_texts(raw)
    codes = texts.map_characters(_normalize_character, np.uint32)
    codes[1:][(codes[:-1] == _STOP) & (codes[1:] == _BLANK)] = _BLANK_AFTER_STOP
    texts = _collapse_spaced_letters(
        _filter_characters(PackedStrings(codes, texts.bounds), codes > _STOP)
    )
    words = find_words(texts, texts.codes > _LINE_BREAK)

    breaks = np.flatnonzero(
        (texts.codes == _BLANK_AFTER_STOP) | (texts.codes == _LINE_BREAK)
    )
    segment_bounds = np.append(0, np.searchsorted(words.starts, breaks))
    word_positions = np.arange(len(words.ids)) - np.repeat(
        segment_bounds[:-1], np.diff(segment_bounds)
    )
    is_sentence_start = word_positions % MAX_SENTENCE_WORDS == 0
    sentence_word_keys = np.sort(np.cumsum(is_sentence_start) << 32 | words.ids)
    sentence_word_keys = sentence_word_keys[np.diff(sentence_word_keys, prepend=0) > 0]
    bounds = lengths_to_offsets(np.bincount(sentence_word_keys >> 32)[1:])
    text_ids = offsets_to_segment_ids(words.bounds)[is_sentence_start]

    is_letter = codes > _LINE_BREAK
    run_bounds = np.flatnonzero(np.diff(is_letter, prepend=False))
    parts = PackedStrings(
        codes[is_letter], lengths_to_offsets(run_bounds[1::2] - run_bounds[::2])
    )
    word_bounds = lengths_to_offsets(words.ends - words.starts)
    is_mid_word = ~np.isin(parts.bounds, word_bounds, kind="table")
    fragment_indices = np.flatnonzero(is_mid_word[:-1] | is_mid_word[1:])
    vocabulary = words.vocabulary.to_list()
    sentence_starts = word_bounds[:-1][is_sentence_start]
    return Sentences(
        vocabulary,
        sentence_word_keys & (2**32 - 1),
        bounds,
        text_ids,
        parts,
        sentence_starts,
        fragment_indices,
    )


def label_sentences(labelled_docs: DataFrame) -> DataFrame:
    """Derive sentences (`text`, `label`) from documents (`doc_id`, `text`, `label`) labelled 0 or 1.

    All sentences of a negative document are negative. A positive document's label applies to only
    some of its sentences, so those with its strongest cues are labelled positive and the rest are
    dropped. Cues are words and stems that are much more frequent in positive documents.
    """
    split_df = map_texts(
        labelled_docs,
        _extract_sentence_texts,
        "sentences array<string>",
        ["doc_id", "label"],
    )
    base_rate = labelled_docs.agg(F.avg("label")).first()[0] or 0.0
    words_df = split_df.select(
        "label", F.split(F.array_join("sentences", " "), " ").alias("words")
    )
    strength = compute_cue_strength(F.sum("label"), F.count("*"), base_rate).alias(
        "strength"
    )
    cues_df = (
        words_df.select("label", _explode_cues(F.array_distinct("words")))
        .groupBy("cue")
        .agg(strength)
    )
    top_cues_df = (
        cues_df.filter("strength > 0").orderBy(F.desc("strength"), "cue").limit(CUES)
    )

    sentences_df = split_df.select(
        "doc_id", "label", F.explode("sentences").alias("text")
    )
    candidates_df = sentences_df.filter("label = 1").select(
        "*", _explode_cues(F.split("text", " "))
    )
    matched_df = candidates_df.join(F.broadcast(top_cues_df), "cue")
    scored_df = matched_df.groupBy("doc_id", "text", "label").agg(
        F.max("strength").alias("strength")
    )
    scored_df = scored_df.withColumn(
        "best", F.max("strength").over(Window.partitionBy("doc_id"))
    )
    positives_df = scored_df.filter("strength >= 0.8 * best").select("text", "label")
    return positives_df.union(sentences_df.filter("label = 0").select("text", "label"))


def compute_cue_strength(
    positive_count: Counts, total_count: Counts, base_rate: float
) -> Counts:
    """Return a cue's positive rate minus `base_rate`, shrunk towards zero for rare cues."""
    return (positive_count - base_rate * total_count) / (total_count + 4)


def _explode_cues(words: Column) -> Column:
    stems = F.transform(
        words, lambda word: F.concat(F.left(word, F.lit(STEM_LETTERS)), F.lit("-"))
    )
    return F.explode(F.array_union(words, stems)).alias("cue")


def _normalize_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return ord(character.lower()[0])
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _BLANK
    return _STOP if character in ".!?" else _SKIPPED


def _filter_characters(texts: PackedStrings, keep_mask: np.ndarray) -> PackedStrings:
    return PackedStrings(
        texts.codes[keep_mask],
        lengths_to_offsets(np.add.reduceat(keep_mask, texts.bounds[:-1], dtype=int)),
    )


def _collapse_spaced_letters(texts: PackedStrings) -> PackedStrings:
    """Remove the spaces within runs of three or more single letters."""
    is_letter = np.pad(texts.codes > _LINE_BREAK, (1, 6))
    is_single = is_letter[1:-1] & ~is_letter[:-2] & ~is_letter[2:]
    starts = np.flatnonzero(is_single[:-4] & is_single[2:-2] & is_single[4:])
    space_positions = starts[:, None] + [1, 3]
    keep_mask = np.ones(len(texts.codes), bool)
    keep_mask[
        space_positions[(texts.codes[space_positions] != _LINE_BREAK).all(axis=1)]
    ] = False
    return _filter_characters(texts, keep_mask)


def _extract_sentence_texts(raw: list[bytes]) -> dict[str, list[list[str]]]:
    sentences = split_sentences(raw)
    words = [sentences.vocabulary[word_id] for word_id in sentences.ids.tolist()]
    sentence_texts = [
        " ".join(sorted(words[start:end])) for start, end in pairwise(sentences.bounds)
    ]
    text_bounds = np.searchsorted(sentences.text, np.arange(len(raw) + 1))
    return {
        "sentences": [sentence_texts[start:end] for start, end in pairwise(text_bounds)]
    }
