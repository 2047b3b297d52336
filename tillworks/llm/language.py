"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", VarDial 2016).

A word seen in training is scored by its log frequency in each language. An out-of-vocabulary word is scored by its
longest n-grams, backing off to shorter ones, down to unigrams, if none are known.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log1p, struct

from tillworks.llm.frames import (
    map_texts,
    iter_slices,
    unused_column_name,
    with_struct_fields,
)
from tillworks.llm.samples import sample_labelled_texts
from tillworks.llm.words import (
    expand_groups,
    find_sorted_indices,
    hash_spans,
    tokenize_letters,
)
from tillworks.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Sentinel n-gram length for whole-word features.
_WORD_LEVEL = 0

# Smoothing: the relative frequency assumed for a feature seen only in other languages.
_UNSEEN_FREQUENCY = 1e-7


class LanguageModel(NamedTuple):
    """A sparse feature table: ``keys[i]`` maps to entries ``bounds[i]:bounds[i + 1]``, one per language that uses it.

    An entry's gain is the feature's log frequency in that language relative to an unseen feature.
    """

    languages: list[str]
    longest_ngram: int
    keys: np.ndarray
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray


def _backoff_order(longest_ngram: int) -> list[int]:
    return [_WORD_LEVEL, *range(longest_ngram, 0, -1)]


def _extract_features(
    units: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. N-grams of two or more characters include the surrounding spaces."""
    if length == _WORD_LEVEL:
        return np.arange(len(starts)), hash_spans(units, starts, ends)
    padding = int(length > 1)
    word_indices, offsets = expand_groups(
        np.maximum(ends - starts + 2 * padding - length + 1, 0)
    )
    ngram_starts = starts[word_indices] - padding + offsets
    return word_indices, hash_spans(
        units, ngram_starts, ngram_starts + length, seed=length
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for words in (tokenize_letters(texts[rows]) for rows in iter_slices(texts)):
                starts, ends, vocab_indices = words.vocabulary()
                for length in _backoff_order(longest_ngram):
                    word_indices, keys = _extract_features(
                        words.units, starts, ends, length
                    )
                    keys, inverse = np.unique(keys, return_inverse=True)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(keys)),
                            "length": np.full(len(keys), length),
                            "key": keys.view(np.int64),
                            "uses": np.bincount(
                                inverse, np.bincount(vocab_indices)[word_indices]
                            ).astype(np.int64),
                        }
                    )


def train_language_model(
    docs: DataFrame,
    longest_ngram: int = 5,
    max_texts: int = 4000,
    max_bytes: int = 16 * 2**20,
) -> LanguageModel:
    """Count the words and n-grams of each ``lang`` in a sample of at most ``max_texts`` texts and about ``max_bytes``.

    The model keeps every sampled feature, so the sample size bounds the model size. Rows with no language or no
    letters are ignored, and duplicate texts are counted once.
    """
    labelled = docs.select(col("lang").cast("string"), "text")
    with scratch_scope():
        partial_counts = sample_labelled_texts(
            labelled, "lang", max_texts, max_bytes
        ).mapInArrow(
            lambda batches: _count_features(batches, longest_ngram),
            "label string, length long, key long, uses long",
        )
        counts = materialize(
            partial_counts.groupBy("label", "length", "key").agg(
                F.sum("uses").alias("uses")
            )
        )
        # Small enough to broadcast: one row per language and n-gram length.
        totals = broadcast(
            counts.groupBy("label", "length").agg(F.sum("uses").alias("total"))
        )
        gain = log1p(col("uses") / col("total") / _UNSEEN_FREQUENCY).cast("float")
        entries = (
            counts.join(totals, ["label", "length"])
            .select("key", "label", gain.alias("gain"))
            .toArrow()
        )

    languages = sorted(entries["label"].unique().to_pylist())
    language_ids = pc.index_in(
        entries["label"], pa.array(languages, entries["label"].type)
    ).to_numpy()
    hashes = entries["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    keys, first_indices = np.unique(hashes[order], return_index=True)
    bounds = np.append(first_indices, len(order)).astype(np.int32)
    return LanguageModel(
        languages,
        longest_ngram,
        keys,
        bounds,
        language_ids[order],
        entries["gain"].to_numpy()[order],
    )


def _score_words(
    model: LanguageModel, units: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return (languages, words) scores: the mean gain of a word's known features at the first backoff level with any."""
    scores = np.zeros((len(model.languages), len(starts)), np.float32)
    unscored = np.arange(len(starts))
    for length in _backoff_order(model.longest_ngram):
        word_indices, keys = _extract_features(
            units, starts[unscored], ends[unscored], length
        )
        key_indices = find_sorted_indices(model.keys, keys)
        word_indices = word_indices[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        match_counts = np.bincount(word_indices, minlength=len(unscored))
        feature_indices, offsets = expand_groups(
            model.bounds[key_indices + 1] - model.bounds[key_indices]
        )
        word_indices = word_indices[feature_indices]
        entries = model.bounds[key_indices][feature_indices] + offsets
        contributions = (
            model.entry_gains[entries] / match_counts[word_indices]
        ).astype(np.float32)
        np.add.at(
            scores.reshape(-1),
            model.entry_languages[entries] * np.int64(len(starts))
            + unscored[word_indices],
            contributions,
        )
        unscored = unscored[match_counts == 0]
    return scores


def _predict_languages(model: LanguageModel, texts: pa.Array) -> dict:
    if not model.languages:
        return {
            "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
            "score": np.zeros(len(texts)),
        }
    words = tokenize_letters(texts)
    starts, ends, vocab_indices = words.vocabulary()
    word_scores = _score_words(model, words.units, starts, ends)
    rows = words.rows
    counts = np.maximum(words.counts, 1)
    # Words in a text are not independent, so scale the logits to grow with the square root of the word count.
    logits = np.stack(
        [np.bincount(rows, scores[vocab_indices], len(texts)) for scores in word_scores]
    ) / np.sqrt(counts)
    coverage = (
        np.bincount(rows, word_scores.any(axis=0)[vocab_indices], len(texts)) / counts
    )
    predicted_ids = np.where(
        words.counts > 0, logits.argmax(axis=0), len(model.languages)
    )
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(predicted_ids),
        "score": coverage / np.exp(logits - logits.max(axis=0)).sum(axis=0),
    }


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on each row's full text.

    The score is the top language's probability times the fraction of words with a known feature, so an unseen script
    scores 0. Ties go to the language that sorts first. Texts that are null or have no letters get ``und`` with a score
    of 0, as do all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    prediction = map_texts(
        lambda: partial(_predict_languages, LanguageModel(*broadcast_model.value)),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, prediction)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    row_col = unused_column_name(docs)
    scored = identify_language(docs.select("text", struct("*").alias(row_col)), model)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select(f"{row_col}.*")
