"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on word-level labels. When only document labels are available, ``label_words`` derives weak labels
by tagging the words in toxic documents whose stems rarely occur in clean ones.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    left,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sqrt,
    xxhash64,
)

from tillworks.llm import crf
from tillworks.llm.frames import map_texts, text_or_empty, with_struct_fields
from tillworks.llm.samples import sample_labelled_texts
from tillworks.llm.words import (
    WordSpans,
    to_list_array,
    sizes_to_bounds,
    expand_groups,
    hash_spans,
    find_runs,
    tokenize_letters,
)
from tillworks.sources.scratch import materialize, scratch_scope

_SPANS_SCHEMA = "toxic_spans array<struct<start: long, end: long>>"
_BYTES_PER_SHARD = 3 * 2**20

# Minimum lift (toxic-to-clean frequency ratio) and log-likelihood ratio for a stem to count as a toxicity cue.
_MIN_CUE_LIFT = 10
_MIN_CUE_EVIDENCE = 9

# With these coefficients, a text's score is the marginal probability of its most toxic word.
_DEFAULT_CALIBRATION = (0.0, 1.0, 0.0, 0.0)
_MIN_MARGINAL = 1e-3


class ToxicityModel(NamedTuple):
    """CRF weights and the calibration coefficients that map word marginals to a document score."""

    weights: np.ndarray
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION


def _build_toxic_spans(words: WordSpans, toxic_mask: np.ndarray) -> pa.Array:
    starts, ends = find_runs(toxic_mask, words.bounds)
    text_offsets = words.origins[np.searchsorted(words.bounds, starts, "right") - 1]
    span_offsets = [
        words.starts[starts] - text_offsets,
        words.ends[ends - 1] - text_offsets,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(span_offsets, ["start", "end"]),
        np.searchsorted(starts, words.bounds),
    )


def _find_toxic_stems(sample: DataFrame) -> list[str]:
    """Return the stems that are strongly associated with toxic texts.

    Each word is weighted by its effective number of contexts. Duplicates of a toxic text share the same contexts, so
    they cannot make its harmless rare words look toxic.
    """
    context_hash = "xxhash64(get(words, place - 1), get(words, place + 1))"
    occurrences = sample.select(
        "label", regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0).alias("words")
    ).selectExpr(
        "label",
        f"inline(transform(words, (word, place) -> struct(word || ' ' AS word, {context_hash} AS context)))",
    )
    effective_contexts = F.sum(sqrt("count")) ** 2 / F.sum("count")
    word_counts = materialize(
        occurrences.groupBy(occurrences.columns)
        .count()
        .groupBy("label", "word")
        .agg(effective_contexts.alias("uses"))
    )
    class_sums = [
        F.sum(col("uses") * (col("label") == label).cast("int")) for label in (1, 0)
    ]
    toxic_total, clean_total = word_counts.agg(*class_sums).first()
    if not toxic_total or not clean_total:
        return []

    stem = explode(
        array_distinct(
            array("word", *(left("word", lit(length)) for length in crf.PREFIX_LENGTHS))
        )
    )
    stems = (
        word_counts.withColumn("stem", stem)
        .groupBy("stem")
        .agg(class_sums[0].alias("toxic"), class_sums[1].alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    expected_rate = (toxic + clean) / (toxic_total + clean_total)

    def log_likelihood_term(count: Column, total: float) -> Column:
        return coalesce(count * log(count / total / expected_rate), lit(0.0))

    is_significant = (
        log_likelihood_term(toxic, toxic_total)
        + log_likelihood_term(clean, clean_total)
        >= _MIN_CUE_EVIDENCE
    )
    return [
        row.stem
        for row in stems.filter(
            is_significant
            & (toxic / toxic_total >= _MIN_CUE_LIFT * clean / clean_total)
        ).collect()
    ]


def label_words(sample: DataFrame) -> DataFrame:
    """Add ``toxic_spans`` to a bounded sample of texts with a ``label`` of 1 for toxic or 0 for clean."""
    toxic_stems = _find_toxic_stems(sample)
    bounds = sizes_to_bounds(np.array([len(stem) for stem in toxic_stems]))
    toxic_hashes = hash_spans(
        np.frombuffer("".join(toxic_stems).encode("utf-32-le"), np.uint32),
        bounds[:-1],
        bounds[1:],
    )

    def label_batch(texts: pa.Array, labels: pa.Array) -> dict:
        words = tokenize_letters(texts)
        starts, ends, vocab_idx = words.vocabulary()
        has_toxic_stem = np.isin(
            crf.stem_hashes(words.units, starts, ends), toxic_hashes
        ).any(axis=0)
        return {
            "toxic_spans": _build_toxic_spans(
                words, has_toxic_stem[vocab_idx] & (labels.to_numpy() == 1)[words.rows]
            )
        }

    return with_struct_fields(
        sample, map_texts(lambda: label_batch, _SPANS_SCHEMA, "label")
    )


def fit_crf(
    train_df: DataFrame, penalty: float = 0.3, max_iterations: int = 40
) -> ToxicityModel:
    """Train the CRF on ``text`` and ``toxic_spans``, the character ranges of toxic words; null means no spans.

    Each shard of a few megabytes is fitted in a task, and the weights are averaged (Mann et al., NIPS 2009).
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("text").combine_chunks().to_batches()[0]
        words = tokenize_letters(shard["text"])
        spans = shard["toxic_spans"]
        rows = pc.list_parent_indices(spans).to_numpy()
        starts, ends = (
            field.to_numpy().clip(0, np.diff(words.origins)[rows] - 1)
            for field in spans.flatten().flatten()
        )
        first_word = np.searchsorted(words.ends, words.origins[rows] + starts, "right")
        span_idx, word_offset = expand_groups(
            np.maximum(
                np.searchsorted(words.starts, words.origins[rows] + ends) - first_word,
                0,
            )
        )
        tags = np.zeros(len(words.starts), bool)
        tags[first_word[span_idx] + word_offset] = True
        return pa.table(
            list(
                crf.fit(crf.build_chain_features(words), tags, penalty, max_iterations)
            ),
            ["feature", "change"],
        )

    texts = train_df.select(text_or_empty().alias("text"), "toxic_spans")
    num_shards = (
        1 + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_SHARD
    )
    sharded = (
        texts.distinct()
        .withColumn("shard", pmod(F.hash("text"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
    )
    shard_deltas = sharded.groupBy("shard").applyInArrow(
        fit_shard, "feature long, change double"
    )
    mean_deltas = (
        shard_deltas.groupBy("feature")
        .agg((F.sum("change") / num_shards).cast("float").alias("change"))
        .toArrow()
    )
    weights = crf.init_weights()
    weights[mean_deltas["feature"].to_numpy()] += mean_deltas["change"].to_numpy()
    return ToxicityModel(weights)


def _compute_text_features(
    weights: np.ndarray, texts: pa.Array
) -> tuple[WordSpans, np.ndarray, np.ndarray]:
    """Return the words, their marginals, and the calibration features of each text.

    The features are an intercept, the log odds of the top marginal, and ``log1p`` of the marginal sum and word count.
    """
    words = tokenize_letters(texts)
    marginals = crf.compute_marginals(crf.build_chain_features(words), weights)[0]
    rows = words.rows
    max_marginal = np.zeros(len(texts))
    np.maximum.at(max_marginal, rows, marginals)
    max_marginal = max_marginal.clip(_MIN_MARGINAL, 1 - _MIN_MARGINAL)
    features = (
        np.log(max_marginal / (1 - max_marginal)),
        np.log1p(np.bincount(rows, marginals, len(texts))),
        np.log1p(words.counts),
    )
    return words, marginals, np.column_stack([np.ones(len(texts)), *features])


def _calibrate(
    sample: DataFrame, weights: np.ndarray, class_sizes: dict[int, int]
) -> tuple[float, ...]:
    """Fit a logistic regression on the text features, reweighting the sample to the original class distribution."""

    def extract_features(texts: pa.Array) -> dict:
        return {
            "evidence": pa.array(_compute_text_features(weights, texts)[2].tolist())
        }

    if len(class_sizes) < 2:
        return _DEFAULT_CALIBRATION
    rows = sample.select(
        "label",
        map_texts(lambda: extract_features, "evidence array<double>")["evidence"],
    ).collect()
    labels, features = map(np.array, zip(*sorted(rows)))
    class_priors = np.array([class_sizes[0], class_sizes[1]]) / sum(
        class_sizes.values()
    )
    sample_weights = (class_priors * len(labels) / np.bincount(labels))[labels]
    calibration = np.zeros(len(_DEFAULT_CALIBRATION))
    for _ in range(50):
        scores = _sigmoid(features @ calibration)
        gradient = features.T @ (sample_weights * (labels - scores)) - (
            calibration - _DEFAULT_CALIBRATION
        )
        hessian = features.T * (
            sample_weights * scores * (1 - scores)
        ) @ features + np.eye(len(calibration))
        calibration += 0.5 * np.linalg.solve(hessian, gradient)
    return tuple(calibration.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8000,
    max_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Fit a model to the ``toxic`` column of ``labels``, on at most ``max_texts`` texts and about ``max_bytes``.

    Labels that are null or match no document are ignored. A document with multiple labels is toxic if any of them is.
    Without examples of both classes, the model flags nothing as toxic.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(int(toxic) <> 0)) AS label"))
    )
    with scratch_scope():
        doc_labels = materialize(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        class_sizes = dict(doc_labels.groupBy("label").count().collect())
        ids_by_class = (doc_labels.filter(col("label") == label) for label in (0, 1))
        clean_ids, toxic_ids = (
            ids.orderBy(xxhash64("doc_id")).limit(max_texts // 2)
            for ids in ids_by_class
        )
        selected_docs = materialize(
            docs.select("doc_id", "text").join(
                broadcast(clean_ids.union(toxic_ids)), "doc_id"
            )
        )
        sample = materialize(
            sample_labelled_texts(selected_docs, "label", max_texts, max_bytes)
        )
        weights = fit_crf(label_words(sample)).weights
        return ToxicityModel(weights, _calibrate(sample, weights, class_sizes))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> dict:
    words, marginals, features = _compute_text_features(model.weights, texts)
    scores = _sigmoid(features @ model.calibration) * (words.counts > 0)
    return {"score": scores, "toxic_spans": _build_toxic_spans(words, marginals >= 0.5)}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans``, the character ranges of words with a toxicity probability >= 0.5.

    Each row is tagged using only its full text, so identical texts get the same score regardless of id. Text that is
    null or contains no letters scores 0 and has no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    prediction = map_texts(
        lambda: partial(_score_texts, ToxicityModel(*broadcast_model.value)),
        f"score double, {_SPANS_SCHEMA}",
    )
    return with_struct_fields(docs, prediction)
