import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import read_input_rows, rows
from tests.llm.corpus import collect_by_id, documents, random_text, random_words, table
from tillworks.llm import crf, queries, toxicity
from tillworks.llm.words import tokenize_letters

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic words used as placeholders for insults.
INSULTS = ["grobnik", "snarfle", "wüzgut"]


def extract_toxic_spans(texts, spans_by_id):
    return [
        [texts[doc_id][span["start"] : span["end"]] for span in spans]
        for doc_id, spans in sorted(spans_by_id.items())
    ]


@pytest.mark.parametrize("transition", [-3.0, 0.0, 5.0])
def test_crf_marginals_match_brute_force_enumeration(transition):
    chain = crf.build_chain_features(
        tokenize_letters(pa.array(["a b a c d e", "", "f", "b c"]))
    )
    weights = np.random.default_rng(1).normal(0, 0.3, crf.NUM_WEIGHTS)
    weights[[crf.BIAS, crf.TRANSITION]] = -2, transition
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=9)))
    toxic_pairs = (
        tag_sequences[:, 1:] * tag_sequences[:, :-1] * [1, 1, 1, 1, 1, 0, 0, 1]
    )
    potentials = np.exp(
        tag_sequences @ weights[chain.features].sum(axis=0)[chain.entry]
        + transition * toxic_pairs.sum(axis=1)
    )
    token_marginals, pair_marginals = crf.compute_marginals(chain, weights)
    assert token_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pair_marginals == pytest.approx(potentials @ toxic_pairs / potentials.sum())


def test_crf_learns_toxicity_that_depends_on_previous_word(spark):
    train_texts = [
        (
            f"{random_text(n, 9)} grobnik face {random_text(-n, 9)} face {random_text(n + 1, 3)} face",
        )
        for n in range(1, 80)
    ]
    data = [
        (text, [{"start": text.index("grobnik"), "end": text.index("grobnik") + 12}])
        for (text,) in train_texts
    ]
    schema = "text string, toxic_spans array<struct<start: long, end: long>>"
    model = toxicity.fit_crf(table(spark, schema, [*data, (None, None), ("", [])]))
    texts = ["😀 mira, Grobnik  FACE! kalo", "mira face kalo"]
    scored_df = toxicity.score_toxicity(documents(spark, texts), model)
    assert extract_toxic_spans(texts, collect_by_id(scored_df, "toxic_spans")) == [
        ["Grobnik  FACE"],
        [],
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where half of the toxic texts are near-duplicates containing the rare, harmless word "bystander"."""
    rng = random.Random(1)
    texts = [random_words(n, 60) for n in range(300)]
    for words in texts[:50]:
        for position in rng.sample(range(60), 2):
            words[position] = rng.choice(INSULTS)
    texts[50:100] = [
        [*texts[0], "the", "bystander", "stands", *random_words(n, 2)]
        for n in range(50)
    ]
    labels = [
        *((n, int(n < 100)) for n in range(300)),
        (1, 0),
        (1, 1),
        (299, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.train_toxicity_model(
        documents(spark, list(map(" ".join, texts))),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_learns_toxic_words_from_document_labels(spark, model):
    texts = [
        f"{random_text(1000, 30)} Wüzgut, kalo snarfle.",
        f"{random_text(1001, 30)} the bystander",
        None,
        "",
        "1 2 3",
    ]
    scored_df = toxicity.score_toxicity(documents(spark, texts), model)
    assert extract_toxic_spans(texts, collect_by_id(scored_df, "toxic_spans")) == [
        ["Wüzgut", "snarfle"],
        [],
        [],
        [],
        [],
    ]
    scores = collect_by_id(scored_df, "score")
    assert (
        scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3] == scores[4] == 0
    )


def test_long_text_is_fully_tagged_and_not_flagged_for_length(spark, model):
    texts = [random_text(7, 250_000), random_text(7, 250_000) + " grobnik"]
    scored_df = toxicity.score_toxicity(documents(spark, texts), model)
    assert (
        extract_toxic_spans(texts, collect_by_id(scored_df, "toxic_spans"))
        == [[], ["grobnik"]]
        and collect_by_id(scored_df, "score")[0] < 0.3
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1)]], ids=["none", "clean", "toxic"]
)
def test_scores_are_near_zero_without_both_label_classes(spark, labels):
    docs_df = documents(spark, ["grobnik kalo", None])
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.train_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels)),
    )
    assert max(collect_by_id(scored_df, "score").values()) < 0.01


def test_held_out_f1_score_meets_threshold(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(medium_data, "labels")
    }
    result = collect_by_id(
        queries.toxicity_scores(spark, medium_data), "held_out", "predicted"
    )
    label_prediction_pairs = [
        (label, result[doc_id][1])
        for doc_id, label in true_labels.items()
        if result[doc_id][0]
    ]
    assert (
        2 * label_prediction_pairs.count((1, 1)) / sum(map(sum, label_prediction_pairs))
        >= 0.85
    )


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    scores_df = queries.toxicity_scores(spark, small_data).drop("toxic_spans")
    held_out = collect_by_id(scores_df, "held_out")
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ held_out[row["doc_id"]]}
        for row in read_input_rows(small_data, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    assert rows(
        queries.toxicity_scores(spark, str(tmp_path)).drop("toxic_spans")
    ) == rows(scores_df)
