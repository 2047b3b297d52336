import zlib

import pytest

from tests.helpers import read_input_rows, rows
from tests.llm.corpus import collect_by_id, documents, random_text, table
from tillworks.llm import language, queries
from tillworks.llm.samples import sample_labelled_texts

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "soft": ("la", "li", "mo", "né", "ou", "ya"),
    "hard": ("krz", "tsch", "pf", "grü", "st", "xk"),
}


@pytest.fixture(scope="module")
def model(spark):
    data = [
        (n, random_text(n, 80, syllables=syllables, longest=3), lang)
        for n in range(20)
        for lang, syllables in SYLLABLES.items()
    ]
    data += [
        (50, "lalilalimo", "hard"),
        (51, None, "soft"),
        (52, "12 34", "digits"),
        (53, "qqq", None),
    ]
    return language.train_language_model(table(spark, LABELLED_SCHEMA, data))


def test_known_words_take_precedence_and_unseen_words_back_off_to_char_ngrams(
    spark, model
):
    texts = {
        "hard": ["LALILALIMO", "krzpfstgrüxktsch", "zzrk", "ü"],
        "soft": ["lalilalimoya", "yoyo", "é"],
    }
    for lang, samples in texts.items():
        assert set(
            collect_by_id(
                language.identify_language(documents(spark, samples), model),
                "lang_pred",
            ).values()
        ) == {lang}


def test_filters_out_texts_without_letters_or_in_unseen_script(spark, model):
    docs = documents(
        spark, [None, "", "123 ... 😀", "привет", "lali mona", "lali привет мир как"]
    )
    result = collect_by_id(
        language.identify_language(docs, model), "lang_pred", "score"
    )
    assert [result[n] for n in range(4)] == [("und", 0.0)] * 3 + [("hard", 0.0)]
    assert result[4][1] > 0.99 and result[5][1] <= 0.25
    assert rows(language.filter_by_language_score(docs, model)) == [(4, "lali mona")]


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        random_text(1, 150_000, syllables=SYLLABLES["soft"])
        + " "
        + random_text(2, 200_000, syllables=SYLLABLES["hard"])
    )
    assert collect_by_id(
        language.identify_language(documents(spark, [text]), model), "lang_pred"
    ) == {0: "hard"}


def test_language_is_undetermined_without_training_labels(spark):
    docs = table(spark, LABELLED_SCHEMA, [(1, "some words", None)])
    assert collect_by_id(
        language.identify_language(docs, language.train_language_model(docs)),
        "lang_pred",
    ) == {1: "und"}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    data = [(n, f"{n % 400:010d}", "rare" if n < 3 else "common") for n in range(900)]
    single_partition, multi_partition = (
        rows(
            sample_labelled_texts(
                table(spark, LABELLED_SCHEMA, data, partitions), "lang", 100, 400
            )
        )
        for partitions in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and [label for label, _ in single_partition] == ["common"] * 20 + ["rare"] * 3
    )


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(medium_data, "documents")
    }
    result = collect_by_id(
        queries.document_languages(spark, medium_data), "held_out", "lang_pred", "score"
    )
    assert all(
        result[doc_id][0] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in labels
    )
    correct = [
        prediction == labels[doc_id]
        for doc_id, (held_out, prediction, _) in result.items()
        if held_out
    ]
    assert sum(correct) >= 0.99 * len(correct) and all(
        0 <= score <= 1 for *_, score in result.values()
    )
