"""Test every operator and stage on empty input, all-null rows, and extra columns with conflicting names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import array, lit

from corpus_pipeline import PIPELINE_STAGES
from tests.helpers import rows
from tests.llm.corpus import random_text, table
from tillworks.llm import (
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    pieces,
    queries,
    quotations,
    substrings,
    top_k,
    toxicity,
    url_filter,
)
from tillworks.llm.chunks import read_vocabulary

SCHEMA = (
    "doc_id long, text string, lang string, toxic int, url string, html string, vec_id long, vector array<long>, "
    "conv_id long, turn long, role string"
)
CONFLICTING_COLUMN_NAMES = """
ids starts ends decoded row key count label draw name value level place shard bucket node size digest component head
n_shingles component_id kept keep_id group_size score toxic_spans lang_pred host path rule verdict trust source rank
block tile start length offset sequence_id doc tie n_words n_removed repeats kept_text message number _ __ a.b
""".split()

OPERATORS = {
    "pieces": lambda docs: pieces.round_trip(
        docs, pieces.PieceModel(read_vocabulary(queries.PIECE_MODEL))
    ),
    "near duplicates": near_duplicates.mark_near_duplicates,
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, docs)
    ),
    "urls": lambda pages: url_filter.classify_urls(pages, queries.URL_RULES),
    "top k": lambda vectors: top_k.top_k(vectors, vectors, 2),
    "language": lambda docs: language.identify_language(
        docs, language.train_language_model(docs)
    ),
    "packing": lambda docs: packing.pack(
        docs, read_vocabulary(queries.BYTE_TOKENIZER), 0
    ),
    "substrings": substrings.mark_repeats,
    "quotations": lambda messages: quotations.format_chats(
        quotations.link_replies(messages)
    ),
    "exact duplicates": exact_duplicates.mark_exact_duplicates,
    **{
        f"stage {name}": lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
        for name, stage in PIPELINE_STAGES
    },
}


@pytest.fixture(scope="module")
def results(spark):
    data = [
        (
            n,
            random_text(n // 2, 30),
            "xx",
            n % 2,
            f"x://{n}.com/",
            "",
            n,
            [n, 1],
            1,
            n,
            "user",
        )
        for n in range(4)
    ]
    baseline = table(spark, SCHEMA, data)
    inputs = {
        "plain": baseline,
        "empty": table(spark, SCHEMA, []),
        "nulls": table(spark, SCHEMA, [(None,) * 11] * 2),
        "clashing": baseline.withColumns(
            {name: array(lit("extra")) for name in CONFLICTING_COLUMN_NAMES}
        ),
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, scenario): pool.submit(
                lambda transform=transform, df=df: transform(df).toArrow()
            )
            for name, transform in OPERATORS.items()
            for scenario, df in inputs.items()
        }


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result_with_same_columns(results, operator):
    baseline, empty = (
        results[operator, scenario].result() for scenario in ("plain", "empty")
    )
    assert (
        baseline.num_rows > 0
        and empty.num_rows == 0
        and empty.column_names == baseline.column_names
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_all_null_rows(results, operator):
    expected_counts = {
        "top k": 0,
        "stage language_id": 0,
        "quotations": 1,
        "stage exact_dedup": 1,
        "stage near_dedup": 1,
    }
    assert results[operator, "nulls"].result().num_rows == expected_counts.get(
        operator, 2
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_do_not_affect_results(results, operator):
    baseline, conflicting = (
        results[operator, scenario].result() for scenario in ("plain", "clashing")
    )
    assert rows(conflicting.select(baseline.column_names)) == rows(baseline)
    passthrough_columns = conflicting.drop_columns(baseline.column_names).to_pydict()
    assert all(
        values == [["extra"]] * baseline.num_rows
        for values in passthrough_columns.values()
    )
