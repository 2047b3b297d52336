import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import records
from tests.llm.corpus import random_text, table
from tillworks.llm.chunks import read_vocabulary
from tillworks.llm.queries import BYTE_TOKENIZER

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_corpus(spark, texts):
    return table(
        spark,
        SCHEMA,
        [(n, text, "xx", "made up", len(text or "")) for n, text in enumerate(texts)],
    )


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean, duplicate, near_duplicate, passage, unique_suffix = (
        random_text(seed, 120) for seed in range(5)
    )
    texts = [
        clean,
        "1234 5678",
        None,
        duplicate,
        duplicate,
        near_duplicate,
        f"{near_duplicate} kalo",
        f"{passage} {random_text(9, 200)}",
    ]
    create_corpus(
        spark, [*texts, f"{passage} mimimimimi {unique_suffix}", passage]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    tokens = {}
    for row in records(corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")):
        tokens.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_TOKENIZER))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens.items()}
    assert decoded == {
        0: clean,
        4: duplicate,
        5: near_duplicate,
        7: texts[7],
        8: f"mimimimimi {unique_suffix}",
    }


def test_stages_before_packing_preserve_document_schema(spark):
    docs = create_corpus(
        spark, [random_text(1, 50), f"{random_text(1, 25)} {random_text(2, 50)}"]
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = stage(spark, docs, "")
        assert (
            result.dtypes == docs.dtypes
            and result.filter("n_chars = length(text)").count() == 2
        )
