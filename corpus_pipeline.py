"""Build training sequences from raw documents: filter by language, deduplicate, then pack.

Every stage processes texts of any length without truncation and returns an empty result for empty input. All stages
except the last pass extra columns through. Duplicate rows pass the first stage and are deduplicated in the second;
see the operators' docstrings for tie-breaking rules.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillworks.llm import (
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    substrings,
)
from tillworks.llm.chunks import read_vocabulary
from tillworks.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT, read_table
from tillworks.session import build_session
from tillworks.sources.scratch import materialize_steps, scratch_scope
from tillworks.sources.tables import Table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages in ``lang``, dropping those without letters.

    If no document has a language label, there is no training data, so all documents containing a letter are kept.
    """
    model = language.train_language_model(docs)
    return (
        language.filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Texts without words are not grouped."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words, dropping documents that consist entirely of them."""
    return substrings.remove_repeats(docs, window=20).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token IDs per power-of-two sequence of up to 1,024 tokens. Null text is treated as empty."""
    return packing.pack(
        docs, read_vocabulary(BYTE_TOKENIZER), END_OF_DOCUMENT, max_length=1024
    )


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder with documents.parquet")
    parser.add_argument(
        "output", help="folder for the sequences, with one subfolder per length"
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope():
        Table(spark, args.output).replace(run(spark, args.input), partition_by="length")


if __name__ == "__main__":
    main()
