"""Helpers for building small corpora. All texts here and in the tests that use them are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  two  spaces \n\n and\ttabs  ",
    "no\u00a0break \u00a0 em\u2003space \u2003 next\u0085line \u0085 é è \n ß",
    "▁ marks▁▁ of space ▁",
    "it's 12,345.67, isn't it... <s> </s> <unk> a  <|endoftext|>, b",
    "\x00 nul \x7f \ufeff \ufffd",
    "ﬁne ① Ｆｕｌｌ e\u0301 ｶﾞ ㍿ \u1100\u1161\u11a8",
    "日本語のテキスト😀🦜 привет, мир",
    "x" * 3000,
]


def table(spark, schema, rows, partitions=3):
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    ).repartition(partitions)


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from a dict of texts by ID, or from a list with IDs assigned from 0."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        texts.items() if isinstance(texts, dict) else enumerate(texts),
        partitions,
    )


def random_words(
    seed,
    count,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze"),
    longest=4,
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, longest))) for _ in range(count)
    ]


def random_text(seed, count, **kwargs):
    return " ".join(random_words(seed, count, **kwargs))


def collect_by_id(df, *columns):
    """Map each document ID to a tuple of its ``columns`` values, or to a scalar if there is only one column."""
    records = df.select("doc_id", *columns).toArrow().to_pylist()
    values = {row["doc_id"]: tuple(row[name] for name in columns) for row in records}
    assert len(values) == len(records)
    return (
        values
        if len(columns) > 1
        else {doc_id: value for doc_id, (value,) in values.items()}
    )
