"""Queries that run each operator on a full table in a corpus directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    try_element_at,
)

from tillworks.llm import (
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    pieces,
    substrings,
    top_k,
    toxicity,
    url_filter,
)
from tillworks.llm.chunks import read_vocabulary
from tillworks.llm.frames import text_or_empty
from tillworks.sources.shop import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, digests of its ids and decoded text, and bytes spanned."""
    model = pieces.PieceModel(read_vocabulary(PIECE_MODEL, tokenizer_dir))
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), model, add_eos=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-2)), lit(0))
        .cast("long")
        .alias("spanned_bytes"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 3-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    marked = near_duplicates.mark_near_duplicates(
        docs, shingle_words=3, similarity=0.85
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", predicted, "toxic_spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its host's links."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for every 20th id, after quantizing to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", top_k.quantize("embedding", 64)
    )
    return top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into power-of-two sequences of up to 1,024 tokens, each with a checksum of its token ids."""
    tokenizer = read_vocabulary(BYTE_TOKENIZER, tokenizer_dir)
    df = packing.decompose(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        END_OF_DOCUMENT,
        max_length=1024,
    )
    return packing.assign_buckets(
        df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a previously seen 20-word window, and hash the remaining words."""
    marked = substrings.mark_repeats(
        read_table(spark, data_dir, "documents"), window=20
    )
    kept_words = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return marked.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return exact_duplicates.mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
