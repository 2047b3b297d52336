"""Size-limited stratified sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillworks.distributed.ranking import top_n_per_group
from tillworks.llm.frames import text_or_empty
from tillworks.sources.scratch import materialize


def sample_labelled_texts(
    docs: DataFrame, label_col: str, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample distinct ``(label, text)`` rows with non-null labels by hash, independent of partitioning.

    Both limits are split evenly across labels. Texts are never truncated, so a label can exceed its byte budget by
    less than one text.
    """
    rows = docs.select(
        col(label_col).alias("label"), text_or_empty().alias("text")
    ).filter("label IS NOT NULL")
    rows = rows.withColumn("draw", xxhash64("label", "text"))
    sizes = materialize(
        rows.select("label", "draw", octet_length("text").alias("size")).distinct()
    )
    label_counts = materialize(sizes.groupBy("label").count())
    num_labels = max(label_counts.count(), 1)
    if num_labels > max_texts:
        raise ValueError(
            f"{label_col} has {num_labels} values, too many for a sample of {max_texts} texts."
        )

    # Estimate each text's rank within its label from its hash, to avoid a full sort per label.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates = (
        sizes.join(broadcast(label_counts), "label")
        .orderBy(expected_rank, "draw")
        .limit(2 * max_texts)
    )
    prior_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("draw")) - col(
        "size"
    )
    ranked = top_n_per_group(
        candidates, ["label"], ["draw"], max_texts // num_labels
    ).withColumn("before", prior_bytes)
    sampled_hashes = ranked.filter(col("before") * num_labels < max_bytes).select(
        "draw"
    )
    return (
        rows.join(broadcast(sampled_hashes), "draw", "left_semi")
        .drop("draw")
        .distinct()
    )
