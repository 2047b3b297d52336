"""Entity resolution: find records that probably refer to the same person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    length,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from tillworks.distributed.components import connected_components
from tillworks.distributed.joins import join_aggregate
from tillworks.distributed.tiles import co_occurrences
from tillworks.functions.text import normalize_match_key
from tillworks.operators.legacy import drop_test_accounts
from tillworks.session import estimate_num_partitions
from tillworks.sources.scratch import materialize

SHARED_MAILBOX = "noreply@"
MAX_EDIT_DISTANCE = 2

_IDENTITY_COLUMNS = ("name", "email", "city")


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique bigint ``id``. The ids are non-deterministic, so they are materialized before use."""
    return materialize(df.withColumn("id", monotonically_increasing_id()))


def _find_branch_positions(names: DataFrame, num_partitions: int) -> DataFrame:
    """Find the offsets at which each name diverges from other names in the same city.

    ``first`` holds offsets from the start and ``last`` from the end. These are the branch points of a trie whose nodes
    are identified by prefix hashes. Even long names have few branch points.
    """
    indexed_chars = "transform(array_append(IF(backwards, reverse(chars), chars), ''), (char, depth) -> struct(depth, char))"
    prefix_window = (
        Window.partitionBy("id", "backwards")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hash = bit_xor(xxhash64("depth", "char")).over(prefix_window)
    trie_paths = (
        names.repartition(num_partitions, "id")
        .selectExpr("id", "city", "regexp_extract_all(name, '(?s).', 0) AS chars")
        .selectExpr("*", "explode(array(false, true)) AS backwards")
        .selectExpr(
            "id",
            "xxhash64(city, backwards) AS root",
            "backwards",
            f"inline({indexed_chars})",
        )
        .select(
            "id",
            "backwards",
            "depth",
            F.ascii("char").alias("code"),
            xxhash64("root", prefix_hash).alias("node"),
        )
    )
    node_window = Window.partitionBy("node")
    return (
        trie_paths.repartition(num_partitions, "node")
        .withColumn(
            "branches",
            F.min("code").over(node_window) < F.max("code").over(node_window),
        )
        .filter("branches")
        .repartition(num_partitions, "id")
        .groupBy("id")
        .agg(
            expr("collect_list(IF(backwards, NULL, depth)) AS first"),
            expr("collect_list(IF(backwards, depth, NULL)) AS last"),
        )
    )


def _build_deletion_signatures(names: DataFrame, num_partitions: int) -> DataFrame:
    """Hash each name with up to two characters deleted at its branch points. A position past the end deletes nothing.

    If two names are two edits apart, the edits are either adjacent or at the first and last differing positions.
    """
    second_positions = (
        "array_union(transform(last, depth -> size - 1 - depth), array(one + 1, size))"
    )
    deletion_variant = (
        "concat(left(name, i), substr(name, i + 2, j - i - 1), substr(name, j + 2))"
    )
    return (
        names.join(_find_branch_positions(names, num_partitions), "id")
        .withColumn("size", length("name"))
        .selectExpr("*", "explode(array_union(first, array(size))) AS one")
        .selectExpr(
            "id", "city", "name", "one", f"explode({second_positions}) AS other"
        )
        .selectExpr(
            "id", "city", "name", "least(one, other) AS i", "greatest(one, other) AS j"
        )
        .filter("i >= 0")
        .selectExpr("id", f"xxhash64(city, {deletion_variant}) AS signature")
        .repartition(num_partitions, "signature")
        .distinct()
    )


def similar_names(legacy: DataFrame) -> DataFrame:
    """Return all pairs of distinct names in the same city within an edit distance of two, with their row counts.

    Such names become equal after deleting up to two characters from each, so deletion signatures serve as the blocking
    key rather than city alone. Each candidate pair is then verified by Levenshtein distance on the full names.
    """
    names = _with_row_id(
        drop_test_accounts(legacy)
        .select(
            normalize_match_key("city").alias("city"),
            normalize_match_key("name").alias("name"),
        )
        .dropna()
        .groupBy("city", "name")
        .count()
    )
    # Nearly all trie nodes and signatures are unique, so aggregate only after shuffling into bounded-size partitions.
    num_partitions = estimate_num_partitions(
        names.sparkSession,
        names.selectExpr("2 * sum(length(name) + 1)").first()[0] or 0,
    )
    block_size = count("*").over(Window.partitionBy("signature"))
    blocks = (
        _build_deletion_signatures(names, num_partitions)
        .withColumn("holders", block_size)
        .filter("holders > 1")
        .drop("holders")
    )
    candidates = co_occurrences(materialize(blocks), "signature", "id")

    name_lookup = names.select("id", struct("name", "city", "count"))
    return (
        candidates.selectExpr("a.id AS one", "b.id AS other")
        .distinct()
        .join(name_lookup.toDF("one", "x"), "one")
        .join(name_lookup.toDF("other", "y"), "other")
        .selectExpr(
            "least(x, y) AS a",
            "greatest(x, y) AS b",
            f"levenshtein(x.name, y.name, {MAX_EDIT_DISTANCE}) AS distance",
        )
        .filter("a.city = b.city AND distance > 0")
        .selectExpr(
            "a.city",
            "a.name AS name_a",
            "b.name AS name_b",
            "distance",
            "a.count AS rows_a",
            "b.count AS rows_b",
        )
    )


def identity_groups(customers: DataFrame, legacy: DataFrame) -> DataFrame:
    """Cluster the distinct (name, email, city) of customer and legacy rows that are transitively linked by match keys.

    A match key is either an email (excluding shared mailboxes) or a (name, city) pair. ``group_id`` is a hash of the
    group's first member in sort order, so it is deterministic across runs.
    """
    people = customers.select(*_IDENTITY_COLUMNS, "customer_id").unionByName(
        legacy.select(*_IDENTITY_COLUMNS), allowMissingColumns=True
    )
    records = _with_row_id(
        drop_test_accounts(people)
        .withColumns(
            {column: normalize_match_key(column) for column in _IDENTITY_COLUMNS}
        )
        .filter("name IS NOT NULL OR email IS NOT NULL")
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(count("*").alias("records"), F.min("customer_id").alias("customer_id"))
    )
    email_keys = records.filter(~col("email").startswith(SHARED_MAILBOX)).selectExpr(
        "id", "email AS who", "'' AS place"
    )
    match_keys = email_keys.union(records.select("id", "name", "city").dropna())
    # Link each record to one hub per match key, so a group of n records needs only n - 1 edges.
    hubs = (
        match_keys.groupBy("who", "place")
        .agg(F.min("id").alias("hub"), count("*").alias("n"))
        .filter("n > 1")
    )
    edges = (
        join_aggregate(match_keys, hubs, ["who", "place"])
        .filter("id <> hub")
        .selectExpr("id AS src", "hub AS dst")
    )

    components = connected_components(materialize(edges)).toDF("id", "component")
    members = records.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    groups = members.groupBy("component").agg(
        sha2(to_json(F.min(struct(*_IDENTITY_COLUMNS))), 256).alias("group_id"),
        F.sum("records").alias("group_records"),
        F.min("customer_id").alias("master_customer_id"),
    )
    return join_aggregate(members, groups, "component").select(
        *_IDENTITY_COLUMNS, "records", *groups.columns[1:]
    )
