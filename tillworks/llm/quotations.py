"""Reconstruct chats from threads with quoted replies, such as email and forum threads.

Quoted lines start with one ``>`` per nesting level. Their normalised passages are hashed and joined to the messages
where they first appeared, which identifies each reply's parent. The reply tree is then split into linear branches in
which each message replies to the previous one. No step collects a whole thread into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    inline_outer,
    left,
    length,
    lit,
    lower,
    ltrim,
    max_by,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.distributed.joins import null_safe_join, join_group_stats
from tillworks.distributed.ranking import running_totals
from tillworks.llm.frames import text_or_empty
from tillworks.sources.scratch import materialize, materialize_steps

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_MARKER_CHARACTERS = " \t>"
_QUOTED_LINE_PATTERN = r"[ \t]*+>.*+\n?"
_ATTRIBUTION_PATTERN = r"(?:[^:\n]*+:)++(?<=\b(?i:wrote|writes):)[ \t\r]*+\n(?=\s*+>)"

# Matches all but letters, digits, spaces, newlines and sentence terminators. The first lookahead is only a fast path.
_NOISE_PATTERN = r"(?=[^a-z \n])(?![.!?]\s)[^\p{L}\p{M}\p{N}]"


def _message_key() -> Column:
    """Build the key that identifies a message and orders it within its thread."""
    # Make it nullable to match the materialized key; otherwise the join adds a cast and shuffles the texts again.
    text_hash = when(lit(True), xxhash64(text_or_empty()))
    return struct("conv_id", "turn", "role", text_hash.alias("variant"))


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, the "... wrote:" attributions above them, and leading and trailing whitespace."""
    unquoted = regexp_replace(
        text, f"(?dm)^(?:{_QUOTED_LINE_PATTERN}|{_ATTRIBUTION_PATTERN})", ""
    )
    return btrim(unquoted, lit(" \t\r\n"))


def _replace(text: Column | str, old: str, new: str = "") -> Column:
    return replace(text, lit(old), lit(new))


def _hash_passages(levels: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return ``(conv_id, number, depth, hash, size)`` for each line and sentence in ``text``.

    Hashing both lets a quote match whether it was truncated or rewrapped. Only lowercased letters and digits count.
    Hashes are joined to their message number before being exploded, so the many passage rows carry no text or wide key.
    """
    cleaned = _replace(regexp_replace(lower("text"), _NOISE_PATTERN, ""), " ")
    normalised = levels.withColumn(
        "text", _replace(_replace(cleaned, "!", "."), "?", ".")
    )
    lines = split(_replace("text", "."), "\n")
    sentences = split(_replace("text", "\n"), r"\.")
    passages = array_remove(array_union(lines, sentences), "")
    hashed = transform(
        passages,
        lambda text: struct(xxhash64(text).alias("hash"), length(text).alias("size")),
    )
    numbered = normalised.select("message", "depth", hashed.alias("passages")).join(
        numbers, "message"
    )
    # With plain ``inline``, the optimizer adds an empty-array filter that normalises every text a second time.
    return numbered.select(
        "conv_id", "number", "depth", inline_outer("passages")
    ).filter("hash IS NOT NULL")


def _extract_quote_levels(keyed: DataFrame) -> DataFrame:
    """Extract the ``text`` that each message quotes at each ``depth``."""

    def parse_line(line: Column) -> Column:
        content = ltrim(line, lit(_MARKER_CHARACTERS))
        marker = left(line, octet_length(line) - octet_length(content))
        return struct(
            length(_replace(_replace(marker, " "), "\t")).alias("depth"),
            content.alias("text"),
        )

    quoted_lines = F.filter(
        transform(split("text", "\n"), parse_line), lambda line: line.depth > 0
    )
    return (
        keyed.select("message", quoted_lines.alias("lines"))
        .withColumn("depth", explode(array_distinct("lines.depth")))
        .withColumn(
            "text",
            array_join(expr("filter(lines, line -> line.depth = depth).text"), "\n"),
        )
    )


def _find_quoted_parents(keyed: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return ``(conv_id, number, quoted, linked_by)``, linking each quote level to its best-matching prior message."""
    unquoted = keyed.withColumns({"depth": lit(0), "text": strip_quotes(col("text"))})
    passage_key = ["hash", "conv_id"]
    node_key = ["conv_id", "number"]
    originals = (
        _hash_passages(unquoted, numbers)
        .groupBy(passage_key)
        .agg(F.min("number").alias("source"))
    )
    matches = join_group_stats(
        _hash_passages(_extract_quote_levels(keyed), numbers), originals, passage_key
    ).filter("source < number")
    overlaps = matches.groupBy(*node_key, "depth", "source").agg(
        F.sum("size").alias("size")
    )
    levels = overlaps.groupBy(*node_key, "depth").agg(
        max_by("source", struct("size", "source")).alias("source")
    )
    ancestors = levels.groupBy(node_key).agg(
        expr("sort_array(collect_list(struct(depth, source))).source AS line")
    )
    # A message replies to its first-level source, which replies to the second-level source even if it never quoted it.
    edge_sql = "struct(coalesce(get(line, level - 1), number) AS number, level, quoted)"
    edges = ancestors.selectExpr(
        "conv_id", f"inline(transform(line, (quoted, level) -> {edge_sql}))"
    )
    parents = (
        edges.filter("quoted < number")
        .groupBy(node_key)
        .agg(F.min(struct("level", "quoted")).alias("claim"))
    )
    return parents.selectExpr(
        *node_key,
        "claim.quoted",
        "if(claim.level = 0, 'quote', 'nested quote') AS linked_by",
    )


def _assign_branch_positions(tree: DataFrame) -> DataFrame:
    """Find each node's branch ``head`` and ``position`` by pointer jumping, doubling the distance on each pass."""
    first_replies = (
        tree.dropna(subset=["parent"])
        .groupBy(col("parent").alias("head"))
        .agg(F.min("node").alias("node"))
    )
    positions = materialize(
        tree.join(first_replies, "node", "left").selectExpr(
            "node",
            "coalesce(head, node) AS head",
            "bigint(head IS NOT NULL) AS position",
            "head IS NULL AS settled",
        )
    )
    while not (unresolved := positions.filter("NOT settled")).isEmpty():
        joined = unresolved.join(
            positions.toDF("head", "next_head", "distance", "arrived"), "head"
        )
        updated = joined.selectExpr(
            "node", "next_head", "position + distance", "arrived"
        )
        positions = materialize(positions.filter("settled").union(updated))
    return positions.drop("settled")


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each ``(conv_id, turn, role, text)`` message into its thread's reply tree and strip its quotes.

    Adds ``number`` (1-based index in the thread), ``replies_to`` (the parent's number), ``linked_by``, ``branch`` (the
    number of the branch's first message) and ``position`` (0-based index in the branch). A message with no matching
    quote replies to the previous message. The first reply continues a branch, and each later reply starts a new one.

    Other columns are dropped and rows are deduplicated. Null text is treated as empty. Rows with a null ``conv_id``
    form one thread. Null turns sort first, and ties are broken by role and text hash. A repeated passage is attributed
    to its first occurrence; if two messages match a quote equally well, the later one is chosen.
    """
    keyed = messages.select(
        _message_key().alias("message"), text_or_empty().alias("text")
    )

    def build_reply_links() -> DataFrame:
        message_keys = keyed.select("message.conv_id", "message").distinct()
        numbers = materialize(
            running_totals(
                message_keys, ["message"], {"number": lit(1)}, by=["conv_id"]
            )
        )
        replies_to = coalesce("quoted", nullif(col("number") - 1, lit(0)))
        tree = materialize(
            null_safe_join(
                numbers,
                _find_quoted_parents(keyed, numbers),
                ["conv_id", "number"],
                "left",
            ).select(
                "message",
                struct("conv_id", "number").alias("node"),
                when(
                    replies_to.isNotNull(),
                    struct("conv_id", replies_to.alias("number")),
                ).alias("parent"),
                when(replies_to.isNotNull(), coalesce("linked_by", lit("order"))).alias(
                    "linked_by"
                ),
            )
        )
        return tree.join(_assign_branch_positions(tree), "node").selectExpr(
            "message",
            "node.number",
            "parent.number AS replies_to",
            "linked_by",
            "head.number AS branch",
            "position",
        )

    links = materialize_steps(messages.sparkSession, build_reply_links)
    unquoted = keyed.withColumn("text", strip_quotes(col("text"))).dropDuplicates(
        ["message"]
    )
    return (
        unquoted.join(links, "message")
        .select("message.*", "text", *links.columns[1:])
        .drop("variant")
    )


def format_chats(
    linked: DataFrame, max_messages: int = 128, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Format each branch from ``link_replies`` as a ``(conv_id, branch, part, messages, text)`` row, in reply order.

    Long branches are split into parts of at most ``max_messages``. ``text`` renders each message's role and text
    with ``template``; a null role is rendered as ``unknown``.
    """
    message = struct(
        "position", "number", "replies_to", "linked_by", "turn", "role", "text"
    )
    part = expr(f"position div {max_messages}").alias("part")
    chats = linked.groupBy("conv_id", "branch", part).agg(
        sort_array(collect_list(message)).alias("messages")
    )
    default_role = lit("unknown")
    turns = transform(
        "messages",
        lambda msg: format_string(template, coalesce(msg.role, default_role), msg.text),
    )
    return chats.withColumn("text", array_join(turns, ""))
