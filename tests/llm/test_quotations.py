"""Tests for quote-based reply linking and chat formatting. All messages are synthetic."""

from pyspark.sql.functions import col, format_string, lit

from tests.helpers import assert_rows_equal, records, rows
from tests.llm.corpus import random_text, table
from tillworks.llm import quotations

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    (1, 10, "ann", "Which flour is best for bread? I have rye and spelt at home."),
    (1, 20, "bo", "Does anyone sell a used oven?"),
    (1, 30, "cy", "Take the spelt.\nIt rises better."),
    (
        1,
        40,
        "di",
        "On Monday, Bo wrote:\r\n> does ANYONE sell\r\n> a used oven\r\n\r\nI do, if 2 > 1.",
    ),
    (
        1,
        50,
        "ann",
        "> > Which flour is best\n>> for bread?\n>\n> It rises better.\n\nThanks!",
    ),
    (1, 60, "ed", "Rye keeps longer.\n  > I have rye and spelt at home."),
    (1, 70, None, "> Man does not live by bread alone.\nSo they say."),
    (2, 10, "flo", "> Take the spelt.\nWho said that?"),
]


def test_links_replies_by_quoted_text(spark):
    linked = quotations.link_replies(table(spark, MESSAGES_SCHEMA, THREAD))
    assert_rows_equal(
        linked.select(
            "conv_id", "number", "replies_to", "linked_by", "branch", "position"
        ),
        [
            (1, 1, None, None, 1, 0),
            (1, 2, 1, "order", 1, 1),
            (1, 3, 1, "nested quote", 3, 0),
            (1, 4, 2, "quote", 1, 2),
            (1, 5, 3, "quote", 3, 1),
            (1, 6, 1, "quote", 6, 0),
            (1, 7, 6, "order", 6, 1),
            (2, 1, None, None, 1, 0),
        ],
    )
    chats = quotations.format_chats(linked, max_messages=2, template="%s: %s|")
    assert rows(chats.select("conv_id", "branch", "part", "text")) == [
        (1, 1, 0, f"ann: {THREAD[0][3]}|bo: {THREAD[1][3]}|"),
        (1, 1, 1, "di: I do, if 2 > 1.|"),
        (1, 3, 0, "cy: Take the spelt.\nIt rises better.|ann: Thanks!|"),
        (1, 6, 0, "ed: Rye keeps longer.|unknown: So they say.|"),
        (2, 1, 0, "flo: Who said that?|"),
    ]


def test_handles_nulls_duplicates_ties_and_long_messages(spark):
    long_text = random_text(1, 200_000)
    data = [
        (None, 1, "a", long_text),
        (None, 1, "a", long_text),
        (None, None, "a", None),
        (None, 2, "b", "> later words"),
    ]
    data += [(None, 2, "c", "later words"), (None, 3, "d", ">" * 50_000 + long_text)]
    linked = quotations.link_replies(table(spark, MESSAGES_SCHEMA, data))
    expected = [
        (1, None, ""),
        (2, 1, long_text),
        (3, 2, ""),
        (4, 3, "later words"),
        (5, 2, ""),
    ]
    assert_rows_equal(linked.select("number", "replies_to", "text"), expected)


def test_splits_long_interleaved_thread_into_branches_with_bounded_parts(spark):
    text = format_string("> message %d\nmessage %d", col("id") - 2, "id")
    thread = spark.range(2000).select(
        lit(1).alias("conv_id"), col("id").alias("turn"), text.alias("text")
    )
    chats = quotations.format_chats(
        quotations.link_replies(thread.withColumn("role", lit("user")))
    )
    parts = [
        [message["turn"] for message in chat["messages"]]
        for chat in records(chats.orderBy("branch", "part"))
    ]
    assert (
        sum(parts, []) == [0, *range(1, 2000, 2), *range(2, 2000, 2)]
        and max(map(len, parts)) == 128
    )


def test_quote_matching_ignores_non_alphanumeric_characters(spark):
    originals = [
        "Ça coûte 3.50 €, señor! Größer geht's nicht",
        "𠮷野家で 食べた 🙂",
        "𠀋野家で 食べた",
        "Nothing of note.",
    ]
    quotes = [
        "> ÇA COÛTE 3,50 -- SEÑOR?\n> Never said.",
        ">\t𠀋野家で🙃食べた",
        "> größer\n> gehts nicht...",
        "> ?! 🙂",
    ]
    data = [(1, turn, "a", text) for turn, text in enumerate(originals + quotes)]
    linked = quotations.link_replies(table(spark, MESSAGES_SCHEMA, data)).filter(
        col("number") > len(originals)
    )
    expected = [(5, 1, "quote"), (6, 3, "quote"), (7, 1, "quote"), (8, 7, "order")]
    assert_rows_equal(linked.select("number", "replies_to", "linked_by"), expected)


def test_strips_attribution_only_when_followed_by_quote(spark):
    cases = {
        "At 10:15, Bo WRITES: \r\n\n > Hello\nHi": "Hi",
        "This is what I wrote:\nHello": "This is what I wrote:\nHello",
        "The part I rewrote:\n> Hello": "The part I rewrote:",
        "Bo wrote: see this\n> Hello\nSo 2 > 1\n>": "Bo wrote: see this\nSo 2 > 1",
    }
    texts = table(spark, "text string", [(text,) for text in cases])
    assert (
        dict(texts.select("text", quotations.strip_quotes(col("text"))).collect())
        == cases
    )
