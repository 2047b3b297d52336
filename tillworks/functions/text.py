"""Unicode-aware normalization of names, emails and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    transform,
    upper,
    when,
)

# Every code point with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_or_null(text: Column | str) -> Column:
    return nullif(strip(text), lit(""))


def normalize_match_key(text: Column | str) -> Column:
    """Normalize an email, name or city for matching: strip, lowercase, and convert blanks to null."""
    return lower(strip_or_null(text))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters, so that ``o'BRIEN-smith`` becomes ``O'Brien-Smith``."""

    def capitalize(run: Column) -> Column:
        capitalized = concat(upper(left(run, lit(1))), lower(substr(run, lit(2))))
        return when(run.rlike(r"^\p{L}"), capitalized).otherwise(run)

    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(runs, capitalize), "")


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Return whether the text contains ``substring``, ignoring case. Null text returns false."""
    return coalesce(lower(text).contains(substring.lower()), lit(False))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
