import datetime
import math
import random
import sys
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.helpers import create_df
from tillworks.functions import dates, numeric, text


def apply(spark, data_type, values, column_fn):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_parses_all_four_date_formats_with_or_without_leading_zeros(spark):
    date_strings = [
        "2021-03-09",
        "2021-3-9",
        "March 09, 2021",
        "mARCH 9, 2021",
        "03/09/2021",
        "3/9/2021",
        "9-MAR-2021",
    ]
    assert set(apply(spark, "string", date_strings, dates.parse_mixed_date)) == {
        datetime.date(2021, 3, 9)
    }


def test_unsupported_formats_and_invalid_dates_parse_to_null(spark):
    date_strings = [
        "02/30/2024",
        "25/01/2024",
        "3/7/19",
        "junk",
        "",
        None,
        " 2021-3-9",
        "2021-3-9\n",
        "Mar 9, 2021",
    ]
    date_strings += [
        "9-March-2021",
        "2021-3-9T00:00",
        "+2021-3-9",
        "0000-1-1",
        "٢٠٢١-3-9",
        "2021-003-9",
    ]
    assert set(apply(spark, "string", date_strings, dates.parse_mixed_date)) == {None}


def test_week_ends_on_sunday(spark):
    timestamps = [
        "2023-01-01 23:59:59.999999",
        "2023-01-02 00:00:00",
        "1969-12-28 12:00:00",
    ]
    week_end_dates = apply(
        spark, "timestamp_ntz", timestamps, lambda _: dates.week_end("x")
    )
    assert list(map(str, week_end_dates)) == ["2023-01-01", "2023-01-08", "1969-12-28"]


def test_whitespace_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
        - information_separators
    )


def test_title_case_capitalizes_after_every_non_letter(spark):
    names = ["\tmary-jane O'BRIEN jr.\xa0", "ИВАН  éLAN 2nd", " ", None]
    cleaned = apply(
        spark, "string", names, lambda name: text.title_case(text.strip_or_null(name))
    )
    assert cleaned == ["Mary-Jane O'Brien Jr.", "Иван  Élan 2Nd", None, None]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(
    spark, places
):
    rng = random.Random(places)
    cases = [
        ("1.005", 1),
        ("-1.005", 1),
        ("10049999.9999", 10**7),
        ("123456789012345678901.5", 7),
        ("1", 20000),
    ]
    cases += [
        (Decimal(rng.randint(-(10**7), 10**7)) / 1000, rng.choice([2, 8, 20, 3, 999]))
        for _ in range(200)
    ]

    def compute_expected_ratio(amount, count):
        quotient = Fraction(Decimal(amount)) / count * 10**places
        return math.copysign(
            math.floor(abs(quotient) + Fraction(1, 2)) / 10**places, quotient
        )

    df = create_df(
        spark, "amount decimal(38,4), count bigint", [*cases, (1, 0), (None, 1)]
    )
    actual = [
        row[0]
        for row in df.select(numeric.rounded_ratio("amount", "count", places)).collect()
    ]
    assert actual == [compute_expected_ratio(*case) for case in cases] + [None, None]


def test_normal_tail_matches_erfc_reference(spark):
    z_scores = [step / 10 for step in range(-90, 91)] + [-1e12, 1e12]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    assert apply(spark, "double", z_scores, numeric.normal_tail) == pytest.approx(
        expected, abs=1e-7
    )
