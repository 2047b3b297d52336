"""Tests for fuzzy name matching and identity resolution. All names are synthetic, with deliberate typos."""

import itertools
import random
from collections import Counter, defaultdict

from tests import brute_force
from tests.helpers import assert_rows_equal, read_input_rows, rows, write_input_tables
from tillworks.distributed.tiles import co_occurrences
from tillworks.plans import legacy

LETTERS = "abcdeéж😀"


def add_typos(rng, name, count):
    for _ in range(count):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(["", rng.choice(LETTERS)])
            + name[position + rng.randint(0, 1) :]
        )
    return name


def test_finds_all_similar_pairs_across_name_lengths(spark, tmp_path):
    rng = random.Random(5)
    people = []
    for length in [1, 2, 3, 5, 12, 30, 31, 32, 33, 34, 35, 36, 150]:
        base_name = "".join(rng.choices(LETTERS, k=length))
        people += [
            (add_typos(rng, base_name, rng.randint(0, 3)), f"town {length // 2}")
            for _ in range(14)
        ]
    counts = Counter(person for person in people if person[0])
    expected = [
        (
            city_a,
            name_a,
            name_b,
            distance,
            counts[name_a, city_a],
            counts[name_b, city_a],
        )
        for (name_a, city_a), (name_b, city_b) in itertools.combinations(
            sorted(counts), 2
        )
        if city_a == city_b
        and (distance := brute_force.edit_distance(name_a, name_b)) <= 2
    ]
    input_dir = write_input_tables(
        tmp_path,
        legacy_customers=[
            {"customer_name": name, "home_city": city} for name, city in people
        ],
    )
    assert len(expected) > 200
    assert_rows_equal(legacy.legacy_similar_names(spark, input_dir), expected)


def test_long_names_are_compared_without_truncation(spark, tmp_path):
    note = "called about a late parcel; " * 400
    names = [f"ann {note}x", f"anna {note}y", f"ann {note}abc", f"nna {note[::-1]}x"]
    input_dir = write_input_tables(
        tmp_path,
        legacy_customers=[
            {"customer_name": name, "home_city": "Oslo"} for name in names
        ],
    )
    assert_rows_equal(
        legacy.legacy_similar_names(spark, input_dir),
        [("oslo", names[0], names[1], 2, 1, 1)],
    )


def test_long_names_with_common_prefix_generate_few_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    suffixes = [
        f"{number:010d}" for number in random.Random(1).sample(range(10**10), 80_000)
    ]
    deletion_index = defaultdict(set)
    for suffix, (i, j) in itertools.product(
        suffixes, itertools.combinations(range(10), 2)
    ):
        deletion_index[int(suffix[:i] + suffix[i + 1 : j] + suffix[j + 1 :])].add(
            suffix
        )
    candidate_pairs = {
        pair
        for block in deletion_index.values()
        for pair in itertools.combinations(sorted(block), 2)
    }
    expected = [
        pair for pair in candidate_pairs if brute_force.edit_distance(*pair) <= 2
    ]

    def co_occurrences_spy(*args):
        assert co_occurrences(*args).count() < len(suffixes)
        return co_occurrences(*args)

    monkeypatch.setattr(
        "tillworks.operators.identity.co_occurrences", co_occurrences_spy
    )
    people = [
        {"customer_name": f"imported customer account {suffix}", "home_city": "Oslo"}
        for suffix in suffixes
    ]
    result_df = legacy.legacy_similar_names(
        spark, write_input_tables(tmp_path, legacy_customers=people)
    )
    assert_rows_equal(
        result_df.selectExpr("right(name_a, 10)", "right(name_b, 10)"), expected
    )


def test_identity_groups_are_connected_components_of_shared_match_keys(
    spark, any_shop, many_partitions
):
    def normalize_fields(*values):
        return tuple((value or "").strip().lower() or None for value in values)

    customer_records = [
        (normalize_fields(row["name"], row["email"], row["city"]), row["customer_id"])
        for row in read_input_rows(any_shop, "customers")
    ]
    for row in read_input_rows(any_shop, "legacy_customers"):
        customer_records.append(
            (
                normalize_fields(
                    row["customer_name"], row["email_addr"], row["home_city"]
                ),
                None,
            )
        )
    ids_by_profile = defaultdict(list)
    profiles_by_match_key = defaultdict(list)
    for (name, email, city), customer_id in customer_records:
        if (name or email) and "test" not in f"{name} {email}":
            ids_by_profile[name, email, city].append(customer_id)
            if email and not email.startswith("noreply@"):
                profiles_by_match_key[email].append((name, email, city))
            if name and city:
                profiles_by_match_key[name, city].append((name, email, city))
    expected_groups = brute_force.find_components(
        ids_by_profile,
        [
            (profiles[0], profile)
            for profiles in profiles_by_match_key.values()
            for profile in profiles
        ],
    )

    actual = rows(legacy.customer_identity_groups(spark, any_shop))
    assert len(actual) == len(ids_by_profile)
    assert (
        brute_force.group_by_label((row[:3], row[4]) for row in actual)
        == expected_groups
    )
    stats_by_profile = {row[:3]: (row[3], *row[5:]) for row in actual}
    for group in expected_groups:
        customer_ids = [
            customer_id for profile in group for customer_id in ids_by_profile[profile]
        ]
        master_id = min(
            (customer_id for customer_id in customer_ids if customer_id is not None),
            default=None,
        )
        assert all(
            stats_by_profile[profile]
            == (len(ids_by_profile[profile]), len(customer_ids), master_id)
            for profile in group
        )
