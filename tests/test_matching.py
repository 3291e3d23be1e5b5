"""Tests for fuzzy matching on synthetic customers with known ground truth."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.samples import line, make_lines_df
from tillhouse.matching import fuzzy
from tillhouse.matching.fuzzy import match_accounts, score_pairs
from tillhouse.sources.literals import create_literal_df

SPELLING_VARIANTS = (
    str.upper,
    lambda name: name.replace(" ", "  ") + "\t",
    lambda name: name.replace("e", "é").replace("o", "ø"),
    lambda name: name + "-Brook",
    lambda name: name + name[-1],
)


def make_customer_accounts(num_people, num_duplicates):
    """Yield order lines for synthetic customer accounts.

    The first `num_duplicates` people also get a duplicate account with a name variant and no leading zero in the
    postal code.
    """
    rng = random.Random(0)

    def random_names(count):
        return [
            "".join(
                rng.choice("bdklmrst") + rng.choice("aeo") for _ in range(3)
            ).title()
            for _ in range(count)
        ]

    given_names = random_names(80)
    family_names = random_names(120)
    for person in range(num_people):
        name = f"{rng.choice(given_names)} {rng.choice(family_names)}"
        full_postal_code = f"0{rng.randrange(1_000, 9_999)}"
        preferred_products = [f"P{product}" for product in rng.sample(range(300), 6)]
        accounts = [(f"{person}:a", name, full_postal_code)]
        if person < num_duplicates:
            accounts.append(
                (
                    f"{person}:b",
                    SPELLING_VARIANTS[person % len(SPELLING_VARIANTS)](name),
                    full_postal_code[1:],
                )
            )
        for customer_id, customer_name, postal_code in accounts:
            for product in rng.sample(preferred_products, 3):
                yield line(
                    0,
                    customer_id=customer_id,
                    customer_name=customer_name,
                    postal_code=postal_code,
                    product_id=product,
                )


@pytest.mark.parametrize("others, respelled", [(1_000, 150), (0, 0)])
def test_matches_spelling_variants_but_not_different_people_with_same_name(
    spark, others, respelled
):
    null_field_rows = [
        line(0, customer_id=None),
        line(0, customer_id="nameless", customer_name=None, postal_code=None),
    ]
    names = (
        "Ada d'Arcy",
        "Ada d'Olm",
        "Jane Snead",
        "Jane Smith",
        "John Smith",
        "John Smyth",
        "Mia Marr",
        "Mia Wolds",
    )
    same_location_rows = [
        line(0, customer_id=name, customer_name=name) for name in names
    ]
    same_location_rows += [
        line(0, customer_id="Mia Marr", customer_name=name)
        for name in ("Mia Marr", "Mia Wold")
    ]
    same_name_rows = [
        line(
            0,
            customer_id=key,
            customer_name="Ole Berg",
            postal_code=key,
            product_id=key,
        )
        for key in "12"
    ]
    rows = [
        *make_customer_accounts(others, respelled),
        *null_field_rows,
        *same_location_rows,
        *same_name_rows,
    ]
    accounts = match_accounts(make_lines_df(spark, rows)).collect()
    assert len(accounts) == others + respelled + 11

    accounts_by_person = defaultdict(list)
    for account in sorted(accounts, key=lambda row: row.customer_id):
        accounts_by_person[account.person_id].append(account.customer_id)
    matched_pairs = {
        pair for ids in accounts_by_person.values() for pair in combinations(ids, 2)
    }
    edge_case_pairs = {pair for pair in matched_pairs if ":" not in pair[0] + pair[1]}
    assert edge_case_pairs == {("John Smith", "John Smyth"), ("Mia Marr", "Mia Wolds")}
    true_pairs = {(f"{person}:a", f"{person}:b") for person in range(respelled)}
    assert len(matched_pairs & true_pairs) >= 0.95 * max(
        len(true_pairs), len(matched_pairs - edge_case_pairs)
    )


def test_matches_customers_with_common_name_after_address_change(spark):
    def make_account_lines(customer_id, name, postal_code, products):
        return [
            line(
                0,
                customer_id=customer_id,
                customer_name=name,
                postal_code=postal_code,
                product_id=product,
            )
            for product in products
        ]

    def random_word():
        return "".join(rng.choice("bdklmrst") + rng.choice("aeo") for _ in range(3))

    # A third of the accounts share the same name, and every product has at least six buyers.
    rng, rows, num_people = random.Random(2), [], 200
    for person in range(num_people):
        products = ["best seller", *(f"P{person}:{index}" for index in range(3))]
        rows += make_account_lines(f"{person}:a", "John Smith", f"1{person}", products)
        rows += make_account_lines(
            f"{person}:b", "John Smith", f"2{person}" if person % 2 else None, products
        )
        for other in range(3, 7):
            products = [
                f"P{(person + other * index) % num_people}:{index}"
                for index in range(3)
            ]
            rows += make_account_lines(
                f"{person}:{other}",
                f"{random_word()} {random_word()}",
                f"{other}{person}",
                products,
            )

    matches = (
        match_accounts(make_lines_df(spark, rows))
        .filter("customer_id != person_id")
        .collect()
    )
    assert {(row.person_id, row.customer_id) for row in matches} == {
        (f"{n}:a", f"{n}:b") for n in range(num_people)
    }


def test_scores_all_similar_name_pairs_with_overlapping_purchases(spark, as_if_large):
    rng = random.Random(1)
    purchases = {
        profile: set(rng.sample(range(30), rng.randrange(1, 21)))
        for profile in range(70)
    }
    names = ("john smith", "john smyth")
    rows = [
        (profile, rng.choice(names), None, str(product))
        for profile in purchases
        for product in purchases[profile]
    ]
    scored_df = score_pairs(
        create_literal_df(
            spark, rows, "profile int, name string, place string, product_id string"
        )
    )

    sizes = [
        (a, b, len(purchases[a] & purchases[b]), len(purchases[a] | purchases[b]))
        for a, b in combinations(purchases, 2)
    ]
    expected = [
        (a, b, intersection / union)
        for a, b, intersection, union in sizes
        if intersection >= 3 and 4 * intersection >= union
    ]
    assert (
        sorted(scored_df.select("profile_a", "profile_b", "habit_overlap").collect())
        == expected
    )


def test_profiles_sharing_only_a_name_are_pruned_before_blocking_join(
    spark, monkeypatch
):
    candidate_profiles = set()
    original_join_many = fuzzy.join_many

    def spy_join_many(left, right, key):
        if key == "block":
            candidate_profiles.update(row.profile_a for row in left.collect())
        return original_join_many(left, right, key)

    monkeypatch.setattr(fuzzy, "join_many", spy_join_many)
    rows = [
        (profile, "john smith", None, f"{max(profile, 1)}:{index}")
        for profile in range(20)
        for index in range(8)
    ]
    scored_df = score_pairs(
        create_literal_df(
            spark, rows * 2, "profile int, name string, place string, product_id string"
        )
    )
    assert scored_df.select("profile_a", "profile_b", "habit_overlap").collect() == [
        (0, 1, 1.0)
    ]
    assert candidate_profiles == {0, 1}
