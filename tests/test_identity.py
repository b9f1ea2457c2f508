"""Test account matching and identity resolution on synthetic profiles."""

import random
import string
from itertools import combinations

from tests.support import assert_rows_equal, create_df, rows
from tillhouse import schemas
from tillhouse.identity import accounts, master


def stored_profiles(spark, profiles):
    return create_df(
        spark,
        schemas.PROFILES_SCHEMA,
        [(*profile, *profile[-1].split("-")) for profile in profiles],
    )


def test_similar_name_pairs_are_complete_and_unique_across_buckets(spark):
    first_names = {
        f"c{i:02}": ["Ann", "Ann", "Anne", "Annex", "Bob"][i % 5] for i in range(40)
    }
    profiles = stored_profiles(
        spark,
        [(key, name, "Lee", None, "2024-01-01") for key, name in first_names.items()],
    )
    similar_names = [{"Ann", "Anne"}, {"Anne", "Annex"}]
    expected = [
        (a, b, int(first_names[a] != first_names[b]), False)
        for a, b in combinations(first_names, 2)
        if first_names[a] == first_names[b]
        or {first_names[a], first_names[b]} in similar_names
    ]
    assert_rows_equal(
        accounts.find_similar_name_pairs(profiles, bundle_size=3), expected
    )


def test_persons_are_resolved_despite_typos_placeholders_and_common_names(spark):
    rng = random.Random(0)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7)).title()

    profiles, expected_person_ids = [], {}

    def add_profile(person_id, first_name, last_name, email, signup_date="2023-01-01"):
        customer_id = f"c{len(profiles):04}"
        profiles.append((customer_id, first_name, last_name, email, signup_date))
        expected_person_ids[customer_id] = person_id or customer_id
        return expected_person_ids[customer_id]

    for i in range(400):
        first, last, email = (
            random_word(),
            random_word(),
            f"{random_word()}@mail.example".lower(),
        )
        person_id = add_profile(
            None, first, last, "none@shop.example" if i >= 340 else email
        )
        if i < 20:
            add_profile(person_id, f"{first[:-1]}1", last, email.upper())
        elif i < 40:
            add_profile(person_id, first.upper(), f" {last}", f"other.{email}")
        elif i < 60:
            add_profile(person_id, first, f"{last}x", None)
    for _ in range(60):
        add_profile(None, "John", "Smith", f"{random_word()}@mail.example")
    canonical_id = add_profile(
        None, "Maria", "Okafor", "old@mail.example", "2021-01-01"
    )
    add_profile(canonical_id, "Marai", "Okafor", "old@mail.example", "2022-01-01")
    profiles.append(
        (canonical_id, "Maria", "Okafor", "none@shop.example", "2025-06-01")
    )
    raw_lines_df = create_df(
        spark,
        schemas.LINES_SCHEMA,
        [(1, 2, None, f'{canonical_id},"Maria",OKAFOR,New@Mail.example,2025-01-01')],
    )

    resolution = master.resolve_persons(
        master.get_profile_versions(stored_profiles(spark, profiles), raw_lines_df)
    )
    assert (
        dict(rows(resolution.by_account(), "customer_id", "person_id"))
        == expected_person_ids
    )
    golden_record = resolution.persons.rows.filter(f"person_id = '{canonical_id}'")
    assert rows(golden_record, "accounts", *master.FIELDS) == [
        (2, "Maria", "Okafor", "new@mail.example")
    ]


def test_same_name_accounts_merge_only_with_similar_emails(spark):
    rng = random.Random(1)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    names = [(random_word(), random_word()) for _ in range(100)]
    profiles = [
        (f"a{i:04}", *names[i % 100], f"{random_word()}@mail.example", "2023-01-01")
        for i in range(3000)
    ]
    expected_person_ids = {profile[0]: profile[0] for profile in profiles}
    for customer_id, first, last, email, signup_date in profiles[:100]:
        profiles.append((f"b{customer_id}", first, last, f"x{email}", signup_date))
        expected_person_ids[f"b{customer_id}"] = customer_id
    profiles += [
        (f"c{i:02}", "Maria", "Okafor", "maria@mail.example", "2023-01-01")
        for i in range(11)
    ]
    expected_person_ids |= {f"c{i:02}": "c00" for i in range(11)} | {
        "undated": "undated"
    }
    lines = [
        "undated,Una,Dated,una@mail.example,",
        "CUSTOMER_ID,FIRST_NAME,LAST_NAME,EMAIL,SIGNUP_DATE",
    ]
    raw_lines_df = create_df(
        spark,
        schemas.LINES_SCHEMA,
        [(1, line_no, None, line) for line_no, line in enumerate(lines, start=2)],
    )

    actual = master.resolve_persons(
        master.get_profile_versions(stored_profiles(spark, profiles), raw_lines_df)
    ).by_account()
    assert dict(rows(actual, "customer_id", "person_id")) == expected_person_ids
    assert rows(actual.filter("customer_id = 'c10'"), "accounts", "email") == [
        (11, "maria@mail.example")
    ]
