"""The counted candidates of account linking, against a comparison of every pair. All people are made up."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

from grantloom.learning import linkage
from grantloom.learning.linkage import (
    CLOSE,
    DIFFERENT,
    EQUAL,
    HANDLE_COLUMNS,
    MISSING,
    NAME_COLUMNS,
)
from tests.support import START, make_df, parquet_row_counts, rows

IDENTITY_SCHEMA = "first_name string, last_name string, login string, email string, since timestamp_ntz"


def text_match_level(a, b):
    if a is None or b is None:
        return None
    skips = product(range(min(len(a), len(b)) + 1), [(0, 1), (1, 0), (1, 1)])
    is_close = any(a[:n] == b[:n] and a[n + i :] == b[n + j :] for n, (i, j) in skips)
    return EQUAL if a == b else CLOSE if is_close else DIFFERENT


def comparison_vector(account, person):
    """The levels of name, login, email and date, or None if the employee is no candidate."""

    def handle_level(own, field):
        same_number = (
            account[f"{own}_number"]
            and account[f"{own}_number"] == person[f"{field}_number"]
        )
        return max(
            text_match_level(account[own], person[field]),
            CLOSE if same_number else DIFFERENT,
        )

    names = [text_match_level(account[name], person[name]) for name in NAME_COLUMNS]
    name = (
        MISSING
        if names == [None, None]
        else min(CLOSE if level is None else level for level in names)
    )
    handles = [
        max(
            (
                handle_level(own, field)
                for own in owns
                if account[own] and person[field]
            ),
            default=MISSING,
        )
        for field, owns in HANDLE_COLUMNS.items()
    ]
    days = (
        (account.since - person.since).days if account.since and person.since else None
    )
    since = (
        MISSING
        if days is None
        else DIFFERENT if days < 0 else EQUAL if days <= 7 else CLOSE
    )
    return (
        (name, *handles, since)
        if EQUAL in names or {CLOSE, EQUAL} & set(handles)
        else None
    )


def test_counts_per_pattern_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(2)

    def handles():
        words = chance.choices(["al", "all", "bert"], k=2)
        numbers = chance.choices(["", "1", "2", "12", "345"], k=2)
        made = (words[0] + numbers[0], f"{words[1]}{numbers[1]}@example.test")
        return [handle if chance.random() < 0.7 else None for handle in made]

    def record():
        since = (
            START + timedelta(chance.randrange(25)) if chance.random() < 0.85 else None
        )
        names = (["Ann", "Anne", "Anna", "Bo", None], ["Lee", "Le", "Kim", "Ann", ""])
        return (*map(chance.choice, names), *handles(), since)

    schema = f"account_key int, {IDENTITY_SCHEMA}, login_alias string, alt_email string"
    accounts = linkage.normalize_records(
        make_df(spark, schema, [(n, *record(), *handles()) for n in range(120)])
    )
    staff = linkage.normalize_records(
        make_df(
            spark,
            f"employee_id int, {IDENTITY_SCHEMA}",
            [(n, *record()) for n in range(150)],
        )
    )
    pairs = product(accounts.collect(), staff.collect())
    patterns = {
        (account.account_key, person.employee_id): comparison_vector(account, person)
        for account, person in pairs
    }
    expected = defaultdict(list)
    for (account_key, employee_id), pattern in patterns.items():
        if pattern:
            expected[account_key, *pattern].append(employee_id)

    found = rows(linkage.compare_candidates(accounts, staff))
    assert {row[:5]: row[6] for row in found} == {
        key: len(ids) for key, ids in expected.items()
    }
    for account_key, *pattern, employee_id, _ in found:
        assert employee_id <= min(expected[account_key, *pattern])
        assert all(
            a >= b
            for a, b in zip(patterns[account_key, employee_id], pattern, strict=True)
        )


def test_namesakes_are_counted_without_being_paired(spark, scratch):
    """Comparing them one by one would take 400 million pairs."""
    size = 20_000
    people = [
        (n, "Ann", "Lee", None, None, START + timedelta(10 * (n % 100)))
        for n in range(size)
    ]
    sides = (
        linkage.normalize_records(
            make_df(spark, f"{key} int, {IDENTITY_SCHEMA}", people)
        )
        for key in ("account_key", "employee_id")
    )
    compared = rows(
        linkage.compare_candidates(*sides),
        "account_key",
        "since",
        "employee_id",
        "candidates",
    )
    assert sum(row[3] for row in compared) == size * size
    hired = [(DIFFERENT, 8, 92 * 200), (CLOSE, 0, 7 * 200), (EQUAL, 7, 200)]
    assert [row[1:] for row in compared if row[0] == 507] == hired
    assert sum(parquet_row_counts(scratch).values()) < 5 * size


def test_counts_are_the_same_when_some_of_the_numbers_are_rare(spark, monkeypatch):
    monkeypatch.setattr(linkage, "PAIRED_PER_NUMBER", 38)
    test_counts_per_pattern_equal_a_comparison_of_all_pairs(spark)


def test_a_number_of_ones_own_is_not_combined_with_every_other_clue(spark, scratch):
    size = 500
    people = [
        (n, "Ann", "Lee", f"a{n:03}{n:03}", f"a{n:03}{n:03}@example.test", START)
        for n in range(size)
    ]
    sides = (
        linkage.normalize_records(
            make_df(spark, f"{key} int, {IDENTITY_SCHEMA}", people)
        )
        for key in ("account_key", "employee_id")
    )
    compared = rows(
        linkage.compare_candidates(*sides), "account_key", "login", "candidates"
    )
    assert compared == [
        (n, *counted)
        for n in range(size)
        for counted in ((DIFFERENT, size - 1), (EQUAL, 1))
    ]
    assert sum(parquet_row_counts(scratch).values()) < 15 * size
