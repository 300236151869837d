"""Tests for the SQL helper functions available to mappings."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.functions.memberships import explode_memberships
from tests.support import column, make_df, physical_plan


def call_sql_function(spark, function_name, values, data_type="string"):
    return column(
        make_df(spark, f"value {data_type}", [(value,) for value in values]),
        f"{function_name}(value)",
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        ("to_upper", {"Maße": "MASSE", "": "", None: None}),
        ("to_lower", {"ÉCOLE": "école", "ΟΔΟΣ": "οδος", None: None}),
        (
            "title_case",
            {
                "nIGHT-sHIFT lead": "Night-Shift Lead",
                "captain's log_book": "Captain's Log_book",
                "  two  spaces ": "  Two  Spaces ",
                "¿qué (tal)?": "¿Qué (Tal)?",
                None: None,
            },
        ),
        (
            "slugify",
            {
                "__Read & Write!  ": "read-write",
                "Büro_2": "bro-2",
                "a\tb": "ab",
                "***": "",
                None: None,
            },
        ),
        ("try_flag", {"T": True, "False": False, "yes": None, "": None, None: None}),
        (
            "path_prefixes",
            {"a/b/c": ["a", "a/b", "a/b/c"], "/a/": ["", "/a", "/a/"], None: None},
        ),
    ],
)
def test_string_helpers(spark, function, cases):
    assert (
        dict(zip(cases, call_sql_function(spark, function, cases), strict=True))
        == cases
    )


def test_title_case_result_sorts_by_code_point(spark):
    assert column(spark.range(1), "title_case('z') < title_case('é')") == [True]


def test_php_array_sorts_deduplicates_and_uses_byte_lengths(spark):
    key_lists = [["é", "b", "b", None], [], None]
    assert call_sql_function(spark, "php_array", key_lists, "array<string>") == [
        'a:2:{s:1:"b";b:1;s:2:"é";b:1;}',
        "a:0:{}",
        None,
    ]


def test_php_keys_rejects_malformed_arrays(spark):
    # These test inputs are intentionally malformed.
    malformed = [
        None,
        "",
        "editor",
        's:1:"a";',
        "a:0:{}x",
        "a:0:{}a:0:{}",
        'a:1:{s:1:"a";b:1;}\n',
        'a:2:{s:1:"a";b:1;}',
        'a:0:{s:1:"a";b:1;}',
        'a:1:{s:2:"a";b:1;}',
        'a:1:{s:1:"é";b:1;}',
        'a:1:{s:1:"a";b:2;}',
        'a:1:{s:1:"a";d:x;}',
        'a:1:{s:1:"a";a:1:{i:0;}}',
        "a:1:{b:1;b:1;}",
        "a:1:{i:0;a:0:{}",
        "a:1:{i:0;apple;}",
        'a:1:{s:9:"a";b:1;}',
        "a:0:{}}",
        "a:1:{a:0:{}b:1;}",
        'a:1:{s:99999999999999999999:"a";b:1;}',
        'a:2000000000:{s:1:"a";b:1;}',
    ]
    assert call_sql_function(spark, "try_php_keys", malformed) == [None] * len(
        malformed
    )


def serialize(value):
    if isinstance(value, dict):
        return f"a:{len(value)}:{{{''.join(serialize(k) + serialize(v) for k, v in value.items())}}}"
    if isinstance(value, str):
        return f's:{len(value.encode())}:"{value}";'
    if isinstance(value, bool):
        return f"b:{int(value)};"
    return (
        "N;" if value is None else f"{'i' if isinstance(value, int) else 'd'}:{value};"
    )


def test_php_keys_parses_nested_arrays_with_special_characters_in_keys(spark):
    rng = random.Random(1)

    def make_random_string():
        return "".join(
            rng.choices(
                ['"', ";", "{", "}", '";', "b:1;", 's:1:"', "a:1:{", "é", "😀", "\n"],
                k=3,
            )
        )

    def make_random_array(depth):
        values = [
            None,
            True,
            False,
            -3,
            2.5e-9,
            make_random_string(),
            *([make_random_array(depth - 1)] if depth else []),
        ]
        return {
            rng.choice([make_random_string(), "", 7]): rng.choice(values)
            for _ in range(rng.randrange(5))
        }

    arrays = [make_random_array(3) for _ in range(300)]
    expected = [
        sorted(key for key in array if isinstance(key, str)) for array in arrays
    ]
    assert call_sql_function(spark, "php_keys", map(serialize, arrays)) == expected


def test_php_keys_parses_large_and_deeply_nested_arrays_quickly(spark):
    keys = sorted(f'k";{n}' for n in range(32_000))
    nested_array = 'a:1:{s:1:"k";' * 8_000 + "N;" + "}" * 8_000
    start_time = time.monotonic()
    assert call_sql_function(
        spark, "php_keys", [serialize(dict.fromkeys(keys, False)), nested_array]
    ) == [keys, ["k"]]
    assert time.monotonic() - start_time < 15


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.text()), min_size=10))
def test_php_array_round_trip_returns_sorted_distinct_keys(spark, key_lists):
    keys_df = make_df(spark, "value array<string>", [(value,) for value in key_lists])
    assert column(keys_df, "php_keys(php_array(value))") == [
        sorted(set(value)) for value in key_lists
    ]


def test_strict_decoding_fails_on_a_malformed_value(spark):
    with pytest.raises(Exception, match="malformed PHP array: editor"):
        explode_memberships(
            make_df(spark, "value string", [("editor",)]), "value", strict=True
        ).collect()


def test_helpers_do_not_use_python_udfs(spark):
    result_df = spark.range(3).selectExpr(
        "title_case(slugify(php_keys(php_array(array(string(id))))[0]))"
    )
    assert "Python" not in physical_plan(result_df)
