"""Tests for coercing columns to strings and booleans, and for parsing entitlement IDs."""

import pytest
from pyspark.errors import AnalysisException

from grantloom.functions.coercion import ExpressionCoercer
from grantloom.functions.identifiers import split_entitlement_id
from tests.support import make_df


def evaluate(spark, method, expressions, **options):
    single_row_df = spark.range(1)
    values = single_row_df.select(
        *(
            method(ExpressionCoercer(single_row_df), sql, **options)
            for sql in expressions
        )
    ).first()
    return dict(zip(expressions, values, strict=True))


def test_coerces_each_type_to_string(spark):
    cases = {
        "NULL": "",
        "-7L": "-7",
        "true": "true",
        "CAST('raw' AS binary)": "raw",
        "CAST(100 AS decimal(38, 10))": "100",
        "CAST(100 AS decimal(38, 0))": "100",
        "CAST(0 AS decimal(38, 10))": "0",
        "CAST(-0.00000001 AS decimal(38, 10))": "-0.00000001",
        "TIMESTAMP_NTZ '2025-03-09 02:30:59.999'": "2025-03-09 02:30:59",
        "timestamp_micros(0)": "1970-01-01 00:00:00",
        "TIMESTAMP '2024-11-03 06:30:00.5Z'": "2024-11-03 06:30:00",
    }
    assert evaluate(spark, ExpressionCoercer.text, cases) == cases


def test_flag_coercion_accepts_only_recognized_values(spark):
    cases = {
        "0": False,
        "-2L": True,
        "'t'": True,
        "'FALSE'": False,
        "'tRuE'": None,
        "' 1'": None,
        "NULL": None,
    }
    assert evaluate(spark, ExpressionCoercer.flag, cases, strict=False) == cases


def test_strict_flag_coercion_rejects_invalid_strings_but_allows_null(spark):
    assert evaluate(spark, ExpressionCoercer.flag, ["string(NULL)"]) == {
        "string(NULL)": None
    }
    with pytest.raises(Exception, match="not a flag: yes"):
        evaluate(spark, ExpressionCoercer.flag, ["'yes'"])


def test_flag_coercion_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="double"):
        ExpressionCoercer(spark.range(1)).flag("1.5D")


def test_unknown_column_raises_analysis_exception(spark):
    with pytest.raises(AnalysisException):
        ExpressionCoercer(spark.range(1)).text("missing")


def test_entitlement_ids_split_at_the_first_two_colons(spark):
    cases = {
        "role:a:b:member": ("role", "a", "b:member"),
        "::": ("", "", ""),
        "a:b": (None,) * 3,
        None: (None,) * 3,
    }
    split_df = make_df(spark, "id string", [(case,) for case in cases]).withColumns(
        split_entitlement_id("id")
    )
    assert {row.id: tuple(row[1:]) for row in split_df.collect()} == cases
