"""Render requests as SQL statements for review or execution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, inline, lit, posexplode, struct

from grantloom.operators.frames import case_when
from grantloom.plans.rules import Rule, Statement
from grantloom.provisioning.routing import RuleAction, rule_actions


def statement_texts(rules: Sequence[Rule]) -> Column:
    """Build an array column of a prepared request's SQL statements, in execution order."""
    statements = case_when(
        (
            ra.applies(),
            array(
                *(
                    _render_statement(ra, statement)
                    for statement in ra.action.statements
                )
            ),
        )
        for ra in rule_actions(rules)
    )
    return statements.cast("array<string>")


def list_statements(prepared: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per accepted request and statement, with a 1-based ``step_no`` and the ``statement_text``."""
    accepted = prepared.filter("reason IS NULL")
    steps = accepted.select(
        "request_id",
        posexplode(statement_texts(rules)).alias("place", "statement_text"),
    )
    return steps.selectExpr("request_id", "place + 1 AS step_no", "statement_text")


def list_bound_values(bound: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per accepted request and bind parameter, with the value cast to string."""

    def build_bind_values(rule_action: RuleAction) -> Column:
        return array(
            *(
                struct(
                    lit(step_no),
                    lit(value_no),
                    lit(name),
                    rule_action.variable(name).cast("string"),
                )
                for step_no, statement in enumerate(rule_action.action.statements, 1)
                for value_no, name in enumerate(statement.bind, 1)
            )
        )

    bind_values = case_when(
        (ra.applies(), build_bind_values(ra)) for ra in rule_actions(rules)
    )
    typed_values = bind_values.cast(
        "array<struct<step_no int, value_no int, var_name string, var_value string>>"
    )
    return bound.filter("reason IS NULL").select("request_id", inline(typed_values))


def _render_statement(rule_action: RuleAction, statement: Statement) -> Column:
    fragments = []
    for literal, name in statement.pieces():
        fragments += (
            [lit(literal)]
            if name is None
            else [lit(literal), rule_action.variable(name).cast("string")]
        )
    return concat(*fragments)
