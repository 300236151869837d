"""Match requests to rules, bind rule variables, and reject invalid requests."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from grantloom.functions.helpers import register_helpers
from grantloom.functions.identifiers import ENTITLEMENT_PARTS, split_entitlement_id
from grantloom.operators.frames import case_when, with_columns_evaluated_once
from grantloom.plans.rules import Action, Rule, Step
from grantloom.storage.scratch import materialize


class RuleAction(NamedTuple):
    """A single action of a rule; ``rule_no`` is the rule's index in the rule list."""

    rule_no: int
    rule: Rule
    name: str
    action: Action

    def applies(self) -> Column:
        """Return a predicate that matches requests routed to this action."""
        return expr(f"rule_no = {self.rule_no} AND action = '{self.name}'")

    def variable(self, name: str) -> Column:
        """Return the column for a rule variable. Only available after ``bind_variables``."""
        return col(f"{variables_column(self.rule_no)}.`{name}`")

    def record(self, fields: StructType, variables: Mapping[str, str]) -> Column:
        """Build a struct with schema ``fields``, populated from ``variables``. Unmapped fields are null."""
        values = (
            self.variable(variables[f.name]) if f.name in variables else lit(None)
            for f in fields
        )
        return struct(
            *(
                value.cast(f.dataType).alias(f.name)
                for value, f in zip(values, fields, strict=True)
            )
        )

    def placed_steps(self) -> list[Step]:
        """Return the action's steps with their table and key resolved."""
        return [self.rule.provisioning.placed(step) for step in self.action.steps]

    def tables(self) -> set[str]:
        """Return the names of the tables that the action modifies."""
        return {step.table for step in self.placed_steps()}


def rule_actions(rules: Sequence[Rule]) -> Iterator[RuleAction]:
    """Yield every requestable action, skipping rules for immutable entitlements."""
    for rule_no, rule in enumerate(rules):
        if not rule.immutable:
            for name, action in rule.provisioning.actions().items():
                yield RuleAction(rule_no, rule, name, action)


def variables_column(rule_no: int) -> str:
    """Return the name of the struct column for a rule's variables. Each rule has its own to preserve value types."""
    return f"variables_{rule_no}"


def route(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the entitlement ID parts, ``rule_no``, ``rule_name`` and, for rejected requests, ``reason``.

    An exact-key rule takes precedence over a wildcard rule. The reasons, in order of precedence, are ``bad_id``,
    ``no_rule``, ``immutable``, ``no_statements`` and ``no_principal``. If a request supplies all three parts as
    separate columns, they override the parsed ID, which allows colons in resource IDs.
    """
    parts = split_entitlement_id("entitlement_id")
    if set(ENTITLEMENT_PARTS) <= set(requests.columns):
        has_all_parts = concat(*ENTITLEMENT_PARTS).isNotNull()
        parts = {
            name: when(has_all_parts, col(name)).otherwise(part)
            for name, part in parts.items()
        }

    rules_by_precedence = sorted(enumerate(rules), key=lambda item: item[1].key is None)
    rule_no = case_when(
        (_matches_rule(rule), index) for index, rule in rules_by_precedence
    ).cast("int")
    has_action = case_when((ra.applies(), True) for ra in rule_actions(rules))
    reasons = {
        "bad_id": isnull("entitlement_key"),
        "no_rule": isnull("rule_no"),
        "immutable": col("rule_no").isin(
            [index for index, rule in enumerate(rules) if rule.immutable]
        ),
        "no_statements": has_action.isNull(),
        "no_principal": expr("coalesce(principal_id, '') = ''"),
    }
    return (
        with_columns_evaluated_once(requests, parts)
        .withColumn("rule_no", rule_no)
        .withColumn(
            "rule_name",
            get(lit([rule.name for rule in rules]).cast("array<string>"), "rule_no"),
        )
        .withColumn(
            "reason",
            case_when((condition, reason) for reason, condition in reasons.items()),
        )
    )


def _matches_rule(rule: Rule) -> Column:
    matches_type = (col("target_system") == rule.system) & (
        col("resource_type") == rule.resource_type
    )
    return (
        matches_type
        if rule.key is None
        else matches_type & (col("entitlement_key") == rule.key)
    )


def bind_variables(routed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the matching rule's variables for each accepted request."""
    register_helpers(routed.sparkSession)
    with_context = routed.selectExpr(
        "*",
        "struct(principal_id AS ID, principal_type AS Type) AS principal",
        "struct(resource_id AS ID, resource_type AS Type) AS resource",
        "struct(entitlement_key AS ID) AS entitlement",
    )
    variables = []
    for rule_no, rule in enumerate(rules):
        if fields := ", ".join(
            f"({sql}) AS `{name.lower()}`"
            for name, sql in rule.provisioning.vars.items()
        ):
            condition = f"rule_no = {rule_no} AND reason IS NULL"
            variables.append(
                f"CASE WHEN {condition} THEN struct({fields}) END AS {variables_column(rule_no)}"
            )
    return with_context.selectExpr("*", *variables).drop(
        "principal", "resource", "entitlement"
    )


def validate_variables(bound: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Reject requests as ``bad_value:NAME`` if a key variable is null or a variable fails its allowlist pattern."""
    failures = []
    for rule_no, rule in enumerate(rules):
        matches_rule = expr(f"rule_no = {rule_no}")
        column = variables_column(rule_no)
        for name, pattern in rule.provisioning.allow.items():
            matches_pattern = expr(f"string({column}.`{name}`)").rlike(
                rf"\A(?:{pattern})\z"
            )
            failures.append(
                (matches_rule & ~matches_pattern.eqNullSafe(True), f"bad_value:{name}")
            )
        for name in rule.provisioning.key_variables():
            failures.append(
                (matches_rule & isnull(f"{column}.`{name}`"), f"bad_value:{name}")
            )
    return reject_requests(bound, failures)


def reject_requests(
    routed: DataFrame, failures: Iterable[tuple[Column, str]]
) -> DataFrame:
    """Set ``reason`` from the first matching failure condition, unless the request is already rejected."""
    return routed.withColumn("reason", coalesce("reason", case_when(failures)))


def prepare_requests(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Route, bind and validate requests. Those with a null ``reason`` are safe to run."""
    return validate_variables(bind_variables(route(requests, rules), rules), rules)


def materialize_requests(
    prepared: DataFrame, rules: Sequence[Rule], order_by: Sequence[str]
) -> DataFrame:
    """Materialize prepared requests for reuse, keeping only the columns needed to sort and execute them."""
    required_columns = {
        "request_id",
        "action",
        "rule_no",
        "reason",
        *order_by,
        *map(variables_column, range(len(rules))),
    }
    return materialize(
        prepared.select([name for name in prepared.columns if name in required_columns])
    )


def refusals(prepared: DataFrame) -> DataFrame:
    """Return outcomes for requests rejected before execution, with the validation error in ``detail``."""
    return prepared.filter("reason IS NOT NULL").selectExpr(
        "request_id",
        "'rejected' AS status",
        "'invalid' AS reason",
        "reason AS detail",
        "0 AS steps_run",
        "0L AS rows_affected",
    )
