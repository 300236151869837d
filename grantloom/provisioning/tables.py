"""Apply requests to Spark tables with the same result as sequential execution.

Requests for the same key are order-dependent: in grant, grant, revoke, the delete matches two rows and is rejected.
Each action is therefore compiled to a transition between key states, and all requests are replayed by
``run_state_machine``, which distributes even a single hot key across the cluster. Tables that a rule updates in place,
modifies together with other tables, or modifies by multiple keys are handled by ``run_transactions``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    isnull,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from grantloom.operators.automaton import StateMachine, run_state_machine
from grantloom.operators.frames import typed_literal, case_when, union_all
from grantloom.operators.joins import lookup_join
from grantloom.plans.rules import MappingError, Operation, Rule, Target
from grantloom.provisioning.changes import TableChange
from grantloom.provisioning.effects import Effect, compute_effect, key_states
from grantloom.provisioning.requests import REQUEST_ORDER
from grantloom.provisioning.routing import (
    RuleAction,
    prepare_requests,
    materialize_requests,
    refusals,
    reject_requests,
    rule_actions,
)
from grantloom.provisioning.transactions import run_transactions
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize

_STATE_COLUMNS = ("state_before", "state_after")
_EFFECT_TYPE = """struct<
    state_before string, state_after string, status string, reason string, steps_run int, rows_affected bigint,
    clears boolean, clears_many boolean, kept_steps array<int>>"""


@dataclass(frozen=True)
class ApplyResult:
    """Per-table changes, one outcome per processed request, and an ``error`` per request blocked by a missing table."""

    changes: dict[str, TableChange]
    outcomes: DataFrame
    failures: DataFrame


def apply_requests(
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    targets: Mapping[str, Target] | None = None,
    order_by: Sequence[str] = REQUEST_ORDER,
    lookup_rows: Callable[[str, DataFrame], DataFrame] | None = None,
    missing: Mapping[str, str] | None = None,
) -> ApplyResult:
    """Compute the result of applying deduplicated ``requests`` to ``tables``, ordered by ``order_by``.

    An outcome has a ``status`` of ``applied``, ``rejected`` or ``partial``; a ``reason`` of ``invalid``,
    ``too_many_rows`` or ``not_held``; ``steps_run``; a 1-based ``failed_step``; ``rows_affected``; and, for a table
    with a single key, that key's state before and after. The optional ``lookup_rows`` callback takes a table name and
    a DataFrame with some of its key columns, and returns only the relevant rows.

    ``missing`` maps each unavailable table to an error message. Valid requests for such a table get no outcome.
    Neither do requests for tables linked to it by a rule, since they would otherwise be applied out of order.
    """
    targets, missing, actions = targets or {}, missing or {}, list(rule_actions(rules))
    blocked = {
        name: error
        for table, error in missing.items()
        for name in _linked_tables({table}, actions)
    }
    errors = case_when(
        (ra.applies(), blocked[min(ra.tables())])
        for ra in actions
        if ra.tables() & blocked.keys()
    )
    actions = [ra for ra in actions if not ra.tables() & blocked.keys()]
    for ra in actions:
        if not ra.tables() or not all(name in tables for name in ra.tables()):
            raise MappingError(
                f"the {ra.name} of {ra.rule.name} has no steps on any of {sorted(tables)}"
            )
    transaction_tables = {
        name for ra in actions if not _is_single_key_action(ra) for name in ra.tables()
    }
    state_machines = {
        name: _TableStateMachine(
            tables[name],
            targets.get(name, Target()),
            [ra for ra in actions if name in ra.tables()],
        )
        for name in sorted(
            {name for ra in actions for name in ra.tables()} - transaction_tables
        )
    }

    validated = reject_requests(
        prepare_requests(requests, rules),
        (failure for ra in actions for failure in _cast_failures(ra, tables)),
    )
    prepared = materialize_requests(validated, rules, order_by)
    lookup_rows = lookup_rows or (lambda name, _keys: tables[name])

    def apply_to_table(name: str) -> tuple[dict[str, TableChange], DataFrame]:
        change, outcomes = state_machines[name].run(
            prepared, order_by, partial(lookup_rows, name)
        )
        return {name: change}, outcomes

    tasks = [partial(apply_to_table, name) for name in state_machines]
    if transaction_actions := [
        ra for ra in actions if ra.tables() & transaction_tables
    ]:
        tasks.append(
            partial(
                run_transactions,
                prepared,
                transaction_actions,
                tables,
                targets,
                order_by,
                lookup_rows,
            )
        )
    results = run_concurrently(requests.sparkSession, tasks)
    outcomes = union_all([refusals(prepared), *(outcomes for _, outcomes in results)])
    null_states = dict.fromkeys(
        (name for name in _STATE_COLUMNS if name not in outcomes.columns),
        expr("string(NULL)"),
    )
    failed_step = expr("if(reason <> 'invalid', steps_run, NULL)")
    failures = prepared.filter("reason IS NULL").select(
        "request_id", errors.cast("string").alias("error")
    )
    return ApplyResult(
        {name: change for changes, _ in results for name, change in changes.items()},
        outcomes.withColumns({**null_states, "failed_step": failed_step}),
        failures.filter("error IS NOT NULL"),
    )


def _is_single_key_action(rule_action: RuleAction) -> bool:
    """Return whether the action only inserts and deletes whole rows by its rule's key."""
    return not any(
        s.table or s.key or s.where_null or s.op == Operation.UPDATE
        for s in rule_action.action.steps
    )


def _linked_tables(names: set[str], actions: Sequence[RuleAction]) -> set[str]:
    reachable = names.union(*(ra.tables() for ra in actions if ra.tables() & names))
    return names if reachable == names else _linked_tables(reachable, actions)


def _cast_failures(
    rule_action: RuleAction, tables: Mapping[str, DataFrame]
) -> Iterator[tuple[Column, str]]:
    """Yield checks for values that cannot be cast to their column's type, so that the request fails, not the job."""
    bindings = (
        (s.table, *pair)
        for s in rule_action.placed_steps()
        for pair in (*s.key.items(), *s.values.items())
    )
    for table, column, name in dict.fromkeys(bindings):
        if column in tables[table].columns:
            value = rule_action.variable(name)
            cast_fails = (
                value.isNotNull()
                & value.try_cast(tables[table].schema[column].dataType).isNull()
            )
            yield rule_action.applies() & cast_fails, f"bad_value:{name}"


class _TableStateMachine:
    """A per-key state machine for the actions on one table.

    The input symbols are the actions, followed by one symbol per state that initializes a key to that state.
    """

    def __init__(self, table: DataFrame, target: Target, actions: list[RuleAction]):
        self._table = table
        self._target = target
        self._cases = actions
        self._states = key_states(target)
        self._effects = [
            [compute_effect(ra.action, state, target) for state in self._states]
            for ra in actions
        ]

        key_columns = actions[0].rule.provisioning.key.keys()
        self._key_type = StructType(
            [field for field in table.schema if field.name in key_columns]
        )
        for ra in actions:
            written_columns = {
                column for step in ra.action.steps for column in step.values
            }
            if ra.rule.provisioning.key.keys() != set(self._key_type.names):
                raise MappingError(
                    f"the key of {ra.rule.name} must be table columns, the same for all its rules"
                )
            if invalid_columns := written_columns - (set(table.columns) - key_columns):
                raise MappingError(
                    f"{ra.rule.name} writes unknown or key columns: {sorted(invalid_columns)}"
                )

    def run(
        self,
        prepared: DataFrame,
        order_by: Sequence[str],
        lookup_rows: Callable[[DataFrame], DataFrame],
    ) -> tuple[TableChange, DataFrame]:
        """Replay this table's requests and return its net change and the request outcomes."""
        events = self._events(prepared, order_by)
        initial_events = self._starts(events, lookup_rows(events.select("key.*")))
        all_events = union_all([events, initial_events]).withColumn(
            "key_hash", xxhash64("key")
        )
        # Initial events have a null ``place``, so they sort before the key's requests.
        replayed = run_state_machine(
            all_events, ["key_hash", "key", "place"], self._machine()
        )
        effects = typed_literal(
            [asdict(effect) for row in self._effects for effect in row],
            f"array<{_EFFECT_TYPE}>",
        )
        results = materialize(
            replayed.filter(f"symbol < {len(self._cases)}")
            .withColumn(
                "effect",
                get(effects, expr(f"int(symbol * {len(self._states)} + state_before)")),
            )
            .select(
                "request_id", "key", "position", "written", "counter_before", "effect.*"
            )
        )
        rows_affected = (
            "rows_affected + if(clears_many, counter_before, 0) AS rows_affected"
        )
        outcome_columns = (
            "request_id",
            "status",
            "reason",
            "steps_run",
            rows_affected,
            *_STATE_COLUMNS,
        )
        return self._net_change(results), results.selectExpr(*outcome_columns)

    def _events(self, prepared: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Build one event per accepted request for this table, with its key and the values that each step writes."""

        def build_step_values(rule_action: RuleAction) -> Column:
            return array(
                *(
                    rule_action.record(self._table.schema, step.values)
                    for step in rule_action.action.steps
                )
            )

        symbol = case_when(
            (ra.applies(), index) for index, ra in enumerate(self._cases)
        )
        key = case_when(
            (ra.applies(), ra.record(self._key_type, ra.rule.provisioning.key))
            for ra in self._cases
        )
        return prepared.filter(isnull("reason") & symbol.isNotNull()).select(
            "request_id",
            key.alias("key"),
            struct(*order_by).alias("place"),
            symbol.alias("symbol"),
            expr("1L AS weight"),
            case_when(
                (ra.applies(), build_step_values(ra)) for ra in self._cases
            ).alias("written"),
        )

    def _starts(self, events: DataFrame, table: DataFrame) -> DataFrame:
        """Build one event per requested key that initializes its state and row count from ``table``."""
        conditions = list(enumerate(self._target.states.values(), 1))
        row_state = case_when(
            (expr(condition), state) for state, condition in reversed(conditions)
        )
        requested_keys = events.select("key").distinct()
        rows = table.select(
            struct(*self._key_type.names).alias("key"),
            row_state.otherwise(1).alias("state"),
        )
        key_rows = union_all(
            [lookup_join(rows, requested_keys, "key", "left_semi"), requested_keys]
        )
        row_count = (
            "least(count(state), 1)" if self._target.merge_repeats else "count(state)"
        )
        key_stats = key_rows.groupBy("key").agg(
            expr(f"{row_count} AS weight"), expr("coalesce(max(state), 0) AS state")
        )
        initial_state = f"if(weight > 1, {len(self._states) - 1}, state)"
        return key_stats.selectExpr(
            "key", "weight", f"{len(self._cases)} + {initial_state} AS symbol"
        )

    def _machine(self) -> StateMachine:
        initial_effects = [
            [Effect(old, new, clears=True, kept_steps=(0,)) for old in self._states]
            for new in self._states
        ]
        effects = [*self._effects, *initial_effects]
        return StateMachine(
            next_state=np.array(
                [
                    [self._states.index(effect.state_after) for effect in row]
                    for row in effects
                ]
            ),
            clears=np.array([[effect.clears for effect in row] for row in effects]),
            adds=np.array(
                [[len(effect.kept_steps) for effect in row] for row in effects]
            ),
        )

    def _net_change(self, results: DataFrame) -> TableChange:
        """Compute the net deletes and inserts. An inserted row is kept only if no later request clears its key."""
        cleared_keys = (
            results.filter("clears")
            .groupBy("key")
            .agg(F.max("position").alias("last_cleared"))
        )
        writes = lookup_join(
            results.filter("size(kept_steps) > 0"), cleared_keys, "key", "left"
        )
        net_writes = writes.filter("position >= coalesce(last_cleared, 0)").withColumn(
            "step", explode("kept_steps")
        )
        key = col("key")
        values = expr("written[step]")
        columns = (
            (key if name in self._key_type.names else values)[name].alias(name)
            for name in self._table.columns
        )
        inserted_rows = net_writes.select(
            *columns, col("request_id").alias("_request_id")
        )
        return TableChange(
            self._key_type.names,
            cleared_keys.select("key.*"),
            inserted_rows,
            self._key_type.names,
        )
