"""Apply multi-table and multi-key requests with the same result as serial execution.

Steps that can touch the same row share a partition key, ``lane``. Lanes form a conflict graph in which each request
connects the lanes of its steps. The only dependency between lanes is the step at which a shared request fails, so
failures are resolved by fixed-point iteration: each round replays lanes in parallel using the previous round's
failures, and the next round replays only the lanes whose inputs were stale. The earliest stale input is always
corrected, so the iteration converges to the serial result. The number of rounds is the length of the longest chain of
cascading rollbacks, not the number of requests or the size of a connected component. If convergence is slow, each
connected component that fits in one task is merged into a single lane.

Steps within a lane depend on each other, so they stream through one task, which holds only the lane's distinct keys.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from grantloom.operators.frames import union_all
from grantloom.operators.graphs import connected_components
from grantloom.operators.joins import lookup_join
from grantloom.plans.rules import MappingError, Operation, Step, Target
from grantloom.provisioning.changes import TableChange
from grantloom.provisioning.lanes import TRACE_SCHEMA, LaneEntry, StepPlan, follow_lanes
from grantloom.provisioning.routing import RuleAction
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize, materialize_measuring

ROUNDS_BEFORE_MERGING = 5
# Connected lanes are merged only if they have at most this many entries (steps and row sets) in total.
MERGED_LANE_ENTRIES = 1_000_000


class _PlacedStep(NamedTuple):
    """A step with its table and key resolved, plus its global index and its 1-based position within its action."""

    plan_no: int
    case: RuleAction
    step_no: int
    step: Step


def run_transactions(
    prepared: DataFrame,
    cases: Sequence[RuleAction],
    tables: Mapping[str, DataFrame],
    targets: Mapping[str, Target],
    order: Sequence[str],
    rows_under: Callable[[str, DataFrame], DataFrame],
) -> tuple[dict[str, TableChange], DataFrame]:
    """Return the changes to each table targeted by ``cases`` and the outcomes of the matching prepared requests."""
    action_steps = [
        (case, *numbered_step)
        for case in cases
        for numbered_step in enumerate(case.placed_steps(), 1)
    ]
    steps = [_PlacedStep(plan_no, *step) for plan_no, step in enumerate(action_steps)]
    names = dict.fromkeys(resolved.step.table for resolved in steps)
    linked_tables = {
        name: _LinkedTable(
            name, tables[name].schema, targets.get(name, Target()), steps
        )
        for name in names
    }
    plans = [linked_tables[resolved.step.table].plan(resolved) for resolved in steps]

    loaders = (
        partial(table.load, prepared, order, rows_under)
        for table in linked_tables.values()
    )
    entries = union_all(run_concurrently(prepared.sparkSession, loaders))
    stops = _resolve_cross_lane_failures(entries, plans, ROUNDS_BEFORE_MERGING)
    if stops is None:
        entries = _with_merged_lanes(entries)
        stops = _resolve_cross_lane_failures(entries, plans)
    trace = materialize(_follow(entries, stops, plans, failures_only=False))
    return {
        name: table.change(trace) for name, table in linked_tables.items()
    }, _summarize_trace(trace)


def _follow(
    entries: DataFrame, stops: DataFrame, plans: list[StepPlan], *, failures_only: bool
) -> DataFrame:
    """Replay each lane in request order. Stored rows have a null sort key (``place``), so they come first."""
    with_stops = lookup_join(entries, stops, ["lane", "request_id"], "left")
    sorted_entries = with_stops.repartition("lane").sortWithinPartitions(
        "lane", "place", "request_id", "plan_no"
    )
    replay_partition = partial(follow_lanes, plans, failures_only)
    return sorted_entries.select(*LaneEntry._fields).mapInArrow(
        replay_partition, from_arrow_schema(TRACE_SCHEMA)
    )


def _resolve_cross_lane_failures(
    entries: DataFrame, plans: list[StepPlan], max_rounds: int | None = None
) -> DataFrame | None:
    """Return the first step that fails in another lane, per lane and request, or None if ``max_rounds`` is too few."""
    lane_requests = entries.where("request_id IS NOT NULL").select("lane", "request_id")
    stops = lane_requests.selectExpr("*", "0 AS stop").limit(0)
    failures = stops.withColumnRenamed("stop", "step_no")
    pending_entries = entries
    for round_no in count(1):
        new_failures = _follow(
            pending_entries, stops, plans, failures_only=True
        ).select(failures.columns)
        failures = materialize(failures.union(new_failures))
        cross_lane = lane_requests.join(
            failures.withColumnRenamed("lane", "other"), "request_id"
        ).where("lane <> other")
        comparison = union_all([cross_lane, stops]).groupBy("lane", "request_id")
        comparison = comparison.agg(
            F.min("step_no").alias("stop"),
            expr("NOT min(step_no) <=> min(stop) AS was_wrong"),
        )
        comparison, metrics = materialize_measuring(
            comparison, wrong="count_if(was_wrong)"
        )
        stops = comparison.where("stop IS NOT NULL").drop("was_wrong")
        if not metrics["wrong"]:
            return stops
        if round_no == max_rounds:
            return None
        stale_lanes = comparison.where("was_wrong").select("lane").distinct()
        pending_entries = lookup_join(entries, stale_lanes, "lane", "left_semi")
        failures = lookup_join(failures, stale_lanes, "lane", "left_anti")


def _with_merged_lanes(entries: DataFrame) -> DataFrame:
    lane_sets = (
        entries.where("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(collect_set("lane").alias("lanes"))
    )
    edges = materialize(
        lane_sets.selectExpr(
            "array_min(lanes) AS source", "explode(lanes) AS target"
        ).distinct()
    )
    components = (
        connected_components(edges)
        .withColumnRenamed("node", "lane")
        .join(entries.groupBy("lane").count(), "lane")
    )
    components = materialize(components)
    mergeable = (
        components.groupBy("component")
        .agg(F.sum("count").alias("total"))
        .where(f"total <= {MERGED_LANE_ENTRIES}")
    )
    lane_mapping = lookup_join(components, mergeable, "component", "left_semi").select(
        "lane", "component"
    )
    relabelled = lookup_join(entries, lane_mapping, "lane", "left").withColumn(
        "lane", coalesce("component", "lane")
    )
    return materialize(relabelled.drop("component"))


def _summarize_trace(trace: DataFrame) -> DataFrame:
    by_request = trace.where("lot IS NULL").groupBy("request_id")
    summary = by_request.agg(
        expr("min(step_no) FILTER (WHERE reason IS NOT NULL) AS failed"),
        expr("min_by(reason, step_no) FILTER (WHERE reason IS NOT NULL) AS reason"),
        F.max("step_no").alias("steps"),
        F.sum("rows_affected").alias("rows_affected"),
    )
    status = "CASE WHEN failed IS NULL THEN 'applied' WHEN rows_affected > 0 THEN 'partial' ELSE 'rejected' END status"
    return summary.selectExpr(
        "request_id",
        status,
        "reason",
        "coalesce(failed, steps) AS steps_run",
        "rows_affected",
    )


class _LinkedTable:
    """Assigns lanes and builds replay entries for one table, then derives the table's changes from the trace.

    A step's *immutable key* is the subset of its key columns that no update sets. If all immutable keys have columns
    in common, those determine the lane. Otherwise a lane is a connected component of key values linked by rows.
    A *row set*, identified by the ``lot`` column, is a group of rows with equal values in all predicate columns.
    """

    def __init__(
        self, name: str, schema: StructType, target: Target, steps: list[_PlacedStep]
    ):
        self._name = name
        self._schema = schema
        self._target = target
        self._steps = [resolved for resolved in steps if resolved.step.table == name]
        table_steps = [resolved.step for resolved in self._steps]
        predicate_cols = {
            column for step in table_steps for column in (*step.key, *step.where_null)
        }
        if unknown := (
            predicate_cols | {column for step in table_steps for column in step.values}
        ) - set(schema.names):
            raise MappingError(
                f"steps name columns that {name} lacks: {sorted(unknown)}"
            )
        self._tested = [column for column in schema.names if column in predicate_cols]
        self._updated = {
            column
            for step in table_steps
            if step.op == Operation.UPDATE
            for column in step.values
        }
        immutable_keys = [
            [c for c in self._tested if c in step.key and c not in self._updated]
            for step in table_steps
        ]
        if not all(immutable_keys):
            raise MappingError(
                f"each step on {name} needs a key column that no update sets"
            )
        self._common = [
            column
            for column in self._tested
            if all(column in key_cols for key_cols in immutable_keys)
        ]
        self._handles = [tuple(self._common or key_cols) for key_cols in immutable_keys]
        self._rows = self._lots = self._saved_events = None

    def plan(self, resolved: _PlacedStep) -> StepPlan:
        """Build the executor-side plan for a step."""
        step = resolved.step
        atomic = resolved.case.action.transaction
        predicate_indices = tuple(
            i
            for i, column in enumerate(self._tested)
            if column in (*step.key, *step.where_null)
        )
        write_indices = tuple(
            i for i, column in enumerate(self._tested) if column in step.values
        )
        return StepPlan(
            self._name,
            resolved.step_no,
            str(step.op),
            predicate_indices,
            write_indices,
            step.if_absent,
            step.must_match,
            atomic,
        )

    def load(
        self,
        prepared: DataFrame,
        order: Sequence[str],
        rows_under: Callable[[str, DataFrame], DataFrame],
    ) -> DataFrame:
        """Return entries for this table's steps and the row sets in their lanes. Saves state needed by ``change``."""
        accepted = prepared.where("reason IS NULL")
        events = (
            self._events(accepted, order, *pair)
            for pair in zip(self._steps, self._handles, strict=True)
        )
        events = self._saved_events = materialize(union_all(events))
        self._rows = rows_under(
            self._name,
            events.select([col("key")[name].alias(name) for name in self._common]),
        )
        stored = self._rows.select(struct(*self._tested).alias("key"))
        stored = stored.withColumn("lane", self._lane(col("key"), self._handles[0]))
        if not self._common:
            events, stored = self._connected(events, stored)
        size = lit(1).cast("bigint") if self._target.merge_repeats else F.count("*")
        matched = lookup_join(
            stored, events.select("lane").distinct(), "lane", "left_semi"
        )
        row_sets = (
            matched.groupBy("lane", "key")
            .agg(size.alias("size"))
            .withColumn("written", self._texts(col("key")))
        )
        self._lots = materialize(row_sets.withColumn("lot", to_json("written")))
        values = (
            self._texts(col("key")).alias("wanted"),
            self._texts(col("row")).alias("written"),
        )
        initial_state = self._lots.drop("key").withColumn(
            "plan_no", lit(self._steps[0].plan_no)
        )
        return union_all(
            [
                events.select("lane", "request_id", "place", "plan_no", "lot", *values),
                initial_state,
            ]
        )

    def change(self, trace: DataFrame) -> TableChange:
        """Build the table's changes. Updated rows are deleted and reinserted with each column's latest value."""
        net_changes = materialize(self._fates(trace))
        changed = self._lots.select("key", "lot").join(net_changes, "lot")
        updated = changed.where("NOT is_deleted").drop("row")
        stored = self._rows.select(
            struct(*self._tested).alias("key"), struct("*").alias("row")
        )
        upserts = lookup_join(stored, updated, "key").drop("key")
        upserts = upserts.unionByName(
            net_changes.where("NOT is_deleted AND _request_id IS NOT NULL")
        )

        def resolve_value(i: int, column: str) -> Column:
            old = col("row")[column]
            return (
                when(isnull(f"set_{i}"), old).otherwise(col(f"set_{i}.to"))
                if column in self._updated
                else old
            )

        added = upserts.select(
            *(resolve_value(i, c).alias(c) for i, c in enumerate(self._schema.names)),
            "_request_id",
        )
        return TableChange(
            self._tested, changed.select("key.*"), added, self._common or self._tested
        )

    def _fates(self, trace: DataFrame) -> DataFrame:
        changes = trace.where("lot IS NOT NULL").select(
            "request_id", "plan_no", "lot", "fate"
        )
        changes = lookup_join(
            changes, self._saved_events.drop("lot"), ["request_id", "plan_no"]
        )

        def get_latest_update(column: str) -> Column:
            plan_nos = [
                resolved.plan_no
                for resolved in self._steps
                if column in resolved.step.values
            ]
            sort_key = when(
                expr("fate = 'updated'") & col("plan_no").isin(plan_nos),
                struct("place", "plan_no"),
            )
            return max_by(struct(col("row")[column].alias("to")), sort_key)

        return changes.groupBy("lot").agg(
            expr("bool_or(fate = 'deleted') AS is_deleted"),
            expr("first(request_id) FILTER (WHERE fate = 'inserted') AS _request_id"),
            expr("first(row) FILTER (WHERE fate = 'inserted') AS row"),
            *(
                get_latest_update(c).alias(f"set_{i}")
                for i, c in enumerate(self._schema.names)
                if c in self._updated
            ),
        )

    def _events(
        self,
        accepted: DataFrame,
        order: Sequence[str],
        resolved: _PlacedStep,
        key_cols: tuple,
    ) -> DataFrame:
        """Return one event per request that runs this step, with its lookup ``key`` and the ``row`` it writes."""
        case, step = resolved.case, resolved.step
        key = case.record(
            StructType([self._schema[column] for column in self._tested]), step.key
        )
        return accepted.where(case.applies()).select(
            self._lane(key, key_cols).alias("lane"),
            "request_id",
            struct(*order).alias("place"),
            lit(resolved.plan_no).alias("plan_no"),
            format_string(f"%d/{resolved.step_no}", "request_id").alias("lot"),
            key.alias("key"),
            case.record(self._schema, step.key | step.values).alias("row"),
        )

    def _connected(self, events: DataFrame, stored: DataFrame) -> list[DataFrame]:
        """Assign the same lane to immutable key values that co-occur in a stored row or a candidate insert."""
        insert_plan_nos = [
            s.plan_no
            for s in self._steps
            if s.step.op in (Operation.INSERT, Operation.REPLACE)
        ]
        lanes = [
            self._lane(col("row"), key_cols)
            for key_cols in dict.fromkeys(self._handles)
        ]
        row_dfs = (
            stored.selectExpr("key AS row"),
            events.where(col("plan_no").isin(insert_plan_nos)),
        )
        edge_cols = (
            lanes[0].alias("source"),
            explode(array(*lanes[1:])).alias("target"),
        )
        components = connected_components(
            materialize(union_all(df.select(*edge_cols) for df in row_dfs).distinct())
        )
        components = materialize(components.withColumnRenamed("node", "lane"))
        joined = (
            lookup_join(df, components, "lane", "left") for df in (events, stored)
        )
        return [
            materialize(df.withColumn("lane", coalesce("component", "lane")))
            for df in joined
        ]

    def _lane(self, row: Column, key_cols: tuple) -> Column:
        """Hash the table and key into a lane ID. Collisions are harmless: those lanes are replayed together."""
        return xxhash64(
            lit(repr((self._name, key_cols))), *(row[column] for column in key_cols)
        )

    def _texts(self, row: Column) -> Column:
        """Encode the predicate columns as strings that are equal if and only if the original values are."""
        encoders = {"binary": F.hex, "timestamp": unix_micros}
        encoded = (
            encoders.get(self._schema[c].dataType.typeName(), lambda value: value)(
                row[c]
            )
            for c in self._tested
        )
        return array(*(value.cast("string") for value in encoded))
