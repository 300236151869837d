"""Executor-side logic for multi-table runs: simulate each lane's steps in order.

A lane groups the rows that the same steps can affect. Tasks operate on *lots* rather than full rows. A lot is a set of
rows under one ID that have equal values in every column that a step filters on, and so always change together.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRACE_SCHEMA = pa.schema(
    {
        "lane": pa.int64(),
        "request_id": pa.int64(),
        "plan_no": pa.int32(),
        "step_no": pa.int32(),
        "reason": pa.string(),
        "rows_affected": pa.int64(),
        "lot": pa.string(),
        "fate": pa.string(),
    }
)
_TRACE_BATCH_SIZE = 10_000

Values = tuple[str | None, ...]


class StepPlan(NamedTuple):
    """One step of an action. ``tests`` (WHERE) and ``sets`` (SET) are indices into its table's filter columns."""

    table: str
    step_no: int
    op: str
    tests: tuple[int, ...]
    sets: tuple[int, ...]
    if_absent: bool
    must_match: bool
    atomic: bool


class LaneEntry(NamedTuple):
    """A request step or, if ``request_id`` is ``None``, a ``lot`` of ``size`` existing rows.

    ``stop`` is the first step at which the request is assumed to fail in another lane.
    """

    lane: int
    request_id: int | None
    plan_no: int
    wanted: Sequence[str | None] | None
    written: Sequence[str | None]
    stop: int | None
    lot: str
    size: int | None


class _Pile(NamedTuple):
    """An immutable linked list of lots with equal values. Rolling back a step just restores the previous head."""

    total: int
    lot: str
    size: int
    below: "_Pile | None"

    def lots(self) -> Iterator[tuple[str, int]]:
        node = self
        while node:
            yield node.lot, node.size
            node = node.below


def follow_lanes(
    plans: Sequence[StepPlan], failures_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one trace row per step and one per lot it changes. Entries must be sorted by lane, request and step."""

    def generate_trace() -> Iterator[tuple]:
        batch_cols = (
            [batch[name].to_pylist() for name in LaneEntry._fields] for batch in batches
        )
        for _, entries in groupby(
            (entry for cols in batch_cols for entry in map(LaneEntry, *cols)),
            attrgetter("lane"),
        ):
            yield from _Lane(plans).follow(entries)

    rows = (row for row in generate_trace() if not failures_only or row[4])
    for chunk in batched(rows, _TRACE_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=TRACE_SCHEMA)


class _Lane:
    def __init__(self, plans: Sequence[StepPlan]):
        self._plans = plans
        # A transactional step cannot change multiple rows, so only non-transactional steps need every lot ID in a list.
        self._keeps_names = not all(plan.atomic for plan in plans)
        self._piles: dict[tuple[str, Values], _Pile] = {}
        self._indexes = {(plan.table, plan.tests): defaultdict(set) for plan in plans}
        self._undo: list[tuple[str, Values, _Pile | None]] = []

    def follow(self, entries: Iterable[LaneEntry]) -> Iterator[tuple]:
        for request_id, group in groupby(entries, attrgetter("request_id")):
            if request_id is None:
                for entry in group:
                    self._add(
                        self._plans[entry.plan_no].table,
                        tuple(entry.written),
                        entry.lot,
                        entry.size,
                    )
            else:
                yield from self._run_request(list(group))
            self._undo.clear()

    def _run_request(self, steps: list[LaneEntry]) -> Iterator[tuple]:
        """Run the steps until one fails, then roll back those invalidated by a failure in this or another lane."""
        step_results = []
        first_failed_step = steps[0].stop or math.inf
        for entry in steps:
            plan = self._plans[entry.plan_no]
            savepoint = len(self._undo)
            reason, rows_affected, changes = self._run_step(plan, entry)
            step_results.append(
                (entry, plan, savepoint, reason, rows_affected, changes)
            )
            if reason:
                first_failed_step = min(first_failed_step, plan.step_no)
                break
        for entry, plan, savepoint, reason, rows_affected, changes in step_results:
            if plan.step_no > first_failed_step or (
                plan.atomic and first_failed_step < math.inf
            ):
                rows_affected, changes = 0, []
                while len(self._undo) > savepoint:
                    self._swap(*self._undo.pop())
            step_key = (entry.lane, entry.request_id, entry.plan_no, plan.step_no)
            yield *step_key, reason, rows_affected, None, None
            yield from ((*step_key, None, 0, *change) for change in changes)

    def _run_step(
        self, plan: StepPlan, entry: LaneEntry
    ) -> tuple[str | None, int, list[tuple[str, str]]]:
        matches = self._indexes[plan.table, plan.tests].get(
            tuple(entry.wanted[i] for i in plan.tests), ()
        )
        if plan.must_match and not matches:
            return "not_held", 0, []
        if plan.op == "insert" and plan.if_absent and matches:
            return None, 0, []
        affected_values = (
            []
            if plan.op == "insert"
            else list(islice(matches, 2 if plan.atomic else None))
        )
        rows_affected = sum(
            self._piles[plan.table, values].total for values in affected_values
        )
        changes = []
        if rows_affected > 1 and plan.atomic:
            return "too_many_rows", 0, []
        for values, head in [
            (values, self._put(plan.table, values, None)) for values in affected_values
        ]:
            updated_values = tuple(
                entry.written[i] if i in plan.sets else value
                for i, value in enumerate(values)
            )
            for lot_id, size in head.lots():
                changes.append(
                    (lot_id, "updated" if plan.op == "update" else "deleted")
                )
                if plan.op == "update":
                    self._add(plan.table, updated_values, lot_id, size)
        if plan.op in ("insert", "replace"):
            self._add(plan.table, tuple(entry.written), entry.lot, 1)
            changes.append((entry.lot, "inserted"))
            rows_affected = max(rows_affected, 1)
        return "too_many_rows" if rows_affected > 1 else None, rows_affected, changes

    def _add(self, table: str, values: Values, lot_id: str, size: int) -> None:
        old_head = self._piles.get((table, values))
        total_rows = size + (old_head.total if old_head else 0)
        self._put(
            table,
            values,
            _Pile(total_rows, lot_id, size, old_head if self._keeps_names else None),
        )

    def _put(self, table: str, values: Values, new_head: _Pile | None) -> _Pile | None:
        old_head = self._swap(table, values, new_head)
        self._undo.append((table, values, old_head))
        return old_head

    def _swap(self, table: str, values: Values, new_head: _Pile | None) -> _Pile | None:
        old_head = self._piles.pop((table, values), None)
        if new_head:
            self._piles[table, values] = new_head
        if bool(new_head) != bool(old_head):
            for (indexed_table, key_positions), index in self._indexes.items():
                if indexed_table == table:
                    key = tuple(values[i] for i in key_positions)
                    index[key] ^= {values}
                    if not index[key]:
                        del index[key]
        return old_head
