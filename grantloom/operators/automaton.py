"""Parallel evaluation of a finite-state machine over ordered events.

Each event is a state transition function, and these functions compose. Events are range-partitioned into slices,
each slice computes its end state for every start state, those summaries are chained on the driver, and a second pass
annotates each event with its preceding state. Even a long sequence of dependent events is distributed over all tasks.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from grantloom.operators.ordered import Order
from grantloom.storage.scratch import checkpoint_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class StateMachine:
    """A state machine with one counter. Each table is indexed by ``[symbol, state]``.

    An event transitions to ``next_state``, resets the counter if ``clears``, then increments it by ``adds * weight``.
    """

    next_state: np.ndarray
    clears: np.ndarray
    adds: np.ndarray


class _MachineState(NamedTuple):
    state: int
    counter: int = 0
    cleared: bool = False


def run_state_machine(
    events: DataFrame, order: Order, machine: StateMachine
) -> DataFrame:
    """Run the machine from state 0 over ``events``, which must have a ``symbol`` and a non-negative ``weight``.

    Adds ``state_before``, ``counter_before`` and ``position``, which increases monotonically with ``order``.
    """
    sorted_events = events.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced = checkpoint_partitions(
        sorted_events.selectExpr(
            "*",
            "monotonically_increasing_id() AS position",
            "spark_partition_id() AS _slice",
        )
    )
    start_states = (
        _compute_slice_start_states(sliced, machine)
        if sliced.rdd.getNumPartitions() > 1
        else {0: _MachineState(0)}
    )
    new_fields = [
        StructField("state_before", LongType()),
        StructField("counter_before", LongType()),
    ]
    annotated = sliced.mapInArrow(
        partial(_annotate_events, machine, start_states),
        StructType([*sliced.schema, *new_fields]),
    )
    return annotated.drop("_slice")


def _compute_slice_start_states(
    sliced: DataFrame, machine: StateMachine
) -> dict[int, _MachineState]:
    """Compute the machine state at the start of each slice, from one summary row per slice and state."""
    summaries = sliced.select("_slice", "symbol", "weight").mapInArrow(
        partial(_summarize_slice, machine),
        "slice long, entry long, state long, counter long, cleared boolean",
    )
    end_states = {
        (row["slice"], row["entry"]): _MachineState(*row[2:])
        for row in summaries.collect()
    }
    start_states, current = {}, _MachineState(0)
    for slice_id in sorted({slice_id for slice_id, _ in end_states}):
        start_states[slice_id] = current
        end = end_states[slice_id, current.state]
        current = _MachineState(
            end.state, end.counter + (0 if end.cleared else current.counter)
        )
    return start_states


def _summarize_slice(
    machine: StateMachine, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    machine_states = [
        _MachineState(state) for state in range(machine.next_state.shape[1])
    ]
    slice_id = None
    for batch in batches:
        slice_id = batch["_slice"][0].as_py()
        transitions = _prefix_transitions(machine, batch)
        machine_states = [
            _follow(machine, batch, transitions, current)[2]
            for current in machine_states
        ]
    if slice_id is not None:
        yield pa.RecordBatch.from_pylist(
            [
                {"slice": slice_id, "entry": start, **end._asdict()}
                for start, end in enumerate(machine_states)
            ]
        )


def _annotate_events(
    machine: StateMachine,
    entries: dict[int, _MachineState],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        current = current or entries[batch["_slice"][0].as_py()]
        states, counters, current = _follow(
            machine, batch, _prefix_transitions(machine, batch), current
        )
        yield batch.append_column("state_before", pa.array(states)).append_column(
            "counter_before", pa.array(counters)
        )


def _prefix_transitions(machine: StateMachine, batch: pa.RecordBatch) -> np.ndarray:
    """Return an array whose row ``i`` maps the state before the batch to the state after event ``i``.

    Uses a prefix scan: each row's span doubles until it reaches the start or no longer depends on earlier events.
    """
    transitions = machine.next_state[batch["symbol"].to_numpy()]
    span = 1
    while (transitions[span:] != transitions[span:, :1]).any():
        transitions[span:] = np.take_along_axis(
            transitions[span:], transitions[:-span], axis=1
        )
        span *= 2
    return transitions


def _follow(
    machine: StateMachine,
    batch: pa.RecordBatch,
    transitions: np.ndarray,
    start: _MachineState,
) -> tuple[np.ndarray, np.ndarray, _MachineState]:
    """Return the state and counter before each event in the batch, and the machine state after the last event."""
    symbols = batch["symbol"].to_numpy()
    states = np.concatenate(([start.state], transitions[:, start.state]))
    cleared = machine.clears[symbols, states[:-1]]
    increments = machine.adds[symbols, states[:-1]] * batch["weight"].to_numpy()
    running_total = start.counter + np.cumsum(increments)
    reset_offsets = np.maximum.accumulate(
        np.where(cleared, running_total - increments, 0)
    )
    counters = np.concatenate(([start.counter], running_total - reset_offsets))
    end = _MachineState(
        int(states[-1]), int(counters[-1]), start.cleared or bool(cleared.any())
    )
    return states[:-1], counters[:-1], end
