"""Precompute an action's effect on a key for each possible key state.

A step only distinguishes between zero, one and multiple rows, so a key has few states: ``none``, one per single-row
state declared by the target, and ``many``. This small state space allows requests to be folded in parallel.
"""

from dataclasses import dataclass

from grantloom.plans.rules import Action, MappingError, Operation, Target

NO_ROWS = "none"
MULTIPLE_ROWS = "many"


@dataclass(frozen=True)
class Effect:
    """The result of an action on a key in a given state.

    ``clears`` is set if the key's existing rows are deleted, and ``kept_steps`` lists the steps whose new rows remain.
    If an unknown number of rows is deleted, ``rows_affected`` excludes them and ``clears_many`` is set.
    """

    state_before: str
    state_after: str
    status: str = "applied"
    reason: str | None = None
    steps_run: int = 0
    rows_affected: int = 0
    clears: bool = False
    clears_many: bool = False
    kept_steps: tuple[int, ...] = ()


def key_states(target: Target) -> list[str]:
    """Return the possible states of a key in the target, ordered from no rows to multiple rows."""
    if not target.states or {NO_ROWS, MULTIPLE_ROWS} & target.states.keys():
        raise MappingError(
            f"a target needs at least one state, and none may be called {NO_ROWS} or {MULTIPLE_ROWS}"
        )
    return [NO_ROWS, *target.states, MULTIPLE_ROWS]


def compute_effect(action: Action, state_before: str, target: Target) -> Effect:
    """Simulate the action's steps on a key in ``state_before``, stopping at the first failure."""
    if (
        unknown_states := {step.state for step in action.steps if step.state}
        - target.states.keys()
    ):
        raise MappingError(
            f"steps name states that their target lacks: {sorted(unknown_states)}"
        )
    initial_rows = remaining_rows = {NO_ROWS: 0, MULTIPLE_ROWS: 2}.get(state_before, 1)
    kept_steps: list[int] = []
    steps_run = 0
    rows_affected = 0
    failure_reason = None
    for step in action.steps:
        steps_run += 1
        current_rows = remaining_rows + len(kept_steps)
        if step.must_match and not current_rows:
            failure_reason = "not_held"
            break
        deleted_rows = 0 if step.op == Operation.INSERT else current_rows
        writes_row = step.op != Operation.DELETE and not (
            step.if_absent and current_rows > deleted_rows
        )
        if deleted_rows:
            remaining_rows, kept_steps = 0, []
        if writes_row:
            kept_steps.append(steps_run - 1)
        rows_affected += max(deleted_rows, writes_row)
        if deleted_rows > 1:
            failure_reason = "too_many_rows"
            break

    if failure_reason and (action.transaction or not rows_affected):
        return Effect(state_before, state_before, "rejected", failure_reason, steps_run)
    if remaining_rows + len(kept_steps) > 1:
        state_after = MULTIPLE_ROWS
    elif kept_steps:
        state_after = action.steps[kept_steps[0]].state or next(iter(target.states))
    else:
        state_after = state_before if remaining_rows else NO_ROWS
    clears = remaining_rows < initial_rows
    clears_many = clears and state_before == MULTIPLE_ROWS
    return Effect(
        state_before=state_before,
        state_after=state_after,
        status="partial" if failure_reason else "applied",
        reason=failure_reason,
        steps_run=steps_run,
        rows_affected=rows_affected - initial_rows if clears_many else rows_affected,
        clears=clears,
        clears_many=clears_many,
        kept_steps=tuple(kept_steps),
    )
