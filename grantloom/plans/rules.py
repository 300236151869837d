"""Provisioning rules: how granting or revoking an entitlement modifies the system that owns it."""

import string
from dataclasses import dataclass, field, replace
from enum import StrEnum

ACTIONS = ("grant", "revoke")


class MappingError(ValueError):
    """Raised when a mapping or rule is incomplete or inconsistent."""


class Operation(StrEnum):
    """The operation a step performs on the rows matching a request's key."""

    INSERT = "insert"
    DELETE = "delete"
    REPLACE = "replace"
    UPDATE = "update"


@dataclass(frozen=True, kw_only=True)
class Step:
    """A single write operation on a Spark table.

    ``values`` maps each column of a written row to a variable, and ``state`` names which of the target's states that
    row is in. An insert with ``if_absent`` is a no-op if a row matches the key. A step with ``must_match`` fails its
    request if none does. An update sets ``values`` in the matching rows and leaves their other columns unchanged.

    A step may override its rule's ``table`` and ``key``. ``where_null`` lists additional columns that must be null for
    a row to match.
    """

    op: Operation
    table: str | None = None
    key: dict[str, str] = field(default_factory=dict)
    where_null: tuple[str, ...] = ()
    values: dict[str, str] = field(default_factory=dict)
    state: str | None = None
    if_absent: bool = False
    must_match: bool = False

    def __post_init__(self):
        if conflicts := self.key.keys() & {
            *self.where_null,
            *(() if self.op == Operation.UPDATE else self.values),
        }:
            raise MappingError(
                f"a step's key columns take neither a value nor where_null: {sorted(conflicts)}"
            )


@dataclass(frozen=True, kw_only=True)
class Statement:
    """A SQL statement to run against the source database.

    The variables in ``bind`` are bound to its ``?`` placeholders in order, using the client library's parameter style.
    A variable in braces is interpolated into the SQL text, as GRANT and REVOKE require, and must therefore have a
    pattern in the rule's ``allow``.
    """

    sql: str
    bind: tuple[str, ...] = ()

    def pieces(self) -> list[tuple[str, str | None]]:
        """Split the SQL into pairs of literal text and the variable, if any, that follows it."""
        return [
            (literal, name)
            for literal, name, _, _ in string.Formatter().parse(self.sql)
        ]


@dataclass(frozen=True, kw_only=True)
class Action:
    """A grant or revoke, defined as database ``statements``, Spark table ``steps``, or both.

    These run in order. If one affects multiple rows, the request fails and is rolled back. Without a ``transaction``,
    all changes up to and including the failing one are kept.
    """

    statements: tuple[Statement, ...] = ()
    steps: tuple[Step, ...] = ()
    transaction: bool = True


@dataclass(frozen=True, kw_only=True)
class Provisioning:
    """Defines how an entitlement is granted and revoked.

    ``vars`` are SQL expressions over ``principal.ID``, ``principal.Type``, ``resource.ID``, ``resource.Type`` and
    ``entitlement.ID``; their names are case-insensitive. ``allow`` holds patterns that variables must match in full.
    ``key`` maps the columns identifying the affected row of ``table`` to variables, and is the default for steps
    without their own key. Requests that can affect the same row are applied in order, and all others independently.
    """

    vars: dict[str, str] = field(default_factory=dict)
    allow: dict[str, str] = field(default_factory=dict)
    table: str | None = None
    key: dict[str, str] = field(default_factory=dict)
    grant: Action | None = None
    revoke: Action | None = None

    def __post_init__(self):
        statements = [
            statement
            for action in self.actions().values()
            for statement in action.statements
        ]
        steps = [step for action in self.actions().values() for step in action.steps]
        interpolated_vars = {
            name.lower()
            for s in statements
            for _, name in s.pieces()
            if name is not None
        }
        referenced_vars = {
            *interpolated_vars,
            *self.allow,
            *self.key.values(),
            *(name for statement in statements for name in statement.bind),
            *(
                name
                for step in steps
                for name in (*step.values.values(), *step.key.values())
            ),
        }
        if unknown_vars := {name.lower() for name in referenced_vars} - {
            name.lower() for name in self.vars
        }:
            raise MappingError(f"unknown variables: {sorted(unknown_vars)}")
        if unvalidated_vars := interpolated_vars - {
            name.lower() for name in self.allow
        }:
            raise MappingError(
                f"variables placed in statement text need an allow pattern: {sorted(unvalidated_vars)}"
            )
        if not all(step.table and step.key for step in map(self.placed, steps)):
            raise MappingError("steps need a table and a key")

    def placed(self, step: Step) -> Step:
        """Return ``step`` with its table and key resolved, defaulting to the rule's."""
        return replace(step, table=step.table or self.table, key=step.key or self.key)

    def key_variables(self) -> list[str]:
        """Return the variables used in the key of the rule or any of its steps. All must be non-null."""
        keys = [
            self.key,
            *(step.key for action in self.actions().values() for step in action.steps),
        ]
        return list(dict.fromkeys(name for key in keys for name in key.values()))

    def actions(self) -> dict[str, Action]:
        """Return the actions that have statements or steps, keyed by name."""
        declared = zip(ACTIONS, (self.grant, self.revoke), strict=True)
        return {
            name: action
            for name, action in declared
            if action and (action.statements or action.steps)
        }


@dataclass(frozen=True, kw_only=True)
class Rule:
    """Provisioning for one entitlement key of a resource type; without ``key``, the fallback for keys with no rule."""

    system: str
    resource_type: str
    key: str | None = None
    immutable: bool = False
    provisioning: Provisioning

    @property
    def name(self) -> str:
        """The rule's name as ``system/type/key``, with ``*`` as the wildcard key."""
        return f"{self.system}/{self.resource_type}/{'*' if self.key is None else self.key}"


@dataclass(frozen=True, kw_only=True)
class Target:
    """Configuration for a Spark table that rules write to.

    ``states`` maps each row state to the SQL predicate that identifies it, lowest precedence first; outcomes report
    these states. With ``merge_repeats``, rows sharing a key count as one row in their highest-precedence state.
    Inserted rows are assigned unused numeric IDs in the ``generated_id`` column.
    """

    states: dict[str, str] = field(default_factory=lambda: {"held": "true"})
    merge_repeats: bool = False
    generated_id: str | None = None
