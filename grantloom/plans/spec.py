"""Mappings from a system's rows to resources, entitlements and grants.

Unless documented as plain text, a field is a Spark SQL expression over the query's columns, so string literals need
quotes. Entitlement and grant expressions can also use ``resource.ID``, ``resource.Type`` and ``resource.DisplayName``.
"""

import re
from dataclasses import dataclass, field
from typing import Any

from grantloom.plans.rules import MappingError, Provisioning, Rule, Target
from grantloom.sources.dbapi import SqlTarget
from grantloom.sources.jdbc import Database

# Resource traits, in order of precedence.
TRAITS = ("user", "group", "role", "app")
# Match fields that define string predicates.
TEXT_TESTS = ("contains", "starts_with", "ends_with", "like")


def _require_fields(section: object, description: str, *fields: str) -> None:
    if missing := [name for name in fields if not getattr(section, name)]:
        raise MappingError(f"{description} needs {' and '.join(missing)}")


@dataclass(frozen=True, kw_only=True)
class Trait:
    """Marks a resource as a group or a role. ``profile`` maps literal keys to expressions."""

    profile: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True, kw_only=True)
class AppTrait(Trait):
    """Marks a resource as an application."""

    help_url: str | None = None


@dataclass(frozen=True, kw_only=True)
class UserTrait(Trait):
    """Marks a resource as a user. The first entry in ``emails`` is the primary address.

    ``status_details`` is ignored without ``status``, and ``login_aliases`` is ignored without ``login``.
    """

    emails: tuple[str, ...] = ()
    status: str | None = None
    status_details: str | None = None
    account_type: str | None = None
    login: str | None = None
    login_aliases: tuple[str, ...] = ()


@dataclass(frozen=True, kw_only=True)
class ResourceMapping:
    """Maps a row to a resource. The resource type lists all configured traits, but a resource gets only the first."""

    id: str
    display_name: str
    description: str | None = None
    user: UserTrait | None = None
    group: Trait | None = None
    role: Trait | None = None
    app: AppTrait | None = None

    def __post_init__(self):
        _require_fields(self, "a resource mapping", "id", "display_name")

    def traits(self) -> dict[str, Trait]:
        """Return the configured traits, in order of precedence."""
        return {
            name: getattr(self, name)
            for name in TRAITS
            if getattr(self, name) is not None
        }


@dataclass(frozen=True, kw_only=True)
class StaticEntitlement:
    """An entitlement defined on every resource of a type. ``key``, ``slug`` and ``purpose`` are plain text."""

    key: str
    display_name: str
    description: str | None = None
    slug: str | None = None
    purpose: str | None = None
    grantable_to: tuple[str, ...] = ()
    immutable: bool = False
    provisioning: Provisioning | None = None

    def __post_init__(self):
        _require_fields(self, "a static entitlement", "key", "display_name")


@dataclass(frozen=True, kw_only=True)
class DynamicEntitlement(StaticEntitlement):
    """An entitlement derived from a query row. Here ``key``, ``slug`` and ``purpose`` are expressions."""

    skip_if: str | None = None

    def __post_init__(self):
        _require_fields(self, "a dynamic entitlement", "key", "display_name", "slug")


@dataclass(frozen=True, kw_only=True)
class GrantMapping:
    """Maps a query row to a grant on a resource. ``principal_type`` is plain text."""

    principal_type: str
    principal_id: str
    entitlement_key: str
    skip_if: str | None = None

    def __post_init__(self):
        _require_fields(
            self, "a grant mapping", "principal_type", "principal_id", "entitlement_key"
        )


@dataclass(frozen=True, kw_only=True)
class MatchScope:
    """Restricts a predicate to rows and resources that share a join key, such as a tenant, compared as strings."""

    row: str
    resource: str

    def __post_init__(self):
        _require_fields(self, "within", "row", "resource")


@dataclass(frozen=True, kw_only=True)
class Match:
    """The join condition between query rows and resources. Nulls never match.

    The default is an equi-join on ``row`` and ``resource``, compared as strings. Either may be an array, in which case
    any element can match. A match may instead have one predicate, whose operands are expressions over the row:

    - ``between``: ``resource`` lies between two inclusive bounds. A string is cast to the bounds' type.
    - ``at_least`` or ``above``, and ``at_most`` or ``below``: likewise, with one or two bounds that may be exclusive.
    - ``overlaps``: the range from ``resource`` to ``through`` intersects the range between two bounds.
    - ``contains``, ``starts_with`` and ``ends_with``: the operand is a literal substring, prefix or suffix of ``resource``.
    - ``like``: ``resource`` fully matches the pattern, where ``%`` matches any string and ``_`` any single character.

    Setting ``row`` reverses a predicate: it is applied to ``row``, and its operands are expressions over the resource.
    Any predicate may be scoped with ``within``.
    """

    row: str | None = None
    resource: str = "resource.ID"
    between: tuple[str, ...] = ()
    at_least: str | None = None
    above: str | None = None
    at_most: str | None = None
    below: str | None = None
    overlaps: tuple[str, ...] = ()
    through: str | None = None
    contains: str | None = None
    starts_with: str | None = None
    ends_with: str | None = None
    like: str | None = None
    within: MatchScope | None = None

    def __post_init__(self):
        lower_bounds = self._given("at_least", "above")
        upper_bounds = self._given("at_most", "below")
        num_predicates = len(self._given("between", "overlaps", *TEXT_TESTS)) + bool(
            lower_bounds or upper_bounds
        )
        if num_predicates > 1 or len(lower_bounds) > 1 or len(upper_bounds) > 1:
            raise MappingError(
                "a match takes one test, and a range one bound on each side"
            )
        if not num_predicates and (self.within or not self.row):
            raise MappingError("a match needs a test, or a row and no within")
        if len(self.between or self.overlaps) not in (0, 2):
            raise MappingError("between and overlaps need a low and a high bound")
        if bool(self.overlaps) != bool(self.through):
            raise MappingError("overlaps and through go together")
        if num_predicates and self.row and self.resource != Match.resource:
            raise MappingError("a test applies to either row or resource")

    def text_test(self) -> str | None:
        """Return the name of the configured string predicate from ``TEXT_TESTS``, if any."""
        return next(iter(self._given(*TEXT_TESTS)), None)

    def bounds(self) -> tuple[str | None, ...]:
        """Return the lower and upper bounds, with ``None`` for an unset bound."""
        return (
            self.between
            or self.overlaps
            or (self.at_least or self.above, self.at_most or self.below)
        )

    def _given(self, *names: str) -> list[str]:
        return [name for name in names if getattr(self, name)]


@dataclass(frozen=True, kw_only=True)
class Quarantine:
    """Quarantines rows with a non-null ``reason``, reporting each by its ``row_key``."""

    row_key: str
    reason: str


@dataclass(frozen=True, kw_only=True)
class Query:
    """A SQL query to run on the source, plus ``columns`` that Spark derives from its result.

    ``split_on`` lists the partition columns for parallel database reads. ``:name`` references a mapping parameter.
    ``key`` lists the columns that identify a row during a re-sync, if they differ from ``split_on``.
    """

    sql: str
    split_on: str | None = None
    key: str | None = None
    columns: dict[str, str] = field(default_factory=dict)
    quarantine: Quarantine | None = None

    def __post_init__(self):
        _require_fields(self, "a query", "sql")


@dataclass(frozen=True, kw_only=True)
class Listing(Query):
    """The query that lists a type's resources.

    Rows are deduplicated by ID, keeping the one with the lowest ``prefer`` value. Declaring the IDs ``unique`` avoids
    the shuffle that deduplication requires.
    """

    map: ResourceMapping
    skip_if: str | None = None
    prefer: str | None = None
    unique: bool = False

    def __post_init__(self):
        _require_fields(self, "a listing", "sql", "map")


@dataclass(frozen=True, kw_only=True)
class EntitlementQuery(Query):
    """A query whose rows map to entitlements. Without ``match``, each row is evaluated against every resource."""

    map: tuple[DynamicEntitlement, ...]
    match: Match | None = None


@dataclass(frozen=True, kw_only=True)
class GrantQuery(Query):
    """A query whose rows map to grants. Without ``match``, each row is evaluated against every resource."""

    map: tuple[GrantMapping, ...]
    match: Match | None = None


@dataclass(frozen=True, kw_only=True)
class ResourceType:
    """The mapping for one resource type.

    Setting ``static_entitlements``, even to an empty list, disables ``entitlements``. ``checks`` are data quality
    queries, run only to report the rows that they quarantine.
    """

    name: str
    listing: Listing
    description: str = ""
    static_entitlements: tuple[StaticEntitlement, ...] | None = None
    entitlements: EntitlementQuery | None = None
    grants: tuple[GrantQuery, ...] = ()
    checks: tuple[Query, ...] = ()
    skip_entitlements_and_grants: bool = False

    def __post_init__(self):
        _require_fields(self, "a resource type", "name", "listing")

    def entitlement_query(self) -> EntitlementQuery | None:
        """Return the entitlement query, unless it is disabled."""
        return (
            None
            if self.skip_entitlements_and_grants or self.static_entitlements is not None
            else self.entitlements
        )

    def grant_queries(self) -> tuple[GrantQuery, ...]:
        """Return the grant queries, unless they are disabled."""
        return () if self.skip_entitlements_and_grants else self.grants

    def queries(self) -> list[Query]:
        """Return all queries that run when syncing this type."""
        return list(
            filter(
                None,
                (
                    self.listing,
                    self.entitlement_query(),
                    *self.grant_queries(),
                    *self.checks,
                ),
            )
        )


@dataclass(frozen=True, kw_only=True)
class App:
    """The complete mapping for one system. Requests reference it by ``app_name``.

    If the system is a database, ``connect`` configures reads and ``write_back`` configures writes. If it is a set of
    Spark tables, ``targets`` describes the ones that rules write to. ``parameters`` holds default values for the
    queries' named parameters.
    """

    app_name: str = "sql"
    app_description: str = "Access data read from a SQL source"
    connect: Database | None = None
    write_back: SqlTarget | None = None
    parameters: dict[str, Any] = field(default_factory=dict)
    resource_types: dict[str, ResourceType]
    targets: dict[str, Target] = field(default_factory=dict)

    def __post_init__(self):
        _require_fields(self, "a mapping", "resource_types")
        for name in (self.app_name, *self.resource_types):
            if not re.fullmatch(r"[^\W_][\w .-]*", name):
                raise MappingError(
                    f"{name!r} cannot name an app or a type: it becomes part of IDs and folder names"
                )

    def rules(self) -> list[Rule]:
        """Return the provisioning rules declared by the entitlements. A dynamic entitlement's rule matches any key."""
        rules = []
        for type_id, spec in self.resource_types.items():
            declared = [
                (entitlement.key, entitlement)
                for entitlement in spec.static_entitlements or ()
            ]
            declared += [
                (None, entitlement)
                for entitlement in (spec.entitlements.map if spec.entitlements else ())
            ]
            rules += [
                Rule(
                    system=self.app_name,
                    resource_type=type_id,
                    key=key,
                    immutable=entitlement.immutable,
                    provisioning=entitlement.provisioning,
                )
                for key, entitlement in declared
                if entitlement.provisioning
            ]
        return rules
