"""Tests for mapping source rows to resources, entitlements and grants."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from grantloom.mapping import queries, schemas
from grantloom.mapping.connector import Connector
from grantloom.mapping.entitlements import expand_templates, map_entitlements
from grantloom.mapping.grants import union_grants, map_grants
from grantloom.mapping.resources import list_resources, map_resources
from grantloom.plans import spec
from grantloom.sources.sql import TableSource
from tests.support import make_df, physical_plan, rows

BASE_RESOURCE_MAPPING = spec.ResourceMapping(id="id", display_name="name")
MEMBER_GRANT_MAPPING = spec.GrantMapping(
    principal_type="user", principal_id="who", entitlement_key="'member'"
)


@pytest.fixture
def teams(spark):
    return map_resources(
        make_df(spark, "id string, name string", [("a", "A"), ("a/b", "B"), ("", "")]),
        "team",
        BASE_RESOURCE_MAPPING,
    )


@pytest.fixture
def members(spark):
    data = [
        (1, "a", "t"),
        (1, "a", "t"),
        (2, "a/b", "0"),
        (3, None, "t"),
        (4, "gone", "t"),
        (5, "a", None),
    ]
    return make_df(spark, "who int, team string, lead string", data)


def map_person(spark, **traits):
    person_df = make_df(
        spark,
        "id int, name string, mail string, blank string",
        [(7, "Ann", "ann@example.test")],
    )
    return (
        map_resources(person_df, "user", replace(BASE_RESOURCE_MAPPING, **traits))
        .first()
        .asDict(recursive=True)
    )


def test_only_the_first_trait_is_mapped(spark):
    role = spec.Trait(profile={"n": "id", "b": "blank"})
    resource = map_person(spark, app=spec.AppTrait(help_url="mail"), role=role)
    assert (resource["trait"], resource["profile"], resource["help_url"]) == (
        "role",
        {"n": "7", "b": ""},
        None,
    )


def test_no_primary_email_when_first_email_is_unset(spark):
    resource = map_person(spark, user=spec.UserTrait(emails=("", "blank", "mail")))
    assert resource["emails"] == [{"address": "ann@example.test", "is_primary": False}]


def test_status_details_require_status_and_aliases_require_login(spark):
    resource = map_person(
        spark, user=spec.UserTrait(status_details="name", login_aliases=("name",))
    )
    assert [
        resource[name]
        for name in ("status", "status_details", "login", "login_aliases", "profile")
    ] == [None] * 5
    assert (resource["account_type"], resource["description"]) == ("human", "")


def test_listing_deduplication_is_independent_of_input_order(spark):
    data = [(1, "x", 2), (1, "y", 1), (1, "z", 1), (2, "skipped", 0)]
    listing = spec.Listing(
        sql="unused", map=BASE_RESOURCE_MAPPING, prefer="age", skip_if="age = 0"
    )
    results = [
        rows(
            list_resources(
                make_df(spark, "id int, name string, age int", input_rows),
                "user",
                listing,
            ),
            "display_name",
        )
        for input_rows in (data, data[::-1])
    ]
    assert results[0] == results[1] and results[0] in ([("y",)], [("z",)])


def test_templates_default_the_slug_and_drop_unknown_types(teams):
    template = spec.StaticEntitlement(
        key="use",
        display_name="to_lower(resource.DisplayName)",
        purpose="access",
        grantable_to=("bot", "user", "user"),
    )
    entitlements = expand_templates(
        teams.filter("resource_id = 'a'"), [template], {"user"}
    )
    assert rows(entitlements) == [
        (
            "team:a:use",
            "team",
            "a",
            "use",
            "a",
            "",
            "use",
            "unspecified",
            ["user", "user"],
            False,
        )
    ]


def test_skipped_rows_do_not_raise_expression_errors(teams, members):
    numeric_key = spec.DynamicEntitlement(
        key="int(lead)",
        display_name="php_array(array(string(int(lead))))",
        slug="'n'",
        skip_if="lead <> '0'",
    )
    constant_key = spec.DynamicEntitlement(
        key="'any'", display_name="who", slug="'a'", skip_if="who > 1"
    )
    entitlements = map_entitlements(
        members, teams, [numeric_key, constant_key], (), spec.Match(row="team")
    )
    assert rows(entitlements, "entitlement_id") == [
        ("team:a/b:0",),
        ("team:a:any",),
        ("team:a:any",),
    ]


def test_unmatched_rows_do_not_raise_expression_errors(spark, teams):
    source_df = make_df(
        spark, "who string, team string", [("07", "a"), ("not a number", "gone")]
    )
    grants = map_grants(
        source_df,
        teams,
        [replace(MEMBER_GRANT_MAPPING, principal_id="int(who)")],
        spec.Match(row="team"),
    )
    assert rows(grants, "principal_id") == [("7",)]


@pytest.mark.parametrize(
    ("match", "skip_if", "expected"),
    [
        (spec.Match(row="team"), None, "1a 1a 2a/b 5a"),
        (spec.Match(row="team"), "lead", "2a/b"),
        (None, "team <> resource.ID", "1a 1a 2a/b 5a"),
        (None, "who <> 2", "2 2a 2a/b"),
        (None, "who <> 5 OR NOT startswith(resource.ID, team)", "5a 5a/b"),
        (
            spec.Match(row="team", resource="path_prefixes(resource.ID)"),
            "who = 1",
            "2a/b 5a 5a/b",
        ),
        (spec.Match(row="array(team, 'a', 'a')"), "who NOT IN (2, 3)", "2a 2a/b 3a"),
        (
            spec.Match(
                row="path_prefixes(team)", resource="path_prefixes(resource.ID)"
            ),
            "who <> 2",
            "2a 2a/b",
        ),
    ],
)
def test_rows_are_matched_to_resources(teams, members, match, skip_if, expected):
    grants = map_grants(
        members, teams, [replace(MEMBER_GRANT_MAPPING, skip_if=skip_if)], match
    )
    assert [
        "".join(pair) for pair in rows(grants, "principal_id", "resource_id")
    ] == expected.split()


@pytest.mark.parametrize(
    "skip_if", [None, "who = 1", "team IS DISTINCT FROM resource.ID OR lead <> 't'"]
)
def test_plan_has_no_nested_loop_join(teams, members, skip_if):
    plan = physical_plan(
        map_grants(members, teams, [replace(MEMBER_GRANT_MAPPING, skip_if=skip_if)])
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_bundled_mappings_populate_traits_and_templates(spark, tables):
    def summarize_graph(name):
        graph = Connector.bundled(spark, tables, name).graph()
        resources = graph.resources.selectExpr(
            "resource_type", "trait", "login IS NOT NULL", "map_keys(profile)"
        )
        entitlements = graph.entitlements.selectExpr(
            "entitlement_key", "slug", "description <> ''", "grantable_to"
        )
        return rows(resources.distinct()), rows(entitlements.distinct())

    assert summarize_graph("app") == (
        [("user", "user", False, ["department", "joined_date", "full_name"])],
        [("access", "access", True, ["user"])],
    )
    assert summarize_graph("database") == (
        [
            ("privilege", None, False, None),
            ("role", "role", False, ["role_name"]),
            ("user", "user", True, ["username", "user_id", "created_at", "last_login"]),
        ],
        [("admin", "admin", True, ["user"]), ("assigned", "assigned", True, ["user"])],
    )


def test_all_mappings_of_a_query_share_one_scan(spark, tables):
    connector = Connector.bundled(spark, tables, "database")
    assert (
        physical_plan(connector.grants("role", connector.resources("role"))).count(
            "FileScan parquet [grantee"
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = physical_plan(
        Connector.bundled(spark, tables, "app").resources("user").select("resource_id")
    )
    assert (
        "EqualTo(status,active)" in plan
        and "ReadSchema: struct<id:bigint,status:string>" in plan
    )


def test_results_match_documented_schemas_even_when_empty(teams, members):
    template = spec.StaticEntitlement(key="use", display_name="'Use'")
    results = {
        schemas.RESOURCES_SCHEMA: [teams],
        schemas.ENTITLEMENTS_SCHEMA: [
            expand_templates(teams, [template], ()),
            expand_templates(teams, [], ()),
        ],
        schemas.GRANTS_SCHEMA: [
            map_grants(members, teams, [MEMBER_GRANT_MAPPING], spec.Match(row="team")),
            union_grants(teams, []),
        ],
    }
    for schema, dfs in results.items():
        assert {df.schema.simpleString() for df in dfs} == {
            StructType.fromDDL(schema).simpleString()
        }
    assert union_grants(teams, []).isEmpty()


@pytest.mark.parametrize(
    ("change", "counts"),
    [
        ({}, (2, 3)),
        ({"static_entitlements": ()}, (0, 3)),
        ({"skip_entitlements_and_grants": True}, (0, 0)),
    ],
)
def test_entitlements_and_grants_can_be_disabled(spark, teams, members, change, counts):
    query = {"sql": "SELECT * FROM members", "match": spec.Match(row="team")}
    entitlement = spec.DynamicEntitlement(key="1", display_name="who", slug="1")
    resource_type = spec.ResourceType(
        name="Team",
        listing=spec.Listing(sql="unused", map=BASE_RESOURCE_MAPPING),
        entitlements=spec.EntitlementQuery(**query, map=(entitlement,)),
        grants=(spec.GrantQuery(**query, map=(MEMBER_GRANT_MAPPING,)),),
    )
    app = spec.App(resource_types={"team": replace(resource_type, **change)})
    connector = Connector(app, TableSource(spark, {"members": members}))
    assert (
        connector.entitlements("team", teams).count(),
        connector.grants("team", teams).count(),
    ) == counts


def test_unknown_columns_raise_analysis_exception(spark, tables):
    with pytest.raises(AnalysisException):
        queries.derive_columns(spark, tables, {"pay": "salary * 12"})
    with pytest.raises(AnalysisException):
        queries.scan_query_groups(
            spark, tables, "SELECT DISTINCT department_id FROM employees"
        )
