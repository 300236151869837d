"""Tests for rule matching, variable binding and statement rendering."""

from grantloom.plans.loader import bundled_mapping
from grantloom.plans.rules import Action, Provisioning, Rule, Statement
from grantloom.provisioning import queries
from grantloom.provisioning.routing import prepare_requests, route
from grantloom.provisioning.statements import list_statements
from grantloom.storage.store import TableStore
from tests.support import column, make_df, make_request, rows


def rule(key, sql="SELECT 1", **options):
    provisioning = Provisioning(
        grant=Action(statements=(Statement(sql=sql),)), **options
    )
    return Rule(system="app", resource_type="team", key=key, provisioning=provisioning)


def grants(spark, *entitlements):
    return make_df(
        spark,
        "access_requests",
        [make_request(n, "grant", "7", e) for n, e in enumerate(entitlements)],
    )


def test_exact_key_takes_precedence_over_first_wildcard_rule(spark):
    routed_df = route(
        grants(spark, "team:a:lead", "team:a:other", "club:a:lead"),
        [rule(None), rule(None), rule("lead")],
    )
    assert column(routed_df, "(rule_no, reason)") == [
        (2, None),
        (0, None),
        (None, "no_rule"),
    ]


def test_all_requests_are_rejected_without_rules(spark):
    assert column(
        prepare_requests(grants(spark, "team:a:lead", "team"), []), "reason"
    ) == ["no_rule", "bad_id"]


def test_explicit_id_parts_allow_colon_in_resource_id(spark):
    id_parts = (
        "'team' AS resource_type",
        "'a:b' AS resource_id",
        "'lead' AS entitlement_key",
    )
    routed_df = route(
        grants(spark, "team:a:b:lead").selectExpr("*", *id_parts), [rule("lead")]
    )
    assert rows(routed_df, "resource_id", "reason") == [("a:b", None)]


def test_variables_preserve_types_and_are_case_insensitive(spark):
    variables = {
        "Who": "int(principal.ID) + 1",
        "what": "concat_ws('/', principal.Type, resource.Type, entitlement.ID)",
    }
    rules = [
        rule(
            "lead",
            "CALL promote({WHO}, '{{}}')",
            vars=variables,
            allow={"who": "[0-9]+"},
        )
    ]
    prepared_df = prepare_requests(grants(spark, "team:a:lead"), rules)
    assert column(prepared_df, "variables_0") == [(8, "user/team/lead")]
    assert rows(list_statements(prepared_df, rules)) == [
        (0, 1, "CALL promote(8, '{}')")
    ]


def test_unsafe_identifiers_produce_no_statements(spark):
    # These SQL injection payloads are synthetic test data.
    payloads = [
        ("A; DROP USER B", "role:R:admin"),
        ("A\n", "role:R:admin"),
        ("A", "role:DBA TO B --:assigned"),
    ]
    requests = [
        make_request(n, "grant", *payload, system="database")
        for n, payload in enumerate(payloads)
    ]
    rules = bundled_mapping("database").rules()
    prepared_df = prepare_requests(make_df(spark, "access_requests", requests), rules)
    assert column(prepared_df, "reason") == [
        "bad_value:grantee",
        "bad_value:grantee",
        "bad_value:role",
    ]
    assert list_statements(prepared_df, rules).isEmpty()


def test_every_database_request_has_statements_or_is_rejected(spark, tables, tmp_path):
    accepted_ids = set(
        column(queries.statement_table(spark, tables, str(tmp_path)), "request_id")
    )
    rejected_ids = column(
        TableStore(spark, tmp_path).read("refused").filter("reason IS NOT NULL"),
        "request_id",
    )
    input_ids = set(
        column(queries.read_system_requests(spark, tables, "database"), "request_id")
    )
    assert sorted([*accepted_ids, *rejected_ids]) == sorted(input_ids)
