"""Tests for loading and validating mappings."""

import json

import pytest

from grantloom.plans.loader import bundled_mapping, load_mapping, mapping_from_dict
from grantloom.plans.rules import (
    Action,
    MappingError,
    Operation,
    Provisioning,
    Statement,
    Step,
)

LISTING = {"sql": "SELECT * FROM people", "map": {"id": "id", "display_name": "name"}}


def make_mapping(**user_type):
    return {"resource_types": {"user": {"name": "User", **user_type}}}


@pytest.mark.parametrize("suffix", [".json", ".yaml"])
def test_loading_from_file_matches_loading_from_dict(tmp_path, suffix):
    if suffix == ".yaml":
        pytest.importorskip("yaml")
    path = tmp_path / f"mapping{suffix}"
    path.write_text(json.dumps(make_mapping(listing=LISTING)))
    assert load_mapping(path) == mapping_from_dict(make_mapping(listing=LISTING))


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (make_mapping(), "listing"),
        (make_mapping(listing={**LISTING, "map": {"id": "id"}}), "display_name"),
        (
            make_mapping(
                listing={**LISTING, "map": {"id": "", "display_name": "name"}}
            ),
            "needs id",
        ),
        (
            make_mapping(listing={**LISTING, "uniqe": True}),
            r"user.listing has unknown keys: \['uniqe'\]",
        ),
        (make_mapping(listing={**LISTING, "unique": "yes"}), "must be of type bool"),
        (
            make_mapping(
                listing=LISTING, grants=[{"sql": "x", "map": [{"principal_id": "id"}]}]
            ),
            "principal_type",
        ),
        (
            make_mapping(
                listing=LISTING,
                entitlements={"sql": "x", "map": [{"key": "k", "display_name": "n"}]},
            ),
            "slug",
        ),
        ({**make_mapping(listing=LISTING), "app_name": "../up"}, "cannot name"),
        ({"resource_types": {}}, "resource_types"),
    ],
)
def test_invalid_mappings_raise_descriptive_errors(content, message):
    with pytest.raises(MappingError, match=message):
        mapping_from_dict(content)


def test_connection_settings_expand_environment_variables(monkeypatch):
    content = {
        **make_mapping(listing=LISTING),
        "connect": {"url": "jdbc:mysql://h/db", "password": "${SITE_SECRET}"},
    }
    with pytest.raises(MappingError, match="SITE_SECRET"):
        mapping_from_dict(content)
    # Dummy password for this test.
    monkeypatch.setenv("SITE_SECRET", "sesame")
    assert mapping_from_dict(content).connect.password == "sesame"


@pytest.mark.parametrize(
    ("action", "message"),
    [
        (
            Action(
                statements=(
                    Statement(sql="DELETE FROM t WHERE id = ?", bind=("whom",)),
                )
            ),
            "unknown variables",
        ),
        (Action(statements=(Statement(sql="GRANT r TO {whom}"),)), "unknown variables"),
        (Action(statements=(Statement(sql="GRANT r TO {WHO}"),)), "allow pattern"),
        (Action(steps=(Step(op=Operation.DELETE),)), "a table and a key"),
    ],
)
def test_rules_are_validated_on_construction(action, message):
    with pytest.raises(MappingError, match=message):
        Provisioning(vars={"who": "principal.ID"}, grant=action)


def test_rules_include_static_and_dynamic_entitlements():
    rules = {rule.name: rule.immutable for rule in bundled_mapping("catalog").rules()}
    assert rules == {
        "catalog/app/*": False,
        "catalog/group/member": False,
        "catalog/group/owner": True,
    }
