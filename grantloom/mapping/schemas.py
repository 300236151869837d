"""Schemas of the tables that a mapping produces."""

RESOURCE_TYPES_SCHEMA = """
    resource_type string, display_name string, description string, traits array<string>,
    skip_entitlements_and_grants boolean, app_description string"""

# Trait-specific columns; null when the resource's trait does not populate them.
TRAIT_COLUMNS = {
    "emails": "array<struct<address string, is_primary boolean>>",
    "status": "string",
    "status_details": "string",
    "account_type": "string",
    "login": "string",
    "login_aliases": "array<string>",
    "help_url": "string",
    "profile": "map<string,string>",
}

RESOURCES_SCHEMA = (
    "resource_type string, resource_id string, display_name string, description string, trait string, "
    + (", ".join(f"{name} {data_type}" for name, data_type in TRAIT_COLUMNS.items()))
)

ENTITLEMENTS_SCHEMA = """
    entitlement_id string, resource_type string, resource_id string, entitlement_key string, display_name string,
    description string, slug string, purpose string, grantable_to array<string>, immutable boolean"""

GRANTS_SCHEMA = """
    grant_id string, entitlement_id string, resource_type string, resource_id string, entitlement_key string,
    principal_type string, principal_id string"""

QUARANTINE_SCHEMA = (
    "resource_type string, key_name string, row_key string, reason string"
)
