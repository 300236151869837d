"""Apply mappings to source rows to produce DataFrames of resources, entitlements and grants."""
