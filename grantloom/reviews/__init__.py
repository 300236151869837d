"""Access review reports: source data quality, entitlement assignments and peer group analysis."""
