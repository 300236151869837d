"""Map review weeks to resources, and overlapping access periods to grants on those resources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantloom.history.periods import ACCESS_KEY
from grantloom.mapping.grants import GrantRows, count_grant_sources
from grantloom.mapping.resources import map_resources
from grantloom.plans.spec import GrantMapping, Match, ResourceMapping, MatchScope

_WEEK_MAPPING = ResourceMapping(
    id="date_add(first, days) || '/' || target_system", display_name="target_system"
)
_WEEK_START_SQL = "date(substring_index(resource.ID, '/', 1))"
_WEEK_OVERLAP_MATCH = Match(
    resource=_WEEK_START_SQL,
    through=f"date_add({_WEEK_START_SQL}, 6)",
    overlaps=("first_day", "coalesce(last_day, DATE '9999-12-31')"),
    within=MatchScope(row="target_system", resource="resource.DisplayName"),
)
_GRANT_MAPPING = GrantMapping(
    principal_type="user", principal_id="principal_id", entitlement_key="entitlement_id"
)


def build_review_weeks(changes: DataFrame) -> DataFrame:
    """Build a ``<Monday's date>/<system>`` resource for each week from a system's first access change to its last."""
    by_system = changes.groupBy("target_system")
    date_ranges = by_system.agg(
        expr("trunc(min(date(ts)), 'week') AS first"), expr("max(date(ts)) AS last")
    )
    weeks = date_ranges.selectExpr(
        "*", "explode(sequence(0, datediff(last, first), 7)) AS days"
    )
    return map_resources(weeks, "week", _WEEK_MAPPING)


def get_weekly_grants(periods: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return grants active on any day of each week, keyed by entitlement ID. ``source_rows`` counts the periods."""
    date_ranges = periods.selectExpr(
        *ACCESS_KEY, "date(valid_from) AS first_day", "date(valid_to) AS last_day"
    )
    return count_grant_sources(
        GrantRows(date_ranges, [_GRANT_MAPPING], _WEEK_OVERLAP_MATCH), weeks
    ).drop("resource_type")
