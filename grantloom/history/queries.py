"""Reports on the request log. Jobs that persist results write to ``output``, or to a new scratch folder by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, unix_date, zeroifnull

from grantloom.history.estimates import (
    estimate_active_principals,
    estimate_delay_percentiles,
)
from grantloom.history.grant_store import ROLE_GRANTS, merge_requests, init_grant_store
from grantloom.history.periods import (
    get_access_changes,
    build_access_periods,
    compute_daily_growth,
    find_duty_overlaps,
)
from grantloom.history.review_weeks import get_weekly_grants, build_review_weeks
from grantloom.sources.tables import read_table
from grantloom.storage.scratch import materialize, new_scratch_path
from grantloom.storage.store import TableStore, save_table


def _read_database_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_requests").filter(
        "target_system = 'database'"
    )


def grant_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the access periods for each principal and entitlement, and save them as the ``periods`` table.

    A grant opens a period unless one is already open, and a revoke closes it. The table supports point-in-time queries.
    """
    periods = build_access_periods(
        get_access_changes(read_table(spark, folder, "access_requests"))
    )
    return save_table(periods, output or new_scratch_path(spark, "history"), "periods")


def daily_access_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Measure access creep with daily counts of opened, closed and still-open periods per system."""
    return compute_daily_growth(
        get_access_changes(read_table(spark, folder, "access_requests"))
    )


def grants_by_review_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each system's weekly review scope: all requested access that was active at any point in the week.

    Reviewing only the week's last sync would miss access that was granted and revoked before it.
    """
    changes = materialize(
        get_access_changes(read_table(spark, folder, "access_requests"))
    )
    return get_weekly_grants(build_access_periods(changes), build_review_weeks(changes))


def overlapping_duty_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical intervals in which database requests let a principal both submit and approve for a team.

    A sync captures only the current state, so it misses separation-of-duties conflicts that have since ended.
    ``overlap_to`` is null for ongoing conflicts.
    """
    return find_duty_overlaps(
        get_access_changes(_read_database_requests(spark, folder))
    )


def grant_store_merge(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the request log into the synced role grants in ``batches`` equal-width arrival date ranges.

    The result reflects the latest request by event time for each role and principal, regardless of arrival order.
    """
    output = output or new_scratch_path(spark, "grants")
    init_grant_store(read_table(spark, folder, "dba_role_privs"), output)
    requests = _read_database_requests(spark, folder).withColumn(
        "day", unix_date(to_date("received_at"))
    )
    first_day, last_day = requests.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    for batch_no in range(1, batches + 1):
        batch = requests.filter(
            f"width_bucket(day, {first_day}, {last_day + 1}, {batches}) = {batch_no}"
        )
        merge_requests(batch, output)
    return TableStore(spark, output).read(ROLE_GRANTS)


def approx_active_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct principals with requests per system, daily and over the trailing 30 days."""
    return estimate_active_principals(read_table(spark, folder, "access_requests"))


def approx_request_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate request arrival delay percentiles per system, for use in setting SLAs."""
    return estimate_delay_percentiles(read_table(spark, folder, "access_requests"))
