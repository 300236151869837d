"""Parameterized, sorted and paginated queries over the identity tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from grantloom.operators.frames import union_all
from grantloom.operators.joins import lookup_join
from grantloom.operators.ordered import with_row_numbers
from grantloom.sources.page_index import PageIndex
from grantloom.sources.paging import PaginationStrategy, paginate, fetch_page, page_size
from grantloom.sources.sql import SqlIdentifier
from grantloom.sources.tables import folder_source, read_table
from grantloom.storage.scratch import new_scratch_path

HOLDINGS_TEMPLATE = """
    SELECT IDENTIFIER(:Held) AS held_name, count(*) AS row_count, count(DISTINCT grantee) AS grantees
    FROM IDENTIFIER(:Holdings) WHERE admin_option = :Admin GROUP BY held_name
"""


def scan_parameterized(spark: SparkSession, folder: str) -> DataFrame:
    """Count grants by running one SQL template with different tables, columns and admin options.

    The third admin option is a SQL injection string. It is bound as a parameter, so it is matched literally.
    """
    source = folder_source(spark, folder, "dba_role_privs", "dba_sys_privs")
    parameter_sets = (
        {
            "holdings": SqlIdentifier("dba_role_privs"),
            "held": SqlIdentifier("granted_role"),
            "admin": "YES",
        },
        {
            "holdings": SqlIdentifier("dba_sys_privs"),
            "held": SqlIdentifier("privilege"),
            "admin": "NO",
        },
        {
            "holdings": SqlIdentifier("dba_role_privs"),
            "held": SqlIdentifier("granted_role"),
            "admin": "YES' OR '1'='1",
        },
    )
    return union_all(
        source.query(HOLDINGS_TEMPLATE, parameters).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, parameters in enumerate(parameter_sets, 1)
    )


def source_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the privileges of accounts in ``dba_users``, with global row numbers.

    Rows are numbered by account, privilege and admin option so that two exports can be compared line by line.
    """
    sort_cols = ["username", "privilege", "admin_option"]
    privileges_df = read_table(spark, folder, "dba_sys_privs").withColumnRenamed(
        "grantee", "username"
    )
    # Add a unique tiebreaker so that duplicate rows can be split across range partitions.
    with_row_id_df = privileges_df.withColumn(
        "place_in_source", monotonically_increasing_id()
    )
    account_privileges_df = lookup_join(
        with_row_id_df, read_table(spark, folder, "dba_users"), "username", "left_semi"
    )
    ranked_df, _ = with_row_numbers(
        account_privileges_df, [*sort_cols, "place_in_source"]
    )
    return ranked_df.select("row_no", *sort_cols)


def page_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate all CMS users by offset, using the default page size.

    Each row includes the current and next page tokens, for clients that fetch one page at a time.
    """
    users_df = read_table(spark, folder, "wp_users").selectExpr(
        "id AS user_id", "user_login AS username"
    )
    return paginate(users_df, "user_id", PaginationStrategy.OFFSET)


def page_seek(
    spark: SparkSession, folder: str, output: str | None = None, jumps: int = 4
) -> DataFrame:
    """Build a page index of CMS user metadata in ``output``, then fetch evenly spaced offset pages from first to last.

    This supports random access, such as from a scroll bar: keys are sorted once and each page reads only its key range.
    """
    usermeta_df = read_table(spark, folder, "wp_usermeta").select(
        "umeta_id", "user_id", "meta_key"
    )
    index = PageIndex.build(
        usermeta_df, "umeta_id", output or new_scratch_path(spark, "page-index")
    )
    last_page = max(0, index.rows - 1) // page_size(0)
    tokens = dict.fromkeys(
        str(last_page * i // jumps * page_size(0)) for i in range(jumps + 1)
    )
    return union_all(
        fetch_page(
            usermeta_df, "umeta_id", PaginationStrategy.OFFSET, 0, token, index
        ).withColumn("page_token", lit(token))
        for token in tokens
    )


def page_keyset(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Paginate all active application users by cursor.

    Each token is the last ID of the previous page, so it stays valid when earlier users are inserted or deleted.
    """
    users_df = (
        read_table(spark, folder, "app_users")
        .filter("status = 'active'")
        .select("id", "username")
    )
    return paginate(users_df, "id", PaginationStrategy.CURSOR, size)


def page_bounds(
    spark: SparkSession,
    folder: str,
    sizes: tuple[int, ...] = (-1, 0, 10, 1000, 1001),
    cursor: str = "M",
) -> DataFrame:
    """Return the page of database accounts after ``cursor`` for each requested size, with the effective page size.

    A size of 0 selects the default. Other sizes are clamped to the allowed range.
    """
    accounts_df = read_table(spark, folder, "dba_users").select("username")
    return union_all(
        fetch_page(
            accounts_df, "username", PaginationStrategy.CURSOR, size, cursor
        ).selectExpr(
            f"{size} AS requested_size",
            f"{page_size(size)} AS page_size",
            "row_no",
            "username",
            "next_token",
        )
        for size in sizes
    )
