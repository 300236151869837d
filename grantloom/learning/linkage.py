"""Probabilistic record linkage between accounts and employees (Fellegi and Sunter, 1969).

Both inputs have ``first_name``, ``last_name``, ``login``, ``email`` and ``since`` (the creation or hire time).
Accounts are keyed by ``account_key`` and may also have a ``login_alias`` and an ``alt_email``.
Employees are keyed by ``employee_id``.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    regexp_substr,
    struct,
    to_date,
    when,
)

from grantloom.functions.identifiers import normalize_contact
from grantloom.operators.edits import join_on_single_edit
from grantloom.operators.frames import typed_literal, union_all
from grantloom.operators.joins import lookup_join
from grantloom.session import run_concurrently
from grantloom.storage.scratch import materialize
from grantloom.storage.store import TableStore

# Agreement levels for one field of a record pair. A field missing on either side has zero match weight.
DIFFERENT, CLOSE, EQUAL, MISSING = range(4)

# Initial m-probabilities for EM: P(level | match) for DIFFERENT, CLOSE and EQUAL.
INITIAL_M_PROBABILITIES = np.array([0.05, 0.15, 0.8])
EM_ITERATIONS = 50

# Maps each employee handle (login or email) to the account columns it is compared with.
HANDLE_COLUMNS = {"login": ("login", "login_alias"), "email": ("email", "alt_email")}
_ALL_HANDLE_COLUMNS = [name for names in HANDLE_COLUMNS.values() for name in names]
NAME_COLUMNS = ("first_name", "last_name")

# Blocking fields, whose values many people may share: field -> (employee column, agreement level on a match).
BLOCKING_FIELDS = {
    **{name: (name, EQUAL) for name in NAME_COLUMNS},
    **{field: (f"{field}_number", CLOSE) for field in HANDLE_COLUMNS},
}
# Bit flags for encoding a set of fields as a bitmask.
_FIELD_BITS = {field: 1 << i for i, field in enumerate([*BLOCKING_FIELDS, "since"])}
# Dates compare as EQUAL if the account was created at most this many days after the hire date.
ONBOARDING_DAYS = 7
# When at most this many employees share a handle number, pairwise comparison is cheaper than aggregating counts.
PAIRED_PER_NUMBER = 8


def _level(account_col: str, employee_col: str, equal_sql: str, close_sql: str) -> str:
    return f"""CASE WHEN account.{account_col} IS NULL OR person.{employee_col} IS NULL THEN NULL
        WHEN {equal_sql} THEN {EQUAL} WHEN {close_sql} THEN {CLOSE} ELSE {DIFFERENT} END"""


def _text_agreement_sql(
    account_col: str, employee_col: str, extra_close_sql: str = "false"
) -> str:
    single_edit_sql = (
        f"levenshtein(account.{account_col}, person.{employee_col}, 1) > 0"
    )
    return _level(
        account_col,
        employee_col,
        f"account.{account_col} = person.{employee_col}",
        f"{extra_close_sql} OR {single_edit_sql}",
    )


def _handle_agreement_sql(field: str) -> str:
    """Build SQL for the best agreement level across an account's handles. A shared number is at least CLOSE."""
    levels = (
        _text_agreement_sql(
            account_col, field, f"account.{account_col}_number = person.{field}_number"
        )
        for account_col in HANDLE_COLUMNS[field]
    )
    return f"greatest({', '.join(levels)})"


def _number_agreement_sql(field: str) -> str:
    """Build SQL for the handle agreement level based only on high-frequency handle numbers."""
    close_template = "account.{0}_number = person.{1}_number AND array_contains(account.common_numbers, account.{0}_number)"
    levels = (
        _level(account_col, field, "false", close_template.format(account_col, field))
        for account_col in HANDLE_COLUMNS[field]
    )
    return f"greatest({', '.join(levels)})"


def _name_agreement_sql(first: str, last: str) -> str:
    """Combine the first and last name levels to avoid double counting. If one is missing, the level is at most CLOSE."""
    has_both_names = f"({first}) + ({last}) IS NOT NULL"
    return f"get(array({DIFFERENT}, {CLOSE}, if({has_both_names}, {EQUAL}, {CLOSE})), least({first}, {last}))"


COMPARISONS = {
    "name": _name_agreement_sql(
        *(_text_agreement_sql(name, name) for name in NAME_COLUMNS)
    ),
    "login": _handle_agreement_sql("login"),
    "email": _handle_agreement_sql("email"),
    "since": _level(
        "since",
        "since",
        f"datediff(account.since, person.since) BETWEEN 0 AND {ONBOARDING_DAYS}",
        "account.since > person.since",
    ),
}

_HANDLE_NUMBER_COLUMNS = [f"{name}_number" for name in _ALL_HANDLE_COLUMNS]
_COMPARISON_COLUMNS = [
    *NAME_COLUMNS,
    "since",
    *_ALL_HANDLE_COLUMNS,
    *_HANDLE_NUMBER_COLUMNS,
]
_EPOCH_DAY_SQL = "coalesce(unix_date(since), 0)"


def normalize_records(records: DataFrame) -> DataFrame:
    """Normalize names, handles and dates for comparison, and extract the first number in each handle."""
    names = {
        name: expr(rf"nullif(regexp_replace(lower({name}), r'\P{{L}}', ''), '')")
        for name in NAME_COLUMNS
    }
    handles = {
        name: normalize_contact(name if name in records.columns else lit(""))
        for name in _ALL_HANDLE_COLUMNS
    }
    numbers = {
        f"{name}_number": regexp_substr(name, lit("[0-9]+"))
        for name in _ALL_HANDLE_COLUMNS
    }
    return records.withColumns(
        {**names, **handles, "since": to_date("since")}
    ).withColumns(numbers)


def compare_candidates(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the exact ``candidates`` count and an ``employee_id`` per normalized account and agreement pattern.

    A candidate shares a first name, last name or handle number with the account, however frequent the value, or has a
    handle within one edit of an account handle. Only candidates with such a handle or a rare number are compared
    pairwise. The rest are aggregated by blocking key and hire date before the join, so common names don't fan out.

    ``employee_id`` is the pattern's minimum, unless a candidate with a lower ID agrees at least as well on every field.
    """
    employee_numbers = _numbers(employees, "employee_id", {}).withColumnRenamed(
        "fields", "known_fields"
    )
    frequency_flags = materialize(
        employee_numbers.groupBy("number").agg(
            (count("*") > PAIRED_PER_NUMBER).alias("is_common")
        )
    )
    flagged_dfs = (
        lookup_join(df, frequency_flags, "number")
        for df in (_numbers(accounts, "account_key", HANDLE_COLUMNS), employee_numbers)
    )
    account_numbers, employee_numbers = run_concurrently(
        accounts.sparkSession, (partial(materialize, df) for df in flagged_dfs)
    )
    rare_matches = lookup_join(
        account_numbers.filter("NOT is_common"),
        employee_numbers.filter("NOT is_common"),
        "number",
    )
    same_number = rare_matches.filter("fields & known_fields > 0").select(
        "account_key", "employee_id"
    )
    accounts, employees = _with_common_numbers(
        accounts, "account_key", account_numbers
    ), _with_common_numbers(employees, "employee_id", employee_numbers)

    common_number_cols = {
        name: when(array_contains("common_numbers", col(name)), col(name))
        for name in _HANDLE_NUMBER_COLUMNS
    }
    jobs = [
        partial(
            _count_candidates_by_blocking_key,
            accounts.withColumns(common_number_cols),
            employees.withColumns(common_number_cols),
        ),
        partial(_compute_handle_corrections, accounts, employees, same_number),
    ]
    by_pattern = union_all(run_concurrently(accounts.sparkSession, jobs)).groupBy(
        "account_key", *COMPARISONS
    )
    totals = by_pattern.agg(
        F.min("employee_id").alias("employee_id"),
        F.sum("candidates").alias("candidates"),
    )
    return totals.filter("candidates > 0")


def fit_match_weights(
    accounts: DataFrame, employees: DataFrame, candidates: DataFrame, store: TableStore
) -> None:
    """Estimate each agreement level's match weight in bits, without labels, and save the weights to ``store``.

    The u-probabilities (agreement among non-matches) are estimated from random account-employee pairs. The
    m-probabilities (agreement among matches) and the number of matched accounts are fitted by
    expectation-maximization on the agreement pattern counts in ``candidates``.
    """
    account_count = accounts.count()
    employee_count = max(employees.count(), 1)
    random_pairs = accounts.selectExpr(
        "account_key", f"pmod(xxhash64(1, account_key), {employee_count}) AS lot"
    ).join(
        employees.selectExpr(
            "employee_id", f"pmod(xxhash64(2, employee_id), {employee_count}) AS lot"
        ),
        "lot",
    )
    u_probabilities = _compute_level_probabilities(
        *_collect_agreement_patterns(
            _select_comparison_levels(
                _join_pair_details(random_pairs, accounts, employees)
            )
        )
    )
    patterns, pair_counts = _collect_agreement_patterns(candidates)

    match_count, weights = account_count / 2, np.log2(
        INITIAL_M_PROBABILITIES / u_probabilities
    )
    for _ in range(EM_ITERATIONS):
        prior_log_odds = np.log2(
            (match_count + 0.5)
            / (max(account_count - match_count, 0) + 0.5)
            / employee_count
        )
        expected_matches = pair_counts / (
            1 + np.exp2(-prior_log_odds - np.einsum("pfl,fl->p", patterns, weights))
        )
        match_count, weights = expected_matches.sum(), np.log2(
            _compute_level_probabilities(patterns, expected_matches) / u_probabilities
        )
    store.state["prior_bits"] = float(prior_log_odds)
    store.state["weights"] = {
        name: [*level_weights, 0.0]
        for name, level_weights in zip(COMPARISONS, weights.tolist(), strict=True)
    }
    store.commit()


def select_best_matches(comparisons: DataFrame, store: TableStore) -> DataFrame:
    """Return each account's most likely employee, with ``match_weight`` in bits and ``match_probability``.

    Uses the saved weights. An account has at most one owner, so the probability is normalized across its candidates.
    """
    match_weight = sum(
        get(typed_literal(weights, "array<double>"), name)
        for name, weights in store.state["weights"].items()
    )
    scored = comparisons.withColumns(
        {
            "bits": match_weight,
            "odds": F.pow(2.0, match_weight + store.state["prior_bits"]),
        }
    )
    return scored.groupBy("account_key").agg(
        expr("min_by(employee_id, struct(-bits, employee_id)) AS employee_id"),
        F.round(F.max("bits"), 6).alias("match_weight"),
        F.round(expr("max(odds) / (1 + sum(odds * candidates))"), 6).alias(
            "match_probability"
        ),
        F.sum("candidates").alias("candidates"),
    )


def _numbers(
    records: DataFrame, key: str, columns: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Return one row per record and handle ``number``, with a bitmask of the ``fields`` that contain it.

    ``columns`` maps a field to its source columns; the default is the column of the same name.
    """
    conditions = {
        field: " OR ".join(
            f"number = {name}_number" for name in columns.get(field, [field])
        )
        for field in HANDLE_COLUMNS
    }
    numbers = records.withColumn(
        "number", explode(array_distinct(array(*_HANDLE_NUMBER_COLUMNS)))
    )
    return numbers.selectExpr(
        key, "number", f"{_field_bitmask_sql(conditions)} AS fields"
    ).filter("fields > 0")


def _with_common_numbers(records: DataFrame, key: str, numbers: DataFrame) -> DataFrame:
    """Add a ``common_numbers`` array of the record's handle numbers that many employees share."""
    if (common_numbers := numbers.filter("is_common")).isEmpty():
        return records.withColumn("common_numbers", lit(None).cast("array<string>"))
    numbers_by_record = common_numbers.groupBy(key).agg(
        collect_set("number").alias("common_numbers")
    )
    return materialize(records.join(numbers_by_record, key, "left"))


def _count_candidates_by_blocking_key(
    accounts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return signed counts that sum to the candidate count per account and pattern, comparing handles by number only.

    A blocking key lookup counts the employees who match on at least that key's fields. Inclusion-exclusion gives the
    number who match on exactly those fields: each count is also applied to every subset, with alternating sign.
    """
    jobs = [
        partial(_count_hires_by_blocking_key, employees),
        partial(_build_account_blocking_keys, accounts, employees),
    ]
    hire_counts, blocking_keys = run_concurrently(accounts.sparkSession, jobs)
    blocking_keys = materialize(
        lookup_join(
            blocking_keys, hire_counts.select("clue", "given").distinct(), "clue"
        )
    )
    join_keys = ["clue", "given", "day"]
    block_counts = lookup_join(
        blocking_keys,
        _count_hires_by_date_level(blocking_keys.select(*join_keys), hire_counts),
        join_keys,
    )

    subsets = block_counts.selectExpr("*", "explode(sequence(1, fields)) AS kept")
    subsets = subsets.filter("kept & fields = kept AND kept & shared > 0")
    levels = {
        field: f"if(kept & {_FIELD_BITS[field]} > 0, {field}_level, {DIFFERENT})"
        for field in BLOCKING_FIELDS
    }
    levels["since"] = "since_level"
    levels = {
        field: f"if(given & own_given & {_FIELD_BITS[field]} > 0, {sql}, NULL)"
        for field, sql in levels.items()
    }
    levels["name"] = _name_agreement_sql(*(levels[name] for name in NAME_COLUMNS))
    signed_count_sql = (
        "if(bit_count(fields - kept) % 2 = 0, hired, -hired) AS candidates"
    )
    return subsets.selectExpr(
        "account_key",
        "employee_id",
        *_coalesce_missing_levels(levels),
        signed_count_sql,
    )


def _count_hires_by_blocking_key(employees: DataFrame) -> DataFrame:
    """Return the hire count and minimum employee ID per blocking key, ``day`` and non-null field mask (``given``)."""
    key_parts = (
        f"if(fields & {_FIELD_BITS[field]} > 0, {name}, ''), ':'"
        for field, (name, _) in BLOCKING_FIELDS.items()
    )
    blocking_keys = employees.selectExpr(
        "*", f"explode(sequence(1, {2 ** len(BLOCKING_FIELDS) - 1})) AS fields"
    ).selectExpr(
        "employee_id",
        f"concat({', '.join(key_parts)}) AS clue",
        f"{_given({})} AS given",
        f"{_EPOCH_DAY_SQL} AS day",
    )
    grouped = blocking_keys.filter("clue IS NOT NULL").groupBy("clue", "given", "day")
    return materialize(
        grouped.agg(
            count("*").alias("hired"), F.min("employee_id").alias("employee_id")
        )
    )


def _build_account_blocking_keys(
    accounts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Generate each account's blocking keys and their agreement levels, including name variants one edit away.

    ``fields`` is a bitmask of the fields in the key (``clue``); ``shared`` marks those using the account's exact value.
    """
    account_names, employee_names = (
        materialize(
            df.select(explode(array(*NAME_COLUMNS)).alias(name)).dropna().distinct()
        )
        for df, name in ((accounts, "own"), (employees, "known"))
    )
    similar_names = materialize(
        join_on_single_edit(account_names, employee_names)
        .groupBy("own")
        .agg(collect_list("known").alias("similar"))
    )
    for name in NAME_COLUMNS:
        accounts = lookup_join(
            accounts, similar_names.toDF(name, f"similar_{name}"), name, "left"
        )

    variants = {
        name: f"concat(array('', {name}), coalesce(similar_{name}, array()))"
        for name in NAME_COLUMNS
    }
    variants |= {
        field: f"array('', {', '.join(f'{name}_number' for name in HANDLE_COLUMNS[field])})"
        for field in HANDLE_COLUMNS
    }
    for field, variants_sql in variants.items():
        is_equal = f"{field}_part = {field}" if field in NAME_COLUMNS else "false"
        level = f"CASE WHEN {field}_part = '' THEN {DIFFERENT} WHEN {is_equal} THEN {EQUAL} ELSE {CLOSE} END"
        accounts = accounts.selectExpr(
            "*", f"explode(array_distinct({variants_sql})) AS {field}_part"
        )
        accounts = accounts.filter(f"{field}_part IS NOT NULL").selectExpr(
            "*", f"{level} AS {field}_level"
        )

    key_parts = (f"{field}_part, ':'" for field in BLOCKING_FIELDS)
    return accounts.selectExpr(
        "account_key",
        f"concat({', '.join(key_parts)}) AS clue",
        f"{_EPOCH_DAY_SQL} AS day",
        f"{_given(HANDLE_COLUMNS)} AS own_given",
        _field_bitmask_sql(
            {field: f"{field}_level <> {DIFFERENT}" for field in BLOCKING_FIELDS}
        )
        + " AS fields",
        _field_bitmask_sql(
            {
                field: f"{field}_level = {level}"
                for field, (_, level) in BLOCKING_FIELDS.items()
            }
        )
        + " AS shared",
        *(f"{field}_level" for field in BLOCKING_FIELDS),
    ).filter("shared > 0")


def _count_hires_by_date_level(days: DataFrame, hire_counts: DataFrame) -> DataFrame:
    """Count hires by ``since_level`` per blocking key and day in ``days``. Window partitions have one row per day."""
    grouped = union_all([hire_counts, days.withColumn("is_asked", lit(True))]).groupBy(
        "clue", "given", "day"
    )
    daily_counts = grouped.agg(
        *(F.max(name).alias(name) for name in ("hired", "employee_id", "is_asked"))
    )
    block_window = Window.partitionBy("clue", "given")
    level_windows = {
        EQUAL: block_window.orderBy("day").rangeBetween(-ONBOARDING_DAYS, 0),
        CLOSE: block_window.orderBy("day").rangeBetween(
            Window.unboundedPreceding, -ONBOARDING_DAYS - 1
        ),
        DIFFERENT: block_window.orderBy(desc("day")).rowsBetween(
            Window.unboundedPreceding, -1
        ),
    }
    totals = (
        struct(
            lit(level).alias("since_level"),
            F.sum("hired").over(window).alias("hired"),
            F.min("employee_id").over(window).alias("employee_id"),
        )
        for level, window in level_windows.items()
    )
    requested_totals = daily_counts.withColumn("totals", array(*totals)).filter(
        "is_asked"
    )
    return requested_totals.select("clue", "given", "day", inline("totals")).filter(
        "hired > 0"
    )


def _compute_handle_corrections(
    accounts: DataFrame, employees: DataFrame, same_number: DataFrame
) -> DataFrame:
    """Return count corrections for pairs that share a rare number or have handles within one edit.

    Each pair adds 1 to its actual pattern and subtracts 1 from the pattern that blocking counted it under, if any.
    """
    account_handles = accounts.select(
        "account_key", explode(array(*_ALL_HANDLE_COLUMNS)).alias("handle")
    ).dropna(subset="handle")
    employee_handles = employees.select(
        "employee_id", explode(array(*HANDLE_COLUMNS)).alias("meant")
    ).dropna(subset="meant")
    distinct_account_handles = materialize(account_handles.select("handle").distinct())
    distinct_employee_handles = materialize(employee_handles.select("meant").distinct())
    handle_matches = join_on_single_edit(
        distinct_account_handles, distinct_employee_handles
    ).union(distinct_employee_handles.select("meant", "meant"))
    pairs = lookup_join(
        lookup_join(account_handles, handle_matches, "handle"),
        employee_handles,
        "meant",
    ).select("account_key", "employee_id")
    pair_details = materialize(
        _join_pair_details(
            pairs.union(same_number).distinct(), accounts, employees, "common_numbers"
        )
    )

    number_levels = {field: _number_agreement_sql(field) for field in HANDLE_COLUMNS}
    blocking_conditions = [
        *(f"account.{name} = person.{name}" for name in NAME_COLUMNS),
        *(f"{sql} = {CLOSE}" for sql in number_levels.values()),
    ]
    already_counted = pair_details.filter(" OR ".join(blocking_conditions))
    return _select_comparison_levels(pair_details).union(
        _select_comparison_levels(
            already_counted, COMPARISONS | number_levels, candidates=-1
        )
    )


def _field_bitmask_sql(conditions: dict[str, str]) -> str:
    return " + ".join(
        f"if({condition}, {_FIELD_BITS[field]}, 0)"
        for field, condition in conditions.items()
    )


def _given(columns: dict[str, tuple[str, ...]]) -> str:
    """Build SQL for a bitmask of non-null fields. A field mapped in ``columns`` needs any one of its columns set."""
    return _field_bitmask_sql(
        {
            field: f"coalesce({', '.join(columns.get(field, [field]))}) IS NOT NULL"
            for field in _FIELD_BITS
        }
    )


def _coalesce_missing_levels(levels: dict[str, str]) -> list[str]:
    return [f"coalesce({levels[name]}, {MISSING}) AS {name}" for name in COMPARISONS]


def _join_pair_details(
    pairs: DataFrame, accounts: DataFrame, employees: DataFrame, *extra_cols: str
) -> DataFrame:
    details = struct(*_COMPARISON_COLUMNS, *extra_cols)
    with_employees = lookup_join(
        pairs, employees.select("employee_id", details.alias("person")), "employee_id"
    )
    return with_employees.join(
        accounts.select("account_key", details.alias("account")), "account_key"
    )


def _select_comparison_levels(
    pair_details: DataFrame, levels: dict[str, str] = COMPARISONS, candidates: int = 1
) -> DataFrame:
    return pair_details.selectExpr(
        "account_key",
        "employee_id",
        *_coalesce_missing_levels(levels),
        f"{candidates} AS candidates",
    )


def _collect_agreement_patterns(
    comparisons: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the one-hot encoded agreement patterns and their pair counts. There are at most 256 patterns."""
    pattern_counts = np.array(
        sorted(comparisons.groupBy(*COMPARISONS).sum("candidates").collect()),
        dtype=np.int64,
    )
    pattern_counts = pattern_counts.reshape(-1, len(COMPARISONS) + 1)
    return pattern_counts[:, :-1, None] == np.arange(MISSING), pattern_counts[:, -1]


def _compute_level_probabilities(
    patterns: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    smoothed_counts = np.einsum("p,pfl->fl", pair_counts, patterns) + 0.5
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
