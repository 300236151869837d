"""Schema-valid edge-case rows. All people, addresses and malformed values are synthetic test data."""

from datetime import datetime, timedelta
from itertools import pairwise

MAX_BIGINT = 2**63 - 1
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 59, 59, 999999)
# Falls in the daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 999999)
CAPABILITIES = "wp_capabilities"
ROLE_CHAIN = [f"CHAIN_{n:02d}" for n in range(12)]


def _capability_rows():
    user_capabilities = (
        (-5, 'a:2:{s:3:"ｚ";b:1;s:4:"😀";b:1;}'),
        (-5, 'a:2:{s:7:"x";b:1;";b:0;s:1:"y";a:1:{s:1:"a";s:2:"}{";}}'),
        (MAX_BIGINT, 'a:2:{s:0:"";N;s:3:"a\nb";d:-1.5e3;}'),
        (9001, 'a:3:{s:3:"a:b";i:-7;s:3:"a:b";b:1;i:4;s:1:"z";}'),
        (9002, 'a:1:{s:1:"a";b:1;}\n'),
        (9002, 'a:1:{s:1:"a";b:2;}'),
        (9002, 'a:99999999999:{s:1:"a";b:1;}'),
        (9003, 'a:1:{s:1:"é";b:1;}'),
        (
            9004,
            "a:900:{" + "".join(f's:9:"role-{n:04d}";i:{n};' for n in range(900)) + "}",
        ),
    )
    rows = [
        (-20 + n, user_id, CAPABILITIES, value)
        for n, (user_id, value) in enumerate(user_capabilities)
    ]
    return [*rows, (MAX_BIGINT, 9001, CAPABILITIES + " ", 'a:1:{s:6:"padded";b:1;}')]


def _requests():
    def make_requests(system, principal, entitlement, *timed_actions):
        return [
            (minutes, system, action, principal, entitlement)
            for minutes, action in timed_actions
        ]

    requests = [
        *make_requests("app", "0009001", "user:1:access", (0, "grant"), (2, "revoke")),
        *make_requests("app", "9001", "user::access", (1, "grant")),
        *make_requests(
            "app",
            str(MAX_BIGINT),
            "user:1:access",
            (0, "revoke"),
            (0, "grant"),
            (0, "revoke"),
            (0, "grant"),
        ),
        *[
            r
            for p in (str(MAX_BIGINT + 1), "7\n", "-5", "٣", " 7")
            for r in make_requests("app", p, "user:1:access", (0, "grant"))
        ],
        *make_requests(
            "cms", "9002", 'role:é"x:member', (0, "grant"), (1, "revoke"), (2, "grant")
        ),
        *make_requests("cms", "9001", "role::member", (0, "grant")),
        *make_requests("cms", "9003", "role:a:b:member", (0, "grant")),
        *make_requests(
            "database",
            "LOOPER",
            "role:TEAM_SUBMIT:assigned",
            (0, "grant"),
            (60, "revoke"),
            (60, "grant"),
        ),
        *make_requests(
            "database",
            "LOOPER",
            "role:TEAM_APPROVE:assigned",
            (0, "grant"),
            (5, "revoke"),
            (9, "grant"),
        ),
        *make_requests(
            "database",
            "LOOPER",
            "role:TEAM_APPROVE:assigned",
            (9, "revoke"),
            (60, "grant"),
            (121, "revoke"),
        ),
        *make_requests(
            "database",
            "LOOPER",
            "role:RING_A:admin",
            (0, "revoke"),
            (1, "grant"),
            (2, "revoke"),
        ),
        *make_requests("database", "DEEP", "role:NEVER_HELD:admin", (0, "revoke")),
        *make_requests(
            "database",
            "DEEP",
            "role:HAS SPACE:assigned",
            *((10 * n, "grant") for n in range(6)),
            (61, "grant"),
        ),
        *make_requests(
            "database", "DEEP\n", "privilege:ODD RIGHT:assigned", (0, "grant")
        ),
        *make_requests(
            "catalog",
            "1",
            "app:x::y",
            (0, "revoke"),
            (1, "grant"),
            (2, "revoke"),
            (3, "grant"),
        ),
        *make_requests("catalog", "9002", "app:odd:a:b", (0, "revoke")),
        *make_requests("catalog", "9002", "app:odd/:basic", (0, "revoke")),
        *make_requests("", "", "::", (0, None)),
    ]
    rows = []
    for n, (minutes, system, action, principal, entitlement) in enumerate(requests):
        requested_at = DST_GAP_TIMESTAMP + timedelta(minutes=minutes)
        received_at = requested_at + timedelta(days=(0, -50, 40)[n % 3])
        rows.append(
            (
                MAX_BIGINT - 100 + n,
                requested_at,
                received_at,
                system,
                action,
                None,
                principal,
                entitlement,
            )
        )
    return [*rows, *rows[::4]]


EDGE_CASE_ROWS = {
    "wp_users": [
        (-5, "", "", None),
        (MAX_BIGINT, " Looper ", " LOOPER@corp.example", DST_GAP_TIMESTAMP),
        (9001, "bridge", "deep@corp.exampl", PRE_EPOCH_TIMESTAMP),
        (9002, "twin", "x", None),
        (9003, "twin", "😀deep@corp.example", None),
        (9004, "many", "edep@corp.example", None),
    ],
    "wp_usermeta": _capability_rows(),
    "app_users": [
        (
            -MAX_BIGINT - 1,
            "",
            "",
            PRE_EPOCH_TIMESTAMP,
            "active",
            None,
            "straße",
            "o'neil-(old)_x",
        ),
        (
            MAX_BIGINT,
            "looper ",
            " ",
            DST_GAP_TIMESTAMP,
            "LOCKED",
            "",
            None,
            None,
            None,
            "System",
            "Looper@corp.example",
            "bridge",
        ),
        (
            9001,
            "LOOPER",
            None,
            DST_GAP_TIMESTAMP,
            "deleted",
            None,
            None,
            None,
            "",
            " user",
            None,
            None,
            None,
            "tRuE",
            -2,
        ),
        (9002, "deep", None, DST_GAP_TIMESTAMP, "active"),
        (9003, "deep"),
    ],
    "user_access": [
        (MAX_BIGINT, None, PRE_EPOCH_TIMESTAMP, "odd"),
        (9002, "basic", None, "odd/"),
        *[(9002, "a:b", None, "odd")] * 2,
    ],
    "app_catalog": [
        (-3, "app", "odd//x", None, None, None, "k:1", " _A  b_ ", "Permission", "F"),
        (
            -2,
            "group",
            "odd//x",
            "Other",
            None,
            MAX_BIGINT,
            "k:1",
            None,
            "permission",
            "False",
        ),
        (-1, "app", "odd2", "", "", None, "", "x", None, "0"),
        (MAX_BIGINT, "app", "", "Root", None, None, "k", "x", None, "no"),
    ],
    "dba_users": [
        ("LOOPER", -7, "OPEN", PRE_EPOCH_TIMESTAMP, None),
        ("DEEP", MAX_BIGINT, "OPEN", PRE_EPOCH_TIMESTAMP, datetime(2024, 10, 3)),
        ("deep", 3, "open", PRE_EPOCH_TIMESTAMP, DST_GAP_TIMESTAMP),
        ("SELF", 4, "OPEN", PRE_EPOCH_TIMESTAMP, datetime(2024, 10, 3, 0, 0, 0, 1)),
        ("", 5, "OPEN", PRE_EPOCH_TIMESTAMP, None),
    ],
    "dba_roles": [
        (name,)
        for name in (
            *ROLE_CHAIN,
            "RING_A",
            "RING_B",
            "RING_C",
            "RING_D",
            "BRIDGE",
            "SELF",
        )
    ],
    "dba_role_privs": [
        *pairwise(["DEEP", *ROLE_CHAIN, "TEAM_APPROVE"]),
        *pairwise(
            [
                "LOOPER",
                "RING_A",
                "RING_B",
                "RING_A",
                "BRIDGE",
                "RING_C",
                "RING_D",
                "RING_C",
            ]
        ),
        *pairwise(["RING_B", "LOOPER", "CHAIN_10"]),
        *[
            ("DEEP", role, "YES")
            for role in ("TEAM_SUBMIT", "_SUBMIT", "_APPROVE", "CHAIN_05", "ｚ", "😀")
        ],
        *[("SELF", role, "YES") for role in ("SELF", "RING_C", "RING_D")],
        ("", "CHAIN_09", "yes"),
    ],
    "system_privilege_map": [("ODD RIGHT",)],
    "dba_sys_privs": [
        ("LOOPER", "ODD RIGHT", None),
        ("RING_D", "ODD RIGHT", "YES"),
        ("CHAIN_11", "UNLISTED RIGHT", "NO"),
        ("PUBLIC", "UNLISTED RIGHT", "NO"),
    ],
    "employees": [
        (-1, None, "", "", PRE_EPOCH_TIMESTAMP, "_LEAD", -1, None),
        (-2, "Lo", "Oper", "Looper@corp.example", DST_GAP_TIMESTAMP, "X_lead", -2, 10),
        (-3, "De", "Ep", "deep@corp.example", PRE_EPOCH_TIMESTAMP, "X", -4, MAX_BIGINT),
        (
            MAX_BIGINT,
            "De",
            "Ep",
            " DEEP@corp.example",
            PRE_EPOCH_TIMESTAMP,
            "X",
            -3,
            MAX_BIGINT,
        ),
        (-4, "A", "B", "xy", PRE_EPOCH_TIMESTAMP, "X", -5, MAX_BIGINT),
        (-5, "A", "B", "@corp.example", PRE_EPOCH_TIMESTAMP, "X", -3, MAX_BIGINT),
        *[
            (
                -10 - n,
                "A",
                "B",
                f"tail{n}@a@b",
                PRE_EPOCH_TIMESTAMP,
                "X",
                -11 - n if n < 9 else MAX_BIGINT,
                0,
            )
            for n in range(10)
        ],
        (-30, "A", "B", "lost@corp.example", PRE_EPOCH_TIMESTAMP, "X", -999, 0),
    ],
    "access_requests": _requests(),
}
