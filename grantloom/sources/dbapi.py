"""Database connections through a Python DB-API driver, used to execute write-back statements."""

import hashlib
import importlib
import re
import sys
from dataclasses import dataclass, field
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQL dialect for each well-known DB-API driver.
DIALECT_BY_DRIVER = {
    "sqlite3": "sqlite",
    "pymysql": "mysql",
    "MySQLdb": "mysql",
    "mysql.connector": "mysql",
    "mariadb": "mariadb",
    "oracledb": "oracle",
    "psycopg": "postgresql",
    "psycopg2": "postgresql",
    "pymssql": "sqlserver",
}


@dataclass(frozen=True, kw_only=True)
class SqlTarget:
    """A database that executors connect to via a DB-API ``module``, such as ``oracledb``, ``pymysql`` or ``sqlite3``.

    ``arguments`` are passed to the module's ``connect``, and ``on_connect`` statements run on each new connection.
    Outcomes are recorded in the database's ``ledger`` table, which is created if missing. ``kind`` sets the SQL dialect
    for a module that is not in ``DIALECT_BY_DRIVER``.

    A statement fails permanently if the driver raises an integrity, data, programming or not-supported error, or if the
    error message matches ``refusals``. Other errors may be transient, so the transaction is retried after each backoff
    delay in ``pauses``, in seconds. An error matching ``outages`` indicates a missing table and defers the request to a
    later run.
    """

    module: str
    arguments: dict[str, Any] = field(repr=False)
    kind: str | None = None
    on_connect: tuple[str, ...] = ()
    ledger: str = "provisioning_ledger"
    max_connections: int = 4
    refusals: str = "no such|does not exist|not granted|syntax error"
    outages: str = (
        r"no such table|^(?!.*column).*(table|view|relation)\b.* does(n't| not) exist|invalid object name"
    )
    pauses: tuple[float, ...] = (0.1, 0.5, 2.0, 10.0)

    def __post_init__(self):
        if not re.fullmatch(r"\w+(\.\w+)*", self.ledger, re.ASCII):
            raise ValueError(f"unsafe name for the ledger table: {self.ledger!r}")

    @property
    def client(self):
        """The DB-API module."""
        return importlib.import_module(self.module)

    @property
    def dialect(self) -> str:
        """The SQL dialect, or an empty string if it is not set and cannot be inferred from the module."""
        return self.kind or DIALECT_BY_DRIVER.get(self.module, "")

    @property
    def identity(self) -> str:
        """An identifier for this database that does not expose credentials."""
        return f"{self.module} {hashlib.sha256(repr(sorted(self.arguments.items())).encode()).hexdigest()[:16]}"

    def is_outage(self, error: Exception) -> bool:
        """Return whether the error indicates a missing table, which does not mean the request is invalid."""
        return bool(re.search(self.outages, str(error), re.IGNORECASE))

    def is_refusal(self, error: Exception) -> bool:
        """Return whether the error is a non-retryable rejection of the statement by the database."""
        client = self.client
        permanent_errors = (
            client.IntegrityError,
            client.DataError,
            client.ProgrammingError,
            client.NotSupportedError,
        )
        return isinstance(error, permanent_errors) or bool(
            re.search(self.refusals, str(error), re.IGNORECASE)
        )

    def connect(self):
        """Open a new connection that requires explicit commits."""
        connection = self.client.connect(**self.arguments)
        for statement in self.on_connect:
            connection.cursor().execute(statement)
        return connection
