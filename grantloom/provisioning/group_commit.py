"""Group commit for SQLite: multiple transactions share one fsync, as they do on a database server.

SQLite allows a single writer, which by default syncs to disk on every commit while the others poll for its lock. With
a write-ahead log (WAL), that sync can be shared. A transaction is in the WAL as soon as it commits, so it survives a
task failure, and one fsync makes all earlier commits durable. Power loss can only drop whole transactions from the end
of the WAL, each with its ledger entry. None of those has been reported, and a restart replays them in the same order.
"""

import os
import sys
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial
from typing import BinaryIO

from pyspark import cloudpickle

from grantloom.sources.dbapi import SqlTarget

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WAL size in pages that triggers a checkpoint. Each checkpoint costs three fsyncs.
_LOG_PAGES = 16_000

# At this ``synchronous`` level (NORMAL), SQLite syncs when it checkpoints or reuses the WAL, but not on every commit.
_FLUSH_AT_CHECKPOINTS = 1

_POLL_SECONDS = 0.002


def make_group_commit_factory(
    target: SqlTarget, connection
) -> Callable[[], AbstractContextManager]:
    """Return a factory for context managers that make the enclosed commits durable on exit.

    After this call, ``connection`` must commit only inside those contexts. It is reconfigured only if it points to a
    single SQLite file in WAL mode.
    """
    if target.module != "sqlite3" or os.name != "posix":
        return nullcontext

    def get_pragma(name: str):
        return connection.execute(f"PRAGMA {name}").fetchall()[0][0]

    db_paths = [
        path for _, _, path in connection.execute("PRAGMA database_list") if path
    ]
    if len(db_paths) != 1 or get_pragma("journal_mode") != "wal":
        return nullcontext
    if get_pragma("synchronous") > _FLUSH_AT_CHECKPOINTS:
        connection.execute(f"PRAGMA synchronous = {_FLUSH_AT_CHECKPOINTS}")
    if 0 < get_pragma("wal_autocheckpoint") < _LOG_PAGES:
        connection.execute(f"PRAGMA wal_autocheckpoint = {_LOG_PAGES}")
    return partial(
        _group_commit, f"{db_paths[0]}-wal", get_pragma("busy_timeout") / 1000
    )


@contextmanager
def _group_commit(log_path: str, patience: float) -> Iterator[None]:
    """Lock the WAL for writing, then unlock and fsync it while the next task writes. SQLite never locks this file."""
    import fcntl

    with open(log_path, "r+b") as wal_file:
        _acquire_write_lock(wal_file, patience)
        yield
        fcntl.flock(wal_file, fcntl.LOCK_UN)
        os.fsync(wal_file.fileno())


def _acquire_write_lock(wal_file: BinaryIO, patience: float) -> None:
    """Take an exclusive lock to serialize writers, since the WAL is never reset while they overlap.

    SQLite's own locks guarantee correctness, so a task proceeds without this lock after ``patience`` seconds.
    """
    import fcntl

    deadline = time.monotonic() + patience
    while True:
        try:
            return fcntl.flock(wal_file, fcntl.LOCK_EX | fcntl.LOCK_NB)
        except BlockingIOError:
            if time.monotonic() >= deadline:
                return None
            time.sleep(_POLL_SECONDS)
