"""Grant history across successive syncs, for point-in-time queries.

Each row is a grant and its validity interval: a maximal run of consecutive syncs that contain it. Closed runs are
append-only, so the cost of adding a sync depends on its number of grants, not on the length of the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from grantloom.functions.identifiers import GRANT_PARTS
from grantloom.operators.frames import union_all
from grantloom.storage.store import TableStore
from grantloom.sync.snapshot import Snapshot

_GRANT_KEY = ("app_name", *GRANT_PARTS)


class SyncHistory:
    """The grant history stored in ``folder``. Syncs are numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)

    @property
    def last_sync(self) -> int:
        """The number of the latest sync, or 0 if the history is empty."""
        return self._store.state.get("last_sync", 0)

    def add(self, snapshot: Snapshot, sync_no: int) -> None:
        """Atomically merge the next sync into the history. Re-adding an existing sync is a no-op."""
        if sync_no <= self.last_sync:
            return
        if sync_no != self.last_sync + 1:
            raise ValueError(f"sync {sync_no} cannot follow sync {self.last_sync}")
        store = TableStore(self._store.spark, self._store.folder, self._store.version)
        grant_dfs = [
            snapshot.read("grants").selectExpr(*_GRANT_KEY, f"{sync_no} AS first_sync")
        ]
        grant_dfs += [self._open_runs()] if "current" in store else []
        # Newly closed runs stay in the "current" table until the next sync to avoid writing every row twice.
        runs = store.replace(
            "current",
            union_all(grant_dfs)
            .groupBy(*_GRANT_KEY)
            .agg(
                F.min("first_sync").alias("first_sync"),
                (F.max("first_sync") == sync_no).alias("is_current"),
            ),
        )
        closed_runs = runs.filter("NOT is_current").drop("is_current")
        store.append("ended", closed_runs.withColumn("last_sync", lit(sync_no - 1)))
        store.state["last_sync"] = sync_no
        store.commit()
        self._store = store

    def runs(self) -> DataFrame:
        """Return each grant's validity intervals, with ``first_sync``, ``last_sync`` and ``is_current``."""
        open_runs = self._open_runs().withColumn("last_sync", lit(self.last_sync))
        all_runs = open_runs.unionByName(self._store.read("ended"))
        return all_runs.withColumn("is_current", col("last_sync") == self.last_sync)

    def grants_at(self, sync_no: int) -> DataFrame:
        """Return the grants as of sync ``sync_no``."""
        return (
            self.runs()
            .filter(lit(sync_no).between(col("first_sync"), col("last_sync")))
            .select(*_GRANT_KEY)
        )

    def _open_runs(self) -> DataFrame:
        runs = self._store.read("current")
        return (
            runs.filter("is_current").drop("is_current")
            if "is_current" in runs.columns
            else runs
        )
