"""A keyed result table that micro-batches merge into, idempotently.

Each committed micro-batch writes a complete new version of the table to
``<path>/v=<batch id>``.  A batch is merged into the newest version older than
itself, so replaying a batch after a restart rebuilds exactly the same
version and changes nothing.  Readers take the newest complete version (one
with a ``_SUCCESS`` marker).  The merge rule is a grouped aggregate, so null
keys match each other and a hot key is pre-combined in every task.

Rewriting suits result tables whose size does not grow with the feed (counts
per language, per hashtag and hour).  Tables that grow with the feed (one row
per post id or per text) use deltas instead: each batch writes only the keys
it changed to ``<path>/delta/batch_id=<id>`` (overwritten on replay), readers
reduce base and deltas with the table's merge rule, and ``compact`` folds the
deltas into a new base version.  A batch then costs only its own rows.  Deltas
without a ``_SUCCESS`` marker are not read, and those that two bases hold are deleted by
the process that wrote them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from postlens.sources import files


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], keep_versions: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.keep_versions = keep_versions
        self._written: list[int] = []
        self._deltas_written: list[int] = []

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in files.list_names(self.spark, self.path):
            if name.startswith("v=") and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` when given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(self._version_path(vs[-1]))

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(batch_id))
        self._written.append(batch_id)
        stale = [v for v in self._written if v < batch_id]
        for v in stale[: max(0, len(stale) - (self.keep_versions - 1))]:
            files.delete_own(self.spark, self._version_path(v))
            self._written.remove(v)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Make ``df`` the whole table as of ``batch_id`` (complete-mode output)."""
        self._commit(df, batch_id)

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge a batch: ``combine`` reduces (old rows ∪ batch rows) to one row per key."""
        old = self.read(before=batch_id)
        both = batch if old is None else old.unionByName(batch)
        self._commit(combine(both), batch_id)

    # Deltas: tables that grow with the feed -------------------------------------------

    def write_delta(
        self,
        changed: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 100,
    ) -> None:
        """Record the rows a batch changed; a replayed batch overwrites its own delta.

        With ``combine`` (the table's merge rule), every ``compact_every``-th
        batch folds the base and deltas so far into a new base version, so
        reads stay short on long-running streams.  Compaction at a batch is
        deterministic, so a replay rebuilds the same base.
        """
        changed.write.mode("overwrite").parquet(self._delta_path(batch_id))
        self._deltas_written.append(batch_id)
        if combine is not None and batch_id > 0 and batch_id % compact_every == 0:
            self.compact(combine, batch_id)

    def _delta_path(self, batch_id: int) -> str:
        return f"{self.path}/delta/batch_id={batch_id}"

    def read_delta(self, batch_id: int) -> DataFrame:
        """What one batch changed."""
        return self.spark.read.parquet(self._delta_path(batch_id))

    def _parts(self, before: int | None) -> tuple[int | None, list[str]]:
        """The newest base and the paths of it and all later complete deltas, older than ``before`` when given."""
        base = max((v for v in self.versions() if before is None or v < before), default=None)
        names = files.list_names(self.spark, f"{self.path}/delta")
        ids = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))
        ids = [i for i in ids if (base is None or i > base) and (before is None or i < before)]
        paths = [self._delta_path(i) for i in ids if files.exists(self.spark, f"{self._delta_path(i)}/_SUCCESS")]
        return base, paths if base is None else [self._version_path(base), *paths]

    def read_merged(self, combine: Callable[[DataFrame], DataFrame], before: int | None = None) -> DataFrame | None:
        """Base version (if any) and every later delta, reduced by ``combine``; with ``before`` as that batch found them."""
        _, paths = self._parts(before)
        return combine(self.spark.read.parquet(*paths)) if paths else None

    def compact(self, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Fold the base and the deltas up to ``batch_id`` into base version ``batch_id``."""
        base = max((v for v in self.versions() if v < batch_id), default=None)
        _, paths = self._parts(before=batch_id)
        if files.exists(self.spark, f"{self._delta_path(batch_id)}/_SUCCESS"):
            paths.append(self._delta_path(batch_id))
        if not paths:
            return
        self._commit(combine(self.spark.read.parquet(*paths)), batch_id)
        # The older base holds these too, so a replay of this batch doesn't need them.
        for folded in [i for i in self._deltas_written if base is not None and i <= base]:
            files.delete_own(self.spark, self._delta_path(folded))
            self._deltas_written.remove(folded)
