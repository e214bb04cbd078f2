"""An additive ledger: totals kept as a base snapshot plus one folder of
increments per applied run or micro-batch.

Applying a run writes its increments to ``entries/run=<id>`` in overwrite
mode, so applying the same run again (a replayed micro-batch after a
failure, or a re-run job) replaces its own folder and leaves the totals
unchanged.  Only folders whose write committed (Spark leaves a ``_SUCCESS``
marker) are read, so a write cut off half-way is never counted.

Reading sums the base and every committed entry per key.  ``compact``
folds the entries into a new snapshot so reads stay cheap as runs pile up.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnpulse.config import committed_runs, list_children, path_exists

_RUN_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


class Ledger:
    """Additive totals of ``measures`` per ``keys`` stored under ``path``.

    With ``split_by``, one of the keys, rows of each of its values lie in a
    folder of their own, yet a run still commits all of them at once.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], measures: list[str], split_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.measures = list(measures)
        self.split_by = [split_by] if split_by else []
        self._schema: StructType | None = None

    def _read(self, paths: list[str]) -> DataFrame:
        """Read ledger folders with the schema the increments were written
        with, learned once, so no schema-inference job runs per read."""
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).select(*self.keys, *self.measures).schema
        reader = self.spark.read.schema(self._schema)
        if self.split_by:
            reader = reader.option("basePath", paths[0].rsplit("/", 1)[0])
        return reader.parquet(*paths).select(*self.keys, *self.measures)

    @property
    def entries_path(self) -> str:
        return f"{self.path}/entries"

    def _committed(self, folder: str) -> list[str]:
        return committed_runs(self.spark, folder)

    def apply(self, increments: DataFrame, run_id: str) -> None:
        """Record one run's increments; re-applying the same run id is a no-op
        on the totals."""
        if not _RUN_ID.match(run_id):
            raise ValueError(f"run id must be letters, digits, '.', '_' or '-': {run_id!r}")
        rows = increments.select(*self.keys, *self.measures)
        if self._schema is None:
            self._schema = rows.schema
        rows.write.mode("overwrite").partitionBy(*self.split_by).parquet(f"{self.entries_path}/run={run_id}")

    def increments(self, run_id: str) -> DataFrame:
        """The increments one run recorded."""
        return self._read([f"{self.entries_path}/run={run_id}"])

    def applied_runs(self) -> list[str]:
        return [p.rsplit("run=", 1)[1] for p in self._committed(self.entries_path)]

    def entries(self, exclude: set[str] | None = None) -> DataFrame | None:
        """Every committed increment (minus runs in ``exclude``), or None."""
        folders = [
            f for f in self._committed(self.entries_path) if f.rsplit("run=", 1)[1] not in (exclude or set())
        ]
        if not folders:
            return None
        return self._read(folders)

    def _snapshot(self) -> tuple[DataFrame | None, set[str]]:
        """The newest complete snapshot and the runs folded into it."""
        folder = f"{self.path}/snapshot"
        versions = [
            v for v in sorted(list_children(self.spark, folder))
            if path_exists(self.spark, f"{folder}/{v}/data/_SUCCESS")
            and path_exists(self.spark, f"{folder}/{v}/folded/_SUCCESS")
        ]
        if not versions:
            return None, set()
        newest = f"{folder}/{versions[-1]}"
        folded = {r["run_id"] for r in self.spark.read.parquet(f"{newest}/folded").collect()}
        return self._read([f"{newest}/data"]), folded

    def _union(self, base: DataFrame | None) -> DataFrame | None:
        snapshot, folded = self._snapshot()
        parts = [p for p in (base, snapshot, self.entries(folded)) if p is not None]
        if not parts:
            return None
        union = parts[0].select(*self.keys, *self.measures)
        for p in parts[1:]:
            union = union.unionByName(p.select(*self.keys, *self.measures))
        return union

    def totals(self, base: DataFrame | None = None) -> DataFrame:
        """Base rows plus all increments, summed per key."""
        union = self._union(base)
        if union is None:
            raise ValueError("the ledger is empty and no base was given")
        return union.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])

    def compact(self) -> str | None:
        """Fold the newest snapshot and all committed entries into a new
        snapshot version, recording which runs it holds.

        The list of folded runs has one short row per applied run.  Entry
        folders are left in place; once folded they are skipped on read.
        """
        runs = self.applied_runs()
        union = self._union(None)
        if union is None:
            return None
        version = f"{self.path}/snapshot/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        types = {f.name: f.dataType for f in union.schema.fields}
        # Snapshots keep the increments' types, so one schema reads both.
        sums = [F.sum(m).cast(types[m]).alias(m) for m in self.measures]
        union.groupBy(*self.keys).agg(*sums).write.partitionBy(*self.split_by).parquet(f"{version}/data")
        self.spark.createDataFrame([(r,) for r in runs], "run_id string").write.parquet(f"{version}/folded")
        return version
