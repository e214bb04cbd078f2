"""Starting micro-batch queries and keeping their outputs replay-safe.

Two output styles are used:

* **State mode**: Spark keeps the running totals in its state store (a
  streaming ``groupBy``), emits changed totals in ``update`` mode (or all of
  them in ``complete`` mode), and ``LatestTable`` stores each batch's rows
  under the batch id.  The value of a key is the one from its newest batch,
  so a replayed batch simply rewrites the same absolute totals.
* **Delta mode**: ``foreachBatch`` decodes a batch once, aggregates it for
  several outputs and adds each to a ``Ledger`` under the batch id.

A batch id is the position in the query's checkpoint, so every output
folder belongs to exactly one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnpulse.config import committed_runs, list_children, path_exists, remove_folder

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchHook = Callable[[int], None]


def run_id(batch_id: int) -> str:
    """Folder name part of a micro-batch; zero-padded so names sort by batch."""
    return f"b{int(batch_id):012d}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    RocksDB keeps state off the JVM heap and checkpoints it incrementally,
    which matters for keys that grow over time (phones x months, provinces x
    minutes).  It must be chosen before a query's first checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def committed_folders(spark: SparkSession, folder: str) -> list[str]:
    return committed_runs(spark, folder)


class LatestTable:
    """Absolute totals written per batch; the newest batch of a key wins.

    ``compact`` folds every batch up to a given one into a snapshot of the
    newest value per key (``snapshot/upto=<batch>``); reads then combine the
    newest snapshot with the batches after it.  What a snapshot replaced is
    deleted at the next one, so that readers have time to finish, and only if
    this object wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._schema = None
        self._written: list[str] = []
        self._replaced: list[str] = []

    def _read(self, paths: list[str]) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
        if self._schema is None:
            self._schema = out.schema
        path = f"{self.path}/run={run_id(batch_id)}"
        out.write.mode("overwrite").parquet(path)
        self._written.append(path)

    def _retire_written(self) -> None:
        """Delete what was replaced the last time, and note what is replaced now."""
        for path in self._replaced:
            remove_folder(self.spark, path)
        self._written, self._replaced = [], self._written

    def last_batch(self) -> int:
        """The newest batch written, or -1."""
        _, upto = self._snapshot()
        return max([upto, *(int(f.rsplit("=b", 1)[1]) for f in self._batches(upto))])

    def _snapshot(self) -> tuple[str | None, int]:
        folder = f"{self.path}/snapshot"
        done = [
            name for name in sorted(list_children(self.spark, folder))
            if name.startswith("upto=") and path_exists(self.spark, f"{folder}/{name}/_SUCCESS")
        ]
        if not done:
            return None, -1
        return f"{folder}/{done[-1]}", int(done[-1][len("upto="):])

    def _batches(self, after: int) -> list[str]:
        return [f for f in committed_folders(self.spark, self.path) if int(f.rsplit("=b", 1)[1]) > after]

    def _newest(self, with_batch: bool = False) -> DataFrame | None:
        snapshot, upto = self._snapshot()
        paths = ([snapshot] if snapshot else []) + self._batches(upto)
        if not paths:
            return None
        df = self._read(paths)
        values = [c for c in df.columns if c not in self.keys and c != "_batch"]
        newest = df.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v"))
        cols = [*values, "_batch"] if with_batch else values
        return newest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in cols])

    def read(self) -> DataFrame | None:
        return self._newest()

    def compact(self, upto_batch: int) -> None:
        newest = self._newest(with_batch=True)
        if newest is not None:
            path = f"{self.path}/snapshot/upto={int(upto_batch):012d}"
            newest.where(F.col("_batch") <= upto_batch).write.mode("overwrite").parquet(path)
            self._retire_written()
            self._written.append(path)

    def keep_newest(self) -> None:
        """For outputs that hold every key in each batch: drop all but the last two batches."""
        if len(self._written) > 1:
            newest = self._written.pop()
            self._retire_written()
            self._written.append(newest)

    def newest_batch(self) -> DataFrame | None:
        """The rows of the newest committed batch (for complete-mode outputs)."""
        folders = committed_folders(self.spark, self.path)
        if not folders:
            return None
        return self._read([folders[-1]]).drop("_batch")


class BatchLog:
    """Rows written per batch, all kept (for per-batch reports)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        if self._schema is None:
            self._schema = out.schema
        out.write.mode("overwrite").parquet(f"{self.path}/run={run_id(batch_id)}")

    def read(self) -> DataFrame | None:
        folders = committed_folders(self.spark, self.path)
        if not folders:
            return None
        if self._schema is None:
            self._schema = self.spark.read.parquet(folders[0]).schema
        return self.spark.read.schema(self._schema).parquet(*folders)


def start(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` function.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: by default the
    query processes everything available and stops (``availableNow``); a
    long-running job passes ``{"processingTime": "3 seconds"}``.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_quarantine(parsed: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each message with a reject reason once to ``<folder>/rejects``."""
    rejects = parsed.where("reject_reason is not null").select("topic_partition", "record_offset", "value", "reject_reason")
    writer = rejects.writeStream.format("parquet").option("path", f"{folder}/rejects").option("checkpointLocation", f"{folder}/rejects-checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait for several ``availableNow`` queries; then re-raise the first failure, if any."""
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException:
            pass
    for query in queries:
        run_to_end(query)
