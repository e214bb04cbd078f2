"""Key-value stores that readers use while jobs write to them.

A job hands over the absolute totals of the entries that a micro-batch
changed, never increments.  Writing a batch twice therefore changes nothing,
and each store remembers the last batch of every writer: a batch that is not
newer is refused, so a replay or a job restarted from an old copy of its
checkpoint cannot bring back old totals.  For the same reason, a job that starts
over with a new checkpoint needs a new writer name.

``FolderStore`` keeps the entries as tables in a shared folder.
``ClientStore`` writes to a running store through a client in each task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.config import list_children, path_exists
from txnpulse.sinks.kv_store import STORE_KEYS, push_to_store, stored_values
from txnpulse.streaming.runner import LatestTable


class FolderStore:
    """Entries under ``path``: the first content, and one table of totals for each writer.

    Writers own disjoint keys.  Any session that reaches the folder reads the
    same entries.
    """

    compact_every = 50

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._writers: dict[str, LatestTable] = {}

    def _table(self, writer: str) -> LatestTable:
        if writer not in self._writers:
            self._writers[writer] = LatestTable(self.spark, f"{self.path}/writer={writer}", STORE_KEYS)
        return self._writers[writer]

    def fill(self, dump: DataFrame) -> None:
        """Take over the entries of an existing store; does nothing if that was done before."""
        if not path_exists(self.spark, f"{self.path}/first/_SUCCESS"):
            stored_values(dump).write.mode("overwrite").parquet(f"{self.path}/first")

    def write(self, writer: str, entries: DataFrame, batch_id: int) -> bool:
        """Set entries (``store_key``, ``field``, ``value``); False if the writer's batch is not new."""
        table = self._table(writer)
        if batch_id <= table.last_batch():
            return False
        table.write(entries.select(*STORE_KEYS, "value"), batch_id)
        if batch_id % self.compact_every == self.compact_every - 1:
            table.compact(batch_id)
        return True

    def content(self) -> DataFrame:
        """Every entry with its current value."""
        writers = [name[len("writer="):] for name in list_children(self.spark, self.path) if name.startswith("writer=")]
        parts = [self._table(name).read() for name in writers]
        rows = [part.withColumn("_written", F.lit(1)) for part in parts if part is not None]
        if path_exists(self.spark, f"{self.path}/first/_SUCCESS"):
            first = self.spark.read.parquet(f"{self.path}/first").groupBy(*STORE_KEYS).agg(F.sum("value").alias("value"))
            rows.append(first.withColumn("_written", F.lit(0)))
        if not rows:
            raise ValueError(f"no store content in {self.path}")
        every = rows[0]
        for more in rows[1:]:
            every = every.unionByName(more)
        return every.groupBy(*STORE_KEYS).agg(F.max_by("value", "_written").alias("value"))


class ClientStore:
    """A running store, reached through clients that ``client_factory`` makes.

    A client has ``hset(key, field, value)``, ``hget(key, field)`` and
    ``set(key, value)``, and may have ``pipeline()``.  The last batch of each
    writer is kept in the hash ``<key_prefix>writer:<writer>`` and is set after
    all tasks have written, so a batch cut off half-way is written again.
    """

    def __init__(self, client_factory: Callable[[], object], key_prefix: str = ""):
        self.client_factory = client_factory
        self.key_prefix = key_prefix

    def write(self, writer: str, entries: DataFrame, batch_id: int) -> bool:
        """Set entries (``store_key``, ``field``, ``value``); False if the writer's batch is not new."""
        client, marker = self.client_factory(), f"{self.key_prefix}writer:{writer}"
        last = client.hget(marker, "batch")
        if last is not None and batch_id <= int(last):
            return False
        push_to_store(entries, self.client_factory)
        client.hset(marker, "batch", str(batch_id))
        return True
