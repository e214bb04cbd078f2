"""Final figures of each hour, published once and never changed.

An hour closes some time after its end, by the broker's clock.  A fact that the
broker stored before its hour closed counts in the hour's figures; a later one goes
to a table of late facts.  Both follow from the message alone, so neither batch
boundaries nor the order in which partitions are read change a figure.

An hour may be published as soon as no fact of it can still be unread: when every
partition has been read beyond its closing time, or when the whole feed has been
read and its newest message is beyond that time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.config import committed_runs, path_exists, remove_folder
from txnpulse.schemas import MONEY_TOTAL
from txnpulse.streaming.runner import BatchHook, BatchLog, run_all, run_id, start

WAITING_HOURS = 24

STATE_SCHEMA = f"window_start timestamp, orders long, money {MONEY_TOTAL.simpleString()}, topic_partition int, newest timestamp, kind string"
OPEN, FINAL, READ = "open", "final", "read"


class FinalHours:
    """Publishes the hours of one feed under ``folder``.

    ``parse`` turns messages into rows with ``event_time``, ``record_ts``, the
    money column named ``money`` and a ``reject_reason``.  With ``partitions``, the
    number of the topic's partitions, hours are published while the job runs;
    without it, when it has read the whole feed.

    Each batch writes one folder ``hours/run=<batch>``: hours still open, hours that
    it publishes, and how far each partition has been read.  It starts from the
    folder before its own, so a repeated batch writes the same rows again.
    """

    def __init__(self, spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame], money: str,
                 waiting_hours: int = WAITING_HOURS, partitions: int | None = None, on_batch_written: BatchHook | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.parse = parse
        self.money = money
        self.waiting_hours = int(waiting_hours)
        self.partitions = partitions
        self.on_batch_written = on_batch_written
        self.late_log = BatchLog(spark, f"{self.folder}/late")
        self.rejects_log = BatchLog(spark, f"{self.folder}/rejects")
        self._written: list[str] = []

    def _closing(self) -> Column:
        return F.col("window_start") + F.expr(f"INTERVAL '{1 + self.waiting_hours}' HOUR")

    def _state(self, run: str | None = None) -> DataFrame:
        """What the newest folder before ``run`` says, hours that it published left out."""
        before = [path for path in committed_runs(self.spark, f"{self.folder}/hours") if run is None or path.rsplit("run=", 1)[1] < run]
        if not before:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        rows = self.spark.read.schema(STATE_SCHEMA).option("basePath", before[-1]).parquet(before[-1])
        return rows.where(F.col("kind") != FINAL)

    def _publish(self, hours: DataFrame, read: DataFrame, upto: int | None, run: str) -> None:
        """Write open hours, those that close at ``upto`` (microseconds) or before as final, and the positions."""
        closed = F.lit(False) if upto is None else F.unix_micros(self._closing()) <= upto
        rows = hours.withColumn("kind", F.when(closed, FINAL).otherwise(OPEN)).unionByName(read.withColumn("kind", F.lit(READ)), allowMissingColumns=True)
        path = f"{self.folder}/hours/run={run}"
        # Some rows for each hour that is open: one file of each kind is enough.
        rows.coalesce(1).write.mode("overwrite").partitionBy("kind").parquet(path)
        self._written.append(path)
        if len(self._written) > 2:
            old = self._written.pop(0)
            published = path_exists(self.spark, f"{old}/kind={FINAL}")
            for path in [f"{old}/kind={kind}" for kind in (OPEN, READ)] if published else [old]:
                remove_folder(self.spark, path)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        before = self._state(run_id(batch_id))
        parsed = self.parse(batch).persist()
        try:
            self.rejects_log.write(parsed.where("reject_reason is not null").select("topic_partition", "record_offset", "value", "reject_reason"), batch_id)
            facts = parsed.where("reject_reason is null").select(
                "topic_partition", "record_offset", "record_ts", "event_time", F.date_trunc("hour", "event_time").alias("window_start"), F.col(self.money).alias("money"))
            on_time = F.col("record_ts") < self._closing()
            self.late_log.write(facts.where(~on_time), batch_id)
            new = facts.where(on_time).groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"), F.sum("money").cast(MONEY_TOTAL).alias("money"))
            hours = (before.where(F.col("kind") == OPEN).select("window_start", "orders", "money").unionByName(new)
                     .groupBy("window_start").agg(F.sum("orders").alias("orders"), F.sum("money").cast(MONEY_TOTAL).alias("money")))
            # Every message moves the clock, whether it can be decoded or not.
            seen = batch.groupBy("topic_partition").agg(F.max("record_ts").alias("newest"))
            read = (before.where(F.col("kind") == READ).select("topic_partition", "newest").unionByName(seen)
                    .groupBy("topic_partition").agg(F.max("newest").alias("newest"))).persist()
            slowest, count = read.agg(F.unix_micros(F.min("newest")), F.count(F.lit(1))).first()
            self._publish(hours, read, slowest if self.partitions and count >= self.partitions else None, run_id(batch_id))
            read.unpersist()
        finally:
            parsed.unpersist()
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id)

    def start(self, stream: DataFrame, trigger: dict | None = None):
        return start(stream, self._write, f"{self.folder}/checkpoint", "append", trigger)

    def publish_read(self) -> None:
        """Publish what has closed by the newest message.  Call it only when all that the feed holds has been read."""
        done = committed_runs(self.spark, f"{self.folder}/hours")
        if not done or done[-1].endswith("-end"):
            return
        state = self._state()
        read = state.where(F.col("kind") == READ).select("topic_partition", "newest")
        hours = state.where(F.col("kind") == OPEN).select("window_start", "orders", "money")
        # The name sorts after the last batch and before the next one.
        self._publish(hours, read, read.agg(F.unix_micros(F.max("newest"))).first()[0], f"{done[-1].rsplit('run=', 1)[1]}-end")

    def final(self) -> DataFrame:
        """Published hours: start, orders and money, one row for each, written once."""
        folder = f"{self.folder}/hours"
        rows = self.spark.read.schema(STATE_SCHEMA).option("basePath", folder).parquet(*committed_runs(self.spark, folder))
        return rows.where(F.col("kind") == FINAL).select("window_start", "orders", "money")

    def late(self) -> DataFrame:
        """Facts that arrived after their hour had closed."""
        return self.late_log.read().drop("batch_id")

    def rejects(self) -> DataFrame | None:
        return self.rejects_log.read()

    def figures(self) -> DataFrame:
        """Final figures of each hour beside the orders and money that came too late for them."""
        none = F.lit(0).cast(MONEY_TOTAL)
        on_time = self.final().select("window_start", "orders", "money", F.lit(0).cast("long").alias("late_orders"), none.alias("late_money"))
        late = self.late().select("window_start", F.lit(0).cast("long").alias("orders"), none.alias("money"), F.lit(1).cast("long").alias("late_orders"), F.col("money").alias("late_money"))
        sums = [F.sum(c).cast(MONEY_TOTAL if "money" in c else "long").alias(c) for c in ("orders", "money", "late_orders", "late_money")]
        return on_time.union(late).groupBy("window_start").agg(*sums)


def publish_hours(jobs: list[tuple[FinalHours, DataFrame]]) -> None:
    """Read all feeds to their ends, side by side, and publish every hour that has closed."""
    run_all([job.start(stream) for job, stream in jobs])
    for job, _ in jobs:
        job.publish_read()
