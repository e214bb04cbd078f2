"""An archive of decoded facts, kept by the day on which they happened.

A micro-batch holds messages of many days, as some arrive late.  Its facts go to
``<folder>/facts/day=<yyyyMMdd>/batch=<id>``, so one day can be read without the
others.  If a batch is processed again after a failure, it replaces exactly the
folders that it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from txnpulse.streaming.runner import BatchHook, BatchLog, run_id, start


class FactArchive:
    """Archives one feed.

    ``parse`` turns messages into rows with a ``reject_reason``, and ``finish``
    turns those without one into the facts to keep, ``event_time`` included.
    Messages with a reason are archived apart, with their reasons.
    """

    def __init__(self, spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame],
                 on_batch_written: BatchHook | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.parse = parse
        self.finish = finish
        self.rejects_log = BatchLog(spark, f"{self.folder}/rejects")
        self.on_batch_written = on_batch_written

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        parsed = self.parse(batch).persist()
        try:
            rejects = parsed.where("reject_reason is not null")
            self.rejects_log.write(rejects.select("topic_partition", "record_offset", "value", "reject_reason"), batch_id)
            facts = self.finish(parsed.where("reject_reason is null").drop("reject_reason", "value"))
            dated = facts.withColumn("day", F.date_format("event_time", "yyyyMMdd")).withColumn("batch", F.lit(run_id(batch_id)))
            # Rebalancing gives a day few files, yet splits a day that holds most of a batch.
            (dated.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch").parquet(f"{self.folder}/facts"))
        finally:
            parsed.unpersist()
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return start(stream, self._write, f"{self.folder}/checkpoint", "append", trigger)

    def facts(self) -> DataFrame:
        """All archived facts; a condition on ``day`` reads only the folders of those days."""
        found = self.spark.read.parquet(f"{self.folder}/facts").schema
        as_text = StructType([StructField(f.name, StringType()) if f.name == "day" else f for f in found])
        return self.spark.read.schema(as_text).parquet(f"{self.folder}/facts").drop("batch")

    def rejects(self) -> DataFrame | None:
        return self.rejects_log.read()
