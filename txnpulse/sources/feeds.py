"""Broker feeds as tables and as streams.

Every reader returns the same envelope columns (``FEED_SCHEMA``): topic,
topic_partition, record_offset, record_ts, msg_key and value as text.  The
schema is declared, never inferred, so a schema drift fails loudly instead
of silently changing types.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.config import is_file, path_exists
from txnpulse.schemas import FEED_SCHEMA, STORE_SCHEMA

ENVELOPE_COLUMNS = ["topic", "topic_partition", "record_offset", "record_ts", "msg_key", "value"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A feed stored as Parquet (a file or a folder), read in full."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _stream_glob(spark: SparkSession, path: str) -> str:
    """The file source lists folders; a single file is named by a glob that
    matches exactly that file."""
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}" if head and "*" not in tail and is_file(spark, path) else path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed landed as Parquet files, read as a stream.

    New files in the folder are picked up by later micro-batches; the source
    records which files each batch read in the checkpoint, so a restarted
    query replays exactly the same files for an unfinished batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_glob(spark, path))


def fixed_start(feed: DataFrame, moment: datetime, folder: str) -> DataFrame:
    """Where a job that starts at ``moment`` begins in each partition, found once and kept in ``<folder>/start``.

    One row per partition with messages before the moment: the offset of the
    last of them.  A job restarted with the same folder gets the same rows, so
    messages that arrived while it was down are read.
    """
    spark, path = feed.sparkSession, f"{folder.rstrip('/')}/start"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        before = feed.where(F.col("record_ts") < F.lit(moment))
        last = before.groupBy("topic", "topic_partition").agg(F.max("record_offset").alias("last_offset"))
        last.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema("topic string, topic_partition int, last_offset long").parquet(path)


def after_start(stream: DataFrame, start: DataFrame) -> DataFrame:
    """Messages beyond the start of their partition; a partition without a start is read whole."""
    named = start.select("topic", "topic_partition", F.col("last_offset").alias("_last"))
    # One row per partition of a topic, so every task can hold them all.
    joined = stream.join(F.broadcast(named), ["topic", "topic_partition"], "left")
    return joined.where("_last is null or record_offset > _last").select(*stream.columns)


def store_dump_stream(spark: SparkSession, path: str) -> DataFrame:
    """A key-value store's dump as a stream, all of it in the first micro-batch."""
    return spark.readStream.schema(STORE_SCHEMA).parquet(_stream_glob(spark, path))


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str] | None = None,
    starting_offsets: str | Mapping[int, int] = "earliest",
    topic: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source.

    With ``topics`` the query subscribes from ``starting_offsets``
    ("earliest" or "latest").  With ``topic`` and a mapping of partition to
    offset it is assigned exactly those partitions from those offsets, as a
    resumed job is.  ``max_offsets_per_trigger`` caps one micro-batch in
    total over all partitions.
    """
    opts: dict[str, str] = {"kafka.bootstrap.servers": bootstrap_servers, "failOnDataLoss": "true"}
    if isinstance(starting_offsets, Mapping):
        if not topic:
            raise ValueError("assigning partitions needs the topic name")
        parts = sorted(int(p) for p in starting_offsets)
        opts["assign"] = json.dumps({topic: parts})
        opts["startingOffsets"] = json.dumps({topic: {str(p): int(starting_offsets[p]) for p in parts}})
    else:
        if not topics:
            raise ValueError("subscribing needs at least one topic")
        opts["subscribe"] = ",".join(topics)
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def envelope(raw: DataFrame) -> DataFrame:
    """Kafka source rows as the envelope columns, with payloads as text."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def topic_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str], starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Subscribe to topics on a broker and read them as text messages."""
    opts = kafka_options(bootstrap_servers, topics=topics, starting_offsets=starting_offsets,
                         max_offsets_per_trigger=max_offsets_per_trigger, min_partitions=min_partitions)
    return envelope(spark.readStream.format("kafka").options(**opts).load())


def topic_stream_from_offsets(spark: SparkSession, bootstrap_servers: str, topic: str,
                              starts: Mapping[int, int]) -> DataFrame:
    """Read only the named partitions of a topic, each from its own offset."""
    opts = kafka_options(bootstrap_servers, topic=topic, starting_offsets=starts)
    return envelope(spark.readStream.format("kafka").options(**opts).load())


def offsets_predicate(starts: Mapping[int, int]) -> Column:
    """Rows of the named partitions at or after each partition's start.

    Written as a plain predicate so Parquet row groups outside the ranges
    are skipped by their offset statistics.
    """
    cond = F.lit(False)
    for part, start in sorted(starts.items()):
        cond = cond | ((F.col("topic_partition") == F.lit(int(part))) & (F.col("record_offset") >= F.lit(int(start))))
    return cond


def read_from_offsets(feed: DataFrame, starts: Mapping[int, int]) -> DataFrame:
    """The messages of the named partitions from the given offsets on."""
    return feed.where(offsets_predicate(starts)).select("topic_partition", "record_offset", "record_ts", "value")


def resume_offsets_every_other_partition(feed: DataFrame, skip: int = 100) -> dict[int, int]:
    """Start offsets for a resumed read: each even-numbered partition present,
    from its own smallest offset plus ``skip``.

    The result holds one entry per partition (broker metadata, a few rows),
    so it is brought to the driver to build the read predicate.
    """
    rows = (
        feed.where(F.col("topic_partition") % 2 == 0)
        .groupBy("topic_partition")
        .agg(F.min("record_offset").alias("first_offset"))
        .collect()
    )
    return {int(r["topic_partition"]): int(r["first_offset"]) + skip for r in rows}


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """A line-delimited log file (or folder of them) as one row per line.

    Lines end at '\\n' only; a carriage return stays part of its line.
    """
    return spark.read.option("lineSep", "\n").text(path)


def stream_log_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files landing in a folder, one row per line."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(path)
