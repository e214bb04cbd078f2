"""Publishing lines to a topic as unkeyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.sources.feeds import read_log_lines


def as_messages(lines: DataFrame, topic: str) -> DataFrame:
    """One unkeyed message per line: topic, msg_key null, value the line."""
    return lines.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("msg_key"), F.col("value").alias("value")
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages to a broker with Spark's Kafka sink (no key column)."""
    (
        messages.select("topic", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def publish_to_folder(messages: DataFrame, folder: str, topic: str, run_id: str) -> str:
    """Land messages as Parquet under ``<folder>/topic=<topic>/run=<run_id>``.

    A folder landing zone is what a file-stream consumer reads; writing per
    run in overwrite mode makes a re-published run replace itself.
    """
    target = f"{folder.rstrip('/')}/topic={topic}/run={run_id}"
    messages.where(F.col("topic") == F.lit(topic)).write.mode("overwrite").parquet(target)
    return target


def publish_log_file(spark: SparkSession, path: str, topic: str, folder: str | None = None,
                     bootstrap_servers: str | None = None, run_id: str = "run") -> DataFrame:
    """Publish every line of a log file as one unkeyed message.

    Empty lines are messages too.  With ``bootstrap_servers`` the messages go
    to the broker; otherwise they land under ``folder``, and the landed
    messages are returned.
    """
    messages = as_messages(read_log_lines(spark, path), topic)
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers)
        return messages
    if folder is None:
        raise ValueError("give a broker or a landing folder")
    target = publish_to_folder(messages, folder, topic, run_id)
    return spark.read.parquet(target).select("topic", "msg_key", "value")
