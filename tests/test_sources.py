"""Source options and envelopes for brokers, and the offset-range read."""

import json

from txnpulse.plans import batch
from txnpulse.sources.feeds import feed_stream, kafka_options, offsets_predicate, read_from_offsets
from txnpulse.plans import inputs as I
from txnpulse.streaming.runner import BatchLog, run_to_end, start


def test_subscribe_options():
    opts = kafka_options("b1:9092,b2:9092", topics=["recharge-notify", "phone-topup"], max_offsets_per_trigger=12000)
    assert opts["subscribe"] == "recharge-notify,phone-topup"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "12000"
    assert "assign" not in opts


def test_assign_from_offsets_options():
    opts = kafka_options("b1:9092", topic="txn-log", starting_offsets={2: 150, 0: 100})
    assert json.loads(opts["assign"]) == {"txn-log": [0, 2]}
    assert json.loads(opts["startingOffsets"]) == {"txn-log": {"0": 100, "2": 150}}
    assert "subscribe" not in opts


def test_read_from_offsets_keeps_named_partitions_only(spark, data_dir):
    feed = I.feed(spark, f"{data_dir}/odd", "recharge_feed")
    lows = {r.topic_partition: r.lo for r in feed.groupBy("topic_partition").agg({"record_offset": "min"})
            .withColumnRenamed("min(record_offset)", "lo").collect()}
    starts = {0: lows[0] + 5}
    got = read_from_offsets(feed, starts)
    assert {r.topic_partition for r in got.select("topic_partition").distinct().collect()} == {0}
    assert got.count() == feed.where(offsets_predicate(starts)).count()
    assert got.agg({"record_offset": "min"}).first()[0] == lows[0] + 5


def test_default_resume_reads_even_partitions(spark, data_dir):
    got = batch.feed_read_from_offsets(spark, f"{data_dir}/odd")
    parts = {r.topic_partition for r in got.select("topic_partition").distinct().collect()}
    assert parts and all(p % 2 == 0 for p in parts)


def test_one_file_of_another_file_system_is_read_as_a_stream(spark, data_dir, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.streamtest.link./in", f"file://{data_dir}/odd")
    stream = feed_stream(spark, "viewfs://streamtest/in/text_feed.parquet")
    log = BatchLog(spark, f"{scratch}/log")
    run_to_end(start(stream, log.write, f"{scratch}/checkpoint"))
    assert log.read().count() == spark.read.parquet(f"{data_dir}/odd/text_feed.parquet").count() > 0
