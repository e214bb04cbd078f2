"""The physical plans have the shape that scales: one JSON parse per
message, hash joins for lookups, pushed-down filters, no Python on rows."""

from txnpulse.operators.orders import decode_orders, geolocate
from txnpulse.operators.recharge import decode_recharge, enrich_province, recharge_filter
from txnpulse.plans import batch
from txnpulse.plans import inputs as I
from txnpulse.sources.feeds import read_from_offsets


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_json_parse_per_message(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    facts = decode_recharge(recharge_filter(I.feed(spark, folder, "recharge_feed"))).facts
    text = plan(facts.where("success AND fee > 10"))
    assert text.count("from_json") == 1


def test_range_lookup_is_a_hash_join(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    located = geolocate(decode_orders(I.feed(spark, folder, "order_feed")).facts, I.ip_ranges(spark, folder).table)
    text = plan(located)
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_province_lookup_is_broadcast(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    facts = decode_recharge(recharge_filter(I.feed(spark, folder, "recharge_feed"))).facts
    text = plan(enrich_province(facts, I.provinces(spark, folder).table))
    assert "BroadcastHashJoin" in text


def test_offset_read_pushes_filters_to_parquet(spark, data_dir):
    feed = I.feed(spark, f"{data_dir}/sf0.001", "recharge_feed")
    text = plan(read_from_offsets(feed, {0: 10, 2: 20}))
    assert "PushedFilters" in text and "record_offset" in text.split("PushedFilters")[1][:400]


def test_no_python_on_the_row_path(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for fn in (batch.recharge_daily_overview, batch.order_region_revenue, batch.topup_monthly_average,
               batch.token_count):
        text = plan(fn(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(batch.partition_offset_audit(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<topic:string,topic_partition:int,record_offset:bigint>" in text


def test_broadcast_needs_a_checked_size(spark):
    from txnpulse.config import broadcast_if_small

    small = spark.range(100).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_rows = facts.join(broadcast_if_small(small, max_rows=500), "k")
        too_many_rows = facts.join(broadcast_if_small(big, max_rows=500), "k")
        too_many_bytes = facts.join(broadcast_if_small(small, max_rows=500, max_bytes=10), "k")
        assert "BroadcastHashJoin" in plan(by_rows)
        assert "BroadcastHashJoin" not in plan(too_many_rows)
        assert "BroadcastHashJoin" not in plan(too_many_bytes)
        assert by_rows.count() == 100 and too_many_rows.count() == 1000 and too_many_bytes.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
