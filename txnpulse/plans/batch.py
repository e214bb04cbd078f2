"""Queries over whole input tables (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.config import shared_root

from txnpulse.operators import metrics as M
from txnpulse.operators.orders import decode_orders, geolocate, normalize_order_times
from txnpulse.operators.recharge import (
    decode_recharge,
    enrich_province,
    failed,
    recharge_filter,
    recharge_filter_strict,
    successful,
)
from txnpulse.operators.topup import decode_topup
from txnpulse.plans import inputs as I
from txnpulse.sources.feeds import read_from_offsets, resume_offsets_every_other_partition

FEEDS = ["recharge_feed", "topup_feed", "order_feed", "text_feed"]


def recharge_feed_read(spark: SparkSession, folder: str) -> DataFrame:
    """The recharge topic from its earliest offsets, every message as it is."""
    return I.feed(spark, folder, "recharge_feed").select(
        "topic", "topic_partition", "record_offset", "record_ts", "value"
    )


def feed_read_from_offsets(spark: SparkSession, folder: str, starts: dict[int, int] | None = None) -> DataFrame:
    """Named recharge partitions from given offsets, as a resumed job reads
    them; by default each even-numbered partition from its first offset
    plus 100."""
    f = I.feed(spark, folder, "recharge_feed")
    if starts is None:
        starts = resume_offsets_every_other_partition(f)
    return read_from_offsets(f, starts)


def recharge_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Recharge notifications found by a substring test on the raw text."""
    return recharge_filter(I.feed(spark, folder, "recharge_feed")).select("topic_partition", "record_offset", "value")


def recharge_filter_strict_query(spark: SparkSession, folder: str) -> DataFrame:
    """Recharge notifications whose JSON service name field matches exactly."""
    return recharge_filter_strict(I.feed(spark, folder, "recharge_feed")).select(
        "topic_partition", "record_offset", "value"
    )


def recharge_decode_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed recharge facts of the kept messages."""
    return decode_recharge(recharge_filter(I.feed(spark, folder, "recharge_feed"))).facts


def recharge_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Kept recharge messages that cannot be decoded, with the reason."""
    return decode_recharge(recharge_filter(I.feed(spark, folder, "recharge_feed"))).rejects


def province_dict_load(spark: SparkSession, folder: str) -> DataFrame:
    """The validated province code-to-name table."""
    return I.provinces(spark, folder).table


def province_dict_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Province lines that did not load, with the reason."""
    return I.provinces(spark, folder).rejects


def province_enrich_query(spark: SparkSession, folder: str) -> DataFrame:
    """Recharge facts with the province name attached."""
    kept = recharge_filter(I.feed(spark, folder, "recharge_feed"))
    facts = enrich_province(decode_recharge(kept).facts, I.provinces(spark, folder).table)
    return facts.select(
        "topic_partition", "record_offset", "province_code", "province", "success", "fee", "day", "hour", "minute"
    )


def recharge_failed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Failed recharge facts."""
    return failed(I.recharge_facts(spark, folder)).select("topic_partition", "record_offset", "province", "hour", "fee")


def recharge_successful_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Successful recharge facts."""
    return successful(I.recharge_facts(spark, folder)).select(
        "topic_partition", "record_offset", "province", "hour", "minute", "fee"
    )


def recharge_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_overview(I.recharge_facts(spark, folder))


def recharge_minute_trend(spark: SparkSession, folder: str) -> DataFrame:
    return M.minute_trend(I.recharge_facts(spark, folder))


def province_hourly_failures(spark: SparkSession, folder: str) -> DataFrame:
    return M.province_hourly_failures(I.recharge_facts(spark, folder))


def recharge_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return M.hourly_volume(I.recharge_facts(spark, folder))


def province_minute_volume(spark: SparkSession, folder: str) -> DataFrame:
    return M.province_minute_volume(I.recharge_facts(spark, folder))


def province_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return M.province_hourly_volume(I.recharge_facts(spark, folder))


def province_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.province_success_rate(I.recharge_facts(spark, folder))


def top_province_hours(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_province_hours(M.province_success_rate(I.recharge_facts(spark, folder)))


def top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_provinces(M.province_totals(I.recharge_facts(spark, folder)))


def recharge_rollup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the recharge metrics.  The metrics run separately over
    the same facts, so the narrow facts are written once to the checkpoint
    folder (which also cuts the lineage) instead of parsing the feed for
    every metric."""
    shared_root(spark)
    narrow = I.recharge_facts(spark, folder).select("province", "minute", "success", "fee").checkpoint(eager=True)
    facts = narrow.withColumn("day", F.substring("minute", 1, 8)).withColumn("hour", F.substring("minute", 1, 10))
    return M.rollup_checks(facts)


def topup_decode_query(spark: SparkSession, folder: str) -> DataFrame:
    return decode_topup(I.feed(spark, folder, "topup_feed")).facts


def topup_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return decode_topup(I.feed(spark, folder, "topup_feed")).rejects


def topup_daily_total(spark: SparkSession, folder: str) -> DataFrame:
    return M.topup_daily_total(I.topup_facts(spark, folder))


def topup_daily_total_cyclic(spark: SparkSession, folder: str) -> DataFrame:
    return M.topup_daily_total_cyclic(I.topup_facts(spark, folder))


def topup_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    return M.topup_monthly_average(I.topup_facts(spark, folder))


def topup_monthly_average_cyclic(spark: SparkSession, folder: str) -> DataFrame:
    return M.topup_monthly_average_cyclic(I.topup_facts(spark, folder))


def order_decode_query(spark: SparkSession, folder: str) -> DataFrame:
    return decode_orders(I.feed(spark, folder, "order_feed")).facts


def order_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return decode_orders(I.feed(spark, folder, "order_feed")).rejects


def order_time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_order_times(I.feed(spark, folder, "order_feed"))


def ip_range_load(spark: SparkSession, folder: str) -> DataFrame:
    return I.ip_ranges(spark, folder).table


def ip_range_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return I.ip_ranges(spark, folder).rejects


def ip_geolocate(spark: SparkSession, folder: str) -> DataFrame:
    return I.located_orders(spark, folder).select(
        "topic_partition", "record_offset", "ip", "ip_num", "region", "day", "category", "amount"
    )


def order_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return M.order_daily_revenue(I.order_facts(spark, folder))


def order_category_count(spark: SparkSession, folder: str) -> DataFrame:
    return M.order_category_count(I.order_facts(spark, folder))


def order_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return M.order_region_revenue(I.located_orders(spark, folder))


def order_revenue_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by day, from orders before the region lookup, against revenue by
    region after it: they differ if the lookup loses or doubles an order."""
    facts = I.order_facts(spark, folder)
    located = geolocate(facts, I.ip_ranges(spark, folder).table)
    return M.revenue_reconcile(M.order_daily_revenue(facts), M.order_region_revenue(located))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    return M.token_count(I.feed(spark, folder, "text_feed"))


def partition_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    feeds = [I.feed(spark, folder, name) for name in FEEDS]
    union = feeds[0]
    for f in feeds[1:]:
        union = union.unionByName(f)
    return M.partition_offsets(union)


def feed_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Feed quality: for each decoder input and reject reason, how many
    messages were quarantined and what share of the decoder's input that is.

    The decoder inputs are the kept recharge messages and every top-up and
    order message.  Each feed is parsed once; the three parsed streams are
    counted in one aggregate, and the shares are taken over its few rows.
    """
    from pyspark.sql import Window

    from txnpulse.operators.orders import parse_orders
    from txnpulse.operators.recharge import parse_recharge
    from txnpulse.operators.topup import parse_topup

    parsed = [
        ("recharge_feed", parse_recharge(recharge_filter(I.feed(spark, folder, "recharge_feed")))),
        ("topup_feed", parse_topup(I.feed(spark, folder, "topup_feed"))),
        ("order_feed", parse_orders(I.feed(spark, folder, "order_feed"))),
    ]
    tagged = None
    for name, df in parsed:
        part = df.select(F.lit(name).alias("feed"), "reject_reason")
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("feed", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))
    per_feed = Window.partitionBy("feed")
    return (
        counts.withColumn("messages", F.sum("rows").over(per_feed))
        .where(F.col("reject_reason").isNotNull())
        .select(
            "feed",
            "reject_reason",
            F.col("rows").alias("rejects"),
            "messages",
            (F.col("rows") / F.col("messages")).alias("share"),
        )
    )


def province_daily_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.province_daily_success_rate(I.recharge_facts(spark, folder))


def order_region_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return M.order_region_category_revenue(I.located_orders(spark, folder))


def recharge_rejects_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected recharge messages per reason and day of arrival."""
    return M.rejects_by_day(decode_recharge(recharge_filter(I.feed(spark, folder, "recharge_feed"))).parsed)


def feed_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late recharges, top-ups and orders reach the broker."""
    decoded = {
        "recharge": decode_recharge(recharge_filter(I.feed(spark, folder, "recharge_feed"))),
        "topup": decode_topup(I.feed(spark, folder, "topup_feed")),
        "order": decode_orders(I.feed(spark, folder, "order_feed")),
    }
    parts = [d.parsed.where("reject_reason is null").select(F.lit(source).alias("source"), "record_ts", "event_time") for source, d in decoded.items()]
    return M.lateness_profile(parts[0].union(parts[1]).union(parts[2]))
