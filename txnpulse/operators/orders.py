"""Shop orders: space-separated lines ``time ip category item amount``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnpulse.config import broadcast_if_small, use_utc
from txnpulse.functions.parsing import compact_minute_instant, ipv4_to_number, money_cents
from txnpulse.operators.decoded import Decoded, message_columns, split_parsed
from txnpulse.sources.dictionaries import BUCKET_BITS, explode_buckets

ORDER_FACT_COLUMNS = [
    "topic_partition",
    "record_offset",
    "event_time",
    "day",
    "ip",
    "category",
    "item",
    "amount",
]


def parse_orders(feed: DataFrame) -> DataFrame:
    """Split each line on every single space (two spaces give an empty
    field; fields after the fifth are ignored) and mark invalid lines with
    the first reason that applies: ``short_line`` (null, or fewer than five
    fields), ``bad_time`` (field 0 is not 12 digits naming a real UTC
    minute) or ``bad_amount`` (field 4 is not a plain decimal number)."""
    parts = F.split(F.col("value"), " ", -1)
    order_time = F.get(parts, 0)
    event_time = compact_minute_instant(order_time)
    amount = money_cents(F.get(parts, 4))
    reason = (
        F.when(F.col("value").isNull() | (F.size(parts) < 5), F.lit("short_line"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    return feed.select(
        *message_columns(feed),
        event_time.alias("event_time"),
        F.substring(order_time, 1, 8).alias("day"),
        F.get(parts, 1).alias("ip"),
        F.get(parts, 2).alias("category"),
        F.get(parts, 3).alias("item"),
        amount.alias("amount"),
        reason.alias("reject_reason"),
    )


def decode_orders(feed: DataFrame) -> Decoded:
    """Order lines into facts and rejects (see ``parse_orders``)."""
    return split_parsed(parse_orders(feed), ORDER_FACT_COLUMNS)


def normalize_order_times(feed: DataFrame) -> DataFrame:
    """Each order line's compact time as epoch milliseconds and back, with
    its signed gap to the broker's arrival time.

    ``order_time`` is the text before the first space.  ``event_ms`` is null
    unless it is exactly 12 digits naming a real UTC minute, and then
    ``round_trip`` formats it back to the same text.  ``gap_ms`` is the
    arrival time minus the event time: positive for late lines, negative
    for clock skew.
    """
    use_utc(feed.sparkSession)
    order_time = F.substring_index(F.col("value"), " ", 1)
    event_ts = compact_minute_instant(order_time)
    event_ms = F.unix_millis(event_ts)
    record_ms = F.unix_millis(F.col("record_ts"))
    return feed.where(F.col("value").isNotNull()).select(
        "topic_partition",
        "record_offset",
        order_time.alias("order_time"),
        event_ms.alias("event_ms"),
        F.date_format(event_ts, "yyyyMMddHHmm").alias("round_trip"),
        record_ms.alias("record_ms"),
        (record_ms - event_ms).alias("gap_ms"),
    )


def range_lookup_table(ranges: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """Loaded ranges spread over their address buckets, ready to join."""
    return explode_buckets(ranges, bits).select("bucket", "ip_start", "ip_end", "region")


def geolocate(facts: DataFrame, ranges: DataFrame, bits: int = BUCKET_BITS, checked: bool = False) -> DataFrame:
    """Find each order's region from its IPv4 address.

    A plain ``between`` join would be a nested-loop join (facts x ranges).
    Instead both sides carry the address bucket ``ip >> bits``: the join is
    an equi-join on the bucket, with the inclusive bounds as a residual
    condition, so Spark plans a hash join.  Loaded ranges never overlap, so
    at most one range matches and every order keeps exactly one row; an
    invalid address or one in no range gets a null region.

    ``ranges`` are the validated ranges (ip_start, ip_end, region), or, with
    ``checked=True``, an already exploded and size-checked lookup table.
    """
    table = ranges if checked else broadcast_if_small(range_lookup_table(ranges, bits))
    with_num = facts.withColumn("ip_num", ipv4_to_number(F.col("ip"))).withColumn(
        "_bucket", F.shiftright(F.col("ip_num"), bits)
    )
    t = table.alias("r")
    joined = with_num.alias("f").join(
        t,
        (F.col("f._bucket") == F.col("r.bucket")) & F.col("f.ip_num").between(F.col("r.ip_start"), F.col("r.ip_end")),
        "left",
    )
    return joined.select("f.*", F.col("r.region").alias("region")).drop("_bucket")
