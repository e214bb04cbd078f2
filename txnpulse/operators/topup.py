"""Phone top-ups: decoding JSON messages into facts.

A top-up is one JSON object with ``openid``, ``phoneNum``, ``money``,
``date`` (an ISO-8601 instant), ``lat`` and ``log`` (longitude).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnpulse.functions.parsing import finite_double, iso_instant, json_object, money_cents
from txnpulse.operators.decoded import Decoded, message_columns, split_parsed
from txnpulse.schemas import TOPUP_JSON_SCHEMA

TOPUP_FACT_COLUMNS = [
    "topic_partition",
    "record_offset",
    "open_id",
    "phone",
    "amount",
    "event_time",
    "lat",
    "lon",
]


def parse_topup(feed: DataFrame) -> DataFrame:
    """Parse every message once; mark invalid ones with the first reason
    that applies: ``not_json``, ``no_phone`` (absent, null or empty),
    ``bad_money`` (not a plain decimal number) or ``bad_date`` (not an
    ISO-8601 instant with a zone, or no real time).

    The phone is kept exactly as written; amounts are rounded half up to
    cents and negatives are kept; coordinates that are empty, not numeric or
    not finite become null.
    """
    j = json_object(F.col("value"), TOPUP_JSON_SCHEMA)
    message = message_columns(feed)
    parsed = feed.select(*message, F.explode(j).alias("j"))
    phone = F.col("j.phoneNum")
    amount = money_cents(F.trim(F.col("j.money")))
    event_time = iso_instant(F.col("j.date"))
    reason = (
        F.when(F.col("j").isNull(), F.lit("not_json"))
        .when(phone.isNull() | (phone == F.lit("")), F.lit("no_phone"))
        .when(amount.isNull(), F.lit("bad_money"))
        .when(event_time.isNull(), F.lit("bad_date"))
    )
    return parsed.select(
        *message,
        F.col("j.openid").alias("open_id"),
        phone.alias("phone"),
        amount.alias("amount"),
        event_time.alias("event_time"),
        finite_double(F.col("j.lat")).alias("lat"),
        finite_double(F.col("j.log")).alias("lon"),
        reason.alias("reject_reason"),
    )


def decode_topup(feed: DataFrame) -> Decoded:
    """Top-up messages into facts and rejects (see ``parse_topup``)."""
    return split_parsed(parse_topup(feed), TOPUP_FACT_COLUMNS)
