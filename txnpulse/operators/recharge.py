"""Recharge notifications: filtering, decoding, province lookup, outcomes.

A notification is one JSON object.  The fields read are ``serviceName``,
``bussinessRst`` (result code, ``0000`` is success), ``chargefee``,
``requestId`` (starts with the event time as ``yyyyMMddHHmm``) and
``provinceCode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.config import broadcast_if_small
from txnpulse.functions.parsing import compact_minute_instant, json_object, money_cents
from txnpulse.operators.decoded import Decoded, message_columns, split_parsed
from txnpulse.schemas import MONEY, RECHARGE_JSON_SCHEMA

# The service name of a recharge notification.
RECHARGE_SERVICE = "reChargeNotifyReq"

# The result code of a successful recharge; anything else is a failure.
SUCCESS_CODE = "0000"

RECHARGE_FACT_COLUMNS = [
    "topic_partition",
    "record_offset",
    "request_id",
    "province_code",
    "success",
    "fee",
    "day",
    "hour",
    "minute",
    "event_time",
]


def recharge_filter(feed: DataFrame) -> DataFrame:
    """Messages whose raw text mentions the recharge service name anywhere.

    This is a plain substring test on the undecoded text (cheap, and it
    runs before any JSON parsing); a mention in another field counts.
    """
    return feed.where(F.col("value").contains(RECHARGE_SERVICE))


def recharge_filter_strict(feed: DataFrame) -> DataFrame:
    """Messages that are JSON objects whose top-level ``serviceName`` is
    exactly the recharge service name."""
    schema = T.StructType([T.StructField("serviceName", T.StringType())])
    j = json_object(F.col("value"), schema)
    return (
        feed.select("*", F.explode(j).alias("_j"))
        .where(F.col("_j.serviceName") == F.lit(RECHARGE_SERVICE))
        .drop("_j")
    )


def parse_recharge(kept: DataFrame) -> DataFrame:
    """Parse each kept message once and work out its fact columns and, for
    an invalid one, the first reason that applies.

    Reasons, in order: ``not_json`` (no JSON object), ``no_result`` (result
    code absent or null), ``bad_request_id`` (the first 12 characters of the
    request id are no real UTC minute), ``bad_fee`` (a success whose fee is
    not a plain decimal number).  A failure's fee is never read, so an
    unreadable fee on a failure is valid and counts 0.00.

    The JSON is parsed inside a generator (``explode`` of a one-element
    array): later filters on its fields cannot be pushed below it, so the
    plan holds exactly one ``from_json`` per message.
    """
    j = json_object(F.col("value"), RECHARGE_JSON_SCHEMA)
    message = message_columns(kept)
    parsed = kept.select(*message, F.explode(j).alias("j"))
    request_id = F.col("j.requestId")
    minute = F.substring(request_id, 1, 12)
    event_time = compact_minute_instant(minute)
    success = F.col("j.bussinessRst") == F.lit(SUCCESS_CODE)
    fee = money_cents(F.trim(F.col("j.chargefee")))
    reason = (
        F.when(F.col("j").isNull(), F.lit("not_json"))
        .when(F.col("j.bussinessRst").isNull(), F.lit("no_result"))
        .when(event_time.isNull(), F.lit("bad_request_id"))
        .when(success & fee.isNull(), F.lit("bad_fee"))
    )
    return parsed.select(
        *message,
        request_id.alias("request_id"),
        F.col("j.provinceCode").alias("province_code"),
        F.coalesce(success, F.lit(False)).alias("success"),
        F.when(success, fee).otherwise(F.lit(0).cast(MONEY)).alias("fee"),
        F.substring(request_id, 1, 8).alias("day"),
        F.substring(request_id, 1, 10).alias("hour"),
        minute.alias("minute"),
        event_time.alias("event_time"),
        reason.alias("reject_reason"),
    )


def decode_recharge(kept: DataFrame) -> Decoded:
    """Kept messages into recharge facts and rejects (see ``parse_recharge``)."""
    return split_parsed(parse_recharge(kept), RECHARGE_FACT_COLUMNS)


def enrich_province(facts: DataFrame, provinces: DataFrame, checked: bool = False) -> DataFrame:
    """Attach the province name by exact code lookup; a null, empty, unknown
    or refused code gets the empty name ''.

    The dictionary holds each code once, so this left join keeps one row
    per fact.  It is broadcast after a size check, which also keeps the hot
    province code (a large share of all facts) away from any shuffle.
    """
    dim = provinces if checked else broadcast_if_small(provinces)
    return facts.join(dim, "province_code", "left").withColumn(
        "province", F.coalesce(F.col("province"), F.lit(""))
    )


def successful(facts: DataFrame) -> DataFrame:
    """Successful recharge facts: the input of the volume metrics."""
    return facts.where(F.col("success"))


def failed(facts: DataFrame) -> DataFrame:
    """Failed recharge facts: the input of the failure metrics."""
    return facts.where(~F.col("success"))
