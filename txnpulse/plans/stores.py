"""Merging one run's totals into the existing stores.

Each function computes the run's totals from the feed, merges them into the
store content found in the folder (``store_hashes`` or ``hour_money``) and
returns the content after the merge.  Merges are recorded per run id in a
ledger under the session's checkpoint folder, so applying the same run
again leaves the content unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.config import new_run_folder
from txnpulse.operators import metrics as M
from txnpulse.operators.recharge import decode_recharge, enrich_province, recharge_filter
from txnpulse.plans import inputs as I
from txnpulse.sinks.kv_store import (
    KeyValueStore,
    month_hashes_with_mean,
    order_hash_entries,
    recharge_hash_entries,
    topup_day_entries,
    topup_month_entries,
    with_prefixes,
)
from txnpulse.sinks.sql_table import HourMoneyTable, ProvinceTables


def _store(spark: SparkSession, folder: str, work: str | None, name: str) -> KeyValueStore:
    return KeyValueStore(spark, work or new_run_folder(spark, name), I.store_dump(spark, folder))


def _in_cents(content: DataFrame) -> DataFrame:
    return content.withColumn("value", F.col("value").cast("decimal(38,2)"))


def merge_recharge_totals(spark: SparkSession, folder: str, key_prefix: str = "", run_id: str = "run",
                          work: str | None = None) -> KeyValueStore:
    m = M.recharge_metrics_from_grain(M.recharge_grain(I.recharge_facts(spark, folder)))
    store = _store(spark, folder, work, "recharge-store")
    store.merge(recharge_hash_entries(m["daily_overview"], m["minute_trend"], key_prefix), run_id)
    return store


def recharge_store_merge(spark: SparkSession, folder: str, key_prefix: str = "") -> DataFrame:
    """Day and minute recharge hashes after adding this run's totals."""
    store = merge_recharge_totals(spark, folder, key_prefix)
    return _in_cents(with_prefixes(store.content(), [f"{key_prefix}order:dayall:", f"{key_prefix}order:minall:"]))


def merge_order_totals(spark: SparkSession, folder: str, key_prefix: str = "", run_id: str = "run",
                       work: str | None = None) -> KeyValueStore:
    m = M.order_metrics_from_grain(M.order_grain(I.located_orders(spark, folder)))
    store = _store(spark, folder, work, "order-store")
    store.merge(order_hash_entries(m["daily_revenue"], m["category_count"], m["region_revenue"], key_prefix), run_id)
    return store


def order_store_merge(spark: SparkSession, folder: str, key_prefix: str = "") -> DataFrame:
    """Shop day, category and region hashes after adding this run's totals."""
    store = merge_order_totals(spark, folder, key_prefix)
    return _in_cents(
        with_prefixes(store.content(), [f"{key_prefix}order:day:", f"{key_prefix}order:fac:", f"{key_prefix}order:local:"])
    )


def merge_topup_days(spark: SparkSession, folder: str, key_prefix: str = "", run_id: str = "run",
                     work: str | None = None) -> KeyValueStore:
    m = M.topup_metrics_from_grain(M.topup_grain(I.topup_facts(spark, folder)))
    store = _store(spark, folder, work, "topup-day-store")
    store.merge(topup_day_entries(m["daily_total"], key_prefix), run_id)
    return store


def topup_day_store_merge(spark: SparkSession, folder: str, key_prefix: str = "") -> DataFrame:
    """Calendar-day top-up scalars after adding this run's money."""
    store = merge_topup_days(spark, folder, key_prefix)
    pattern = "^" + re.escape(key_prefix) + r"phone:daymoney:[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    return _in_cents(store.content().where(F.col("store_key").rlike(pattern) & F.col("field").isNull()))


def merge_topup_months(spark: SparkSession, folder: str, key_prefix: str = "", run_id: str = "run",
                       work: str | None = None) -> KeyValueStore:
    m = M.topup_metrics_from_grain(M.topup_grain(I.topup_facts(spark, folder)))
    store = _store(spark, folder, work, "topup-month-store")
    store.merge(topup_month_entries(m["monthly_average"], key_prefix), run_id)
    return store


def topup_month_store_merge(spark: SparkSession, folder: str, key_prefix: str = "") -> DataFrame:
    """Per-phone month hashes (money, count, cumulative avg) after the merge."""
    return month_hashes_with_mean(merge_topup_months(spark, folder, key_prefix), key_prefix)


def upsert_hour_money(spark: SparkSession, folder: str, run_id: str = "run", work: str | None = None) -> HourMoneyTable:
    volume = M.recharge_metrics_from_grain(M.recharge_grain(I.recharge_facts(spark, folder)))["hourly_volume"]
    table = HourMoneyTable(spark, work or new_run_folder(spark, "hour-money"), I.hour_money_table(spark, folder))
    table.upsert(volume, run_id)
    return table


def hour_money_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The hour_money table after adding this run's successful totals."""
    return upsert_hour_money(spark, folder).rows()


SECOND_RUN_FROM = "2026-03-16 00:00:00"


def upsert_province_tables(spark: SparkSession, folder: str, work: str | None = None, second_run_from: str = SECOND_RUN_FROM) -> ProvinceTables:
    """Fill the province tables in two runs: messages that arrived before a time (UTC), then all others."""
    tables = ProvinceTables(spark, work or new_run_folder(spark, "province-tables"))
    feed, provinces = I.feed(spark, folder, "recharge_feed"), I.provinces(spark, folder).table
    early = F.col("record_ts") < F.lit(second_run_from).cast("timestamp")
    for run_id, part in (("first", feed.where(early)), ("second", feed.where(~early))):
        facts = enrich_province(decode_recharge(recharge_filter(part)).facts, provinces)
        tables.upsert(M.recharge_metrics_from_grain(M.recharge_grain(facts)), run_id)
    return tables


def province_tables_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The three tables of recharge failures and volumes per province after two runs."""
    return upsert_province_tables(spark, folder).rows()
