"""Loading the input tables of a folder and the shared decoding steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnpulse.config import use_utc
from txnpulse.operators.orders import decode_orders, geolocate
from txnpulse.operators.recharge import decode_recharge, enrich_province, recharge_filter
from txnpulse.operators.topup import decode_topup
from txnpulse.schemas import HOUR_MONEY_SCHEMA, STORE_SCHEMA
from txnpulse.sources.dictionaries import Loaded, load_ip_ranges, load_province_dictionary, read_lines
from txnpulse.sources.feeds import read_feed


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, table_path(folder, name))


def provinces(spark: SparkSession, folder: str) -> Loaded:
    return load_province_dictionary(read_lines(spark, table_path(folder, "province_lines")))


def ip_ranges(spark: SparkSession, folder: str) -> Loaded:
    return load_ip_ranges(read_lines(spark, table_path(folder, "ip_range_lines")))


def store_dump(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(table_path(folder, "store_hashes"))


def hour_money_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HOUR_MONEY_SCHEMA).parquet(table_path(folder, "hour_money"))


def recharge_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid recharge facts with their province names."""
    kept = recharge_filter(feed(spark, folder, "recharge_feed"))
    return enrich_province(decode_recharge(kept).facts, provinces(spark, folder).table)


def topup_facts(spark: SparkSession, folder: str) -> DataFrame:
    return decode_topup(feed(spark, folder, "topup_feed")).facts


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    return decode_orders(feed(spark, folder, "order_feed")).facts


def located_orders(spark: SparkSession, folder: str) -> DataFrame:
    return geolocate(order_facts(spark, folder), ip_ranges(spark, folder).table)
