"""Streaming jobs, running totals and store merges against reference SQL.

Each query runs to the end over the odd tables; a stream's final totals
must equal the whole-table result the SQL states."""

import pytest

from tests.compare import diff, duckdb_rows, normalize
from txnpulse.plans import streams, stores
from txnpulse.plans.reference_sql import reference_sql

CASES = {
    "recharge_monitor_job": (streams.recharge_monitor_job, "recharge_monitor_job"),
    "topup_monitor_job": (streams.topup_monitor_job, "topup_monitor_job"),
    "shop_order_job": (streams.shop_order_job, "shop_order_job"),
    "recharge_unique_orders_job": (streams.recharge_unique_orders_job, "recharge_unique_orders_job"),
    "final_hours_job": (streams.final_hours_job, "final_hours_job"),
    "fact_archive_job": (streams.fact_archive_job, "fact_archive_job"),
    "word_count_from_latest": (streams.word_count_from_latest, "word_count_from_latest"),
    "recharge_overview_stream": (streams.recharge_overview_stream, "recharge_daily_overview"),
    "province_hourly_volume_stream": (streams.province_hourly_volume_stream, "province_hourly_volume"),
    "top_provinces_stream": (streams.top_provinces_stream, "top_provinces"),
    "order_daily_revenue_stream": (streams.order_daily_revenue_stream, "order_daily_revenue"),
    "order_hourly_window_revenue": (streams.order_hourly_window_revenue, "order_hourly_window_revenue"),
    "topup_daily_total_stream": (streams.topup_daily_total_stream, "topup_daily_total"),
    "topup_monthly_average_stream": (streams.topup_monthly_average_stream, "topup_monthly_average"),
    "running_token_count": (streams.running_token_count, "token_count"),
    "recharge_store_merge": (stores.recharge_store_merge, "recharge_store_merge"),
    "order_store_merge": (stores.order_store_merge, "order_store_merge"),
    "topup_day_store_merge": (stores.topup_day_store_merge, "topup_day_store_merge"),
    "topup_month_store_merge": (stores.topup_month_store_merge, "topup_month_store_merge"),
    "province_tables_upsert": (stores.province_tables_upsert, "province_tables_upsert"),
    "hour_money_upsert": (stores.hour_money_upsert, "hour_money_upsert"),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    fn, sql = CASES[name]
    folder = f"{data_dir}/odd"
    df = fn(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(folder, reference_sql(sql))
    assert df.columns == cols
    assert normalize(got) == normalize(expected), diff(got, expected)


def test_store_merge_applied_twice_is_unchanged(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    once = stores.merge_order_totals(spark, folder, work=scratch).content()
    first = normalize([tuple(r) for r in once.collect()])
    again = stores.merge_order_totals(spark, folder, work=scratch).content()
    assert normalize([tuple(r) for r in again.collect()]) == first


def test_key_prefix_goes_before_every_key(spark, data_dir):
    folder = f"{data_dir}/odd"
    df = stores.topup_day_store_merge(spark, folder, key_prefix="app1:")
    keys = [r.store_key for r in df.collect()]
    assert keys and all(k.startswith("app1:phone:daymoney:") for k in keys)


def test_province_tables_ignore_a_run_applied_again(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    tables = stores.upsert_province_tables(spark, folder, scratch)
    first = normalize([tuple(r) for r in tables.rows().collect()])
    tables.ledger.compact()
    assert normalize([tuple(r) for r in tables.rows().collect()]) == first
    again = stores.upsert_province_tables(spark, folder, scratch).rows()
    assert normalize([tuple(r) for r in again.collect()]) == first
    alone = spark.read.parquet(f"{scratch}/entries/run=first/table_name=proviAndFail")
    assert alone.columns == ["province", "c_time", "counts", "chargefee"] and alone.count() > 0
