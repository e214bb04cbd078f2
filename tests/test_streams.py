"""Streams equal tables: the feed arrives in several files, one micro-batch
each, and the final totals equal the batch queries over the whole feed,
also after a stop and after a failure between writing and committing."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import normalize
from txnpulse.operators import metrics as M
from txnpulse.operators.orders import parse_orders
from txnpulse.plans import inputs as I
from txnpulse.plans import stores
from txnpulse.plans.streams import LIVE_FEEDS, fact_archives, final_hours, token_totals, unique_orders, words_from_latest
from txnpulse.schemas import FEED_SCHEMA
from txnpulse.sources.feeds import feed_stream
from txnpulse.streaming.final_hours import FinalHours
from txnpulse.streaming.jobs import RechargeMonitor, RunningTotals, ShopOrderJob, TopupMonitor, offset_report
from txnpulse.streaming.runner import run_to_end


def land(spark, folder, name, target, pieces=4, first=0, last=None):
    """Write a feed as ``pieces`` files by offset range (test input)."""
    f = I.feed(spark, folder, name)
    bounds = f.groupBy("topic_partition").agg(F.min("record_offset").alias("lo"), (F.max("record_offset") + 1).alias("hi"))
    cut = f.join(bounds, "topic_partition").withColumn(
        "seg", F.floor((F.col("record_offset") - F.col("lo")) * pieces / (F.col("hi") - F.col("lo"))).cast("int")
    )
    for n in range(first, pieces if last is None else last):
        cut.where(F.col("seg") == n).select(*f.columns).coalesce(1).write.parquet(f"{target}/seg-{n}")


def same(a, b) -> bool:
    return normalize([tuple(r) for r in a.collect()]) == normalize([tuple(r) for r in b.select(*a.columns).collect()])


def test_recharge_monitor_equals_batch_metrics(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    land(spark, folder, "recharge_feed", f"{scratch}/in")
    job = RechargeMonitor(spark, f"{scratch}/job", I.provinces(spark, folder).table,
                          store_dump=I.store_dump(spark, folder), hour_money=I.hour_money_table(spark, folder))
    run_to_end(job.start(feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)))
    facts = I.recharge_facts(spark, folder)
    assert same(job.metric("daily_overview"), M.daily_overview(facts))
    assert same(job.metric("province_minute_volume"), M.province_minute_volume(facts))
    assert same(job.metric("success_rate"), M.province_success_rate(facts))
    assert same(job.metric("hourly_failures"), M.province_hourly_failures(facts))
    assert same(job.top_provinces(), M.top_provinces(M.province_totals(facts)))
    assert same(job.top_province_hours(), M.top_province_hours(M.province_success_rate(facts)))
    assert same(job.province_tables.rows(), stores.upsert_province_tables(spark, folder).rows())
    assert job.rejects().count() > 0
    assert len(job.grain.applied_runs()) >= 4


def test_shop_orders_survive_failure_after_write(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    land(spark, folder, "order_feed", f"{scratch}/in", pieces=4, last=2)
    ranges = I.ip_ranges(spark, folder).table

    def run(hook=None):
        job = ShopOrderJob(spark, f"{scratch}/job", ranges, store_dump=I.store_dump(spark, folder),
                           on_batch_written=hook)
        run_to_end(job.start(feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)))
        return job

    run()
    land(spark, folder, "order_feed", f"{scratch}/in", pieces=4, first=2)
    fired = []

    def fail_once(batch_id):
        if not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up failure for the test")

    try:
        run(fail_once)
    except Exception:
        pass
    assert fired
    job = run()
    located = I.located_orders(spark, folder)
    assert same(job.metric("daily_revenue"), M.order_daily_revenue(located))
    assert same(job.metric("region_revenue"), M.order_region_revenue(located))
    assert same(job.metric("category_count"), M.order_category_count(located))


def test_topup_monitor_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    land(spark, folder, "topup_feed", f"{scratch}/in", pieces=3)
    job = TopupMonitor(spark, f"{scratch}/job", store_dump=I.store_dump(spark, folder))
    run_to_end(job.start(feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)))
    facts = I.topup_facts(spark, folder)
    assert same(job.metric("daily_total"), M.topup_daily_total(facts))
    assert same(job.metric("monthly_average"), M.topup_monthly_average(facts))


def test_token_state_restored_after_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    land(spark, folder, "text_feed", f"{scratch}/in", pieces=4, last=2)

    def run(hook=None):
        job = RunningTotals(spark, f"{scratch}/job", ["token"], "complete", on_batch_written=hook)
        run_to_end(job.start(M.token_count(feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1))))
        return job

    run()
    land(spark, folder, "text_feed", f"{scratch}/in", pieces=4, first=2)
    fired = []

    def fail_once(batch_id):
        if not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up failure for the test")

    try:
        run(fail_once)
    except Exception:
        pass
    job = run()
    assert same(job.result(), M.token_count(I.feed(spark, folder, "text_feed")))


def test_offset_report_ranges_cover_each_partition(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    land(spark, folder, "recharge_feed", f"{scratch}/in", pieces=3)
    query, log = offset_report(spark, f"{scratch}/job", feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1))
    run_to_end(query)
    rows = log.read().collect()
    feed = I.feed(spark, folder, "recharge_feed")
    counts = {r.topic_partition: r["count"] for r in feed.groupBy("topic_partition").count().collect()}
    for p, n in counts.items():
        mine = sorted((r.from_offset, r.until_offset, r.records) for r in rows if r.topic_partition == p)
        assert sum(r[2] for r in mine) == n
        for (a, b, _), (c, _, _) in zip(mine, mine[1:]):
            assert b <= c


def test_command_line_job_runs_once(spark, data_dir, scratch):
    from txnpulse.__main__ import main

    folder = f"{data_dir}/odd"
    main(["shop-orders", "--tables", folder, "--feed", f"{folder}/order_feed.parquet", "--trigger", "once",
          "--work", scratch])
    job = ShopOrderJob(spark, scratch, I.ip_ranges(spark, folder).table)
    assert same(job.metric("daily_revenue"), M.order_daily_revenue(I.order_facts(spark, folder)))


def test_each_order_counts_once_in_any_order_of_arrival(spark, data_dir, scratch):
    # Made-up messages: a failure that later succeeds, a fee that rises, and a success repeated as a failure.
    told = [("202603010102030001", "9999", None), ("202603010102030001", "0000", "5.00"), ("202603010102030001", "0000", "4.00"),
            ("202603010102030002", "0000", "1.00"), ("202603010102030002", "0000", "1.50"), ("202603010102030002", "0001", None),
            ("202603010102030003", "0001", None), ("202603020102030004", "0000", "-2.00"), ("202603010102030001", "0000", "5.00")]
    value = [f'{{"serviceName":"reChargeNotifyReq","requestId":"{i}","bussinessRst":"{code}","chargefee":"{fee}"}}' for i, code, fee in told]
    want = [("20260301", 3, 2, Decimal("6.50"), 5), ("20260302", 1, 1, Decimal("-2.00"), 0)]
    for turn, order in enumerate((range(9), range(8, -1, -1), (4, 0, 7, 3, 8, 1, 6, 2, 5))):
        path, fired = f"{scratch}/{turn}", []
        for n, at in enumerate(order):
            spark.createDataFrame([("t", 0, at, None, None, value[at])], FEED_SCHEMA).coalesce(1).write.parquet(f"{path}/in/{n}")

        def fail_once(batch_id):
            if batch_id == 4 and not fired:
                fired.append(batch_id)
                raise RuntimeError("made-up failure for the test")

        try:
            unique_orders(spark, "", feed_stream(spark, f"{path}/in/*", 1), f"{path}/job", on_batch_written=fail_once)
        except Exception:
            pass
        job = unique_orders(spark, "", feed_stream(spark, f"{path}/in/*", 1), f"{path}/job")
        assert fired and sorted(tuple(r) for r in job.totals().collect()) == want


def test_archive_neither_loses_nor_doubles_facts(spark, data_dir, scratch):
    folder, fired = f"{data_dir}/odd", []
    for name, feed in LIVE_FEEDS.items():
        land(spark, folder, feed, f"{scratch}/{name}", pieces=3)

    def fail_once(batch_id):
        if batch_id == 1 and not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up failure for the test")

    def run(hook=None):
        return fact_archives(spark, folder, f"{scratch}/work", {name: feed_stream(spark, f"{scratch}/{name}/*", 1) for name in LIVE_FEEDS}, hook)

    try:
        run(fail_once)
    except Exception:
        pass
    archives = run()
    assert fired
    want = {"recharge": I.recharge_facts(spark, folder), "topup": I.topup_facts(spark, folder), "orders": I.located_orders(spark, folder)}
    for name, facts in want.items():
        kept = archives[name].facts()
        assert set(facts.columns) <= set(kept.columns)
        assert same(facts, kept)
        day = kept.select("day").first().day
        one_day = kept.where(F.col("day") == day)
        assert 0 < one_day.count() < kept.count()
        assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().toString()
        assert archives[name].rejects().count() > 0


def test_start_at_the_end_of_a_topic_stays_fixed(spark, scratch):
    arrived = [datetime(2026, 3, day, tzinfo=timezone.utc) for day in (14, 15, 16, 17, 18)]
    message = lambda partition, offset, when, text: ("t", partition, offset, when, None, text)
    early = [message(0, 5, arrived[0], "old"), message(0, 9, arrived[1], "old words"), message(0, 10, arrived[2], "new words")]
    later = [message(0, 11, arrived[3], "new"), message(1, 0, arrived[3], "other partition")]

    def run(rows, part, first_start):
        spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{scratch}/in/{part}")
        held = spark.read.schema(FEED_SCHEMA).parquet(f"{scratch}/in/*")
        job = words_from_latest(spark, held, feed_stream(spark, f"{scratch}/in/*"), f"{scratch}/job", first_start, show_rows=10)
        return {r.token: r.occurrences for r in job.result().collect()}

    assert run(early, 0, arrived[2]) == {"new": 1, "words": 1}
    # After a restart the saved start counts, not a later end of the topic.
    assert run(later, 1, arrived[4]) == {"new": 2, "words": 1, "other": 1, "partition": 1}


def test_word_count_prints_ten_rows_of_each_batch(spark, scratch, capsys):
    spark.createDataFrame([("t", 0, n, None, None, f"word{n}") for n in range(15)], FEED_SCHEMA).write.parquet(f"{scratch}/in")
    job = token_totals(spark, feed_stream(spark, f"{scratch}/in"), f"{scratch}/job", show_rows=10)
    printed = capsys.readouterr().out
    assert printed.count("|word") == 10 and "only showing top 10 rows" in printed
    assert job.result().count() == 15


def test_final_hours_do_not_depend_on_batches_or_failures(spark, data_dir, scratch):
    folder, fired = f"{data_dir}/odd", []
    for name, feed in LIVE_FEEDS.items():
        land(spark, folder, feed, f"{scratch}/{name}", pieces=3)

    def fail_once(batch_id):
        if batch_id == 1 and not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up failure for the test")

    def run(**kwargs):
        return final_hours(spark, folder, f"{scratch}/work", {name: feed_stream(spark, f"{scratch}/{name}/*", 1) for name in LIVE_FEEDS}, **kwargs)

    try:
        run(on_batch_written=fail_once)
    except Exception:
        pass
    assert fired
    jobs, whole = run(), final_hours(spark, folder)
    for name in LIVE_FEEDS:
        assert same(jobs[name].figures(), whole[name].figures())
        assert jobs[name].final().count() == jobs[name].final().select("window_start").distinct().count() > 0
        assert jobs[name].rejects().count() > 0


def test_hours_are_published_once_every_partition_has_passed_them(spark, scratch):
    at = lambda day, hour, minute=0: datetime(2026, 3, day, hour, minute, tzinfo=timezone.utc)
    line = lambda when, amount: f"{when:%Y%m%d%H%M} 1.2.3.4 books pen {amount}"
    batches = [
        [(0, 0, at(1, 5, 10), line(at(1, 5), 3)), (0, 1, at(2, 7), "no order")],  # one partition is ahead
        [(1, 0, at(1, 5, 20), line(at(1, 5), 4)), (1, 1, at(2, 5, 59), line(at(1, 5), 5))],  # its neighbour still has orders of the hour
        [(1, 2, at(2, 6), line(at(1, 5), 100)), (0, 2, at(2, 8), line(at(2, 8), 7))],  # exactly at closing time: too late
        [(0, 3, at(2, 9), line(at(1, 5), 200))]]
    published = []
    for n, rows in enumerate(batches):
        spark.createDataFrame([("t", part, offset, when, None, text) for part, offset, when, text in rows], FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{n}")
        job = FinalHours(spark, f"{scratch}/job", parse_orders, "amount", partitions=2)
        run_to_end(job.start(feed_stream(spark, f"{scratch}/in/*", 1)))
        published.append([(r.orders, r.money) for r in job.final().collect()])
    assert published == [[], [], [(3, Decimal("12.00"))], [(3, Decimal("12.00"))]]
    job.publish_read()
    job.publish_read()
    assert [tuple(r)[1:] for r in job.figures().collect()] == [(3, Decimal("12.00"), 2, Decimal("300.00"))]
