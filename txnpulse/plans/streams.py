"""Streaming queries over a folder of input tables.

Each function reads a feed as a stream (the Parquet file of the feed), runs
the job until everything available is processed (``availableNow``), and
returns the totals it keeps.  Its checkpoint and outputs live in a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.config import broadcast_if_small, new_run_folder, use_utc
from txnpulse.operators import metrics as M
from txnpulse.operators.orders import ORDER_FACT_COLUMNS, geolocate, parse_orders, range_lookup_table
from txnpulse.operators.recharge import RECHARGE_FACT_COLUMNS, enrich_province, parse_recharge, recharge_filter
from txnpulse.operators.topup import TOPUP_FACT_COLUMNS, parse_topup
from txnpulse.plans import inputs as I
from txnpulse.sinks.kv_store import with_prefixes
from txnpulse.sinks.live_store import FolderStore
from txnpulse.sources.feeds import after_start, feed_stream, fixed_start, store_dump_stream
from txnpulse.streaming.archive import FactArchive
from txnpulse.streaming.final_hours import WAITING_HOURS, FinalHours, publish_hours
from txnpulse.streaming.jobs import (
    RechargeMonitor,
    RunningTotals,
    ShopOrderJob,
    TopupMonitor,
    _valid,
    offset_report,
)
from txnpulse.streaming.runner import run_all, run_to_end
from txnpulse.streaming.store_jobs import (
    ORDER_KEYS,
    RECHARGE_KEYS,
    TOPUP_KEYS,
    StoreJob,
    order_shares,
    recharge_shares,
    stored_shares,
    topup_shares,
)
from txnpulse.streaming.unique_orders import UniqueOrders


def _stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    return feed_stream(spark, I.table_path(folder, name), max_files_per_trigger)


def recharge_monitor(spark: SparkSession, folder: str, stream: DataFrame | None = None,
                     work: str | None = None, **kwargs) -> RechargeMonitor:
    """Run the recharge monitoring job over the recharge feed to its end."""
    job = RechargeMonitor(
        spark,
        work or new_run_folder(spark, "recharge-monitor"),
        I.provinces(spark, folder).table,
        store_dump=I.store_dump(spark, folder),
        hour_money=I.hour_money_table(spark, folder),
        **kwargs,
    )
    run_to_end(job.start(stream if stream is not None else _stream(spark, folder, "recharge_feed")))
    return job


def recharge_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final totals of the seven recharge metrics kept by the monitoring job."""
    return recharge_monitor(spark, folder).totals()


def topup_monitor(spark: SparkSession, folder: str, stream: DataFrame | None = None, work: str | None = None,
                  **kwargs) -> TopupMonitor:
    job = TopupMonitor(spark, work or new_run_folder(spark, "topup-monitor"),
                       store_dump=I.store_dump(spark, folder), **kwargs)
    run_to_end(job.start(stream if stream is not None else _stream(spark, folder, "topup_feed")))
    return job


def topup_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final day totals and per-phone monthly means kept by the top-up job."""
    return topup_monitor(spark, folder).totals()


def shop_order(spark: SparkSession, folder: str, stream: DataFrame | None = None, work: str | None = None,
               **kwargs) -> ShopOrderJob:
    job = ShopOrderJob(spark, work or new_run_folder(spark, "shop-orders"), I.ip_ranges(spark, folder).table,
                       store_dump=I.store_dump(spark, folder), **kwargs)
    run_to_end(job.start(stream if stream is not None else _stream(spark, folder, "order_feed")))
    return job


def shop_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final revenue per day, orders per category and revenue per region."""
    return shop_order(spark, folder).totals()


def recharge_overview_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily recharge totals; rejects are kept aside by the job."""
    job = RechargeMonitor(spark, new_run_folder(spark, "recharge-overview"), I.provinces(spark, folder).table)
    run_to_end(job.start(_stream(spark, folder, "recharge_feed")))
    return job.metric("daily_overview")


def _recharge_stream_facts(spark: SparkSession, folder: str, stream: DataFrame | None = None) -> DataFrame:
    s = stream if stream is not None else _stream(spark, folder, "recharge_feed")
    dim = broadcast_if_small(I.provinces(spark, folder).table.cache())
    return enrich_province(_valid(parse_recharge(recharge_filter(s)), RECHARGE_FACT_COLUMNS), dim, checked=True)


def _run_totals(spark: SparkSession, name: str, aggregated: DataFrame, keys: list[str], mode: str = "update",
                **kwargs) -> RunningTotals:
    job = RunningTotals(spark, new_run_folder(spark, name), keys, mode, **kwargs)
    run_to_end(job.start(aggregated))
    return job


def province_hourly_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running successful money and orders per province and hour (state mode)."""
    facts = _recharge_stream_facts(spark, folder)
    agg = M.province_hourly_volume(facts)
    return _run_totals(spark, "province-hourly-volume", agg, ["province", "hour"]).result()


def top_provinces_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten provinces, re-ranked after each batch over cumulative totals."""
    facts = _recharge_stream_facts(spark, folder)
    totals = facts.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("success")).alias("successes")
    )

    def rank(rows: DataFrame) -> DataFrame:
        rated = rows.withColumn("success_rate", F.expr("CAST((2000 * successes + orders) DIV (2 * orders) AS DOUBLE) / 10"))
        return M.top_provinces(rated)

    job = _run_totals(spark, "top-provinces", totals, ["province"], "complete", finish=rank)
    return job.result()


def order_daily_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily shop revenue; late lines update their own day."""
    facts = _valid(parse_orders(_stream(spark, folder, "order_feed")), ORDER_FACT_COLUMNS)
    return _run_totals(spark, "order-daily-revenue", M.order_daily_revenue(facts), ["day"]).result()


def order_hourly_window_revenue(spark: SparkSession, folder: str, watermark: str | None = None) -> DataFrame:
    """Revenue and orders in one-hour tumbling event-time windows.

    By default there is no watermark: a late order counts in its own window
    whatever its delay, and no window is ever closed, so state grows with
    the number of hours.  ``watermark`` (such as "30 days") bounds the state
    and drops orders later than that.
    """
    facts = _valid(parse_orders(_stream(spark, folder, "order_feed")), ORDER_FACT_COLUMNS)
    if watermark:
        facts = facts.withWatermark("event_time", watermark)
    agg = facts.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.sum("amount").alias("money"), F.count(F.lit(1)).alias("orders")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "money", "orders")
    return _run_totals(spark, "order-hourly-window", agg, ["window_start"]).result().select(
        "window_start", "window_end", "money", "orders"
    )


def topup_daily_total_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running top-up money per calendar day."""
    facts = _valid(parse_topup(_stream(spark, folder, "topup_feed")), TOPUP_FACT_COLUMNS)
    return _run_totals(spark, "topup-daily-total", M.topup_daily_total(facts), ["day"]).result()


def topup_monthly_average_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-phone monthly sum and count; the mean is their ratio."""
    facts = _valid(parse_topup(_stream(spark, folder, "topup_feed")), TOPUP_FACT_COLUMNS)
    use_utc(spark)
    agg = facts.groupBy("phone", F.date_format("event_time", "yyyy-MM").alias("month")).agg(
        F.sum("amount").alias("money"), F.count(F.lit(1)).alias("topups")
    )
    job = _run_totals(spark, "topup-monthly-average", agg, ["phone", "month"])
    return job.result().withColumn("avg_money", F.col("money").cast("double") / F.col("topups"))


def token_totals(spark: SparkSession, stream: DataFrame, work: str | None = None, show_rows: int = 0,
                 **kwargs) -> RunningTotals:
    """Running token counts, every token's total emitted after each batch."""
    job = RunningTotals(spark, work or new_run_folder(spark, "token-count"), ["token"], "complete",
                        show_rows=show_rows, **kwargs)
    run_to_end(job.start(M.token_count(stream)))
    return job


def running_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals over the text stream, complete output each batch."""
    return token_totals(spark, _stream(spark, folder, "text_feed")).result()


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming word count: prints the first ten totals each batch."""
    return token_totals(spark, _stream(spark, folder, "text_feed"), show_rows=10).result()


# Messages that arrived before this moment are left out by default.
FIRST_START = datetime(2026, 3, 16, tzinfo=timezone.utc)


def words_from_latest(spark: SparkSession, feed: DataFrame, stream: DataFrame, work: str, first_start: datetime = FIRST_START,
                      **kwargs) -> RunningTotals:
    """Count the tokens of messages that arrive after the job first starts, as ``first_start`` says.

    ``feed`` is what the topic holds at that time.  Restarted with the same
    ``work`` folder, the job goes on from its saved position.
    """
    use_utc(spark)
    return token_totals(spark, after_start(stream, fixed_start(feed, first_start, work)), work, **kwargs)


def word_count_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the messages that arrived after the job's first start."""
    work = new_run_folder(spark, "words-from-latest")
    return words_from_latest(spark, I.feed(spark, folder, "text_feed"), _stream(spark, folder, "text_feed"), work).result()


def offset_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch and partition: the offset range read and its size."""
    query, log = offset_report(spark, new_run_folder(spark, "offset-report"), _stream(spark, folder, "text_feed"))
    run_to_end(query)
    return log.read().select("topic", "topic_partition", "from_offset", "until_offset", "records")


def unique_orders(spark: SparkSession, folder: str, stream: DataFrame | None = None, work: str | None = None, **kwargs) -> UniqueOrders:
    """Run the job that counts each recharge order once, to the end of its feed."""
    job = UniqueOrders(spark, work or new_run_folder(spark, "unique-orders"), **kwargs)
    run_all(job.start(parse_recharge(recharge_filter(stream if stream is not None else _stream(spark, folder, "recharge_feed")))))
    return job


def recharge_unique_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily recharge totals in which each order counts once, however often it was reported."""
    return unique_orders(spark, folder).totals()


LIVE_FEEDS = {"recharge": "recharge_feed", "topup": "topup_feed", "orders": "order_feed"}


def start_store_job(spark: SparkSession, folder: str, name: str, store, work: str, stream: DataFrame | None = None,
                    key_prefix: str = "", trigger: dict | None = None, on_batch_written=None) -> tuple[StoreJob, list]:
    """Start the ``recharge``, ``topup`` or ``orders`` job on a live store; returns it and its streams.

    ``folder`` has the dictionaries and ``store_hashes``, the store's content
    when the job first starts.
    """
    stream = stream if stream is not None else _stream(spark, folder, LIVE_FEEDS[name])
    if name == "recharge":
        parsed, leads = parse_recharge(recharge_filter(stream)), RECHARGE_KEYS
        shares = recharge_shares(_valid(parsed, RECHARGE_FACT_COLUMNS), key_prefix)
    elif name == "topup":
        parsed, leads = parse_topup(stream), TOPUP_KEYS
        shares = topup_shares(_valid(parsed, TOPUP_FACT_COLUMNS), key_prefix)
    else:
        parsed, leads = parse_orders(stream), ORDER_KEYS
        shares = order_shares(geolocate(_valid(parsed, ORDER_FACT_COLUMNS), I.ip_ranges(spark, folder).table), key_prefix)
    stored = stored_shares(store_dump_stream(spark, I.table_path(folder, "store_hashes")), leads, key_prefix)
    job = StoreJob(spark, f"{work}/{name}", name, store, on_batch_written)
    return job, job.start(shares, stored, parsed, trigger)


def live_store(spark: SparkSession, folder: str, work: str | None = None, streams: dict[str, DataFrame] | None = None,
               key_prefix: str = "", on_batch_written=None) -> FolderStore:
    """Run all three jobs side by side on one store until their feeds are read."""
    use_utc(spark)
    work = work or new_run_folder(spark, "live-store")
    store = FolderStore(spark, f"{work}/store")
    store.fill(I.store_dump(spark, folder))
    started = []
    for name in LIVE_FEEDS:
        started += start_store_job(spark, folder, name, store, work, (streams or {}).get(name), key_prefix, None, on_batch_written)[1]
    run_all(started)
    return store


def live_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """What readers of the live store see after the recharge, top-up and shop jobs have read their feeds."""
    kept = with_prefixes(live_store(spark, folder).content(), RECHARGE_KEYS + TOPUP_KEYS + ORDER_KEYS)
    return kept.withColumn("value", F.col("value").cast("double"))


def fact_archives(spark: SparkSession, folder: str, work: str | None = None, streams: dict[str, DataFrame] | None = None,
                  on_batch_written=None) -> dict[str, FactArchive]:
    """Archive the ``recharge``, ``topup`` and ``orders`` feeds side by side until they are read."""
    use_utc(spark)
    work = work or new_run_folder(spark, "fact-archive")
    provinces, ranges = I.provinces(spark, folder).table, I.ip_ranges(spark, folder).table
    provinces, ranges = broadcast_if_small(provinces), broadcast_if_small(range_lookup_table(ranges))
    steps = {
        "recharge": (lambda batch: parse_recharge(recharge_filter(batch)), lambda facts: enrich_province(facts, provinces, checked=True)),
        "topup": (parse_topup, lambda facts: facts),
        "orders": (parse_orders, lambda facts: geolocate(facts, ranges, checked=True)),
    }
    archives = {name: FactArchive(spark, f"{work}/{name}", parse, finish, on_batch_written) for name, (parse, finish) in steps.items()}
    arriving = {name: (streams or {}).get(name) for name in archives}
    run_all([archive.start(arriving[name] if arriving[name] is not None else _stream(spark, folder, LIVE_FEEDS[name]))
             for name, archive in archives.items()])
    return archives


def fact_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived recharge, top-up and order with its day, amount and place."""
    archives = fact_archives(spark, folder)
    parts = []
    for name, source, amount, place in (("recharge", "recharge", "fee", F.col("province")), ("topup", "topup", "amount", F.lit(None).cast("string")),
                                        ("orders", "order", "amount", F.col("region"))):
        parts.append(archives[name].facts().select(F.lit(source).alias("source"), "topic_partition", "record_offset", "event_time", "day",
                                                   F.col(amount).alias("amount"), place.alias("place")))
    return parts[0].union(parts[1]).union(parts[2])


def final_hours(spark: SparkSession, folder: str, work: str | None = None, streams: dict[str, DataFrame] | None = None,
                waiting_hours: int = WAITING_HOURS, **kwargs) -> dict[str, FinalHours]:
    """Publish the closed hours of the ``recharge``, ``topup`` and ``orders`` feeds."""
    use_utc(spark)
    work = work or new_run_folder(spark, "final-hours")
    steps = {"recharge": (lambda batch: parse_recharge(recharge_filter(batch)), "fee"), "topup": (parse_topup, "amount"), "orders": (parse_orders, "amount")}
    jobs = {name: FinalHours(spark, f"{work}/{name}", parse, money, waiting_hours, **kwargs) for name, (parse, money) in steps.items()}
    publish_hours([(job, (streams or {}).get(name) or _stream(spark, folder, LIVE_FEEDS[name])) for name, job in jobs.items()])
    return jobs


def final_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final orders and money of each closed hour of the three feeds, and what came too late for them."""
    jobs = final_hours(spark, folder)
    parts = [jobs[name].figures().select(F.lit(source).alias("source"), "window_start", "orders", "money", "late_orders", "late_money")
             for name, source in (("recharge", "recharge"), ("topup", "topup"), ("orders", "order"))]
    return parts[0].union(parts[1]).union(parts[2])
