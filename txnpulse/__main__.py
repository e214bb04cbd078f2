"""Run a long-lived job: ``python -m txnpulse <job> [options]`` (or through
``spark-submit``).

Jobs: recharge-monitor, topup-monitor, shop-orders, word-count,
offset-report, publish-log, and store-recharge, store-topup and store-orders,
which keep a live key-value store current.  They write to the store of
``--client`` (``package.module:function``, which returns a client) or, without
it, to a folder under ``--work``.  Dimension and store tables (province_lines,
ip_range_lines, store_hashes, hour_money) are read from ``--tables``.  The
feed comes from a broker (``--bootstrap`` and ``--topic``) or from a folder
where Parquet files land (``--feed``).  Outputs and the checkpoint live in
``--work``, which must be a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from txnpulse.config import new_run_folder, use_utc
from txnpulse.operators.metrics import token_count
from txnpulse.plans import inputs as I
from txnpulse.plans.streams import LIVE_FEEDS, start_store_job
from txnpulse.sinks.live_store import ClientStore, FolderStore
from txnpulse.sinks.topic import publish_log_file
from txnpulse.sources.feeds import after_start, feed_stream, fixed_start, read_feed, topic_stream
from txnpulse.streaming.jobs import RechargeMonitor, RunningTotals, ShopOrderJob, TopupMonitor, offset_report

STORE_JOBS = [f"store-{name}" for name in LIVE_FEEDS]
JOBS = ["recharge-monitor", "topup-monitor", "shop-orders", "word-count", "offset-report", "publish-log", *STORE_JOBS]


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="txnpulse", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=JOBS)
    p.add_argument("--tables", help="folder with province_lines, ip_range_lines, store_hashes, hour_money")
    p.add_argument("--feed", help="folder where the feed's Parquet files land")
    p.add_argument("--bootstrap", help="broker addresses, host:port[,host:port]")
    p.add_argument("--topic", help="topic to read, or to publish to")
    p.add_argument("--work", help="folder for outputs and the checkpoint (default: under spark.checkpoint.dir)")
    p.add_argument("--trigger", default="3 seconds", help="micro-batch interval, or 'once' to stop when caught up")
    p.add_argument("--max-per-trigger", type=int, default=None,
                   help="cap per micro-batch: offsets over all partitions (broker) or files (folder)")
    p.add_argument("--key-prefix", default="", help="text put before every store key")
    p.add_argument("--start", default="earliest", choices=["earliest", "latest"],
                   help="whether a job that never ran before reads what the feed already holds")
    p.add_argument("--client", help="function that makes a store client, as package.module:function (store jobs)")
    p.add_argument("--log", help="log file or folder to publish (publish-log)")
    return p.parse_args(argv)


def _stream(spark: SparkSession, args: argparse.Namespace, work: str):
    if args.bootstrap:
        cores = spark.sparkContext.defaultParallelism
        return topic_stream(spark, args.bootstrap, [args.topic], args.start, args.max_per_trigger, min_partitions=cores)
    stream = feed_stream(spark, args.feed, args.max_per_trigger)
    if args.start == "latest":
        stream = after_start(stream, fixed_start(read_feed(spark, args.feed), datetime.now(timezone.utc), work))
    return stream


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"txnpulse-{args.job}").getOrCreate()
    use_utc(spark)
    trigger = {"availableNow": True} if args.trigger == "once" else {"processingTime": args.trigger}
    work = args.work or new_run_folder(spark, args.job)
    if args.job == "publish-log":
        publish_log_file(spark, args.log, args.topic, folder=work, bootstrap_servers=args.bootstrap)
        return
    stream = _stream(spark, args, work)
    if args.job in STORE_JOBS:
        if args.client:
            store = ClientStore(resolve_name(args.client), args.key_prefix)
        else:
            store = FolderStore(spark, f"{work}/store")
            store.fill(I.store_dump(spark, args.tables))
        _, queries = start_store_job(spark, args.tables, args.job.removeprefix("store-"), store, work, stream,
                                     args.key_prefix, trigger)
        for query in queries:
            query.awaitTermination()
        return
    if args.job == "recharge-monitor":
        job = RechargeMonitor(spark, work, I.provinces(spark, args.tables).table,
                              store_dump=I.store_dump(spark, args.tables),
                              hour_money=I.hour_money_table(spark, args.tables), key_prefix=args.key_prefix)
        query = job.start(stream, trigger)
    elif args.job == "topup-monitor":
        job = TopupMonitor(spark, work, store_dump=I.store_dump(spark, args.tables), key_prefix=args.key_prefix)
        query = job.start(stream, trigger)
    elif args.job == "shop-orders":
        job = ShopOrderJob(spark, work, I.ip_ranges(spark, args.tables).table,
                           store_dump=I.store_dump(spark, args.tables), key_prefix=args.key_prefix)
        query = job.start(stream, trigger)
    elif args.job == "word-count":
        query = RunningTotals(spark, work, ["token"], "complete", show_rows=10).start(token_count(stream), trigger)
    else:
        query, _ = offset_report(spark, work, stream, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
