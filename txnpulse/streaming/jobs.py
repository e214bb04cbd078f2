"""The long-running jobs: recharge monitoring, phone top-ups, shop orders,
word count and offset reporting, plus single-metric running totals.

Each job reads a feed stream (Kafka in production, or Parquet files landing
in a folder), decodes every micro-batch once, and keeps its totals in
replay-safe outputs under one folder per checkpoint.  A failure after the
outputs of a batch were written but before Spark committed the batch makes
Spark run the same batch (same offsets, same batch id) again on restart;
each output of that batch is then rewritten, never added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnpulse.config import broadcast_if_small
from txnpulse.operators import metrics as M
from txnpulse.operators.orders import geolocate, parse_orders, range_lookup_table
from txnpulse.operators.recharge import (
    RECHARGE_FACT_COLUMNS,
    enrich_province,
    parse_recharge,
    recharge_filter,
)
from txnpulse.operators.topup import TOPUP_FACT_COLUMNS, parse_topup
from txnpulse.operators.orders import ORDER_FACT_COLUMNS
from txnpulse.sinks.kv_store import (
    KeyValueStore,
    month_hashes_with_mean,
    order_hash_entries,
    recharge_hash_entries,
    topup_day_entries,
    topup_month_entries,
)
from txnpulse.sinks.ledger import Ledger
from txnpulse.sinks.sql_table import HourMoneyTable, ProvinceTables
from txnpulse.streaming.runner import (
    BatchHook,
    BatchLog,
    LatestTable,
    run_id,
    start,
    use_rocksdb_state,
)

REJECT_COLUMNS = ["topic_partition", "record_offset", "value", "reject_reason"]


def _valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*columns)


def _rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


class _DeltaJob:
    """Shared plumbing of the delta-mode jobs.

    Every ``compact_every`` batches the job folds its per-batch grain
    increments into a snapshot, so reading the totals stays proportional to
    the number of keys rather than the number of batches.
    """

    compact_every = 100

    def __init__(self, spark: SparkSession, folder: str, on_batch_written: BatchHook | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rejects_log = BatchLog(spark, f"{self.folder}/rejects")
        self.on_batch_written = on_batch_written
        self.grain: Ledger | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)
        if self.grain is not None and self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.grain.compact()
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return start(stream, self._run_batch, self.checkpoint, "append", trigger)

    def rejects(self) -> DataFrame | None:
        log = self.rejects_log.read()
        return None if log is None else log.select(*REJECT_COLUMNS)


class RechargeMonitor(_DeltaJob):
    """Recharge monitoring: filter, decode and enrich each batch once, then
    keep the (province, minute) totals from which all seven recharge metrics
    derive; write day and minute hashes to the key-value store, hour and
    province totals to the SQL tables, and publish the two top-ten rankings."""

    def __init__(self, spark: SparkSession, folder: str, provinces: DataFrame,
                 store_dump: DataFrame | None = None, hour_money: DataFrame | None = None,
                 key_prefix: str = "", on_batch_written: BatchHook | None = None):
        super().__init__(spark, folder, on_batch_written)
        # The dictionary is validated and loaded once, then broadcast to
        # every batch after a size check.
        self.provinces = broadcast_if_small(provinces.cache())
        self.grain = Ledger(spark, f"{self.folder}/grain", M.RECHARGE_GRAIN_KEYS, ["orders", "successes", "money"])
        self.store = KeyValueStore(spark, f"{self.folder}/store", store_dump) if store_dump is not None else None
        self.hours = HourMoneyTable(spark, f"{self.folder}/hour_money", hour_money) if hour_money is not None else None
        self.province_tables = ProvinceTables(spark, f"{self.folder}/province_tables") if hour_money is not None else None
        self.key_prefix = key_prefix
        self.rankings = LatestTable(spark, f"{self.folder}/rankings", ["ranking", "rank"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        parsed = parse_recharge(recharge_filter(batch)).persist()
        try:
            self.rejects_log.write(_rejects(parsed), batch_id)
            facts = enrich_province(_valid(parsed, RECHARGE_FACT_COLUMNS), self.provinces, checked=True)
            self.grain.apply(M.recharge_grain(facts), rid)
        finally:
            parsed.unpersist()
        metrics = M.recharge_metrics_from_grain(self.grain.increments(rid))
        if self.store is not None:
            self.store.merge(
                recharge_hash_entries(metrics["daily_overview"], metrics["minute_trend"], self.key_prefix), rid,
                one_per_key=True,
            )
        if self.hours is not None:
            self.hours.upsert(metrics["hourly_volume"], rid)
            self.province_tables.upsert(metrics, rid)
        # Both rankings are recomputed over cumulative totals (never over
        # one batch) and published together in one write.
        rates = M.recharge_metrics_from_grain(self.grain.totals())["success_rate"].cache()
        by_province = rates.groupBy("province").agg(
            F.sum("orders").alias("orders"), F.sum("successes").alias("successes")
        ).withColumn("success_rate", F.expr("CAST((2000 * successes + orders) DIV (2 * orders) AS DOUBLE) / 10"))
        hours = M.top_province_hours(rates).select(
            F.lit("province_hours").alias("ranking"), "rank", "province", "hour", "orders",
            F.lit(None).cast("long").alias("successes"), "success_rate",
        )
        provinces = M.top_provinces(by_province).select(
            F.lit("provinces").alias("ranking"), "rank", "province", F.lit(None).cast("string").alias("hour"),
            "orders", "successes", "success_rate",
        )
        self.rankings.write(hours.unionByName(provinces), batch_id)
        rates.unpersist()

    def grain_totals(self) -> DataFrame:
        """(province, minute) totals over every committed batch, written once
        to the checkpoint folder so the seven metrics read them, not the
        ledger, and the lineage is cut."""
        return self.grain.totals().checkpoint(eager=True)

    def totals(self) -> DataFrame:
        """All seven metrics over every committed batch, as one table."""
        return M.recharge_monitor_table(self.grain_totals())

    def top_province_hours(self) -> DataFrame | None:
        """The newest published ranking of (province, hour) groups."""
        newest = self.rankings.newest_batch()
        return None if newest is None else newest.where(F.col("ranking") == "province_hours").select(
            "rank", "province", "hour", "orders", "success_rate")

    def top_provinces(self) -> DataFrame | None:
        """The newest published ranking of provinces."""
        newest = self.rankings.newest_batch()
        return None if newest is None else newest.where(F.col("ranking") == "provinces").select(
            "rank", "province", "orders", "successes", "success_rate")

    def metric(self, name: str) -> DataFrame:
        return M.recharge_metrics_from_grain(self.grain_totals())[name]


class ShopOrderJob(_DeltaJob):
    """Shop orders: decode and locate each batch once, keep (day, category,
    region) totals, and write day, category and region hashes."""

    def __init__(self, spark: SparkSession, folder: str, ranges: DataFrame, store_dump: DataFrame | None = None,
                 key_prefix: str = "", on_batch_written: BatchHook | None = None):
        super().__init__(spark, folder, on_batch_written)
        # Ranges were validated (overlaps refused) when loaded; the bucketed
        # lookup table is built once and broadcast after a size check.
        self.lookup = broadcast_if_small(range_lookup_table(ranges).cache())
        self.grain = Ledger(spark, f"{self.folder}/grain", M.ORDER_GRAIN_KEYS, ["orders", "money"])
        self.store = KeyValueStore(spark, f"{self.folder}/store", store_dump) if store_dump is not None else None
        self.key_prefix = key_prefix

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        parsed = parse_orders(batch).persist()
        try:
            self.rejects_log.write(_rejects(parsed), batch_id)
            located = geolocate(_valid(parsed, ORDER_FACT_COLUMNS), self.lookup, checked=True)
            self.grain.apply(M.order_grain(located), rid)
        finally:
            parsed.unpersist()
        if self.store is not None:
            m = M.order_metrics_from_grain(self.grain.increments(rid))
            self.store.merge(
                order_hash_entries(m["daily_revenue"], m["category_count"], m["region_revenue"], self.key_prefix), rid,
                one_per_key=True,
            )

    def totals(self) -> DataFrame:
        return M.shop_order_table(self.grain.totals())

    def metric(self, name: str) -> DataFrame:
        return M.order_metrics_from_grain(self.grain.totals())[name]


class TopupMonitor(_DeltaJob):
    """Phone top-ups: decode each batch once, keep (phone, day) totals,
    write day scalars and per-phone month hashes to the store."""

    def __init__(self, spark: SparkSession, folder: str, store_dump: DataFrame | None = None, key_prefix: str = "",
                 on_batch_written: BatchHook | None = None):
        super().__init__(spark, folder, on_batch_written)
        self.grain = Ledger(spark, f"{self.folder}/grain", M.TOPUP_GRAIN_KEYS, ["money", "topups"])
        self.store = KeyValueStore(spark, f"{self.folder}/store", store_dump) if store_dump is not None else None
        self.key_prefix = key_prefix

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        parsed = parse_topup(batch).persist()
        try:
            self.rejects_log.write(_rejects(parsed), batch_id)
            self.grain.apply(M.topup_grain(_valid(parsed, TOPUP_FACT_COLUMNS)), rid)
        finally:
            parsed.unpersist()
        if self.store is not None:
            m = M.topup_metrics_from_grain(self.grain.increments(rid))
            entries = topup_day_entries(m["daily_total"], self.key_prefix).unionByName(
                topup_month_entries(m["monthly_average"], self.key_prefix)
            )
            self.store.merge(entries, rid, one_per_key=True)

    def store_content(self) -> DataFrame:
        """The store after all batches, as doubles; each phone and month that a
        batch touched has its money, count and cumulative mean."""
        months = month_hashes_with_mean(self.store, self.key_prefix)
        others = self.store.content().where(~F.col("store_key").startswith(f"{self.key_prefix}phone:monthmoney:"))
        return others.withColumn("value", F.col("value").cast("double")).unionByName(months)

    def totals(self) -> DataFrame:
        return M.topup_monitor_table(self.grain.totals())

    def metric(self, name: str) -> DataFrame:
        return M.topup_metrics_from_grain(self.grain.totals())[name]


class RunningTotals:
    """A streaming aggregation kept in Spark's state store.

    ``update`` mode emits the changed keys' absolute totals each batch;
    ``complete`` mode emits every key.  Each batch's rows are written under
    its batch id, and the newest value per key is the running total.  In
    update mode the written batches are folded into a snapshot every
    ``compact_every`` batches; in complete mode only the last few are kept.
    """

    compact_every = 100

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], output_mode: str = "update",
                 on_batch_written: BatchHook | None = None, show_rows: int = 0, finish=None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table = LatestTable(spark, f"{self.folder}/totals", keys)
        self.output_mode = output_mode
        self.on_batch_written = on_batch_written
        self.show_rows = show_rows
        self.finish = finish

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        if self.finish is not None:
            rows = self.finish(rows)
        if self.show_rows:
            rows = rows.persist()
            rows.show(self.show_rows, truncate=False)
        self.table.write(rows, batch_id)
        rows.unpersist()
        if self.output_mode == "complete":
            self.table.keep_newest()
        elif self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.table.compact(batch_id)
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id)

    def start(self, aggregated: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        use_rocksdb_state(self.spark)
        return start(aggregated, self._write, self.checkpoint, self.output_mode, trigger)

    def result(self) -> DataFrame | None:
        if self.output_mode == "complete":
            return self.table.newest_batch()
        return self.table.read()


def console_totals(aggregated: DataFrame, checkpoint: str, num_rows: int = 10, output_mode: str = "complete",
                   trigger: dict | None = None) -> StreamingQuery:
    """Print the first rows of a streaming aggregation after each batch."""
    return (
        aggregated.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", num_rows)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def offset_report(spark: SparkSession, folder: str, stream: DataFrame, trigger: dict | None = None):
    """For each micro-batch, the offset range read from each partition.

    Returns the query and the log whose rows are (topic, topic_partition,
    from_offset, until_offset, records, batch_id).
    """
    log = BatchLog(spark, f"{folder.rstrip('/')}/report")

    def report(batch: DataFrame, batch_id: int) -> None:
        log.write(
            batch.groupBy("topic", "topic_partition").agg(
                F.min("record_offset").alias("from_offset"),
                (F.max("record_offset") + 1).alias("until_offset"),
                F.count(F.lit(1)).alias("records"),
            ),
            batch_id,
        )

    query = start(stream.select("topic", "topic_partition", "record_offset"), report,
                  f"{folder.rstrip('/')}/checkpoint", "append", trigger)
    return query, log
