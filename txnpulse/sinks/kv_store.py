"""Key-value store layouts of the metrics, and replay-safe merges into a
store's existing content.

The store holds hashes (a key with named integer or decimal fields) and
scalar keys (field null).  A merge adds one run's totals to what the store
already holds; it is recorded in an additive ``Ledger`` keyed by the run,
so replaying a run or a micro-batch never counts twice.  The merged content
can then be pushed to a live store with absolute ``HSET``/``SET`` writes,
which are idempotent too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.sinks.ledger import Ledger
from txnpulse.schemas import STORE_VALUE

STORE_KEYS = ["store_key", "field"]


def _entries(key: Column, field: str | None, value: Column) -> Column:
    return F.struct(
        key.alias("store_key"),
        (F.lit(field) if field is not None else F.lit(None).cast("string")).alias("field"),
        value.cast(STORE_VALUE).alias("value"),
    )


def _explode(df: DataFrame, entries: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*entries)))


def recharge_hash_entries(daily: DataFrame, minutes: DataFrame, prefix: str = "") -> DataFrame:
    """Day and minute totals as ``order:dayall:<day>`` and
    ``order:minall:<minute>`` hashes with fields orders, success, money."""
    def hashes(df: DataFrame, col: str, kind: str) -> DataFrame:
        key = F.concat(F.lit(f"{prefix}order:{kind}:"), F.col(col))
        return _explode(
            df,
            [
                _entries(key, "orders", F.col("orders")),
                _entries(key, "success", F.col("successes")),
                _entries(key, "money", F.col("money")),
            ],
        )

    return hashes(daily, "day", "dayall").unionByName(hashes(minutes, "minute", "minall"))


def order_hash_entries(daily: DataFrame, categories: DataFrame, regions: DataFrame, prefix: str = "") -> DataFrame:
    """Shop totals as ``order:day:<day>`` (money), ``order:fac:<category>``
    (count) and ``order:local:<region>`` (money) hashes.  Orders without a
    region are not written."""
    day = _explode(daily, [_entries(F.concat(F.lit(f"{prefix}order:day:"), F.col("day")), "money", F.col("money"))])
    fac = _explode(
        categories, [_entries(F.concat(F.lit(f"{prefix}order:fac:"), F.col("category")), "count", F.col("orders"))]
    )
    local = _explode(
        regions.where(F.col("region").isNotNull()),
        [_entries(F.concat(F.lit(f"{prefix}order:local:"), F.col("region")), "money", F.col("money"))],
    )
    return day.unionByName(fac).unionByName(local)


def topup_day_entries(daily: DataFrame, prefix: str = "") -> DataFrame:
    """Calendar-day top-up money as scalar keys ``phone:daymoney:<yyyy-MM-dd>``."""
    return _explode(daily, [_entries(F.concat(F.lit(f"{prefix}phone:daymoney:"), F.col("day")), None, F.col("money"))])


def topup_month_entries(monthly: DataFrame, prefix: str = "") -> DataFrame:
    """Per-phone monthly sums and counts as ``phone:monthmoney:<phone>:<yyyy-MM>``
    hashes.  The mean is derived on read, never stored as an increment."""
    key = F.concat(F.lit(f"{prefix}phone:monthmoney:"), F.col("phone"), F.lit(":"), F.col("month"))
    return _explode(monthly, [_entries(key, "money", F.col("money")), _entries(key, "count", F.col("topups"))])


def stored_values(dump: DataFrame) -> DataFrame:
    """A store dump with its text values read as decimal numbers."""
    return dump.select("store_key", "field", F.col("value").try_cast(STORE_VALUE).alias("value"))


class KeyValueStore:
    """A store's content: the dump it started from plus a ledger of merges."""

    def __init__(self, spark: SparkSession, path: str, dump: DataFrame):
        self.spark = spark
        self.ledger = Ledger(spark, path, STORE_KEYS, ["value"])
        self.dump = dump

    def merge(self, entries: DataFrame, run_id: str, one_per_key: bool = False) -> None:
        """Add one run's entries; the same run id applied again changes nothing.

        Entries are summed per (store_key, field) first, unless the caller
        knows there is already one entry per key (layouts of one metric row
        per key), which saves a shuffle.
        """
        if not one_per_key:
            entries = entries.groupBy(*STORE_KEYS).agg(F.sum("value").alias("value"))
        self.ledger.apply(entries, run_id)

    def content(self) -> DataFrame:
        """Every key and field after all merges; a missing stored value is 0."""
        return self.ledger.totals(stored_values(self.dump))

    def touched(self) -> DataFrame | None:
        entries = self.ledger.entries()
        return None if entries is None else entries.select(*STORE_KEYS).distinct()


def with_prefixes(content: DataFrame, prefixes: list[str]) -> DataFrame:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("store_key").startswith(p)
    return content.where(cond)


def month_hashes_with_mean(store: KeyValueStore, prefix: str = "") -> DataFrame:
    """``phone:monthmoney:*`` hashes after the merges, as doubles.

    money and count are the stored values plus all merged sums and counts;
    avg is replaced by merged money over merged count for every key a merge
    touched, and stays as stored elsewhere.
    """
    lead = f"{prefix}phone:monthmoney:"
    content = with_prefixes(store.content(), [lead])
    touched = store.touched()
    sums = content.groupBy("store_key").agg(
        F.max(F.when(F.col("field") == "money", F.col("value"))).alias("money"),
        F.max(F.when(F.col("field") == "count", F.col("value"))).alias("cnt"),
    )
    keep = content.where(F.col("field") != "avg")
    if touched is None:
        return content.select("store_key", "field", F.col("value").cast("double").alias("value"))
    touched_keys = touched.where(F.col("store_key").startswith(lead)).select("store_key").distinct()
    fresh_avg = sums.join(touched_keys, "store_key").select(
        "store_key",
        F.lit("avg").alias("field"),
        (F.col("money").cast("double") / F.col("cnt").cast("double")).alias("avg_value"),
    )
    stored_avg = content.where(F.col("field") == "avg").join(touched_keys, "store_key", "left_anti").select(
        "store_key", "field", F.col("value").cast("double").alias("avg_value")
    )
    return (
        keep.select("store_key", "field", F.col("value").cast("double").alias("value"))
        .unionByName(fresh_avg.withColumnRenamed("avg_value", "value"))
        .unionByName(stored_avg.withColumnRenamed("avg_value", "value"))
    )


def push_to_store(content: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Write merged content to a live key-value store from the executors.

    ``client_factory`` builds a client inside each task (connections cannot
    be shipped); the client needs ``hset(key, field, value)`` and
    ``set(key, value)``, and may offer ``pipeline()`` returning an object
    with the same methods plus ``execute()``.  Values are absolute totals,
    so a retried task writes the same values again.
    """

    def write_partition(rows):
        client = client_factory()
        pipe = client.pipeline() if hasattr(client, "pipeline") else client
        pending = 0
        for row in rows:
            whole, _, decimals = format(row["value"], "f").partition(".")
            value = f"{whole}.{decimals.rstrip('0'):0<2}"
            if row["field"] is None:
                pipe.set(row["store_key"], value)
            else:
                pipe.hset(row["store_key"], row["field"], value)
            pending += 1
            if pending >= batch_size and hasattr(pipe, "execute"):
                pipe.execute()
                pending = 0
        if pending and hasattr(pipe, "execute"):
            pipe.execute()

    content.foreachPartition(write_partition)
