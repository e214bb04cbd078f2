"""Jobs that keep a feed's totals current in a live key-value store.

Every fact adds to the hashes of its day, minute, phone, category or region.
Spark keeps the running hashes in its state store, where the entries that the
store held before enter as a first share of each total.  A micro-batch emits
only the hashes that it changed, as absolute totals, so its cost depends on
the batch and not on how long the job has run or how much the store holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnpulse.schemas import STORE_VALUE
from txnpulse.streaming.runner import BatchHook, start, start_quarantine, use_rocksdb_state

# Fields of the hashes; the last stands for the value of a key without fields.
SUMMED = ["orders", "success", "money", "count", "scalar"]

RECHARGE_KEYS = ["order:dayall:", "order:minall:"]
TOPUP_KEYS = ["phone:daymoney:", "phone:monthmoney:"]
ORDER_KEYS = ["order:day:", "order:fac:", "order:local:"]


def _share(key: Column, **sums: Column | int) -> Column:
    """What one fact adds to the hash of ``key``."""
    values = [F.lit(sums[name]) if isinstance(sums.get(name), int) else sums.get(name, F.lit(None)) for name in SUMMED]
    return F.struct(key.alias("store_key"), *[value.cast(STORE_VALUE).alias(name) for value, name in zip(values, SUMMED)])


def _shares(facts: DataFrame, *shares: Column) -> DataFrame:
    return facts.select(F.inline(F.array(*shares))).where("store_key is not null")


def recharge_shares(facts: DataFrame, prefix: str = "") -> DataFrame:
    """Orders, successes and money per day and per minute."""
    sums = {"orders": 1, "success": F.col("success").cast("int"), "money": F.col("fee")}
    day, minute = (F.concat(F.lit(prefix + lead), F.col(name)) for lead, name in zip(RECHARGE_KEYS, ("day", "minute")))
    return _shares(facts, _share(day, **sums), _share(minute, **sums))


def topup_shares(facts: DataFrame, prefix: str = "") -> DataFrame:
    """Money per day, and money and top-ups per phone and month."""
    day = F.concat(F.lit(prefix + TOPUP_KEYS[0]), F.date_format("event_time", "yyyy-MM-dd"))
    month = F.concat(F.lit(prefix + TOPUP_KEYS[1]), F.col("phone"), F.lit(":"), F.date_format("event_time", "yyyy-MM"))
    return _shares(facts, _share(day, scalar=F.col("amount")), _share(month, money=F.col("amount"), count=1))


def order_shares(located: DataFrame, prefix: str = "") -> DataFrame:
    """Money per day, orders per category and money per region, if there is one."""
    day, category, region = (F.concat(F.lit(prefix + lead), F.col(name)) for lead, name in zip(ORDER_KEYS, ("day", "category", "region")))
    return _shares(located, _share(day, money=F.col("amount")), _share(category, count=1), _share(region, money=F.col("amount")))


def stored_shares(dump: DataFrame, leads: list[str], prefix: str = "") -> DataFrame:
    """The entries that a store holds under these keys, in the form of shares."""
    own = reduce(Column.__or__, [F.startswith("store_key", F.lit(prefix + lead)) for lead in leads])
    field, value = F.coalesce("field", F.lit("scalar")), F.col("value").try_cast(STORE_VALUE)
    return dump.where(own).select("store_key", *[F.when(field == name, value).alias(name) for name in SUMMED])


def running_hashes(shares: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per key with the sums of all shares, and how many came from facts."""
    both = stored.withColumn("facts", F.lit(0)).unionByName(shares.withColumn("facts", F.lit(1)))
    return both.groupBy("store_key").agg(*[F.sum(name).alias(name) for name in SUMMED], F.sum("facts").alias("facts"))


def hash_entries(hashes: DataFrame) -> DataFrame:
    """Rows (``store_key``, ``field``, ``value``) of the hashes that facts added to.

    The hash of a phone's month also gets ``avg``, its money divided by its count.
    """
    mean = F.when(F.contains("store_key", F.lit(TOPUP_KEYS[1])), F.col("money").cast("double") / F.col("count").cast("double"))
    fields = {name: F.col(name) for name in SUMMED} | {"avg": mean.cast(STORE_VALUE)}
    entries = [F.struct(F.lit(None if name == "scalar" else name).cast("string").alias("field"), value.alias("value")) for name, value in fields.items()]
    changed = hashes.where("facts > 0").select("store_key", F.inline(F.array(*entries)))
    return changed.where("value is not null")


class StoreJob:
    """One feed's totals in a live store, with the messages that could not be decoded kept aside.

    ``store`` is a ``FolderStore`` or ``ClientStore``; ``name`` is the job's
    name as a writer there.  Rejects go to ``<folder>/rejects`` through a
    stream of their own, which reads the feed a second time so that neither
    holds up the other.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, store, on_batch_written: BatchHook | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = name
        self.store = store
        self.on_batch_written = on_batch_written

    def _write(self, hashes: DataFrame, batch_id: int) -> None:
        if not self.store.write(self.name, hash_entries(hashes), batch_id):
            # Spark's own state advances only if the batch is read.
            hashes.write.format("noop").mode("overwrite").save()
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id)

    def start(self, shares: DataFrame, stored: DataFrame, parsed: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start both streams: ``shares`` of the feed's facts on top of ``stored`` ones, and the rejects of ``parsed``."""
        use_rocksdb_state(self.spark)
        totals = start(running_hashes(shares, stored), self._write, f"{self.folder}/checkpoint", "update", trigger)
        return [totals, start_quarantine(parsed, self.folder, trigger)]

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rejects")
