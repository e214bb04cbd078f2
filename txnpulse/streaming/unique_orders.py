"""Daily recharge totals in which each order counts once.

Producers resend messages, so an order may be reported many times, first as a
failure and later as a success, or with another fee.  What is known of each
order is kept as streaming state, and a message that changes its order corrects
the totals of the order's day.

A request id starts with its time, so all messages of an order share their hour.
The orders of an hour are spread over ``shards`` groups by a hash of their ids,
and each group is kept and updated as a whole: Python then handles columns, and
hours for which nothing arrives stay untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnpulse.schemas import MONEY_TOTAL
from txnpulse.sinks.ledger import Ledger
from txnpulse.streaming.runner import BatchHook, run_id, start, start_quarantine, use_rocksdb_state

# Stand for the fee of an order that no message, or no successful one, has reported.
UNSEEN, FAILED = -2**63, -2**63 + 1

SHARDS = 8
"""Groups for each hour's orders.  A group should hold some ten thousand at most; a checkpoint keeps its number."""

MEASURES = ["orders", "successes", "money", "repeats"]


def correct_totals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new messages about a group of orders change in the totals of their day."""
    messages = pd.concat(batches).groupby("request_id")["cents"].agg(["size", "max"])
    known = pd.Series(*(reversed(state.get) if state.exists else ([], [])), dtype="int64")
    before = known.reindex(messages.index, fill_value=UNSEEN)
    after = np.maximum(before, messages["max"])
    known = pd.concat([known.drop(before.index[before > UNSEEN]), after])
    state.update((known.index.tolist(), known.tolist()))
    orders = int((before == UNSEEN).sum())
    cents = sum(after[after > FAILED].tolist()) - sum(before[before > FAILED].tolist())
    yield pd.DataFrame({
        "day": [key[0][:8]], "orders": [orders], "successes": [int(((after > FAILED) & (before <= FAILED)).sum())],
        "money": [Decimal(cents).scaleb(-2)], "repeats": [int(messages["size"].sum()) - orders]})


def order_corrections(facts: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Changes of daily totals from a stream of recharge facts, some rows for each day."""
    shard = F.pmod(F.xxhash64("request_id"), F.lit(shards)).alias("shard")
    cents = F.when(F.col("success"), (F.col("fee") * 100).cast("long")).otherwise(F.lit(FAILED))
    return facts.select("hour", shard, "request_id", cents.alias("cents")).groupBy("hour", "shard").applyInPandasWithState(
        correct_totals, f"day string, orders long, successes long, money {MONEY_TOTAL.simpleString()}, repeats long",
        "ids array<string>, cents array<long>", "update", GroupStateTimeout.NoTimeout)


class UniqueOrders:
    """Keeps the totals of each day under ``folder``; any order of arrival gives the same ones."""

    compact_every = 100

    def __init__(self, spark: SparkSession, folder: str, shards: int = SHARDS, on_batch_written: BatchHook | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.days = Ledger(spark, f"{self.folder}/days", ["day"], MEASURES)
        self.shards = shards
        self.on_batch_written = on_batch_written

    def _write(self, corrections: DataFrame, batch_id: int) -> None:
        self.days.apply(corrections.groupBy("day").agg(*[F.sum(name).alias(name) for name in MEASURES]), run_id(batch_id))
        if batch_id % self.compact_every == self.compact_every - 1:
            self.days.compact()
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id)

    def start(self, parsed: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start on a stream of parsed messages; those with a reject reason go to ``<folder>/rejects``."""
        use_rocksdb_state(self.spark)
        corrections = order_corrections(parsed.where("reject_reason is null"), self.shards)
        return [start(corrections, self._write, f"{self.folder}/checkpoint", "update", trigger), start_quarantine(parsed, self.folder, trigger)]

    def totals(self) -> DataFrame:
        """Orders, successes, money and repeated messages of each day."""
        sums = self.days.totals()
        return sums.select("day", *[F.col(name).cast(MONEY_TOTAL if name == "money" else "long").alias(name) for name in MEASURES])
