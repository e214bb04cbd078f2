"""Replay-safe ledgers and store merges, checked against plain Python."""

from decimal import Decimal



from txnpulse.sinks.kv_store import KeyValueStore, month_hashes_with_mean, topup_month_entries
from txnpulse.sinks.ledger import Ledger
from txnpulse.sinks.sql_table import HourMoneyTable, add_upsert_statement


def test_ledger_replay_and_compaction(spark, scratch):
    ledger = Ledger(spark, scratch, ["k"], ["v"])
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v long")
    b = spark.createDataFrame([("x", 10)], "k string, v long")
    ledger.apply(a, "r1")
    ledger.apply(b, "r2")
    ledger.apply(b, "r2")
    want = {"x": 11, "y": 2}
    assert {r.k: r.v for r in ledger.totals().collect()} == want
    ledger.compact()
    assert {r.k: r.v for r in ledger.totals().collect()} == want
    ledger.apply(b, "r2")
    ledger.apply(a, "r3")
    assert {r.k: r.v for r in ledger.totals().collect()} == {"x": 12, "y": 4}


def test_store_merge_adds_to_stored_values(spark, scratch):
    # Made-up store content for the test.
    dump = spark.createDataFrame(
        [("order:day:20240101", "money", "10.5"), ("order:day:20240102", "money", "3"), ("s:other", None, "7")],
        "store_key string, field string, value string",
    )
    store = KeyValueStore(spark, scratch, dump)
    run = spark.createDataFrame(
        [("order:day:20240101", "money", Decimal("1.25")), ("order:day:20240103", "money", Decimal("2.00"))],
        "store_key string, field string, value decimal(38,2)",
    )
    store.merge(run, "batch-1")
    store.merge(run, "batch-1")
    got = {(r.store_key, r.field): r.value for r in store.content().collect()}
    assert got == {
        ("order:day:20240101", "money"): Decimal("11.75"),
        ("order:day:20240102", "money"): Decimal("3.00"),
        ("order:day:20240103", "money"): Decimal("2.00"),
        ("s:other", None): Decimal("7.00"),
    }


def test_month_mean_is_cumulative(spark, scratch):
    # Made-up stored hashes: one touched by the run, one not.
    dump = spark.createDataFrame(
        [("phone:monthmoney:1:2024-01", "money", "30"), ("phone:monthmoney:1:2024-01", "count", "2"),
         ("phone:monthmoney:1:2024-01", "avg", "15.0"), ("phone:monthmoney:2:2024-01", "money", "150"),
         ("phone:monthmoney:2:2024-01", "count", "4"), ("phone:monthmoney:2:2024-01", "avg", "33.333333")],
        "store_key string, field string, value string",
    )
    store = KeyValueStore(spark, scratch, dump)
    monthly = spark.createDataFrame([("1", "2024-01", Decimal("60"), 1)], "phone string, month string, money decimal(28,2), topups long")
    store.merge(topup_month_entries(monthly), "run")
    got = {(r.store_key, r.field): r.value for r in month_hashes_with_mean(store).collect()}
    assert got[("phone:monthmoney:1:2024-01", "money")] == 90.0
    assert got[("phone:monthmoney:1:2024-01", "count")] == 3.0
    assert got[("phone:monthmoney:1:2024-01", "avg")] == 30.0
    assert got[("phone:monthmoney:2:2024-01", "avg")] == 33.333333


def test_hour_money_upsert(spark, scratch):
    stored = spark.createDataFrame(
        [("2024010100", 1.5, 1), ("2024010100", 2.25, 2), ("2024010101", 1.237, 1)],
        "ch_time string, chargefee double, charge_count long",
    )
    table = HourMoneyTable(spark, scratch, stored)
    run = spark.createDataFrame([("2024010100", Decimal("0.25"), 1), ("2024010102", Decimal("5"), 2)],
                                "hour string, money decimal(28,2), orders long")
    table.upsert(run, "r")
    table.upsert(run, "r")
    got = {r.ch_time: (r.chargefee, r.charge_count) for r in table.rows().collect()}
    assert got == {"2024010100": (4.0, 4), "2024010101": (1.237, 1), "2024010102": (5.0, 2)}


def test_upsert_statement_keeps_values_out_of_text():
    text = add_upsert_statement("hour_money", "hour_money_stage", ["ch_time"], ["chargefee", "charge_count"])
    assert "ON DUPLICATE KEY UPDATE" in text and "'" not in text
    text = add_upsert_statement("by_province", "stage", ["province", "c_time"], ["counts"], "merge")
    assert "ON by_province.province = src.province AND by_province.c_time = src.c_time" in text
    try:
        add_upsert_statement("hour_money; DROP TABLE x", "s", ["k"], ["m"])
    except ValueError:
        pass
    else:
        raise AssertionError("identifier was not checked")


class FolderClient:
    """A stand-in key-value client that appends commands to files in a folder,
    since tasks run in other processes than the test."""

    def __init__(self, folder):
        import os
        import uuid

        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.txt")

    def hset(self, key, field, value):
        with open(self.path, "a") as f:
            f.write(f"HSET\t{key}\t{field}\t{value}\n")

    def set(self, key, value):
        with open(self.path, "a") as f:
            f.write(f"SET\t{key}\t{value}\n")


def test_push_to_store_writes_absolute_values(spark):
    import glob
    import tempfile

    from txnpulse.sinks.kv_store import push_to_store

    folder = tempfile.mkdtemp(prefix="kv-client-")
    content = spark.createDataFrame(
        [("order:day:20240101", "money", Decimal("11.75")), ("phone:daymoney:2024-01-01", None, Decimal("3.00"))],
        "store_key string, field string, value decimal(38,2)",
    )
    push_to_store(content, lambda: FolderClient(folder))
    push_to_store(content, lambda: FolderClient(folder))
    lines = sorted({line for p in glob.glob(f"{folder}/*.txt") for line in open(p).read().splitlines()})
    assert lines == ["HSET\torder:day:20240101\tmoney\t11.75", "SET\tphone:daymoney:2024-01-01\t3.00"]


def test_latest_table_compaction_keeps_newest_values(spark, scratch):
    from txnpulse.streaming.runner import LatestTable

    table = LatestTable(spark, scratch, ["k"])
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    table.write(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    table.compact(1)
    table.write(spark.createDataFrame([("b", 5)], "k string, v long"), 2)
    table.write(spark.createDataFrame([("b", 5)], "k string, v long"), 2)
    assert {r.k: r.v for r in table.read().collect()} == {"a": 2, "b": 5}
    assert table.read().columns == ["k", "v"]
