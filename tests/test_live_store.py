"""The live store holds current totals after every batch, whatever stops or fails."""

import os
from decimal import Decimal
from pathlib import Path

from tests.compare import duckdb_rows, normalize
from tests.test_streams import land
from txnpulse.plans import streams
from txnpulse.plans.reference_sql import reference_sql
from txnpulse.sinks.live_store import ClientStore, FolderStore
from txnpulse.sources.feeds import feed_stream

ENTRY = "store_key string, field string, value decimal(38,18)"


def entries(spark, *rows):
    return spark.createDataFrame([(key, field, Decimal(value)) for key, field, value in rows], ENTRY)


def values(store) -> dict:
    return {(r.store_key, r.field): float(r.value) for r in store.content().collect()}


def merged_by_sql(folder: str, *names: str):
    rows = [(key, field, float(value)) for name in names for key, field, value in duckdb_rows(folder, reference_sql(name))[1]]
    return normalize(rows)


def test_jobs_equal_reference_sql_after_a_stop_and_a_failure(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    feeds = {name: f"{scratch}/{feed}" for name, feed in streams.LIVE_FEEDS.items()}

    def run(hook=None):
        arriving = {name: feed_stream(spark, f"{path}/*", max_files_per_trigger=1) for name, path in feeds.items()}
        return streams.live_store(spark, folder, f"{scratch}/work", arriving, on_batch_written=hook)

    for name, path in feeds.items():
        land(spark, folder, streams.LIVE_FEEDS[name], path, pieces=4, last=2)
    before = values(run())
    for name, path in feeds.items():
        land(spark, folder, streams.LIVE_FEEDS[name], path, pieces=4, first=2)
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
    run()
    # A new object reads only what lies in the folder, as another session would.
    after = values(FolderStore(spark, f"{scratch}/work/store"))
    kept = {key: value for key, value in after.items() if key[0].startswith(tuple(streams.RECHARGE_KEYS + streams.TOPUP_KEYS + streams.ORDER_KEYS))}
    want = merged_by_sql(folder, "recharge_store_merge", "order_store_merge", "topup_day_store_merge", "topup_month_store_merge")
    assert normalize([(*key, value) for key, value in kept.items()]) == want
    assert before != after and set(before) <= set(after)
    for name in feeds:
        assert spark.read.parquet(f"{scratch}/work/{name}/rejects").count() > 0


def test_folder_store_refuses_old_batches(spark, scratch):
    store = FolderStore(spark, scratch)
    # Made-up store content for the test.
    store.fill(spark.createDataFrame([("a", "n", "1"), ("b", None, "2.5")], "store_key string, field string, value string"))
    assert store.write("job", entries(spark, ("a", "n", "3")), 0)
    assert store.write("job", entries(spark, ("a", "n", "5")), 4)
    assert not store.write("job", entries(spark, ("a", "n", "3")), 0)
    assert not store.write("job", entries(spark, ("a", "n", "9")), 4)
    store.fill(spark.createDataFrame([("b", None, "99")], "store_key string, field string, value string"))
    assert values(store) == {("a", "n"): 5.0, ("b", None): 2.5}


def test_folded_batches_are_removed_one_snapshot_later(spark, scratch):
    store = FolderStore(spark, scratch)
    store.compact_every = 2
    for batch in range(7):
        store.write("job", entries(spark, ("a", "n", str(batch)), (f"k{batch}", None, "1")), batch)
    assert values(store) == {("a", "n"): 6.0} | {(f"k{n}", None): 1.0 for n in range(7)}
    left = sorted(p.name for p in Path(f"{scratch}/writer=job".removeprefix("file:")).glob("run=*"))
    assert left == ["run=b000000000004", "run=b000000000005", "run=b000000000006"]


class FileClient:
    """A made-up store client whose entries are files, as tasks run in other processes."""

    def __init__(self, folder: str):
        self.folder = folder

    def hset(self, key: str, field: str, value: str) -> None:
        Path(self.folder, f"{key}#{field}").write_text(value)

    def hget(self, key: str, field: str) -> str | None:
        path = Path(self.folder, f"{key}#{field}")
        return path.read_text() if path.exists() else None

    def set(self, key: str, value: str) -> None:
        Path(self.folder, key).write_text(value)


def test_client_store_writes_totals_and_remembers_the_batch(spark, tmp_path):
    folder = str(tmp_path)
    store = ClientStore(lambda: FileClient(folder), "app:")
    assert store.write("job", entries(spark, ("a", "n", "3"), ("b", None, "1.25")), 7)
    assert not store.write("job", entries(spark, ("a", "n", "1")), 7)
    assert not store.write("job", entries(spark, ("a", "n", "1")), 6)
    assert store.write("other", entries(spark, ("c", "n", "4")), 0)
    assert {name: Path(folder, name).read_text() for name in os.listdir(folder)} == {
        "a#n": "3.00", "b": "1.25", "c#n": "4.00", "app:writer:job#batch": "7", "app:writer:other#batch": "0"}


def test_command_line_keeps_a_store_current(spark, data_dir, scratch):
    from txnpulse.__main__ import main

    folder = f"{data_dir}/odd"
    main(["store-topup", "--tables", folder, "--feed", f"{folder}/topup_feed.parquet", "--trigger", "once", "--work", scratch])
    kept = {key: value for key, value in values(FolderStore(spark, f"{scratch}/store")).items() if key[0].startswith("phone:monthmoney:")}
    assert normalize([(*key, value) for key, value in kept.items()]) == merged_by_sql(folder, "topup_month_store_merge")
