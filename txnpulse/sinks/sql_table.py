"""Upserts of recharge totals into SQL tables.

``HourMoneyTable`` keeps the table of hourly totals as its starting rows plus a
ledger of applied runs, so an upsert is replay-safe: the same run applied again
leaves the table unchanged.  ``ProvinceTables`` does so for the three tables of
totals per province and time, which change together or not at all.

``jdbc_add_upsert`` does the same against a relational database: the run's rows
travel through Spark's JDBC writer into staging tables (values are data, never
spliced into statement text), and one transaction adds them to their targets
and records the run id.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.schemas import MONEY_TOTAL
from txnpulse.sinks.ledger import Ledger

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class HourMoneyTable:
    """The ``hour_money`` table (ch_time, chargefee, charge_count)."""

    def __init__(self, spark: SparkSession, path: str, stored: DataFrame):
        self.ledger = Ledger(spark, path, ["ch_time"], ["chargefee", "charge_count"])
        self.stored = stored

    def upsert(self, hourly_volume: DataFrame, run_id: str) -> None:
        """Add a run's successful money and orders per hour (yyyyMMddHH)."""
        self.ledger.apply(
            hourly_volume.select(
                F.col("hour").alias("ch_time"),
                F.col("money").cast("decimal(38,18)").alias("chargefee"),
                F.col("orders").cast("long").alias("charge_count"),
            ),
            run_id,
        )

    def rows(self) -> DataFrame:
        """The table after all upserts: stored rows sharing a ch_time are
        added together first, and absent values count as 0."""
        base = self.stored.select(
            "ch_time",
            F.col("chargefee").cast("decimal(38,18)").alias("chargefee"),
            F.col("charge_count").cast("long").alias("charge_count"),
        )
        totals = self.ledger.totals(base)
        return totals.select(
            "ch_time",
            F.col("chargefee").cast("double").alias("chargefee"),
            F.col("charge_count").cast("long").alias("charge_count"),
        )


class ProvinceTables:
    """Recharge failures and volumes per province: three tables under one record of runs.

    ``proviAndFail`` counts failed orders per hour.  ``proAndMonAndCountMin``
    and ``proAndMonAndCountHour`` have the money and number of successful orders
    per minute and per hour.
    """

    KEYS = ["table_name", "province", "c_time"]
    MEASURES = ["counts", "chargefee"]

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = Ledger(spark, path, self.KEYS, self.MEASURES, split_by="table_name")

    def upsert(self, metrics: dict[str, DataFrame], run_id: str) -> None:
        """Add a run's ``hourly_failures``, ``province_minute_volume`` and ``province_hourly_volume``."""
        def rows(table: str, metric: str, time: str, counts: str, money: Column) -> DataFrame:
            return metrics[metric].select(F.lit(table).alias("table_name"), "province", F.col(time).alias("c_time"),
                                          F.col(counts).cast("long").alias("counts"), money.cast(MONEY_TOTAL).alias("chargefee"))

        failures = rows("proviAndFail", "hourly_failures", "hour", "failures", F.lit(None))
        minutes = rows("proAndMonAndCountMin", "province_minute_volume", "minute", "orders", F.col("money"))
        hours = rows("proAndMonAndCountHour", "province_hourly_volume", "hour", "orders", F.col("money"))
        self.ledger.apply(failures.unionByName(minutes).unionByName(hours), run_id)

    def rows(self) -> DataFrame:
        """All three tables after every run."""
        return self.ledger.totals().select(*self.KEYS, F.col("counts").cast("long").alias("counts"), F.col("chargefee").cast(MONEY_TOTAL).alias("chargefee"))

    def write_to_database(self, spark: SparkSession, run_id: str, url: str, properties: dict[str, str] | None = None, dialect: str = "mysql") -> bool:
        """Add a recorded run to the tables of the same names in a database, all in one transaction.

        Their key columns need a binary collation there, or names that differ
        only in case or accents share a row.
        """
        run = self.ledger.increments(run_id)
        measures = {"proviAndFail": ["counts"], "proAndMonAndCountMin": self.MEASURES, "proAndMonAndCountHour": self.MEASURES}
        tables = {name: (run.where(F.col("table_name") == name), self.KEYS[1:], own) for name, own in measures.items()}
        return jdbc_add_upsert(spark, tables, url, run_id, "province_runs", properties, dialect)


def _check_identifier(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def add_upsert_statement(target: str, staging: str, keys: list[str], measures: list[str], dialect: str = "mysql") -> str:
    """The statement adding a staging table's rows into a target table.

    Only validated identifiers appear in the text; values stay in the
    staging table.  The target's primary key must be ``keys``.
    """
    t, s = _check_identifier(target), _check_identifier(staging)
    ks, ms = [_check_identifier(k) for k in keys], [_check_identifier(m) for m in measures]
    cols = ", ".join([*ks, *ms])
    if dialect == "mysql":
        updates = ", ".join(f"{m} = {t}.{m} + VALUES({m})" for m in ms)
        return f"INSERT INTO {t} ({cols}) SELECT {cols} FROM {s} ON DUPLICATE KEY UPDATE {updates}"
    same = " AND ".join(f"{t}.{k} = src.{k}" for k in ks)
    sets = ", ".join(f"{m} = {t}.{m} + src.{m}" for m in ms)
    values = ", ".join(f"src.{c}" for c in [*ks, *ms])
    return (
        f"MERGE INTO {t} USING {s} src ON {same} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    )


def jdbc_add_upsert(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[str], list[str]]], url: str, run_id: str,
                    runs_table: str, properties: dict[str, str] | None = None, dialect: str = "mysql") -> bool:
    """Add rows into database tables once per ``run_id``.

    ``tables`` maps each target to its rows, key columns and measures.  The
    rows are written to ``<target>_stage`` with the JDBC writer; then, in one
    transaction, the run id is inserted into ``runs_table`` (its primary key
    refuses a second insert) and every target is added to.  Returns False when
    the run was already applied.
    """
    props, runs = dict(properties or {}), _check_identifier(runs_table)
    statements = [add_upsert_statement(target, f"{target}_stage", keys, measures, dialect) for target, (_, keys, measures) in tables.items()]
    for target, (rows, keys, measures) in tables.items():
        rows.select(*keys, *measures).write.jdbc(url, f"{target}_stage", mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        check = conn.prepareStatement(f"SELECT COUNT(*) FROM {runs} WHERE run_id = ?")
        check.setString(1, run_id)
        result = check.executeQuery()
        result.next()
        if result.getLong(1) > 0:
            conn.rollback()
            return False
        mark = conn.prepareStatement(f"INSERT INTO {runs} (run_id) VALUES (?)")
        mark.setString(1, run_id)
        mark.executeUpdate()
        for statement in statements:
            conn.createStatement().executeUpdate(statement)
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
