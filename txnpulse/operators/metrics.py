"""Aggregations over decoded facts: running totals per time bucket, region,
category, phone and token, rankings, and consistency checks.

Every aggregation is a hash aggregate with a partial (map-side) step, so a
hot key such as one dominant province or word is combined inside each task
before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnpulse.config import use_utc
from txnpulse.functions.parsing import line_tokens
from txnpulse.schemas import MONEY_TOTAL


def _rate(successes: str, orders: str) -> Column:
    """100 * successes / orders rounded half up to one decimal.

    Computed in exact integer arithmetic, as tenths of a percent, and only
    then turned into a double: 2 of 3 gives 66.7 and 1 of 8 gives 12.5.
    """
    return F.expr(f"CAST((2000 * {successes} + {orders}) DIV (2 * {orders}) AS DOUBLE) / 10")


def _recharge_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("success")).alias("successes"),
        F.sum("fee").alias("money"),
    ]


def daily_overview(facts: DataFrame) -> DataFrame:
    """Per day: all orders, successes and successful money."""
    return facts.groupBy("day").agg(*_recharge_measures())


def minute_trend(facts: DataFrame) -> DataFrame:
    """Per minute: all orders, successes and successful money."""
    return facts.groupBy("minute").agg(*_recharge_measures())


def province_hourly_failures(facts: DataFrame) -> DataFrame:
    """Per province and hour: failed orders; groups without failures have no row."""
    return facts.where(~F.col("success")).groupBy("province", "hour").agg(F.count(F.lit(1)).alias("failures"))


def _volume(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.where(F.col("success")).groupBy(*keys).agg(
        F.sum("fee").alias("money"), F.count(F.lit(1)).alias("orders")
    )


def hourly_volume(facts: DataFrame) -> DataFrame:
    """Per hour: money and count of successful recharges only."""
    return _volume(facts, ["hour"])


def province_minute_volume(facts: DataFrame) -> DataFrame:
    """Per province and minute: money and count of successful recharges."""
    return _volume(facts, ["province", "minute"])


def province_hourly_volume(facts: DataFrame) -> DataFrame:
    """Per province and hour: money and count of successful recharges."""
    return _volume(facts, ["province", "hour"])


def province_success_rate(facts: DataFrame) -> DataFrame:
    """Per province and hour: orders, successes and the success percentage."""
    return (
        facts.groupBy("province", "hour")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("success")).alias("successes"))
        .withColumn("success_rate", _rate("successes", "orders"))
    )


def province_daily_success_rate(facts: DataFrame) -> DataFrame:
    """Per province and day: orders, successes and the success percentage."""
    return (
        facts.groupBy("province", "day")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("success")).alias("successes"))
        .withColumn("success_rate", _rate("successes", "orders"))
    )


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in a total order, numbered from 1.

    ``orderBy(...).limit(k)`` plans a TakeOrderedAndProject: each task keeps
    its own best k and only those are merged, never a full sort.  The
    numbering then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_province_hours(success_rates: DataFrame, k: int = 10) -> DataFrame:
    """The k (province, hour) groups with most orders, over cumulative totals."""
    order = [F.desc("orders"), F.asc("province"), F.asc("hour")]
    return top_k(success_rates, order, k).select("rank", "province", "hour", "orders", "success_rate")


def province_totals(facts: DataFrame) -> DataFrame:
    """Per province over all time: orders, successes and the success rate."""
    return (
        facts.groupBy("province")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("success")).alias("successes"))
        .withColumn("success_rate", _rate("successes", "orders"))
    )


def top_provinces(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k provinces with most orders, from per-province totals."""
    order = [F.desc("orders"), F.asc("province")]
    return top_k(totals, order, k).select("rank", "province", "orders", "successes", "success_rate")


def _differences(coarse: DataFrame, rolled: DataFrame, keys: list[str], measures: list[str]) -> Column:
    """Groups present on one side only, or whose measures differ."""
    a = coarse.select(*keys, *[F.col(m).alias(f"a_{m}") for m in measures], F.lit(True).alias("a_here"))
    b = rolled.select(*keys, *[F.col(m).alias(f"b_{m}") for m in measures], F.lit(True).alias("b_here"))
    joined = a.join(b, keys, "full_outer")
    differs = F.col("a_here").isNull() | F.col("b_here").isNull()
    for m in measures:
        differs = differs | ~F.col(f"a_{m}").eqNullSafe(F.col(f"b_{m}"))
    return joined.agg(F.count_if(differs).alias("violations"))


def rollup_checks(facts: DataFrame) -> DataFrame:
    """Check that the recharge metrics agree with each other.

    One row per check with the number of disagreeing groups of the coarser
    side; every count is 0 for correct metrics:

    * ``minute_to_day``: minute totals summed per day against the day totals;
    * ``province_minute_to_hour``: province-minute volume summed per
      province and hour against province-hour volume;
    * ``province_hour_to_hour``: province-hour volume summed per hour
      against hourly volume;
    * ``failures_plus_volume``: failures plus successful orders per
      province and hour against the orders of the success-rate metric.
    """
    minutes = minute_trend(facts)
    day_rollup = minutes.groupBy(F.substring("minute", 1, 8).alias("day")).agg(
        F.sum("orders").alias("orders"), F.sum("successes").alias("successes"), F.sum("money").alias("money")
    )
    c1 = _differences(daily_overview(facts), day_rollup, ["day"], ["orders", "successes", "money"])

    pm = province_minute_volume(facts)
    pm_rollup = pm.groupBy("province", F.substring("minute", 1, 10).alias("hour")).agg(
        F.sum("money").alias("money"), F.sum("orders").alias("orders")
    )
    ph = province_hourly_volume(facts)
    c2 = _differences(ph, pm_rollup, ["province", "hour"], ["money", "orders"])

    ph_rollup = ph.groupBy("hour").agg(F.sum("money").alias("money"), F.sum("orders").alias("orders"))
    c3 = _differences(hourly_volume(facts), ph_rollup, ["hour"], ["money", "orders"])

    fails = province_hourly_failures(facts)
    both = fails.join(ph.select("province", "hour", F.col("orders").alias("ok")), ["province", "hour"], "full_outer")
    summed = both.select(
        "province", "hour", (F.coalesce("failures", F.lit(0)) + F.coalesce("ok", F.lit(0))).alias("orders")
    )
    c4 = _differences(province_success_rate(facts).select("province", "hour", "orders"), summed,
                      ["province", "hour"], ["orders"])

    return (
        c1.select(F.lit("minute_to_day").alias("check_name"), "violations")
        .unionByName(c2.select(F.lit("province_minute_to_hour").alias("check_name"), "violations"))
        .unionByName(c3.select(F.lit("province_hour_to_hour").alias("check_name"), "violations"))
        .unionByName(c4.select(F.lit("failures_plus_volume").alias("check_name"), "violations"))
    )


def _utc_format(df: DataFrame, fmt: str) -> Column:
    use_utc(df.sparkSession)
    return F.date_format(F.col("event_time"), fmt)


def topup_daily_total(facts: DataFrame) -> DataFrame:
    """Top-up money per UTC calendar day (``yyyy-MM-dd``)."""
    return facts.groupBy(_utc_format(facts, "yyyy-MM-dd").alias("day")).agg(F.sum("amount").alias("money"))


def topup_daily_total_cyclic(facts: DataFrame) -> DataFrame:
    """Top-up money per day of month (``dd``), merging all months and years."""
    return facts.groupBy(_utc_format(facts, "dd").alias("day_of_month")).agg(F.sum("amount").alias("money"))


def _monthly(facts: DataFrame, fmt: str, name: str) -> DataFrame:
    return (
        facts.groupBy("phone", _utc_format(facts, fmt).alias(name))
        .agg(F.sum("amount").alias("money"), F.count(F.lit(1)).alias("topups"))
        .withColumn("avg_money", F.col("money").cast("double") / F.col("topups"))
    )


def topup_monthly_average(facts: DataFrame) -> DataFrame:
    """Per phone and calendar month (``yyyy-MM``): total, count and mean."""
    return _monthly(facts, "yyyy-MM", "month")


def topup_monthly_average_cyclic(facts: DataFrame) -> DataFrame:
    """Per phone and month of year (``MM``): total, count and mean."""
    return _monthly(facts, "MM", "month_of_year")


def order_daily_revenue(facts: DataFrame) -> DataFrame:
    """Shop revenue per day (``yyyyMMdd``)."""
    return facts.groupBy("day").agg(F.sum("amount").alias("money"))


def order_category_count(facts: DataFrame) -> DataFrame:
    """Orders per product category, compared as written."""
    return facts.groupBy("category").agg(F.count(F.lit(1)).alias("orders"))


def order_region_revenue(located: DataFrame) -> DataFrame:
    """Shop revenue per region, with one null-region row for unlocated orders."""
    return located.groupBy("region").agg(F.sum("amount").alias("money"))


def order_region_category_revenue(located: DataFrame) -> DataFrame:
    """Shop revenue per region and category; unlocated orders have a null region."""
    return located.groupBy("region", "category").agg(F.sum("amount").alias("money"))


def rejects_by_day(parsed: DataFrame) -> DataFrame:
    """Rejected messages per reason and UTC day of arrival (``yyyyMMdd``)."""
    use_utc(parsed.sparkSession)
    day = F.date_format("record_ts", "yyyyMMdd").alias("broker_day")
    return parsed.where("reject_reason is not null").groupBy(day, "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))


def lateness_profile(facts: DataFrame) -> DataFrame:
    """How late the facts of each ``source`` arrive, in whole hours rounded down.

    ``share_within`` is the share of a source's facts with that delay or less: a
    total that waits so many hours more before it drops old state misses the
    rest.  A negative delay means that the sender's clock runs ahead.
    """
    late = F.unix_micros("record_ts") - F.unix_micros("event_time")
    hour = F.lit(3_600_000_000)
    hours = F.call_function("div", late - F.pmod(late, hour), hour).alias("delay_hours")
    counts = facts.groupBy("source", hours).agg(F.count(F.lit(1)).alias("facts"))
    of_source = Window.partitionBy("source")
    return counts.withColumn("share_within", F.sum("facts").over(of_source.orderBy("delay_hours")) / F.sum("facts").over(of_source))


def revenue_reconcile(daily: DataFrame, regional: DataFrame) -> DataFrame:
    """One row proving the region lookup neither lost nor doubled an order.

    Both totals come from one aggregate over the two tagged inputs.
    """
    tagged = daily.select(F.lit("day").alias("side"), "money").unionByName(
        regional.select(F.lit("region").alias("side"), "money")
    )
    totals = tagged.agg(
        F.sum(F.when(F.col("side") == "day", F.col("money"))).cast("decimal(38,2)").alias("by_day"),
        F.sum(F.when(F.col("side") == "region", F.col("money"))).cast("decimal(38,2)").alias("by_region"),
    )
    return totals.withColumn("matched", F.col("by_day").eqNullSafe(F.col("by_region")))


def token_count(messages: DataFrame) -> DataFrame:
    """Occurrences of each space-separated token over all messages.

    Each non-null value is one message, newlines and tabs included; tokens
    are compared as written.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .select(F.explode(line_tokens(F.col("value"))).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def partition_offsets(feed: DataFrame) -> DataFrame:
    """Per topic and partition: first offset, next offset to read, messages."""
    return feed.groupBy("topic", "topic_partition").agg(
        F.min("record_offset").alias("start_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )


# ---------------------------------------------------------------------------
# Finest-grain rollups.  A long-running job keeps one small table per feed at
# the finest grain its metrics need and derives every metric from it; the
# grain grows with distinct keys (provinces x minutes, days x categories x
# regions, phones x days), not with message volume.

RECHARGE_GRAIN_KEYS = ["province", "minute"]
ORDER_GRAIN_KEYS = ["day", "category", "region"]
TOPUP_GRAIN_KEYS = ["phone", "day"]


def recharge_grain(facts: DataFrame) -> DataFrame:
    """Orders, successes and successful money per province and minute."""
    return facts.groupBy(*RECHARGE_GRAIN_KEYS).agg(*_recharge_measures())


def recharge_metrics_from_grain(grain: DataFrame) -> dict[str, DataFrame]:
    """The seven recharge metrics from (province, minute) totals."""
    g = grain.withColumn("day", F.substring("minute", 1, 8)).withColumn("hour", F.substring("minute", 1, 10))

    def summed(keys: list[str]) -> DataFrame:
        return g.groupBy(*keys).agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("successes").cast("long").alias("successes"),
            F.sum("money").cast(MONEY_TOTAL).alias("money"),
        )

    ph = summed(["province", "hour"])

    def volume(df: DataFrame) -> DataFrame:
        keys = [c for c in df.columns if c not in ("orders", "successes", "money")]
        return df.where(F.col("successes") > 0).select(*keys, "money", F.col("successes").alias("orders"))
    return {
        "daily_overview": summed(["day"]),
        "minute_trend": summed(["minute"]),
        "hourly_failures": ph.select(
            "province", "hour", (F.col("orders") - F.col("successes")).alias("failures")
        ).where(F.col("failures") > 0),
        "hourly_volume": volume(summed(["hour"])),
        "province_minute_volume": volume(summed(["province", "minute"])),
        "province_hourly_volume": volume(ph),
        "success_rate": ph.select(
            "province", "hour", "orders", "successes", _rate("successes", "orders").alias("success_rate")
        ),
    }


def recharge_monitor_table(grain: DataFrame) -> DataFrame:
    """All seven recharge metrics as one table keyed by (metric, province, bucket)."""
    m = recharge_metrics_from_grain(grain)
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")
    null_m = F.lit(None).cast("decimal(28,2)")
    null_d = F.lit(None).cast("double")

    def shape(name, df, province, bucket, orders, successes, money, rate):
        return df.select(
            F.lit(name).alias("metric"),
            province.alias("province"),
            bucket.alias("bucket"),
            orders.cast("long").alias("orders"),
            successes.cast("long").alias("successes"),
            money.cast("decimal(28,2)").alias("money"),
            rate.cast("double").alias("success_rate"),
        )

    c = F.col
    parts = [
        shape("daily_overview", m["daily_overview"], null_s, c("day"), c("orders"), c("successes"), c("money"), null_d),
        shape("minute_trend", m["minute_trend"], null_s, c("minute"), c("orders"), c("successes"), c("money"), null_d),
        shape("hourly_failures", m["hourly_failures"], c("province"), c("hour"), c("failures"), null_l, null_m, null_d),
        shape("hourly_volume", m["hourly_volume"], null_s, c("hour"), c("orders"), null_l, c("money"), null_d),
        shape("province_minute_volume", m["province_minute_volume"], c("province"), c("minute"), c("orders"), null_l,
              c("money"), null_d),
        shape("province_hourly_volume", m["province_hourly_volume"], c("province"), c("hour"), c("orders"), null_l,
              c("money"), null_d),
        shape("success_rate", m["success_rate"], c("province"), c("hour"), c("orders"), c("successes"), null_m,
              c("success_rate")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_grain(located: DataFrame) -> DataFrame:
    """Orders and money per day, category and region (null for unlocated)."""
    return located.groupBy(*ORDER_GRAIN_KEYS).agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("money"))


def order_metrics_from_grain(grain: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_revenue": grain.groupBy("day").agg(F.sum("money").cast(MONEY_TOTAL).alias("money")),
        "category_count": grain.groupBy("category").agg(F.sum("orders").cast("long").alias("orders")),
        "region_revenue": grain.groupBy("region").agg(F.sum("money").cast(MONEY_TOTAL).alias("money")),
    }


def shop_order_table(grain: DataFrame) -> DataFrame:
    """Revenue per day, orders per category and revenue per region as one
    table keyed by (metric, group_key)."""
    m = order_metrics_from_grain(grain)
    null_l = F.lit(None).cast("long")
    null_m = F.lit(None).cast("decimal(28,2)")
    return (
        m["daily_revenue"].select(F.lit("daily_revenue").alias("metric"), F.col("day").alias("group_key"),
                                  null_l.alias("orders"), F.col("money").cast("decimal(28,2)").alias("money"))
        .unionByName(m["category_count"].select(F.lit("category_count").alias("metric"),
                                                F.col("category").alias("group_key"),
                                                F.col("orders").cast("long").alias("orders"), null_m.alias("money")))
        .unionByName(m["region_revenue"].select(F.lit("region_revenue").alias("metric"),
                                                F.col("region").alias("group_key"), null_l.alias("orders"),
                                                F.col("money").cast("decimal(28,2)").alias("money")))
    )


def topup_grain(facts: DataFrame) -> DataFrame:
    """Money and top-ups per phone and UTC calendar day."""
    return facts.groupBy("phone", _utc_format(facts, "yyyy-MM-dd").alias("day")).agg(
        F.sum("amount").alias("money"), F.count(F.lit(1)).alias("topups")
    )


def topup_metrics_from_grain(grain: DataFrame) -> dict[str, DataFrame]:
    monthly = (
        grain.groupBy("phone", F.substring("day", 1, 7).alias("month"))
        .agg(F.sum("money").cast(MONEY_TOTAL).alias("money"), F.sum("topups").cast("long").alias("topups"))
        .withColumn("avg_money", F.col("money").cast("double") / F.col("topups"))
    )
    daily = grain.groupBy("day").agg(F.sum("money").cast(MONEY_TOTAL).alias("money"))
    return {"daily_total": daily, "monthly_average": monthly}


def topup_monitor_table(grain: DataFrame) -> DataFrame:
    """Daily totals and per-phone monthly means as one table keyed by
    (metric, phone, bucket)."""
    m = topup_metrics_from_grain(grain)
    daily = m["daily_total"].select(
        F.lit("daily_total").alias("metric"), F.lit(None).cast("string").alias("phone"), F.col("day").alias("bucket"),
        F.col("money").cast("decimal(28,2)").alias("money"), F.lit(None).cast("long").alias("topups"),
        F.lit(None).cast("double").alias("avg_money"),
    )
    monthly = m["monthly_average"].select(
        F.lit("monthly_average").alias("metric"), "phone", F.col("month").alias("bucket"),
        F.col("money").cast("decimal(28,2)").alias("money"), F.col("topups").cast("long").alias("topups"),
        "avg_money",
    )
    return daily.unionByName(monthly)
