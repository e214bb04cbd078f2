"""Hand-built rows covering each decoding decision, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txnpulse.operators.orders import decode_orders, geolocate, normalize_order_times
from txnpulse.operators.recharge import decode_recharge, enrich_province, recharge_filter, recharge_filter_strict
from txnpulse.operators.topup import decode_topup
from txnpulse.operators import metrics as M
from txnpulse.schemas import FEED_SCHEMA
from txnpulse.sources.dictionaries import load_ip_ranges, load_province_dictionary

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def feed(spark, values, topic="t"):
    rows = [(topic, 0, i, TS, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def recharge(rid, code, rst, fee, service="reChargeNotifyReq"):
    parts = [f'"serviceName":"{service}"', f'"requestId":"{rid}"', f'"provinceCode":"{code}"']
    if rst is not None:
        parts.append(f'"bussinessRst":"{rst}"')
    if fee is not None:
        parts.append(f'"chargefee":"{fee}"')
    return "{" + ",".join(parts) + "}"


def test_recharge_edge_cases(spark):
    values = [
        recharge("202401010959000001", "100", "0000", "10.50"),
        recharge("202401010959300002", "100", "0000", "20.25"),
        recharge("202401010959590003", "100", "9999", "junk"),
        recharge("202401011000000004", "200", "0000", "5"),
        recharge("202401020000000005", "999", "0", "7"),
        recharge("2024", "100", "0000", "1"),
        recharge("202401010959000007", "100", None, "1"),
        recharge("202401010959000008", "100", "0000", "1", service="otherReq"),
        recharge("202401010959000009", "100", "0000", "junk"),
        recharge("202413010959000010", "100", "0000", "1"),
        '{"serviceName":"reChargeNotifyReq", "truncated',
        None,
    ]
    kept = recharge_filter(feed(spark, values))
    decoded = decode_recharge(kept)
    rejects = {r.record_offset: r.reject_reason for r in decoded.rejects.collect()}
    assert rejects == {5: "bad_request_id", 6: "no_result", 8: "bad_fee", 9: "bad_request_id", 10: "not_json"}
    assert decoded.facts.count() + decoded.rejects.count() == kept.count() == 10
    dim = load_province_dictionary(spark.createDataFrame([("100 North",), ("200 South",)], "line string")).table
    facts = enrich_province(decoded.facts, dim)
    by_offset = {r.record_offset: r for r in facts.collect()}
    assert by_offset[2].success is False and by_offset[2].fee == Decimal("0.00")
    assert by_offset[4].success is False and by_offset[4].province == ""
    assert by_offset[0].event_time == dt.datetime(2024, 1, 1, 9, 59)
    daily = {r.day: (r.orders, r.successes, r.money) for r in M.daily_overview(facts).collect()}
    assert daily == {"20240101": (4, 3, Decimal("35.75")), "20240102": (1, 0, Decimal("0.00"))}
    fails = {(r.province, r.hour): r.failures for r in M.province_hourly_failures(facts).collect()}
    assert fails == {("North", "2024010109"): 1, ("", "2024010200"): 1}
    volume = {(r.province, r.hour): (r.money, r.orders) for r in M.province_hourly_volume(facts).collect()}
    assert volume == {("North", "2024010109"): (Decimal("30.75"), 2), ("South", "2024010110"): (Decimal("5.00"), 1)}
    top = [(r.rank, r.province, r.orders, r.success_rate) for r in M.top_provinces(M.province_totals(facts)).collect()]
    assert top == [(1, "North", 3, 66.7), (2, "", 1, 0.0), (3, "South", 1, 100.0)]


def test_strict_filter_needs_the_field(spark):
    values = [
        '{"serviceName":"reChargeNotifyReq"}',
        '{"serviceName":"otherReq","note":"reChargeNotifyReq"}',
        '{"serviceName":"rechargenotifyreq"}',
        "{'serviceName':'reChargeNotifyReq'}",
        "reChargeNotifyReq",
    ]
    f = feed(spark, values)
    assert [r.record_offset for r in recharge_filter_strict(f).collect()] == [0]
    assert sorted(r.record_offset for r in recharge_filter(f).collect()) == [0, 1, 3, 4]


def test_province_dictionary_rules(spark):
    lines = ["100 North", "100 North", "200 South", "200 Sud", "", "300", " 400", "500 East extra", "600 "]
    loaded = load_province_dictionary(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(tuple(r) for r in loaded.table.collect()) == [("100", "North"), ("500", "East")]
    assert sorted(tuple(r) for r in loaded.rejects.collect()) == [
        (" 400", "malformed"), ("200 South", "conflict"), ("200 Sud", "conflict"), ("300", "malformed"),
        ("600 ", "malformed"),
    ]


def test_topup_rules(spark):
    values = [
        '{"openid":"u1","phoneNum":"13800000000","money":"10","date":"2023-01-05T00:00:00.000Z","lat":"1","log":"NaN"}',
        '{"phoneNum":"+86 138","money":" -5.555 ","date":"2023-01-05T23:30:00+08:00","lat":"","log":"2.5"}',
        '{"phoneNum":"","money":"1","date":"2023-01-05T00:00:00Z"}',
        '{"phoneNum":"1","money":"abc","date":"2023-01-05T00:00:00Z"}',
        '{"phoneNum":"1","money":"1","date":"2023-02-30T00:00:00Z"}',
        '{"phoneNum":"1","money":"1","date":"2023-01-05 00:00:00Z"}',
        '{"phoneNum":"1","money":"1","date":"2023-01-05T00:00:00"}',
        "not json",
        None,
    ]
    decoded = decode_topup(feed(spark, values))
    rejects = {r.record_offset: r.reject_reason for r in decoded.rejects.collect()}
    assert rejects == {2: "no_phone", 3: "bad_money", 4: "bad_date", 5: "bad_date", 6: "bad_date",
                       7: "not_json", 8: "not_json"}
    rows = {r.record_offset: r for r in decoded.facts.collect()}
    assert rows[0].lon is None and rows[0].lat == 1.0 and rows[0].open_id == "u1"
    assert rows[1].amount == Decimal("-5.56") and rows[1].phone == "+86 138" and rows[1].lat is None
    assert rows[1].event_time == dt.datetime(2023, 1, 5, 15, 30)
    daily = {r.day: r.money for r in M.topup_daily_total(decoded.facts).collect()}
    assert daily == {"2023-01-05": Decimal("4.44")}


def test_topup_cyclic_keys_merge_years(spark):
    values = [
        '{"phoneNum":"1","money":"10","date":"2023-01-05T10:00:00Z"}',
        '{"phoneNum":"1","money":"20","date":"2023-01-06T10:00:00Z"}',
        '{"phoneNum":"1","money":"60","date":"2024-01-05T10:00:00Z"}',
    ]
    facts = decode_topup(feed(spark, values)).facts
    cal = {(r.phone, r.month): (r.money, r.topups, r.avg_money) for r in M.topup_monthly_average(facts).collect()}
    assert cal == {("1", "2023-01"): (Decimal("30.00"), 2, 15.0), ("1", "2024-01"): (Decimal("60.00"), 1, 60.0)}
    cyc = {r.month_of_year: (r.money, r.avg_money) for r in M.topup_monthly_average_cyclic(facts).collect()}
    assert cyc == {"01": (Decimal("90.00"), 30.0)}
    days = {r.day_of_month: r.money for r in M.topup_daily_total_cyclic(facts).collect()}
    assert days == {"05": Decimal("70.00"), "06": Decimal("20.00")}


def test_order_lines_and_ip_lookup(spark):
    values = [
        "201908301200 10.0.0.0 phones p1 100",
        "201908301200 10.0.0.255 phones p1 1.005",
        "201908301200 10.1.0.0 books b 3",
        "201908301200 10.2.255.255 books b 4",
        "201908301200 10.0.1.0 food f 5",
        "201908301200 1.2.3 food f 6",
        "201908301200 1.2.3.256 food f 7",
        "201908301200 a.b food f 8 extra",
        "2019-08-3012 10.0.0.1 x y 1",
        "201908301200 10.0.0.1 x y n/a",
        "201908301200 10.0.0.1 x y",
        "201908301200  10.0.0.1 x y 1",
        None,
    ]
    decoded = decode_orders(feed(spark, values))
    rejects = {r.record_offset: r.reject_reason for r in decoded.rejects.collect()}
    assert rejects == {8: "bad_time", 9: "bad_amount", 10: "short_line", 11: "bad_amount", 12: "short_line"}
    lines = spark.createDataFrame(
        [("# header",), ("",), ("a|b|167772160|167772415|x|y|A",), ("a|b|167837696|167968767|x|y|B",)],
        "line string",
    )
    ranges = load_ip_ranges(lines)
    located = {r.record_offset: (r.ip_num, r.region) for r in geolocate(decoded.facts, ranges.table).collect()}
    assert located[0] == (167772160, "A") and located[1][1] == "A"
    assert located[2][1] == "B" and located[3][1] == "B"
    assert located[4][1] is None and located[5] == (None, None) and located[6] == (None, None)
    assert located[7] == (None, None)
    amounts = {r.record_offset: r.amount for r in decoded.facts.collect()}
    assert amounts[1] == Decimal("1.01")


def test_ip_range_overlaps_and_malformed(spark):
    lines = [
        "#c", "", "a|b|10|20|x|y|A", "a|b|15|30|x|y|B", "a|b|40|50|x|y|C", "a|b|40|50|x|y|C",
        "a|b|60|70|x|y|D", "a|b|70|80|x|y|E", "a|b|100|200|x|y|F", "a|b|1|2|x", "a|b|9x|10|x|y|G",
        "a|b|5|4|x|y|H", "a|b|300|4294967296|x|y|I", "a|b|65530|131080|x|y|J", "a|b|131080|131090|x|y|K",
        "a|b|4294967290|4294967295|x|y|", "a|b|150|150|x|y|L",
    ]
    loaded = load_ip_ranges(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(tuple(r) for r in loaded.table.collect()) == [(4294967290, 4294967295, "")]
    rejects = sorted((r.line.split("|")[-1], r.reason) for r in loaded.rejects.collect())
    assert rejects == sorted([
        ("A", "overlap"), ("B", "overlap"), ("C", "overlap"), ("C", "overlap"), ("D", "overlap"), ("E", "overlap"),
        ("F", "overlap"), ("L", "overlap"), ("x", "malformed"), ("G", "malformed"), ("H", "malformed"),
        ("I", "malformed"), ("J", "overlap"), ("K", "overlap"),
    ])


def test_token_split_matches_line_semantics(spark):
    values = ["a  b  ", " a", "", "  ", "x\ty\nz", "A a"]
    got = {r.token: r.occurrences for r in M.token_count(feed(spark, values)).collect()}
    assert got == {"a": 3, "": 3, "b": 1, "x\ty\nz": 1, "A": 1}


def test_time_normalization(spark):
    rows = [("t", 0, 0, dt.datetime(2017, 4, 12, 3, 2, 7, 999000), None, "201704120301 x"),
            ("t", 0, 1, TS, None, "201713010000"), ("t", 0, 2, TS, None, "201702300000 y"),
            ("t", 0, 3, TS, None, None)]
    out = {r.record_offset: r for r in normalize_order_times(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert out[0].event_ms == 1491966060000 and out[0].round_trip == "201704120301"
    assert out[0].gap_ms == 1491966127999 - 1491966060000
    assert out[1].event_ms is None and out[2].event_ms is None and out[2].gap_ms is None
    assert 3 not in out


def test_compact_time_columns(spark):
    from txnpulse.operators.times import normalize_compact_times

    df = spark.createDataFrame([("201704120302", "201704120301"), ("201702300000", "201704120301")], "a string, b string")
    out = normalize_compact_times(df, ["a", "b"], gap=("a", "b")).collect()
    assert out[0].gap_ms == 60000 and out[0].b_ms == 1491966060000 and out[0].a_text == "201704120302"
    assert out[1].a_ms is None and out[1].gap_ms is None


def test_ipv4_octets_allow_leading_zeros(spark):
    from txnpulse.functions.parsing import ipv4_to_number

    df = spark.createDataFrame([("010.000.0.0000000000000000000001",), ("10.0.0.0256",), ("10..0.1",), ("10.0.0.1 ",)],
                               "ip string")
    got = [r[0] for r in df.select(ipv4_to_number(F.col("ip"))).collect()]
    assert got == [167772161, None, None, None]


def test_rollup_check_reports_disagreeing_groups(spark):
    # Made-up facts: the second row's day contradicts its minute, so the
    # minute totals rolled up per day cannot match the day totals.
    rows = [
        ("North", "20240101", "2024010109", "202401010959", True, Decimal("1.00")),
        ("North", "20240102", "2024010109", "202401010959", False, Decimal("0.00")),
        ("", "20240101", "2024010110", "202401011000", True, Decimal("2.50")),
    ]
    facts = spark.createDataFrame(
        rows, "province string, day string, hour string, minute string, success boolean, fee decimal(18,2)"
    )
    got = {r.check_name: r.violations for r in M.rollup_checks(facts).collect()}
    assert got["minute_to_day"] == 2
    assert got["province_minute_to_hour"] == 0 and got["province_hour_to_hour"] == 0
    assert got["failures_plus_volume"] == 0


def test_json_numbers_keep_their_digits_and_only_whole_objects_count(spark):
    # Made-up messages, some deliberately malformed.
    def topup(money):
        return '{"openid":"say \\"7, 8\\" ","phoneNum":1.10,"money":' + money + ',"date":"2024-01-01T09:04:04.097Z","lat":-1.5e0,"log":[1, 2]}'

    good = topup("5")
    values = [topup("12345678.90"), topup("0.0005"), topup("1.00499999999999"), topup("-2.005"), topup("1e2"), topup("NaN"), topup("01"),
              good + " trailing", good + good, good + "] x", good + "," + good, good + ', "b": 1', f"[{good}]", "5", '"text"', "", " ", None, "null", f" {good}\n",
              topup('"7\\n"'), topup('"' + "\\n\\u00e9" * 20_000 + '"')]
    decoded = decode_topup(feed(spark, values))
    facts = {r.record_offset: r for r in decoded.facts.collect()}
    assert {n: r.amount for n, r in facts.items()} == {
        0: Decimal("12345678.90"), 1: Decimal("0.00"), 2: Decimal("1.00"), 3: Decimal("-2.01"), 19: Decimal("5.00")}
    assert (facts[0].phone, facts[0].open_id, facts[0].lat) == ("1.10", 'say "7, 8" ', -1.5)
    rejects = {r.record_offset: r.reject_reason for r in decoded.rejects.collect()}
    assert {n for n, reason in rejects.items() if reason == "bad_money"} == {4, 20, 21}
    assert {n for n, reason in rejects.items() if reason == "not_json"} == {5, 6, *range(7, 19)}


def test_line_breaks_end_no_number(spark):
    lines = ["202401010959 1.2.3.4 food tea 1.00499999999999", "202401010959 1.2.3.4 food tea 5\n", "202401010959 1.2.3.4\n food tea 5"]
    decoded = decode_orders(feed(spark, lines))
    assert [r.amount for r in decoded.facts.orderBy("record_offset").collect()] == [Decimal("1.00"), Decimal("5.00")]
    ranges = load_ip_ranges(spark.createDataFrame([("1.0.0.0|1.255.255.255|16777216|33554431|A|B|North|C|D|1|2",)], "line string")).table
    assert [r.region for r in geolocate(decoded.facts, ranges).orderBy("record_offset").collect()] == ["North", None]


def test_reconcile_shows_a_doubled_order(spark):
    orders = decode_orders(feed(spark, ["202401010959 1.2.3.4 food tea 5"])).facts
    located = orders.withColumn("region", F.lit("North"))
    (right,) = M.revenue_reconcile(M.order_daily_revenue(orders), M.order_region_revenue(located)).collect()
    (doubled,) = M.revenue_reconcile(M.order_daily_revenue(orders), M.order_region_revenue(located.union(located))).collect()
    assert right.matched and not doubled.matched


def test_json_fields_of_several_levels_and_disguised_texts(spark):
    # Made-up texts: numbers inside a field's own objects, numbers as keys, and text that closes the object early.
    wrap = lambda phone, rest="": f'{{"phoneNum":{phone},"money":1.50,"date":"2024-01-01T00:00:00.000Z"{rest}}}'
    texts = [
        wrap('{"a":1.10,"b":[2.0,{"c":[3.00]}]}'), wrap("[1.10, 2]"), wrap("1.10 "), wrap('"x"', ',"deep":{"a":[[1,{"b":2}]]}'), wrap('"]"'),
        wrap('"x"', ", 1 : 2"), wrap('"x"') + '],"complete":"yes","z":[{}', wrap('"x"') + '],"complete":"yes","value":[{}', wrap('"x"') + "," + wrap('"y"'),
        "{" * 50_000, "[1," * 50_000,
    ]
    decoded = decode_topup(feed(spark, texts))
    assert {r.record_offset: (r.phone, r.amount) for r in decoded.facts.collect()} == {
        0: ('{"a":1.1,"b":[2.0,{"c":[3.0]}]}', Decimal("1.50")), 1: ("[1.1,2]", Decimal("1.50")), 2: ("1.10", Decimal("1.50")),
        3: ("x", Decimal("1.50")), 4: ("]", Decimal("1.50"))}
    assert {r.reject_reason for r in decoded.rejects.collect()} == {"not_json"}
