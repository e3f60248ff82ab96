"""Parsing and per-record rules of the action log on hand-built lines."""

import datetime as dt

from pyspark.sql import functions as F

from builders import geo_tables, line, topic, visit_line
from footfall.functions.timecols import local_day_start, time_bucket, window_end
from footfall.operators.actionlog import action_log_rejects, build_visits, parse_action_log, with_product, with_visitor
from footfall.operators.geo import province_table, range_index
from footfall.sources.topic import decode_records, read_action_topic


def parsed(spark, lines):
    return parse_action_log(decode_records(topic(spark, lines)))


def test_parse_pads_short_lines_on_the_left_and_rejects_long_ones(spark):
    full = visit_line(1704119400.25)
    short = "~".join(full.split("~")[3:])          # first three fields removed
    rows = parsed(spark, [full, short, "", full + "~x", None]).orderBy("offset").collect()
    assert len(rows) == 3
    assert rows[0]["remote_addr"] == "[10.1.0.7,192.0.2.1]" and rows[0]["result"] == ""
    assert rows[1]["id"] == rows[1]["remote_addr"] == rows[1]["request_time"] == ""
    assert rows[1]["product_id"] == "11120101"
    assert all(rows[2][c] == "" for c in rows[2].asDict() if c not in ("topic", "partition", "offset", "arrived_at"))
    rejects = action_log_rejects(decode_records(topic(spark, [full, full + "~x", None]))).orderBy("offset").collect()
    assert [(r["reason"], r["field_count"]) for r in rejects] == [("too_many_fields", 28), ("null_value", None)]


def test_trailing_cr_lf_and_invalid_bytes_are_kept_in_the_text(spark):
    # A made-up line with a deliberately invalid trailing byte.
    raw = topic(spark, ["a~b\r\n"]).withColumn("value", F.concat(F.col("value"), F.unhex(F.lit("FF"))))
    got = read_action_topic(raw).collect()[0]["line"]
    assert got == "a~b\r\n�"


def test_product_rules(spark):
    cases = [("11120101", "", "111"), ("1213", "", "1213"), ("12130", "", "121"), ("1214", "", "121"),
             ("31", "", "31"), ("null", "", "nul"), ("", "web_click", "1214"), ("999", "web_click ", "999")]
    lines = [line(product_id=p, company=c) for p, c, _ in cases]
    got = with_product(parsed(spark, lines), click_company="web_click").orderBy("offset").collect()
    assert [r["product_id"] for r in got] == [want for _, _, want in cases]


def test_visitor_rules(spark):
    cases = [
        dict(os="Windows 10", hardware="dpi:1,deviceId:d1,x", want="d1"),
        dict(os="Windows 7", hardware="a,b,c,d,e,f,d2", want="d2"),
        dict(os="Windows,deviceId:d3", hardware="a,b", want="s"),
        dict(os="Windows 7", hardware="deviceIdx,b,c,d,e,f,g", want="s"),
        dict(os="os:Android,deviceId:d4", log_version="1", want="d4"),
        dict(os="nDeviceId(IMEI):d5,x:1", want="d5"),
        dict(os="x:1,nDeviceId(IMEI):d6", want="d6"),
        dict(os="os:iOS,deviceId:null", want="s"),
        dict(os="Linux", group="", want="u"),
        dict(os="os:Android,deviceId:d7", action_title="sys_200001", want="u"),
        dict(os="os:Android,deviceId:d8", action_title="sys_200001", active_user="", want=""),
    ]
    lines = []
    for c in cases:
        fields = {"active_user": "u", "group": "s", "action_title": "view"}
        fields.update({k: v for k, v in c.items() if k != "want"})
        lines.append(line(**fields))
    got = with_visitor(parsed(spark, lines)).orderBy("offset").collect()
    assert [r["visitor_id"] for r in got] == [c["want"] for c in cases]


def test_visit_of_the_sample_line(spark):
    ip, prov = geo_tables(spark)
    sample = line(id="e1", remote_addr="[10.1.0.7,192.0.2.1]", request_time="[1704119400.250]",
                  log_version="2", start_time="1704119400250", product_id="11120101", hardware="dpi:1",
                  os="os:Android,deviceId:d7,30", active_user="u7", action_title="view", group="s7")
    v = build_visits(parsed(spark, [sample]), range_index(ip), province_table(prov)).collect()
    assert len(v) == 1
    r = v[0]
    assert (r["product_id"], r["visitor_id"], r["client_ip"], r["province"]) == ("111", "d7", "10.1.0.7", "P1")
    assert (r["window_end"], r["day_start"]) == (1704119405, 1704038400)
    assert r["ts"] == dt.datetime(2024, 1, 1, 14, 30, 0, 250000)


def test_validity_filter_and_fallback_time(spark):
    ip, prov = geo_tables(spark)
    lines = [
        visit_line(1704119400.0, addr=" 10.2.0.1"),        # located after trimming
        visit_line(1704119400.0, addr="10.3.0.1"),         # region without province -> dropped
        visit_line(1704119400.0, addr="2001:db8::1"),      # not IPv4 -> dropped
        line(remote_addr="", product_id="111"),            # no address -> province empty -> dropped
        visit_line(1704119400.0, product=" 12 "),          # product padded: kept, trimmed
        visit_line(1704119400.0).replace("[1704119400.000]", "[n/a]"),  # arrival time used
    ]
    v = build_visits(parsed(spark, lines), range_index(ip), province_table(prov)).orderBy("offset").collect()
    assert [r["offset"] for r in v] == [0, 4, 5]
    assert v[0]["province"] == "P2" and v[1]["product_id"] == "12"
    assert v[2]["ts"] == dt.datetime(2024, 1, 1, 14, 30, 5)


def test_time_buckets_and_local_day(spark):
    ts = F.timestamp_millis(F.lit(1581782647461))
    row = spark.range(1).select(
        time_bucket(ts, "5s").alias("a"), time_bucket(ts, "10s").alias("b"), time_bucket(ts, "minute").alias("c"),
        time_bucket(ts, "hour").alias("d"), local_day_start(ts, "Asia/Shanghai").alias("e"),
        window_end(ts).alias("f")).collect()[0]
    assert tuple(row) == (1581782645, 1581782640, 1581782640, 1581782400, 1581782400, 1581782650)


def test_overlapping_ranges_fail(spark):
    import pytest

    bad = spark.createDataFrame([(0, 100, "a", "b", "c", "d"), (50, 150, "a", "b", "c", "d")],
                                "ip_start bigint, ip_end bigint, country string, region_name string, city string, "
                                "isp string")
    with pytest.raises(ValueError, match="overlapping"):
        range_index(bad)
