"""Jobs without reference SQL, checked against plain-Python brute force over the raw tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import tables
from footfall.functions.actionlog import ACTION_LOG_FIELDS
from footfall.plans import feeds, ingest, metrics, serving
from footfall.plans.reference_sql import PRODUCT_UV_TODAY


def folders():
    out = [tables.data_dir("sf0.001")]
    odd = os.path.join(tables.data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def raw_records(folder):
    t = pq.read_table(f"{folder}/action_log.parquet").to_pydict()
    seen = {}
    for topic, part, off, value in zip(t["topic"], t["partition"], t["offset"], t["value"]):
        seen[(topic, part, off)] = None if value is None else value.decode("utf-8", "replace")
    return seen


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_topic_decoding_and_parsing_round_trip(spark, folder):
    want = raw_records(folder)
    got = {(r["topic"], r["partition"], r["offset"]): r["line"] for r in ingest.read_action_topic(spark, folder).collect()}
    assert got == want

    parsed = {(r["topic"], r["partition"], r["offset"]): tuple(r[f] for f in ACTION_LOG_FIELDS)
              for r in ingest.parse_action_log(spark, folder).collect()}
    rejects = {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["field_count"])
               for r in ingest.action_log_rejects(spark, folder).collect()}
    for key, line in want.items():
        if line is None:
            assert rejects[key] == ("null_value", None) and key not in parsed
            continue
        parts = line.split("~")
        if len(parts) > 27:
            assert rejects[key] == ("too_many_fields", len(parts)) and key not in parsed
        else:
            assert parsed[key] == tuple([""] * (27 - len(parts)) + parts) and key not in rejects
    assert len(parsed) + len(rejects) == len(want)

    prefixed = {(r["topic"], r["partition"], r["offset"]): r["line"] for r in ingest.prefix_lines(spark, folder).collect()}
    assert prefixed == {k: "666~" + v for k, v in want.items() if v is not None}


def within(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.1 * exact)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_sketch_jobs_stay_within_bounds(spark, folder):
    con = tables.duckdb_views(folder)
    exact_day = {(p, d): n for p, d, n in con.execute(PRODUCT_UV_TODAY).fetchall()}
    rolled = {(r["product_id"], r["day_start"]): r["uv"] for r in metrics.sketch_rollup(spark, folder).collect()}
    assert set(rolled) == set(exact_day) and all(within(rolled[k], exact_day[k]) for k in exact_day)

    visits = ingest.visits_ingest(spark, folder)
    hourly_exact = {(r[0], r[1]): r[2] for r in visits.groupBy(
        "product_id", (F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600).alias("h")).agg(
        F.count_distinct("visitor_id")).collect()}
    approx = {(r["product_id"], r["hour_start"]): r["uv"] for r in metrics.approx_distinct(spark, folder).collect()}
    assert set(approx) == set(hourly_exact) and all(within(approx[k], hourly_exact[k]) for k in hourly_exact)

    w = pq.read_table(f"{folder}/serving_writes.parquet").to_pydict()
    distinct = {}
    for cmd, key, value in zip(w["command"], w["key"], w["value"]):
        if cmd.upper() == "PFADD" and value is not None:
            distinct.setdefault(key, set()).add(value)
    est = {r["key"]: r["estimate"] for r in serving.merge_key_sketches(spark, folder).collect()}
    assert set(est) == set(distinct) and all(within(est[k], len(distinct[k])) for k in distinct)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_literal_alerts_equal_a_plain_replay(spark, folder):
    readings = sorted((r["seq"], r["sensor_id"], r["time_stamp"], r["temperature"])
                      for r in feeds.parse_sensor_readings(spark, folder).collect())
    state, want = {}, set()
    for _, sensor, t, v in readings:
        last, armed = state.get(sensor, (0.0, False))
        if last == 0.0:
            last = v
        elif not armed and last < v:
            want.add((sensor, t, t + 3))
            armed, last = True, v
        elif armed and last >= v:
            armed, last = False, v
        elif not armed:
            last = v
        state[sensor] = (last, armed)
    got = {(r["sensor_id"], r["rise_time"], r["alert_time"]) for r in feeds.rising_value_alerts_literal(spark, folder).collect()}
    assert got == want
