"""Sensor parsing, late data, sliding sums and alert traces."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from footfall.operators import sensors

T0 = dt.datetime(2024, 1, 1)


def readings(spark, pairs, sensor=1):
    rows = [(i, T0, sensor, t, float(v)) for i, (t, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, sensor_id int, time_stamp bigint, "
                                       "temperature double")


TRACES = [
    ([(100, 20), (101, 21), (102, 22)], [104], [104]),
    ([(100, 20), (101, 21), (102, 19)], [], [104]),
    ([(100, 0), (101, 5)], [104], []),
    ([(100, 20), (101, 21), (110, 25), (111, 23), (112, 24)], [104, 115], [104]),
    ([(100, 20), (101, 20)], [], []),
]


@pytest.mark.parametrize("pairs,default,literal", TRACES)
def test_alert_traces(spark, pairs, default, literal):
    r = readings(spark, pairs)
    got = sorted(x["alert_time"] for x in sensors.rise_alerts(r).collect())
    assert got == default
    got_literal = sorted(x["alert_time"] for x in sensors.rise_alerts_literal(r).collect())
    assert got_literal == literal


def test_nan_never_rises(spark):
    r = readings(spark, [(100, 20), (101, float("nan")), (102, 25)])
    assert sensors.rise_alerts(r).count() == 0


def test_parse_rejects_malformed_lines(spark):
    # Made-up feed lines covering the accepted and rejected shapes.
    lines = ["1,100,20.5", " 2 , 101 , NaN ", "3,102,-Infinity,extra", "", "4,103", "x,104,1.0",
             "5,105,abc", "2147483648,106,1.0", "6,107,1e2", ",,,"]
    feed = spark.createDataFrame([(i, T0, s) for i, s in enumerate(lines)], "seq bigint, received_at timestamp, line string")
    good, bad = sensors.parse_sensor_readings(feed)
    assert [r["seq"] for r in good.orderBy("seq").collect()] == [0, 1, 2, 8]
    assert sorted(r["seq"] for r in bad.collect()) == [4, 5, 6, 7, 9]


def test_late_readings_and_window_sums(spark):
    # Arrival order: (100,1) (104,2) (107,4) (130,8) (131,16) (101,32) (200,0); delay 1 s.
    r = readings(spark, [(100, 1), (104, 2), (107, 4), (130, 8), (131, 16), (101, 32), (200, 0)])
    marked = sensors.mark_late(r, 1)
    assert [x["late"] for x in marked.orderBy("seq").collect()] == [False] * 5 + [True, False]
    got = {x["window_end"]: x["total"] for x in sensors.window_sums(marked).collect() if x["window_end"] <= 199}
    assert got == {105: 3.0, 110: 7.0, 115: 4.0, 135: 24.0, 140: 24.0}


def test_literal_alerts_split_into_chunks_equal_one_replay(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for seq in range(3000):
        sensor = rnd.choice([1, 1, 1, 2, 3])
        value = rnd.choice([0.0, float("nan"), float(rnd.randrange(-3, 8)), float(rnd.randrange(15, 25))])
        rows.append((seq, T0, sensor, 1000 + seq, value))
    r = spark.createDataFrame(rows, "seq bigint, received_at timestamp, sensor_id int, time_stamp bigint, "
                                    "temperature double")
    state, want = {}, set()
    for seq, _, sensor, t, v in rows:
        last, armed = state.get(sensor, (0.0, False))
        if last == 0.0:
            last = v
        elif not armed and last < v:
            want.add((sensor, t))
            armed, last = True, v
        elif armed and last >= v:
            armed, last = False, v
        elif not armed:
            last = v
        state[sensor] = (last, armed)
    for chunk in (7, 50, 1 << 20):
        got = {(x["sensor_id"], x["rise_time"]) for x in sensors.rise_alerts_literal(r, chunk_seq=chunk).collect()}
        assert got == want, chunk


def _stream_alerts(spark, lines, sizes, disorder):
    """Alerts and late readings of a feed of (time stamp, temperature) that arrives in batches of the given sizes."""
    from footfall.session import run_dir
    from footfall.streaming.sensors import finished_rise_alerts, rise_alert_writer

    base, at = run_dir(spark, "test_sensor_alerts"), 0
    write = rise_alert_writer(base, disorder_seconds=disorder)
    for n, size in enumerate(sizes):
        rows = [(at + k, f"{t % 2},{t},{v}") for k, (t, v) in enumerate(lines[at:at + size])]
        batch = spark.createDataFrame(rows, "seq bigint, line string").withColumn("received_at", F.current_timestamp())
        write(batch, n)
        if n % 2:
            write(batch, n)  # a batch that is repeated after a stop changes nothing
        at += size
    alerts = finished_rise_alerts(spark, base, disorder_seconds=disorder)
    return sorted(map(tuple, alerts.collect())), spark.read.parquet(f"{base}/late").select("time_stamp").collect()


def test_alerts_of_a_stream_do_not_depend_on_order_or_batches(spark):
    rng = random.Random(4)
    lines = [(t, rng.choice([18, 19, 20, 21, "NaN"])) for t in range(100, 260) for _ in range(rng.choice([0, 1, 1, 2]))]
    mixed = [x for _, x in sorted(enumerate(lines), key=lambda p: p[0] + rng.uniform(0, 12))]
    feed = spark.createDataFrame([(k, f"{t % 2},{t},{v}") for k, (t, v) in enumerate(mixed)], "seq bigint, line string")
    parsed = sensors.parse_sensor_readings(feed.withColumn("received_at", F.current_timestamp()))[0]
    want = sorted(map(tuple, sensors.rise_alerts(parsed).collect()))
    disorder = sensors.greatest_lateness(parsed)
    assert len(want) > 4 and 3 < disorder < 20
    for sizes in ([len(mixed)], [1, 0, 40, 3, 60, len(mixed) - 104]):
        assert _stream_alerts(spark, mixed, sizes, disorder) == (want, [])


def test_readings_beyond_the_allowance_are_set_aside(spark):
    lines = [(100, 20), (102, 21), (200, 5), (104, 1)]  # the last one would have stopped the alert of 105
    assert _stream_alerts(spark, lines, [3, 1], 10) == ([(0, 102, 105)], [(104,)])
    assert _stream_alerts(spark, lines, [3, 1], 100) == ([(0, 200, 203)], [])
