"""Traffic alerts on a small made-up topic, and repeated deliveries that are kept out of the visits."""

import datetime as dt
import random

from builders import T0, geo_tables, topic, visit_line
from tables import data_dir, rows_of

from footfall.plans import ingest, streams

START = int(T0.timestamp())


def write_topic(spark, folder, lines, arrivals):
    ranges, provinces = geo_tables(spark)
    topic(spark, lines, arrivals).write.parquet(f"{folder}/action_log.parquet")
    ranges.write.parquet(f"{folder}/ip_ranges.parquet")
    provinces.write.parquet(f"{folder}/provinces.parquet")


def test_alerts_for_a_jump_and_for_silence_however_the_topic_is_cut(spark, tmp_path):
    # made-up traffic: 20 views a minute for 70 minutes, then one busy minute, then only another product
    counts = [20] * 70 + [60] + [0] * 3
    times = [START + m * 60 + i * 60 / n for m, n in enumerate(counts) for i in range(n)]
    views = [(t, "11120101") for t in times] + [(START + m * 60 + 30, "22220101") for m in range(75)]
    views.sort()
    arrivals = [dt.datetime.fromtimestamp(t, dt.timezone.utc) for t, _ in views]
    write_topic(spark, tmp_path, [visit_line(t, p) for t, p in views], arrivals)

    per_minute = dict(enumerate(counts))
    want = set()
    for m in range(60, 74):
        pv, hour = per_minute.get(m, 0), sum(per_minute[k] for k in range(m - 60, m))
        if abs(pv - hour / 60) > 3 * max(hour / 60, 1) ** 0.5:
            want.add(("111", START + m * 60, "spike" if pv * 60 > hour else "drop", pv, hour))
    assert {kind for _, _, kind, _, _ in want} == {"spike", "drop"}
    for slices in (1, 3):
        got = [tuple(r) for r in streams.traffic_alerts(spark, str(tmp_path), slices=slices).collect()]
        assert len(got) == len(want) and set(got) == want


def test_visits_are_kept_once_however_often_they_were_delivered(spark, tmp_path):
    rng = random.Random(7)
    lines = [visit_line(START + rng.randrange(5)) for _ in range(40)] + [None, "no~visit", "no~visit"]
    write_topic(spark, tmp_path / "in", lines, None)
    repeats = ingest.repeated_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    want = [(i, lines.index(text)) for i, text in enumerate(lines[:40]) if lines.index(text) < i]
    assert sorted((r["offset"], r["first_offset"]) for r in repeats.collect()) == want
    kept = spark.read.parquet(str(tmp_path / "out" / "visits"))
    assert sorted(r["offset"] for r in kept.collect()) == sorted({lines.index(text) for text in lines[:40]})


def test_no_visit_is_lost_with_the_repeats(spark, tmp_path):
    folder = data_dir("sf0.001")
    repeats = ingest.repeated_deliveries(spark, folder, str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "visits"))
    key = ["topic", "partition", "offset"]
    parts = kept.select(*key).unionByName(repeats.select(*key))
    assert rows_of(parts.collect()) == rows_of(ingest.visits_ingest(spark, folder).select(*key).collect())
