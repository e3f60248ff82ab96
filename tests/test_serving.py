"""Serving-store folds on small write logs, including replayed batches."""

import json
import random

import pytest
from tables import data_dir, rows_of

from footfall.operators import serving
from footfall.plans import serving as jobs
from footfall.session import run_dir
from footfall.sources.tables import read_table
from footfall.streaming.lives import kept_lives, merge_lives
from footfall.streaming.sinks import numbered, send
from footfall.streaming.store import ServingStore

SCHEMA = ("batch_id bigint, seq bigint, command string, key string, field string, value string, "
          "written_at bigint, ttl_seconds int")


def writes(spark, rows, replay=True):
    full = [(1, seq, cmd, key, field, value, at, ttl) for seq, cmd, key, field, value, at, ttl in rows]
    if replay:
        full = full + full  # a delivery batch sent twice
    return spark.createDataFrame(full, SCHEMA)


def test_lists_keep_repeats_and_order(spark):
    w = writes(spark, [
        (1, "RPUSH", "k", None, "a", 10, 60), (2, "LPUSH", "k", None, "b", 11, 60),
        (3, "rpush", "k", None, "a", 12, 60), (4, "LPUSH", "k", None, "c", 12, 60),
        (5, "RPUSH ", "k", None, "x", 13, 60), (6, "RPUSH", "k", None, None, 14, 60),
    ])
    got = [(r["position"], r["value"]) for r in serving.append_ordered(w).orderBy("position").collect()]
    assert got == [(0, "c"), (1, "b"), (2, "a"), (3, "a")]


def test_latest_values_fields_and_scores(spark):
    w = writes(spark, [
        (1, "SET", "s", None, "old", 10, 60), (2, "SET", "s", None, "new", 10, 60), (3, "SET", "s", None, None, 11, 60),
        (4, "HSET", "h", "f", "1", 10, 60), (5, "HSET", "", "f", "2", 11, 60), (6, "hset", "h", "f", "3", 9, 60),
        (7, "ZADD", "z", "m", " 1.5 ", 10, 60), (8, "ZADD", "z", "m", "abc", 11, 60), (9, "ZADD", "z", "m", "1e999", 12, 60),
    ])
    assert [(r["value"], r["seq"]) for r in serving.upsert_latest_value(w).collect()] == [("new", 2)]
    assert [(r["key"], r["value"]) for r in serving.upsert_fields(w).collect()] == [("h", "1")]
    assert [(r["member"], r["score"]) for r in serving.upsert_scores(w).collect()] == [("m", 1.5)]
    _, rejects = serving.score_writes(w)
    assert sorted({r["seq"] for r in rejects.collect()}) == [8, 9]


def test_set_members_count_distinct_writes(spark):
    w = writes(spark, [(1, "SADD", "k", None, "a", 10, 60), (2, "SADD", "k", None, "a", 20, 60),
                       (3, "SADD", "k", None, "A", 15, 60)])
    got = {r["member"]: (r["first_added"], r["last_added"], r["writes"]) for r in serving.merge_set_members(w).collect()}
    assert got == {"a": (10, 20, 2), "A": (15, 15, 1)}


def test_expiry_lives(spark):
    w = writes(spark, [
        (1, "SET", "k", None, "v1", 0, 10), (2, "SADD", "k", None, "m", 5, 10),    # life 1: expires 15
        (3, "SET", "k", None, "v2", 15, 10), (4, "SADD", "k", None, "n", 20, 100),  # life 2 from 15
        (5, "SET", "gone", None, "x", 0, 5), (6, "PUBLISH", "c", None, "hi", 30, 0),
    ])
    got = [(r["key"], r["life_start"], r["expires_at"], r["writes"]) for r in serving.expire_keys(w).collect()]
    assert got == [("k", 15, 120, 2)]
    snap = sorted((r["kind"], r["value"]) for r in serving.serving_snapshot(w).collect())
    assert snap == [("set", "n"), ("string", "v2")]


def test_publish_ranks_per_channel(spark):
    w = writes(spark, [(1, "PUBLISH", "c", None, "x", 20, 0), (2, "PUBLISH", "c", None, None, 10, 0),
                       (3, "PUBLISH", "d", None, "y", 5, 0)])
    got = sorted((r["channel"], r["rank"], r["seq"]) for r in serving.publish_channels(w).collect())
    assert got == [("c", 1, 2), ("c", 2, 1), ("d", 1, 3)]


def test_store_holds_every_type(spark):
    store = ServingStore(spark, run_dir(spark, "test_store"))
    store.merge(writes(spark, [
        (1, "SADD", "gone", None, "m", 0, 5), (2, "SADD", "k", None, "old", 0, 5), (3, "SADD", "k", None, "m", 20, 90),
        (4, "SET", "k", None, "v", 21, 90), (5, "HSET", "h", "f", "1", 20, 90), (6, "HSET", "", "f", "2", 20, 90),
        (7, "ZADD", "z", "m", " 1.50", 20, 90), (8, "ZADD", "z", "m", "high", 21, 90),
        (9, "RPUSH", "l", None, "b", 20, 90), (10, "LPUSH", "l", None, "a", 21, 90),
        (11, "PFADD", "p", None, "x", 20, 90), (12, "PFADD", "p", None, "y", 21, 90), (13, "PUBLISH", "c", None, "z", 30, 0),
    ]))
    assert sorted(tuple(r) for r in store.contents().fillna("-", ["value"]).collect()) == [
        ("h", "hash", "f", "1", 110), ("k", "set", "m", "-", 111), ("k", "string", "", "v", 111),
        ("l", "list", "0", "a", 111), ("l", "list", "1", "b", 111), ("p", "sketch", "", "2", 111),
        ("z", "zset", "m", " 1.50", 111)]
    assert sorted(r["seq"] for r in store.rejects().collect()) == [6, 8]
    assert {r["key"] for r in store.contents(as_of=4).collect()} == {"gone", "k"}


def test_replayed_and_reordered_batches_change_nothing(spark):
    log = read_table(spark, data_dir("sf0.001"), "serving_writes")
    want = jobs.serving_store_merge(spark, data_dir("sf0.001"), groups=1).checkpoint()
    store = ServingStore(spark, run_dir(spark, "test_store"))
    ids = sorted(r[0] for r in log.select("batch_id").distinct().collect())
    random.Random(7).shuffle(ids)
    half = len(ids) // 2
    for part in (ids[:half], ids[:half], ids[half // 2:]):
        store.merge(log.where(log.batch_id.isin(part)))
    exact = "kind <> 'sketch'"
    assert rows_of(store.contents().where(exact).collect()) == rows_of(want.where(exact).collect())
    members = [rows_of(serving.merge_set_members(w).collect()) for w in (store.writes(), log)]
    assert members[0] == members[1]
    assert store.rejects().count() == store.rejects().select("seq").distinct().count()


def test_a_delivery_that_breaks_off_is_completed_once(spark, tmp_path):
    folder = str(tmp_path)

    def connect():
        import os

        class Lists:
            """Appends to lists kept as files, so that a command sent twice would show."""

            def marked(self, names):
                return [n for n in names if os.path.exists(f"{folder}/{n}")]

            def send(self, commands, mark):
                if "1:2" in mark and not os.path.exists(f"{folder}/broken"):
                    open(f"{folder}/broken", "w").close()
                    raise ConnectionError("made up for the test")
                with open(f"{folder}/part", "w") as out:
                    out.write(json.dumps(commands))
                os.rename(f"{folder}/part", f"{folder}/{mark}")

            def close(self):
                pass

        return Lists()

    path = f"{run_dir(spark, 'test_send')}/commands"
    numbered(spark.range(50).selectExpr("'RPUSH' command", "string(id) key").repartition(3)).write.parquet(path)
    commands = spark.read.parquet(path).coalesce(1)
    with pytest.raises(Exception, match="made up for the test"):
        send(commands, connect, "d1", pipeline_size=4)
    some = len(list(tmp_path.glob("d1:*")))
    send(commands, connect, "d1", pipeline_size=4)
    sent = [json.loads(p.read_text()) for p in tmp_path.glob("d1:*")]
    assert 0 < some < len(sent) and all(len(s) <= 4 for s in sent)
    assert sorted(int(c["key"]) for s in sent for c in s) == list(range(50))


def test_kept_lives_equal_a_fresh_look_at_all_writes(spark):
    rng, rows = random.Random(2), []
    for seq in range(400):
        at = rng.randrange(0, 9000)
        rows.append((seq // 40, seq, rng.choice(["SADD", "set", "PUBLISH"]), rng.choice("abcdefgh"), None, "v", at, rng.choice([5, 60, 700])))
    base = run_dir(spark, "test_lives")
    order = list(range(10))
    rng.shuffle(order)
    for batches in (order[:6], order[4:7], order[7:]):  # some come twice
        merge_lives(spark.createDataFrame([r for r in rows if r[0] in batches], SCHEMA), base)
    last = {}
    for _, seq, command, key, _, _, at, ttl in sorted(rows, key=lambda r: (r[6], r[1])):
        if command != "PUBLISH":
            start, expires, n = last.get(key, (at, at, 0))
            last[key] = (at, at + ttl, 1) if at >= expires else (start, at + ttl, n + 1)
    assert {r["key"]: tuple(r)[1:] for r in kept_lives(spark, base, 9000).collect()} == {
        k: v for k, v in last.items() if v[1] > 9000}
    everything = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(kept_lives(spark, base).collect()) == rows_of(serving.expire_keys(everything).collect())
