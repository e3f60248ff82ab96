"""Temperature sensor feed: parsing, late data, sliding sums and rise alerts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.strings import (parse_decimal_or_special, parse_int32, parse_int64,
                                        split_dropping_trailing, trim_controls)
from footfall.operators.ordered import min_after, previous_values, running_max_before
from footfall.session import materialize

SEQ_BLOCK = 1 << 20        # arrival-order rows per block of the running watermark
TIME_BLOCK_SECONDS = 10    # event-time seconds per block of per-sensor ordering


def _fields(line: Column) -> Column:
    return split_dropping_trailing(line, ",")


def parse_sensor_readings(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sensor_id,time_stamp,temperature`` lines into typed readings, plus rejects.

    Empty lines are dropped; other lines need three fields (extras are
    ignored) that parse, after trimming, as a 32-bit id, a 64-bit epoch
    second and a decimal number (``NaN`` and ``Infinity`` allowed).
    """
    f = feed.where(F.col("line") != "").withColumn("_f", _fields(F.col("line")))
    parsed = f.select(
        "seq", "received_at", "line", F.size("_f").alias("_n"),
        parse_int32(trim_controls(F.get("_f", 0))).alias("sensor_id"),
        parse_int64(trim_controls(F.get("_f", 1))).alias("time_stamp"),
        parse_decimal_or_special(trim_controls(F.get("_f", 2))).alias("temperature"),
    )
    ok = (F.col("_n") >= 3) & F.col("sensor_id").isNotNull() & F.col("time_stamp").isNotNull() \
        & F.col("temperature").isNotNull()
    good = parsed.where(ok).select("seq", "received_at", "sensor_id", "time_stamp", "temperature")
    bad = parsed.where(~ok).select("seq", "received_at", "line")
    return good, bad


def mark_late(readings: DataFrame, delay_seconds: int = 1, latest: int | None = None) -> DataFrame:
    """Add ``watermark`` and ``late``: read in arrival (seq) order, one reading at a time.

    The watermark of a reading is the greatest time stamp among readings
    with a smaller seq, minus the delay; a reading behind it is late.
    ``latest`` is the greatest time stamp of readings that came before all
    of these, when a feed is read piece by piece.
    """
    r = materialize(readings.withColumn("_blk", F.floor(F.col("seq") / SEQ_BLOCK)))
    m = running_max_before(r, "time_stamp", ["seq"], "_blk", out="_max_before")
    wm = F.greatest(F.col("_max_before"), F.lit(latest).cast("bigint")) - delay_seconds
    return m.withColumn("watermark", wm).withColumn(
        "late", F.coalesce(F.col("time_stamp") < F.col("watermark"), F.lit(False))).drop("_blk", "_max_before")


def greatest_lateness(readings: DataFrame) -> int:
    """How many seconds a reading is at most behind the newest one that arrived before it."""
    behind = mark_late(readings, 0).agg(F.max(F.col("watermark") - F.col("time_stamp"))).first()[0]
    return max(0, behind or 0)


def window_sums(marked: DataFrame, size: int = 10, slide: int = 5) -> DataFrame:
    """Sum of temperatures per sensor over ``[e - size, e)`` windows sliding every ``slide``.

    ``marked`` comes from :func:`mark_late`.  A reading counts in each of its
    windows that was still open when it arrived, that is, with an end beyond
    its watermark.  ``first_time`` is the time stamp of the window's earliest
    arrival (smallest seq, ``first_seq``).
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    first_end = F.floor(F.col("time_stamp") / slide) * slide + slide
    ends = F.sequence(first_end, first_end + (size - slide), F.lit(slide).cast("bigint"))
    rows = marked.select("sensor_id", "seq", "time_stamp", "temperature", "watermark",
                         F.explode(ends).alias("window_end"))
    still_open = F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))
    return rows.where(still_open).groupBy("sensor_id", "window_end").agg(
        F.sum("temperature").alias("total"), F.min_by("time_stamp", "seq").alias("first_time"),
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("readings"))


def merge_window_sums(parts: DataFrame) -> DataFrame:
    """Combine :func:`window_sums` of successive pieces of a feed."""
    return parts.groupBy("sensor_id", "window_end").agg(
        F.sum("total").alias("total"), F.min_by("first_time", "first_seq").alias("first_time"),
        F.min("first_seq").alias("first_seq"), F.sum("readings").alias("readings"))


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def rise_alerts(readings: DataFrame, delay_seconds: int = 3) -> DataFrame:
    """An alert ``delay_seconds`` after the first rise of a run, unless a non-rise comes sooner.

    Per sensor in ``(time_stamp, seq)`` order, a reading rises when it is
    greater than the previous one (comparisons with NaN are false).  Order
    work runs per sensor and minute block, so a chatty sensor is split.
    """
    order = ["time_stamp", "seq"]
    r = materialize(readings.select("sensor_id", "seq", "time_stamp", "temperature").withColumn(
        "_blk", F.floor(F.col("time_stamp") / TIME_BLOCK_SECONDS)))
    r = materialize(previous_values(r, ["sensor_id"], order, "_blk", ["temperature"], prefix="_prev_"))
    rise = _not_nan(F.col("temperature")) & _not_nan(F.col("_prev_temperature")) \
        & (F.col("temperature") > F.col("_prev_temperature"))
    r = r.withColumn("_rise", F.coalesce(rise, F.lit(False)))
    r = materialize(previous_values(r, ["sensor_id"], order, "_blk", ["_rise"], prefix="_prev"))
    r = r.withColumn("_start", F.col("_rise") & ~F.coalesce(F.col("_prev_rise"), F.lit(False)))
    r = r.withColumn("_calm_t", F.when(~F.col("_rise"), F.col("time_stamp")))
    r = min_after(r, ["sensor_id"], order, "_blk", "_calm_t", out="_next_calm")
    alert_t = F.col("time_stamp") + delay_seconds
    fires = F.col("_start") & (F.col("_next_calm").isNull() | (F.col("_next_calm") >= alert_t))
    return r.where(fires).select("sensor_id", F.col("time_stamp").alias("rise_time"), alert_t.alias("alert_time"))


ALERT_SCHEMA = "sensor_id int, rise_time bigint, alert_time bigint"


CHUNK_SEQ = 1 << 20  # arrival positions per chunk of the literal alert replay

SUMMARY_SCHEMA = (
    "sensor_id int, _chunk bigint, first_v double, last_v double, "
    "norise_armed boolean, norise_level double, rise_armed boolean, rise_level double, "
    "records array<struct<v: double, armed: boolean, level: double>>"
)
ENTRY_SCHEMA = "sensor_id int, _chunk bigint, entry_armed boolean, entry_last double"


def rise_alerts_literal(readings: DataFrame, delay_seconds: int = 3, chunk_seq: int = CHUNK_SEQ) -> DataFrame:
    """Alerts with the original timer semantics: never cancelled, 0.0 means "no reading yet".

    Per sensor in seq order the state is (armed, last).  Unarmed, a reading
    above a non-zero ``last`` raises an alert and arms with that reading;
    armed, a reading at or below ``last`` disarms; ``last == 0.0`` is
    replaced by the reading in either state; every unarmed step stores the
    reading.  Firing never disarms.

    The fold is split so that no task replays a whole sensor:

    1. per (sensor, chunk of arrival positions), summarise how the chunk
       maps an entry state to an exit state.  An unarmed entry depends only
       on whether the first reading rises; an armed entry with threshold L
       only through the first prefix-minimum record at or below L, after
       which L is forgotten;
    2. per sensor, fold the small summaries in chunk order to get every
       chunk's entry state;
    3. per chunk again, replay from its entry state and emit the alerts.
    """
    import math

    def run(values, start, armed, last):
        """Replay values[start:] from (armed, last); return exit state and alert indexes."""
        alerts = []
        for i in range(start, len(values)):
            v = values[i]
            if last == 0.0:
                last = v
            elif not armed and last < v:
                alerts.append(i)
                armed, last = True, v
            elif armed and last >= v:
                armed, last = False, v
            elif not armed:
                last = v
        return armed, last, alerts

    def summarise(pdf):
        # Self-contained so it pickles by value: workers need not import this package.
        import pandas as pd

        pdf = pdf.sort_values("seq")
        v = [float(x) for x in pdf["temperature"].tolist()]
        n = len(v)
        # exit_from[p]: exit state when the chunk is entered unarmed at index p with last = v[p-1].
        # Unarmed steps store the reading, so that state is fixed by the data; computed backwards.
        nse = [None] * n  # first later index with a value at or below v[i] (NaN never qualifies)
        stack = []
        for i in range(n - 1, -1, -1):
            if math.isnan(v[i]):
                continue
            while stack and v[stack[-1]] > v[i]:
                stack.pop()
            nse[i] = stack[-1] if stack else None
            stack.append(i)
        exit_from = [None] * (n + 1)
        exit_from[n] = (False, v[n - 1] if n else 0.0)

        def armed_exit(q, level):
            # Armed at index q with threshold level; follow the zero rule, then the next value <= level.
            k = q
            while level == 0.0 and k + 1 < n:
                k += 1
                level = v[k]
            if level == 0.0 or math.isnan(level):
                return (True, level)
            d = nse[k]  # the level is always the value at k
            return exit_from[d + 1] if d is not None else (True, level)

        for p in range(n - 1, 0, -1):
            prev, cur = v[p - 1], v[p]
            if prev != 0.0 and prev < cur:
                exit_from[p] = armed_exit(p, cur)
            else:
                exit_from[p] = exit_from[p + 1]
        records, low = [], math.inf
        for j in range(n):
            if v[j] < low:
                low = v[j]
                a, lv = exit_from[j + 1]
                records.append({"v": v[j], "armed": a, "level": lv})
        norise = exit_from[1]
        rise = armed_exit(0, v[0])
        row = {"sensor_id": int(pdf["sensor_id"].iloc[0]), "_chunk": int(pdf["_chunk"].iloc[0]),
               "first_v": v[0], "last_v": v[-1], "norise_armed": norise[0], "norise_level": norise[1],
               "rise_armed": rise[0], "rise_level": rise[1], "records": records}
        return pd.DataFrame([row])

    def entries(pdf):
        import pandas as pd

        pdf = pdf.sort_values("_chunk")
        armed, last, rows = False, 0.0, []
        for r in pdf.to_dict("records"):
            rows.append((r["sensor_id"], r["_chunk"], armed, last))
            if not armed:
                rises = last != 0.0 and last < r["first_v"]
                out = (r["rise_armed"], r["rise_level"]) if rises else (r["norise_armed"], r["norise_level"])
            elif last == 0.0:
                out = (r["rise_armed"], r["rise_level"])
            elif math.isnan(last):
                out = (True, last)
            else:
                hit = next((rec for rec in r["records"] if rec["v"] <= last), None)
                out = (hit["armed"], hit["level"]) if hit is not None else (True, last)
            armed, last = bool(out[0]), (float(out[1]) if out[0] else float(r["last_v"]))
        return pd.DataFrame(rows, columns=["sensor_id", "_chunk", "entry_armed", "entry_last"])

    def replay(pdf):
        import pandas as pd

        pdf = pdf.sort_values("seq")
        v = [float(x) for x in pdf["temperature"].tolist()]
        t = pdf["time_stamp"].tolist()
        _, _, hits = run(v, 0, bool(pdf["entry_armed"].iloc[0]), float(pdf["entry_last"].iloc[0]))
        sensor = int(pdf["sensor_id"].iloc[0])
        return pd.DataFrame({"sensor_id": [sensor] * len(hits), "rise_time": [int(t[i]) for i in hits],
                             "alert_time": [int(t[i]) + delay_seconds for i in hits]})

    r = materialize(readings.select("sensor_id", "seq", "time_stamp", "temperature").withColumn(
        "_chunk", F.floor(F.col("seq") / chunk_seq)))
    summaries = r.groupBy("sensor_id", "_chunk").applyInPandas(summarise, SUMMARY_SCHEMA)
    starts = summaries.groupBy("sensor_id").applyInPandas(entries, ENTRY_SCHEMA)
    staged = r.join(starts, ["sensor_id", "_chunk"])
    return staged.groupBy("sensor_id", "_chunk").applyInPandas(replay, ALERT_SCHEMA)
