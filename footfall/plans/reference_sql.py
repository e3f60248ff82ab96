"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each constant computes the same table as the job of the same name, straight
from the raw tables registered as views under their own names, with no code
shared with the Spark jobs.  The tests run both and compare them.  The
dashboard SQL fixes the local day to UTC+8 (the default time zone,
``Asia/Shanghai``, which has no daylight saving).
"""

from __future__ import annotations

# Records, one per position; a line is decoded per field when invalid UTF-8
# occurs (the only non-UTF-8 bytes sit in free-text fields).
_RECORDS = r"""
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", ("timestamp" AT TIME ZONE 'UTC') AS arrived_at, value
  FROM action_log
),
split AS (
  SELECT topic, "partition", "offset", arrived_at,
         CASE WHEN try(decode(value)) IS NOT NULL THEN string_split(try(decode(value)), '~')
              ELSE list_transform(string_split(CAST(value AS VARCHAR), '~'),
                                  lambda x: coalesce(try(decode(CAST(x AS BLOB))), x)) END AS p
  FROM rec WHERE value IS NOT NULL
),
parsed AS (
  SELECT topic, "partition", "offset", arrived_at,
         list_concat(list_resize([]::VARCHAR[], 27 - len(p), ''), p) AS f
  FROM split WHERE len(p) <= 27
),
fields AS (
  SELECT topic, "partition", "offset", arrived_at,
         f[2] AS remote_addr, f[3] AS request_time, f[8] AS raw_product, f[9] AS hardware, f[10] AS os,
         f[12] AS active_user, f[19] AS company, f[20] AS action_title, f[25] AS "group"
  FROM parsed
),
derived AS (
  SELECT *,
    CASE WHEN company = 'yk_click' THEN '1214'
         WHEN length(raw_product) > 2 AND raw_product <> '1213' THEN substr(raw_product, 1, 3)
         ELSE raw_product END AS product_raw,
    CASE WHEN contains(os, 'Windows') THEN
           CASE WHEN contains(hardware, 'deviceId:')
                  THEN split_part(substr(hardware, instr(hardware, 'deviceId:') + 9), ',', 1)
                WHEN NOT contains(hardware, 'deviceId') THEN string_split(hardware, ',')[7] END
         WHEN contains(os, 'deviceId:') THEN split_part(substr(os, instr(os, 'deviceId:') + 9), ',', 1)
         WHEN contains(os, 'nDeviceId(IMEI):')
           THEN split_part(substr(os, instr(os, 'nDeviceId(IMEI):') + 16), ',', 1) END AS raw_device,
    CASE WHEN remote_addr = '' THEN ''
         ELSE split_part(replace(replace(remote_addr, '[', ''), ']', ''), ',', 1) END AS client_ip
  FROM fields
),
devices AS (
  SELECT *,
    CASE WHEN action_title = 'sys_200001' THEN active_user
         WHEN raw_device IS NULL OR raw_device IN ('', 'null') THEN "group" ELSE raw_device END AS device_id
  FROM derived
),
addr AS (
  SELECT *,
    CASE WHEN device_id IS NULL OR device_id IN ('', 'null') THEN active_user ELSE device_id END AS visitor_id,
    CASE WHEN regexp_full_match(trim(client_ip), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND list_bool_and(list_transform(string_split(trim(client_ip), '.'), lambda o: CAST(o AS INTEGER) <= 255))
         THEN CAST(string_split(trim(client_ip), '.')[1] AS BIGINT) * 16777216
            + CAST(string_split(trim(client_ip), '.')[2] AS BIGINT) * 65536
            + CAST(string_split(trim(client_ip), '.')[3] AS BIGINT) * 256
            + CAST(string_split(trim(client_ip), '.')[4] AS BIGINT) END AS ip
  FROM devices
),
geo AS (
  SELECT a.*, coalesce(r.country, '') AS country, coalesce(r.region_name, '') AS region_name,
         coalesce(r.city, '') AS city, r.ip_start IS NOT NULL AS covered
  FROM addr a LEFT JOIN ip_ranges r ON a.ip BETWEEN r.ip_start AND r.ip_end
),
enriched AS (
  SELECT g.*, CASE WHEN g.remote_addr = '' THEN '' ELSE p.province END AS province,
    CASE WHEN regexp_full_match(request_time, '\[?[0-9]{1,12}(\.[0-9]+)?\]?')
          AND CAST(regexp_extract(request_time, '([0-9]+)', 1) AS BIGINT) <= 253402300799
         THEN epoch_ms(CAST(regexp_extract(request_time, '^\[?([0-9]+)', 1) AS BIGINT) * 1000
                       + CAST(rpad(substr(regexp_extract(request_time, '\.([0-9]+)', 1), 1, 3), 3, '0') AS BIGINT))
         ELSE arrived_at END AS ts
  FROM geo g LEFT JOIN provinces p ON p.region_name = g.region_name
),
timed AS (
  SELECT *, (epoch_us(ts) // 5000000) * 5 + 5 AS window_end,
         ((epoch_us(ts) // 1000000 + 28800) // 86400) * 86400 - 28800 AS day_start
  FROM enriched
)"""

_VISITS = _RECORDS + r""",
visits AS (
  SELECT topic, "partition", "offset", arrived_at, ts, window_end, day_start,
         regexp_replace(product_raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS product_id,
         province, visitor_id, device_id, active_user, client_ip, "group", action_title
  FROM timed
  WHERE product_raw IS NOT NULL AND product_raw NOT IN ('', 'null')
    AND province IS NOT NULL AND province NOT IN ('', 'null')
)"""


def _over_visits(select: str) -> str:
    return "WITH " + _VISITS + "\n" + select


NORMALIZE_PRODUCT = "WITH " + _RECORDS + """
SELECT topic, "partition", "offset", product_raw AS product_id FROM timed"""

RESOLVE_VISITOR = "WITH " + _RECORDS + """
SELECT topic, "partition", "offset", device_id, visitor_id FROM timed"""

GEO_ENRICH = "WITH " + _RECORDS + """
SELECT topic, "partition", "offset", client_ip, country, region_name, city, province FROM timed"""

GEO_LABEL = "WITH " + _RECORDS + """
SELECT topic, "partition", "offset",
       CASE WHEN country = '' AND region_name = '' AND city = '' THEN ''
            ELSE country || '~' || region_name || '~' || city END AS location
FROM timed"""

GEO_COVERAGE_REPORT = "WITH " + _RECORDS + """
SELECT day_start,
       CASE WHEN remote_addr = '' THEN 'no_address' WHEN ip IS NULL THEN 'not_ipv4'
            WHEN NOT covered THEN 'not_covered' WHEN province IS NULL THEN 'no_province'
            ELSE 'located' END AS outcome,
       count(*) AS records
FROM timed GROUP BY ALL"""

VISITS_INGEST = _over_visits("SELECT * FROM visits")

PROVINCE_NAME_LOOKUP = _over_visits("""
SELECT v.topic, v."partition", v."offset", v.province, p.region_name
FROM visits v LEFT JOIN provinces p ON p.province = v.province""")

LATE_VISITS = _over_visits("""
SELECT topic, "partition", "offset", ts, arrived_at, watermark FROM (
  SELECT *, max(ts) OVER (ORDER BY arrived_at, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM visits)
WHERE ts < watermark""")

PROVINCE_INDEX_5S = _over_visits("SELECT DISTINCT product_id, province, window_end FROM visits")

PROVINCE_VISITORS_5S = _over_visits("SELECT DISTINCT product_id, province, window_end, visitor_id FROM visits")

ACTIVE_PROVINCE_COUNT_5S = _over_visits("""
SELECT product_id, window_end, count(DISTINCT province) AS provinces FROM visits GROUP BY ALL""")

PROVINCE_UV_5S = _over_visits("""
SELECT product_id, province, window_end, count(DISTINCT visitor_id) AS uv FROM visits GROUP BY ALL""")

PRODUCT_VISITOR_SETS_5S = _over_visits("""
SELECT product_id, window_end, list_sort(list_distinct(list(visitor_id))) AS visitors FROM visits GROUP BY ALL""")

PRODUCT_PV_5S = _over_visits("SELECT product_id, window_end, count(*) AS pv FROM visits GROUP BY ALL")

PRODUCT_PV_TODAY = _over_visits("""
SELECT product_id, day_start, window_end,
       CAST(sum(n) OVER (PARTITION BY product_id, day_start ORDER BY window_end) AS BIGINT) AS pv
FROM (SELECT product_id, day_start, window_end, count(*) AS n FROM visits GROUP BY ALL)""")

PRODUCT_PV_TODAY_IDLE_RESET = _over_visits("""
SELECT product_id, day_start, window_end,
       CAST(sum(n) OVER (PARTITION BY product_id, day_start, run ORDER BY window_end) AS BIGINT) AS pv
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR window_end - prev >= 15 THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_id, day_start ORDER BY window_end) AS run
  FROM (SELECT *, lag(window_end) OVER (PARTITION BY product_id, day_start ORDER BY window_end) AS prev
        FROM (SELECT product_id, day_start, window_end, count(*) AS n FROM visits GROUP BY ALL)))""")

PRODUCT_UV_TODAY = _over_visits("""
SELECT product_id, day_start, count(DISTINCT visitor_id) AS uv FROM visits GROUP BY ALL""")

PV_UV_DAILY_SUMMARY = _over_visits("""
SELECT product_id, day_start, count(*) AS pv, count(DISTINCT visitor_id) AS uv,
       count(DISTINCT province) AS provinces
FROM visits GROUP BY ALL""")

_SESSIONS = """
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits,
       count(DISTINCT product_id) AS products
FROM (SELECT *, sum(starts) OVER (PARTITION BY visitor_id ORDER BY ts, topic, "partition", "offset") AS session
      FROM (SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, topic, "partition", "offset")
                                     + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
            FROM visits WHERE visitor_id NOT IN ('', 'null')))
GROUP BY visitor_id, session"""

VISITOR_SESSIONS = _over_visits(_SESSIONS)

ONLINE_VISITORS_BY_MINUTE = _over_visits("""
, sessions AS (""" + _SESSIONS + """),
spans AS (SELECT visitor_id, epoch_us(session_start) AS a, epoch_us(session_end) AS b FROM sessions),
minutes AS (
  SELECT unnest(range(a // 60000000, b // 60000000 + 1)) AS m, visitor_id, a, b FROM spans
),
instants AS (SELECT m, greatest(a, m * 60000000) AS t FROM minutes GROUP BY ALL),
tops AS (
  SELECT i.m, i.t, count(*) AS n FROM instants i JOIN minutes s ON s.m = i.m AND i.t BETWEEN s.a AND s.b GROUP BY ALL
)
SELECT m * 60 AS minute_start, count(DISTINCT visitor_id) AS visitors,
       (SELECT max(n) FROM tops t WHERE t.m = minutes.m) AS peak
FROM minutes GROUP BY m""")

PRODUCT_JOURNEYS = _over_visits("""
, ordered AS (
  SELECT visitor_id, product_id, ts, lag(product_id) OVER w AS before, lag(ts) OVER w AS before_ts,
         lead(ts) OVER w AS after_ts
  FROM visits WHERE visitor_id NOT IN ('', 'null')
  WINDOW w AS (PARTITION BY visitor_id ORDER BY ts, arrived_at, topic, "partition", "offset")
),
moves AS (
  SELECT visitor_id, CASE WHEN ts < before_ts + INTERVAL 30 MINUTE THEN before ELSE '(start)' END AS from_product,
         product_id AS to_product FROM ordered
  UNION ALL
  SELECT visitor_id, product_id, '(end)' FROM ordered
  WHERE after_ts IS NULL OR after_ts >= ts + INTERVAL 30 MINUTE
)
SELECT from_product, to_product, count(*) AS moves, count(DISTINCT visitor_id) AS visitors
FROM moves WHERE from_product <> to_product GROUP BY ALL""")

PRODUCT_AUDIENCE_OVERLAP = _over_visits("""
, used AS (SELECT DISTINCT visitor_id, product_id FROM visits WHERE visitor_id NOT IN ('', 'null')),
sizes AS (SELECT product_id, count(*) AS n FROM used GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared,
       any_value(x.n) AS visitors_a, any_value(y.n) AS visitors_b
FROM used a JOIN used b ON a.visitor_id = b.visitor_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY ALL""")

REPEATED_DELIVERIES = _over_visits("""
, ranked AS (
  SELECT v.*, first_value(v."partition") OVER w AS first_partition, first_value(v."offset") OVER w AS first_offset,
         row_number() OVER w AS delivery
  FROM visits v JOIN rec r ON r.topic = v.topic AND r."partition" = v."partition" AND r."offset" = v."offset"
  WINDOW w AS (PARTITION BY v.topic, r.value ORDER BY v.arrived_at, v."partition", v."offset")
)
SELECT topic, "partition", "offset", arrived_at, first_partition, first_offset FROM ranked WHERE delivery > 1""")

TRAFFIC_ALERTS = _over_visits("""
, counted AS (
  SELECT product_id, epoch_us(ts) AS us FROM (
    SELECT *, max(epoch_us(ts)) OVER (ORDER BY arrived_at, "partition", "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS watermark
    FROM visits)
  WHERE watermark IS NULL OR window_end * 1000000 > watermark
),
judged AS (
  SELECT f.product_id, m * 60 AS minute_start
  FROM (SELECT product_id, min(us) AS first_us FROM counted GROUP BY ALL) f,
       (SELECT unnest(range(min(us) // 60000000, max(us) // 60000000)) AS m FROM counted)
  WHERE (m * 60 - 3600) * 1000000 >= first_us
),
sums AS (
  SELECT j.product_id, j.minute_start, count(*) FILTER (c.us >= j.minute_start * 1000000) AS pv,
         count(*) FILTER (c.us < j.minute_start * 1000000) AS hour_pv
  FROM judged j JOIN counted c ON c.product_id = j.product_id AND c.us >= (j.minute_start - 3600) * 1000000
                              AND c.us < (j.minute_start + 60) * 1000000
  GROUP BY ALL
)
SELECT product_id, minute_start, CASE WHEN pv * 60 > hour_pv THEN 'spike' ELSE 'drop' END AS kind, pv, hour_pv
FROM sums WHERE (pv * 60 - hour_pv)::HUGEINT * (pv * 60 - hour_pv) > 9 * 60 * greatest(hour_pv, 60)""")

VISITOR_RETENTION_DAILY = _over_visits("""
SELECT product_id, first_day, day_start, count(DISTINCT visitor_id) AS visitors
FROM (SELECT *, min(day_start) OVER (PARTITION BY product_id, visitor_id) AS first_day FROM visits)
GROUP BY product_id, first_day, day_start""")

PROVINCE_PV_UV_DAILY = _over_visits("""
SELECT product_id, province, day_start, count(*) AS pv, count(DISTINCT visitor_id) AS uv
FROM visits GROUP BY ALL""")

TOP_VISITORS_DAILY = _over_visits("""
SELECT product_id, day_start, rank, visitor_id, visits FROM (
  SELECT product_id, day_start, visitor_id, visits,
         row_number() OVER (PARTITION BY product_id, day_start ORDER BY visits DESC, visitor_id) AS rank
  FROM (SELECT product_id, day_start, visitor_id, count(*) AS visits FROM visits GROUP BY ALL))
WHERE rank <= 10""")

PRODUCT_UV_1H_EXACT = "WITH " + _VISITS + """,
ends AS (SELECT DISTINCT product_id, window_end + 5 * i AS e FROM visits, range(720) r(i))
SELECT e.product_id, e.e AS window_end, count(DISTINCT v.visitor_id) AS uv
FROM ends e JOIN visits v
  ON v.product_id = e.product_id AND v.window_end > e.e - 3600 AND v.window_end <= e.e
GROUP BY ALL"""

PRODUCT_UV_1H_EXACT_ACTIVE_ONLY = _over_visits("""
SELECT a.product_id, a.window_end, count(DISTINCT v.visitor_id) AS uv
FROM (SELECT DISTINCT product_id, window_end FROM visits) a JOIN visits v
  ON v.product_id = a.product_id AND v.window_end > a.window_end - 3600 AND v.window_end <= a.window_end
GROUP BY ALL""")

VISITOR_LAST_SEEN = _over_visits("""
SELECT product_id, visitor_id, max(window_end) AS last_seen FROM visits
GROUP BY ALL HAVING max(window_end) > (SELECT max(window_end) FROM visits) - 3600""")

FEED_PROVINCE_INDEX = _over_visits("""
SELECT DISTINCT product_id || ':index:uv:5s:' || window_end AS key, province AS value,
       window_end AS written_at, 3600 AS ttl_seconds FROM visits""")

FEED_PROVINCE_VISITORS = _over_visits("""
SELECT DISTINCT product_id || ':' || province || ':uv:5s:' || window_end AS key, visitor_id AS value,
       window_end AS written_at, 3600 AS ttl_seconds FROM visits""")

FEED_UV_TODAY = _over_visits("""
SELECT product_id || ':uv:today:5s:' || day_start AS key, visitor_id AS value,
       max(window_end) AS written_at, 21600 AS ttl_seconds FROM visits GROUP BY product_id, day_start, visitor_id""")

FEED_PV_TODAY = _over_visits("""
SELECT product_id || ':pv:today:5s:' || day_start AS key, CAST(count(*) AS VARCHAR) AS value,
       max(window_end) AS written_at, 21600 AS ttl_seconds FROM visits GROUP BY product_id, day_start""")

# Serving-store write log ----------------------------------------------------------------

_WRITES = """
w AS (SELECT DISTINCT * FROM serving_writes)"""

MERGE_SET_MEMBERS = "WITH " + _WRITES + """
SELECT key, value AS member, min(written_at) AS first_added, max(written_at) AS last_added,
       count(DISTINCT seq) AS writes
FROM w WHERE upper(command) = 'SADD' AND value IS NOT NULL GROUP BY key, value"""

UPSERT_LATEST_VALUE = "WITH " + _WRITES + """
SELECT key, value, written_at, seq, ttl_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, seq DESC) AS rn
  FROM w WHERE upper(command) = 'SET' AND value IS NOT NULL) WHERE rn = 1"""

UPSERT_FIELDS = "WITH " + _WRITES + """
SELECT key, field, value, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, seq DESC) AS rn
  FROM w WHERE upper(command) = 'HSET' AND key <> '' AND field IS NOT NULL AND value IS NOT NULL)
WHERE rn = 1"""

UPSERT_SCORES = "WITH " + _WRITES + r""",
z AS (
  SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM w
  WHERE upper(command) = 'ZADD' AND field IS NOT NULL AND value IS NOT NULL),
ok AS (
  SELECT *, CAST(t AS DOUBLE) AS score FROM z
  WHERE regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(CAST(t AS DOUBLE)))
SELECT key, field AS member, score, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, seq DESC) AS rn FROM ok)
WHERE rn = 1"""

APPEND_ORDERED = "WITH " + _WRITES + """,
p AS (SELECT *, upper(command) = 'LPUSH' AS head FROM w
      WHERE upper(command) IN ('RPUSH', 'LPUSH') AND value IS NOT NULL),
r AS (
  SELECT *, count(*) FILTER (WHERE head) OVER (PARTITION BY key) AS heads,
         row_number() OVER (PARTITION BY key, head ORDER BY written_at, seq) AS asc_rank,
         row_number() OVER (PARTITION BY key, head ORDER BY written_at DESC, seq DESC) AS desc_rank
  FROM p)
SELECT key, CAST(CASE WHEN head THEN desc_rank - 1 ELSE heads + asc_rank - 1 END AS BIGINT) AS position,
       value, seq FROM r"""

PUBLISH_CHANNELS = "WITH " + _WRITES + """
SELECT key AS channel, seq, written_at, value AS message,
       row_number() OVER (PARTITION BY key ORDER BY written_at, seq) AS rank
FROM w WHERE upper(command) = 'PUBLISH'"""

_LIVES = _WRITES + """,
d AS (SELECT key, seq, written_at, written_at + ttl_seconds AS exp FROM w
      WHERE upper(command) IN ('SADD', 'SET', 'HSET', 'ZADD', 'RPUSH', 'LPUSH', 'PFADD')
        AND written_at <= (SELECT max(written_at) FROM serving_writes)),
s AS (SELECT *, lag(exp) OVER (PARTITION BY key ORDER BY written_at, seq) AS prev_exp FROM d),
l AS (SELECT *, sum(CASE WHEN prev_exp IS NULL OR written_at >= prev_exp THEN 1 ELSE 0 END)
               OVER (PARTITION BY key ORDER BY written_at, seq) AS life FROM s),
cur AS (SELECT key, max(life) AS life FROM l GROUP BY key),
alive AS (
  SELECT l.key, min(l.written_at) AS life_start, arg_max(l.exp, (l.written_at, l.seq)) AS expires_at,
         count(*) AS writes
  FROM l JOIN cur USING (key) WHERE l.life = cur.life GROUP BY l.key
  HAVING arg_max(l.exp, (l.written_at, l.seq)) > (SELECT max(written_at) FROM serving_writes))"""

EXPIRE_KEYS = "WITH " + _LIVES + """
SELECT key, life_start, expires_at, writes FROM alive"""

SERVING_SNAPSHOT_AS_OF = "WITH " + _LIVES + """
SELECT DISTINCT w.key, 'set' AS kind, w.value, a.expires_at
FROM w JOIN alive a USING (key)
WHERE upper(w.command) = 'SADD' AND w.value IS NOT NULL AND w.written_at >= a.life_start
  AND w.written_at <= (SELECT max(written_at) FROM serving_writes)
UNION ALL
SELECT key, 'string' AS kind, value, expires_at FROM (
  SELECT w.key, w.value, a.expires_at,
         row_number() OVER (PARTITION BY w.key ORDER BY w.written_at DESC, w.seq DESC) AS rn
  FROM w JOIN alive a USING (key)
  WHERE upper(w.command) = 'SET' AND w.value IS NOT NULL AND w.written_at >= a.life_start
    AND w.written_at <= (SELECT max(written_at) FROM serving_writes))
WHERE rn = 1"""

# Feeds: sensors, usage, text, roster -----------------------------------------------------

# Java-style split: trailing empty fields dropped, only-separator text has none.
_SPLIT = r"""CASE WHEN {c} = '' THEN ['']
     WHEN regexp_replace({c}, '{s}+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace({c}, '{s}+$', ''), '{s}') END"""


def _split(col: str, sep: str) -> str:
    return _SPLIT.format(c=col, s=sep)


_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_READINGS = r"""
sf AS (SELECT seq, received_at, """ + _split("line", ",") + r""" AS f FROM sensor_feed WHERE line <> ''),
st AS (SELECT seq, received_at, len(f) AS n, """ + _TRIM.format("f[1]") + " AS a, " + _TRIM.format("f[2]") \
    + " AS b, " + _TRIM.format("f[3]") + r""" AS c FROM sf),
readings AS (
  SELECT seq, (received_at AT TIME ZONE 'UTC') AS received_at, CAST(a AS INTEGER) AS sensor_id,
         CAST(b AS BIGINT) AS time_stamp,
         CASE WHEN regexp_full_match(c, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(c, '\+?Infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN c = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
              ELSE CAST(c AS DOUBLE) END AS temperature
  FROM st
  WHERE n >= 3 AND regexp_full_match(a, '[+-]?[0-9]+') AND try_cast(a AS INTEGER) IS NOT NULL
    AND regexp_full_match(b, '[+-]?[0-9]+') AND try_cast(b AS BIGINT) IS NOT NULL
    AND (regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         OR regexp_full_match(c, '[+-]?NaN|\+?Infinity|-Infinity'))
),
marked AS (
  SELECT *, max(time_stamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1
            AS watermark
  FROM readings)"""

PARSE_SENSOR_READINGS = "WITH " + _READINGS + """
SELECT seq, received_at, sensor_id, time_stamp, temperature FROM readings"""

LATE_DATA_WATERMARK = "WITH " + _READINGS + """
SELECT seq, sensor_id, time_stamp, watermark, coalesce(time_stamp < watermark, false) AS late FROM marked"""

SENSOR_WINDOW_SUM_JOB = "WITH " + _READINGS + """,
win AS (SELECT sensor_id, seq, time_stamp, temperature, watermark, (time_stamp // 5) * 5 + 5 + k AS window_end
        FROM marked, (VALUES (0), (5)) t(k)),
sums AS (SELECT sensor_id, window_end, sum(temperature) AS total, arg_min(time_stamp, seq) AS first_time,
                count(*) AS readings, window_end > (SELECT max(time_stamp) - 1 FROM readings) AS closed_by_end
         FROM win WHERE watermark IS NULL OR window_end > watermark
         GROUP BY sensor_id, window_end)
SELECT sensor_id, window_end, total, first_time FROM sums WHERE NOT closed_by_end"""

SENSOR_WINDOW_SUM_STREAM = SENSOR_WINDOW_SUM_JOB.replace(
    "SELECT sensor_id, window_end, total, first_time FROM sums WHERE NOT closed_by_end", "SELECT * FROM sums")

SENSOR_RISE_ALERT_JOB = "WITH " + _READINGS + """,
o AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY time_stamp, seq) AS prev FROM readings),
r AS (SELECT *, coalesce(NOT isnan(temperature) AND NOT isnan(prev) AND temperature > prev, false) AS rise FROM o),
s AS (SELECT *, lag(rise) OVER (PARTITION BY sensor_id ORDER BY time_stamp, seq) AS prev_rise,
             min(CASE WHEN NOT rise THEN time_stamp END) OVER (
               PARTITION BY sensor_id ORDER BY time_stamp, seq
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_calm
      FROM r)
SELECT sensor_id, time_stamp AS rise_time, time_stamp + 3 AS alert_time FROM s
WHERE rise AND NOT coalesce(prev_rise, false) AND (next_calm IS NULL OR next_calm >= time_stamp + 3)"""

_USERS = """
u AS (SELECT "partition", "offset", ("timestamp" AT TIME ZONE 'UTC') AS arrived_at, value,
             """ + _split("value", ",") + """ AS f
      FROM product_user_feed WHERE value IS NOT NULL),
kept AS (SELECT * FROM u WHERE len(f) = 2)"""

PARSE_PRODUCT_USERS = "WITH " + _USERS + """
SELECT "partition", "offset", arrived_at, """ + _TRIM.format("f[1]") + " AS product_id, " + _TRIM.format("f[2]") \
    + """ AS user_name FROM kept"""

PRODUCT_UV_WINDOW_JOB = "WITH " + _USERS + """,
users AS (SELECT """ + _TRIM.format("f[1]") + " AS product_id, " + _TRIM.format("f[2]") + """ AS user_name,
                 (epoch_us(arrived_at) // 5000000) * 5 + 5 AS e FROM kept)
SELECT product_id, e + k AS window_end, count(DISTINCT user_name) AS uv
FROM users, (VALUES (0), (5)) t(k) GROUP BY ALL"""

PRODUCT_RUNNING_COUNT_JOB = "WITH " + _USERS + """
SELECT "partition", "offset", f[1] AS product_key,
       row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at, "partition", "offset") AS n
FROM kept"""

RUNNING_COUNT_STREAM = "WITH " + _USERS + """
SELECT f[1] AS product_key, count(*) AS n FROM kept GROUP BY ALL"""

_LINES = r"""
parts AS (SELECT doc_id, string_split_regex(text, '\r\n|\r|\n') AS p FROM documents WHERE text IS NOT NULL),
lines AS (
  SELECT doc_id, CAST(i AS BIGINT) AS line_no, p[i] AS line
  FROM parts, range(1, len(p) + 1) r(i)
  WHERE NOT (i = len(p) AND p[i] = ''))"""

READ_TEXT_LINES = "WITH " + _LINES + """
SELECT doc_id, line_no, line FROM lines"""

_TOKENS = _LINES + """,
tl AS (SELECT doc_id, line_no, """ + _split("line", " ") + """ AS t FROM lines),
tokens AS (SELECT doc_id, line_no, CAST(i - 1 AS INTEGER) AS position, t[i] AS token
           FROM tl, range(1, len(t) + 1) r(i))"""

EXPLODE_TOKENS = "WITH " + _TOKENS + """
SELECT doc_id, line_no, position, token FROM tokens"""

WORD_COUNT_JOB = "WITH " + _TOKENS + """
SELECT token AS word, count(*) AS n FROM tokens GROUP BY ALL"""

_PEOPLE = """
rl AS (SELECT line_no, """ + _split("line", ",") + """ AS f FROM roster_lines),
rt AS (SELECT line_no, len(f) AS n, """ + ", ".join(_TRIM.format(f"f[{i}]") + f" AS c{i}" for i in range(1, 5)) \
    + """ FROM rl),
people AS (
  SELECT line_no, c1 AS name, c2 AS address, CAST(c3 AS INTEGER) AS id, CAST(c4 AS BIGINT) AS time_stamp
  FROM rt
  WHERE n >= 4 AND regexp_full_match(c3, '[+-]?[0-9]+') AND try_cast(c3 AS INTEGER) IS NOT NULL
    AND regexp_full_match(c4, '[+-]?[0-9]+') AND try_cast(c4 AS BIGINT) IS NOT NULL)"""

PARSE_PEOPLE = "WITH " + _PEOPLE + """
SELECT line_no, name, address, id, time_stamp FROM people"""

SPLIT_ROUTES = "WITH " + _PEOPLE + """
SELECT line_no, name, CASE WHEN length(name) > 4 THEN 'longName' ELSE 'lowName' END AS route FROM people"""

PEOPLE_SPLIT_MERGE_JOB = "WITH " + _PEOPLE + """
SELECT line_no, name, CASE WHEN length(name) > 4 THEN 'high' ELSE 'low' END AS level FROM people"""


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job whose result the SQL states exactly."""
    return {
        "normalize_product": NORMALIZE_PRODUCT,
        "resolve_visitor": RESOLVE_VISITOR,
        "geo_enrich": GEO_ENRICH,
        "geo_label": GEO_LABEL,
        "geo_coverage_report": GEO_COVERAGE_REPORT,
        "visits_ingest": VISITS_INGEST,
        "province_name_lookup": PROVINCE_NAME_LOOKUP,
        "late_visits": LATE_VISITS,
        "province_index_5s": PROVINCE_INDEX_5S,
        "province_visitors_5s": PROVINCE_VISITORS_5S,
        "active_province_count_5s": ACTIVE_PROVINCE_COUNT_5S,
        "province_uv_5s": PROVINCE_UV_5S,
        "product_visitor_sets_5s": PRODUCT_VISITOR_SETS_5S,
        "product_pv_5s": PRODUCT_PV_5S,
        "product_pv_today": PRODUCT_PV_TODAY,
        "product_pv_today_idle_reset": PRODUCT_PV_TODAY_IDLE_RESET,
        "product_uv_today": PRODUCT_UV_TODAY,
        "pv_uv_daily_summary": PV_UV_DAILY_SUMMARY,
        "visitor_sessions": VISITOR_SESSIONS,
        "online_visitors_by_minute": ONLINE_VISITORS_BY_MINUTE,
        "product_journeys": PRODUCT_JOURNEYS,
        "product_audience_overlap": PRODUCT_AUDIENCE_OVERLAP,
        "repeated_deliveries": REPEATED_DELIVERIES,
        "traffic_alerts": TRAFFIC_ALERTS,
        "visitor_retention_daily": VISITOR_RETENTION_DAILY,
        "province_pv_uv_daily": PROVINCE_PV_UV_DAILY,
        "top_visitors_daily": TOP_VISITORS_DAILY,
        "product_uv_1h_exact": PRODUCT_UV_1H_EXACT,
        "product_uv_1h_exact_active_only": PRODUCT_UV_1H_EXACT_ACTIVE_ONLY,
        "visitor_last_seen": VISITOR_LAST_SEEN,
        "feed_province_index": FEED_PROVINCE_INDEX,
        "feed_province_visitors": FEED_PROVINCE_VISITORS,
        "feed_uv_today": FEED_UV_TODAY,
        "feed_pv_today": FEED_PV_TODAY,
        "merge_set_members": MERGE_SET_MEMBERS,
        "upsert_latest_value": UPSERT_LATEST_VALUE,
        "upsert_fields": UPSERT_FIELDS,
        "upsert_scores": UPSERT_SCORES,
        "append_ordered": APPEND_ORDERED,
        "publish_channels": PUBLISH_CHANNELS,
        "expire_keys": EXPIRE_KEYS,
        "serving_snapshot_as_of": SERVING_SNAPSHOT_AS_OF,
        "parse_sensor_readings": PARSE_SENSOR_READINGS,
        "late_data_watermark": LATE_DATA_WATERMARK,
        "sensor_window_sum_job": SENSOR_WINDOW_SUM_JOB,
        "sensor_window_sum_stream": SENSOR_WINDOW_SUM_STREAM,
        "sensor_rise_alert_job": SENSOR_RISE_ALERT_JOB,
        "parse_product_users": PARSE_PRODUCT_USERS,
        "product_uv_window_job": PRODUCT_UV_WINDOW_JOB,
        "product_running_count_job": PRODUCT_RUNNING_COUNT_JOB,
        "running_count_stream": RUNNING_COUNT_STREAM,
        "read_text_lines": READ_TEXT_LINES,
        "explode_tokens": EXPLODE_TOKENS,
        "word_count_job": WORD_COUNT_JOB,
        "parse_people": PARSE_PEOPLE,
        "split_routes": SPLIT_ROUTES,
        "people_split_merge_job": PEOPLE_SPLIT_MERGE_JOB,
    }
