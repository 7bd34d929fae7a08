"""What each job returns, stated as plain SQL in DuckDB's dialect.

Each statement states, over the raw tables registered as views under their
own names (``sensor_readings``, ``readings_increment``, ``machines``,
``production_counts``, ``reading_arrivals``, ``status_labels``), what the job of the same name returns.  They use plain
whole-series windows, which is the simplest correct formulation; the tests
compare every job with its statement.  Jobs whose result is approximate by
design (quantile sketches, distinct-count sketches) or iterative have none.
"""

from __future__ import annotations

RUNNING_ABOVE = 40.0
GAP_SECONDS = 30.0

# Readings with the value as double, epoch micros and UTC date.
READINGS = """
readings AS (
    SELECT time, tag, CAST(value AS DOUBLE) AS value, unit,
           epoch_us(time) AS us,
           DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000) AS INTEGER) AS date
    FROM sensor_readings
)"""

# Every reading with its neighbours in the order time, value, unit.
LINKED = READINGS + """,
linked AS (
    SELECT *,
           lag(us) OVER w AS prev_us,
           lead(us) OVER w AS next_us,
           lead(value) OVER w AS next_value
    FROM readings
    WINDOW w AS (PARTITION BY tag ORDER BY us, value, unit)
)"""

SPANS = LINKED + f""",
spans AS (
    SELECT tag, time, us, next_us, next_value, value, unit, next_us - us AS d,
           CASE WHEN value > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status,
           CASE WHEN (next_us - us) / 1e6 > {GAP_SECONDS} THEN next_us - us ELSE 0 END AS gap_us,
           CASE WHEN (next_us - us) / 1e6 <= {GAP_SECONDS} AND value > {RUNNING_ABOVE} THEN next_us - us ELSE 0 END AS running_us,
           CASE WHEN (next_us - us) / 1e6 <= {GAP_SECONDS} AND NOT (value > {RUNNING_ABOVE}) THEN next_us - us ELSE 0 END AS stopped_us
    FROM linked
)"""

PERCENT = "CASE WHEN r + s > 0 THEN r / (r + s) * 100 ELSE 0.0 END"

GOLD_BODY = f"""
totals AS (
    SELECT tag, count(*) AS n,
           CAST(sum(running_us) AS BIGINT) / 1e6 AS r,
           CAST(sum(stopped_us) AS BIGINT) / 1e6 AS s,
           CAST(sum(gap_us) AS BIGINT) / 1e6 AS g
    FROM spans GROUP BY tag
),
gold AS (
    SELECT tag, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds,
           {PERCENT} AS availability_percent
    FROM totals WHERE n >= 2
)"""

AVAILABILITY = f"""
WITH {SPANS},{GOLD_BODY}
SELECT * FROM gold"""

SILVER_BODY = f"""
SELECT time, tag, value, unit,
       (us - prev_us) / 1e6 AS interval_seconds,
       coalesce((us - prev_us) / 1e6 > {GAP_SECONDS}, false) AS is_gap,
       CASE WHEN value > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status,
       date
FROM linked"""

SILVER = f"WITH {LINKED}{SILVER_BODY}"

BRONZE = f"""
WITH {READINGS}
SELECT time, tag, value, unit, date FROM readings"""

TIME_SERIES = f"""
SELECT time, tag, CAST(value AS DOUBLE) AS value, unit,
       CASE WHEN CAST(value AS DOUBLE) > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status
FROM sensor_readings
ORDER BY time, tag, value, unit"""

LATEST_READINGS = f"""
WITH {LINKED}, s AS ({SILVER_BODY})
SELECT time, tag, value, unit, status, is_gap FROM s
ORDER BY time DESC, tag ASC, value DESC, unit DESC, interval_seconds ASC
LIMIT 10"""

CURRENT_STATUS = f"""
SELECT tag, CAST(value AS DOUBLE) AS value, unit,
       CASE WHEN CAST(value AS DOUBLE) > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status
FROM sensor_readings
ORDER BY time DESC, tag ASC, value DESC, unit DESC
LIMIT 1"""

MINUTE = "make_timestamptz(epoch_us(time) - epoch_us(time) % 60000000)"

MINUTE_AVERAGE = f"""
SELECT {MINUTE} AS minute, avg(CAST(value AS DOUBLE)) AS avg_value
FROM sensor_readings GROUP BY 1 ORDER BY 1"""

PER_TAG_MINUTE_AVERAGE = f"""
SELECT tag, {MINUTE} AS minute, avg(CAST(value AS DOUBLE)) AS avg_value, count(*) AS readings
FROM sensor_readings GROUP BY 1, 2"""

NEWEST = """
newest AS (
    SELECT tag, arg_max(struct_pack(time := time, value := CAST(value AS DOUBLE), unit := unit),
                        struct_pack(t := time, v := CAST(value AS DOUBLE), u := unit)) AS r
    FROM sensor_readings GROUP BY tag
)"""

STATUS_OVERVIEW = f"""
WITH {SPANS},{GOLD_BODY},{NEWEST},
labels AS (SELECT status, any_value(label) AS label FROM status_labels WHERE locale = 'en' GROUP BY status)
SELECT g.*, n.r.time AS time, n.r.value AS value, n.r.unit AS unit,
       CASE WHEN n.r.value > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status,
       l.label
FROM gold g JOIN newest n USING (tag)
LEFT JOIN labels l ON l.status = CASE WHEN n.r.value > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END"""

DUPLICATE_READINGS = """
SELECT time, tag, CAST(value AS DOUBLE) AS value, unit, count(*) AS copies
FROM sensor_readings GROUP BY time, tag, sensor_readings.value, unit HAVING count(*) > 1"""

TIED_TIMESTAMPS = """
SELECT tag, time, count(*) AS rows, count(DISTINCT (value, unit)) AS distinct_readings,
       CAST(min(value) AS DOUBLE) AS min_value, CAST(max(value) AS DOUBLE) AS max_value
FROM sensor_readings GROUP BY tag, time HAVING count(DISTINCT (value, unit)) >= 2"""

DISTINCT_READINGS = """
SELECT time, tag, CAST(value AS DOUBLE) AS value, unit
FROM (SELECT DISTINCT time, tag, value, unit FROM sensor_readings)"""

WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{0B}]"


def _blank(c: str) -> str:
    return f"regexp_matches({c}, '^{WS}*$')"


READING_QUARANTINE = f"""
SELECT time, tag, CAST(value AS DOUBLE) AS value, unit,
       {_blank('tag')} OR {_blank('unit')} AS quarantined,
       CASE WHEN {_blank('tag')} THEN 'blank_tag' WHEN {_blank('unit')} THEN 'blank_unit' END AS reason
FROM sensor_readings"""

UNIT_CHANGES = """
WITH u AS (
    SELECT tag, unit, min(time) AS first_time, max(time) AS last_time, count(*) AS readings
    FROM sensor_readings GROUP BY tag, unit
)
SELECT * FROM u WHERE tag IN (SELECT tag FROM u GROUP BY tag HAVING count(*) >= 2)"""

CANON = f"lower(replace(regexp_replace(tag, '^{WS}+|{WS}+$', '', 'g'), '\\', '/'))"

TAG_VARIANTS = f"""
SELECT canonical_tag, list_sort(list(DISTINCT tag)) AS spellings, count(*) AS readings
FROM (SELECT {CANON} AS canonical_tag, tag FROM sensor_readings)
WHERE canonical_tag <> ''
GROUP BY canonical_tag
HAVING count(DISTINCT tag) >= 2"""

ORPHAN_TAGS = """
SELECT tag, count(*) AS readings, min(time) AS first_time, max(time) AS last_time
FROM sensor_readings WHERE tag NOT IN (SELECT tag FROM machines)
GROUP BY tag"""

SILENT_MACHINES = """
WITH last AS (SELECT tag, max(time) AS last_time FROM sensor_readings GROUP BY tag),
latest AS (SELECT max(epoch_us(time)) AS l FROM sensor_readings)
SELECT m.tag, m.machine_id, last.last_time,
       (latest.l - epoch_us(last.last_time)) / 1e6 AS silent_seconds
FROM machines m LEFT JOIN last USING (tag), latest
WHERE last.last_time IS NULL OR (latest.l - epoch_us(last.last_time)) / 1e6 > 86400"""

UNIT_MISMATCH = """
SELECT r.tag, r.unit, m.unit AS registered_unit, count(*) AS readings
FROM sensor_readings r JOIN machines m USING (tag)
WHERE r.unit IS DISTINCT FROM m.unit
GROUP BY r.tag, r.unit, m.unit"""

THRESHOLDED = READINGS + f""",
th AS (
    SELECT r.*, coalesce(m.running_above_value, {RUNNING_ABOVE}) AS rt, coalesce(m.gap_seconds, {GAP_SECONDS}) AS gt
    FROM readings r LEFT JOIN machines m USING (tag)
),
linked AS (
    SELECT *, lag(us) OVER w AS prev_us, lead(us) OVER w AS next_us
    FROM th WINDOW w AS (PARTITION BY tag ORDER BY us, value, unit)
)"""

MACHINE_THRESHOLD_SILVER = f"""
WITH {THRESHOLDED}
SELECT time, tag, value, unit,
       (us - prev_us) / 1e6 AS interval_seconds,
       coalesce((us - prev_us) / 1e6 > gt, false) AS is_gap,
       CASE WHEN value > rt THEN 'running' ELSE 'stopped' END AS status,
       date
FROM linked"""

THRESHOLD_AVAILABILITY = f"""
WITH {THRESHOLDED},
sp AS (
    SELECT tag, rt, gt, next_us - us AS d, value FROM linked
),
t AS (
    SELECT tag, any_value(rt) AS running_threshold, any_value(gt) AS gap_threshold, count(*) AS n,
           CAST(sum(CASE WHEN d / 1e6 <= gt AND value > rt THEN d ELSE 0 END) AS BIGINT) / 1e6 AS r,
           CAST(sum(CASE WHEN d / 1e6 <= gt AND NOT (value > rt) THEN d ELSE 0 END) AS BIGINT) / 1e6 AS s,
           CAST(sum(CASE WHEN d / 1e6 > gt THEN d ELSE 0 END) AS BIGINT) / 1e6 AS g
    FROM sp GROUP BY tag
)
SELECT tag, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds, {PERCENT} AS availability_percent,
       running_threshold, gap_threshold
FROM t WHERE n >= 2"""

CLEANED_REFRESH_RUN = f"""
WITH judged AS (
    SELECT {CANON} AS tag, time, CAST(value AS DOUBLE) AS value, unit,
           {_blank('tag')} OR {_blank('unit')} OR CAST(value AS DOUBLE) IN (-999, 9999.99) AS bad
    FROM sensor_readings
),
clean AS (
    SELECT tag, time, value, unit, count(*) AS copies FROM judged WHERE NOT bad GROUP BY ALL
),
sp AS (
    SELECT c.*, coalesce(m.running_above_value, {RUNNING_ABOVE}) AS rt, coalesce(m.gap_seconds, {GAP_SECONDS}) AS gt,
           lead(epoch_us(c.time)) OVER (PARTITION BY c.tag ORDER BY c.time, c.value, c.unit) - epoch_us(c.time) AS d
    FROM clean c LEFT JOIN machines m ON m.tag = c.tag
),
t AS (
    SELECT tag, count(*) AS n, CAST(sum(copies - 1) AS BIGINT) AS repeated,
           CAST(sum(CASE WHEN d / 1e6 <= gt AND value > rt THEN d ELSE 0 END) AS BIGINT) / 1e6 AS r,
           CAST(sum(CASE WHEN d / 1e6 <= gt AND NOT (value > rt) THEN d ELSE 0 END) AS BIGINT) / 1e6 AS s,
           CAST(sum(CASE WHEN d / 1e6 > gt THEN d ELSE 0 END) AS BIGINT) / 1e6 AS g
    FROM sp GROUP BY tag
),
q AS (SELECT tag, count(*) AS held_back FROM judged WHERE bad GROUP BY tag)
SELECT tag AS canonical_tag, n AS clean_readings, coalesce(held_back, 0) AS quarantined_readings,
       repeated AS repeated_readings, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds,
       {PERCENT} AS availability_percent
FROM t LEFT JOIN q USING (tag) WHERE n >= 2"""

CANONICAL_TAG_AVAILABILITY = (
    AVAILABILITY.replace(
        "FROM sensor_readings\n)",
        f"FROM (SELECT time, {CANON} AS tag, value, unit FROM sensor_readings) WHERE tag <> ''\n)",
    ).replace("SELECT * FROM gold", "SELECT tag AS canonical_tag, running_seconds, stopped_seconds, gap_seconds, availability_percent FROM gold")
)


def _periodic(period_us: int, label: str, origin_us: int = 0) -> str:
    o = origin_us
    return f"""
WITH {SPANS},
pieces AS (
    SELECT tag, p * {period_us} + {o} AS start_us,
           least(next_us, (p + 1) * {period_us} + {o}) - greatest(us, p * {period_us} + {o}) AS piece,
           CASE WHEN gap_us > 0 THEN 'gap' ELSE status END AS state
    FROM spans, unnest(range(CAST(floor((us - {o}) / {period_us}) AS BIGINT),
                             CAST(floor((next_us - 1 - {o}) / {period_us}) AS BIGINT) + 1)) AS t(p)
    WHERE d > 0
),
agg AS (
    SELECT tag, start_us,
           CAST(sum(CASE WHEN state = 'running' THEN piece ELSE 0 END) AS BIGINT) / 1e6 AS r,
           CAST(sum(CASE WHEN state = 'stopped' THEN piece ELSE 0 END) AS BIGINT) / 1e6 AS s,
           CAST(sum(CASE WHEN state = 'gap' THEN piece ELSE 0 END) AS BIGINT) / 1e6 AS g
    FROM pieces GROUP BY tag, start_us
)
SELECT tag, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds, {PERCENT} AS availability_percent,
       {label}
FROM agg"""


DAILY_AVAILABILITY = _periodic(86_400_000_000, "DATE '1970-01-01' + CAST(start_us // 86400000000 AS INTEGER) AS date")
HOURLY_AVAILABILITY = _periodic(3_600_000_000, "make_timestamptz(start_us) AS hour")
WEEKLY_AVAILABILITY = _periodic(
    604_800_000_000,
    "DATE '1970-01-01' + CAST(floor(start_us / 86400000000) AS INTEGER) AS week_start",
    -259_200_000_000,
)

AVAILABILITY_DROP_ALERTS = f"""
WITH daily AS ({DAILY_AVAILABILITY}),
kept AS (
    SELECT tag, date, availability_percent,
           lag(date) OVER (PARTITION BY tag ORDER BY date) AS previous_date,
           lag(availability_percent) OVER (PARTITION BY tag ORDER BY date) AS previous_percent
    FROM daily WHERE running_seconds + stopped_seconds > 0
)
SELECT tag, date, previous_date, previous_percent, availability_percent,
       previous_percent - availability_percent AS drop_points
FROM kept WHERE previous_percent - availability_percent > 10.0"""

FLEET_AVAILABILITY = f"""
WITH {SPANS},
per AS (
    SELECT tag, count(*) AS n, sum(running_us) AS ru, sum(stopped_us) AS su, sum(gap_us) AS gu
    FROM spans GROUP BY tag HAVING count(*) >= 2
),
t AS (
    SELECT count(*) AS machines,
           CAST(coalesce(sum(ru), 0) AS BIGINT) / 1e6 AS r,
           CAST(coalesce(sum(su), 0) AS BIGINT) / 1e6 AS s,
           CAST(coalesce(sum(gu), 0) AS BIGINT) / 1e6 AS g
    FROM per
)
SELECT machines, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds, {PERCENT} AS availability_percent
FROM t"""

LINE_AVAILABILITY = f"""
WITH {SPANS},
per AS (
    SELECT tag, sum(running_us) AS ru, sum(stopped_us) AS su, sum(gap_us) AS gu
    FROM spans GROUP BY tag HAVING count(*) >= 2
),
j AS (SELECT per.*, m.site, m.line FROM per JOIN machines m USING (tag)),
t AS (
    SELECT CASE grouping(site, line) WHEN 0 THEN 'line' WHEN 1 THEN 'site' ELSE 'total' END AS level,
           site, line, count(*) AS machines,
           CAST(sum(ru) AS BIGINT) / 1e6 AS r, CAST(sum(su) AS BIGINT) / 1e6 AS s, CAST(sum(gu) AS BIGINT) / 1e6 AS g
    FROM j GROUP BY ROLLUP (site, line)
)
SELECT level, site, line, machines, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds,
       {PERCENT} AS availability_percent
FROM t"""

AVAILABILITY_RANKING = f"""
WITH {SPANS},{GOLD_BODY}
SELECT CAST(row_number() OVER (ORDER BY availability_percent, tag) AS INTEGER) AS rank,
       tag, availability_percent, running_seconds, stopped_seconds
FROM gold WHERE running_seconds + stopped_seconds >= 3600
ORDER BY availability_percent, tag
LIMIT 10"""

EPISODE_SPANS = SPANS + f""",
states AS (
    SELECT tag, us, next_us, value, unit,
           CASE WHEN d / 1e6 > {GAP_SECONDS} THEN 'no_data' WHEN value > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS state,
           row_number() OVER (PARTITION BY tag ORDER BY us, value, unit) AS i
    FROM spans WHERE next_us IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN lag(state) OVER (PARTITION BY tag ORDER BY i) IS DISTINCT FROM state THEN 1 ELSE 0 END AS f
    FROM states
),
numbered AS (
    SELECT *, sum(f) OVER (PARTITION BY tag ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM flagged
),
episodes AS (
    SELECT tag, CAST(episode AS INTEGER) AS episode, any_value(state) AS state,
           make_timestamptz(min(us)) AS start_time, make_timestamptz(max(next_us)) AS end_time,
           (max(next_us) - min(us)) / 1e6 AS seconds, count(*) AS spans
    FROM numbered GROUP BY tag, episode
)"""

STATE_EPISODES = f"WITH {EPISODE_SPANS}\nSELECT * FROM episodes"

MTTR = f"""
WITH {EPISODE_SPANS},
e AS (
    SELECT *, lag(state) OVER (PARTITION BY tag ORDER BY episode) AS before,
              lead(state) OVER (PARTITION BY tag ORDER BY episode) AS after
    FROM episodes
)
SELECT tag, count(*) AS stops, avg(seconds) AS mean_stop_seconds, max(seconds) AS max_stop_seconds
FROM e WHERE state = 'stopped' AND before = 'running' AND after = 'running'
GROUP BY tag"""

OUTAGE_EPISODES = f"""
WITH {SPANS}
SELECT tag, time AS start_time, make_timestamptz(next_us) AS end_time, d / 1e6 AS seconds
FROM spans WHERE gap_us > 0"""

LONGEST_GAPS = f"""
WITH o AS ({OUTAGE_EPISODES})
SELECT CAST(row_number() OVER (ORDER BY seconds DESC, tag, start_time) AS INTEGER) AS rank, tag, start_time, end_time, seconds
FROM o ORDER BY seconds DESC, tag, start_time LIMIT 20"""

MTBF = f"""
WITH {SPANS},
t AS (
    SELECT tag, count(*) AS n, CAST(sum(running_us) AS BIGINT) / 1e6 AS r,
           count(*) FILTER (WHERE value > {RUNNING_ABOVE} AND next_value <= {RUNNING_ABOVE} AND d / 1e6 <= {GAP_SECONDS}) AS failures
    FROM spans
    GROUP BY tag
)
SELECT tag, r AS running_seconds, failures, CASE WHEN failures > 0 THEN r / failures END AS mtbf_seconds
FROM t WHERE n >= 2"""

STATUS_LABEL = f"""
WITH l AS (SELECT status, any_value(label) AS label, any_value(icon) AS icon, true AS hit
           FROM status_labels WHERE locale = 'en' GROUP BY status),
r AS (SELECT tag, time, CASE WHEN CAST(value AS DOUBLE) > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status
      FROM sensor_readings)
SELECT r.tag, r.time, r.status,
       CASE WHEN l.hit THEN l.label ELSE 'unknown' END AS label,
       CASE WHEN l.hit THEN l.icon ELSE '⚪' END AS icon
FROM r LEFT JOIN l USING (status)"""

AVAILABILITY_REPORT = f"""
WITH {SPANS},{GOLD_BODY}
SELECT tag, round_even(availability_percent, 1) AS availability_percent,
       round_even(running_seconds, 0) AS running_seconds, round_even(stopped_seconds, 0) AS stopped_seconds,
       round_even(gap_seconds, 0) AS gap_seconds,
       round_even(running_seconds / 60, 0) AS running_minutes, round_even(stopped_seconds / 60, 0) AS stopped_minutes,
       round_even(gap_seconds / 60, 0) AS gap_minutes
FROM gold"""

READING_SPANS = f"""
WITH {SPANS}
SELECT tag, time, value, status, d / 1e6 AS duration_seconds,
       running_us / 1e6 AS running_seconds, stopped_us / 1e6 AS stopped_seconds, gap_us / 1e6 AS gap_seconds
FROM spans WHERE next_us IS NOT NULL"""

PER_TAG_LATEST_READINGS = f"""
WITH {LINKED}, s AS ({SILVER_BODY}),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY time DESC, value DESC, unit DESC, interval_seconds ASC) AS INTEGER) AS rank
    FROM s
)
SELECT time, tag, value, unit, rank, status, is_gap FROM ranked WHERE rank <= 10"""

MACHINE_CURRENT_STATUS = f"""
WITH {NEWEST}, latest AS (SELECT max(epoch_us(time)) AS l FROM sensor_readings)
SELECT n.r.time AS time, tag, n.r.value AS value, n.r.unit AS unit,
       CASE WHEN n.r.value > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status,
       (latest.l - epoch_us(n.r.time)) / 1e6 AS seconds_behind
FROM newest n, latest"""

WINDOW_START_US = 1777593600000000  # 2026-05-01 00:00 UTC
WINDOW_END_US = 1780272000000000  # 2026-06-01 00:00 UTC

AVAILABILITY_WINDOW = f"""
WITH {SPANS},
pieces AS (
    SELECT tag, least(next_us, {WINDOW_END_US}) - greatest(us, {WINDOW_START_US}) AS piece,
           CASE WHEN gap_us > 0 THEN 'gap' ELSE status END AS state
    FROM spans WHERE next_us IS NOT NULL
),
agg AS (
    SELECT tag,
           CAST(sum(CASE WHEN state = 'running' THEN piece ELSE 0 END) AS BIGINT) / 1e6 AS r,
           CAST(sum(CASE WHEN state = 'stopped' THEN piece ELSE 0 END) AS BIGINT) / 1e6 AS s,
           CAST(sum(CASE WHEN state = 'gap' THEN piece ELSE 0 END) AS BIGINT) / 1e6 AS g
    FROM pieces WHERE piece > 0 GROUP BY tag
)
SELECT tag, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds, {PERCENT} AS availability_percent
FROM agg"""

TAG_PROFILE = """
SELECT tag, count(*) AS readings, min(time) AS first_time, max(time) AS last_time,
       CAST(min(value) AS DOUBLE) AS min_value, CAST(max(value) AS DOUBLE) AS max_value,
       avg(CAST(value AS DOUBLE)) AS mean_value, list_sort(list(DISTINCT unit)) AS units
FROM sensor_readings GROUP BY tag"""

GAP_THRESHOLD_SWEEP = f"""
WITH {LINKED},
sp AS (SELECT tag, next_us - us AS d, value FROM linked),
t AS (
    SELECT tag, g AS gap_threshold, count(*) AS n,
           CAST(sum(CASE WHEN d / 1e6 <= g AND value > {RUNNING_ABOVE} THEN d ELSE 0 END) AS BIGINT) / 1e6 AS r,
           CAST(sum(CASE WHEN d / 1e6 <= g AND NOT (value > {RUNNING_ABOVE}) THEN d ELSE 0 END) AS BIGINT) / 1e6 AS s,
           CAST(sum(CASE WHEN d / 1e6 > g THEN d ELSE 0 END) AS BIGINT) / 1e6 AS gs
    FROM sp, (VALUES (10.0::DOUBLE), (30.0), (60.0), (300.0), (86400.0)) v(g)
    GROUP BY tag, g
)
SELECT tag, r AS running_seconds, s AS stopped_seconds, gs AS gap_seconds, {PERCENT} AS availability_percent, gap_threshold
FROM t WHERE n >= 2"""

EMPTY_GOLD = f"{AVAILABILITY}\nWHERE false"

LAYER_COUNTS = f"""
WITH {SPANS},{GOLD_BODY}
SELECT 'bronze' AS layer, (SELECT count(*) FROM sensor_readings) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM sensor_readings)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)"""

LAYER_RECONCILIATION = f"""
WITH {READINGS}
SELECT date, count(*) AS bronze_rows, count(*) AS silver_rows, true AS matches
FROM readings GROUP BY date"""

SOURCE_SNAPSHOT_SCAN = """
SELECT time, tag, CAST(value AS DOUBLE) AS value, unit
FROM sensor_readings WHERE time < TIMESTAMPTZ '2026-06-15 00:00:00+00'"""

PARTITION_REWRITE = f"""
WITH {READINGS},
busiest AS (SELECT date FROM readings GROUP BY date ORDER BY count(*) DESC, date LIMIT 1)
SELECT time, tag, CASE WHEN date = (SELECT date FROM busiest) THEN value + 1.0 ELSE value END AS value, unit, date
FROM readings"""

# Merged bronze: each distinct row as often as the larger of its counts in
# the snapshot and in the increment.
MERGED = """
merged_counts AS (
    SELECT time, tag, value, unit, max(c) AS copies
    FROM (
        SELECT time, tag, value, unit, count(*) AS c FROM sensor_readings GROUP BY ALL
        UNION ALL
        SELECT time, tag, value, unit, count(*) AS c FROM readings_increment GROUP BY ALL
    ) GROUP BY ALL
),
merged AS (
    SELECT time, tag, value, unit FROM merged_counts, unnest(range(copies))
)"""

INCREMENTAL_INGEST = f"""
WITH {MERGED}
SELECT time, tag, CAST(value AS DOUBLE) AS value, unit,
       DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000) AS INTEGER) AS date
FROM merged"""

LATE_SILVER_REFRESH = f"WITH {MERGED},\n" + SILVER.replace("WITH ", "", 1).replace("FROM sensor_readings", "FROM merged")
AVAILABILITY_AFTER_INCREMENT = f"WITH {MERGED},\n" + AVAILABILITY.replace("WITH ", "", 1).replace(
    "FROM sensor_readings", "FROM merged"
)

STREAMING_CURRENT_STATUS = f"""
WITH {NEWEST}
SELECT n.r.time AS time, tag, n.r.value AS value, n.r.unit AS unit,
       CASE WHEN n.r.value > {RUNNING_ABOVE} THEN 'running' ELSE 'stopped' END AS status
FROM newest n"""

AVAILABILITY_TREND = f"""
SELECT tag, count(*) AS observed_days, min(date) AS first_date, max(date) AS last_date,
       regr_slope(availability_percent, date_diff('day', DATE '2026-01-01', date)) AS points_per_day
FROM ({DAILY_AVAILABILITY}) WHERE running_seconds + stopped_seconds > 0
GROUP BY tag HAVING count(*) >= 2
"""

LINE_MTBF = f"""
WITH j AS (SELECT site, line, running_seconds, failures FROM ({MTBF}) JOIN machines USING (tag)),
r AS (
  SELECT 'line' AS level, site, line, count(*) AS machines, sum(running_seconds) AS running_seconds, sum(failures) AS failures FROM j GROUP BY site, line
  UNION ALL SELECT 'site', site, NULL, count(*), sum(running_seconds), sum(failures) FROM j GROUP BY site
  UNION ALL SELECT 'total', NULL, NULL, count(*), coalesce(sum(running_seconds), 0), coalesce(sum(failures), 0) FROM j)
SELECT level, site, line, machines, running_seconds, failures::BIGINT AS failures,
       CASE WHEN failures > 0 THEN running_seconds / failures END AS mtbf_seconds
FROM r
"""

GAP_THRESHOLD_SUGGESTION = """
WITH t AS (SELECT DISTINCT tag, epoch_us(time) AS us FROM sensor_readings),
i AS (SELECT tag, us - lag(us) OVER (PARTITION BY tag ORDER BY us) AS length FROM t),
p AS (SELECT tag, count(*) AS intervals, quantile_disc(length, 0.9) AS p90, sum(length) AS total FROM i WHERE length IS NOT NULL GROUP BY tag)
SELECT tag, any_value(intervals) AS intervals, any_value(p90) / 1e6 AS p90_seconds, 2 * any_value(p90) / 1e6 AS suggested_gap_seconds,
       sum(CASE WHEN length > 2 * p90 THEN length ELSE 0 END) / any_value(total) * 100 AS blind_percent
FROM i JOIN p USING (tag) GROUP BY tag
"""

LATE_READINGS_REPORT = """
WITH mark AS (SELECT max(time) AS mark FROM sensor_readings),
a AS (SELECT time, tag, value, unit, count(*) AS m FROM readings_increment, mark WHERE time <= mark GROUP BY ALL),
b AS (SELECT time, tag, value, unit, count(*) AS n FROM sensor_readings GROUP BY ALL),
late AS (SELECT time, tag, m - coalesce(n, 0) AS k FROM a LEFT JOIN b USING (time, tag, value, unit) WHERE m > coalesce(n, 0))
SELECT tag, sum(k)::BIGINT AS late_readings, min(time) AS first_time, max(time) AS last_time,
       (epoch_us(any_value(mark)) - epoch_us(min(time))) / 1e6 AS overlap_seconds
FROM late, mark GROUP BY tag
"""

UNIT_NORMALIZED_READINGS = """
SELECT time, tag, value::DOUBLE AS value, unit,
       CASE WHEN trim(unit) IN ('C', 'c', '°C', '°c') OR lower(trim(unit)) = 'degc' THEN 'C'
            WHEN lower(trim(unit)) IN ('bar', 'rpm', 'mm/s') THEN lower(trim(unit))
            WHEN lower(trim(unit)) = 'a' THEN 'A' ELSE unit END AS canonical_unit
FROM sensor_readings
"""

EQUIPMENT_EFFECTIVENESS = f"""
WITH {SPANS},
shifts AS (
    SELECT *, epoch_us(period_start) AS lo, epoch_us(period_end) AS hi FROM production_counts
),
cut AS (
    SELECT c.tag, c.lo, c.hi, running_us > 0 AS is_running, stopped_us > 0 AS is_stopped,
           least(next_us, hi) - greatest(us, lo) AS d
    FROM shifts c JOIN spans s ON s.tag = c.tag AND s.us < c.hi AND s.next_us > c.lo
),
times AS (
    SELECT tag, lo, hi,
           CAST(sum(CASE WHEN is_running THEN d ELSE 0 END) AS BIGINT) / 1e6 AS r,
           CAST(sum(CASE WHEN is_stopped THEN d ELSE 0 END) AS BIGINT) / 1e6 AS s,
           CAST(sum(CASE WHEN NOT is_running AND NOT is_stopped THEN d ELSE 0 END) AS BIGINT) / 1e6 AS g
    FROM cut GROUP BY tag, lo, hi
),
figures AS (
    SELECT c.tag, period_start, period_end, coalesce(r, 0) AS r, coalesce(s, 0) AS s, coalesce(g, 0) AS g,
           coalesce(produced_pieces * ideal_cycle_seconds / nullif(r, 0) * 100, 0) AS performance,
           CASE WHEN rejected_pieces IS NOT NULL
                THEN coalesce((produced_pieces - rejected_pieces) / nullif(produced_pieces, 0) * 100, 0) END AS quality
    FROM shifts c LEFT JOIN times t ON t.tag = c.tag AND t.lo = c.lo AND t.hi = c.hi
)
SELECT tag, period_start, period_end, r AS running_seconds, s AS stopped_seconds, g AS gap_seconds,
       {PERCENT} AS availability_percent, performance AS performance_percent, quality AS quality_percent,
       {PERCENT} * performance * quality / 10000 AS oee_percent
FROM figures"""

LINE_STANDSTILLS = f"""
WITH {LINKED},
states AS (
    SELECT site, line, us, next_us, value > coalesce(running_above_value, {RUNNING_ABOVE}) AS running
    FROM linked JOIN machines USING (tag)
    WHERE next_us > us AND (next_us - us) / 1e6 <= coalesce(gap_seconds, {GAP_SECONDS})
),
steps AS (
    SELECT site, line, us, running::INT AS r, (NOT running)::INT AS s FROM states
    UNION ALL SELECT site, line, next_us, -running::INT, -(NOT running)::INT FROM states
),
moments AS (SELECT site, line, us, sum(r) AS r, sum(s) AS s FROM steps GROUP BY ALL),
counts AS (
    SELECT site, line, us, sum(r) OVER w = 0 AND sum(s) OVER w > 0 AS still
    FROM moments WINDOW w AS (PARTITION BY site, line ORDER BY us)
),
turns AS (
    SELECT * FROM counts
    QUALIFY still != coalesce(lag(still) OVER (PARTITION BY site, line ORDER BY us), false)
),
ends AS (SELECT *, lead(us) OVER (PARTITION BY site, line ORDER BY us) AS end_us FROM turns)
SELECT site, line, make_timestamptz(us) AS start_time, make_timestamptz(end_us) AS end_time, (end_us - us) / 1e6 AS seconds
FROM ends WHERE still"""

DATE_OF = "DATE '1970-01-01' + CAST(floor(epoch_us({}) / 86400000000) AS INTEGER)"

INCREMENTAL_RUN = f"""
WITH old AS (SELECT *, count(*) AS n FROM ({SILVER}) GROUP BY ALL),
fresh AS (SELECT *, count(*) AS n FROM ({LATE_SILVER_REFRESH}) GROUP BY ALL),
changes AS (
    SELECT coalesce(f.date, o.date) AS date, greatest(coalesce(f.n, 0) - coalesce(o.n, 0), 0) AS more
    FROM fresh f FULL JOIN old o
      ON f.time = o.time AND f.tag = o.tag AND f.value = o.value AND f.unit = o.unit
     AND f.interval_seconds IS NOT DISTINCT FROM o.interval_seconds
    WHERE coalesce(f.n, 0) != coalesce(o.n, 0)
),
bronze AS (
    SELECT {DATE_OF.format("time")} AS date, sum(k) AS k
    FROM (SELECT time, 1 AS k FROM ({LATE_SILVER_REFRESH}) UNION ALL SELECT time, -1 FROM sensor_readings) GROUP BY ALL
)
SELECT c.date, CAST(any_value(b.k) AS BIGINT) AS added_readings, CAST(sum(c.more) AS BIGINT) AS changed_silver_rows,
       (SELECT CAST(sum(n) AS BIGINT) FROM fresh f WHERE f.date = c.date) AS silver_rows
FROM changes c JOIN bronze b ON b.date = c.date GROUP BY c.date"""

SILENCE_ALARMS = f"""
WITH newest AS (
    SELECT tag, max(time) AS last_time
    FROM (SELECT tag, time FROM sensor_readings UNION ALL SELECT tag, time FROM readings_increment) GROUP BY tag
),
silent AS (SELECT *, (max(epoch_us(last_time)) OVER () - epoch_us(last_time)) / 1e6 AS silent_seconds FROM newest)
SELECT tag, last_time, last_time + INTERVAL 30 SECOND AS alarm_time, silent_seconds
FROM silent WHERE silent_seconds > {GAP_SECONDS}"""

DAILY_LATE_READINGS = f"""
WITH delays AS (
    SELECT tag, {DATE_OF.format("time")} AS date, epoch_us(stored_at) - epoch_us(time) AS delay FROM reading_arrivals
),
days AS (
    SELECT tag, date, count(*) AS readings, count(*) FILTER (delay / 1e6 > {GAP_SECONDS}) AS late_readings,
           CAST(sum(delay) AS BIGINT) / 1e6 / count(*) AS mean_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
    FROM delays GROUP BY ALL
)
SELECT *, lag(mean_delay_seconds) OVER (PARTITION BY tag ORDER BY date) AS previous_mean_seconds FROM days"""

RUNNING_SURVIVAL = f"""
WITH {READINGS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY us, value, unit) AS k FROM readings),
steps AS (SELECT *, lag(value) OVER w AS prev_value, lag(us) OVER w AS prev_us FROM numbered WINDOW w AS (PARTITION BY tag ORDER BY k)),
grouped AS (
    SELECT *, sum(CASE WHEN prev_value > {RUNNING_ABOVE} AND us - prev_us <= {GAP_SECONDS} * 1e6 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY tag ORDER BY k) AS run
    FROM steps
),
runs AS (
    SELECT tag, max(us) - min(us) AS length, arg_max(value, k) <= {RUNNING_ABOVE} AS failed
    FROM grouped GROUP BY tag, run HAVING count(*) >= 2
),
ends AS (
    SELECT tag, length, count(*) FILTER (failed) AS failures,
           CAST(sum(count(*)) OVER (PARTITION BY tag ORDER BY length DESC) AS BIGINT) AS at_risk
    FROM runs GROUP BY tag, length
)
SELECT tag, length / 1e6 AS run_seconds, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY tag ORDER BY length) AS survival
FROM ends WHERE failures > 0"""

STOP_FOLLOWERS = f"""
WITH {LINKED},
spans AS (
    SELECT l.tag, m.site, m.line, us, next_us,
           value > coalesce(m.running_above_value, {RUNNING_ABOVE})
               AND next_value <= coalesce(m.running_above_value, {RUNNING_ABOVE}) AS stops
    FROM linked l JOIN machines m USING (tag)
    WHERE (next_us - us) / 1e6 <= coalesce(m.gap_seconds, {GAP_SECONDS})
),
stops AS (SELECT DISTINCT tag, site, line, next_us AS at FROM spans WHERE stops),
reach AS (
    SELECT s.tag, s.site, s.line, s.us, s.next_us, t.at AS next_stop
    FROM spans s ASOF LEFT JOIN stops t ON s.tag = t.tag AND s.next_us <= t.at
),
chances AS (
    SELECT tag, sum(greatest(0, next_us - greatest(us, coalesce(next_stop - 900000000, next_us)))) / sum(next_us - us) AS chance
    FROM reach GROUP BY tag
),
pairs AS (
    SELECT l.site, l.line, l.tag AS leader_tag, f.tag AS follower_tag, count(*) AS leader_stops,
           count(*) FILTER (f.next_stop - l.at <= 900000000) AS followed_stops
    FROM stops l JOIN reach f ON l.site = f.site AND l.line = f.line AND l.tag != f.tag AND l.at >= f.us AND l.at < f.next_us
    GROUP BY ALL
)
SELECT p.*, c.chance, CASE WHEN c.chance > 0 THEN followed_stops / leader_stops / c.chance END AS lift
FROM pairs p JOIN chances c ON c.tag = p.follower_tag"""

CHART_SERIES = f"""
WITH {READINGS},
ends AS (SELECT tag, min(us) AS a, max(us) AS b FROM readings GROUP BY tag),
placed AS (
    SELECT r.*, CASE WHEN a = b THEN 0 ELSE least(999, (1000 * (us - a)) // (b - a)) END AS part
    FROM readings r JOIN ends USING (tag)
)
SELECT tag, CAST(part AS INTEGER) AS chart_column,
       first(time ORDER BY us, value, unit) AS first_time, first(value ORDER BY us, value, unit) AS first_value,
       last(time ORDER BY us, value, unit) AS last_time, last(value ORDER BY us, value, unit) AS last_value,
       first(time ORDER BY value, us) AS min_time, min(value) AS min_value,
       first(time ORDER BY value DESC, us) AS max_time, max(value) AS max_value
FROM placed GROUP BY tag, part"""

BRONZE_KEPT = f"""
WITH bronze AS ({BRONZE})
SELECT * FROM bronze WHERE date >= (SELECT max(date) FROM bronze) - 60"""

QUERIES: dict[str, str] = {
    "equipment_effectiveness": EQUIPMENT_EFFECTIVENESS,
    "line_standstills": LINE_STANDSTILLS,
    "availability_trend": AVAILABILITY_TREND,
    "line_mtbf": LINE_MTBF,
    "gap_threshold_suggestion": GAP_THRESHOLD_SUGGESTION,
    "late_readings_report": LATE_READINGS_REPORT,
    "unit_normalized_readings": UNIT_NORMALIZED_READINGS,
    "full_refresh_run": AVAILABILITY,
    "bronze_load": BRONZE,
    "silver_build": SILVER,
    "availability": AVAILABILITY,
    "time_series": TIME_SERIES,
    "latest_readings": LATEST_READINGS,
    "current_status": CURRENT_STATUS,
    "minute_average": MINUTE_AVERAGE,
    "status_overview": STATUS_OVERVIEW,
    "duplicate_readings": DUPLICATE_READINGS,
    "tied_timestamps": TIED_TIMESTAMPS,
    "distinct_readings": DISTINCT_READINGS,
    "reading_quarantine": READING_QUARANTINE,
    "unit_changes": UNIT_CHANGES,
    "tag_variants": TAG_VARIANTS,
    "orphan_tags": ORPHAN_TAGS,
    "silent_machines": SILENT_MACHINES,
    "unit_mismatch": UNIT_MISMATCH,
    "machine_threshold_silver": MACHINE_THRESHOLD_SILVER,
    "gold_layer_write": AVAILABILITY,
    "canonical_tag_availability": CANONICAL_TAG_AVAILABILITY,
    "daily_availability": DAILY_AVAILABILITY,
    "hourly_availability": HOURLY_AVAILABILITY,
    "weekly_availability": WEEKLY_AVAILABILITY,
    "availability_drop_alerts": AVAILABILITY_DROP_ALERTS,
    "fleet_availability": FLEET_AVAILABILITY,
    "line_availability": LINE_AVAILABILITY,
    "availability_ranking": AVAILABILITY_RANKING,
    "state_episodes": STATE_EPISODES,
    "outage_episodes": OUTAGE_EPISODES,
    "longest_gaps": LONGEST_GAPS,
    "mtbf": MTBF,
    "mttr": MTTR,
    "status_label": STATUS_LABEL,
    "availability_report": AVAILABILITY_REPORT,
    "reading_spans": READING_SPANS,
    "threshold_availability": THRESHOLD_AVAILABILITY,
    "per_tag_minute_average": PER_TAG_MINUTE_AVERAGE,
    "per_tag_latest_readings": PER_TAG_LATEST_READINGS,
    "machine_current_status": MACHINE_CURRENT_STATUS,
    "availability_window": AVAILABILITY_WINDOW,
    "tag_profile": TAG_PROFILE,
    "gap_threshold_sweep": GAP_THRESHOLD_SWEEP,
    "resume_from_bronze": AVAILABILITY,
    "partition_rewrite": PARTITION_REWRITE,
    "empty_source_run": EMPTY_GOLD,
    "incremental_ingest": INCREMENTAL_INGEST,
    "late_silver_refresh": LATE_SILVER_REFRESH,
    "availability_after_increment": AVAILABILITY_AFTER_INCREMENT,
    "cleaned_refresh_run": CLEANED_REFRESH_RUN,
    "layer_counts": LAYER_COUNTS,
    "layer_reconciliation": LAYER_RECONCILIATION,
    "source_snapshot_scan": SOURCE_SNAPSHOT_SCAN,
    "streaming_minute_average": MINUTE_AVERAGE,
    "streaming_current_status": STREAMING_CURRENT_STATUS,
    "streaming_gap_alerts": OUTAGE_EPISODES,
    "streaming_availability": AVAILABILITY,
    "streaming_increment_merge": INCREMENTAL_INGEST,
    "incremental_run": INCREMENTAL_RUN,
    "streaming_silence_alarms": SILENCE_ALARMS,
    "daily_late_readings": DAILY_LATE_READINGS,
    "running_survival": RUNNING_SURVIVAL,
    "stop_followers": STOP_FOLLOWERS,
    "chart_series": CHART_SERIES,
}
