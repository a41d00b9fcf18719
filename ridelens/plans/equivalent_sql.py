"""Plain SQL statements equivalent to the queries, for cross-engine checks.

Each constant is one standalone statement over tables named ``drivers``,
``rides`` and ``ride_events`` in DuckDB's dialect.  They restate the
definitions directly (distinct rows, strict parsing, null rules) without the
Spark plan's shortcuts, so agreement checks both.
"""

from __future__ import annotations

from ridelens.sources.tables import STAGES

_TIME_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_DATE_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$'"
_LAPSES = (("requested_arrived", "requested_at", "arrived_at"),
           ("accepted_arrived", "accepted_at", "arrived_at"),
           ("requested_dropped_off", "requested_at", "dropped_off_at"))


def _tod(c: str) -> str:
    return f"(hour({c}) * 3600 + minute({c}) * 60 + second({c}))"


def _stage_aggs() -> str:
    parts = []
    for s in STAGES:
        parts += [f"max(CASE WHEN event = '{s}' THEN t END) AS {s}",
                  f"bool_or(event = '{s}') AS has_{s}",
                  f"bool_or(event = '{s}' AND t IS NULL) AS bad_{s}"]
    return ",\n    ".join(parts)


def _driver_aggs() -> str:
    parts = []
    for s in STAGES:
        parts += [f"count(*) FILTER (WHERE has_{s}) AS {s}_count",
                  f"count(*) FILTER (WHERE bad_{s}) AS {s}_bad",
                  f"sum({_tod(s)}) AS {s}_tod"]
    for name, a, b in _LAPSES:
        both = f"has_{a} AND has_{b}"
        parts += [f"count(*) FILTER (WHERE {both}) AS {name}_count",
                  f"count(*) FILTER (WHERE {both} AND (bad_{a} OR bad_{b})) AS {name}_bad",
                  f"sum(CASE WHEN {both} THEN date_diff('second', {a}, {b}) END) AS {name}_sum"]
    return ",\n    ".join(parts)


# Shared definitions: distinct tables, parsed times, fares, one row per ride, one row per driver.
PRELUDE = f"""
WITH d AS (
  SELECT DISTINCT driver_id, driver_onboard_date,
    CASE WHEN regexp_matches(driver_onboard_date, {_DATE_RE})
          AND (length(driver_onboard_date) = 10
               OR (try_cast(substr(driver_onboard_date, 12, 2) AS INTEGER) <= 23
                   AND try_cast(driver_onboard_date AS TIMESTAMP) IS NOT NULL))
         THEN try_cast(substr(driver_onboard_date, 1, 10) AS DATE) END AS onboard_date
  FROM drivers),
r AS (SELECT DISTINCT driver_id, ride_id, ride_distance, ride_duration, ride_prime_time FROM rides),
pr AS (
  SELECT *, (2.0::DOUBLE + 1.15::DOUBLE * (ride_distance / 1609.34::DOUBLE)
             + 0.22::DOUBLE * (ride_duration / 60.0::DOUBLE)) * (1.0::DOUBLE + ride_prime_time / 100.0::DOUBLE)
            + 1.75::DOUBLE AS price_per_trip
  FROM r),
cr AS (
  SELECT *, CASE WHEN price_per_trip < 5 THEN 5.0::DOUBLE WHEN price_per_trip > 400 THEN 400.0::DOUBLE
                 ELSE price_per_trip END AS fare
  FROM pr),
ev AS (
  SELECT DISTINCT ride_id, event, "timestamp",
    CASE WHEN regexp_matches("timestamp", {_TIME_RE}) AND try_cast(substr("timestamp", 12, 2) AS INTEGER) <= 23
         THEN try_cast("timestamp" AS TIMESTAMP) END AS t
  FROM ride_events),
pe AS (
  SELECT ride_id, count(*) AS n_events, count(*) FILTER (WHERE t IS NULL) AS n_bad, max(t) AS last_t,
    {_stage_aggs()}
  FROM ev GROUP BY ride_id),
g AS (
  SELECT cr.*, coalesce(pe.n_events, 0) AS n_ev, coalesce(pe.n_bad, 0) AS n_bad_ev, pe.last_t,
    {", ".join(f"pe.{s}, pe.has_{s}, pe.bad_{s}" for s in STAGES)}
  FROM cr LEFT JOIN pe USING (ride_id)),
s AS (
  SELECT driver_id, count(*) AS num_rides, count(*) FILTER (WHERE fare IS NULL) AS n_null_fare,
    sum(fare) AS revenue_sum, sum(fare * greatest(n_ev, 1)) AS weighted_revenue, sum(greatest(n_ev, 1)) AS weighted_rows,
    count(*) FILTER (WHERE n_ev = 0) AS rides_without_events, sum(n_bad_ev) AS bad_events, sum(n_ev) AS n_events,
    max(last_t) AS last_t,
    count(*) FILTER (WHERE ride_distance IS NULL) AS null_distance, sum(ride_distance / 1609.34::DOUBLE) AS miles,
    sum(ride_distance) AS metres,
    count(*) FILTER (WHERE ride_duration IS NULL) AS null_duration, sum(ride_duration / 60.0::DOUBLE) AS minutes,
    sum(ride_duration) AS seconds,
    count(*) FILTER (WHERE ride_distance IS NULL OR ride_duration IS NULL OR ride_duration = 0) AS null_speed,
    sum(CASE WHEN ride_duration <> 0 THEN (ride_distance / 1609.34::DOUBLE) / (ride_duration / 3600.0::DOUBLE) END) AS speed,
    count(*) FILTER (WHERE ride_prime_time IS NOT NULL AND ride_prime_time <> 0) AS prime_time_counts,
    sum(month(accepted_at)) AS acc_month, sum(hour(accepted_at)) AS acc_hour,
    count(*) FILTER (WHERE dayofweek(accepted_at) IN (0, 6)) AS weekend_rides,
    count(*) FILTER (WHERE dayofweek(accepted_at) BETWEEN 1 AND 5) AS weekday_rides,
    {_driver_aggs()}
  FROM g GROUP BY driver_id),
k AS (SELECT DISTINCT driver_id, onboard_date FROM d),
m AS (
  SELECT s.*, k.onboard_date,
    CASE WHEN num_rides > 0 AND rides_without_events = 0 AND bad_events = 0 THEN CAST(last_t AS DATE) END AS last_ride_date
  FROM s JOIN k USING (driver_id)),
lv AS (
  SELECT *, date_diff('day', onboard_date, last_ride_date) AS tenure_days FROM m WHERE n_null_fare = 0)
"""


def _q(body: str) -> str:
    return PRELUDE + body


RIDE_UNITS_SQL = """
SELECT DISTINCT ride_id, driver_id, ride_distance / 1609.34::DOUBLE AS miles, ride_duration / 60.0::DOUBLE AS minutes,
       ride_prime_time / 100.0::DOUBLE AS surge
FROM rides
"""

RIDE_FARE_SQL = _q("SELECT ride_id, driver_id, price_per_trip FROM pr")

FARE_CLAMP_SQL = _q("""
SELECT ride_id, price_per_trip, fare AS price_per_trip_adj,
       CASE WHEN price_per_trip < 5 THEN 'floor' WHEN price_per_trip > 400 THEN 'cap'
            WHEN price_per_trip IS NOT NULL THEN 'none' END AS clamped
FROM cr""")

DRIVER_LIFETIME_VALUE_SQL = _q("SELECT driver_id, num_rides, revenue_sum AS driver_revenue FROM lv")

DRIVER_REVENUE_AS_REFERENCE_SQL = _q(
    "SELECT driver_id, weighted_rows::BIGINT AS weighted_rows, weighted_revenue AS driver_revenue FROM lv")

RIDE_COUNT_SQL = _q("""
SELECT s.driver_id, s.num_rides, (k.driver_id IS NOT NULL) AS known
FROM s LEFT JOIN (SELECT DISTINCT driver_id FROM d) k USING (driver_id)""")

DRIVER_TENURE_SQL = _q("""
SELECT k.driver_id, k.onboard_date, m.last_ride_date, date_diff('day', k.onboard_date, m.last_ride_date)::INTEGER AS tenure_days
FROM k LEFT JOIN m USING (driver_id)""")

EVENT_TIME_PROFILE_SQL = _q("SELECT driver_id, " + ", ".join(
    f"CASE WHEN {s}_count > 0 AND {s}_bad = 0 THEN {s}_tod / {s}_count END AS {s}_mean, "
    f"CASE WHEN {s}_count > 0 AND {s}_bad = 0 THEN {s}_tod::DOUBLE END AS {s}_total" for s in STAGES)
    + " FROM m WHERE n_events > 0")

STAGE_LAPSES_SQL = _q("SELECT driver_id, " + ", ".join(
    f"CASE WHEN {n}_count > 0 AND {n}_bad = 0 THEN {n}_sum / {n}_count END AS {n}" for n, _, _ in _LAPSES)
    + " FROM m WHERE n_events > 0")

MEAN_ACTIVE_MONTH_SQL = _q("""
SELECT driver_id, month_mean, floor(month_mean)::INTEGER AS top_month FROM (
  SELECT driver_id, CASE WHEN accepted_at_bad = 0 THEN acc_month / accepted_at_count END AS month_mean
  FROM m WHERE accepted_at_count > 0)""")

DRIVER_DAY_PART_SQL = _q("""
SELECT driver_id, mean_hour, day_part,
       CASE day_part WHEN 'morning' THEN 1 WHEN 'afternoon' THEN 2 WHEN 'evening' THEN 3 WHEN 'night' THEN 4 END AS day_part_code
FROM (SELECT driver_id, mean_hour,
        CASE WHEN mean_hour < 6 THEN 'night' WHEN mean_hour < 12 THEN 'morning' WHEN mean_hour < 18 THEN 'afternoon'
             WHEN mean_hour IS NOT NULL THEN 'evening' END AS day_part
      FROM (SELECT driver_id, CASE WHEN accepted_at_bad = 0 THEN acc_hour / accepted_at_count END AS mean_hour
            FROM m WHERE accepted_at_count > 0))""")

WEEKEND_RATIO_SQL = _q("""
SELECT driver_id, weekend_rides, weekday_rides,
       CASE WHEN weekday_rides > 0 THEN weekend_rides / weekday_rides END AS weekend_ratio
FROM m WHERE accepted_at_count > 0""")

RIDES_BY_DAY_PART_SQL = _q("""
SELECT CASE WHEN hour(accepted_at) < 6 THEN 'night' WHEN hour(accepted_at) < 12 THEN 'morning'
            WHEN hour(accepted_at) < 18 THEN 'afternoon' WHEN accepted_at IS NOT NULL THEN 'evening' END AS day_part,
       count(*) AS n_rides
FROM g WHERE has_accepted_at AND driver_id IN (SELECT driver_id FROM lv)
GROUP BY 1""")

ONBOARDING_PARTS_SQL = _q("""
SELECT driver_id, onboard_date, month(onboard_date)::INTEGER AS onboard_month, day(onboard_date)::INTEGER AS onboard_day
FROM k""")

RIDE_STATS_SQL = _q("""
SELECT driver_id,
       CASE WHEN null_distance = 0 THEN miles END AS total_miles,
       CASE WHEN null_distance = 0 THEN miles / num_rides END AS mean_miles,
       CASE WHEN null_duration = 0 THEN minutes END AS total_minutes,
       CASE WHEN null_duration = 0 THEN minutes / num_rides END AS mean_minutes
FROM m""")

MEAN_SPEED_SQL = _q("SELECT driver_id, CASE WHEN null_speed = 0 THEN speed / num_rides END AS mean_mph FROM m")

SURGE_RIDE_COUNT_SQL = _q("SELECT driver_id, prime_time_counts FROM m")

SURGE_SHARE_SQL = _q(
    "SELECT driver_id, num_rides, prime_time_counts, prime_time_counts / num_rides AS num_prime_num_rides FROM m")

_WEEKS = """,
w AS (
  SELECT driver_id, year(accepted_at) AS y, (dayofyear(accepted_at) - 1) // 7 + 1 AS wk, count(*) AS n, sum(fare) AS rev
  FROM g WHERE accepted_at IS NOT NULL GROUP BY ALL),
wn AS (
  SELECT driver_id, (dayofyear(accepted_at) - 1) // 7 + 1 AS wk, count(*) AS n, sum(fare) AS rev
  FROM g WHERE accepted_at IS NOT NULL GROUP BY ALL)
"""

WEEKLY_REVENUE_SQL = _q(_WEEKS + """
SELECT lv.driver_id, count(w.wk) AS active_weeks, avg(w.rev) AS weekly_driver_revenue
FROM lv LEFT JOIN w USING (driver_id) GROUP BY lv.driver_id""")

WEEKLY_REVENUE_AS_REFERENCE_SQL = _q(_WEEKS + """
SELECT lv.driver_id, count(wn.wk) AS active_weeks, sum(wn.n * wn.rev) / sum(wn.n) AS weekly_driver_revenue
FROM lv LEFT JOIN wn USING (driver_id) GROUP BY lv.driver_id""")

RIDES_PER_WEEK_SQL = _q("""
SELECT driver_id, tenure_days / 7.0::DOUBLE AS tenure_weeks,
       CASE WHEN tenure_days <> 0 THEN num_rides / (tenure_days / 7.0::DOUBLE) END AS mean_rides_per_week
FROM lv""")

TRIP_TOTALS_SQL = _q("""
SELECT driver_id,
       CASE WHEN null_duration = 0 THEN seconds END AS total_duration_seconds,
       CASE WHEN null_distance = 0 THEN metres END AS total_distance_metres,
       CASE WHEN null_duration = 0 THEN seconds / num_rides END AS mean_duration,
       CASE WHEN null_distance = 0 THEN metres / num_rides END AS mean_distance
FROM m""")

RIDE_COUNT_BANDS_SQL = _q("""
SELECT driver_id,
       CASE WHEN num_rides < 200 THEN '0 - 200' WHEN num_rides < 400 THEN '200 - 400' WHEN num_rides < 600 THEN '400 - 600'
            WHEN num_rides < 800 THEN '600 - 800' ELSE '800+' END AS ride_band,
       num_rides, tenure_days::INTEGER AS tenure_days, revenue_sum AS driver_revenue
FROM lv""")

TENURE_BANDS_SQL = _q("""
SELECT driver_id,
       CASE WHEN tenure_days < 20 THEN '0 - 20' WHEN tenure_days < 40 THEN '20 - 40' WHEN tenure_days < 60 THEN '40 - 60'
            WHEN tenure_days < 80 THEN '60 - 80' WHEN tenure_days IS NOT NULL THEN '80+' END AS tenure_band,
       tenure_days::INTEGER AS tenure_days, num_rides, revenue_sum AS driver_revenue
FROM lv""")

ONBOARDING_COHORTS_SQL = _q("""
SELECT k.onboard_date, count(*) AS n_drivers, count(lv.driver_id) AS n_active,
       avg(date_diff('day', k.onboard_date, m.last_ride_date)) AS mean_tenure_days, avg(lv.revenue_sum) AS mean_revenue
FROM k LEFT JOIN m USING (driver_id) LEFT JOIN lv USING (driver_id)
WHERE k.onboard_date IS NOT NULL GROUP BY k.onboard_date""")

REVENUE_SUMMARY_SQL = _q("""
SELECT count(*) AS n, min(revenue_sum) AS min, quantile_cont(revenue_sum, 0.25) AS q1,
       quantile_cont(revenue_sum, 0.5) AS median, avg(revenue_sum) AS mean, quantile_cont(revenue_sum, 0.75) AS q3,
       max(revenue_sum) AS max
FROM lv""")

REVENUE_SUMMARY_AS_REFERENCE_SQL = _q("""
SELECT count(*) AS n, min(r) AS min, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median, avg(r) AS mean,
       quantile_cont(r, 0.75) AS q3, max(r) AS max
FROM (SELECT weighted_revenue AS r, unnest(range(weighted_rows::BIGINT)) FROM lv)""")

FARE_SUMMARY_SQL = _q("""
SELECT count(*) AS n, count(*) FILTER (WHERE fare IS NULL) AS missing, min(fare) AS min, quantile_cont(fare, 0.25) AS q1,
       quantile_cont(fare, 0.5) AS median, avg(fare) AS mean, quantile_cont(fare, 0.75) AS q3, max(fare) AS max
FROM cr WHERE driver_id IN (SELECT driver_id FROM d)""")

REVENUE_CONCENTRATION_SQL = _q("""
SELECT driver_id, num_rides, revenue_sum AS driver_revenue,
       (2 * rank() OVER (ORDER BY num_rides DESC) + count(*) OVER (PARTITION BY num_rides) - 1) / 2.0 AS rank,
       row_number() OVER (ORDER BY num_rides DESC, driver_id) AS position,
       sum(revenue_sum) OVER (ORDER BY num_rides DESC, driver_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(revenue_sum) OVER () AS cdf
FROM lv""")

ORPHAN_RECORDS_SQL = _q("""
SELECT 'ride' AS kind, ride_id, driver_id AS parent_id, 1::BIGINT AS n_rows
FROM r WHERE driver_id NOT IN (SELECT driver_id FROM d)
UNION ALL
SELECT 'event', ride_id, NULL, count(*) FROM ev WHERE ride_id NOT IN (SELECT ride_id FROM r) GROUP BY ride_id""")


def _profile(table: str, columns: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
        f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM {table}"
        for c, t in columns.items())


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("drivers", {"driver_id": "string", "driver_onboard_date": "string"}),
    _profile("rides", {"driver_id": "string", "ride_id": "string", "ride_distance": "double",
                       "ride_duration": "double", "ride_prime_time": "double"}),
    _profile("ride_events", {"ride_id": "string", "event": "string", '"timestamp"': "string"}),
]).replace("'\"timestamp\"'", "'timestamp'")

RIDE_STAGE_TIMELINE_SQL = _q("SELECT ride_id, " + ", ".join(STAGES) + ", " + ", ".join(
    f"date_diff('second', {a}, {b}) AS {n}" for n, a, b in _LAPSES)
    + ", (" + " + ".join(f"({s} IS NOT NULL)::INTEGER" for s in STAGES) + ") AS n_stages FROM pe")


_DAY_PART = """CASE WHEN mh < 6 THEN 'night' WHEN mh < 12 THEN 'morning' WHEN mh < 18 THEN 'afternoon'
            WHEN mh IS NOT NULL THEN 'evening' END"""

# The wide feature table of the revenue drivers.
_FEATURES = _WEEKS + f""",
f AS (
  SELECT driver_id, revenue_sum AS driver_revenue, num_rides, tenure_days::INTEGER AS tenure_days,
    {", ".join(f"CASE WHEN {s}_count > 0 AND {s}_bad = 0 THEN {s}_tod / {s}_count END AS {s}_mean" for s in STAGES)},
    {_DAY_PART} AS day_part,
    prime_time_counts, prime_time_counts / num_rides AS num_prime_num_rides,
    {", ".join(f"CASE WHEN {n}_count > 0 AND {n}_bad = 0 THEN {n}_sum / {n}_count END AS {n}" for n, _, _ in _LAPSES)},
    CASE WHEN null_speed = 0 THEN speed / num_rides END AS mean_mph,
    wk.weekly_driver_revenue,
    CASE WHEN tenure_days <> 0 THEN num_rides / (tenure_days / 7.0::DOUBLE) END AS mean_rides_per_week,
    CASE WHEN null_duration = 0 THEN seconds / num_rides END AS mean_duration,
    CASE WHEN null_distance = 0 THEN metres / num_rides END AS mean_distance
  FROM (SELECT *, CASE WHEN accepted_at_count > 0 AND accepted_at_bad = 0 THEN acc_hour / accepted_at_count END AS mh
        FROM lv) x
  LEFT JOIN (SELECT driver_id, avg(rev) AS weekly_driver_revenue FROM w GROUP BY driver_id) wk USING (driver_id)),
fm AS (
  SELECT *, ({" + ".join(
      f"({c} IS NULL{' OR isnan(' + c + ')' if c not in ('num_rides', 'tenure_days', 'day_part', 'prime_time_counts') else ''})::INTEGER"
      for c in ("driver_revenue", "num_rides", "tenure_days", *[f"{s}_mean" for s in STAGES], "day_part",
                "prime_time_counts", "num_prime_num_rides", *[n for n, _, _ in _LAPSES], "mean_mph",
                "weekly_driver_revenue", "mean_rides_per_week", "mean_duration", "mean_distance"))}) AS n_missing
  FROM f)
"""

DRIVER_FEATURE_TABLE_SQL = _q(_FEATURES + "SELECT * EXCLUDE (n_missing) FROM fm")

COMPLETE_DRIVER_FEATURES_SQL = _q(_FEATURES + "SELECT driver_id, n_missing = 0 AS complete, n_missing FROM fm")

DAY_PART_DRIVER_COUNTS_SQL = _q(_FEATURES + """
SELECT day_part, count(*) AS n_drivers FROM fm WHERE n_missing = 0 AND day_part <> 'night' GROUP BY day_part""")

NORMALIZED_RIDE_STATS_SQL = _q("""
SELECT driver_id,
       CASE WHEN null_distance = 0 AND miles <> 0 THEN (miles / num_rides) / miles END AS distance_norm,
       CASE WHEN null_duration = 0 AND minutes <> 0 THEN (minutes / num_rides) / minutes END AS duration_norm
FROM m""")

NORMALIZED_STAGE_LAPSES_SQL = _q("SELECT driver_id, " + ", ".join(
    f"CASE WHEN {a}_count > 0 AND {a}_bad = 0 AND {b}_count > 0 AND {b}_bad = 0 AND {b}_tod <> {a}_tod "
    f"THEN ({b}_tod / {b}_count - {a}_tod / {a}_count) / ({b}_tod - {a}_tod)::DOUBLE END AS {n}_norm"
    for n, a, b in _LAPSES) + " FROM m WHERE n_events > 0")

_BANDS = """,
bd AS (
  SELECT *,
    CASE WHEN num_rides < 200 THEN '0 - 200' WHEN num_rides < 400 THEN '200 - 400' WHEN num_rides < 600 THEN '400 - 600'
         WHEN num_rides < 800 THEN '600 - 800' ELSE '800+' END AS ride_band,
    CASE WHEN tenure_days < 20 THEN '0 - 20' WHEN tenure_days < 40 THEN '20 - 40' WHEN tenure_days < 60 THEN '40 - 60'
         WHEN tenure_days < 80 THEN '60 - 80' WHEN tenure_days IS NOT NULL THEN '80+' END AS tenure_band
  FROM lv)
"""

BAND_SUMMARY_SQL = _q(_BANDS + """
SELECT 'rides' AS band_type, ride_band AS band, count(*) AS n_drivers, avg(revenue_sum) AS mean_revenue,
       avg(tenure_days) AS mean_tenure_days, avg(num_rides) AS mean_rides FROM bd GROUP BY ride_band
UNION ALL
SELECT 'tenure', tenure_band, count(*), avg(revenue_sum), avg(tenure_days), avg(num_rides) FROM bd GROUP BY tenure_band""")

ONBOARD_LAST_RIDE_DATES_SQL = _q("""
SELECT driver_id, 'driver_onboard_date' AS date_type, onboard_date AS date FROM lv
UNION ALL
SELECT driver_id, 'last_ride_date', last_ride_date FROM lv""")


def _histogram(values: str, bins: int, label: str | None) -> str:
    head = f"'{label}' AS variable, " if label else ""
    return f"""
SELECT {head}ks.k, ks.k * b.w AS x, (ks.k - 0.5) * b.w AS xmin, (ks.k + 0.5) * b.w AS xmax,
       coalesce(c.cnt, 0) AS count{{median}}
FROM (SELECT (max(v) - min(v)) / {float(bins - 1)} AS w, min(v) AS lo, max(v) AS hi, median(v) AS med
      FROM ({values}) WHERE v IS NOT NULL) b,
     LATERAL (SELECT unnest(range(ceil(b.lo / b.w - 0.5)::BIGINT, ceil(b.hi / b.w - 0.5)::BIGINT + 1)) AS k) ks
LEFT JOIN (SELECT ceil(v / (SELECT (max(v) - min(v)) / {float(bins - 1)} FROM ({values}) WHERE v IS NOT NULL) - 0.5)::BIGINT AS k,
                  count(*) AS cnt
           FROM ({values}) WHERE v IS NOT NULL GROUP BY 1) c ON c.k = ks.k"""


REVENUE_HISTOGRAM_SQL = _q(_histogram("SELECT revenue_sum AS v FROM lv", 20, None).replace("{median}", ", b.med AS median"))

TENURE_DATE_HISTOGRAMS_SQL = _q(
    _histogram("SELECT tenure_days::DOUBLE AS v FROM lv", 30, "tenure_days").replace("{median}", "")
    + "\nUNION ALL\n"
    + _histogram("SELECT date_diff('day', DATE '1970-01-01', last_ride_date)::DOUBLE AS v FROM lv", 30,
                 "last_ride_date").replace("{median}", ""))


def _box(group_expr: str, name: str, where: str) -> str:
    return f"""
, v AS (SELECT {group_expr} AS grp, revenue_sum AS y FROM (
          SELECT *, CASE WHEN accepted_at_count > 0 AND accepted_at_bad = 0 THEN acc_hour / accepted_at_count END AS mh,
                    CASE WHEN accepted_at_count > 0 AND accepted_at_bad = 0 THEN acc_month / accepted_at_count END AS mm
          FROM lv) x WHERE {where}),
q AS (SELECT grp, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS med,
             quantile_cont(y, 0.75) AS q3 FROM v GROUP BY grp)
SELECT q.grp AS {name}, q.n,
       min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1) AND y <= q3 + 1.5 * (q3 - q1)) AS lower, q.q1, q.med AS median, q.q3,
       max(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1) AND y <= q3 + 1.5 * (q3 - q1)) AS upper,
       count(*) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (grp) GROUP BY q.grp, q.n, q.q1, q.med, q.q3"""


REVENUE_BOX_STATS_DAY_PART_SQL = _q(_box(_DAY_PART, "day_part", "mh IS NOT NULL"))

REVENUE_BOX_STATS_MONTH_SQL = _q(_box("floor(mm)::INTEGER", "top_month", "mm IS NOT NULL"))

DRIVER_LIFETIME_VALUE_JOB_SQL = _q("""
SELECT driver_id, num_rides, revenue_sum AS driver_revenue,
       (2 * rank() OVER (ORDER BY num_rides DESC) + count(*) OVER (PARTITION BY num_rides) - 1) / 2.0 AS rank,
       sum(revenue_sum) OVER (ORDER BY num_rides DESC, driver_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(revenue_sum) OVER () AS cdf
FROM lv""")

FARE_CLAMP_BY_DRIVER_SQL = _q("""
SELECT driver_id, count(*) AS num_rides,
       count(*) FILTER (WHERE price_per_trip < 5) AS raised,
       count(*) FILTER (WHERE price_per_trip > 400) AS cut,
       count(*) FILTER (WHERE price_per_trip IS NULL) AS unpriced,
       (count(*) FILTER (WHERE price_per_trip < 5)) / count(*)::DOUBLE AS raised_share,
       (count(*) FILTER (WHERE price_per_trip > 400)) / count(*)::DOUBLE AS cut_share
FROM cr WHERE driver_id IN (SELECT driver_id FROM d)
GROUP BY driver_id""")

STAGE_LAPSE_DISTRIBUTION_SQL = _q("""
, lp AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{n}' AS lapse, CASE WHEN hour(accepted_at) < 6 THEN 'night' WHEN hour(accepted_at) < 12 THEN 'morning'"
    f" WHEN hour(accepted_at) < 18 THEN 'afternoon' WHEN accepted_at IS NOT NULL THEN 'evening' END AS day_part,"
    f" date_diff('second', {a}, {b})::DOUBLE AS v FROM pe" for n, a, b in _LAPSES) + """)
SELECT lapse, day_part, count(*) AS n, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM lp WHERE v IS NOT NULL GROUP BY lapse, day_part""")

DRIVER_CHURN_FLAGS_SQL = _q("""
, last AS (SELECT driver_id, CAST(last_t AS DATE) AS last_ride_date FROM s),
pend AS (SELECT max(last_ride_date) AS period_end FROM last)
SELECT k.driver_id, last.last_ride_date, pend.period_end,
       date_diff('day', last.last_ride_date, pend.period_end)::INTEGER AS days_inactive,
       date_diff('day', last.last_ride_date, pend.period_end) > 14 AS churned
FROM (SELECT DISTINCT driver_id FROM d) k LEFT JOIN last USING (driver_id) CROSS JOIN pend""")

TOP_ACCOUNT_SHARE_BY_WEEK_SQL = _q("""
, wk AS (
  SELECT driver_id, year(accepted_at) AS year, (floor((dayofyear(accepted_at) - 1) / 7) + 1)::INTEGER AS week,
         count(*) AS n, sum(fare) AS rev
  FROM g WHERE accepted_at IS NOT NULL GROUP BY ALL),
tot AS (SELECT year, week, sum(n)::BIGINT AS rides, sum(rev) AS revenue, max(n) AS top_n FROM wk GROUP BY year, week),
lead AS (
  SELECT wk.year, wk.week, min(wk.driver_id) AS top_driver_id
  FROM wk JOIN tot ON wk.year = tot.year AND wk.week = tot.week AND wk.n = tot.top_n
  GROUP BY wk.year, wk.week)
SELECT tot.year, tot.week, tot.rides, tot.revenue, lead.top_driver_id, wk.n AS top_rides, wk.rev AS top_revenue,
       wk.n / tot.rides::DOUBLE AS ride_share, CASE WHEN tot.revenue <> 0 THEN wk.rev / tot.revenue END AS revenue_share
FROM tot JOIN lead ON tot.year = lead.year AND tot.week = lead.week
JOIN wk ON wk.year = lead.year AND wk.week = lead.week AND wk.driver_id = lead.top_driver_id""")

STAGE_LAPSE_OUTLIERS_SQL = _q("""
, lp AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT ride_id, '{n}' AS lapse, CASE WHEN hour(accepted_at) < 6 THEN 'night' WHEN hour(accepted_at) < 12 THEN 'morning'"
    f" WHEN hour(accepted_at) < 18 THEN 'afternoon' WHEN accepted_at IS NOT NULL THEN 'evening' END AS day_part,"
    f" date_diff('second', {a}, {b})::DOUBLE AS v FROM pe" for n, a, b in _LAPSES) + """),
fq AS (
  SELECT lapse, day_part, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM lp WHERE v IS NOT NULL GROUP BY lapse, day_part)
SELECT lp.ride_id, lp.lapse, lp.day_part, lp.v AS seconds,
       fq.q1 - 1.5 * (fq.q3 - fq.q1) AS lower_fence, fq.q3 + 1.5 * (fq.q3 - fq.q1) AS upper_fence
FROM lp JOIN fq ON lp.lapse = fq.lapse AND lp.day_part IS NOT DISTINCT FROM fq.day_part
WHERE lp.v IS NOT NULL AND (lp.v < fq.q1 - 1.5 * (fq.q3 - fq.q1) OR lp.v > fq.q3 + 1.5 * (fq.q3 - fq.q1))""")

DRIVER_SHIFTS_SQL = PRELUDE + """,
x AS (
  SELECT driver_id, accepted_at AS a, dropped_off_at AS b, coalesce(fare, 0) AS fare FROM g
  WHERE accepted_at <= dropped_off_at AND driver_id IN (SELECT driver_id FROM d)),
mo AS (SELECT driver_id, a, max(b) AS b, count(*) AS n, sum(fare) AS fare FROM x GROUP BY ALL),
pv AS (
  SELECT *, max(b) OVER (PARTITION BY driver_id ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy,
    (SELECT count(*) FROM x WHERE x.driver_id = mo.driver_id AND x.a <= mo.a AND x.b > mo.a) AS at_once
  FROM mo),
sh AS (
  SELECT *, sum(CASE WHEN busy IS NULL OR a > busy + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY driver_id ORDER BY a) AS shift_no
  FROM pv)
SELECT driver_id, shift_no::INTEGER AS shift_no, min(a) AS started_at, max(b) AS ended_at, sum(n)::BIGINT AS n_rides,
  sum(fare) AS revenue, sum(greatest(0, date_diff('second', greatest(a, busy), b)))::BIGINT AS busy_seconds,
  max(at_once) AS max_at_once,
  CASE WHEN max(b) > min(a) THEN sum(fare) / (date_diff('second', min(a), max(b)) / 3600.0::DOUBLE) END AS revenue_per_hour
FROM sh GROUP BY driver_id, shift_no"""

DRIVER_SURVIVAL_SQL = PRELUDE + """,
dp AS (
  SELECT driver_id, onboard_date, last_t::DATE AS last_date,
    CASE WHEN accepted_at_count > 0 AND accepted_at_bad = 0 THEN acc_hour / accepted_at_count END AS h
  FROM m WHERE onboard_date IS NOT NULL AND last_t IS NOT NULL),
st AS (
  SELECT unnest(['all', CASE WHEN h < 6 THEN 'night' WHEN h < 12 THEN 'morning' WHEN h < 18 THEN 'afternoon'
                             WHEN h IS NOT NULL THEN 'evening' END]) AS driver_group,
    date_diff('day', onboard_date, last_date) AS day,
    date_diff('day', last_date, (SELECT max(last_date) FROM dp)) > 14 AS has_left
  FROM dp),
dy AS (
  SELECT driver_group, day, count(*) FILTER (WHERE has_left) AS n_left, count(*) FILTER (WHERE NOT has_left) AS n_active
  FROM st WHERE driver_group IS NOT NULL AND day >= 0 GROUP BY ALL),
rk AS (
  SELECT dy.*, (SELECT count(*) FROM st WHERE st.driver_group = dy.driver_group AND st.day >= dy.day) AS at_risk FROM dy),
sv AS (
  SELECT rk.*, (SELECT product(1 - o.n_left / o.at_risk) FROM rk o
                WHERE o.driver_group = rk.driver_group AND o.day <= rk.day) AS survival
  FROM rk)
SELECT driver_group, day::INTEGER AS day, at_risk, n_left, n_active, survival,
  sum(part) OVER (PARTITION BY driver_group ORDER BY day) AS mean_days
FROM (SELECT *, (day - lag(day, 1, 0) OVER w) * lag(survival, 1, 1) OVER w AS part
      FROM sv WINDOW w AS (PARTITION BY driver_group ORDER BY day))"""

COHORT_VALUE_SQL = PRELUDE + """,
co AS (SELECT driver_id, onboard_date, year(onboard_date) AS y, (dayofyear(onboard_date) - 1) // 7 + 1 AS w
       FROM k WHERE onboard_date IS NOT NULL),
rd AS (SELECT co.*, accepted_at::DATE AS ride_date, coalesce(fare, 0) AS fare,
         date_diff('day', onboard_date, accepted_at::DATE) // 7 AS age
       FROM g JOIN co USING (driver_id) WHERE accepted_at::DATE >= onboard_date),
gr AS (SELECT y, w, unnest(range(2000)) AS age, min(onboard_date) AS first, max(onboard_date) AS last, count(*) AS n
       FROM co GROUP BY y, w),
tb AS (SELECT gr.*, (SELECT count(DISTINCT driver_id) FROM rd WHERE rd.y = gr.y AND rd.w = gr.w AND rd.age = gr.age) AS active,
         (SELECT coalesce(sum(fare), 0) FROM rd WHERE rd.y = gr.y AND rd.w = gr.w AND rd.age = gr.age) AS revenue
       FROM gr WHERE first + (7 * age)::INTEGER <= (SELECT max(ride_date) FROM rd))
SELECT y::INTEGER AS onboard_year, w::INTEGER AS onboard_week, age::INTEGER AS age_week, n AS n_drivers, active AS active_drivers,
  revenue, sum(revenue) OVER (PARTITION BY y, w ORDER BY age) / n AS revenue_per_driver,
  last + (7 * age + 6)::INTEGER <= (SELECT max(ride_date) FROM rd) AS fully_observed
FROM tb"""
