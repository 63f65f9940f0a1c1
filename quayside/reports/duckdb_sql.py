"""DuckDB reference queries that compute the expected report results for a snapshot."""

from quayside.schemas import NUTRIENTS, PETS, READING_HEADER, READINGS
from quayside.sources.duckdb_sql import (
    WITH_ACCEPTED_PETS,
    WITH_EXPORTS,
    WITH_COMPLETE_READINGS,
    WITH_RAW,
    parse_decimal_sql,
    parse_int_sql,
    parse_timestamp_sql,
    trim_sql,
)


def _changed_columns_sql(columns: list[str]) -> str:
    cases = ", ".join(
        f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
        for name in columns
    )
    return f"[c FOR c IN [{cases}] IF c IS NOT NULL]"


CLEANING_FUNNEL = f"""{WITH_RAW}
SELECT received_at::DATE AS received_date, count(*) AS rows_read,
       count(*) FILTER (side IS DISTINCT FROM 'in') AS not_indoor,
       count(*) FILTER (side = 'in' AND noted_at IS NULL) AS bad_date,
       count(*) FILTER (side = 'in' AND noted_at IS NOT NULL AND temp IS NULL) AS bad_temp,
       count(kept_temp) AS kept,
       count(*) FILTER (kept_temp < low - 1e-11) AS clamped_low,
       count(*) FILTER (kept_temp > high + 1e-11) AS clamped_high
FROM typed LEFT JOIN (SELECT line_id, temp AS kept_temp FROM kept) USING (line_id), bounds GROUP BY 1"""

COLUMN_PROFILE = "\nUNION ALL\n".join(f"""(
WITH cells AS (SELECT {name} AS v FROM raw_readings
), top AS (SELECT v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)
SELECT '{name}' AS column_name, count(*) - count(v) AS nulls,
       count(*) FILTER ({trim_sql("v")} = '') AS blanks, count(*) FILTER ({trim_sql("v")} <> v) AS padded,
       count({parse_int_sql("v")}) AS integers, count(*) FILTER (isfinite({parse_decimal_sql("v")})) AS numbers,
       count({parse_timestamp_sql("v")}) AS times, count(DISTINCT v) AS distinct_values,
       max(length(v))::INTEGER AS max_length, (SELECT v FROM top) AS top_value, (SELECT n FROM top) AS top_count
FROM cells)""" for name in READING_HEADER)

_ISO_TIME = parse_timestamp_sql(
    "noted_date", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
)
_DATE_ONLY = parse_timestamp_sql("noted_date", r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")

RECOVERED_TIMES = f"""
SELECT line_id,
       CASE WHEN day_first IS NOT NULL THEN 'day_first' WHEN iso IS NOT NULL THEN 'iso'
            WHEN month_first IS NOT NULL THEN 'month_first' WHEN date_only IS NOT NULL THEN 'date_only'
            WHEN noted_date IS NULL THEN 'missing' ELSE 'unreadable' END AS date_format,
       coalesce(day_first, iso, month_first, date_only) AS noted_at,
       CASE WHEN day_first <> month_first THEN month_first::DATE END AS swapped_date
FROM (
  SELECT *, {parse_timestamp_sql("noted_date")} AS day_first, {_ISO_TIME} AS iso,
         {parse_timestamp_sql("noted_date", layout="%m-%d-%Y %H:%M")} AS month_first, {_DATE_ONLY} AS date_only
  FROM raw_readings
)"""

_TIME_FORMAT_PARSERS = {
    "d-M-yyyy H:mm": parse_timestamp_sql("noted_date"),
    "M-d-yyyy H:mm": parse_timestamp_sql("noted_date", layout="%m-%d-%Y %H:%M"),
    "d-M-yyyy": _DATE_ONLY,
    "yyyy-MM-dd HH:mm:ss": _ISO_TIME,
    "yyyy-MM-dd": parse_timestamp_sql("noted_date", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "yyyy-MM-dd HH:mm": parse_timestamp_sql(
        "noted_date", r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M"
    ),
    "yyyy-MM-ddTHH:mm:ss": parse_timestamp_sql(
        "noted_date", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"
    ),
    "d/M/yyyy H:mm": parse_timestamp_sql(
        "noted_date", r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%d/%m/%Y %H:%M"
    ),
    "M/d/yyyy H:mm": parse_timestamp_sql(
        "noted_date", r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%m/%d/%Y %H:%M"
    ),
    "d.M.yyyy H:mm": parse_timestamp_sql(
        "noted_date", r"\d\d?\.\d\d?\.\d{4} \d\d?:\d\d", "%d.%m.%Y %H:%M"
    ),
}
_TIME_FORMAT_ATTEMPTS = "\n  UNION ALL\n".join(
    f"  SELECT line_id, '{time_format}' AS layout, {parse_expr} AS noted_at FROM raw_readings"
    for time_format, parse_expr in _TIME_FORMAT_PARSERS.items()
)

TIME_FORMAT_COVERAGE = f"""
SELECT layout, count(*) AS rows_read, count(*) FILTER (readers = 1) AS read_by_no_other,
       min(noted_at) AS earliest, max(noted_at) AS latest
FROM (SELECT *, count(*) OVER (PARTITION BY line_id) AS readers FROM ({_TIME_FORMAT_ATTEMPTS}) WHERE noted_at IS NOT NULL)
GROUP BY 1"""

DEDUPLICATED_READINGS = """
SELECT g.id, first_line_id, last_line_id, f.room_id, f.noted_date, f.temp, f.out_in, l.temp AS last_temp,
       copies, versions
FROM (
  SELECT id, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS copies,
         count(DISTINCT (room_id, noted_date, temp, out_in)) AS versions
  FROM raw_readings WHERE id IS NOT NULL GROUP BY 1
) g JOIN raw_readings f ON f.line_id = first_line_id JOIN raw_readings l ON l.line_id = last_line_id"""

DAILY_SERIES = f"""{WITH_RAW}
SELECT noted_date, count(*) AS readings, avg(raw_temp) AS raw_mean, avg(temp) AS mean_temp,
       (row_number() OVER (ORDER BY round(raw_mean, 9) DESC, noted_date))::INTEGER AS raw_rank,
       (row_number() OVER (ORDER BY round(mean_temp, 9) DESC, noted_date))::INTEGER AS hot_rank
FROM clean GROUP BY noted_date"""

PROBE_QUANTILES = f"""{WITH_RAW}
SELECT room_id, side, count(*) AS readings, quantile_cont(temp, 0.05) AS p05, quantile_cont(temp, 0.25) AS p25,
       quantile_cont(temp, 0.5) AS p50, quantile_cont(temp, 0.75) AS p75, quantile_cont(temp, 0.95) AS p95
FROM probes GROUP BY 1, 2"""

CLAMPED_PER_ROOM = f"""{WITH_RAW}
SELECT *, least(greatest(raw_temp, low), high) AS temp
FROM (
  SELECT line_id, room_id, noted_date, temp AS raw_temp,
         quantile_cont(temp, 0.05) OVER room AS low, quantile_cont(temp, 0.95) OVER room AS high
  FROM kept WINDOW room AS (PARTITION BY room_id)
)"""

CLAMPED_TO_TRAILING_DAYS = f"""{WITH_RAW}, windows AS (
  SELECT d.noted_date, quantile_cont(temp, 0.05) AS low, quantile_cont(temp, 0.95) AS high
  FROM (SELECT DISTINCT noted_date FROM kept) d
  JOIN kept k ON k.noted_date BETWEEN d.noted_date - 5 AND d.noted_date GROUP BY 1
)
SELECT line_id, noted_date, kept.temp AS raw_temp, low, high, least(greatest(kept.temp, low), high) AS temp
FROM kept JOIN windows USING (noted_date)"""

EXTREME_DAYS_PER_ROOM = f"""
WITH daily AS (
  SELECT room_id, noted_date, avg(temp) AS temp, count(*) AS readings
  FROM ({CLAMPED_PER_ROOM}) WHERE room_id IS NOT NULL GROUP BY 1, 2
)
SELECT room_id, side,
       (row_number() OVER (PARTITION BY room_id, side ORDER BY way * round(temp, 9), noted_date))::INTEGER AS pos,
       noted_date, temp, readings
FROM daily, (VALUES ('hot', -1), ('cold', 1)) sides(side, way) QUALIFY pos <= 5"""

ROLLING_MEANS = f"""{WITH_COMPLETE_READINGS}
SELECT room_id, m.noted_date + back::INTEGER AS noted_date, avg(temp) FILTER (back = 0) AS day_mean,
       count(*) AS window_readings, count(DISTINCT back)::INTEGER AS window_days, avg(temp) AS window_mean
FROM measured m, range(6) steps(back)
WHERE m.noted_date + back::INTEGER <= (SELECT max(noted_date) FROM measured) GROUP BY 1, 2"""

HOT_STREAKS = f"""{WITH_COMPLETE_READINGS}, hot AS (
  SELECT room_id, noted_date, avg(temp) AS mean FROM measured m GROUP BY 1, 2
  HAVING avg(temp) > (SELECT avg(temp) FROM measured WHERE room_id = m.room_id)
), runs AS (
  SELECT *, noted_date - (row_number() OVER (PARTITION BY room_id ORDER BY noted_date))::INTEGER AS run FROM hot
)
SELECT room_id, min(noted_date) AS start_date, max(noted_date) AS end_date, count(*)::INTEGER AS days,
       max(mean) AS peak_temp
FROM runs GROUP BY room_id, run HAVING count(*) >= 3"""

MONTHLY_ROLLUP = """
SELECT ['room_month', 'room', 'month', 'total'][grouping(room_id, month_start) + 1] AS level, room_id,
       month_start, count(*) AS readings, count(temp) AS measured, count(DISTINCT noted_date) AS days,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp
FROM (SELECT *, date_trunc('month', noted_date)::DATE AS month_start FROM stored_readings)
GROUP BY CUBE (room_id, month_start)"""

OUTAGES = f"""{WITH_RAW}
SELECT room_id, lag(noted_at) OVER (PARTITION BY room_id ORDER BY noted_at) AS last_seen, noted_at AS next_seen,
       date_diff('minute', last_seen, next_seen) AS gap_minutes
FROM typed WHERE room_id IS NOT NULL AND noted_at IS NOT NULL QUALIFY gap_minutes > 1440"""

INDOOR_OUTDOOR_PAIRS = f"""{WITH_RAW}
SELECT i.line_id, i.room_id, i.noted_at, i.temp AS indoor_temp, o.line_id AS outdoor_line_id,
       o.temp AS outdoor_temp, i.temp - o.temp AS gap
FROM (FROM probes WHERE side = 'in') i LEFT JOIN (FROM probes WHERE side = 'out') o
  ON o.room_id = i.room_id AND o.noted_at BETWEEN i.noted_at - INTERVAL 24 HOUR AND i.noted_at
QUALIFY row_number() OVER (PARTITION BY i.line_id ORDER BY o.noted_at DESC, o.line_id DESC) = 1"""

CONSTRAINT_VIOLATIONS = f"""{WITH_EXPORTS}
SELECT line_id, 'null_id' AS rule, export_id, id, id AS bad_value FROM typed WHERE id IS NULL
UNION ALL
SELECT line_id, 'duplicate_id', export_id, id, id FROM typed
QUALIFY count(id) OVER (PARTITION BY export_id, id) > 1
UNION ALL
SELECT line_id, 'bad_date', export_id, id, date_text FROM typed WHERE date_text IS NOT NULL AND noted_date IS NULL
UNION ALL
SELECT line_id, if({parse_decimal_sql("temp_text")} IS NULL, 'bad_temp', 'non_integer_temp'), export_id, id, temp_text
FROM typed WHERE temp_text IS NOT NULL AND whole_temp IS NULL"""

MISSED_READINGS = f"""{WITH_EXPORTS}
SELECT id, export_id, room_id, noted_date, age::INTEGER AS age_days,
       count(DISTINCT export_id) OVER (PARTITION BY id) AS exports
FROM aged ANTI JOIN stored_readings USING (id) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY age, line_id) = 1 AND age > 5"""

LOOKBACK_COVERAGE = f"""{WITH_EXPORTS}
SELECT back::INTEGER AS lookback_days, count(id) FILTER (age <= back) AS offered,
       count(DISTINCT id) FILTER (age <= back) AS caught, count(DISTINCT id) - caught AS missed,
       caught / nullif(caught + missed, 0) AS coverage
FROM range(15) steps(back) LEFT JOIN aged ON true GROUP BY back"""

UNAPPLIED_CORRECTIONS = f"""{WITH_EXPORTS}
SELECT id, export_id, {_changed_columns_sql(READINGS.values)} AS changed_columns, o.noted_date AS stored_date,
       n.noted_date AS source_date, o.temp AS stored_temp, n.temp AS source_temp
FROM latest n JOIN stored_readings o USING (id) WHERE len(changed_columns) > 0"""

DAILY_RECONCILIATION = f"""{WITH_EXPORTS}, exported AS (
  SELECT n.noted_date, count(*) AS source_rows,
         count(*) FILTER (o.noted_date = n.noted_date AND o.temp IS NOT DISTINCT FROM n.temp) AS matching,
         count(*) FILTER (o.noted_date = n.noted_date AND o.temp IS DISTINCT FROM n.temp) AS differing,
         count(o.id) FILTER (o.noted_date IS DISTINCT FROM n.noted_date) AS misdated,
         count(*) - count(o.id) AS missing
  FROM latest n LEFT JOIN stored_readings o ON o.id = n.id GROUP BY 1
), held AS (
  SELECT noted_date, count(*) AS stored_rows, count(*) FILTER (id NOT IN (SELECT id FROM latest)) AS extra
  FROM stored_readings WHERE noted_date IS NOT NULL GROUP BY 1
)
SELECT noted_date, coalesce(source_rows, 0) AS source_rows, coalesce(stored_rows, 0) AS stored_rows,
       coalesce(matching, 0) AS matching, coalesce(differing, 0) AS differing,
       coalesce(misdated, 0) AS misdated, coalesce(missing, 0) AS missing, coalesce(extra, 0) AS extra
FROM exported FULL JOIN held USING (noted_date)"""

EXPORT_CHANGES = f"""{WITH_EXPORTS}, firsts AS (
  SELECT * FROM usable QUALIFY line_id = min(line_id) OVER (PARTITION BY export_id, id)
), earlier AS (
  SELECT * REPLACE ((SELECT min(export_id) FROM export_rows WHERE export_id > f.export_id) AS export_id)
  FROM firsts f
)
SELECT export_id, id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.noted_date AS old_date, n.noted_date AS new_date, o.temp AS old_temp, n.temp AS new_temp
FROM firsts n FULL JOIN (FROM earlier WHERE export_id IS NOT NULL) o USING (export_id, id)
WHERE o.noted_date IS DISTINCT FROM n.noted_date OR o.temp IS DISTINCT FROM n.temp"""

CLAMPED_NUTRIENTS = "SELECT food_id, {} FROM stored_foods".format(
    ", ".join(
        f"""CASE WHEN NOT isnan({name}) AND bool_or(isfinite({name})) OVER () THEN least(
         greatest({name}, quantile_cont({name}, 0.05) FILTER (isfinite({name})) OVER ()),
         quantile_cont({name}, 0.95) FILTER (isfinite({name})) OVER ()) END AS {name}"""
        for name in NUTRIENTS
    )
)

PERCENT_OF_DAILY_VALUES = """
SELECT food_id, name, mfr, {}
FROM stored_foods LEFT JOIN (FROM stored_daily_values ORDER BY daily_value_id DESC LIMIT 1) ON true""".format(
    ", ".join(
        f"""CASE WHEN isfinite({name}) AND isfinite({name}_value) AND {name}_value > 0
         THEN 100 * {name} / {name}_value END AS {name}_pct""" for name in NUTRIENTS
    )
)

NUTRIENT_EXTREMES = f"""
WITH amounts AS (
  SELECT mfr, food_id, name, nutrient, 100 * amount / serving_value AS per_100g
  FROM stored_foods UNPIVOT (amount FOR nutrient IN ({", ".join(NUTRIENTS)}))
  WHERE lower({trim_sql("serving_units")}) = 'g' AND isfinite(serving_value) AND serving_value > 0
    AND isfinite(amount) AND amount >= 0
)
SELECT mfr, nutrient, side, (row_number() OVER ranking)::INTEGER AS pos, food_id, name, per_100g
FROM amounts, (VALUES ('high', -1), ('low', 1)) sides(side, way)
WINDOW ranking AS (PARTITION BY mfr, nutrient, side ORDER BY way * round(per_100g, 6), food_id)
QUALIFY pos <= 5"""

LABEL_QUALITY = f"""
WITH judged AS (
  SELECT mfr, name = '' AS is_nameless, [calories_total, {", ".join(NUTRIENTS)}] AS amounts,
         len([a FOR a IN amounts IF isfinite(a)]) < 8 AS is_incomplete,
         len([a FOR a IN amounts IF isfinite(a) AND a < 0]) > 0 AS is_negative,
         len([p FOR p IN [[saturated_fat, total_fat], [fiber, carb], [calories_fat, calories_total]]
              IF isfinite(p[1]) AND isfinite(p[2]) AND p[1] > p[2]]) > 0 AS is_inconsistent
  FROM stored_foods
)
SELECT mfr, count(*) AS foods, count(*) FILTER (is_nameless) AS nameless,
       count(*) FILTER (is_incomplete) AS incomplete, count(*) FILTER (is_negative) AS negative,
       count(*) FILTER (is_inconsistent) AS inconsistent,
       count(*) FILTER (NOT (is_nameless OR is_incomplete OR is_negative OR is_inconsistent)) AS sound,
       sound / foods AS sound_share
FROM judged GROUP BY 1"""

PET_MERGE_PLAN = f"""{WITH_ACCEPTED_PETS}, offers AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS offered FROM accepted
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY batch_time DESC, record_id DESC) = 1
), compared AS (
  SELECT name, pet_id, offered, {_changed_columns_sql(PETS.values)} AS changed FROM offers n FULL JOIN stored_pets o USING (name)
)
SELECT name,
       CASE WHEN pet_id IS NULL THEN 'insert' WHEN c.offered IS NULL THEN 'untouched'
            WHEN len(changed) > 0 THEN 'update' ELSE 'restamp' END AS action,
       pet_id, coalesce(c.offered, 0) AS offered, if(action = 'update', changed, []) AS changed_columns
FROM compared c"""

FAVOURITE_FOODS = f"""
WITH pets AS (
  SELECT pet_id, lower({trim_sql("species")}) AS kind, count(*) OVER (PARTITION BY kind) AS herd, fav_foods
  FROM stored_pets
), likes AS (SELECT *, lower({trim_sql("entry")}) AS food FROM (SELECT *, unnest(fav_foods) AS entry FROM pets)
), counts AS (
  SELECT kind, herd, food, count(DISTINCT pet_id) AS pets FROM likes WHERE kind <> '' AND food <> '' GROUP BY ALL
)
SELECT kind AS species, (row_number() OVER (PARTITION BY kind ORDER BY pets DESC, food))::INTEGER AS pos,
       food, pets, pets / herd AS share
FROM counts QUALIFY pos <= 5"""

HOURLY_GRID = f"""{WITH_RAW}, points AS (
  SELECT room_id, noted_at, avg(temp) AS temp FROM probes WHERE side = 'in' GROUP BY ALL
), pairs AS (
  SELECT *, lead(noted_at) OVER room AS next_at, lead(temp) OVER room AS next_temp,
         date_diff('minute', noted_at, next_at) AS gap
  FROM points WINDOW room AS (PARTITION BY room_id ORDER BY noted_at)
), hours AS (
  SELECT *, unnest(range(date_trunc('hour', noted_at) + INTERVAL 1 HOUR, next_at, INTERVAL 1 HOUR)) AS hour_at
  FROM pairs WHERE gap <= 24 * 60
)
SELECT room_id, noted_at AS hour_at, round(temp, 9) AS temp, 0 AS gap_minutes FROM points WHERE minute(noted_at) = 0
UNION ALL
SELECT room_id, hour_at, round(temp + (next_temp - temp) * date_diff('minute', noted_at, hour_at) / gap, 9), gap::INT
FROM hours"""
