"""DuckDB reference queries that compute the expected output of each batch job for a snapshot."""

from quayside.schemas import FOODS, PETS, STAGING_TABLES, TableSpec
from quayside.sources.duckdb_sql import (
    READING_COLUMNS,
    WITH_ACCEPTED_PETS,
    WITH_EXPORTS,
    WITH_RAW,
    parse_decimal_sql,
    parse_timestamp_sql,
    trim_sql,
)
from quayside.sources.snapshot import STORED_TABLE_NAMES


def build_append_sql(source_table: str) -> str:
    """Build a query for the stored readings plus the first source record for each new id."""
    return f"""
    SELECT {READING_COLUMNS} FROM stored_readings
    UNION ALL
    SELECT {READING_COLUMNS} FROM {source_table} WHERE id NOT IN (SELECT id FROM stored_readings)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1"""


def build_upsert_sql(spec: TableSpec, source_table: str) -> str:
    """Build a query for the contents of a stored table after upserting the source records in batch order."""
    key_cols = ", ".join(spec.key)
    target_table = STORED_TABLE_NAMES[spec]
    return f"""
    SELECT * FROM {target_table} ANTI JOIN {source_table} USING ({key_cols})
    UNION ALL
    SELECT coalesce({spec.surrogate}, (SELECT coalesce(max({spec.surrogate}), 0) FROM {target_table})
                    + row_number() OVER (PARTITION BY {spec.surrogate} IS NULL ORDER BY first_seen)),
           {", ".join(spec.source_columns)}, batch_time
    FROM (
      SELECT *, min((batch_time, record_id)) OVER (PARTITION BY {key_cols}) AS first_seen FROM {source_table}
      QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY batch_time DESC, record_id DESC) = 1
    ) LEFT JOIN (SELECT {key_cols}, {spec.surrogate} FROM {target_table}) USING ({key_cols})"""


TABLE_DESCRIPTIONS = "\nUNION ALL\n".join(
    f"""SELECT '{spec.name}' AS table_name, {[spec.public_name(name) for name in spec.columns]} AS column_names,
       count(*) AS row_count, {" + ".join(f"count(*) - count({name})" for name in spec.columns)} AS null_cells
FROM {STORED_TABLE_NAMES[spec]}"""
    for spec in STAGING_TABLES
)

CLEAN_READINGS = f"{WITH_RAW} SELECT line_id, {READING_COLUMNS} FROM clean"

EXTREMES_REPORT = f"""{WITH_RAW}, daily AS (SELECT noted_date, avg(temp) AS temp FROM clean GROUP BY 1)
SELECT (SELECT low FROM bounds) AS p05, (SELECT high FROM bounds) AS p95,
       coalesce(list(daily ORDER BY round(temp, 9) DESC, noted_date)[:5], []) AS top_hot_5,
       coalesce(list(daily ORDER BY round(temp, 9), noted_date)[:5], []) AS top_cold_5
FROM daily"""

DROPPED_READINGS = f"""{WITH_RAW}
SELECT line_id,
       CASE WHEN side = 'out' THEN 'outdoor' WHEN side IS DISTINCT FROM 'in' THEN 'bad_flag'
            WHEN noted_at IS NULL THEN 'bad_date' ELSE 'bad_temp' END AS reason,
       id, room_id, date_text AS noted_date, temp_text AS temp, out_in
FROM typed ANTI JOIN kept USING (line_id)"""

_ROUNDED_READINGS = "SELECT * REPLACE (try_cast(round(temp) AS INTEGER) AS temp) FROM clean WHERE id IS NOT NULL"

READINGS_REBUILT_FROM_RAW = f"""{WITH_RAW}
SELECT {READING_COLUMNS} FROM ({_ROUNDED_READINGS}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1"""

READINGS_WITH_LATEST_RAW_DAYS = f"""{WITH_RAW},
offered AS ({_ROUNDED_READINGS} AND noted_date >= (SELECT max(noted_date) - 5 FROM clean)) {build_append_sql("offered")}"""

_WITH_INSERTED = f"""{WITH_EXPORTS}, rejected AS (SELECT export_id FROM aged WHERE age <= 5 AND faulty
), inserted AS (
  SELECT * FROM aged ANTI JOIN rejected USING (export_id) ANTI JOIN stored_readings USING (id) WHERE age <= 5
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id, line_id) = 1
)"""

REPLAYED_READINGS = f"""{_WITH_INSERTED}
SELECT {READING_COLUMNS}, export_id FROM inserted UNION ALL SELECT {READING_COLUMNS}, NULL FROM stored_readings"""

EXPORT_LEDGER = f"""{_WITH_INSERTED}, runs AS (
  SELECT export_id,
         CASE WHEN count(noted_date) = 0 THEN 'empty'
              WHEN export_id IN (FROM rejected) THEN 'rejected' ELSE 'loaded' END AS status,
         max(noted_date) - 5 AS cutoff, count(*) AS rows_read, count(*) - count(noted_date) AS bad_dates,
         (SELECT count(*) FROM aged WHERE export_id = typed.export_id AND age <= 5) AS offered,
         (SELECT count(*) FROM inserted WHERE export_id = typed.export_id) AS inserted
  FROM typed GROUP BY export_id
)
SELECT *, ((SELECT count(*) FROM stored_readings) + sum(inserted) OVER (ORDER BY export_id))::BIGINT AS rows_after
FROM runs"""

CORRECTED_READINGS = f"""{WITH_EXPORTS}
SELECT {READING_COLUMNS}, 'unchanged' AS action FROM stored_readings ANTI JOIN latest USING (id)
UNION ALL
SELECT n.id, n.room_id, n.noted_date, n.temp, n.out_in,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN (n.room_id, n.noted_date, n.temp, n.out_in)
                 IS DISTINCT FROM (o.room_id, o.noted_date, o.temp, o.out_in) THEN 'corrected'
            ELSE 'unchanged' END
FROM latest n LEFT JOIN stored_readings o ON o.id = n.id"""

READINGS_WITH_RELOADED_DAYS = f"""{WITH_EXPORTS}, newest AS (SELECT max(noted_date) AS last_day FROM latest
), recent AS (SELECT {READING_COLUMNS} FROM latest, newest WHERE noted_date >= last_day - 5)
SELECT * FROM recent
UNION ALL
SELECT {READING_COLUMNS} FROM stored_readings ANTI JOIN recent USING (id), newest
WHERE (noted_date BETWEEN last_day - 5 AND last_day) IS NOT TRUE"""

DAILY_SUMMARY = f"""{WITH_EXPORTS},
offered AS (SELECT * FROM usable WHERE noted_date >= (SELECT max(noted_date) - 5 FROM usable))
SELECT room_id, noted_date, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp) AS mean_temp, bool_or(id NOT IN (SELECT id FROM stored_readings)) AS refreshed
FROM ({build_append_sql("offered")})
WHERE room_id IS NOT NULL AND noted_date IS NOT NULL AND temp IS NOT NULL GROUP BY 1, 2"""

DELIVERED_READINGS = f"SELECT {READING_COLUMNS} FROM stored_readings"

UPSERTED_PETS = f"{WITH_ACCEPTED_PETS} {build_upsert_sql(PETS, 'accepted')}"

UPSERTED_FOODS = build_upsert_sql(FOODS, "food_batches")

RESTORED_FOODS = f"""
WITH earlier AS (SELECT * FROM food_batches WHERE batch_time <= TIMESTAMP '2024-03-15')
SELECT *, (SELECT count(*) FROM food_batches b
           WHERE b.name = f.name AND b.mfr = f.mfr AND batch_time > TIMESTAMP '2024-03-15') AS undone
FROM ({build_upsert_sql(FOODS, "earlier")}) f"""

_WITH_INSERTING_RECORDS = """
WITH creators AS (
  SELECT name, mfr, batch_time, record_id FROM food_batches ANTI JOIN stored_foods USING (name, mfr)
  QUALIFY row_number() OVER (PARTITION BY name, mfr ORDER BY batch_time, record_id) = 1
)"""

FOOD_IDS = f"""{_WITH_INSERTING_RECORDS}
SELECT record_id, name, mfr, food_id, record_id IN (SELECT record_id FROM creators) AS creates
FROM food_batches JOIN ({UPSERTED_FOODS}) USING (name, mfr)"""

BATCH_LEDGER = f"""{_WITH_INSERTING_RECORDS}, batches AS (
  SELECT batch_time, count(*) AS offered,
         count(*) FILTER (record_id IN (SELECT record_id FROM creators)) AS inserted,
         count(DISTINCT (name, mfr)) AS distinct_keys
  FROM food_batches GROUP BY 1
)
SELECT batch_time, offered, inserted, distinct_keys - inserted AS updated,
       ((SELECT count(*) FROM stored_foods) + sum(inserted) OVER (ORDER BY batch_time))::BIGINT AS rows_after
FROM batches"""

PET_VERSIONS = f"""{WITH_ACCEPTED_PETS}, states AS (
  SELECT name, species, birth_year, photo, fav_foods, loaded_at AS valid_from, 0 AS stage FROM stored_pets
  UNION ALL
  SELECT name, species, birth_year, photo, fav_foods, batch_time, 1 FROM accepted
  QUALIFY record_id = max(record_id) OVER (PARTITION BY name, batch_time)
), changes AS (
  SELECT * FROM (SELECT *, to_json((species, birth_year, photo, fav_foods))::VARCHAR AS state FROM states)
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY name ORDER BY stage, valid_from)
)
SELECT name, (row_number() OVER life)::INTEGER AS version, species, birth_year, photo, fav_foods,
       valid_from, lead(valid_from) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY name ORDER BY stage, valid_from)"""

_FOOD_CELLS = "\n  UNION ALL\n".join(
    f"  SELECT name, mfr, batch_time, record_id, '{name}' AS column_name, "
    + (
        f"NULL AS number, {name} AS words"
        if FOODS.columns[name] == "string"
        else f"{name} AS number, NULL AS words"
    )
    + " FROM states"
    for name in FOODS.values
)

FOOD_CHANGES = f"""
WITH states AS (FROM food_batches UNION ALL BY NAME FROM stored_foods), cells AS ({_FOOD_CELLS})
SELECT record_id, column_name, name, mfr, batch_time, lag(number) OVER life AS old_number, number AS new_number,
       lag(words) OVER life AS old_text, words AS new_text
FROM cells WINDOW life AS (PARTITION BY name, mfr, column_name ORDER BY batch_time NULLS FIRST, record_id)
QUALIFY row_number() OVER life > 1
    AND (old_number IS DISTINCT FROM new_number OR old_text IS DISTINCT FROM new_text)"""

READINGS_WITH_RECOVERED = f"""{WITH_RAW}, retried AS (
  SELECT line_id, id, room_id, {trim_sql("out_in")} AS out_in, {parse_decimal_sql("replace(temp_text, ',', '.')")} AS degrees,
         coalesce(noted_at,
                  {parse_timestamp_sql("date_text", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")},
                  {parse_timestamp_sql("date_text", r"\d{4}-\d\d-\d\d", "%Y-%m-%d")},
                  {parse_timestamp_sql("date_text", layout="%m-%d-%Y %H:%M")},
                  {parse_timestamp_sql("date_text", r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")})::DATE AS day
  FROM typed ANTI JOIN kept USING (line_id)
)
SELECT {READING_COLUMNS}, NULL::BIGINT AS line_id FROM stored_readings
UNION ALL
SELECT id, room_id, day, try_cast(round(least(greatest(degrees, low), high)) AS INTEGER), out_in, line_id
FROM retried, bounds
WHERE lower(out_in) = 'in' AND day IS NOT NULL AND isfinite(degrees) AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM stored_readings UNION SELECT id FROM kept WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1"""

LIVE_AND_ARCHIVED_READINGS = f"""
SELECT {READING_COLUMNS}, if(noted_date < max(noted_date) OVER () - 60, 'archive', 'live') AS place,
       CASE WHEN place = 'archive' THEN date_trunc('month', noted_date)::DATE END AS archive_month
FROM stored_readings"""
