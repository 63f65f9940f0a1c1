"""DuckDB common table expressions (CTEs) that define the typed feeds used by the other reference queries.

The ``duckdb_sql`` modules are reference implementations of each job and are not designed to scale. The tests
compare the Spark jobs against them; the library itself never runs them.
"""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def parse_int_sql(expr: str) -> str:
    """Return SQL that parses the trimmed text as a 32-bit integer, or null if invalid."""
    return rf"try_cast(nullif(regexp_extract({trim_sql(expr)}, '^[+-]?\d+$'), '') AS INTEGER)"


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses the trimmed decimal text as a double, or null if invalid."""
    number_pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return f"try_cast(nullif(regexp_extract({trim_sql(expr)}, '{number_pattern}'), '') AS DOUBLE)"


def parse_timestamp_sql(
    expr: str,
    pattern: str = r"\d\d?-\d\d?-\d{4} \d\d?:\d\d",
    layout: str = "%d-%m-%Y %H:%M",
) -> str:
    """Return SQL that parses the text as a timestamp, or null unless it matches ``pattern`` and is a valid date."""
    timestamp = f"try_strptime({expr}, '{layout}')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({timestamp}) > 0 THEN {timestamp} END"


READING_COLUMNS = "id, room_id, noted_date, temp, out_in"

WITH_RAW = f"""
WITH typed AS (
  SELECT line_id, received_at, id, room_id, out_in, r.noted_date AS date_text, r.temp AS temp_text,
         lower(out_in) AS side, {parse_timestamp_sql("r.noted_date")} AS noted_at, noted_at::DATE AS noted_date,
         CASE WHEN isfinite({parse_decimal_sql("r.temp")}) THEN {parse_decimal_sql("r.temp")} END AS temp
  FROM raw_readings r
), valid AS (SELECT * FROM typed WHERE noted_at IS NOT NULL AND temp IS NOT NULL
), probes AS (SELECT * FROM valid WHERE room_id IS NOT NULL AND side IN ('in', 'out')
), kept AS (SELECT * FROM valid WHERE side = 'in'
), bounds AS (SELECT quantile_cont(temp, 0.05) AS low, quantile_cont(temp, 0.95) AS high FROM kept
), clean AS (
  SELECT kept.* REPLACE (least(greatest(temp, low), high) AS temp), kept.temp AS raw_temp FROM kept, bounds
)"""

WITH_EXPORTS = f"""
WITH typed AS (
  SELECT line_id, export_id, id, room_id, out_in, e.noted_date AS date_text, e.temp AS temp_text,
         ({parse_timestamp_sql("e.noted_date", r"\d{4}-\d\d-\d\d", "%Y-%m-%d")})::DATE AS noted_date,
         try_cast(round({parse_decimal_sql("e.temp")}) AS INTEGER) AS temp, {parse_int_sql("e.temp")} AS whole_temp
  FROM export_rows e
), aged AS (
  SELECT *, max(noted_date) OVER (PARTITION BY export_id) - noted_date AS age,
         id IS NULL OR (temp IS NULL AND temp_text IS NOT NULL) AS faulty
  FROM typed WHERE noted_date IS NOT NULL
), usable AS (SELECT * FROM aged WHERE NOT faulty
), latest AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
)"""

WITH_COMPLETE_READINGS = """
WITH measured AS (
  SELECT * FROM stored_readings WHERE room_id IS NOT NULL AND noted_date IS NOT NULL AND temp IS NOT NULL
)"""

WITH_ACCEPTED_PETS = """
WITH accepted AS (
  SELECT * FROM pet_batches WHERE batch_time NOT IN (SELECT batch_time FROM pet_batches WHERE name IS NULL)
)"""
