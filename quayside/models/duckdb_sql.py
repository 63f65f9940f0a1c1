"""DuckDB SQL equivalents of the closed-form models, evaluated on a snapshot."""

from quayside.sources.duckdb_sql import WITH_RAW

OUTDOOR_RESPONSE_SQL = f"""{WITH_RAW}, paired AS (
  SELECT room_id, median(temp) FILTER (side = 'in') AS indoor, median(temp) FILTER (side = 'out') AS outdoor
  FROM probes GROUP BY room_id, noted_date HAVING count(DISTINCT side) = 2
)
SELECT room_id, count(*) AS days, regr_slope(indoor, outdoor) AS slope,
       regr_intercept(indoor, outdoor) AS intercept, corr(indoor, outdoor) ** 2 AS r_squared
FROM paired GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT indoor) > 1 AND count(DISTINCT outdoor) > 1"""
