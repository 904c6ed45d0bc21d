"""Plain SQL statements of what the climate jobs return, written for DuckDB and the stored tables."""

from wxframe.operators.climate import SECTORS
from wxframe.plans.observations_sql import DRY, MONTHLY_MEANS, ROWS, TS, number_sql

TEMPERATURE_TRENDS = f"""
WITH m AS (SELECT *, substr(month, 6, 2) AS of_year, 12 * substr(month, 1, 4)::INT + substr(month, 6, 2)::INT AS t
           FROM ({MONTHLY_MEANS}) WHERE DryBulbTemperature IS NOT NULL),
c AS (SELECT *, t - avg(t) OVER w AS dt, DryBulbTemperature - avg(DryBulbTemperature) OVER w AS dy FROM m
      WINDOW w AS (PARTITION BY lat, lon, of_year))
SELECT lat, lon, count(*), min(month), max(month), CASE WHEN sum(dt * dt) > 0 THEN 120 * sum(dt * dy) / sum(dt * dt) END
FROM c GROUP BY lat, lon
"""

_BOUNDS = " ".join(f"WHEN dir >= {22.5 * i - 11.25} AND dir < {22.5 * i + 11.25} THEN '{s}'" for i, s in enumerate(SECTORS))
WIND_ROSE = f"""
WITH r AS (SELECT LATITUDE AS lat, LONGITUDE AS lon, {number_sql("HourlyWindSpeed")} AS speed,
                  {number_sql("HourlyWindDirection")} AS dir, trim(HourlyWindDirection) AS word FROM {ROWS}),
s AS (SELECT lat, lon, speed, CASE WHEN speed = 0 THEN 'calm' WHEN word = 'VRB' THEN 'variable'
      WHEN dir < 0 OR dir > 360 THEN NULL {_BOUNDS} WHEN dir >= 348.75 THEN 'N' END AS sector FROM r WHERE speed >= 0)
SELECT lat, lon, sector, count(*), avg(speed), count(*) / sum(count(*)) OVER (PARTITION BY lat, lon)
FROM s WHERE sector IS NOT NULL GROUP BY lat, lon, sector
"""

STATION_HISTORY = f"""
WITH r AS (SELECT STATION, {TS} AS ts, NAME, LATITUDE, LONGITUDE, ELEVATION,
    row_number() OVER (PARTITION BY STATION ORDER BY DATE, NAME NULLS FIRST, LATITUDE NULLS FIRST, LONGITUDE NULLS FIRST, ELEVATION NULLS FIRST) AS i
    FROM {ROWS}),
f AS (SELECT STATION, ts, i, last_value(NAME IGNORE NULLS) OVER w AS name, LATITUDE AS lat, LONGITUDE AS lon,
      last_value(ELEVATION IGNORE NULLS) OVER w AS elevation FROM r WINDOW w AS (PARTITION BY STATION ORDER BY i)),
c AS (SELECT *, i = 1 OR (name, lat, lon, elevation) IS DISTINCT FROM lag((name, lat, lon, elevation)) OVER (PARTITION BY STATION ORDER BY i) AS new FROM f),
v AS (SELECT *, sum(new::INT) OVER (PARTITION BY STATION ORDER BY i) AS version FROM c),
h AS (SELECT STATION, version, any_value(name) AS name, any_value(lat) AS lat, any_value(lon) AS lon, any_value(elevation) AS elevation,
      min(ts) AS since, count(*) AS n FROM v GROUP BY STATION, version)
SELECT STATION, version::BIGINT, name, lat, lon, elevation, since, lead(since) OVER (PARTITION BY STATION ORDER BY version), n FROM h
"""

NEIGHBOUR_CHECK = f"""
WITH v AS (SELECT LONGITUDE::DOUBLE AS x, LATITUDE::DOUBLE AS y, substr(DATE, 1, 7) AS month, avg({DRY}) AS value
           FROM {ROWS} GROUP BY ALL HAVING avg({DRY}) IS NOT NULL),
p AS (SELECT DISTINCT x, y FROM v),
d AS (SELECT a.x, a.y, b.x AS nx, b.y AS ny, row_number() OVER (PARTITION BY a.x, a.y ORDER BY
      2 * 6371 * asin(least(1, sqrt(sin(radians(b.y - a.y) / 2) ** 2 + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2))), b.y, b.x) AS nth
      FROM p a JOIN p b ON a.x <> b.x OR a.y <> b.y),
e AS (SELECT d.x, d.y, n.month, count(*) AS n, avg(n.value) AS expected FROM d JOIN v n ON n.x = d.nx AND n.y = d.ny WHERE nth <= 5 GROUP BY ALL)
SELECT v.x, v.y, v.month, value, coalesce(n, 0), expected, value - expected FROM v LEFT JOIN e USING (x, y, month)
"""

RECOVER_REMARK_TEMPERATURES = f"""
WITH r AS (SELECT LATITUDE AS lat, LONGITUDE AS lon, substr(DATE, 1, 7) AS month, {DRY} AS own, string_split(REM, ' ') AS words FROM {ROWS}),
a AS (SELECT *, CASE WHEN list_position(words, 'METAR') > 0 THEN words[list_position(words, 'METAR') + 1:] END AS after FROM r),
b AS (SELECT *, CASE WHEN list_position(after, 'RMK') > 0 THEN after[:list_position(after, 'RMK') - 1] ELSE after END AS report FROM a),
w AS (SELECT *, list_filter(report, lambda x: regexp_full_match(x, '[M-]?[0-9]{{1,2}}/[M-]?[0-9]{{1,2}}'))[1] AS word FROM b),
t AS (SELECT *, CASE WHEN own IS NULL THEN replace(split_part(word, '/', 1), 'M', '-')::DOUBLE * 9 / 5 + 32 END AS coded FROM w)
SELECT lat, lon, month, avg(coalesce(own, coded)), count(coalesce(own, coded)), count(coded) FROM t GROUP BY lat, lon, month
"""
