"""Plain SQL statements of what the observation jobs return.

Each constant is a standalone query over a view named ``observations`` (the stored table). They
are written for DuckDB and serve as independent statements of the results: the tests run them
and compare with the Spark jobs. The sixteen-measure statements are generated from the column
list, one expression per measure.
"""

from __future__ import annotations

from wxframe import schema as S
from wxframe.functions.names import measure_label

DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number_sql(cell: str) -> str:
    """SQL for the lenient number of a cell: finite decimal text after trimming, else NULL."""
    t = f"trim({cell})"
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _q(c: str) -> str:
    return f'"{c}"'


ROWS = "(SELECT * FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE')"
TS = "strptime(DATE, '%Y-%m-%dT%H:%M:%S')"
DRY = number_sql("HourlyDryBulbTemperature")

MONTHLY_MEANS = f"""
SELECT LATITUDE AS lat, LONGITUDE AS lon, substr(DATE, 1, 7) AS month,
       avg({DRY}) AS DryBulbTemperature, count({DRY}) AS readings, count(*) AS rows
FROM {ROWS} o GROUP BY 1, 2, 3
"""

LOCATION_MEANS = f"""
SELECT lat, lon, avg(DryBulbTemperature) AS DryBulbTemperature,
       count(DryBulbTemperature) AS months
FROM ({MONTHLY_MEANS}) m GROUP BY 1, 2
"""

MONTHLY_SERIES = f"""
SELECT lat, lon, count(*) AS months,
       list({{'month': month, 'DryBulbTemperature': DryBulbTemperature}} ORDER BY month) AS series
FROM ({MONTHLY_MEANS}) m GROUP BY 1, 2
"""

LOCATION_SERIES = f"""
SELECT LATITUDE AS lat, LONGITUDE AS lon, count(*) AS readings,
       list({{'ts': {TS}, 'DryBulbTemperature': HourlyDryBulbTemperature}}
            ORDER BY {TS}, HourlyDryBulbTemperature NULLS FIRST) AS series
FROM {ROWS} o GROUP BY 1, 2
"""

POINTS_BY_MEASURE = f"""
SELECT 'DryBulbTemperature' AS measure, count(*) AS locations,
       list({{'lat': lat, 'lon': lon, 'value': DryBulbTemperature}}
            ORDER BY lat, lon, DryBulbTemperature NULLS FIRST) AS points
FROM ({LOCATION_MEANS}) l
"""

PROJECT_READINGS = f"""
SELECT LATITUDE AS lat, LONGITUDE AS lon, {TS} AS ts,
       HourlyDryBulbTemperature AS DryBulbTemperature
FROM {ROWS} o
"""

READINGS_WITH_MONTH = f"""
SELECT substr(DATE, 1, 7) AS month, LATITUDE AS lat, LONGITUDE AS lon, {TS} AS ts,
       HourlyDryBulbTemperature AS DryBulbTemperature
FROM {ROWS} o
"""

CLEAN_MEASURE_VALUES = (
    "SELECT STATION, DATE, LATITUDE AS lat, LONGITUDE AS lon, "
    + ", ".join(f"{number_sql(_q(c))} AS {measure_label(c)}" for c in S.HOURLY_COLUMNS)
    + f" FROM {ROWS} o"
)

_ALL_MONTHLY_WIDE = (
    "SELECT LATITUDE AS lat, LONGITUDE AS lon, substr(DATE, 1, 7) AS month, "
    + ", ".join(
        f"avg({number_sql(_q(c))}) AS m_{measure_label(c)}, count({number_sql(_q(c))}) AS n_{measure_label(c)}"
        for c in S.HOURLY_COLUMNS
    )
    + f" FROM {ROWS} o GROUP BY 1, 2, 3"
)

MONTHLY_MEANS_ALL_MEASURES = " UNION ALL ".join(
    f"SELECT lat, lon, month, '{measure_label(c)}' AS measure, m_{measure_label(c)} AS value, "
    f"n_{measure_label(c)} AS readings FROM ({_ALL_MONTHLY_WIDE}) w"
    for c in S.HOURLY_COLUMNS
)

LOCATION_MEANS_ALL_MEASURES = f"""
SELECT lat, lon, measure, avg(value) AS value, count(value) AS months
FROM ({MONTHLY_MEANS_ALL_MEASURES}) m GROUP BY 1, 2, 3
"""

UNPIVOT_LOCATION_MEANS = f"""
SELECT lat, lon, measure, value FROM ({LOCATION_MEANS_ALL_MEASURES}) l
WHERE measure IN ({", ".join(repr(measure_label(c)) for c in S.HOURLY_COLUMNS
                             if "temperature" in c.lower() or "wind" in c.lower())})
"""

GEO_POINTS = f"""
SELECT 'DryBulbTemperature' AS measure, lat, lon, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y,
       DryBulbTemperature AS value
FROM ({LOCATION_MEANS}) l
"""


def _layer(points: str, key: str) -> str:
    return f"""
SELECT p.*, r.lo, r.hi,
       CASE WHEN r.hi = r.lo THEN 0.0 ELSE (p.value - r.lo) / (r.hi - r.lo) END AS shade
FROM (SELECT * FROM ({points}) q WHERE value IS NOT NULL) p
JOIN (SELECT {key}, min(value) AS lo, max(value) AS hi FROM ({points}) q
      WHERE value IS NOT NULL GROUP BY {key}) r USING ({key})
"""


HEATMAP_LAYER = f"""
SELECT measure, measure || ' Heatmap' AS title, lat, lon, x, y, value, lo, hi, shade
FROM ({_layer(GEO_POINTS, "measure")}) h
"""

HEATMAP_LAYERS_ALL_MEASURES = f"""
SELECT measure, measure || ' Heatmap' AS title, lat, lon, x, y, value, lo, hi, shade
FROM ({_layer(f"SELECT measure, lat, lon, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y, value FROM ({LOCATION_MEANS_ALL_MEASURES}) a", "measure")}) h
"""

YEARLY_HEATMAP_LAYERS = f"""
SELECT year, lat, lon, x, y, value, lo, hi, shade FROM ({_layer(
    f"SELECT substr(month, 1, 4) AS year, lat, lon, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y, "
    f"avg(DryBulbTemperature) AS value FROM ({MONTHLY_MEANS}) m GROUP BY 1, 2, 3", "year")}) h
"""

LOCATION_COVERAGE = f"""
SELECT LATITUDE AS lat, LONGITUDE AS lon, count(DISTINCT STATION) AS stations, count(*) AS rows,
       min({TS}) AS first_ts, max({TS}) AS last_ts, count(DISTINCT substr(DATE, 1, 7)) AS months,
       count(DISTINCT CASE WHEN {DRY} IS NOT NULL THEN substr(DATE, 1, 7) END) AS valid_months
FROM {ROWS} o GROUP BY 1, 2
"""

STATION_MONTH_COUNTS = f"""
SELECT STATION, substr(DATE, 1, 7) AS month, count(*) AS rows, count({DRY}) AS readings,
       count(*) FILTER (WHERE regexp_full_match(trim(HourlyDryBulbTemperature), '{DECIMAL_RE}[A-Za-z]+')) AS flagged,
       count(*) FILTER (WHERE trim(HourlyDryBulbTemperature) = '*') AS starred
FROM {ROWS} o GROUP BY 1, 2
"""


def _kind_sql(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'empty' "
            f"WHEN {number_sql(c)} IS NOT NULL THEN 'number' "
            f"WHEN regexp_full_match({t}, '{DECIMAL_RE}[A-Za-z]+') THEN 'flagged' "
            f"WHEN {t} = '*' THEN 'star' WHEN {t} = 'T' THEN 'trace' "
            f"WHEN {t} = 'VRB' THEN 'variable' ELSE 'other' END")


MEASURE_QUALITY_REPORT = "SELECT STATION, measure, kind, count(*) AS cells FROM (" + " UNION ALL ".join(
    f"SELECT STATION, '{measure_label(c)}' AS measure, {_kind_sql(_q(c))} AS kind FROM {ROWS} o"
    for c in S.HOURLY_COLUMNS
) + ") k GROUP BY 1, 2, 3"

_VALID_TS = (f"(CASE WHEN regexp_full_match(DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]') "
             f"THEN try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') END)")

OBSERVATION_DATE_CHECK = f"""
SELECT STATION, count(*) AS rows, count(*) FILTER (WHERE {_VALID_TS} IS NULL) AS invalid,
       min({_VALID_TS}) AS first_ts, max({_VALID_TS}) AS last_ts
FROM {ROWS} o GROUP BY 1
"""

DUPLICATE_REPORTS = (
    "SELECT STATION, DATE, REPORT_TYPE, copies FROM (SELECT "
    + ", ".join(_q(c) for c in S.COLUMNS)
    + f", count(*) AS copies FROM {ROWS} o GROUP BY ALL HAVING count(*) > 1) d"
)

REPORT_TYPE_COUNTS = f"""
SELECT STATION, trim(REPORT_TYPE) AS report_type, count(*) AS rows,
       min(DATE) AS first_date, max(DATE) AS last_date
FROM {ROWS} o GROUP BY 1, 2
"""

COORDINATE_TEXT_VARIANTS = f"""
WITH pairs AS (
  SELECT STATION, LATITUDE AS lat, LONGITUDE AS lon, count(*) AS rows,
         min(DATE) AS first_date, max(DATE) AS last_date,
         TRY_CAST(LATITUDE AS DOUBLE) AS y, TRY_CAST(LONGITUDE AS DOUBLE) AS x
  FROM {ROWS} o GROUP BY 1, 2, 3
)
SELECT p.STATION, p.lat, p.lon, p.rows, p.first_date, p.last_date,
       EXISTS (SELECT 1 FROM pairs q WHERE q.STATION = p.STATION AND q.x = p.x AND q.y = p.y
               AND (q.lat <> p.lat OR q.lon <> p.lon)) AS same_point
FROM pairs p
WHERE (SELECT count(*) FROM pairs q WHERE q.STATION = p.STATION) > 1
"""

COLOCATED_STATIONS = f"""
SELECT LATITUDE AS lat, LONGITUDE AS lon, count(DISTINCT STATION) AS stations,
       list(DISTINCT STATION ORDER BY STATION) AS station_ids, count(*) AS rows
FROM {ROWS} o GROUP BY 1, 2 HAVING count(DISTINCT STATION) > 1
"""

RESULTS_ROUND_TRIP = f"""
SELECT lat, lon, series FROM ({MONTHLY_SERIES}) s
"""

HEATMAP_FROM_MONTHLY_SERIES = HEATMAP_LAYER

ANALYZE_OBSERVATIONS = HEATMAP_LAYER

STATION_YEAR_COVERAGE = f"""
SELECT STATION, year(strptime(DATE, '%Y-%m-%dT%H:%M:%S')) AS year, count(*) AS rows,
       count(DISTINCT CASE WHEN {DRY} IS NOT NULL THEN date_trunc('hour', strptime(DATE, '%Y-%m-%dT%H:%M:%S')) END)
           AS hours_with_reading,
       CAST(24 * date_diff('day', make_date(year(strptime(DATE, '%Y-%m-%dT%H:%M:%S')), 1, 1),
                                  make_date(year(strptime(DATE, '%Y-%m-%dT%H:%M:%S')) + 1, 1, 1)) AS BIGINT) AS hours_in_year,
       count(DISTINCT CASE WHEN {DRY} IS NOT NULL THEN date_trunc('hour', strptime(DATE, '%Y-%m-%dT%H:%M:%S')) END)
           / (24 * date_diff('day', make_date(year(strptime(DATE, '%Y-%m-%dT%H:%M:%S')), 1, 1),
                                    make_date(year(strptime(DATE, '%Y-%m-%dT%H:%M:%S')) + 1, 1, 1))) AS coverage
FROM {ROWS} o GROUP BY 1, 2
"""

SERIES_ROWS = PROJECT_READINGS

MONTHLY_ANOMALIES = f"""
SELECT lat, lon, month, DryBulbTemperature AS value,
       avg(DryBulbTemperature) OVER w AS normal, count(DryBulbTemperature) OVER w AS years,
       DryBulbTemperature - avg(DryBulbTemperature) OVER w AS anomaly
FROM ({MONTHLY_MEANS}) m
WINDOW w AS (PARTITION BY lat, lon, substr(month, 6, 2))
"""

STATION_GAPS = f"""
WITH h AS (
  SELECT DISTINCT STATION, date_trunc('hour', {TS}) AS hour FROM {ROWS} o WHERE {DRY} IS NOT NULL
), g AS (
  SELECT STATION, hour, lag(hour) OVER (PARTITION BY STATION ORDER BY hour) AS previous FROM h
)
SELECT STATION, previous + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', previous, hour) - 1 AS BIGINT) AS hours
FROM g WHERE previous IS NOT NULL AND date_diff('hour', previous, hour) - 1 >= 24
"""
