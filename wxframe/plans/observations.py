"""Analytics jobs over the observations table.

Each job takes a session and the folder holding the stored tables, reads
``observations.parquet``, drops header rows and returns a DataFrame. The jobs differ only in
which aggregates they compose; all of them run as scan, projection, partial aggregate, shuffle
and final aggregate, with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.names import measure_label
from wxframe.operators import aggregates as A
from wxframe.operators import geo as G
from wxframe.operators import quality as Q
from wxframe.operators import readings as R
from wxframe.sources.tables import read_table, work_dir

WIND_AND_TEMPERATURE = ("temperature", "wind")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation records without header rows."""
    return R.drop_header_rows(read_table(spark, tables_dir, "observations"))


def _labels(measures: Sequence[str]) -> list[str]:
    return [measure_label(m) for m in measures]


def monthly_wide(obs: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Monthly means per location for the given measure columns, wide."""
    return A.monthly_means(R.monthly_numbers(obs, measures), _labels(measures))


def location_wide(obs: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Means of monthly means per location for the given measure columns, wide."""
    return A.location_means(monthly_wide(obs, measures), _labels(measures))


def location_long(obs: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``lat, lon, measure, value``: one row per location and measure, NULLs kept."""
    return A.to_long(location_wide(obs, measures), A.LOCATION, _labels(measures))


# -- readings -----------------------------------------------------------------------------------

def select_measures(spark: SparkSession, tables_dir: str,
                    tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Measure columns the tokens name, resolved against the observation table's layout."""
    return R.measures_table(spark, read_table(spark, tables_dir, "observations"), tokens)


def project_readings(spark: SparkSession, tables_dir: str,
                     tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Each non-header row as location text, zone-less time and the raw text of the measures."""
    return R.project_readings(observations(spark, tables_dir), R.select_measures(tokens))


def readings_with_month(spark: SparkSession, tables_dir: str,
                        tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Each reading keyed by calendar month (``yyyy-MM``, year included) and location."""
    return R.readings_with_month(observations(spark, tables_dir), R.select_measures(tokens))


def clean_measure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sixteen hourly cells of every row as lenient numbers, dirty cells as NULL."""
    return R.clean_measure_values(observations(spark, tables_dir))


# -- aggregates ---------------------------------------------------------------------------------

def location_series(spark: SparkSession, tables_dir: str,
                    tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Per location, every raw reading of the selected measures as one time-ordered array."""
    measures = R.select_measures(tokens)
    readings = R.project_readings(observations(spark, tables_dir), measures)
    return A.location_series(readings, _labels(measures))


def monthly_means(spark: SparkSession, tables_dir: str,
                  tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Per (location, month): the mean of each selected measure, numbers used and rows.

    With one selected measure the count of numbers is ``readings``; with several, each
    measure has its own ``<label>_readings``.
    """
    measures = R.select_measures(tokens)
    labels = _labels(measures)
    monthly = monthly_wide(observations(spark, tables_dir), measures)
    if len(labels) == 1:
        return monthly.select("lat", "lon", "month", labels[0],
                              F.col(A.readings_col(labels[0])).alias("readings"), "rows")
    return monthly.select("lat", "lon", "month", *labels, *map(A.readings_col, labels), "rows")


def monthly_series(spark: SparkSession, tables_dir: str,
                   tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Per location, its monthly means as one month-ordered array."""
    measures = R.select_measures(tokens)
    monthly = monthly_wide(observations(spark, tables_dir), measures)
    return A.monthly_series(monthly, _labels(measures))


def location_means(spark: SparkSession, tables_dir: str,
                   tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Per location, the mean of its non-NULL monthly means and how many months it used."""
    measures = R.select_measures(tokens)
    labels = _labels(measures)
    wide = location_wide(observations(spark, tables_dir), measures)
    if len(labels) == 1:
        return wide.select("lat", "lon", labels[0], F.col(A.months_col(labels[0])).alias("months"))
    return wide


def points_by_measure(spark: SparkSession, tables_dir: str,
                      tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Per selected measure, all locations' values as one (lat, lon)-ordered point list."""
    long = location_long(observations(spark, tables_dir), R.select_measures(tokens))
    return A.points_by_measure(long).select("measure", "locations", "points")


def monthly_means_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of all sixteen hourly measures in long form."""
    measures = S.HOURLY_COLUMNS
    monthly = monthly_wide(observations(spark, tables_dir), measures)
    return A.long_with_counts(monthly, ["lat", "lon", "month"], _labels(measures),
                              A.readings_col, "readings")


def location_means_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of monthly means of all sixteen hourly measures in long form."""
    measures = S.HOURLY_COLUMNS
    wide = location_wide(observations(spark, tables_dir), measures)
    return A.long_with_counts(wide, ["lat", "lon"], _labels(measures), A.months_col, "months")


def unpivot_location_means(spark: SparkSession, tables_dir: str,
                           tokens: Sequence[str] = WIND_AND_TEMPERATURE) -> DataFrame:
    """Each location's per-measure means as one row per measure, all-missing entries kept."""
    return location_long(observations(spark, tables_dir), R.select_measures(tokens))


# -- map layers ---------------------------------------------------------------------------------

def geo_points(spark: SparkSession, tables_dir: str,
               tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Map points (x = longitude, y = latitude) of each location's mean, NULL values kept."""
    long = location_long(observations(spark, tables_dir), R.select_measures(tokens))
    return G.geo_points(long)


def heatmap_layer(spark: SparkSession, tables_dir: str,
                  tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """Colour-ready layer: each location's value shaded between its measure's minimum and maximum."""
    long = location_long(observations(spark, tables_dir), R.select_measures(tokens))
    return G.heatmap_layer(long)


def heatmap_layers_all_measures(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Heatmap layers of all sixteen measures, written one folder per measure and read back."""
    long = location_long(observations(spark, tables_dir), S.HOURLY_COLUMNS)
    out = out_dir or work_dir(spark, "heatmap-layers")
    G.write_layer(G.heatmap_layer(long), out, by="measure")
    cols = ["measure", "title", "lat", "lon", "x", "y", "value", "lo", "hi", "shade"]
    return spark.read.parquet(out).select(*cols)


def yearly_heatmap_layers(spark: SparkSession, tables_dir: str, measure: str = S.DRY_BULB) -> DataFrame:
    """The dry-bulb layer each one-year run would give, for every year at once."""
    label = measure_label(measure)
    monthly = monthly_wide(observations(spark, tables_dir), [measure])
    yearly = monthly.groupBy(F.substring("month", 1, 4).alias("year"), "lat", "lon").agg(
        F.avg(label).alias("value")
    )
    points = yearly.select(
        "year", "lat", "lon",
        G.coordinate("lon", "longitude").alias("x"), G.coordinate("lat", "latitude").alias("y"),
        "value",
    )
    return G.shade_layer(points, ["year"]).select(
        "year", "lat", "lon", "x", "y", "value", "lo", "hi", "shade"
    )


# -- quality ------------------------------------------------------------------------------------

def location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: stations, rows, time span and months with usable dry-bulb readings."""
    return Q.location_coverage(observations(spark, tables_dir))


def station_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: rows, usable dry-bulb readings, flagged and starred cells."""
    return Q.station_month_counts(observations(spark, tables_dir))


def measure_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hourly measure: cells of each kind (number, flagged, star, ...)."""
    return Q.measure_quality_report(observations(spark, tables_dir))


def observation_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows, DATE cells that are not strict times, and the span of the valid ones."""
    return Q.observation_date_check(observations(spark, tables_dir))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once in full, with their number of copies."""
    return Q.duplicate_reports(observations(spark, tables_dir))


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections stored after a station's later reports, found by the scan's own row order."""
    return Q.late_reports(R.drop_header_rows(read_table(spark, tables_dir, "observations")))


def report_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and DATE span per station and blank-trimmed report type."""
    return Q.report_type_counts(observations(spark, tables_dir))


def coordinate_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose coordinate text changes, one row per spelling (each is its own location)."""
    return Q.coordinate_text_variants(observations(spark, tables_dir))


def colocated_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations shared by several stations, whose readings merge in per-location results."""
    return Q.colocated_stations(observations(spark, tables_dir))


def approx_locations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct locations with a usable dry-bulb reading per month."""
    return Q.approx_locations_per_month(observations(spark, tables_dir))


def approx_location_mean_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the per-location means of each hourly measure, for colour scales."""
    long = location_long(observations(spark, tables_dir), S.HOURLY_COLUMNS)
    return Q.approx_quantiles(long)


def series_rows(spark: SparkSession, tables_dir: str,
                tokens: Sequence[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """The location series as flat rows (lat, lon, ts, raw text), range-partitioned and sorted."""
    measures = R.select_measures(tokens)
    return A.series_rows(R.project_readings(observations(spark, tables_dir), measures))


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar year: the share of the year's hours with a dry-bulb number."""
    return Q.station_year_coverage(observations(spark, tables_dir))


def monthly_anomalies(spark: SparkSession, tables_dir: str, measure: str = S.DRY_BULB) -> DataFrame:
    """Per location and month: the dry-bulb monthly mean, its calendar-month normal and the difference."""
    monthly = monthly_wide(observations(spark, tables_dir), [measure])
    return A.monthly_anomalies(monthly, measure_label(measure))


def station_gaps(spark: SparkSession, tables_dir: str, min_hours: int = 24) -> DataFrame:
    """Per station: runs of a day or more without a usable dry-bulb reading."""
    return Q.station_gaps(observations(spark, tables_dir), min_hours)
