"""Per-location and per-month aggregates.

The two-level mean is kept on purpose: a location's value is the unweighted mean of its monthly
means, so each month with a value weighs the same however many readings it holds. Pooling all
readings would give a different answer (January 10, 20, 30 and February 40 give 30, not 25).

Every aggregate here is a hash aggregate with a map-side partial step, so a station that holds a
large share of the rows is combined before the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOCATION = ("lat", "lon")


def readings_col(label: str) -> str:
    return f"{label}_readings"


def months_col(label: str) -> str:
    return f"{label}_months"


def monthly_means(numbers: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Mean of each measure per (lat, lon, month), skipping missing cells per measure.

    Input: ``lat, lon, month`` and one lenient-number column per label. Output: the keys,
    ``rows`` (rows in the group, repeats counted), and per label the mean (NULL when the month
    holds no number) and ``<label>_readings`` (numbers used). A month with no rows has no row.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for label in labels:
        aggs += [F.avg(label).alias(label), F.count(label).alias(readings_col(label))]
    return numbers.groupBy("lat", "lon", "month").agg(*aggs)


def location_means(monthly: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Mean of the non-NULL monthly means per location, with ``<label>_months`` used."""
    aggs = []
    for label in labels:
        aggs += [F.avg(label).alias(label), F.count(label).alias(months_col(label))]
    return monthly.groupBy(*LOCATION).agg(*aggs)


def location_series(readings: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Every raw reading of a location as one time-ordered array.

    Entries are ``(ts, <label>...)`` structs ordered by time and then by the text, NULLs first;
    repeats and NULL cells are kept. The array holds all of a location's readings, so it grows
    with the data; for large tables prefer :func:`series_rows`, the same content as flat rows.
    """
    entry = F.struct("ts", *labels)
    return readings.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sort_array(F.collect_list(entry)).alias("series"),
    )


def series_rows(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Flat form of the location series: rows range-partitioned and sorted by (lat, lon, ts).

    Range partitioning splits a location with very many readings across several tasks, so no
    single task has to hold a whole series.
    """
    keys = ["lat", "lon", "ts"]
    parted = readings.repartitionByRange(partitions, *keys) if partitions else readings.repartitionByRange(*keys)
    return parted.sortWithinPartitions(*keys)


def monthly_series(monthly: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Each location's monthly means as one month-ordered array; NULL means are kept.

    The array is bounded by the number of calendar months in the data.
    """
    entry = F.struct("month", *labels)
    return monthly.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("months"),
        F.sort_array(F.collect_list(entry)).alias("series"),
    )


def to_long(df: DataFrame, keys: Sequence[str], labels: Sequence[str],
            measure: str = "measure", value: str = "value") -> DataFrame:
    """One row per key and measure; all-missing entries are kept as NULL."""
    return df.unpivot(list(keys), list(labels), measure, value)


def long_with_counts(df: DataFrame, keys: Sequence[str], labels: Sequence[str],
                     count_col, count_name: str) -> DataFrame:
    """Unpivot mean and count columns together: ``keys, measure, value, <count_name>``.

    ``count_col`` maps a label to the name of its count column.
    """
    entries = F.array(*[
        F.struct(F.lit(label).alias("measure"), F.col(label).cast("double").alias("value"),
                 F.col(count_col(label)).alias(count_name))
        for label in labels
    ])
    return df.select(*keys, F.inline(entries))


def points_by_measure(long: DataFrame) -> DataFrame:
    """One row per measure with every location's value as a (lat, lon)-ordered point list.

    The list grows with the number of locations (stations), not with readings.
    """
    return long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sort_array(F.collect_list(F.struct("lat", "lon", "value"))).alias("points"),
    )


def monthly_anomalies(monthly: DataFrame, label: str) -> DataFrame:
    """Each monthly mean against the location's normal for that calendar month.

    ``normal`` is the mean of the location's non-NULL means for the same calendar month over
    all years (each year weighs the same); ``years`` counts them; ``anomaly = value - normal``.
    The window runs over monthly aggregates, so a partition holds one row per year.
    """
    same_month = Window.partitionBy("lat", "lon", F.substring("month", 6, 2))
    return monthly.select(
        "lat", "lon", "month", F.col(label).alias("value"),
        F.avg(label).over(same_month).alias("normal"),
        F.count(label).over(same_month).alias("years"),
    ).withColumn("anomaly", F.col("value") - F.col("normal"))
