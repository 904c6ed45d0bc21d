"""Climate jobs over the observations table: neighbours, trends, estimates, winds and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.names import measure_label
from wxframe.functions.numbers import to_number
from wxframe.functions.times import month_label
from wxframe.operators import climate, estimates, neighbours
from wxframe.operators.geo import coordinate
from wxframe.plans.observations import monthly_wide, observations
from wxframe.sources.tables import work_dir

LABEL = measure_label(S.DRY_BULB)


def neighbour_check(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each place's monthly dry-bulb mean beside that of its ``k`` nearest neighbours.

    Places are coordinates as numbers, so spellings of one place are merged.
    """
    readings = observations(spark, tables_dir).select(
        coordinate(S.LONGITUDE, "longitude").alias("x"), coordinate(S.LATITUDE, "latitude").alias("y"),
        month_label(S.DATE).alias("month"), to_number(S.DRY_BULB).alias("value"),
    )
    monthly = readings.groupBy("x", "y", "month").agg(F.avg("value").alias("value")).where("value is not null")
    stored = work_dir(spark, "neighbours") + "/monthly"
    monthly.write.parquet(stored)
    return neighbours.against_neighbours(spark.read.parquet(stored), k)


def estimate_missing_months(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 1) -> DataFrame:
    """Monthly dry-bulb means with a learned estimate for every location and month.

    The model is stored in ``<out_dir>/model`` for reuse, and its error on a held-out tenth of
    the means in ``<out_dir>/error``.
    """
    out = out_dir or work_dir(spark, "estimates")
    monthly_wide(observations(spark, tables_dir), [S.DRY_BULB]).write.parquet(f"{out}/monthly")
    grid = estimates.monthly_grid(spark.read.parquet(f"{out}/monthly"), LABEL)
    grid = estimates.hold_out(grid, seed)
    estimates.learn(grid.where("observed is not null and not held_out"), f"{out}/model")
    estimates.estimate(spark, grid, f"{out}/model").write.parquet(f"{out}/estimates")
    estimated = spark.read.parquet(f"{out}/estimates")
    estimates.held_out_error(estimated).write.parquet(f"{out}/error")
    return estimated.select("lat", "lon", "month", "observed", "held_out", "estimate")


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of each station's name, coordinates and elevation."""
    return climate.station_history(observations(spark, tables_dir))


def temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, how fast its monthly dry-bulb means change, in degrees per decade."""
    return climate.temperature_trends(monthly_wide(observations(spark, tables_dir), [S.DRY_BULB]), LABEL)


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how strongly the wind blows from each direction, per location."""
    return climate.wind_rose(observations(spark, tables_dir))


def recover_remark_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly dry-bulb means per location with gaps filled from the coded reports in remarks."""
    return climate.monthly_means_with_remarks(observations(spark, tables_dir))
