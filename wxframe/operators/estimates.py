"""Estimates of monthly means that a location lacks, from a model learned on those that exist.

The model has three parts: a regression on place and season, how much warmer each location is than
that, and how much warmer each month was everywhere. Effects rest on few values at times, so they
are drawn towards zero: a location with two means counts half of what they say.
"""

from __future__ import annotations

from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.numbers import to_number

CAUTION = 2


def monthly_grid(monthly: DataFrame, label: str) -> DataFrame:
    """``lat, lon, month, observed`` for every location in every month between the first and last."""
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    day = lambda month: F.to_date(F.lit(f"{month}-01"))
    months = F.transform(F.sequence(day(first), day(last), F.expr("interval 1 month")), lambda d: F.date_format(d, "yyyy-MM"))
    if first is None:
        months = F.array().cast("array<string>")
    grid = monthly.select("lat", "lon").distinct().withColumn("month", F.explode(months))
    return grid.join(monthly.select("lat", "lon", "month", F.col(label).alias("observed")), ["lat", "lon", "month"], "left")


def hold_out(grid: DataFrame, seed: int, share: float = 0.1) -> DataFrame:
    """Mark about ``share`` of the observed rows as ``held_out``, the same ones for the same seed."""
    draw = F.xxhash64(F.lit(seed), "lat", "lon", "month")
    limit = grid.where("observed is not null").agg(F.percentile_approx(draw, share, 10_000)).first()[0]
    return grid.withColumn("held_out", F.col("observed").isNotNull() & (draw <= F.lit(limit or 0)))


def _features(grid: DataFrame) -> DataFrame:
    """Latitude, longitude and the season, which is stronger towards the poles."""
    lat, lon = (F.coalesce(to_number(c), F.lit(0.0)) / 90 for c in ("lat", "lon"))
    turn = 2 * pi / 12 * F.substring("month", 6, 2).cast("int")
    waves = [F.sin(turn), F.cos(turn), F.sin(2 * turn), F.cos(2 * turn)]
    columns = [lat, lon, lat * lat, lon * lon, lat * lon, *waves, *(w * lat for w in waves), *(w * lon for w in waves)]
    named = grid.select("*", *[c.alias(f"feature{i}") for i, c in enumerate(columns)])
    names = [f"feature{i}" for i in range(len(columns))]
    return VectorAssembler(inputCols=names, outputCol="features").transform(named).drop(*names)


def learn(known: DataFrame, folder: str) -> None:
    """Learn from rows with ``lat, lon, month, observed`` and store the model in a new folder."""
    rows = _features(known)
    model = LinearRegression(labelCol="observed", regParam=1e-4).fit(rows)
    model.write().save(f"{folder}/regression")
    rest = model.transform(rows).select("lat", "lon", "month", (F.col("observed") - F.col("prediction")).alias("rest"))
    effect = F.sum("rest") / (F.count("rest") + CAUTION)
    rest.groupBy("lat", "lon").agg(effect.alias("of_location")).write.parquet(f"{folder}/locations")
    locations = known.sparkSession.read.parquet(f"{folder}/locations")
    rest = rest.join(locations, ["lat", "lon"]).withColumn("rest", F.col("rest") - F.col("of_location"))
    rest.groupBy("month").agg(effect.alias("of_month")).write.parquet(f"{folder}/months")


def estimate(spark: SparkSession, grid: DataFrame, folder: str) -> DataFrame:
    """Add ``estimate`` from a stored model; places and months it doesn't know have no effect."""
    rows = LinearRegressionModel.load(f"{folder}/regression").transform(_features(grid)).drop("features")
    rows = rows.join(spark.read.parquet(f"{folder}/locations"), ["lat", "lon"], "left")
    rows = rows.join(spark.read.parquet(f"{folder}/months"), ["month"], "left")
    total = F.col("prediction") + F.coalesce("of_location", F.lit(0.0)) + F.coalesce("of_month", F.lit(0.0))
    return rows.select(*grid.columns, total.alias("estimate"))


def held_out_error(estimated: DataFrame) -> DataFrame:
    """One row: held-out rows, the root mean square error there, and that of guessing the mean."""
    mean = estimated.where("not held_out").agg(F.avg("observed")).first()[0]
    rms = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("observed"), F.lit(2))))
    return estimated.where("held_out").agg(
        F.count("observed").alias("rows"), rms(F.col("estimate")).alias("error"), rms(F.lit(mean).cast("double")).alias("error_of_mean")
    )
