"""Nearest places on a sphere, and monthly values set against those of the neighbours.

Places are found through cells of a cube around the unit sphere, so neither the date line nor the
poles need care. Every place looks in cells just large enough to be sure of its neighbours: small
ones where places are dense, the whole sphere where there are hardly any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: The finest cells are some ten metres wide.
FINEST = 20
AXES = ("u", "v", "w")
CELL = ["level", "cu", "cv", "cw"]


def distance_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    across = F.pow(F.sin(F.radians(x2 - x1) / 2), F.lit(2)) * F.cos(F.radians(y1)) * F.cos(F.radians(y2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(F.pow(F.sin(F.radians(y2 - y1) / 2), F.lit(2)) + across)))


def _with_cell(points: DataFrame) -> DataFrame:
    """The cell of each point at its ``level``; a level's cells are half as wide as the last one's."""
    return points.withColumns({f"c{a}": F.floor((F.col(a) + 1) * F.pow(F.lit(2.0), F.col("level") - 1)) for a in AXES})


def nearest_places(places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other places of each place: ``x, y, nx, ny, km``.

    ``places`` has ``x`` (longitude) and ``y`` (latitude) in degrees, each pair once. Equal
    distances go by smaller ``ny``, then ``nx``. Where a cell holds more than ``k`` places, the
    neighbours of each are at most its diagonal away, so the cells twice as wide around the place
    hold them all.
    """
    lat, lon = F.radians("y"), F.radians("x")
    points = places.select("x", "y", (F.cos(lat) * F.cos(lon)).alias("u"), (F.cos(lat) * F.sin(lon)).alias("v"), F.sin(lat).alias("w"))
    cells = _with_cell(points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST)))))
    full = cells.groupBy(*CELL).count().where(F.col("count") > k).select(*CELL)
    finest = cells.join(full, CELL, "left_semi").groupBy("x", "y").agg(F.max("level").alias("finest"))
    level = F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0))
    asking = _with_cell(points.join(finest, ["x", "y"], "left").withColumn("level", level)).select("x", "y", *CELL)
    for c in CELL[1:]:
        asking = asking.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    found = asking.join(cells.select(F.col("x").alias("nx"), F.col("y").alias("ny"), *CELL), CELL)
    found = found.where("x <> nx or y <> ny").select("x", "y", "nx", "ny", distance_km(*map(F.col, ("x", "y", "nx", "ny"))).alias("km"))
    by_distance = Window.partitionBy("x", "y").orderBy("km", "ny", "nx")
    return found.withColumn("nth", F.row_number().over(by_distance)).where(F.col("nth") <= k).drop("nth")


def against_neighbours(values: DataFrame, k: int = 5) -> DataFrame:
    """Each place's monthly ``value`` beside the mean of its nearest neighbours in that month.

    ``values`` has ``x, y, month, value`` without missing values. ``neighbours`` says how many of
    the ``k`` have a value in the month; ``expected`` and ``difference`` are NULL where none has.
    """
    near = nearest_places(values.select("x", "y").distinct(), k)
    theirs = values.select(F.col("x").alias("nx"), F.col("y").alias("ny"), "month", F.col("value").alias("theirs"))
    means = near.join(theirs, ["nx", "ny"]).groupBy("x", "y", "month").agg(F.count("theirs").alias("neighbours"), F.avg("theirs").alias("expected"))
    return values.join(means, ["x", "y", "month"], "left").select(
        "x", "y", "month", "value", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "expected", (F.col("value") - F.col("expected")).alias("difference")
    )
