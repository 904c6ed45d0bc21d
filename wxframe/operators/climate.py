"""Trends, wind roses and station histories: aggregates that keep a busy station off one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.numbers import to_number
from wxframe.functions.times import month_label, observed_at

SECTORS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")


def temperature_trends(monthly: DataFrame, label: str) -> DataFrame:
    """Per location, the change of its monthly means in degrees per decade.

    Least squares with a level of its own for each calendar month, so neither the yearly cycle
    nor missing months pass for a trend. That is the same as a common slope through the means of
    each calendar month after centring them, which needs only variances and covariances. The
    trend is NULL when no calendar month has means in two years.
    """
    means = monthly.where(F.col(label).isNotNull())
    year = F.substring("month", 1, 4).cast("double")
    same_month = means.groupBy("lat", "lon", F.substring("month", 6, 2).alias("of_year")).agg(
        F.count(label).alias("n"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.covar_pop(year, F.col(label)).alias("together"),
        F.var_pop(year).alias("spread"),
    )
    slope = F.try_divide(F.sum(F.col("n") * F.col("together")), F.sum(F.col("n") * F.col("spread")))
    return same_month.groupBy("lat", "lon").agg(
        F.sum("n").alias("months"), F.min("first").alias("first_month"), F.max("last").alias("last_month"), (10 * slope).alias("trend")
    )


def wind_rose(obs: DataFrame) -> DataFrame:
    """Per location and sector: readings, their mean speed and their share of the location's.

    Sectors are the sixteen directions, ``calm`` for no wind and ``variable`` for ``VRB``. Rows
    without a usable speed or direction don't count.
    """
    speed, direction = to_number("HourlyWindSpeed"), to_number("HourlyWindDirection")
    sector = (
        F.when(speed == 0, "calm")
        .when(F.trim("HourlyWindDirection") == "VRB", "variable")
        .when(direction.between(0, 360), F.get(F.array(*map(F.lit, SECTORS)), (F.floor((direction + 11.25) / 22.5) % 16).cast("int")))
    )
    counted = obs.select(F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"), F.when(speed >= 0, sector).alias("sector"), speed.alias("speed"))
    rose = counted.where("sector is not null").groupBy("lat", "lon", "sector").agg(F.count("speed").alias("readings"), F.avg("speed").alias("speed"))
    everywhere = F.sum("readings").over(Window.partitionBy("lat", "lon"))
    return rose.withColumn("share", F.col("readings") / everywhere)


def station_history(obs: DataFrame) -> DataFrame:
    """Dated versions of each station's name, coordinates and elevation.

    A version is a run of rows, in order of time, with the same four texts. A missing name or
    elevation is that of the row before. In most months a station's texts don't change, so such a
    month is one run, found by counting. Only the rows of the other months are put in order; those
    months are sent to every task, one small row each. The runs of the months are then joined up
    station by station.
    """
    texts = ["name", "lat", "lon", "elevation"]
    rows = obs.select(
        "STATION", observed_at(S.DATE).alias("ts"), F.col("NAME").alias("name"), F.col(S.LATITUDE).alias("lat"),
        F.col(S.LONGITUDE).alias("lon"), F.col("ELEVATION").alias("elevation"),
    ).withColumn("month", F.date_trunc("month", "ts"))
    months = rows.groupBy("STATION", "month", *texts).agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("rows"))
    months = months.withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("STATION", "month")))
    steady = months.where("kinds = 1").withColumn("part", F.lit(1).cast("long"))

    def runs(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        """Number the runs of equal texts, after filling names and elevations from earlier rows."""
        in_order = Window.partitionBy(*keys).orderBy(*order)
        filled = rows.withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in ("name", "elevation")} | {"place": F.row_number().over(in_order)})
        by_place = Window.partitionBy(*keys).orderBy("place")
        now = F.struct(*texts)
        changed = F.when(F.col("place") > 1, ~now.eqNullSafe(F.lag(now).over(by_place))).otherwise(F.lit(True))
        return filled.withColumn("run", F.sum(changed.cast("long")).over(by_place))

    mixed = months.where("kinds > 1").select(F.col("STATION").alias("of"), F.col("month").alias("in")).distinct()
    inside = F.col("STATION").eqNullSafe(F.col("of")) & F.col("month").eqNullSafe(F.col("in"))
    changing = rows.join(F.broadcast(mixed), inside, "left_semi")
    changing = changing.groupBy("STATION", "month", "ts", *texts).agg(F.count(F.lit(1)).alias("rows"))
    short = runs(changing, ["STATION", "month"], ["ts", *texts]).groupBy("STATION", "month", "run", *texts)
    short = short.agg(F.min("ts").alias("ts"), F.sum("rows").alias("rows")).withColumnRenamed("run", "part")
    short = short.unionByName(steady.select(*short.columns))
    whole = runs(short, ["STATION"], ["month", "part"]).groupBy("STATION", F.col("run").alias("version"), *texts)
    versions = whole.agg(F.min("ts").alias("valid_from"), F.sum("rows").alias("rows"))
    following = F.lead("valid_from").over(Window.partitionBy("STATION").orderBy("version"))
    return versions.select("STATION", "version", *texts, "valid_from", following.alias("valid_to"), "rows")


def remark_temperature(remark: str = "REM"):
    """Degrees Fahrenheit from the coded report in a remark, or NULL.

    The report runs from ``METAR`` to the next ``RMK``. Its first word such as ``12/08`` or
    ``M05/M11`` has temperature and dew point in whole degrees Celsius; ``M`` or ``-`` is minus.
    """
    words = F.split(remark, " ")
    report = F.slice(words, F.array_position(words, "METAR").cast("int") + 1, F.size(words))
    end = F.array_position(report, "RMK").cast("int")
    report = F.when(end > 0, F.slice(report, 1, F.greatest(end - 1, F.lit(0)))).otherwise(report)
    word = F.get(F.filter(report, lambda w: w.rlike(r"^[M-]?[0-9]{1,2}/[M-]?[0-9]{1,2}(?![\s\S])")), 0)
    celsius = F.replace(F.substring_index(word, "/", 1), F.lit("M"), F.lit("-")).cast("double")
    return F.when(F.array_position(words, "METAR") > 0, celsius * 9 / 5 + 32)


def monthly_means_with_remarks(obs: DataFrame, measure: str = S.DRY_BULB) -> DataFrame:
    """Monthly means per location, gaps filled from remarks: ``..., readings, recovered``."""
    own = to_number(measure)
    temperatures = obs.select(
        F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"), month_label(S.DATE).alias("month"),
        own.alias("own"), F.when(own.isNull(), remark_temperature()).alias("coded"),
    )
    value = F.coalesce("own", "coded")
    return temperatures.groupBy("lat", "lon", "month").agg(
        F.avg(value).alias("DryBulbTemperature"), F.count(value).alias("readings"), F.count("coded").alias("recovered")
    )
