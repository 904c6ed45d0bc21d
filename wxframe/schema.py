"""The fixed layout of a station observation record.

Every station file carries the same 125 columns, all read as nullable text. The layout is
positional: a file whose header differs from it is rejected rather than remapped.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 125 column names of a Local Climatological Data station file, in file order.
COLUMNS: tuple[str, ...] = (
    "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE", "SOURCE",
    "HourlyAltimeterSetting", "HourlyDewPointTemperature", "HourlyDryBulbTemperature",
    "HourlyPrecipitation", "HourlyPresentWeatherType", "HourlyPressureChange",
    "HourlyPressureTendency", "HourlyRelativeHumidity", "HourlySkyConditions",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility",
    "HourlyWetBulbTemperature", "HourlyWindDirection", "HourlyWindGustSpeed", "HourlyWindSpeed",
    "Sunrise", "Sunset",
    "DailyAverageDewPointTemperature", "DailyAverageDryBulbTemperature",
    "DailyAverageRelativeHumidity", "DailyAverageSeaLevelPressure", "DailyAverageStationPressure",
    "DailyAverageWetBulbTemperature", "DailyAverageWindSpeed", "DailyCoolingDegreeDays",
    "DailyDepartureFromNormalAverageTemperature", "DailyHeatingDegreeDays",
    "DailyMaximumDryBulbTemperature", "DailyMinimumDryBulbTemperature", "DailyPeakWindDirection",
    "DailyPeakWindSpeed", "DailyPrecipitation", "DailySnowDepth", "DailySnowfall",
    "DailySustainedWindDirection", "DailySustainedWindSpeed", "DailyWeather",
    "MonthlyAverageRH", "MonthlyDaysWithGT001Precip", "MonthlyDaysWithGT010Precip",
    "MonthlyDaysWithGT32Temp", "MonthlyDaysWithGT90Temp", "MonthlyDaysWithLT0Temp",
    "MonthlyDaysWithLT32Temp", "MonthlyDepartureFromNormalAverageTemperature",
    "MonthlyDepartureFromNormalCoolingDegreeDays", "MonthlyDepartureFromNormalHeatingDegreeDays",
    "MonthlyDepartureFromNormalMaximumTemperature", "MonthlyDepartureFromNormalMinimumTemperature",
    "MonthlyDepartureFromNormalPrecipitation", "MonthlyDewpointTemperature",
    "MonthlyGreatestPrecip", "MonthlyGreatestPrecipDate", "MonthlyGreatestSnowDepth",
    "MonthlyGreatestSnowDepthDate", "MonthlyGreatestSnowfall", "MonthlyGreatestSnowfallDate",
    "MonthlyMaxSeaLevelPressureValue", "MonthlyMaxSeaLevelPressureValueDate",
    "MonthlyMaxSeaLevelPressureValueTime", "MonthlyMaximumTemperature", "MonthlyMeanTemperature",
    "MonthlyMinSeaLevelPressureValue", "MonthlyMinSeaLevelPressureValueDate",
    "MonthlyMinSeaLevelPressureValueTime", "MonthlyMinimumTemperature", "MonthlySeaLevelPressure",
    "MonthlyStationPressure", "MonthlyTotalLiquidPrecipitation", "MonthlyTotalSnowfall",
    "MonthlyWetBulb",
    "AWND", "CDSD", "CLDD", "DSNW", "HDSD", "HTDD", "DYTS", "DYHF",
    "NormalsCoolingDegreeDay", "NormalsHeatingDegreeDay",
    "ShortDurationEndDate005", "ShortDurationEndDate010", "ShortDurationEndDate015",
    "ShortDurationEndDate020", "ShortDurationEndDate030", "ShortDurationEndDate045",
    "ShortDurationEndDate060", "ShortDurationEndDate080", "ShortDurationEndDate100",
    "ShortDurationEndDate120", "ShortDurationEndDate150", "ShortDurationEndDate180",
    "ShortDurationPrecipitationValue005", "ShortDurationPrecipitationValue010",
    "ShortDurationPrecipitationValue015", "ShortDurationPrecipitationValue020",
    "ShortDurationPrecipitationValue030", "ShortDurationPrecipitationValue045",
    "ShortDurationPrecipitationValue060", "ShortDurationPrecipitationValue080",
    "ShortDurationPrecipitationValue100", "ShortDurationPrecipitationValue120",
    "ShortDurationPrecipitationValue150", "ShortDurationPrecipitationValue180",
    "REM", "BackupDirection", "BackupDistance", "BackupDistanceUnit", "BackupElements",
    "BackupElevation", "BackupEquipment", "BackupLatitude", "BackupLongitude", "BackupName",
    "WindEquipmentChangeDate",
)

assert len(COLUMNS) == 125 and len(set(COLUMNS)) == 125

STATION, DATE, LATITUDE, LONGITUDE, REPORT_TYPE = "STATION", "DATE", "LATITUDE", "LONGITUDE", "REPORT_TYPE"

# The family of columns that hold hourly measures; selection by token is restricted to it.
MEASURE_FAMILY = "hourly"

# Tokens the analytics jobs use unless told otherwise. Only the third one names an hourly column.
DEFAULT_TOKENS: tuple[str, ...] = ("LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature")

HOURLY_COLUMNS: tuple[str, ...] = tuple(c for c in COLUMNS if MEASURE_FAMILY in c.lower())

DRY_BULB = "HourlyDryBulbTemperature"

OBSERVATION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in COLUMNS])


def position(column: str) -> int:
    """0-based index of a column in the fixed layout."""
    return COLUMNS.index(column)
