"""Golden cases: a small invented station set with known monthly means, location means and shades,
and the edge cases of lenient numbers, measure tokens and strict dates."""

import pytest
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.numbers import cell_kind, to_number
from wxframe.functions.times import observed_at, parse_date
from wxframe.operators import aggregates as A
from wxframe.operators import readings as R
from wxframe.plans import observations as O

# Invented stations: temp is HourlyDryBulbTemperature, wind is HourlyWindSpeed.
GOLDEN = [
    ("A", "2022-01-01T00:00:00", "10.5", "-20.25", "10", "4"),
    ("A", "2022-01-15T12:00:00", "10.5", "-20.25", "20", None),
    ("A", "2022-01-20T06:00:00", "10.5", "-20.25", "45s", "8"),
    ("A", "2022-01-31T23:59:00", "10.5", "-20.25", "30", "*"),
    ("A", "2022-02-01T00:00:00", "10.5", "-20.25", "40", "2"),
    ("A", "2022-03-01T00:00:00", "10.5", "-20.25", None, "1"),
    ("B", "2022-01-02T00:00:00", "-33.9", "151.2", "-5", "0"),
    ("B", "2022-01-02T00:00:00", "-33.9", "151.2", "-5", "0"),
    ("C", "2022-01-03T00:00:00", "-33.9", "151.2", "1", "3"),
    ("D", "2022-01-04T00:00:00", "10.50", "-20.25", "8", "5"),
    ("E", "2022-01-05T00:00:00", "60.0", "5.0", "*", None),
]
HEADER_ROW = tuple(S.COLUMNS)


def observations_of(spark, rows, with_header=True):
    full = []
    for station, date, lat, lon, temp, wind in rows:
        cells = dict.fromkeys(S.COLUMNS)
        cells.update({"STATION": station, "DATE": date, "LATITUDE": lat, "LONGITUDE": lon,
                      "NAME": "ALPHA, XX" if station == "A" else None, "REPORT_TYPE": "FM-15",
                      "HourlyDryBulbTemperature": temp, "HourlyWindSpeed": wind})
        full.append(tuple(cells[c] for c in S.COLUMNS))
    if with_header:
        full.insert(3, HEADER_ROW)
    return spark.createDataFrame(full, S.OBSERVATION_SCHEMA)


MEASURES = ["HourlyDryBulbTemperature", "HourlyWindSpeed"]
LABELS = ["DryBulbTemperature", "WindSpeed"]


def test_monthly_means(spark):
    obs = R.drop_header_rows(observations_of(spark, GOLDEN))
    monthly = O.monthly_wide(obs, MEASURES)
    got = {(r.lat, r.lon, r.month): (r.DryBulbTemperature, r.WindSpeed) for r in monthly.collect()}
    assert got == {
        ("10.5", "-20.25", "2022-01"): (20.0, 6.0),
        ("10.5", "-20.25", "2022-02"): (40.0, 2.0),
        ("10.5", "-20.25", "2022-03"): (None, 1.0),
        ("-33.9", "151.2", "2022-01"): (-3.0, 1.0),
        ("10.50", "-20.25", "2022-01"): (8.0, 5.0),
        ("60.0", "5.0", "2022-01"): (None, None),
    }


def test_series_keep_repeats_and_order(spark):
    obs = R.drop_header_rows(observations_of(spark, GOLDEN))
    series = {(r.lat, r.lon): r for r in A.location_series(R.project_readings(obs), ["DryBulbTemperature"]).collect()}
    b = series[("-33.9", "151.2")]
    assert b.readings == 3 and [e.DryBulbTemperature for e in b.series] == ["-5", "-5", "1"]
    a = series[("10.5", "-20.25")]
    assert [e.DryBulbTemperature for e in a.series] == ["10", "20", "45s", "30", "40", None]
    monthly = O.monthly_wide(obs, ["HourlyDryBulbTemperature"])
    ms = {(r.lat, r.lon): r for r in A.monthly_series(monthly, ["DryBulbTemperature"]).collect()}
    assert [(e.month, e.DryBulbTemperature) for e in ms[("10.5", "-20.25")].series] == [
        ("2022-01", 20.0), ("2022-02", 40.0), ("2022-03", None)]


NUMBERS = [("45", 45.0), ("-3.5", -3.5), ("+5", 5.0), ("  12 ", 12.0), ("1e3", 1000.0), (".5", 0.5),
           ("5.", 5.0), ("", None), ("45s", None), ("10V", None), ("*", None), ("T", None),
           ("VRB", None), ("12d", None), ("12f", None), ("nan", None), ("inf", None),
           ("1_000", None), ("0x10", None), ("1e999", None), (None, None)]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBERS], "c string")
    got = [r.v for r in df.select(to_number("c").alias("v")).collect()]
    assert got == [v for _, v in NUMBERS]


def test_cell_kinds(spark):
    cells = ["45", " 10.00V", "*", "T", "VRB", "", None, "nan", "45s", "1e999", "t"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.k for r in df.select(cell_kind("c").alias("k")).collect()]
    assert got == ["number", "flagged", "star", "trace", "variable", "empty", "empty", "other",
                   "flagged", "other", "other"]


@pytest.mark.parametrize("tokens,want", [
    (S.DEFAULT_TOKENS, ["HourlyDryBulbTemperature"]),
    (["temperature"], ["HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature"]),
    (["WindSpeed", "drybulb"], ["HourlyDryBulbTemperature", "HourlyWindSpeed"]),
    (["wind", "speed"], ["HourlyWindDirection", "HourlyWindGustSpeed", "HourlyWindSpeed"]),
])
def test_select_measures(tokens, want):
    assert R.select_measures(tokens) == want


def test_select_nothing_is_an_error():
    with pytest.raises(ValueError):
        R.select_measures(["DailySnowfall"])


def test_dates_strict_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2022-03-13T02:30:00",)], "d string")
        assert str(df.select(observed_at("d").alias("t")).collect()[0].t) == "2022-03-13 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    bad = spark.createDataFrame([("2022-02-30T00:00:00",), ("2022-01-05 01:02:03",), ("2022-1-05T01:02:03",)], "d string")
    assert [r.t for r in bad.select(parse_date("d").alias("t")).collect()] == [None, None, None]
    for d in ["2022-02-30T00:00:00", "2022-01-05 01:02:03"]:
        rows = list(GOLDEN) + [("Z", d, "1.0", "2.0", "1", "1")]
        obs = R.drop_header_rows(observations_of(spark, rows))
        with pytest.raises(Exception):
            O.monthly_wide(obs, MEASURES).collect()


def test_results_ignore_partitioning(spark):
    obs = R.drop_header_rows(observations_of(spark, GOLDEN))
    a = sorted(map(tuple, O.location_wide(obs, MEASURES).collect()), key=repr)
    b = sorted(map(tuple, O.location_wide(obs.repartition(5).sortWithinPartitions(F.rand(3)), MEASURES).collect()), key=repr)
    assert a == b
