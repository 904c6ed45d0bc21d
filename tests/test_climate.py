"""Climate jobs against SQL on the stored tables, and on small rows made up here for the hard cases."""

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from wxframe import schema as S
from wxframe.operators import climate, estimates, neighbours
from wxframe.plans import climate as CL
from wxframe.plans import climate_sql as CQ

JOBS = [
    (CL.neighbour_check, CQ.NEIGHBOUR_CHECK),
    (CL.station_history, CQ.STATION_HISTORY),
    (CL.temperature_trends, CQ.TEMPERATURE_TRENDS),
    (CL.recover_remark_temperatures, CQ.RECOVER_REMARK_TEMPERATURES),
    (CL.wind_rose, CQ.WIND_ROSE),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_job_equals_sql(spark, tables, job, sql, scale):
    assert_same(job(spark, tables(scale)), sql, tables(scale))


def observations(spark, rows):
    """Observation records with only the named cells filled."""
    fields = sorted({f for r in rows for f in r})
    table = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ", ".join(f"{f} string" for f in fields))
    return table.select(*[F.col(c) if c in fields else F.lit(None).cast("string").alias(c) for c in S.COLUMNS])


def brute_neighbours(places, k):
    def km(a, b):
        (x1, y1), (x2, y2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
        h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    return {(*p, *q) for p in places for q in sorted((q for q in places if q != p), key=lambda q: (round(km(p, q), 6), q[1], q[0]))[:k]}


@pytest.mark.parametrize("n", [1, 4, 300])
def test_neighbours_across_date_line_and_poles(spark, n):
    rng = random.Random(n)
    spots = [
        lambda: (rng.choice([-1, 1]) * rng.uniform(179, 180), rng.uniform(-10, 10)),
        lambda: (rng.uniform(-180, 180), rng.choice([-1, 1]) * rng.uniform(88, 90)),
        lambda: (10 + rng.random() / 1000, 50 + rng.random() / 1000),
        lambda: (rng.uniform(-180, 180), rng.uniform(-60, 60)),
    ]
    places = sorted({spots[i % 4]() for i in range(n)})
    got = neighbours.nearest_places(spark.createDataFrame(places, "x double, y double"), 3).collect()
    assert len(got) == len(places) * min(3, len(places) - 1)
    assert {(r.x, r.y, r.nx, r.ny) for r in got} == brute_neighbours(places, 3)


def test_wind_sectors(spark):
    winds = [("010", "0"), ("VRB", " 0 "), (None, "0"), ("VRB", "5"), (" VRB ", "5"), ("11.25", "5"), ("11.24", "5"), ("348.75", "5"),
             ("360", "7"), ("000", "5"), ("361", "5"), ("-1", "5"), ("90", "-1"), ("90", "5s"), (None, "5"), ("90", None)]
    obs = observations(spark, [{"LATITUDE": "1", "LONGITUDE": "2", "HourlyWindDirection": d, "HourlyWindSpeed": s} for d, s in winds])
    got = {r.sector: (r.readings, r.speed, round(r.share, 9)) for r in climate.wind_rose(obs).collect()}
    assert got == {"calm": (3, 0.0, 0.3), "variable": (2, 5.0, 0.2), "NNE": (1, 5.0, 0.1), "N": (4, 5.5, 0.4)}


@pytest.mark.parametrize("remark, celsius", [
    ("MET10 METAR KXYZ 011251Z 10SM 12/08 A2992 RMK AO2", 12), ("METAR M05/M11 01/02", -5), ("METAR -5/3", -5),
    ("METAR KXYZ RMK 12/08", None), ("12/08 METAR RMK", None), ("metar 12/08", None), ("METAR 1/4SM 112/08 12/ 7/M01", 7),
    ("RMK x METAR 3/2 RMK", 3), ("", None), (None, None), ("METAR", None), ("METAR  00/00", 0),
])
def test_remark_temperature(spark, remark, celsius):
    got = spark.createDataFrame([(remark,)], "REM string").select(climate.remark_temperature()).first()[0]
    assert got == (None if celsius is None else celsius * 9 / 5 + 32)


def test_history_fills_gaps_across_months(spark):
    cells = [("2020-01-30", None, "1"), ("2020-01-31", "A", "1"), ("2020-02-01", None, None), ("2020-02-02", None, "1"), ("2020-03-01", "a", "1"),
             ("2020-03-01", "a", "1"), ("2020-05-01", "A", "1"), ("2020-05-02", None, "1.0")]
    obs = observations(spark, [{"STATION": "s", "DATE": f"{d}T00:00:00", "NAME": n, "ELEVATION": e, "LATITUDE": "1"} for d, n, e in cells])
    got = [(r.version, r.name, r.elevation, f"{r.valid_from:%m-%d}", r.valid_to and f"{r.valid_to:%m-%d}", r.rows)
           for r in climate.station_history(obs).orderBy("version").collect()]
    assert got == [(1, None, "1", "01-30", "01-31", 1), (2, "A", "1", "01-31", "03-01", 3), (3, "a", "1", "03-01", "05-01", 2),
                   (4, "A", "1", "05-01", "05-02", 1), (5, "A", "1.0", "05-02", None, 1)]


def test_history_orders_only_months_that_change(spark):
    days = [("2020-01-%02d" % d, "A") for d in range(1, 31)] + [("2020-02-01", "A"), ("2020-02-02", "B"), ("2020-02-02", "B"), ("2020-02-03", "A")]
    obs = observations(spark, [{"STATION": "s", "DATE": f"{d}T00:00:00", "NAME": n, "LATITUDE": "1"} for d, n in days])
    history = climate.station_history(obs)
    assert [(r.name, r.rows) for r in history.orderBy("version").collect()] == [("A", 31), ("B", 2), ("A", 1)]
    assert "LeftSemi" in history._jdf.queryExecution().optimizedPlan().toString()


def test_trend_ignores_season_gaps_and_level(spark):
    means = [("a", "b", f"{y}-{m:02}", 20 * math.sin(m) + (12 * y + m) * 0.01 + 1e6) for y in range(2010, 2020) for m in range(1, 13) if (y * m) % 5]
    means += [("c", "d", f"2020-{m:02}", float(m)) for m in range(1, 13)] + [("e", "f", "2020-01", None)]
    got = climate.temperature_trends(spark.createDataFrame(means, "lat string, lon string, month string, t double"), "t").collect()
    trends = {r.lat: r.trend for r in got}
    assert trends.keys() == {"a", "c"} and trends["c"] is None and math.isclose(trends["a"], 1.2, rel_tol=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_beat_the_mean_and_repeat(spark, tables, tmp_path, scale):
    got = CL.estimate_missing_months(spark, tables(scale), f"{tmp_path}/a", seed=3)
    rows = rows_of(got)
    assert all(math.isfinite(r[5]) for r in rows)
    months = {r[2] for r in rows}
    assert len(rows) == len(months) * len({r[:2] for r in rows})
    held, known = [r for r in rows if r[4]], [r for r in rows if r[3] is not None and not r[4]]
    assert 0.05 <= len(held) / (len(held) + len(known)) <= 0.15
    rms = lambda errors: math.sqrt(sum(e * e for e in errors) / len(errors))
    mean = sum(r[3] for r in known) / len(known)
    error, guess = rms([r[5] - r[3] for r in held]), rms([mean - r[3] for r in held])
    assert error <= 0.6 * guess
    told = spark.read.parquet(f"{tmp_path}/a/error").first()
    assert (told.rows, round(told.error, 6), round(told.error_of_mean, 6)) == (len(held), round(error, 6), round(guess, 6))
    unseen = spark.createDataFrame([("x", None, "2031-07")], "lat string, lon string, month string")
    assert math.isfinite(estimates.estimate(spark, unseen, f"{tmp_path}/a/model").first().estimate)


def test_nothing_learned_from_held_out_rows(spark, tmp_path):
    monthly = [(f"{i}", f"{i}", f"2020-{m:02}", float(i + m)) for i in range(30) for m in range(1, 13)]
    grid = estimates.hold_out(estimates.monthly_grid(spark.createDataFrame(monthly, "lat string, lon string, month string, t double"), "t"), 1)
    wild = grid.withColumn("observed", F.when(F.col("held_out"), 1e6).otherwise(F.col("observed")))
    made = []
    for name, table in (("a", grid), ("b", wild)):
        estimates.learn(table.where("observed is not null and not held_out"), f"{tmp_path}/{name}")
        made.append([round(r.estimate, 6) for r in estimates.estimate(spark, table, f"{tmp_path}/{name}").orderBy("lat", "month").collect()])
    assert made[0] == made[1]
