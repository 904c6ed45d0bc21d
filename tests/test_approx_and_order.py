"""Queries without an exact SQL statement: late reports against a plain pass over storage order,
and the approximate aggregates against exact answers within their stated error."""

import datetime as dt
import math

import duckdb
import pyarrow.parquet as pq
import pytest

from conftest import duck_rows
from wxframe.plans import observations as O
from wxframe.plans import observations_sql as Q


def brute_late(path):
    t = pq.read_table(path, columns=["STATION", "LATITUDE", "DATE"]).to_pylist()
    latest, late = {}, []
    for i, r in enumerate(t):
        if r["LATITUDE"] == "LATITUDE":
            continue
        ts = dt.datetime.strptime(r["DATE"], "%Y-%m-%dT%H:%M:%S")
        before = latest.get(r["STATION"])
        if before is not None and ts < before:
            late.append((r["STATION"], i, r["DATE"], before))
        latest[r["STATION"]] = max(ts, before) if before else ts
    return sorted(late)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_locations_per_month(spark, tables, scale):
    folder = tables(scale)
    exact = dict(duckdb.connect().execute(f"""
        SELECT substr(DATE, 1, 7), count(DISTINCT (LATITUDE, LONGITUDE))
        FROM '{folder}/observations.parquet'
        WHERE LATITUDE IS DISTINCT FROM 'LATITUDE' AND {Q.DRY} IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.month: r.locations for r in O.approx_locations_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles(spark, tables, scale):
    folder = tables(scale)
    values = {}
    for lat, lon, measure, value, months in duck_rows(Q.LOCATION_MEANS_ALL_MEASURES, folder):
        if value is not None:
            values.setdefault(measure, []).append(value)
    got = O.approx_location_mean_quantiles(spark, folder).collect()
    assert {r.measure for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.measure])
        n = len(vs)
        assert r.locations == n
        ranks = [i for i, v in enumerate(vs) if math.isclose(v, r.value, rel_tol=1e-9, abs_tol=1e-12)]
        assert ranks
        lo, hi = ranks[0], ranks[-1]
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n
