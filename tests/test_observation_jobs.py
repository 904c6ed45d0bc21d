"""Observation jobs against independent SQL statements of their results, on the stored tables."""

import pytest

from conftest import assert_same
from wxframe import schema as S
from wxframe.plans import observations as O
from wxframe.plans import observations_sql as Q


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_added_jobs(spark, tables, scale):
    folder = tables(scale)
    assert_same(O.station_year_coverage(spark, folder), Q.STATION_YEAR_COVERAGE, folder)
    assert_same(O.series_rows(spark, folder), Q.SERIES_ROWS, folder)
    rows = O.series_rows(spark, folder).collect()
    keys = [(r.lat, r.lon, r.ts) for r in rows]
    assert keys == sorted(keys)
