"""Spark's CSV source with the fixed layout: exact round trip, header check, dirty lines."""

import pytest

from conftest import assert_same
from wxframe import schema as S
from wxframe.operators import readings as R
from wxframe.sources import stationcsv as C


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_round_trip(spark, tables, scale, tmp_path):
    folder = tables(scale)
    out = str(tmp_path / "csv")
    C.write_observations(spark.read.parquet(f"{folder}/observations.parquet").repartition(3), out)
    assert_same(C.read_observations(spark, out), "SELECT * FROM observations", folder)


def _line(cells):
    return ",".join('"%s"' % c.replace('"', '""') if c is not None else "" for c in cells)


def test_dirty_file(spark, tmp_path):
    # An invented station file with a repeated header, a bare empty cell and a short row.
    row = ["1", "2022-01-01T00:00:00", "10.5", "-20.25", "1", 'A, "B"', "FM-15", "7"] + [None] * 117
    short = ["1", "2022-01-02T00:00:00", "10.5"]
    text = "\r\n".join([_line(S.COLUMNS), _line(row), _line(S.COLUMNS), _line(short)]) + "\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(text)
    df = R.drop_header_rows(C.read_observations(spark, str(tmp_path / "in")))
    rows = df.orderBy("DATE").collect()
    assert len(rows) == 2
    assert rows[0].NAME == 'A, "B"' and rows[0].HourlyDryBulbTemperature is None
    assert rows[1].LATITUDE == "10.5" and rows[1].LONGITUDE is None


def test_mismatched_header_fails(spark, tmp_path):
    cols = list(S.COLUMNS)
    cols[2], cols[3] = cols[3], cols[2]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(_line(cols) + "\n" + _line(["1"] * 125) + "\n")
    with pytest.raises(Exception):
        C.read_observations(spark, str(tmp_path / "in")).collect()
