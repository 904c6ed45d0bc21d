"""Station-file validation, outcomes and packing against plain-Python readings of the same bytes."""

import csv
import datetime as dt
import re
import zipfile

import duckdb
import pytest

from wxframe import schema as S
from wxframe.plans import downloads as D
from wxframe.sources import stationcsv as C

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")


def valid_date(s):
    if s is None or not DATE_RE.match(s):
        return False
    try:
        dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def py_lines(body: bytes):
    text = body.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    lines = re.split(r"\r?\n", text)
    if lines and lines[-1] == "":
        lines.pop()
    return lines


def py_cells(line):
    rows = list(csv.reader([line]))
    return rows[0] if rows else [""]


def py_validate(body: bytes):
    lines = py_lines(body)
    if not lines or py_cells(lines[0]) != list(S.COLUMNS):
        return "bad_header", 0, 0
    data = quarantined = 0
    for line in lines[1:]:
        cells = py_cells(line)
        if cells == list(S.COLUMNS):
            continue
        if len(cells) == 125 and valid_date(cells[1]):
            data += 1
        else:
            quarantined += 1
    return "ok", data, quarantined


def stored_downloads(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT download_id, name, status, content, url, fetched_at FROM '{folder}/downloads.parquet'"
    ).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_validate_matches_python(spark, tables, scale, tmp_path):
    folder = tables(scale)
    want = {r[0]: (r[1], *py_validate(r[3])) for r in stored_downloads(folder) if r[2] == 200}
    got = {r.download_id: (r.name, r.verdict, r.data_rows, r.quarantined_rows)
           for r in D.validate_station_files(spark, folder, str(tmp_path / "v")).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_outcomes(spark, tables, scale):
    folder = tables(scale)
    got = {r.download_id: (r.outcome, r.passed, r.bytes) for r in D.download_outcomes(spark, folder).collect()}
    for did, name, status, body, url, _ in stored_downloads(folder):
        if status is None:
            want = "timeout"
        elif status != 200:
            want = "http_error"
        else:
            lines = py_lines(body) if body is not None else []
            want = "ok" if lines and py_cells(lines[0]) == list(S.COLUMNS) else "not_csv"
        assert got[did] == (want, want == "ok", None if body is None else len(body))


def test_made_up_file(spark, tmp_path):
    # An invented station file: BOM, CRLF, a bare empty cell, a quoted comma and quote,
    # a repeated header, a short row and two bad dates.
    def row(date, name='PLACE, XX US', temp='10'):
        cells = ['"%s"' % c.replace('"', '""') for c in
                 ["123", date, "10.5", "-20.25", "1.0", name, "FM-15", "7", "", "", temp] + [""] * 114]
        cells[9] = ""  # left bare
        return ",".join(cells)
    header = C.HEADER_LINE
    lines = [header, row("2022-01-01T00:00:00", name='say "hi", x'), header,
             row("2022-02-30T00:00:00"), row("2022-01-05 01:02:03"), '"123","2022-01-01T00:00:00"',
             row("2022-01-02T00:00:00")]
    body = ("\ufeff" + "\r\n".join(lines) + "\r\n").encode()
    files = spark.createDataFrame([(1, "123.csv", bytearray(body))], "download_id bigint, name string, content binary")
    paths = D.validate_files(files, str(tmp_path / "v"))
    summary = spark.read.parquet(paths["files"]).collect()[0]
    assert (summary.verdict, summary.data_rows, summary.quarantined_rows) == ("ok", 2, 3)
    data = C.read_rows(spark, paths, C.DATA).orderBy("line_no").collect()
    assert [r.line_no for r in data] == [2, 7]
    assert data[0].NAME == 'say "hi", x'
    assert data[0].HourlyDewPointTemperature is None and data[0].HourlyAltimeterSetting == ""
    assert data[0].HourlyDryBulbTemperature == "10"
    q = C.read_rows(spark, paths, C.QUARANTINE).orderBy("line_no").collect()
    assert [r.line_no for r in q] == [4, 5, 6]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_pack_round_trip(spark, tables, scale, tmp_path):
    folder = tables(scale)
    out = tmp_path / "zips"
    manifest = D.pack_archives(spark, folder, str(out)).collect()
    con = duckdb.connect()
    want = con.execute(f"""
        SELECT l.year, d.name, arg_max(d.download_id, (d.fetched_at, d.download_id)),
               arg_max(octet_length(d.content), (d.fetched_at, d.download_id))
        FROM '{folder}/downloads.parquet' d JOIN '{folder}/listings.parquet' l USING (page_id)
        WHERE d.status = 200 AND d.content IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert sorted((r.year, r.member, r.download_id, r.bytes) for r in manifest) == sorted(want)
    bodies = {r[0]: r[3] for r in stored_downloads(folder)}
    for r in manifest:
        with zipfile.ZipFile(out / r.archive) as z:
            info = z.getinfo(r.member)
            assert info.compress_type == zipfile.ZIP_STORED
            assert z.read(r.member) == bodies[r.download_id]
    names = {r.archive for r in manifest}
    assert {p.name for p in out.iterdir() if p.name.endswith(".zip")} == names


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_quarantine_report(spark, tables, scale, tmp_path):
    folder = tables(scale)
    want = {}
    for did, name, status, body, _, _ in stored_downloads(folder):
        if status != 200:
            continue
        lines = py_lines(body) if body is not None else []
        if not lines or py_cells(lines[0]) != list(S.COLUMNS):
            want[(did, "first line is not the station header")] = (1, 1, 1)
            continue
        for i, line in enumerate(lines[1:], start=2):
            cells = py_cells(line)
            if cells == list(S.COLUMNS) or (len(cells) == 125 and valid_date(cells[1])):
                continue
            reason = (f"expected 125 cells, found {len(cells)}" if len(cells) != 125
                      else "DATE is not a valid yyyy-MM-ddTHH:mm:ss time")
            n, lo, hi = want.get((did, reason), (0, i, i))
            want[(did, reason)] = (n + 1, min(lo, i), max(hi, i))
    got = {(r.download_id, r.reason): (r.lines, r.first_line, r.last_line)
           for r in D.quarantine_report(spark, folder, str(tmp_path / "q")).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_outcomes_sql(spark, tables, scale):
    from conftest import assert_same
    from wxframe.plans import downloads_sql as DQ

    folder = tables(scale)
    assert_same(D.download_outcomes(spark, folder), DQ.DOWNLOAD_OUTCOMES, folder, ("downloads",))
    assert_same(D.latest_successful_downloads(spark, folder), DQ.LATEST_SUCCESSFUL_DOWNLOADS, folder, ("downloads",))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pack_sql(spark, tables, scale, tmp_path):
    from conftest import assert_same
    from wxframe.plans import downloads_sql as DQ

    folder = tables(scale)
    assert_same(D.pack_archives(spark, folder, str(tmp_path / "z")), DQ.PACK_ARCHIVES, folder, ("downloads", "listings"))
