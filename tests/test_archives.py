"""Archive jobs against plain-Python unpacking and parsing of the same stored bytes."""

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import duckdb
import pytest

from test_downloads import py_cells, py_lines, valid_date
from wxframe import schema as S
from wxframe.functions.numbers import NUMBER_PATTERN
from wxframe.plans import archives as AR

NUM = re.compile(NUMBER_PATTERN)


def py_number(cell):
    if cell is None:
        return None
    t = cell.strip(" ")
    if not NUM.match(t):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


def stored_archives(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT archive_id, archive, year, created_at, content FROM '{folder}/archives.parquet'").fetchall()


def py_members(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return [(i.filename, z.read(i)) for i in z.infolist()]
    except Exception:
        return None


def current(rows):
    best = {}
    for r in rows:
        k = r[1]
        if k not in best or (r[3], r[0]) > (best[k][3], best[k][0]):
            best[k] = r
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_members_and_versions(spark, tables, scale):
    folder = tables(scale)
    rows = stored_archives(folder)
    got = sorted((r.archive_id, r.member, r.bytes, r.station_file, r.readable)
                 for r in AR.archive_members(spark, folder).collect())
    want = []
    for aid, _, _, _, content in rows:
        m = py_members(content)
        if m is None:
            want.append((aid, None, None, None, False))
        elif not m:
            want.append((aid, None, None, None, True))
        else:
            want += [(aid, n, len(b), "/" not in n and n.endswith(".csv"), True) for n, b in m]
    assert got == sorted(want, key=lambda t: (t[0], t[1] or ""))
    cur = current(rows)
    versions = {r.archive: (r.archive_id, r.versions, list(r.replaced))
                for r in AR.latest_archive_versions(spark, folder).collect()}
    assert versions == {k: (v[0], sum(1 for r in rows if r[1] == k),
                            sorted(r[0] for r in rows if r[1] == k and r[0] != v[0])) for k, v in cur.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_analyze_archives_matches_python(spark, tables, scale, tmp_path):
    folder = tables(scale)
    sums = defaultdict(lambda: [0.0, 0, 0])
    for aid, name, _, _, content in current(stored_archives(folder)).values():
        for member, body in py_members(content) or []:
            if "/" in member or not member.endswith(".csv"):
                continue
            lines = py_lines(body)
            if not lines or py_cells(lines[0]) != list(S.COLUMNS):
                continue
            for line in lines[1:]:
                if line == "":
                    continue
                c = py_cells(line)
                if c == list(S.COLUMNS) or len(c) != 125 or not valid_date(c[1]):
                    continue
                key = (c[2], c[3], c[1][:7])
                v = py_number(c[10] if c[10] != "" else None)
                sums[key][2] += 1
                if v is not None:
                    sums[key][0] += v
                    sums[key][1] += 1
    want = sorted((k[0], k[1], k[2], round(s / n, 6) if n else None, r) for k, (s, n, r) in sums.items())
    got = sorted((r.lat, r.lon, r.month, None if r.DryBulbTemperature is None else round(r.DryBulbTemperature, 6), r.rows)
                 for r in AR.analyze_archives(spark, folder, str(tmp_path / "a")).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_read_archives_lines(spark, tables, scale, tmp_path):
    folder = tables(scale)
    want = []
    for aid, name, _, _, content in stored_archives(folder):
        for member, body in py_members(content) or []:
            if "/" not in member and member.endswith(".csv"):
                want += [(aid, member, i + 1, line) for i, line in enumerate(py_lines(body))]
    got = [(r.archive_id, r.member, r.line_no, r.line)
           for r in AR.read_archives(spark, folder, str(tmp_path / "r")).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_archive_summary_matches_python(spark, tables, scale, tmp_path):
    folder = tables(scale)
    want = {}
    for aid, name, _, _, content in current(stored_archives(folder)).values():
        members = py_members(content)
        if members is None:
            want[name] = (aid, False, 0, 0, 0, 0, 0, 0)
            continue
        read = rejected = rows = quarantined = 0
        stations, months = set(), set()
        for member, body in members:
            if "/" in member or not member.endswith(".csv"):
                continue
            read += 1
            lines = py_lines(body)
            if not lines or py_cells(lines[0]) != list(S.COLUMNS):
                rejected += 1
                continue
            for line in lines[1:]:
                if line == "":
                    continue
                c = py_cells(line)
                if c == list(S.COLUMNS):
                    continue
                if len(c) != 125 or not valid_date(c[1]):
                    quarantined += 1
                else:
                    rows += 1
                    stations.add(c[0])
                    months.add(c[1][:7])
        want[name] = (aid, True, read, rejected, rows, quarantined, len(stations), len(months))
    got = {r.archive: tuple(r)[1:] for r in AR.archive_observation_summary(spark, folder, str(tmp_path / "s")).collect()}
    assert got == want


def test_ingest_packs_sampled_latest_fetches(spark, tables, tmp_path):
    from wxframe.plans import ingest as I
    from wxframe.plans import listings as LJ

    folder = tables("sf0.1")
    out = tmp_path / "zips"
    manifest = I.ingest_year_archives(spark, folder, str(out), seed=11).collect()
    drawn = LJ.sample_links(spark, folder, seed=11).collect()
    targets = {r.year: r for r in spark.read.parquet(f"{folder}/targets.parquet").collect()}
    con = duckdb.connect()
    fetched = {u: (d, b) for u, d, b in con.execute(f"""
        SELECT url, arg_max(download_id, (fetched_at, download_id)), arg_max(content, (fetched_at, download_id))
        FROM '{folder}/downloads.parquet' WHERE status = 200 GROUP BY url""").fetchall()}
    want = {}
    for r in drawn:
        url = targets[r.year].listing_url + r.href
        if url in fetched:
            want[(r.year, r.href.rsplit("/", 1)[-1])] = url
    assert {(r.year, r.member): r.url for r in manifest} == want
    for r in manifest:
        with zipfile.ZipFile(out / r.archive) as z:
            assert z.read(r.member) == fetched[r.url][1]
            assert r.bytes == len(fetched[r.url][1])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_latest_versions_sql(spark, tables, scale):
    from conftest import assert_same
    from wxframe.plans import archives_sql as AQ

    folder = tables(scale)
    assert_same(AR.latest_archive_versions(spark, folder), AQ.LATEST_ARCHIVE_VERSIONS, folder, ("archives",))


def test_years_are_mapped_from_all_listed_files(spark, tables, tmp_path):
    """Against the listed fetches read one by one."""
    import csv
    from html.parser import HTMLParser

    from wxframe import schema as S
    from wxframe.plans import ingest as I

    folder = tables("sf0.1")
    targets, listings, downloads = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("targets", "listings", "downloads"))
    want = {}
    for t in targets:
        pages = [p for p in listings if p.year == t.year and p.status == 200]
        if not pages:
            continue
        hrefs = set()

        class Links(HTMLParser):
            def handle_starttag(self, tag, attrs):
                if tag == "a" and (dict(attrs).get("href") or "").endswith(".csv"):
                    hrefs.add(dict(attrs)["href"])

        Links().feed(max(pages, key=lambda p: (p.fetched_at, p.page_id)).html)
        good = [d for d in downloads if d.status == 200 and d.content is not None and d.url in {t.listing_url + h for h in hrefs}]
        newest = {}
        for d in sorted(good, key=lambda d: (d.fetched_at, d.download_id)):
            newest[d.url.rsplit("/", 1)[-1]] = d
        months = {}
        for d in newest.values():
            lines = list(csv.reader(io.StringIO(bytes(d.content).decode("utf-8-sig"))))
            if not lines or tuple(lines[0]) != S.COLUMNS:
                continue
            for cells in lines[1:]:
                try:
                    assert len(cells) == 125 and len(cells[1]) == 19 and cells[1][10] == "T" and dt.datetime.fromisoformat(cells[1])
                except (AssertionError, ValueError):
                    continue
                number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cells[10].strip())
                if number:
                    months.setdefault((cells[2], cells[3]), {}).setdefault(cells[1][:7], []).append(float(number[0]))
        for place, means in months.items():
            want[(t.year, *place)] = sum(sum(v) / len(v) for v in means.values()) / len(means)
    got = {(r.year, r.lat, r.lon): r for r in I.ingest_and_map_years(spark, folder, str(tmp_path)).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    for key, value in want.items():
        of_year = [v for k, v in want.items() if k[0] == key[0]]
        row, lo, hi = got[key], min(of_year), max(of_year)
        shade = (value - lo) / (hi - lo) if hi > lo else 0
        assert [row.x, row.y, row.value, row.lo, row.hi, row.shade] == pytest.approx([float(key[2]), float(key[1]), value, lo, hi, shade])
