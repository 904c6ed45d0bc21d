"""Link extraction against the standard library's HTML parser, and the seeded sample."""

from html.parser import HTMLParser

import duckdb
import pytest
from pyspark.sql import functions as F

from wxframe.operators import links as L
from wxframe.plans import listings as LJ


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []
        self.anchors = 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.anchors += 1
            values = [v for k, v in attrs if k == "href"]
            if values:
                self.hrefs.append(values[-1] if values[-1] is not None else "")


def parse(html):
    p = _Anchors()
    p.feed(html)
    p.close()
    return p


# An invented listing page with every anchor form the extractor must handle.
PAGE = """<html><body><a name="top">top</a>
<a href="A.csv">A</a><a href="A.csv">A again</a>
<a class="f" href='sub/B.csv'>B</a>
<A HREF="C.CSV">C</A> <a href="D.csv?v=1">D</a> <a href="../">up</a>
<!-- <a href="hidden.csv">gone</a> -->
<a href=E.csv>E</a>
<a href="?C=D;O=A&amp;P=*.csv">sort</a>
<a title="x > y" href="F.csv">F</a>
<abbr href="no.csv">not an anchor</abbr>
</body></html>"""


def test_made_up_page(spark):
    pages = spark.createDataFrame([(1, 2022, PAGE)], "page_id bigint, year int, html string")
    got = [(r.pos, r.href) for r in L.extract_links(pages).orderBy("pos").collect()]
    want = list(enumerate(parse(PAGE).hrefs))
    assert got == want
    assert [h for _, h in got] == [
        "A.csv", "A.csv", "sub/B.csv", "C.CSV", "D.csv?v=1", "../", "E.csv",
        "?C=D;O=A&P=*.csv", "F.csv",
    ]
    csv = [r.href for r in L.filter_links(L.extract_links(pages)).orderBy("pos").collect()]
    assert csv == ["A.csv", "A.csv", "sub/B.csv", "E.csv", "?C=D;O=A&P=*.csv", "F.csv"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_stored_pages_match_html_parser(spark, tables, scale):
    folder = tables(scale)
    con = duckdb.connect()
    pages = con.execute(
        f"SELECT page_id, html FROM '{folder}/listings.parquet' WHERE status = 200 AND html IS NOT NULL"
    ).fetchall()
    want = sorted((pid, i, h) for pid, html in pages for i, h in enumerate(parse(html).hrefs))
    got = sorted((r.page_id, r.pos, r.href) for r in LJ.extract_links(spark, folder).collect())
    assert got == want
    counts = {r.page_id: r for r in LJ.link_counts_per_page(spark, folder).collect()}
    for pid, html in pages:
        p = parse(html)
        csv = [h for h in p.hrefs if h.endswith(".csv")]
        row = counts[pid]
        assert (row.anchors, row.links, row.csv_links, row.repeated_csv) == (
            p.anchors, len(p.hrefs), len(csv), len(csv) - len(set(csv)))


def test_sample_exact_size_and_repeatable(spark):
    rows = [(7, 2022, i, f"S{i % 40}.csv") for i in range(100)] + [(8, 2023, i, f"T{i}.csv") for i in range(3)]
    cands = spark.createDataFrame(rows, "page_id bigint, year int, pos int, href string")
    a = L.sample_links(cands, 10, seed=5)
    b = L.sample_links(cands.repartition(7), 10, seed=5)
    ka = sorted((r.year, r.pos) for r in a.collect())
    kb = sorted((r.year, r.pos) for r in b.collect())
    assert ka == kb
    assert sum(1 for y, _ in ka if y == 2022) == 10
    assert sum(1 for y, _ in ka if y == 2023) == 3
    assert len(set(ka)) == len(ka)
    c = sorted((r.year, r.pos) for r in L.sample_links(cands, 10, seed=6).collect())
    assert c != ka


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_links_job(spark, tables, scale):
    folder = tables(scale)
    drawn = LJ.sample_links(spark, folder, seed=1).collect()
    cands = LJ.current_csv_links(spark.read.parquet(f"{folder}/listings.parquet")).collect()
    by_year = {}
    for r in cands:
        by_year.setdefault(r.year, set()).add((r.page_id, r.pos, r.href))
    for y, c in by_year.items():
        d = [(r.page_id, r.pos, r.href) for r in drawn if r.year == y]
        assert len(d) == min(10, len(c)) and set(d) <= c and len(set(d)) == len(d)


def _page(hrefs):
    return "<html>" + "".join(f'<a href="{h}">{h}</a>' for h in hrefs) + "</html>"


def test_listing_history_jobs(spark, tables, tmp_path):
    # Invented listings: year 2022 fetched three times (one failure), 2023 once, 2024 only as 404.
    import datetime as dt

    import shutil

    folder = tables("sf0.1")
    work = tmp_path / "tables"
    work.mkdir()
    for t in ("targets", "downloads"):
        shutil.copy(f"{folder}/{t}.parquet", work / f"{t}.parquet")
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, 2022, "u", t0, 200, _page(["A.csv", "B.csv", "B.csv", "x.CSV"])),
        (2, 2022, "u", t0 + dt.timedelta(days=1), 503, None),
        (3, 2022, "u", t0 + dt.timedelta(days=2), 200, _page(["B.csv", "C.csv", "D.csv?v=1", "C.csv"])),
        (4, 2023, "u", t0, 200, _page(["E.csv"])),
        (5, 2024, "u", t0, 404, "<html>not found</html>"),
    ]
    spark.createDataFrame(rows, "page_id bigint, year int, url string, fetched_at timestamp_ntz, status int, html string") \
        .write.parquet(str(work / "listings.parquet"))
    new = sorted(tuple(r) for r in LJ.new_links_between_fetches(spark, str(work)).collect())
    assert new == [(2022, 3, 1, "C.csv")]
    status = {r.year: tuple(r)[1:] for r in LJ.listing_status_by_year(spark, str(work)).collect()}
    assert status[2022] == (3, 2, t0 + dt.timedelta(days=2), 3, 2)
    assert status[2023] == (1, 1, t0, 1, 1)
    assert status[2024] == (1, 0, None, 0, 0)
    assert status[2019] == (0, 0, None, 0, 0)
    missing = {(r.year, r.href): (r.attempts, r.last_status) for r in LJ.missing_station_files(spark, str(work)).collect()}
    assert set(missing) == {(2022, "B.csv"), (2022, "C.csv"), (2023, "E.csv")}
    assert all(v == (0, None) for v in missing.values())
    drawn = LJ.sample_links(spark, str(work), seed=3).collect()
    assert sorted((r.year, r.href) for r in drawn) == [(2022, "B.csv"), (2022, "C.csv"), (2022, "C.csv"), (2023, "E.csv")]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_html_parser_path_agrees(spark, tables, scale):
    pages = L.good_pages(spark.read.parquet(f"{tables(scale)}/listings.parquet"))
    a = sorted(map(tuple, L.extract_links(pages).collect()))
    b = sorted(map(tuple, L.extract_links(pages, parser="html").collect()))
    assert a == b


def test_html_parser_path_on_script(spark):
    # An invented page whose script body holds text that looks like an anchor.
    page = """<html><script>var s = "<a href='x.csv'>";</script><a href="y.csv">y</a></html>"""
    pages = spark.createDataFrame([(1, 2022, page)], "page_id bigint, year int, html string")
    assert [r.href for r in L.extract_links(pages, parser="html").collect()] == parse(page).hrefs == ["y.csv"]


def test_short_comments_hide_no_links(spark):
    page = '<!--><a href="1.csv"></a><!---><a href="2.csv"></a><!----><a href="3.csv"></a><!-- > <a href="4.csv"> --><a href="5.csv">'
    found = spark.createDataFrame([(page,)], "html string").select(L.raw_links(F.col("html"))).first()[0]
    assert [v.strip('"') for v in found] == ["1.csv", "2.csv", "3.csv", "5.csv"]
