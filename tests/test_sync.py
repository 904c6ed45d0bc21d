"""Keeping stored station files in step with listings, on an invented site."""

import datetime as dt
import sys

from pyspark import cloudpickle

from wxframe.functions.htmltext import _page_cells
from wxframe.plans import sync
from wxframe.sources.stationcsv import HEADER_LINE

# The fetcher below runs in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def logging_fetcher(log, body):
    """Serves every url but those with ``broken`` in them, and notes each request in a file."""

    def make():
        def fetch(url):
            with open(log, "a") as f:
                f.write(url + "\n")
            return (None, "TimeoutError: made up", None) if "broken" in url else (200, None, body)

        return fetch

    return make


def test_cell_after_the_link():
    page = (
        "<a href=out.csv>x</a><table><tr><td><a href='a.csv'>a</a><td> 2021-01-02&#32;03:04 <td>5M<tr><td>-<td><a href=b.csv>b</a></tr>"
        "<!-- <tr><td><a href=c.csv>c</a><td>1 --><tr><td><a href=d.csv>d</a><a href=e.csv>e</a></td><th><b>2</b>3</th></tr></table>"
    )
    got = [(f["href"], f["next_cell"]) for f in _page_cells(page)]
    assert got == [("out.csv", None), ("a.csv", "2021-01-02 03:04"), ("b.csv", None), ("d.csv", "23"), ("e.csv", "23")]
    assert _page_cells(None) == []


def test_only_new_and_changed_files_are_fetched_once(spark, tmp_path):
    at = lambda day: dt.datetime(2022, 1, day)
    row = '<tr><td><a href="{0}.csv">{0}</a></td><td>{1}</td></tr>'.format
    page = "<table>" + "".join(
        [row("new", "2022-01-05 00:00"), row("old", "2022-01-02 00:00"), row("old", "2022-01-09 00:00"), row("same", "2022-01-03 00:00"),
         row("broken", "2022-01-09 10:00"), row("undated", "2022-13-09 10:00"), row("page", "2022-01-01 00:00")]
    ) + "<tr><td><a href='x.csv?v=1'>x</a></td><td></td></tr></table>"
    targets = spark.createDataFrame([(2022, "site/2022/"), (2023, "site/2023/")], "year int, listing_url string")
    listings = spark.createDataFrame(
        [(1, 2022, at(1), 200, row("gone", "")), (2, 2022, at(2), 200, page), (3, 2022, at(3), 503, None), (4, 2023, at(3), 200, None)],
        "page_id long, year int, fetched_at timestamp_ntz, status int, html string",
    )
    good = (HEADER_LINE + "\n").encode()
    stored = [(i, f"site/2022/{n}.csv", 200, at(4), good) for i, n in enumerate(["old", "same", "broken", "undated"])]
    stored += [(7, "site/2022/same.csv", 200, at(4), b"\xef\xbb\xbf" + good), (8, "site/2022/page.csv", 200, at(4), b"<html>")]
    stored += [(9, "site/2022/old.csv", 500, at(20), good), (10, "site/2022/old.csv", 200, at(20), None)]
    downloads = spark.createDataFrame(stored, "download_id long, url string, status int, fetched_at timestamp_ntz, content binary")

    log = tmp_path / "requests"
    plan = sync.sync_files(targets, listings, downloads, f"{tmp_path}/out", make_fetcher=logging_fetcher(str(log), good))
    for _ in range(2):  # reading the result again sends nothing
        got = {r.href: (r.action, r.stored_id, r.modified) for r in plan.collect()}
    assert got == {
        "new.csv": ("new", None, at(5)), "old.csv": ("changed", 0, at(9)), "same.csv": ("keep", 7, at(3)),
        "broken.csv": ("changed", 2, dt.datetime(2022, 1, 9, 10)), "undated.csv": ("keep", 3, None), "page.csv": ("new", None, at(1)),
    }
    assert sorted(log.read_text().split()) == [f"site/2022/{n}.csv" for n in ("broken", "new", "old", "page")]
    current = {r.url[10:]: r.stored_id for r in spark.read.parquet(f"{tmp_path}/out/current").collect()}
    assert current == {"new.csv": None, "old.csv": None, "page.csv": None, "same.csv": 7, "broken.csv": 2, "undated.csv": 3}
    assert spark.read.parquet(f"{tmp_path}/out/fetches").where("error is not null").count() == 1
