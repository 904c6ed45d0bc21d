"""Fetching over file:// URLs and the live ingest built on it."""

import sys
import zipfile

from pyspark import cloudpickle

from wxframe.plans import ingest as I
from wxframe.sources import http as H

# The injected fetcher below runs in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def folder_fetcher():
    """A fetcher for file:// sites: a folder URL serves its index.html, a missing file is a 404."""

    def make():
        def fetch(url):
            path = url[len("file://"):]
            if path.endswith("/"):
                path += "index.html"
            try:
                with open(path, "rb") as f:
                    return 200, None, f.read()
            except OSError:
                return 404, None, b"<html>not found</html>"

        return fetch

    return make


def test_fetch_file_urls(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"hello")
    urls = spark.createDataFrame([(f"file://{tmp_path}/a.txt",), (f"file://{tmp_path}/missing.txt",)], "url string")
    got = {r.url.rsplit("/", 1)[-1]: r for r in H.fetch_urls(urls, timeout=5, partitions=2).collect()}
    assert got["a.txt"].status == 200 and bytes(got["a.txt"].content) == b"hello" and got["a.txt"].error is None
    assert got["missing.txt"].status is None and got["missing.txt"].content is None
    assert "Error" in got["missing.txt"].error


def test_live_ingest(spark, tmp_path):
    # An invented listing site on disk: one year with four station links, one of them missing.
    site = tmp_path / "site" / "2022"
    site.mkdir(parents=True)
    for name in ("A", "B", "C"):
        (site / f"{name}.csv").write_bytes(f'"STATION"\n"{name}"\n'.encode())
    links = "".join(f'<a href="{n}.csv">{n}</a>' for n in ("A", "B", "C", "D")) + '<a href="../">up</a>'
    (site / "index.html").write_text(f"<html><body>{links}</body></html>")
    base = f"file://{tmp_path}/site/2022/"
    targets = spark.createDataFrame([(2022, base, 3, "2022_data.zip")],
                                    "year int, listing_url string, sample_size int, archive_name string")
    manifest = I.ingest_live(targets, str(tmp_path / "out"), seed=4, timeout=5, partitions=2,
                             make_fetcher=folder_fetcher()).collect()
    drawn = {r.member for r in manifest}
    listings = spark.read.parquet(str(tmp_path / "out" / "_listings"))
    picked = {r.member for r in I.drawn_links(targets, listings, seed=4).collect()}
    assert len(picked) == 3
    assert drawn == picked - {"D.csv"}
    with zipfile.ZipFile(tmp_path / "out" / "archives" / "2022_data.zip") as z:
        assert sorted(z.namelist()) == sorted(drawn)
        for m in drawn:
            assert z.read(m) == (site / m).read_bytes()
