"""Text rules on invented cells and pages that plain patterns get wrong."""

import pytest
from pyspark.sql import functions as F

from wxframe.functions.numbers import to_number
from wxframe.functions.times import parse_date
from wxframe.operators.links import extract_links
from wxframe.plans.ingest import latest_ok_fetches


def test_trailing_line_break_is_not_part_of_a_cell(spark):
    row = spark.range(1).select(to_number(F.lit("12\n")), parse_date(F.lit("2022-01-02T03:04:05\n"))).first()
    assert tuple(row) == (None, None)


def test_links_as_the_html_parser_finds_them(spark):
    pages = [
        "<script>var a = '<a href=no.csv>';</script><a href='1.csv'>",
        "<img alt='<!-- not a comment'><a href=2.csv><!-- <a href=no.csv> --><a href=3.csv>",
        f"<a title={'x' * 200_000} href=4.csv><a class='{'y' * 200_000}' href=\"5.csv\">",
        "<STYLE>a > b {}</style><A HREF=6.csv?a&amp;b><abbr href=no.csv>",
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = lambda parser: sorted(map(tuple, extract_links(df, ("page_id",), parser=parser).collect()))
    assert found("regex") == found("html")
    assert len(found("regex")) == 6


def test_fetch_without_a_body_is_skipped(spark):
    rows = [(1, "u", 200, "2024-01-01", b"x"), (2, "u", 200, "2024-01-02", None)]
    df = spark.createDataFrame(rows, "download_id long, url string, status int, fetched_at string, content binary")
    assert [r.download_id for r in latest_ok_fetches(df).collect()] == [1]
