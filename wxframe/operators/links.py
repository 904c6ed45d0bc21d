"""Links on listing pages: extraction, suffix filter, current listing, sample and file URLs.

Extraction follows HTML's rules with JVM expressions: one pattern reads a page from left to right
as comments, script and style blocks and whole tags, so none can hide in another. ``<a>`` start
tags are kept, with tag and attribute names case-insensitive. Attribute values may be
double-quoted, single-quoted or bare, and anchors without ``href`` are skipped. Python decodes
character references. Each page is one row, so the work spreads across
tasks page by page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.htmltext import parsed_hrefs, unescape_entities
from wxframe.functions.names import archive_name, base_name, file_url

# The rest of a tag after its name: quoted values or other text. Possessive, so that a long value
# is read in one step and never tried again.
_TAG_REST = r"""(?=[\s/>])(?:"[^"]*+"|'[^']*+'|[^"'>]++)*+>"""
# Comments and script or style blocks run to their end mark, or to the end of an unclosed page.
# ``<!-->`` and ``<!--->`` are whole comments.
MARKUP_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    rf"|<(script|style){_TAG_REST}.*?(?:</\1(?=[\s/>])|\z)"
    rf"|</?[a-z][^\s/>]*+{_TAG_REST}"
)
# One attribute: a name, then optionally "=" and a quoted or bare value.
ATTRIBUTE_PATTERN = r"""([^\s"'>/=][^\s/=>]*)(?:\s*=+\s*('[^']*'|"[^"]*"|(?!['"])[^>\s]*))?"""

STATION_SUFFIX = ".csv"


def _unquote(raw: Column) -> Column:
    quoted = raw.rlike(r"""^(?s)(".*"|'.*')$""")
    return F.when(quoted, F.substr(raw, F.lit(2), F.length(raw) - F.lit(2))).otherwise(raw)


def _href_attributes(tag: Column) -> Column:
    """The ``href`` attributes of one start tag as (name, raw value) pairs, in order."""
    inner = F.substr(tag, F.lit(3), F.length(tag))
    names = F.regexp_extract_all(inner, F.lit(ATTRIBUTE_PATTERN), 1)
    values = F.regexp_extract_all(inner, F.lit(ATTRIBUTE_PATTERN), 2)
    pairs = F.zip_with(names, values, lambda n, v: F.struct(n.alias("name"), v.alias("value")))
    return F.filter(pairs, lambda p: F.lower(p["name"]) == F.lit("href"))


def anchors(html: Column) -> Column:
    """``<a>`` start tags outside comments, in document order."""
    markup = F.regexp_extract_all(html, F.lit(MARKUP_PATTERN), 0)
    return F.filter(markup, lambda tag: tag.rlike(r"^<[aA][\s/>]"))


def raw_links(html: Column) -> Column:
    """Undecoded href values of the anchors that have one, in document order.

    Each step is a ``transform`` over the previous step's array, so every tag's attributes are
    matched once; when an anchor repeats ``href``, the last one wins.
    """
    per_tag = F.transform(anchors(html), _href_attributes)
    raw = F.transform(per_tag, lambda hs: F.try_element_at(hs, F.lit(-1))["value"])
    return F.filter(F.transform(raw, _unquote), lambda h: h.isNotNull())


def good_pages(listings: DataFrame) -> DataFrame:
    """Listing rows that hold a page: status 200 and an HTML body."""
    return listings.where((F.col("status") == 200) & F.col("html").isNotNull())


def current_listings(listings: DataFrame) -> DataFrame:
    """Per year, the status-200 listing with the latest fetch (ties: larger page_id)."""
    ok = listings.where(F.col("status") == 200)
    latest = ok.groupBy("year").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return ok.join(latest, ["year", "page_id"], "left_semi")


def extract_links(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "year"),
                  parser: str = "regex") -> DataFrame:
    """One row per link: the keys, ``pos`` (0-based among the page's links) and decoded ``href``.

    Repeats are kept; pages with no links give no rows. ``parser="regex"`` (the default) finds
    anchors with JVM expressions following HTML's tag and attribute rules. ``parser="html"``
    runs the standard library's HTML parser on each page instead, for arbitrary pages
    (script bodies, malformed markup).
    """
    if parser == "html":
        exploded = pages.select(*keys, F.posexplode(parsed_hrefs(F.col("html"))).alias("pos", "href"))
        return exploded.select(*keys, F.col("pos").cast("int").alias("pos"), "href")
    if parser != "regex":
        raise ValueError(f"unknown parser {parser!r}; use 'regex' or 'html'")
    exploded = pages.select(*keys, F.posexplode(raw_links(F.col("html"))).alias("pos", "raw"))
    return exploded.select(*keys, F.col("pos").cast("int").alias("pos"),
                           unescape_entities(F.col("raw")).alias("href"))


def filter_links(links: DataFrame, suffix: str = STATION_SUFFIX) -> DataFrame:
    """Links whose href ends with ``suffix``, case-sensitive; positions are kept."""
    return links.where(F.col("href").endswith(suffix))


def sample_links(candidates: DataFrame, n: Column | int = 10, seed: int = 0,
                 per: str = "year", draw: str | None = None) -> DataFrame:
    """Exactly ``min(n, candidates)`` entries per group, drawn uniformly without replacement.

    Each candidate gets a seeded hash of its identity as a random rank; the lowest ``n`` ranks
    of each group are drawn. The draw depends on the seed and the data only, never on
    partitioning, and each group's top-``n`` is computed with a window group limit. With
    ``draw`` set, the 1-based draw order is kept in that column.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    rank = F.xxhash64(F.lit(seed), F.col("page_id"), F.col("pos"), F.col("href"))
    w = Window.partitionBy(per).orderBy(rank, F.col("pos"))
    drawn = candidates.withColumn("_draw", F.row_number().over(w)).where(F.col("_draw") <= n_col)
    return drawn.withColumnRenamed("_draw", draw) if draw else drawn.drop("_draw")


def file_urls(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Download address, member name and archive name of each link.

    ``targets`` holds one row per year, so the join side is bounded by the number of years.
    """
    t = targets.select("year", "listing_url")
    return links.join(t, "year").select(
        "page_id", "pos", "year",
        file_url("listing_url", "href").alias("url"),
        base_name("href").alias("member"),
        archive_name("year").alias("archive"),
    )
