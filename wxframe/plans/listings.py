"""Jobs over fetched listing pages: links, samples, download addresses and listing health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.functions.names import file_url
from wxframe.operators import links as L
from wxframe.sources.tables import read_table

DEFAULT_SAMPLE_SIZE = 10


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every fetched page, in document order with repeats kept."""
    return L.extract_links(L.good_pages(_listings(spark, tables_dir)))


def filter_csv_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-file links (case-sensitive ``.csv`` suffix) with their positions among all links."""
    return L.filter_links(L.extract_links(L.good_pages(_listings(spark, tables_dir))))


def current_csv_links(listings: DataFrame) -> DataFrame:
    """Station-file links of each year's current listing: ``page_id, year, pos, href``."""
    return L.filter_links(L.extract_links(L.current_listings(listings)))


def sample_links(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Per year, ``min(n, candidates)`` station links of the current listing, drawn at random.

    ``n`` is the year's ``sample_size`` target, or 10 for years without a target.
    """
    candidates = current_csv_links(_listings(spark, tables_dir))
    targets = read_table(spark, tables_dir, "targets").select("year", "sample_size")
    with_n = candidates.join(targets, "year", "left").withColumn(
        "n", F.coalesce(F.col("sample_size"), F.lit(DEFAULT_SAMPLE_SIZE))
    )
    drawn = L.sample_links(with_n, F.col("n"), seed=seed)
    return drawn.select("year", "page_id", "pos", "href")


def file_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download address, member name and archive name of every station link of every page."""
    links = L.filter_links(L.extract_links(L.good_pages(_listings(spark, tables_dir))))
    return L.file_urls(links, read_table(spark, tables_dir, "targets"))


def missing_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files on a year's current listing never fetched with status 200.

    ``attempts`` counts every fetch of the url; ``last_status`` is the status of the latest
    one (NULL when never tried or timed out).
    """
    links = current_csv_links(_listings(spark, tables_dir)).select("year", "href").distinct()
    targets = read_table(spark, tables_dir, "targets").select("year", "listing_url")
    wanted = links.join(targets, "year").select(
        "year", "href", file_url("listing_url", "href").alias("url")
    )
    fetches = read_table(spark, tables_dir, "downloads").groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.max_by("status", F.struct("fetched_at", "download_id")).alias("last_status"),
    )
    return (
        wanted.join(fetches, "url", "left")
        .where(F.coalesce(F.col("ok"), F.lit(0)) == 0)
        .select("year", "href", "url",
                F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
                F.col("last_status").cast("int").alias("last_status"))
    )


def listing_status_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target year: listing fetches, good ones, the current listing's time and its links."""
    listings = _listings(spark, tables_dir)
    fetches = listings.groupBy("year").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == 200).alias("ok_pages"),
    )
    current = L.current_listings(listings)
    current_links = L.filter_links(L.extract_links(current)).groupBy("year").agg(
        F.count(F.lit(1)).alias("csv_links"),
        F.countDistinct("href").alias("distinct_csv"),
    )
    latest = current.select("year", F.col("fetched_at").alias("latest_ok_at"))
    targets = read_table(spark, tables_dir, "targets").select("year")
    return (
        targets.join(fetches, "year", "left")
        .join(latest, "year", "left")
        .join(current_links, "year", "left")
        .select(
            "year",
            F.coalesce("pages", F.lit(0)).alias("pages"),
            F.coalesce("ok_pages", F.lit(0)).alias("ok_pages"),
            "latest_ok_at",
            F.coalesce("csv_links", F.lit(0)).alias("csv_links"),
            F.coalesce("distinct_csv", F.lit(0)).alias("distinct_csv"),
        )
    )


def link_counts_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched page: anchors, links, station links and repeated station links."""
    pages = L.good_pages(_listings(spark, tables_dir))
    counted = pages.select("page_id", "year", F.size(L.anchors(F.col("html"))).alias("anchors"))
    links = L.extract_links(pages)
    per_page = links.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("href").endswith(L.STATION_SUFFIX)).alias("csv_links"),
        F.countDistinct(F.when(F.col("href").endswith(L.STATION_SUFFIX), F.col("href"))).alias("distinct_csv"),
    )
    return counted.join(per_page, "page_id", "left").select(
        "page_id", "year",
        F.col("anchors").cast("bigint").alias("anchors"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("csv_links", F.lit(0)).alias("csv_links"),
        (F.coalesce("csv_links", F.lit(0)) - F.coalesce("distinct_csv", F.lit(0))).alias("repeated_csv"),
    )


def new_links_between_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station links each good listing has that the year's previous good listing lacked."""
    pages = L.good_pages(_listings(spark, tables_dir))
    order = Window.partitionBy("year").orderBy("fetched_at", "page_id")
    sequence = pages.select(
        "year", "page_id", F.lag("page_id").over(order).alias("previous_page_id")
    ).where(F.col("previous_page_id").isNotNull())
    hrefs = L.filter_links(L.extract_links(pages)).select("page_id", "href").distinct()
    new = sequence.join(hrefs, "page_id").join(
        hrefs.withColumnRenamed("page_id", "previous_page_id"),
        ["previous_page_id", "href"], "left_anti",
    )
    return new.select("year", "page_id", "previous_page_id", "href")
