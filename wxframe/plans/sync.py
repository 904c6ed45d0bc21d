"""Keeping stored station files in step with the current listings.

A listing shows when each file was last modified. Comparing that with the stored fetches tells
which files are new or changed, and only those are fetched. The plan, the fetches and the map of
current files are written before anything is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.htmltext import hrefs_with_next_cell
from wxframe.functions.names import file_url
from wxframe.functions.times import parse_date
from wxframe.operators import links as L
from wxframe.sources import http as H
from wxframe.sources import stationcsv as C
from wxframe.sources.tables import read_table, work_dir

NEW, CHANGED, KEEP = "new", "changed", "keep"


def listed_files(targets: DataFrame, listings: DataFrame) -> DataFrame:
    """Station files on each target year's current listing: ``year, href, url, modified``.

    ``modified`` is read from the table cell after the link, the latest where a link is repeated.
    """
    pages = L.current_listings(listings).join(targets.select("year", "listing_url"), "year")
    links = L.filter_links(pages.select("year", "listing_url", F.inline(hrefs_with_next_cell("html"))))
    minute = F.col("next_cell").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d\z")
    modified = F.when(minute, parse_date(F.concat(F.translate("next_cell", " ", "T"), F.lit(":00"))))
    files = links.groupBy("year", "listing_url", "href").agg(F.max(modified).alias("modified"))
    return files.select("year", "href", file_url("listing_url", "href").alias("url"), "modified")


def usable_fetches(fetches: DataFrame, key: str) -> DataFrame:
    """Per url the newest fetch that brought a station file (ties: larger ``key``): ``url, fetched_at``, ``key``."""
    good = fetches.where((F.col("status") == 200) & C.starts_with_header(F.col("content")))
    newest = good.groupBy("url").agg(F.max(F.struct("fetched_at", key)).alias("newest"))
    return newest.select("url", "newest.*")


def sync_plan(targets: DataFrame, listings: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per listed file what is stored of it, and whether it is ``new``, ``changed`` or to ``keep``.

    Without a modification time a stored file is kept.
    """
    stored = usable_fetches(downloads, "download_id").select(
        "url", F.col("download_id").alias("stored_id"), F.col("fetched_at").alias("stored_at")
    )
    action = (
        F.when(F.col("stored_id").isNull(), NEW).when(F.col("modified") > F.col("stored_at"), CHANGED).otherwise(KEEP)
    )
    files = listed_files(targets, listings).join(stored, "url", "left")
    return files.select("year", "href", "url", "modified", "stored_id", "stored_at", action.alias("action"))


def sync_files(targets: DataFrame, listings: DataFrame, downloads: DataFrame, out_dir: str,
               timeout: float = 30.0, partitions: int = 4, make_fetcher=None) -> DataFrame:
    """Fetch what is new or changed, each url once, and return the plan as it was carried out.

    Under ``out_dir`` stand the ``plan``, the ``fetches`` with status, error and body, and
    ``current``: per url the id of the stored fetch to use, or NULL where the new fetch in
    ``fetches`` takes its place. A fetch that fails or brings no station file leaves the stored
    one in use. It isn't repeated here, as the next run finds the file still new or changed.
    """
    spark, out = targets.sparkSession, out_dir.rstrip("/")
    sync_plan(targets, listings, downloads).write.mode("error").parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    due = plan.where(F.col("action") != KEEP)
    fetcher = make_fetcher or H.default_fetcher(timeout, retries=0)
    H.fetch_urls(due, timeout=timeout, partitions=partitions, make_fetcher=fetcher).write.mode("error").parquet(f"{out}/fetches")
    fetched = usable_fetches(spark.read.parquet(f"{out}/fetches"), "status").select("url", F.col("fetched_at").alias("new_at"))
    current = plan.select("url", "stored_id", "stored_at").distinct().join(fetched, "url", "left")
    is_new = F.col("new_at").isNotNull()
    current.where(is_new | F.col("stored_id").isNotNull()).select(
        "url", F.when(~is_new, F.col("stored_id")).alias("stored_id"), F.coalesce("new_at", "stored_at").alias("fetched_at")
    ).write.mode("error").parquet(f"{out}/current")
    return plan


def sync_station_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored station files in step with the current listings of all target years."""
    targets, listings, downloads = (read_table(spark, tables_dir, t) for t in ("targets", "listings", "downloads"))
    return sync_files(targets, listings, downloads, out_dir or work_dir(spark, "sync"))
