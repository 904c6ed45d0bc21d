"""The ingest job: from target years to one zip archive of sampled station files per year.

Per target year: take the year's current listing, keep its ``.csv`` links, draw up to
``sample_size`` of them at random (seeded), find each drawn file's fetch and pack the fetched
bodies into the year's archive. The sample is drawn before anything is fetched, so only the
drawn files cost a download. Stored ``listings`` and ``downloads`` can stand for the HTTP
responses; :func:`fetch_listing_pages` and :func:`fetch_station_files` produce the same tables
from the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.names import base_name, file_url
from wxframe.functions.numbers import to_number
from wxframe.functions.times import month_of, observed_at
from wxframe.operators import geo as G
from wxframe.operators import links as L
from wxframe.plans import analyze as AN
from wxframe.plans import archives as AR
from wxframe.plans import downloads as D
from wxframe.sources import http as H
from wxframe.sources import stationcsv as C
from wxframe.sources.tables import read_table, work_dir
from wxframe.streaming.observations import LAYER_STATE

MANIFEST = ["year", "archive", "member", "url", "bytes"]


def drawn_links(targets: DataFrame, listings: DataFrame, seed: int = 0) -> DataFrame:
    """Per target year: the drawn station links with ``url``, ``member`` and draw order."""
    links = L.filter_links(L.extract_links(L.current_listings(listings)))
    t = targets.select("year", "listing_url", "sample_size", F.col("archive_name").alias("archive"))
    drawn = L.sample_links(links.join(t, "year"), F.col("sample_size"), seed=seed, draw="draw")
    return drawn.select(
        "year", "archive", "draw", "href",
        file_url("listing_url", "href").alias("url"),
        base_name("href").alias("member"),
    )


def latest_ok_fetches(downloads: DataFrame) -> DataFrame:
    """Per url, the newest status-200 fetch with a body (ties: larger id): ``url, download_id, fetched_at``."""
    newest = F.struct("fetched_at", "download_id")
    return D.with_bodies(downloads).groupBy("url").agg(F.max(newest).alias("w")).select("url", "w.download_id", "w.fetched_at")


def _pack_links(links: DataFrame, downloads: DataFrame, best: Column, out_dir: str) -> DataFrame:
    """Write the archives of ``links`` with a good fetch; of links to one member, the ``best`` wins."""
    fetched = links.join(latest_ok_fetches(downloads), "url")
    members = fetched.groupBy("year", "archive", "member").agg(F.max_by(F.struct("url", "download_id"), best).alias("w"))
    members = D.add_bodies(members.select("year", "archive", "member", "w.*"), downloads)
    return D.pack(members, out_dir, extra=["url"]).select(*MANIFEST)


def ingest(targets: DataFrame, listings: DataFrame, downloads: DataFrame, out_dir: str,
           seed: int = 0) -> DataFrame:
    """Write one stored zip per target year into ``out_dir``; return the members it holds.

    Drawn links without a good fetch are skipped. Member names are unique per archive: when two
    drawn links share a base name, the later draw wins.
    """
    return _pack_links(drawn_links(targets, listings, seed), downloads, F.col("draw"), out_dir)


def ingest_year_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         seed: int = 0) -> DataFrame:
    """Ingest every target year from the stored listings and downloads."""
    out = out_dir or work_dir(spark, "ingest")
    return ingest(read_table(spark, tables_dir, "targets"), read_table(spark, tables_dir, "listings"),
                  read_table(spark, tables_dir, "downloads"), out, seed)


def stored_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The zip files of a folder as archive rows; the year is what their names start with."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    name = F.url_decode(F.substring_index("path", "/", -1))
    return files.select(
        F.xxhash64("path").alias("archive_id"), name.alias("archive"), F.substring(name, 1, 4).try_cast("int").alias("year"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created_at"), "content",
    )


def ingest_then_analyze(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        seed: int = 0) -> DataFrame:
    """Ingest every target year, then run the whole analysis on the archives it wrote.

    Series and monthly means are written beside the heatmap layer, which is returned.
    """
    out = (out_dir or work_dir(spark, "ingest-analyze")).rstrip("/")
    ingest_year_archives(spark, tables_dir, f"{out}/archives", seed)
    paths = AN.analyze_archive_files(stored_archives(spark, f"{out}/archives"), f"{out}/analysis")
    # With its schema given, a layer without points reads back as empty.
    return spark.read.schema(LAYER_STATE).parquet(paths["heatmap"]).select(*AN.LAYER_COLUMNS)


def map_years(targets: DataFrame, listings: DataFrame, downloads: DataFrame, out_dir: str) -> DataFrame:
    """Archive every station file that a target year's listing names; one heatmap layer per year.

    Of a member's good fetches the newest is packed. A reading belongs to the year of its archive,
    whatever its DATE says. Under ``out_dir`` stand the zip files, rejected members and bad lines,
    and per year the raw readings in order of time, the monthly means and the layer.
    """
    spark, out = targets.sparkSession, out_dir.rstrip("/")
    links = L.filter_links(L.extract_links(L.current_listings(listings))).select("year", "href").distinct()
    links = links.join(targets.select("year", "listing_url", F.col("archive_name").alias("archive")), "year")
    links = links.select("year", "archive", file_url("listing_url", "href").alias("url"), base_name("href").alias("member"))
    _pack_links(links, downloads, F.struct("fetched_at", "download_id"), f"{out}/archives")

    archives = stored_archives(spark, f"{out}/archives").drop("year")
    archives = archives.join(targets.select(F.col("archive_name").alias("archive"), "year"), "archive")
    years = archives.select("archive_id", F.col("year").alias("target_year"))
    years.write.mode("overwrite").parquet(f"{out}/years")
    records = C.read_rows(spark, AR.analyze_current(archives, f"{out}/records"), C.DATA)
    records = records.join(spark.read.parquet(f"{out}/years"), "archive_id")
    readings = records.select(
        F.col("target_year").alias("year"), F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"),
        observed_at(S.DATE).alias("ts"), F.col(S.DRY_BULB).alias("text"),
    )
    in_time = ["year", "lat", "lon", "ts"]
    readings.repartitionByRange(*in_time).sortWithinPartitions(*in_time).write.mode("overwrite").partitionBy("year").parquet(f"{out}/series")
    monthly = spark.read.schema(readings.schema).parquet(f"{out}/series").groupBy("year", "lat", "lon", month_of("ts").alias("month"))
    in_months = ["year", "lat", "lon", "month"]
    monthly = monthly.agg(F.avg(to_number("text")).alias("value")).repartitionByRange(*in_months).sortWithinPartitions(*in_months)
    monthly.write.mode("overwrite").partitionBy("year").parquet(f"{out}/monthly")
    means = spark.read.schema(monthly.schema).parquet(f"{out}/monthly").groupBy("year", "lat", "lon").agg(F.avg("value").alias("value"))
    layer = G.shade_layer(G.geo_points(means.withColumn("measure", F.col("year"))).withColumnRenamed("measure", "year"), ["year"])
    G.write_layer(layer, f"{out}/heatmap", by="year")
    return spark.read.schema(layer.schema).parquet(f"{out}/heatmap").select("year", "lat", "lon", "x", "y", "value", "lo", "hi", "shade")


def ingest_and_map_years(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all station files on each target year's listing and map each year by itself."""
    targets, listings, downloads = (read_table(spark, tables_dir, t) for t in ("targets", "listings", "downloads"))
    return map_years(targets, listings, downloads, out_dir or work_dir(spark, "map-years"))


def _stored(fetched: DataFrame, folder: str) -> DataFrame:
    """Write fetched rows and return what was written, so that reading them sends no request."""
    fetched.write.mode("error").parquet(folder)
    return fetched.sparkSession.read.parquet(folder)


def fetch_listing_pages(spark: SparkSession, tables_dir: str, timeout: float = 30.0, out_dir: str | None = None) -> DataFrame:
    """Fetch and store the listing page of every target year: ``year, url, status, error, fetched_at, html``."""
    targets = read_table(spark, tables_dir, "targets").select("year", F.col("listing_url").alias("url"))
    fetched = _stored(H.fetch_urls(targets, timeout=timeout), (out_dir or work_dir(spark, "pages")) + "/pages")
    return targets.join(fetched, "url").select(
        "year", "url", "status", "error", "fetched_at", F.col("content").cast("string").alias("html")
    )


def fetch_station_files(spark: SparkSession, tables_dir: str, timeout: float = 30.0, seed: int = 0,
                        out_dir: str | None = None) -> DataFrame:
    """Fetch and store the drawn station files of every target year with a per-request timeout."""
    drawn = drawn_links(read_table(spark, tables_dir, "targets"), read_table(spark, tables_dir, "listings"), seed)
    fetched = _stored(H.fetch_urls(drawn, timeout=timeout), (out_dir or work_dir(spark, "files")) + "/files")
    return drawn.join(fetched, "url").select(
        "year", "href", "url", F.col("member").alias("name"), "status", "error", "fetched_at", "content"
    )


def fetched_listings(targets: DataFrame, timeout: float = 30.0, partitions: int = 4, make_fetcher=None) -> DataFrame:
    """Fetch each target year's listing page into the ``listings`` layout."""
    t = targets.select("year", F.col("listing_url").alias("url"))
    fetched = H.fetch_urls(t, timeout=timeout, partitions=partitions, make_fetcher=make_fetcher)
    return t.join(fetched, "url").select(
        F.xxhash64("url", "fetched_at").alias("page_id"), "year", "url", "fetched_at", "status",
        F.col("content").cast("string").alias("html"),
    )


def fetched_downloads(drawn: DataFrame, timeout: float = 30.0, partitions: int = 4, make_fetcher=None) -> DataFrame:
    """Fetch the drawn station files into the ``downloads`` layout (failures kept)."""
    fetched = H.fetch_urls(drawn, timeout=timeout, partitions=partitions, make_fetcher=make_fetcher)
    return drawn.join(fetched, "url").select(
        F.xxhash64("url", "fetched_at").alias("download_id"), F.lit(None).cast("bigint").alias("page_id"),
        "href", "url", F.col("member").alias("name"), "status", "error", "fetched_at", "content",
    )


def ingest_live(targets: DataFrame, out_dir: str, seed: int = 0, timeout: float = 30.0,
                partitions: int = 4, make_fetcher=None) -> DataFrame:
    """Ingest from the network: fetch listings, draw links, fetch only the drawn files, pack.

    Fetched listings and files are written under ``out_dir`` before they are used, so the
    later steps and any retried task never fetch again.
    """
    spark = targets.sparkSession
    out = out_dir.rstrip("/")
    fetched_listings(targets, timeout, partitions, make_fetcher).write.mode("overwrite").parquet(f"{out}/_listings")
    listings = spark.read.parquet(f"{out}/_listings")
    drawn = drawn_links(targets, listings, seed)
    fetched_downloads(drawn, timeout, partitions, make_fetcher).write.mode("overwrite").parquet(f"{out}/_downloads")
    downloads = spark.read.parquet(f"{out}/_downloads")
    return ingest(targets, listings, downloads, f"{out}/archives", seed)
