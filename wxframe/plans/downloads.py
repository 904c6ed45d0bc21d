"""Jobs over fetched station files: outcomes, validation, latest fetches and packing.

``downloads`` holds one row per HTTP fetch: status (NULL on a timeout), error and body. Only a
status-200 body whose first line is the station header is a station file; everything else
stays visible as an outcome instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions.names import archive_name
from wxframe.sources import stationcsv as C
from wxframe.sources import zipfiles as Z
from wxframe.sources.tables import read_table, work_dir

SUMMARY_COLUMNS = ["download_id", "name", "verdict", "data_rows", "quarantined_rows"]


def _downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "downloads")


def outcomes(downloads: DataFrame) -> DataFrame:
    """Classify each fetch: 'timeout', 'http_error', 'not_csv' or 'ok'."""
    outcome = (
        F.when(F.col("status").isNull(), F.lit("timeout"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(~F.coalesce(C.starts_with_header(F.col("content")), F.lit(False)), F.lit("not_csv"))
        .otherwise(F.lit("ok"))
    )
    return downloads.select(
        "download_id", "url", "status", outcome.alias("outcome"),
        (outcome == F.lit("ok")).alias("passed"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    )


def download_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch classified, so failed fetches stay visible and only station files pass on."""
    return outcomes(_downloads(spark, tables_dir))


def latest_successful(downloads: DataFrame) -> DataFrame:
    """Per url with a station-file fetch: the newest one (ties: larger id), attempts and successes."""
    good = F.col("status") == 200
    good = good & F.coalesce(C.starts_with_header(F.col("content")), F.lit(False))
    marked = downloads.select("url", "download_id", "fetched_at", "name", good.alias("good"))
    newest = F.struct("fetched_at", "download_id")
    agg = marked.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("good").alias("successes"),
        F.max_by(F.struct("download_id", "fetched_at", "name"), F.when(F.col("good"), newest)).alias("w"),
    )
    return agg.where(F.col("successes") > 0).select(
        "url", "w.download_id", "w.fetched_at", "w.name", "attempts", "successes"
    )


def latest_successful_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per url, the newest fetch that returned a station file, with attempt and success counts."""
    return latest_successful(_downloads(spark, tables_dir))


def validate_files(files: DataFrame, out_dir: str, keys: list[str] | None = None) -> dict[str, str]:
    """Validate station files and write data rows, quarantined lines and per-file verdicts.

    ``files`` holds ``download_id, name, content`` (or ``keys`` plus ``name, content``). Writes
    ``rows/kind=data`` (125 string columns plus keys, ``file_name`` and line number),
    ``rows/kind=quarantine`` (the same plus ``reason`` and the raw ``line``), ``rows/kind=file``
    (one row per file with its verdict) and ``files`` (verdict and counts per file). A file with
    a bad header never reaches the data rows. Each body is read and split once: the verdict
    table is computed from the written rows.
    """
    keys = keys or ["download_id"]
    out = out_dir.rstrip("/")
    named = files.withColumnRenamed("name", "file_name")
    verdicts = C.file_verdicts(named, keys + ["file_name"])
    lines = C.file_rows(verdicts, keys + ["file_name"]).where(F.col("kind") != C.HEADER)
    paths = C.write_rows(C.as_records(lines, keys + ["file_name"], extra=["verdict", "kind", "reason", "line"]),
                         f"{out}/rows")
    spark = files.sparkSession
    written = C.read_rows(spark, paths)
    per_file = written.groupBy(*keys).agg(
        F.max_by("file_name", F.col("kind") == C.FILE).alias("name"),
        F.max_by("verdict", F.col("kind") == C.FILE).alias("verdict"),
        F.count_if(F.col("kind") == C.DATA).alias("data_rows"),
        F.count_if(F.col("kind") == C.QUARANTINE).alias("quarantined_rows"),
    )
    per_file.select(*keys, "name", "verdict", "data_rows", "quarantined_rows").write.mode(
        "overwrite").parquet(f"{out}/files")
    return {**paths, "files": f"{out}/files"}


def station_files(downloads: DataFrame) -> DataFrame:
    """Fetches with status 200: ``download_id, name, content``."""
    return downloads.where(F.col("status") == 200).select("download_id", "name", "content")


def validate_station_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every status-200 fetch; returns the per-file verdicts it wrote."""
    out = out_dir or work_dir(spark, "validated")
    paths = validate_files(station_files(_downloads(spark, tables_dir)), out)
    return spark.read.parquet(paths["files"]).select(*SUMMARY_COLUMNS)


def with_bodies(downloads: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body."""
    return downloads.where((F.col("status") == 200) & F.col("content").isNotNull())


def add_bodies(chosen: DataFrame, downloads: DataFrame) -> DataFrame:
    """Give chosen fetches their bodies, which thereby go through no aggregate."""
    return chosen.join(with_bodies(downloads).select("download_id", "content"), "download_id")


def packable(downloads: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (year, member) the newest status-200 fetch with a body, ready to pack.

    The year is that of the listing the link came from; the member is the file's base name.
    """
    years = listings.select("page_id", "year")
    ok = with_bodies(downloads).select("page_id", F.col("name").alias("member"), F.struct("fetched_at", "download_id").alias("fetch"))
    chosen = ok.join(years, "page_id").groupBy("year", "member").agg(F.max("fetch").alias("w"))
    return add_bodies(chosen.select("year", archive_name("year").alias("archive"), "member", "w.download_id"), downloads)


def pack(members: DataFrame, out_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Write the archives and return their manifest as written (read back from storage)."""
    spark = members.sparkSession
    manifest_dir = f"{out_dir.rstrip('/')}/_manifest"
    Z.write_archives(members, out_dir, extra).write.mode("overwrite").parquet(manifest_dir)
    return spark.read.parquet(manifest_dir)


def pack_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack every station fetch into one stored zip per listing year."""
    out = out_dir or work_dir(spark, "archives")
    members = packable(_downloads(spark, tables_dir), read_table(spark, tables_dir, "listings"))
    return pack(members, out).select("year", "archive", "member", "download_id", "bytes")


def quarantine_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per fetched station file and reason: lines set aside, first and last line number.

    Files rejected for their header appear once, with line 1 and the header reason.
    """
    out = out_dir or work_dir(spark, "quarantine")
    paths = validate_files(station_files(_downloads(spark, tables_dir)), out)
    rows = C.read_rows(spark, paths)
    set_aside = rows.where((F.col("kind") == C.QUARANTINE) | ((F.col("kind") == C.FILE) & (F.col("verdict") != "ok")))
    return set_aside.groupBy("download_id", F.col("file_name").alias("name"), "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
