"""Streams of fetched pages, fetched files and archives.

- :func:`stream_csv_links`: station links of listing pages, appended once per page to a
  file sink (exactly-once through the checkpoint).
- :func:`stream_validate`: each micro-batch of fetched files is validated and written to its
  own batch folder, which a replayed batch overwrites.
- :func:`stream_archive_refresh`: per archive name, the contribution of its newest version to
  the monthly totals, kept as a snapshot; a newer version replaces the older one's share.
- :func:`stream_observation_files`: station CSV files arriving in a folder, read line by line,
  folded into monthly totals and retired (deleted or moved) once their batch has committed.
- :func:`stream_pack_archives`: the newest file per (year, member) as a snapshot; each batch
  rewrites only the archives whose members changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxframe import schema as S
from wxframe.functions.numbers import to_number
from wxframe.operators import links as L
from wxframe.plans import archives as AR
from wxframe.plans import downloads as D
from wxframe.sources import stationcsv as C
from wxframe.sources import zipfiles as Z
from wxframe.streaming.observations import KEYS, MONTHLY_STATE, monthly_means_of, parquet_stream
from wxframe.streaming.snapshots import Snapshots, file_system, add_counts, replace_keys

SUMS = ["total", "readings", "rows"]


def _start(df: DataFrame, checkpoint: str, sink=None, fmt: str | None = None, path: str | None = None,
           trigger: dict | None = None, options: dict | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt).option("path", path).outputMode("append")
    return w.start()


def stream_csv_links(spark: SparkSession, listings_source: str, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> str:
    """Append the station links of every fetched page to ``<out_dir>/links`` (Parquet)."""
    pages = L.good_pages(parquet_stream(spark, listings_source))
    links = L.filter_links(L.extract_links(pages))
    path = f"{out_dir.rstrip('/')}/links"
    _start(links, checkpoint, fmt="parquet", path=path, trigger=trigger).awaitTermination()
    return path


def stream_validate(spark: SparkSession, downloads_source: str, out_dir: str, checkpoint: str,
                    trigger: dict | None = None) -> str:
    """Validate fetched station files batch by batch under ``<out_dir>/batch=<id>``."""
    out = out_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        D.validate_files(D.station_files(batch), f"{out}/batch={batch_id}")

    _start(parquet_stream(spark, downloads_source), checkpoint, sink, trigger=trigger).awaitTermination()
    return out


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-file verdicts of all committed batches of :func:`stream_validate`."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/batch=*/files").select(*D.SUMMARY_COLUMNS)


VERSION_STATE = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("archive_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
CONTRIB_STATE = T.StructType([T.StructField("archive", T.StringType())] + MONTHLY_STATE.fields)


def _totals(records: DataFrame, extra_keys: list[str]) -> DataFrame:
    v = to_number(S.DRY_BULB)
    return records.groupBy(
        *extra_keys, F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"),
        F.substring(S.DATE, 1, 7).alias("month"),
    ).agg(F.sum(v).alias("total"), F.count(v).alias("readings"), F.count(F.lit(1)).alias("rows"))


def stream_archive_refresh(spark: SparkSession, archives_source: str, out_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> str:
    """Keep monthly totals per location current as archives arrive.

    Each batch's newest version per name is compared with the stored version of that name;
    only newer versions are unpacked and parsed, and their contribution replaces the name's
    earlier one. Unreadable archives and quarantined rows go to ``<out_dir>/batch=<id>``.
    """
    out = out_dir.rstrip("/")
    versions = Snapshots(f"{out}/versions", VERSION_STATE)
    contrib = Snapshots(f"{out}/contributions", CONTRIB_STATE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev_versions = versions.read(spark, before=batch_id)
        prev_contrib = contrib.read(spark, before=batch_id)
        newest = AR.latest_versions(batch).select("archive", "archive_id", "created_at")
        stored = prev_versions.select("archive", F.struct("created_at", "archive_id").alias("held"))
        newer = newest.join(stored, "archive", "left").where(
            F.col("held").isNull() | (F.struct("created_at", "archive_id") > F.col("held"))
        ).drop("held")
        chosen = batch.join(newer.select("archive_id"), "archive_id", "left_semi")
        paths = AR.analyze_current(chosen, f"{out}/batch={batch_id}")
        records = C.read_rows(spark, paths, C.DATA)
        new_contrib = _totals(records, ["archive"])
        versions.write(replace_keys(prev_versions, newer, ["archive"]), batch_id)
        kept = prev_contrib.join(newer.select("archive"), "archive", "left_anti")
        contrib.write(kept.unionByName(new_contrib.select(*kept.columns)), batch_id)

    stream = parquet_stream(spark, archives_source, max_files=1)
    _start(stream, checkpoint, sink, trigger=trigger).awaitTermination()
    return out


def read_archive_refresh(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly dry-bulb means per location from the current archive contributions."""
    contrib = Snapshots(f"{out_dir.rstrip('/')}/contributions", CONTRIB_STATE).read(spark)
    totals = contrib.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    return monthly_means_of(totals).drop("readings")


def stream_observation_files(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint: str,
                             clean: str = "delete", archive_dir: str | None = None,
                             trigger: dict | None = None, max_files: int | None = None,
                             max_bytes: int | None = None) -> str:
    """Fold station CSV files arriving in ``watch_dir`` into monthly totals per location.

    Files are read line by line with Spark's text source, so a large file splits across tasks.
    Each line is parsed with the station CSV rules: header lines are dropped wherever they
    occur, lines with other than 125 cells or an invalid DATE are quarantined (with their file
    and reason under ``<out_dir>/batch=<id>``), and the rest are added to the running totals.
    Files are expected to be station files; a file's own header is not checked. With
    ``clean="delete"`` (or ``"archive"`` into ``archive_dir``) a file is retired only after the
    batch that read it has committed. Without a ``trigger`` the run takes what is there, and no
    file of it is left in ``watch_dir``.

    A batch takes all files that wait, or up to ``max_files`` files or ``max_bytes`` of them. Every
    batch merges the totals and costs some seconds, so many small files are best bounded by bytes.
    """
    out = out_dir.rstrip("/")
    totals = Snapshots(f"{out}/monthly", MONTHLY_STATE)
    reader = spark.readStream.format("text").option("lineSep", "\n").option("cleanSource", clean)
    if clean == "archive":
        reader = reader.option("sourceArchiveDir", archive_dir)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    lines = reader.load(watch_dir).select(
        F.col("_metadata.file_path").alias("file"),
        F.regexp_replace("value", "^" + C.BOM + r"|\r\z", "").alias("line"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = F.array(F.struct(F.col("line").alias("text"), C.parse_cells(F.col("line")).alias("cells")))
        rows = batch.select("file", F.inline(parsed))
        kind, reason = C.line_kind(F.col("cells"))
        kept = rows.select("file", F.col("text").alias("line"), "cells", kind.alias("kind"), reason.alias("reason"))
        kept = kept.where(F.col("kind") != C.HEADER).withColumn("line_no", F.lit(None).cast("int"))
        paths = C.write_rows(C.as_records(kept, ["file"], extra=["kind", "reason", "line"]),
                             f"{out}/batch={batch_id}/rows")
        batch_totals = _totals(C.read_rows(spark, paths, C.DATA), [])
        totals.write(add_counts(totals.read(spark, before=batch_id), batch_totals, KEYS, SUMS), batch_id)

    _start(lines, checkpoint, sink, trigger=trigger).awaitTermination()
    if trigger is None:
        # The source retires a batch's files when the next one starts, so an empty file follows.
        fs, marker, _ = file_system(spark, f"{watch_dir.rstrip('/')}/end-{uuid.uuid4().hex}.csv")
        fs.create(marker).close()
        try:
            _start(lines, checkpoint, sink).awaitTermination()
        finally:
            fs.delete(marker, False)
    return out


def read_observation_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly dry-bulb means per location from the committed totals of the file stream."""
    state = Snapshots(f"{out_dir.rstrip('/')}/monthly", MONTHLY_STATE).read(spark)
    return monthly_means_of(state).drop("readings")


FETCHED_STATE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("member", T.StringType()),
    T.StructField("download_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("bytes", T.LongType()),
])
PACKED_STATE = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()), T.StructField("download_id", T.LongType()),
    T.StructField("bytes", T.LongType()),
])
CONTENT_SCHEMA = "download_id bigint, content binary, batch bigint"


def stream_pack_archives(spark: SparkSession, downloads_source: str, listings: DataFrame, out_dir: str,
                         checkpoint: str, trigger: dict | None = None) -> str:
    """Keep one stored zip per year current as fetches arrive, whatever their order.

    The newest fetch per listing page and member is kept in a small snapshot of pointers; each
    fetched body is written once to an append-only store keyed by batch. ``listings`` gives the
    years when archives are published, so a fetch may arrive before the listing it came from. A
    batch that changes any member of a year rewrites that year's archive under a temporary name
    and renames it into place, reading only the bodies of that archive's members.
    """
    out = out_dir.rstrip("/")
    fetched, packed = Snapshots(f"{out}/_fetched", FETCHED_STATE), Snapshots(f"{out}/_members", PACKED_STATE)
    contents = f"{out}/_contents"
    years = listings.select("page_id", "year")

    def newest(fetches: DataFrame, keys: list[str]) -> DataFrame:
        latest = F.max_by(F.struct("download_id", "fetched_at", "bytes"), F.struct("fetched_at", "download_id")).alias("w")
        return fetches.groupBy(*keys).agg(latest).select(*keys, "w.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        from wxframe.functions.names import archive_name

        ok = batch.where((F.col("status") == 200) & F.col("content").isNotNull())
        ok.select("download_id", "content").write.mode("overwrite").parquet(f"{contents}/batch={batch_id}")
        arrived = ok.select("page_id", F.col("name").alias("member"), "download_id", "fetched_at",
                            F.octet_length("content").cast("bigint").alias("bytes"))
        before = fetched.read(spark, before=batch_id)
        fetched.write(newest(before.unionByName(arrived), ["page_id", "member"]), batch_id)
        of_years = fetched.read(spark, before=batch_id + 1).join(years, "page_id")
        prev = packed.read(spark, before=batch_id)
        packed.write(newest(of_years.withColumn("archive", archive_name("year")), ["year", "archive", "member"]), batch_id)
        current = packed.read(spark, before=batch_id + 1)
        changed = current.join(prev.select("year", "member", "download_id"),
                               ["year", "member", "download_id"], "left_anti").select("archive").distinct()
        touched = current.join(changed, "archive", "left_semi")
        bodies = (spark.read.schema(CONTENT_SCHEMA).parquet(contents)
                  .where(F.col("batch") <= batch_id).select("download_id", "content"))
        members = touched.join(bodies, "download_id").dropDuplicates(["archive", "member"])
        Z.write_archives(members, out).write.mode("overwrite").parquet(f"{out}/_manifests/batch={batch_id}")

    _start(parquet_stream(spark, downloads_source), checkpoint, sink, trigger=trigger).awaitTermination()
    return out


def read_packed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The members of the packed archives as of the last committed batch."""
    state = Snapshots(f"{out_dir.rstrip('/')}/_members", PACKED_STATE).read(spark)
    return state.select("year", "archive", "member", "download_id", "bytes")
