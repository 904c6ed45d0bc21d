"""Jobs over stored zip archives of station files.

An archive name can be published again with new content; the version with the latest
``created_at`` (ties: larger ``archive_id``) is the current one and replaces the others.
Unpacking runs once per job in Python tasks (one archive per row) and its members are written
out; every later step reads the written members with JVM expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.numbers import to_number
from wxframe.sources import stationcsv as C
from wxframe.sources import zipfiles as Z
from wxframe.sources.tables import read_table, work_dir

MEMBER_KEYS = ["archive_id", "archive", "member"]


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archives")


def latest_versions(archives: DataFrame) -> DataFrame:
    """Per archive name: the current version, its year and time, and the ids it replaced."""
    newest = F.struct("created_at", "archive_id")
    agg = archives.groupBy("archive").agg(
        F.max_by(F.struct("archive_id", "year", "created_at"), newest).alias("w"),
        F.count(F.lit(1)).alias("versions"),
        F.collect_list("archive_id").alias("ids"),
    )
    return agg.select(
        "archive", "w.archive_id", "w.year", "w.created_at", "versions",
        F.array_sort(F.filter("ids", lambda i: i != F.col("w.archive_id"))).alias("replaced"),
    )


def latest_archive_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive name: the current version and the older versions it replaced."""
    return latest_versions(_archives(spark, tables_dir))


def current_archives(archives: DataFrame) -> DataFrame:
    """The archive rows that are the current version of their name."""
    winners = latest_versions(archives).select("archive_id")
    return archives.join(winners, "archive_id", "left_semi")


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every archive row with its size; unreadable archives flagged."""
    members = Z.archive_members(_archives(spark, tables_dir))
    station = ~F.col("member").contains("/") & F.col("member").endswith(".csv")
    return members.select(
        "archive_id", "archive", "year", "member", "bytes",
        F.when(F.col("member").isNotNull(), station).alias("station_file"),
        "readable",
    )


def unpack(archives: DataFrame, out_dir: str) -> dict[str, str]:
    """Extract all archives once: write members (with bytes) and the unreadable archives."""
    out = out_dir.rstrip("/")
    Z.archive_members(archives, with_content=True).write.mode("overwrite").parquet(f"{out}/unpacked")
    spark = archives.sparkSession
    unpacked = spark.read.parquet(f"{out}/unpacked")
    unpacked.where(~F.col("readable")).select("archive_id", "archive", "error").write.mode(
        "overwrite").parquet(f"{out}/unreadable")
    return {"unpacked": f"{out}/unpacked", "unreadable": f"{out}/unreadable"}


def read_archive_lines(unpacked: DataFrame) -> DataFrame:
    """Text lines of the top-level station members: ``archive_id, archive, member, line_no, line``."""
    members = Z.station_members(unpacked)
    lines = C.split_lines(C.body_text(F.col("content")))
    return members.select(*MEMBER_KEYS, F.posexplode(lines).alias("pos", "line")).select(
        *MEMBER_KEYS, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of every top-level CSV member of every archive row (all versions).

    Unreadable archives are listed under ``<out_dir>/unreadable``.
    """
    out = out_dir or work_dir(spark, "read-archives")
    paths = unpack(_archives(spark, tables_dir), out)
    return read_archive_lines(spark.read.parquet(paths["unpacked"]))


def parse_members(unpacked: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate the station members and write kept rows and quarantined members and lines.

    A member whose first line is not the header is quarantined whole, as one row with its first
    line and the reason. In accepted members, header repeats and empty lines are dropped, and
    lines with another cell count or an invalid DATE are quarantined with their line number and
    reason. Each member is split once.
    """
    out = out_dir.rstrip("/")
    members = Z.station_members(unpacked).where(F.col("content").isNotNull())
    verdicts = C.file_verdicts(members, MEMBER_KEYS)
    lines = C.file_rows(verdicts, MEMBER_KEYS, drop_empty=True).where(F.col("kind") != C.HEADER)
    lines = lines.withColumn("kind", F.when(F.col("verdict") == "ok", F.col("kind")).otherwise(F.lit(C.QUARANTINE)))
    paths = C.write_rows(C.as_records(lines, MEMBER_KEYS, extra=["verdict", "kind", "reason", "line"]),
                         f"{out}/rows")
    return paths


def rejected_members(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Members rejected for a bad header: ``archive_id, archive, member, line_no, reason, line``."""
    files = C.read_rows(spark, paths, C.QUARANTINE)
    return files.where(F.col("verdict") != "ok").select(*MEMBER_KEYS, "line_no", "reason", "line")


def monthly_from_records(records: DataFrame, measure: str = S.DRY_BULB) -> DataFrame:
    """Monthly means per location from validated records: ``lat, lon, month, <label>, rows``."""
    from wxframe.functions.names import measure_label

    return records.groupBy(
        F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"),
        F.substring(S.DATE, 1, 7).alias("month"),
    ).agg(
        F.avg(to_number(measure)).alias(measure_label(measure)),
        F.count(F.lit(1)).alias("rows"),
    )


def analyze_current(archives: DataFrame, out_dir: str) -> dict[str, str]:
    """Unpack and validate the current version of every archive name; write all outputs."""
    paths = unpack(current_archives(archives), out_dir)
    spark = archives.sparkSession
    paths.update(parse_members(spark.read.parquet(paths["unpacked"]), out_dir))
    return paths


def analyze_archives_of(archives: DataFrame, out_dir: str) -> DataFrame:
    """Monthly dry-bulb means per location from the valid rows of the current archives.

    ``archives`` has ``archive_id, archive, year, created_at, content``. Unreadable archives,
    rejected members and quarantined lines are written under ``out_dir``.
    """
    paths = analyze_current(archives, out_dir)
    return monthly_from_records(C.read_rows(archives.sparkSession, paths, C.DATA))


def analyze_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly dry-bulb means per location from the current archives' valid rows."""
    out = out_dir or work_dir(spark, "analyze-archives")
    return analyze_archives_of(_archives(spark, tables_dir), out)


def archive_observation_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per current archive: readable, station files read and rejected, rows, quarantined lines,
    stations and months."""
    out = out_dir or work_dir(spark, "archive-summary")
    archives = _archives(spark, tables_dir)
    paths = analyze_current(archives, out)
    unpacked = spark.read.parquet(paths["unpacked"])
    per_archive = unpacked.groupBy("archive_id").agg(
        F.bool_and("readable").alias("readable"),
        F.count_if(F.col("readable") & ~F.col("member").contains("/") & F.col("member").endswith(".csv")).alias("members"),
    )
    rejected = rejected_members(spark, paths).groupBy("archive_id").agg(F.count(F.lit(1)).alias("rejected"))
    rows = C.read_rows(spark, paths).groupBy("archive_id").agg(
        F.count_if(F.col("kind") == C.DATA).alias("rows"),
        F.count_if((F.col("kind") == C.QUARANTINE) & (F.col("verdict") == "ok")).alias("quarantined"),
        F.countDistinct(F.when(F.col("kind") == C.DATA, F.col(S.STATION))).alias("stations"),
        F.countDistinct(F.when(F.col("kind") == C.DATA, F.substring(S.DATE, 1, 7))).alias("months"),
    )
    current = latest_versions(archives).select("archive", "archive_id")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return (
        current.join(per_archive, "archive_id", "left")
        .join(rejected, "archive_id", "left")
        .join(rows, "archive_id", "left")
        .select("archive", "archive_id", F.coalesce("readable", F.lit(False)).alias("readable"),
                zero("members"), zero("rejected"), zero("rows"), zero("quarantined"),
                zero("stations"), zero("months"))
    )


def changes_between_versions(archives: DataFrame, out_dir: str) -> DataFrame:
    """What each version of an archive changed against the readable one before it, per member.

    Reports are compared as multisets of their cells: one held m times before and n times now is
    kept min(m, n) times, and the rest was added or removed. Each version's counts stand once for
    itself and once as the past of the next version, so the versions meet in one aggregate, and
    only digests of the reports are shuffled.
    """
    spark = archives.sparkSession
    unpacked = spark.read.parquet(unpack(archives, out_dir)["unpacked"])
    readable = unpacked.groupBy("archive_id").agg(F.bool_and("readable").alias("readable")).where("readable")
    in_order = Window.partitionBy("archive").orderBy("created_at", "archive_id")
    versions = archives.select("archive", "archive_id", "created_at").join(readable, "archive_id", "left_semi").select(
        "archive", "archive_id", F.lag("archive_id").over(in_order).alias("previous_id"), F.lead("archive_id").over(in_order).alias("next_id")
    )
    members = Z.station_members(unpacked).where("content is not null")
    lines = C.file_rows(C.file_verdicts(members, MEMBER_KEYS), MEMBER_KEYS, drop_empty=True).where(F.col("kind") == C.DATA)
    cells = F.transform("cells", lambda c: F.coalesce(c, F.lit("")))  # bare and quoted empty cells are alike
    reports = lines.select("archive_id", "member", F.sha2(F.to_json(cells), 256).alias("report"))
    counts = reports.groupBy("archive_id", "member", "report").agg(F.count("report").alias("n")).join(versions, "archive_id")
    sides = F.array(
        F.struct("archive_id", "previous_id", F.lit(0).cast("long").alias("before"), F.col("n").alias("now")),
        F.struct(F.col("next_id").alias("archive_id"), F.col("archive_id").alias("previous_id"), F.col("n").alias("before"), F.lit(0).cast("long").alias("now")),
    )
    both = counts.select("archive", "member", "report", F.inline(sides)).where("archive_id is not null and previous_id is not null")
    both = both.groupBy("archive", "archive_id", "previous_id", "member", "report").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    more = F.col("now") - F.col("before")
    return both.groupBy("archive", "archive_id", "previous_id", "member").agg(
        F.sum(F.greatest(more, F.lit(0))).alias("added"), F.sum(F.greatest(-more, F.lit(0))).alias("removed"), F.sum(F.least("now", "before")).alias("kept")
    )


def archive_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports added, removed and kept by each republished archive, per member."""
    return changes_between_versions(_archives(spark, tables_dir), out_dir or work_dir(spark, "archive-changes"))
