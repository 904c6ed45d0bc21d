"""A folder of zip archives as a stream: the whole analysis, kept equal to the newest archives.

A publication is a file ``<archive name>/<time>_<archive_id>.zip`` in the watched folder. The name
is percent-encoded, the time written like ``20220131T235959.000000``. Of each name, only the
latest version counts. The files stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxframe import schema as S
from wxframe.functions.names import measure_label
from wxframe.functions.numbers import to_number
from wxframe.functions.times import month_of, observed_at
from wxframe.operators import aggregates as A
from wxframe.operators import geo as G
from wxframe.plans import archives as AR
from wxframe.sources import stationcsv as C
from wxframe.streaming.files import VERSION_STATE
from wxframe.streaming.observations import LAYER_STATE
from wxframe.streaming.snapshots import Snapshots, replace_keys

LABEL = measure_label(S.DRY_BULB)
TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
SERIES_STATE = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "ts" else T.StringType()) for c in ("archive", "lat", "lon", "ts", LABEL)])
MONTHLY_STATE = T.StructType([T.StructField(c, T.StringType()) for c in ("lat", "lon", "month")] + [T.StructField(LABEL, T.DoubleType())])


def tables(out_dir: str) -> dict[str, Snapshots]:
    """The published tables under ``out_dir``, and the versions they were made from."""
    states = {"versions": VERSION_STATE, "series": SERIES_STATE, "monthly": MONTHLY_STATE, "heatmap": LAYER_STATE}
    return {name: Snapshots(f"{out_dir.rstrip('/')}/{name}", state) for name, state in states.items()}


def publications(files: DataFrame) -> DataFrame:
    """Zip files with the archive name, time and id that their paths tell."""
    place = F.split("path", "/")
    stem = F.split(F.regexp_replace(F.element_at(place, -1), r"\.zip$", ""), "_")
    created = F.to_timestamp_ntz(stem[0], F.lit(TIME_FORMAT))
    return files.select(
        stem[1].cast("long").alias("archive_id"), F.url_decode(F.element_at(place, -2)).alias("archive"),
        F.year(created).alias("year"), created.alias("created_at"), "content",
    )


def stream_archive_folder(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint: str,
                          max_files: int | None = None, trigger: dict | None = None) -> dict[str, Snapshots]:
    """Analyse zip archives as they arrive in ``watch_dir``; returns the published tables.

    Each refresh replaces ``series`` (raw readings in order of location and time), ``monthly``
    (means per location in order of month) and ``heatmap``. An archive's readings take the place of
    those of its earlier version, also when it is empty or unreadable; one older than the version
    held changes nothing. Unreadable archives, rejected members and bad lines are listed under
    ``<out_dir>/batch=<id>``. A replayed batch writes the same tables again.
    """
    held = tables(out_dir)
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.zip")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        known = held["versions"].read(spark, before=batch_id)
        before = known.select("archive", F.struct("created_at", "archive_id").alias("held"))
        newest = AR.latest_versions(batch).select("archive", "archive_id", "created_at").join(before, "archive", "left")
        newer = newest.where(F.col("held").isNull() | (F.struct("created_at", "archive_id") > F.col("held"))).drop("held")
        held["versions"].write(replace_keys(known, newer, ["archive"]), batch_id)
        # From here on the stored versions say which archives of the batch count.
        current = held["versions"].read(spark, before=batch_id + 1).join(known, ["archive", "archive_id", "created_at"], "left_anti")
        chosen = batch.join(current, ["archive", "archive_id", "created_at"], "left_semi")
        paths = AR.analyze_current(chosen, f"{out_dir.rstrip('/')}/batch={batch_id}")
        fresh = C.read_rows(spark, paths, C.DATA).select(
            "archive", F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"),
            observed_at(S.DATE).alias("ts"), F.col(S.DRY_BULB).alias(LABEL),
        )
        kept = held["series"].read(spark, before=batch_id).join(current.select("archive"), "archive", "left_anti")
        held["series"].write(A.series_rows(kept.unionByName(fresh)), batch_id)

        series = held["series"].read(spark, before=batch_id + 1)
        numbers = series.select("lat", "lon", month_of("ts").alias("month"), to_number(LABEL).alias(LABEL))
        held["monthly"].write(A.monthly_means(numbers, [LABEL]).repartitionByRange("lat", "lon").sortWithinPartitions("lat", "lon", "month"), batch_id)
        means = A.location_means(held["monthly"].read(spark, before=batch_id + 1), [LABEL])
        held["heatmap"].write(G.heatmap_layer(A.to_long(means, A.LOCATION, [LABEL])), batch_id)

    stream = publications(reader.load(watch_dir)).writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    stream.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    return held

