"""Streams and merges: equal to the batch jobs, with restarts that neither lose nor recount rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import assert_rows_close, rows_of
from wxframe import schema as S
from wxframe.plans import archives as AR
from wxframe.plans import downloads as D
from wxframe.plans import listings as LJ
from wxframe.sources import stationcsv as C
from wxframe.streaming import files as SF


def split_table(spark, src, out, parts):
    spark.read.parquet(src).repartition(parts).write.parquet(out)
    return sorted(f for f in os.listdir(out) if f.endswith(".parquet"))


def test_observation_file_stream_restart(spark, tables, tmp_path):
    folder = tables("sf0.1")
    downloads = spark.read.parquet(f"{folder}/downloads.parquet")
    good = downloads.where((F.col("status") == 200) & C.starts_with_header(F.col("content"))).collect()
    watch = tmp_path / "incoming"
    watch.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = len(good) // 2
    for r in good[:half]:
        (watch / f"{r.download_id}.csv").write_bytes(bytes(r.content))
    SF.stream_observation_files(spark, str(watch), out, ckpt, max_files=3)
    for r in good[half:]:
        (watch / f"{r.download_id}.csv").write_bytes(bytes(r.content))
    SF.stream_observation_files(spark, str(watch), out, ckpt, max_files=3)
    got = rows_of(SF.read_observation_files(spark, out))

    batch = spark.createDataFrame([(r.download_id, r.name, r.content) for r in good],
                                  "download_id bigint, name string, content binary")
    paths = D.validate_files(batch, str(tmp_path / "batch"))
    want = rows_of(AR.monthly_from_records(C.read_rows(spark, paths, C.DATA)))
    assert_rows_close(got, want)
    assert os.listdir(watch) == []


def test_observation_file_batches_bounded_by_bytes(spark, tmp_path):
    # Forty small station files made up for this test.
    watch, out = tmp_path / "incoming", str(tmp_path / "out")
    watch.mkdir()
    cells = ["1", "2022-01-01T00:00:00", "10.5", "-20.25"] + [""] * 121
    for i in range(40):
        (watch / f"{i}.csv").write_text("\n".join([C.HEADER_LINE, ",".join(cells)]))
    size = (watch / "0.csv").stat().st_size
    SF.stream_observation_files(spark, str(watch), out, str(tmp_path / "ckpt"), max_bytes=20 * size)
    assert [r.rows for r in SF.read_observation_files(spark, out).collect()] == [40]
    assert len([f for f in os.listdir(out) if f.startswith("batch=")]) <= 3
    assert os.listdir(watch) == []


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_file_streams_equal_batch(spark, tables, scale, tmp_path):
    folder = tables(scale)
    out = str(tmp_path / "arch")
    SF.stream_archive_refresh(spark, f"{folder}/archives.parquet", out, str(tmp_path / "c1"))
    assert_rows_close(rows_of(SF.read_archive_refresh(spark, out)),
                      rows_of(AR.analyze_archives(spark, folder, str(tmp_path / "a"))))

    out = str(tmp_path / "val")
    SF.stream_validate(spark, f"{folder}/downloads.parquet", out, str(tmp_path / "c2"))
    assert rows_of(SF.read_validated(spark, out)) == rows_of(
        D.validate_station_files(spark, folder, str(tmp_path / "v")))

    out = str(tmp_path / "links")
    path = SF.stream_csv_links(spark, f"{folder}/listings.parquet", out, str(tmp_path / "c3"))
    SF.stream_csv_links(spark, f"{folder}/listings.parquet", out, str(tmp_path / "c3"))
    assert rows_of(spark.read.parquet(path)) == rows_of(LJ.filter_csv_links(spark, folder))

    out = str(tmp_path / "pack")
    listings = spark.read.parquet(f"{folder}/listings.parquet")
    SF.stream_pack_archives(spark, f"{folder}/downloads.parquet", listings, out, str(tmp_path / "c4"))
    packed = SF.read_packed(spark, out).collect()
    assert rows_of(SF.read_packed(spark, out)) == rows_of(
        D.pack_archives(spark, folder, str(tmp_path / "p")))
    import zipfile

    bodies = {r.download_id: bytes(r.content) for r in
              spark.read.parquet(f"{folder}/downloads.parquet").where("content IS NOT NULL").collect()}
    for r in packed:
        with zipfile.ZipFile(f"{out}/{r.archive}") as z:
            assert z.read(r.member) == bodies[r.download_id]


def test_fetches_may_arrive_before_their_listing(spark, tmp_path):
    fetch = "download_id long, page_id long, name string, status int, fetched_at timestamp_ntz, content binary"
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = [(i, i % 2, f"{i}.csv", 200, dt.datetime(2022, 1, 1, i), b"x") for i in range(1, 4)]
    listings = [(0, 2021), (1, 2022)]
    for at, known in ((slice(0, 2), 1), (slice(2, 3), 2)):
        spark.createDataFrame(rows[at], fetch).coalesce(1).write.mode("append").parquet(source)
        SF.stream_pack_archives(spark, source, spark.createDataFrame(listings[:known], "page_id long, year int"), out, ckpt)
    got = {(r.year, r.member) for r in SF.read_packed(spark, out).collect()}
    assert got == {(2021, "2.csv"), (2022, "1.csv"), (2022, "3.csv")}
    assert {"2021_data.zip", "2022_data.zip"} <= set(os.listdir(out))
