"""Zip archives of station files: listing and extracting members, and writing archives.

Spark has no zip codec, so the per-archive work runs in Python tasks through ``mapInPandas``:
each archive is one row, members come out as rows (name, size, bytes), and all parsing after
that is done with JVM expressions. Writing streams members one at a time into the archive
file, so a task never holds more than one Arrow batch of members; each archive is written
under a temporary name and published by an atomic rename.

The functions handed to ``mapInPandas`` only use the standard library, pandas and pyarrow, and
this module is shipped to workers by value.
"""

from __future__ import annotations

import io
import sys
import uuid
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = (
    "archive_id bigint, archive string, year int, member string, bytes bigint, "
    "readable boolean, error string, content binary"
)


def _members(batches, with_content: bool):
    """Member rows, one at a time, so that only one member's bytes are held."""
    columns = ["archive_id", "archive", "year", "member", "bytes", "readable", "error", "content"]
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            def out(member=None, size=None, readable=True, error=None, body=None):
                values = (row.archive_id, row.archive, row.year, member, size, readable, error, body)
                return pd.DataFrame([values], columns=columns)

            try:
                with zipfile.ZipFile(io.BytesIO(row.content)) as z:
                    infos = z.infolist()
                    if not infos:
                        yield out()
                    for info in infos:
                        yield out(info.filename, info.file_size, body=z.read(info) if with_content else None)
            except (zipfile.BadZipFile, EOFError, OSError, ValueError, TypeError, NotImplementedError) as exc:
                yield out(readable=False, error=f"{type(exc).__name__}: {exc}")


def _list_members(batches):
    return _members(batches, with_content=False)


def _extract_members(batches):
    return _members(batches, with_content=True)


def archive_members(archives: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per member of each archive row: path, uncompressed size and, optionally, bytes.

    An archive with no members gives one row with NULL member; one that is not a readable zip
    gives one row with ``readable = false`` and the error. Every input row is kept, so
    versions of the same name are listed separately.
    """
    rows = archives.select("archive_id", "archive", "year", "content")
    fn = _extract_members if with_content else _list_members
    return rows.mapInPandas(fn, MEMBER_SCHEMA)


def _filesystem(uri: str):
    """A pyarrow filesystem and path for a folder given as a plain path or a URI."""
    import re

    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + re.sub(r"^file:/*", "", uri)
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def _write_archives(out_dir: str, extra: list[str]):
    def write(batches):
        fs, root = _filesystem(out_dir.rstrip("/"))
        fs.create_dir(root, recursive=True)
        current = None
        zf = stream = tmp = last = None
        manifest = []

        def close():
            if zf is not None:
                zf.close()
                stream.close()
                fs.move(tmp, f"{root}/{current}")

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if (row.archive, row.member) == last:
                    continue
                last = row.archive, row.member
                if row.archive != current:
                    close()
                    current = row.archive
                    tmp = f"{root}/.{current}.{uuid.uuid4().hex}.tmp"
                    stream = fs.open_output_stream(tmp)
                    zf = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_STORED)
                zf.writestr(zipfile.ZipInfo(row.member, date_time=(1980, 1, 1, 0, 0, 0)), row.content)
                manifest.append((row.year, row.archive, row.member, row.download_id, len(row.content),
                                 *[getattr(row, c) for c in extra]))
        close()
        yield pd.DataFrame(manifest, columns=["year", "archive", "member", "download_id", "bytes", *extra])

    return write


def write_archives(members: DataFrame, out_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Write one stored (uncompressed) zip per ``archive`` into ``out_dir``; return the manifest.

    Input columns: ``year, archive, member, download_id, content``, one row per member (of
    repeated ones the first is written), plus any ``extra`` string columns to carry into the
    manifest. An earlier file of the same name is replaced atomically. Rows are
    hash-partitioned by archive so each archive is written by exactly one task. The returned
    manifest (``year, archive, member, download_id, bytes`` and the extra columns) is lazy: run
    it once with an action, e.g. by writing it.
    """
    extra = list(extra or [])
    parted = members.select("year", "archive", "member", "download_id", "content", *extra).repartition(
        "archive").sortWithinPartitions("archive", "member")
    schema = "year int, archive string, member string, download_id bigint, bytes bigint"
    schema += "".join(f", {c} string" for c in extra)
    return parted.mapInPandas(_write_archives(out_dir, extra), schema)


def station_members(members: DataFrame) -> DataFrame:
    """Members that are top-level station files: no ``/`` in the path and a ``.csv`` suffix."""
    return members.where(
        F.col("member").isNotNull() & ~F.col("member").contains("/") & F.col("member").endswith(".csv")
    )
