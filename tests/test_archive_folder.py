"""Archives arriving in a folder, and what republished archives changed.

The archives and their reports are made up here.
"""

import collections
import datetime as dt
import io
import itertools
import os
import random
import zipfile
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F
from wxframe import schema as S
from wxframe.plans import archives as AR
from wxframe.streaming import archivefolder as AF

HEADER = ",".join(f'"{c}"' for c in S.COLUMNS)
ARCHIVES = "archive_id long, archive string, year int, created_at timestamp_ntz, content binary"


def line(day, temperature, lat="1.5", quoted=True, cells=125):
    values = {"STATION": "s", "DATE": f"2022-01-{day:02}T00:00:00", "LATITUDE": lat, "LONGITUDE": "2", "HourlyDryBulbTemperature": temperature}
    texts = [values.get(c, "") for c in S.COLUMNS[:cells]]
    return ",".join(f'"{t}"' if t or quoted else "" for t in texts)


def packed(members):
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        for name, lines in members:
            z.writestr(name, "\n".join(lines))
    return raw.getvalue()


def version(i, name, hour, content):
    return (i, name, 2022, dt.datetime(2022, 5, 1, hour, 0, 0, 250), content)


@pytest.fixture(scope="module")
def versions():
    good = lambda *days: [HEADER, *(line(d, str(d)) for d in days)]
    return [
        version(1, "a 1%.zip", 3, packed([("s.csv", good(1, 2, 2, 3)), ("old/s.csv", good(9)), ("t.csv", good(5))])),
        version(2, "a 1%.zip", 1, packed([("s.csv", good(20, 2))])),
        version(3, "a 1%.zip", 2, b"not a zip file"),
        version(4, "b.zip", 1, packed([("s.csv", good(4, 6) + [line(7, "9", cells=3)]), ("bad.csv", ["x", line(1, "99")])])),
        version(5, "b.zip", 1, packed([("s.csv", [*good(6), line(8, "8", lat="3")])])),
        version(6, "c.zip", 1, packed([("s.csv", good(30))])),
        version(7, "c.zip", 9, packed([])),
        version(8, "d.zip", 1, packed([("s.csv", good(31))])),
        version(9, "d.zip", 2, b"cut off"),
    ]


def publish(watch, rows):
    for i, name, _, created, content in rows:
        folder = watch / quote(name, safe="")
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{created:%Y%m%dT%H%M%S.%f}_{i}.zip").write_bytes(content)


def test_bad_archives_members_and_lines_are_listed(spark, versions, tmp_path):
    publish(tmp_path / "in", versions[3:4] + versions[8:])
    AF.stream_archive_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    assert [r.archive for r in spark.read.parquet(f"{tmp_path}/out/batch=0/unreadable").collect()] == ["d.zip"]
    aside = spark.read.parquet(f"{tmp_path}/out/batch=0/rows").where("kind = 'quarantine'").collect()
    assert sorted((r.member, r.line_no) for r in aside) == [("bad.csv", 1), ("s.csv", 4)]


def reports(content):
    """Each member's reports with their numbers, by plain reading."""
    found = collections.defaultdict(collections.Counter)
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for name in z.namelist():
            lines = z.read(name).decode().split("\n")
            if "/" not in name and lines[0] == HEADER:
                found[name].update(x.replace('""', "") for x in lines[1:] if x.count(",") == 124)
    return found


def test_changes_between_versions(spark, versions, tmp_path):
    bare = packed([("s.csv", [HEADER, line(2, "2", quoted=False), line(3, "3"), line(3, "3")])])
    rows = [*versions, version(10, "a 1%.zip", 4, bare), version(11, "c.zip", 10, versions[5][4]), version(12, "c.zip", 11, versions[5][4])]
    want = set()
    readable = [v for v in rows if v[4][:2] == b"PK"]
    for name, group in itertools.groupby(sorted(readable, key=lambda v: (v[1], v[3], v[0])), key=lambda v: v[1]):
        for old, new in itertools.pairwise(group):
            before, now = reports(old[4]), reports(new[4])
            for member in before.keys() | now.keys():
                b, n = before[member], now[member]
                if b or n:
                    want.add((name, new[0], old[0], member, (n - b).total(), (b - n).total(), (n & b).total()))
    got = AR.changes_between_versions(spark.createDataFrame(rows, ARCHIVES).repartition(3), str(tmp_path))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert ("a 1%.zip", 10, 1, "s.csv", 1, 2, 2) in want
