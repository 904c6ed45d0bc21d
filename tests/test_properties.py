"""Property tests: parsing round trips, lenient numbers, pack and unpack, samples and means.

Each Hypothesis example builds one small DataFrame holding many generated cases, so a few
examples cover many values without starting a Spark job per value.
"""

import io
import math
import re
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wxframe.functions.numbers import NUMBER_PATTERN, to_number
from wxframe.operators import links as L
from wxframe.sources import stationcsv as C
from wxframe.sources import zipfiles as Z

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

cell_text = st.text(alphabet=st.sampled_from(list('ab,"  1.-xÅ')), max_size=8)
cells = st.lists(st.one_of(st.none(), cell_text.filter(lambda s: s != "")), min_size=1, max_size=6)


def quote(row):
    return ",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in row)


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=30))
def test_cells_round_trip(spark, rows):
    df = spark.createDataFrame([(i, quote(r)) for i, r in enumerate(rows)], "i int, line string")
    got = {r.i: list(r.c) for r in df.select("i", C.parse_cells(F.col("line")).alias("c")).collect()}
    assert [got[i] for i in range(len(rows))] == rows


NUM = re.compile(NUMBER_PATTERN)


def py_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not NUM.match(t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


numberish = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers().map(str),
    st.text(alphabet=st.sampled_from(list("0123456789.+-eEsVdfT* x_")), max_size=8),
)


@SETTINGS
@given(st.lists(numberish, min_size=1, max_size=40))
def test_to_number_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", to_number("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = py_number(t)
        assert (got[i] is None) == (want is None), t
        if want is not None:
            assert math.isclose(got[i], want, rel_tol=1e-12), t


members = st.dictionaries(
    st.text(alphabet=st.sampled_from(list("abc123_")), min_size=1, max_size=6).map(lambda s: s + ".csv"),
    st.binary(max_size=64), min_size=1, max_size=5)


@SETTINGS
@given(st.dictionaries(st.sampled_from([2019, 2020, 2021]), members, min_size=1, max_size=3))
def test_pack_then_unpack_is_identity(spark, tmp_path_factory, years):
    out = str(tmp_path_factory.mktemp("zips"))
    rows = [(y, f"{y}_data.zip", m, i, bytearray(b))
            for i, (y, ms) in enumerate(years.items()) for m, b in ms.items()]
    df = spark.createDataFrame(rows, "year int, archive string, member string, download_id bigint, content binary")
    Z.write_archives(df, out).collect()
    archives = spark.read.format("binaryFile").load(out).select(
        F.xxhash64("path").alias("archive_id"), F.substring_index("path", "/", -1).alias("archive"),
        F.lit(0).alias("year"), "content")
    back = {(r.archive, r.member): bytes(r.content) for r in Z.archive_members(archives, with_content=True).collect()}
    assert back == {(f"{y}_data.zip", m): b for y, ms in years.items() for m, b in ms.items()}
    for y in years:
        with zipfile.ZipFile(io.BytesIO(open(f"{out}/{y}_data.zip", "rb").read())) as z:
            assert all(i.compress_type == zipfile.ZIP_STORED for i in z.infolist())


@SETTINGS
@given(st.dictionaries(st.integers(2000, 2005), st.integers(0, 25), min_size=1), st.integers(0, 12),
       st.integers(0, 1000))
def test_sample_size(spark, counts, n, seed):
    rows = [(y, 1, p, f"{p % 7}.csv") for y, k in counts.items() for p in range(k)]
    df = spark.createDataFrame(rows, "year int, page_id bigint, pos int, href string")
    drawn = L.sample_links(df, n, seed=seed).collect()
    for y, k in counts.items():
        picked = [r.pos for r in drawn if r.year == y]
        assert len(picked) == min(n, k) and len(set(picked)) == len(picked)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["2022-01", "2022-02"]),
                          st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=40))
def test_means_within_inputs(spark, readings):
    from wxframe.operators import aggregates as A

    df = spark.createDataFrame([(loc, "0", m, v) for loc, m, v in readings],
                               "lat string, lon string, month string, T double")
    monthly = A.monthly_means(df, ["T"])
    for r in monthly.collect():
        vs = [v for loc, m, v in readings if loc == r.lat and m == r.month]
        assert min(vs) - 1e-9 <= r.T <= max(vs) + 1e-9
    for r in A.location_means(monthly, ["T"]).collect():
        vs = [v for loc, _, v in readings if loc == r.lat]
        assert min(vs) - 1e-9 <= r.T <= max(vs) + 1e-9
