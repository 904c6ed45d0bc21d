"""Station CSV text: lines, cells, header check and row validation, as column expressions.

A station file is UTF-8 (a leading byte-order mark is dropped), one record per line with LF or
CRLF breaks, every cell double-quoted with ``""`` for a quote inside a cell. Some files leave
empty cells bare (``"a",,"b"``); a bare empty cell is NULL and never shifts the cells after it.
Cells are otherwise kept exactly as written.

A file is accepted only when its first line is the 125 column names in order. In an accepted
file, later copies of the header are dropped, and a line with another cell count or an invalid
``DATE`` is quarantined. Everything here is a JVM expression over the file's bytes; a file is a
row, so files spread across tasks and the lines of one file stay in the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.times import is_valid_date

BOM = "\ufeff"
# One cell with the comma before it: a complete quoted cell (possessive, so a broken quote
# cannot backtrack) that ends at a comma or the end of the line, or else any run of non-commas.
# Lines are matched with a comma put in front, so no match is ever empty (the regex engine
# would otherwise step over the separator after an empty first cell).
CELL_PATTERN = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*)'
LINE_BREAK = r"\r?\n"
HEADER_LINE = '"' + '","'.join(S.COLUMNS) + '"'

DATA, HEADER, QUARANTINE, FILE = "data", "header", "quarantine", "file"


def header_array() -> Column:
    return F.array(*[F.lit(c) for c in S.COLUMNS])


def body_text(content: Column) -> Column:
    """File bytes as text without a leading byte-order mark."""
    return F.regexp_replace(content.cast("string"), "^" + BOM, "")


def split_lines(text: Column) -> Column:
    """Lines without their breaks; a final break does not make an empty last line."""
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(
        (n > 0) & (F.element_at(parts, -1) == F.lit("")), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - F.lit(2))
    return (
        F.when(cell == F.lit(""), F.lit(None).cast("string"))
        .when(cell.rlike(r'^(?s)".*"$') & (F.length(cell) >= 2), F.regexp_replace(inner, '""', '"'))
        .otherwise(cell)
    )


def parse_cells(line: Column) -> Column:
    """The cells of one CSV line as ``array<string>``; bare empty cells are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, _unquote)


def first_line(text: Column) -> Column:
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")


def is_header(cells: Column) -> Column:
    return F.coalesce(cells == header_array(), F.lit(False))


def starts_with_header(content: Column) -> Column:
    """True when the body's first line is the 125 column names in order.

    Only a prefix of the body a little longer than the header is decoded, so large files are
    checked without turning their whole body into text.
    """
    prefix = F.substring(content, 1, len(HEADER_LINE.encode()) + 16)
    return is_header(parse_cells(first_line(body_text(prefix))))


def line_kind(cells: Column) -> tuple[Column, Column]:
    """(kind, reason) of a line after the first of an accepted file."""
    count_ok = F.size(cells) == F.lit(len(S.COLUMNS))
    date_ok = is_valid_date(F.get(cells, 1))
    kind = (
        F.when(is_header(cells), F.lit(HEADER))
        .when(count_ok & date_ok, F.lit(DATA))
        .otherwise(F.lit(QUARANTINE))
    )
    reason = (
        F.when(is_header(cells), F.lit(None).cast("string"))
        .when(~count_ok, F.concat(F.lit("expected 125 cells, found "), F.size(cells).cast("string")))
        .when(~date_ok, F.lit("DATE is not a valid yyyy-MM-ddTHH:mm:ss time"))
    )
    return kind, reason


def file_verdicts(files: DataFrame, keys: list[str], content: str = "content") -> DataFrame:
    """Per file: keys, ``verdict`` ('ok' or 'bad_header') and its ``lines`` array.

    The verdict comes from a short prefix of the body, so it never needs the split lines.
    """
    checked = files.select(
        *keys, F.col(content).alias("_body"),
        F.when(starts_with_header(F.col(content)), F.lit("ok")).otherwise(F.lit("bad_header")).alias("verdict"),
    )
    lines = split_lines(body_text(F.col("_body")))
    return checked.select(
        *keys, "verdict",
        F.when(F.col("verdict") == "ok", lines).otherwise(F.slice(lines, 1, 1)).alias("lines"),
    )


def file_rows(verdicts: DataFrame, keys: list[str], drop_empty: bool = False) -> DataFrame:
    """One pass over each file: a ``file`` row carrying its verdict, then its later lines.

    The ``file`` row holds the first line (line 1); a file with a bad header contributes only
    that row, and an empty file a ``file`` row with no line. Later lines of accepted files get
    the kinds of :func:`line_kind`. With ``drop_empty`` empty later lines are skipped.
    Lines are generated one at a time, and each is parsed in a one-row generator of its own, so
    later filters on its kind refer to the parsed cells instead of parsing again, and no array
    of parsed lines is ever built for a whole file.
    Columns: keys, ``verdict``, ``line_no``, ``kind``, ``reason``, ``cells``, ``line``.
    """
    rows = verdicts.select(*keys, "verdict", F.posexplode_outer("lines").alias("pos", "line"))
    parsed = F.array(F.struct(F.col("line").alias("text"), parse_cells(F.col("line")).alias("cells")))
    rows = rows.select(*keys, "verdict", "pos", F.inline_outer(parsed)).withColumnRenamed("text", "line")
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    if drop_empty:
        rows = rows.where(first | (F.col("line") != F.lit("")))
    rows = rows.select(*keys, "verdict", (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("line_no"),
                       "line", "cells", first.alias("_first"))
    kind, reason = line_kind(F.col("cells"))
    return rows.select(
        *keys, "verdict", "line_no",
        F.when(F.col("_first"), F.lit(FILE)).otherwise(kind).alias("kind"),
        F.when(F.col("_first") & (F.col("verdict") != "ok"), F.lit("first line is not the station header"))
        .when(~F.col("_first"), reason).alias("reason"),
        "cells", "line",
    )


def as_records(lines: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Lines as 125 named string columns plus the keys, line number and ``extra`` columns."""
    return lines.select(
        *[F.get(F.col("cells"), i).alias(c) for i, c in enumerate(S.COLUMNS)],
        *keys, "line_no", *(extra or []),
    )


def write_rows(rows: DataFrame, path: str) -> dict[str, str]:
    """Write parsed lines in one pass, one folder per ``kind``; return where and how to read them.

    The schema is kept with the paths so that a kind with no rows reads back as empty.
    """
    rows.write.mode("overwrite").partitionBy("kind").parquet(path)
    return {"rows": path, "rows_schema": rows.schema.json(),
            "data": f"{path}/kind={DATA}", "quarantine": f"{path}/kind={QUARANTINE}"}


def read_rows(spark, paths: dict[str, str], kind: str | None = None) -> DataFrame:
    """Read rows written by :func:`write_rows`, optionally only those of one kind."""
    import json

    from pyspark.sql import types as T

    schema = T.StructType.fromJson(json.loads(paths["rows_schema"]))
    df = spark.read.schema(schema).parquet(paths["rows"])
    return df if kind is None else df.where(F.col("kind") == kind).drop("kind")


def read_observations(spark, path: str, check_header: bool = True) -> DataFrame:
    """Station CSV files under ``path`` read by Spark's CSV source with the fixed layout.

    Every cell is read as text (no type inference). With ``check_header`` the first line of
    each file must name the 125 columns in order, or the read fails; a header repeated inside
    a file comes through as a row and is removed by ``drop_header_rows``. Empty and missing
    cells are NULL, and a short row is padded with NULLs instead of shifting cells.
    """
    return (
        spark.read.schema(S.OBSERVATION_SCHEMA)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_observations(obs: DataFrame, path: str) -> None:
    """Write observation records as station CSV files: a header line, every cell quoted.

    Blanks around values are kept (report types such as ``SOD  `` carry trailing blanks).
    """
    (obs.select(*S.COLUMNS).write.mode("overwrite").option("header", True)
     .option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
