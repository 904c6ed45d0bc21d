"""Observation times.

``DATE`` is local station time written as ``yyyy-MM-ddTHH:mm:ss`` with no zone. It is parsed into
``TIMESTAMP_NTZ`` field by field, so the session time zone can never shift it (a zoned parse
would move ``2022-03-13T02:30:00`` in New York to 03:30). Fields must be zero-padded and name a
real calendar time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](?![\s\S])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """The zone-less timestamp of a strict ``DATE`` cell, or NULL when the text is not one."""
    d = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(d, start, length).cast("int")

    ts = F.call_function(
        "try_make_timestamp_ntz",
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2),
    )
    return F.when(d.rlike(DATE_PATTERN), ts)


def is_valid_date(c: Column | str) -> Column:
    return F.coalesce(parse_date(c).isNotNull(), F.lit(False))


def _or_fail(value: Column, valid: Column, c: Column) -> Column:
    message = F.concat(F.lit("DATE is not a yyyy-MM-ddTHH:mm:ss time: "), F.coalesce(c, F.lit("NULL")))
    return F.when(valid, value).otherwise(F.raise_error(message))


def observed_at(c: Column | str) -> Column:
    """Parse ``DATE`` strictly; a row whose DATE is not a valid time fails the query."""
    d = _col(c)
    ts = parse_date(d)
    return _or_fail(ts, ts.isNotNull(), d)


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` of a ``DATE`` cell, failing the query on an invalid DATE.

    The year is part of the label, so the same month of different years never merges. Once the
    text is known to be a valid time, the label is its first seven characters.
    """
    d = _col(c)
    return _or_fail(F.substring(d, 1, 7), parse_date(d).isNotNull(), d)


def hour_of(c: Column | str) -> Column:
    """The zone-less hour a strict ``DATE`` cell falls in (minutes and seconds set to zero).

    Built from the text's own fields, so no time zone can move it; an invalid DATE fails the
    query, as :func:`observed_at` does.
    """
    d = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(d, start, length).cast("int")

    hour = F.call_function(
        "try_make_timestamp_ntz", part(1, 4), part(6, 2), part(9, 2), part(12, 2), F.lit(0), F.lit(0)
    )
    return _or_fail(hour, parse_date(d).isNotNull(), d)


def month_of(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zone-less timestamp, read from its text so no time zone is involved."""
    return F.substring(_col(ts).cast("string"), 1, 7)
