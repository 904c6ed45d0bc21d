"""Names and addresses: listing and file URLs, member names, archive names, measure labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def listing_url(base: Column | str, year: Column | str) -> Column:
    """The listing page of a year: base address, year, then ``/``."""
    return F.concat(_col(base), _col(year).cast("string"), F.lit("/"))


def file_url(listing: Column | str, href: Column | str) -> Column:
    """Download address of a link: plain concatenation, with no normalising of ``/`` or ``..``."""
    return F.concat(_col(listing), _col(href))


def base_name(href: Column | str) -> Column:
    """Text after the last ``/``, or the whole text when there is none."""
    return F.substring_index(_col(href), "/", -1)


def archive_name(year: Column | str) -> Column:
    """``{year}_data.zip``."""
    return F.concat(_col(year).cast("string"), F.lit("_data.zip"))


def measure_label(column: str) -> str:
    """The measure name a column stands for: its name without ``Hourly``."""
    return column.replace("Hourly", "")


def measure_label_col(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit("Hourly"), F.lit(""))
