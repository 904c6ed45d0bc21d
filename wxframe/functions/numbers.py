"""Lenient reading of measure cells.

Station files mix numbers with flags and codes: ``45s`` (suspect), ``10.00V`` (variable), ``*``,
``T`` (trace), ``VRB`` (variable wind). A cell counts as a number only when, with surrounding
blanks removed, it is plain decimal text with a finite value; everything else is missing. Spark's
own cast is too lenient for this (it reads ``12d`` as 12 and ``nan`` as NaN), so the text is
checked against a pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# "(?![\s\S])" is the very end of the text; "$" would allow a line break after it.
NUMBER_PATTERN = "^" + DECIMAL + r"(?![\s\S])"
# A number followed by letters, as a flagged reading such as 45s or 10.00V.
FLAGGED_PATTERN = "^" + DECIMAL + r"[A-Za-z]+(?![\s\S])"

# Cell kinds reported by the quality report, in the order they are tested.
KINDS = ("empty", "number", "flagged", "star", "trace", "variable", "other")

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """The cell as a double, or NULL when it is not finite decimal text."""
    t = F.trim(_col(c))
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(_INF)), v)


def is_flagged(c: Column | str) -> Column:
    """True when the trimmed cell is a number followed by one or more letters."""
    return F.coalesce(F.trim(_col(c)).rlike(FLAGGED_PATTERN), F.lit(False))


def is_star(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)) == F.lit("*"), F.lit(False))


def cell_kind(c: Column | str) -> Column:
    """Classify a cell as one of ``KINDS``; case matters."""
    t = F.trim(_col(c))
    # The kinds exclude each other, so the literal ones are tested before the patterns.
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit("empty"))
        .when(t == F.lit("*"), F.lit("star"))
        .when(t == F.lit("T"), F.lit("trace"))
        .when(t == F.lit("VRB"), F.lit("variable"))
        .when(to_number(c).isNotNull(), F.lit("number"))
        .when(t.rlike(FLAGGED_PATTERN), F.lit("flagged"))
        .otherwise(F.lit("other"))
    )
