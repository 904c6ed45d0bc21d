"""Observation rows to readings: header removal, measure selection and projections.

All of these are narrow transformations (no shuffle); Catalyst prunes the scan to the columns
they touch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe import schema as S
from wxframe.functions.names import measure_label
from wxframe.functions.numbers import to_number
from wxframe.functions.times import month_label, observed_at


def drop_header_rows(obs: DataFrame) -> DataFrame:
    """Remove header lines that were read as data, wherever they sit in a file.

    A header row has ``LATITUDE`` in its latitude cell. This is the only row filter: report
    types and repeated rows are all kept.
    """
    return obs.where(~F.col(S.LATITUDE).eqNullSafe(F.lit("LATITUDE")))


def select_measures(
    tokens: Iterable[str] = S.DEFAULT_TOKENS,
    family: str = S.MEASURE_FAMILY,
    columns: Sequence[str] = S.COLUMNS,
) -> list[str]:
    """Resolve tokens to measure columns, each once, in schema order.

    A column is selected when its name contains ``family`` and at least one token, both ignoring
    case. With the default tokens only ``HourlyDryBulbTemperature`` is selected: ``LATITUDE`` and
    ``LONGITUDE`` are not hourly columns. Selecting nothing is an error.
    """
    wanted = [t.lower() for t in tokens]
    chosen = [
        c for c in columns
        if family.lower() in c.lower() and any(t in c.lower() for t in wanted)
    ]
    if not chosen:
        raise ValueError(f"no {family} column matches any of the tokens {list(tokens)}")
    return chosen


def measures_table(spark, obs: DataFrame, tokens: Iterable[str] = S.DEFAULT_TOKENS) -> DataFrame:
    """The selected columns as a table (column, position, label), resolved against ``obs``.

    The table's own columns must follow the fixed layout; a reordered or renamed table is
    rejected, because every other step relies on the layout.
    """
    cols = obs.columns[: len(S.COLUMNS)]
    if tuple(cols) != S.COLUMNS:
        raise ValueError("observation table does not follow the fixed 125-column layout")
    chosen = select_measures(tokens, columns=cols)
    rows = [(c, cols.index(c), measure_label(c)) for c in chosen]
    return spark.createDataFrame(rows, "column string, position int, label string")


def project_readings(obs: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Location, time and raw measure text per row: ``lat, lon, ts, <label>...``.

    Coordinates stay text: ``10.5`` and ``10.50`` are different locations. ``ts`` is parsed
    strictly; a non-header row with another DATE form fails the query, so header rows must be
    dropped first.
    """
    measures = list(measures or select_measures())
    return obs.select(
        F.col(S.LATITUDE).alias("lat"),
        F.col(S.LONGITUDE).alias("lon"),
        observed_at(S.DATE).alias("ts"),
        *[F.col(m).alias(measure_label(m)) for m in measures],
    )


def readings_with_month(obs: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """``month, lat, lon, ts, <label>...``: each reading keyed by calendar month and location."""
    measures = list(measures or select_measures())
    return obs.select(
        month_label(S.DATE).alias("month"),
        F.col(S.LATITUDE).alias("lat"),
        F.col(S.LONGITUDE).alias("lon"),
        observed_at(S.DATE).alias("ts"),
        *[F.col(m).alias(measure_label(m)) for m in measures],
    )


def monthly_numbers(obs: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``lat, lon, month, <label>...`` with every measure cell read as a lenient number."""
    return obs.select(
        F.col(S.LATITUDE).alias("lat"),
        F.col(S.LONGITUDE).alias("lon"),
        month_label(S.DATE).alias("month"),
        *[to_number(m).alias(measure_label(m)) for m in measures],
    )


def clean_measure_values(obs: DataFrame, measures: Sequence[str] = S.HOURLY_COLUMNS) -> DataFrame:
    """Identity columns plus one double per measure, dirty cells as NULL."""
    return obs.select(
        S.STATION, S.DATE,
        F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"),
        *[to_number(m).alias(measure_label(m)) for m in measures],
    )
