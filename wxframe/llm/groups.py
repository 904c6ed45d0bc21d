"""Working through sorted groups inside tasks, with large groups split over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_cells(rows: DataFrame, key: str, member: Column, blocks: Column) -> DataFrame:
    """Deal the members of each group to cells so that any two of them meet in one cell.

    A group with ``blocks`` = 1 is one cell. A larger group is cut into that many blocks by a
    hash of ``member``, and there is a cell for each pair of blocks: its size stays bounded while
    the number of cells grows. Adds the columns ``low`` and ``high``; rows come out partitioned
    and sorted by ``(key, low, high)``.
    """
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    rows = rows.withColumn("own_block", own)
    other = F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1))
    cells = rows.select("*", other.alias("other_block"))
    cells = cells.withColumns(
        {"low": F.least("own_block", "other_block"), "high": F.greatest("own_block", "other_block")}
    ).drop("own_block", "other_block")
    return cells.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted record batches where one of the first ``n_keys`` integer columns changes."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:n_keys]])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and (keys[:, a] != last).any():
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[:, a]
    if held:
        yield pa.concat_batches(held) if len(held) > 1 else held[0]
