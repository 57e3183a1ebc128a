"""Compare the rows that share a bucket, with no bucket too large for one task.

Hashing schemes deal rows into buckets and compare only rows that meet in one.
A bucket of near copies may hold a large part of all rows. ``meetings`` cuts
such buckets into blocks and sends every pair of blocks to a task of its own,
so that each pair of rows still meets, and each group of rows stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import written

#: Rows of a block; two blocks meet in one group, so a group has at most about twice as many.
BLOCK_ROWS = 1000


def meetings(rows: DataFrame, keys: list[str], row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows dealt out by bucket and sorted by ``_group``.

    Adds ``_group`` (one bucket, or one pair of blocks of a large one), ``_side``
    (the row's block) and ``_cross`` (whether only rows of different sides are to
    be compared, as the others meet elsewhere). Only the keys of large buckets are
    gathered first; rows themselves move once.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = written(rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > block_rows), "large-buckets")
    placed = (
        rows.join(large, keys, "left")
        .withColumn("_blocks", F.coalesce(F.ceil(F.col("_n") / F.lit(block_rows)), F.lit(1)))
        .withColumn("_side", F.pmod(F.xxhash64(F.col(row_id), F.lit(7)), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("_cross", F.col("_side") != F.col("_other"))
    )
    # A row meets its own block once and each other block once.
    low, high = F.least("_side", "_other"), F.greatest("_side", "_other")
    return (
        placed.withColumn("_group", F.xxhash64(*keys, low, high))
        .drop("_n", "_blocks", "_other")
        .repartition(parts, "_group")
        .sortWithinPartitions("_group")
    )


def whole_groups(batches: Iterator[pd.DataFrame], least_rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Join sorted batches into frames that hold whole groups, without groups of one row."""
    held: list[pd.DataFrame] = []
    size = 0

    def lone_dropped(frame: pd.DataFrame) -> pd.DataFrame:
        g = frame["_group"].to_numpy()
        same = g[1:] == g[:-1]
        keep = np.zeros(len(g), bool)
        keep[1:] |= same
        keep[:-1] |= same
        return frame[keep].reset_index(drop=True)

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size < least_rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = frame["_group"].iloc[-1]
        cut = int((frame["_group"].to_numpy() != last).nonzero()[0].max(initial=-1)) + 1
        if cut:
            if len(out := lone_dropped(frame.iloc[:cut])):
                yield out
            frame = frame.iloc[cut:]
        held, size = [frame], len(frame)
    if held and len(out := lone_dropped(pd.concat(held, ignore_index=True))):
        yield out


def pairs_of(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row positions (i, j) of all pairs to compare, as arrays, one distance in the frame at a time."""
    group, side, cross = (frame[c].to_numpy() for c in ("_group", "_side", "_cross"))
    i = np.arange(len(group) - 1)
    step = 1
    while len(i):
        i = i[i + step < len(group)]
        i = i[group[i] == group[i + step]]
        j = i + step
        wanted = ~cross[i] | (side[i] != side[j])
        yield i[wanted], j[wanted]
        step += 1


def smallest_linked(ids: np.ndarray, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each row the smallest id it reaches over the links, given as row positions (i, j).

    Links between rows that already share a smallest id add nothing and aren't kept,
    so memory follows the rows, not the links.
    """
    reach, kept = ids.copy(), []
    for i, j in links:
        if (new := reach[i] != reach[j]).any():
            kept.append((i[new], j[new]))
            low = np.minimum(reach[i[new]], reach[j[new]])
            np.minimum.at(reach, i[new], low)
            np.minimum.at(reach, j[new], low)
    if not kept:
        return reach
    i, j = (np.concatenate(x) for x in zip(*kept))
    while (reach[i] != reach[j]).any():
        low = np.minimum(reach[i], reach[j])
        np.minimum.at(reach, i, low)
        np.minimum.at(reach, j, low)
    return reach
