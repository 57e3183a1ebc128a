"""Exact order statistics and interpolated quantiles from one range partitioning.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
which does not survive a column with billions of distinct values. Here equal
values are counted first, so a value of very many rows is one row from then on. The counts are
dealt into ranges of values and summed by range. The sums, one for each range
and group, tell in which range every wanted rank lies, and only those ranges are
read again. The driver gets the sums and the wanted values, never a column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.saved import write_table


def range_totals(df: DataFrame, group: str, order: str, sums: Sequence[str]) -> tuple[DataFrame, list]:
    """Deal rows into ranges by group and order; the rows with their ``_range``, and the sums of each range and group.

    The sums come as driver rows in ascending order, at most one for each range and one for each group.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, group, order).withColumn("_range", F.spark_partition_id())
    ranged = spark.read.parquet(write_table(ranged, "ranges"))
    totals = ranged.groupBy("_range", group).agg(*(F.sum(c).alias(c) for c in sums)).collect()
    return ranged, sorted(totals, key=lambda r: r["_range"])


def _values_at(df: DataFrame, value: str, by: str | None, ranks_of: Callable[[Hashable, int], Iterable[int]]):
    """Rows with a value per group, and the values at the 0-based ranks that ``ranks_of(group, rows)`` names."""
    data = df.select((F.col(by) if by else F.lit(0)).alias("_g"), F.col(value).alias("_v"))
    counts = data.groupBy("_g", "_v").agg(F.count("_v").alias("_n"))
    ranged, totals = range_totals(counts, "_g", "_v", ["_n"])
    sizes: dict[Hashable, int] = {}
    for row in totals:
        sizes[row["_g"]] = sizes.get(row["_g"], 0) + row["_n"]
    goals, before = [], dict.fromkeys(sizes, 0)
    wanted = {g: sorted(set(ranks_of(g, n))) for g, n in sizes.items()}
    for row in totals:
        group, start = row["_g"], before[row["_g"]]
        before[group] = start + row["_n"]
        goals += [(row["_range"], group, r - start, r) for r in wanted[group] if start <= r < before[group]]
    if not goals:
        return sizes, {}
    schema = T.StructType([
        T.StructField("_range", T.IntegerType()), T.StructField("_g", ranged.schema["_g"].dataType),
        T.StructField("_at", T.LongType()), T.StructField("_rank", T.LongType())])
    table = F.broadcast(df.sparkSession.createDataFrame(goals, schema))
    upto = F.sum("_n").over(Window.partitionBy("_range", "_g").orderBy("_v"))
    near = ranged.where(F.col("_range").isin(sorted({g[0] for g in goals}))).select("_range", "_g", "_v", "_n", upto.alias("_upto"))
    hits = near.join(table, ["_range", "_g"]).where("_at < _upto and _at >= _upto - _n").select("_g", "_rank", "_v")
    return sizes, {(r["_g"], r["_rank"]): r["_v"] for r in hits.collect()}


def order_statistics(
    df: DataFrame, value: str, wanted: Mapping[Hashable, tuple[int, Iterable[int]]], by: str | None = None,
) -> dict[tuple[Hashable, int], object]:
    """Exact values at 0-based ranks among the non-null ``value`` of each group.

    ``wanted`` maps each group key (the value of ``by``, or 0 without ``by``) to
    ``(n, ranks)`` where ``n`` is the group's non-null count.
    """
    for group, (n, ranks) in wanted.items():
        if outside := [r for r in ranks if not 0 <= r < n]:
            raise ValueError(f"rank {outside[0]} outside 0..{n - 1} for group {group!r}")
    return _values_at(df, value, by, lambda group, n: wanted.get(group, (n, ()))[1])[1]


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Lower and upper 0-based ranks and weight for linear interpolation at ``p``."""
    h = (n - 1) * p
    lo = int(math.floor(h))
    hi = min(lo + 1, n - 1)
    return lo, hi, h - lo


def quantiles(df: DataFrame, value: str, probs: Sequence[float], by: str | None = None) -> dict[Hashable, dict[float, float | None]]:
    """Exact linearly interpolated quantiles of ``value`` per group (nulls skipped).

    Returns ``{group: {p: value}}``; a group with no values gives None for every p.
    Without ``by`` the single group key is 0. Groups are those with at least one row.
    """
    def ranks(group: Hashable, n: int) -> list[int]:
        return [r for p in probs for r in interpolation_ranks(n, p)[:2]] if n else []

    data = df.select(*([by] if by else []), F.col(value).cast("double").alias("_qv"))
    sizes, found = _values_at(data, "_qv", by, ranks)
    out: dict[Hashable, dict[float, float | None]] = {g: dict.fromkeys(probs) for g in sizes}
    for g, n in sizes.items():
        for p in probs if n else ():
            lo, hi, w = interpolation_ranks(n, p)
            a, b = found[g, lo], found[g, hi]
            out[g][p] = a + w * (b - a) if w else a
    return out


def quantile(df: DataFrame, value: str, p: float) -> float | None:
    """One exact interpolated quantile of a column over the whole frame."""
    return quantiles(df, value, [p]).get(0, {}).get(p)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles for several numeric columns in shared passes (columns become groups)."""
    if not columns:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_s")).select("_s.column", "_s.value")
    found = quantiles(stacked, "value", probs, by="column")
    return {c: found.get(c, {p: None for p in probs}) for c in columns}
