"""Exact rank correlations (Spearman, Kendall tau-b) without funnelling a column into one task.

Both statistics are computed from *cells*: the distinct ``(x, y)`` value
pairs of a column pair with their row counts, so repeated values cost
nothing extra. Everything rests on one distributed primitive,
:func:`prefix_before`: for each distinct key of a group, the weighted count
of keys before it in the group's order. It range-partitions the keys,
sums inside each partition (a window bounded by the partition, never by the
group), and adds per-partition offsets from a table with one row per
(partition, group).

Spearman is the Pearson correlation of mid-ranks, and a mid-rank is a prefix
count plus half the ties. Kendall's tau-b needs, for every cell, the number
of rows strictly below-left of it (a 2-D dominance count). That is
accumulated over the levels of a binary split of the x ranks: at level k,
rows in the left half of each block of 2^(k+1) x-ranks are counted below
each row of the right half, by a prefix count over y within the block. All
levels are stacked into one prefix pass, so the work is
O(cells * log(distinct x)) spread over the cluster, with no pairwise
comparison within a group. Both statistics are the same with x and y exchanged, so
x is the column of a pair that has fewer distinct values, and each pair has
only as many levels as its own x ranks need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import checkpoint_root


def prefix_before(df: DataFrame, group: Sequence[str], order: str, weight: Column | str,
                  partitions: int | None = None) -> DataFrame:
    """Per distinct ``(group, order)``: its total weight ``w`` and ``before``, the weight of smaller ``order``.

    Rows with equal ``(group, order)`` are summed first. The result is
    checkpointed after range partitioning, so partition membership stays the
    same if a task is re-run elsewhere.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group = list(group)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if isinstance(weight, str) else weight
    keys = df.groupBy(*group, order).agg(F.sum(w).alias("w"))
    ranged = (keys.repartitionByRange(n_parts, *group, order)
              .select("*", F.spark_partition_id().alias("_pid"))
              .checkpoint(eager=True))
    inside = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("w").over(inside), F.lit(0)))
    totals = ranged.groupBy("_pid", *group).agg(F.sum("w").alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *group])
            .select(*group, order, "w", (F.col("_off") + F.col("_local")).alias("before")))


def pair_cells(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Distinct ``(pair, x, y)`` with row count ``c`` for every unordered column pair, in column order.

    ``x`` is the column with fewer distinct values, by an estimate.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "pair int, x double, y double, c long"), pairs
    distinct = df.agg(*(F.approx_count_distinct(c).alias(c) for c in cols)).first().asDict()
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for k, (x, y) in enumerate(sorted(pair, key=distinct.get) for pair in pairs)
    ])).alias("_p")).select("_p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    cells = stacked.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("c"))
    return cells, pairs


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman and Kendall tau-b for each unordered pair over rows where both columns are set.

    Rows: ``col_a, col_b, rows, spearman, kendall``; both null when there are
    fewer than two rows or a column is constant over them.
    """
    spark = df.sparkSession
    cells, pairs = pair_cells(df, columns)
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, rows bigint, spearman double, kendall double")
    cells = cells.checkpoint(eager=True)

    along_x = prefix_before(cells, ["pair"], "x", "c").select(
        "pair", "x", F.col("w").alias("cx"), F.col("before").alias("bx"))
    along_y = prefix_before(cells, ["pair"], "y", "c").select(
        "pair", "y", F.col("w").alias("cy"), F.col("before").alias("by"))
    same_y = prefix_before(cells, ["pair", "y"], "x", "c").select(
        "pair", "y", "x", F.col("before").alias("left_same_y"))
    same_x = prefix_before(cells, ["pair", "x"], "y", "c").select(
        "pair", "x", "y", F.col("before").alias("below_same_x"))
    below_left = dominance_counts(cells)

    totals = cells.groupBy("pair").agg(F.sum("c").alias("n"))
    full = (cells.join(along_x, ["pair", "x"]).join(along_y, ["pair", "y"])
            .join(same_y, ["pair", "y", "x"]).join(same_x, ["pair", "x", "y"])
            .join(below_left, ["pair", "x", "y"], "left")
            .join(F.broadcast(totals), "pair")
            .withColumn("ll", F.coalesce("ll", F.lit(0))))

    n, c = F.col("n").cast("double"), F.col("c").cast("double")
    # Spearman: centred mid-ranks (the mean mid-rank is exactly (n + 1) / 2).
    rx = F.col("bx") + (F.col("cx") + 1) / 2.0 - (n + 1) / 2.0
    ry = F.col("by") + (F.col("cy") + 1) / 2.0 - (n + 1) / 2.0
    # Kendall: per cell, concordant minus discordant partners of one of its rows.
    ll = F.col("ll")
    ul = F.col("bx") - ll - F.col("left_same_y")
    lr = F.col("by") - ll - F.col("below_same_x")
    ur = (F.col("n") - F.col("bx") - F.col("cx") - F.col("by") - F.col("cy")
          + ll + F.col("left_same_y") + F.col("below_same_x") + F.col("c"))
    stats = full.groupBy("pair").agg(
        F.first("n").alias("n"),
        F.sum(c * rx * ry).alias("sxy"), F.sum(c * rx * rx).alias("sxx"), F.sum(c * ry * ry).alias("syy"),
        F.sum(c * (ll + ur - ul - lr).cast("double")).alias("s2"),
    )
    ties_x = along_x.groupBy("pair").agg(F.sum(F.col("cx") * (F.col("cx") - 1) / 2).alias("n1"))
    ties_y = along_y.groupBy("pair").agg(F.sum(F.col("cy") * (F.col("cy") - 1) / 2).alias("n2"))
    stats = stats.join(ties_x, "pair").join(ties_y, "pair")

    n = F.col("n").cast("double")
    n0 = n * (n - 1) / 2
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    spearman = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
                      F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    kendall = F.when(defined & (n0 - F.col("n1") > 0) & (n0 - F.col("n2") > 0), F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), (F.col("s2") / 2) / F.sqrt((n0 - F.col("n1")) * (n0 - F.col("n2"))))))
    names = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    return (F.broadcast(names).join(stats, "pair", "left").orderBy("pair")
            .select("col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"),
                    spearman.cast("double").alias("spearman"), kendall.cast("double").alias("kendall")))


def dominance_counts(cells: DataFrame) -> DataFrame:
    """Per cell ``(pair, x, y)``: ``ll``, the rows of its pair with smaller x and smaller y."""
    dense = prefix_before(cells.select("pair", "x").distinct(), ["pair"], "x", F.lit(1)).select(
        "pair", "x", F.col("before").alias("xr"))
    # As many levels as the pair's largest rank has binary digits.
    levels = dense.groupBy("pair").agg(F.length(F.bin(F.max("xr"))).alias("levels"))
    ranked = cells.join(dense.join(F.broadcast(levels), "pair"), ["pair", "x"])
    stacked = ranked.select("pair", "x", "y", "c", F.explode(F.sequence(F.lit(0), F.col("levels") - 1)).alias("k"),
                            "xr")
    stacked = stacked.select(
        "pair", "x", "y", "c", "k",
        F.expr("shiftright(xr, k + 1)").alias("block"),
        F.expr("shiftright(xr, k) & 1").alias("side"),
    )
    counted = prefix_before(stacked, ["pair", "k", "block"], "y",
                            F.when(F.col("side") == 0, F.col("c")).otherwise(F.lit(0)))
    right = stacked.where(F.col("side") == 1).select("pair", "x", "y", "k", "block")
    return (right.join(counted.select("pair", "k", "block", "y", "before"), ["pair", "k", "block", "y"])
            .groupBy("pair", "x", "y").agg(F.sum("before").alias("ll")))
