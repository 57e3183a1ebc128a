"""Dense zero-based row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-partitioned on the order column and sorted within
each partition; every row gets its position inside its partition, the
per-partition counts (one number per partition, so a bounded list) are
prefix-summed on the driver, and the offsets are added back with a broadcast
join. The positioned table is checkpointed first so that the counts and the
positions come from the same materialized partitioning, even if a task is
re-run on another executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import checkpoint_root


SLICE_CELLS, SLICE_ROWS = 1024, 100_000


def rows_between(df: DataFrame, key: str, start: int, stop: int) -> DataFrame:
    """The rows at positions ``start`` to ``stop`` (half-open, from 0) in ascending order of a whole-number key.

    Only keys are counted, in equal cells between the smallest and the largest; the cells that hold the
    positions are cut again until few rows are left besides the wanted ones. Those alone
    are read and sorted. Rows with a null key have no position.
    """
    ends = df.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(key).alias("n")).first()
    low, high, n, before = ends["low"], ends["high"], ends["n"], 0
    start, stop = max(0, start), min(stop, n)
    if start >= stop:
        return df.limit(0)
    while n > SLICE_ROWS + stop - start and high > low:
        width = (high - low) // SLICE_CELLS + 1
        cell = F.floor((F.col(key) - low) / width).cast("long")
        counts = dict(df.where(F.col(key).between(low, high)).groupBy(cell).count().collect())
        held, upto = [], before
        for k in sorted(counts):
            if upto < stop and upto + counts[k] > start:
                held.append((k, upto, counts[k]))
            upto += counts[k]
        inside = sum(c for _, _, c in held)
        low, high, before = low + held[0][0] * width, min(high, low + (held[-1][0] + 1) * width - 1), held[0][1]
        if inside == n:
            break
        n = inside
    return df.where(F.col(key).between(low, high)).orderBy(key).offset(start - before).limit(stop - start)


def row_ordinal(df: DataFrame, order_by: str, name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the number of rows whose ``order_by`` is smaller (ties broken arbitrarily but stably)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, F.col(order_by)).sortWithinPartitions(order_by)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["_m0"]))
        running += row["_c"]
    table = spark.createDataFrame(offsets, "_pid int, _off long, _m0 long")
    return (tagged.join(F.broadcast(table), "_pid")
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_m0"))
            .drop("_pid", "_mid", "_off", "_m0"))
