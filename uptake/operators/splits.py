"""Exact, seeded, stratified train/test splits without a single-task window.

A row's place in its stratum is fixed by a 64-bit hash of the seed and the
row's key, so membership depends only on the seed and the rows - never on
partitioning or input order - and repeats on every rerun.

Taking "the first t rows of each stratum by hash" exactly would normally
need ``row_number()`` over the whole stratum, which moves a stratum (possibly
most of the table) into one task. Instead the hash range is cut into 2^14
buckets in hash order. One aggregate counts rows per (stratum, bucket); a
running sum over those bounded counts finds, per stratum, the single bucket
where the cut falls and how many of its rows are still needed. Rows in
earlier buckets are in, rows in later buckets are out, and only the rows of
the one boundary bucket per stratum (about n / 2^14 of them) are ranked. One task
sums a stratum's counts, so there are few enough buckets for that to take no time.

Part sizes follow the largest-remainder rule: the train part gets
``n - ceil(test_size * n)`` rows, shared among strata by the floor of their
proportional share, leftover rows going to the largest remainders (ties to
the smaller stratum value); each stratum's test part is the rest of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SHIFT = 50  # 64-bit hash >> 50 leaves 2^14 ordered buckets
SMALL_TABLE_ROWS = 100_000  # strata tables at most this long are broadcast


def _bounded_broadcast(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` when its row count is proven to be at most ``limit``."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def hash_order(seed: int, keys: Sequence[str], salt: str = "") -> Column:
    """A 64-bit hash of the seed, a salt and the key columns: the row's random position."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) for k in keys])


def stratum_sizes(df: DataFrame, strata: Sequence[str], test_size: float) -> DataFrame:
    """Per stratum: rows ``n_s`` and the largest-remainder test count ``test_s``.

    The table has one row per stratum; the windows over it are bounded by the
    number of strata, not by the data.
    """
    whole = Window.partitionBy(F.lit(0))
    counts = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("n_s"))
    dec = "decimal(38,0)"
    n = F.sum("n_s").over(whole)
    train_total = n - F.ceil(F.lit(float(test_size)) * n.cast("double")).cast("bigint")
    share = train_total.cast(dec) * F.col("n_s").cast(dec)
    counts = counts.select(
        *strata, "n_s",
        F.floor(share / n.cast(dec)).cast("bigint").alias("_fl"),
        (share - F.floor(share / n.cast(dec)).cast(dec) * n.cast(dec)).alias("_rem"),
        train_total.alias("_train_total"),
    )
    leftover = F.col("_train_total") - F.sum("_fl").over(whole)
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("_rem"), *[F.asc_nulls_first(s) for s in strata])
    train_s = F.col("_fl") + F.when(F.row_number().over(order) <= leftover, 1).otherwise(0)
    return counts.select(*strata, "n_s", (F.col("n_s") - train_s).cast("bigint").alias("test_s"))


def first_by_hash(df: DataFrame, strata: Sequence[str], order: Column, targets: DataFrame,
                  target: str, keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the row is among the first ``target`` rows of its stratum by ``order``.

    ``targets`` holds one row per stratum with the wanted count. Ties of
    ``order`` are broken by ``keys``. Strata missing from ``targets`` take none.
    """
    strata = list(strata)
    data = df.select("*", order.alias("_h")).withColumn("_b", F.shiftright("_h", BUCKET_SHIFT))
    counts = data.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select(*strata, "_b", "_c",
                        F.coalesce(F.sum("_c").over(running), F.lit(0)).alias("_before"))
    wanted = targets.select(*[F.col(s).alias(f"_s{i}") for i, s in enumerate(strata)], F.col(target).alias("_t"))
    same = [F.col(s).eqNullSafe(F.col(f"_s{i}")) for i, s in enumerate(strata)]
    boundary = (cum.join(wanted, same, "inner")
                .where((F.col("_before") < F.col("_t")) & (F.col("_before") + F.col("_c") >= F.col("_t")))
                .select(*strata, F.col("_b").alias("_cut"), (F.col("_t") - F.col("_before")).alias("_need")))
    # One row per stratum at most; joined with null-safe keys so a null stratum value matches.
    cond = [data[s].eqNullSafe(boundary[s]) for s in strata]
    joined = data.join(_bounded_broadcast(boundary), cond, "left").drop(*[boundary[s] for s in strata])
    at_cut = F.col("_b") == F.col("_cut")
    away = joined.where(~F.coalesce(at_cut, F.lit(False))).select(
        *df.columns, F.coalesce(F.col("_b") < F.col("_cut"), F.lit(False)).alias(flag))
    rank = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    near = joined.where(at_cut).select(*df.columns, (F.row_number().over(rank) <= F.col("_need")).alias(flag))
    return away.unionByName(near)


def stratified_split(df: DataFrame, keys: Sequence[str], strata: Sequence[str], test_size: float, seed: int,
                     salt: str = "", name: str = "split", parts: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Add ``name`` = ``parts[0]`` or ``parts[1]`` with exact largest-remainder sizes per stratum.

    With no ``strata`` the whole table is one stratum: exactly
    ``ceil(test_size * n)`` rows go to the second part.
    """
    strata = list(strata)
    if not strata:
        data = df.withColumn("_all", F.lit(0))
        out = stratified_split(data, keys, ["_all"], test_size, seed, salt, name, parts)
        return out.drop("_all")
    sizes = stratum_sizes(df, strata, test_size)
    flagged = first_by_hash(df, strata, hash_order(seed, keys, salt), sizes, "test_s", keys, "_in_test")
    return flagged.select(*df.columns, F.when(F.col("_in_test"), parts[1]).otherwise(parts[0]).alias(name))
