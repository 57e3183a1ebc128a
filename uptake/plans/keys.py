"""What identifies a row when no id does: how unique each combination of columns is."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.plans.prepare import positional_join
from uptake.saved import write_table

IDENTIFYING = ("participant_id", "first_name", "last_name", "age", "dob", "town", "postcode")


#: Rows that a task gets, each counted once for every combination, and the share of rows with one value up to which a column can deal them out.
DEALT_ROWS, EVEN_SHARE = 1_000_000, 0.02


def grouped_by_sets(cells: DataFrame, names: Sequence[str], sets: Sequence[tuple[str, ...]], dealt_by: str | None = None) -> DataFrame:
    """Rows ``_n`` of each combination of values in each set of columns, ``_k`` being the set's number.

    When all sets have the column ``dealt_by`` and the rows are dealt out by it, every group lies within one task.
    """
    fixed = [dealt_by] if dealt_by else []
    others = [c for c in names if c != dealt_by]
    views = F.explode(F.array(*(F.struct(F.lit(k).alias("_k"), *((F.col(c) if c in chosen else F.lit(None)).cast("string").alias(c) for c in others))
                                for k, chosen in enumerate(sets))))
    return cells.select("_n", *fixed, views.alias("_v")).select("_n", *fixed, "_v.*").groupBy(*fixed, "_k", *others).agg(F.sum("_n").alias("_n"))


def _group_sizes(cells: DataFrame, names: Sequence[str], sets: Sequence[tuple[str, ...]], dealt_by: str | None = None) -> dict[tuple[str, ...], tuple[int, int, int]]:
    """Distinct values, unique rows and largest group of each set of columns."""
    groups = grouped_by_sets(cells, names, sets, dealt_by)
    found = groups.groupBy("_k").agg(F.count("*").alias("distinct"), F.count_if(F.col("_n") == 1).alias("unique"), F.max("_n").alias("largest"))
    counts = {r["_k"]: (r["distinct"], r["unique"], r["largest"]) for r in found.collect()}
    return {chosen: counts.get(k, (0, 0, 0)) for k, chosen in enumerate(sets)}


def key_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values, unique rows and largest group of every combination of columns, and the minimal keys.

    Equal rows are counted first, then single columns. Rows are dealt out once by each column without very
    frequent values, the most even one first, and all combinations with it are counted where
    the rows lie. The few combinations of other columns only are grouped by their values. What holds a column that is a
    key is a key as well, so it isn't counted. Null is a value of its
    own. Columns: ``columns, distinct_keys, unique_rows, largest_group, minimal_key``.
    """
    spark, names = df.sparkSession, list(columns)
    cells = spark.read.parquet(write_table(df.groupBy(*names).agg(F.count("*").alias("_n")), "row-counts"))
    total, rows = cells.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count("*")).first()
    every = [c for size in range(1, len(names) + 1) for c in combinations(names, size)]
    counts = _group_sizes(cells, names, [(c,) for c in names])
    single_keys = {c for c in names if counts[c,][1] == total}
    counts |= {c: (total, total, min(1, total)) for c in every if single_keys & set(c)}
    for column in sorted(names, key=lambda c: counts[c,][2]):
        sets = [c for c in every if column in c and c not in counts]
        if sets and counts[column,][2] <= EVEN_SHARE * total:
            parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows * len(sets) // DEALT_ROWS))
            counts |= _group_sizes(cells.repartition(parts, column), names, sets, column)
    if rest := [c for c in every if c not in counts]:
        counts |= _group_sizes(cells, names, rest)
    keys: list[set[str]] = []
    found = []
    for chosen in every:
        minimal = counts[chosen][1] == total and not any(key <= set(chosen) for key in keys)
        keys += [set(chosen)] if minimal else []
        found.append((list(chosen), *counts[chosen], minimal))
    return spark.createDataFrame(found, "columns array<string>, distinct_keys bigint, unique_rows bigint, largest_group bigint, minimal_key boolean")


def find_keys(spark: SparkSession, root: str, columns: Sequence[str] = IDENTIFYING) -> DataFrame:
    """Which columns of the aligned exports identify a customer."""
    return key_report(positional_join(spark, root).select(*columns), columns)
