"""Frequency, distinct-count and summary aggregates over whole tables.

Every operator is one or two hash aggregates with map-side partial
aggregation, so the shuffle carries one row per (partition, group) rather
than one per input row. Multi-column summaries stack the columns into
``(column, value)`` pairs first so that one scan and one shuffle serve every
column, whatever their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def columns_of_type(df: DataFrame, *types) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, T.StringType)


def integer_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, *INTEGER_TYPES)


def dedupe_on(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key``; for tables whose rows with equal key are whole copies."""
    return df.dropDuplicates([key])


def value_counts(df: DataFrame, column: str, name: str = "lines", keep_null: bool = False) -> DataFrame:
    """Rows per distinct value of ``column``; nulls dropped unless ``keep_null``."""
    data = df if keep_null else df.where(F.col(column).isNotNull())
    return data.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def combination_counts(df: DataFrame, columns: Sequence[str], name: str = "lines") -> DataFrame:
    """Rows per distinct tuple of ``columns``; rows with a null in any of them dropped."""
    return df.dropna(subset=list(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int, name: str = "lines", rank: str = "rank") -> DataFrame:
    """The ``k`` commonest non-null values, ties to the smaller value, with a 1-based rank.

    The ``limit`` after the ordering plans as a distributed top-k
    (``TakeOrderedAndProject``); the rank window then runs over at most ``k`` rows.
    """
    counts = value_counts(df, column, name)
    top = counts.orderBy(F.desc(name), F.asc(column)).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(name), F.asc(column))).cast("int").alias(rank),
        column, name,
    )


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """How many keys occur once, twice and so on: (occurrences, participants)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return per_key.groupBy("occurrences").agg(F.count(F.lit(1)).alias("participants"))


def duplicate_keys(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` keys on the most rows, among keys on more than one row; ties to the smaller key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)
    return per_key.orderBy(F.desc("lines"), F.asc(key)).limit(k)


def stack_columns(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """Long form ``(column, value)`` of the given columns, values cast to ``value_type``."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.value")


def for_every_column(found: DataFrame, columns: Sequence[str], *counts: str) -> DataFrame:
    """One row per column, also for those that ``found`` lacks because the table is empty; their ``counts`` are 0."""
    names = found.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(found, "column", "left").fillna(0, subset=list(counts))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column, a missing value counting as one value of its own.

    Values are compared as their text form, which is exact for strings and
    integers. One scan: the stacked pairs are grouped by (column, value), where
    null forms its own group, then the groups are counted per column.
    """
    cols = list(columns or df.columns)
    pairs = stack_columns(df, cols)
    distinct = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    return for_every_column(distinct.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values")), cols, "distinct_values")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values, plus 1 when the column has a null.

    The columns are stacked into ``(column, value)`` pairs and grouped by
    column, so each task keeps one fixed-size sketch per column and the
    shuffle carries one partial sketch per (task, column) - never the values.
    Stacking keeps the aggregation buffer to one sketch per row, where one
    wide aggregate with a sketch per column would grow the generated code
    with the column count. ``rsd`` is the target relative standard deviation.
    """
    cols = list(columns or df.columns)
    pairs = stack_columns(df, cols)
    found = pairs.groupBy("column").agg(
        (F.approx_count_distinct("value", rsd) + F.max(F.col("value").isNull().cast("int")))
        .cast("double").alias("distinct_values"))
    return for_every_column(found, cols, "distinct_values")


def table_info(df: DataFrame, table: str) -> DataFrame:
    """Row count and, per column, position, SQL type name and non-null count, in one aggregate."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column"), F.lit(i).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("type"), F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return row.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table).alias("table"), "_e.column", "_e.position", "_e.type", "rows", "_e.non_null")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column, in one aggregate; empty text is not null."""
    cols = list(columns or df.columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.column", "_e.nulls")


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: rows, distinct values (missing as one), the commonest value and its count.

    Ties for the commonest value go to missing first, then to the smaller text.
    One scan and two aggregates for all columns together.
    """
    cols = list(columns or string_columns(df))
    freq = stack_columns(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("a"), F.col("value").isNotNull().alias("b"), F.col("value").alias("c"))
    found = freq.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col("value"), order).alias("top"),
        F.max("n").alias("freq"),
    )
    return for_every_column(found, cols, "count", "unique", "freq")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value, null included, and each value's share of the labelled rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("lines"))
    labelled = F.sum(F.when(F.col(label).isNotNull(), F.col("lines"))).over(Window.partitionBy(F.lit(1)))
    return counts.select(
        label, "lines",
        F.when(F.col(label).isNotNull(), F.try_divide(F.col("lines"), labelled)).cast("double").alias("share"),
    )


def difference_counts(df: DataFrame, a: Column, b: Column, name: str = "difference") -> DataFrame:
    """Rows per value of ``a - b``, rows where either is null left out."""
    return (df.select((a - b).alias(name)).where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias("lines")))


def agreement_counts(df: DataFrame, pairs: dict[str, tuple[Column, Column]]) -> DataFrame:
    """For each named pair of columns: rows where they are equal, and all other rows (null counts as unequal)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (a, b) in enumerate(pairs.values()):
        aggs.append(F.count_if(F.coalesce(a == b, F.lit(False))).alias(f"m{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("pair"), F.col(f"m{i}").alias("matches"),
                 (F.col("_n") - F.col(f"m{i}")).alias("mismatches"))
        for i, name in enumerate(pairs)
    ]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.pair", "_e.matches", "_e.mismatches")
