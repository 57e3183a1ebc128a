"""Table and column profiles: shape, missing cells, moments, bins, lengths, characters.

Every profile is a handful of whole-table aggregates. Per-column work is
stacked into ``(column, value)`` rows so one scan and one shuffle serve all
columns, and grouping keys are always bounded sets (columns, bins, characters,
distinct values) with map-side partial aggregation, so a hot value costs no
more shuffle than a rare one. The only values brought to the driver are a
fixed number of statistics per column (extremes, medians), never rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators.aggregates import integer_columns, stack_columns, string_columns
from uptake.operators.quantiles import column_quantiles
from uptake.session import write_table

TOP_K_BUCKETS = 64


def overview(df: DataFrame, table: str) -> DataFrame:
    """Rows, columns, null cells and duplicate rows of a table in one shuffle.

    Rows are grouped by all their columns (nulls group together), so the
    distinct-row count and the null cells (counted once per distinct row and
    weighted by its copies) come from the same grouped table.
    """
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).select("_copies", nulls.alias("_nulls"))
    return grouped.agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_copies") * F.col("_nulls")).alias("missing_cells"),
    ).select(
        F.lit(table).alias("table"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(cols)).cast("int").alias("columns"),
        F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
        (F.col("missing_cells") / (F.col("rows") * F.lit(len(cols)))).cast("double").alias("missing_share"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicate_rows"),
    )


def _sample_skewness(m: Column, g1: Column) -> Column:
    """Adjusted Fisher-Pearson skewness from the population skewness ``g1``."""
    return F.sqrt(m * (m - 1)) / (m - 2) * g1


def _sample_kurtosis(m: Column, g2: Column) -> Column:
    """Bias-corrected excess kurtosis from the population excess kurtosis ``g2``."""
    return ((m + 1) * g2 + 6) * (m - 1) / ((m - 2) * (m - 3))


def column_profile(df: DataFrame) -> DataFrame:
    """Missing, distinct and zero counts for every column; moments and spread for integer columns.

    Distinct values come from one stacked ``(column, value)`` aggregate.
    Moments are one wide aggregate. Quartiles and the median absolute
    deviation use the exact distributed quantile search, two passes of
    bounded brackets for all columns together.
    """
    spark = df.sparkSession
    cols = df.columns
    numeric = integer_columns(df)
    n_expr = F.count(F.lit(1)).alias("_n")

    distinct = (stack_columns(df, cols).where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
                .groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("distinct")))

    aggs = [n_expr]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"miss{i}"))
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"m{i}"), F.count_if(x == 0).alias(f"z{i}"), F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"), F.sum(x).alias(f"sum{i}"), F.avg(x).alias(f"mean{i}"),
            F.var_samp(x).alias(f"var{i}"), F.var_pop(x).alias(f"vp{i}"),
            F.skewness(x).alias(f"g1{i}"), F.kurtosis(x).alias(f"g2{i}"),
        ]
    wide = df.agg(*aggs)

    quart = column_quantiles(df, numeric, [0.25, 0.5, 0.75])
    medians = {c: quart[c][0.5] for c in numeric}
    deviations = df.select(*[
        F.abs(F.col(c).cast("double") - F.lit(medians[c])).alias(c) for c in numeric if medians[c] is not None
    ])
    mads = column_quantiles(deviations, deviations.columns, [0.5]) if deviations.columns else {}
    spread = spark.createDataFrame(
        [(c, _diff(quart[c][0.75], quart[c][0.25]), (mads.get(c) or {}).get(0.5)) for c in numeric] or [("", None, None)],
        "column string, iqr double, mad double",
    )

    entries = []
    for i, c in enumerate(cols):
        if c in numeric:
            j = numeric.index(c)
            m, vp = F.col(f"m{j}").cast("double"), F.col(f"vp{j}")
            positive = vp > 0
            entries.append(F.struct(
                F.lit(c).alias("column"), F.lit("numeric").alias("kind"), F.col(f"miss{i}").alias("missing"),
                F.col(f"z{j}").cast("long").alias("zeros"), F.col(f"min{j}").alias("min"),
                F.col(f"max{j}").alias("max"), F.col(f"sum{j}").alias("sum"), F.col(f"mean{j}").alias("mean"),
                F.when(m >= 2, F.col(f"var{j}")).alias("variance"),
                F.when(m >= 2, F.sqrt(F.col(f"var{j}"))).alias("std"),
                F.when((m >= 3) & positive, _sample_skewness(m, F.col(f"g1{j}"))).alias("skewness"),
                F.when((m >= 4) & positive, _sample_kurtosis(m, F.col(f"g2{j}"))).alias("kurtosis"),
            ))
        else:
            none = F.lit(None).cast("double")
            entries.append(F.struct(
                F.lit(c).alias("column"), F.lit("text").alias("kind"), F.col(f"miss{i}").alias("missing"),
                F.lit(None).cast("long").alias("zeros"), none.alias("min"), none.alias("max"), none.alias("sum"),
                none.alias("mean"), none.alias("variance"), none.alias("std"), none.alias("skewness"),
                none.alias("kurtosis"),
            ))
    per_column = wide.select("_n", F.explode(F.array(*entries)).alias("_e")).select("_n", "_e.*")
    return (per_column.join(distinct, "column", "left").join(F.broadcast(spread), "column", "left")
            .select(
                "column", "kind", F.col("missing").cast("long").alias("missing"), share("missing").alias("missing_share"),
                F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                F.try_divide(F.coalesce("distinct", F.lit(0)), F.col("_n")).cast("double").alias("distinct_share"),
                "zeros", share("zeros").alias("zeros_share"),
                "min", "max", "sum", "mean", "variance", "std",
                F.when(F.col("kind") == "numeric", F.col("iqr")).alias("iqr"),
                F.when(F.col("kind") == "numeric", F.col("mad")).alias("mad"),
                "skewness", "kurtosis",
            ))


def share(c: str) -> Column:
    return F.try_divide(F.col(c), F.col("_n")).cast("double")


def _diff(a, b):
    return None if a is None or b is None else a - b


def co_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sums over the rows where both columns of a pair are set: ``(i, j, n, a, b, aa, bb, ab)``, ``i <= j``.

    Each task multiplies matrices of its rows and sends one small matrix. Values are
    taken relative to one value of their column, so that the sums don't lose digits
    to a large mean.
    """
    cols, k = list(columns), len(columns)
    data = df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)))
    some = data.limit(1000).agg(*(F.avg(c).alias(c) for c in data.columns)).first()
    shift = np.array([some[c] or 0.0 for c in data.columns])
    i, j = np.triu_indices(k)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, k, k))
        for batch in batches:
            x = batch.to_numpy(float) - shift
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(float)
            total += [there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x]
        yield pd.DataFrame({"i": i, "j": j, **{name: t[i, j] for name, t in zip(("n", "a", "b", "aa", "bb", "ab"), total)}})

    found = data.mapInPandas(sums, "i int, j int, n double, a double, b double, aa double, bb double, ab double")
    return found.groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in ("n", "a", "b", "aa", "bb", "ab")))


def pairwise_pearson(df: DataFrame, columns: Sequence[str], unordered: bool = False) -> DataFrame:
    """Sample Pearson correlation of each column pair over rows where both are non-null.

    The correlations follow from one pass that sums products (see ``co_moments``). A pair whose
    side is constant over its rows gets null. Rows:
    ``col_a, col_b, rows, pearson``; both orders of a pair unless ``unordered``.
    """
    spark = df.sparkSession
    cols = list(columns)
    rows = [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j]
    if not unordered:
        rows += [(i, j, b, a) for i, j, a, b in rows if i < j]
    names = spark.createDataFrame(rows, "i int, j int, col_a string, col_b string")
    n = F.col("n")
    va, vb = F.col("aa") - F.col("a") * F.col("a") / n, F.col("bb") - F.col("b") * F.col("b") / n
    # What rounding leaves of a constant column's spread is far below this share of its squares.
    defined = (n >= 2) & (va > F.col("aa") * 1e-13) & (vb > F.col("bb") * 1e-13)
    ratio = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("ab") - F.col("a") * F.col("b") / n) / F.sqrt(va * vb)))
    r = F.when(defined, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(ratio))
    return (F.broadcast(names).join(co_moments(df, cols), ["i", "j"], "left")
            .select("col_a", "col_b", F.coalesce(n, F.lit(0)).cast("long").alias("rows"), r.cast("double").alias("pearson")))


def top_k_per_group(counts: DataFrame, group: str, order: Sequence[Column], k: int, rank: str = "rank",
                    buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based ``rank``.

    A group may hold very many rows (every distinct value of a column), so
    the ranking runs in two rounds: first within (group, hash bucket) windows,
    each a 1/``buckets`` slice of the group, keeping ``k`` rows per slice;
    then within the group over at most ``k * buckets`` survivors.
    """
    from pyspark.sql import Window

    bucket = F.abs(F.xxhash64(*[c for c in counts.columns if c != group])) % F.lit(buckets)
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    second = Window.partitionBy(group).orderBy(*order)
    return (counts.withColumn("_bucket", bucket)
            .withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
            .withColumn(rank, F.row_number().over(second).cast("int")).where(F.col(rank) <= k)
            .drop("_bucket", "_r"))


def value_profile(df: DataFrame, common: int = 10, extremes: int = 5) -> DataFrame:
    """Commonest values of every column and the smallest and largest integer values, with shares.

    The table is read once: its value counts are written, and all else comes from them.
    """
    spark = df.sparkSession
    cols = df.columns
    numeric = set(integer_columns(df))
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                 (F.col(c).cast("long") if c in numeric else F.lit(None).cast("long")).alias("number"))
        for c in cols
    ])).alias("_s")).select("_s.*")
    every = spark.read.parquet(write_table(
        stacked.groupBy("column", "value", "number").agg(F.count(F.lit(1)).alias("lines")), "value_counts"))
    total = every.where(F.col("column") == cols[0]).agg(F.sum("lines")).first()[0]
    counts = every.where(F.col("value").isNotNull())
    by_value = F.coalesce(F.col("number"), F.lit(0))
    commonest = top_k_per_group(counts, "column", [F.desc("lines"), by_value.asc(), F.col("value").asc()], common)
    integers = counts.where(F.col("number").isNotNull())
    smallest = top_k_per_group(integers, "column", [F.col("number").asc()], extremes)
    largest = top_k_per_group(integers, "column", [F.col("number").desc()], extremes)
    parts = [
        commonest.select("column", F.lit("common").alias("kind"), "rank", "value", "lines"),
        smallest.select("column", F.lit("smallest").alias("kind"), "rank", "value", "lines"),
        largest.select("column", F.lit("largest").alias("kind"), "rank", "value", "lines"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "column", "kind", "rank", "value", F.col("lines").cast("long").alias("lines"),
        (F.col("lines") / F.lit(total)).cast("double").alias("share"))


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin index of ``x`` for ``bins`` equal-width bins over [lo, hi]; lower edges included, hi in the last.

    The first guess ``floor((x - lo) / w)`` is corrected against the edges
    ``lo + i * w`` so that a value lying exactly on an edge lands in the bin
    whose lower edge it is, whatever the rounding of the division.
    """
    if hi == lo:
        return F.lit(0)
    w = (hi - lo) / bins
    xd = x.cast("double")
    guess = F.least(F.greatest(F.floor((xd - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1))
    down = F.when((guess > 0) & (xd < F.lit(lo) + guess * F.lit(w)), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (xd >= F.lit(lo) + (down + 1) * F.lit(w)), down + 1).otherwise(down)
    return up.cast("int")


def _extremes(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def histograms(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width histograms of numeric columns, empty bins included.

    Extremes are one aggregate; the bin counts are one stacked
    ``(column, bin)`` aggregate, joined to the bounded grid of all bins.
    """
    spark = df.sparkSession
    cols = list(columns or integer_columns(df))
    if not cols:
        return spark.createDataFrame([], "column string, bin int, lower double, upper double, rows bigint")
    ext = _extremes(df, cols)
    used = [c for c in cols if ext[c][0] is not None]
    grid = []
    for c in used:
        lo, hi = ext[c]
        if lo == hi:
            grid.append((c, 0, lo, hi))
        else:
            w = (hi - lo) / bins
            grid += [(c, i, lo + i * w, lo + (i + 1) * w) for i in range(bins)]
    schema = "column string, bin int, lower double, upper double"
    if not used:
        return spark.createDataFrame([], schema + ", rows bigint")
    binned = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.when(F.col(c).isNotNull(), equal_width_bin(F.col(c), *ext[c], bins)).alias("bin"))
        for c in used
    ])).alias("_b")).select("_b.*").where(F.col("bin").isNotNull())
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("rows"))
    return (spark.createDataFrame(grid, schema).join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def text_lengths(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Length statistics in code points of the string columns over their non-null values."""
    spark = df.sparkSession
    cols = list(columns or string_columns(df))
    lengths = df.select(*[F.char_length(F.col(c)).cast("long").alias(c) for c in cols])
    stats = stack_columns(lengths, cols, "long").groupBy("column").agg(
        F.count("value").cast("long").alias("values"),
        F.count_if(F.col("value") == 0).cast("long").alias("empty"),
        F.min("value").cast("long").alias("min_length"),
        F.avg("value").cast("double").alias("mean_length"),
        F.max("value").cast("long").alias("max_length"),
    )
    medians = column_quantiles(lengths, cols, [0.5])
    med = spark.createDataFrame([(c, medians[c][0.5]) for c in cols], "column string, median_length double")
    return (stats.join(F.broadcast(med), "column", "right")
            .select(F.lit(table).alias("table"), "column",
                    F.coalesce("values", F.lit(0)).cast("long").alias("values"),
                    F.coalesce("empty", F.lit(0)).cast("long").alias("empty"),
                    "min_length", "mean_length", "median_length", "max_length"))


def char_counts(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Occurrences of each code point per string column, and the values containing it.

    Equal values are counted once first, then each distinct value is split
    into code points; its characters add the value's copies to
    ``occurrences`` and its distinct characters add them to ``values``. The
    final grouping key (column, character) is bounded by the alphabet.
    """
    cols = list(columns or string_columns(df))
    distinct = (stack_columns(df, cols).where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.count(F.lit(1)).alias("_copies")))
    split = distinct.where(F.char_length("value") > 0).select("column", "_copies", F.split("value", "").alias("_chars"))
    # All characters of a value, then each different one once more.
    every = split.select("column", "_copies", F.size("_chars").alias("_size"), F.posexplode(F.concat("_chars", F.array_distinct("_chars"))).alias("_at", "character"))
    again = F.col("_at") >= F.col("_size")
    return (every.groupBy("column", "character")
            .agg(F.sum(F.when(again, 0).otherwise(F.col("_copies"))).cast("long").alias("occurrences"),
                 F.sum(F.when(again, F.col("_copies")).otherwise(0)).cast("long").alias("values"))
            .select(F.lit(table).alias("table"), "column", "character", "occurrences", "values"))


def missing_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per pattern of null columns (names in column order); the complete row has the empty list."""
    cols = list(columns or df.columns)
    pattern = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return (df.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("lines"))
            .select(F.col("pattern").cast(T.ArrayType(T.StringType())), F.size("pattern").cast("int").alias("nulls"),
                    F.col("lines").cast("long")))


def missing_correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of the null flags of each column pair, from the counted patterns alone.

    Columns without nulls and columns of nulls only are left out. Rows: ``col_a, col_b,
    both_missing, correlation``, in column order.
    """
    cols = list(columns or df.columns)
    patterns = missing_patterns(df, cols).persist()
    every = patterns.agg(F.sum("lines")).first()[0] or 0
    nulls = {r["c"]: r["n"] for r in patterns.select(F.explode("pattern").alias("c"), "lines").groupBy("c").agg(F.sum("lines").alias("n")).collect()}
    pairs = patterns.select(F.explode("pattern").alias("col_a"), "pattern", "lines").select("col_a", F.explode("pattern").alias("col_b"), "lines")
    both = {(r["col_a"], r["col_b"]): r["n"] for r in pairs.groupBy("col_a", "col_b").agg(F.sum("lines").alias("n")).collect()}
    patterns.unpersist()
    some = [c for c in cols if 0 < nulls.get(c, 0) < every]
    rows = []
    for k, a in enumerate(some):
        for b in some[k + 1:]:
            n, m, shared = nulls[a], nulls[b], both.get((a, b), 0)
            # Whole numbers up to the last step, so that equal and opposite flags give exactly 1 and -1.
            top, square = every * shared - n * m, n * (every - n) * m * (every - m)
            rows.append((a, b, shared, float(np.sign(top)) if top * top == square else top / math.sqrt(square)))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, both_missing bigint, correlation double")


def binned_pairs(df: DataFrame, x: str, y: str, bins: int = 10, names: tuple[str, str] | None = None) -> DataFrame:
    """Counts of occupied cells of a two-way equal-width grid over rows where both columns are set."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    ext = _extremes(both, [x, y])
    xn, yn = names or (f"{x}_bin", f"{y}_bin")
    if ext[x][0] is None:
        return df.sparkSession.createDataFrame([], f"{xn} int, {yn} int, lines bigint")
    return (both.select(equal_width_bin(F.col(x), *ext[x], bins).alias(xn),
                        equal_width_bin(F.col(y), *ext[y], bins).alias(yn))
            .groupBy(xn, yn).agg(F.count(F.lit(1)).cast("long").alias("lines")))


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected Cramer's V for each unordered column pair, in the given order.

    All pairs are stacked into ``(pair, a, b)`` cells and counted in one
    aggregate; the contingency tables are as small as the product of the
    level counts. Rows where either value is null are left out of that pair.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, v double")
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b"))
        for k, (a, b) in enumerate(pairs)
    ])).alias("_c")).select("_c.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    table = df.sparkSession.read.parquet(write_table(
        cells.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).cast("double").alias("o")), "level_counts"))
    rows_a = table.groupBy("pair", "a").agg(F.sum("o").alias("ra"))
    rows_b = table.groupBy("pair", "b").agg(F.sum("o").alias("cb"))
    totals = table.groupBy("pair").agg(F.sum("o").alias("n"))
    levels = rows_a.groupBy("pair").agg(F.count(F.lit(1)).cast("double").alias("r")).join(
        rows_b.groupBy("pair").agg(F.count(F.lit(1)).cast("double").alias("k")), "pair")
    ratio = (table.join(rows_a, ["pair", "a"]).join(rows_b, ["pair", "b"])
             .groupBy("pair").agg(F.sum(F.col("o") * F.col("o") / (F.col("ra") * F.col("cb"))).alias("s")))
    stats = ratio.join(totals, "pair").join(levels, "pair")
    n, r, k = F.col("n"), F.col("r"), F.col("k")
    chi2 = n * (F.col("s") - 1)
    phi2 = F.greatest(F.lit(0.0), chi2 / n - (k - 1) * (r - 1) / (n - 1))
    rc, kc = r - (r - 1) * (r - 1) / (n - 1), k - (k - 1) * (k - 1) / (n - 1)
    denom = F.least(rc - 1, kc - 1)
    v = F.when((n > 1) & (denom > 0), F.least(F.lit(1.0), F.sqrt(phi2 / denom)))
    names = df.sparkSession.createDataFrame([(k_, a, b) for k_, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    return (F.broadcast(names).join(stats.select("pair", v.alias("v")), "pair", "left")
            .orderBy("pair").select("col_a", "col_b", F.col("v").cast("double")))
