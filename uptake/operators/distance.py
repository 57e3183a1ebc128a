"""How far apart two groups of rows are in each of their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators.aggregates import stack_columns
from uptake.operators.quantiles import range_totals


def group_distances(df: DataFrame, in_first: Column, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """For each column the values and missing share of both groups, and the distance of their distributions.

    ``in_first`` tells the two groups apart. Numeric columns: the largest gap between
    the cumulative distributions. Others: half the summed gaps between the shares of their
    levels. Equal values are counted first. Cumulative counts are summed within ranges of
    values, and the ranges' totals, few enough for the driver, are added as offsets.
    Columns: ``feature, kind, first_values, rest_values, first_missing, rest_missing, distance``.
    """
    spark = df.sparkSession
    flagged = df.withColumn("_first", in_first)
    counts = []
    for kind, columns, cast in (("numeric", numeric, "double"), ("categorical", categorical, "string")):
        for first in (True, False):
            rows = stack_columns(flagged.where(F.col("_first") == first), columns, cast) if columns else None
            if rows is not None:
                number = F.col("value") if kind == "numeric" else F.lit(None)
                text = F.lit(None) if kind == "numeric" else F.col("value")
                counts.append(rows.select("column", number.cast("double").alias("number"), text.cast("string").alias("text"),
                                          F.lit(int(first)).alias("a"), F.lit(int(not first)).alias("b")))
    stacked = counts[0]
    for part in counts[1:]:
        stacked = stacked.unionByName(part)
    cells = stacked.groupBy("column", "number", "text").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ranged, totals = range_totals(cells, "column", "number", ["a", "b"])

    missing = F.col("number").isNull() & F.col("text").isNull()
    sizes = ranged.groupBy("column").agg(
        *(F.sum(F.when(~missing, F.col(c)).otherwise(0)).alias(f"{c}_values") for c in "ab"), *(F.sum(c).alias(f"{c}_rows") for c in "ab"))
    offsets, before = [], {}
    for row in totals:
        a, b = before.get(row["column"], (0, 0))
        offsets.append((row["_range"], row["column"], a, b))
        before[row["column"]] = (a + row["a"], b + row["b"])
    table = spark.createDataFrame(offsets, "_range int, column string, a0 long, b0 long")
    upto = Window.partitionBy("_range", "column").orderBy("number")
    steps = ranged.select("*", F.sum("a").over(upto).alias("a_upto"), F.sum("b").over(upto).alias("b_upto"))
    placed = steps.join(F.broadcast(table), ["_range", "column"]).join(F.broadcast(sizes), "column")

    def share(c: str, count: Column) -> Column:
        return F.try_divide(count, F.col(f"{c}_values"))

    # Nulls sort first, so they are part of every cumulative count of a numeric column.
    nulls = {c: F.col(f"{c}_rows") - F.col(f"{c}_values") for c in "ab"}
    height = F.abs(share("a", F.col("a_upto") + F.col("a0") - nulls["a"]) - share("b", F.col("b_upto") + F.col("b0") - nulls["b"]))
    gap = F.abs(share("a", F.col("a")) - share("b", F.col("b")))
    found = placed.groupBy("column").agg(
        F.max(F.when(F.col("number").isNotNull(), height)).alias("numeric"), (F.sum(F.when(F.col("text").isNotNull(), gap)) / 2).alias("categorical"))
    names = spark.createDataFrame([(c, k) for k, cs in (("numeric", numeric), ("categorical", categorical)) for c in cs], "feature string, kind string")
    every = names.join(F.broadcast(sizes.join(found, "column", "left")), F.col("feature") == F.col("column"), "left")
    distance = F.when(F.col("kind") == "numeric", F.col("numeric")).otherwise(F.col("categorical"))
    return every.select(
        "feature", "kind", *(F.coalesce(f"{c}_values", F.lit(0)).cast("long").alias(f"{n}_values") for c, n in (("a", "first"), ("b", "rest"))),
        *(F.try_divide(nulls[c], F.col(f"{c}_rows")).alias(f"{n}_missing") for c, n in (("a", "first"), ("b", "rest"))),
        F.when((F.col("a_values") > 0) & (F.col("b_values") > 0), F.least(distance, F.lit(1.0))).alias("distance"))
