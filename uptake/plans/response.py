"""Campaign response by customer segment, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.operators.distance import group_distances
from uptake.plans.prepare import prepare_features, prepare_remainder
from uptake.sources.rules import load_feature_spec

#: Stands for every value of a column that a segment ignores.
EVERY = "all"


def segment_report(rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Rows, positives, their rate and its lift for every combination of used and ignored columns.

    Rows are counted by full segment first, so the subtotals are made from
    counts, however many rows there are. An empty table has no segments.
    """
    full = rows.groupBy(*columns).agg(F.count("*").alias("n"), F.sum(label).alias("p"))
    total = full.agg(F.try_divide(F.sum("p"), F.sum("n")).alias("rate")).first()["rate"]
    segments = full.cube(*columns).agg(
        F.sum("n").alias("contacted"), F.sum("p").cast("long").alias("accounts"),
        *[F.grouping(c).alias(f"_ignored{i}") for i, c in enumerate(columns)])
    named = [F.when(F.col(f"_ignored{i}") == 1, EVERY).otherwise(F.col(c)).alias(c) for i, c in enumerate(columns)]
    rate = (F.col("accounts") / F.col("contacted")).cast("double")
    return segments.select(*named, "contacted", "accounts", rate.alias("rate"),
                           F.try_divide(rate, F.lit(total).cast("double")).alias("lift"))


def response_report(spark: SparkSession, root: str) -> DataFrame:
    """Who was contacted and who opened an account, by every combination of the categorical features."""
    return segment_report(prepare_features(spark, root), load_feature_spec(spark, root).categorical, P.LABEL)


def compare_contacted(spark: SparkSession, root: str) -> DataFrame:
    """Whether the contacted customers are a fair sample: each feature's distribution among them and among the rest."""
    spec = load_feature_spec(spark, root)
    everyone = prepare_features(spark, root).unionByName(prepare_remainder(spark, root))
    found = group_distances(everyone, F.col(P.LABEL).isNotNull(), spec.numeric, spec.categorical)
    return found.select("feature", "kind", F.col("first_values").alias("contacted_values"), "rest_values",
                        F.col("first_missing").alias("contacted_missing"), "rest_missing", "distance")
