"""Profiles of the raw exports, the aligned table and the prepared features.

These jobs answer "what is in the data and what is wrong with it" before
modelling: table shape and duplicates, per-column moments and spread,
problem-column alerts, commonest and extreme values, histograms, text
lengths and characters, missing-value patterns, binned interactions and the
associations between prepared features. Each is a function of
``(spark, root)`` where ``root`` holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.operators import profiling as R
from uptake.operators.aggregates import integer_columns, stack_columns, string_columns
from uptake.operators.ranks import rank_correlations
from uptake.plans.model import feature_roles
from uptake.plans.prepare import positional_join, prepare_features
from uptake.session import write_table
from uptake.sources.tables import SCHEMAS, campaign, mortgage

ALERT_CARDINALITY = 50
ALERT_MISSING_SHARE = 0.2
ALERT_ZEROS_SHARE = 0.5
ALERT_CORRELATION = 0.9

# Categorical prepared columns and the label, in the order their pairs are reported.
ASSOCIATION_COLUMNS = (
    "workclass_adj", "town_adj_top_5", "company_email_adj_top_5", "is_married", "interested_insurance",
    "created_account",
)



def _overview_sql(table: str) -> str:
    cols = [f.name for f in SCHEMAS[table].fields]
    nulls = " + ".join(f'CAST("{c}" IS NULL AS BIGINT)' for c in cols)
    return (f"SELECT '{table}' AS \"table\", count(*) AS rows, CAST({len(cols)} AS INTEGER) AS columns, "
            f"sum({nulls}) AS missing_cells, sum({nulls}) / (count(*) * {len(cols)}) AS missing_share, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows FROM {table}")


# DuckDB SQL that states exactly what profile_overview returns.
PROFILE_OVERVIEW_SQL = _overview_sql("campaign_contacts") + "\nUNION ALL\n" + _overview_sql("mortgage_holders")


def _exports(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    return [("campaign_contacts", campaign(spark, root)), ("mortgage_holders", mortgage(spark, root))]


def profile_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate whole rows of each raw export, every stored row counted."""
    parts = [R.overview(df, name) for name, df in _exports(spark, root)]
    return parts[0].unionByName(parts[1])


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per-column profile of the mortgage export: shares, moments, quartile spread and shape."""
    return R.column_profile(mortgage(spark, root))


def profile_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Problem columns of the aligned exports, one row per column and alert raised.

    Alerts: constant (one distinct value), high cardinality (text with more
    than 50 distinct values), missing (over 20% null), zeros (integer column
    over 50% zeros) and high correlation (an integer column whose absolute
    pairwise-complete Pearson correlation with another exceeds 0.9).
    """
    joined = spark.read.parquet(write_table(positional_join(spark, root), "aligned"))  # read three times below
    cols = joined.columns
    text = set(string_columns(joined))
    numeric = integer_columns(joined)
    distinct = (stack_columns(joined, cols).where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
                .groupBy("column").agg(F.count(F.lit(1)).cast("double").alias("distinct")))
    row = joined.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"miss{i}") for i, c in enumerate(cols)],
                     *[F.count_if(F.col(c) == 0).alias(f"z{i}") for i, c in enumerate(numeric)])
    shares = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.try_divide(f"miss{i}", "_n").alias("missing"),
                 (F.try_divide(f"z{numeric.index(c)}", "_n") if c in numeric else F.lit(None)).cast("double").alias("zeros"))
        for i, c in enumerate(cols)
    ])).alias("_e")).select("_e.*")
    corr = (R.pairwise_pearson(joined, numeric).where(F.col("col_a") != F.col("col_b"))
            .groupBy("col_a").agg(F.max(F.abs("pearson")).alias("corr"))
            .withColumnRenamed("col_a", "column"))
    stats = shares.join(distinct, "column", "left").join(corr, "column", "left")
    is_text = F.col("column").isin(*text) if text else F.lit(False)
    alerts = [
        ("constant", F.col("distinct") == 1, F.col("distinct")),
        ("high_cardinality", is_text & (F.col("distinct") > ALERT_CARDINALITY), F.col("distinct")),
        ("missing", F.col("missing") > ALERT_MISSING_SHARE, F.col("missing")),
        ("zeros", F.col("zeros") > ALERT_ZEROS_SHARE, F.col("zeros")),
        ("high_correlation", F.col("corr") > ALERT_CORRELATION, F.col("corr")),
    ]
    raised = stats.select("column", F.explode(F.array(*[
        F.struct(F.lit(name).alias("alert"), F.coalesce(cond, F.lit(False)).alias("_on"), value.cast("double").alias("value"))
        for name, cond, value in alerts
    ])).alias("_a")).select("column", "_a.*")
    return raised.where("_on").select("column", "alert", "value")


def profile_values(spark: SparkSession, root: str) -> DataFrame:
    """Ten commonest values of every aligned column, and five smallest and largest integer values."""
    return R.value_profile(positional_join(spark, root))


def profile_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of each integer mortgage column, empty bins included."""
    return R.histograms(mortgage(spark, root), bins=bins)


def profile_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Code-point length statistics of every string column of both exports."""
    parts = [R.text_lengths(df, name) for name, df in _exports(spark, root)]
    return parts[0].unionByName(parts[1])


def profile_char_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every character in every string column of both exports."""
    parts = [R.char_counts(df, name) for name, df in _exports(spark, root)]
    return parts[0].unionByName(parts[1])


def missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Counted patterns of columns missing together in the aligned exports."""
    return R.missing_patterns(positional_join(spark, root))


def missing_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the aligned exports tend to be missing together, or in turn."""
    return R.missing_correlations(positional_join(spark, root))


def pair_density(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Occupied cells of a 10 x 10 equal-width grid of age against weekly hours."""
    return R.binned_pairs(positional_join(spark, root), "age", "hours_per_week", bins, ("age_bin", "hours_bin"))


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric prepared features."""
    numeric, _ = feature_roles(spark, root)
    return R.pairwise_pearson(prepare_features(spark, root), numeric)


def cramers_v(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected Cramer's V between the categorical prepared columns and the label."""
    prepared = prepare_features(spark, root).withColumn(P.LABEL, F.col(P.LABEL).cast("string"))
    return R.cramers_v(prepared, ASSOCIATION_COLUMNS)


def rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman and Kendall tau-b of every unordered pair of numeric prepared features, in spec order."""
    numeric, _ = feature_roles(spark, root)
    return rank_correlations(prepare_features(spark, root), numeric)
