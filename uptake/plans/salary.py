"""Pay text, employment class, names and dates of the mortgage export.

Row-wise derivations are single projections of built-in expressions. The
quantile-based jobs (cap, outliers, segment median) compute their bounds
with the exact distributed order statistics of ``uptake.operators.quantiles``
and apply them as literals, so no job holds a whole column in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.functions import (
    annualize_amount,
    email_domain,
    first_name,
    last_name,
    parse_iso_date,
    recode_patterns,
    strip_digits,
)
from uptake.operators import aggregates as A
from uptake.operators.quantiles import column_quantiles, quantile, quantiles
from uptake.plans.audits import computed_age
from uptake.plans.prepare import cap_above, distinct_contacts
from uptake.sources.rules import load_rule_sets
from uptake.sources.tables import mortgage

SALARY_PROBS = (0.025, 0.25, 0.5, 0.75, 0.975)
MORTGAGE_NUMERIC = (
    "years_with_employer", "months_with_employer", "hours_per_week",
    "capital_gain", "capital_loss", "demographic_characteristic",
)


# DuckDB SQL that states exactly what salary_format_counts returns.
SALARY_FORMAT_COUNTS_SQL = """
SELECT regexp_replace(salary_band, '[0-9]+', '', 'g') AS band_text, count(*) AS lines
FROM mortgage_holders WHERE salary_band IS NOT NULL GROUP BY band_text
"""


def salaries(spark: SparkSession, root: str) -> DataFrame:
    homes = mortgage(spark, root)
    return homes.select(P.KEY, "salary_band", annualize_amount("salary_band").alias("annual_salary"))


def annualize_salary(spark: SparkSession, root: str) -> DataFrame:
    """Annual amount from the free pay text of every mortgage line."""
    return salaries(spark, root)


def pay_period(spark: SparkSession, root: str) -> DataFrame:
    """Pay format of each pay text once its digits are removed: weekly, monthly, range, yearly or foreign."""
    rules = load_rule_sets(spark, root)[P.PAY_RULES]
    homes = mortgage(spark, root).select(P.KEY, "salary_band", strip_digits("salary_band").alias("band_text"))
    return homes.select(P.KEY, "salary_band", "band_text", recode_patterns("band_text", rules).alias("pay_period"))


def salary_format_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per pay-text format (digits removed, text otherwise exact)."""
    texts = mortgage(spark, root).select(strip_digits("salary_band").alias("band_text"))
    return A.value_counts(texts, "band_text")


def employment_group(spark: SparkSession, root: str) -> DataFrame:
    """Employment class recoded under the model preset and the exploration preset."""
    rules = load_rule_sets(spark, root)
    return mortgage(spark, root).select(
        P.KEY, "workclass",
        recode_patterns("workclass", rules[P.WORKCLASS_RULES]).alias("workclass_adj"),
        recode_patterns("workclass", rules[P.WORKCLASS_EXPLORE_RULES]).alias("workclass_explore"),
    )


def workclass_recode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (raw class, model group, exploration group), rows with a null in any left out."""
    groups = employment_group(spark, root)
    return A.combination_counts(groups, ["workclass", "workclass_adj", "workclass_explore"])


def parse_full_name(spark: SparkSession, root: str) -> DataFrame:
    """Given and family name parsed from the mortgage full name, skipping a leading title."""
    return mortgage(spark, root).select(
        P.KEY, "full_name", first_name("full_name").alias("first_name"), last_name("full_name").alias("last_name"))


def age_from_dob(spark: SparkSession, root: str) -> DataFrame:
    """Birth date from ISO text and the age in whole 365-day years at the campaign reference date."""
    return mortgage(spark, root).select(
        P.KEY, "dob", parse_iso_date("dob").alias("birth_date"), computed_age("dob").alias("computed_age"))


def _probability_table(spark: SparkSession, values: dict[float, float | None]) -> DataFrame:
    return spark.createDataFrame([(float(p), v) for p, v in values.items()], "p double, value double")


def salary_quantiles(spark: SparkSession, root: str, probs=SALARY_PROBS) -> DataFrame:
    """Exact linearly interpolated quantiles of the annual salary."""
    found = quantiles(salaries(spark, root), "annual_salary", probs).get(0, {p: None for p in probs})
    return _probability_table(spark, found)


def approx_salary_quantiles(spark: SparkSession, root: str, probs=SALARY_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles of the annual salary, rank error at most n / ``accuracy``.

    One pass with a mergeable quantile sketch per task; the driver receives one
    row.
    """
    row = salaries(spark, root).agg(
        F.percentile_approx("annual_salary", list(probs), accuracy).alias("q")).first()
    values = row["q"] or [None] * len(probs)
    return _probability_table(spark, dict(zip(probs, values)))


def salary_outliers(spark: SparkSession, root: str, low: float = P.OUTLIER_LOW_Q,
                    high: float = P.OUTLIER_HIGH_Q) -> DataFrame:
    """Mortgage lines whose annual salary lies strictly outside the ``low`` and ``high`` quantiles."""
    data = salaries(spark, root)
    bounds = quantiles(data, "annual_salary", [low, high]).get(0, {})
    lo, hi = bounds.get(low), bounds.get(high)
    if lo is None:
        return data.where(F.lit(False)).select(
            P.KEY, "salary_band", strip_digits("salary_band").alias("band_text"), "annual_salary",
            F.lit(None).cast("string").alias("side"))
    side = F.when(F.col("annual_salary") < F.lit(lo), "low").when(F.col("annual_salary") > F.lit(hi), "high")
    return (data.select(P.KEY, "salary_band", strip_digits("salary_band").alias("band_text"), "annual_salary",
                        side.alias("side"))
            .where(F.col("side").isNotNull()))


def capped_salaries(spark: SparkSession, root: str, q: float = P.SALARY_CAP_Q) -> tuple[DataFrame, float | None]:
    data = salaries(spark, root)
    bound = quantile(data, "annual_salary", q)
    return data.select(P.KEY, "salary_band", "annual_salary",
                       cap_above("annual_salary", bound).alias("capped_salary")), bound


def salary_cap(spark: SparkSession, root: str) -> DataFrame:
    """Annual salaries above their 97.5% quantile set to that quantile; lower values and nulls kept."""
    capped, _ = capped_salaries(spark, root)
    return capped.select(P.KEY, "annual_salary", "capped_salary")


def kept_values(df: DataFrame, column: str, k: int) -> list:
    """The ``k`` commonest non-null values of ``column`` (ties to the smaller value), as a driver list of at most k."""
    return [r[column] for r in A.top_values(df, column, k).collect()]


def _segment(spark: SparkSession, root: str, top_formats: int = 5):
    capped, _ = capped_salaries(spark, root)
    data = capped.withColumn("band_text", strip_digits("salary_band"))
    common = kept_values(data, "band_text", top_formats)
    in_segment = ~F.coalesce(F.col("band_text").isin(*common), F.lit(False)) if common else F.lit(True)
    return data.withColumn("in_segment", in_segment)


def foreign_salary_median(spark: SparkSession, root: str) -> DataFrame:
    """Median capped salary of the lines whose pay format is not one of the five commonest."""
    data = _segment(spark, root)
    median = quantiles(data.where("in_segment"), "capped_salary", [0.5]).get(0, {}).get(0.5)
    counts = data.where("in_segment").agg(
        F.count(F.lit(1)).alias("segment_lines"), F.count("capped_salary").alias("salary_lines"))
    return counts.select("segment_lines", "salary_lines", F.lit(median).cast("double").alias("median_salary"))


def impute_segment_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing capped salaries inside the foreign-format segment filled with the segment's median."""
    data = _segment(spark, root)
    median = quantiles(data.where("in_segment"), "capped_salary", [0.5]).get(0, {}).get(0.5)
    fill = F.when(F.col("in_segment") & F.col("capped_salary").isNull(), F.lit(median).cast("double"))
    return data.select(P.KEY, "in_segment", "capped_salary",
                       F.coalesce(fill, F.col("capped_salary")).alias("filled_salary"))


def top_k_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The exploration buckets: each line's value if among the k commonest, else the filler; lines per bucket."""
    contacts = distinct_contacts(spark, root).select(
        "job_title", email_domain("company_email").alias("email_domain"))
    homes = mortgage(spark, root).select("town", "paye", strip_digits("salary_band").alias("band_text"))
    parts = []
    for feature, source, k, filler in P.EXPLORE_BUCKETS:
        table = contacts if source in contacts.columns else homes
        kept = kept_values(table, source, k)
        bucket = F.when(F.col(source).isin(*kept), F.col(source)).otherwise(F.lit(filler)) if kept else F.lit(filler)
        parts.append(table.select(F.lit(feature).alias("feature"), bucket.alias("bucket"))
                     .groupBy("feature", "bucket").agg(F.count(F.lit(1)).alias("lines")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of the numeric mortgage columns."""
    homes = mortgage(spark, root)
    data = homes.select(*[F.col(c).cast("double").alias(c) for c in MORTGAGE_NUMERIC],
                        annualize_amount("salary_band").alias("annual_salary"))
    cols = list(MORTGAGE_NUMERIC) + ["annual_salary"]
    quarts = column_quantiles(data, cols, [0.25, 0.5, 0.75])
    stacked = A.stack_columns(data, cols, "double")
    moments = stacked.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = spark.createDataFrame(
        [(c, quarts[c][0.25], quarts[c][0.5], quarts[c][0.75]) for c in cols],
        "column string, q25 double, q50 double, q75 double")
    return A.for_every_column(moments, cols, "count").join(F.broadcast(q), "column").select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
