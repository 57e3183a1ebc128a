"""The exploration variant of feature preparation, and its dummy-coded model input.

It differs from the model preparation in ``prepare.py`` on purpose: buckets
are *learned* (the k commonest values of each table, not a fixed allow-list),
the married flag is numeric, and the salary is capped and its missing
foreign-currency values filled with that segment's median *before* the join,
over every mortgage line. Columns are then chosen by exclusion lists rather
than by a declared spec, and the label keeps only Yes and No.

Each learned bucket list is at most k values, read on the driver from a
distributed top-k and applied as a literal ``isin``; the cap and median are
exact distributed quantiles applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake import presets as P
from uptake.functions import (
    email_domain,
    encode_label,
    membership_flag,
    ordinal_map,
    recode_patterns,
    strip_digits,
    total_months,
)
from uptake.operators.aggregates import stack_columns
from uptake.operators.quantiles import quantile
from uptake.plans.prepare import align_lines, cap_above, distinct_contacts, salary_column
from uptake.plans.salary import kept_values
from uptake.saved import write_table
from uptake.sources.rules import collect_bounded, load_education_levels, load_rule_sets
from uptake.sources.tables import mortgage

TARGET = "target"
# Dropped after the exclusion lists: the assumed education rank (education_num
# carries the same order), raw education and country, and the raw label.
EXPLORE_DROPPED_LATE = ("education_order", "education", "native_country", P.LABEL)
MAX_DUMMY_LEVELS = 1000
DUMMY_NUMBERS = (
    "age", "occupation_level", "education_num", "familiarity_FB", "view_FB", "interested_insurance", "has_married", "hours_per_week",
    "capital_gain", "capital_loss", "demographic_characteristic", "annual_salary", "total_months_with_employer",
)
DUMMY_TEXTS = (
    "marital_status", "job_title_top_10", "company_email_address", "town_adj", "paye_adj", "salary_band_text_adj", "workclass_adj",
)


def bucket(df: DataFrame, column: str, k: int, filler: str, value: str | None = None) -> Column:
    """``value`` (default ``column``) when among the ``k`` commonest values of ``column`` in ``df``, else ``filler``.

    Nulls take the filler too.
    """
    kept = kept_values(df, column, k)
    target = F.col(value or column)
    return F.when(target.isin(*kept), target).otherwise(F.lit(filler)) if kept else F.lit(filler)


def explore_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Campaign lines with the married flag, education rank and learned job and email buckets."""
    contacts = distinct_contacts(spark, root).withColumn("_domain", email_domain("company_email"))
    buckets = {name: (source, k, filler) for name, source, k, filler in P.EXPLORE_BUCKETS}
    job_src, job_k, job_fill = buckets["job_title_top_10"]
    mail_src, mail_k, mail_fill = buckets["company_email_address"]
    return contacts.select(
        *[c for c in contacts.columns if c != "_domain"],
        membership_flag("marital_status", P.NOT_MARRIED, 0, 1).cast("int").alias("has_married"),
        ordinal_map("education", load_education_levels(spark, root)).alias("education_order"),
        bucket(contacts, job_src, job_k, job_fill).alias("job_title_top_10"),
        bucket(contacts.select(F.col("_domain").alias(mail_src)), mail_src, mail_k, mail_fill, "_domain")
        .alias("company_email_address"),
    )


def explore_mortgage(spark: SparkSession, root: str) -> DataFrame:
    """Mortgage lines with learned town and employer buckets, pay-format bucket, capped and filled salary."""
    homes = mortgage(spark, root)
    rules = load_rule_sets(spark, root)
    buckets = {name: (source, k, filler) for name, source, k, filler in P.EXPLORE_BUCKETS}
    town_src, town_k, town_fill = buckets["town_adj"]
    paye_src, paye_k, paye_fill = buckets["paye_adj"]
    band_src, band_k, band_fill = buckets["salary_band_text_adj"]
    staged = homes.select(
        "*",
        salary_column("salary_band").cast("double").alias("annual_salary"),
        strip_digits("salary_band").alias(band_src),
    )
    staged = staged.select(
        *[c for c in staged.columns if c != band_src],
        bucket(staged, band_src, band_k, band_fill).alias("salary_band_text_adj"),
        bucket(staged, town_src, town_k, town_fill).alias("town_adj"),
        bucket(staged, paye_src, paye_k, paye_fill).alias("paye_adj"),
        total_months("years_with_employer", "months_with_employer").cast("bigint").alias("total_months_with_employer"),
        recode_patterns("workclass", rules[P.WORKCLASS_EXPLORE_RULES]).alias("workclass_adj"),
    )
    cap = quantile(staged, "annual_salary", P.SALARY_CAP_Q)
    capped = staged.withColumn("annual_salary", cap_above("annual_salary", cap))
    foreign = F.col("salary_band_text_adj") == F.lit(band_fill)
    median = quantile(capped.where(foreign), "annual_salary", 0.5)
    fill = F.when(foreign & F.col("annual_salary").isNull(), F.lit(median).cast("double"))
    return capped.withColumn("annual_salary", F.coalesce(fill, F.col("annual_salary")))


def explore_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled lines of the aligned exploration table, columns chosen by exclusion, with a 0/1 target."""
    joined = align_lines(explore_contacts(spark, root), explore_mortgage(spark, root))
    drop = set(P.EXPLORE_EXCLUDED) | {f"{c}_x" for c in P.EXPLORE_EXCLUDED} | {f"{c}_y" for c in P.EXPLORE_EXCLUDED}
    kept = [c for c in joined.columns if c not in drop]
    final = joined.select(*kept, encode_label(P.LABEL, P.POSITIVE, P.NEGATIVE).alias(TARGET))
    columns = [c for c in final.columns if c not in EXPLORE_DROPPED_LATE]
    return final.where(F.col(TARGET).isNotNull()).select(*columns)


def dummy_columns(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per sorted level of each text column; other columns pass through.

    Levels are read with one distinct aggregate per column and a null value
    gives 0 in every indicator. The level count is checked first, since the
    result has one column per level.
    """
    text = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns) and f.name not in keep]
    out = [F.col(c) for c in df.columns if c not in text]
    for c in text:
        levels = df.where(F.col(c).isNotNull()).select(c).distinct().limit(MAX_DUMMY_LEVELS + 1).collect()
        if len(levels) > MAX_DUMMY_LEVELS:
            raise ValueError(f"{c} has more than {MAX_DUMMY_LEVELS} levels; bucket it before dummy coding")
        for level in sorted(r[0] for r in levels):
            out.append(F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0)).alias(f"{c}_{level}"))
    return df.select(*out)


def dummy_list(df: DataFrame, numbers: Sequence[str], texts: Sequence[str], name: str = "features") -> tuple[DataFrame, list[str]]:
    """Add one array: the numbers, then a 0/1 indicator for each level of each text column; and the names of its items.

    All levels come from one aggregate, in binary order; each row's indicators are the levels compared with its value.
    """
    found = stack_columns(df, texts).where(F.col("value").isNotNull()).distinct()
    rows = collect_bounded(found, MAX_DUMMY_LEVELS * len(texts), "the levels of the text columns")
    levels = {c: sorted((r["value"] for r in rows if r["column"] == c), key=str.encode) for c in texts}

    def indicators(c: str) -> Column:
        every = F.array(*map(F.lit, levels[c])).cast("array<string>")
        return F.transform(every, lambda level: F.coalesce((level == F.col(c)).cast("double"), F.lit(0.0)))

    items = F.concat(F.array(*(F.col(c).cast("double") for c in numbers)), *(indicators(c) for c in texts))
    return df.withColumn(name, items), [*numbers, *(f"{c}_{level}" for c in texts for level in levels[c])]


def dummy_features(spark: SparkSession, root: str) -> DataFrame:
    """The dummy-coded model input of the exploration table; the names of its items are written beside it."""
    table = spark.read.parquet(write_table(explore_features(spark, root), "explored"))
    coded, names = dummy_list(table, DUMMY_NUMBERS, DUMMY_TEXTS)
    write_table(spark.createDataFrame(list(enumerate(names)), "position int, feature string").coalesce(1), "dummy-names")
    return coded.select(P.KEY, TARGET, "features")
