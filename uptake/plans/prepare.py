"""Raw exports to the model-ready tables.

The campaign export is deduplicated on its line number (re-delivered lines
are whole-row copies) and joined to the mortgage export on the same number.
The dedupe's hash partitioning on ``line_no`` is reused by the join, so only
the mortgage side is shuffled for it. Derived features are one projection.

The salary cap is an exact quantile over every joined line, labelled or not,
so the uncapped joined features are written once and the quantile passes
read back only the salary column. The labelled table and the unlabelled
remainder are then two filters of that table with the cap applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.functions import (
    annualize_amount,
    email_domain,
    encode_label,
    flag_to_text,
    keep_allowed,
    membership_flag,
    ordinal_map,
    recode_patterns,
    total_months,
)
from uptake.operators.quantiles import quantile
from uptake.saved import SavedWork, write_table
from uptake.sources.rules import Config, load_config
from uptake.sources.tables import campaign, mortgage


def distinct_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The campaign export with one row per line number."""
    return campaign(spark, root).dropDuplicates([P.KEY])


def dedupe_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Write the campaign export with one row per line number and read it back."""
    return spark.read.parquet(write_table(distinct_contacts(spark, root), "contacts"))


def positional_join(spark: SparkSession, root: str, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Campaign and mortgage lines with the same line number side by side (inner join).

    Shared column names other than the key get ``suffixes``.
    """
    left = distinct_contacts(spark, root)
    right = mortgage(spark, root)
    return align_lines(left, right, suffixes)


def align_lines(left: DataFrame, right: DataFrame, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    shared = (set(left.columns) & set(right.columns)) - {P.KEY}
    lsel = [F.col(c).alias(c + suffixes[0]) if c in shared else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in shared else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), P.KEY, "inner")


def salary_column(c: Column | str = "salary_band") -> Column:
    return annualize_amount(c)


def derive_features(joined: DataFrame, config: Config) -> DataFrame:
    """The prepared columns, salary not yet capped, in feature_spec order after ``line_no``."""
    spec = config.spec
    derived = {
        "education_order": ordinal_map("education", config.education).cast("int"),
        "total_months_with_employer": total_months("years_with_employer", "months_with_employer").cast("bigint"),
        "annual_salary": salary_column("salary_band").cast("double"),
        "workclass_adj": recode_patterns("workclass", config.rule_sets[P.WORKCLASS_RULES]),
        P.TOWN_FEATURE: keep_allowed("town", spec.levels(P.TOWN_FEATURE) or (), P.OTHER),
        P.EMAIL_FEATURE: keep_allowed(email_domain("company_email"), spec.levels(P.EMAIL_FEATURE) or (), P.OTHER),
        "is_married": membership_flag("marital_status", P.NOT_MARRIED, "No", "Yes"),
        "interested_insurance": flag_to_text("interested_insurance"),
        P.LABEL: encode_label(P.LABEL, P.POSITIVE),
    }
    out = [F.col(P.KEY)]
    for name in spec.names():
        out.append(derived[name].alias(name) if name in derived else F.col(name))
    return joined.select(*out)


def cap_above(c: str, bound: float | None) -> Column:
    """Values above ``bound`` become ``bound``; lower values and nulls are kept."""
    if bound is None:
        return F.col(c)
    return F.when(F.col(c) > F.lit(bound), F.lit(bound)).otherwise(F.col(c)).alias(c)


@dataclass(frozen=True)
class PreparedTables:
    labelled: str
    remainder: str
    salary_cap: float | None


def prepare_tables(spark: SparkSession, root: str) -> PreparedTables:
    """Write the labelled table and the unlabelled remainder; return their paths and the cap.

    Later steps and sessions read the written tables until an input file changes.
    """
    saved = SavedWork(spark, root)
    found = saved.find("prepared")
    if found is None:
        config = load_config(spark, root)
        table = spark.read.parquet(write_table(derive_features(positional_join(spark, root), config), "joined"))
        cap = quantile(table, "annual_salary", P.SALARY_CAP_Q)
        capped = table.select(*[cap_above(c, cap) if c == "annual_salary" else F.col(c) for c in table.columns])
        found = saved.keep("prepared", {
            "labelled": write_table(capped.where(F.col(P.LABEL).isNotNull()), "labelled"),
            "remainder": write_table(capped.where(F.col(P.LABEL).isNull()), "remainder"),
            "salary_cap": cap,
        })
    return PreparedTables(**found)


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """The model-ready table of contacted customers (non-null label)."""
    return spark.read.parquet(prepare_tables(spark, root).labelled)


def prepare_remainder(spark: SparkSession, root: str) -> DataFrame:
    """Joined customers never contacted (null label), prepared the same way."""
    return spark.read.parquet(prepare_tables(spark, root).remainder)
