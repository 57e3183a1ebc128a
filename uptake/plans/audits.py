"""Exploration audits of the raw exports: frequencies, keys, alignment and slices.

Each job is a function of ``(spark, root)`` where ``root`` is the folder that
holds the input tables. Jobs over campaign lines first drop re-delivered
lines, since a repeated line is the same contact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.functions import (
    age_in_years,
    email_domain,
    encode_label,
    fill_constant,
    first_name,
    last_name,
    membership_flag,
    ordinal_map,
    parse_iso_date,
)
from uptake.operators import aggregates as A
from uptake.operators.ordinal import row_ordinal, rows_between
from uptake.plans.prepare import distinct_contacts, positional_join
from uptake.sources.rules import load_education_levels
from uptake.sources.tables import campaign, mortgage


# DuckDB SQL over the raw tables (registered as views under their names) that
# states exactly what the audit queries below return; the tests compare them.
DISTINCT_CONTACTS = "(SELECT DISTINCT * FROM campaign_contacts)"

TOWN_VALUE_COUNTS_SQL = """
SELECT town, count(*) AS lines FROM mortgage_holders WHERE town IS NOT NULL GROUP BY town
"""

TOP_TOWNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, town) AS INTEGER) AS rank, town, count(*) AS lines
FROM mortgage_holders WHERE town IS NOT NULL GROUP BY town ORDER BY rank LIMIT 5
"""

NAME_COMBINATION_COUNTS_SQL = f"""
SELECT first_name, last_name, count(*) AS lines FROM {DISTINCT_CONTACTS}
WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY first_name, last_name
"""

PARTICIPANT_MULTIPLICITY_SQL = f"""
SELECT occurrences, count(*) AS participants
FROM (SELECT participant_id, count(*) AS occurrences FROM {DISTINCT_CONTACTS} GROUP BY participant_id)
GROUP BY occurrences
"""

TOP_DUPLICATE_PARTICIPANTS_SQL = f"""
SELECT participant_id, count(*) AS lines FROM {DISTINCT_CONTACTS}
GROUP BY participant_id HAVING count(*) > 1 ORDER BY lines DESC, participant_id LIMIT 5
"""

PAYE_TOP_EMPLOYERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, paye) AS INTEGER) AS rank, paye, count(*) AS lines,
       count(*) / (SELECT count(*) FROM mortgage_holders) AS share
FROM mortgage_holders WHERE paye IS NOT NULL GROUP BY paye ORDER BY rank LIMIT 3
"""

JOB_TITLE_TOP_VALUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, job_title) AS INTEGER) AS rank, job_title, count(*) AS lines
FROM {DISTINCT_CONTACTS} WHERE job_title IS NOT NULL GROUP BY job_title ORDER BY rank LIMIT 10
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
SELECT string_split(company_email, '@')[2] AS domain, count(*) AS lines FROM {DISTINCT_CONTACTS}
WHERE strpos(company_email, '@') > 0 GROUP BY domain
"""

CLASS_BALANCE_SQL = f"""
SELECT created_account, count(*) AS lines,
       CASE WHEN created_account IS NOT NULL
            THEN count(*) / (SELECT count(*) FROM {DISTINCT_CONTACTS} WHERE created_account IS NOT NULL) END AS share
FROM {DISTINCT_CONTACTS} GROUP BY created_account
"""


def town_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per town of the mortgage export, exactly as stored; null towns left out."""
    return A.value_counts(mortgage(spark, root), "town")


def top_towns(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` towns on the most mortgage lines, ties to the smaller text."""
    return A.top_values(mortgage(spark, root), "town", k).select("rank", "town", "lines")


def approx_top_towns(spark: SparkSession, root: str, min_share: float = 0.015, k: int = 20) -> DataFrame:
    """Heavy-hitter towns: those above ``min_share`` of all lines, at most ``k``, with their counts.

    Town counts are a hash aggregate with map-side combining, so each task
    sends one partial count per town it saw; the shuffle is bounded by the
    number of towns, not lines, and a hot town costs no more than a rare one.
    The counts are exact, which is within any stated error.
    """
    homes = mortgage(spark, root).select("town")
    counts = homes.groupBy("town").agg(F.count(F.lit(1)).alias("lines"))
    total = homes.count()
    return (counts.where(F.col("town").isNotNull())
            .where(F.col("lines") >= F.lit(total * min_share))
            .orderBy(F.desc("lines"), F.asc("town")).limit(k)
            .select("town", F.col("lines").cast("double").alias("lines")))


def name_combination_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct campaign lines per exact (first_name, last_name) pair."""
    return A.combination_counts(distinct_contacts(spark, root), ["first_name", "last_name"])


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per campaign column over distinct lines, missing counting as one value."""
    return A.distinct_counts(distinct_contacts(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct values per column of both exports (missing as one value).

    Copies of a line add no distinct value, so the campaign export is not
    deduplicated first: no shuffle at all, one pass per table.
    """
    c = A.approx_distinct_counts(campaign(spark, root)).select(F.lit("campaign_contacts").alias("table"), "*")
    m = A.approx_distinct_counts(mortgage(spark, root)).select(F.lit("mortgage_holders").alias("table"), "*")
    return c.unionByName(m)


def table_info(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column position, type and non-null count of both raw exports."""
    return A.table_info(campaign(spark, root), "campaign_contacts").unionByName(
        A.table_info(mortgage(spark, root), "mortgage_holders"))


def describe_text(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct values, commonest value and its count per campaign text column."""
    return A.describe_text(distinct_contacts(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct campaign lines per stored label value, and shares among labelled lines."""
    return A.class_balance(distinct_contacts(spark, root), P.LABEL)


def label_encoding_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each stored label value beside the model's and the exploration's encoding of it."""
    lines = distinct_contacts(spark, root).where(F.col(P.LABEL).isNotNull())
    counts = A.value_counts(lines, P.LABEL)
    return counts.select(
        P.LABEL,
        encode_label(P.LABEL, P.POSITIVE).alias("model_label"),
        encode_label(P.LABEL, P.POSITIVE, P.NEGATIVE).alias("explore_label"),
        "lines",
    )


def education_order_map(spark: SparkSession, root: str) -> DataFrame:
    """Each stored education text with its rank (null when unmapped) and its distinct lines."""
    ranks = load_education_levels(spark, root)
    counts = A.value_counts(distinct_contacts(spark, root), "education")
    return counts.select("education", ordinal_map("education", ranks).alias("education_order"), "lines")


def marital_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    """The married flag beside each stored marital status, with distinct line counts."""
    lines = distinct_contacts(spark, root).where(F.col("marital_status").isNotNull())
    counts = A.value_counts(lines, "marital_status")
    return counts.select(
        membership_flag("marital_status", P.NOT_MARRIED, 0, 1).cast("int").alias("has_married"),
        "marital_status", "lines",
    )


def participant_drilldown(spark: SparkSession, root: str, participant_id: int = 5000000000001) -> DataFrame:
    """All distinct campaign lines carrying one participant id."""
    lines = campaign(spark, root).where(F.col("participant_id") == F.lit(participant_id)).dropDuplicates([P.KEY])
    return (lines
            .select(P.KEY, "first_name", "last_name", "age", "postcode", P.LABEL))


def participant_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """How many participant ids are on one, two, ... distinct campaign lines."""
    return A.key_multiplicity(distinct_contacts(spark, root), "participant_id")


def top_duplicate_participants(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` participant ids on the most distinct campaign lines, among those on more than one."""
    return A.duplicate_keys(distinct_contacts(spark, root), "participant_id", k)


def paye_top_employers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` employer references on the most mortgage lines, with their share of all lines."""
    homes = mortgage(spark, root)
    top = A.top_values(homes, "paye", k)
    total = homes.count()
    return top.select("rank", "paye", "lines", (F.col("lines") / F.lit(total)).cast("double").alias("share"))


def job_title_top_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest job titles of distinct campaign lines, exactly as stored."""
    return A.top_values(distinct_contacts(spark, root), "job_title", k).select("rank", "job_title", "lines")


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct campaign lines per email domain (text between the first and second @)."""
    lines = distinct_contacts(spark, root).select(email_domain("company_email").alias("domain"))
    return A.value_counts(lines, "domain")


def head_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` mortgage lines with the smallest line numbers, all columns."""
    return mortgage(spark, root).orderBy(P.KEY).limit(n)


def tail_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The last ``n`` distinct campaign lines beside the mortgage lines with the same numbers."""
    last = (campaign(spark, root).select(P.KEY, "first_name", "last_name")
            .dropDuplicates([P.KEY]).orderBy(F.desc(P.KEY)).limit(n))
    lines = [r[P.KEY] for r in last.collect()]  # n numbers, so that the scan can skip all other lines
    homes = mortgage(spark, root).where(F.col(P.KEY).isin(lines)).select(P.KEY, "full_name", "dob")
    return last.join(homes, P.KEY, "left").select(P.KEY, "first_name", "last_name", "full_name", "dob")


def line_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Dense zero-based position of every mortgage line in line-number order."""
    return row_ordinal(mortgage(spark, root).select(P.KEY), P.KEY)


def slice_lines(spark: SparkSession, root: str, rows: tuple[int, int] = (100, 110),
                cols: tuple[int, int] = (1, 4)) -> DataFrame:
    """Mortgage lines at positions ``rows`` (half-open) and the columns at positions ``cols``."""
    homes = mortgage(spark, root)
    picked = [c for c in homes.columns[cols[0]:cols[1]] if c != P.KEY]
    return rows_between(homes.select(P.KEY, *picked), P.KEY, *rows)


def mortgage_names(df: DataFrame, full_name: str = "full_name") -> DataFrame:
    return df.withColumn("mortgage_first_name", first_name(full_name)).withColumn(
        "mortgage_last_name", last_name(full_name))


def join_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the campaign names equal the names parsed from the mortgage full name."""
    joined = positional_join(spark, root).select("first_name", "last_name", "full_name")
    return A.agreement_counts(joined, {
        "first_name": (F.col("first_name"), first_name("full_name")),
        "last_name": (F.col("last_name"), last_name("full_name")),
    })


def computed_age(dob: str = "dob"):
    return age_in_years(parse_iso_date(dob), P.CAMPAIGN_DATE, P.AGE_DAYS_BACK)


def age_difference_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per value of stated campaign age minus the age computed from the birth date."""
    joined = positional_join(spark, root).select("age", "dob")
    return A.difference_counts(joined, F.col("age"), computed_age("dob"))


def exclude_columns(spark: SparkSession, root: str, *lists: tuple[str, ...]) -> DataFrame:
    """The aligned table without the named columns; absent or repeated names are harmless."""
    names = {c for group in (lists or (P.EXPLORE_EXCLUDED,)) for c in group}
    joined = positional_join(spark, root)
    return joined.select(*[c for c in joined.columns if c not in names])


def insurance_label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Insurance interest against the outcome: among tested customers, then with the rest as unknown.

    One aggregate over the aligned lines; both sections are re-aggregations of
    its small (flag, stored label) counts.
    """
    joined = positional_join(spark, root).select("interested_insurance", P.LABEL).where(
        F.col("interested_insurance").isNotNull())
    counts = joined.groupBy("interested_insurance", P.LABEL).agg(F.count(F.lit(1)).alias("n"))
    target = encode_label(P.LABEL, P.POSITIVE, P.NEGATIVE).cast("string")
    tested = (counts.select("interested_insurance", target.alias("outcome"), "n")
              .where(F.col("outcome").isNotNull()))
    everyone = counts.select("interested_insurance", fill_constant(P.LABEL, "unknown").alias("outcome"), "n")
    return (tested.select(F.lit("tested").alias("section"), "*")
            .unionByName(everyone.select(F.lit("all").alias("section"), "*"))
            .groupBy("section", "interested_insurance", "outcome").agg(F.sum("n").alias("lines")))
