"""The campaign-response preset: column names, fixed values and job parameters.

Only this module knows the campaign and mortgage schemas; operators take
names and values as arguments.
"""

from __future__ import annotations

import datetime as dt

KEY = "line_no"
LABEL = "created_account"
POSITIVE = "Yes"
NEGATIVE = "No"

# Marital statuses that give is_married = No; every other value, null included, gives Yes.
NOT_MARRIED = ("Divorced", "Never-married")

# The campaign date, and the days subtracted from it before computing ages.
CAMPAIGN_DATE = dt.date(2021, 11, 20)
AGE_DAYS_BACK = 180

# Upper quantile used to cap the annual salary, and the outlier bounds.
SALARY_CAP_Q = 0.975
OUTLIER_LOW_Q = 0.025
OUTLIER_HIGH_Q = 0.975

# Rule-set names in the recode_rules table.
PAY_RULES = "salary_band_text"
WORKCLASS_RULES = "workclass"
WORKCLASS_EXPLORE_RULES = "workclass_explore"

# Prepared-table columns whose values come from a fixed allow-list in feature_spec.
TOWN_FEATURE = "town_adj_top_5"
EMAIL_FEATURE = "company_email_adj_top_5"
OTHER = "other"

# Exploration buckets: feature, source column, k, filler.
EXPLORE_BUCKETS = (
    ("job_title_top_10", "job_title", 10, "Other"),
    ("company_email_address", "email_domain", 10, "Other"),
    ("town_adj", "town", 5, "Other"),
    ("paye_adj", "paye", 3, "Other"),
    ("salary_band_text_adj", "band_text", 5, "foreign_ccy"),
)

# Columns the exploration model leaves out: identifiers and names, raw columns
# replaced by derived ones, the constant column, sensitive attributes, and
# education and native country.
EXPLORE_EXCLUDED = (
    "participant_id", "name_title", "first_name", "last_name", "full_name", "postcode", "dob",
    "salary_band", "town", "company_email", "paye", "years_with_employer", "months_with_employer",
    "workclass", "job_title",
    "new_mortgage",
    "sex", "religion", "race", "relationship",
    "education", "native_country",
)

# Split parameters.
TEST_SIZE = 0.2
VALIDATION_SIZE = 0.2
SEED = 42

# Decision tree and forest settings.
TREE_PARAMS = dict(impurity="entropy", maxDepth=15, minInstancesPerNode=3, maxBins=128)
# How MLlib grows deep trees: every running task holds the statistics of all
# nodes of a pass, up to this many MB, and again while it hands them on, so the budget must fit an
# executor's memory as many times as it has cores. Levels with more nodes take several passes. Cached
# node ids spare re-routing every row from
# the root on each pass (their lineage is cut at the checkpoint interval).
TREE_TRAINING = dict(maxMemoryInMB=256, cacheNodeIds=True, checkpointInterval=10)
FOREST_TREES = 100
FOREST_FEATURE_SHARE = "0.5"

# Validation bounds on the prepared table's row count (both exclusive).
MIN_ROWS = 1
MAX_ROWS = 1_000_000
