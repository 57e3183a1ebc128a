"""The application end to end on the smallest input, checked against pandas and the size rules."""

import math
import os

import pandas as pd
import pytest

from uptake.plans import explore, model, prepare
from uptake.presets import EXPLORE_EXCLUDED
from uptake.streaming.contacts import stream_score_contacts

PREPARED_COLUMNS = [
    "line_no", "first_name", "last_name", "dob", "postcode", "age", "education_num", "occupation_level",
    "familiarity_FB", "view_FB", "education_order", "hours_per_week", "capital_gain", "capital_loss",
    "demographic_characteristic", "total_months_with_employer", "annual_salary", "workclass_adj",
    "town_adj_top_5", "company_email_adj_top_5", "is_married", "interested_insurance", "created_account",
]


@pytest.fixture(scope="module")
def raw(sf001):
    contacts = pd.read_parquet(os.path.join(sf001, "campaign_contacts.parquet")).drop_duplicates("line_no")
    homes = pd.read_parquet(os.path.join(sf001, "mortgage_holders.parquet"))
    return contacts, homes


def test_prepared_rows_and_columns(spark, sf001, raw):
    contacts, homes = raw
    prepared = prepare.prepare_features(spark, sf001)
    remainder = prepare.prepare_remainder(spark, sf001)
    joined = contacts.merge(homes[["line_no"]], on="line_no")
    assert prepared.columns == PREPARED_COLUMNS
    assert prepared.count() == int(joined["created_account"].notna().sum())
    assert remainder.count() == int(joined["created_account"].isna().sum())
    assert prepared.select("line_no").distinct().count() == prepared.count()
    labels = {r[0] for r in prepared.select("created_account").distinct().collect()}
    assert labels <= {0, 1}


def test_validation_passes_and_checked_table_is_released(spark, sf001):
    report = model.validate_prepared(spark, sf001).collect()
    assert report and all(r["passed"] for r in report)
    assert model.checked_table(spark, sf001).count() == prepare.prepare_features(spark, sf001).count()


def largest_remainder(counts: dict, test_size: float) -> dict:
    n = sum(counts.values())
    train_total = n - math.ceil(test_size * n)
    floors = {k: train_total * v // n for k, v in counts.items()}
    rema = sorted(counts, key=lambda k: (-(train_total * counts[k] % n), k))
    for k in rema[: train_total - sum(floors.values())]:
        floors[k] += 1
    return {k: counts[k] - floors[k] for k in counts}


def test_nested_split_sizes(spark, sf001):
    parts = model.train_val_test_split(spark, sf001).toPandas()
    counts = parts["created_account"].value_counts().to_dict()
    test = largest_remainder(counts, 0.2)
    got_test = parts[parts.split == "test"]["created_account"].value_counts().to_dict()
    assert got_test == {k: v for k, v in test.items() if v}
    rest = {k: counts[k] - test[k] for k in counts}
    validation = largest_remainder(rest, 0.2)
    got_val = parts[parts.split == "validation"]["created_account"].value_counts().to_dict()
    assert got_val == {k: v for k, v in validation.items() if v}


def test_scoring_covers_the_remainder_and_repeats(spark, sf001):
    scored = model.score_remainder(spark, sf001)
    remainder = prepare.prepare_remainder(spark, sf001)
    assert scored.count() == remainder.count()
    assert {r[0] for r in scored.select("predict").distinct().collect()} <= {0, 1}
    again = model.score_rows(model.load_model(spark, sf001), remainder.repartition(3))
    assert again.exceptAll(scored).count() == 0


def test_metrics_are_proper_shares(spark, sf001):
    for row in model.train_models(spark, sf001).collect():
        for key in ("accuracy", "precision", "recall", "f2"):
            assert 0.0 <= row[key] <= 1.0


def test_stream_scoring_equals_batch(spark, sf001, tmp_path):
    streamed = stream_score_contacts(spark, sf001, folder=str(tmp_path / "stream"))
    batch = model.score_remainder(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_exploration_table(spark, sf001):
    table = explore.explore_features(spark, sf001)
    assert not set(EXPLORE_EXCLUDED) & set(table.columns)
    assert {r[0] for r in table.select("target").distinct().collect()} <= {0, 1}
    assert table.where("annual_salary is null and salary_band_text_adj = 'foreign_ccy'").count() == 0
    dummies = explore.dummy_columns(table, keep=[])
    assert all(t != "string" for _, t in dummies.dtypes)
    assert dummies.count() == table.count()
