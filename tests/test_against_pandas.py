"""Jobs over the smallest input against pandas, which works out each result anew."""

import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from uptake.plans import audits, model, prepare, profile, salary
from uptake.presets import EXPLORE_EXCLUDED
from uptake.sources.rules import load_feature_spec

NUMERIC = ["years_with_employer", "months_with_employer", "hours_per_week", "capital_gain", "capital_loss", "demographic_characteristic"]


@pytest.fixture(scope="module")
def tables(sf001):
    return {t: pq.read_table(os.path.join(sf001, f"{t}.parquet")) for t in ("campaign_contacts", "mortgage_holders", "recode_rules")}


@pytest.fixture(scope="module")
def contacts(tables):
    return tables["campaign_contacts"].to_pandas().drop_duplicates("line_no")


@pytest.fixture(scope="module")
def homes(tables):
    return tables["mortgage_holders"].to_pandas()


@pytest.fixture(scope="module")
def joined(contacts, homes):
    return contacts.merge(homes, on="line_no")


@pytest.fixture(scope="module")
def pay(spark, sf001):
    frame = salary.annualize_salary(spark, sf001).toPandas()
    return frame.assign(band_text=frame["salary_band"].str.replace("[0-9]+", "", regex=True))


@pytest.fixture(scope="module")
def checked(spark, sf001):
    return model.checked_table(spark, sf001).toPandas()


def told(df) -> set:
    """The rows as tuples."""
    return {tuple(r) for r in df.collect()}


def commonest(values: pd.Series, k: int) -> list[tuple]:
    """The k commonest values with their counts, ties to the smaller value."""
    return sorted(values.dropna().value_counts().items(), key=lambda x: (-x[1], x[0]))[:k]


def test_table_shape(spark, sf001, tables):
    found = {(r["table"], r["column"]): (r["position"], r["rows"], r["non_null"]) for r in audits.table_info(spark, sf001).collect()}
    assert found == {
        (t, c): (i, tables[t].num_rows, tables[t].num_rows - tables[t][c].null_count)
        for t in ("campaign_contacts", "mortgage_holders") for i, c in enumerate(tables[t].column_names)
    }


def test_text_columns(spark, sf001, tables, contacts):
    expected = {}
    for field in tables["campaign_contacts"].schema:
        if pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
            counts = contacts[field.name].map(lambda x: (x is not None, x or "")).value_counts()
            (present, top), lines = min(counts.items(), key=lambda x: (-x[1], x[0]))
            expected[field.name] = (len(contacts), len(counts), top if present else None, lines)
    assert {r["column"]: tuple(r)[1:] for r in audits.describe_text(spark, sf001).collect()} == expected


def test_numeric_columns(spark, sf001, homes, pay):
    found = salary.describe_numeric(spark, sf001).toPandas().set_index("column")
    expected = homes[NUMERIC].astype(float).assign(annual_salary=pay.set_index("line_no")["annual_salary"].reindex(homes["line_no"]).to_numpy()).describe().T
    np.testing.assert_allclose(found.loc[expected.index].to_numpy(float), expected.to_numpy(float), rtol=1e-9)


def test_salary_bounds(spark, sf001, pay):
    low, high = pay["annual_salary"].quantile([0.025, 0.975])
    sides = {r["line_no"]: r["side"] for r in salary.salary_outliers(spark, sf001).collect()}
    assert sides == {n: "low" if s < low else "high" for n, s in zip(pay["line_no"], pay["annual_salary"]) if s < low or s > high}
    capped = salary.salary_cap(spark, sf001).toPandas().set_index("line_no")["capped_salary"].loc[pay["line_no"]]
    np.testing.assert_allclose(capped.to_numpy(float), pay["annual_salary"].clip(upper=high).to_numpy(float))


def test_salaries_of_rare_formats(spark, sf001, pay):
    capped = pay["annual_salary"].clip(upper=pay["annual_salary"].quantile(0.975))
    rare = ~pay["band_text"].isin([t for t, _ in commonest(pay["band_text"], 5)])
    row = salary.foreign_salary_median(spark, sf001).first()
    assert (row["segment_lines"], row["salary_lines"]) == (rare.sum(), capped[rare].notna().sum())
    median = capped[rare].median()
    assert row["median_salary"] == pytest.approx(median) if not math.isnan(median) else row["median_salary"] is None
    filled = salary.impute_segment_median(spark, sf001).toPandas().set_index("line_no").loc[pay["line_no"]]
    assert (filled["in_segment"].to_numpy() == rare.to_numpy()).all()
    np.testing.assert_allclose(filled["filled_salary"].to_numpy(float), capped.mask(rare & capped.isna(), median).to_numpy(float))


def test_recoded_texts(spark, sf001, tables, homes, pay):
    rules = tables["recode_rules"].to_pylist()

    def recoded(text, name):
        own = sorted((r for r in rules if r["rule_set"] == name), key=lambda r: r["seq"])
        steps, rest = [r for r in own if r["pattern"] is not None], [r["label"] for r in own if r["pattern"] is None]
        for r in steps:
            text = r["label"] if text is not None and re.search(r["pattern"], text) else text
        return rest[0] if rest and text not in {r["label"] for r in steps} else text

    found = {r["line_no"]: r["pay_period"] for r in salary.pay_period(spark, sf001).collect()}
    assert found == {n: recoded(t if isinstance(t, str) else None, "salary_band_text") for n, t in zip(pay["line_no"], pay["band_text"])}
    groups = told(salary.employment_group(spark, sf001))
    assert groups == {(n, w, recoded(w, "workclass"), recoded(w, "workclass_explore")) for n, w in zip(homes["line_no"], homes["workclass"])}


def test_buckets_of_common_values(spark, sf001, contacts, homes, pay):
    domain = contacts["company_email"].str.split("@").str[1]
    expected = {}
    for name, values, k, filler in (
        ("job_title_top_10", contacts["job_title"], 10, "Other"), ("company_email_address", domain, 10, "Other"), ("town_adj", homes["town"], 5, "Other"),
        ("paye_adj", homes["paye"], 3, "Other"), ("salary_band_text_adj", pay["band_text"], 5, "foreign_ccy"),
    ):
        kept = dict(commonest(values, k))
        for bucket, lines in values.where(values.isin(list(kept)), filler).value_counts().items():
            expected[name, bucket] = lines
    assert {(r["feature"], r["bucket"]): r["lines"] for r in salary.top_k_buckets(spark, sf001).collect()} == expected


def test_agreement_of_both_exports(spark, sf001, joined):
    names = salary.parse_full_name(spark, sf001).toPandas().set_index("line_no").loc[joined["line_no"]]
    same = {c: int((joined[c].to_numpy() == names[c].to_numpy())[joined[c].notna()].sum()) for c in ("first_name", "last_name")}
    assert told(audits.join_agreement(spark, sf001)) == {(c, n, len(joined) - n) for c, n in same.items()}
    ages = salary.age_from_dob(spark, sf001).toPandas().set_index("line_no")["computed_age"].loc[joined["line_no"]]
    difference = pd.Series(joined["age"].to_numpy(float) - ages.to_numpy(float)).dropna().astype(int)
    assert told(audits.age_difference_counts(spark, sf001)) == set(difference.value_counts().items())


def test_insurance_against_outcome(spark, sf001, joined):
    asked = joined[joined["interested_insurance"].notna()]
    expected = {}
    for flag, label in zip(asked["interested_insurance"].astype(int), asked["created_account"]):
        keys = [("all", flag, label or "unknown")] + ([("tested", flag, str(int(label == "Yes")))] if label in ("Yes", "No") else [])
        for key in keys:
            expected[key] = expected.get(key, 0) + 1
    assert told(audits.insurance_label_crosstab(spark, sf001)) == {(*k, n) for k, n in expected.items()}


def test_selected_rows_and_columns(spark, sf001, contacts, homes):
    columns = prepare.positional_join(spark, sf001).columns
    assert audits.exclude_columns(spark, sf001).columns == [c for c in columns if c not in EXPLORE_EXCLUDED]
    lines = np.sort(homes["line_no"])
    assert sorted(r["line_no"] for r in audits.head_rows(spark, sf001).collect()) == lines[:5].tolist()
    assert sorted(r["line_no"] for r in audits.tail_rows(spark, sf001).collect()) == np.sort(contacts["line_no"])[-5:].tolist()
    assert sorted(r[0] for r in audits.slice_lines(spark, sf001).select("line_no").collect()) == lines[100:110].tolist()
    person = int(contacts["participant_id"].dropna().mode()[0])
    found = audits.participant_drilldown(spark, sf001, person).collect()
    assert sorted(r["line_no"] for r in found) == sorted(contacts.loc[contacts["participant_id"] == person, "line_no"])


def integers(tables) -> set[str]:
    return {f.name for t in ("campaign_contacts", "mortgage_holders") for f in tables[t].schema if pa.types.is_integer(f.type)}


def test_alerts(spark, sf001, tables, joined):
    whole = [c for c in joined.columns if c in integers(tables)]
    related = joined[whole].astype(float).corr().abs().to_numpy(copy=True)
    np.fill_diagonal(related, 0)
    expected = {}
    for c in joined.columns:
        distinct, missing = joined[c].nunique(), joined[c].isna().mean()
        expected |= {(c, "constant"): 1.0} if distinct == 1 else {}
        expected |= {(c, "high_cardinality"): distinct} if c not in whole and distinct > 50 else {}
        expected |= {(c, "missing"): missing} if missing > 0.2 else {}
        if c in whole:
            zeros, most = (joined[c] == 0).mean(), np.nanmax(related[whole.index(c)])
            expected |= {(c, "zeros"): zeros} if zeros > 0.5 else {}
            expected |= {(c, "high_correlation"): most} if most > 0.9 else {}
    assert {(r["column"], r["alert"]): r["value"] for r in profile.profile_alerts(spark, sf001).collect()} == pytest.approx(expected)


def test_common_and_extreme_values(spark, sf001, tables, joined):
    expected = set()
    for c in joined.columns:
        values = joined[c].dropna()
        values = values.astype(int) if c in integers(tables) else values
        kinds = {"common": commonest(values, 10)}
        if c in integers(tables):
            counts = sorted(values.value_counts().items())
            kinds |= {"smallest": counts[:5], "largest": counts[::-1][:5]}
        expected |= {(c, kind, k, str(v), n, n / len(joined)) for kind, found in kinds.items() for k, (v, n) in enumerate(found, 1)}
    assert told(profile.profile_values(spark, sf001)) == expected


def test_learned_fills_levels_and_features(spark, sf001, checked):
    spec = load_feature_spec(spark, sf001)
    assert {r["column"]: r[1] for r in model.prepared_null_counts(spark, sf001).collect()} == checked.isna().sum().to_dict()
    texts = {c: commonest(checked[c], 1)[0][0] for c in spec.categorical}
    medians = {c: checked[c].astype(float).median() for c in spec.numeric}
    found = {r["column"]: r["text_fill"] if r["kind"] == "most_frequent" else r["numeric_fill"] for r in model.fitted_imputation_values(spark, sf001).collect()}
    assert found == texts | medians
    filled = checked.fillna(texts)
    levels = {c: sorted(filled[c].unique(), key=str.encode) for c in spec.categorical}
    assert told(model.one_hot_levels(spark, sf001)) == {(c, v, i) for c, found in levels.items() for i, v in enumerate(found)}
    expected = np.column_stack(
        [checked[c].astype(float).fillna(medians[c]) for c in spec.numeric] + [filled[c] == v for c in spec.categorical for v in levels[c]]
    ).astype(float)
    matrix = model.feature_matrix(spark, sf001).toPandas().set_index("line_no").loc[checked["line_no"]]
    np.testing.assert_allclose(np.stack(matrix["features"]), expected)
    assert (matrix["label"].to_numpy() == checked["created_account"].to_numpy()).all()


def test_plain_split(spark, sf001, checked):
    found = model.random_split(spark, sf001).toPandas()
    assert sorted(found["line_no"]) == sorted(checked["line_no"])
    assert (found["split"] == "test").sum() == math.ceil(0.2 * len(checked))


def shares(label, predicted) -> dict:
    """Accuracy, precision, recall and F scores of 0/1 predictions."""
    tp, fp, fn = ((label == a) & (predicted == b) for a, b in ((1, 1), (0, 1), (1, 0)))
    tp, fp, fn = int(tp.sum()), int(fp.sum()), int(fn.sum())

    def f(b):
        return (1 + b * b) * tp / d if (d := (1 + b * b) * tp + b * b * fn + fp) else 0.0

    return {"accuracy": (label == predicted).mean(), "precision": tp / (tp + fp) if tp + fp else 0.0, "recall": tp / (tp + fn) if tp + fn else 0.0, "f1": f(1), "f2": f(2)}


def test_rule_and_models_are_measured_alike(spark, sf001, checked):
    row = model.rule_baseline(spark, sf001).first().asDict()
    expected = shares(checked["created_account"], (checked["interested_insurance"] == "Yes").astype(int))
    assert {k: row[k] for k in expected} == pytest.approx(expected)
    cells = model.confusion_matrix(spark, sf001).toPandas()
    cells = cells.loc[cells.index.repeat(cells["rows"])]
    row = model.evaluate_model(spark, sf001).first().asDict()
    expected = shares(cells["label"], cells["predicted"])
    assert row["test_rows"] == len(cells) and {k: row[k] for k in expected} == pytest.approx(expected)
    rivals = model.compare_models(spark, sf001).toPandas().set_index("candidate").loc[["rule", "decision_tree", "random_forest"]]
    assert rivals.index[rivals["chosen"]].tolist() == [rivals["f2"].idxmax()]


def test_laws_of_fitted_models(spark, sf001):
    importances = model.feature_importance(spark, sf001).toPandas()
    assert (importances["importance"] >= 0).all()
    assert importances.groupby("model")["importance"].sum().tolist() == pytest.approx([1.0, 1.0])
    leaves = model.tree_segments(spark, sf001).toPandas()
    assert leaves["rows"].sum() == model.parts(spark, sf001, "train").count()
    assert (leaves["prediction"] == (leaves["positive_rate"] > 0.5)).all() and leaves["rule"].is_unique
    lines = {r["line_no"] for r in model.parts(spark, sf001, "test").collect()}
    for fitted in (model.fit_decision_tree, model.fit_random_forest):
        scored = fitted(spark, sf001).toPandas()
        assert set(scored["line_no"]) == lines and len(scored) == len(lines)
        assert (scored["predict"] == (scored["probability"] > 0.5)).all() and scored["probability"].between(0, 1).all()


def test_whole_campaign_run_equals_its_last_step(spark, sf001):
    assert told(model.score_campaign(spark, sf001)) == told(model.score_remainder(spark, sf001))
