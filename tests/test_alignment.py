"""Linking by name and age, positions across CSV files, slices, and comparisons of groups, against plain Python."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from uptake.operators.aggregates import approx_distinct_counts, describe_text, distinct_counts
from uptake.operators.distance import group_distances
from uptake.operators.ordinal import rows_between
from uptake.operators.profiling import missing_correlations, pairwise_pearson
from uptake.operators.splits import stratified_split
from uptake.plans.explore import dummy_list
from uptake.plans.exports import prepare_csv_exports
from uptake.plans.linking import link_people
from uptake.sources.rules import load_config
from uptake.sources.tables import campaign, mortgage, read_positioned_csv, write_csv


def test_links_match_all_pairs(spark):
    """Names are made up; one of them is very common."""
    rng = random.Random(3)

    def people(n):
        return [(i, rng.choice(["ann"] * 6 + ["bo", "cy", "", None]), rng.choice(["lee"] * 3 + ["kay", "moe"]), rng.choice([None, *range(20, 70)])) for i in range(n)]

    left, right = people(300), people(280)
    schema = "line long, first string, last string, years long"

    def near(a, b):
        return bool(a[1] and b[1]) and a[1:3] == b[1:3] and None not in (a[3], b[3]) and abs(a[3] - b[3]) <= 2

    found = {r["line"]: r for r in link_people(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()}
    assert len(found) == 300
    for a in left:
        others = [b for b in right if near(a, b)]
        only = len(others) == 1 and sum(near(c, others[0]) for c in left) == 1
        assert (found[a[0]]["candidates"], found[a[0]]["matched"]) == (len(others), others[0][0] if only else None)


@pytest.mark.parametrize("files", [1, 5])
def test_positions_do_not_depend_on_where_files_are_cut(spark, sf001, tmp_path, files):
    table = mortgage(spark, sf001).withColumn("town", F.when(F.col("line_no") % 50 == 3, ' a "b",\n None ').otherwise("None"))
    path = str(tmp_path / "export")
    write_csv(table.repartitionByRange(files, "line_no").sortWithinPartitions("line_no").drop("line_no"), path)
    back = read_positioned_csv(spark, path, "mortgage_holders", "line_no").orderBy("line_no").select("line_no", "town", "hours_per_week").collect()
    lines = table.orderBy("line_no").select("town", "hours_per_week").collect()
    assert [r["line_no"] for r in back] == list(range(len(lines)))
    assert [r[1:] for r in back] == [tuple(r) for r in lines]


def test_prepared_exports_keep_every_row(spark, sf001, tmp_path):
    paths = [str(tmp_path / name) for name in ("contacts", "homes")]
    contacts = campaign(spark, sf001).dropDuplicates(["line_no"])
    for df, path in zip((contacts, mortgage(spark, sf001)), paths):
        write_csv(df.repartitionByRange(3, "line_no").sortWithinPartitions("line_no").drop("line_no"), path)
    labelled, remainder = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(p) for p in prepare_csv_exports(spark, *paths, load_config(spark, sf001)))
    assert labelled.count() == contacts.where("created_account is not null").count()
    assert labelled.count() + remainder.count() == contacts.count() and labelled.where("created_account is null").count() == 0


def test_slices_read_few_rows(spark, monkeypatch):
    monkeypatch.setattr("uptake.operators.ordinal.SLICE_ROWS", 20)
    keys = sorted(random.Random(1).sample(range(-50, 10**9), 3000)) + [10**12, None]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(4)
    for a, b in ((0, 3), (100, 110), (2995, 5000), (3000, 3001), (7, 7), (5000, 5010)):
        assert sorted(r["k"] for r in rows_between(df, "k", a, b).collect()) == keys[:-1][a:b]


def test_distances_of_two_groups(spark):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({"x": rng.integers(0, 30, 900).astype(float), "y": rng.normal(size=900), "t": rng.choice(list("abcd"), 900), "g": rng.random(900) < 0.2})
    frame.loc[frame.index % 7 == 0, "x"] = np.nan
    df = spark.createDataFrame([(None if np.isnan(x) else x, y, t, bool(g), None) for x, y, t, g in frame.itertuples(index=False)], "x double, y double, t string, g boolean, z double")
    found = {r["feature"]: r for r in group_distances(df, F.col("g"), ["x", "y", "z"], ["t"]).collect()}
    a, b = frame[frame["g"]], frame[~frame["g"]]
    for c in "xy":
        at = np.sort(frame[c].dropna())
        heights = [np.searchsorted(np.sort(part[c].dropna()), at, "right") / part[c].count() for part in (a, b)]
        assert found[c]["distance"] == pytest.approx(np.abs(heights[0] - heights[1]).max())
        assert (found[c]["first_values"], found[c]["rest_missing"]) == (a[c].count(), pytest.approx(b[c].isna().mean()))
    gaps = a["t"].value_counts(normalize=True).sub(b["t"].value_counts(normalize=True), fill_value=0).abs().sum() / 2
    assert found["t"]["distance"] == pytest.approx(gaps) and found["z"]["distance"] is None
    small = spark.createDataFrame([(1, True), (1, True), (2, True), (1, False), (2, False), (2, False)], "v long, g boolean")
    assert group_distances(small, F.col("g"), ["v"], []).first()["distance"] == pytest.approx(1 / 3)


def test_correlations_of_values_and_of_missing_flags(spark):
    rng = np.random.default_rng(6)
    frame = pd.DataFrame({"a": rng.normal(1e9, 1, 500), "b": rng.normal(size=500), "c": 3.0})
    frame["d"] = frame["a"] * 2 + frame["b"]
    frame["e"] = frame["b"].where(frame.index % 3 > 0)
    frame["f"] = frame["b"].where(frame.index % 3 == 0)
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None).values.tolist(), "a double, b double, c double, d double, e double, f double").repartition(6)
    expected = frame.corr()
    for r in pairwise_pearson(df, list("abcde")).collect():
        if "c" in (r["col_a"], r["col_b"]):
            assert r["pearson"] is None
        else:
            assert r["pearson"] == pytest.approx(expected.loc[r["col_a"], r["col_b"]], abs=1e-7)
            assert r["rows"] == frame[[r["col_a"], r["col_b"]]].dropna().shape[0]
    assert [tuple(r) for r in missing_correlations(df).collect()] == [("e", "f", 0, -1.0)]
    flags = spark.createDataFrame([(None, None), (None, 1), (1, 1), (1, 1)], "p long, q long")
    assert missing_correlations(flags).first()["correlation"] == pytest.approx(0.57735, abs=1e-5)


def test_dummy_lists(spark):
    df = spark.createDataFrame([(1, "b", "é"), (None, "B", None), (3, None, "e")], "n long, s string, t string")
    coded, names = dummy_list(df, ["n"], ["s", "t"])
    assert names == ["n", "s_B", "s_b", "t_e", "t_é"]
    assert [r["features"] for r in coded.collect()] == [[1, 0, 1, 0, 1], [None, 1, 0, 0, 0], [3, 0, 0, 1, 0]]


def test_empty_tables_keep_a_row_for_every_column(spark):
    empty = spark.createDataFrame([], "a long, b string")
    assert [(r["column"], r["distinct_values"]) for r in distinct_counts(empty).collect()] == [("a", 0), ("b", 0)]
    assert approx_distinct_counts(empty).count() == 2
    assert [tuple(r) for r in describe_text(empty).collect()] == [("b", 0, 0, None, 0)]
    assert stratified_split(empty, ["a"], ["b"], 0.2, 1).count() == 0
