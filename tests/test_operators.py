"""Operators against brute-force Python on small built tables with nulls, copies and ties."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from uptake.operators import aggregates as A
from uptake.operators import profiling as R
from uptake.operators.metrics import binary_metrics, confusion_matrix
from uptake.operators.ordinal import row_ordinal
from uptake.operators.quantiles import column_quantiles, quantiles
from uptake.operators.splits import stratified_split


@pytest.fixture(scope="module")
def numbers(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = rng.choice(["a", "b", "c"])
        v = None if i % 17 == 0 else float(rng.choice([1, 1, 1, 2, 3, rng.randint(-50, 50), 10**9]))
        rows.append((i, g, v))
    rows.append((3000, "empty", None))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_exact_quantiles_match_numpy(numbers):
    pdf = numbers.toPandas()
    probs = [0.0, 0.025, 0.25, 0.5, 0.75, 0.975, 1.0]
    got = quantiles(numbers, "v", probs, by="g")
    for g, part in pdf.groupby("g"):
        vals = part["v"].dropna().to_numpy()
        for p in probs:
            if len(vals) == 0:
                assert got[g][p] is None
            else:
                assert got[g][p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-9)


def test_column_quantiles_of_stacked_columns(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (2, 5), (9, 7)], "a long, b long")
    got = column_quantiles(df, ["a", "b"], [0.5])
    assert got["a"][0.5] == 2.0 and got["b"][0.5] == 5.0


def test_row_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7 % 2000).alias("k"))
    out = row_ordinal(df, "k", "pos", partitions=5).collect()
    assert sorted(r["pos"] for r in out) == list(range(2000))
    assert all(r["pos"] == r["k"] for r in out)


def test_stratified_split_sizes_and_determinism(spark):
    rows = [(i, 1 if i % 13 == 0 else 0) for i in range(1000)] + [(1000, None), (1001, None)]
    df = spark.createDataFrame(rows, "key long, label int")
    one = stratified_split(df, ["key"], ["label"], 0.2, seed=42)
    two = stratified_split(df.repartition(7), ["key"], ["label"], 0.2, seed=42)
    a = {r["key"]: r["split"] for r in one.collect()}
    b = {r["key"]: r["split"] for r in two.collect()}
    assert a == b and len(a) == len(rows)
    test = sum(1 for v in a.values() if v == "test")
    assert test == math.ceil(0.2 * len(rows))
    pos = [k for k, _ in rows if k % 13 == 0 and k < 1000]
    pos_test = sum(1 for k in pos if a[k] == "test")
    assert abs(pos_test - 0.2 * len(pos)) <= 1
    other = {r["key"]: r["split"] for r in stratified_split(df, ["key"], ["label"], 0.2, seed=7).collect()}
    assert other != a


def test_binary_metrics_brute_force(spark):
    pairs = [(1, 1)] * 5 + [(1, 0)] * 3 + [(0, 1)] * 4 + [(0, 0)] * 10
    df = spark.createDataFrame(pairs, "y int, p int")
    m = binary_metrics(df, "y", "p").first().asDict()
    tp, fn, fp, tn = 5, 3, 4, 10
    precision, recall = tp / (tp + fp), tp / (tp + fn)
    f2 = 5 * precision * recall / (4 * precision + recall)
    assert m["recall"] == pytest.approx(recall)
    assert m["precision"] == pytest.approx(precision)
    for key in m:
        if key.lower() in ("f2", "f2_score"):
            assert m[key] == pytest.approx(f2)
    cells = {(r["label"], r["predicted"]): r["rows"] for r in confusion_matrix(df, "y", "p").collect()}
    assert cells == {(1, 1): tp, (1, 0): fn, (0, 1): fp, (0, 0): tn}


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, None), ("b", 1)], "s string, n long")
    got = {r["column"]: r["distinct_values"] for r in A.distinct_counts(df).collect()}
    assert got == {"s": 3, "n": 2}


# ------------------------------------------------------------------ profiling

@pytest.fixture(scope="module")
def messy(spark):
    # Made-up rows for the test: repeated rows, nulls, empty text, accents, a constant column.
    rows = [
        (1, "Zoë", 10, 0, "k"), (1, "Zoë", 10, 0, "k"), (2, "", 0, 0, "k"), (3, None, None, 5, "k"),
        (4, "ab  c", 40, 0, "k"), (5, "abc", 20, None, "k"), (6, "ä", 30, 0, "k"), (7, None, 100, 0, "k"),
    ]
    return spark.createDataFrame(rows, "id long, name string, x long, z long, const string")


def test_overview(messy):
    r = R.overview(messy, "t").first()
    pdf = messy.toPandas()
    assert r["rows"] == len(pdf) and r["columns"] == 5
    assert r["missing_cells"] == int(pdf.isna().sum().sum())
    assert r["duplicate_rows"] == int(pdf.duplicated().sum())


def test_column_profile_moments(messy):
    prof = {r["column"]: r for r in R.column_profile(messy).collect()}
    v = messy.toPandas()["x"].dropna().astype(float)
    x = prof["x"]
    assert x["kind"] == "numeric" and x["missing"] == 1 and x["distinct"] == 6
    assert x["zeros"] == 1 and x["zeros_share"] == pytest.approx(1 / 8)
    assert x["mean"] == pytest.approx(v.mean()) and x["variance"] == pytest.approx(v.var())
    assert x["skewness"] == pytest.approx(v.skew()) and x["kurtosis"] == pytest.approx(v.kurt())
    assert x["iqr"] == pytest.approx(v.quantile(0.75) - v.quantile(0.25))
    assert x["mad"] == pytest.approx((v - v.median()).abs().median())
    assert prof["name"]["kind"] == "text" and prof["name"]["mean"] is None
    assert prof["name"]["distinct"] == 5


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0,), (10,), (5,), (9,), (None,), (1,)], "v long")
    rows = R.histograms(df, ["v"], bins=10).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["rows"] for r in rows) == 5
    assert rows[9]["rows"] == 2 and rows[5]["rows"] == 1 and rows[1]["rows"] == 1
    const = R.histograms(spark.createDataFrame([(3,), (3,)], "v long"), ["v"]).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["rows"]) for r in const] == [(0, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "v long")
    assert R.histograms(empty, ["v"]).count() == 0


def test_text_lengths_and_chars(messy):
    lengths = R.text_lengths(messy, "t", ["name"]).first()
    vals = [s for s in messy.toPandas()["name"] if s is not None]
    lens = sorted(len(s) for s in vals)
    assert lengths["values"] == len(vals) and lengths["empty"] == 1
    assert lengths["max_length"] == max(lens) and lengths["median_length"] == float(np.median(lens))
    chars = {r["character"]: (r["occurrences"], r["values"]) for r in R.char_counts(messy, "t", ["name"]).collect()}
    expected = {}
    for s in vals:
        for ch in s:
            occ, _ = expected.get(ch, (0, 0))
            expected[ch] = (occ + 1, expected.get(ch, (0, 0))[1])
        for ch in set(s):
            expected[ch] = (expected[ch][0], expected[ch][1] + 1)
    assert chars == expected


def test_missing_patterns_and_pairs(messy):
    pats = {tuple(r["pattern"]): r["lines"] for r in R.missing_patterns(messy).collect()}
    assert pats == {(): 5, ("name", "x"): 1, ("z",): 1, ("name",): 1}
    cells = R.binned_pairs(messy, "x", "z", 10, ("xb", "zb")).collect()
    assert sum(r["lines"] for r in cells) == 6


def test_top_k_per_group_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice("pq"), rng.randint(0, 500), rng.randint(1, 30)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, v long, c long").dropDuplicates(["g", "v"])
    got = R.top_k_per_group(df, "g", [F.desc("c"), F.asc("v")], 7, buckets=8).collect()
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        exp = part.sort_values(["c", "v"], ascending=[False, True]).head(7)
        mine = sorted([r for r in got if r["g"] == g], key=lambda r: r["rank"])
        assert [r["v"] for r in mine] == list(exp["v"])


def test_pearson_constant_and_pairwise_complete(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, 4, 5), (3, 7, None), (None, 1, 5), (4, 8, 5)], "a long, b long, c long")
    got = {(r["col_a"], r["col_b"]): (r["rows"], r["pearson"]) for r in R.pairwise_pearson(df, ["a", "b", "c"]).collect()}
    pdf = df.toPandas()
    assert got[("a", "b")][0] == 4
    assert got[("a", "b")][1] == pytest.approx(pdf[["a", "b"]].dropna().corr().iloc[0, 1])
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None and got[("a", "a")][1] == 1.0


def test_cramers_v_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("xyz"), rng.choice("uv"), rng.choice(["m", None])) for _ in range(400)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = {(r["col_a"], r["col_b"]): r["v"] for r in R.cramers_v(df, ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    d = pdf[["a", "b"]]
    ct = pd.crosstab(d["a"], d["b"]).to_numpy(dtype=float)
    n = ct.sum()
    r, k = ct.shape
    e = ct.sum(1, keepdims=True) * ct.sum(0, keepdims=True) / n
    chi2 = ((ct - e) ** 2 / e).sum()
    phi2 = max(0.0, chi2 / n - (k - 1) * (r - 1) / (n - 1))
    rc, kc = r - (r - 1) ** 2 / (n - 1), k - (k - 1) ** 2 / (n - 1)
    assert got[("a", "b")] == pytest.approx(math.sqrt(phi2 / min(rc - 1, kc - 1)))
    assert got[("a", "c")] is None


def test_rank_correlations_match_pairwise_brute_force(spark):
    from uptake.operators.ranks import rank_correlations

    rng = random.Random(11)
    rows = []
    for _ in range(150):
        a = rng.choice([None, 1, 2, 3, 3, 3, rng.randint(0, 40)])
        b = rng.choice([5.0, 5.0, rng.random() * 10, None])
        d = a * 2 + rng.randint(0, 3) if a is not None else None
        rows.append((a, b, 7, d))
    df = spark.createDataFrame(rows, "a long, b double, c long, d long")
    got = {(r["col_a"], r["col_b"]): r for r in rank_correlations(df, ["a", "b", "c", "d"]).collect()}
    pdf = pd.DataFrame(rows, columns=list("abcd"))
    cols = list("abcd")
    for i, p in enumerate(cols):
        for q in cols[i + 1:]:
            part = pdf[[p, q]].dropna().astype(float)
            x, y = part[p].to_numpy(), part[q].to_numpy()
            n = len(x)
            s = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i in range(n) for j in range(i + 1, n))
            n0 = n * (n - 1) / 2
            n1 = sum(c * (c - 1) / 2 for c in np.unique(x, return_counts=True)[1])
            n2 = sum(c * (c - 1) / 2 for c in np.unique(y, return_counts=True)[1])
            g = got[(p, q)]
            assert g["rows"] == n
            if n0 - n1 > 0 and n0 - n2 > 0:
                assert g["kendall"] == pytest.approx(s / math.sqrt((n0 - n1) * (n0 - n2)), abs=1e-12)
                rx, ry = part[p].rank().to_numpy(), part[q].rank().to_numpy()
                assert g["spearman"] == pytest.approx(np.corrcoef(rx, ry)[0, 1], abs=1e-12)
            else:
                assert g["kendall"] is None and g["spearman"] is None


def test_characters_are_counted_in_one_scan(spark):
    table = spark.createDataFrame([("añ漢a",), ("𝄞a",), ("",), (None,)], "name string")
    found = R.char_counts(table, "t")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    assert {r["character"]: (r["occurrences"], r["values"]) for r in found.collect()} == {"a": (3, 2), "ñ": (1, 1), "漢": (1, 1), "𝄞": (1, 1)}


def test_rank_pairs_are_split_along_the_column_with_fewer_values(spark):
    from uptake.operators.ranks import pair_cells

    cells, pairs = pair_cells(spark.range(300).selectExpr("id as many", "id % 3 as few"), ["many", "few"])
    assert pairs == [("many", "few")]
    assert cells.select("x").distinct().count() == 3 and cells.select("y").distinct().count() == 300


def test_tree_statistics_of_all_cores_fit_an_executor():
    from uptake.presets import TREE_TRAINING

    cores, heap_mb = 4, 6000
    assert 2 * cores * TREE_TRAINING["maxMemoryInMB"] <= heap_mb / 2


def test_splits_count_few_hash_buckets(spark):
    from uptake.operators.splits import BUCKET_SHIFT, hash_order

    buckets = spark.range(100_000).select(F.shiftright(hash_order(1, ["id"]), BUCKET_SHIFT)).distinct().count()
    assert buckets <= 2 ** 14


def test_second_split_reads_the_written_first_one(spark):
    from uptake.plans.model import assign_parts

    rows = assign_parts(spark.range(100).selectExpr("id as line_no", "cast(id % 9 = 0 as int) as created_account"))
    assert rows.count() == 100
    assert rows.inputFiles() and all("holdout-parts" in file for file in rows.inputFiles())
