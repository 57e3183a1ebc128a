"""Ties, nulls, odd text and empty tables in the shared operators."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.operators.quantiles import order_statistics
from uptake.operators.splits import stratified_split
from uptake.operators.validation import validation_report
from uptake.plans.model import row_bounds, validate_prepared
from uptake.sources.tables import SCHEMAS, read_export_csv, write_csv


@pytest.mark.parametrize("values", [[0, 1] * 1000, [0] * 500 + [5] * 700 + [9] * 800, list(range(2000))])
def test_order_statistics_with_tiny_brackets_and_ties(spark, values):
    rows = spark.createDataFrame([(float(v),) for v in values], "v double")
    ranks = [0, 499, 500, 999, 1000, 1199, 1200, 1999]
    found = order_statistics(rows, "v", {0: (len(values), ranks)})
    assert [found[0, r] for r in ranks] == [np.sort(values)[r] for r in ranks]


def test_null_class_gets_its_share_of_the_test_part(spark):
    rows = spark.createDataFrame([(i, "a" if i < 50 else None) for i in range(100)], "id long, label string")
    split = stratified_split(rows, ["id"], ["label"], 0.2, 1)
    assert {(r["label"], r["count"]) for r in split.where("split = 'test'").groupBy("label").count().collect()} == {("a", 10), (None, 10)}


def test_numbers_as_text_are_checked_strictly(spark):
    rows = spark.createDataFrame([("1", "1d"), ("-2.5e3", "2"), (None, "3")], "good string, bad string")
    report = validation_report(rows, ["good", "bad"], ["good", "bad"], [], 1, 10).where("check = 'numeric'")
    assert {r[1]: r[3] for r in report.collect()} == {"good": True, "bad": False}


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    fields = SCHEMAS["mortgage_holders"]
    odd = 'Ann "hi", ok\nsecond line'
    row = {f.name: odd if f.dataType.simpleString() == "string" else i for i, f in enumerate(fields)}
    table = spark.createDataFrame([tuple(row[f.name] for f in fields)], fields)
    write_csv(table, str(tmp_path / "export"))
    assert read_export_csv(spark, str(tmp_path / "export"), "mortgage_holders").collect() == table.collect()


def test_row_bounds_come_from_the_session_or_the_call(spark, sf001):
    def verdict(**bounds):
        return validate_prepared(spark, sf001, **bounds).where(F.col("check") == "row_count").first()[3]

    assert verdict() and not verdict(max_rows=5)
    spark.conf.set("spark.uptake.maxRows", "7")
    try:
        assert row_bounds(spark)[1] == 7 and not verdict()
    finally:
        spark.conf.unset("spark.uptake.maxRows")
