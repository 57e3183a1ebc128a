"""Binary classification metrics from one aggregate.

The four confusion cells are counted in a single pass with partial
aggregation; every metric is then an expression over those four numbers, so
metrics of any table size cost one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = ("tp", "fp", "fn", "tn")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f_beta(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    """(1+b^2)TP / ((1+b^2)TP + b^2 FN + FP), 0 when the denominator is 0."""
    b2 = float(beta) ** 2
    num = F.lit(1.0 + b2) * tp
    return _ratio(num, num + F.lit(b2) * fn + fp)


def confusion_cells(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: rows, tp, fp, fn, tn for positive class 1."""
    y, p = F.col(label), F.col(predicted)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )


def metric_columns(cells: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, f1 and f2 to a table of confusion cells."""
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    return cells.select(
        "*",
        _ratio(tp + tn, rows).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        f_beta(tp, fp, fn, 1.0).alias("f1"),
        f_beta(tp, fp, fn, 2.0).alias("f2"),
    )


def binary_metrics(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: rows, the four cells and accuracy, precision, recall, f1, f2."""
    return metric_columns(confusion_cells(df, label, predicted))


def confusion_matrix(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Exactly four rows (label, predicted, rows) for {0, 1} x {0, 1}, empty cells 0."""
    cells = confusion_cells(df, label, predicted)
    entries = [
        F.struct(F.lit(y).alias("label"), F.lit(p).alias("predicted"), F.col(c).alias("rows"))
        for y, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ]
    return cells.select(F.explode(F.array(*entries)).alias("_e")).select("_e.label", "_e.predicted", "_e.rows")
