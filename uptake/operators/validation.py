"""Checks of a prepared table against its declared column list.

All value checks run in one aggregate over the table; the report has one row
per check and is small (bounded by the number of declared columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators.aggregates import NUMERIC_TYPES

REPORT_SCHEMA = "check string, column string, observed string, passed boolean"


#: A number as text: digits with an optional sign, decimal point and exponent.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _is_numeric_type(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NUMERIC_TYPES)


def validation_report(df: DataFrame, columns: Sequence[str], numeric: Sequence[str], categorical: Sequence[str],
                      min_rows: int = 1, max_rows: int = 1_000_000) -> DataFrame:
    """One row per check: column presence, row count within ``(min_rows, max_rows)``, types.

    'numeric' passes when every non-null value is a number: numeric-typed
    columns pass outright, text columns pass when every non-null value casts
    to a double. 'categorical' passes when the column is not numeric-typed.
    """
    spark: SparkSession = df.sparkSession
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    text_numeric = [c for c in numeric if c in present and not _is_numeric_type(df, c)]
    for i, c in enumerate(text_numeric):
        bad = F.col(c).isNotNull() & ~F.trim(F.col(c).cast("string")).rlike(NUMBER)
        aggs.append(F.count_if(bad).alias(f"_bad{i}"))
    row = df.agg(*aggs).first()
    rows: list[tuple] = []
    for c in columns:
        rows.append(("column", c, "present" if c in present else "missing", c in present))
    n = row["_rows"]
    rows.append(("row_count", None, str(n), min_rows < n < max_rows))
    for c in numeric:
        if c not in present:
            rows.append(("numeric", c, "missing", False))
        elif c in text_numeric:
            bad = row[f"_bad{text_numeric.index(c)}"]
            rows.append(("numeric", c, f"{bad} non-numeric values", bad == 0))
        else:
            rows.append(("numeric", c, df.schema[c].dataType.simpleString(), True))
    for c in categorical:
        if c not in present:
            rows.append(("categorical", c, "missing", False))
        else:
            rows.append(("categorical", c, df.schema[c].dataType.simpleString(), not _is_numeric_type(df, c)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def all_passed(report: DataFrame) -> bool:
    return report.where(~F.col("passed")).limit(1).count() == 0


def declared_columns(df: DataFrame, keys: Sequence[str], declared: Sequence[str]) -> list[str]:
    """Keys and declared columns, in the table's own column order."""
    wanted = set(keys) | set(declared)
    return [c for c in df.columns if c in wanted]


def empty_like(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = [df.schema[c] for c in columns]
    return df.sparkSession.createDataFrame([], T.StructType(fields))
