"""Prepare a campaign from raw CSV exports without line numbers, aligned by place in the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.operators.quantiles import quantile
from uptake.plans.prepare import align_lines, cap_above, derive_features
from uptake.saved import write_table
from uptake.session import scratch_folder
from uptake.sources.rules import Config
from uptake.sources.tables import read_positioned_csv, write_csv


def prepare_csv_exports(spark: SparkSession, contacts: str, homes: str, config: Config) -> tuple[str, str]:
    """Write the labelled table and the unlabelled remainder of two folders of CSV files as CSV; their paths.

    Row k of one export is row k of the other, counted across each folder's files in the order of
    their names; what one export has more is left out. Both tables begin with that ``position``.
    """
    both = (read_positioned_csv(spark, path, table, P.KEY) for path, table in ((contacts, "campaign_contacts"), (homes, "mortgage_holders")))
    table = spark.read.parquet(write_table(derive_features(align_lines(*both), config), "joined-exports"))
    cap = quantile(table, "annual_salary", P.SALARY_CAP_Q)
    rows = table.select(F.col(P.KEY).alias("position"), *(cap_above(c, cap) if c == "annual_salary" else F.col(c) for c in table.columns if c != P.KEY))
    labelled, remainder = scratch_folder(spark, "labelled-csv"), scratch_folder(spark, "remainder-csv")
    write_csv(rows.where(F.col(P.LABEL).isNotNull()), labelled)
    write_csv(rows.where(F.col(P.LABEL).isNull()), remainder)
    return labelled, remainder


def read_prepared_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A written table with its types; fields are taken as they are, only empty ones are missing."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
