"""Work that later steps and later sessions find again.

Each step writes its tables and models to a fresh folder and then adds an entry
that says where they lie, so a half-written result is never found and concurrent
runs don't overwrite each other. The newest entry counts. Entries carry the state of the input
files (names, sizes, times), so that a step over changed input runs again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.session import job_folder, write_table
from uptake.sources.tables import table_path

__all__ = ["SavedWork", "input_version", "write_table"]

INPUTS = ("campaign_contacts", "mortgage_holders", "education_levels", "recode_rules", "feature_spec")
ENTRY = "at timestamp, version string, value string"


def input_version(spark: SparkSession, root: str) -> str:
    """A checksum of the input files' names, sizes and times; their content isn't read."""
    files = spark.read.format("binaryFile").load([table_path(root, name) for name in INPUTS])
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    row = files.agg(F.count("path").alias("n"), F.sum(mark).alias("h")).first()
    return f"{row['n']}:{row['h']}"


class SavedWork:
    """The saved steps of one input folder, as its files are now."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.home = job_folder(spark, root, "saved")
        self.version = input_version(spark, root)

    def find(self, step: str, any_version: bool = False) -> dict | None:
        """What the step's newest entry says; with ``any_version`` also for input that has changed since."""
        try:
            entries = self.spark.read.schema(ENTRY).parquet(f"{self.home}/{step}/*")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        if not any_version:
            entries = entries.where(F.col("version") == self.version)
        newest = entries.agg(F.max_by("value", "at")).first()[0]
        return json.loads(newest) if newest else None

    def keep(self, step: str, value: dict) -> dict:
        """Add an entry for a finished step."""
        entry = self.spark.range(1).select(
            F.current_timestamp().alias("at"), F.lit(self.version).alias("version"), F.lit(json.dumps(value)).alias("value"))
        entry.coalesce(1).write.parquet(f"{self.home}/{step}/{uuid.uuid4().hex}")
        return value
