"""Declared schemas of the input tables and their readers.

Reading with a declared schema fixes the types once at the edge; later steps
never infer types again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.session import write_table

L, S, I = T.LongType(), T.StringType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CAMPAIGN_SCHEMA = _schema(
    ("line_no", L), ("participant_id", L), ("name_title", S), ("first_name", S), ("last_name", S),
    ("age", L), ("postcode", S), ("marital_status", S), ("education", S), ("job_title", S),
    ("occupation_level", L), ("education_num", L), ("familiarity_FB", L), ("view_FB", L),
    ("interested_insurance", L), ("company_email", S), ("created_account", S),
)

MORTGAGE_SCHEMA = _schema(
    ("line_no", L), ("full_name", S), ("dob", S), ("town", S), ("paye", S), ("salary_band", S),
    ("years_with_employer", L), ("months_with_employer", L), ("hours_per_week", L),
    ("capital_gain", L), ("capital_loss", L), ("new_mortgage", S), ("sex", S), ("religion", S),
    ("relationship", S), ("race", S), ("native_country", S), ("workclass", S),
    ("demographic_characteristic", L),
)

EDUCATION_LEVELS_SCHEMA = _schema(("education", S), ("education_order", I))

RECODE_RULES_SCHEMA = _schema(("rule_set", S), ("seq", I), ("pattern", S), ("label", S))

FEATURE_SPEC_SCHEMA = _schema(
    ("variable", S), ("role", S), ("position", I), ("levels", T.ArrayType(S, True)),
)

SCHEMAS = {
    "campaign_contacts": CAMPAIGN_SCHEMA,
    "mortgage_holders": MORTGAGE_SCHEMA,
    "education_levels": EDUCATION_LEVELS_SCHEMA,
    "recode_rules": RECODE_RULES_SCHEMA,
    "feature_spec": FEATURE_SPEC_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def campaign(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_contacts")


def mortgage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mortgage_holders")


# Whole fields that CSV exports use for a missing value (the common data-frame
# reader convention); a field equal to one of them is read as null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def read_export_csv(spark: SparkSession, path: str, name: str, missing: tuple[str, ...] = MISSING_TOKENS,
                    without: tuple[str, ...] = (), extra: tuple[Column, ...] = ()) -> DataFrame:
    """Read a CSV export with a header row into the declared schema of table ``name``.

    Every field is read as text first, the missing-value tokens become null,
    and each column is then cast to its declared type; text that does not
    parse as that type becomes null rather than failing the job. ``without`` names declared
    columns that the export lacks; ``extra`` columns of the scan are put in front. Fields may hold line
    breaks, so a file is read by one task: large exports come in several files.
    """
    schema = T.StructType([f for f in SCHEMAS[name].fields if f.name not in without])
    raw = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    if [c.lower() for c in raw.columns] != [f.name.lower() for f in schema.fields]:
        raise ValueError(f"{path}: columns {raw.columns} do not match the declared columns of {name}")
    out = list(extra)
    for source, field in zip(raw.columns, schema.fields):
        text = F.col(f"`{source}`")
        cleaned = F.when(text.isin(*missing) | text.isNull(), F.lit(None)).otherwise(text)
        out.append(cleaned.try_cast(field.dataType).alias(field.name))
    return raw.select(*out)


def read_positioned_csv(spark: SparkSession, path: str, name: str, position: str) -> DataFrame:
    """Read a CSV export that lacks its line numbers; ``position`` counts its rows from 0 across the files, by file name.

    The rows are written once with their file and their order within it. The driver
    gets one count for each file, from which the files' first positions follow.
    """
    place = (F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    rows = read_export_csv(spark, path, name, without=(position,), extra=place)
    rows = spark.read.schema(rows.schema).parquet(write_table(rows, f"positioned-{name}"))
    files = rows.groupBy("_file").agg(F.count("*").alias("n"), F.min("_id").alias("first")).orderBy("_file").collect()
    starts, before = [], 0
    for file in files:
        starts.append((file["_file"], before - file["first"]))
        before += file["n"]
    table = spark.createDataFrame(starts, "_file string, _start long")
    counted = rows.join(F.broadcast(table), "_file").withColumn(position, F.col("_id") + F.col("_start"))
    return counted.select(position, *(c for c in rows.columns if c not in ("_file", "_id")))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header row, replacing what was there; nulls as empty fields, quotes doubled.

    Spaces around values are kept (Spark's writer trims them by default).
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
