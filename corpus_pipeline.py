"""Prepare a text corpus for training: drop toxic documents and near copies, mask personal data, pack.

``STAGES`` lists the steps in order. Each takes the session, the documents the
step before it kept, and the folder of tables; each result is written to the
shared checkpoint folder and read back, so a lost executor repeats one step at most.

Null texts count as empty ones, which are copies of each other: one of them stays. Where
labels are too few to learn from, no document counts as toxic. Further columns are carried along
up to packing. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import packing, personal, simhash, toxicity
from uptake.llm.components import written
from uptake.llm.queries import MAX_BITS, SHINGLE_WORDS, TOXIC_SCORE, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the toxicity model doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, root, docs), threshold=TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first_copies(docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; the number of characters, where there is one, follows the new text."""
    masked = personal.mask_personal(docs, personal.train_on(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and deal their pieces out to training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
