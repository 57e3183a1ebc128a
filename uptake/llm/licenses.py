"""License notices in texts, found by diagonal voting.

Every pair of neighbouring words of every text is hashed and joined to the word
pairs of known license phrases and notices. A pair at word p of a text that is
pair q of a template votes for the diagonal p - q, the place where the template
would start. A phrase stands where one diagonal gets the votes of all its pairs.
A notice may have words added or left out, which moves the later votes to a
neighbouring diagonal: those are merged, and the merged span counts if it has
enough of the notice's pairs and isn't longer than the notice allows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.llm.words import words

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common notices, which may differ by a few words, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "licensed under the creative commons attribution noncommercial license": "cc-by-nc",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}
#: Diagonals so many words apart belong to one place of a notice.
SHIFT = 3
#: Share of a notice's word pairs that must be found.
LEAST_SHARE = 0.8


def _pairs(found: Column) -> Column:
    """A hash for each word and the word after it; the last word has one of its own."""
    return F.zip_with(found, F.slice(found, F.lit(2), F.greatest(F.size(found), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _templates(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """One row per word pair of each template: as many as the templates have words."""
    rows = [(text, label, exact) for kind, exact in ((phrases, True), (notices, False)) for text, label in kind.items()]
    if short := [text for text, _, _ in rows if len(re.findall(r"\S+", text)) < 2]:
        raise ValueError(f"a template needs two words at least: {short}")
    told = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "template int, words string, label string, exact boolean")
    pairs = told.withColumn("found", words(F.col("words"))).withColumn("needed", F.size("found") - 1)
    return pairs.select("template", "label", "exact", "needed", F.posexplode(_pairs(F.col("found"))).alias("at", "pair")).where("at < needed")


def license_votes(
    docs: DataFrame, text_column: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Places of templates: a row per text and diagonal with votes, and one without a template for every text.

    Keeps the columns of ``docs`` other than the text in ``_doc``. ``_row`` tells
    rows apart, so repeated rows and ids are separate texts.
    """
    kept = [c for c in docs.columns if c != text_column]
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_doc"), words(F.col(text_column)).alias("_words")
    ).select("_row", "_doc", F.size("_words").cast("long").alias("_n_words"), _pairs(F.col("_words")).alias("_pairs"))
    pairs = rows.select("_row", "_doc", "_n_words", F.posexplode_outer("_pairs").alias("_at", "_pair"))
    templates = F.broadcast(_templates(docs.sparkSession, phrases, notices))
    votes = (
        pairs.join(templates, pairs["_pair"] == templates["pair"], "left")
        .where("template is not null or coalesce(_at, 0) = 0")
        .select("_row", "_doc", "_n_words", "template", "label", "exact", "needed", "_at", (F.col("_at") - F.col("at")).alias("diagonal"))
        .repartition("_row")
    )
    places = votes.groupBy("_row", "_n_words", "template", "label", "exact", "needed", "diagonal").agg(
        F.first("_doc").alias("_doc"), F.count("*").alias("votes"), F.min("_at").alias("low"), F.max("_at").alias("high")
    )
    by_place = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_place) > SHIFT, F.lit(True))
    merged = Window.partitionBy("_row", "template", "_place")
    return places.withColumn("_apart", apart.cast("long")).withColumn("_place", F.sum("_apart").over(by_place)).select(
        "_row", "_doc", "_n_words", "label", "exact", "needed", "diagonal", "votes",
        F.sum("votes").over(merged).alias("merged_votes"),
        (F.max("high").over(merged) - F.min("low").over(merged) + 1).alias("merged_length"),
    )


def scan_licenses(
    docs: DataFrame, text_column: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """License phrases and notices of every text.

    Returns a row per row of ``docs`` with its columns but the text, in ``_doc``, and
    ``n_words``, ``n_phrases`` (places of phrases), ``first_word`` and ``last_word``
    (the first and last start of a phrase, from 0, else null), ``phrase_labels``
    and ``labels`` (sorted arrays, the second with the notices' labels) and ``score``, the largest
    found share of a template from a half up. Null and empty texts have no words and score 0; an
    empty table gives an empty result.
    """
    votes = license_votes(docs, text_column, phrases, notices)
    phrase = F.col("exact") & (F.col("votes") == F.col("needed"))
    fits = F.col("merged_length") <= F.col("needed") + SHIFT
    share = F.greatest(F.col("votes"), F.when(fits, F.least("merged_votes", "needed"))) / F.col("needed")
    enough = phrase | (~F.col("exact") & (share >= least_share))
    return votes.groupBy("_row").agg(
        F.first("_doc").alias("_doc"),
        F.first("_n_words").alias("n_words"),
        F.count_if(phrase).alias("n_phrases"),
        F.min(F.when(phrase, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(enough, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(enough | (~F.col("exact") & (share >= 0.5)), share)), F.lit(0.0)).alias("score"),
    ).drop("_row")
