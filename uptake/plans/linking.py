"""Find campaign customers in the mortgage export by name and age, for exports that don't run line by line.

Lines are counted by name and age first. A common name has as many cells as there are
ages, however many people bear it, and all that linking needs are these counts: no two lines
are ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.functions import first_name, last_name
from uptake.plans.audits import computed_age
from uptake.plans.prepare import distinct_contacts
from uptake.sources.tables import mortgage

CELL = ["first", "last", "years"]


def _person(line: Column, first: Column, last: Column, age: Column) -> list[Column]:
    return [line.alias("line"), F.lower(F.trim(first)).alias("first"), F.lower(F.trim(last)).alias("last"), age.cast("long").alias("years")]


def _reachable(cells: DataFrame, years: int) -> DataFrame:
    """For every name and age the lines whose age differs by at most ``years``: how many, and one of them."""
    ages = F.explode(F.sequence(F.col("years") - years, F.col("years") + years))
    spread = cells.select("first", "last", ages.alias("years"), "lines", "line", F.col("years").alias("own"))
    return spread.groupBy(*CELL).agg(F.sum("lines").alias("near"), F.min(F.struct("line", "own")).alias("one"))


def link_people(contacts: DataFrame, homes: DataFrame, years: int = 2) -> DataFrame:
    """``(line, candidates, matched)`` for each row of ``contacts``.

    Both tables have ``line, first, last, years``. Rows are candidates for each other when
    both names agree and the ages differ by at most ``years``; ``matched`` is set where
    the two are each other's only one. Null or empty names and null ages have no candidates.
    """
    known = "first <> '' and last <> '' and years is not null"
    sides = [df.where(known).groupBy(*CELL).agg(F.count("*").alias("lines"), F.min("line").alias("line")) for df in (contacts, homes)]
    near_contacts, near_homes = (_reachable(cells, years) for cells in sides)
    found = near_homes.select(*CELL, "near", F.when(F.col("near") == 1, F.col("one")).alias("one"))
    back = near_contacts.select("first", "last", F.col("years").alias("own"), F.col("near").alias("rivals"))
    cells = (sides[0].select(*CELL).join(found, CELL).withColumn("own", F.col("one.own"))
             .join(back, ["first", "last", "own"], "left")
             .select(*CELL, "near", F.when(F.col("rivals") == 1, F.col("one.line")).alias("matched")))
    return contacts.join(cells, CELL, "left").select("line", F.coalesce("near", F.lit(0)).alias("candidates"), "matched")


def link_customers(spark: SparkSession, root: str, years: int = 2) -> DataFrame:
    """Each campaign line's candidates among the mortgage lines, and its match where both have only each other."""
    contacts = distinct_contacts(spark, root).select(*_person(F.col(P.KEY), F.col("first_name"), F.col("last_name"), F.col("age")))
    homes = mortgage(spark, root).select(*_person(F.col(P.KEY), first_name("full_name"), last_name("full_name"), computed_age("dob")))
    return link_people(contacts, homes, years).select(F.col("line").alias(P.KEY), "candidates", F.col("matched").alias("matched_line_no"))
