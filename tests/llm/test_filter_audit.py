"""Filter interactions against applying the filters one after the other in plain Python."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from uptake.llm import filters

SCHEMA = "doc_id long, source string, text string, good boolean"


def plain_failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def audited(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    failed = filters.failed_filters(docs, F.col("source")).join(docs.select(F.col("doc_id").alias("doc"), "good").distinct(), "doc", "left")
    return filters.audit_filters(failed, "ABCDE", {"good_lost": F.col("good")}).collect()


def test_every_step_of_every_order(spark):
    rng = random.Random(4)
    words = ["alpha", "Beta", "GAMMA", "delta", "x#y", "é漢", "50%", *(f"word{i}" for i in range(60))]
    rows = [(i, rng.choice(["a", "b", None, ""]), " ".join(rng.choices(words[rng.choice([0, 7]) :], k=rng.choice([3, 45, 60, 90]))), rng.random() < 0.5) for i in range(150)]
    rows += [(1000 + i, rng.choice("ab"), rows[i % 7][2], False) for i in range(30)] + [(2000, "a", None, True), (2001, "b", "", None)]
    first = {}
    for i, _, text, _ in sorted(rows):
        first.setdefault(text or "", i)
    failures = {i: plain_failures(text or "") | {"E": first[text or ""] != i} for i, _, text, _ in rows}
    found = {(r["part"], r["filter_order"], r["step"]): r for r in audited(spark, rows)}
    parts = {p: [r for r in rows if (r[1] or "") == p] for p in ("a", "b", "")}
    assert len(found) == 3 * 120 * 5
    totals = {}
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if failures[r[0]][letter]]
                left = [r for r in left if not failures[r[0]][letter]]
                row = found[part, order, step]
                fails = [r for r in members if failures[r[0]][letter]]
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(gone), len(fails) - len(gone))
                assert row["good_lost"] == sum(bool(r[3]) for r in gone)
                assert row["unique_fails"] == sum(sum(failures[r[0]].values()) == 1 for r in fails)
                totals[part, letter] = totals.get((part, letter), 0) + len(gone)
    assert all(r["shapley"] == totals[part, order[step - 1]] for (part, order, step), r in found.items())


def test_odd_rows(spark):
    """Rows that share an id and a text are all first; those without an id are neither first nor repeats."""
    rows = [(1, "a", "same", None), (1, "a", "same", None), (2, "a", "same", None), (None, "a", "same", None), (3, "a", "w " * 30_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)).withColumn("failed", F.lit("x"))
    found = sorted((r["doc"] or 0, r["failed"]) for r in filters.failed_filters(docs, F.col("source")).collect())
    assert found == [(0, "A"), (1, "A"), (1, "A"), (2, "AE"), (3, "B")]
    assert audited(spark, []) == []
