"""How quality filters work together: what each removes in every order of applying them.

Documents with the same set of failed filters behave alike in every order, so Spark
counts them by that set, a handful of cells for each part of the corpus. A walk in
Gray code then visits every subset of filters, switching one filter at a time: each cell keeps
how many active filters it fails, and only cells whose number leaves or reaches zero
change the running survivors. The survivors of all subsets are kept, and any step of any
order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"[^\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of one text, by letter.

    A: under 50 words. B: under 65 different words in 100. C: over 5 capitals A-Z in 100
    characters. D: a character that marks code or tables. A null text counts as empty: it
    fails A only.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    return {
        "A": n < 50,
        "B": 100 * distinct < 65 * n,
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(
    docs: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text", repeats: str = "E"
) -> DataFrame:
    """One row ``(doc, part, failed)`` per document, ``failed`` being the letters of its failed filters.

    Besides the filters of ``text_failures``, a document fails ``repeats`` if a smaller id has
    the very same text, in any part. Texts are compared by SHA-256. Rows without an id
    never count as repeats, nor make others one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    letters = F.concat(*(F.when(bad, letter).otherwise("") for letter, bad in text_failures(text).items()))
    judged = written(
        docs.select(F.col(id_column).alias("doc"), part.alias("part"), letters.alias("letters"), F.unhex(F.sha2(text, 256)).alias("digest")),
        "judged-texts",
    )
    # The digest alone may belong to very many rows; with the smallest id it names few.
    firsts = judged.where("doc is not null").groupBy("digest").agg(F.min("doc").alias("doc")).withColumn("first", F.lit(True))
    again = F.col("doc").isNotNull() & F.col("first").isNull()
    return judged.join(firsts, ["digest", "doc"], "left").select(
        "doc", "part", F.concat("letters", F.when(again, repeats).otherwise("")).alias("failed")
    )


def subset_survivors(cells: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Rows that pass every filter of a subset, for all subsets as bit masks.

    ``cells`` holds the failed filters of each cell as a bit mask, ``counts`` one
    or more counts for each cell.
    """
    active = np.zeros(len(cells), np.int64)
    running, subset = counts.sum(0), 0
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = running
    for step in range(1, 1 << filters):
        switched = step & -step
        subset ^= switched
        fails = (cells & switched) > 0
        if subset & switched:
            running = running - counts[fails & (active == 0)].sum(0)
            active[fails] += 1
        else:
            active[fails] -= 1
            running = running + counts[fails & (active == 0)].sum(0)
        states[subset] = running
    return states


def filter_orders(names: Sequence[str]) -> pd.DataFrame:
    """Every step of every order: the filters before it and its own filter, as bit masks."""
    rows = [
        ("".join(order), step, sum(1 << names.index(f) for f in order[: step - 1]), names.index(order[step - 1]))
        for order in permutations(names)
        for step in range(1, len(names) + 1)
    ]
    return pd.DataFrame(rows, columns=["filter_order", "step", "before", "filter"])


def audit_filters(failed: DataFrame, names: Sequence[str], lost: Mapping[str, Column], part: str = "part") -> DataFrame:
    """What each filter removes at each step of each order, within each part.

    ``failed`` has a row per document with ``part`` and ``failed``, the names (one
    letter each) of the filters it fails. ``lost`` names further counts, of removed rows
    for which a condition holds. Returns ``part, filter_order, step`` and counts: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fails this filter, but was removed
    earlier), ``unique_fails`` (fails only this one), those of ``lost``, and ``shapley``, what
    the filter removes summed over all orders. Rows without a part count as part ''. An empty table gives
    no rows.
    """
    names = list(names)
    mask = sum((F.contains(F.col("failed"), F.lit(n)).cast("int") * (1 << k) for k, n in enumerate(names)), F.lit(0))
    tallies = [F.count("*").alias("rows"), *(F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in lost.items())]
    cells = failed.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("cell")).agg(*tallies)
    steps, marks = filter_orders(names), list(lost)

    def report(frame: pd.DataFrame) -> pd.DataFrame:
        cell, counts = frame["cell"].to_numpy(), frame[["rows", *marks]].to_numpy(np.int64)
        states = subset_survivors(cell, counts, len(names))
        before, at = steps["before"].to_numpy(), steps["filter"].to_numpy()
        after = before | (1 << at)
        gone = states[before] - states[after]
        fails = np.array([counts[(cell >> k) & 1 == 1, 0].sum() for k in range(len(names))])
        alone = np.array([counts[cell == 1 << k, 0].sum() for k in range(len(names))])
        shapley = np.zeros(len(names), np.int64)
        np.add.at(shapley, at, gone[:, 0])
        out = steps[["filter_order", "step"]].assign(
            part=frame["part"].iloc[0], kept=states[after, 0], removed=gone[:, 0], redundant=fails[at] - gone[:, 0],
            unique_fails=alone[at], shapley=shapley[at],
        )
        return out.assign(**{name: gone[:, k + 1] for k, name in enumerate(marks)})[columns]

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley"]
    types = {"part": "string", "filter_order": "string", "step": "int"}
    return cells.groupBy("part").applyInPandas(report, ", ".join(f"{c} {types.get(c, 'long')}" for c in columns))
