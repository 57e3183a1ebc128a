"""Repeated passages against a table of all windows in plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.llm import passages

LEAST = 50


def plain_cut(rows):
    """Text left of each row, in order, and how many runs went."""
    data = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, d in data:
        for k in range(len(d) - LEAST + 1 if i is not None else 0):
            w = d[k : k + LEAST]
            first[w] = min(first.get(w, i), i)
    for i, d in data:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - LEAST + 1 if i is not None else 0):
            if first[d[k : k + LEAST]] < i:
                gone[k : k + LEAST] = True
        yield i, len(d), bytes(b for b, g in zip(d, gone) if not g), int((gone[1:] < gone[:-1]).sum())


def made_texts(n, seed):
    """Random prose with shared passages of many lengths, copies, runs of one letter and repeats within a text."""
    rng = random.Random(seed)
    letters = "abcdefgh é漢.\n"
    shared = ["".join(rng.choices(letters, k=rng.randint(40, 400))) for _ in range(12)] + ["a" * 300, "ab" * 90, " " * 120]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(shared)
            a = rng.randint(0, len(passage) // 2)
            parts += ["".join(rng.choices(letters, k=rng.randint(0, 80))), passage[a : a + rng.randint(30, 400)]]
        texts.append("".join(parts))
    return texts + texts[: n // 10]


def check(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("mark", F.lit("x")).withColumn("kept", F.lit(1))
    found = passages.cut_repeated_passages(table, least=LEAST, **options).collect()
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in found)
    left = [(r["doc_id"], r["n_bytes"], bytes(r["kept"]), r["n_spans"]) for r in found]
    assert sorted(left, key=repr) == sorted(plain_cut(rows), key=repr)


@pytest.mark.parametrize("crowded", [passages.CROWDED, 3], ids=["suffix arrays", "crowded keys"])
def test_cuts_match_all_windows(spark, crowded):
    texts = made_texts(150, 3)
    check(spark, list(enumerate(texts)), crowded=crowded)


def test_odd_rows(spark):
    long = "A sentence that is long enough to count as a passage, surely. " * 3
    check(spark, [(1, None), (2, ""), (3, long), (3, long), (3, "other " + long), (4, "x" + long), (None, long), (5, long), (6, "w" * 9000), (7, "w" * 70)])
    assert passages.cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order_and_keys():
    rng = np.random.default_rng(2)
    for letters in (2, 4, 200):
        data = rng.integers(0, letters, 3000).astype(np.uint8)
        order = passages.suffix_array(data, LEAST)
        assert sorted(order.tolist()) == list(range(3000))
        tails = [(data[i : i + LEAST].tobytes()) for i in order]
        assert tails == sorted(tails)
    text = bytes(data[:500])
    keys = passages.window_keys(np.frombuffer(b"some other bytes" + text, np.uint8), LEAST)
    assert (keys[16:] == passages.window_keys(np.frombuffer(text, np.uint8), LEAST)).all()


def test_texts_that_share_less_than_a_passage(spark):
    rng = random.Random(8)
    almost = "".join(rng.choices("abcdefgh", k=LEAST - 1))
    check(spark, [(i, f"{i}" * 60 + almost + f"{i}" * 60) for i in range(1, 5)])
