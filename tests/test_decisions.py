"""Contact order, group rates and key search against plain Python on rows built here."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from uptake.plans import keys
from uptake.plans.model import predict


@pytest.mark.parametrize("n", [0, 1, 200])
def test_keys_match_counting_every_combination(spark, n):
    rng = random.Random(n)
    rows = [(rng.choice([None, "x", "", "y"]), rng.randint(0, 40), i // 2 if n == 200 else i, rng.choice([None, *range(300)])) for i in range(n)]
    names = list("abcd")
    found = {tuple(r["columns"]): tuple(r)[1:] for r in keys.key_report(spark.createDataFrame(rows, "a string, b long, c long, d long"), names).collect()}
    unique = set()
    for size in range(1, 5):
        for chosen in combinations(range(4), size):
            counts = Counter(tuple(r[c] for c in chosen) for r in rows)
            single = sum(v == 1 for v in counts.values())
            minimal = single == n and not any(set(u) < set(chosen) for u in unique)
            if single == n:
                unique.add(chosen)
            assert found[tuple(names[c] for c in chosen)] == (len(counts), single, max(counts.values(), default=0), minimal)


def test_combinations_are_counted_where_their_rows_lie(spark):
    cells = spark.range(3000).selectExpr("id % 500 as a", "id % 7 as b", "id % 11 as c", "1L as _n")
    sets = [("a",), ("a", "b"), ("a", "c"), ("a", "b", "c")]
    groups = keys.grouped_by_sets(cells.repartition(8, "a"), ["a", "b", "c"], sets, "a")
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert [r["count"] for r in groups.groupBy("_k").count().orderBy("_k").collect()] == [500, 3000, 3000, 3000]
