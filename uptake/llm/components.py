"""Connected components of an undirected graph, as Spark joins and grouped minima.

Alternates two contractions until nothing changes: every node hands its larger
neighbours to its smallest one, then every node hands all its smaller
neighbours to the smallest. Both keep components intact and turn each of them
into a star around its smallest node in a logarithmic number of passes. Each
pass writes its edges to the shared checkpoint folder, so a lost executor costs
one pass at most and no plan grows with the number of passes. Nodes with very
many edges, such as the smallest of a large group, are joined apart, so that their
edges stay spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import scratch_folder


#: Setting that makes Spark delete the shuffle files of a query at its end, rather than at a later clean-up.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """Write a table to a fresh shared folder and read it back: cuts the lineage.

    ``free_shuffles`` deletes the write's shuffle files as soon as it is done, for large ones.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, job)
    schema = df.schema
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those whose ``key`` has the lowest hashes.

    The hashes alone are ranked first, so that no task gathers more rows than it returns.
    """
    order = F.xxhash64(F.col(key), F.lit(3))
    last = rows.select(order.alias("o")).orderBy("o").limit(most).agg(F.max("o")).first()[0]
    return rows.where(order <= F.lit(last)).limit(most)


#: Values that the sketch of frequent nodes tracks, and most nodes that are joined apart.
TRACKED, MOST_HUBS = 10_000, 1_000


def _frequent(counts: list | None, edges: int, parts: int) -> list[int]:
    """Nodes with more edges than a task's even share; a wrong estimate changes no result."""
    return [x["item"] for x in counts or [] if x["count"] * parts > edges]


def _with_smallest(edges: DataFrame, smallest: DataFrame, hubs: list[int]) -> DataFrame:
    """``edges`` with ``m``, the smallest neighbour of ``a``; the few hubs' are broadcast."""
    if not hubs:
        return edges.join(smallest, "a")
    hub = F.col("a").isin(hubs)
    return edges.where(hub).join(F.broadcast(smallest.where(hub)), "a").union(edges.where(~hub).join(smallest.where(~hub), "a"))


def _to_smallest_all(edges: DataFrame, hubs: list[int]) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _with_smallest(both.where("b > a"), smallest, hubs).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smallest_below(edges: DataFrame, hubs: list[int]) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = _with_smallest(edges, smallest, hubs).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every node of an edge to the smallest node it can reach: ``(node, component)``, both long.

    Edges with a null end and loops are ignored; repeated and reversed edges
    count once. Nodes without edges to others don't appear. No edges: no rows.
    """
    ends = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    current = written(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = None
    while True:
        row = current.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h"),
            *(F.expr(f"approx_top_k({c}, {MOST_HUBS}, {TRACKED})").alias(f"most_{c}") for c in "ab"),
        ).first()
        if row["n"] == 0 or (row["n"], row["h"]) == seen:
            break
        seen = (row["n"], row["h"])
        # The first step joins on smaller ends, the second on larger ones; the first keeps how many edges these have.
        small, large = (_frequent(row[f"most_{c}"], row["n"], parts) for c in "ba")
        current = written(_to_smallest_below(_to_smallest_all(current, small), large), "edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
