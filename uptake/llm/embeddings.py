"""Near-duplicate vectors by Euclidean p-stable hashing.

For vectors of length 1 a cosine is a distance. Random projections, cut into
steps of a fixed width, send near vectors to the same step more often than far
ones; a bucket is a run of such steps, and several tables of buckets make up for
near vectors that one table parts. In each bucket short sketches are compared
first: a bit for the side of a random plane on which a vector lies. Only vectors
whose sketch is near another's are sent to the bucket themselves and compared
exactly. They carry their buckets in earlier tables, so a pair that meets often
is counted in the first table only, and pairs needn't be written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.buckets import meetings, smallest_linked, whole_groups
from uptake.llm.components import connected_components, written

#: Step of a projection.
WIDTH = 2.0
#: Unlike vectors that may share a vector's bucket, on average, in one table.
CHANCE_MATES = 100
#: Bits of a sketch, and standard deviations by which a linked pair's differing bits may exceed their mean.
SKETCH_BITS, SKETCH_SLACK = 256, 7


def collision_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that one projection puts two vectors at this distance into the same step."""
    c = width / distance
    return math.erf(c / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def table_sizes(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Projections per bucket and number of tables that find a pair at the threshold with this chance."""
    far = collision_chance(math.sqrt(2))
    near = collision_chance(math.sqrt(max(2 - 2 * threshold, 1e-6)))
    projections = max(2, round(math.log(max(rows / CHANCE_MATES, 1)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near**projections))


def buckets_of(vectors: np.ndarray, projections: int, tables: int, seed: int = 5) -> np.ndarray:
    """The bucket of each vector in each table, as 32-bit hashes."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    lines = rng.standard_normal((vectors.shape[1], projections * tables))
    steps = np.floor((vectors @ lines + rng.uniform(0, WIDTH, projections * tables)) / WIDTH).astype(np.int64)
    mixed = steps.reshape(len(vectors), tables, projections).astype(np.uint64) * rng.integers(1, 1 << 62, projections, np.uint64)
    return ((mixed.sum(2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def sketches_of(vectors: np.ndarray, seed: int = 6) -> np.ndarray:
    """For each vector the sides of random planes on which it lies, as packed bits."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1)


def sketch_distance(threshold: float) -> float:
    """Differing sketch bits that a pair at this cosine exceeds less than once in a billion times."""
    share = math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    return SKETCH_BITS * share + SKETCH_SLACK * math.sqrt(SKETCH_BITS * share * (1 - share)) + 1


def _edges_of(groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    return zip(edges[:-1], edges[1:])


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors of length 1 as bytes; null for those that can't be compared."""

    def unit(x: np.ndarray | None) -> bytes | None:
        if x is None or not len(x):
            return None
        v = np.array(x, np.float64)
        size = np.abs(v).max()
        if not np.isfinite(size) or size == 0:
            return None
        v /= size
        return (v / np.linalg.norm(v)).tobytes()

    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "vector": [unit(x) for x in batch["embedding"]]})


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9, recall: float = 0.99
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what the links connect.

    Returns a row per row: the id, ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest id reachable, its own included). ``recall`` is the chance to
    find a pair right at the threshold; closer pairs are found more surely.
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing; vectors of different lengths aren't linked. Equal vectors are compared once. An
    empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("embedding"))
    units = written(rows.mapInPandas(_units, "id long, vector binary"), "unit-vectors")
    distinct = written(
        units.where("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "distinct-vectors"
    )
    projections, tables = table_sizes(distinct.count(), threshold, recall)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].str.len()):
                found = buckets_of(np.frombuffer(b"".join(part["vector"]), np.float64).reshape(len(part), -1), projections, tables)
                yield part.assign(buckets=[x.tobytes() for x in found], dims=size // 8, keys=list(found.astype(np.int64)))

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in hashed(batches):
            bits = sketches_of(np.frombuffer(b"".join(part["vector"]), np.float64).reshape(len(part), -1))
            yield part[["node", "dims", "keys"]].assign(sketch=[x.tobytes() for x in bits])

    least_alike = SKETCH_BITS - 2 * sketch_distance(threshold)

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches):
            bits = np.unpackbits(np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), -1), axis=1)
            signs, near = bits.astype(np.float32) * 2 - 1, np.zeros(len(frame), bool)
            for low, high in _edges_of(frame["_group"].to_numpy()):
                part = signs[low:high]
                near[low:high] = (part @ part.T >= least_alike).sum(1) > 1  # each is near itself
            yield frame.loc[near, ["node", "table"]]

    short = distinct.mapInPandas(sketched, "node long, dims long, keys array<long>, sketch binary")
    short = short.select("node", "dims", "sketch", F.posexplode("keys").alias("table", "key"))
    met = meetings(short, ["dims", "table", "key"], "node").select("node", "table", "sketch", "_group")
    wanted = met.mapInPandas(promising, "node long, table int").groupBy("node").agg(F.collect_set("table").alias("tables"))
    keyed = distinct.mapInPandas(hashed, "vector binary, node long, copies long, buckets binary, dims long, keys array<long>")
    dealt = written(
        keyed.join(wanted, "node")
        .select("vector", "node", "copies", "buckets", "dims", "keys", F.explode("tables").alias("table"))
        .select("vector", "node", "copies", F.expr("substring(buckets, 1, 4 * table)").alias("buckets"), "dims", "table", F.col("keys")[F.col("table")].alias("key")),
        "promising-vectors",
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, 5_000):
            counts = np.zeros(len(frame), np.int64)
            copies, nodes, side, cross = (frame[c].to_numpy() for c in ("copies", "node", "_side", "_cross"))
            group, table = frame["_group"].to_numpy(), frame["table"].to_numpy()

            def links(frame: pd.DataFrame = frame, counts: np.ndarray = counts, group: np.ndarray = group) -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for low, high in _edges_of(group):
                    part = frame.iloc[low:high]
                    if part["dims"].nunique() > 1 or part["table"].nunique() > 1:
                        raise ValueError("hashes of two buckets are equal")
                    unit = np.frombuffer(b"".join(part["vector"]), np.float64).reshape(high - low, -1)
                    i, j = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
                    if cross[low]:
                        i, j = (x[side[low + i] != side[low + j]] for x in (i, j))
                    yield low + i, low + j
                    before = np.frombuffer(b"".join(part["buckets"]), np.uint32).reshape(high - low, table[low])
                    for at in range(0, len(i), 100_000):
                        a, b = i[at : at + 100_000], j[at : at + 100_000]
                        first = ~(before[a] == before[b]).any(1)
                        np.add.at(counts, low + a[first], copies[low + b[first]])
                        np.add.at(counts, low + b[first], copies[low + a[first]])

            reach = smallest_linked(nodes, links())
            yield pd.DataFrame({"node": nodes, "low": reach, "links": counts})[(counts > 0) | (reach != nodes)]

    met = written(meetings(dealt, ["dims", "table", "key"], "node").mapInPandas(link, "node long, low long, links long"), "vector-links")
    groups = connected_components(met.where("low <> node").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct())
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    told = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return units.join(told, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
