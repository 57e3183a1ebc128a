"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint of its word shingles. To find all pairs of
fingerprints that differ in at most r bits, every bit position draws a random
vector of r + 1 bits; each of the 2^(r+1) - 1 non-zero vectors v then gives one
mask: the positions whose vector has an odd inner product with v. Any r
differing positions leave some v orthogonal to all of their vectors, so that
mask hides them and the masked fingerprints are equal: every pair within the radius meets in
some table, with certainty rather than probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.buckets import meetings, pairs_of, smallest_linked, whole_groups
from uptake.llm.components import connected_components, written

BITS = 64


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as an unsigned number; 0 for null texts and texts without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, 65_536):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[k : k + shingle_words]), 42)
            for k in range(start, min(last, start + 65_536))
        ]
        as_bytes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(as_bytes, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """A long column with the 64 bits of each text's SimHash.

    Words are split at ASCII white space and lower-cased in A-Z. A bit is set if it
    is set in over half the shingles' XXH64 hashes, repeats included. A text of
    fewer words than a shingle is one shingle.
    """

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((text_fingerprint(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(found.view(np.int64))

    return prints(text)


def covering_masks(radius: int, seed: int = 11) -> np.ndarray:
    """The 2^(radius+1) - 1 masks under which any two numbers within the radius agree once."""
    vectors = np.random.default_rng(seed).integers(0, 1 << (radius + 1), BITS)
    checks = np.arange(1, 1 << (radius + 1))
    odd = np.bitwise_count(checks[:, None] & vectors[None, :]) % 2
    return np.packbits(odd == 1, axis=1, bitorder="little").view("<u8")[:, 0]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints of ``(fingerprint, node)`` within ``max_bits`` bits.

    Each row links a node to the smallest one it reaches inside one bucket, so
    a bucket gives at most as many links as rows.
    """
    masks = [int(m) for m in covering_masks(max_bits).view(np.int64)]
    tables = prints.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("table", "mask"))
    keyed = tables.select("node", "fingerprint", F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches):
            bits = frame["fingerprint"].to_numpy().view(np.uint64)
            nodes = frame["node"].to_numpy()

            def close(bits: np.ndarray = bits, frame: pd.DataFrame = frame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for i, j in pairs_of(frame):
                    near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
                    yield i[near], j[near]

            reach = smallest_linked(nodes, close())
            yield pd.DataFrame({"a": nodes, "b": reach})[nodes != reach].drop_duplicates()

    return meetings(keyed, ["key"], "node").mapInPandas(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, max_bits: int = 3
) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (long, 64 bits)
    and ``component_id``, the smallest id of the group. Equal fingerprints are
    compared once. Null and empty texts have fingerprint 0 and so form a group. An empty
    table gives an empty result. Other columns of ``docs`` aren't read; a repeated
    id is treated as further copies of that document.
    """
    prints = written(
        docs.select(F.col(id_column).alias("doc"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    return prints.join(_groups(prints, max_bits), "fingerprint").select(F.col("doc").alias(id_column), "fingerprint", "component_id")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    distinct = prints.groupBy("fingerprint").agg(F.min("doc").alias("node"))
    components = connected_components(near_links(distinct, max_bits))
    return distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))


#: Copies up to which their ids go to every task, about 60 MB; beyond it, they and the texts are shuffled.
BROADCAST_COPIES = 1_000_000


def keep_first_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, max_bits: int = 3
) -> DataFrame:
    """One row of each group, all columns: the one with the smallest id.

    Rows may share an id: texts are told apart by their hash, and one of the group's
    stays. Rows without an id stay.
    """
    mark = F.xxhash64(F.col(text_column))
    prints = written(
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("doc"), mark.alias("mark"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    firsts = prints.join(_groups(prints, max_bits), "fingerprint").groupBy("component_id").agg(F.min(F.struct("doc", "mark")).alias("first"))
    copies = written(prints.join(firsts.select("first.*"), ["doc", "mark"], "left_anti").select(F.col("doc").alias("_doc"), F.col("mark").alias("_mark")), "near-copies")
    repeated = written(
        prints.groupBy("doc", "mark").count().where("count > 1").select(F.col("doc").alias("_doc"), F.col("mark").alias("_mark")), "repeated-rows"
    )
    same = (F.col(id_column) == F.col("_doc")) & (mark == F.col("_mark"))
    few = copies.limit(BROADCAST_COPIES + 1).count() <= BROADCAST_COPIES
    kept = docs.join(F.broadcast(copies) if few else copies, same, "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates([id_column, text_column]))
