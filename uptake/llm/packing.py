"""Pack tokenised documents into sequences of a fixed length with little padding.

Packing is a cutting-stock problem: sequences are the stock, document lengths the
orders. A linear program decides how often to use each pattern, a set of lengths
that fits one sequence. Its patterns aren't listed beforehand: a knapsack over the
current prices of the lengths finds the pattern that would help most, until none
does. The program sees only the histogram of lengths, so it is as small for a large corpus as for a small one. Spark
then ranks the documents of each length and deals them out to the patterns.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.chunks import ChunkIds
from uptake.llm.components import written

#: Tokens of a sequence, and the step in which lengths are told apart.
SEQUENCE, STEP = 4096, 8
#: Share of sequences that better patterns could save at most when the search ends.
TOLERANCE = 0.001
VOCABULARY = "word_bpe_49k.json"
#: White space for Python that isn't for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encode chunks between white space with a word tokenizer of the tokenizers library.

    A plain word, with punctuation after it or not, goes straight to the merges: such
    a tokenizer parts letters from punctuation and lower-cases them, nothing more. Anything else takes the whole way.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.whole = Tokenizer.from_file(path)
        self.merges = self.whole.model
        self.by_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[int, str] = {}
        self.endings: dict[str, list[int]] = {}

    def ids(self, chunk: str) -> list[int]:
        """The ids of one chunk."""
        word = chunk.rstrip(".,;:!?")
        lower = word.lower()
        if not word.isalpha() or not (lower.isascii() or self.plain(word, lower)):
            return self.whole.encode(chunk, add_special_tokens=False).ids
        ids = [t.id for t in self.merges.tokenize(lower if lower.isascii() else lower.translate(self.letters))]
        if len(word) < len(chunk):
            ending = chunk[len(word) :]
            if ending not in self.endings:
                self.endings[ending] = self.whole.encode(ending, add_special_tokens=False).ids
            ids += self.endings[ending]
        return ids

    def plain(self, word: str, lower: str) -> bool:
        """Whether each letter beyond ASCII stands for itself; learns how the merges write it."""
        for c in {*map(ord, lower)} - self.letters.keys():
            self.letters[c] = self.by_bytes.pre_tokenize_str(chr(c))[0][0]
        # The lower case of a capital sigma depends on its place.
        return lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word)


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> tuple[WordEncoder, ChunkIds]:
    encoder = WordEncoder(path)
    return encoder, ChunkIds(encoder.ids)


def token_ids(text: str | None, path: str) -> bytes:
    """Ids of a text as unsigned 32-bit numbers, for a tokenizer that never joins text across white space."""
    model, known = _tokenizer(path)
    if text and _SEPARATORS.search(text):
        return np.array(model.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    return known.of((text or "").split())


def token_pieces(docs: DataFrame, id_column: str, text_column: str, path: str, end_id: int, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise and cut into pieces: whole sequences first, then the rest of the document."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                ids = token_ids(text, path) + end
                n = len(ids) // 4
                rows += [(doc, at, min(sequence, n - at), zlib.crc32(ids[4 * at : 4 * (at + sequence)]), n) for at in range(0, n, sequence)]
            yield pd.DataFrame(rows, columns=["doc", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return rows.mapInPandas(cut, f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The set of sizes, repeats allowed, that fits and has the highest price: an unbounded knapsack. Sizes ascend."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for c in range(int(sizes[0]), capacity + 1):
        options = value[c - sizes[: fitting[c]]] + prices[: fitting[c]]
        k = int(options.argmax())
        if options[k] > value[c - 1] + 1e-12:
            value[c], last[c] = options[k], k
        else:
            value[c] = value[c - 1]
    pattern, c = np.zeros(len(sizes)), capacity
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= int(sizes[last[c]])
    return pattern, float(value[capacity])


def pattern_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, one a row, and how often to use each, so that every size is used as often as demanded.

    Solves the linear program by the simplex method over patterns made when needed,
    rounds the counts down, and packs what is left, a few pieces of each size at most, largest first.
    """
    m = len(sizes)
    own = (capacity // sizes).astype(float)
    basis, inverse, use = np.diag(own), np.diag(1 / own), demand / own
    for _ in range(20 * m):
        pattern, price = best_pattern(inverse.sum(0), sizes, capacity)
        if price <= 1 + tolerance:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        gain = ratios[out]
        use = np.maximum(use - gain * step, 0)
        use[out] = gain
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        basis[:, out] = pattern
    counts = np.floor(use + 1e-6).astype(np.int64)
    left = np.rint(demand - basis @ counts).astype(np.int64)
    while (left < 0).any():  # rounding up by a hair may use a size once too often
        counts[np.flatnonzero((basis[left < 0] > 0).any(0) & (counts > 0))[0]] -= 1
        left = np.rint(demand - basis @ counts).astype(np.int64)
    patterns, often = list(basis.T.astype(np.int64)), counts.tolist()
    while left.any():
        room, pattern = capacity, np.zeros(m, np.int64)
        for k in range(m - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        patterns.append(pattern)
        often.append(times)
    used = np.array(often) > 0
    return np.array(patterns)[used], np.array(often)[used]


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of a ``length`` from 1 to ``sequence``; ``doc`` and ``start`` name a piece.

    Pieces of one length are ranked in shares that each fit a task, whatever part
    of all rows has that length. No rows: no sequences.
    """
    spark = pieces.sparkSession
    shares = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = pieces.withColumn("_size", F.ceil(F.col("length") / step).cast("int")).withColumn(
        "_share", F.pmod(F.xxhash64("doc", "start"), F.lit(shares)).cast("int")
    )
    counts = sized.groupBy("_size", "_share").agg(F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(Window.partitionBy("_size").orderBy("_share")) - F.col("_n")).drop("_n")
    histogram = counts.groupBy("_size").agg(F.sum("_n").alias("n")).orderBy("_size").toPandas()
    if not len(histogram):
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    sizes = histogram["_size"].to_numpy(np.int64)
    patterns, often = pattern_plan(sizes, histogram["n"].to_numpy(float), sequence // step)
    first = np.cumsum(often) - often
    slots = np.cumsum(patterns, 1) - patterns
    #: For each size: the last rank of each pattern that uses it, and where its pieces go.
    dealt = {int(s): (np.cumsum(patterns[u, k] * often[u]), u) for k, s in enumerate(sizes) if len(u := np.flatnonzero(patterns[:, k]))}
    index = {int(s): k for k, s in enumerate(sizes)}

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(size), 2), np.int64)
        s, r = size.to_numpy(), rank.to_numpy()
        for one in np.unique(s):
            at, k = np.flatnonzero(s == one), index[int(one)]
            ends, users = dealt[int(one)]
            turn = np.searchsorted(ends, r[at], "right")
            p = users[turn]
            within = r[at] - np.r_[0, ends][turn]
            out[at, 0] = first[p] + within // patterns[p, k]
            out[at, 1] = slots[p, k] + within % patterns[p, k]
        return pd.DataFrame(out, columns=["sequence_id", "slot"])

    rank = F.row_number().over(Window.partitionBy("_size", "_share").orderBy("doc", "start")) - 1
    placed = sized.withColumn("_rank", rank).join(before, ["_size", "_share"]).withColumn("_place", place("_size", F.col("_rank") + F.col("_before")))
    inside = Window.partitionBy("sequence_id").orderBy("_place.slot")
    return placed.withColumn("sequence_id", F.col("_place.sequence_id")).select(
        *pieces.columns, "sequence_id", (F.sum("length").over(inside) - F.col("length")).alias("offset")
    )


def pack_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_path: str | None = None, end_id: int = 2, sequence: int = SEQUENCE
) -> DataFrame:
    """Tokenise documents, add ``end_id`` to each, and pack them into sequences of at most ``sequence`` tokens.

    Documents longer than a sequence fill whole sequences first; only their rest is
    packed with others. Returns a row per piece: the id, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (checksum of its ids), ``doc_tokens``, ``sequence_id`` and ``offset``. Null and empty
    texts are documents of one token; repeated rows are packed each; an empty table gives an empty result.
    ``tokenizer_path`` is a file of the tokenizers library; by default the word tokenizer in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = written(token_pieces(docs, id_column, text_column, path, end_id, sequence), "token-pieces")
    return pack_pieces(pieces, sequence).withColumnRenamed("doc", id_column)
