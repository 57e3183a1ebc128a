"""Document fingerprints from spot signatures, and how alike two of them are.

Common words ("the", "of") are anchors that prose has everywhere and that menus,
tables and boilerplate lack. Each anchor starts a chain: the anchor and the next
content words after it, passing over other anchors. The set of a text's chains is its signature set;
a text whose words hold no anchor uses chains from every word. Sets are
compared by Jaccard similarity. A search for alike sets passes over those whose sizes lie in
distant partitions, as they can't reach the likeness it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.components import written
from uptake.llm.words import lower
from uptake.operators.ordinal import row_ordinal

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das der die ein eine für ist mit nicht und von zu "
    "au avec des du en est et la le les pour que qui sur un une "
    "con de el los las no para por se su y"
).split()
CHAIN_WORDS = 2
_MARK = "\x01"


def _tokens(text: Column) -> Column:
    """Content words in order; a word right after an anchor carries it in front, with a mark."""
    anchored = F.regexp_replace(
        lower(text), rf"(?<![\p{{L}}\p{{N}}])({'|'.join(ANCHORS)})[^\p{{L}}\p{{N}}\x01]+(?=[\p{{L}}\p{{N}}])", f"$1{_MARK}"
    )
    return F.regexp_extract_all(anchored, F.lit(r"[\p{L}\p{N}\x01]+"), F.lit(0))


def _chains(tokens: Column, every_word: bool = False) -> Column:
    """Hashes of the chains, sorted and without repeats."""
    content = F.transform(tokens, lambda t: F.substring_index(t, _MARK, -1))
    follow = [F.slice(content, F.lit(k + 1), F.greatest(F.size(tokens), F.lit(1))) for k in range(1, CHAIN_WORDS)]
    rows = F.arrays_zip(tokens.alias("t"), *(f.alias(f"n{k}") for k, f in enumerate(follow)))
    if not every_word:
        rows = F.filter(rows, lambda x: F.contains(x["t"], F.lit(_MARK)))
    return F.array_sort(F.array_distinct(F.transform(rows, lambda x: F.hash(x["t"], *(x[f"n{k}"] for k in range(len(follow)))))))


def with_signatures(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the signature set of a text: sorted distinct hashes, never empty.

    Without an anchor every word starts a chain; a text without words, null and
    empty texts among them, has one signature, the hash of the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    steps = docs.withColumn("_tokens", _tokens(text)).withColumn(name, _chains(F.col("_tokens")))
    plain = F.when(F.size("_tokens") > 0, _chains(F.col("_tokens"), every_word=True)).otherwise(F.array(F.hash(text)))
    return steps.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(plain)).drop("_tokens")


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each member."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(F.pmod(x.cast("long"), F.lit(1 << 32))), 8, "0")), "")


def size_partition(signatures: Column, least: float) -> Column:
    """Partition of a set by its size; sets two or more partitions apart are less alike than ``least``."""
    return F.floor(F.log(F.size(signatures).cast("double")) / F.log(F.lit(1 / least)))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1.

    With ``least``, pairs whose sizes alone rule out that likeness aren't compared: null.
    """
    shared = F.size(F.array_intersect(a, b)).cast("double")
    full = shared / (F.size(a) + F.size(b) - shared)
    if not 0 < least < 1:
        return full
    near = F.abs(size_partition(a, least) - size_partition(b, least)) <= 1
    return F.when(near & (F.least(F.size(a), F.size(b)) >= least * F.greatest(F.size(a), F.size(b))), full)


def beside_next(rows: DataFrame, id_column: str, columns: list[str], partitions: int | None = None) -> DataFrame:
    """Put beside each row the ``columns`` of the row with the next smaller id, as ``next_`` and the name.

    The row with the smallest id gets those of the largest. Ids are distinct numbers, so
    a cell of neighbouring ids has a bounded number of rows. Rows move once, to
    their cell; the top row of every cell is also copied to the cell above, whose lowest row needs it.
    Rows that repeat an id follow each other; rows without an id have nothing beside them.
    """
    spark = rows.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = max(256, rows.select(id_column).count() // (20 * parts))
    cell = F.floor(F.col(id_column) / F.lit(width))
    tops = rows.where(F.col(id_column).isNotNull()).groupBy(cell.alias("_cell")).agg(F.max(id_column).alias("_top"))
    placed = row_ordinal(tops, "_cell", "_place")
    n = placed.count()
    above = placed.select(F.col("_cell").alias("_to"), F.pmod(F.col("_place") - 1, F.lit(max(n, 1))).alias("_place"))
    guests = written(placed.join(above, "_place").select(F.col("_top").alias(id_column), "_to"), "cell-tops")
    copies = rows.join(guests, id_column).withColumnRenamed("_to", "_cell").withColumn("_guest", F.lit(True))
    all_rows = rows.withColumn("_cell", cell).withColumn("_guest", F.lit(False)).unionByName(copies)
    down = Window.partitionBy("_cell").orderBy("_guest", F.desc(id_column))
    following = [F.lead(c).over(down).alias(f"next_{c}") for c in columns]
    return all_rows.select(*rows.columns, "_guest", *following).where("not _guest").drop("_guest")


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints recognise a text whose last third comes from another document.

    The other document is the one with the next smaller id. Returns the id,
    ``n_chars``, ``text``, ``edited``, their signature sets ``signatures`` and ``edited_signatures``, and ``next_signatures``.
    Null texts count as empty; an empty table gives no rows; rows without an id have no next one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    pairs = beside_next(with_signatures(rows, "text", "signatures"), "id", ["text", "signatures"])
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - cut), F.left(F.coalesce("next_text", F.lit("")), cut))
    out = pairs.select(F.col("id").alias(id_column), n.cast("long").alias("n_chars"), "text", edited.alias("edited"), "signatures", "next_signatures")
    return with_signatures(out, "edited", "edited_signatures")
