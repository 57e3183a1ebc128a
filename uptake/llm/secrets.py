"""Secrets in texts: credential patterns, and random strings told from identifiers by their letters.

Two Markov models give the chance of each character after the one before it, in
random strings (keys, tokens, hashes) and in ordinary identifiers and words.
A string is taken for a secret if the first model explains it better by far.
Both models shrink to one table of log-likelihood ratios by character pair, so
scoring is a sum of look-ups that Spark's own expressions do inside each row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import bounded_sample, written

#: Credential patterns by kind: the pattern, the group that holds the value, and its least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: What a text must hold for a pattern to be worth trying.
SIGNS = {"assign": r"[:=]", "access": "AKIA"}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Strings that the models judge.
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Mean log-likelihood ratio by character pair from which a string counts as random.
LEAST_RATIO = 0.5
#: Bound of the documents that teach the models.
MAX_TRAINING_DOCS = 5_000

_SPANS = "struct<at:int,spans:array<struct<start:int,end:int,value:string>>>"


def pattern_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches, leftmost first: an array of start, end (code points, end exclusive) and the group's value."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["whole"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans")).cast(_SPANS)

    none = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(_SPANS)
    matched = F.filter(found, lambda x: x["whole"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matched, none, add, lambda s: s["spans"])).otherwise(none["spans"])


def credential_spans(text: Column, kind: str) -> Column:
    """Matches of one credential pattern whose value is long enough."""
    pattern, group, least = PATTERNS[kind]
    spans = F.filter(pattern_spans(text, pattern, group), lambda x: F.length(x["value"]) >= least)
    if kind not in SIGNS:
        return spans
    return F.when(text.rlike(SIGNS[kind]), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def character_ratios(samples: DataFrame) -> list[float]:
    """Train both models on ``(value, random)`` and return the log-likelihood ratio of each character pair.

    ``random`` is true for random strings. Pairs are counted by Spark; at most
    one row per pair of the alphabet comes back. Each model backs off to how
    common a character is, and that to equal chances, so no samples give ratios of 0.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with("codes", F.slice("codes", F.lit(2), F.greatest(F.size("codes"), F.lit(1))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    counted = (
        samples.where("value is not null and random is not null").select("random", codes.alias("codes"))
        .select("random", F.explode(pairs).alias("p")).where("p.a > 0 and p.b > 0")
        .groupBy("random", "p.a", "p.b").count().collect()
    )
    size = len(ALPHABET)
    chances = {}
    for kind in (True, False):
        own = {(r["a"], r["b"]): r["count"] for r in counted if r["random"] == kind}
        after, before = [0] * (size + 1), [0] * (size + 1)
        for (a, b), n in own.items():
            before[a] += n
            after[b] += n
        total = sum(after)
        single = [(n + 1) / (total + size) for n in after]
        chances[kind] = lambda a, b, own=own, before=before, single=single: (own.get((a, b), 0) + 20 * single[b]) / (before[a] + 20)
    return [math.log(chances[True](a, b) / chances[False](a, b)) for a in range(1, size + 1) for b in range(1, size + 1)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs: above 0, it looks more random than ordinary."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def code(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))

    steps = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(steps, F.lit(0.0), lambda s, i: s + F.element_at(table, (code(i) - 1) * len(ALPHABET) + code(i + 1)))
    return total / (F.length(value) - 1)


def labelled_samples(docs: DataFrame, text_column: str = "text", max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Labelled strings ``(value, random)`` from at most ``max_docs`` documents, chosen by a hash of their text.

    Their words and other strings are ordinary where no credential pattern matches
    them; checksums of their texts, written as hexadecimal digits and in base 64, are random.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    some = written(bounded_sample(docs.select(text.alias("text")), "text", max_docs), "sample").repartition(8)
    strings = F.filter(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0)), lambda x: ~x.rlike(r"[0-9]{4}|AKIA|^[0-9a-f]{16,}$"))
    checksum = F.sha2("text", 256)
    letters = F.translate(F.base64(F.unhex(checksum)), "=", "")
    return some.select(F.explode(strings).alias("value"), F.lit(False).alias("random")).union(
        some.select(F.explode(F.array(checksum, letters, letters, F.upper(checksum))), F.lit(True))
    )


def scan_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` without the text, and a new column ``secrets``: an array of kind, start, end and value, by start and then kind.

    Kinds are those of ``PATTERNS`` and ``random``, for other strings that the models
    find random; these don't overlap the patterns' spans. Positions count code points, the end is exclusive.
    Null and empty texts have an empty array; an empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in (text_column, "secrets")]
    kinds = [*PATTERNS, "random"]
    found = docs.select(F.struct(*kept).alias("_doc"), F.coalesce(F.col(text_column), F.lit("")).alias("_text")).select(
        "_doc", *(credential_spans(F.col("_text"), k).alias(k) for k in PATTERNS), pattern_spans(F.col("_text"), STRING).alias("random")
    )
    credentials = F.concat(*PATTERNS)
    free = F.filter("random", lambda x: ~F.exists(credentials, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    judged = found.withColumn("random", F.filter(free, lambda x: randomness(x["value"], ratios) >= least_ratio))

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), x["value"].alias("value")))

    names = F.array(*map(F.lit, kinds))
    secrets = F.transform(
        F.array_sort(F.concat(*(ranked(i, k) for i, k in enumerate(kinds)))),
        lambda x: F.struct(F.get(names, x["rank"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")),
    )
    return judged.select("_doc", secrets.alias("secrets")).select("_doc.*", "secrets")
