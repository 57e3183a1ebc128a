"""Personal data in texts: patterns, and a character tagger for what is written otherwise.

Patterns find e-mail addresses, IP addresses, payment cards and telephone
numbers in their usual forms. A tagger trained on labelled spans reads the
surroundings of digits and at signs, as every kind has one, in overlapping windows,
and finds forms the patterns miss: numbers without a plus sign or with other
separators. What windows say of a document is reconciled over the whole document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import bounded_sample
from uptake.llm.tagger import CharacterTagger, character_codes

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, and between the starts of two.
WINDOW, STRIDE = 96, 48
#: Bound of the documents whose spans teach the tagger, and windows made of them.
MAX_TRAINING_DOCS, TRAINING_WINDOWS = 2_000, 4_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in digits]
    return sum(values[-1::-2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in values[-2::-2]) % 10


def _emails(text: str) -> Iterator[Span]:
    after = 0  # the last at sign or address before this one
    at = text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(_LOCAL))
        after = at + 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            after = domain.end()
            yield "email", start, after
        at = text.find("@", after)


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        parts, start = run.group().split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of what the patterns find, by kind and then start; positions count characters."""
    found = list(_emails(text)) if "@" in text else []
    if not re.search("[0-9]", text):
        return found
    found += _ips(text)
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m.group())) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    found += (("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15)
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged string can be of its kind at all."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "email":
        return bool(re.search(r"[^\s@]\s?@\s?[^\s@]+\.[^\s@]", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if re.search("[A-Za-z]", text):
        return False
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _rewritten(text: str, kind: str, rng: np.random.Generator) -> str:
    """Another string of the same kind: other digits, and at times another way to write them."""
    text = re.sub("[1-9]", lambda _: str(rng.integers(1, 10)), text) if kind != "ip" else text
    if kind == "phone" and rng.random() < 0.5:
        text = re.sub(r"^\+[0-9]{1,3}[ -]?", "", text)
    if kind in ("phone", "card") and rng.random() < 0.4:
        digits = re.sub("[^0-9]", "", text)
        size, mark = (4, str(rng.choice([" ", "-", ".", "  "]))) if kind == "card" else (3, str(rng.choice([".", "-", " ", "/"])))
        text = mark.join(digits[k : k + size] for k in range(0, len(digits), size))
    if kind == "email" and rng.random() < 0.3:
        text = text.replace("@", str(rng.choice([" @ ", "@ ", " @"])))
    return text


def fit_tagger(texts: list[str], spans: list[list[Span]], windows: int = TRAINING_WINDOWS, seed: int = 3) -> CharacterTagger | None:
    """Train the tagger on texts with labelled spans; None without any span.

    Windows are cut around spans, which are rewritten each time so that forms are
    learned, not numbers, and around other digits, so that these are told apart.
    """
    rng = np.random.default_rng(seed)
    marked = {k: [(t, s) for t, found in zip(texts, spans) for s in found if s[0] == k] for k in KINDS}
    marked = {k: v for k, v in marked.items() if v}
    if not marked:
        return None
    plain = [(t, m.start()) for t, found in zip(texts, spans) for m in _SIGN.finditer(t) if not any(a <= m.start() < b for _, a, b in found)]
    cut, tags = [], np.zeros((windows, WINDOW), np.int64)
    for row in tags:
        left = int(rng.integers(0, WINDOW))
        if plain and rng.random() < 0.3:
            text, at = plain[rng.integers(len(plain))]
            low = max(0, at - left)
            piece = text[low : low + WINDOW]
            known = pattern_spans(piece)
        else:
            kind = str(rng.choice(list(marked)))
            text, (_, a, b) = marked[kind][rng.integers(len(marked[kind]))]
            new = _rewritten(text[a:b], kind, rng)
            before, after = text[max(0, a - left) : a], text[b : b + WINDOW]
            piece = (before + new + after)[:WINDOW]
            here = (kind, len(before), len(before) + len(new))
            known = [here, *((k, s, e) for k, s, e in pattern_spans(piece) if e <= here[1] or s >= here[2])]
        for k, s, e in known:
            row[s:e] = 2 + 2 * KINDS.index(k)
            if s < WINDOW:
                row[s] -= 1
        cut.append(piece)
    return CharacterTagger(1 + 2 * len(KINDS)).fit(character_codes(cut, WINDOW), tags)


def _tagged(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans of one window's tags."""
    start = 0
    while start < len(tags):
        if tags[start] == 0:
            start += 1
            continue
        kind, end = (tags[start] - 1) // 2, start + 1
        while end < len(tags) and tags[end] == 2 + 2 * kind:
            end += 1
        yield KINDS[kind], start, end
        start = end


def all_spans(texts: list[str], tagger: CharacterTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans and those that the tagger adds.

    A span that lies whole in a window wins over one that a window's edge cuts, a
    longer one over a shorter one, over the whole document; none overlaps a pattern's span.
    """
    known = [pattern_spans(t) for t in texts]
    if tagger is None:
        return [(k, []) for k in known]
    places = [
        (n, STRIDE * k)
        for n, t in enumerate(texts)
        for k in sorted({k for m in _SIGN.finditer(t) for k in (m.start() // STRIDE, m.start() // STRIDE - 1) if k >= 0})
    ]
    offers: list[list[tuple]] = [[] for _ in texts]
    for low in range(0, len(places), 512):
        some = places[low : low + 512]
        for (n, at), tags in zip(some, tagger.decode(character_codes([texts[n][at : at + WINDOW] for n, at in some], WINDOW))):
            for kind, s, e in _tagged(tags):
                part = texts[n][at + s : at + e]
                s, e = at + s + len(part) - len(part.lstrip()), at + e - len(part) + len(part.rstrip())
                edge = (s == at and at > 0) or (e >= at + WINDOW and e < len(texts[n]))
                offers[n].append((edge, s - e, s, e, kind))
    out = []
    for text, base, found in zip(texts, known, offers):
        taken, added = sorted((s, e) for _, s, e in base), []
        for _, _, s, e, kind in sorted(set(found)):
            if plausible(kind, text[s:e]) and not any(a < e and s < b for a, b in taken):
                taken.append((s, e))
                added.append((kind, s, e))
        out.append((base, sorted(added, key=lambda x: (KINDS.index(x[0]), x[1]))))
    return out


def train_on(docs: DataFrame, text_column: str = "text", max_docs: int = MAX_TRAINING_DOCS) -> CharacterTagger | None:
    """Train on at most ``max_docs`` documents with digits or at signs, chosen by a hash of their text, labelled by the patterns."""
    text = F.col(text_column)
    some = bounded_sample(docs.where(text.rlike(r"[0-9][0-9 .()-]{6}|@")).select(text.alias("text")), "text", max_docs)
    texts = sorted(some.toPandas()["text"])
    return fit_tagger(texts, [pattern_spans(t) for t in texts])


def find_personal(docs: DataFrame, tagger: CharacterTagger | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``_known`` and ``_added``: arrays of kind, start and end, by kind and start.

    The first holds what the patterns find, the second what only the tagger finds.
    Positions count characters, the end is exclusive. Null and empty texts have none; an empty table gives an empty result.
    """
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"_known {span}, _added {span}")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = all_spans([t or "" for t in batch], tagger)
            told = [[[dict(zip(("kind", "start", "end"), s)) for s in part] for part in pair] for pair in found]
            yield pd.DataFrame(told, columns=["_known", "_added"])

    kept = [c for c in docs.columns if c not in ("_known", "_added")]
    return docs.select(F.struct(*kept).alias("_doc"), search(text_column).alias("_found")).select("_doc.*", "_found._known", "_found._added")


def mask_personal(docs: DataFrame, tagger: CharacterTagger | None, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, as in ``<email>``; null texts stay null."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text, (known, added) in zip(batch, all_spans([t or "" for t in batch], tagger)):
                end, parts = 0, []
                for kind, s, e in sorted([*known, *added], key=lambda x: (x[1], -x[2])):
                    if e <= end:
                        continue
                    parts += [text[end:s], f"<{kind}>"] if s >= end else []
                    end = e
                out.append("".join([*parts, text[end:]]) if parts else text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn(text_column, masked(text_column))
