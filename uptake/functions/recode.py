"""Rule-driven recodes and simple flags as flat ``CASE`` expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.sources.rules import RuleSet

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cascade(value: str, rules: Iterable[tuple[str, str]]) -> str:
    for pattern, label in rules:
        if re.search(pattern, value):
            value = label
    return value


def recode_patterns(c: ColumnOrName, rule_set: RuleSet) -> Column:
    """Apply ordered pattern rules, each to the previous rule's output.

    A rule replaces the current text by its label when the text contains the
    rule's regular expression (case-sensitive). After the first match the
    value is a label, a constant, so every later rule is resolved up front and
    the whole cascade becomes one flat ``CASE`` on the original value. With a
    fallback, results outside the rule labels, and null, take the fallback;
    without one, unmatched values keep their text.

    Patterns are resolved against labels with Python's ``re``; they should stay
    in the syntax Java and Python regular expressions share.
    """
    value = _col(c)
    rules = list(rule_set.rules)
    if not rules:
        out = value
    else:
        out = None
        for i, (pattern, label) in enumerate(rules):
            final = _cascade(label, rules[i + 1:])
            out = (F.when(value.rlike(pattern), F.lit(final)) if out is None
                   else out.when(value.rlike(pattern), F.lit(final)))
        out = out.otherwise(value)
    if rule_set.fallback is not None:
        out = F.when(out.isin(*rule_set.labels), out).otherwise(F.lit(rule_set.fallback))
    return out


def keep_allowed(c: ColumnOrName, allowed: Iterable[str], other: str = "other") -> Column:
    """The value when it is exactly one of ``allowed``; anything else, null included, ``other``."""
    value = _col(c)
    return F.when(value.isin(*list(allowed)), value).otherwise(F.lit(other))


def membership_flag(c: ColumnOrName, values: Iterable[str], hit, miss) -> Column:
    """``hit`` when the value is exactly one of ``values``; anything else, null included, ``miss``."""
    return F.when(_col(c).isin(*list(values)), F.lit(hit)).otherwise(F.lit(miss))


def flag_to_text(c: ColumnOrName, on=1, yes: str = "Yes", no: str = "No") -> Column:
    """``yes`` where the flag equals ``on``; anything else, null included, ``no``."""
    return F.when(_col(c) == F.lit(on), F.lit(yes)).otherwise(F.lit(no))


def encode_label(c: ColumnOrName, positive: str = "Yes", negative: str | None = None) -> Column:
    """Label text to an int, keeping nulls.

    With ``negative`` None: exactly ``positive`` gives 1, any other non-null 0.
    With ``negative`` given: ``positive`` 1, ``negative`` 0, anything else null.
    """
    value = _col(c)
    out = F.when(value == F.lit(positive), F.lit(1))
    if negative is None:
        out = out.when(value.isNotNull(), F.lit(0))
    else:
        out = out.when(value == F.lit(negative), F.lit(0))
    return out.cast("int")


def ordinal_map(c: ColumnOrName, mapping: Mapping[str, int]) -> Column:
    """Exact-text lookup in a small literal map; unmapped values and null give null."""
    if not mapping:
        return F.lit(None).cast("int")
    pairs = []
    for key, rank in mapping.items():
        pairs += [F.lit(key), F.lit(rank)]
    return F.try_element_at(F.create_map(*pairs), _col(c)).cast("int")


def fill_constant(c: ColumnOrName, value) -> Column:
    """Replace null by a constant."""
    return F.coalesce(_col(c), F.lit(value))
