"""Words of texts for the operators that stay in Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters and digits of ASCII, and every character beyond it.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The one non-ASCII character, the Kelvin sign, whose lower case is an ASCII letter.
KELVIN, LOWER_K_ALIKE = "\u212a", "\u0138"


def lower(text: Column) -> Column:
    """Lower-cased text; null texts are empty. No non-ASCII character turns into an ASCII word."""
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit(LOWER_K_ALIKE)))


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order, as an array."""
    return F.regexp_extract_all(lower(text), F.lit(WORD), F.lit(0))
