"""Column expressions that parse free text: pay text, names, emails, dates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DIGIT_RUN = "([0-9]+)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_digits(c: ColumnOrName) -> Column:
    """Remove every run of ASCII digits, leaving the format of the text; null stays null."""
    return F.regexp_replace(_col(c), "[0-9]+", "")


def digit_runs(c: ColumnOrName) -> Column:
    """All runs of ASCII digits, in order."""
    return F.regexp_extract_all(_col(c), F.lit(DIGIT_RUN), 1)


def first_number(c: ColumnOrName) -> Column:
    """The first run of ASCII digits as a double; null when there is none.

    Signs are ignored and a comma or point ends the number.
    """
    return F.get(digit_runs(c), 0).try_cast("double")


def range_midpoint(c: ColumnOrName) -> Column:
    """Mean of the first and second digit runs; null when there are fewer than two."""
    runs = digit_runs(c)
    return (F.get(runs, 0).try_cast("double") + F.get(runs, 1).try_cast("double")) / 2.0


def annualize_amount(
    c: ColumnOrName,
    range_marker: str = "range",
    factors: tuple[tuple[str, float], ...] = (("pw", 52.0), ("month", 12.0)),
) -> Column:
    """Annual amount from pay text.

    The first number, or the midpoint of the first two numbers when the text
    contains ``range_marker``; then multiplied by every factor whose marker is
    a substring of the text. Markers are case-sensitive; there is no currency
    conversion.
    """
    text = _col(c)
    amount = F.when(text.contains(range_marker), range_midpoint(text)).otherwise(first_number(text))
    for marker, factor in factors:
        amount = amount * F.when(text.contains(marker), F.lit(factor)).otherwise(F.lit(1.0))
    return amount


def email_domain(c: ColumnOrName) -> Column:
    """Text between the first and the second ``@``; null without an ``@``; ``a@`` gives ''."""
    return F.get(F.split(_col(c), "@"), 1)


def last_name(c: ColumnOrName) -> Column:
    """Text after the last space; null for a single word or null input."""
    text = _col(c)
    return F.when(text.contains(" "), F.substring_index(text, " ", -1))


TITLES = ("Mr.", "Miss.", "Mrs.", "Dr.", "Ms.", "Miss")


def first_name(c: ColumnOrName, titles: tuple[str, ...] = TITLES) -> Column:
    """Given name from a full name, skipping a leading title.

    The text is split from the right at its last three spaces into at most four
    pieces (the first piece keeps everything before them). If the first piece
    is a title the second piece is the given name, else the first piece is.
    Repeated spaces give empty pieces.
    """
    parts = F.split(_col(c), " ")
    n = F.size(parts)
    head = F.when(n > 4, F.array_join(F.slice(parts, 1, n - 3), " ")).otherwise(F.get(parts, 0))
    second = F.when(n > 4, F.get(parts, n - 3)).otherwise(F.get(parts, 1))
    return F.when(head.isin(*titles), second).otherwise(head)


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c: ColumnOrName) -> Column:
    """YYYY-MM-DD text as a date; any other text, impossible dates and null give null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def age_in_years(birth: ColumnOrName, as_of: dt.date, days_back: int = 0, year_days: int = 365) -> Column:
    """Whole ``year_days``-day years from ``birth`` to ``as_of - days_back``, truncated toward zero.

    Leap days are not corrected for: the year is a fixed number of days.
    """
    reference = F.lit(as_of - dt.timedelta(days=days_back))
    days = F.datediff(reference, _col(birth)).cast("bigint")
    return F.when(days >= 0, F.floor(days / F.lit(year_days))).otherwise(
        -F.floor(-days / F.lit(year_days))
    ).cast("bigint")


def total_months(years: ColumnOrName, months: ColumnOrName) -> Column:
    """Years times 12 plus months; null if either is null."""
    return _col(years) * 12 + _col(months)
