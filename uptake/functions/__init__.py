"""Column expressions: text parsing, recodes and flags."""

from uptake.functions.recode import (
    encode_label,
    fill_constant,
    flag_to_text,
    keep_allowed,
    membership_flag,
    ordinal_map,
    recode_patterns,
)
from uptake.functions.text import (
    age_in_years,
    annualize_amount,
    digit_runs,
    email_domain,
    first_name,
    first_number,
    last_name,
    parse_iso_date,
    range_midpoint,
    strip_digits,
    total_months,
)

__all__ = [
    "age_in_years", "annualize_amount", "digit_runs", "email_domain", "encode_label",
    "fill_constant", "first_name", "first_number", "flag_to_text", "keep_allowed",
    "last_name", "membership_flag", "ordinal_map", "parse_iso_date", "range_midpoint",
    "recode_patterns", "strip_digits", "total_months",
]
