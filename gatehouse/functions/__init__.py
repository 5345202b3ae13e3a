"""Scalar Column functions used by the operators (all JVM-side)."""

from gatehouse.functions.numeric import (DECIMAL_NUMERAL, mean_as_double,
                                         safe_ratio, try_double, try_money,
                                         try_whole_number)
from gatehouse.functions.patterns import UUID_PATTERN, glob_to_regex, is_uuid
from gatehouse.functions.temporal import (month_start, parse_instant,
                                          parse_wallclock, strict_date,
                                          utc_date, week_start)
from gatehouse.functions.text import (NULL_TOKENS, clean_text, is_blank,
                                      is_missing, is_null_token, lower_clean,
                                      row_fingerprint, upper_clean)

__all__ = [
    "DECIMAL_NUMERAL", "NULL_TOKENS", "UUID_PATTERN", "clean_text",
    "glob_to_regex", "is_blank", "is_missing", "is_null_token", "is_uuid",
    "lower_clean", "mean_as_double", "month_start", "parse_instant",
    "parse_wallclock", "row_fingerprint", "safe_ratio", "strict_date",
    "try_double", "try_money", "try_whole_number", "upper_clean", "utc_date",
    "week_start",
]
