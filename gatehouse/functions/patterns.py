"""Identifier and file-name patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.text import col_

# 8-4-4-4-12 hexadecimal digits, either case, nothing around them.
UUID_PATTERN = (r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-"
                r"[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z")


def is_uuid(c: Column | str) -> Column:
    """True only for a well-formed id; NULL counts as malformed."""
    return F.coalesce(col_(c).rlike(UUID_PATTERN), F.lit(False))


def glob_to_regex(pattern: str) -> str:
    """Case-sensitive glob where ``*`` is any run of characters."""
    return "(?s)^" + ".*".join(re.escape(part) for part in pattern.split("*")) + r"\z"


def glob_regex_column(pattern: Column) -> Column:
    """The same translation as a Column, for patterns stored in a table:
    the text between stars is quoted with ``\\Q...\\E`` and each star becomes
    ``.*``."""
    return F.concat(F.lit(r"(?s)^\Q"), F.regexp_replace(pattern, r"\*", r"\\E.*\\Q"),
                    F.lit(r"\E\z"))
