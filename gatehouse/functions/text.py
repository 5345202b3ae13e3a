"""Text predicates and tidying, as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that the gate treats as missing, compared exactly (the usual CSV
# reader null markers).
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Unicode white space: the ASCII controls TAB to CR, NEL, and every space
# separator (space, no-break space, ogham mark, en quad to hair space, narrow
# no-break space, medium mathematical space, ideographic space) plus the line
# and paragraph separators.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r\x85\x20\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u202f\u205f\u3000\u2028\u2029")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """Empty or made only of Unicode white space (NULL stays NULL).

    Deleting the white-space characters with ``translate`` and testing for
    an empty rest costs a character lookup per character, no regex.
    """
    return F.translate(col_(c), WHITE_SPACE_CHARS, "") == F.lit("")


def is_null_token(c: Column | str) -> Column:
    return col_(c).isin(*NULL_TOKENS)


def is_missing(c: Column | str) -> Column:
    """NULL, blank or a null token; never NULL itself."""
    c = col_(c)
    return c.isNull() | is_blank(c) | is_null_token(c)


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; an empty result is NULL.

    Spark's ``trim`` removes only the ASCII space, so tabs, no-break spaces
    and tokens such as ``NA`` are kept, as the staging models require.
    """
    trimmed = F.trim(col_(c))
    return F.when(trimmed != F.lit(""), trimmed)


def upper_clean(c: Column | str) -> Column:
    return F.upper(clean_text(c))


def lower_clean(c: Column | str) -> Column:
    return F.lower(clean_text(c))


def row_fingerprint(columns: list[str]) -> Column:
    """md5 hex of the values joined by '|', NULL written as ''."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))
