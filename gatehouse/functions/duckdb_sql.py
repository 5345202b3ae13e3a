"""The scalar rules of :mod:`gatehouse.functions` written as DuckDB SQL text.

They let a query's expected result be stated independently, in SQL over the
same tables, and compared with the Spark result in tests. Each builder
returns an SQL expression for the given column expression.
"""

from __future__ import annotations

from gatehouse.functions.text import NULL_TOKENS

WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
MONEY = r"[+-]?[0-9]+(\.[0-9]+)?"
FLOAT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
HH_MM = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
WALL = (rf"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[T ]({HH_MM}:[0-5][0-9](?:\.[0-9]+)?)"
        r"(?:Z|[+-][0-9]{2}:[0-9]{2})?)?")
INSTANT = (rf"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[ T]({HH_MM})(:[0-5][0-9](?:\.[0-9]+)?)?"
           r"(Z|[+-][0-9]{2}:[0-9]{2})?)?")
UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def trimmed(x: str) -> str:
    return f"TRIM({x}, ' ')"


def clean(x: str) -> str:
    return f"NULLIF({trimmed(x)}, '')"


def money(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{MONEY}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def whole(x: str) -> str:
    t = trimmed(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{MONEY}') "
            f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,0)) AS BIGINT) END)")


def double(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{FLOAT}') THEN TRY_CAST({t} AS DOUBLE) END)"


def strict_date(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{ISO_DATE}') THEN TRY_CAST({t} AS DATE) END)"


def wallclock(x: str) -> str:
    t = trimmed(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{WALL}') THEN TRY_CAST("
            f"regexp_extract({t}, '{WALL}', 1) || ' ' || "
            f"COALESCE(NULLIF(regexp_extract({t}, '{WALL}', 2), ''), '00:00:00') AS TIMESTAMP) END)")


def instant(x: str) -> str:
    """UTC instant (TIMESTAMPTZ) under the delivery spellings."""
    t = trimmed(x)
    iso = (f"regexp_replace(regexp_replace({t}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})', '\\3-\\1-\\2'), "
           f"'^([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})', '\\1-\\2-\\3')")
    parts = [f"regexp_extract({iso}, '{INSTANT}', {i})" for i in range(1, 5)]
    text = (f"{parts[0]} || 'T' || COALESCE(NULLIF({parts[1]}, ''), '00:00') || "
            f"COALESCE(NULLIF({parts[2]}, ''), ':00') || COALESCE(NULLIF({parts[3]}, ''), 'Z')")
    return f"(CASE WHEN regexp_full_match({iso}, '{INSTANT}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def utc_date(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


def week(d: str) -> str:
    return f"CAST(date_trunc('week', {d}) AS DATE)"


def month(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def is_blank(x: str) -> str:
    return f"regexp_full_match({x}, '{WS}*')"


def is_token(x: str) -> str:
    return f"({x} IN {TOKENS})"


def is_missing(x: str) -> str:
    return f"({x} IS NULL OR {is_blank(x)} OR {is_token(x)})"


def is_uuid(x: str) -> str:
    return f"COALESCE(regexp_full_match({x}, '{UUID}'), FALSE)"


def ratio(a: str, b: str) -> str:
    return (f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN 0.0 "
            f"ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END)")
