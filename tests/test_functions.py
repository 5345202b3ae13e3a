"""Scalar rules: the Spark expressions agree with their SQL statements on
odd values, and the documented edge cases hold."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from gatehouse import functions as G
from gatehouse.functions import duckdb_sql as Q

# Odd spellings of dates, times and amounts, including malformed ones.
VALUES = [
    None, "", " ", "\t", " ", "NA", "null", "2024-01-03", " 2024-01-03 ", "2024/01/03", "01/03/2024",
    "01/03/2024 09:15", "2024-01-03T09:15:00Z", "2024-01-03 09:15:00", "2024-01-03T09:15:00",
    "2024-01-03T09:15", "2024-01-03T09:15+02:00", "2024-01-03T09:15:00.123456-05:30",
    "2024-01-03T09:15:00.5Z", "2024-02-30", "2024-1-3", "1985/04/12", "24:00", "2024-01-03T25:00:00",
    "12.5", "-12.5", "1.005", "-1.005", "1,204.50", "$425.00", "n/a", "1.2E7", "+7", ".5", "12.",
    "1e3", " 42 ", "0", "99999999999999999999999999999999999999999",
]

PAIRS = [
    (G.parse_instant, Q.instant),
    (G.parse_wallclock, Q.wallclock),
    (G.strict_date, Q.strict_date),
    (G.try_money, Q.money),
    (G.try_whole_number, Q.whole),
    (G.try_double, Q.double),
    (G.clean_text, Q.clean),
    (G.is_missing, Q.is_missing),
    (G.is_uuid, Q.is_uuid),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("spark_fn,sql_fn", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_scalar_rule_matches_sql(spark, spark_fn, sql_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "i int, v string")
    got = {r["i"]: _norm(r["out"]) for r in df.select("i", spark_fn(F.col("v")).alias("out")).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(VALUES)))
    expected = {i: _norm(o) for i, o in con.execute(f"SELECT i, {sql_fn('v')} FROM t").fetchall()}
    for i, v in enumerate(VALUES):
        assert got[i] == expected[i], (v, got[i], expected[i])


def test_instant_edge_cases(spark):
    rows = spark.createDataFrame([("2024-01-03T09:15+02:00",), ("01/03/2024 09:15",), ("2024-02-30",),
                                  ("2024-1-3",)], "v string")
    out = [r[0] for r in rows.select(G.utc_date(G.parse_instant("v"))).collect()]
    assert out == [dt.date(2024, 1, 3), dt.date(2024, 1, 3), None, None]


def test_wallclock_keeps_wall_time(spark):
    rows = spark.createDataFrame([("2024-01-03T23:15:00+02:00",), ("01/03/2024 09:15",)], "v string")
    out = [r[0] for r in rows.select(G.parse_wallclock("v")).collect()]
    assert out == [dt.datetime(2024, 1, 3, 23, 15), None]


def test_money_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame([("1.005",), ("-1.005",), ("12.5",)], "v string")
    out = [r[0] for r in rows.select(G.try_money("v").cast("string"), G.try_whole_number("v")).collect()]
    assert out == ["1.01", "-1.01", "12.50"]
    whole = [r[0] for r in rows.select(G.try_whole_number("v")).collect()]
    assert whole == [1, -1, 13]


def test_blank_covers_unicode_space(spark):
    rows = spark.createDataFrame([(" ",), ("\t ",), ("",), ("x",), (None,)], "v string")
    out = [r[0] for r in rows.select(G.is_missing("v")).collect()]
    assert out == [True, True, True, False, True]


def test_glob_translation():
    import re
    rx = G.glob_to_regex("encounters_*.csv")
    assert re.match(rx.replace(r"\z", "$"), "encounters_20240108.csv")
    assert not re.match(rx.replace(r"\z", "$"), "encounters_20240108.csv.part")
    assert not re.match(rx.replace(r"\z", "$"), "Encounters_20240108.csv")


def _fuzz_values(n: int = 3000, seed: int = 7) -> list[str]:
    """Values assembled from date, time, offset and number fragments, valid
    and broken alike (generated for the test)."""
    import random
    rnd = random.Random(seed)
    days = ["2024-01-03", "2024/01/03", "01/03/2024", "2024-02-30", "1999-12-31", "2024-1-3",
            "13/01/2024", "2024-13-01", "0000-01-01", "99/99/9999"]
    seps = ["T", " ", "", "  ", "t", "_"]
    times = ["09:15", "09:15:07", "23:59:59.999999", "24:00", "9:15", "09:15:07.123456789", "12:60", ""]
    zones = ["", "Z", "+02:00", "-05:30", "+0200", "z", " Z", "+14:00"]
    numbers = ["12", "-12.5", "+7", "1.005", "1,204.50", "$4", ".5", "12.", "1e3", "1.2E7", "NaN", "-0",
               "00012.3400", "9" * 20, "1 000"]
    pads = ["", " ", "  ", "\t", " "]
    out = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.7:
            text = rnd.choice(days) + (rnd.choice(seps) + rnd.choice(times) + rnd.choice(zones)
                                       if rnd.random() < 0.7 else "")
        else:
            text = rnd.choice(numbers)
        out.append(rnd.choice(pads) + text + rnd.choice(pads))
    return out


# Temporal results are compared as numbers computed inside each engine, so
# that values Python cannot represent (year 0) still compare.
AS_NUMBER = {
    "parse_instant": (lambda c: F.unix_micros(c), lambda e: f"epoch_us({e})"),
    "parse_wallclock": (lambda c: F.unix_micros(c.cast("timestamp")), lambda e: f"epoch_us({e})"),
    "strict_date": (lambda c: F.unix_date(c), lambda e: f"({e} - DATE '1970-01-01')"),
}


@pytest.mark.parametrize("spark_fn,sql_fn", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_scalar_rules_on_generated_values(spark, spark_fn, sql_fn):
    values = _fuzz_values()
    to_spark, to_sql = AS_NUMBER.get(spark_fn.__name__, (lambda c: c, lambda e: e))
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = {r["i"]: _norm(r["out"])
           for r in df.select("i", to_spark(spark_fn(F.col("v"))).alias("out")).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    expected = {i: _norm(o) for i, o in con.execute(f"SELECT i, {to_sql(sql_fn('v'))} FROM t").fetchall()}
    bad = [(values[i], got[i], expected[i]) for i in got if got[i] != expected[i]]
    assert not bad, bad[:5]
