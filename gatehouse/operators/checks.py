"""Contract checks over delivered batches, evaluated for every run at once.

A *batch* is the rows of one dataset delivered in one run. Instead of one pass
per rule, each dataset is scanned once: a single aggregate grouped by
``run_id`` computes every row-wise counter (parse failures, missing mandatory
values, malformed ids, disallowed codes, reversed date pairs, row count), and
the result is unpivoted into a long table of rule counts. Repeated keys need
a second, keyed aggregate; it combines map-side, so a key that holds a large
share of a batch is reduced to one row per task before the shuffle.

All outputs are per (run, dataset) or per (run, dataset, rule) and tiny, so
joining them to the schedule is cheap.
"""

from __future__ import annotations

from functools import reduce
from typing import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.contracts import CHECK_FAMILIES, CONTRACTS, Contract, header_name
from gatehouse.functions import (is_missing, is_null_token, is_uuid,
                                 parse_instant)
from gatehouse.operators.delivery import DROP_ROOT, matched_files

RULE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("family_order", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("header_name", T.StringType()),
    T.StructField("applies", T.BooleanType()),
    T.StructField("min_rows", T.LongType()),
    T.StructField("max_rows", T.LongType()),
    T.StructField("declared", T.ArrayType(T.StringType())),
])


def _good(raw: DataFrame) -> Column:
    return F.col("bad_line").isNull() if "bad_line" in raw.columns else F.lit(True)


def _is_disallowed(c: Column, allowed: tuple[str, ...]) -> Column:
    """Outside the set; NULL, '' and null tokens are ignored, blanks fail."""
    ignored = c.isNull() | (c == F.lit("")) | is_null_token(c)
    return ~ignored & ~c.isin(*allowed)


def _missing_key(c: Column) -> Column:
    """A key value with NULL and null tokens folded into NULL."""
    return F.when(~(c.isNull() | is_null_token(c)), c)


def key_parts(contract: Contract) -> Column:
    """The key that must not repeat in a batch, without nulls: missing values are ''
    and others carry a leading '='."""
    return F.array(*[F.coalesce(F.concat(F.lit("="), _missing_key(F.col(k))), F.lit("")) for k in contract.duplicate_key])


def chronology_subject(pair: tuple[str, str]) -> str:
    return f"{pair[0]},{pair[1]}"


def catalog_rows(contracts: Mapping[str, Contract] = CONTRACTS) -> list[tuple]:
    """Every rule instance the contracts declare, plus one placeholder per
    family that does not apply to a dataset (it always passes), so that each
    dataset carries all eight families."""
    rows = []
    for c in contracts.values():
        header = list(c.header)
        per_family: dict[str, list[tuple[str, str | None]]] = {
            "parseability": [("", None)],
            "schema": [("", None)],
            "mandatory_fields": [(col, header_name(col)) for col in c.mandatory],
            "id_format": [(c.id_column, header_name(c.id_column))] if c.id_column else [],
            "allowed_values": [(col, header_name(col)) for col in c.allowed_values],
            "chronology": [(chronology_subject(p), None) for p in c.chronology],
            "duplicates": [(",".join(c.duplicate_key), None)] if c.duplicate_key else [],
            "row_count_sanity": [("", None)],
        }
        for order, family in enumerate(CHECK_FAMILIES):
            instances = per_family[family]
            for subject, hname in instances or [("", None)]:
                rows.append((c.name, family, order, subject, hname, bool(instances),
                             c.min_rows, c.max_rows, header))
    return rows


def rule_catalog(spark: SparkSession, contracts: Mapping[str, Contract] = CONTRACTS) -> DataFrame:
    """The declared rules as a small table (its size is fixed by the
    contracts, so broadcasting it is safe)."""
    return F.broadcast(spark.createDataFrame(catalog_rows(contracts), RULE_SCHEMA))


def counter_columns(raw: DataFrame, contract: Contract) -> list[tuple[str, str, Column]]:
    """(family, subject, 0/1 per row) for every row-wise counter of a dataset;
    the ``row_count_sanity`` counter counts rows."""
    good = _good(raw)

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    items: list[tuple[str, str, Column]] = [
        ("row_count_sanity", "", F.lit(1)),
        ("parseability", "", flag(F.col("bad_line").isNotNull()) if "bad_line" in raw.columns else F.lit(0)),
    ]
    for col in contract.mandatory:
        if col in raw.columns:
            items.append(("mandatory_fields", col, flag(is_missing(col))))
    if contract.id_column and contract.id_column in raw.columns:
        items.append(("id_format", contract.id_column, flag(good & ~is_uuid(contract.id_column))))
    for col, allowed in contract.allowed_values.items():
        if col in raw.columns:
            items.append(("allowed_values", col, flag(good & _is_disallowed(F.col(col), allowed))))
    for start, end in contract.chronology:
        if start in raw.columns and end in raw.columns:
            reversed_ = F.coalesce(parse_instant(end) < parse_instant(start), F.lit(False))
            items.append(("chronology", chronology_subject((start, end)), flag(good & reversed_)))
    return items


def row_counts(raws: Mapping[str, DataFrame], contracts: Mapping[str, Contract],
               families: Collection[str] = CHECK_FAMILIES) -> DataFrame:
    """Every row-wise counter of every dataset, per run, in one aggregate.

    Each dataset's rows are projected to the same fixed-width layout of
    counter columns (unused ones are 0), the six projections are unioned, and
    a single aggregate grouped by (run, dataset) sums them; a small catalog
    then names each position. Long output: (run_id, dataset, family,
    subject, violations, repeated).
    """
    layouts = {n: [i for i in counter_columns(raws[n], c) if i[0] in families]
               for n, c in contracts.items() if n in raws}
    layouts = {n: items for n, items in layouts.items() if items}
    width = max(len(v) for v in layouts.values())
    parts = []
    for name, items in layouts.items():
        cols = [e.cast("bigint").alias(f"_c{i}") for i, (_, _, e) in enumerate(items)]
        cols += [F.lit(0).cast("bigint").alias(f"_c{i}") for i in range(len(items), width)]
        parts.append(raws[name].select("run_id", F.lit(name).alias("dataset"), *cols))
    sums = reduce(DataFrame.unionByName, parts).groupBy("run_id", "dataset").agg(
        *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(width)])
    names = [(n, i, fam, subj) for n, items in layouts.items() for i, (fam, subj, _) in enumerate(items)]
    spark = next(iter(raws.values())).sparkSession
    catalog = F.broadcast(spark.createDataFrame(names, "dataset string, _pos int, family string, subject string"))
    cells = sums.select("run_id", "dataset", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.col(f"_c{i}").alias("violations")) for i in range(width)])))
    return cells.join(catalog, ["dataset", "_pos"]).select(
        "run_id", "dataset", "family", "subject", F.col("violations").cast("bigint"),
        F.lit(None).cast("boolean").alias("repeated"))


def duplicate_counts(raws: Mapping[str, DataFrame], contracts: Mapping[str, Contract]) -> DataFrame:
    """Repeated keys per run of every dataset, in the layout of
    :func:`row_counts`, from one keyed aggregate over all datasets.

    Single id: violations is the number of distinct present ids seen more than
    once; missing ids (NULL or a null token) are one value, which makes the
    batch fail without adding to the count. Composite key: violations is the
    number of rows in groups of two or more; missing parts compare equal.
    Keys combine map-side, so a key holding a large share of a batch is one
    row per task before the shuffle.
    """
    parts, subjects = [], {}
    for name, c in contracts.items():
        key = c.duplicate_key
        if name not in raws or not key or any(k not in raws[name].columns for k in key):
            continue
        raw = raws[name]
        subjects[name] = ",".join(key)
        parts.append(raw.filter(_good(raw)).select(
            "run_id", F.lit(name).alias("dataset"), F.lit(c.id_column is None).alias("_composite"),
            F.array(*[_missing_key(F.col(k)) for k in key]).alias("_k")))
    groups = (reduce(DataFrame.unionByName, parts)
              .groupBy("run_id", "dataset", "_composite", "_k").agg(F.count(F.lit(1)).alias("_n")))
    repeated = F.col("_n") > 1
    per = groups.groupBy("run_id", "dataset").agg(
        F.max("_composite").alias("_composite"),
        F.count_if(repeated & F.col("_k")[0].isNotNull()).alias("_ids"),
        F.sum(F.when(repeated, F.col("_n")).otherwise(F.lit(0))).alias("_rows"),
        F.max(repeated).alias("repeated"))
    subject = F.create_map(*[x for n, s in subjects.items() for x in (F.lit(n), F.lit(s))])
    return per.select(
        "run_id", "dataset", F.lit("duplicates").alias("family"), subject[F.col("dataset")].alias("subject"),
        F.when(F.col("_composite"), F.col("_rows")).otherwise(F.col("_ids")).cast("bigint").alias("violations"),
        "repeated")


def disallowed_values(raw: DataFrame, contract: Contract) -> DataFrame | None:
    """Sorted distinct offending values per run and coded column. Values are
    de-duplicated by a shuffle before they are gathered into lists."""
    parts = [raw.filter(_good(raw) & _is_disallowed(F.col(col), allowed))
             .select("run_id", F.lit(col).alias("subject"), F.col(col).alias("value"))
             for col, allowed in contract.allowed_values.items() if col in raw.columns]
    if not parts:
        return None
    values = reduce(DataFrame.unionByName, parts).distinct()
    return values.groupBy("run_id", "subject").agg(
        F.lit(contract.name).alias("dataset"),
        F.sort_array(F.collect_list("value")).alias("bad_values"))


class BatchChecks:
    """All checks of all delivered batches, built lazily from the landing
    tables: raw batches per dataset, the expected deliveries and the listing.

    The raw tables are reduced to a few counters per batch (one aggregate per
    dataset plus one keyed aggregate); everything else is derived from those
    counters, the rule catalog and the matched files in one frame,
    :meth:`rule_results`.
    """

    def __init__(self, raws: Mapping[str, DataFrame], schedule: DataFrame,
                 files: DataFrame, contracts: Mapping[str, Contract] = CONTRACTS,
                 drop_root: str = DROP_ROOT, families: Collection[str] = CHECK_FAMILIES,
                 counted: Collection[str] | None = None):
        """``families`` and ``counted`` (datasets, default all) limit what is
        counted in the raw tables, for callers that ask for no other results."""
        self.families = set(families)
        self.counted = {n: c for n, c in contracts.items() if counted is None or n in counted}
        self.raws = dict(raws)
        self.schedule = schedule
        self.files = files
        self.contracts = dict(contracts)
        self.drop_root = drop_root
        self.spark = schedule.sparkSession
        self._counts: DataFrame | None = None
        self._values: DataFrame | None = None
        self._results: DataFrame | None = None

    def materialize(self) -> "BatchChecks":
        """Checkpoint the per-batch counters (a few rows per batch) and cache
        the rule results derived from them, so that the raw tables are scanned
        once however many results are derived."""
        from gatehouse.session import shared_dir
        shared_dir(self.spark)
        self._counts = self.counts().checkpoint()
        self._results = None
        # Derived from the checkpoint and the listing, so a lost cached copy
        # is cheap to rebuild.
        self._results = self.rule_results().cache()
        return self

    # -- building blocks -------------------------------------------------
    def expected(self) -> DataFrame:
        """Schedule rows restricted to datasets with a contract."""
        return (self.schedule.filter(F.col("dataset").isin(list(self.contracts)))
                .select("run_id", "dataset"))

    def delivered(self) -> DataFrame:
        """Expected deliveries that have a matching file, with its header."""
        m = matched_files(self.schedule.filter(F.col("dataset").isin(list(self.contracts))),
                          self.files, self.drop_root)
        return m.filter("has_file").select("run_id", "dataset", "path", "header_line")

    def counts(self) -> DataFrame:
        if self._counts is None:
            parts = []
            if self.families - {"schema", "duplicates"}:
                parts.append(row_counts(self.raws, self.counted, self.families))
            if "duplicates" in self.families:
                parts.append(duplicate_counts(self.raws, self.counted))
            self._counts = reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame(
                [], "run_id string, dataset string, family string, subject string, violations bigint, repeated boolean")
        return self._counts

    def values(self) -> DataFrame:
        if self._values is None:
            parts = [d for d in (disallowed_values(self.raws[n], c)
                                 for n, c in self.contracts.items() if n in self.raws) if d is not None]
            self._values = reduce(DataFrame.unionByName, parts)
        return self._values

    def rule_results(self) -> DataFrame:
        """One row per expected delivery and rule instance (placeholders for
        families that do not apply), with the verdict of each rule:

        run_id, dataset, family, family_order, subject, applies, has_file,
        present, passed, violations, row_count, min_rows, max_rows,
        missing_columns, unexpected_columns.
        """
        if self._results is not None:
            return self._results
        files = self.delivered().select("run_id", "dataset", "header_line", F.lit(True).alias("has_file"))
        grid = (self.expected().join(rule_catalog(self.spark, self.contracts), "dataset")
                .join(files, ["run_id", "dataset"], "left")
                .join(self.counts(), ["run_id", "dataset", "family", "subject"], "left"))
        header = F.coalesce(F.split(F.col("header_line"), ",", -1), F.array().cast("array<string>"))
        v = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
        missing = F.array_sort(F.array_except(F.col("declared"), header))
        unexpected = F.array_sort(F.array_except(header, F.col("declared")))
        present = F.coalesce(F.array_contains(header, F.col("header_name")), F.lit(False))
        in_bounds = v.between(F.col("min_rows"), F.col("max_rows"))
        family = F.col("family")
        passed = (F.when(~F.col("applies"), F.lit(True))
                   .when(family == "schema", (F.size(missing) == 0) & (F.size(unexpected) == 0))
                   .when(family == "mandatory_fields", present & (v == 0))
                   .when(family == "duplicates", ~F.coalesce(F.col("repeated"), F.lit(False)))
                   .when(family == "row_count_sanity", in_bounds)
                   .otherwise(v == 0))
        violations = (F.when(~F.col("applies"), F.lit(0))
                       .when(family == "schema", F.size(missing) + F.size(unexpected))
                       .when(family == "row_count_sanity", F.when(in_bounds, 0).otherwise(1))
                       .otherwise(v)).cast("bigint")
        return grid.select(
            "run_id", "dataset", "family", "family_order", "subject", "applies",
            F.coalesce(F.col("has_file"), F.lit(False)).alias("has_file"),
            present.alias("present"), passed.alias("passed"), violations.alias("violations"),
            F.when(family == "row_count_sanity", v).alias("row_count"), "min_rows", "max_rows",
            F.when(family == "schema", missing).alias("missing_columns"),
            F.when(family == "schema", unexpected).alias("unexpected_columns"))

    def _family(self, family: str, delivered_only: bool = False) -> DataFrame:
        r = self.rule_results().filter((F.col("family") == family) & F.col("applies"))
        return r.filter("has_file") if delivered_only else r

    # -- one query per check family ---------------------------------------
    def parseability(self) -> DataFrame:
        return self._family("parseability").select("run_id", "dataset", "passed", "violations")

    def schema(self) -> DataFrame:
        return self._family("schema", True).select("run_id", "dataset", "passed", "missing_columns",
                                                   "unexpected_columns")

    def mandatory_fields(self) -> DataFrame:
        return self._family("mandatory_fields", True).select(
            "run_id", "dataset", F.col("subject").alias("column_name"), "present", "passed", "violations")

    def id_format(self) -> DataFrame:
        return self._family("id_format").select("run_id", "dataset", "passed", "violations")

    def chronology(self) -> DataFrame:
        return self._family("chronology").select("run_id", "dataset", "passed", "violations")

    def allowed_values(self) -> DataFrame:
        out = self._family("allowed_values").join(self.values(), ["run_id", "dataset", "subject"], "left")
        return out.select("run_id", "dataset", F.col("subject").alias("column_name"), "passed",
                          "violations",
                          F.coalesce(F.col("bad_values"), F.array().cast("array<string>"))
                          .alias("bad_values"))

    def duplicate_keys(self, composite: bool) -> DataFrame:
        names = [n for n, c in self.contracts.items()
                 if (bool(c.composite_key) and not c.id_column) == composite and c.duplicate_key]
        return (self._family("duplicates").filter(F.col("dataset").isin(names))
                .select("run_id", "dataset", "passed", "violations"))

    def row_count(self) -> DataFrame:
        return self._family("row_count_sanity").select(
            "run_id", "dataset", "row_count", "min_rows", "max_rows", "passed",
            F.when(F.col("row_count") < F.col("min_rows"), "below")
             .when(F.col("row_count") > F.col("max_rows"), "above").alias("side"))

    def results(self) -> DataFrame:
        """One row per rule instance of every delivered batch, passing ones
        included: (run_id, dataset, check_name, subject, passed, violations)."""
        return (self.rule_results().filter(F.col("has_file") & F.col("applies"))
                .select("run_id", "dataset", F.col("family").alias("check_name"),
                        F.when(F.col("subject") != "", F.col("subject")).alias("subject"),
                        "passed", "violations"))
