"""Expected results of delivery matching and the pre-load gate in DuckDB SQL
over the landing tables. The per-dataset parts are generated from the
contracts, so a statement follows the same declarations as the Spark job.
"""

from __future__ import annotations

from gatehouse.contracts import CHECK_FAMILIES, CONTRACTS, transitive_dependencies
from gatehouse.functions import duckdb_sql as q


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(items) -> str:
    return "[" + ", ".join(_lit(i) for i in items) + "]::VARCHAR[]"


def _good(name: str) -> str:
    return "bad_line IS NULL" if CONTRACTS[name].has_bad_line else "TRUE"


DISCOVER_FILES_SQL = r"""
SELECT s.run_id, s.dataset, f.path, f.size_bytes, f.modified_at AS arrived_at
FROM delivery_schedule s
JOIN delivery_files f
  ON NOT f.is_dir AND f.path = '/drop/weekly/' || s.run_id || '/' || f.file_name
 AND f.file_name LIKE replace(replace(replace(s.file_pattern, '%', '\%'), '_', '\_'), '*', '%') ESCAPE '\'
"""

LATEST_DELIVERY_SQL = f"""
SELECT run_id, dataset, path, arrived_at, candidates FROM (
  SELECT *, count(*) OVER (PARTITION BY run_id, dataset) AS candidates
  FROM ({DISCOVER_FILES_SQL}) d)
QUALIFY row_number() OVER (PARTITION BY run_id, dataset ORDER BY arrived_at DESC, path DESC) = 1
"""

_MATCHED = f"""
SELECT s.run_id, s.dataset, s.scheduled_at, s.sla_minutes, l.path, l.arrived_at, f.header_line
FROM delivery_schedule s
LEFT JOIN ({LATEST_DELIVERY_SQL}) l ON l.run_id = s.run_id AND l.dataset = s.dataset
LEFT JOIN delivery_files f ON f.path = l.path
"""

DELIVERY_SLA_CHECK_SQL = f"""
WITH m AS (SELECT *, scheduled_at + sla_minutes * INTERVAL 1 MINUTE AS deadline FROM ({_MATCHED}) x)
SELECT run_id, dataset, path, arrived_at, deadline,
       CASE WHEN arrived_at <= deadline THEN 'ON_TIME' ELSE 'SLA_MISSED' END AS status,
       CASE WHEN arrived_at IS NULL THEN NULL
            WHEN arrived_at <= deadline THEN 0
            ELSE CAST(ceil((epoch_us(arrived_at) - epoch_us(deadline)) / 60000000.0) AS BIGINT) END
         AS minutes_late
FROM m
"""

RUN_COMPLETENESS_SQL = f"""
SELECT run_id, count(*) AS expected, count(path) AS delivered,
       COALESCE(list_sort(array_agg(dataset) FILTER (WHERE path IS NULL)), []::VARCHAR[]) AS missing_datasets,
       count(path) = count(*) AS complete, max(arrived_at) AS last_arrival,
       max(deadline) AS latest_deadline
FROM ({DELIVERY_SLA_CHECK_SQL}) s
GROUP BY run_id
"""

# -- per-batch counters, one SELECT per dataset ----------------------------------


def _counts(name: str, exprs: dict[str, str]) -> str:
    cols = ", ".join(f"{e} AS {k}" for k, e in exprs.items())
    return f"SELECT run_id, {_lit(name)} AS dataset, {cols} FROM raw_{name} GROUP BY run_id"


PARSEABILITY_COUNTS = " UNION ALL ".join(
    _counts(n, {"n": "count_if(bad_line IS NOT NULL)" if c.has_bad_line else "0"})
    for n, c in CONTRACTS.items())

CHECK_PARSEABILITY_SQL = f"""
SELECT s.run_id, s.dataset, COALESCE(v.n, 0) = 0 AS passed, CAST(COALESCE(v.n, 0) AS BIGINT) AS violations
FROM delivery_schedule s LEFT JOIN ({PARSEABILITY_COUNTS}) v ON v.run_id = s.run_id AND v.dataset = s.dataset
"""

_DECLARED = "CASE dataset " + " ".join(
    f"WHEN {_lit(n)} THEN {_list(c.header)}" for n, c in CONTRACTS.items()) + " END"

CHECK_SCHEMA_SQL = f"""
WITH m AS (
  SELECT run_id, dataset, COALESCE(string_split(header_line, ','), []::VARCHAR[]) AS h, {_DECLARED} AS d
  FROM ({_MATCHED}) x WHERE path IS NOT NULL),
c AS (
  SELECT run_id, dataset,
         list_sort(list_filter(d, lambda x: NOT list_contains(h, x))) AS missing_columns,
         list_sort(list_distinct(list_filter(h, lambda x: NOT list_contains(d, x)))) AS unexpected_columns
  FROM m)
SELECT run_id, dataset, len(missing_columns) = 0 AND len(unexpected_columns) = 0 AS passed,
       missing_columns, unexpected_columns
FROM c
"""

_MANDATORY_COUNTS = " UNION ALL ".join(
    f"SELECT run_id, {_lit(n)} AS dataset, {_lit(col)} AS column_name, {_lit(c.header[c.columns.index(col)])} AS h, "
    f"count_if({q.is_missing(col)}) AS n FROM raw_{n} GROUP BY run_id"
    for n, c in CONTRACTS.items() for col in c.mandatory)

_MANDATORY_RULES = " UNION ALL ".join(
    f"SELECT {_lit(n)} AS dataset, {_lit(col)} AS column_name, {_lit(c.header[c.columns.index(col)])} AS h"
    for n, c in CONTRACTS.items() for col in c.mandatory)

CHECK_MANDATORY_FIELDS_SQL = f"""
WITH m AS (SELECT * FROM ({_MATCHED}) x WHERE path IS NOT NULL),
r AS (SELECT m.run_id, m.dataset, r.column_name, r.h,
             COALESCE(list_contains(string_split(m.header_line, ','), r.h), FALSE) AS present
      FROM m JOIN ({_MANDATORY_RULES}) r ON r.dataset = m.dataset)
SELECT r.run_id, r.dataset, r.column_name, r.present, r.present AND COALESCE(v.n, 0) = 0 AS passed,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS violations
FROM r LEFT JOIN ({_MANDATORY_COUNTS}) v
  ON v.run_id = r.run_id AND v.dataset = r.dataset AND v.column_name = r.column_name
"""

_ID_COUNTS = " UNION ALL ".join(
    _counts(n, {"n": f"count_if({_good(n)} AND NOT {q.is_uuid(c.id_column)})"})
    for n, c in CONTRACTS.items() if c.id_column)
_ID_DATASETS = ", ".join(_lit(n) for n, c in CONTRACTS.items() if c.id_column)

CHECK_ID_FORMAT_SQL = f"""
SELECT s.run_id, s.dataset, COALESCE(v.n, 0) = 0 AS passed, CAST(COALESCE(v.n, 0) AS BIGINT) AS violations
FROM delivery_schedule s LEFT JOIN ({_ID_COUNTS}) v ON v.run_id = s.run_id AND v.dataset = s.dataset
WHERE s.dataset IN ({_ID_DATASETS})
"""


def _disallowed(col: str, allowed) -> str:
    vals = ", ".join(_lit(a) for a in allowed)
    return f"({col} IS NOT NULL AND {col} <> '' AND NOT {q.is_token(col)} AND {col} NOT IN ({vals}))"


_ALLOWED_COUNTS = " UNION ALL ".join(
    f"SELECT run_id, {_lit(n)} AS dataset, {_lit(col)} AS column_name, "
    f"count_if({_good(n)} AND {_disallowed(col, allowed)}) AS n, "
    f"list_sort(list_distinct(array_agg({col}) FILTER (WHERE {_good(n)} AND {_disallowed(col, allowed)}))) AS vals "
    f"FROM raw_{n} GROUP BY run_id"
    for n, c in CONTRACTS.items() for col, allowed in c.allowed_values.items())
_ALLOWED_RULES = " UNION ALL ".join(
    f"SELECT {_lit(n)} AS dataset, {_lit(col)} AS column_name"
    for n, c in CONTRACTS.items() for col in c.allowed_values)

CHECK_ALLOWED_VALUES_SQL = f"""
SELECT s.run_id, s.dataset, r.column_name, COALESCE(v.n, 0) = 0 AS passed,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS violations, COALESCE(v.vals, []::VARCHAR[]) AS bad_values
FROM delivery_schedule s JOIN ({_ALLOWED_RULES}) r ON r.dataset = s.dataset
LEFT JOIN ({_ALLOWED_COUNTS}) v ON v.run_id = s.run_id AND v.dataset = s.dataset AND v.column_name = r.column_name
"""

_CHRONO_COUNTS = " UNION ALL ".join(
    _counts(n, {"n": f"count_if({_good(n)} AND COALESCE({q.instant(b)} < {q.instant(a)}, FALSE))"})
    for n, c in CONTRACTS.items() for a, b in c.chronology)
_CHRONO_DATASETS = ", ".join(_lit(n) for n, c in CONTRACTS.items() if c.chronology)

CHECK_CHRONOLOGY_SQL = f"""
SELECT s.run_id, s.dataset, COALESCE(v.n, 0) = 0 AS passed, CAST(COALESCE(v.n, 0) AS BIGINT) AS violations
FROM delivery_schedule s LEFT JOIN ({_CHRONO_COUNTS}) v ON v.run_id = s.run_id AND v.dataset = s.dataset
WHERE s.dataset IN ({_CHRONO_DATASETS})
"""


def _norm_key(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR {q.is_token(col)} THEN NULL ELSE {col} END)"


_DUP_ID_COUNTS = " UNION ALL ".join(
    f"SELECT run_id, {_lit(n)} AS dataset, CAST(count_if(g > 1 AND k IS NOT NULL) AS BIGINT) AS n, "
    f"bool_or(g > 1) AS rep FROM (SELECT run_id, {_norm_key('id')} AS k, count(*) AS g FROM raw_{n} "
    f"WHERE {_good(n)} GROUP BY ALL) t GROUP BY run_id"
    for n, c in CONTRACTS.items() if c.id_column)

CHECK_DUPLICATE_IDS_SQL = f"""
SELECT s.run_id, s.dataset, NOT COALESCE(v.rep, FALSE) AS passed, COALESCE(v.n, 0) AS violations
FROM delivery_schedule s LEFT JOIN ({_DUP_ID_COUNTS}) v ON v.run_id = s.run_id AND v.dataset = s.dataset
WHERE s.dataset IN ({_ID_DATASETS})
"""

_COMPOSITE = [n for n, c in CONTRACTS.items() if c.composite_key and not c.id_column]
_DUP_COMPOSITE_COUNTS = " UNION ALL ".join(
    f"SELECT run_id, {_lit(n)} AS dataset, CAST(COALESCE(sum(CASE WHEN g > 1 THEN g ELSE 0 END), 0) AS BIGINT) AS n, "
    f"bool_or(g > 1) AS rep FROM (SELECT run_id, "
    + ", ".join(f"{_norm_key(k)} AS k{i}" for i, k in enumerate(CONTRACTS[n].composite_key))
    + f", count(*) AS g FROM raw_{n} WHERE {_good(n)} GROUP BY ALL) t GROUP BY run_id"
    for n in _COMPOSITE)

CHECK_DUPLICATE_COMPOSITE_SQL = f"""
SELECT s.run_id, s.dataset, NOT COALESCE(v.rep, FALSE) AS passed, COALESCE(v.n, 0) AS violations
FROM delivery_schedule s LEFT JOIN ({_DUP_COMPOSITE_COUNTS}) v ON v.run_id = s.run_id AND v.dataset = s.dataset
WHERE s.dataset IN ({", ".join(_lit(n) for n in _COMPOSITE)})
"""

_ROWS = " UNION ALL ".join(_counts(n, {"n": "count(*)"}) for n in CONTRACTS)
_BOUNDS = " UNION ALL ".join(
    f"SELECT {_lit(n)} AS dataset, CAST({c.min_rows} AS BIGINT) AS lo, CAST({c.max_rows} AS BIGINT) AS hi"
    for n, c in CONTRACTS.items())

CHECK_ROW_COUNT_SQL = f"""
WITH r AS (
  SELECT s.run_id, s.dataset, CAST(COALESCE(v.n, 0) AS BIGINT) AS row_count, b.lo, b.hi
  FROM delivery_schedule s JOIN ({_BOUNDS}) b ON b.dataset = s.dataset
  LEFT JOIN ({_ROWS}) v ON v.run_id = s.run_id AND v.dataset = s.dataset)
SELECT run_id, dataset, row_count, lo AS min_rows, hi AS max_rows, row_count BETWEEN lo AND hi AS passed,
       CASE WHEN row_count < lo THEN 'below' WHEN row_count > hi THEN 'above' END AS side
FROM r
"""

_FAMILY_ORDER = " UNION ALL ".join(
    f"SELECT {_lit(f)} AS check_name, {i} AS family_order" for i, f in enumerate(CHECK_FAMILIES))

VALIDATE_CONTRACT_SQL = f"""
WITH d AS (SELECT run_id, dataset FROM ({_MATCHED}) x WHERE path IS NOT NULL),
fam AS (
  SELECT run_id, dataset, 'parseability' AS check_name, passed, violations FROM ({CHECK_PARSEABILITY_SQL}) a
  UNION ALL SELECT run_id, dataset, 'schema', passed,
         CAST(len(missing_columns) + len(unexpected_columns) AS BIGINT) FROM ({CHECK_SCHEMA_SQL}) b
  UNION ALL SELECT run_id, dataset, 'mandatory_fields', passed, violations FROM ({CHECK_MANDATORY_FIELDS_SQL}) c
  UNION ALL SELECT run_id, dataset, 'id_format', passed, violations FROM ({CHECK_ID_FORMAT_SQL}) e
  UNION ALL SELECT run_id, dataset, 'allowed_values', passed, violations FROM ({CHECK_ALLOWED_VALUES_SQL}) f
  UNION ALL SELECT run_id, dataset, 'chronology', passed, violations FROM ({CHECK_CHRONOLOGY_SQL}) g
  UNION ALL SELECT run_id, dataset, 'duplicates', passed, violations FROM ({CHECK_DUPLICATE_IDS_SQL}) h
  UNION ALL SELECT run_id, dataset, 'duplicates', passed, violations FROM ({CHECK_DUPLICATE_COMPOSITE_SQL}) i
  UNION ALL SELECT run_id, dataset, 'row_count_sanity', passed,
         CAST(CASE WHEN passed THEN 0 ELSE 1 END AS BIGINT) FROM ({CHECK_ROW_COUNT_SQL}) j),
agg AS (SELECT run_id, dataset, check_name, bool_and(passed) AS passed,
               CAST(sum(violations) AS BIGINT) AS violations FROM fam GROUP BY ALL),
grid AS (SELECT d.run_id, d.dataset, o.check_name, o.family_order FROM d, ({_FAMILY_ORDER}) o),
full_ AS (SELECT g.run_id, g.dataset, g.check_name, g.family_order, COALESCE(a.passed, TRUE) AS passed,
                 COALESCE(a.violations, 0) AS violations
          FROM grid g LEFT JOIN agg a USING (run_id, dataset, check_name))
SELECT run_id, dataset, check_name, passed, violations FROM full_ f
WHERE check_name = 'parseability' OR NOT EXISTS (
  SELECT 1 FROM full_ p WHERE p.run_id = f.run_id AND p.dataset = f.dataset
   AND p.check_name = 'parseability' AND NOT p.passed)
"""

_ORDERED_FAILED = f"""
SELECT v.run_id, v.dataset, list_transform(list_sort(array_agg(struct_pack(o := o.family_order, n := v.check_name))
         FILTER (WHERE NOT v.passed)), lambda x: x.n) AS failed
FROM ({VALIDATE_CONTRACT_SQL}) v JOIN ({_FAMILY_ORDER}) o ON o.check_name = v.check_name
GROUP BY v.run_id, v.dataset
"""

BATCH_VERDICT_SQL = f"""
WITH m AS (SELECT * FROM ({_MATCHED}) x),
f AS ({_ORDERED_FAILED}),
r AS (SELECT m.run_id, m.dataset, m.path IS NOT NULL AS has_file, COALESCE(f.failed, []::VARCHAR[]) AS failed,
             COALESCE(v.n, 0) AS n
      FROM m LEFT JOIN f ON f.run_id = m.run_id AND f.dataset = m.dataset
      LEFT JOIN ({_ROWS}) v ON v.run_id = m.run_id AND v.dataset = m.dataset)
SELECT run_id, dataset,
       CASE WHEN NOT has_file OR len(failed) > 0 THEN 'REJECTED' ELSE 'VALID' END AS status,
       CAST(CASE WHEN NOT has_file OR list_contains(failed, 'parseability') THEN 0 ELSE n END AS BIGINT)
         AS row_count,
       CASE WHEN NOT has_file THEN ['file_missing'] ELSE failed END AS failed_checks
FROM r
"""

_CLOSURE = " UNION ALL ".join(
    f"SELECT {_lit(d)} AS dataset, {_lit(dep)} AS depends_on"
    for d, deps in transitive_dependencies().items() for dep in sorted(deps))

CASCADE_SKIP_SQL = f"""
WITH v AS ({BATCH_VERDICT_SQL}),
b AS (SELECT v.run_id, v.dataset, list_sort(list_distinct(array_agg(c.depends_on))) AS blockers
      FROM v JOIN ({_CLOSURE}) c ON c.dataset = v.dataset
      JOIN v p ON p.run_id = v.run_id AND p.dataset = c.depends_on AND p.status = 'REJECTED'
      GROUP BY v.run_id, v.dataset)
SELECT v.run_id, v.dataset,
       CASE WHEN v.status <> 'REJECTED' AND b.blockers IS NOT NULL THEN 'SKIPPED' ELSE v.status END AS status,
       CASE WHEN v.status <> 'REJECTED' AND b.blockers IS NOT NULL THEN b.blockers ELSE []::VARCHAR[] END
         AS blocked_by
FROM v LEFT JOIN b ON b.run_id = v.run_id AND b.dataset = v.dataset
"""

PRE_LOAD_GATE_SQL = f"""
WITH v AS ({BATCH_VERDICT_SQL}), c AS ({CASCADE_SKIP_SQL})
SELECT v.run_id, v.dataset, c.status, v.row_count,
       CASE WHEN c.status = 'SKIPPED' THEN []::VARCHAR[] ELSE v.failed_checks END AS failed_checks
FROM v JOIN c ON c.run_id = v.run_id AND c.dataset = v.dataset
"""

SCHEMA_DRIFT_SQL = f"""
SELECT run_id, dataset, unnest(missing_columns) AS column_name, 'missing' AS change FROM ({CHECK_SCHEMA_SQL}) a
UNION ALL
SELECT run_id, dataset, unnest(unexpected_columns), 'unexpected' FROM ({CHECK_SCHEMA_SQL}) b
"""

ROW_COUNT_PROFILE_SQL = f"""
SELECT dataset, count(*) AS runs, min(row_count) AS min_rows_seen, max(row_count) AS max_rows_seen,
       CAST(sum(row_count) AS BIGINT) AS total_rows, CAST(sum(row_count) AS DOUBLE) / count(*) AS mean_rows,
       count_if(NOT passed) AS runs_out_of_bounds
FROM ({CHECK_ROW_COUNT_SQL}) r GROUP BY dataset
"""

_SUBJECTS = {n: {"id_format": c.id_column, "duplicates": ",".join(c.duplicate_key),
                 "chronology": ",".join(c.chronology[0]) if c.chronology else None}
             for n, c in CONTRACTS.items()}


def _subject(family: str) -> str:
    cases = " ".join(f"WHEN {_lit(n)} THEN {_lit(s[family])}" for n, s in _SUBJECTS.items() if s[family])
    return f"CASE dataset {cases} END"


CHECK_RESULTS_SQL = f"""
WITH d AS (SELECT run_id, dataset FROM ({_MATCHED}) x WHERE path IS NOT NULL),
r AS (
  SELECT run_id, dataset, 'parseability' AS check_name, CAST(NULL AS VARCHAR) AS subject, passed, violations
    FROM ({CHECK_PARSEABILITY_SQL}) a
  UNION ALL SELECT run_id, dataset, 'schema', NULL, passed,
         CAST(len(missing_columns) + len(unexpected_columns) AS BIGINT) FROM ({CHECK_SCHEMA_SQL}) b
  UNION ALL SELECT run_id, dataset, 'mandatory_fields', column_name, passed, violations
    FROM ({CHECK_MANDATORY_FIELDS_SQL}) c
  UNION ALL SELECT run_id, dataset, 'id_format', {_subject('id_format')}, passed, violations
    FROM ({CHECK_ID_FORMAT_SQL}) e
  UNION ALL SELECT run_id, dataset, 'allowed_values', column_name, passed, violations
    FROM ({CHECK_ALLOWED_VALUES_SQL}) f
  UNION ALL SELECT run_id, dataset, 'chronology', {_subject('chronology')}, passed, violations
    FROM ({CHECK_CHRONOLOGY_SQL}) g
  UNION ALL SELECT run_id, dataset, 'duplicates', {_subject('duplicates')}, passed, violations
    FROM ({CHECK_DUPLICATE_IDS_SQL}) h
  UNION ALL SELECT run_id, dataset, 'duplicates', {_subject('duplicates')}, passed, violations
    FROM ({CHECK_DUPLICATE_COMPOSITE_SQL}) i
  UNION ALL SELECT run_id, dataset, 'row_count_sanity', NULL, passed,
         CAST(CASE WHEN passed THEN 0 ELSE 1 END AS BIGINT) FROM ({CHECK_ROW_COUNT_SQL}) j)
SELECT r.* FROM r JOIN d ON d.run_id = r.run_id AND d.dataset = r.dataset
"""
