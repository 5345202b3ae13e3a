"""Expected results of the audit-trail analytics and the delivery profiles in
DuckDB SQL over the landing tables."""

from __future__ import annotations

from gatehouse.contracts import CONTRACTS
from gatehouse.functions import duckdb_sql as q

_ONE_PER_SEQ = "(SELECT * FROM run_audit QUALIFY row_number() OVER (PARTITION BY seq) = 1)"

REJECTED_OR_SKIPPED_SQL = """
SELECT run_id, dataset, status, stage, recorded_at, seq FROM run_audit
WHERE status IN ('REJECTED', 'SKIPPED')
ORDER BY recorded_at DESC, seq DESC
"""

SLA_ON_TIME_RATE_SQL = """
SELECT dataset, count(*) AS checks, avg(CASE WHEN status = 'ON_TIME' THEN 1.0 ELSE 0.0 END) AS pct_on_time
FROM run_audit WHERE stage = 'SENSING' GROUP BY dataset
"""

DELIVERY_HEALTH_SQL = f"""
SELECT dataset, count(DISTINCT run_id) AS runs,
       count_if(stage = 'SENSING' AND status = 'SLA_MISSED') AS sla_misses,
       count_if(stage = 'PRE_VALIDATION' AND status = 'REJECTED') AS rejections,
       count_if(stage = 'PRE_VALIDATION' AND status = 'SKIPPED') AS skips,
       count_if(stage = 'LOAD' AND status = 'SUCCESS') AS load_successes
FROM {_ONE_PER_SEQ} a WHERE dataset IS NOT NULL GROUP BY dataset
"""

CHECK_FAILURE_FREQUENCY_SQL = f"""
WITH r AS (SELECT dataset, run_id, unnest(failed_checks) AS check_name FROM {_ONE_PER_SEQ} a
           WHERE stage = 'PRE_VALIDATION' AND status = 'REJECTED')
SELECT dataset, check_name, count(*) AS failures, count(DISTINCT run_id) AS runs, max(run_id) AS last_run
FROM r GROUP BY ALL
"""

_ATTEMPTS = f"""
SELECT *, greatest(CAST(sum(CASE WHEN stage = 'SENSING' AND dataset = 'organizations' THEN 1 ELSE 0 END)
         OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER), 1)
       AS attempt
FROM {_ONE_PER_SEQ} a
"""

RERUN_HISTORY_SQL = f"""
WITH a AS ({_ATTEMPTS}),
p AS (SELECT run_id, attempt, min(seq) AS first_seq,
             arg_max(status, seq) FILTER (WHERE stage = 'POST_VALIDATION' AND dataset IS NULL) AS post
      FROM a GROUP BY run_id, attempt),
r AS (SELECT run_id, count(*) AS attempts, min(attempt) AS fa, max(attempt) AS la FROM p GROUP BY run_id)
SELECT r.run_id, r.attempts, f.post AS first_post_status, l.post AS last_post_status,
       f.first_seq, l.first_seq AS last_seq
FROM r JOIN p f ON f.run_id = r.run_id AND f.attempt = r.fa
       JOIN p l ON l.run_id = r.run_id AND l.attempt = r.la
WHERE r.attempts >= 2
"""

STAGE_TIMELINE_SQL = f"""
SELECT run_id, attempt, stage, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       count(DISTINCT seq) AS events
FROM ({_ATTEMPTS}) a GROUP BY ALL
"""

RUN_SUMMARY_SQL = """
WITH g AS (SELECT run_id, dataset, arg_max(status, seq) AS status FROM run_audit
           WHERE stage = 'PRE_VALIDATION' AND dataset IS NOT NULL GROUP BY ALL),
rj AS (SELECT run_id, list_sort(array_agg(dataset)) AS rejected FROM g
       WHERE status IN ('REJECTED', 'FAILED') GROUP BY run_id),
p AS (SELECT run_id, arg_max(status, seq) AS post FROM run_audit
      WHERE stage = 'POST_VALIDATION' AND dataset IS NULL GROUP BY run_id),
r AS (SELECT DISTINCT run_id FROM run_audit),
s AS (SELECT r.run_id, COALESCE(rj.rejected, []::VARCHAR[]) AS rejected_datasets, p.post AS post_status
      FROM r LEFT JOIN rj USING (run_id) LEFT JOIN p USING (run_id))
SELECT run_id, rejected_datasets, post_status,
       len(rejected_datasets) = 0 AND (post_status IS NULL OR post_status = 'SUCCESS') AS overall_ok,
       len(rejected_datasets) = 0 AND COALESCE(post_status = 'SUCCESS', FALSE) AS trusted
FROM s
"""

_SIZES = " UNION ALL ".join(
    f"SELECT run_id, '{n}' AS dataset, count(*) AS n FROM raw_{n} GROUP BY run_id" for n in CONTRACTS)

BATCH_SIZE_ANOMALIES_SQL = f"""
WITH h AS (SELECT dataset, avg(row_count) AS mean, stddev_samp(row_count) AS sd FROM {_ONE_PER_SEQ} a
           WHERE stage = 'PRE_VALIDATION' AND status = 'VALID' AND row_count IS NOT NULL GROUP BY dataset),
b AS (SELECT s.run_id, s.dataset, CAST(COALESCE(v.n, 0) AS BIGINT) AS batch_rows
      FROM delivery_schedule s LEFT JOIN ({_SIZES}) v ON v.run_id = s.run_id AND v.dataset = s.dataset),
z AS (SELECT b.*, h.mean, h.sd, CASE WHEN h.sd > 0 THEN (b.batch_rows - h.mean) / h.sd END AS z
      FROM b LEFT JOIN h ON h.dataset = b.dataset)
SELECT run_id, dataset, batch_rows, CAST(mean AS DOUBLE) AS mean, CAST(sd AS DOUBLE) AS stddev,
       CAST(z AS DOUBLE) AS z, COALESCE(abs(z) > 3, FALSE) AS anomalous
FROM z
"""

_ENC_COLS = CONTRACTS["encounters"].columns
_ENC_CONTENT = "md5(CAST(to_json([" + ", ".join(_ENC_COLS) + "]) AS VARCHAR))"

ENCOUNTER_RESENDS_SQL = f"""
SELECT id, list_sort(list_distinct(array_agg(run_id))) AS runs, count(*) AS deliveries,
       count(DISTINCT {_ENC_CONTENT}) AS variants, min(run_id) AS first_run, max(run_id) AS last_run
FROM raw_encounters WHERE bad_line IS NULL AND id IS NOT NULL
GROUP BY id HAVING count(DISTINCT run_id) >= 2
"""

_LINKS = (("encounters.patient", "encounters", "patient", "patients", False),
          ("encounters.organization", "encounters", "organization", "organizations", False),
          ("encounters.provider", "encounters", "provider", "providers", False),
          ("encounters.payer", "encounters", "payer", "payers", True),
          ("conditions.encounter", "conditions", "encounter", "encounters", False),
          ("conditions.patient", "conditions", "patient", "patients", False))


def _good(name: str) -> str:
    return "bad_line IS NULL" if CONTRACTS[name].has_bad_line else "TRUE"


REFERENTIAL_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT c.run_id, '{link}' AS link, count(*) AS child_rows,
       count_if(NOT EXISTS (SELECT 1 FROM raw_{parent} p WHERE {_good(parent)} AND p.run_id = c.run_id
                            AND p.id = c.{col}) AND (c.{col} IS NOT NULL OR NOT {str(nullable).upper()}))
         AS orphans
FROM raw_{child} c
WHERE {_good(child)} AND c.run_id IN (SELECT run_id FROM raw_{parent} WHERE {_good(parent)})
GROUP BY c.run_id
""" for link, child, col, parent, nullable in _LINKS)

_SNAPSHOT_PARTS = []
for _n, _c in CONTRACTS.items():
    if not _c.snapshot:
        continue
    _content = "md5(CAST(to_json([" + ", ".join(_c.columns) + "]) AS VARCHAR))"
    _SNAPSHOT_PARTS.append(f"""
SELECT '{_n}' AS dataset, run_id, previous_run,
       count_if(prev_sig IS NULL) AS new_ids, count_if(sig IS NULL) AS dropped_ids,
       COALESCE(count_if(sig IS NOT NULL AND prev_sig IS NOT NULL AND sig <> prev_sig), 0) AS changed_ids,
       COALESCE(count_if(sig = prev_sig), 0) AS unchanged_ids
FROM (
  WITH s AS (SELECT run_id, id, list_sort(list_distinct(array_agg({_content}))) AS sig
             FROM raw_{_n} WHERE id IS NOT NULL GROUP BY ALL),
  runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run
           FROM (SELECT DISTINCT run_id FROM raw_{_n}) r),
  ch AS (SELECT * FROM runs WHERE previous_run IS NOT NULL),
  cur AS (SELECT ch.run_id, ch.previous_run, s.id, s.sig FROM s JOIN ch ON s.run_id = ch.run_id),
  prev AS (SELECT ch.run_id, ch.previous_run, s.id, s.sig AS prev_sig FROM s JOIN ch ON s.run_id = ch.previous_run)
  SELECT COALESCE(cur.run_id, prev.run_id) AS run_id, COALESCE(cur.previous_run, prev.previous_run) AS previous_run,
         cur.sig, prev.prev_sig
  FROM cur FULL JOIN prev ON cur.run_id = prev.run_id AND cur.id = prev.id) x
GROUP BY run_id, previous_run
""")
SNAPSHOT_CHANGES_SQL = " UNION ALL ".join(_SNAPSHOT_PARTS)

MATCHING_CHILDREN_LATEST_RUN_SQL = """
SELECT run_id, start, stop, patient, encounter, system, code, description FROM raw_conditions c
WHERE encounter IN (SELECT id FROM raw_encounters WHERE bad_line IS NULL
                    AND run_id = (SELECT max(run_id) FROM delivery_schedule))
"""

ALERT_EVENTS_SQL = f"""
SELECT seq, run_id,
       CASE WHEN stage = 'SENSING' AND status = 'SLA_MISSED' THEN 'SLA_MISSED'
            WHEN stage = 'PRE_VALIDATION' AND status = 'REJECTED' THEN 'PRE_VALIDATION_FAILED'
            WHEN stage = 'POST_VALIDATION' AND status = 'FAILED' THEN 'POST_VALIDATION_FAILED'
            WHEN stage = 'POST_VALIDATION' AND status = 'SUCCESS' THEN 'RUN_SUCCESS' END AS event,
       dataset, COALESCE(failed_checks, []::VARCHAR[]) AS failed_checks
FROM {_ONE_PER_SEQ} a
WHERE (stage = 'SENSING' AND status = 'SLA_MISSED') OR (stage = 'PRE_VALIDATION' AND status = 'REJECTED')
   OR (stage = 'POST_VALIDATION' AND status IN ('FAILED', 'SUCCESS'))
"""

RAW_COLUMN_PROFILE_EXACT_SQL = " UNION ALL ".join(
    f"SELECT 'raw_{n}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
    f"count_if({col} IS NULL) AS nulls, COALESCE(count_if({q.is_token(col)}), 0) AS null_tokens, "
    f"COALESCE(count_if({q.is_blank(col)}), 0) AS blanks, "
    f"CAST(COALESCE(max(length({col})), 0) AS INTEGER) AS max_length, "
    f"count(DISTINCT {col}) AS distinct_exact FROM raw_{n}"
    for n, c in CONTRACTS.items() for col in ("run_id",) + c.columns + (("bad_line",) if c.has_bad_line else ()))
