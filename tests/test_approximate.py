"""Approximate queries against exact brute-force answers."""

import math

from gatehouse import jobs
from gatehouse.operators import models_sql as S
from tests.compare import duck


def test_patient_estimates_within_bound(spark, sf001):
    con = duck(sf001)
    exact = {(r[0], str(r[1])): (r[2], r[3]) for r in con.execute(f"""
        SELECT f.clinic_key, CAST(date_trunc('week', CAST(f.start_ts AS DATE)) AS DATE), count(*),
               count(DISTINCT f.patient_key)
        FROM ({S.FCT_APPOINTMENTS_SQL}) f JOIN ({S.DIM_CLINICS_SQL}) c ON f.clinic_key = c.clinic_key
        GROUP BY ALL""").fetchall()}
    got = jobs.approx_clinic_week_patients(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        count, distinct = exact[(r["clinic_key"], str(r["appointment_week"]))]
        assert r["appointment_count"] == count
        assert abs(r["patients_estimate"] - distinct) <= 0.05 * distinct + 1


def test_claim_quantiles_within_rank_bound(spark, sf001):
    con = duck(sf001)
    claims = {}
    for cls, value in con.execute(f"""
            SELECT encounter_class, CAST(total_claim_cost AS DOUBLE) FROM ({S.FCT_APPOINTMENTS_SQL}) f
            WHERE total_claim_cost IS NOT NULL""").fetchall():
        claims.setdefault(cls, []).append(value)
    got = {r["encounter_class"]: r for r in jobs.claim_cost_quantiles(spark, sf001).collect()}
    assert set(got) == set(claims)
    for cls, values in claims.items():
        values.sort()
        n = len(values)
        assert got[cls]["claims"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cls][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cls, col, v)
            target = q * n
            assert min(abs(rank - target) for rank in ranks) <= max(1, math.ceil(0.01 * n)), (cls, col)
