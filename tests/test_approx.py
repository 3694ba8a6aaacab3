"""Approximate reports against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import duckdb

from claimwise import jobs
from claimwise.plans.star_sql import STAR_TABLES_SQL


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("claims_raw", "encounters_raw", "providers_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_patients_per_month_within_error(spark, sf_small):
    exact = dict(((y, m), n) for y, m, n in duck(sf_small, STAR_TABLES_SQL + """
        SELECT d.year, d.month, COUNT(DISTINCT f.patient_id) FROM fact_claims f
        JOIN dim_date d ON d.date_key = f.date_key GROUP BY 1, 2"""))
    got = {(r["year"], r["month"]): r["approx_patients"]
           for r in jobs.approx_monthly_distinct_patients(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.02 * n, key


def test_distinct_patients_per_payer(spark, sf_small):
    exact = dict(duck(sf_small, STAR_TABLES_SQL + """
        SELECT p.payer, COUNT(DISTINCT f.patient_id) FROM fact_claims f
        JOIN dim_payer p ON p.payer_key = f.payer_key GROUP BY 1"""))
    got = {r["payer"]: r["approx_patients"]
           for r in jobs.approx_payer_distinct_patients(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for payer, n in exact.items():
        assert got[payer] == n, payer


def test_billed_quantiles_are_observed_values_near_exact_rank(spark, sf_small):
    values = {}
    for code, amount in duck(sf_small, STAR_TABLES_SQL + """
            SELECT cpt_code, CAST(billed_amount AS DOUBLE) FROM clean_claims
            WHERE cpt_code IS NOT NULL"""):
        values.setdefault(code, []).append(amount)
    for r in jobs.approx_billed_quantiles_by_cpt(spark, sf_small).collect():
        data = sorted(values[r["cpt_code"]])
        assert r["claims"] == len(data)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in data
            rank = data.index(v) / max(1, len(data) - 1)
            last = (len(data) - 1 - data[::-1].index(v)) / max(1, len(data) - 1)
            tol = 0.01 + 1 / len(data)
            assert rank - tol <= q <= last + tol, (r["cpt_code"], q)
