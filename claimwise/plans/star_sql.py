"""The star schema written as DuckDB SQL over the raw extracts, for testing the Spark plans.

STAR_TABLES_SQL is a WITH clause defining clean_claims, dim_payer, dim_provider,
dim_diagnosis, dim_date and fact_claims from views claims_raw, encounters_raw and
providers_raw. A report's oracle SQL appends its final SELECT to it.
"""

from __future__ import annotations

from claimwise.functions.money import AMOUNT
from claimwise.functions.text import MISSING_TOKENS, WHITESPACE_CLASS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def missing_sql(c: str) -> str:
    """SQL test for a missing text value."""
    return f"({c} IS NULL OR {c} IN ('', {_TOKENS}))"


def present_sql(c: str) -> str:
    """SQL for the value, or NULL when it is missing."""
    return f"(CASE WHEN {missing_sql(c)} THEN NULL ELSE {c} END)"


def money_sql(c: str) -> str:
    """SQL for the billed-amount rule."""
    t = f"trim({c}, ' ')"
    return (
        f"COALESCE(CASE WHEN regexp_full_match({t}, '{AMOUNT}') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2)))"
    )


def status_sql(c: str) -> str:
    """SQL for the claim-status rule: strip, then title-case every run of letters."""
    stripped = f"regexp_replace({c}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
    titled = (
        f"array_to_string(list_transform(regexp_extract_all({stripped}, '\\pL+|\\PL+'), "
        "lambda x: CASE WHEN regexp_matches(x, '^\\pL') THEN upper(x[1]) || lower(x[2:]) "
        "ELSE x END), '')"
    )
    return f"(CASE WHEN {missing_sql(c)} THEN NULL ELSE {titled} END)"


def rate_sql(d: str, n: str, digits: int = 1) -> str:
    """SQL for 100 * d / n rounded half away from zero, on whole numbers."""
    s = 10 ** digits
    return f"(CAST(({200 * s} * CAST({d} AS HUGEINT) + {n}) // (2 * {n}) AS DOUBLE) / {s})"


def share_sql(part: str, whole: str, digits: int = 2) -> str:
    """SQL for 100 * part / whole on money of any sign, half away from zero."""
    s = 10 ** digits
    n = f"CAST({part} * 100 AS HUGEINT)"
    d = f"CAST({whole} * 100 AS HUGEINT)"
    q = f"((abs({n}) * {200 * s} + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DOUBLE) / {s} END)")


def mean_cents_sql(total: str, n: str) -> str:
    """SQL for the exact mean of money values to cents, half away from zero."""
    cents = f"CAST({total} * 100 AS HUGEINT)"
    q = f"((2 * abs({cents}) + {n}) // (2 * {n}))"
    return f"CAST(sign({cents}) * {q} / 100.0 AS DECIMAL(38,2))"


# The cleaned values of a raw claim row.
CLEAN_COLUMNS_SQL = f"""ingest_seq,
    {present_sql('claim_id')} AS claim_id,
    {present_sql('encounter_id')} AS encounter_id,
    CASE WHEN {missing_sql('payer')} THEN 'Unknown' ELSE payer END AS payer,
    {present_sql('cpt_code')} AS cpt_code,
    {money_sql('billed_amount')} AS billed_amount,
    {status_sql('claim_status')} AS claim_status,
    CASE WHEN {missing_sql('denial_reason')} THEN '' ELSE denial_reason END AS denial_reason,
    {present_sql('submitted_date')} AS submitted_date"""

CLEAN_CLAIMS_SQL = f"""
claims_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {present_sql('claim_id')} ORDER BY ingest_seq) AS first_rank
  FROM claims_raw
),
clean_claims AS (
  SELECT {CLEAN_COLUMNS_SQL}
  FROM claims_ranked WHERE first_rank = 1
)"""

STAR_TABLES_SQL = f"""WITH {CLEAN_CLAIMS_SQL},
dim_payer AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS payer_key, payer
  FROM (SELECT payer, min(ingest_seq) AS first_seq FROM clean_claims GROUP BY payer)
),
enc AS (
  SELECT {present_sql('encounter_id')} AS encounter_id,
    {present_sql('patient_id')} AS patient_id,
    {present_sql('provider_id')} AS provider_key,
    {present_sql('diagnosis_code')} AS diagnosis_code,
    CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS full_date
  FROM encounters_raw
),
fact_lines AS (
  SELECT c.claim_id, c.encounter_id, e.patient_id, e.provider_key, p.payer_key,
    e.diagnosis_code, c.cpt_code, CAST(strftime(e.full_date, '%Y%m%d') AS INTEGER) AS date_key,
    c.billed_amount, c.claim_status,
    CASE WHEN c.claim_status = 'Denied' THEN 1 ELSE 0 END AS is_denied, c.denial_reason,
    c.payer, c.ingest_seq, c.submitted_date, e.full_date AS visit_date
  FROM clean_claims c
  JOIN enc e ON c.encounter_id IS NOT DISTINCT FROM e.encounter_id
  JOIN dim_payer p ON p.payer = c.payer
),
fact_claims AS (
  SELECT claim_id, encounter_id, patient_id, provider_key, payer_key, diagnosis_code,
    cpt_code, date_key, billed_amount, claim_status, is_denied, denial_reason
  FROM fact_lines
),
dim_provider AS (
  SELECT {present_sql('provider_id')} AS provider_key,
    {present_sql('provider_name')} AS provider_name,
    {present_sql('specialty')} AS specialty
  FROM providers_raw
),
dim_diagnosis AS (
  SELECT DISTINCT {present_sql('diagnosis_code')} AS diagnosis_code,
    {present_sql('diagnosis_desc')} AS diagnosis_desc
  FROM encounters_raw
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, dayname(d) AS day_of_week
  FROM (SELECT DISTINCT CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS d FROM encounters_raw)
)
"""

# Each star table on its own, as the refresh builds it.
CLEAN_CLAIMS_TABLE_SQL = STAR_TABLES_SQL + "SELECT * FROM clean_claims"
DIM_PAYER_TABLE_SQL = STAR_TABLES_SQL + "SELECT payer_key, payer FROM dim_payer"
DIM_PROVIDER_TABLE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_provider"
DIM_DIAGNOSIS_TABLE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_diagnosis"
DIM_DATE_TABLE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_date ORDER BY date_key"
FACT_CLAIMS_TABLE_SQL = STAR_TABLES_SQL + "SELECT * FROM fact_claims"
