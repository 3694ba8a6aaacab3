"""Operational reports over the star: denial trends by payer, provider, procedure,
calendar period and specialty, patient utilization and submission lag.

Every report first reduces the fact to one row per join key (a partial-plus-final
aggregate), then joins the small dimensions to that reduced table and regroups.
The fact is never shuffled whole and a hot payer or patient is combined on the map
side. Each takes the model of `build_model` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import (
    mean_cents, money_share_pct, parse_iso_date, rate_pct, reason_category,
)
from claimwise.operators import top_k_per_group
from claimwise.plans.measures import fact_measures, mean, rate, regroup
from claimwise.plans.star_sql import STAR_TABLES_SQL, mean_cents_sql, rate_sql, share_sql

Model = dict[str, DataFrame]

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _by(model: Model, fact_keys: list[str], dims: list[str], keys: list[str],
        fact: DataFrame | None = None) -> DataFrame:
    """Measures per `keys`, after labelling the reduced fact with dimensions `dims`."""
    reduced = fact_measures(model["claim_lines"] if fact is None else fact, fact_keys)
    for dim in dims:
        key = {"dim_date": "date_key", "dim_provider": "provider_key",
               "dim_diagnosis": "diagnosis_code"}[dim]
        reduced = reduced.join(model[dim], key)
    return regroup(reduced, keys)


def denial_rate_by_payer_month(model: Model) -> DataFrame:
    """Claims, denials, denial rate and dollars at risk per payer and visit month."""
    m = _by(model, ["payer", "date_key"], ["dim_date"], ["payer", "year", "month"])
    return m.select(
        "payer", "year", "month",
        F.col("n").alias("claims"), F.col("denied").alias("denied_claims"),
        rate().alias("denial_rate_pct"), F.col("denied_billed").alias("dollars_at_risk"),
    )


DENIAL_RATE_BY_PAYER_MONTH_SQL = STAR_TABLES_SQL + f"""
SELECT p.payer, d.year, d.month, COUNT(*) AS claims, CAST(SUM(f.is_denied) AS BIGINT) AS denied_claims,
  {rate_sql('SUM(f.is_denied)', 'COUNT(*)')} AS denial_rate_pct,
  CAST(SUM(CASE WHEN f.is_denied = 1 THEN f.billed_amount ELSE 0 END) AS DECIMAL(38,2)) AS dollars_at_risk
FROM fact_claims f JOIN dim_payer p ON p.payer_key = f.payer_key
JOIN dim_date d ON d.date_key = f.date_key
GROUP BY p.payer, d.year, d.month
"""


def denial_reasons_by_payer(model: Model) -> DataFrame:
    """Denied claims and dollars per payer and denial reason."""
    denied = model["claim_lines"].where(F.col("is_denied") == 1)
    m = _by(model, ["payer", "denial_reason"], [], ["payer", "denial_reason"], denied)
    return m.select(
        "payer", "denial_reason",
        F.col("n").alias("denied_claims"), F.col("billed").alias("dollars_denied"),
    )


DENIAL_REASONS_BY_PAYER_SQL = STAR_TABLES_SQL + """
SELECT p.payer, f.denial_reason, COUNT(*) AS denied_claims,
  CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS dollars_denied
FROM fact_claims f JOIN dim_payer p ON p.payer_key = f.payer_key
WHERE f.is_denied = 1
GROUP BY p.payer, f.denial_reason
"""


def top_denial_reasons_per_payer(model: Model, k: int = 3) -> DataFrame:
    """Each payer's k costliest denial reasons, ranked by denied dollars."""
    ranked = top_k_per_group(
        denial_reasons_by_payer(model), ["payer"],
        [F.desc("dollars_denied"), F.asc("denial_reason")], k,
    )
    return ranked.select(
        "payer", F.col("rank").cast("int").alias("rank"), "denial_reason",
        "denied_claims", "dollars_denied",
    )


TOP_DENIAL_REASONS_PER_PAYER_SQL = STAR_TABLES_SQL + """,
r AS (
  SELECT p.payer, f.denial_reason, COUNT(*) AS denied_claims,
    CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS dollars_denied
  FROM fact_claims f JOIN dim_payer p ON p.payer_key = f.payer_key
  WHERE f.is_denied = 1 GROUP BY p.payer, f.denial_reason
)
SELECT payer, rank, denial_reason, denied_claims, dollars_denied FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY payer ORDER BY dollars_denied DESC, denial_reason) AS INTEGER) AS rank
  FROM r) WHERE rank <= 3
"""


def provider_denial_rates(model: Model) -> DataFrame:
    """Claims, denials, rate and billed dollars per treating provider id, directory or not."""
    m = regroup(fact_measures(model["claim_lines"], ["provider_key"]), ["provider_key"])
    return m.select(
        "provider_key", F.col("n").alias("claims"), F.col("denied").alias("denied_claims"),
        rate().alias("denial_rate_pct"), F.col("billed").alias("total_billed"),
    )


PROVIDER_DENIAL_RATES_SQL = STAR_TABLES_SQL + f"""
SELECT provider_key, COUNT(*) AS claims, CAST(SUM(is_denied) AS BIGINT) AS denied_claims,
  {rate_sql('SUM(is_denied)', 'COUNT(*)')} AS denial_rate_pct,
  CAST(SUM(billed_amount) AS DECIMAL(38,2)) AS total_billed
FROM fact_claims GROUP BY provider_key
"""


def specialty_monthly_billing(model: Model) -> DataFrame:
    """Claims and billed dollars per specialty and visit month."""
    m = _by(model, ["provider_key", "date_key"], ["dim_provider", "dim_date"],
            ["specialty", "year", "month"])
    return m.select("specialty", "year", "month", F.col("n").alias("claims"),
                    F.col("billed").alias("total_billed"))


SPECIALTY_MONTHLY_BILLING_SQL = STAR_TABLES_SQL + """
SELECT pr.specialty, d.year, d.month, COUNT(*) AS claims,
  CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS total_billed
FROM fact_claims f JOIN dim_provider pr ON pr.provider_key = f.provider_key
JOIN dim_date d ON d.date_key = f.date_key
GROUP BY pr.specialty, d.year, d.month
"""


def cpt_code_billing(model: Model) -> DataFrame:
    """Volume, billed dollars, mean charge and denials per procedure code."""
    m = regroup(fact_measures(model["claim_lines"], ["cpt_code"]), ["cpt_code"])
    return m.select(
        "cpt_code", F.col("n").alias("claims"), F.col("billed").alias("total_billed"),
        mean().alias("avg_billed"), F.col("denied").alias("denied_claims"),
    )


CPT_CODE_BILLING_SQL = STAR_TABLES_SQL + f"""
SELECT cpt_code, COUNT(*) AS claims, CAST(SUM(billed_amount) AS DECIMAL(38,2)) AS total_billed,
  {mean_cents_sql('SUM(billed_amount)', 'COUNT(*)')} AS avg_billed,
  CAST(SUM(is_denied) AS BIGINT) AS denied_claims
FROM fact_claims GROUP BY cpt_code
"""


def quarterly_denial_rate(model: Model) -> DataFrame:
    """Claims, denials and denial rate per calendar quarter of the visit."""
    m = _by(model, ["date_key"], ["dim_date"], ["year", "quarter"])
    return m.select(
        "year", "quarter", F.col("n").alias("total_claims"),
        F.col("denied").alias("denied_claims"), rate().alias("denial_rate_pct"),
    ).orderBy("year", "quarter")


QUARTERLY_DENIAL_RATE_SQL = STAR_TABLES_SQL + f"""
SELECT d.year, d.quarter, COUNT(*) AS total_claims, CAST(SUM(f.is_denied) AS BIGINT) AS denied_claims,
  {rate_sql('SUM(f.is_denied)', 'COUNT(*)')} AS denial_rate_pct
FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.year, d.quarter ORDER BY d.year, d.quarter
"""


def weekday_claim_volume(model: Model) -> DataFrame:
    """Claim volume and denial rate per weekday of the visit, Monday first."""
    m = _by(model, ["date_key"], ["dim_date"], ["day_of_week"])
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))
    return m.select(
        "day_of_week", F.col("n").alias("claims"), F.col("denied").alias("denied_claims"),
        rate().alias("denial_rate_pct"),
    ).orderBy(order)


WEEKDAY_CLAIM_VOLUME_SQL = STAR_TABLES_SQL + f"""
SELECT d.day_of_week, COUNT(*) AS claims, CAST(SUM(f.is_denied) AS BIGINT) AS denied_claims,
  {rate_sql('SUM(f.is_denied)', 'COUNT(*)')} AS denial_rate_pct
FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.day_of_week ORDER BY min(isodow(d.full_date))
"""


def diagnosis_by_specialty(model: Model) -> DataFrame:
    """Claims and billed dollars per specialty and diagnosis code."""
    coded = model["claim_lines"].where(F.col("diagnosis_code").isNotNull())
    m = _by(model, ["provider_key", "diagnosis_code"], ["dim_provider"],
            ["specialty", "diagnosis_code"], coded)
    return m.select("specialty", "diagnosis_code", F.col("n").alias("claims"),
                    F.col("billed").alias("total_billed"))


DIAGNOSIS_BY_SPECIALTY_SQL = STAR_TABLES_SQL + """
SELECT pr.specialty, f.diagnosis_code, COUNT(*) AS claims,
  CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS total_billed
FROM fact_claims f JOIN dim_provider pr ON pr.provider_key = f.provider_key
WHERE f.diagnosis_code IS NOT NULL
GROUP BY pr.specialty, f.diagnosis_code
"""


def patient_utilization(model: Model) -> DataFrame:
    """Claims, distinct visits, billed dollars, denials and visit span per patient."""
    return model["claim_lines"].groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.countDistinct("encounter_id").alias("encounters"),
        F.sum("billed_amount").cast("decimal(38,2)").alias("total_billed"),
        F.sum("is_denied").alias("denied_claims"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )


PATIENT_UTILIZATION_SQL = STAR_TABLES_SQL + """
SELECT patient_id, COUNT(*) AS claims, COUNT(DISTINCT encounter_id) AS encounters,
  CAST(SUM(billed_amount) AS DECIMAL(38,2)) AS total_billed,
  CAST(SUM(is_denied) AS BIGINT) AS denied_claims,
  min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM fact_claims GROUP BY patient_id
"""


def payer_mix_by_specialty(model: Model) -> DataFrame:
    """Claims per payer within each specialty and the payer's share of them."""
    m = _by(model, ["provider_key", "payer"], ["dim_provider"], ["specialty", "payer"])
    spec = Window.partitionBy("specialty")
    return m.select(
        "specialty", "payer", F.col("n").alias("claims"),
        rate_pct(F.col("n"), F.sum("n").over(spec), 1).alias("share_pct"),
    )


PAYER_MIX_BY_SPECIALTY_SQL = STAR_TABLES_SQL + f""",
m AS (
  SELECT pr.specialty, p.payer, COUNT(*) AS claims
  FROM fact_claims f JOIN dim_provider pr ON pr.provider_key = f.provider_key
  JOIN dim_payer p ON p.payer_key = f.payer_key
  GROUP BY pr.specialty, p.payer
)
SELECT specialty, payer, claims,
  {rate_sql('claims', 'SUM(claims) OVER (PARTITION BY specialty)')} AS share_pct
FROM m
"""


def submission_lag_by_payer(model: Model, limit_days: int = 90) -> DataFrame:
    """Days from visit to submission per payer, and claims submitted over the limit."""
    lag = F.datediff(parse_iso_date("submitted_date"), F.col("visit_date"))
    lines = model["claim_lines"].select("payer", lag.alias("lag"))
    agg = lines.groupBy("payer").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count("lag").alias("dated_claims"),
        F.sum("lag").alias("lag_total"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > limit_days, 1)).alias("late_claims"),
    )
    return agg.select(
        "payer", "claims", "dated_claims",
        mean_cents("lag_total", "dated_claims").cast("double").alias("avg_lag_days"),
        "max_lag_days", "late_claims",
    )


SUBMISSION_LAG_BY_PAYER_SQL = STAR_TABLES_SQL + f""",
l AS (
  SELECT payer, CASE WHEN regexp_full_match(submitted_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN date_diff('day', visit_date, TRY_CAST(submitted_date AS DATE)) END AS lag
  FROM fact_lines
)
SELECT payer, COUNT(*) AS claims, COUNT(lag) AS dated_claims,
  CAST(CASE WHEN COUNT(lag) = 0 THEN NULL ELSE {mean_cents_sql('SUM(lag)', 'COUNT(lag)')} END AS DOUBLE) AS avg_lag_days,
  CAST(max(lag) AS INTEGER) AS max_lag_days, COUNT(*) FILTER (WHERE lag > 90) AS late_claims
FROM l GROUP BY payer
"""


def dollars_at_risk_share(payer_exposure: DataFrame) -> DataFrame:
    """Each payer's share of all denied dollars and its rank, from the payer exposure report.

    The input has one row per payer, so the total and the ranking run over a
    table whose size is the number of payers, not claims.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.desc("dollars_at_risk"), F.asc("payer"))
    return payer_exposure.select(
        "payer", "dollars_at_risk",
        money_share_pct(F.col("dollars_at_risk"), F.sum("dollars_at_risk").over(everything))
        .alias("share_pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


DOLLARS_AT_RISK_SHARE_SQL = STAR_TABLES_SQL + f""",
e AS (
  SELECT p.payer,
    CAST(SUM(CASE WHEN f.is_denied = 1 THEN f.billed_amount ELSE 0 END) AS DECIMAL(38,2)) AS dollars_at_risk
  FROM fact_claims f JOIN dim_payer p ON p.payer_key = f.payer_key GROUP BY p.payer
)
SELECT payer, dollars_at_risk,
  {share_sql('dollars_at_risk', 'SUM(dollars_at_risk) OVER ()')} AS share_pct,
  CAST(row_number() OVER (ORDER BY dollars_at_risk DESC, payer) AS INTEGER) AS rank
FROM e
"""


def denial_reason_categories(model: Model) -> DataFrame:
    """Denied clean claims and dollars per denial reason category, by dollars denied.

    The claims are first reduced to one row per distinct reason text (combined on the
    map side), so each text is categorized once however many claims carry it; the
    categories then add those rows up. reason_texts counts the distinct texts that
    fell into a category, which shows how scattered its wording is.
    """
    denied = model["clean_claims"].where(F.col("claim_status") == "Denied")
    texts = denied.groupBy("denial_reason").agg(
        F.count(F.lit(1)).alias("n"), F.sum("billed_amount").alias("billed")
    )
    cats = texts.groupBy(reason_category("denial_reason").alias("category")).agg(
        F.sum("n").alias("denied_claims"),
        F.sum("billed").cast("decimal(38,2)").alias("denied_dollars"),
        F.count(F.lit(1)).alias("reason_texts"),
    )
    everything = Window.partitionBy()
    return cats.select(
        "category", "denied_claims", "denied_dollars",
        money_share_pct(F.col("denied_dollars"), F.sum("denied_dollars").over(everything))
        .alias("share_pct"),
        "reason_texts",
    ).orderBy(F.desc("denied_dollars"), "category")
