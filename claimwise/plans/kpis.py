"""The business KPIs over the star: denial trend, payer exposure, specialty billing,
denial reasons, diagnosis volume, and the dashboard series.

Each takes the dict of star tables and returns an ordered DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.plans.measures import fact_measures, mean, rate, regroup

Star = dict[str, DataFrame]


def monthly_denial_rate(star: Star) -> DataFrame:
    """Claims, denials and denial rate per calendar month of the visit, in time order."""
    by_date = fact_measures(star["claim_lines"], ["date_key"])
    months = regroup(by_date.join(star["dim_date"], "date_key"), ["year", "month", "month_name"])
    return months.select(
        "year", "month", "month_name",
        F.col("n").alias("total_claims"),
        F.col("denied").alias("denied_claims"),
        rate().alias("denial_rate_pct"),
    ).orderBy("year", "month")


def payer_exposure(star: Star) -> DataFrame:
    """Billed and denied dollars per payer, by dollars at risk."""
    payers = regroup(fact_measures(star["claim_lines"], ["payer"]), ["payer"])
    return payers.select(
        "payer",
        F.col("n").alias("claims"),
        F.col("billed").alias("total_billed"),
        F.col("denied_billed").alias("dollars_at_risk"),
        rate().alias("denial_rate_pct"),
    ).orderBy(F.desc("dollars_at_risk"), "payer")


def specialty_billing(star: Star) -> DataFrame:
    """Mean and total billed per provider specialty, by total billed.

    Unknown providers drop out; a provider listed k times counts its claims k times.
    """
    by_key = fact_measures(star["claim_lines"], ["provider_key"])
    specs = regroup(by_key.join(star["dim_provider"], "provider_key"), ["specialty"])
    return specs.select(
        "specialty",
        F.col("n").alias("claims"),
        mean().alias("avg_billed"),
        F.col("billed").alias("total_billed"),
    ).orderBy(F.desc("total_billed"), "specialty")


def denial_reasons(star: Star) -> DataFrame:
    """Denied claims and dollars per denial reason, by dollars denied."""
    denied = star["claim_lines"].where(F.col("is_denied") == 1)
    return regroup(fact_measures(denied, ["denial_reason"]), ["denial_reason"]).select(
        "denial_reason",
        F.col("n").alias("denied_claims"),
        F.col("billed").alias("dollars_denied"),
    ).orderBy(F.desc("dollars_denied"), "denial_reason")


def diagnosis_volume(star: Star) -> DataFrame:
    """Claims and billed dollars per diagnosis code and description, by claim count."""
    by_code = fact_measures(star["claim_lines"], ["diagnosis_code"])
    dx = regroup(by_code.join(star["dim_diagnosis"], "diagnosis_code"),
                 ["diagnosis_code", "diagnosis_desc"])
    return dx.select(
        "diagnosis_code", "diagnosis_desc",
        F.col("n").alias("claims"),
        F.col("billed").alias("total_billed"),
    ).orderBy(F.desc("claims"), "diagnosis_code", "diagnosis_desc")


def dashboard_series(star: Star) -> DataFrame:
    """Claim volume and denial rate per calendar month with years merged, for the chart."""
    by_date = fact_measures(star["claim_lines"], ["date_key"])
    months = regroup(by_date.join(star["dim_date"], "date_key"), ["month", "month_name"])
    return months.select(
        "month", "month_name",
        F.col("n").alias("total_claims"),
        rate().alias("denial_rate_pct"),
        F.substring("month_name", 1, 3).alias("month_label"),
    ).orderBy("month")


# The chart query as users run it against the stored warehouse tables.
CHART_SQL = """
SELECT d.month, d.month_name, COUNT(*) AS total_claims,
       ROUND(100.0 * SUM(f.is_denied) / COUNT(*), 1) AS denial_rate_pct
FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.month, d.month_name
ORDER BY d.month
"""
