"""Cleaning of the claims extract: keep-first deduplication and four value rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions import fill_missing, normalize_status, null_if_missing, to_money
from claimwise.operators import keep_first

UNKNOWN_PAYER = "Unknown"


def dedupe_claims(claims_raw: DataFrame) -> DataFrame:
    """Raw rows that survive keep-first on claim_id, in their raw form.

    Ids are compared exactly; every missing id falls into one group.
    """
    return keep_first(claims_raw, [null_if_missing("claim_id")], "ingest_seq")


def apply_claim_rules(claims: DataFrame) -> DataFrame:
    """The four cleaning rules, plus missing-to-null for the remaining columns."""
    return claims.select(
        "ingest_seq",
        null_if_missing("claim_id").alias("claim_id"),
        null_if_missing("encounter_id").alias("encounter_id"),
        fill_missing("payer", UNKNOWN_PAYER).alias("payer"),
        null_if_missing("cpt_code").alias("cpt_code"),
        to_money("billed_amount").alias("billed_amount"),
        normalize_status("claim_status").alias("claim_status"),
        fill_missing("denial_reason", "").alias("denial_reason"),
        null_if_missing("submitted_date").alias("submitted_date"),
    )


def clean_claims(claims_raw: DataFrame) -> DataFrame:
    """Deduplicate on claim_id keeping the first row, then clean the values."""
    return apply_claim_rules(dedupe_claims(claims_raw))


def denied_flag(status: str = "claim_status") -> F.Column:
    """1 when the cleaned status is exactly 'Denied', else 0 (also for null)."""
    return F.when(F.col(status) == "Denied", 1).otherwise(0).cast("int")
