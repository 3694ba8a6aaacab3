"""The star schema: one claim-grain fact and the provider, payer, diagnosis and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions import (
    date_key, day_name, month_name, null_if_missing, require_iso_date,
)
from claimwise.operators import first_seen_keys, null_safe_inner_join
from claimwise.plans.cleaning import clean_claims, denied_flag


def dim_provider(providers_raw: DataFrame) -> DataFrame:
    """The provider directory as delivered, keyed by provider_key; repeats are kept."""
    return providers_raw.select(
        null_if_missing("provider_id").alias("provider_key"),
        null_if_missing("provider_name").alias("provider_name"),
        null_if_missing("specialty").alias("specialty"),
    )


def dim_payer(clean: DataFrame) -> DataFrame:
    """Payer surrogate keys 1..n, in order of first appearance in the clean claims."""
    return first_seen_keys(clean, "payer", "ingest_seq", "payer_key")


def dim_diagnosis(encounters_raw: DataFrame) -> DataFrame:
    """Distinct (diagnosis_code, diagnosis_desc) pairs over all encounters."""
    return encounters_raw.select(
        null_if_missing("diagnosis_code").alias("diagnosis_code"),
        null_if_missing("diagnosis_desc").alias("diagnosis_desc"),
    ).distinct()


def dim_date(encounters_raw: DataFrame) -> DataFrame:
    """One row per observed visit date; a bad visit_date fails the query.

    Dates are reduced to their distinct texts before they are parsed and formatted.
    """
    d = require_iso_date("visit_date", "visit_date")
    return (
        encounters_raw.select("visit_date").distinct()
        .select(d.alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            month_name("full_date").alias("month_name"),
            day_name("full_date").alias("day_of_week"),
        )
    )


def encounter_facts(encounters_raw: DataFrame) -> DataFrame:
    """Encounter columns the fact takes, with the visit validated and keyed."""
    return encounters_raw.select(
        null_if_missing("encounter_id").alias("encounter_id"),
        null_if_missing("patient_id").alias("patient_id"),
        null_if_missing("provider_id").alias("provider_key"),
        null_if_missing("diagnosis_code").alias("diagnosis_code"),
        require_iso_date("visit_date", "visit_date").alias("visit_date"),
    ).withColumn("date_key", date_key("visit_date"))


FACT_COLUMNS = (
    "claim_id", "encounter_id", "patient_id", "provider_key", "payer_key",
    "diagnosis_code", "cpt_code", "date_key", "billed_amount", "claim_status",
    "is_denied", "denial_reason",
)


def claim_lines(clean: DataFrame, encounters_raw: DataFrame) -> DataFrame:
    """Clean claims joined to their encounters, with the denial flag: the fact's rows.

    Claims without an encounter drop out; an encounter listed twice repeats its
    claims. Rows carry the payer text (one-to-one with its surrogate key), ingest_seq,
    submitted_date and visit_date, so reports group by payer without the key lookup.
    """
    joined = null_safe_inner_join(clean, encounter_facts(encounters_raw), "encounter_id")
    return joined.withColumn("is_denied", denied_flag())


def fact_lines(clean: DataFrame, encounters_raw: DataFrame, payers: DataFrame) -> DataFrame:
    """Claim lines with their payer surrogate key.

    The payer lookup always matches, since the payer keys come from the same clean
    claims. The dimension is one row per payer, so a stored one is broadcast; the lookup
    comes first, so that the join to the visits moves keys instead of payer names.
    """
    return claim_lines(clean.join(payers, "payer", "inner"), encounters_raw)


def fact_claims(clean: DataFrame, encounters_raw: DataFrame, payers: DataFrame) -> DataFrame:
    """Claim-grain fact: clean claims joined to their encounters and payer keys."""
    return fact_lines(clean, encounters_raw, payers).select(*FACT_COLUMNS)


STAR_TABLES = ("fact_claims", "dim_provider", "dim_payer", "dim_diagnosis", "dim_date")


def build_model(raw: dict[str, DataFrame], clean: DataFrame | None = None,
                payers: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five star tables plus clean_claims, claim_lines and fact_lines, lazily.

    claim_lines are the fact's rows keyed by payer text instead of payer_key; reports
    start from them, so they need neither the payer dimension nor its join.
    fact_lines is the fact before its final projection. `clean` and `payers` may hold the clean
    claims and the payer dimension as stored tables, so that a job which builds several tables
    cleans the claims once and looks payer keys up without a shuffle.
    """
    clean = clean_claims(raw["claims_raw"]) if clean is None else clean
    if payers is None:
        payers = dim_payer(clean)
        lines = claim_lines(clean, raw["encounters_raw"]).join(payers, "payer", "inner")
    else:
        lines = fact_lines(clean, raw["encounters_raw"], payers)
    return {
        "clean_claims": clean,
        "claim_lines": claim_lines(clean, raw["encounters_raw"]),
        "fact_lines": lines,
        "fact_claims": lines.select(*FACT_COLUMNS),
        "dim_provider": dim_provider(raw["providers_raw"]),
        "dim_payer": payers,
        "dim_diagnosis": dim_diagnosis(raw["encounters_raw"]),
        "dim_date": dim_date(raw["encounters_raw"]),
    }


def build_star(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five star tables from the three raw extracts, as lazy DataFrames."""
    model = build_model(raw)
    return {name: model[name] for name in STAR_TABLES}
