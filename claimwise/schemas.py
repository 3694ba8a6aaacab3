"""Declared schemas of the raw extracts and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


CLAIM_COLUMNS = (
    "claim_id", "encounter_id", "payer", "cpt_code", "billed_amount",
    "claim_status", "denial_reason", "submitted_date",
)
ENCOUNTER_COLUMNS = (
    "encounter_id", "patient_id", "provider_id", "visit_date", "diagnosis_code",
    "diagnosis_desc",
)
PROVIDER_COLUMNS = ("provider_id", "provider_name", "specialty")

CLAIMS_RAW = StructType([StructField("ingest_seq", LongType(), False), *_text(*CLAIM_COLUMNS)])
CLAIMS_TEXT = StructType(_text(*CLAIM_COLUMNS))
ENCOUNTERS_RAW = StructType(_text(*ENCOUNTER_COLUMNS))
PROVIDERS_RAW = StructType(_text(*PROVIDER_COLUMNS))
PROVIDER_LISTINGS = StructType([StructField("listing_seq", LongType(), False), *_text(*PROVIDER_COLUMNS)])

RAW_SCHEMAS = {
    "claims_raw": CLAIMS_RAW,
    "encounters_raw": ENCOUNTERS_RAW,
    "providers_raw": PROVIDERS_RAW,
}

MONEY = DecimalType(18, 2)

FACT_CLAIMS = StructType([
    *_text("claim_id", "encounter_id", "patient_id", "provider_key"),
    StructField("payer_key", IntegerType()),
    *_text("diagnosis_code", "cpt_code"),
    StructField("date_key", IntegerType()),
    StructField("billed_amount", MONEY),
    *_text("claim_status"),
    StructField("is_denied", IntegerType()),
    *_text("denial_reason"),
])
DIM_PROVIDER = StructType(_text("provider_key", "provider_name", "specialty"))
DIM_PAYER = StructType([StructField("payer_key", IntegerType()), *_text("payer")])
DIM_DIAGNOSIS = StructType(_text("diagnosis_code", "diagnosis_desc"))
DIM_DATE = StructType([
    StructField("date_key", IntegerType()),
    StructField("full_date", DateType()),
    StructField("year", IntegerType()),
    StructField("quarter", IntegerType()),
    StructField("month", IntegerType()),
    *_text("month_name", "day_of_week"),
])

STAR_SCHEMAS = {
    "fact_claims": FACT_CLAIMS,
    "dim_provider": DIM_PROVIDER,
    "dim_payer": DIM_PAYER,
    "dim_diagnosis": DIM_DIAGNOSIS,
    "dim_date": DIM_DATE,
}
STAR_TABLES = tuple(STAR_SCHEMAS)
