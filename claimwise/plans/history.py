"""Every version of a claim, and the fact without what identifies patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import is_missing
from claimwise.functions.tokens import keyed_token
from claimwise.plans.cleaning import apply_claim_rules
from claimwise.plans.star_sql import CLEAN_COLUMNS_SQL, missing_sql

VALUES = ("encounter_id", "payer", "cpt_code", "billed_amount", "claim_status", "denial_reason", "submitted_date")


def claim_versions(claims_raw: DataFrame) -> DataFrame:
    """Every version of every claim, with the range of ingest_seq in which it was the current one.

    A row that only repeats the cleaned values of the row before it starts no version. Version 1 is
    the one that keep-first deduplication reports. Rows without a claim id belong to no claim. A
    claim's rows are sorted in one task, which spills to disk if a claim is sent very often.
    """
    order = Window.partitionBy("claim_id").orderBy("ingest_seq")
    rows = apply_claim_rules(claims_raw.where(~is_missing("claim_id"))).withColumn("_values", F.struct(*VALUES))
    starts = rows.withColumn("_before", F.lag("_values").over(order)).where(~F.col("_before").eqNullSafe(F.col("_values")))
    return starts.select(
        "claim_id", F.row_number().over(order).alias("version"), F.col("ingest_seq").alias("from_seq"),
        F.lead("ingest_seq").over(order).alias("to_seq"), *VALUES,
    ).select("claim_id", "version", "from_seq", "to_seq", F.col("to_seq").isNull().alias("is_current"), *VALUES)


CLAIM_VERSIONS_SQL = f"""
WITH cleaned AS (SELECT {CLEAN_COLUMNS_SQL} FROM claims_raw c WHERE NOT {missing_sql('claim_id')}),
compared AS (
  SELECT *, ROW({", ".join(VALUES)}) IS DISTINCT FROM LAG(ROW({", ".join(VALUES)})) OVER (PARTITION BY claim_id ORDER BY ingest_seq)
    OR ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY ingest_seq) = 1 AS starts
  FROM cleaned
)
SELECT claim_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, ingest_seq AS from_seq, LEAD(ingest_seq) OVER w AS to_seq,
  LEAD(ingest_seq) OVER w IS NULL AS is_current, {", ".join(VALUES)}
FROM compared WHERE starts WINDOW w AS (PARTITION BY claim_id ORDER BY ingest_seq)
"""


def deidentified_claims(claim_lines: DataFrame, secret: str) -> DataFrame:
    """The fact for analysis outside the organisation: claims and patients as keyed tokens, the year
    as the only date, and neither visits nor free text."""
    return claim_lines.select(
        keyed_token(F.col("claim_id"), secret, "claim").alias("claim_token"),
        keyed_token(F.col("patient_id"), secret, "patient").alias("patient_token"),
        F.expr("cast(date_key div 10000 as int)").alias("visit_year"),
        "payer", "provider_key", "diagnosis_code", "cpt_code", "billed_amount", "is_denied",
    )
