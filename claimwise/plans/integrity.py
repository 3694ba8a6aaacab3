"""Checks of a refresh that look at joins: what reports lose or count twice, and services billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions import MONEY_TOTAL, null_if_missing
from claimwise.plans.measures import fact_measures
from claimwise.plans.star_sql import STAR_TABLES_SQL, missing_sql, present_sql

Model = dict[str, DataFrame]

#: The column by which reports join the fact to each dimension.
DIMENSION_KEYS = {"dim_date": "date_key", "dim_payer": "payer_key", "dim_provider": "provider_key", "dim_diagnosis": "diagnosis_code"}


def fact_dimension_integrity(model: Model) -> DataFrame:
    """Per dimension: fact rows without a dimension row, fact rows with several, and the size and
    dollars of the join.

    No join of the fact runs. One pass counts the fact's rows per key of each dimension, and a key
    with n fact rows and k dimension rows makes n * k joined ones.
    """
    keys = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(k).cast("string").alias("key")) for d, k in DIMENSION_KEYS.items()))
    fact = (model["fact_claims"].select("billed_amount", F.explode(keys).alias("k")).groupBy("k.dimension", "k.key")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("billed_amount").alias("billed")))
    dimensions = None
    for name, key in DIMENSION_KEYS.items():
        one = model[name].select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key"))
        dimensions = one if dimensions is None else dimensions.unionByName(one)
    held = dimensions.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("k"))
    met = fact.join(held, ["dimension", "key"], "left").withColumn("k", F.coalesce("k", F.lit(0)))
    sums = met.groupBy("dimension").agg(
        F.sum("n").alias("fact_rows"),
        F.sum(F.when(F.col("k") == 0, F.col("n"))).alias("unmatched_rows"),
        F.sum(F.when(F.col("k") > 1, F.col("n"))).alias("repeated_rows"),
        F.sum(F.col("n") * F.col("k")).alias("joined_rows"),
        F.sum("billed").cast(MONEY_TOTAL).alias("fact_billed"),
        F.sum(F.col("billed") * F.col("k").cast("decimal(10,0)")).cast(MONEY_TOTAL).alias("joined_billed"),
    )
    names = fact.sparkSession.createDataFrame([(d,) for d in DIMENSION_KEYS], "dimension string")
    return names.join(sums, "dimension", "left").na.fill(0, ["fact_rows", "unmatched_rows", "repeated_rows", "joined_rows"]).select(
        "dimension", "fact_rows", "unmatched_rows", "repeated_rows", "joined_rows",
        *(F.coalesce(c, F.lit(0).cast(MONEY_TOTAL)).alias(c) for c in ("fact_billed", "joined_billed")))


def _integrity_sql(dimension: str, key: str) -> str:
    return f"""SELECT '{dimension}' AS dimension, COUNT(*) AS fact_rows, COUNT(*) FILTER (k = 0) AS unmatched_rows,
  COUNT(*) FILTER (k > 1) AS repeated_rows, CAST(COALESCE(SUM(k), 0) AS BIGINT) AS joined_rows,
  CAST(COALESCE(SUM(billed_amount), 0) AS DECIMAL(38,2)) AS fact_billed,
  CAST(COALESCE(SUM(billed_amount * k), 0) AS DECIMAL(38,2)) AS joined_billed
FROM (SELECT f.billed_amount, COALESCE(d.k, 0) AS k
      FROM fact_claims f LEFT JOIN (SELECT {key}, COUNT(*) AS k FROM {dimension} GROUP BY 1) d ON d.{key} = f.{key})"""


FACT_DIMENSION_INTEGRITY_SQL = STAR_TABLES_SQL + " UNION ALL ".join(_integrity_sql(d, k) for d, k in DIMENSION_KEYS.items())

SERVICE = ("patient_id", "provider_key", "cpt_code", "date_key")


def double_billed_services(model: Model) -> DataFrame:
    """Services that several claim ids bill: the same procedure for one patient by one provider on one day."""
    lines = model["claim_lines"].dropna(subset=["claim_id", *SERVICE])
    claims = lines.groupBy(*SERVICE, "claim_id").agg(F.first("is_denied").alias("is_denied"), F.first("billed_amount").alias("billed"))
    return claims.groupBy(*SERVICE).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("is_denied").cast("bigint").alias("denied_claims"),
        F.sum("billed").cast(MONEY_TOTAL).alias("total_billed"),
    ).where("claims > 1")


DOUBLE_BILLED_SERVICES_SQL = STAR_TABLES_SQL + """
SELECT patient_id, provider_key, cpt_code, date_key, COUNT(*) AS claims, CAST(SUM(is_denied) AS BIGINT) AS denied_claims,
  CAST(SUM(billed_amount) AS DECIMAL(38,2)) AS total_billed
FROM (SELECT DISTINCT claim_id, patient_id, provider_key, cpt_code, date_key, is_denied, billed_amount FROM fact_claims
      WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND provider_key IS NOT NULL AND cpt_code IS NOT NULL)
GROUP BY ALL HAVING COUNT(*) > 1
"""


def specialty_billing_resolved(model: Model, listings: DataFrame) -> DataFrame:
    """Claims and dollars per specialty with each provider counted once, by its first directory row,
    beside the figures of the report that counts repeated rows again. listings is the directory with
    the position of each row (listing_seq)."""
    directory = listings.select("listing_seq", null_if_missing("provider_id").alias("provider_key"),
                                null_if_missing("specialty").alias("specialty"))
    firsts = directory.groupBy("provider_key").agg(F.min("listing_seq").alias("first"))
    by_provider = fact_measures(model["claim_lines"], ["provider_key"])
    rows = directory.join(firsts, "provider_key").join(by_provider, "provider_key")
    first = F.col("listing_seq") == F.col("first")
    return rows.groupBy("specialty").agg(
        F.coalesce(F.sum(F.when(first, F.col("n"))), F.lit(0)).alias("claims"),
        F.coalesce(F.sum(F.when(first, F.col("billed"))), F.lit(0)).cast(MONEY_TOTAL).alias("total_billed"),
        F.sum("n").alias("report_claims"), F.sum("billed").cast(MONEY_TOTAL).alias("report_billed"),
    )


SPECIALTY_BILLING_RESOLVED_SQL = STAR_TABLES_SQL + f""", directory AS (
  SELECT provider_id, {present_sql('specialty')} AS specialty,
    ROW_NUMBER() OVER (PARTITION BY provider_id ORDER BY listing_seq) = 1 AS first
  FROM provider_listings WHERE NOT {missing_sql('provider_id')}
)
SELECT d.specialty, COUNT(*) FILTER (first) AS claims,
  CAST(COALESCE(SUM(f.billed_amount) FILTER (first), 0) AS DECIMAL(38,2)) AS total_billed,
  COUNT(*) AS report_claims, CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS report_billed
FROM fact_claims f JOIN directory d ON d.provider_id = f.provider_key GROUP BY 1
"""
