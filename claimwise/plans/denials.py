"""Denials over time: whether a root cause is growing, and what sending a claim again achieves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import is_missing, rate_pct
from claimwise.plans.cleaning import apply_claim_rules
from claimwise.plans.measures import fact_measures
from claimwise.plans.star_sql import CLEAN_COLUMNS_SQL, STAR_TABLES_SQL, missing_sql, rate_sql

Model = dict[str, DataFrame]


def denial_reason_trend(model: Model) -> DataFrame:
    """Denied claims and dollars per denial reason and visit quarter, with the change from the
    quarter before.

    A reason without denials in that quarter counts as 0 there; the change is null where the
    warehouse has no claims at all for it. The claims are reduced to one row per reason and
    quarter before anything is compared, so the frequent empty reason is small by then.
    """
    q = F.expr("date_key div 10000 * 4 + (date_key div 100 % 100 - 1) div 3")  # quarters since year 0
    measured = fact_measures(model["claim_lines"].withColumn("q", q), ["q", "denial_reason"])
    known = measured.select((F.col("q") + 1).alias("q")).distinct().withColumn("follows", F.lit(True))
    before = Window.partitionBy("denial_reason").orderBy("q").rangeBetween(-1, -1)
    denied = measured.where("denied > 0").select(
        "q", "denial_reason", "denied", "denied_billed",
        F.coalesce(F.sum("denied").over(before), F.lit(0)).alias("claims_before"),
        F.coalesce(F.sum("denied_billed").over(before), F.lit(0)).alias("dollars_before"),
    )
    return denied.join(known, "q", "left").select(
        "denial_reason",
        F.expr("cast(q div 4 as int)").alias("year"),
        F.expr("cast(q % 4 + 1 as int)").alias("quarter"),
        F.col("denied").cast("bigint").alias("denied_claims"),
        F.col("denied_billed").cast("decimal(38,2)").alias("dollars_denied"),
        F.when(F.col("follows"), F.col("denied") - F.col("claims_before")).cast("bigint").alias("change_claims"),
        F.when(F.col("follows"), F.col("denied_billed") - F.col("dollars_before"))
        .cast("decimal(38,2)").alias("change_dollars"),
    )


DENIAL_REASON_TREND_SQL = STAR_TABLES_SQL + """, quarterly AS (
  SELECT f.denial_reason, d.year, d.quarter, d.year * 4 + d.quarter AS q,
    SUM(f.is_denied) AS denied, SUM(f.is_denied * f.billed_amount) AS dollars
  FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
  GROUP BY ALL
)
SELECT a.denial_reason, a.year, a.quarter, CAST(a.denied AS BIGINT) AS denied_claims,
  CAST(a.dollars AS DECIMAL(38,2)) AS dollars_denied,
  CASE WHEN a.q - 1 IN (SELECT q FROM quarterly) THEN CAST(a.denied - COALESCE(b.denied, 0) AS BIGINT) END AS change_claims,
  CASE WHEN a.q - 1 IN (SELECT q FROM quarterly) THEN CAST(a.dollars - COALESCE(b.dollars, 0) AS DECIMAL(38,2)) END
    AS change_dollars
FROM quarterly a LEFT JOIN quarterly b ON b.denial_reason = a.denial_reason AND b.q = a.q - 1
WHERE a.denied > 0
"""


def resubmission_outcomes(claims_raw: DataFrame) -> DataFrame:
    """Per payer: claims sent again after their first denial, and how many were paid later.

    Works on every delivered row with a claim id, not on the first of each claim alone. A row
    that repeats an earlier one of its claim after cleaning is no resubmission. Both aggregates
    combine on the map side, so a claim id with very many rows stays cheap.
    """
    rows = apply_claim_rules(claims_raw.where(~is_missing("claim_id")))
    versions = rows.groupBy([c for c in rows.columns if c != "ingest_seq"]).agg(F.min("ingest_seq").alias("seq"))
    denied, paid = F.col("claim_status") == "Denied", F.col("claim_status") == "Paid"
    claims = versions.groupBy("claim_id").agg(
        F.min(F.when(denied, F.struct("seq", "payer"))).alias("denial"),
        F.max("seq").alias("last"),
        F.max(F.when(paid, F.col("seq"))).alias("last_paid"),
    ).where(F.col("last") > F.col("denial.seq"))
    return claims.groupBy(F.col("denial.payer").alias("payer")).agg(
        F.count("*").alias("resubmitted_claims"),
        F.count_if(F.col("last_paid") > F.col("denial.seq")).alias("paid_claims"),
    ).withColumn("paid_pct", rate_pct("paid_claims", "resubmitted_claims"))


RESUBMISSION_OUTCOMES_SQL = f"""
WITH versions AS (
  SELECT * EXCLUDE (ingest_seq), MIN(ingest_seq) AS seq
  FROM (SELECT {CLEAN_COLUMNS_SQL} FROM claims_raw WHERE NOT {missing_sql('claim_id')}) GROUP BY ALL
),
denials AS (
  SELECT claim_id, payer, seq FROM versions WHERE claim_status = 'Denied'
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY seq) = 1
),
outcomes AS (
  SELECT d.claim_id, d.payer, MAX(CASE WHEN v.claim_status = 'Paid' THEN 1 ELSE 0 END) AS paid
  FROM denials d JOIN versions v ON v.claim_id = d.claim_id AND v.seq > d.seq
  GROUP BY d.claim_id, d.payer
)
SELECT payer, COUNT(*) AS resubmitted_claims, CAST(SUM(paid) AS BIGINT) AS paid_claims,
  {rate_sql('SUM(paid)', 'COUNT(*)')} AS paid_pct
FROM outcomes GROUP BY payer
"""


def denial_rate_change_drivers(model: Model) -> DataFrame:
    """What moved each month's denial rate: payers that denied more (rate effect) and payers that
    changed their share of the claims (mix effect), in percentage points.

    The effects of a month's payers add up to the rate's change since the month before. Each payer's
    month is counted once for itself and once for the month after it, so one aggregation brings both
    together, also where a payer has claims in one of them only.
    """
    month = F.expr("date_key div 10000 * 12 + date_key div 100 % 100 - 1")  # months since year 0
    measured = fact_measures(model["claim_lines"].withColumn("m", month), ["m", "payer"])

    def pairs(rows: DataFrame, *keys: str) -> DataFrame:
        """Each month's counts (n1, d1) with those of the month before (n0, d0)."""
        sides = F.array(F.struct(F.col("m"), F.lit(1).alias("side")), F.struct((F.col("m") + 1).alias("m"), F.lit(0).alias("side")))
        both = rows.select(*keys, "n", "denied", F.explode(sides).alias("at"))
        return both.groupBy("at.m", *keys).agg(*(
            F.coalesce(F.sum(F.when(F.col("at.side") == side, F.col(c))), F.lit(0)).alias(f"{c[0]}{side}")
            for c in ("n", "denied") for side in (0, 1)))

    totals = pairs(measured.groupBy("m").agg(F.sum("n").alias("n"), F.sum("denied").alias("denied"))).where("n0 > 0 AND n1 > 0")
    totals = totals.select("m", F.col("n0").alias("all0"), F.col("n1").alias("all1"), F.expr("d0 / n0").alias("t0"), F.expr("d1 / n1").alias("t1"))
    rows = pairs(measured, "payer").join(totals, "m").selectExpr(
        "m", "payer", "n0 / all0 AS s0", "n1 / all1 AS s1", "try_divide(d0, n0) AS q0", "try_divide(d1, n1) AS q1", "t0", "t1",
    ).withColumns({"r0": F.coalesce("q0", "q1"), "r1": F.coalesce("q1", "q0")})
    return rows.selectExpr(
        "CAST(m div 12 AS INT) AS year", "CAST(m % 12 + 1 AS INT) AS month", "payer",
        "100 * (r1 - r0) * (s1 + s0) / 2 AS rate_effect_pts", "100 * (s1 - s0) * (r1 + r0 - t1 - t0) / 2 AS mix_effect_pts")


DENIAL_RATE_CHANGE_DRIVERS_SQL = STAR_TABLES_SQL + """, payers AS (
  SELECT d.year * 12 + d.month - 1 AS m, p.payer, COUNT(*) AS n, SUM(f.is_denied) AS denied
  FROM fact_claims f JOIN dim_date d USING (date_key) JOIN dim_payer p USING (payer_key) GROUP BY ALL
), months AS (SELECT m, SUM(n) AS n, SUM(denied) / SUM(n) AS rate FROM payers GROUP BY m),
moves AS (
  SELECT b.m, b.n AS n1, a.n AS n0, b.rate AS R1, a.rate AS R0 FROM months b JOIN months a ON a.m = b.m - 1
), joined AS (
  SELECT v.m, p.payer, v.R1 AS t1, v.R0 AS t0,
    COALESCE(x.n, 0) / v.n1 AS s1, COALESCE(y.n, 0) / v.n0 AS s0,
    COALESCE(x.denied / x.n, y.denied / y.n) AS r1, COALESCE(y.denied / y.n, x.denied / x.n) AS r0
  FROM moves v JOIN (SELECT DISTINCT payer FROM payers) p ON TRUE
  LEFT JOIN payers x ON x.m = v.m AND x.payer = p.payer LEFT JOIN payers y ON y.m = v.m - 1 AND y.payer = p.payer
  WHERE x.n IS NOT NULL OR y.n IS NOT NULL
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, payer,
  100 * (r1 - r0) * (s1 + s0) / 2 AS rate_effect_pts, 100 * (s1 - s0) * (r1 + r0 - t1 - t0) / 2 AS mix_effect_pts
FROM joined
"""
