"""Time-series and drill-down reports: year-over-year, rolling and year-to-date
figures, a payer-by-year rollup, a month pivot, monthly top payers, patient
revisits, billing outliers and approximate distinct counts and quantiles.

Windows here run over tables that are already reduced to one row per month,
payer-month or patient-day, never over raw claim rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import null_if_missing, rate_pct, require_iso_date
from claimwise.operators import top_k_per_group
from claimwise.plans.kpis import monthly_denial_rate
from claimwise.plans.measures import fact_measures, rate, regroup
from claimwise.plans.star_sql import STAR_TABLES_SQL, present_sql, rate_sql
from claimwise.session import stored

Model = dict[str, DataFrame]

# Relative standard deviation asked of the HyperLogLog++ sketches: 0.5% gives a
# sketch of 2^16 registers, so a 2% error is four standard deviations away.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketches: an error of 1/1000 of the rows.
QUANTILE_ACCURACY = 1000


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


MONTHLY_SQL = STAR_TABLES_SQL + f""",
monthly AS (
  SELECT d.year, d.month, d.month_name, COUNT(*) AS total_claims,
    CAST(SUM(f.is_denied) AS BIGINT) AS denied_claims,
    {rate_sql('SUM(f.is_denied)', 'COUNT(*)')} AS denial_rate_pct,
    CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS billed,
    CAST(SUM(CASE WHEN f.is_denied = 1 THEN f.billed_amount ELSE 0 END) AS DECIMAL(38,2)) AS denied_billed
  FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
  GROUP BY d.year, d.month, d.month_name
)"""


def denial_rate_year_over_year(model: Model) -> DataFrame:
    """Monthly denial rate next to the same month a year earlier, and the change."""
    monthly = monthly_denial_rate(model).select("year", "month", "denial_rate_pct")
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month",
        F.col("denial_rate_pct").alias("prior_year_rate_pct"),
    )
    change = F.round(
        (F.col("denial_rate_pct").cast("decimal(10,1)")
         - F.col("prior_year_rate_pct").cast("decimal(10,1)")), 1,
    ).cast("double")
    return monthly.join(prior, ["year", "month"], "left").select(
        "year", "month", "denial_rate_pct", "prior_year_rate_pct", change.alias("change_pts"),
    )


DENIAL_RATE_YEAR_OVER_YEAR_SQL = MONTHLY_SQL + """
SELECT m.year, m.month, m.denial_rate_pct, p.denial_rate_pct AS prior_year_rate_pct,
  CAST(CAST(m.denial_rate_pct AS DECIMAL(10,1)) - CAST(p.denial_rate_pct AS DECIMAL(10,1)) AS DOUBLE) AS change_pts
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
"""


def rolling_denial_rate_3m(model: Model) -> DataFrame:
    """Denial rate over each visit month and the two calendar months before it."""
    monthly = monthly_denial_rate(model)
    w = Window.orderBy(_month_index()).rangeBetween(-2, 0)
    rolled = monthly.select(
        "year", "month",
        F.sum("total_claims").over(w).alias("rolling_claims"),
        F.sum("denied_claims").over(w).alias("rolling_denied"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )
    return rolled.select(
        "year", "month", "rolling_claims", "rolling_denied",
        rate_pct("rolling_denied", "rolling_claims", 1).alias("rolling_rate_pct"),
        "months_present",
    )


ROLLING_DENIAL_RATE_3M_SQL = MONTHLY_SQL + f""",
r AS (
  SELECT year, month,
    CAST(SUM(total_claims) OVER w AS BIGINT) AS rolling_claims,
    CAST(SUM(denied_claims) OVER w AS BIGINT) AS rolling_denied,
    CAST(COUNT(*) OVER w AS INTEGER) AS months_present
  FROM monthly
  WINDOW w AS (ORDER BY year * 12 + month - 1 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year, month, rolling_claims, rolling_denied,
  {rate_sql('rolling_denied', 'rolling_claims')} AS rolling_rate_pct, months_present
FROM r
"""


def cumulative_billed_by_month(model: Model) -> DataFrame:
    """Year-to-date billed and denied dollars per visit month."""
    by_date = fact_measures(model["claim_lines"], ["date_key"])
    monthly = regroup(by_date.join(model["dim_date"], "date_key"), ["year", "month"])
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year", "month",
        F.col("billed").alias("month_billed"),
        F.col("denied_billed").alias("month_denied_dollars"),
        F.sum("billed").over(ytd).cast("decimal(38,2)").alias("ytd_billed"),
        F.sum("denied_billed").over(ytd).cast("decimal(38,2)").alias("ytd_denied_dollars"),
    )


CUMULATIVE_BILLED_BY_MONTH_SQL = MONTHLY_SQL + """
SELECT year, month, billed AS month_billed, denied_billed AS month_denied_dollars,
  CAST(SUM(billed) OVER w AS DECIMAL(38,2)) AS ytd_billed,
  CAST(SUM(denied_billed) OVER w AS DECIMAL(38,2)) AS ytd_denied_dollars
FROM monthly
WINDOW w AS (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def denial_rate_rollup(model: Model) -> DataFrame:
    """Claims, denials, billed dollars and rate per (year, payer), per year and overall."""
    reduced = fact_measures(model["claim_lines"], ["date_key", "payer"])
    labelled = reduced.join(model["dim_date"], "date_key")
    rolled = labelled.rollup("year", "payer").agg(
        F.sum("n").alias("n"), F.sum("denied").alias("denied"),
        F.sum("billed").cast("decimal(38,2)").alias("billed"),
        F.grouping_id().alias("_level"),
    )
    level = (F.when(F.col("_level") == 0, "year_payer")
             .when(F.col("_level") == 1, "year").otherwise("all"))
    return rolled.select(
        level.alias("level"), "year", "payer", F.col("n").alias("claims"),
        F.col("denied").alias("denied_claims"), F.col("billed").alias("total_billed"),
        rate().alias("denial_rate_pct"),
    )


DENIAL_RATE_ROLLUP_SQL = STAR_TABLES_SQL + f""",
j AS (
  SELECT d.year, p.payer, f.is_denied, f.billed_amount
  FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
  JOIN dim_payer p ON p.payer_key = f.payer_key
)
SELECT CASE grouping(year, payer) WHEN 0 THEN 'year_payer' WHEN 1 THEN 'year' ELSE 'all' END AS level,
  year, payer, COUNT(*) AS claims, CAST(SUM(is_denied) AS BIGINT) AS denied_claims,
  CAST(SUM(billed_amount) AS DECIMAL(38,2)) AS total_billed,
  {rate_sql('SUM(is_denied)', 'COUNT(*)')} AS denial_rate_pct
FROM j GROUP BY ROLLUP (year, payer)
"""


MONTHS = tuple(range(1, 13))


def payer_monthly_claims_pivot(model: Model) -> DataFrame:
    """One row per payer and visit year, with the claims of each month as a column.

    The pivot values are fixed, so Spark needs no extra pass to find them.
    """
    reduced = fact_measures(model["claim_lines"], ["date_key", "payer"])
    labelled = reduced.join(model["dim_date"], "date_key")
    wide = labelled.groupBy("payer", "year").pivot("month", list(MONTHS)).agg(F.sum("n"))
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in MONTHS]
    total = sum((F.coalesce(F.col(str(m)), F.lit(0)) for m in MONTHS), F.lit(0))
    return wide.select("payer", "year", *cols, total.cast("bigint").alias("total"))


PAYER_MONTHLY_CLAIMS_PIVOT_SQL = STAR_TABLES_SQL + """
SELECT p.payer, d.year,
""" + ",\n".join(
    f"  COUNT(*) FILTER (WHERE d.month = {m}) AS m{m:02d}" for m in MONTHS
) + """,
  COUNT(*) AS total
FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_payer p ON p.payer_key = f.payer_key
GROUP BY p.payer, d.year
"""


def top_payers_by_billed_per_month(model: Model, k: int = 5) -> DataFrame:
    """The k payers with the most billed dollars in each visit month, ranked."""
    reduced = fact_measures(model["claim_lines"], ["date_key", "payer"])
    labelled = reduced.join(model["dim_date"], "date_key")
    monthly = regroup(labelled, ["year", "month", "payer"])
    ranked = top_k_per_group(monthly, ["year", "month"], [F.desc("billed"), F.asc("payer")], k)
    return ranked.select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "payer",
        F.col("billed").alias("total_billed"), F.col("n").alias("claims"),
    )


TOP_PAYERS_BY_BILLED_PER_MONTH_SQL = STAR_TABLES_SQL + """,
m AS (
  SELECT d.year, d.month, p.payer, CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS total_billed,
    COUNT(*) AS claims
  FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key
  JOIN dim_payer p ON p.payer_key = f.payer_key
  GROUP BY d.year, d.month, p.payer
)
SELECT year, month, rank, payer, total_billed, claims FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY total_billed DESC, payer) AS INTEGER) AS rank
  FROM m) WHERE rank <= 5
"""


def patient_revisits_30d(encounters_raw: DataFrame, days: int = 30) -> DataFrame:
    """Per patient: distinct visit days and how many followed the previous one within `days`.

    Visits are first reduced to distinct (patient, day) pairs, so even the busiest
    patient has at most one row per calendar day before the window runs.
    """
    visits = encounters_raw.select(
        null_if_missing("patient_id").alias("patient_id"),
        require_iso_date("visit_date", "visit_date").alias("visit_day"),
    ).where(F.col("patient_id").isNotNull()).distinct()
    prev = F.lag("visit_day").over(Window.partitionBy("patient_id").orderBy("visit_day"))
    gaps = visits.withColumn("gap", F.datediff("visit_day", prev))
    return gaps.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.count(F.when(F.col("gap").between(1, days), 1)).alias("revisits_30d"),
        F.min("visit_day").alias("first_visit"),
        F.max("visit_day").alias("last_visit"),
    )


PATIENT_REVISITS_30D_SQL = f"""
WITH v AS (
  SELECT DISTINCT {present_sql('patient_id')} AS patient_id,
    CAST(strptime(visit_date, '%Y-%m-%d') AS DATE) AS visit_day
  FROM encounters_raw
),
g AS (
  SELECT patient_id, visit_day,
    date_diff('day', lag(visit_day) OVER (PARTITION BY patient_id ORDER BY visit_day), visit_day) AS gap
  FROM v WHERE patient_id IS NOT NULL
)
SELECT patient_id, COUNT(*) AS visit_days,
  COUNT(*) FILTER (WHERE gap BETWEEN 1 AND 30) AS revisits_30d,
  min(visit_day) AS first_visit, max(visit_day) AS last_visit
FROM g GROUP BY patient_id
"""


def _moments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, exact sum and exact sum of squares of billed_amount per `keys`."""
    x = F.col("billed_amount")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).cast("decimal(38,2)").alias("s1"),
        F.sum(x * x).cast("decimal(38,4)").alias("s2"),
    )


def provider_billing_outliers(model: Model, sigmas: float = 3.0) -> DataFrame:
    """(provider, procedure) pairs whose mean billed amount exceeds the procedure's
    mean by more than `sigmas` population standard deviations.

    Per pair the fact is reduced to a count, sum and sum of squares; the procedure's
    moments are sums of its pairs' moments, so the fact is read once and shuffled
    only in reduced form. Sums are exact decimals; means and deviations are doubles,
    and so are products of sums that are too large for a decimal.
    """
    rows = model["claim_lines"].where(
        F.col("provider_key").isNotNull() & F.col("cpt_code").isNotNull())
    pairs = _moments(rows, ["provider_key", "cpt_code"])
    cpt = pairs.groupBy("cpt_code").agg(
        F.sum("n").alias("cn"), F.sum("s1").alias("cs1"), F.sum("s2").alias("cs2"))
    cpt_mean = F.col("cs1").cast("double") / F.col("cn")
    exact = F.try_subtract(F.try_multiply("cn", "cs2"), F.try_multiply("cs1", "cs1")).cast("double")
    rough = F.col("cn") * F.col("cs2").cast("double") - F.col("cs1").cast("double") ** 2
    variance = F.coalesce(exact, rough) / (F.col("cn").cast("double") ** 2)
    stats = cpt.select(
        "cpt_code", cpt_mean.alias("cpt_mean"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("cpt_stddev"),
    )
    provider_mean = F.col("s1").cast("double") / F.col("n")
    return (
        pairs.join(stats, "cpt_code")
        .select("provider_key", "cpt_code", F.col("n").alias("claims"),
                provider_mean.alias("provider_mean"), "cpt_mean", "cpt_stddev")
        .where((F.col("cpt_stddev") > 0)
               & (F.col("provider_mean") > F.col("cpt_mean") + sigmas * F.col("cpt_stddev")))
    )


PROVIDER_BILLING_OUTLIERS_SQL = STAR_TABLES_SQL + """,
r AS (SELECT * FROM fact_claims WHERE provider_key IS NOT NULL AND cpt_code IS NOT NULL),
c AS (
  SELECT cpt_code, CAST(SUM(billed_amount) AS DOUBLE) / COUNT(*) AS cpt_mean,
    sqrt(greatest(CAST(COUNT(*) * CAST(SUM(billed_amount * billed_amount) AS DECIMAL(38,4))
      - CAST(SUM(billed_amount) AS DECIMAL(38,2)) * CAST(SUM(billed_amount) AS DECIMAL(38,2)) AS DOUBLE)
      / (CAST(COUNT(*) AS DOUBLE) * COUNT(*)), 0.0)) AS cpt_stddev
  FROM r GROUP BY cpt_code
),
p AS (
  SELECT provider_key, cpt_code, COUNT(*) AS claims,
    CAST(SUM(billed_amount) AS DOUBLE) / COUNT(*) AS provider_mean
  FROM r GROUP BY provider_key, cpt_code
)
SELECT p.provider_key, p.cpt_code, p.claims, p.provider_mean, c.cpt_mean, c.cpt_stddev
FROM p JOIN c USING (cpt_code)
WHERE c.cpt_stddev > 0 AND p.provider_mean > c.cpt_mean + 3 * c.cpt_stddev
"""


def approx_monthly_distinct_patients(model: Model, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients per visit month from mergeable HyperLogLog++ sketches."""
    labelled = model["claim_lines"].select("date_key", "patient_id").join(
        model["dim_date"].select("date_key", "year", "month"), "date_key")
    return labelled.groupBy("year", "month").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients"))


def approx_payer_distinct_patients(model: Model) -> DataFrame:
    """Distinct patients per payer.

    Most payers have few patients, where a sketch misses by several percent. Distinct pairs are
    combined before the shuffle and spread by payer and patient, so a large payer is split.
    """
    pairs = model["claim_lines"].select("payer", "patient_id").distinct()
    return pairs.groupBy("payer").agg(F.count("patient_id").cast("double").alias("approx_patients"))


def approx_billed_quantiles_by_cpt(clean_claims: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed amount per procedure code.

    Each task keeps a Greenwald-Khanna summary per code and the summaries are merged,
    so a code holding a third of all rows needs no single task to sort it.
    """
    rows = clean_claims.where(F.col("cpt_code").isNotNull())
    q = F.percentile_approx(F.col("billed_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("cpt_code").agg(F.count(F.lit(1)).alias("claims"), q.alias("q"))
    return agg.select(
        "cpt_code", "claims",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def late_claim_restatement(model: Model, cut: int) -> DataFrame:
    """Months whose denial figures change once claims from ingest_seq `cut` on arrive.

    Keep-first keeps the same row of a claim whether or not later rows have arrived,
    so the report as of the cut is the report over the clean claims with
    ingest_seq < cut. Both versions are therefore summed in one pass over the claims.
    """
    early = F.col("ingest_seq") < cut
    by_date = model["claim_lines"].groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_denied").alias("denied"),
        F.sum(F.when(early, 1).otherwise(0)).alias("n_before"),
        F.sum(F.when(early, F.col("is_denied")).otherwise(0)).alias("denied_before"),
    )
    months = by_date.join(model["dim_date"], "date_key").groupBy("year", "month").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n", "denied", "n_before", "denied_before")]
    )
    before_rate = F.when(F.col("n_before") > 0, rate_pct("denied_before", "n_before", 1))
    changed = (F.col("n") != F.col("n_before")) | (F.col("denied") != F.col("denied_before"))
    return months.where(changed).select(
        "year", "month",
        F.col("n_before").alias("before_claims"),
        F.col("n").alias("after_claims"),
        before_rate.alias("before_rate_pct"),
        rate_pct("denied", "n", 1).alias("after_rate_pct"),
    )


def default_cut(claims_raw: DataFrame) -> int:
    """A reporting cut nine tenths of the way through the extract's ingest_seq range."""
    lo, hi = claims_raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    return int(lo + (hi - lo) * 9 // 10)


def _monthly_sql(claims: str) -> str:
    return (STAR_TABLES_SQL.replace("FROM claims_raw", f"FROM {claims}") + f"""
SELECT d.year, d.month, COUNT(*) AS n, SUM(f.is_denied) AS denied,
  {rate_sql('SUM(f.is_denied)', 'COUNT(*)')} AS rate
FROM fact_claims f JOIN dim_date d ON d.date_key = f.date_key GROUP BY d.year, d.month""")


_CUT_SQL = ("(SELECT min(ingest_seq) + (max(ingest_seq) - min(ingest_seq)) * 9 // 10 "
            "FROM claims_raw)")

LATE_CLAIM_RESTATEMENT_SQL = f"""
WITH b AS ({_monthly_sql(f"(SELECT * FROM claims_raw WHERE ingest_seq < {_CUT_SQL}) claims_raw")}),
a AS ({_monthly_sql("claims_raw")})
SELECT COALESCE(a.year, b.year) AS year, COALESCE(a.month, b.month) AS month,
  CAST(COALESCE(b.n, 0) AS BIGINT) AS before_claims, CAST(COALESCE(a.n, 0) AS BIGINT) AS after_claims,
  b.rate AS before_rate_pct, a.rate AS after_rate_pct
FROM a FULL OUTER JOIN b ON a.year = b.year AND a.month = b.month
WHERE a.n IS DISTINCT FROM b.n OR a.denied IS DISTINCT FROM b.denied
   OR a.rate IS DISTINCT FROM b.rate
"""


# Distance from the expected amount, in usual distances, above which a claim is flagged.
ANOMALY_Z = 3.5
# How many claims of its own a group needs to weigh as much as the wider group around it.
PRIOR_CLAIMS = 5.0
# The least usual distance, as a share of the amount: a fixed price still varies by units billed,
# and with this share only an amount of about 2.5 times the expected one is flagged.
LEAST_SPREAD = 0.3


def billed_amount_anomalies(model: Model, z: float = ANOMALY_Z, prior: float = PRIOR_CLAIMS) -> DataFrame:
    """Fact claims whose billed amount is far from what their procedure, payer and provider
    lead one to expect.

    Amounts are compared as logarithms, so that ten times too much and a tenth are equally far.
    The expected amount starts at the procedure's median; the payer's median for the procedure
    and the provider's move it by n / (n + prior) of their distance, so a group with few claims
    leans on the procedure as a whole and none is left out. The usual distance is the standard
    deviation that fits the nearest four fifths of the procedure's claims, so that lines of
    several units count as usual where they are common. It is at least that of a LEAST_SPREAD
    difference, so a fixed price is judged too. An amount of 0 or less has no
    logarithm; it is far from any positive price and is flagged where the procedure has one.

    Medians are merged quantile sketches, so a group with a third of all claims is never sorted
    in one task; the tables of groups are joined back to the claim lines. Each step needs the lines
    twice, so they are stored after every one. The tables with one row per procedure are stored too:
    Spark then knows how small they are and joins them without moving the lines.
    """
    amount = F.when(F.col("billed_amount") > 0, F.ln(F.col("billed_amount").cast("double")))
    lines = stored(model["claim_lines"].where(F.col("cpt_code").isNotNull()).select(
        "claim_id", "payer", F.coalesce("provider_key", F.lit("")).alias("_provider"), "provider_key",
        "cpt_code", "billed_amount", amount.alias("_amount")), "priced-lines")

    def median(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias(name),
                                       F.count(value).alias(f"{name}_n"))

    usual = stored(median(lines, ["cpt_code"], "_amount", "_usual"), "usual-amounts")
    judged = lines.join(usual, "cpt_code")
    judged = judged.withColumn("_expected", F.col("_usual"))
    for key in ("payer", "_provider"):
        rest = judged.withColumn("_rest", F.col("_amount") - F.col("_expected"))
        shift = median(rest, ["cpt_code", key], "_rest", "_shift")
        moved = F.col("_shift_n") / (F.col("_shift_n") + prior) * F.coalesce("_shift", F.lit(0.0))
        judged = stored(judged.join(shift, ["cpt_code", key]).withColumn(
            "_expected", F.col("_expected") + moved).drop("_shift", "_shift_n"), "judged-lines")
    judged = judged.withColumn("_far", F.abs(F.col("_amount") - F.col("_expected")))
    spread = stored(judged.groupBy("cpt_code").agg(
        F.percentile_approx("_far", 0.8, QUANTILE_ACCURACY).alias("_spread")), "usual-distances")
    usual_distance = F.greatest(F.col("_spread") / 1.2816, F.lit(math.log1p(LEAST_SPREAD)))
    return (
        judged.join(spread, "cpt_code")
        .withColumn("robust_z", (F.col("_amount") - F.col("_expected")) / usual_distance)
        .where((F.abs("robust_z") > z) | F.col("_amount").isNull() & F.col("_usual").isNotNull())
        .select("claim_id", "payer", "provider_key", "cpt_code", "billed_amount",
                F.col("_usual_n").alias("procedure_claims"),
                F.round(F.exp("_expected"), 2).alias("expected_amount"), "robust_z")
    )


def linear_forecast(monthly: DataFrame, keys: list[str], measures: list[str],
                    horizon: int = 3) -> DataFrame:
    """Least-squares straight-line forecast of monthly `measures` per `keys`.

    `monthly` holds one row per key and (year, month) with non-negative counts. Every
    series runs over the whole observed month range of the table, so a month in which
    a key has no row counts as 0. The x sums over the range have closed forms, so the
    fit needs only sum(y) and sum(x*y) per key: a map-side-combined aggregate, with no
    grid of keys by months. Returns, for each key and each of the `horizon` months
    after the last observed one, year, month, months_ahead and forecast_<measure>,
    the fitted value clipped at 0. The month range is read first, so the monthly table,
    which has only keys x months rows, is kept in memory for the fit.
    """
    monthly = monthly.persist()
    first, last = monthly.agg(F.min(_month_index()), F.max(_month_index())).first()
    if first is None:
        return monthly.sparkSession.createDataFrame([], monthly.select(*keys).schema).select(
            *keys, F.lit(0).alias("year"), F.lit(0).alias("month"),
            F.lit(0).alias("months_ahead"), *[F.lit(0.0).alias(f"forecast_{m}") for m in measures],
        )
    n = last - first + 1
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    spread = n * sxx - sx * sx
    x = _month_index() - first
    sums = monthly.groupBy(*keys).agg(
        *[F.sum(F.col(m).cast("double")).alias(f"_sy_{m}") for m in measures],
        *[F.sum(x * F.col(m).cast("double")).alias(f"_sxy_{m}") for m in measures],
    )
    ahead = sums.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.lit(first + n - 1) + F.col("months_ahead")
    fitted = []
    for m in measures:
        sy, sxy = F.col(f"_sy_{m}"), F.col(f"_sxy_{m}")
        slope = (F.lit(n) * sxy - F.lit(sx) * sy) / F.lit(spread) if spread else F.lit(0.0)
        intercept = (sy - slope * F.lit(sx)) / F.lit(n)
        value = intercept + slope * (target - F.lit(first))
        fitted.append(F.round(F.greatest(value, F.lit(0.0)), 2).alias(f"forecast_{m}"))
    return ahead.select(
        *keys,
        F.floor(target / 12).cast("int").alias("year"),
        (target % 12 + 1).cast("int").alias("month"),
        F.col("months_ahead").cast("int").alias("months_ahead"),
        *fitted,
    )


def monthly_claims_forecast(model: Model, horizon: int = 3) -> DataFrame:
    """Claims, denied claims and denial rate per payer for the next `horizon` visit months.

    A straight line is fitted to each payer's monthly claim and denial counts over the
    whole observed month range. No more claims are denied than are forecast, and the rate is
    the ratio of the two.
    """
    monthly = regroup(
        fact_measures(model["claim_lines"], ["payer", "date_key"]).join(model["dim_date"], "date_key"),
        ["payer", "year", "month"],
    ).select("payer", "year", "month", F.col("n").alias("claims"), F.col("denied").alias("denied_claims"))
    f = linear_forecast(monthly, ["payer"], ["claims", "denied_claims"], horizon)
    denied = F.least("forecast_denied_claims", "forecast_claims")
    return f.select(
        "payer", "year", "month", "months_ahead", "forecast_claims", denied.alias("forecast_denied_claims"),
        F.when(F.col("forecast_claims") > 0, F.round(denied / F.col("forecast_claims") * 100, 1))
        .alias("forecast_denial_rate_pct"),
    )
