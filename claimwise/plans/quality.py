"""Data-quality audits of a refresh: what the cleaning rules and the joins of the star
do to the delivered rows, so that an analyst can see which claims a report leaves out
or counts twice, and why.

Every audit reads the raw extracts through `build_model` and reduces the large tables
to one row per key (partial-plus-final aggregates) before it joins anything, so the
claims are shuffled at most once, on the key of the audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import (
    MONEY_TOTAL, fill_missing, is_amount, is_missing, normalize_status, null_if_missing,
    parse_iso_date,
)
from claimwise.functions.text import WHITESPACE_CLASS, strip_unicode
from claimwise.operators import null_safe_anti_join
from claimwise.plans.cleaning import UNKNOWN_PAYER, dedupe_claims
from claimwise.plans.measures import fact_measures
from claimwise.plans.payers import expand_abbreviations
from claimwise.plans.star import dim_payer
from claimwise.plans.star_sql import STAR_TABLES_SQL, missing_sql, present_sql, status_sql
from claimwise.schemas import CLAIM_COLUMNS
from claimwise.session import stored

Model = dict[str, DataFrame]


def _kept_raw(model: Model) -> DataFrame:
    """The raw claim rows that keep-first retains, before the value rules."""
    return dedupe_claims(model["claims_raw"])


def _encounter_ids(model: Model) -> DataFrame:
    return model["encounters_raw"].select(null_if_missing("encounter_id").alias("encounter_id"))


def orphan_claims(model: Model) -> DataFrame:
    """Clean claims whose encounter id matches no encounter (missing matches missing)."""
    orphans = null_safe_anti_join(model["clean_claims"], _encounter_ids(model), "encounter_id")
    return orphans.select(
        "ingest_seq", "claim_id", "encounter_id", "payer", "billed_amount", "claim_status",
    )


ORPHAN_CLAIMS_SQL = STAR_TABLES_SQL + f""",
enc_ids AS (SELECT DISTINCT {present_sql('encounter_id')} AS encounter_id FROM encounters_raw)
SELECT c.ingest_seq, c.claim_id, c.encounter_id, c.payer, c.billed_amount, c.claim_status
FROM clean_claims c
WHERE NOT EXISTS (SELECT 1 FROM enc_ids e WHERE e.encounter_id IS NOT DISTINCT FROM c.encounter_id)
"""


def unknown_provider_claims(model: Model) -> DataFrame:
    """Fact claims per provider id that is missing or not in the provider directory."""
    per_provider = fact_measures(model["claim_lines"], ["provider_key"])
    directory = model["providers_raw"].select(F.col("provider_id").alias("_known")).distinct()
    unknown = per_provider.join(
        directory, per_provider["provider_key"] == directory["_known"], "left_anti"
    )
    return unknown.select(
        "provider_key",
        F.col("n").alias("claims"),
        F.col("billed").cast(MONEY_TOTAL).alias("total_billed"),
        F.col("denied").cast("bigint").alias("denied_claims"),
    )


UNKNOWN_PROVIDER_CLAIMS_SQL = STAR_TABLES_SQL + """
SELECT f.provider_key, COUNT(*) AS claims,
  CAST(SUM(f.billed_amount) AS DECIMAL(38,2)) AS total_billed,
  CAST(SUM(f.is_denied) AS BIGINT) AS denied_claims
FROM fact_claims f
WHERE f.provider_key IS NULL
   OR f.provider_key NOT IN (SELECT provider_id FROM providers_raw)
GROUP BY f.provider_key
"""


def conflicting_duplicate_claims(model: Model) -> DataFrame:
    """Claim ids delivered more than once with different contents.

    Exact repeats are first collapsed by a partial aggregate on (claim_id, contents),
    so the second aggregate sees one row per version of a claim.
    """
    raw = model["claims_raw"].where(~is_missing("claim_id"))
    contents = [c for c in CLAIM_COLUMNS if c != "claim_id"]
    versions = raw.groupBy("claim_id", *contents).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingest_seq").alias("_first"),
        F.max("ingest_seq").alias("_last"),
    )
    per_claim = versions.groupBy("claim_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_seq"),
        F.min_by("claim_status", "_first").alias("first_status"),
        F.max_by("claim_status", "_last").alias("last_status"),
    )
    return per_claim.where(F.col("n_versions") >= 2).select(
        "claim_id", F.col("n_rows").cast("bigint").alias("n_rows"), "n_versions",
        "first_seq", "first_status", "last_status",
    )


CONFLICTING_DUPLICATE_CLAIMS_SQL = f"""
WITH raw AS (SELECT * FROM claims_raw WHERE NOT {missing_sql('claim_id')}),
versions AS (
  SELECT claim_id, COUNT(*) AS n FROM (
    SELECT DISTINCT claim_id, encounter_id, payer, cpt_code, billed_amount, claim_status,
      denial_reason, submitted_date FROM raw) GROUP BY claim_id
)
SELECT r.claim_id, COUNT(*) AS n_rows, ANY_VALUE(v.n) AS n_versions, MIN(r.ingest_seq) AS first_seq,
  arg_min_null(r.claim_status, r.ingest_seq) AS first_status,
  arg_max_null(r.claim_status, r.ingest_seq) AS last_status
FROM raw r JOIN versions v ON v.claim_id = r.claim_id
WHERE v.n >= 2
GROUP BY r.claim_id
"""


def diagnosis_description_conflicts(model: Model) -> DataFrame:
    """Diagnosis codes with two or more descriptions, and the rows the report repeats."""
    codes = (
        model["dim_diagnosis"].where(F.col("diagnosis_code").isNotNull())
        .groupBy("diagnosis_code").agg(F.count(F.lit(1)).alias("n_descriptions"))
        .where(F.col("n_descriptions") >= 2)
    )
    encounters = model["encounters_raw"].groupBy(
        F.col("diagnosis_code")
    ).agg(F.count(F.lit(1)).alias("encounters"))
    facts = model["claim_lines"].groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    return (
        codes.join(encounters, "diagnosis_code", "left")
        .join(facts, "diagnosis_code", "left")
        .select(
            "diagnosis_code", "n_descriptions",
            F.coalesce("encounters", F.lit(0)).alias("encounters"),
            F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
            (F.coalesce("fact_rows", F.lit(0)) * F.col("n_descriptions")).alias("report_rows"),
        )
    )


DIAGNOSIS_DESCRIPTION_CONFLICTS_SQL = STAR_TABLES_SQL + """,
codes AS (
  SELECT diagnosis_code, COUNT(*) AS n_descriptions FROM dim_diagnosis
  WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code HAVING COUNT(*) >= 2
)
SELECT c.diagnosis_code, c.n_descriptions,
  (SELECT COUNT(*) FROM encounters_raw e WHERE e.diagnosis_code = c.diagnosis_code) AS encounters,
  (SELECT COUNT(*) FROM fact_claims f WHERE f.diagnosis_code = c.diagnosis_code) AS fact_rows,
  (SELECT COUNT(*) FROM fact_claims f JOIN dim_diagnosis d ON d.diagnosis_code = f.diagnosis_code
   WHERE f.diagnosis_code = c.diagnosis_code) AS report_rows
FROM codes c
"""


def normalized_name(c: str) -> F.Column:
    """Lower case, trimmed of white space, inner white-space runs made one space."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(strip_unicode(F.lower(F.col(c))), f"{ws}+", " ")


def _payer_spellings(model: Model) -> DataFrame:
    """Each payer of the dimension with its key, claims and normalized name. The claims are cleaned
    and grouped once; everything after reads one stored row per spelling."""
    claims = stored(model["clean_claims"].groupBy("payer").agg(
        F.min("ingest_seq").alias("ingest_seq"), F.count(F.lit(1)).alias("claims")), "payer-claims")
    return dim_payer(claims).join(claims.drop("ingest_seq"), "payer").withColumn(
        "normalized_payer", normalized_name("payer")
    )


def payer_name_variants(model: Model) -> DataFrame:
    """Payer names that differ only in case or spacing, grouped by normalized name."""
    return (
        _payer_spellings(model).groupBy("normalized_payer").agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("claims").alias("claims"),
            F.min("payer_key").alias("first_key"),
        )
        .where(F.col("n_variants") >= 2)
    )


def _normalized_sql(c: str) -> str:
    ws = WHITESPACE_CLASS
    return (f"regexp_replace(regexp_replace(lower({c}), '^{ws}+|{ws}+$', '', 'g'), "
            f"'{ws}+', ' ', 'g')")


PAYER_NAME_VARIANTS_SQL = STAR_TABLES_SQL + f"""
SELECT {_normalized_sql('p.payer')} AS normalized_payer, COUNT(*) AS n_variants,
  SUM(c.n) AS claims, MIN(p.payer_key) AS first_key
FROM dim_payer p JOIN (SELECT payer, COUNT(*) AS n FROM clean_claims GROUP BY payer) c
  ON c.payer = p.payer
GROUP BY 1 HAVING COUNT(*) >= 2
"""


def _valid_amount(c: str) -> F.Column:
    """True when the amount rule parses the text to a number (it keeps its value)."""
    return ~is_missing(c) & F.when(is_amount(c), F.trim(F.col(c)).try_cast("decimal(18,2)")
                                   .isNotNull()).otherwise(F.lit(False))


def invalid_amounts(model: Model) -> DataFrame:
    """Raw amount texts of kept claims that the amount rule turns into 0.00."""
    bad = _kept_raw(model).where(~_valid_amount("billed_amount")).select(
        F.col("billed_amount").alias("raw_amount"),
        fill_missing("payer", UNKNOWN_PAYER).alias("payer"),
    )
    return bad.groupBy("raw_amount").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("payer").alias("payers"),
    )


INVALID_AMOUNTS_SQL = STAR_TABLES_SQL + f"""
SELECT r.billed_amount AS raw_amount, COUNT(*) AS claims, COUNT(DISTINCT c.payer) AS payers
FROM clean_claims c JOIN claims_raw r ON r.ingest_seq = c.ingest_seq
WHERE {missing_sql('r.billed_amount')}
   OR NOT regexp_full_match(trim(r.billed_amount, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
   OR TRY_CAST(trim(r.billed_amount, ' ') AS DECIMAL(18,2)) IS NULL
GROUP BY r.billed_amount
"""


def status_value_census(model: Model) -> DataFrame:
    """Every raw status spelling of the kept claims with its cleaned form and flag.

    The cleaned form is a function of the raw text, so grouping by the raw text alone
    is enough; the status rule runs once per kept row on the map side.
    """
    cleaned = _kept_raw(model).select(
        F.col("claim_status").alias("raw_status"),
        normalize_status("claim_status").alias("claim_status"),
    )
    return cleaned.groupBy("raw_status", "claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
    ).select(
        "raw_status", "claim_status",
        F.when(F.col("claim_status") == "Denied", 1).otherwise(0).cast("int").alias("is_denied"),
        "claims",
    )


STATUS_VALUE_CENSUS_SQL = STAR_TABLES_SQL + f"""
SELECT r.claim_status AS raw_status, {status_sql('r.claim_status')} AS claim_status,
  CAST(CASE WHEN {status_sql('r.claim_status')} = 'Denied' THEN 1 ELSE 0 END AS INTEGER) AS is_denied,
  COUNT(*) AS claims
FROM clean_claims c JOIN claims_raw r ON r.ingest_seq = c.ingest_seq
GROUP BY 1, 2
"""


def provider_directory_conflicts(model: Model) -> DataFrame:
    """Provider ids listed more than once in the directory, with the fact rows they touch."""
    missing_spec = is_missing("specialty")
    listed = (
        model["providers_raw"].groupBy("provider_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(null_if_missing("specialty")).alias("_present"),
            F.max(F.when(missing_spec, 1).otherwise(0)).alias("_any_missing"),
        )
        .where(F.col("n_rows") >= 2)
    )
    facts = model["claim_lines"].groupBy(F.col("provider_key").alias("provider_id")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    return listed.join(facts, "provider_id", "left").select(
        "provider_id", "n_rows",
        (F.col("_present") + F.col("_any_missing")).cast("bigint").alias("n_specialties"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
    )


PROVIDER_DIRECTORY_CONFLICTS_SQL = STAR_TABLES_SQL + f"""
SELECT p.provider_id, COUNT(*) AS n_rows,
  COUNT(DISTINCT {present_sql('p.specialty')})
    + MAX(CASE WHEN {missing_sql('p.specialty')} THEN 1 ELSE 0 END) AS n_specialties,
  (SELECT COUNT(*) FROM fact_claims f WHERE f.provider_key = p.provider_id) AS fact_rows
FROM providers_raw p GROUP BY p.provider_id HAVING COUNT(*) >= 2
"""


def denied_claims_detail(model: Model) -> DataFrame:
    """Every denied fact row with its payer name and visit date, for the denial team.

    The fact rows already carry the payer text and visit date they were keyed from,
    so no dimension needs to be joined back.
    """
    return model["claim_lines"].where(F.col("is_denied") == 1).select(
        "claim_id", "payer", F.col("visit_date").alias("full_date"), "provider_key",
        "cpt_code", "billed_amount", "denial_reason",
    )


DENIED_CLAIMS_DETAIL_SQL = STAR_TABLES_SQL + """
SELECT f.claim_id, p.payer, d.full_date, f.provider_key, f.cpt_code, f.billed_amount,
  f.denial_reason
FROM fact_claims f JOIN dim_payer p ON p.payer_key = f.payer_key
JOIN dim_date d ON d.date_key = f.date_key
WHERE f.is_denied = 1
"""


def value_rule_counts(kept_raw: DataFrame) -> DataFrame:
    """(rule, n_rows) for the five value rules over raw kept claim rows, in one pass."""
    status = normalize_status("claim_status")

    def flag(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    rules = {
        "payer_unknown": is_missing("payer"),
        "amount_zeroed": ~_valid_amount("billed_amount"),
        "status_missing": is_missing("claim_status"),
        "status_rewritten": ~is_missing("claim_status") & (F.col("claim_status") != status),
        "reason_filled": is_missing("denial_reason"),
    }
    return kept_raw.agg(*[flag(cond).alias(name) for name, cond in rules.items()]).select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(name), F.lit(0)).alias("n_rows"))
            for name in rules
        ]))
    )


def claims_quality_counts(model: Model) -> DataFrame:
    """How many claims each cleaning rule removed, filled or changed, one row per rule.

    The per-row rule flags are summed in one pass over the kept claims, and each count
    is its own one-row aggregate, so no step joins or collects whole tables.
    """
    per_rule = value_rule_counts(_kept_raw(model))
    # Rows beyond the first of each claim id, counted per id with a map-side combine.
    duplicates = (
        model["claims_raw"].groupBy(null_if_missing("claim_id").alias("_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("duplicate_removed").alias("rule"), "n_rows")
    )
    orphans = orphan_claims(model).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("orphan_dropped").alias("rule"), "n_rows"
    )
    return duplicates.unionByName(per_rule).unionByName(orphans)


CLAIMS_QUALITY_COUNTS_SQL = STAR_TABLES_SQL + f""",
kept AS (SELECT r.* FROM claims_raw r JOIN clean_claims c ON c.ingest_seq = r.ingest_seq),
enc_ids AS (SELECT DISTINCT {present_sql('encounter_id')} AS encounter_id FROM encounters_raw)
SELECT 'duplicate_removed' AS rule,
  (SELECT COUNT(*) FROM claims_raw) - (SELECT COUNT(*) FROM clean_claims) AS n_rows
UNION ALL SELECT 'payer_unknown', COUNT(*) FROM kept WHERE {missing_sql('payer')}
UNION ALL SELECT 'amount_zeroed', COUNT(*) FROM kept WHERE {missing_sql('billed_amount')}
   OR NOT regexp_full_match(trim(billed_amount, ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
   OR TRY_CAST(trim(billed_amount, ' ') AS DECIMAL(18,2)) IS NULL
UNION ALL SELECT 'status_missing', COUNT(*) FROM kept WHERE {missing_sql('claim_status')}
UNION ALL SELECT 'status_rewritten', COUNT(*) FROM kept
  WHERE NOT {missing_sql('claim_status')} AND claim_status <> {status_sql('claim_status')}
UNION ALL SELECT 'reason_filled', COUNT(*) FROM kept WHERE {missing_sql('denial_reason')}
UNION ALL SELECT 'orphan_dropped', COUNT(*) FROM clean_claims c
  WHERE NOT EXISTS (SELECT 1 FROM enc_ids e WHERE e.encounter_id IS NOT DISTINCT FROM c.encounter_id)
"""


def claims_star_view(model: Model) -> DataFrame:
    """The fact joined to all four dimensions with plain equality, as a BI tool sees it.

    Fact keys that match no dimension row (unknown provider, null code) drop out; a
    dimension key listed twice repeats the claim.
    """
    fact = model["fact_claims"]
    dates = model["dim_date"].select("date_key", "full_date", "year", "month")
    return (
        fact.join(dates, "date_key")
        .join(model["dim_payer"], "payer_key")
        .join(model["dim_provider"], "provider_key")
        .join(model["dim_diagnosis"], "diagnosis_code")
        .select(
            "claim_id", "full_date", "year", "month", "payer", "provider_key",
            "provider_name", "specialty", "diagnosis_code", "diagnosis_desc", "cpt_code",
            "billed_amount", "is_denied", "denial_reason",
        )
    )


CLAIMS_STAR_VIEW_SQL = STAR_TABLES_SQL + """
SELECT f.claim_id, d.full_date, d.year, d.month, p.payer, f.provider_key, pr.provider_name,
  pr.specialty, f.diagnosis_code, dx.diagnosis_desc, f.cpt_code, f.billed_amount,
  f.is_denied, f.denial_reason
FROM fact_claims f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_payer p ON p.payer_key = f.payer_key
JOIN dim_provider pr ON pr.provider_key = f.provider_key
JOIN dim_diagnosis dx ON dx.diagnosis_code = f.diagnosis_code
"""


# Row checks of the claims extract, in the (alphabetical) order reasons are listed.
VALIDATION_CHECKS = (
    "bad_amount", "bad_submitted_date", "missing_claim_id", "missing_encounter_id",
    "missing_status", "unknown_encounter",
)


def validate_claims(claims_raw: DataFrame, encounters_raw: DataFrame) -> DataFrame:
    """Every claims_raw row with `reasons`, the sorted names of the checks it fails.

    The encounter check is a left join to the distinct encounter ids (a partial
    aggregate, then one shuffle), so each claim row is checked separately.
    """
    known = encounters_raw.select(F.col("encounter_id").alias("_known")).distinct()
    flagged = claims_raw.join(known, claims_raw["encounter_id"] == known["_known"], "left")
    checks = {
        "bad_amount": ~is_missing("billed_amount") & ~_valid_amount("billed_amount"),
        "bad_submitted_date": ~is_missing("submitted_date")
        & parse_iso_date("submitted_date").isNull(),
        "missing_claim_id": is_missing("claim_id"),
        "missing_encounter_id": is_missing("encounter_id"),
        "missing_status": is_missing("claim_status"),
        "unknown_encounter": ~is_missing("encounter_id") & F.col("_known").isNull(),
    }
    reasons = F.array_compact(F.array(*[
        F.when(checks[name], F.lit(name)) for name in VALIDATION_CHECKS
    ]))
    return flagged.withColumn("reasons", reasons).drop("_known")


def quarantined_claims(validated: DataFrame) -> DataFrame:
    """Rows failing at least one check: ingest_seq, raw claim_id and reasons."""
    return validated.where(F.size("reasons") > 0).select("ingest_seq", "claim_id", "reasons")


def passed_claims(validated: DataFrame) -> DataFrame:
    """Rows failing no check, in the raw extract's columns."""
    return validated.where(F.size("reasons") == 0).drop("reasons")


def reason_counts(validated: DataFrame) -> DataFrame:
    """Quarantined rows per reason (a row with two reasons counts under both)."""
    return (
        validated.select(F.explode("reasons").alias("reason"))
        .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _check_sql() -> str:
    amount_bad = (
        f"(NOT {missing_sql('billed_amount')} AND (NOT regexp_full_match(trim(billed_amount, ' '), "
        "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        "OR TRY_CAST(trim(billed_amount, ' ') AS DECIMAL(18,2)) IS NULL))"
    )
    date_bad = (
        f"(NOT {missing_sql('submitted_date')} AND (NOT regexp_full_match(submitted_date, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(submitted_date, '%Y-%m-%d') IS NULL))"
    )
    checks = {
        "bad_amount": amount_bad,
        "bad_submitted_date": date_bad,
        "missing_claim_id": missing_sql("claim_id"),
        "missing_encounter_id": missing_sql("encounter_id"),
        "missing_status": missing_sql("claim_status"),
        "unknown_encounter": f"(NOT {missing_sql('encounter_id')} AND NOT EXISTS "
                             "(SELECT 1 FROM encounters_raw e WHERE e.encounter_id = c.encounter_id))",
    }
    items = ", ".join(f"CASE WHEN {checks[n]} THEN '{n}' END" for n in VALIDATION_CHECKS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


CLAIMS_VALIDATION_QUARANTINE_SQL = f"""
SELECT ingest_seq, claim_id, reasons FROM (
  SELECT c.ingest_seq, c.claim_id, {_check_sql()} AS reasons FROM claims_raw c
) WHERE len(reasons) > 0
"""


def payer_name_matching(model: Model) -> DataFrame:
    """Map every payer spelling to one canonical plan name.

    Spellings that agree after lower-casing, trimming and collapsing white space are
    one plan, and so are abbreviations that can stand for one plan only. The canonical
    name is the plan's unabbreviated spelling with the most clean claims (ties: the one
    seen first). The work runs on the payer dimension and per-payer claim counts, one
    row per spelling, never on claim rows.
    """
    payers = _payer_spellings(model)
    full = expand_abbreviations(payers, "normalized_payer").withColumnRenamed("short", "normalized_payer")
    payers = payers.join(full, "normalized_payer", "left").withColumn("full", F.coalesce("full", "normalized_payer"))
    best = Window.partitionBy("full").orderBy(F.col("normalized_payer") != F.col("full"), F.desc("claims"), "payer_key")
    return payers.select(
        "payer", "payer_key", "normalized_payer",
        F.first("payer").over(best).alias("canonical_payer"),
        "claims",
    )
