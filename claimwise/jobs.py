"""Runnable jobs: each reads the raw extracts stored under a root folder as
`<root>/<table>.parquet` and returns the DataFrame of one report or table.

Every job has the signature (spark, root) so that a scheduler or a notebook can run
any of them by name.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.plans import denials, history, integrity, kpis, networks, peers, pipeline, quality, reports, risk, synth, trends
from claimwise.plans.star import STAR_TABLES, build_model
from claimwise.schemas import PROVIDER_LISTINGS
from claimwise.session import run_dir, shared_dir, stored
from claimwise.sources import warehouse
from claimwise.sources.tables import read_parquet_table, read_raw_tables


def model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw extracts plus the lazily built clean claims, fact and dimensions."""
    raw = read_raw_tables(spark, root)
    return {**raw, **build_model(raw)}


def clean_claims(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root)["clean_claims"]


def dim_payer(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root)["dim_payer"]


def dim_provider(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root)["dim_provider"]


def dim_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root)["dim_diagnosis"]


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root)["dim_date"].orderBy("date_key")


def fact_claims(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root)["fact_claims"]


def monthly_denial_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_denial_rate(model(spark, root))


def payer_exposure(spark: SparkSession, root: str) -> DataFrame:
    return kpis.payer_exposure(model(spark, root))


def specialty_billing(spark: SparkSession, root: str) -> DataFrame:
    return kpis.specialty_billing(model(spark, root))


def denial_reasons(spark: SparkSession, root: str) -> DataFrame:
    return kpis.denial_reasons(model(spark, root))


def diagnosis_volume(spark: SparkSession, root: str) -> DataFrame:
    return kpis.diagnosis_volume(model(spark, root))


def dashboard_series(spark: SparkSession, root: str) -> DataFrame:
    """Store the series that the dashboard chart draws; return it as stored."""
    target = f"{run_dir(spark, 'dashboard')}/series"
    kpis.dashboard_series(model(spark, root)).write.parquet(target)
    return spark.read.parquet(target).orderBy("month")


def denial_rate_by_payer_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.denial_rate_by_payer_month(model(spark, root))


def denial_reasons_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.denial_reasons_by_payer(model(spark, root))


def top_denial_reasons_per_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_denial_reasons_per_payer(model(spark, root))


def provider_denial_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.provider_denial_rates(model(spark, root))


def specialty_monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    return reports.specialty_monthly_billing(model(spark, root))


def cpt_code_billing(spark: SparkSession, root: str) -> DataFrame:
    return reports.cpt_code_billing(model(spark, root))


def quarterly_denial_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_denial_rate(model(spark, root))


def weekday_claim_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_claim_volume(model(spark, root))


def diagnosis_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_by_specialty(model(spark, root))


def patient_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_utilization(model(spark, root))


def payer_mix_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.payer_mix_by_specialty(model(spark, root))


def submission_lag_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.submission_lag_by_payer(model(spark, root))


def dollars_at_risk_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.dollars_at_risk_share(kpis.payer_exposure(model(spark, root)))


def denial_rate_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.denial_rate_year_over_year(model(spark, root))


def rolling_denial_rate_3m(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_denial_rate_3m(model(spark, root))


def cumulative_billed_by_month(spark: SparkSession, root: str) -> DataFrame:
    return trends.cumulative_billed_by_month(model(spark, root))


def denial_rate_rollup(spark: SparkSession, root: str) -> DataFrame:
    return trends.denial_rate_rollup(model(spark, root))


def payer_monthly_claims_pivot(spark: SparkSession, root: str) -> DataFrame:
    return trends.payer_monthly_claims_pivot(model(spark, root))


def top_payers_by_billed_per_month(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_payers_by_billed_per_month(model(spark, root))


def patient_revisits_30d(spark: SparkSession, root: str) -> DataFrame:
    return trends.patient_revisits_30d(read_raw_tables(spark, root)["encounters_raw"])


def provider_billing_outliers(spark: SparkSession, root: str) -> DataFrame:
    return trends.provider_billing_outliers(model(spark, root))


def approx_monthly_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_monthly_distinct_patients(model(spark, root))


def approx_payer_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_payer_distinct_patients(model(spark, root))


def approx_billed_quantiles_by_cpt(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_billed_quantiles_by_cpt(model(spark, root)["clean_claims"])


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_claims(model(spark, root))


def unknown_provider_claims(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_provider_claims(model(spark, root))


def conflicting_duplicate_claims(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_duplicate_claims(model(spark, root))


def diagnosis_description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.diagnosis_description_conflicts(model(spark, root))


def payer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.payer_name_variants(model(spark, root))


def invalid_amounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_amounts(model(spark, root))


def status_value_census(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_value_census(model(spark, root))


def provider_directory_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.provider_directory_conflicts(model(spark, root))


def denied_claims_detail(spark: SparkSession, root: str) -> DataFrame:
    return quality.denied_claims_detail(model(spark, root))


def claims_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.claims_quality_counts(model(spark, root))


def claims_star_view(spark: SparkSession, root: str) -> DataFrame:
    return quality.claims_star_view(model(spark, root))


def extract_sources(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw extract, read under its declared schema."""
    return pipeline.extract_counts(read_raw_tables(spark, root))


def refresh_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, duplicates removed and rows built per star table, in one job."""
    raw = read_raw_tables(spark, root)
    return pipeline.audit_table(raw, pipeline.model_of_stored_claims(spark, raw, run_dir(spark, "audit")))


def warehouse_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole refresh into a new warehouse folder; return the stored fact."""
    target = run_dir(spark, "warehouse")
    audit = pipeline.full_refresh(spark, read_raw_tables(spark, root), target, f"{target}/_export")
    audit.write.parquet(f"{target}/_audit")
    return warehouse.read_table(spark, target, "fact_claims")


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Store the star twice at one place and count the stored rows (no doubling)."""
    target = run_dir(spark, "warehouse")
    # Both stores write the same built tables, so they are built once.
    built = pipeline.model_of_stored_claims(spark, read_raw_tables(spark, root), run_dir(spark, "star"))
    star = {name: stored(built[name], name) for name in STAR_TABLES}
    warehouse.store_tables(star, target)
    warehouse.store_tables(star, target)
    return pipeline.table_counts(warehouse.open_warehouse(spark, target))


def export_warehouse_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the five star tables as CSV and count the records read back."""
    target = run_dir(spark, "export")
    built = pipeline.model_of_stored_claims(spark, read_raw_tables(spark, root), run_dir(spark, "star"))
    warehouse.export_csv({name: built[name] for name in STAR_TABLES}, target)
    return pipeline.table_counts(warehouse.read_exports(spark, target))


def write_raw_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the three raw tables as CRLF CSV extracts and count the records read back."""
    target = run_dir(spark, "extracts")
    pipeline.write_extracts(read_raw_tables(spark, root), target)
    return pipeline.table_counts(pipeline.read_extracts(spark, target))


def warehouse_sql(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse, then answer the chart query from the stored tables by name."""
    target = run_dir(spark, "warehouse")
    pipeline.full_refresh(spark, read_raw_tables(spark, root), target)
    chart = warehouse.query_warehouse(spark, target, kpis.CHART_SQL)
    return chart.withColumn("denial_rate_pct", F.col("denial_rate_pct").cast("double"))


def _counts(spark: SparkSession, root: str) -> dict[str, int]:
    """Row counts of the raw extracts, which size the generated ones."""
    raw = read_raw_tables(spark, root)
    return {name: raw[name].count() for name in ("encounters_raw", "providers_raw")}


def _values(spark: SparkSession, root: str) -> synth.SourceValues:
    """The most frequent values of the raw extracts, which the generated ones use."""
    return synth.frequent_values(read_raw_tables(spark, root))


def synth_providers(spark: SparkSession, root: str) -> DataFrame:
    """As many generated providers as the provider directory has rows."""
    return synth.synth_providers(spark, _counts(spark, root)["providers_raw"], _values(spark, root))


def synth_encounters(spark: SparkSession, root: str) -> DataFrame:
    """As many generated encounters as the encounter extract has rows."""
    n = _counts(spark, root)
    return synth.synth_encounters(spark, n["encounters_raw"], n["providers_raw"], _values(spark, root))


def synth_claims(spark: SparkSession, root: str) -> DataFrame:
    """One generated claim per generated encounter."""
    return synth.synth_claims(synth_encounters(spark, root), _values(spark, root))


def inject_defects(spark: SparkSession, root: str) -> DataFrame:
    """Generated claims with blank payers and status casings planted."""
    return synth.inject_defects(synth_claims(spark, root))


def inject_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The claims extract with five re-sent copies of distinct claims appended."""
    return synth.inject_duplicates(read_raw_tables(spark, root)["claims_raw"], 5)


def generate_source_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Generate extracts sized like the given ones, write them as CSV, count them back."""
    n = _counts(spark, root)
    target = run_dir(spark, "generated")
    generated = synth.generate_extracts(spark, n["encounters_raw"], _values(spark, root), n["providers_raw"])
    pipeline.write_extracts(generated, target)
    return pipeline.table_counts(pipeline.read_extracts(spark, target))


def late_claim_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly denial figures that change after a reporting cut at 90% of the extract."""
    m = model(spark, root)
    return trends.late_claim_restatement(m, trends.default_cut(m["claims_raw"]))


def claims_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate every raw claim, store passed and quarantined rows; return the quarantine."""
    raw = read_raw_tables(spark, root)
    target = run_dir(spark, "validation")
    reasons = pipeline.quarantine_claims(spark, raw["claims_raw"], raw["encounters_raw"], target)
    reasons.write.parquet(f"{target}/reason_counts")
    return spark.read.parquet(f"{target}/quarantine")


def payer_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Each payer spelling with its canonical plan name."""
    return quality.payer_name_matching(model(spark, root))


def billed_amount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Fact claims with a billed amount unusual for their procedure, payer and provider."""
    return trends.billed_amount_anomalies(model(spark, root))


def denial_reason_categories(spark: SparkSession, root: str) -> DataFrame:
    """Denied claims and dollars per denial reason category."""
    return reports.denial_reason_categories(model(spark, root))


def denial_reason_trend(spark: SparkSession, root: str) -> DataFrame:
    """Denials per reason and visit quarter, with the change from the quarter before."""
    return denials.denial_reason_trend(model(spark, root))


def resubmission_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per payer, how many claims sent again after a denial were paid."""
    return denials.resubmission_outcomes(read_raw_tables(spark, root)["claims_raw"])


def patient_provider_networks(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's care network (connected through shared patients) and its size."""
    return networks.patient_provider_networks(read_raw_tables(spark, root)["encounters_raw"])


def monthly_claims_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Claims and denials per payer forecast for the next three visit months."""
    return trends.monthly_claims_forecast(model(spark, root))


def denial_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train a denial model on visits before July 2025, store it, and score later claims."""
    path = run_dir(spark, "denial-risk-model")
    # Fitting and scoring both read the features; a checkpoint builds them once.
    features = risk.claim_features(model(spark, root)).checkpoint()
    risk.train_denial_model(features, risk.DEFAULT_CUT, path)
    return risk.score_claims(features, risk.DEFAULT_CUT, path)


def provider_peer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Providers clustered by procedure and diagnosis mix, with billing against peers."""
    shared_dir(spark)
    return peers.provider_peer_groups(model(spark, root))


def claim_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of every claim beside the warehouse; return them as stored."""
    target = f"{run_dir(spark, 'warehouse')}/claim_versions"
    history.claim_versions(read_raw_tables(spark, root)["claims_raw"]).write.parquet(target)
    return spark.read.parquet(target)


def deidentified_claims(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The fact with keyed tokens for patients and claims. Without a secret of the caller's, a new one
    is drawn, and the tokens can't be linked to those of any other release."""
    return history.deidentified_claims(model(spark, root)["claim_lines"], secret or secrets.token_hex(32))


def fact_dimension_integrity(spark: SparkSession, root: str) -> DataFrame:
    """What joining the fact to each dimension loses or repeats."""
    return integrity.fact_dimension_integrity(model(spark, root))


def double_billed_services(spark: SparkSession, root: str) -> DataFrame:
    """Services billed under more than one claim id."""
    return integrity.double_billed_services(model(spark, root))


def provider_specialty_resolved_billing(spark: SparkSession, root: str) -> DataFrame:
    """Specialty billing with each provider counted once, next to the report's own figures."""
    listings = read_parquet_table(spark, f"{root}/provider_listings.parquet", PROVIDER_LISTINGS, "provider_listings")
    return integrity.specialty_billing_resolved(model(spark, root), listings)


def denial_rate_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each payer's part in the change of the monthly denial rate."""
    return denials.denial_rate_change_drivers(model(spark, root))
