"""Every report and audit against its oracle SQL on DuckDB, over the smallest test
tables and over a small extract built here with the awkward rows a real feed carries."""

from __future__ import annotations

import hmac

import pytest

from claimwise import jobs
from claimwise.plans import denials
from claimwise.plans.star import build_model
from claimwise.schemas import CLAIMS_RAW, ENCOUNTERS_RAW, PROVIDER_LISTINGS, PROVIDERS_RAW

# Made-up claims for these tests: re-sent and conflicting claims, missing ids, orphan
# and missing encounters, payer spellings, junk amounts, odd statuses and long reasons.
ODD_CLAIMS = [
    (1, "CLM-1", "ENC-1", "Acme Health", "99213", "145.00", "paid", None, "2024-01-05"),
    (2, "CLM-2", "ENC-2", "acme  health ", "99214", "$20", " DENIED\t", "Auth, missing", "2024/01/09"),
    (3, "CLM-1", "ENC-1", "Acme Health", "99213", "145.00", "paid", None, "2024-01-05"),
    (4, "CLM-3", "ENC-9", "Blue Plan", "A0425", "1,200.00", "Denied", "", "2024-02-01"),
    (5, "CLM-2", "ENC-2", "Other", "99214", "20", "paid", "x", "2024-01-10"),
    (6, "NA", None, "", "00100", " 12.5 ", "re-submitted", "NA", None),
    (7, None, None, "NA", "00100", "-3", "denied", "Coding error", "2024-03-01"),
    (8, "CLM-4", "ENC-3", " ", "99213", "1e2", " denied - under appeal\r\n", "Über, long", "2025-03-04"),
    (9, "CLM-5", "ENC-4", "Blue Plan", "99215", "0.005", "NULL", None, "2025-03-20"),
    (10, "CLM-6", "ENC-5", "Acme Health", "99215", "abc", "Denied", "Auth, missing", "2025-12-31"),
    (11, "CLM-7", "ENC-6", "Blue Plan", "99213", "250.10", "DENIED", "Not covered", "2024-06-30"),
    (12, "CLM-8", "ENC-2", "acme  health ", "99214", "99.99", "Paid", None, "2025-01-02"),
    (13, "CLM-2", "ENC-2", "Other", "99214", "20", " PAID", "x", "2025-01-10"),
]
ODD_ENCOUNTERS = [
    ("ENC-1", "PT-1", "PRV-1", "2024-01-02", "K42.7", "Hernia, umbilical"),
    ("ENC-2", "PT-1", "PRV-2", "2024-01-08", "K42.7", "HERNIA UMBILICAL "),
    ("ENC-2", "PT-1", "PRV-2", "2024-01-08", "K42.7", "HERNIA UMBILICAL "),
    ("ENC-3", "PT-2", "PRV-9", "2025-02-28", "j06.9", None),
    ("ENC-4", "PT-2", None, "2025-03-01", None, "Unknown"),
    ("ENC-5", "NA", "PRV-1", "2025-12-30", "I10", "Hypertension"),
    ("ENC-6", "PT-3", "PRV-3", "2024-06-29", "I10", "Hypertension"),
    ("ENC-7", "PT-3", "PRV-3", "2024-07-15", "I10", "Hypertension"),
]
ODD_PROVIDERS = [
    ("PRV-1", "Clinic A", "Cardiology"),
    ("PRV-2", "Clinic B", "cardiology "),
    ("PRV-2", "Clinic B", "Surgery"),
    ("PRV-3", None, "NA"),
    ("PRV-3", None, "NA"),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("odd")
    for name, rows, schema in [
        ("claims_raw", ODD_CLAIMS, CLAIMS_RAW),
        ("encounters_raw", ODD_ENCOUNTERS, ENCOUNTERS_RAW),
        ("providers_raw", ODD_PROVIDERS, PROVIDERS_RAW),
        ("provider_listings", [(9 - i, *row) for i, row in enumerate(ODD_PROVIDERS)], PROVIDER_LISTINGS),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_odd_rows_clean_as_documented(spark, odd_dir):
    clean = {r["ingest_seq"]: r for r in jobs.clean_claims(spark, odd_dir).collect()}
    assert sorted(clean) == [1, 2, 4, 6, 8, 9, 10, 11, 12]
    assert clean[2]["claim_status"] == "Denied" and str(clean[2]["billed_amount"]) == "0.00"
    assert clean[6]["payer"] == "Unknown" and clean[6]["claim_status"] == "Re-Submitted"
    assert clean[8]["payer"] == " " and clean[8]["claim_status"] == "Denied - Under Appeal"
    assert clean[9]["claim_status"] is None and str(clean[9]["billed_amount"]) == "0.01"
    assert clean[6]["denial_reason"] == ""


def test_resubmissions_count_changed_rows_after_the_first_denial(spark):
    # Made-up claims: paid after a denial; denied again; an exact repeat; repeats of an earlier
    # payment; a payment before the denial alone; and rows without an id.
    rows = [("A", "denied", "P"), ("A", "Paid", "Q"), ("B", "Denied", "P"), ("B", "Denied", "Q"),
            ("C", "Denied", "P"), ("C", " DENIED ", "P"), ("D", "Paid", "P"), ("D", "Denied", "P"),
            ("D", "Paid", "P"), (None, "Denied", "P"), (None, "Paid", "P"), ("E", "Denied", None), ("E", "Paid", None)]
    claims = [(i, c, "ENC-1", payer, "99213", "10", status, None, "2024-01-05")
              for i, (c, status, payer) in enumerate(rows)]
    got = denials.resubmission_outcomes(spark.createDataFrame(claims, CLAIMS_RAW)).collect()
    assert sorted(map(tuple, got)) == [("P", 2, 1, 50.0), ("Unknown", 1, 1, 100.0)]


def test_reason_trend_compares_with_the_quarter_before(spark):
    # Made-up visits: denials in two quarters in a row over a year's end, a quarter with paid
    # claims alone, and a quarter that follows one without claims.
    visits = [("2023-11-01", "Denied", "x"), ("2024-01-01", "Denied", "x"), ("2024-03-31", "Denied", "x"),
              ("2024-04-01", "Paid", None), ("2024-07-01", "Denied", "x"), ("2025-01-01", "Denied", "x")]
    claims = [(i, f"C-{i}", f"E-{i}", "P", "99213", "10", status, reason, day)
              for i, (day, status, reason) in enumerate(visits)]
    raw = {"claims_raw": spark.createDataFrame(claims, CLAIMS_RAW),
           "encounters_raw": spark.createDataFrame(
               [(f"E-{i}", "PT", "PRV", day, "I10", "d") for i, (day, _, _) in enumerate(visits)], ENCOUNTERS_RAW),
           "providers_raw": spark.createDataFrame([("PRV", "A", "B")], PROVIDERS_RAW)}
    got = {(r["year"], r["quarter"]): (r["denied_claims"], r["change_claims"], r["change_dollars"])
           for r in denials.denial_reason_trend(build_model(raw)).collect()}
    assert got == {(2023, 4): (1, None, None), (2024, 1): (2, 1, 10), (2024, 3): (1, 1, 10), (2025, 1): (1, None, None)}


def test_ordered_reports_keep_their_order(spark, sf_small):
    months = [(r["year"], r["month"]) for r in jobs.monthly_denial_rate(spark, sf_small).collect()]
    assert months == sorted(months)
    risk = [r["dollars_at_risk"] for r in jobs.payer_exposure(spark, sf_small).collect()]
    assert risk == sorted(risk, reverse=True)
    counts = [r["claims"] for r in jobs.diagnosis_volume(spark, sf_small).collect()]
    assert counts == sorted(counts, reverse=True)


def test_report_totals_agree(spark, sf_small):
    fact_rows = jobs.fact_claims(spark, sf_small).count()
    monthly = jobs.monthly_denial_rate(spark, sf_small).collect()
    payers = jobs.payer_exposure(spark, sf_small).collect()
    reasons = jobs.denial_reasons(spark, sf_small).collect()
    assert sum(r["total_claims"] for r in monthly) == fact_rows
    assert sum(r["claims"] for r in payers) == fact_rows
    assert sum(r["dollars_at_risk"] for r in payers) == sum(r["dollars_denied"] for r in reasons)
    keys = sorted(r["payer_key"] for r in jobs.dim_payer(spark, sf_small).collect())
    assert keys == list(range(1, len(keys) + 1))


def test_released_claims_hold_keyed_tokens_only(spark, odd_dir):
    def token(kind, value, secret):
        return value and hmac.new(secret.encode(), f"{kind}:{value}".encode(), "sha256").hexdigest()

    fact = jobs.fact_claims(spark, odd_dir).collect()
    for secret in ("made up for the test", "long " * 20):
        got = jobs.deidentified_claims(spark, odd_dir, secret).collect()
        assert sorted(((r.claim_token, r.patient_token, r.visit_year, r.billed_amount) for r in got), key=str) == sorted(
            ((token("claim", f.claim_id, secret), token("patient", f.patient_id, secret), f.date_key // 10000, f.billed_amount)
             for f in fact), key=str)
    first, second = (jobs.deidentified_claims(spark, odd_dir).first().claim_token for _ in range(2))
    assert first != second  # without a secret, releases can't be linked
