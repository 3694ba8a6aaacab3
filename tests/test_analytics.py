"""Payer name matching, billed-amount anomalies and denial reason categories against
brute-force answers."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from claimwise import jobs
from claimwise.functions import REASON_CATEGORIES
from claimwise.plans import kpis, quality, reports, trends
from claimwise.plans.payers import expand_abbreviations
from claimwise.plans.star import build_model
from claimwise.schemas import CLAIMS_RAW, ENCOUNTERS_RAW, PROVIDERS_RAW


def test_payer_matching_agrees_with_brute_force(spark, sf_small):
    clean = jobs.clean_claims(spark, sf_small).groupBy("payer").count().collect()
    counts = {r["payer"]: r["count"] for r in clean}
    keys = {r["payer"]: r["payer_key"] for r in jobs.dim_payer(spark, sf_small).collect()}

    def norm(p):
        return re.sub(r"\s+", " ", p.lower()).strip()

    groups = {}
    for p in keys:
        groups.setdefault(norm(p), []).append(p)
    expected = {}
    for members in groups.values():
        best = min(members, key=lambda p: (-counts[p], keys[p]))
        expected.update({p: best for p in members})
    got = {r["payer"]: r["canonical_payer"]
           for r in jobs.payer_name_matching(spark, sf_small).collect()}
    assert got == expected


def test_amount_anomalies_are_found_in_groups_of_any_size(spark):
    # Made-up charges (procedure, payer, provider, amount): a usual price with some spread, a
    # payer that pays double, a payer with three claims, a fixed price, and a negative amount.
    charges = [("P1", "Plan A", "PRV-1", 100 + i % 5) for i in range(25)] + [("P1", "Plan A", "PRV-1", 1000)]
    charges += [("P1", "Plan B", "PRV-2", 200 + i % 5) for i in range(60)]
    charges += [("P1", "Plan C", "PRV-3", a) for a in (150, 152, 1500)]
    charges += [("P2", "Plan A", "PRV-1", 80)] * 6 + [("P2", "Plan A", "PRV-1", 800), ("P2", "Plan A", "PRV-1", -80)]
    claims = [(i + 1, f"CLM-{i}", f"ENC-{i}", payer, code, f"{a}.00", "paid", None, "2024-01-05")
              for i, (code, payer, _, a) in enumerate(charges)]
    encounters = [(f"ENC-{i}", f"PT-{i}", c[2], "2024-01-02", "I10", "x") for i, c in enumerate(charges)]
    raw = {
        "claims_raw": spark.createDataFrame(claims, CLAIMS_RAW),
        "encounters_raw": spark.createDataFrame(encounters, ENCOUNTERS_RAW),
        "providers_raw": spark.createDataFrame([("PRV-1", "A", "Cardiology")], PROVIDERS_RAW),
    }
    found = trends.billed_amount_anomalies(build_model(raw))
    assert sorted(float(r["billed_amount"]) for r in found.collect()) == [-80, 800, 1000, 1500]
    tables = " ".join(found.inputFiles())
    assert "usual-distances" in tables  # one row per procedure, joined without moving the claim lines


def test_stored_reports_and_forecast(spark, sf_small):
    series = jobs.dashboard_series(spark, sf_small)
    chart = jobs.warehouse_sql(spark, sf_small)
    assert series.inputFiles() and dict(chart.dtypes)["denial_rate_pct"] == "double"
    assert chart.collect() == series.drop("month_label").collect()
    forecast = jobs.monthly_claims_forecast(spark, sf_small)
    assert forecast.count() and forecast.where("forecast_denied_claims > forecast_claims").isEmpty()


def test_kpis_of_a_few_claims(spark):
    """Expected rows are worked out by hand from made-up claims."""
    claims = [(1, "C1", "E1", "Plan A", "P1", "100.00", "paid", None, None),
              (2, "C2", "E1", "Plan A", "P1", "50.00", " DENIED", "Late", None),
              (3, "C3", "E2", "Plan B", "P1", "30.01", "denied", "Late", None),
              (4, "C3", "E2", "Plan B", "P1", "999.00", "paid", None, None),  # sent again
              (5, "C4", "E9", "Plan B", "P1", "7.00", "paid", None, None)]  # of no encounter
    raw = {
        "claims_raw": spark.createDataFrame(claims, CLAIMS_RAW),
        "encounters_raw": spark.createDataFrame([("E1", "T1", "D1", "2024-01-31", "I10", "x"),
                                                 ("E2", "T1", "D2", "2025-01-01", "J45", "y")], ENCOUNTERS_RAW),
        "providers_raw": spark.createDataFrame([("D1", "A", "Cardiology")], PROVIDERS_RAW),
    }
    star = build_model(raw)

    def got(report):
        return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in report(star).collect()]

    assert got(kpis.monthly_denial_rate) == [(2024, 1, "January", 2, 1, 50.0), (2025, 1, "January", 1, 1, 100.0)]
    assert got(kpis.payer_exposure) == [("Plan A", 2, 150.0, 50.0, 50.0), ("Plan B", 1, 30.01, 30.01, 100.0)]
    assert got(kpis.specialty_billing) == [("Cardiology", 2, 75.0, 150.0)]
    assert got(kpis.denial_reasons) == [("Late", 2, 80.01)]
    assert got(kpis.diagnosis_volume) == [("I10", "x", 2, 150.0), ("J45", "y", 1, 30.01)]
    assert got(kpis.dashboard_series) == [(1, "January", 3, 66.7, "Jan")]


def test_payer_matching_groups_case_and_space_variants(spark):
    # Made-up payer spellings of two plans.
    claims = [(i + 1, f"CLM-{i}", "ENC-1", p, "99213", "1", "paid", None, None)
              for i, p in enumerate(["Acme Plus", "acme  plus", "Acme Plus", " ACME PLUS ",
                                     "Other"])]
    raw = {
        "claims_raw": spark.createDataFrame(claims, CLAIMS_RAW),
        "encounters_raw": spark.createDataFrame(
            [("ENC-1", "PT-1", "PRV-1", "2024-01-02", "I10", "x")], ENCOUNTERS_RAW),
        "providers_raw": spark.createDataFrame([("PRV-1", "A", "B")], PROVIDERS_RAW),
    }
    got = {r["payer"]: r["canonical_payer"]
           for r in quality.payer_name_matching(build_model(raw)).collect()}
    assert got == {"Acme Plus": "Acme Plus", "acme  plus": "Acme Plus",
                   " ACME PLUS ": "Acme Plus", "Other": "Other"}


def test_abbreviated_payers_find_their_plan(spark):
    # Made-up plans and abbreviations: shortened words, initials, one that fits two plans, and plans that only look alike.
    plans = ["Evergreen Senior Advantage", "Evergreen Health PPO", "Evergreen Union PPO", "Evergreen United PPO", "Eastfield Health PPO", "Évasan"]
    short = {"Evrgrn Sr. Adv": 0, "ESA": 0, "Evergreen SA": 0, "EH PPO": None, "Evgr Hlth PPO": 1, "Evergreen Un PPO": None,
             "Evergreen Health": None, "Évas": 5, "?": None}
    names = spark.createDataFrame([(n.lower(),) for n in [*plans, *short]], "name string")
    got = {r["short"]: r["full"] for r in expand_abbreviations(names, "name").collect()}
    assert got == {s.lower(): plans[i].lower() for s, i in short.items() if i is not None}


def brute_force_category(reason):
    if reason in (None, "", "NA", "NULL", "N/A"):
        return "unspecified"
    for name, pattern in REASON_CATEGORIES:
        if re.search(pattern, reason.lower()):
            return name
    return "other"


def test_reason_categories_agree_with_brute_force(spark):
    # Made-up denied claims: a re-sent claim, reasons in other casings and languages, a
    # long remark whose keyword comes late, missing reasons and a paid claim.
    long_remark = "Payer remark: line reviewed. " * 40 + "Prior authorization absent."
    rows = [
        ("CLM-1", "Missing documentation", "100.00", "Denied"),
        ("CLM-1", "Invalid modifier", "999.00", "Denied"),
        ("CLM-2", "PRIOR APPROVAL NOT OBTAINED", "50.50", "denied"),
        ("CLM-3", "Autorisation préalable manquante", "20.00", " DENIED "),
        ("CLM-4", long_remark, "10.00", "Denied"),
        ("CLM-5", None, "5.00", "Denied"),
        ("CLM-6", "NA", "abc", "Denied"),
        ("CLM-7", "Something unheard of", "7.25", "Denied"),
        ("CLM-8", "Timely filing limit exceeded", "1.00", "Paid"),
        ("CLM-9", "Out-of-network provider", "-3.00", "Denied"),
    ]
    claims = [(i + 1, c, f"ENC-{i}", "Plan A", "99213", a, st, r, None)
              for i, (c, r, a, st) in enumerate(rows)]
    raw = {
        "claims_raw": spark.createDataFrame(claims, CLAIMS_RAW),
        "encounters_raw": spark.createDataFrame([], ENCOUNTERS_RAW),
        "providers_raw": spark.createDataFrame([], PROVIDERS_RAW),
    }
    got = {r["category"]: (r["denied_claims"], float(r["denied_dollars"]), r["reason_texts"])
           for r in reports.denial_reason_categories(build_model(raw)).collect()}

    expected = {}
    seen = set()
    for c, r, a, st in rows:
        if c in seen:
            continue
        seen.add(c)
        if st.strip().lower() != "denied":
            continue
        amount = float(a) if re.fullmatch(r"-?[0-9.]+", a) else 0.0
        n, total, texts = expected.get(brute_force_category(r), (0, 0.0, set()))
        text = "" if brute_force_category(r) == "unspecified" else r
        expected[brute_force_category(r)] = (n + 1, total + amount, texts | {text})
    assert got == {k: (n, total, len(texts)) for k, (n, total, texts) in expected.items()}
    assert got["authorization"][0] == 3 and "coding" not in got


def test_network_rounds_run_over_providers_alone(spark, monkeypatch):
    from claimwise.plans import networks

    nodes, components = set(), networks.connected_components

    def spy(edges, *ends):
        nodes.update(v for row in edges.collect() for v in row)
        return components(edges, *ends)

    monkeypatch.setattr(networks, "connected_components", spy)
    visits = [(f"E{i}", f"PT-{i % 9}", f"PRV-{i % 4}", "2025-01-01", None, None) for i in range(36)]
    found = networks.patient_provider_networks(spark.createDataFrame(visits, ENCOUNTERS_RAW)).collect()
    assert {tuple(r)[1:] for r in found} == {("PRV-0", 4, 9)}
    assert nodes == {f"PRV-{i}" for i in range(4)}


def test_provider_networks_on_odd_rows(spark):
    from claimwise.plans.networks import patient_provider_networks

    cols = ENCOUNTERS_RAW.fieldNames()

    def visit(i, patient, provider):
        row = dict.fromkeys(cols)
        row.update(encounter_id=f"E{i}", visit_date="2025-01-01", patient_id=patient,
                   provider_id=provider)
        return tuple(row[c] for c in cols)

    pairs = [
        ("P1", "Z-9"), ("P1", "Ä-1"), ("P2", "Ä-1"), ("P2", "Ä-1"),  # repeated visit
        ("P3", "B-2"), ("P3", "b-2"), ("P3", " B-2"),  # ids are compared exactly
        ("B-2", "C-3"),  # a patient id equal to a provider id is another node
        ("P4", "D-4"), (None, "D-4"), ("", "E-5"), ("NA", "E-5"), ("P9", None), ("P9", "N/A"),
    ]
    df = spark.createDataFrame([visit(i, p, d) for i, (p, d) in enumerate(pairs)], ENCOUNTERS_RAW)
    got = sorted(tuple(r) for r in patient_provider_networks(df).collect())
    assert got == [
        (" B-2", " B-2", 3, 1), ("B-2", " B-2", 3, 1), ("C-3", "C-3", 1, 1), ("D-4", "D-4", 1, 1),
        ("Z-9", "Z-9", 2, 2), ("b-2", " B-2", 3, 1), ("Ä-1", "Z-9", 2, 2),
    ]


def test_provider_networks_agree_with_union_find(spark, sf_small):
    from claimwise.functions.text import MISSING_TOKENS
    from claimwise.sources.tables import read_raw_tables

    rows = read_raw_tables(spark, sf_small)["encounters_raw"].select("patient_id", "provider_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for patient, provider in rows:
        if patient in (None, "", *MISSING_TOKENS) or provider in (None, "", *MISSING_TOKENS):
            continue
        a, b = ("provider", provider), ("patient", patient)
        for n in (a, b):
            parent.setdefault(n, n)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = set()
    for group in members.values():
        providers = sorted((n[1] for n in group if n[0] == "provider"), key=str.encode)
        patients = sum(1 for n in group if n[0] == "patient")
        expected |= {(p, providers[0], len(providers), patients) for p in providers}
    got = {tuple(r) for r in jobs.patient_provider_networks(spark, sf_small).collect()}
    assert got == expected
    sizes = {}
    for _, network, providers, patients in got:
        assert sizes.setdefault(network, (providers, patients)) == (providers, patients)


def test_linear_forecast_agrees_with_least_squares(spark):
    import numpy as np

    months = [(2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 3), (2025, 4)]
    series = {"A": [10, 12, 14, 16, 18, 20], "B": [0, 0, 0, 5, 0, 0], "C": [9, 6, 3, 1, 0, 0]}
    rows = [(k, y, m, v, v // 2) for k, vs in series.items() for (y, m), v in zip(months, vs) if v]
    rows.append(("A", 2025, 4, 0, 0))  # a second row of one month adds up with the first
    df = spark.createDataFrame(rows, "payer string, year int, month int, claims long, denied long")
    got = {(r["payer"], r["year"], r["month"], r["months_ahead"]): (r["forecast_claims"], r["forecast_denied"])
           for r in trends.linear_forecast(df, ["payer"], ["claims", "denied"]).collect()}
    expected = {}
    x = np.arange(len(months))
    for k, vs in series.items():
        fits = [np.polyfit(x, np.array(ys, dtype=float), 1) for ys in (vs, [v // 2 for v in vs])]
        for h, (y, m) in enumerate([(2025, 5), (2025, 6), (2025, 7)], start=1):
            expected[(k, y, m, h)] = tuple(
                round(max(0.0, float(np.polyval(f, len(months) - 1 + h))), 2) for f in fits
            )
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=0.01), key


def test_billing_outliers_with_a_very_large_amount(spark):
    """One provider's amount is so large that products of the sums leave the range of decimals."""
    lines = spark.range(400).selectExpr(
        "CAST(id AS string) AS provider_key", "'99213' AS cpt_code",
        "CAST(IF(id = 7, 9000000000000000, 100) AS decimal(18,2)) AS billed_amount")
    got = trends.provider_billing_outliers({"claim_lines": lines}).collect()
    assert [(r.provider_key, r.provider_mean) for r in got] == [("7", 9e15)]


def test_payer_spellings_are_counted_in_one_pass_over_the_claims(spark, sf_small):
    for report in (jobs.payer_name_matching, jobs.payer_name_variants):
        assert not [f for f in report(spark, sf_small).inputFiles() if "claims_raw" in f]
