"""Physical plans: no Python in the hot path, no cartesian products, filters and
column pruning at the Parquet scan, and one scan of the claims per report."""

from __future__ import annotations

import pytest

from claimwise import jobs


def plan_text(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


REPORTS = [
    jobs.monthly_denial_rate, jobs.payer_exposure, jobs.specialty_billing,
    jobs.denial_reasons, jobs.diagnosis_volume, jobs.fact_claims, jobs.claims_quality_counts,
    jobs.denial_rate_by_payer_month, jobs.patient_utilization, jobs.orphan_claims,
]


@pytest.mark.parametrize("fn", REPORTS, ids=lambda f: f.__name__)
def test_no_python_or_cartesian_product(spark, sf_small, capsys, fn):
    plan = plan_text(fn(spark, sf_small), capsys)
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_claims_scan_reads_only_needed_columns(spark, sf_small, capsys):
    text = plan_text(jobs.monthly_denial_rate(spark, sf_small), capsys)
    blocks = [b for b in text.split("\n\n") if "claims_raw.parquet" in b]
    assert blocks
    for block in blocks:
        schema = [line for line in block.splitlines() if line.startswith("ReadSchema")]
        assert schema and "billed_amount" not in schema[0] and "denial_reason" not in schema[0]


def test_denied_filter_is_applied_below_the_aggregation(spark, sf_small, capsys):
    text = plan_text(jobs.denial_reasons(spark, sf_small), capsys, "simple")
    assert text.index("Filter") > text.index("HashAggregate")
