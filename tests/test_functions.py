"""Column functions: missing values, the status and amount rules, exact rates and dates."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimwise.functions import (
    date_key, day_name, is_missing, mean_cents, month_name, normalize_status,
    null_if_missing, rate_pct, require_iso_date, title_case, to_money,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    values = [None, "", "NA", "N/A", "n/a", "NULL", "None", "#N/A N/A", "-1.#QNAN", " NA", "na", "x"]
    got = one_col(spark, values, is_missing)
    assert got == [True] * 9 + [False, False, False]
    assert one_col(spark, ["NA", " NA"], null_if_missing) == [None, " NA"]


@pytest.mark.parametrize("raw,clean", [
    ("denied", "Denied"),
    ("  PAID\t", "Paid"),
    ("\r\nDenied ", "Denied"),
    ("RE-SUBMITTED", "Re-Submitted"),
    ("denied - under appeal", "Denied - Under Appeal"),
    ("partially paid", "Partially Paid"),
    ("o'neil 2nd", "O'Neil 2Nd"),
    ("NA", None),
    ("", None),
    (None, None),
])
def test_status_rule_strips_and_title_cases(spark, raw, clean):
    assert one_col(spark, [raw], normalize_status) == [clean]


def test_title_case_matches_python_on_letters_runs(spark):
    samples = ["hello world", "ÉCOLE du monde", "a1b2c3", "x-y_z", "ßtraße"]
    got = one_col(spark, samples, title_case)
    assert got[:4] == [s.title() for s in samples[:4]]


@pytest.mark.parametrize("raw,amount", [
    ("145.00", Decimal("145.00")),
    (" 12.5 ", Decimal("12.50")),
    ("-20", Decimal("-20.00")),
    ("1e2", Decimal("100.00")),
    ("0.005", Decimal("0.01")),
    ("1,200.00", Decimal("0.00")),
    ("$15", Decimal("0.00")),
    ("12d", Decimal("0.00")),
    ("NaN", Decimal("0.00")),
    ("abc", Decimal("0.00")),
    ("", Decimal("0.00")),
    (None, Decimal("0.00")),
    ("1e30", Decimal("0.00")),
])
def test_amount_rule(spark, raw, amount):
    assert one_col(spark, [raw], to_money) == [amount]


def test_rate_is_exact_half_away_from_zero(spark):
    pairs = [(d, n) for n in range(1, 120) for d in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "d long, n long")
    got = df.select("d", "n", rate_pct("d", "n").alias("r")).collect()
    for d, n, r in got:
        exact = Fraction(1000 * d, n)  # tenths of a percent
        whole = int(exact)
        expected = whole + (1 if exact - whole >= Fraction(1, 2) else 0)
        assert r == expected / 10, (d, n, r)


def test_mean_cents_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 3), (Decimal("0"), 1)],
        "t decimal(38,2), n long",
    )
    got = [r[0] for r in df.select(mean_cents("t", "n")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.00")]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([("2024-02-29",)], "v string").select(
        require_iso_date("v").alias("d")
    )
    row = df.select(date_key("d"), month_name("d"), day_name("d")).first()
    assert tuple(row) == (20240229, "February", "Thursday")


@pytest.mark.parametrize("bad", ["2024-02-30", "2024/01/05", None, "20240105"])
def test_bad_visit_date_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(PySparkException):
        df.select(require_iso_date("v", "visit_date")).collect()
