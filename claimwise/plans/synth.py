"""Seeded synthetic extracts of any size: providers, encounters and claims with planted
defects and re-sent duplicates, for demos, load tests and reproducible fixtures.

Every random choice is a hash of (seed, purpose, row id), so a row's values depend
only on its id and the seed, never on partitioning or on the number of executors.
Rows are generated by `spark.range` and projected; nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions import null_if_missing
from claimwise.functions.money import to_money

PAID_SPELLINGS = ("paid", "Paid", "PAID")

DENIAL_RATE = 0.12
BLANK_PAYER_RATE = 0.03
N_PATIENTS = 60
FIRST_PATIENT = 5000
FIRST_PROVIDER = 100
YEAR_START = dt.date(2025, 1, 1)
DAYS_IN_YEAR = 365
LAG_DAYS = (1, 14)

_HASH_SPACE = 1 << 32


@dataclass(frozen=True)
class SourceValues:
    """The values that generated rows choose from: diagnoses as (code, description) and
    procedures as (code, usual charge)."""

    specialties: tuple[str, ...]
    payers: tuple[str, ...]
    diagnoses: tuple[tuple[str, str], ...]
    procedures: tuple[tuple[str, str], ...]
    denial_reasons: tuple[str, ...]


def frequent_values(raw: dict[str, DataFrame]) -> SourceValues:
    """The most frequent values of real extracts: five specialties, payers and procedures, six
    diagnoses and four denial reasons. A procedure's charge is its median. An extract without
    any such value gives the text Unknown, or a charge of 0.00."""
    def top(table: str, columns: list[str], most: int) -> tuple[tuple[str, ...], ...]:
        rows = raw[table].select(*[null_if_missing(c).alias(c) for c in columns]).dropna()
        counted = rows.groupBy(*columns).agg(F.count("*").alias("rows"))
        found = counted.orderBy(F.desc("rows"), *columns).limit(most).select(*columns).collect()
        return tuple(map(tuple, found)) or (("Unknown",) * len(columns),)

    codes = [code for code, in top("claims_raw", ["cpt_code"], 5)]
    charge = F.percentile_approx(to_money("billed_amount"), 0.5).cast("string")
    charges = dict(map(tuple, raw["claims_raw"].where(F.col("cpt_code").isin(codes))
                       .groupBy("cpt_code").agg(charge).collect()))
    return SourceValues(
        specialties=tuple(v for v, in top("providers_raw", ["specialty"], 5)),
        payers=tuple(v for v, in top("claims_raw", ["payer"], 5)),
        diagnoses=top("encounters_raw", ["diagnosis_code", "diagnosis_desc"], 6),
        procedures=tuple((code, charges.get(code, "0.00")) for code in codes),
        denial_reasons=tuple(v for v, in top("claims_raw", ["denial_reason"], 4)),
    )


def draw(seed: int, tag: str, row_id: Column | str, n: int | Column) -> Column:
    """A whole number in 0..n-1 fixed by (seed, tag, row id): the seeded random choice."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag),
                                              rid.cast("string"))), 1, 8), 16, 10)
    small = isinstance(n, int) and n < (1 << 31)
    n = n if isinstance(n, Column) else F.lit(n)
    out = F.pmod(h.cast("bigint"), n.cast("bigint"))
    return out.cast("int") if small else out


def uniform(seed: int, tag: str, row_id: Column | str) -> Column:
    """A number in [0, 1) fixed by (seed, tag, row id)."""
    return draw(seed, tag, row_id, _HASH_SPACE).cast("double") / float(_HASH_SPACE)


def pick(values, index: Column) -> Column:
    """values[index] for a literal list of values."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def synth_providers(spark: SparkSession, n: int, values: SourceValues, seed: int = 42) -> DataFrame:
    """n providers PRV-100 onward, named Provider A onward, each with a random specialty.

    After Z the letters repeat with a number: Provider A1, B1, ...
    """
    ids = spark.range(n)
    letter = F.char(F.lit(65) + F.col("id") % 26)
    suffix = F.when(F.col("id") >= 26, (F.floor(F.col("id") / 26)).cast("string")).otherwise("")
    return ids.select(
        F.format_string("PRV-%d", F.col("id") + FIRST_PROVIDER).alias("provider_id"),
        F.concat(F.lit("Provider "), letter, suffix).alias("provider_name"),
        pick(values.specialties, draw(seed, "specialty", "id", len(values.specialties))).alias("specialty"),
    )


def synth_encounters(spark: SparkSession, n: int, n_providers: int, values: SourceValues, seed: int = 42,
                     start: dt.date = YEAR_START) -> DataFrame:
    """n encounters ENC-00001 onward: a uniform visit day in the year from `start`, one of
    60 patients, one of `n_providers` providers and a diagnosis."""
    rows = spark.range(1, n + 1)
    dx = draw(seed, "diagnosis", "id", len(values.diagnoses))
    day = draw(seed, "visit", "id", DAYS_IN_YEAR)
    return rows.select(
        F.format_string("ENC-%05d", "id").alias("encounter_id"),
        F.format_string("PT-%d", draw(seed, "patient", "id", N_PATIENTS) + FIRST_PATIENT)
        .alias("patient_id"),
        F.format_string("PRV-%d", draw(seed, "provider", "id", n_providers) + FIRST_PROVIDER)
        .alias("provider_id"),
        F.date_add(F.lit(start), day).cast("string").alias("visit_date"),
        pick([c for c, _ in values.diagnoses], dx).alias("diagnosis_code"),
        pick([d for _, d in values.diagnoses], dx).alias("diagnosis_desc"),
    )


def synth_claims(encounters: DataFrame, values: SourceValues, seed: int = 42) -> DataFrame:
    """One claim per encounter: a priced procedure, a payer, a 12% chance of denial with
    a reason, and submission 1 to 14 days after the visit.

    Statuses are written cleanly (Paid or Denied); `inject_defects` perturbs them. The
    claim number follows the encounter number, and ingest_seq the encounter order.
    """
    num = F.regexp_extract("encounter_id", r"([0-9]+)$", 1).cast("bigint")
    proc = draw(seed, "procedure", num, len(values.procedures))
    denied = uniform(seed, "denied", num) < DENIAL_RATE
    lag = draw(seed, "lag", num, LAG_DAYS[1] - LAG_DAYS[0] + 1) + LAG_DAYS[0]
    return encounters.select(
        num.alias("ingest_seq"),
        F.format_string("CLM-%05d", num).alias("claim_id"),
        "encounter_id",
        pick(values.payers, draw(seed, "payer", num, len(values.payers))).alias("payer"),
        pick([c for c, _ in values.procedures], proc).alias("cpt_code"),
        pick([p for _, p in values.procedures], proc).alias("billed_amount"),
        F.when(denied, "Denied").otherwise("Paid").alias("claim_status"),
        F.when(denied, pick(values.denial_reasons, draw(seed, "reason", num, len(values.denial_reasons))))
        .otherwise("").alias("denial_reason"),
        F.date_add(F.to_date("visit_date"), lag).cast("string").alias("submitted_date"),
    )


def inject_defects(claims: DataFrame, seed: int = 42,
                   blank_rate: float = BLANK_PAYER_RATE) -> DataFrame:
    """Blank about `blank_rate` of payers; write paid statuses in a random casing and
    denied ones in upper case."""
    rid = F.col("ingest_seq")
    paid = pick(PAID_SPELLINGS, draw(seed, "casing", rid, len(PAID_SPELLINGS)))
    status = F.when(F.col("claim_status") == "Denied", F.upper("claim_status")).when(
        F.col("claim_status") == "Paid", paid
    ).otherwise(F.col("claim_status"))
    payer = F.when(uniform(seed, "blank_payer", rid) < blank_rate, F.lit("")).otherwise(
        F.col("payer")
    )
    return claims.withColumn("payer", payer).withColumn("claim_status", status)


# The random order is cut into 2^20 hash buckets (the hash's high bits); each holds
# about n / 2^20 rows.
_LOW_BITS = 12


def inject_duplicates(claims: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Append exactly k re-sent copies of k different rows, chosen at random without
    replacement, after every original row; `is_copy` marks them.

    Rows are put in a random order by a seeded hash (ties broken by ingest_seq) and the
    first k are copied. The order is cut into hash buckets: a small table of bucket
    sizes gives each bucket's offset, and only rows of buckets that reach into the
    first k are ranked, each bucket in its own task. Copies get ingest_seq values
    after the largest original, in the random order.
    """
    original = claims.withColumn("is_copy", F.lit(False))
    if k <= 0:
        return original
    top = claims.agg(F.max("ingest_seq")).first()[0] or 0
    h = draw(seed, "duplicate", "ingest_seq", _HASH_SPACE).cast("bigint")
    keyed = claims.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", _LOW_BITS))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    ).where(F.col("_offset") < k)
    within = Window.partitionBy("_bucket").orderBy("_h", "ingest_seq")
    chosen = (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn("_pos", F.col("_offset") + F.row_number().over(within))
        .where(F.col("_pos") <= k)
    )
    copies = chosen.select(
        (F.lit(top) + F.col("_pos")).cast("bigint").alias("ingest_seq"),
        *[c for c in claims.columns if c != "ingest_seq"],
        F.lit(True).alias("is_copy"),
    ).select(*original.columns)
    return original.unionByName(copies)


def generate_extracts(spark: SparkSession, n_encounters: int, values: SourceValues, n_providers: int = 8,
                      seed: int = 42, n_duplicates: int = 5) -> dict[str, DataFrame]:
    """The three raw extracts as the generated source systems would deliver them."""
    providers = synth_providers(spark, n_providers, values, seed)
    encounters = synth_encounters(spark, n_encounters, n_providers, values, seed)
    claims = inject_duplicates(inject_defects(synth_claims(encounters, values, seed), seed),
                               n_duplicates, seed).drop("is_copy")
    return {"claims_raw": claims, "encounters_raw": encounters, "providers_raw": providers}
