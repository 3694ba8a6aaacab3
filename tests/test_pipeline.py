"""Storage, CSV extracts, the refresh, the incremental merge, streaming ingestion and
the generator, on small tables built here."""

from __future__ import annotations

import csv
import glob
import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwise import jobs
from claimwise.plans import synth
from claimwise.plans.star import build_model, build_star, fact_claims
from claimwise.schemas import CLAIMS_RAW, CLAIMS_TEXT, ENCOUNTERS_RAW, PROVIDERS_RAW
from claimwise.sources import warehouse
from claimwise.sources.csv import read_csv_extract, write_csv
from claimwise.sources.tables import SchemaMismatch, check_schema
from claimwise.streaming import ingest

# Made-up extract rows for these tests, with a quoted comma, a quote, a line break,
# padded text, a re-sent claim and an orphan claim.
CLAIMS = [
    (10, "CLM-1", "ENC-1", "Acme, Inc", "99213", "145.00", "paid", None, "2024-01-05"),
    (20, "CLM-2", "ENC-2", 'Say "Hi"', "99214", " 20 ", "DENIED", "line\nbreak", "2024-01-09"),
    (30, "CLM-1", "ENC-1", "Acme, Inc", "99213", "999.00", "paid", None, "2024-01-05"),
    (40, "CLM-3", "ENC-9", "Blue\tPlan", "A0425", "12", "Denied", "Auth", "2024-02-01"),
    (50, "CLM-4", "ENC-3", "", "99215", "abc", "paid", "", None),
    (60, "CLM-5", "ENC-2", "New Payer", "99215", "7.10", "denied", "Auth", "2024-03-01"),
]
ENCOUNTERS = [
    ("ENC-1", "PT-1", "PRV-1", "2024-01-02", "K42.7", "Hernia, umbilical"),
    ("ENC-2", "PT-2", "PRV-2", "2024-01-08", "I10", "Hypertension"),
    ("ENC-3", "PT-2", "PRV-9", "2025-02-28", "I10", "Hypertension"),
]
PROVIDERS = [("PRV-1", "Clinic A", "Cardiology"), ("PRV-2", "Clinic B", "Surgery")]


@pytest.fixture
def raw(spark):
    return {
        "claims_raw": spark.createDataFrame(CLAIMS, CLAIMS_RAW),
        "encounters_raw": spark.createDataFrame(ENCOUNTERS, ENCOUNTERS_RAW),
        "providers_raw": spark.createDataFrame(PROVIDERS, PROVIDERS_RAW),
    }


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_csv_round_trip_keeps_values_and_file_order(spark, raw, tmp_path):
    claims = raw["claims_raw"]
    path = str(tmp_path / "claims")
    write_csv(claims.repartitionByRange(3, "ingest_seq").sortWithinPartitions("ingest_seq")
              .drop("ingest_seq"), path, "\r\n")
    back = read_csv_extract(spark, path, CLAIMS_TEXT).orderBy("source_order").collect()
    expected = [r[1:] for r in sorted(CLAIMS)]
    got = [tuple(r)[1:] for r in back]
    expected = [tuple(None if v in ("",) else v for v in r) for r in expected]
    assert got == expected
    assert len({r["source_order"] for r in back}) == len(back)


def test_csv_header_must_match(spark, raw, tmp_path):
    path = str(tmp_path / "swapped")
    swapped = raw["claims_raw"].select("encounter_id", "claim_id", *CLAIMS_TEXT.fieldNames()[2:])
    write_csv(swapped, path)
    with pytest.raises(Exception):
        read_csv_extract(spark, path, CLAIMS_TEXT).collect()


# Made-up values with everything that needs quoting, of very different lengths.
TEXTS = ["plain", "a,b", 'say "hi"', '"', '""', "two\nlines", "\n\n", "cr\rhere", "crlf\r\nhere", " padded ", "\t", "é☃", '"\n"\n,"', "x" * 300]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split", [64, 1000, 1 << 27])
def test_split_files_keep_values_and_order(spark, tmp_path, line_end, split):
    values = [(i, TEXTS[i % len(TEXTS)], TEXTS[i * 5 % 13], f"r{i}") for i in range(400)]
    df = spark.createDataFrame(values, "i int, a string, b string, c string")
    write_csv(df.repartitionByRange(3, "i").sortWithinPartitions("i").drop("i"), str(tmp_path / "x"), line_end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        back = read_csv_extract(spark, str(tmp_path / "x"), df.drop("i").schema, "at").orderBy("at").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r)[1:] for r in back] == [v[1:] for v in values]
    assert len({r["at"] for r in back}) == len(values)


def test_unclosed_quote_fails(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n1,"2\n3,4\n')
    with pytest.raises(Exception, match="never closed"):
        read_csv_extract(spark, str(tmp_path / "x.csv"), StructType.fromDDL("a string, b string")).collect()


def test_schema_check_names_the_problem(spark, raw):
    with pytest.raises(SchemaMismatch, match="claim_id"):
        check_schema(raw["claims_raw"].drop("claim_id"), CLAIMS_RAW, "claims_raw")


def test_visit_join_moves_payer_keys_instead_of_names(spark, raw, tmp_path):
    model = build_model(raw)
    warehouse.store_table(model["dim_payer"], str(tmp_path), "dim_payer")
    payers = warehouse.read_table(spark, str(tmp_path), "dim_payer")
    fact = fact_claims(model["clean_claims"], raw["encounters_raw"], payers)
    assert rows(fact) == rows(model["fact_claims"])
    joins = [line for line in fact._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert "encounter_id" in joins[0] and "payer" in joins[1]


def test_exported_tables_are_built_from_claims_cleaned_once(spark, sf_small, monkeypatch):
    read, export = [], warehouse.export_csv

    def spy(tables, root):
        read.extend(f for name in ("fact_claims", "dim_payer") for f in tables[name].inputFiles())
        export(tables, root)

    monkeypatch.setattr(warehouse, "export_csv", spy)
    jobs.export_warehouse_csv(spark, sf_small)
    assert read and not [f for f in read if "claims_raw" in f]


def test_stream_ingest_survives_restarts(spark, raw, tmp_path):
    incoming, root, ckpt = (str(tmp_path / n) for n in ("in", "wh", "ckpt"))
    claims = raw["claims_raw"]
    for lo, hi in [(0, 25), (25, 45), (45, 100)]:
        chunk = claims.where((F.col("ingest_seq") >= lo) & (F.col("ingest_seq") < hi))
        chunk.repartition(2).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(CLAIMS_RAW).parquet(incoming)
        ingest.start_ingest(stream, raw["encounters_raw"], root, ckpt).awaitTermination()
    star = build_star(raw)
    assert rows(ingest.stored_fact(spark, root)) == rows(star["fact_claims"])
    quality = {r["rule"]: r["n_rows"] for r in ingest.quality_counts(spark, root).collect()}
    assert quality["duplicate_removed"] == 1 and quality["orphan_dropped"] == 1


def test_stream_holds_no_claims_in_memory_between_batches(spark, raw, tmp_path):
    incoming, root, ckpt = (str(tmp_path / n) for n in ("in", "wh", "ckpt"))
    raw["claims_raw"].write.parquet(incoming)
    stream = spark.readStream.schema(CLAIMS_RAW).parquet(incoming)
    query = ingest.start_ingest(stream, raw["encounters_raw"], root, ckpt)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert ingest.state(spark, ckpt, ingest.ARRIVALS).count() == 5


def test_first_arrivals_move_no_whole_rows(raw):
    fresh = ingest.first_arrivals(raw["claims_raw"], raw["claims_raw"].where("ingest_seq = 40"))
    assert sorted(r["ingest_seq"] for r in fresh.collect()) == [10, 20, 50, 60]
    assert "Exchange hashpartitioning" not in fresh._jdf.queryExecution().executedPlan().toString()


def test_replayed_batch_is_not_stored_twice(spark, raw, tmp_path):
    root = str(tmp_path / "wh")
    ingest.init_state(spark, root)
    batch = ingest.first_arrivals(raw["claims_raw"])
    ingest.process_batch(batch, 0, raw["encounters_raw"], root)
    ingest.process_batch(batch, 0, raw["encounters_raw"], root)
    assert ingest.stored_fact(spark, root).count() == build_star(raw)["fact_claims"].count()


# Made-up values for generated rows.
VALUES = synth.SourceValues(("Cardiology", "Surgery"), ("Plan A", "Plan B", "Plan C"), (("A1", "first"), ("B2", "second")),
                            (("10001", "50.00"), ("10002", "75.00")), ("No referral", "Late"))


def test_generated_values_come_from_the_extracts(spark, raw):
    values = synth.frequent_values(raw)
    payers = {r["payer"] for r in raw["claims_raw"].collect()}
    assert values.payers and set(values.payers) <= payers
    empty = synth.frequent_values({name: t.limit(0) for name, t in raw.items()})
    assert empty.payers == ("Unknown",) and empty.procedures == (("Unknown", "0.00"),)


def test_generator_is_reproducible_and_partition_free(spark):
    a = synth.synth_claims(synth.synth_encounters(spark, 500, 8, VALUES, seed=7), VALUES, seed=7)
    b = synth.synth_claims(synth.synth_encounters(spark, 500, 8, VALUES, seed=7).repartition(5), VALUES, seed=7)
    assert rows(a) == rows(b)
    denied = a.where(F.col("claim_status") == "Denied").count()
    assert 20 <= denied <= 110
    lags = a.join(synth.synth_encounters(spark, 500, 8, VALUES, seed=7), "encounter_id").select(
        F.datediff(F.to_date("submitted_date"), F.to_date("visit_date")).alias("lag"))
    assert {r["lag"] for r in lags.collect()} <= set(range(1, 15))
    providers = synth.synth_providers(spark, 30, VALUES).orderBy("provider_id").collect()
    assert providers[0]["provider_name"] == "Provider A"
    assert providers[26]["provider_name"] == "Provider A1"


@pytest.mark.parametrize("k", [0, 1, 3, 6])
def test_inject_duplicates_copies_exactly_k_distinct_rows(spark, raw, k):
    out = synth.inject_duplicates(raw["claims_raw"], k, seed=3)
    copies = out.where("is_copy").collect()
    assert len(copies) == k
    assert all(r["ingest_seq"] > 60 for r in copies)
    assert len({r["ingest_seq"] for r in copies}) == k
    assert rows(out.where(~F.col("is_copy")).drop("is_copy")) == rows(raw["claims_raw"])
    originals = rows(raw["claims_raw"].drop("ingest_seq"))
    picked = Counter(tuple(r)[1:-1] for r in copies)
    assert all(originals[key] >= n for key, n in picked.items())


def test_star_is_built_once_for_both_stores(spark, sf_small, monkeypatch):
    read, store = [], warehouse.store_tables

    def spy(tables, root):
        read.extend(f for table in tables.values() for f in table.inputFiles())
        store(tables, root)

    monkeypatch.setattr(warehouse, "store_tables", spy)
    jobs.load_warehouse(spark, sf_small)
    assert read and not [f for f in read if "_raw" in f]
