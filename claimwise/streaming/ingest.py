"""Continuous claims ingestion with Structured Streaming.

The claims feed is read as a stream. Beside the stream's progress, its checkpoint keeps the first
row of every claim id, so a claim that is sent again in a later batch is ignored. A batch reads only
the id column of what was kept before. New claims are cleaned, joined to the (static) encounters and
stored. Each batch writes its own partition `batch=<id>` of these tables:

- _arrivals (in the checkpoint): the first row of every claim id first seen in this batch;
- fact_claims: the new fact rows;
- dim_payer: payers first seen in this batch, keyed after all earlier keys;
- _measures: claims, denials and dollars of the new fact rows per (date_key, payer_key);
- _quality: how many rows each cleaning rule filled, changed or dropped.

A batch's output depends only on its input and on earlier batches, and each partition is written
with overwrite. A batch replayed after a stop (Spark replays it from the checkpoint with the same
rows) therefore rewrites the same partition: nothing is lost or stored twice. Reports read the small
tables, so they stay current without rescanning the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from claimwise.functions import MONEY_TOTAL, null_if_missing
from claimwise.operators import keep_positions, number_by
from claimwise.plans.cleaning import apply_claim_rules
from claimwise.plans.measures import fact_measures, rate, regroup
from claimwise.plans.quality import value_rule_counts
from claimwise.plans.star import dim_date, fact_claims
from claimwise.schemas import CLAIMS_RAW, DIM_PAYER, FACT_CLAIMS

BATCH = "batch"
FACT, PAYERS, ARRIVALS, MEASURES, QUALITY = (
    "fact_claims", "dim_payer", "_arrivals", "_measures", "_quality",
)
STATE_SCHEMAS = {
    FACT: FACT_CLAIMS,
    PAYERS: DIM_PAYER,
    ARRIVALS: CLAIMS_RAW,
    MEASURES: StructType([
        StructField("date_key", IntegerType()), StructField("payer_key", IntegerType()),
        StructField("n", LongType()), StructField("denied", LongType()),
        StructField("billed", DecimalType(38, 2)), StructField("denied_billed", DecimalType(38, 2)),
    ]),
    QUALITY: StructType([StructField("rule", StringType()), StructField("n_rows", LongType())]),
}
RULES = ("duplicate_removed", "payer_unknown", "amount_zeroed", "status_missing",
         "status_rewritten", "reason_filled", "orphan_dropped")
# Partition written before the first batch, so every state table exists and is empty.
EMPTY_BATCH = -1


def _path(root: str, name: str, batch_id: int | None = None) -> str:
    base = f"{root.rstrip('/')}/{name}"
    return base if batch_id is None else f"{base}/{BATCH}={batch_id}"


def _write(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.select(*STATE_SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(
        _path(root, name, batch_id)
    )


def state(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame:
    """A state table over all batches, or over the batches before `before`."""
    df = spark.read.parquet(_path(root, name))
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df.select(*STATE_SCHEMAS[name].fieldNames())


def init_state(spark: SparkSession, root: str, checkpoint: str | None = None) -> None:
    """Write the empty partition of every state table (safe to repeat)."""
    for name, schema in STATE_SCHEMAS.items():
        _write(spark.createDataFrame([], schema), checkpoint or root if name == ARRIVALS else root, name, EMPTY_BATCH)


def _claim_key() -> F.Column:
    """The claim id, with all missing ids as one key that no other id has."""
    return F.coalesce(null_if_missing("claim_id"), F.lit("")).alias("id")


def first_arrivals(claims_raw: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The first row of every claim id, without the ids that `earlier` rows have.

    Only ids and positions are grouped and matched; whole rows stay where they are.
    """
    firsts = claims_raw.groupBy(_claim_key()).agg(F.min("ingest_seq").alias("ingest_seq"))
    if earlier is not None:
        firsts = firsts.join(earlier.select(_claim_key()), "id", "left_anti")
    return keep_positions(claims_raw, firsts.select("ingest_seq"), "ingest_seq")


def process_batch(claims_raw: DataFrame, batch_id: int, encounters_raw: DataFrame, root: str,
                  checkpoint: str | None = None) -> None:
    """Store one micro-batch of raw claim rows into the state tables.

    The claims seen so far are kept under `checkpoint`, or under `root` if there is none.
    """
    spark = claims_raw.sparkSession
    kept = checkpoint or root
    _write(first_arrivals(claims_raw, state(spark, kept, ARRIVALS, batch_id)), kept, ARRIVALS, batch_id)
    fresh_raw = spark.read.schema(CLAIMS_RAW).parquet(_path(kept, ARRIVALS, batch_id))
    clean = apply_claim_rules(fresh_raw)

    earlier = state(spark, root, PAYERS, batch_id)
    top = earlier.agg(F.max("payer_key")).first()[0] or 0
    firsts = (
        clean.groupBy("payer").agg(F.min("ingest_seq").alias("_first"))
        .join(earlier, "payer", "left_anti")
    )
    _write(number_by(firsts, "_first", "payer_key", start=top + 1), root, PAYERS, batch_id)
    payers = state(spark, root, PAYERS, batch_id + 1)

    _write(fact_claims(clean, encounters_raw, payers), root, FACT, batch_id)
    stored = spark.read.parquet(_path(root, FACT, batch_id))
    measures = fact_measures(stored, ["date_key", "payer_key"]).select(
        "date_key", "payer_key", "n", F.col("denied").cast("bigint").alias("denied"),
        F.col("billed").cast(MONEY_TOTAL).alias("billed"),
        F.col("denied_billed").cast(MONEY_TOTAL).alias("denied_billed"),
    )
    _write(measures, root, MEASURES, batch_id)

    # A claim without an encounter has no fact row; the others have one claim id each, or the missing one.
    claims = clean.agg(F.count(F.lit(1)).alias("n_rows")).unionByName(
        stored.agg((-F.count_distinct(F.struct("claim_id"))).alias("n_rows")))
    orphans = claims.agg(F.sum("n_rows").alias("n_rows")).select(F.lit("orphan_dropped").alias("rule"), "n_rows")
    sent = claims_raw.agg(F.count(F.lit(1)).alias("n_rows")).unionByName(
        fresh_raw.agg((-F.count(F.lit(1))).alias("n_rows")))
    repeats = sent.agg(F.sum("n_rows").alias("n_rows")).select(F.lit("duplicate_removed").alias("rule"), "n_rows")
    _write(value_rule_counts(fresh_raw).unionByName(orphans).unionByName(repeats), root, QUALITY, batch_id)


def start_ingest(
    claims_stream: DataFrame,
    encounters_raw: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of raw claim rows into the state tables under `root`.

    `checkpoint` keeps the stream's progress and the first row of every claim id; restarting
    with the same checkpoint resumes after the last completed batch. Rows must arrive in
    ingest_seq order from batch to batch, in any order within one. With `available_now` the query processes
    what has arrived and stops; otherwise it runs until stopped.
    """
    init_state(claims_stream.sparkSession, root, checkpoint)
    writer = (
        claims_stream.writeStream
        .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, encounters_raw, root, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact over all batches."""
    return state(spark, root, FACT)


def monthly_denial_rate(spark: SparkSession, root: str, encounters_raw: DataFrame) -> DataFrame:
    """The monthly denial-rate report from the stored measures."""
    by_date = state(spark, root, MEASURES).join(dim_date(encounters_raw), "date_key")
    months = regroup(by_date, ["year", "month", "month_name"])
    return months.select(
        "year", "month", "month_name",
        F.col("n").alias("total_claims"), F.col("denied").alias("denied_claims"),
        rate().alias("denial_rate_pct"),
    ).orderBy("year", "month")


def payer_exposure(spark: SparkSession, root: str) -> DataFrame:
    """The payer exposure report from the stored measures and payer keys."""
    by_payer = state(spark, root, MEASURES).join(state(spark, root, PAYERS), "payer_key")
    payers = regroup(by_payer, ["payer"])
    return payers.select(
        "payer", F.col("n").alias("claims"), F.col("billed").alias("total_billed"),
        F.col("denied_billed").alias("dollars_at_risk"), rate().alias("denial_rate_pct"),
    ).orderBy(F.desc("dollars_at_risk"), "payer")


def quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """The seven cleaning-rule counts over all batches."""
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    sums = state(spark, root, QUALITY).groupBy("rule").agg(F.sum("n_rows").alias("n_rows"))
    return rules.join(sums, "rule", "left").select(
        "rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
