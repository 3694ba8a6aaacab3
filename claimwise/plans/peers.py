"""Provider peer groups: providers clustered by what they bill for, so each provider's
billing is compared with providers who do similar work rather than with everyone.

A provider's mix is the share of its claim lines per procedure code and per diagnosis
code (trimmed, in upper case). The counts are added up
per provider and term before anything is gathered, so one provider with a huge share
of the claims still carries only one count per distinct term. The mixes are clustered
with Spark ML k-means; each provider's billed amount per claim line is then set against
the approximate median of its peer group.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import stored

Model = dict[str, DataFrame]

DEFAULT_GROUPS = 8


def mix_terms(lines: DataFrame) -> DataFrame:
    """(provider_key, term, lines): claim lines per provider and procedure code or
    diagnosis code. Missing codes are a term of their own."""
    procedure = F.concat(F.lit("cpt:"), F.coalesce(F.col("cpt_code"), F.lit("?")))
    diagnosis = F.concat(F.lit("dx:"), F.coalesce(F.upper(F.trim("diagnosis_code")), F.lit("?")))
    terms = lines.select("provider_key", F.explode(F.array(procedure, diagnosis)).alias("term"))
    return terms.groupBy("provider_key", "term").agg(F.count("*").alias("lines"))


def mix_vectors(terms: DataFrame) -> DataFrame:
    """(provider_key, features): each provider's term shares as one sparse vector.

    Terms are numbered by a string index (one entry per distinct code, not per claim);
    the per-provider list holds at most one entry per term.
    """
    indexed = StringIndexer(inputCol="term", outputCol="term_index", stringOrderType="alphabetAsc") \
        .fit(terms).transform(terms)
    width = indexed.agg(F.max("term_index").cast("int")).first()[0] + 1
    per_provider = indexed.groupBy("provider_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("term_index").cast("int"), F.col("lines")))).alias("counts"),
        F.sum("lines").alias("total"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.coalesce(F.element_at("counts", i), F.lit(0)).cast("double") / F.col("total"),
    )
    dense = per_provider.select("provider_key", array_to_vector(shares).alias("shares"))
    # The assembler leaves out zeros, which most shares are.
    return VectorAssembler(inputCols=["shares"], outputCol="features").transform(dense).select("provider_key", "features")


def provider_peer_groups(model: Model, groups: int = DEFAULT_GROUPS, seed: int = 7) -> DataFrame:
    """One row per provider with claim lines: its peer group, the group's size, its
    claim lines, billed dollars and billed per line, the group's approximate median of
    billed per line, and the provider's ratio to that median.

    A provider listed more than once in the directory shows one specialty (the
    smallest, trimmed and in lower case).
    """
    lines = stored(model["claim_lines"].where(F.col("provider_key").isNotNull()).select(
        "provider_key", "cpt_code", "diagnosis_code", "billed_amount"), "provider-lines")
    # Indexing, sizing, fitting and assigning each read the mixes; checkpoints to the
    # shared folder build them once and keep the lineage short.
    vectors = mix_vectors(mix_terms(lines).checkpoint()).checkpoint()
    clusters = KMeans(k=groups, seed=seed, featuresCol="features", predictionCol="peer_group") \
        .fit(vectors).transform(vectors).select("provider_key", "peer_group")
    billing = lines.groupBy("provider_key").agg(
        F.count("*").alias("claim_lines"),
        F.sum("billed_amount").alias("total_billed"),
    ).withColumn("billed_per_line", (F.col("total_billed") / F.col("claim_lines")).cast("double"))
    per_provider = billing.join(clusters, "provider_key")
    peers = per_provider.groupBy("peer_group").agg(
        F.count("*").alias("peer_providers"),
        F.percentile_approx("billed_per_line", 0.5).alias("peer_median_billed_per_line"),
    )
    specialty = model["dim_provider"].groupBy("provider_key").agg(
        F.min(F.lower(F.trim("specialty"))).alias("specialty"))
    return per_provider.join(peers, "peer_group").join(specialty, "provider_key", "left").select(
        F.col("provider_key").alias("provider_id"), "specialty", "peer_group", "peer_providers",
        "claim_lines", "total_billed", "billed_per_line", "peer_median_billed_per_line",
        F.when(F.col("peer_median_billed_per_line") != 0,
               F.col("billed_per_line") / F.col("peer_median_billed_per_line")).alias("billed_vs_peers"),
    )
