"""Prepares a document corpus for training a language model.

Toxic documents, poor texts, near duplicates and documents that share passages with a benchmark
go, in this order; what is left becomes token ids. Every stage writes a table to the shared
folder, which the next one reads. Null and empty texts go with the poor ones. Tables without
rows, and extra columns, pass through every stage but the last, which returns the id, the
tokens and their number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import decontamination, near_duplicates, pieces, quality, toxicity
from claimwise.llm.files import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels does not call toxic."""
    net = toxicity.train_on_labels(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                   spark.read.parquet(f"{sf_dir}/labels.parquet"))
    names = [f"column{i}" for i in range(len(docs.columns))]  # so that no column is taken for a result
    scored = toxicity.score_toxicity(docs.toDF(*names), net, names[docs.columns.index("text")])
    return scored.where("predicted = 0").select(names).toDF(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their number."""
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(docs, vocabulary).select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_copies),
          ("decontamination", drop_leaked), ("pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus under sf_dir after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
