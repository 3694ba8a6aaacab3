"""Denial risk: learn from past claims which new claims are likely to be denied.

A logistic regression is trained with Spark ML on the claim lines of visits before a
cut date and stored; the stored model then scores the claims of later visits, before
their outcome is known. The features are what is known when a claim is sent: payer,
procedure, diagnosis, the treating provider's specialty, the billed amount and the
days from visit to submission. The claim status, the denial reason and the denial
flag are only used as the training label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions import parse_iso_date

Model = dict[str, DataFrame]

# Visits on or after this date key are scored; earlier visits train the model.
DEFAULT_CUT = 20250701

CATEGORIES = ("payer", "cpt_code", "diagnosis_code", "specialty")
NUMBERS = ("log_amount", "negative_amount", "lag_days", "lag_unknown")


def claim_features(model: Model) -> DataFrame:
    """Claim lines with the features known at submission and the denial label.

    Specialty text is compared trimmed and in lower case, so spelling variants of one
    specialty share a weight. A provider listed more than once in the directory
    contributes one specialty (the smallest), so the lookup never repeats a claim line.
    """
    specialty = model["dim_provider"].groupBy("provider_key").agg(
        F.min(F.lower(F.trim("specialty"))).alias("specialty"))
    amount = F.col("billed_amount").cast("double")
    lag = F.datediff(parse_iso_date("submitted_date"), F.col("visit_date"))
    return model["claim_lines"].join(specialty, "provider_key", "left").select(
        "claim_id", "date_key", "is_denied", *CATEGORIES[:3], "specialty",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        (amount < 0).cast("double").alias("negative_amount"),
        F.coalesce(lag.cast("double"), F.lit(0.0)).alias("lag_days"),
        lag.isNull().cast("double").alias("lag_unknown"),
    )


def denial_pipeline() -> Pipeline:
    """Category indexes and one-hot vectors, assembled with the numbers, then a
    regularized logistic regression. Unseen or missing categories get their own slot."""
    indexed = [f"{c}_index" for c in CATEGORIES]
    onehot = [f"{c}_vector" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=onehot + list(NUMBERS), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ])


def train_denial_model(features: DataFrame, cut: int, path: str) -> PipelineModel:
    """Fit on the lines of visits before `cut` and store the fitted model at `path`."""
    train = features.where(F.col("date_key") < cut).withColumn("label", F.col("is_denied").cast("double"))
    fitted = denial_pipeline().fit(train)
    fitted.write().save(path)
    return fitted


def score_claims(features: DataFrame, cut: int, path: str) -> DataFrame:
    """Load the stored model and give each claim of a visit on or after `cut` its
    denial probability: the mean over the claim's lines."""
    scored = PipelineModel.load(path).transform(features.where(F.col("date_key") >= cut))
    return scored.groupBy("claim_id").agg(
        F.avg(vector_to_array("probability")[1]).alias("denial_probability")
    )
