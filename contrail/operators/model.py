"""Cancellation risk: a logistic regression over airline, airports, date and scheduled hour.

Training and scoring are Spark ML stages (distributed): categorical columns
are indexed and one-hot encoded, the calendar and clock features are derived
with built-in functions, and the model is fitted with L-BFGS on the cluster.

Flights that agree in all features are one weighted row for the training, which
has the same optimum. There are at most as many as routes, airlines and hours
of the week and year allow, however many flights are stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.writers import stored

CATEGORICAL = ["Airline", "Origin", "Dest", "month_of_year", "day_of_week", "dep_hour"]


def risk_features(flights: DataFrame) -> DataFrame:
    """Flight rows with the model's raw features and ``label`` (1.0 when cancelled)."""
    return (
        flights.filter(F.col("Cancelled").isNotNull())
        .withColumn("month_of_year", F.coalesce(F.month("FlightDate"), F.col("Month"), F.lit(0)).cast("string"))
        .withColumn("day_of_week", F.coalesce(F.dayofweek("FlightDate"), F.lit(0)).cast("string"))
        .withColumn("dep_hour", F.floor(F.col("CRSDepTime") / 100).cast("string"))
        .withColumn("label", F.col("Cancelled").cast("double"))
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="flights", regParam=reg_param, maxIter=max_iter
    )
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def alike_flights(training: DataFrame) -> DataFrame:
    """One row per set of features and label, with its number of ``flights``."""
    return training.groupBy(*CATEGORICAL, "label").agg(F.count("*").cast("double").alias("flights"))


def fit_risk_model(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fits the pipeline on feature rows from :func:`risk_features`."""
    return risk_pipeline(reg_param, max_iter).fit(stored(alike_flights(training), "risk_training"))


def score_flights(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``cancel_probability``, the modelled probability that the flight is cancelled."""
    scored = model.transform(features)
    return scored.withColumn("cancel_probability", vector_to_array("probability")[1])
