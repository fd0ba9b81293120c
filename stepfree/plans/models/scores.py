"""Predict accessibility scores for unrated stations.

A score is modelled as a linear function of the station's type, size and traffic, plus a town effect,
since stations in the same town tend to be renovated together.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import INCLUDED_STOP_TYPES, YEAR
from stepfree.operators.joins import lookup_join
from stepfree.plans.terms import (
    COUNT,
    SCORE,
    STATION,
    filter_eligible_areas,
    filter_by_file_year,
    cast_validations,
    with_rating_stats,
)
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize

# Hold out one in N scored stations to evaluate the model.
HOLDOUT_MODULUS = 5

# Shrinkage prior: a town effect gets 50% weight at this many training stations.
TOWN_PRIOR_STATIONS = 1.0
RIDGE_PENALTY = 0.01


def predict_unrated_levels(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, hold_out: bool = True
) -> DataFrame:
    """Predict accessibility scores for unrated stations, using a model trained on the rated ones.

    With ``hold_out``, a fifth of the scored stations are also predicted and returned with their ``actual_score``.
    """
    tables = Tables(spark, data_dir)
    stations = build_station_features(
        filter_by_file_year(tables.validations, year),
        tables.stop_areas,
        tables.accessibility,
    )
    return predict_scores(
        stations, F.lit(hold_out) & (F.col(STATION) % HOLDOUT_MODULUS == 0)
    )


def build_station_features(
    validations: DataFrame, stop_areas: DataFrame, accessibility: DataFrame
) -> DataFrame:
    """Return the nullable score, town and rating-independent ``features`` of each station with an eligible area."""
    traffic = (
        cast_validations(validations)
        .groupBy(STATION, "jour")
        .agg(F.sum(COUNT).alias("entries"))
        .filter(F.col("entries").between(1, 1e300))
        .groupBy(STATION)
        .agg(F.avg(F.log("entries")).alias("log_traffic"))
    )
    stations = (
        with_rating_stats(filter_eligible_areas(stop_areas), accessibility)
        .groupBy(STATION)
        .agg(
            F.min("lowest_level").alias(SCORE),
            F.min_by("zdatown", F.when(F.isnotnull("zdatown"), F.col("row_ord"))).alias(
                "zdatown"
            ),
            F.log(F.count("*")).alias("log_areas"),
            *(
                F.avg((F.col("zdatype") == stop_type).cast("double")).alias(stop_type)
                for stop_type in INCLUDED_STOP_TYPES
            ),
        )
    )
    traffic_features = [
        F.coalesce("log_traffic", F.lit(0.0)),
        F.isnull("log_traffic").cast("double"),
    ]
    features = F.array(*INCLUDED_STOP_TYPES, "log_areas", *traffic_features)
    return stations.join(traffic, STATION, "left").select(
        STATION, SCORE, "zdatown", features.alias("features")
    )


def predict_scores(stations: DataFrame, is_held_out: Column) -> DataFrame:
    """Return ``predicted_score`` for held-out and unscored stations, clipped to the range of the training labels."""
    stations = materialize(
        stations.withColumn("label", F.when(~is_held_out, F.col(SCORE).cast("double")))
    )
    min_label, max_label = stations.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = stations.withColumn("prediction", F.lit(min_label).cast("double"))
    else:
        predictions = _with_town_effects(_with_regression_predictions(stations))
    clipped_score = F.greatest(
        F.least("prediction", F.lit(max_label)), F.lit(min_label)
    )
    unlabelled = predictions.filter(F.isnull("label"))
    return unlabelled.select(
        STATION,
        clipped_score.alias("predicted_score"),
        F.col(SCORE).alias("actual_score"),
    )


def _with_regression_predictions(stations: DataFrame) -> DataFrame:
    vectors = stations.withColumn("features", array_to_vector(F.col("features")))
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    return (
        regression.fit(vectors.dropna(subset="label"))
        .transform(vectors)
        .drop("features")
    )


def _with_town_effects(predictions: DataFrame) -> DataFrame:
    effect = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("label") + TOWN_PRIOR_STATIONS
    )
    town_effects = predictions.groupBy("zdatown").agg(effect.alias("town_effect"))
    joined = lookup_join(predictions, town_effects, ["zdatown"], "left")
    return joined.withColumn(
        "prediction", F.col("prediction") + F.coalesce("town_effect", F.lit(0.0))
    )
