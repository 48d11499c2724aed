"""Trip duration and tip probability models, scored on held-out days.

The features have low cardinality, so examples are pre-aggregated by feature combination. Fitting
and scoring run on these weighted aggregates, so their cost is independent of the trip count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.analytics import plausible
from triplake.files import temporary_tables
from triplake.functions.columns import all_not_null, clamp
from triplake.operators.joins import broadcast_if_small, join_lookup
from triplake.session import materialize

LAST_TRAINING_DAY = 24

_ROUTE_COLUMNS = ["pulocationid", "dolocationid"]
_PICKUP_FEATURE_COLUMNS = ("pickup_datetime", *_ROUTE_COLUMNS, "trip_distance")

# Ridge penalty strength, as a number of examples. Shrinks rare categories toward the mean.
_REGULARIZATION_PSEUDO_COUNT = 2

# Shrinkage prior: a route with this many trips is corrected by half of its mean residual.
_ROUTE_PRIOR_TRIPS = 30

# Fallback predictions for when there is no training data.
_DEFAULT_MINUTES_PER_MILE = 5.0
_DEFAULT_TIP_PROBABILITY = 0.5


def predict_durations(trips: DataFrame) -> DataFrame:
    """Return held-out trips with ``actual_minutes`` and ``predicted_minutes``.

    Rush hour and route effects are multiplicative, so the model predicts log minutes: a
    regression on distance and time of week, plus a per-route residual correction.
    """
    examples = materialize(
        trips.filter(
            all_not_null(*_PICKUP_FEATURE_COLUMNS) & plausible.is_plausible_distance()
        )
        .select("pickup_datetime", "dropoff_datetime", *_ROUTE_COLUMNS, "trip_distance")
        .filter(plausible.is_plausible_duration())
        .distinct()
        .withColumn("actual_minutes", plausible.trip_seconds() / 60)
    )
    log_miles = F.rint(F.log(F.greatest("trip_distance", F.lit(0.05))) * 20) / 20
    hour = F.hour("pickup_datetime").cast("string")
    log_minutes = F.log("actual_minutes")
    features = {
        "log_miles": log_miles,
        "log_miles_squared": log_miles * log_miles / 4,
        "hour": hour,
        "weekend_hour": F.when(F.weekday("pickup_datetime") >= 5, hour).otherwise(
            "weekday"
        ),
    }
    scored = _fit_and_predict(examples, features, log_minutes, "gaussian")
    route_bias = F.sum(log_minutes - F.col("expected")) / (
        F.count("*") + _ROUTE_PRIOR_TRIPS
    )
    route_effects = materialize(
        scored.filter(_is_training_row())
        .groupBy(_ROUTE_COLUMNS)
        .agg(route_bias.alias("slowness"))
    )
    unclamped_minutes = F.coalesce(
        F.exp(F.col("expected") + F.coalesce("slowness", F.lit(0.0))),
        F.col("trip_distance") * _DEFAULT_MINUTES_PER_MILE,
    )
    predicted_minutes = clamp(
        unclamped_minutes, plausible.MIN_SECONDS / 60, plausible.MAX_SECONDS / 60
    )
    return (
        scored.filter(~_is_training_row())
        .join(broadcast_if_small(route_effects), _ROUTE_COLUMNS, "left")
        .select(*examples.columns, predicted_minutes.alias("predicted_minutes"))
    )


def predict_tipping(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return held-out trips with ``tipped`` and ``tip_probability``.

    Only card payments are included because cash tips are not recorded.
    """
    examples = materialize(
        trips.filter("payment_type = 1 AND tip_amount >= 0")
        .filter(
            all_not_null(*_PICKUP_FEATURE_COLUMNS) & plausible.is_plausible_distance()
        )
        .groupBy(*_PICKUP_FEATURE_COLUMNS)
        .agg((F.max("tip_amount") > 0).alias("tipped"))
    )
    features = {
        "miles": F.rint(F.least("trip_distance", F.lit(25.0))) / 5,
        "hour": F.hour("pickup_datetime").cast("string"),
    }
    enriched = examples
    for prefix, join_key in zip(("from", "to"), _ROUTE_COLUMNS):
        zone_columns = {
            f"{prefix}_borough": "borough",
            f"{prefix}_service_zone": "service_zone",
        }
        enriched = join_lookup(enriched, join_key, zones, "locationid", zone_columns)
        features |= {
            column: F.concat_ws(" ", F.lit(prefix), column) for column in zone_columns
        }
    scored = _fit_and_predict(
        enriched, features, F.col("tipped").cast("double"), "binomial"
    )
    probability = F.coalesce("expected", F.lit(_DEFAULT_TIP_PROBABILITY))
    return scored.filter(~_is_training_row()).select(
        *examples.columns, probability.alias("tip_probability")
    )


def _is_training_row() -> Column:
    return F.dayofmonth("pickup_datetime") <= LAST_TRAINING_DAY


def _fit_and_predict(
    examples: DataFrame, features: Mapping[str, Column], label: Column, family: str
) -> DataFrame:
    """Fit on the training rows and add predictions as ``expected`` (null without training data).

    String features are categorical and the rest are numeric. Features must not be null or empty.
    """
    featurized = examples.withColumns(dict(features))
    training_label = F.when(_is_training_row(), label)
    aggregations = F.count(training_label).alias("weight"), F.avg(training_label).alias(
        "label"
    )
    with temporary_tables(examples.sparkSession) as save_temp_table:
        feature_groups = save_temp_table(
            featurized.groupBy(*features).agg(*aggregations).hint("rebalance")
        )
        training_count = feature_groups.agg(F.sum("weight")).first()[0]
        if not training_count:
            return examples.withColumn("expected", F.lit(None).cast("double"))
        pipeline = _build_glm_pipeline(
            feature_groups.select(*features),
            family,
            _REGULARIZATION_PSEUDO_COUNT / training_count,
        )
        scored = pipeline.fit(feature_groups.filter("weight > 0")).transform(
            feature_groups
        )
        predictions = materialize(scored.select(*features, "expected"))
    return featurized.join(broadcast_if_small(predictions), list(features))


def _build_glm_pipeline(features: DataFrame, family: str, reg_param: float) -> Pipeline:
    """Build a generalized linear model pipeline in which unseen categories have no effect."""
    categorical_columns = [
        name for name, data_type in features.dtypes if data_type == "string"
    ]
    numeric_columns = [
        name for name in features.columns if name not in categorical_columns
    ]
    index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in categorical_columns]
        for suffix in ("index", "flags")
    )
    regression = GeneralizedLinearRegression(
        family=family,
        regParam=reg_param,
        tol=1e-2,
        weightCol="weight",
        predictionCol="expected",
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=categorical_columns,
                outputCols=index_columns,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(
                inputCols=[*numeric_columns, *one_hot_columns], outputCol="features"
            ),
            regression,
        ]
    )
