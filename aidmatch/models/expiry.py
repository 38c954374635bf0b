"""Predict the probability that a request expires unmatched, using only features available when it arrives."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from aidmatch.models.holdout import Holdout
from aidmatch.operators.frames import union_by_name, sum_if
from aidmatch.operators.matching import (
    DEFAULT_RETRY_POLICY,
    aggregate_cohorts,
    resolve_cohorts,
    join_cohort_columns,
)
from aidmatch.operators.messages import is_offer, is_request
from aidmatch.schemas import MATCH_KEY

FEATURES = (
    "offer_waiting",
    "offers_last_hour",
    "requests_last_hour",
    "offers_per_day",
    "offers_per_request",
    "since_last_offer",
    "time_of_day_sin",
    "time_of_day_cos",
)
_WINDOWS_PER_HOUR = SECONDS_PER_HOUR // DEFAULT_RETRY_POLICY.window_seconds
_WINDOWS_PER_DAY = SECONDS_PER_DAY // DEFAULT_RETRY_POLICY.window_seconds


def build_request_features(records: DataFrame) -> DataFrame:
    """Return each request with its ``FEATURES``, the ``expired`` label, and the time the label is known (``known_ts``).

    Features use earlier windows for the request's match key, plus offers that preceded it in its own window.
    They are computed from the same cohort timeline that determines the match outcomes.
    """
    key_window = Window.partitionBy(*MATCH_KEY).orderBy("arrival")
    preceding_frame = key_window.rangeBetween(Window.unboundedPreceding, -1)
    last_hour_frame = key_window.rangeBetween(-_WINDOWS_PER_HOUR, -1)
    arrival = F.col("arrival")

    def count_records(condition: Column, frame) -> Column:
        return F.coalesce(sum_if(condition, "records").over(frame), F.lit(0))

    history_days = 1 + (arrival - F.min(arrival).over(key_window)) / _WINDOWS_PER_DAY
    windows_since_offer = arrival - F.max(F.when(is_offer(), arrival)).over(
        preceding_frame
    )
    time_of_day_angle = F.pmod(arrival, _WINDOWS_PER_DAY) * (
        2 * math.pi / _WINDOWS_PER_DAY
    )
    feature_columns = {
        "offer_held_until": F.max(F.when(is_offer(), F.col("settled"))).over(
            preceding_frame
        ),
        "first_offer_ts": F.min(F.when(is_offer(), F.col("first_ts"))).over(
            key_window.rangeBetween(0, 0)
        ),
        "offers_last_hour": F.log1p(count_records(is_offer(), last_hour_frame)),
        "requests_last_hour": F.log1p(count_records(is_request(), last_hour_frame)),
        "offers_per_day": F.log1p(
            count_records(is_offer(), preceding_frame) / history_days
        ),
        "offers_per_request": F.log(
            (1 + count_records(is_offer(), preceding_frame))
            / (1 + count_records(is_request(), preceding_frame))
        ),
        "since_last_offer": F.log(
            F.least(windows_since_offer, F.lit(7 * _WINDOWS_PER_DAY))
        ),
        "time_of_day_sin": F.sin(time_of_day_angle),
        "time_of_day_cos": F.cos(time_of_day_angle),
    }
    cohort_features = (
        resolve_cohorts(
            aggregate_cohorts(records, extra=[F.min("publish_ts").alias("first_ts")])
        )
        .withColumns(feature_columns)
        .filter(is_request())
    )
    offer_waiting = (F.col("offer_held_until") >= arrival) | (
        F.col("first_offer_ts") <= F.col("publish_ts")
    )
    return (
        join_cohort_columns(records.filter(is_request()), cohort_features)
        .withColumn("offer_waiting", F.when(offer_waiting, 1.0).otherwise(0.0))
        .select(
            F.col("message_id").alias("request_id"),
            "publish_ts",
            DEFAULT_RETRY_POLICY.end_of("deadline").alias("known_ts"),
            (~F.col("matched")).alias("expired"),
            *FEATURES,
        )
    )


def _with_feature_vector(request_features: DataFrame) -> DataFrame:
    return request_features.withColumn("features", array_to_vector(F.array(*FEATURES)))


def train(request_features: DataFrame, holdout: Holdout, model_path: str) -> None:
    """Fit and save a logistic regression on the requests whose label was known by the start of the test period."""
    training_df = request_features.filter(F.col("known_ts") <= holdout.start).select(
        F.col("expired").cast("double").alias("label"), *FEATURES
    )
    # One all-zero example per class keeps the fit finite when the training data is empty or has a single class.
    pseudo_examples = request_features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-3
    )
    estimator.fit(
        _with_feature_vector(union_by_name(training_df, pseudo_examples).fillna(0.0))
    ).save(model_path)


def score(request_features: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``: the probability of expiry predicted by the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(request_features)
    )
    return predictions.select(
        *request_features.columns, vector_to_array("probability")[1].alias("risk")
    )
