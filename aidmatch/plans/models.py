"""Machine learning queries. Predictive models train on earlier data and score a holdout of the last seven days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.models import demand, depots, expiry, necessity, themes
from aidmatch.models.holdout import Holdout
from aidmatch.operators.calls import to_match_records
from aidmatch.operators.messages import is_request
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import materialize, new_scratch_path


def predict_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted expiry risk and actual outcome of each request in the holdout period."""
    data = DataFolder(spark, data_dir)
    model_path = new_scratch_path(spark, "expiry-model")
    holdout = Holdout.last_days_of(data["feed_requests"])
    features = materialize(
        expiry.build_request_features(
            to_match_records(data["feed_requests"], data["feed_offers"])
        ),
        "requests",
    )
    expiry.train(features, holdout, model_path)
    return expiry.score(
        features.filter(F.col("publish_ts") >= holdout.start), model_path
    ).select("request_id", "expired", "risk")


def suggest_necessity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout call's recorded and text-predicted necessity; no prediction without training data."""
    calls = DataFolder(spark, data_dir)["feed_requests"]
    model_path = new_scratch_path(spark, "necessity-model")
    holdout = Holdout.last_days_of(calls)
    necessity.train(necessity.select_training_calls(calls, holdout), model_path)
    scored = necessity.suggest(
        calls.filter(F.col("created_ts") >= holdout.start), model_path
    )
    return scored.select("request_id", "necessity", "suggested", "confidence")


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily request counts per city for the last week."""
    calls = DataFolder(spark, data_dir)["feed_requests"]
    return demand.forecast(calls, Holdout.last_days_of(calls))


def depot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select twenty supply depot locations close to unmatched requests."""
    data = DataFolder(spark, data_dir)
    return depots.choose_sites(
        depots.get_valid_request_points(data["unmatched_history"], data["cities"])
    )


def unmet_message_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring themes from the free text of expired requests to find needs the predefined options miss."""
    return themes.find_themes(
        DataFolder(spark, data_dir)["unmatched_history"].filter(is_request())
    )


def emerging_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes that are much more frequent in recent expired requests than in earlier ones."""
    data = DataFolder(spark, data_dir)
    recent, baseline = (
        data[table].filter(is_request())
        for table in ("unmatched_later", "unmatched_history")
    )
    return themes.find_emerging_themes(recent, baseline)
