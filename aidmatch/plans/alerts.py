"""Queries for the alert map."""

from pyspark.sql import DataFrame, SparkSession

from aidmatch.reports import alerts
from aidmatch.sources.folder import DataFolder


def located_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expired records that can be plotted on the map."""
    return alerts.located_alerts(DataFolder(spark, data_dir)["unmatched_history"])


def alert_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert centroid used to centre the map."""
    return alerts.centroid(DataFolder(spark, data_dir)["unmatched_history"])


def alert_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by tile and zoom level so the map does not have to load them all."""
    return alerts.map_tiles(DataFolder(spark, data_dir)["unmatched_history"])


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring alerts into contiguous areas of unmet need, using grid cells of about 200 metres."""
    return alerts.cluster_alerts(DataFolder(spark, data_dir)["unmatched_history"])


def enrich_city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the city centre for expired requests without coordinates, such as those from the web form."""
    data = DataFolder(spark, data_dir)
    return alerts.impute_city_coordinates(data["unmatched_history"], data["cities"])


def misplaced_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts located far from their stated city, along with the nearest city."""
    data = DataFolder(spark, data_dir)
    return alerts.find_misplaced_alerts(data["unmatched_history"], data["cities"])
