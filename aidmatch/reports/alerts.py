"""Reports for the alert map. An alert is an expired record that has coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions import geo
from aidmatch.operators.calls import UNKNOWN_CENTRE
from aidmatch.operators.frames import null_safe_join
from aidmatch.operators.graph import with_component
from aidmatch.operators.messages import is_request
from aidmatch.operators.nearest import city_sites, with_nearest_site
from aidmatch.sources.scratch import materialize

LATITUDE = "affected_latitude"
LONGITUDE = "affected_longitude"
MAP_ZOOMS = range(5, 16)


def is_alert() -> Column:
    """Return a predicate for unmatched rows with both coordinates set, regardless of record type."""
    return F.isnotnull(LATITUDE) & F.isnotnull(LONGITUDE)


def located_alerts(unmatched: DataFrame) -> DataFrame:
    """Return the rows shown on the map. Coordinate ranges are not validated."""
    return unmatched.filter(is_alert())


def alerts_with_valid_coordinates(unmatched: DataFrame) -> DataFrame:
    """Return the alerts whose coordinates are within range."""
    return unmatched.filter(geo.on_globe(F.col(LATITUDE), F.col(LONGITUDE)))


def centroid(unmatched: DataFrame) -> DataFrame:
    """Return the alert count and the mean position used to centre the map, or no rows if there are no alerts."""

    def mean_ignoring_nan(col_name: str) -> Column:
        return F.avg(F.when(~F.isnan(col_name), F.col(col_name)))

    summary = located_alerts(unmatched).agg(
        F.count("*").alias("alerts"),
        mean_ignoring_nan(LATITUDE).alias("latitude"),
        mean_ignoring_nan(LONGITUDE).alias("longitude"),
    )
    return summary.filter(F.col("alerts") > 0)


def _sum_aggregates() -> list[Column]:
    return [
        F.count("*").alias("alerts"),
        F.sum(LATITUDE).alias(LATITUDE),
        F.sum(LONGITUDE).alias(LONGITUDE),
    ]


def _means_from_sums() -> list[Column]:
    alert_count = F.sum("alerts")
    return [
        alert_count.alias("alerts"),
        (F.sum(LATITUDE) / alert_count).alias("latitude"),
        (F.sum(LONGITUDE) / alert_count).alias("longitude"),
    ]


def map_tiles(unmatched: DataFrame, zooms: range = MAP_ZOOMS) -> DataFrame:
    """Return the alert count and mean position per Web Mercator tile and zoom level.

    Alerts are aggregated once, at the highest zoom level. Lower levels are rolled up from those tiles.
    """
    latitude = F.col(LATITUDE)
    longitude = F.col(LONGITUDE)
    max_zoom = max(zooms)
    return (
        unmatched.filter(
            latitude.between(-85, 85) & (longitude >= -180) & (longitude < 180)
        )
        .groupBy(
            geo.tile_x(longitude, max_zoom).alias("x"),
            geo.tile_y(latitude, max_zoom).alias("y"),
        )
        .agg(*_sum_aggregates())
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(*_means_from_sums())
    )


def cluster_alerts(unmatched: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Cluster alerts into connected components of occupied grid cells that share a side or a corner.

    A cluster is identified by its cell with the smallest y, then x. Graph vertices are cells, not individual alerts.
    """
    y = F.floor(F.col(LATITUDE) * cells_per_degree)
    x = F.floor(F.col(LONGITUDE) * cells_per_degree)
    # Pad the stride beyond 360 degrees so that neighbour offsets do not wrap into an adjacent grid row.
    row_stride = 362 * cells_per_degree
    cells = (
        alerts_with_valid_coordinates(unmatched)
        .groupBy(y.alias("y"), x.alias("x"))
        .agg(*_sum_aggregates())
        .withColumn("cell", F.col("y") * row_stride + F.col("x"))
    )
    cells = materialize(cells, "cells")
    forward_neighbours = F.array(
        *(
            F.col("cell") + offset
            for offset in (1, row_stride - 1, row_stride, row_stride + 1)
        )
    )
    candidate_edges = cells.select(
        F.col("cell").alias("a"), F.explode(forward_neighbours).alias("b")
    )
    edges = candidate_edges.join(
        cells.select(F.col("cell").alias("b")), "b", "left_semi"
    )
    return (
        with_component(cells, "cell", edges)
        .groupBy("component")
        .agg(
            F.min_by("y", "cell").alias("cell_y"),
            F.min_by("x", "cell").alias("cell_x"),
            F.count("*").alias("cells"),
            *_means_from_sums(),
        )
        .drop("component")
    )


def impute_city_coordinates(
    unmatched: DataFrame,
    cities: DataFrame,
    fallback_centre: tuple[float, float] = UNKNOWN_CENTRE,
) -> DataFrame:
    """Impute the city centre for expired requests missing a coordinate, looked up by city name or form label."""
    centres = (
        cities.select(
            F.explode(F.array_compact(F.array("city", "form_label"))).alias("spelling"),
            "*",
        )
        .groupBy("spelling")
        .agg(F.min_by(F.struct("latitude", "longitude"), "city").alias("centre"))
        .select(F.col("spelling").alias("city"), "centre.*")
    )
    has_centre = F.isnotnull("latitude") & F.isnotnull("longitude")
    unlocated_requests = unmatched.filter(is_request() & ~is_alert())
    return null_safe_join(unlocated_requests, centres, ["city"], "left").select(
        "name",
        "phone",
        "necessity",
        "city",
        F.when(has_centre, F.col("latitude"))
        .otherwise(fallback_centre[0])
        .alias("latitude"),
        F.when(has_centre, F.col("longitude"))
        .otherwise(fallback_centre[1])
        .alias("longitude"),
        has_centre.alias("found"),
    )


def find_misplaced_alerts(
    unmatched: DataFrame, cities: DataFrame, tolerance_km: float = 5.0
) -> DataFrame:
    """Return alerts whose city is over ``tolerance_km`` away or has no known location, with the nearest city."""
    sites = city_sites(cities)
    alerts = alerts_with_valid_coordinates(unmatched).select(
        "phone", "city", LATITUDE, LONGITUDE
    )
    misplaced = (
        null_safe_join(
            alerts, sites.withColumnRenamed("site", "city"), ["city"], "left"
        )
        .withColumn("place", geo.point(F.col(LATITUDE), F.col(LONGITUDE)))
        .withColumn("own_km", geo.distance_km(F.col("place"), F.col("site_place")))
        .filter(F.isnull("own_km") | (F.col("own_km") > tolerance_km))
        .drop("site_place")
    )
    return with_nearest_site(misplaced, sites).select(
        *alerts.columns,
        "own_km",
        F.col("site").alias("nearest_city"),
        F.col("km").alias("nearest_km"),
    )
