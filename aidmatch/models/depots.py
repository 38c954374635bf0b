"""Choose depot sites near unmatched requests using k-means on latitude and longitude in degrees.

Good initialisation matters more than the iteration count, so initial centroids are computed on a grid summary of
at most a few thousand cells. Lloyd's algorithm then runs on all points, with one aggregation per iteration.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aidmatch.operators.frames import all_of
from aidmatch.operators.messages import COORDINATE_FIELDS, is_request
from aidmatch.operators.nearest import city_sites
from aidmatch.sources.scratch import materialize

LatLon = tuple[float, float]

# Each resolution splits a cell into 16, which bounds the size of the first grid to reach ``_MIN_GRID_CELLS``.
_CELLS_PER_DEGREE = [4.0**power for power in range(-2, 6)]
_MIN_GRID_CELLS = 300
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 300


def get_valid_request_points(
    unmatched: DataFrame, cities: DataFrame, tolerance_degrees: float = 0.05
) -> DataFrame:
    """Return the coordinates of expired requests within ``tolerance_degrees`` of their stated city on both axes."""
    within_tolerance = (
        F.abs(F.col(f"affected_{axis}") - F.col("site_place")[axis])
        <= tolerance_degrees
        for axis in COORDINATE_FIELDS
    )
    requests_with_city = unmatched.filter(is_request()).join(
        city_sites(cities).withColumnRenamed("site", "city"), "city"
    )
    return requests_with_city.filter(all_of(within_tolerance)).select(
        *(F.col(f"affected_{axis}").alias(axis) for axis in COORDINATE_FIELDS)
    )


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Return the mean latitude, mean longitude and count per cell of the coarsest grid with enough non-empty cells."""

    def get_cell_key(scale: Column | float) -> list[Column]:
        return [F.floor(F.col(axis) * scale) for axis in COORDINATE_FIELDS]

    points_by_scale = points.withColumn("scale", F.explode(F.lit(_CELLS_PER_DEGREE)))
    cell_counts = (
        points_by_scale.groupBy("scale")
        .agg(F.approx_count_distinct(F.xxhash64(*get_cell_key(F.col("scale"))), 0.1))
        .collect()
    )
    scale = min(
        (scale for scale, num_cells in cell_counts if num_cells >= _MIN_GRID_CELLS),
        default=_CELLS_PER_DEGREE[-1],
    )
    cells = (
        points.groupBy(*get_cell_key(scale))
        .agg(*map(F.avg, COORDINATE_FIELDS), F.count("*"))
        .collect()
    )
    return np.array([row[2:] for row in sorted(cells)])


def _init_centroids(
    grid_summary: np.ndarray, num_sites: int, seed: int
) -> list[LatLon]:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the grid summary."""
    cells = grid_summary[:, :2]
    weights = grid_summary[:, 2]
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < num_sites and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        labels = None
        for _ in range(_MAX_ITERATIONS):
            previous_labels, labels = labels, squared_distances(centroids).argmin(
                axis=1
            )
            if np.array_equal(previous_labels, labels):
                break
            centroids = np.array(
                [
                    np.average(
                        cells[labels == label], axis=0, weights=weights[labels == label]
                    )
                    for label in np.unique(labels)
                ]
            )
        return centroids

    best_centroids = min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return [tuple(centroid) for centroid in best_centroids.tolist()]


def _aggregate_by_nearest_site(points: DataFrame, centroids: list[LatLon]) -> list[Row]:
    """Assign points to their nearest centroid (the first on ties) and return statistics for each non-empty cluster."""
    distances_sql = ", ".join(
        f"power(latitude - {latitude!r}D, 2) + power(longitude - {longitude!r}D, 2)"
        for latitude, longitude in centroids
    )
    return (
        points.withColumn("distances", F.expr(f"array({distances_sql})"))
        .withColumn("distance", F.array_min("distances"))
        .groupBy((F.array_position("distances", F.col("distance")) - 1).alias("place"))
        .agg(
            F.count("*").alias("requests"),
            F.struct(*map(F.avg, COORDINATE_FIELDS)).alias("mean"),
            F.struct(*(F.max_by(axis, "distance") for axis in COORDINATE_FIELDS)).alias(
                "farthest"
            ),
            F.sum("distance").alias("cost"),
            all_of(F.min(axis) == F.max(axis) for axis in COORDINATE_FIELDS).alias(
                "one_point"
            ),
        )
        .collect()
    )


def choose_sites(
    points: DataFrame,
    num_sites: int = 20,
    tolerance_degrees: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Cluster the points and return numbered sites with the count of ``requests`` nearest to each.

    With fewer than ``num_sites`` distinct points, each gets its own site. Every site has at least one assigned
    point and lies within ``tolerance_degrees`` of its cluster's mean.
    """
    spark = points.sparkSession
    schema = "site INT, latitude DOUBLE, longitude DOUBLE, requests BIGINT"
    points = materialize(points, "points")
    grid_summary = _aggregate_to_grid(points)
    if not len(grid_summary):
        return spark.createDataFrame([], schema)

    centroids = _init_centroids(grid_summary, num_sites, seed)
    for _ in range(_MAX_ITERATIONS):
        centroids = sorted(set(centroids))
        clusters = sorted(
            _aggregate_by_nearest_site(points, centroids),
            key=lambda row: (-row.cost, row.place),
        )
        # Reseed missing or empty clusters at the farthest points of the highest-cost clusters.
        reseeded_centroids = [
            tuple(row.farthest) for row in clusters if not row.one_point
        ][: num_sites - len(clusters)]
        updated_centroids = [
            tuple(row.farthest if row.one_point else row.mean) for row in clusters
        ]
        converged = all(
            math.dist(centroids[row.place], centroid)
            <= (0 if row.one_point else tolerance_degrees)
            for row, centroid in zip(clusters, updated_centroids, strict=True)
        )
        if converged and not reseeded_centroids and len(clusters) == len(centroids):
            return spark.createDataFrame(
                sorted(
                    (row.place + 1, *centroids[row.place], row.requests)
                    for row in clusters
                ),
                schema,
            )
        centroids = updated_centroids + reseeded_centroids
    raise RuntimeError(
        f"the sites did not come to rest in {_MAX_ITERATIONS} iterations"
    )
