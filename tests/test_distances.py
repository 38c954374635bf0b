import math
import random

import pytest
from aidmatch.operators.transport import allocate_shortest_routes_first
from aidmatch.schemas import OFFER, REQUEST
from tests.compare import assert_rows_equal

POINT_TYPE = "STRUCT<latitude: DOUBLE, longitude: DOUBLE>"


def generate_locations(count: int, seed: int) -> dict[str, tuple[float, float]]:
    """Generate random coordinates worldwide, with clusters at a pole, on the antimeridian and within one town."""
    rng = random.Random(seed)
    regions = [
        ((-90, 90), (-180, 180)),
        ((89, 90), (-180, 180)),
        ((0, 1), (179.5, 180)),
        ((0, 1), (-180, -179.5)),
        ((39, 39.03), (0, 0.03)),
    ]
    return {
        f"{seed}-{n}": tuple(rng.uniform(*bounds) for bounds in rng.choice(regions))
        for n in range(count)
    }


def test_allocation_breaks_distance_ties_by_name_and_respects_supply_and_demand(spark):
    schema = "necessity STRING, from_city STRING, to_city STRING, metres BIGINT, offers BIGINT, requests BIGINT"
    routes = [
        ("n", "b", "x", 5, 4, 3),
        ("n", "a", "x", 5, 2, 3),
        ("n", "a", "y", 7, 2, 9),
        ("n", "b", "y", 9, 4, 9),
    ]
    allocations_df = allocate_shortest_routes_first(
        spark.createDataFrame(routes, schema)
    )
    assert_rows_equal(
        allocations_df,
        [("n", "a", "x", 5, 2), ("n", "b", "x", 5, 1), ("n", "b", "y", 9, 3)],
    )
