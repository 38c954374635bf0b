"""Greedy transport allocation: fill the shortest routes first, up to the remaining supply and demand."""

import pandas as pd
from pyspark.sql import DataFrame

_ROUTE_ORDER = ["metres", "from_city", "to_city"]
_SHIPMENT_COLUMNS = ["necessity", "from_city", "to_city", "metres", "units"]


def allocate_shortest_routes_first(routes: DataFrame) -> DataFrame:
    """Return the routes with a positive allocation of ``units``. Distance ties are broken by city name.

    Each route has a ``necessity``, a distance in ``metres``, a ``from_city`` with its ``offers`` and a ``to_city``
    with its ``requests``. Each necessity is processed in a single task. Routes connect neighbouring cities, so
    their number is bounded by geography rather than message volume.
    """

    def allocate_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(_ROUTE_ORDER)
        supply = dict(zip(group["from_city"], group["offers"], strict=True))
        demand = dict(zip(group["to_city"], group["requests"], strict=True))
        units = []
        for source, target in zip(group["from_city"], group["to_city"], strict=True):
            units.append(min(supply[source], demand[target]))
            supply[source] -= units[-1]
            demand[target] -= units[-1]
        return group.assign(units=units).query("units > 0")[_SHIPMENT_COLUMNS]

    schema = "necessity STRING, from_city STRING, to_city STRING, metres BIGINT, units BIGINT"
    return routes.groupBy("necessity").applyInPandas(allocate_group, schema)
