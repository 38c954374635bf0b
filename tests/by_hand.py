"""Naive reference implementations of the business rules, processing one record and one minute at a time."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from datetime import datetime, timedelta

from aidmatch.schemas import MATCH_KEY, OFFER, REQUEST
from tests.build import to_naive_utc

MINUTE = timedelta(minutes=1)


def group_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def classify_payload(value: bytes | None) -> tuple[str | None, dict | None]:
    """Return the rejection reason (None if valid) and the parsed payload (None unless it is a JSON object)."""
    if not value:
        return "empty", None
    try:
        payload = json.loads(value.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return "bad_utf8", None
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict):
        return "not_object", None
    if not payload.keys() >= set(MATCH_KEY):
        return "missing_key", payload
    return (
        None if type(payload.get("processed", 0)) is int else "bad_counter"
    ), payload


def parse_records(deliveries: Iterable[dict]) -> list[dict]:
    def to_string(value: object) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    records = []
    for row in deliveries:
        reason, payload = classify_payload(row["value"])
        if reason is None:
            record = {
                name: row[name]
                for name in ("type", "message_id", "publish_ts", "received_ts")
            }
            record["person_id"] = to_string(payload.get(f"{row['type']}_id", ""))
            for name in (
                "timestamp",
                "name",
                "phone",
                "category",
                "message",
                *MATCH_KEY,
            ):
                record[name] = to_string(payload.get(name, ""))
            for name in ("latitude", "longitude"):
                record[name] = (
                    float(payload[name])
                    if type(payload.get(name)) in (int, float)
                    else None
                )
            records.append(record | {"processed": payload.get("processed", 0)})
    return records


def key_of(record: dict) -> tuple:
    return tuple(record[name] for name in MATCH_KEY)


def _iter_waiting_by_minute(
    records: Iterable[dict], max_attempts: int
) -> Iterator[tuple[datetime, list[dict], list[dict]]]:
    """Yield (minute, pending requests, pending offers) per match key. Setting ``fate`` on a record dequeues it."""
    for key_records in group_by(records, key_of).values():
        by_minute = group_by(
            key_records,
            lambda record: to_naive_utc(record["publish_ts"]).replace(
                second=0, microsecond=0
            ),
        )
        pending = []
        while by_minute or pending:
            minute = minute + MINUTE if pending else min(by_minute)
            pending += by_minute.pop(minute, [])
            for record in pending:
                record.update(attempts=record.get("attempts", 0) + 1, minute=minute)
            yield minute, *(
                [record for record in pending if record["type"] == side]
                for side in (REQUEST, OFFER)
            )
            pending = [
                r
                for r in pending
                if "fate" not in r and r["processed"] + r["attempts"] < max_attempts
            ]


def compute_outcomes(records: Iterable[dict], max_attempts: int = 7) -> list[dict]:
    """Return each record with its outcome (``fate``), last ``minute``, ``attempts`` and ``partners``."""
    records = [dict(record) for record in records]
    for _, requests, offers in _iter_waiting_by_minute(records, max_attempts):
        for side_records, partners in ((requests, offers), (offers, requests)):
            for record in side_records if partners else ():
                record.update(fate="matched", partners=partners)
    return [{"fate": "expired", "partners": []} | record for record in records]


def compute_assignments(records: Iterable[dict]) -> list[tuple]:
    deduplicated = {}
    for record in sorted(records, key=lambda record: record["received_ts"]):
        deduplicated.setdefault((record["type"], record["message_id"]), dict(record))
    queue = sorted(
        (r for r in deduplicated.values() if None not in key_of(r)),
        key=lambda r: (r["publish_ts"], r["message_id"]),
    )
    assignments = []
    for minute, requests, offers in _iter_waiting_by_minute(queue, 7):
        for request, offer in zip(requests, offers, strict=False):
            request["fate"] = offer["fate"] = "matched"
            assignments.append(
                (request["message_id"], offer["message_id"], minute, *key_of(request))
            )
    return assignments


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - component
        components.append(component)
    return components


def page_rank(edges: set[tuple], iterations: int = 20) -> dict:
    out_edges = group_by(edges, lambda edge: edge[0])
    nodes = {node for edge in edges for node in edge}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_edges
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target in edges:
            contributions[target] += scores[source] / len(out_edges[source])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * total
            for node, total in contributions.items()
        }
    return scores


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(q - p) / 2) ** 2 for p, q in zip(a, b, strict=True)
    )
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                min(
                    1,
                    hav_lat
                    + math.cos(math.radians(a[0]))
                    * math.cos(math.radians(b[0]))
                    * hav_lon,
                )
            )
        )
    )


def on_globe(latitude: float | None, longitude: float | None) -> bool:
    return (
        latitude is not None
        and longitude is not None
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def city_centres(cities: Iterable[dict]) -> dict[str, tuple[float, float]]:
    coords_by_city = {
        row["city"]: (row["latitude"], row["longitude"]) for row in cities
    }
    return {
        city: coords
        for city, coords in coords_by_city.items()
        if on_globe(*coords) and coords != (0, 0)
    }
