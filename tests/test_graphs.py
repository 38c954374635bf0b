import math
import random
from collections import Counter
from itertools import pairwise, product
from statistics import fmean

import pytest

from aidmatch.operators import graph
from aidmatch.plans import alerts, people
from tests import by_hand
from tests.build import read_rows
from tests.compare import assert_rows_equal


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1500)),
        *((2000, leaf) for leaf in range(2001, 2500)),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(3000, 3600), 2)) for _ in range(300)] * 2
    edges_df = spark.createDataFrame(
        [*edges, (1, None), (None, 2000)], "a BIGINT, b BIGINT"
    )
    actual = by_hand.group_by(
        graph.find_connected_components(edges_df).collect(), lambda row: row.leader
    )
    expected = by_hand.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(
        sorted(row.node for row in members) for members in actual.values()
    ) == sorted(map(sorted, expected))


def test_aid_networks(spark, data_dir):
    pairs = [
        (row["affected_phone"], row["volunteer_phone"])
        for row in read_rows(data_dir, "matched_history")
    ]
    networks = by_hand.connected_components(
        {phone for pair in pairs for phone in pair if phone}, filter(all, pairs)
    )
    assert_rows_equal(
        people.aid_networks(spark, data_dir),
        [
            (phone, min(network), len(network))
            for network in networks
            for phone in network
        ],
    )


def test_households(spark, data_dir):
    request_pairs = [
        (row["affected_no"], row["phone_number"])
        for row in read_rows(data_dir, "feed_requests")
    ]
    offer_pairs = [
        (row["volunteer_no"], row["phone_number"])
        for row in read_rows(data_dir, "feed_offers")
    ]
    pairs_by_phone = by_hand.group_by(
        {pair for pair in request_pairs + offer_pairs if None not in pair},
        lambda pair: pair[1],
    )
    edges = [
        (a, b)
        for pairs in pairs_by_phone.values()
        if len(pairs) <= 10
        for (a, _), (b, _) in product(pairs, pairs)
    ]
    request_counts = Counter(caller for caller, _ in request_pairs)
    households = by_hand.connected_components(
        {caller for caller, _ in request_pairs + offer_pairs} - {None}, edges
    )
    expected = [
        (
            caller,
            min(household),
            len(household),
            sum(request_counts[member] for member in household),
        )
        for household in households
        for caller in household
    ]
    assert_rows_equal(people.resolve_households(spark, data_dir), expected)


def test_alert_clusters(spark, data_dir):
    points = [
        (row["affected_latitude"], row["affected_longitude"])
        for row in read_rows(data_dir, "unmatched_history")
    ]
    cells = by_hand.group_by(
        (p for p in points if by_hand.on_globe(*p)),
        lambda p: (math.floor(p[0] * 500), math.floor(p[1] * 500)),
    )
    neighbor_edges = [
        ((y, x), (y + dy, x + dx))
        for y, x in cells
        for dy, dx in product((-1, 0, 1), repeat=2)
    ]
    expected = []
    for cluster in by_hand.connected_components(
        cells, (edge for edge in neighbor_edges if edge[1] in cells)
    ):
        cluster_points = [point for cell in cluster for point in cells[cell]]
        expected.append(
            (
                *min(cluster),
                len(cluster),
                len(cluster_points),
                *map(fmean, zip(*cluster_points, strict=True)),
            )
        )
    assert_rows_equal(alerts.alert_clusters(spark, data_dir), expected)


def test_helper_rank(spark, data_dir):
    pairs = {
        (row["affected_phone"], row["volunteer_phone"])
        for row in read_rows(data_dir, "matched_history")
    }
    edges = {
        (affected, volunteer)
        for affected, volunteer in pairs
        if affected and volunteer and affected != volunteer
    }
    in_degrees = Counter(volunteer for _, volunteer in edges)
    expected = [
        (phone, score, in_degrees[phone])
        for phone, score in by_hand.page_rank(edges).items()
    ]
    assert_rows_equal(people.helper_rank(spark, data_dir), expected)


@pytest.mark.parametrize("iterations", [1, 2, 6, 20])
def test_page_rank_runs_exact_number_of_iterations(spark, iterations):
    edges = {*pairwise(range(30)), (40, 41), (41, 40), (42, 40), (42, 3)}
    ranks_df = graph.page_rank(
        spark.createDataFrame(list(edges) * 2, "source INT, target INT"),
        iterations=iterations,
    )
    assert_rows_equal(
        ranks_df.select("node", "score"), by_hand.page_rank(edges, iterations).items()
    )
