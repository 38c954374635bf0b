"""Test model accuracy on held-out data and check for temporal data leakage."""

import re
from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import cycle, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aidmatch.models import depots, necessity, themes
from aidmatch.plans import models
from aidmatch.schemas import OFFER, REQUEST, UNMATCHED
from tests import by_hand
from tests.build import time_at, make_df, read_rows, write_tables


def get_test_start_date(requests: list[dict]) -> date:
    return max(request["created_ts"] for request in requests).date() - timedelta(days=6)


def get_test_period_requests(requests: list[dict]) -> dict[int, dict]:
    test_start = get_test_start_date(requests)
    return {
        request["request_id"]: request
        for request in requests
        if request["created_ts"].date() >= test_start
    }


@pytest.fixture(scope="module")
def risks(spark, sample_dir) -> pd.DataFrame:
    return models.predict_expiry(spark, sample_dir).toPandas()


def test_expiry_risk_meets_auc_threshold(risks):
    expired_count = risks.expired.sum()
    matched_count = (~risks.expired).sum()
    auc = (
        risks.risk.rank()[risks.expired].sum() - expired_count * (expired_count + 1) / 2
    ) / (expired_count * matched_count)
    assert auc >= 0.75


def test_every_holdout_request_has_correct_label_and_valid_risk(spark, awkward_dir):
    requests = read_rows(awkward_dir, "feed_requests")
    offers = read_rows(awkward_dir, "feed_offers")
    sides = ((REQUEST, requests), (OFFER, offers))
    records = [
        row | {"type": side, "publish_ts": row["created_ts"], "processed": 0}
        for side, rows in sides
        for row in rows
    ]
    outcomes_by_id = get_test_period_requests(
        [
            record
            for record in by_hand.compute_outcomes(records)
            if record["type"] == REQUEST
        ]
    )
    predictions = models.predict_expiry(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (request_id, record["fate"] == "expired")
        for request_id, record in outcomes_by_id.items()
    )
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_risk_does_not_depend_on_future_rows(spark, sample_dir, tmp_path, risks):
    requests = read_rows(sample_dir, "feed_requests")
    offers = read_rows(sample_dir, "feed_offers")
    holdout_requests = sorted(
        get_test_period_requests(requests).values(),
        key=lambda request: request["created_ts"],
    )
    early_requests = holdout_requests[: len(holdout_requests) // 2]
    cutoff_ts = early_requests[-1]["created_ts"]
    future_offers = [
        request | {"offer_id": -n, "created_ts": cutoff_ts + timedelta(microseconds=1)}
        for n, request in enumerate(early_requests)
    ]
    modified_offers = [
        offer for offer in offers if offer["created_ts"] <= cutoff_ts
    ] + future_offers
    recomputed_risks = models.predict_expiry(
        spark,
        write_tables(tmp_path, feed_requests=requests, feed_offers=modified_offers),
    ).toPandas()
    before, after = (
        pdf.set_index("request_id").risk[
            [request["request_id"] for request in early_requests]
        ]
        for pdf in (risks, recomputed_risks)
    )
    assert np.allclose(before, after, atol=1e-9)


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_requests=[{"request_id": 1, "created_ts": time_at()}],
        feed_offers=[],
    )
    assert models.predict_expiry(spark, data_dir).collect() == [(1, True, 0.5)]


def test_suggestions_meet_accuracy_threshold(spark, sample_dir):
    suggestions = models.suggest_necessity(spark, sample_dir).dropna().toPandas()
    assert (suggestions.suggested == suggestions.necessity).mean() >= 0.8


def test_suggestions_depend_only_on_training_data_and_message_text(
    spark, awkward_dir, tmp_path
):
    requests = read_rows(awkward_dir, "feed_requests")
    holdout_requests = {
        request_id: request
        for request_id, request in get_test_period_requests(requests).items()
        if request["message"]
    }
    for request in holdout_requests.values():
        request["necessity"] = "new this week"
    suggestions = models.suggest_necessity(
        spark, write_tables(tmp_path, feed_requests=requests)
    ).collect()
    assert sorted(row.request_id for row in suggestions) == sorted(holdout_requests)
    assert all(
        row.suggested not in (None, "new this week") and 0 <= row.confidence <= 1
        for row in suggestions
    )
    suggestions_by_message = by_hand.group_by(
        suggestions, lambda row: holdout_requests[row.request_id]["message"].lower()
    )
    assert all(
        len({row[2:] for row in rows}) == 1 for rows in suggestions_by_message.values()
    )


@pytest.mark.parametrize(
    ("history", "answer"), [([], (None, 0.0)), (["palas"], ("palas", 1.0))]
)
def test_suggestions_with_minimal_training_data(spark, tmp_path, history, answer):
    requests = [
        {
            "request_id": 0,
            "created_ts": time_at(),
            "message": "una pala",
            "necessity": label,
        }
        for label in history
    ]
    requests.append({"request_id": 1, "created_ts": time_at(20_000), "message": "¿?"})
    assert models.suggest_necessity(
        spark, write_tables(tmp_path, feed_requests=requests)
    ).collect() == [(1, None, *answer)]


def test_classifier_uses_every_word_with_large_vocabulary_and_many_labels(
    spark, tmp_path
):
    word_col = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    requests_df = spark.range(300_000).select(
        word_col.alias("message"),
        (F.col("id") % 5_000).cast("string").alias("necessity"),
    )
    necessity.train(requests_df, f"{tmp_path}/model")
    assert (
        necessity.suggest(requests_df, f"{tmp_path}/model")
        .where("suggested = necessity")
        .count()
        == 300_000
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(
        (request["city"], request["created_ts"].date())
        for request in read_rows(sample_dir, "feed_requests")
    )
    forecasts = models.forecast_demand(spark, sample_dir).collect()
    baseline_sse = sum(
        (row.actual - counts[row.city, row.day - timedelta(days=7)]) ** 2
        for row in forecasts
    )
    assert (
        sum((row.actual - row.forecast) ** 2 for row in forecasts) < 0.8 * baseline_sse
    )


def test_forecast_covers_known_cities_and_ignores_holdout_data(
    spark, awkward_dir, tmp_path
):
    requests = read_rows(awkward_dir, "feed_requests")
    test_start = get_test_start_date(requests)
    counts = Counter(
        (request["city"], request["created_ts"].date()) for request in requests
    )
    test_days = [test_start + timedelta(days=n) for n in range(7)]
    known_cities = {city for city, day in counts if day < test_start} - {None}
    forecasts = sorted(models.forecast_demand(spark, awkward_dir).collect())
    assert [row[:3] for row in forecasts] == sorted(
        (city, day, counts[city, day]) for city in known_cities for day in test_days
    )
    assert all(0 <= row.forecast < np.inf for row in forecasts)

    inflated_data_dir = write_tables(
        tmp_path,
        feed_requests=requests + list(get_test_period_requests(requests).values()) * 5,
    )
    assert [
        row.forecast
        for row in sorted(models.forecast_demand(spark, inflated_data_dir).collect())
    ] == pytest.approx([row.forecast for row in forecasts])


def validate_site_clusters(sites: list, points: np.ndarray) -> float:
    """Check site numbering, cluster sizes and centroids. Return the ratio of within-cluster to total variance."""
    sites = sorted(sites)
    assert [row.site for row in sites] == list(
        range(1, min(20, len(np.unique(points, axis=0))) + 1)
    )
    assert [row[1:3] for row in sites] == sorted(row[1:3] for row in sites)
    squared_distances = (
        (points[:, None] - np.array([row[1:3] for row in sites])) ** 2
    ).sum(axis=2)
    for row in sites:
        cluster_points = points[squared_distances.argmin(axis=1) == row.site - 1]
        assert (
            row.requests == len(cluster_points) > 0
            and np.linalg.norm(cluster_points.mean(axis=0) - row[1:3]) <= 0.01
        )
    return squared_distances.min(axis=1).sum() / (
        ((points - points.mean(axis=0)) ** 2).sum() or 1
    )


def test_depots_are_close_to_unmatched_requests(spark, data_dir):
    centres = by_hand.city_centres(read_rows(data_dir, "cities"))
    rows = [
        row
        for row in read_rows(data_dir, "unmatched_history")
        if row["type"] == REQUEST and row["city"] in centres
    ]
    coordinates = np.array(
        [(row["affected_latitude"], row["affected_longitude"]) for row in rows],
        dtype=float,
    )
    points = coordinates[
        (np.abs(coordinates - [centres[row["city"]] for row in rows]) <= 0.05).all(
            axis=1
        )
    ]
    assert (
        validate_site_clusters(models.depot_sites(spark, data_dir).collect(), points)
        <= 0.03
    )


@pytest.mark.parametrize(
    ("distinct", "apart"), [(1, 1.0), (7, 0.1), (7, 1e-9), (25, 1e-7)]
)
def test_clustering_handles_few_or_near_duplicate_points(spark, distinct, apart):
    points = [(39.1 + n * apart, -0.1) for n in range(distinct)] * 3
    sites = depots.choose_sites(
        spark.createDataFrame(points, "latitude DOUBLE, longitude DOUBLE")
    ).collect()
    assert validate_site_clusters(sites, np.array(points)) <= 0.03


def test_sample_theme_counts_match_document_frequency(spark, sample_dir):
    expired = read_rows(sample_dir, "unmatched_history")
    texts = [
        row["message"].lower()
        for row in expired
        if row["type"] == REQUEST and row["message"]
    ]
    theme_rows = models.unmet_message_themes(spark, sample_dir).collect()
    assert {row.kind for row in theme_rows} == {
        "listed_need",
        "unlisted_need",
        "filler",
    }
    for row in theme_rows:
        theme_pattern = re.compile(rf"\b{re.escape(row.theme)}\b")
        assert row.requests == sum(
            bool(theme_pattern.search(text)) for text in texts if row.theme in text
        )
        assert row.share == pytest.approx(row.requests / len(texts))


# Synthetic messages consist of a prefix, an item, an address and an optional greeting.
NECESSITY_BY_ITEM = {
    "pan de molde": "comida",
    "leche sin lactosa": "comida",
    "botas altas": "botas",
    "insulina": "medicinas",
}
MESSAGE_PREFIXES = ("Pedimos", "URGENTE:", "Buscamos", "Falta")
ADDRESSES = ("en la plaza del pozo", "tras el molino viejo", "en la ronda baja")


def build_item_requests(item: str, necessities: Sequence[str]) -> list[dict]:
    parts = product(
        MESSAGE_PREFIXES,
        ADDRESSES,
        ("", ". Mil gracias.", "!" + " ..." * 9000 + " Ánimo"),
    )
    return [
        {"message": f"{prefix} {item} {address}{greeting}", "necessity": label}
        for (prefix, address, greeting), label in zip(parts, cycle(necessities))
    ]


def build_baseline_requests() -> list[dict]:
    listed_requests = [
        row
        for item, label in NECESSITY_BY_ITEM.items()
        for row in build_item_requests(item, [label])
    ]
    return listed_requests + build_item_requests(
        "cualquier apoyo", list(NECESSITY_BY_ITEM.values())
    )


def test_unlisted_needs_are_classified_separately_from_greetings_and_addresses(spark):
    rows = build_baseline_requests() + build_item_requests(
        "una silla de ruedas", list(NECESSITY_BY_ITEM.values())
    )
    rows += [{"message": text} for text in (None, "", "?", "de la", "una sola vez")]
    row_by_theme = {
        row.theme: row
        for row in themes.find_themes(make_df(spark, rows, UNMATCHED)).collect()
    }
    themes_by_kind = by_hand.group_by(
        row_by_theme, lambda theme: row_by_theme[theme].kind
    )
    assert {
        theme: row_by_theme[theme].necessity for theme in themes_by_kind["listed_need"]
    } == NECESSITY_BY_ITEM
    assert set(themes_by_kind["unlisted_need"]) == {
        "silla de ruedas",
        "cualquier apoyo",
    }
    greetings = {"pedimos", "urgente", "buscamos", "falta", "mil gracias", "ánimo"}
    assert set(themes_by_kind["filler"]) == greetings | {
        "plaza del pozo",
        "molino viejo",
        "ronda baja",
    }
    assert (row_by_theme["ánimo"].requests, row_by_theme["ánimo"].share) == (
        72,
        pytest.approx(72 / 219),
    )


def test_only_new_need_is_reported_as_emerging(spark):
    recent_df = make_df(
        spark,
        build_baseline_requests()
        + build_item_requests("un generador", list(NECESSITY_BY_ITEM.values())),
        UNMATCHED,
    )
    emerging_themes = themes.find_emerging_themes(
        recent_df, make_df(spark, build_baseline_requests(), UNMATCHED)
    ).collect()
    assert emerging_themes == [
        ("generador", "unlisted_need", 36, 0, pytest.approx(36 / 216 * 181))
    ]
