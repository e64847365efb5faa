import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.models import forecast, robots, routing, segments, unusual
from logtide.plans import learning
from logtide.plans.common_sql import window
from logtide.sources.archive import read_events, read_table
from tests.support import (
    NOON,
    noon_plus,
    make_event,
    make_events_df,
    get_executed_plan,
    make_df,
    query_archive,
    rows,
    sorted_rows,
    write_archive,
)


def read_first_report(spark, folder):
    return learning.read_report(spark, f"{folder}/000001")


def test_forecast_beats_seasonal_naive_baseline(spark, medium_archive, folder):
    counts_sql = f"SELECT (status // 100) || 'xx', {window(minutes=60)}, count(*) FROM access_events GROUP BY 1, 2"
    actual = {
        (status_class, hour): count
        for status_class, hour, count in query_archive(medium_archive, counts_sql)
    }

    predictions = rows(learning.forecast_status_traffic(spark, medium_archive, folder))

    error = sum(
        abs(value - actual.get((status_class, hour), 0))
        for status_class, hour, value in predictions
    )
    baseline = {
        (status_class, hour + timedelta(7)): count
        for (status_class, hour), count in actual.items()
        if hour
    }
    baseline_error = sum(
        abs(baseline.get(row[:2], 0) - actual.get(row[:2], 0)) for row in predictions
    )
    assert (
        len({row[:2] for row in predictions}) == 840
        and min(value for *_, value in predictions) >= 0
    )
    assert error < baseline_error
    assert read_first_report(spark, folder) == {
        "forecast_error": pytest.approx(error),
        "baseline_error": baseline_error,
    }


def test_forecast_learns_weekly_seasonality_and_ignores_spikes_and_future_events(spark):
    history = [
        make_event(noon_plus(hours=hour))
        for hour in range(-24 * 24, 0)
        for _ in range(1 if hour // 24 % 7 == 2 else 2)
    ]
    hourly = forecast.hourly_counts(
        make_events_df(
            spark, history + [make_event(noon_plus(hours=-30)), make_event(NOON)] * 300
        ),
        NOON,
    )
    predictions = sorted_rows(
        forecast.forecast_week(hourly).filter("status_class = '2xx'"),
        "hour",
        "forecast",
    )
    assert predictions == [(hour, 1 if hour // 24 == 2 else 2) for hour in range(168)]


def test_robot_classifier_is_accurate_on_holdout_set(spark, medium_archive, folder):
    scores = rows(learning.classify_robot_clients(spark, medium_archive, folder))
    assert all(
        0 <= score <= 1 and is_robot == (score >= 0.5) for _, score, is_robot in scores
    )
    predicted = {client: is_robot for client, _, is_robot in scores}
    assert [(len(scores),)] == query_archive(
        medium_archive, "SELECT count(DISTINCT client_ip) FROM access_events"
    )
    labels = query_archive(
        medium_archive, "SELECT client_ip, is_robot FROM client_labels WHERE holdout"
    )
    recalls = [
        np.mean(
            [
                predicted[client] == target
                for client, label in labels
                if label == target and client in predicted
            ]
        )
        for target in (True, False)
    ]
    assert read_first_report(spark, folder)["balanced_accuracy"] == pytest.approx(
        np.mean(recalls)
    )
    assert np.mean(recalls) >= 0.85


def test_behaviour_counts_are_aggregated_per_client_not_per_path_or_window(spark):
    plan = get_executed_plan(
        robots.build_behaviour_features(
            make_events_df(spark, [make_event(), make_event(noon_plus(10), path="/b")])
        )
    )
    assert "Expand" not in plan
    assert set(
        re.findall(
            r"keys=\[(.*?)#\d+\], functions=.*partial_count.*partial_count", plan
        )
    ) == {"client_ip"}


def test_behaviour_features_count_distinct_paths_and_windows(spark):
    pre_epoch_offset = -30_000_000
    minutes = [
        start + step for start in (0, pre_epoch_offset) for step in range(0, 1500, 5)
    ]
    periodic_events = [
        make_event(noon_plus(minute), "a", f"/{minute % 3}") for minute in minutes
    ]
    events = [
        *periodic_events,
        *periodic_events[:199],
        make_event(None, "a", None, 404),
        make_event(None, "b", None, None),
        make_event(NOON, None),
    ]
    features_by_client = {
        client: list(features)
        for client, features in robots.build_behaviour_features(
            make_events_df(spark, events)
        ).collect()
    }
    assert features_by_client == {
        "a": pytest.approx(
            [
                *np.log1p([800, 3, 300]),
                3 / 800,
                300 / 800,
                24,
                *[0] * 8,
                1 / 800,
                1 / 800,
            ]
        ),
        "b": pytest.approx([np.log1p(1), *[0] * 15]),
    }


def test_holdout_labels_do_not_leak_into_training(spark):
    features = robots.build_behaviour_features(
        make_events_df(
            spark, [make_event(client_ip="a"), make_event(None, "b", None, None)]
        )
    )
    model = robots.fit(
        features,
        make_df(spark, "client_labels", [("a", True, False), ("b", False, True)]),
    )
    assert sorted_rows(robots.score(features, model)) == [
        ("a", 0.0, False),
        ("b", 0.0, False),
    ]
    questions = make_df(
        spark,
        "operator_questions",
        [(1, "top 5", "top_ips", True), (2, "top 5", "other", False)],
    )
    assert (
        rows(
            routing.predict_routes(questions, *routing.fit(questions)),
            "predicted_metric",
        )
        == [("none",)] * 2
    )


def test_question_routing_is_accurate_on_holdout_set(spark, medium_archive, folder):
    predicted = dict(
        rows(learning.classify_question_metric(spark, medium_archive, folder))
    )
    questions = query_archive(
        medium_archive,
        "SELECT question_id, question, metric_label, holdout FROM operator_questions",
    )
    accuracy = np.mean(
        [
            predicted[question_id] == label
            for question_id, _, label, holdout in questions
            if holdout and label
        ]
    )
    assert read_first_report(spark, folder)["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 0.9
    assert {
        predicted[question_id] for question_id, text, *_ in questions if not text
    } == {"none"}


def test_routing_ignores_case_and_surrounding_spaces(spark, medium_archive):
    questions = read_table(spark, medium_archive, "operator_questions")
    padded_uppercase = questions.withColumn(
        "question", F.concat(F.lit("  "), F.upper("question"), F.lit(" "))
    )
    model = routing.fit(questions)
    expected, actual = (
        sorted_rows(routing.predict_routes(df, *model).drop("question"))
        for df in (questions, padded_uppercase)
    )
    assert expected == actual


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_k_means_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(30):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_clustering_cost_is_close_to_best_k_means_restart(
    spark, medium_archive, folder
):
    clients = query_archive(
        medium_archive,
        f"""SELECT client_ip, count(*), ln(1 + count(*)), ln(1 + count(DISTINCT path)),
                   ln(1 + count(DISTINCT {window()})), count(*) FILTER (status BETWEEN 400 AND 599) / count(*)
            FROM access_events WHERE client_ip IS NOT NULL AND event_time IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    points = np.array([client[2:] for client in clients])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    assignments = sorted_rows(learning.cluster_clients(spark, medium_archive, folder))

    assert [row[:2] for row in assignments] == [client[:2] for client in clients]
    clusters = np.array([row[2] for row in assignments])
    distances = squared_distances(
        points,
        np.array([points[clusters == cluster].mean(axis=0) for cluster in range(5)]),
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert distances[np.arange(len(points)), clusters].sum() <= 1.3 * best_k_means_cost(
        points
    )
    report = read_first_report(spark, folder)
    assert (
        report["sizes"] == np.bincount(clusters).tolist()
        and tuple(report["scaling"]) == segments.FEATURES
    )


def test_identical_clients_are_assigned_to_same_cluster(spark, tmp_path):
    archive = write_archive(
        tmp_path, access_events=[make_event(client_ip=client) for client in "abc"]
    )
    assert sorted_rows(learning.cluster_clients(spark, archive)) == [
        (client, 1, 0) for client in "abc"
    ]


def test_window_scores_are_mahalanobis_distances_and_saved_model_reproduces_them(
    spark, odd_archive, folder
):
    windows = query_archive(
        odd_archive,
        f"""SELECT {window()}, count(*), ln(1 + count(*)), ln(1 + count(DISTINCT client_ip)),
                   ln(1 + count(DISTINCT path)), count(*) FILTER (status BETWEEN 400 AND 499) / count(*),
                   count(*) FILTER (status BETWEEN 500 AND 599) / count(*)
            FROM access_events WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    features = np.array([row[2:] for row in windows])
    centred = features - features.mean(axis=0)
    distances = np.sqrt(
        (centred @ np.linalg.pinv(np.cov(features.T, bias=True)) * centred).sum(axis=1)
    )
    expected = [
        (*row[:2], pytest.approx(distance)) for row, distance in zip(windows, distances)
    ]

    assert (
        sorted_rows(learning.score_unusual_windows(spark, odd_archive, folder))
        == expected
    )
    model = unusual.WindowModel(**read_first_report(spark, folder))
    assert (
        sorted_rows(
            unusual.score(
                unusual.build_window_features(read_events(spark, odd_archive)), model
            )
        )
        == expected
    )


@pytest.mark.parametrize("sizes, rank", [((3,), 0), ((3, 3, 3), 0), ((1, 2, 7, 9), 1)])
def test_zero_variance_directions_do_not_contribute_to_score(spark, sizes, rank):
    events = [
        make_event(noon_plus(10 * index), str(n), str(n))
        for index, size in enumerate(sizes)
        for n in range(size)
    ]
    windows = unusual.build_window_features(make_events_df(spark, events))
    scores = rows(unusual.score(windows, unusual.fit(windows)), "score")
    assert np.mean(np.square(scores)) == pytest.approx(rank)
