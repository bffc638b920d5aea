"""Model tests using held-out data and injected synthetic patterns."""

import json
import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from logloom import models
from logloom.plans import learning
from logloom.schemas import HOST_LABELS, schema_of
from logloom.sources import read_table
from tests.awkward import SECONDS_PER_DAY
from tests.support import (
    assert_same_rows,
    timestamp_at,
    connect_duckdb,
    make_log_df,
    make_request,
    rows,
    table,
)


@pytest.fixture(scope="module")
def archive(spark, large_data):
    return read_table(spark, large_data, "request_archive")


@pytest.fixture(scope="module")
def labels(spark, large_data):
    return read_table(spark, large_data, "host_labels")


def test_classifier_detects_robots_among_held_out_hosts(archive, labels):
    result = models.classify_robots(archive, labels)
    scores = result.scores.toPandas()
    assert dict(zip(scores.host, scores.requests, strict=True)) == dict(
        archive.where("host <> ''").groupBy("host").count().collect()
    )
    assert scores.robot_score.between(0, 1).all()
    assert (scores.predicted_robot == (scores.robot_score >= 0.5)).all()

    holdout = scores.merge(labels.where("held_out AND is_robot IS NOT NULL").toPandas())
    robot_scores, human_scores = (
        holdout.robot_score[holdout.is_robot == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(robot_scores[:, None] - human_scores).mean() + 1) / 2
    assert auc >= 0.9
    assert result.quality.area_under_roc == pytest.approx(auc)
    assert (result.quality.robots, result.quality.people) == (
        len(robot_scores),
        len(human_scores),
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_data):
    log, labels = (
        read_table(spark, sample_data, name)
        for name in ("request_archive", "host_labels")
    )
    flipped = labels.withColumn("is_robot", col("is_robot") != col("held_out"))
    original_scores, flipped_scores = (
        dict(models.classify_robots(log, df).scores["host", "robot_score"].collect())
        for df in (labels, flipped)
    )
    assert flipped_scores == pytest.approx(original_scores, abs=1e-9)


def test_reloaded_model_produces_same_scores(spark, sample_data, tmp_path):
    log, labels = (
        read_table(spark, sample_data, name)
        for name in ("request_archive", "host_labels")
    )
    result = models.classify_robots(log, labels)
    result.model.save(str(tmp_path / "model"))
    rescored = models.score_robots(
        log, LogisticRegressionModel.load(str(tmp_path / "model"))
    )
    assert_same_rows(rescored.collect(), result.scores.collect())


def test_named_queries_save_evaluation_metrics(spark, sample_data, tmp_path):
    learning.robot_host_classifier(spark, sample_data, str(tmp_path / "a"))
    learning.hourly_traffic_forecast(spark, sample_data, str(tmp_path / "b"))
    robot_metrics, forecast_metrics = (
        json.loads((tmp_path / name / "evaluation.json").read_text()) for name in "ab"
    )
    assert robot_metrics["area_under_roc"] > 0.85
    assert (
        forecast_metrics["mean_absolute_error"]
        < forecast_metrics["constant_mean_absolute_error"]
    )


def test_single_class_labels_produce_constant_scores(spark):
    log = make_log_df(
        spark,
        [make_request("a"), make_request("b", None, "/robots.txt"), make_request("c")],
    )
    label_rows = [
        ("a", True, False),
        ("b", False, True),
        ("c", None, False),
        ("absent", False, False),
    ]
    result = models.classify_robots(log, table(spark, label_rows, HOST_LABELS))
    assert result.model is None
    assert rows(result.scores) == [(host, 1, 1.0, True) for host in "abc"]


def test_clusters_are_compact_and_converged(archive, large_data):
    hosts = (
        models.host_behaviour_clusters(archive)
        .toPandas()
        .set_index("host")
        .sort_index()
    )
    cluster_ids = hosts.pop("cluster")
    sql = """
        SELECT ln(count(*)), count(DISTINCT endpoint) / count(*), avg((status = 404)::INT), avg((content_size = 0)::INT)
        FROM request_archive WHERE host <> '' GROUP BY host ORDER BY host
    """
    np.testing.assert_allclose(hosts, connect_duckdb(large_data).sql(sql).fetchall())

    points = (hosts - hosts.mean()) / hosts.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(cluster_ids).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert sorted(set(cluster_ids)) == list(range(5))
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), cluster_ids].sum()
        <= 0.5 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, kinds):
    log = make_log_df(
        spark,
        [
            make_request(f"h{n}", status=(200, 404)[n % kinds])
            for n in range(6)
            for _ in range(3)
        ],
    )
    result = models.host_behaviour_clusters(log)
    assert (
        result.select("cluster").distinct().count()
        == result.drop("host").distinct().count()
        == kinds
    )


def test_forecast_outperforms_constant_baseline(archive):
    result = models.forecast_hourly_traffic(archive)
    hours = result.hours.toPandas().set_index("hour_start").sort_index()
    counts = (
        archive.select("time")
        .dropna()
        .toPandas()
        .set_index("time")
        .resample("h")
        .size()
    )
    history, test_week = counts[:-168], counts[-168:]
    assert hours.actual.to_dict() == test_week.to_dict()
    assert result.error == pytest.approx((hours.actual - hours.forecast).abs().mean())
    assert result.constant_error == pytest.approx(
        (test_week - history.mean()).abs().mean()
    )
    assert result.error <= 0.7 * result.constant_error


def test_forecast_learns_seasonality_and_ignores_spike_and_test_week(spark):
    def typical_counts(day):
        return {9: 2, 15: 4} if day % 7 < 5 else {9: 1, 15: 2}

    history = [
        make_request(seconds=day * SECONDS_PER_DAY + hour * 3600)
        for day in range(21)
        for hour, count in typical_counts(day).items()
        for _ in range(count * (50 if day == 3 else 1))
    ]
    result = models.forecast_hourly_traffic(
        make_log_df(spark, history + [make_request(seconds=27 * SECONDS_PER_DAY)] * 999)
    )
    expected = {
        timestamp_at(day * SECONDS_PER_DAY + hour * 3600): typical_counts(day).get(
            hour, 0
        )
        for day in range(21, 28)
        for hour in range(24)
    }
    assert dict(result.hours["hour_start", "forecast"].collect()) == pytest.approx(
        expected
    )


def test_forecast_is_robust_to_old_outlier_timestamp(spark):
    log = make_log_df(
        spark,
        [make_request(seconds=day * SECONDS_PER_DAY) for day in (-9000, *range(100))],
    )
    assert models.forecast_hourly_traffic(log).error == pytest.approx(0)


def test_forecast_uses_oldest_months_of_history(spark):
    def forecast_daily_volume(first_day):
        days = [
            day for day in range(first_day, 307) for _ in range(3 if day < 200 else 1)
        ]
        hours = models.forecast_hourly_traffic(
            make_log_df(
                spark, [make_request(seconds=day * SECONDS_PER_DAY) for day in days]
            )
        ).hours
        return hours.agg(F.sum("forecast")).first()[0] / 7

    assert (
        forecast_daily_volume(first_day=200),
        forecast_daily_volume(first_day=0),
    ) == pytest.approx((1, 3))


def test_forecast_is_robust_to_long_traffic_gap(spark):
    log = make_log_df(
        spark,
        [
            make_request(seconds=day * SECONDS_PER_DAY)
            for day in (*range(300), *range(350, 357))
        ],
    )
    assert models.forecast_hourly_traffic(log).error == pytest.approx(0)


def test_forecast_without_history_is_zero(spark):
    hours = rows(
        models.forecast_hourly_traffic(
            make_log_df(spark, [make_request(), make_request(seconds=None)])
        ).hours
    )
    assert hours == [
        (timestamp_at(hour * 3600), int(hour == 0), 0.0) for hour in range(-144, 24)
    ]


def test_injected_attacks_have_highest_anomaly_scores(spark):
    # Both the normal traffic and the attacks are synthetic.
    rng = random.Random(8)
    normal_traffic = [
        make_request(
            f"h{host}",
            host * 500 + rng.randrange(400),
            f"/p{rng.randrange(40)}",
            rng.choice([200] * 30 + [404]),
        )
        for host in range(300)
        for _ in range(rng.randint(1, 25))
    ]
    attacks = [
        *[make_request("scanner", 20 * n, f"/probe{n}", 404) for n in range(30)],
        *[make_request("guesser", 20 * n, "/login", 401) for n in range(30)],
        *[make_request("leech", 20 * n, f"/dump{n}", size=10**9) for n in range(10)],
    ]
    top = (
        models.unusual_host_days(make_log_df(spark, normal_traffic + attacks))
        .orderBy(desc("anomaly_score"))
        .take(3)
    )
    reasons = {row.host: row.reason for row in top if row.is_unusual}
    assert reasons == {
        "scanner": "not_found_share",
        "guesser": "refusals_share",
        "leech": "gigabytes",
    }


def test_high_volume_day_is_more_anomalous_for_low_volume_host(spark):
    volumes = {f"h{n}": [2 + n % 30] * 4 for n in range(90)} | {
        "steady": [30] * 4,
        "woken": [2, 2, 2, 30],
    }
    requests = [
        make_request(host, day * SECONDS_PER_DAY)
        for host in volumes
        for day, n in enumerate(volumes[host])
        for _ in range(n)
    ]
    top = (
        models.unusual_host_days(make_log_df(spark, requests))
        .orderBy(desc("anomaly_score"))
        .first()
    )
    assert (top.host, top.requests, top.reason) == ("woken", 30, "surge")


def test_unsupervised_anomaly_detection_mostly_flags_robots(archive, labels):
    days = models.unusual_host_days(archive).join(labels, "host")
    robot_share = dict(
        days.groupBy("is_unusual").agg(avg(col("is_robot").cast("int"))).collect()
    )
    assert robot_share[True] > 0.8 > 0.3 > robot_share[False]


def test_templates_replace_variable_segments_and_preserve_structure(spark):
    names = ["".join(letters) for letters in product("abcde", repeat=2)]
    expected = {
        **{f"/users/{name}/posts": "/users/{name}/posts" for name in names},
        **{f"/users/{name}/likes": "/users/{name}/likes" for name in names},
        **{
            f"/news/{2000 + n}/story-{n}.html": "/news/{number}/{id}.html"
            for n in range(20)
        },
        "/search?q=a&page=2": "/search?page={value}&q={value}",
        "/search?page=9&q=/b?c": "/search?page={value}&q={value}",
        **{
            endpoint: endpoint
            for endpoint in ("", "/", "//", "*", "/about.html", "/users/")
        },
    }
    typos = {
        "/usres/aa/posts": "/{name}/{name}/{name}",
        "/news/2001/story-1.hmtl": "/news/{number}/{id}",
    }
    counts = [(endpoint, 100) for endpoint in expected] + [
        (endpoint, 1) for endpoint in typos
    ]
    result = models.with_template(
        table(spark, counts, schema_of(endpoint="string", requests="long"))
    )
    assert dict(result["endpoint", "template"].collect()) == expected | typos


@pytest.mark.parametrize("slug_requests", [1, 60])
def test_templates_preserve_frequent_names_among_many_slugs(spark, slug_requests):
    assets = [
        f"/static/{name}.gif"
        for name in "logo icons banner arrow dot line star cart user menu".split()
    ]
    slugs = [
        f"/static/{''.join(letters)}.gif" for letters in product("bcdfg", repeat=4)
    ]
    counts = [(endpoint, 1000) for endpoint in assets] + [
        (endpoint, slug_requests) for endpoint in slugs
    ]
    result = models.with_template(
        table(spark, counts, schema_of(endpoint="string", requests="long"))
    )
    expected = {endpoint: endpoint for endpoint in assets} | dict.fromkeys(
        slugs, "/static/{name}.gif"
    )
    assert dict(result["endpoint", "template"].collect()) == expected


def test_rare_templates_merge_into_nearest_frequent_parent(spark):
    rare_paths = (
        [f"/docs/1/2?{key}=1" for key in "abcde"]
        + [f"/docs{'/1' * n}" for n in range(3, 8)]
        + ["/x", "*"]
    )
    log = make_log_df(
        spark,
        [make_request(endpoint=endpoint) for endpoint in ["/docs/7"] * 9 + rare_paths],
    )
    request_counts = dict(
        models.endpoint_templates(log)["template", "requests"].collect()
    )
    assert request_counts == {
        "/docs/{number}": 9,
        "/docs/{number}/{other}": 5,
        "/docs/{other}": 5,
        "{other}": 2,
    }


def test_templates_reduce_cardinality_and_preserve_totals(archive):
    templates = models.endpoint_templates(archive).toPandas()
    totals = archive.selectExpr(
        "count(DISTINCT endpoint)",
        "count(*)",
        "sum(content_size)",
        "count_if(status = 404)",
    )
    assert [
        tuple(templates[["endpoints", "requests", "bytes", "not_found"]].sum())
    ] == rows(totals)
    assert templates.template.is_unique
    assert (templates.requests < 5).sum() <= 1
    assert 20 < len(templates) < templates.endpoints.sum() / 20
