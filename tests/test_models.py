"""Test ML jobs for held-out accuracy, data leakage and expected results on synthetic examples."""

import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from drawlake.models.accounts import CUT_OFF, account_behaviour_clusters, bot_classifier
from drawlake.models.anomalies import ip_anomaly_scores
from drawlake.models.clients import user_agent_families
from drawlake.models.submissions import stream_bot_scoring
from tests.comparison import sort_rows, collect_sorted, sql_rows
from tests.samples import change, change_records, line, log_records, write_tables


def area_under_curve(rows) -> float:
    bots, humans = (
        np.array([row.bot_score for row in rows if row.label is label])
        for label in (True, False)
    )
    return float(np.mean(np.sign(bots[:, None] - humans) / 2 + 0.5))


def test_classifier_meets_held_out_auc_threshold_and_saves_artifacts(
    spark, test_data, tmp_path
):
    scores = bot_classifier(spark, str(test_data / "sf0.1"), str(tmp_path)).collect()
    auc = area_under_curve([row for row in scores if row.split == "test"])
    assert auc >= 0.8
    assert all(0 <= row.bot_score <= 1 for row in scores)
    assert spark.read.parquet(str(tmp_path / "quality")).first().auc == pytest.approx(
        auc, abs=1e-3
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_classifier_scores_every_account_and_ignores_test_labels(
    spark, data_dir, tmp_path
):
    scores_df = bot_classifier(spark, data_dir)
    expected = sql_rows(
        data_dir,
        """-- uses: account_features, verdicts
        SELECT
            account_id,
            CASE WHEN is_bot IS NULL THEN 'unlabelled' ELSE if(year(reviewed_at) < 2025, 'train', 'test') END,
            is_bot
        FROM account_features LEFT JOIN verdicts USING (account_id)""",
    )
    assert collect_sorted(scores_df.drop("bot_score")) == sort_rows(expected)

    flipped_dir = shutil.copytree(data_dir, tmp_path / "flipped")
    reviews = pq.read_table(flipped_dir / "account_reviews.parquet" / "base.parquet")
    is_bot = pc.xor(
        reviews["is_bot"], pc.greater_equal(reviews["reviewed_at"], CUT_OFF)
    )
    pq.write_table(
        reviews.set_column(3, "is_bot", is_bot),
        flipped_dir / "account_reviews.parquet" / "base.parquet",
    )
    rerun_scores = dict(
        collect_sorted(
            bot_classifier(spark, str(flipped_dir)).select("account_id", "bot_score")
        )
    )
    assert rerun_scores == pytest.approx(
        dict(collect_sorted(scores_df.select("account_id", "bot_score"))), abs=1e-9
    )


def test_stream_scores_meet_auc_threshold_and_depend_only_on_request(
    spark, test_data, tmp_path
):
    data_dir = write_tables(tmp_path, test_data / "sf0.1")
    work_dir = str(tmp_path / "work")
    initial_scores = stream_bot_scoring(spark, data_dir, work_dir).collect()
    assert area_under_curve(initial_scores) >= 0.65

    new_records = log_records(
        line("one", 0, "this"),
        line("two", 0, "that"),
        line("one"),
        line("cut", request_body="{"),
    )
    scores_df = stream_bot_scoring(
        spark, write_tables(tmp_path, firewall_log=new_records), work_dir
    )
    score_by_trace = dict(collect_sorted(scores_df.select("trace_id", "bot_score")))
    assert score_by_trace["one"] == score_by_trace["two"] and all(
        0 <= score <= 1 for score in score_by_trace.values()
    )
    expected = sql_rows(
        data_dir,
        """-- uses: submissions, verdicts
        SELECT trace_id, account_id, is_bot FROM submissions LEFT JOIN verdicts USING (account_id)
        WHERE requested_at >= '2025-01-01'""",
    )
    assert collect_sorted(scores_df.drop("bot_score")) == sort_rows(expected)


def squared_distances(points, labels):
    """Return each point's squared distance to every centroid, and the index of its assigned cluster."""
    clusters, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2), assignments


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    rows = collect_sorted(account_behaviour_clusters(spark, data_dir))
    expected = sql_rows(
        data_dir,
        "-- uses: account_features\nFROM account_features WHERE request_count > 0",
    )
    assert [row[:6] for row in rows] == sort_rows(row[:6] for row in expected)
    log_features = np.log1p([row[1:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances, assignments = squared_distances(points, labels)
    assert (
        set(labels) == set(range(5))
        and np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    )

    rng, costs = np.random.default_rng(8), []
    for _ in range(100):
        trial_distances = ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2)
        for _ in range(20):
            trial_distances, _ = squared_distances(
                points, trial_distances.argmin(axis=1)
            )
        costs.append(trial_distances.min(axis=1).sum())
    assert distances[np.arange(len(assignments)), assignments].sum() <= 1.2 * min(costs)


def test_synthetic_attack_has_highest_anomaly_score(spark, test_data, tmp_path):
    attack = [
        line(f"attack{n}", n, f"victim{n}", "one-device", real_client_ip="203.0.113.66")
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path, test_data / "sf0.01", firewall_log=log_records(*attack)
    )
    scores = ip_anomaly_scores(spark, data_dir).collect()
    top_anomaly = max(scores, key=lambda row: row.anomaly_score)
    assert (top_anomaly.ip, top_anomaly.is_anomaly, top_anomaly.main_factor) == (
        "203.0.113.66",
        True,
        "account_count",
    )
    assert np.mean([row.is_anomaly for row in scores]) < 0.1
    query = "-- uses: requests\nSELECT DISTINCT ip, date_trunc('hour', requested_at) FROM requests WHERE ip IS NOT NULL"
    assert len(scores) == len(sql_rows(data_dir, query))


def test_user_agent_families_ignore_versions_and_device_models_and_flag_rare_clients(
    spark, tmp_path
):
    models = ["Slab-50", "Handset12,4", *[f"Model{letter}" for letter in "abcdefghij"]]
    agents = [
        f"ShopApp/4.{n} (release; {('PhoneOS', 'Droid')[n % 2]} {n}; {models[n % 12]})"
        for n in range(240)
    ]
    lines = [
        line(str(n), http_user_agent=agent)
        for n, agent in enumerate([*agents, "ShopApp/4.1", "", None, "7"])
    ]
    data_dir = write_tables(
        tmp_path,
        firewall_log=log_records(*lines),
        entry_changes=change_records(change("1", "k", userAgent="grab/0.1")),
    )
    families_df = (
        user_agent_families(spark, data_dir)
        .select("family", "family_variants", "is_rare")
        .distinct()
    )
    assert collect_sorted(families_df) == [
        ("", 1, True),
        ("grab", 1, True),
        ("shopapp", 1, True),
        ("shopapp droid release", 120, False),
        ("shopapp phoneos release", 120, False),
    ]
