"""Test model accuracy on holdout data and check for target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from roadwatch.models import HOLDOUT_FROM_S
from roadwatch.models.driving_styles import driver_style_clusters
from roadwatch.models.real_accidents import accident_classifier
from roadwatch.models.section_entries import section_alert_prediction
from roadwatch.models.speed_forecast import segment_speed_forecast
from roadwatch.plans.detectors import SECTION_TRAVERSALS_SQL, STOP_EPISODES_SQL
from roadwatch.plans.rules_sql import COMPLETE_REPORTS_SQL, floor_to_multiple
from roadwatch.sources.tables import read_archive, read_table
from tests.support.frames import to_multiset, make_df, report, run_sql

CELLS_SQL = f"SELECT xway, dir, seg, {floor_to_multiple('time', 300)}, avg(spd) FROM ({COMPLETE_REPORTS_SQL}) GROUP BY ALL"


def area_under_roc(scored):
    """Compute ROC AUC from ``(label, score)`` rows as the probability that a positive ranks above a negative."""
    rows = scored.collect()
    positives, negatives = (
        np.array([score for label, score in rows if label is target])
        for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 50
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_accident_classifier_meets_auc_threshold(spark, recordings):
    data_dir = recordings / "sf0.1"
    scored = accident_classifier(
        read_archive(spark, data_dir), read_table(spark, data_dir, "patrol_checks")
    )
    assert area_under_roc(scored.where("held_out").select("label", "score")) >= 0.85


def test_every_stop_is_labelled_and_scored_without_holdout_label_leakage(
    spark, rough_tables
):
    reports = read_archive(spark, rough_tables)
    checks = read_table(spark, rough_tables, "patrol_checks")
    scored = accident_classifier(reports, checks)
    _, expected = run_sql(
        rough_tables,
        f"""SELECT vid, xway, seg, dir, pos, time1,
                   (SELECT arg_max(is_accident, check_id) FROM patrol_checks c
                    WHERE c.vid = s.vid AND c.xway = s.xway AND time BETWEEN time1 AND time2),
                   time1 >= {HOLDOUT_FROM_S}
            FROM ({STOP_EPISODES_SQL}) s""",
    )
    assert to_multiset(scored.drop("score")) == to_multiset(expected)
    assert scored.where("score BETWEEN 0 AND 1").count() == len(expected)

    _, training_checks = run_sql(
        rough_tables,
        f"""SELECT check_id FROM patrol_checks JOIN ({STOP_EPISODES_SQL}) USING (vid, xway)
            WHERE time BETWEEN time1 AND time2 AND time1 < {HOLDOUT_FROM_S}""",
    )
    is_training = col("check_id").isin([check_id for (check_id,) in training_checks])
    flipped_checks = checks.withColumn("is_accident", col("is_accident") == is_training)
    rescored = accident_classifier(reports, flipped_checks)
    assert to_multiset(rescored.select("label", "time1")) != to_multiset(
        scored.select("label", "time1")
    )
    assert to_multiset(rescored.drop("label")) == to_multiset(scored.drop("label"))


def test_single_class_labels_produce_constant_score(spark, rough_tables):
    checks = read_table(spark, rough_tables, "patrol_checks").where("is_accident")
    assert (
        accident_classifier(read_archive(spark, rough_tables), checks)
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_section_alert_prediction_meets_auc_threshold(spark, recordings):
    scored = section_alert_prediction(read_archive(spark, recordings / "sf0.1"))
    _, expected = run_sql(
        recordings / "sf0.1",
        f"""SELECT vid, xway, dir, time1, avg_spd > 60 FROM ({SECTION_TRAVERSALS_SQL})
            WHERE avg_spd IS NOT NULL AND time1 >= {HOLDOUT_FROM_S}""",
    )
    assert to_multiset(scored.drop("score")) == to_multiset(expected)
    assert area_under_roc(scored.select("alerted", "score")) >= 0.85


@pytest.mark.parametrize(
    ("model", "prediction", "known_until"),
    [
        (section_alert_prediction, "score", "time1"),
        (segment_speed_forecast, "forecast_spd", "window_start - 1"),
    ],
)
def test_future_reports_do_not_leak_into_predictions(
    spark, recordings, model, prediction, known_until
):
    reports = read_archive(spark, recordings / "sf0.01")
    cutoff = 12_599
    perturbed = reports.withColumns(
        {
            name: expr(f"if(time > {cutoff}, {name} % 7, {name})")
            for name in ("spd", "pos")
        }
    )
    before, after = (
        to_multiset(
            model(df)
            .where(f"{known_until} <= {cutoff}")
            .selectExpr(known_until, f"round({prediction}, 5)")
        )
        for df in (reports, perturbed)
    )
    assert len(before) > 20
    assert after == before


def test_forecast_outperforms_mean_baseline(spark, recordings):
    forecasts = segment_speed_forecast(
        read_archive(spark, recordings / "sf0.01")
    ).toPandas()
    _, cells = run_sql(recordings / "sf0.01", CELLS_SQL)
    train_mean = np.mean(
        [speed for *_, start, speed in cells if start < HOLDOUT_FROM_S]
    )
    mse, baseline_mse = (
        ((forecasts.mean_spd - pred) ** 2).mean()
        for pred in (forecasts.forecast_spd, train_mean)
    )
    assert mse < baseline_mse


@pytest.mark.parametrize(
    "holdout_from", [HOLDOUT_FROM_S, -(2**32)], ids=["some history", "no history"]
)
def test_every_holdout_cell_has_finite_forecast(spark, rough_tables, holdout_from):
    forecasts = segment_speed_forecast(read_archive(spark, rough_tables), holdout_from)
    expected = [
        cell for cell in run_sql(rough_tables, CELLS_SQL)[1] if cell[3] >= holdout_from
    ]
    assert to_multiset(
        forecasts.where("forecast_spd BETWEEN 0 AND 200").drop("forecast_spd")
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_style_clusters_are_compact_and_ordered_by_speed(spark, recordings, size):
    styles = (
        driver_style_clusters(read_archive(spark, recordings / size))
        .toPandas()
        .sort_values("vid")
    )
    _, expected = run_sql(
        recordings / size,
        f"""SELECT vid, avg(spd), stddev_pop(spd), avg((spd > 90)::INT) FROM ({COMPLETE_REPORTS_SQL})
            WHERE spd > 0 GROUP BY vid HAVING count(*) >= 10 ORDER BY vid""",
    )
    np.testing.assert_allclose(styles.drop(columns="style"), expected, atol=1e-9)

    features = styles[["mean_spd", "sd_spd", "speeding_share"]].to_numpy()
    points = features / features.std(axis=0)
    labels = styles["style"].to_numpy()
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert squared_distances[np.arange(len(labels)), labels].sum() <= 0.45 * points.var(
        axis=0
    ).sum() * len(points)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize(
    ("speeds", "expected"), [((50, 50, 50), [0, 0, 0]), ((95, 50, 50), [1, 0, 0])]
)
def test_cluster_count_is_limited_to_distinct_feature_vectors(spark, speeds, expected):
    rows = [
        report(time, vid, spd) for vid, spd in enumerate(speeds) for time in range(10)
    ]
    styles = driver_style_clusters(
        make_df(spark, [*rows, *(report(time, vid=9, spd=time) for time in range(10))])
    )
    assert [row.style for row in styles.orderBy("vid").collect()] == expected
