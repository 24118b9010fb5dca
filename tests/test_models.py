"""Test that the models beat their baselines on held-out data without data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from milepost.catalog import read_sql
from milepost.models import forecasts, incidents, vehicles
from milepost.sources.tables import read_complete_reports, read_table
from tests.compare import assert_matches_sql
from tests.files import make_df, make_report, collect_sorted

# Every output column except the prediction can be checked against reference SQL.
KNOWN_COLUMNS = {
    forecasts.forecast_exit_usage: "exit_usage_to_forecast",
    forecasts.forecast_segment_speed: "segment_speeds_to_forecast",
    incidents.detect_incidents: "incident_labels",
    vehicles.classify_heavy_vehicles: "heavy_vehicle_labels",
    vehicles.cluster_driving_styles: "driving_style_profiles",
}


def to_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def error_ratio(forecast):
    """Return the forecast's RMSE divided by that of the naive previous-value baseline."""
    mse = forecast[["predicted", "previous"]].sub(forecast.actual, axis=0).pow(2).mean()
    return np.sqrt(mse.predicted / mse.previous)


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("query", KNOWN_COLUMNS, ids=lambda query: query.__name__)
def test_edge_cases_match_reference_sql_with_finite_predictions(
    spark, awkward_dir, query
):
    result = query(spark, awkward_dir)
    *known_cols, prediction_col = result.columns
    sql = read_sql("milepost.models", KNOWN_COLUMNS[query])
    assert_matches_sql(result.select(*known_cols), sql, awkward_dir)
    predictions = to_pandas(result, prediction_col)[prediction_col]
    assert len(predictions) and np.isfinite(predictions).all()


def test_exit_forecast_beats_naive_baseline(spark, large_sample_dir):
    forecast = to_pandas(forecasts.forecast_exit_usage(spark, large_sample_dir), "slot")
    assert (forecast.predicted >= 0).all()
    assert error_ratio(forecast) < 0.8


def test_speed_forecast_beats_naive_baseline(spark, large_sample_dir):
    forecast = to_pandas(
        forecasts.forecast_segment_speed(spark, large_sample_dir), "slot"
    )
    assert error_ratio(forecast) < 0.9


def test_incident_detector_meets_auc_threshold_on_test_set(spark, large_sample_dir):
    scored = to_pandas(incidents.detect_incidents(spark, large_sample_dir), "slot")
    assert scored.score.between(0, 1).all()
    assert area_under_roc(scored.has_incident, scored.score) > 0.93


def test_heavy_vehicle_classifier_meets_auc_threshold_on_test_set(
    spark, large_sample_dir
):
    scored = to_pandas(vehicles.classify_heavy_vehicles(spark, large_sample_dir), "vid")
    held_out = scored[scored.split == "test"]
    assert scored.score.between(0, 1).all()
    assert area_under_roc(held_out.heavy, held_out.score) > 0.87


def test_driving_style_clusters_are_compact_and_converged(spark, large_sample_dir):
    profiles = to_pandas(
        vehicles.cluster_driving_styles(spark, large_sample_dir), "vid"
    )
    raw = profiles[list(vehicles.STYLE_FEATURES)].to_numpy()
    labels = profiles["style"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    scaled = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (np.diff(centroids[:, 0]) > 0).all()
    nearest = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.98
    assert ((scaled - centroids[labels]) ** 2).sum() < 0.45 * (scaled**2).sum()


def test_identical_driving_profiles_share_one_cluster(spark):
    rows = [make_report(n, 30 * n, vid=n % 2) for n in range(20)]
    styles = vehicles.find_driving_styles(make_df(spark, rows, "position_reports"))
    assert collect_sorted(styles.select("vid", "style")) == [(0, 0), (1, 0)]


@pytest.mark.parametrize(
    ("predict", "keys", "first_slot"),
    [
        (forecasts.predict_exit_usage, ["xway"], 16),
        (forecasts.predict_segment_speed, ["xway", "dir", "seg"], 48),
    ],
)
def test_forecast_has_no_leakage_from_current_or_future_slots(
    spark, sample_dir, predict, keys, first_slot
):
    reports = read_complete_reports(spark, sample_dir)
    surge = reports.where(F.col("time") >= forecasts.TRAINING_ENDS).withColumn(
        "speed", F.lit(3)
    )
    baseline, perturbed = (
        to_pandas(predict(df).where(F.col("slot") == first_slot), *keys)
        for df in (reports, reports.union(surge))
    )
    assert not baseline.actual.equals(perturbed.actual)
    pd.testing.assert_series_equal(baseline.predicted, perturbed.predicted)


def test_incident_scores_ignore_held_out_labels(spark, sample_dir):
    reports = read_complete_reports(spark, sample_dir)
    labels = read_table(spark, sample_dir, "incidents")
    full, train_only = (
        to_pandas(incidents.score_incidents(reports, df), "xway", "dir", "seg", "slot")
        for df in (labels, labels.where(F.col("start_time") < forecasts.TRAINING_ENDS))
    )
    assert not full.has_incident.equals(train_only.has_incident)
    np.testing.assert_allclose(full.score, train_only.score, atol=1e-6)


def test_heavy_vehicle_scores_ignore_held_out_labels(spark, sample_dir):
    reports = read_complete_reports(spark, sample_dir)
    registry = read_table(spark, sample_dir, "vehicles")
    full, train_only = (
        to_pandas(vehicles.score_heavy_vehicles(reports, df), "vid")
        for df in (registry, registry.where("vid % 5 != 0"))
    )
    assert not full.split.equals(train_only.split)
    np.testing.assert_allclose(full.score, train_only.score, atol=1e-6)
