"""Tests for model accuracy on held-out data, agreement with NumPy, and absence of data leakage."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millwatch.functions.times import HOUR
from millwatch.models import energy, failures, production, regimes
from millwatch.operators.cleaning import filter_period
from millwatch.queries import predictions
from millwatch.queries.common import CLEAN_EVENTS, SECOND_DAY
from millwatch.schemas import SENSORS
from millwatch.sources.datasets import Dataset
from tests.comparing import assert_same_table, approx_or_null, connect_duckdb
from tests.rows import (
    at,
    make_event,
    make_events_df,
    collect_sorted,
    machine,
    make_machines_df,
)

LOAD_COLUMNS = [f"{sensor}_load" for sensor in SENSORS]


@pytest.fixture(scope="module")
def recording(recordings: Path) -> str:
    return str(recordings / "sf0.1")


def load_enriched_events(data_dir: str) -> pd.DataFrame:
    """Return clean events with machine attributes and sensor loads. Invalid loads are NaN."""
    sql = f"FROM {CLEAN_EVENTS} LEFT JOIN machines USING (machine_id)"
    events = connect_duckdb(data_dir).sql(sql).df()
    for sensor in SENSORS:
        load = events[sensor] / events[f"max_{sensor}"].where(lambda limit: limit > 0)
        events[f"{sensor}_load"] = load.where(load.between(0, 1.3))
    return events


def test_failure_labels_use_first_failure_strictly_after_each_event(
    spark, awkward, small_slices
):
    expected = connect_duckdb(awkward).sql(f"""
        SELECT e.event_id, (f.timestamp <= e.timestamp + INTERVAL 1 HOUR) IS TRUE AS fails_soon,
               least(240, date_diff('microsecond', e.timestamp, f.timestamp) / 6e7) actual_minutes
        FROM {CLEAN_EVENTS} e JOIN machines m USING (machine_id)
        ASOF LEFT JOIN (FROM {CLEAN_EVENTS} WHERE status = 'FAILURE') f
          ON e.machine_id = f.machine_id AND e.timestamp < f.timestamp
        WHERE e.status IN ('OK', 'ALERT')""")
    dataset = Dataset(spark, awkward)
    labeled_df = failures.label_failure_cases(dataset.events(), dataset.machines())
    assert_same_table(labeled_df.select(expected.columns), expected.to_arrow_table())


def test_failure_risk_meets_minimum_auc_on_held_out_day(spark, recording):
    scored = predictions.failure_prediction(spark, recording).toPandas()
    assert scored.risk.between(0, 1).all() and (scored.timestamp >= SECOND_DAY).all()
    positives = scored.fails_soon.sum()
    negatives = (~scored.fails_soon).sum()
    mean_rank = scored.risk.rank()[scored.fails_soon].mean()
    assert (mean_rank - (positives + 1) / 2) / negatives >= 0.83


def test_time_to_failure_beats_constant_baseline_on_held_out_day(spark, recording):
    scored = predictions.time_to_failure(spark, recording).toPandas()
    assert scored.predicted_minutes.between(0, 240).all()
    assert scored.timestamp.between(
        SECOND_DAY, SECOND_DAY + 20 * HOUR, inclusive="left"
    ).all()
    rmse = np.sqrt(((scored.predicted_minutes - scored.actual_minutes) ** 2).mean())
    assert rmse <= 0.9 * scored.actual_minutes.std()


@pytest.mark.parametrize(
    "train", [failures.train_risk_model, failures.train_lifetime_model]
)
def test_failure_models_ignore_events_after_training_cutoff(spark, awkward, train):
    dataset = Dataset(spark, awkward)
    with_future, without_future = (
        train(
            failures.label_failure_cases(events_df, dataset.machines()), SECOND_DAY
        ).coefficients.toArray()
        for events_df in (
            dataset.events(),
            dataset.events().where("year(timestamp) < 2026"),
        )
    )
    assert with_future == pytest.approx(without_future, rel=1e-6)


@pytest.mark.parametrize("history", [0, 50], ids=["no history", "no failures"])
def test_risk_model_handles_empty_or_single_class_training_data(spark, history):
    rows = [make_event(str(i), -300 - i) for i in range(history)]
    rows.append(make_event("new", 0, temperature=None, vibration=-99.9))
    labeled_df = failures.label_failure_cases(
        make_events_df(spark, *rows), make_machines_df(spark, machine("A"))
    )
    scored_df = failures.score_risk(
        failures.train_risk_model(labeled_df, at(0)), labeled_df
    )
    assert all(0 < risk <= 0.5 + 1e-9 for risk in collect_sorted(scored_df, "risk"))


def test_streaming_warnings_match_batch_risk_scores(spark, awkward):
    batch_df = predictions.failure_prediction(spark, awkward).where("risk >= 0.25")
    stream_df = predictions.stream_risk_warnings(spark, awkward)
    key_cols = ["event_id", "machine_id", "timestamp", F.round("risk", 6)]
    assert batch_df.count() > 0 and stream_df.where("risk < 0.25").isEmpty()
    assert batch_df.select(key_cols).subtract(stream_df.select(key_cols)).isEmpty()
    assert stream_df.count() == stream_df.select(key_cols[:3]).distinct().count()
    assert min(collect_sorted(stream_df, "timestamp")) >= SECOND_DAY


@pytest.mark.parametrize("source", ["odd rows", "sf0.01", "sf0.1"])
def test_regimes_are_converged_k_means_clusters_with_low_inertia(
    spark, awkward, recordings, source
):
    data_dir = awkward if source == "odd rows" else str(recordings / source)
    points = load_enriched_events(data_dir).dropna(subset=LOAD_COLUMNS)
    actual = (
        predictions.operating_regimes(spark, data_dir)
        .toPandas()
        .merge(points, on="event_id")
    )
    assert len(actual) == len(points)
    centroids = actual.groupby("regime").first().filter(like="centre_")
    loads = actual[LOAD_COLUMNS].to_numpy()
    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids.centre_energy.is_monotonic_increasing
    )
    sq_distances = ((loads[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) + 1 == actual.regime).all()
    centroid_shifts = (
        actual.groupby("regime")[LOAD_COLUMNS].mean().to_numpy() - centroids.to_numpy()
    )
    assert np.linalg.norm(centroid_shifts, axis=1).max() <= 0.01
    assert (
        sq_distances.min(axis=1).sum() <= ((loads - loads.mean(axis=0)) ** 2).sum() / 3
    )


def test_all_regimes_are_assigned_for_nearly_identical_loads(spark):
    rows = [make_event(str(i), 0, energy_kw=4.01 + i / 1e5) for i in range(1200)]
    actual_df = regimes.operating_regimes(
        make_events_df(spark, *rows), make_machines_df(spark, machine("A"))
    )
    assert set(collect_sorted(actual_df, "regime")) == {1, 2, 3}


def test_identical_events_share_one_regime(spark):
    events_df = make_events_df(spark, make_event("a", 0), make_event("b", 1))
    actual_df = regimes.operating_regimes(
        events_df, make_machines_df(spark, machine("A"))
    )
    assert collect_sorted(actual_df, "regime", "centre_energy") == [(1, 0.5), (1, 0.5)]


def test_expected_power_matches_least_squares_fit_per_machine_type(spark, awkward):
    training = load_enriched_events(awkward).dropna(
        subset=[*LOAD_COLUMNS, "production_count"]
    )
    training = training[
        (training.status == "OK") & training.production_count.between(1, 5)
    ].assign(one=1.0)
    expected = {}
    for _, group in training.groupby("type", dropna=False):
        features = group[["one", "production_count", *LOAD_COLUMNS[:2]]].to_numpy(
            dtype=float
        )
        fitted = (
            features
            @ np.linalg.lstsq(features, group.energy_kw_load)[0]
            * group.max_energy_kw
        )
        if len(group) >= 30:
            expected |= fitted.groupby(group.machine_id).mean().to_dict()
    actual_df = predictions.energy_baseline_model(spark, awkward)
    assert len(expected) > 3
    assert dict(
        collect_sorted(actual_df, "machine_id", "expected_kw")
    ) == pytest.approx(expected, rel=1e-9)


def test_energy_model_handles_collinear_and_constant_features(spark):
    rows = [
        make_event(
            "e",
            0,
            "AB"[x > 60],
            temperature=x * 1.0,
            vibration=x / 30,
            energy_kw=x / 20 + 1,
        )
        for x in range(41, 81)
    ]
    machines_df = make_machines_df(spark, machine("A"), machine("B"))
    actual_df = energy.energy_baseline_model(make_events_df(spark, *rows), machines_df)
    assert collect_sorted(actual_df, "expected_kw") == pytest.approx([3.525, 4.525])


def test_joint_scores_are_squared_mahalanobis_distances_from_first_day_baseline(
    spark, awkward
):
    events = load_enriched_events(awkward).dropna(subset=SENSORS)
    expected = {}
    for _, group in events.groupby("machine_id"):
        baseline = group[(group.timestamp < SECOND_DAY) & (group.status == "OK")][
            list(SENSORS)
        ]
        holdout = group[group.timestamp >= SECOND_DAY]
        deviations = (holdout[list(SENSORS)] - baseline.mean()).to_numpy()
        scores = (
            deviations @ np.linalg.inv(baseline.cov() + 0.0001 * np.eye(3)) * deviations
        ).sum(axis=1)
        for event_id, score in zip(holdout.event_id, scores, strict=True):
            expected[event_id] = approx_or_null(
                score if len(baseline) >= 30 else None, rel=1e-7
            )
    actual_df = predictions.joint_anomaly_scores(spark, awkward)
    assert {score is None for score in expected.values()} == {False, True}
    assert dict(collect_sorted(actual_df, "event_id", "score")) == expected
    assert all(
        flag == ((x or 0) > 16.27)
        for x, flag in collect_sorted(actual_df, "score", "is_anomaly")
    )


def test_production_forecast_beats_naive_last_hour_baseline(spark, recording):
    dataset = Dataset(spark, recording)
    hourly_df = production.forecast_production(
        dataset.events(), dataset.machines(), SECOND_DAY - HOUR, 25
    )
    actual_units = hourly_df.toPandas().pivot(
        index="hour_start", columns="location", values="actual_units"
    )
    forecast = predictions.production_forecast(spark, recording).toPandas()
    assert (
        len(forecast) == 24 * actual_units.shape[1]
        and (forecast.forecast_units >= 0).all()
    )
    mae = (forecast.forecast_units - forecast.actual_units).abs().mean()
    assert mae < 0.95 * actual_units.diff().abs().stack().mean()


def test_forecast_uses_only_earlier_events(spark, awkward):
    dataset = Dataset(spark, awkward)
    full_df, truncated_df = (
        production.forecast_production(
            events_df, dataset.machines(), SECOND_DAY, hours=2
        )
        for events_df in (
            dataset.events(),
            filter_period(dataset.events(), datetime.min, at(59.9999)),
        )
    )
    assert_same_table(full_df.drop("actual_units"), truncated_df.drop("actual_units"))
    expected_units = connect_duckdb(awkward).sql(
        f"""
        SELECT sum(production_count) FROM {CLEAN_EVENTS} JOIN machines USING (machine_id)
        WHERE location IS NOT NULL AND timestamp >= '{at(0)}' AND timestamp < '{at(120)}'"""
    )
    assert (
        sum(collect_sorted(full_df, "actual_units")) == expected_units.fetchall()[0][0]
    )


def test_forecast_trains_on_older_history(spark):
    def run_forecast(rows):
        inputs = make_events_df(spark, *rows), make_machines_df(spark, machine("A"))
        return (
            production.forecast_production(*inputs, SECOND_DAY, hours=1)
            .first()
            .forecast_units
        )

    recent = [
        make_event(str(n), -30 * n, production_count=1 + n // 7 % 5)
        for n in range(1, 49)
    ]
    older = [
        make_event(str(n), -30 * n, production_count=1 + n // 2 % 2 * 4)
        for n in range(481, 529)
    ]
    assert run_forecast(recent + older) != approx_or_null(
        run_forecast(recent), rel=0.01
    )
