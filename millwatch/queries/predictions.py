"""Model training and scoring queries. Predictive models train only on data before ``split``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.times import MICROSECOND
from millwatch.models import energy, failures, joint_anomalies, production, regimes
from millwatch.operators.cleaning import filter_period
from millwatch.plans.lake import Lake
from millwatch.queries.common import END_OF_RECORDING, SECOND_DAY
from millwatch.schemas import HOUR_COLUMNS, READING_KEY
from millwatch.session import (
    Materializer,
    materialized,
    new_scratch_path,
    working_tables,
)
from millwatch.sources.datasets import Dataset
from millwatch.streaming import alerts


def failure_prediction(
    spark: SparkSession, data_dir: str, *, split: datetime = SECOND_DAY
) -> DataFrame:
    """Predict the risk of failure within an hour for each holdout event from a running machine."""
    labeled_df = _build_failure_cases(Dataset(spark, data_dir))
    model_path = new_scratch_path(spark, "risk-model")
    failures.train_risk_model(labeled_df, split).save(model_path)
    scored_df = failures.score_risk(
        failures.Model.load(model_path), filter_period(labeled_df, split)
    )
    return scored_df.select(*READING_KEY, "fails_soon", "risk")


def stream_risk_warnings(
    spark: SparkSession, data_dir: str, *, split: datetime = SECOND_DAY
) -> DataFrame:
    """Score the stream of holdout readings with the saved risk model and return its warnings."""
    data = Dataset(spark, data_dir)
    lake = Lake.in_scratch_space(spark)
    with working_tables(spark) as store:
        failures.train_risk_model(_build_failure_cases(data, store), split).save(
            lake.path("risk_model")
        )
    model = failures.Model.load(lake.path("risk_model"))
    job = alerts.risk_warnings(
        filter_period(data.delivery_stream(), split), data.machines, model, lake
    )
    return job.result().drop(*HOUR_COLUMNS)


def time_to_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = SECOND_DAY,
    end: datetime = END_OF_RECORDING,
) -> DataFrame:
    """Predict minutes to failure for holdout events whose outcome is known by ``end``."""
    labeled_df = _build_failure_cases(Dataset(spark, data_dir))
    model_path = new_scratch_path(spark, "lifetime-model")
    failures.train_lifetime_model(labeled_df, split).save(model_path)
    holdout_df = filter_period(
        labeled_df, split, end - failures.LIFETIME_HORIZON - MICROSECOND
    )
    scored_df = failures.score_lifetime(failures.Model.load(model_path), holdout_df)
    return scored_df.select(*READING_KEY, "actual_minutes", "predicted_minutes")


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event with plausible readings to a light, medium or heavy operating regime."""
    data = Dataset(spark, data_dir)
    return regimes.operating_regimes(data.events(), data.machines())


def energy_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's actual power draw with the baseline for its machine type."""
    data = Dataset(spark, data_dir)
    return energy.energy_baseline_model(data.events(), data.machines())


def production_forecast(
    spark: SparkSession, data_dir: str, *, split: datetime = SECOND_DAY, hours: int = 24
) -> DataFrame:
    """Return actual production and the one-hour-ahead forecast per location and holdout hour."""
    data = Dataset(spark, data_dir)
    return production.forecast_production(data.events(), data.machines(), split, hours)


def joint_anomaly_scores(
    spark: SparkSession, data_dir: str, *, split: datetime = SECOND_DAY
) -> DataFrame:
    """Compute multivariate anomaly scores for holdout events against each machine's baseline."""
    data = Dataset(spark, data_dir)
    baselines = materialized(
        joint_anomalies.fit_normal_states(data.events(), until=split)
    )
    return joint_anomalies.score_joint_anomalies(data.events(since=split), baselines)


def _build_failure_cases(
    data: Dataset, store: Materializer = materialized
) -> DataFrame:
    return store(failures.label_failure_cases(data.event_series(), data.machines()))
