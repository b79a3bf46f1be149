"""Tests for the ETA and failure models, evaluated on held-out data."""

import random
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, expr

from doorstep.models import eta, failures
from doorstep.models.training import with_feature_vector
from doorstep.plans import models
from tests.support import (
    MONDAY,
    collect_by_key,
    frame,
    make_record,
    collect_rows,
)

SMALL_BOOSTING_CONFIG = eta.BoostingParams(trees=5)


@pytest.fixture(scope="module")
def history(spark):
    """Return ten weeks of records whose duration increases with distance, more steeply in one zone."""
    rng, records = random.Random(8), []
    for n in range(600):
        km = rng.choice([1, 1, 4, 9, 20, 20.01])
        zone = rng.choice(["fast", "fast", "slow", None])
        dispatch_time = MONDAY + timedelta(days=n % 70, hours=rng.choice([0, 9]))
        minutes = km * (4 if zone == "slow" else 2) + 30 * (km > 20) + rng.random() * 9
        records.append(
            make_record(
                n, minutes, distance_km=km, zone_id=zone, dispatch_time=dispatch_time
            )
        )
    return frame(spark, records)


def test_fit_on_aggregated_data_matches_fit_on_raw_records(spark, history):
    assert eta.DEFAULT_BOOSTING == eta.BoostingParams(
        trees=100, depth=3, rate=0.1, seed=42
    )
    predictions_df = eta.EtaModel.fit(
        eta.filter_usable_records(history), SMALL_BOOSTING_CONFIG
    ).predict(eta.filter_usable_records(history))
    train_df = with_feature_vector(predictions_df, eta.FEATURES).checkpoint()
    reference_gbt = GBTRegressor(
        labelCol="duration_min", maxIter=5, maxDepth=3, stepSize=0.05
    )
    rows = collect_rows(
        reference_gbt.fit(train_df).transform(train_df).drop("features")
    )
    assert [r["predicted_min"] for r in rows] == pytest.approx(
        [r["prediction"] for r in rows]
    )


def test_feature_importance_equals_share_of_explained_variance(spark):
    samples = [
        (km, zone, 3 * km + delay)
        for km in (1, 5)
        for zone, delay in (("a", 0), ("b", 6))
    ]
    records = [
        make_record(n, m, distance_km=km, zone_id=z)
        for n, (km, z, m) in enumerate(samples * 5)
    ]
    stump_params = eta.BoostingParams(trees=12, depth=1, rate=0.5)
    model = eta.EtaModel.fit(
        eta.filter_usable_records(frame(spark, records)), stump_params
    )
    importances = collect_by_key(model.importances(), "feature", "importance")
    assert importances == {
        "distance_km": 36 / 45,
        "dispatch_hour": 0,
        "zone_code": 9 / 45,
    }


def test_gains_sum_to_training_mse_reduction(history):
    model = eta.EtaModel.fit(eta.filter_usable_records(history), SMALL_BOOSTING_CONFIG)
    predictions = (
        model.predict(eta.filter_usable_records(history)).toArrow().to_pandas()
    )
    mse = ((predictions.predicted_min - predictions.duration_min) ** 2).mean()
    assert sum(model.gains) == pytest.approx(predictions.duration_min.var(ddof=0) - mse)


def test_holdout_durations_do_not_leak_into_training(spark, history):
    def predict_random_holdout(df):
        return eta.run_holdout_trial(df, SMALL_BOOSTING_CONFIG)[1].where("is_test")

    for run_trial in (
        predict_random_holdout,
        lambda df: eta.backtest(df, SMALL_BOOSTING_CONFIG),
    ):
        baseline = collect_by_key(run_trial(history), "row_seq", "predicted_min")
        delay = expr("INTERVAL 9 HOURS") * col("row_seq").isin(list(baseline)).cast(
            "int"
        )
        delayed_df = history.withColumn("delivered_time", col("delivered_time") + delay)
        assert (
            collect_by_key(
                run_trial(delayed_df.repartition(3)), "row_seq", "predicted_min"
            )
            == baseline
        )


def test_reloaded_model_gives_same_predictions_on_edge_cases(spark, history, tmp_path):
    model = eta.EtaModel.fit(eta.filter_usable_records(history), SMALL_BOOSTING_CONFIG)
    eta.EtaModel.fit(eta.filter_usable_records(history.limit(0))).save(str(tmp_path))
    model.save(str(tmp_path))
    # Simulate partial output from an interrupted save.
    (tmp_path / "version-000003" / "trees").mkdir(parents=True)
    input_df = frame(
        spark,
        [
            make_record(0, None, zone_id="slow"),
            make_record(1, zone_id="never seen"),
            make_record(2, zone_id=None),
            make_record(3, zone_id="fast", distance_km=None),
            make_record(4, zone_id="fast", dispatch_time=None),
        ],
    )
    predictions = collect_rows(
        eta.EtaModel.load(spark, str(tmp_path)).predict(input_df).orderBy("row_seq")
    )
    assert predictions == collect_rows(model.predict(input_df).orderBy("row_seq"))
    assert [row["zone_code"] for row in predictions] == [1, -1, -1, 0, 0]
    assert [row["predicted_min"] is None for row in predictions] == [False] * 3 + [
        True
    ] * 2
    assert predictions[1]["predicted_min"] == predictions[2]["predicted_min"]
    travel_time = predictions[0]["predicted_arrival"] - MONDAY
    assert travel_time / timedelta(minutes=1) == pytest.approx(
        predictions[0]["predicted_min"]
    )


@pytest.mark.parametrize(("n_records", "predicted"), [(1, None), (2, 10), (9, 10)])
def test_importances_are_zero_for_empty_training_set_or_constant_target(
    spark, n_records, predicted
):
    df = frame(spark, [make_record(n, distance_km=n) for n in range(n_records)])
    model, predictions_df = eta.run_holdout_trial(df, SMALL_BOOSTING_CONFIG)
    assert set(
        collect_by_key(
            predictions_df.where("is_test"), "row_seq", "predicted_min"
        ).values()
    ) == {predicted}
    assert set(
        collect_by_key(model.importances(), "feature", "importance").values()
    ) == {0}


def _roc_auc(predictions: pd.DataFrame) -> float:
    n_failures = predictions.failed.sum()
    mean_rank = predictions.failure_probability.rank()[predictions.failed].mean()
    return (mean_rank - (n_failures + 1) / 2) / (len(predictions) - n_failures)


def test_failure_probabilities_are_calibrated_and_better_than_chance(spark, medium_dir):
    predictions = models.failed_attempt_model(spark, medium_dir).toArrow().to_pandas()
    assert predictions.failure_probability.mean() == pytest.approx(
        predictions.failed.mean(), abs=0.03
    )
    assert _roc_auc(predictions) >= 0.58


def test_unseen_van_scores_between_low_and_high_risk_vans(spark):
    train_rows = [
        make_record(n, van_id="good", first_attempt_success=n % 20 > 0)
        for n in range(400)
    ]
    train_rows += [
        make_record(n, van_id="bad", first_attempt_success=n % 2 > 0)
        for n in range(400, 800)
    ]
    model = failures.FailureModel.fit(
        failures.get_first_attempts(frame(spark, train_rows))
    )
    input_df = frame(
        spark, [make_record(0, van_id=van) for van in ("good", "bad", "new", None)]
    )
    risk = collect_by_key(model.predict(input_df), "van_id", "failure_probability")
    assert [risk["good"], risk["bad"]] == pytest.approx([0.05, 0.5], abs=0.02)
    assert risk["good"] < risk["new"] == risk[None] < risk["bad"]
