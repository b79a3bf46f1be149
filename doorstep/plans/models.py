"""Feature engineering, clustering and prediction queries."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.models import clusters, eta, failures
from doorstep.operators import features, labels
from doorstep.operators.cleaning import drop_outliers
from doorstep.operators.rescans import deduplicate_scans
from doorstep.plans.cleaning import zone_features_normalized
from doorstep.plans.inputs import load_cleaned_records, raw_records
from doorstep.scratch import create_scratch_dir
from doorstep.sources.tables import read_table


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's duration and its dispatch date, hour, hour bucket and weekday."""
    feature_exprs = features.time_feature_exprs()
    return (
        raw_records(spark, data_dir)
        .withColumns(feature_exprs)
        .select("row_seq", *feature_exprs)
    )


def zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each record's zone label for the ETA model."""
    records = raw_records(spark, data_dir).select("row_seq", "zone_id")
    return labels.with_zone_codes(records, labels.build_zone_code_table(records))


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw zone labels into three clusters by volume, duration and failure rate."""
    return _cluster_profiles(raw_records(spark, data_dir), "zone_id")


def cleaned_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cleaned zones into three clusters, with each zone's distance to its centroid."""
    return clusters.with_clusters(zone_features_normalized(spark, data_dir), "zone_id")


def van_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vans into three clusters by volume, duration and failure rate."""
    return _cluster_profiles(raw_records(spark, data_dir), "van_id")


def van_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vans for k = 2 to 6 to check whether k = 3 is a good choice."""
    van_profiles = features.build_scaled_profiles(
        raw_records(spark, data_dir), "van_id"
    )
    centroid_cols = ("volume_z", "duration_z", "failure_z")
    sweep_df = clusters.cluster_count_sweep(van_profiles, "van_id")
    return sweep_df.toDF("k", "cluster", *centroid_cols, "n_vans", "within_ss")


def eta_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable raw records, with predicted durations for the 20% holdout set."""
    _, predictions_df = eta.run_holdout_trial(raw_records(spark, data_dir))
    return predictions_df.select(
        "row_seq", *eta.FEATURES, "duration_min", "is_test", "predicted_min"
    )


def eta_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ETA model's holdout error with a baseline that always predicts the mean."""
    _, predictions_df = eta.run_holdout_trial(raw_records(spark, data_dir))
    return eta.holdout_errors(predictions_df)


def eta_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ETA model's feature importances for distance, dispatch hour and zone."""
    model, _ = eta.run_holdout_trial(raw_records(spark, data_dir))
    return model.importances()


def eta_zone_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-zone error of a baseline that predicts the zone's historical mean."""
    return eta.zone_mean_errors(raw_records(spark, data_dir))


def eta_error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-zone errors of the ETA model and zone-mean baseline on the last four weeks."""
    return eta.zone_errors(raw_records(spark, data_dir))


def eta_cleaned_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ETA model on the last four weeks of cleaned data, training on earlier weeks."""
    predictions_df = eta.backtest(
        drop_outliers(load_cleaned_records(spark, data_dir, "distance_km"))
    )
    return predictions_df.select(
        "row_seq", "zone_id", "duration_min", "baseline_min", "predicted_min"
    )


def eta_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ETA model on historical records, save and reload it, then score the new scans."""
    model_dir = create_scratch_dir(spark, "model")
    eta.EtaModel.fit(eta.filter_usable_records(raw_records(spark, data_dir))).save(
        model_dir
    )
    scans_df = read_table(spark, data_dir, "delivery_scans")
    return eta.score_scans(eta.EtaModel.load(spark, model_dir), scans_df)


def failed_attempt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probabilities for the last four weeks, training on earlier deliveries."""
    predictions_df = failures.backtest(deduplicate_scans(raw_records(spark, data_dir)))
    return predictions_df.select("row_seq", "failed", "failure_probability")


def _cluster_profiles(records: DataFrame, key: str) -> DataFrame:
    profiles = features.build_scaled_profiles(records, key)
    return clusters.with_clusters(profiles, key).drop("centre_distance")
