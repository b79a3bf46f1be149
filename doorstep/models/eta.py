"""Delivery duration model: gradient-boosted trees on distance, dispatch hour and zone.

Boosting makes three passes per tree, which is too expensive on a large table. Under squared loss,
records with identical features are equivalent to one row with their mean duration, weighted by
their count. The records are therefore pre-aggregated once, and MLlib fits the weighted rows. No
feature is rounded for this: there is one row per distinct combination of zone, hour and distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    when,
    zeroifnull,
)

from doorstep.functions.nulls import all_not_null
from doorstep.functions.numbers import round_half_even
from doorstep.functions.times import add_minutes, duration_min, mean_minutes
from doorstep.models.training import build_training_set, with_feature_vector
from doorstep.operators.labels import with_zone_codes, build_zone_code_table
from doorstep.operators.lookup import (
    MeasuredTable,
    lookup_join,
    materialize_and_measure,
)
from doorstep.operators.sampling import (
    SEED,
    TEST_DAYS,
    with_random_holdout,
    with_recent_holdout,
)
from doorstep.sources import files
from doorstep.sources.tables import literal_table

FEATURES = ("distance_km", "dispatch_hour", "zone_code")


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. MLlib tries up to ``bins`` split thresholds per feature."""

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    seed: int = SEED
    bins: int = 512


DEFAULT_BOOSTING = BoostingParams()


@dataclass(frozen=True)
class EtaModel:
    """A fitted tree ensemble with its zone encoding and mean-duration baseline.

    ``trees`` and ``mean_min`` are None if the training set was empty. ``gains`` holds each tree's
    reduction in mean squared error on the training set.
    """

    trees: GBTRegressionModel | None
    zone_codes: MeasuredTable
    mean_min: float | None
    gains: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        boosting: BoostingParams = DEFAULT_BOOSTING,
        zone_codes: DataFrame | None = None,
    ) -> "EtaModel":
        """Fit the model on the output of ``filter_usable_records``.

        Zone codes are derived from ``examples`` unless ``zone_codes`` is given.
        """
        codes = materialize_and_measure(
            build_zone_code_table(examples) if zone_codes is None else zone_codes
        )
        feature_exprs = _tree_features()
        aggregated = materialize_and_measure(
            with_zone_codes(examples, codes)
            .groupBy(*[expr.alias(name) for name, expr in feature_exprs.items()])
            .agg(
                mean_minutes(col("duration_min")).alias("label"),
                count("*").alias("weight"),
            ),
            mean_min=F.expr("sum(weight * label) / sum(weight)"),
            mean_square=F.expr("sum(weight * label * label) / sum(weight)"),
        )
        if not aggregated.figures.n_rows:
            return cls(None, codes, None)
        regressor = GBTRegressor(
            weightCol="weight",
            lossType="squared",
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            # MLlib fits each tree to twice the residual.
            stepSize=boosting.rate / 2,
            maxBins=boosting.bins,
            seed=boosting.seed,
        )
        train_df = build_training_set(
            aggregated, keys=list(feature_exprs), features=list(feature_exprs)
        )
        trees = regressor.fit(train_df)
        mean = aggregated.figures.mean_min
        variance = aggregated.figures.mean_square - mean**2
        errors = [variance, *trees.evaluateEachIteration(train_df, "squared")]
        return cls(
            trees, codes, mean, [max(old - new, 0.0) for old, new in pairwise(errors)]
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``zone_code``, ``baseline_min``, ``predicted_min`` and ``predicted_arrival``.

        Predictions are null if the distance or dispatch time is null. ``records`` may be a
        streaming DataFrame.
        """
        encoded_df = with_zone_codes(records, self.zone_codes)
        scored_df = encoded_df
        prediction = lit(None).cast("double")
        if self.trees is not None:
            feature_exprs = {
                name: coalesce(expr, lit(0)) for name, expr in _tree_features().items()
            }
            features_df = with_feature_vector(
                encoded_df.withColumns(feature_exprs), list(feature_exprs)
            )
            scored_df = self.trees.transform(features_df)
            prediction = when(
                all_not_null("distance_km", "dispatch_time"), col("prediction")
            )
        baseline = lit(self.mean_min).cast("double").alias("baseline_min")
        arrival = add_minutes(col("dispatch_time"), col("predicted_min"))
        predictions_df = scored_df.select(
            *encoded_df.columns, baseline, prediction.alias("predicted_min")
        )
        return predictions_df.withColumn("predicted_arrival", arrival)

    def importances(self) -> DataFrame:
        """Return each feature's share of the reduction in squared error, to three decimals.

        Each tree is weighted by its actual gain. MLlib's ensemble importances ignore that only the
        first tree has full weight, and so overstate the features that later trees split on.
        """
        feature_gains = np.zeros(len(FEATURES))
        for tree, gain in zip(
            self.trees.trees if self.trees else (), self.gains, strict=True
        ):
            feature_gains += gain * tree.featureImportances.toArray()
        shares = (feature_gains / (feature_gains.sum() or 1)).round(3).tolist()
        spark = self.zone_codes.table.sparkSession
        rows = list(zip(FEATURES, shares, strict=True))
        return literal_table(spark, rows, "feature string, importance double")

    def save(self, folder: str) -> None:
        """Save the trees, zone codes and training metrics as the next version in ``folder``.

        The metrics are written last and act as the commit marker, so an interrupted save is safe.
        """
        codes_df = self.zone_codes.table
        latest_version = next(
            files.matching(codes_df.sparkSession, folder, "version-*"), "version-0"
        )
        folder = f"{folder}/version-{int(latest_version.rpartition('-')[2]) + 1:06d}"
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
        codes_df.write.parquet(f"{folder}/zone_codes")
        metrics = [(self.mean_min, self.gains)]
        schema = "mean_min double, gains array<double>"
        literal_table(codes_df.sparkSession, metrics, schema).write.parquet(
            f"{folder}/training"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EtaModel":
        """Load the latest committed model version from ``folder``."""
        success_marker = next(
            files.matching(spark, folder, "version-*/training/_SUCCESS"), None
        )
        if success_marker is None:
            raise files.MissingInputError(f"No duration model found in {folder}.")
        folder = success_marker.removesuffix("/training/_SUCCESS")
        mean_min, gains = spark.read.parquet(f"{folder}/training").first()
        trees = None if mean_min is None else GBTRegressionModel.load(f"{folder}/trees")
        return cls(
            trees,
            materialize_and_measure(spark.read.parquet(f"{folder}/zone_codes")),
            mean_min,
            gains,
        )


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Keep records usable for training or testing; add ``duration_min`` and ``dispatch_hour``."""
    return records.filter(
        all_not_null("dispatch_time", "delivered_time", "distance_km")
    ).withColumns(
        {"duration_min": duration_min(), "dispatch_hour": hour("dispatch_time")}
    )


def score_scans(model: EtaModel, scans: DataFrame) -> DataFrame:
    """Deduplicate the scanner feed and return one prediction per message."""
    messages_df = scans.select(
        "scan_id", "delivery_id", "zone_id", "dispatch_time", "distance_km"
    )
    prediction_cols = ("zone_code", "predicted_min", "predicted_arrival")
    return model.predict(messages_df.distinct()).select(
        "scan_id", "delivery_id", *prediction_cols
    )


def run_holdout_trial(
    records: DataFrame, boosting: BoostingParams = DEFAULT_BOOSTING
) -> tuple[EtaModel, DataFrame]:
    """Train on a random 80% split and return the model with all usable records.

    Only the ``is_test`` rows have predictions.
    """
    split_df = with_random_holdout(filter_usable_records(records), seed=boosting.seed)
    model = EtaModel.fit(
        split_df.filter("NOT is_test"), boosting, build_zone_code_table(split_df)
    )
    test_df = model.predict(split_df.filter("is_test"))
    train_df = with_zone_codes(split_df.filter("NOT is_test"), model.zone_codes)
    return model, test_df.unionByName(train_df, allowMissingColumns=True)


def holdout_errors(trial_df: DataFrame) -> DataFrame:
    """Return the split sizes and the model and baseline test MAE for a ``run_holdout_trial``."""
    is_test = col("is_test")
    prediction_cols = {"mae_min": "predicted_min", "baseline_mae_min": "baseline_min"}
    return trial_df.agg(
        count_if(~is_test).alias("n_train"),
        count_if(is_test).alias("n_test"),
        *[
            round_half_even(mean_absolute_error(when(is_test, col(column))), 2).alias(
                metric
            )
            for metric, column in prediction_cols.items()
        ],
    )


def backtest(
    records: DataFrame,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    days: int = TEST_DAYS,
) -> DataFrame:
    """Predict the records of the last ``days`` with a model trained only on earlier records."""
    split_df = with_recent_holdout(filter_usable_records(records), days)
    return EtaModel.fit(split_df.filter("NOT is_test"), boosting).predict(
        split_df.filter("is_test")
    )


def zone_mean_errors(records: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Return the per-zone MAE of predicting the last ``days`` with the zone's historical mean.

    Zones with no training records fall back to the global mean duration.
    """
    split_df = _split_by_recency(records, days)
    return (
        _with_zone_means(split_df.filter("is_test"), split_df)
        .groupBy("zone_id")
        .agg(
            F.max("n_train").alias("n_train"),
            count("*").alias("n_test"),
            F.max("zone_mean").alias("predicted_min"),
            mean_absolute_error(col("zone_mean")).alias("mae_min"),
        )
    )


def zone_errors(
    records: DataFrame,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    days: int = TEST_DAYS,
) -> DataFrame:
    """Compare the per-zone MAE of the model and the zone-mean baseline on the same recent records.

    A single model is trained for all zones. Records without a distance are counted but not scored.
    """
    split_df = _split_by_recency(records, days)
    model = EtaModel.fit(
        filter_usable_records(split_df.filter("NOT is_test")), boosting
    )
    test_df = _with_zone_means(model.predict(split_df.filter("is_test")), split_df)
    baseline = when(all_not_null("distance_km"), col("zone_mean"))
    return test_df.groupBy("zone_id").agg(
        F.max("n_train").alias("n_train"),
        count("*").alias("n_test"),
        count("distance_km").alias("n_scored"),
        mean_absolute_error(baseline).alias("baseline_mae_min"),
        mean_absolute_error(col("predicted_min")).alias("mae_min"),
    )


def mean_absolute_error(prediction: Column) -> Column:
    """Return an aggregate for the MAE of ``prediction`` against ``duration_min``, in minutes."""
    return avg(F.abs(prediction - col("duration_min")))


def _split_by_recency(records: DataFrame, days: int) -> DataFrame:
    valid_df = records.filter(
        all_not_null("zone_id", "dispatch_time", "delivered_time")
    )
    return with_recent_holdout(
        valid_df.withColumn("duration_min", duration_min()), days
    )


def _with_zone_means(test_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Add each zone's ``n_train`` and ``zone_mean``, using the global mean for unseen zones."""
    zone_stats = materialize_and_measure(
        split_df.filter("NOT is_test")
        .groupBy("zone_id")
        .agg(count("*").alias("n_train"), avg("duration_min").alias("zone_mean")),
        overall_mean=F.expr("sum(zone_mean * n_train) / sum(n_train)"),
    )
    mean = coalesce("zone_mean", lit(zone_stats.figures.overall_mean))
    joined_df = lookup_join(test_df, zone_stats, ["zone_id"])
    return joined_df.withColumns({"n_train": zeroifnull("n_train"), "zone_mean": mean})


def _tree_features() -> dict[str, Column]:
    """Return the model input expressions for ``FEATURES``, keyed by internal column name."""
    return {
        "_distance": col("distance_km"),
        "_hour": hour("dispatch_time"),
        "_zone": col("zone_code"),
    }
