"""Predict the probability that a first attempt fails from the van, zone and dispatch time.

Each factor is target-encoded as the log odds ratio of its value's historical failure rate to the
overall rate, and a logistic regression is fitted on the encoded factors. The model therefore has
four coefficients regardless of fleet size, and an unseen van or zone is treated as average.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, hour, lit, log, weekday

from doorstep.functions.nulls import all_not_null
from doorstep.functions.numbers import total
from doorstep.models.training import build_training_set
from doorstep.operators.lookup import (
    MeasuredTable,
    lookup_join,
    materialize_and_measure,
)
from doorstep.operators.sampling import TEST_DAYS, with_recent_holdout
from doorstep.scratch import stage_to_parquet
from doorstep.session import run_in_parallel

FACTORS = ("van_id", "zone_id", "dispatch_hour", "dispatch_weekday")

# Smoothing pseudo-count: shrinks each rate towards the overall rate by this many average deliveries.
_PRIOR_DELIVERIES = 50
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class FailureRates:
    """First-attempt failure statistics, overall and for each value of each factor."""

    overall: float
    by_factor: Mapping[str, MeasuredTable]

    @classmethod
    def count(cls, attempts: DataFrame) -> "FailureRates":
        """Count the deliveries and failures in ``attempts`` for each factor value."""

        def count_by(factor: str) -> MeasuredTable:
            agg_exprs = (
                F.count("*").alias("_n"),
                count_if("failed").alias("_failures"),
            )
            counts_df = attempts.groupBy(factor).agg(*agg_exprs)
            return materialize_and_measure(
                counts_df, n=total("_n"), failures=total("_failures")
            )

        tables = run_in_parallel(
            attempts.sparkSession, *[partial(count_by, f) for f in FACTORS]
        )
        totals = tables[0].figures
        return cls(
            (totals.failures + 0.5) / (totals.n + 1),
            dict(zip(FACTORS, tables, strict=True)),
        )

    def with_effects(self, df: DataFrame, were_counted: bool = False) -> DataFrame:
        """Add a target-encoded ``<factor>_effect`` column for each factor.

        Set ``were_counted`` for rows included in the counts, to apply leave-one-out encoding.
        """
        excluded_n, excluded_failures = (
            (1, col("failed").cast("int")) if were_counted else (0, 0)
        )
        smoothed_failures = (
            col("_failures") - excluded_failures + _PRIOR_DELIVERIES * self.overall
        )
        rate = smoothed_failures / (col("_n") - excluded_n + _PRIOR_DELIVERIES)
        effect = coalesce(log(rate / (1 - rate)) - _log_odds(self.overall), lit(0.0))
        for factor, counts in self.by_factor.items():
            joined_df = lookup_join(df, counts, [factor])
            df = joined_df.withColumn(f"{factor}_effect", effect).drop(
                "_n", "_failures"
            )
        return df


@dataclass(frozen=True)
class FailureModel:
    """Historical failure rates with the fitted logistic regression coefficient for each factor."""

    rates: FailureRates
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, attempts: DataFrame) -> "FailureModel":
        """Fit the model on the output of ``get_first_attempts``, which is scanned several times."""
        rates = FailureRates.count(attempts)
        effect_cols = [f"{factor}_effect" for factor in FACTORS]
        aggregated = materialize_and_measure(
            rates.with_effects(attempts, were_counted=True)
            .groupBy(*effect_cols, col("failed").cast("double").alias("label"))
            .count(),
            has_both_results=F.min("label") < F.max("label"),
        )
        if not aggregated.figures.has_both_results:
            return cls(rates, _log_odds(rates.overall), {})
        regression = LogisticRegression(
            weightCol="count", regParam=_REG_PARAM, standardization=False
        )
        model = regression.fit(
            build_training_set(
                aggregated, keys=[*effect_cols, "label"], features=effect_cols
            )
        )
        weights = dict(
            zip(effect_cols, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(rates, model.intercept, weights)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``failure_probability``, which is never null."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        encoded_df = self.rates.with_effects(_with_factors(records))
        return encoded_df.select(
            *records.columns, probability.alias("failure_probability")
        )


def get_first_attempts(deliveries: DataFrame) -> DataFrame:
    """Return ``FACTORS`` and ``failed`` for dispatched deliveries with a first-attempt outcome."""
    labelled_df = _with_factors(
        deliveries.filter(all_not_null("dispatch_time", "first_attempt_success"))
    )
    failed = (~col("first_attempt_success")).alias("failed")
    return labelled_df.select("row_seq", "dispatch_time", *FACTORS, failed)


def backtest(deliveries: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Score the deliveries of the last ``days`` with a model trained only on earlier deliveries."""
    split_df = with_recent_holdout(
        stage_to_parquet(get_first_attempts(deliveries)), days
    )
    return FailureModel.fit(split_df.filter("NOT is_test")).predict(
        split_df.filter("is_test")
    )


def _with_factors(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "dispatch_hour": hour("dispatch_time"),
            "dispatch_weekday": weekday("dispatch_time"),
        }
    )


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))
