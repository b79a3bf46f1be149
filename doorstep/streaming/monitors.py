"""Streaming monitors for duration outliers, data quality, cost trends and ETA model error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull, lit, to_date, when

from doorstep.functions.nulls import all_not_null
from doorstep.functions.times import add_minutes
from doorstep.models.eta import EtaModel, mean_absolute_error, filter_usable_records
from doorstep.operators.labels import standardize_zones
from doorstep.operators.lookup import lookup_join
from doorstep.operators.outliers import (
    FENCE_COLUMNS,
    SEGMENT_KEYS,
    compute_duration_fences,
    with_timing_columns,
)
from doorstep.operators.trends import rolling_mean
from doorstep.streaming.resends import deduplicate_messages
from doorstep.streaming.runner import LiveTable, append_to_table, start_daily_report

LATE_THRESHOLD_MIN = 60


def outlier_alerts(
    scans: DataFrame,
    history: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Append to ``alerts`` each scan whose duration is an outlier relative to ``history``.

    Scans with a missing duration or fence are reported as ``unjudged``. Filtering runs before
    deduplication, so only scans that raise an alert are kept in state.
    """
    fences_df = compute_duration_fences(
        with_timing_columns(standardize_zones(history, aliases))
    )
    joined_df = lookup_join(
        with_timing_columns(standardize_zones(scans, aliases)), fences_df, SEGMENT_KEYS
    )
    reason = (
        when(~all_not_null("duration_min", *FENCE_COLUMNS), "unjudged")
        .when(col("duration_min") < col("lower_fence"), "short")
        .when(col("duration_min") > col("upper_fence"), "long")
    )
    alert_columns = (
        "scan_id",
        "delivery_id",
        "zone_id",
        "duration_min",
        *FENCE_COLUMNS,
    )
    alerts_df = joined_df.select(*alert_columns, reason.alias("reason")).filter(
        all_not_null("reason")
    )
    return append_to_table(deduplicate_messages(alerts_df), output_dir, "alerts", every)


def feed_quality(
    scans: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain ``quality``: exact daily counts of resent, late, duplicate and incomplete scans.

    Streaming aggregations do not support exact distinct counts. Each message is therefore unpivoted
    into three rows (scan ID, delivery ID and zone label), which are deduplicated per day.
    """
    late_cutoff = add_minutes(col("delivered_time"), LATE_THRESHOLD_MIN)
    null_checks = {
        "n_null_weight": isnull("package_weight_kg"),
        "n_null_outcome": isnull("delivery_outcome"),
        "n_null_window_end": isnull("promised_window_end"),
    }
    messages_df = scans.select(
        to_date("received_time").alias("received_date"),
        (col("received_time") > late_cutoff).alias("is_late"),
        *[is_null.alias(name) for name, is_null in null_checks.items()],
        col("scan_id").cast("string").alias("scan"),
        col("delivery_id").alias("id"),
        col("zone_id").alias("label"),
    )
    id_columns = ["received_date", "is_late", *null_checks]
    unpivoted_df = messages_df.unpivot(
        id_columns, ["scan", "id", "label"], "fact", "value"
    )
    distinct_df = deduplicate_messages(unpivoted_df, ["received_date", "fact", "value"])
    all_messages_df = messages_df.select("received_date", lit("message").alias("fact"))

    fact = col("fact")
    counts = {
        "n_messages": count_if(fact == "message"),
        "n_scans": count_if(fact == "scan"),
        "n_late": count_if((fact == "scan") & col("is_late")),
        "n_duplicate_ids": count_if(fact == "scan") - count_if(fact == "id"),
        "n_zone_labels": count_if((fact == "label") & all_not_null("value")),
    } | {name: count_if((fact == "scan") & col(name)) for name in null_checks}
    daily_df = (
        distinct_df.unionByName(all_messages_df, allowMissingColumns=True)
        .groupBy("received_date")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    return start_daily_report(daily_df, output_dir, "quality", every)


def cost_trend(
    scans: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain ``trend``: the mean cost per dispatch date and its rolling average.

    Late-arriving scans also update past dates.
    """
    costs_df = scans.filter(all_not_null("dispatch_time")).select(
        "scan_id", to_date("dispatch_time").alias("dispatch_date"), "transport_cost"
    )
    daily_df = (
        deduplicate_messages(costs_df)
        .groupBy("dispatch_date")
        .agg(F.count("*").alias("n_scans"), avg("transport_cost").alias("daily_mean"))
    )

    def with_rolling_mean(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "rolling_mean", rolling_mean("daily_mean", "dispatch_date")
        )

    return start_daily_report(daily_df, output_dir, "trend", every, with_rolling_mean)


def eta_error(
    scans: DataFrame, model: EtaModel, output_dir: str, every: str | None = None
) -> LiveTable:
    """Append each usable scan exactly once to ``predictions``, and return the daily error."""
    scored_df = model.predict(filter_usable_records(scans)).select(
        "scan_id",
        to_date("received_time").alias("received_date"),
        "duration_min",
        "baseline_min",
        "predicted_min",
    )
    predictions = append_to_table(
        deduplicate_messages(scored_df), output_dir, "predictions", every
    )
    return LiveTable(predictions.query, lambda: compute_daily_error(predictions.read()))


def compute_daily_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the baseline and the model per received date."""
    return predictions.groupBy("received_date").agg(
        F.count("*").alias("n_scored"),
        mean_absolute_error(col("baseline_min")).alias("baseline_mae_min"),
        mean_absolute_error(col("predicted_min")).alias("mae_min"),
    )
