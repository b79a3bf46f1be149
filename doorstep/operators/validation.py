"""Validation and repair of records against valid value ranges and the standard delivery window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, split, when

from doorstep.functions.planning import DEFAULT_RULES, PlanningRules
from doorstep.functions.text import join_matching_names, padded_id
from doorstep.schema import DELIVERED, REDELIVERY_REQUIRED

# Minimum valid values for a delivery.
MIN_DISTANCE_KM = 0.5
MIN_WEIGHT_KG = 0.2
MIN_VOLUME = 1


def implied_outcome() -> Column:
    """Derive the delivery outcome from ``first_attempt_success``."""
    success = col("first_attempt_success")
    return when(success, DELIVERED).when(~success, REDELIVERY_REQUIRED)


def with_rule_violations(
    records: DataFrame, rules: PlanningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``broken_rules``, the comma-separated names of the rules that each record violates.

    A null counts as a violation only in ``delivery_id``.
    """
    outcome = col("delivery_outcome")
    is_known_outcome = outcome.isin(DELIVERED, REDELIVERY_REQUIRED)
    violations = {
        "missing_id": col("delivery_id").isNull(),
        "negative_duration": col("delivered_time") < col("dispatch_time"),
        "reversed_window": col("promised_window_end") < col("promised_window_start"),
        "low_distance": col("distance_km") < MIN_DISTANCE_KM,
        "low_weight": col("package_weight_kg") < MIN_WEIGHT_KG,
        "low_volume": col("shipment_volume") < MIN_VOLUME,
        "low_cost": col("transport_cost") < rules.min_cost,
        "unknown_outcome": ~is_known_outcome,
        "outcome_conflict": is_known_outcome & (outcome != implied_outcome()),
    }
    return records.withColumn("broken_rules", join_matching_names(violations))


def explode_violations(invalid_records: DataFrame) -> DataFrame:
    """Return one row per record and violated rule."""
    rule = explode(split("broken_rules", ","))
    return invalid_records.select("row_seq", rule.alias("rule_name"), "delivery_id")


def find_irregular_windows(
    records: DataFrame, rules: PlanningRules = DEFAULT_RULES
) -> DataFrame:
    """Find dispatched records whose promised window is missing or differs from the standard one."""
    dispatch_time = col("dispatch_time")
    start = col("promised_window_start")
    end = col("promised_window_end")
    rule_start = rules.window_start(dispatch_time)
    rule_end = rules.window_end(dispatch_time)
    is_missing = start.isNull() | end.isNull()
    is_mismatch = (start != rule_start) | (end != rule_end)
    return records.filter(
        dispatch_time.isNotNull() & (is_missing | is_mismatch)
    ).select(
        "row_seq",
        start,
        end,
        rule_start.alias("rule_start"),
        rule_end.alias("rule_end"),
        when(is_missing, "missing").otherwise("differs").alias("finding"),
    )


def repair_records(
    records: DataFrame, rules: PlanningRules = DEFAULT_RULES
) -> DataFrame:
    """Fill null ids, windows and outcomes from each record's other fields, and add ``n_repaired``."""
    dispatch_time = col("dispatch_time")
    derived = {
        "delivery_id": padded_id("D", col("row_seq"), 5),
        "promised_window_start": rules.window_start(dispatch_time),
        "promised_window_end": rules.window_end(dispatch_time),
        "delivery_outcome": implied_outcome(),
    }
    repair_flags = [
        (col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in derived.items()
    ]
    repaired = {name: coalesce(name, value) for name, value in derived.items()}
    return records.withColumns(repaired | {"n_repaired": sum(repair_flags)})
