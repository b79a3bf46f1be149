"""Validation job: split records by whether they pass the schema's range checks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from doorstep.operators.validation import with_rule_violations
from doorstep.sources.tables import write_partitioned_table

PASSING, FAILING = "passing", "failing"


@dataclass(frozen=True)
class ValidationResult:
    """The stored passing and failing records. Failing records include ``broken_rules``."""

    passing: DataFrame
    failing: DataFrame


def run(records: DataFrame, output_dir: str) -> ValidationResult:
    """Write each record to ``records/verdict=passing`` or ``records/verdict=failing``."""
    verdict = when(col("broken_rules") == "", PASSING).otherwise(FAILING)
    validated = with_rule_violations(records).withColumn("verdict", verdict)
    stored = write_partitioned_table(validated, f"{output_dir}/records", by="verdict")
    return ValidationResult(
        passing=stored.filter(col("verdict") == PASSING).drop(
            "verdict", "broken_rules"
        ),
        failing=stored.filter(col("verdict") == FAILING).drop("verdict"),
    )
