"""Defect injection job: write a CSV export with known defects for testing a cleaning job."""

from pyspark.sql import DataFrame

from doorstep.operators.defects import DEFAULT_DEFECT_PLAN, DefectPlan, inject_defects
from doorstep.schema import DELIVERIES_SCHEMA
from doorstep.sources.csv_tables import write_reports


def run(
    records: DataFrame, output_dir: str, plan: DefectPlan = DEFAULT_DEFECT_PLAN
) -> DataFrame:
    """Write the ``damaged`` export and its ``answer_key``, overwriting any previous output.

    The export has no defect labels. Its notes may contain line breaks, so clean it with
    ``cleaning.run_by_header``. The answer key and the returned records list the ``defects``
    injected into each ``row_seq``.
    """
    corrupted = inject_defects(records, plan)
    ground_truth = corrupted.select("row_seq", "copy_of", "defects").filter(
        "defects != ''"
    )
    outputs = {
        "damaged": lambda: corrupted.select(*DELIVERIES_SCHEMA.names),
        "answer_key": lambda: ground_truth,
    }
    write_reports(records.sparkSession, outputs, output_dir)
    return corrupted
