"""Read and write tables as CSV files with headers, with a lossless round trip.

For CSV from external systems, which may contain malformed lines, see ``sources.exports``.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.functions.csv_fields import QUOTE_OPTIONS, missing_to_null
from doorstep.session import run_in_parallel
from doorstep.sources.files import require_non_empty_input

# Use RFC 4180 quoting and preserve whitespace and microseconds. Spark's defaults do none of these.
_CSV_OPTIONS = QUOTE_OPTIONS | {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Fields may contain newlines, so files are not splittable. Keep each small enough for one task.
_MAX_ROWS_PER_FILE = 1_000_000

# The fastest level already compresses delivery records to under a third of their size.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", gzip: bool = False
) -> None:
    """Write ``df`` as a directory of CSV files with headers, overwriting by default.

    ``gzip`` compresses the files. This does not reduce read parallelism, as they are never split.
    """
    (
        df.write.mode(mode)
        .options(
            **_CSV_OPTIONS,
            timestampNTZFormat=_TIMESTAMP_FORMAT,
            maxRecordsPerFile=_MAX_ROWS_PER_FILE,
        )
        .options(**(_GZIP_OPTIONS if gzip else {}))
        .csv(path)
    )


def write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build reports concurrently, write each to ``<output_dir>/<name>`` and return them by name."""

    def write_report(name: str) -> DataFrame:
        report_df = report_builders[name]()
        write_csv(report_df, f"{output_dir}/{name}")
        return report_df

    report_dfs = run_in_parallel(
        spark, *[partial(write_report, name) for name in report_builders]
    )
    return dict(zip(report_builders, report_dfs, strict=True))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers, matching columns by position.

    Empty fields and NaN become null. A malformed value fails the read.
    """
    require_non_empty_input(spark, path, "CSV files")
    return read_csv_files(spark, [path], schema)


def read_csv_files(
    spark: SparkSession, paths: list[str], schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read the given files like ``read_csv``, using ``line_sep`` as the record separator."""
    options = _CSV_OPTIONS | {
        "lineSep": line_sep,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    df = spark.read.options(**options).csv(paths, schema)
    return df.withColumns(
        {f.name: missing_to_null(df[f.name], f.dataType) for f in schema}
    )
