"""Read well-formed CSV files of delivery records, mapping columns by each file's header.

Columns may be in any order and quoted fields may contain newlines. The trade-off is that an
unparseable value fails the load. For exports with malformed lines, see ``sources.exports``.
"""

import csv
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from doorstep.operators.lookup import lookup_join
from doorstep.operators.ordered import with_row_number
from doorstep.schema import DELIVERIES_SCHEMA, RECORD_COLUMNS
from doorstep.scratch import checkpoint
from doorstep.sources import files
from doorstep.sources.csv_tables import read_csv_files
from doorstep.sources.tables import empty_table, literal_table

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class CsvReadResult:
    """The records and rejected files from reading a CSV directory.

    ``records`` has ``row_seq``, the delivery columns and the header as ``file_columns``.
    ``refused`` has the ``file_name`` and ``missing_columns`` of each rejected file.
    """

    records: DataFrame
    refused: DataFrame


def read_by_header(spark: SparkSession, input_dir: str) -> CsvReadResult:
    """Read every file whose header contains all delivery columns, ignoring unknown columns.

    Records keep their ``row_seq`` if every file has that column, and are otherwise renumbered in
    file order. Files with the same header are read in one scan.
    """
    files.require_non_empty_input(spark, input_dir, "CSV files")
    files.require_no_hidden_data(spark, input_dir)
    headers_df = checkpoint(_read_headers(spark, input_dir))
    valid_groups, invalid_headers = [], []
    for header, paths in (
        headers_df.groupBy("header").agg(collect_list("path")).collect()
    ):
        columns = next(csv.reader([header]), [])
        if missing_columns := [name for name in RECORD_COLUMNS if name not in columns]:
            invalid_headers.append((header, ",".join(missing_columns)))
        else:
            line_sep = "\r\n" if header.endswith("\r") else "\n"
            valid_groups.append(
                (columns, line_sep, [files.escape_glob(unquote(p)) for p in paths])
            )

    union_schema = (
        StructType([*DELIVERIES_SCHEMA])
        .add("file_columns", "string")
        .add("path", "string")
    )
    renumber = any("row_seq" not in columns for columns, _, _ in valid_groups)
    group_dfs = (
        _read_files_with_header(spark, *group, renumber) for group in valid_groups
    )
    records_df = reduce(
        DataFrame.unionByName, group_dfs, empty_table(spark, union_schema)
    )
    if renumber:
        numbered_df = lookup_join(
            records_df,
            with_row_number(headers_df.select("path"), [], ["path"], "n"),
            ["path"],
        )
        records_df = numbered_df.withColumn(
            "row_seq", shiftleft("n", _ROW_BITS) + col("row_seq")
        )
    rejected_df = headers_df.join(
        literal_table(spark, invalid_headers, "header string, missing_columns string"),
        "header",
    )
    return CsvReadResult(
        records_df.select(*DELIVERIES_SCHEMA.names, "file_columns"),
        rejected_df.select("file_name", "missing_columns"),
    )


def _read_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first line of each file, including any trailing carriage return.

    Lines that contain no delivery column name are replaced with an empty string. Partial
    aggregation then collapses them during the scan, which avoids sorting every line to find the
    first.
    """
    line = col("value")
    header_candidate = when(
        reduce(or_, map(line.contains, RECORD_COLUMNS)), line
    ).otherwise("")
    lines_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    return (
        lines_df.filter(col("_metadata.file_block_start") == 0)
        .select(
            col("_metadata.file_path").alias("path"), header_candidate.alias("value")
        )
        .withColumn("line_id", monotonically_increasing_id())
        .groupBy("path", "value")
        .agg(F.min("line_id").alias("line_id"))
        .groupBy("path")
        .agg(min_by("value", "line_id").alias("header"))
        .withColumn(
            "file_name", files.relative_file_path(spark, input_dir, col("path"))
        )
    )


def _read_files_with_header(
    spark: SparkSession,
    columns: list[str],
    line_sep: str,
    paths: list[str],
    renumber: bool,
) -> DataFrame:
    fields = [StructField(f"_{i}", StringType()) for i in range(len(columns))]
    for field in DELIVERIES_SCHEMA:
        if field.name in columns:
            fields[columns.index(field.name)] = field
    # Files are never split across partitions, so the generated IDs follow each file's row order.
    row_seq = (
        monotonically_increasing_id() % 2 ** _ROW_BITS if renumber else col("row_seq")
    )
    return read_csv_files(spark, paths, StructType(fields), line_sep).select(
        row_seq.alias("row_seq"),
        *RECORD_COLUMNS,
        lit(",".join(columns)).alias("file_columns"),
        col("_metadata.file_path").alias("path"),
    )
