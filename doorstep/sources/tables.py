"""Helpers to read and write Parquet tables and to build small DataFrames from literals."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from doorstep.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a carrier table, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a carrier table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_table(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write ``df`` in a single pass, partitioned by ``by`` as ``<path>/<by>=<value>``.

    All existing partitions are overwritten. The returned DataFrame reads the whole table, and
    filters on ``by`` benefit from partition pruning.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that starts no Python workers when evaluated."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame without starting Python workers, unlike ``createDataFrame``.

    ``schema`` is a DDL string of simple columns, such as ``"name string, amount bigint"``.
    """
    column_names = [column.split()[0] for column in schema.split(",")]
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    parsed_rows = from_json(lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))
