"""Streaming source for the scanner feed, a directory that receives Parquet files of scans."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.schema import SCANS_SCHEMA
from doorstep.sources import files


def stream_scans(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the feed with its explicit schema, at most ``max_files`` files per micro-batch."""
    files.require_folder(spark, path, "scanner feed")
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, sep, file_name = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    return (
        files.create_file_stream_reader(spark, max_files)
        .schema(SCANS_SCHEMA)
        .parquet(path)
    )
