"""DataFrame helpers shared by the corpus operators."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from doorstep.operators.lookup import measure_materialized
from doorstep.scratch import create_scratch_dir
from doorstep.session import configured
from doorstep.sources import files

_SPLIT_BYTES = 32 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame if it has too few input files to use the available cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    needs_repartition = (
        size_bytes < cores * _SPLIT_BYTES and 0 < 2 * len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if needs_repartition else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at each use inside a lambda."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def join_stored(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialised table on row-identifying keys, broadcasting only if measured as small."""
    return df.join(measure_materialized(stored_df).for_join(), list(keys), how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels and labels with no matching document
    are ignored. Rows are deduplicated by id, keeping the maximum label and the text that sorts last.
    """
    texts = select_texts(docs)
    valid_labels = labels.filter(col("label").isNotNull()).join(
        texts, "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_rows)
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow can open inside a task."""
    return re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, path))


class Workspace:
    """Manages the intermediate tables of one operator run in the shared scratch directory.

    A stored table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    Tables are deleted when they are released, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, purpose)
        self._made: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{len(self._made)}"
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            # Rows may be megabytes each, so the writer must check the row group size after each row.
            df.write.options(
                **{"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
            ).parquet(path, compression="zstd")
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._made.append((stored_df, path))
        return stored_df

    def uri(self, table: DataFrame) -> str:
        """Return the Arrow URI that tasks use to read a table returned by ``store``."""
        return next(
            to_arrow_uri(self._spark, path)
            for stored_df, path in self._made
            if stored_df is table
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by ``store``. They must not be read afterwards."""
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        for stored_df, path in self._made:
            if any(stored_df is table for table in tables):
                hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)
