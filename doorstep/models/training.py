"""Shared helpers for preparing model input."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from doorstep.operators.lookup import MeasuredTable
from doorstep.scratch import checkpoint

# Fitting can take hundreds of passes, and every task in every pass has a fixed overhead.
_ROWS_PER_TASK = 25_000


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into MLlib's ``features`` column. They must not contain nulls."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def build_training_set(
    examples: MeasuredTable, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Partition and sort ``examples`` by their unique ``keys``, and add the feature vector.

    MLlib's seeded sampling depends on partitioning and row order, so a fit is only reproducible
    if both are independent of the input's storage layout and the cluster size.
    """
    num_partitions = max(1, math.ceil(examples.figures.n_rows / _ROWS_PER_TASK))
    partitioned_df = examples.table.repartition(
        num_partitions, *keys
    ).sortWithinPartitions(*keys)
    return checkpoint(with_feature_vector(partitioned_df, features))
