"""Deduplicate resent messages, however often or however late they arrive."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_messages(
    messages: DataFrame, keys: Sequence[str] = ("scan_id",)
) -> DataFrame:
    """Deduplicate messages by ``keys``, using one shuffle and one state entry per key.

    Streaming ``dropDuplicates`` does no map-side aggregation, so a scanner stuck resending would
    overload a single task. Each Arrow batch is therefore deduplicated locally first, which needs
    neither a shuffle nor state.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        keys
    )
