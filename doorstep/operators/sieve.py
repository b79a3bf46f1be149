"""Bloom filter pre-filtering for shuffles that involve only some of a large table's keys.

There may be too many such keys to broadcast, so they are added to a Bloom filter, stored as a
bounded-size table of bit masks. A row that the filter rules out definitely has none of the keys
and skips the shuffle. The remaining rows go on to the exact join or window, so false positives
from a saturated filter cost time but never change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, xxhash64

from doorstep.scratch import checkpoint
from doorstep.session import get_broadcast_threshold, get_max_task_rows

# A slot is one row of the filter table. Each key sets three bits in one word of its slot.
_WORDS_PER_SLOT = 8
_KEYS_PER_SLOT = 32
_SLOT_BYTES = 136
_WORD_INDEX_SQL = f"int(pmod(shiftright(_hash, 18), {_WORDS_PER_SLOT}))"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)

# Approximate size of a delivery record in Parquet.
_STORED_ROW_BYTES = 32


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Check whether ``df`` is large enough to justify a Bloom filter, using only plan statistics."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes > get_max_task_rows(df.sparkSession) * _STORED_ROW_BYTES


class BloomFilter:
    """A Bloom filter over the keys in ``keys_df``, which is scanned twice. Null is a valid key."""

    def __init__(self, keys_df: DataFrame):
        max_slots = get_broadcast_threshold(keys_df.sparkSession) // _SLOT_BYTES
        self._keys = keys_df.schema
        self._n_slots = max(min(keys_df.count() // _KEYS_PER_SLOT, max_slots), 1)
        words = [
            expr(f"bit_or(if(_word = {word_index}, _bits, 0L))")
            for word_index in range(_WORDS_PER_SLOT)
        ]
        self._slots = checkpoint(
            self._located(keys_df).groupBy("_slot").agg(array(*words).alias("_words"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that might match a key and rows that definitely do not."""
        probed = self._located(df).join(broadcast(self._slots), "_slot", "left")
        might_match = expr("(get(_words, _word) & _bits) <=> _bits")
        return probed.filter(might_match).select(df.columns), probed.filter(
            ~might_match
        ).select(df.columns)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self.split(df)[0]

    def _located(self, df: DataFrame) -> DataFrame:
        key_cols = [col(field.name).try_cast(field.dataType) for field in self._keys]
        slot = expr(f"pmod(shiftright(_hash, 21), {self._n_slots})")
        return df.withColumn("_hash", xxhash64(*key_cols)).withColumns(
            {
                "_slot": slot,
                "_word": expr(_WORD_INDEX_SQL),
                "_bits": expr(_BIT_MASK_SQL),
            }
        )
