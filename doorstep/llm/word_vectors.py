"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every token has a fixed, sparse, random index vector. Its word vector is the sum of the index
vectors of its neighbours across the corpus, so tokens that occur in similar contexts get similar
vectors. The sums need a single pass and no iterative training, and can be merged across tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from doorstep.llm import arrays
from doorstep.llm.frames import repartition_if_small
from doorstep.llm.tokens import Tokens, iter_text_chunks

_NUM_SHARDS = 64
# Maximum partial sums merged per group in the two-level aggregation, up to _FAN_IN ** 2 partitions.
_FAN_IN = 1024
_SHARD_SCHEMA = "slab long, sums binary"


@dataclass(frozen=True)
class RandomIndexing:
    """Random indexing estimator and its hyperparameters.

    Tokens are case-sensitive words and runs of symbols. They are hashed into ``slots`` buckets,
    which bounds the table size for any vocabulary. An index vector has ``nonzero`` entries of 1 or
    -1 among its ``dimensions``, and the context extends ``window`` tokens to each side. A token
    seen fewer than about ``min_count`` times gets a zero vector, since it would otherwise overfit
    the few documents it appears in.
    """

    slots: int = 1 << 16
    dimensions: int = 32
    nonzero: int = 4
    window: int = 2
    min_count: int = 10

    def fit(self, docs: DataFrame) -> "WordVectors":
        """Sum each token's context vectors over the ``text`` column; unseen tokens get zeros."""
        shards = (
            repartition_if_small(docs.select("text"))
            .mapInArrow(self._context_sums, _SHARD_SCHEMA)
            .withColumn("share", floor(spark_partition_id() / _FAN_IN))
            .groupBy("slab", "share")
            .applyInArrow(_sum_partials, _SHARD_SCHEMA)
            .groupBy("slab")
            .applyInArrow(_sum_partials, _SHARD_SCHEMA)
            .toArrow()
        )
        sums = np.zeros((self.slots, self.dimensions), np.float32)
        if len(shards):
            sums.flat = arrays.unpack_all(shards.sort_by("slab")["sums"], np.int64)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        # A sum of n random entries of 1 or -1 has a squared norm of about n.
        is_rare = norms**2 < self.min_count * 2 * self.window * self.nonzero
        return WordVectors(np.where(is_rare, 0, sums / np.maximum(norms, 1)))

    def _context_sums(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(self.slots * self.dimensions, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                self._add_contexts(sums, Tokens(texts, symbols=True))
        if sums.any():
            packed = [arrays.pack(shard) for shard in np.array_split(sums, _NUM_SHARDS)]
            yield pa.record_batch({"slab": np.arange(_NUM_SHARDS), "sums": packed})

    def _add_contexts(self, sums: np.ndarray, tokens: Tokens) -> None:
        hashes, rows = tokens.hashes(), tokens.rows
        offsets = _slots(hashes, self.slots) * self.dimensions
        for entry in range(self.nonzero):
            random_bits = arrays.mix64(hashes + np.uint64(entry))
            dimension = _slots(random_bits, self.dimensions)
            sign = (random_bits & 2).view(np.int64) - 1
            for lag in range(1, self.window + 1):
                same_doc = rows[lag:] == rows[:-lag]
                np.add.at(
                    sums, offsets[lag:] + dimension[:-lag], sign[:-lag] * same_doc
                )
                np.add.at(sums, offsets[:-lag] + dimension[lag:], sign[lag:] * same_doc)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit vector per hash slot, or zeros for rare and unseen tokens."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The number of features that ``pool`` returns per text."""
        return 4 * self.table.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each full text's word vectors in four ways; return zeros if no token has a vector.

        The mean and standard deviation describe its vocabulary. The other two measure repetition:
        the normalised sums of absolute vector values over its distinct tokens, and over tokens
        that repeat one of the previous two.
        """
        pooled = []
        for chunk in iter_text_chunks(texts):
            tokens = Tokens(chunk, symbols=True)
            slots = _slots(tokens.hashes(), len(self.table))
            pooled += [
                self._pooled(slots[start:stop])
                for start, stop in pairwise(tokens.bounds)
            ]
        return np.array(pooled, np.float32).reshape(len(texts), self.pooled_width)

    def _pooled(self, slots: np.ndarray) -> list[np.ndarray]:
        unique_slots, inverse, counts = np.unique(
            slots, return_inverse=True, return_counts=True
        )
        is_repeat = (inverse[2:] == inverse[1:-1]) | (inverse[2:] == inverse[:-2])
        repeat_counts = np.bincount(inverse[2:][is_repeat], minlength=len(unique_slots))
        vectors = self.table[unique_slots].astype(float)
        n_tokens = max(counts @ vectors.any(axis=1), 1)
        magnitudes = np.abs(vectors)
        mean = counts @ vectors / n_tokens
        std = np.sqrt(np.maximum(counts @ vectors**2 / n_tokens - mean**2, 0))
        return [
            mean,
            std,
            magnitudes.sum(axis=0) / n_tokens,
            repeat_counts @ magnitudes / n_tokens,
        ]


def _slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map the upper 32 bits of each hash to ``[0, n_slots)`` by multiply-shift, avoiding modulo."""
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64)


def _sum_partials(parts: pa.Table) -> pa.Table:
    total = sum(arrays.unpack(packed.as_py(), np.int64) for packed in parts["sums"])
    return pa.table({"slab": parts["slab"][:1], "sums": [arrays.pack(total)]})
