"""LSH Forest: MinHash signatures indexed in prefix tries (Bawa, Condie and Ganesan, 2005).

A signature holds one key per tree, and each label in a key is a MinHash value. Two sets with
Jaccard similarity ``s`` share the first ``d`` labels of a key with probability ``s ** d``. Each
trie is stored as its sorted keys, so the leaves under any node are contiguous.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, substring

from doorstep.llm import arrays

_LABEL_DTYPE = np.dtype(np.uint16)
_ELEMENT_BATCH_SIZE = 512
_LEAF_SCHEMA = (
    "doc_id long, text_hash long, copies long, size long, tree int, key binary"
)


@dataclass(frozen=True)
class ForestConfig:
    """LSH Forest parameters: the number of ``trees`` and the ``depth`` of each."""

    trees: int = 32
    depth: int = 8
    seed: int = 1

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets this similar share a prefix in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def prefix_for(self, similarity: float, min_recall: float) -> int:
        """Return the longest prefix length that achieves ``min_recall`` at ``similarity``."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(similarity, prefix_length) >= min_recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {min_recall} at {similarity}."
        )

    def signatures(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute MinHash labels for non-empty hash sets, with shape (sets, trees, depth)."""
        n_hashes = self.trees * self.depth
        seeds = np.arange(n_hashes, dtype=np.uint64) + np.uint64(
            self.seed * n_hashes + 1
        )
        multipliers = arrays.mix64(seeds).astype(np.uint32) | 1
        minhashes = np.full((len(hash_sets), n_hashes), 2**32 - 1, np.uint32)
        for elements, signature in zip(hash_sets, minhashes, strict=True):
            for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
                batch = elements[start : start + _ELEMENT_BATCH_SIZE].astype(np.uint32)
                np.minimum(
                    signature, (batch[:, None] * multipliers).min(axis=0), out=signature
                )
        return minhashes.astype(_LABEL_DTYPE).reshape(
            len(hash_sets), self.trees, self.depth
        )

    def tries(self, sketches: DataFrame, min_prefix_length: int) -> DataFrame:
        """Return the sorted leaves that may share ``min_prefix_length`` labels with another leaf.

        ``sketches`` has ``doc_id``, ``text_hash``, ``copies``, ``size`` and ``signature``. Each
        leaf gets ``tree``, ``key`` and ``matched``, an upper bound on its longest common prefix.
        The id is part of the range partitioning key, so duplicate keys do not cause skew.
        """
        width = self.depth * _LABEL_DTYPE.itemsize
        keys = array(
            *[substring("signature", n * width + 1, width) for n in range(self.trees)]
        )
        passthrough_columns = ["doc_id", "text_hash", "copies", "size"]
        return (
            sketches.select(*passthrough_columns, posexplode(keys).alias("tree", "key"))
            .repartitionByRange("tree", "key", "doc_id")
            .sortWithinPartitions("tree", "key")
            .mapInArrow(
                lambda batches: self._matched(batches, min_prefix_length),
                f"{_LEAF_SCHEMA}, matched int",
            )
        )

    def below(self, tries: DataFrame, prefix_length: int) -> DataFrame:
        """Return the leaves that may share a prefix of this length, adding it as ``prefix``."""
        candidates = tries.filter(col("matched") >= prefix_length)
        return candidates.withColumn(
            "prefix", substring("key", 1, prefix_length * _LABEL_DTYPE.itemsize)
        )

    def _matched(
        self, batches: Iterable[pa.RecordBatch], min_prefix_length: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = (
                arrays.flatten_bytes(batch["key"])[0]
                .view(_LABEL_DTYPE)
                .reshape(-1, self.depth)
            )
            lcp_lengths = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            ).sum(axis=1)
            # Neighbours outside the batch are unknown, so assume they match in full.
            lcp_lengths = np.pad(lcp_lengths, 1, constant_values=self.depth)
            matched = np.maximum(lcp_lengths[1:], lcp_lengths[:-1]).astype(np.int32)
            yield batch.append_column("matched", pa.array(matched)).filter(
                matched >= min_prefix_length
            )


def prefix_codes(signatures: np.ndarray, prefix_length: int) -> np.ndarray:
    """Hash the first ``prefix_length`` labels of each key, giving shape (sets, trees)."""
    weights = arrays.mix64(np.arange(1, prefix_length + 1, dtype=np.uint64))
    return signatures[:, :, :prefix_length].astype(np.uint64) @ weights
