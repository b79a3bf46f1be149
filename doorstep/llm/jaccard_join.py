"""A self-join of documents on the Jaccard similarity of their word n-grams.

Documents with identical n-gram sets are deduplicated first. The rest are bucketed by shared prefix
in an LSH forest, and the exact similarity is computed within each bucket (a tree node). The search
starts with full keys, then uses a prefix short enough to find a link exactly at the threshold with
the target recall. Links already found say nothing about weaker ones, so it never stops early.

Each node is verified in tiles of bounded size. A tile returns one row per document, with a link
count and one spanning tree edge, so the pairs of a large group are never materialised as rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from doorstep.llm import arrays, components
from doorstep.llm.frames import (
    Workspace,
    join_stored,
    repartition_if_small,
    select_texts,
)
from doorstep.llm.lsh_forest import ForestConfig, prefix_codes
from doorstep.llm.shingles import shingle_sets, jaccard_similarities
from doorstep.operators.lookup import lookup_join

_BATCH_BYTES = 4 << 20
_LINK_BATCH_SIZE = 8192
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, fingerprint binary, size long, signature binary"
)
_LINK_SCHEMA = "node long, parent long, n_links long"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles are at least ``threshold`` similar.

    There are no false positives. ``recall`` is the minimum probability of finding any given true
    link. Each side of a tile is limited to roughly ``block_docs`` documents and ``block_shingles``
    shingles.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.99999
    forest: ForestConfig = ForestConfig()
    block_docs: int = 2000
    block_shingles: int = 1_000_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id``, with its ``class_id`` and ``n_links``.

        A class is a connected component of linked documents, identified by its smallest id.
        ``n_links`` counts the other documents that meet the threshold, including exact duplicates.

        Null text is treated as empty, and texts without words are linked only if they are equal.
        Rows with a null id are dropped. Repeated ids are deduplicated, keeping the text with the
        smallest hash. Other columns are ignored, and empty input produces no rows.
        """
        workspace = Workspace(docs.sparkSession, "jaccard")
        texts = repartition_if_small(select_texts(docs)).withColumn(
            "text_hash", xxhash64("text")
        )
        sketch_cols = ["text_hash", "size", "signature"]
        sketches = workspace.store(
            texts.mapInArrow(self._sketch, _SKETCH_SCHEMA)
            .groupBy("doc_id")
            .agg(F.min(struct(*sketch_cols, "fingerprint")).alias("one"))
            .select("doc_id", "one.*")
        )
        distinct_sketches = workspace.store(
            sketches.groupBy("fingerprint")
            .agg(
                F.min(struct("doc_id", *sketch_cols)).alias("first"),
                count("*").alias("copies"),
            )
            .select("fingerprint", "first.*", "copies")
        )
        links = self._search(texts, distinct_sketches, workspace)
        roots = components.find_component_roots(
            links.filter(col("parent") < col("node")), workspace
        )
        linked_fingerprints = (
            distinct_sketches.select(
                "fingerprint", col("doc_id").alias("node"), "copies"
            )
            .join(
                links.groupBy("node").agg(F.sum("n_links").alias("near")),
                "node",
                "left",
            )
            .join(roots, "node", "left")
            .select(
                "fingerprint",
                coalesce("parent", "node").alias("class_id"),
                (zeroifnull("near") + col("copies") - 1).alias("n_links"),
            )
            .filter(col("n_links") > 0)
        )
        return lookup_join(
            sketches.select("doc_id", "fingerprint"),
            linked_fingerprints,
            ["fingerprint"],
        ).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
        )

    def _search(
        self, texts: DataFrame, distinct_sketches: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Verify nodes at full key length, then at the shortest prefix, and union the results."""
        min_prefix_len = self.forest.prefix_for(self.threshold, self.recall)
        tries = workspace.store(self.forest.tries(distinct_sketches, min_prefix_len))
        links = seen_nodes = prev_prefix_len = None
        for prefix_len in dict.fromkeys([self.forest.depth, min_prefix_len]):
            leaves = self.forest.below(tries, prefix_len)
            nodes = self._nodes(leaves)
            nodes = workspace.store(
                nodes
                if seen_nodes is None
                else nodes.join(seen_nodes, "members", "left_anti")
            )
            tile_assignments = workspace.store(_assign_tiles(leaves, nodes))
            new_links = workspace.store(
                self._verified(texts, tile_assignments, prefix_len, prev_prefix_len)
            )
            workspace.release(tile_assignments)
            links = new_links if links is None else links.unionByName(new_links)
            seen_nodes = nodes if seen_nodes is None else seen_nodes.unionByName(nodes)
            prev_prefix_len = prefix_len
        workspace.release(tries)
        return links

    def _nodes(self, leaves: DataFrame) -> DataFrame:
        """Return nodes with multiple leaves, deduplicated by ``members`` (first tree kept)."""
        required_blocks = greatest(
            count("*") / self.block_docs, F.sum("size") / self.block_shingles
        )
        return (
            leaves.groupBy("tree", "prefix")
            .agg(
                count("*").alias("n_leaves"),
                bit_xor(xxhash64("doc_id")).alias("members"),
                ceil(required_blocks).alias("blocks"),
            )
            .filter(col("n_leaves") > 1)
            .groupBy("members")
            .agg(F.min(struct("tree", "prefix", "blocks")).alias("first"))
            .select("members", "first.*")
        )

    def _verified(
        self,
        texts: DataFrame,
        tile_assignments: DataFrame,
        prefix_len: int,
        prev_prefix_len: int | None,
    ) -> DataFrame:
        return (
            join_stored(texts, tile_assignments, ["doc_id", "text_hash"], "inner")
            .groupBy("members", "left_block", "right_block")
            .applyInArrow(
                lambda tile: self._verify(tile, prefix_len, prev_prefix_len),
                _LINK_SCHEMA,
            )
        )

    def _sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            doc_shingles = shingle_sets(batch["text"], self.width)
            signatures = self.forest.signatures(doc_shingles).reshape(
                len(doc_shingles), -1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                    ],
                    "size": [len(shingles) for shingles in doc_shingles],
                    "signature": arrays.matrix_to_binary(signatures),
                }
            )

    def _verify(
        self, tile: pa.Table, prefix_len: int, prev_prefix_len: int | None
    ) -> pa.Table:
        """Count a tile's links, skipping those counted at a longer prefix or in an earlier tree."""
        ids, unique_idx = np.unique(tile["doc_id"].to_numpy(), return_index=True)
        tile = tile.take(unique_idx)
        doc_shingles = shingle_sets(tile["text"].combine_chunks(), self.width)
        blocks = tile["block"].to_numpy()
        block_pair = tile["left_block"][0].as_py(), tile["right_block"][0].as_py()
        left, right = (np.flatnonzero(blocks == block) for block in block_pair)
        if not len(left) or not len(right):
            return pa.table({})
        if block_pair[0] == block_pair[1]:
            similarity = np.triu(jaccard_similarities(doc_shingles, doc_shingles), 1)
        else:
            similarity = jaccard_similarities(
                [doc_shingles[i] for i in left], [doc_shingles[i] for i in right]
            )
        row, column = np.nonzero(similarity >= self.threshold)

        signatures = self.forest.signatures(doc_shingles)
        searched_codes = prefix_codes(
            signatures[:, : tile["tree"][0].as_py()], prefix_len
        )
        if prev_prefix_len:
            searched_codes = np.hstack(
                [searched_codes, prefix_codes(signatures, prev_prefix_len)]
            )
        is_new = _all_columns_differ(searched_codes, left[row], right[column])
        if not is_new.any():
            return pa.table({})

        row, column = row[is_new], column[is_new]
        src, dst = left[row], right[column]
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        columns = [ids, ids[_label_components(len(ids), src, dst)], n_links]
        return pa.table(columns, names=["node", "parent", "n_links"]).filter(
            n_links > 0
        )


def _assign_tiles(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Hash each node's leaves into blocks and replicate each leaf to every tile using its block."""
    return (
        lookup_join(leaves, nodes, ["tree", "prefix"], "inner")
        .withColumn("block", pmod(xxhash64("doc_id"), col("blocks")))
        .withColumn("facing", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            *["doc_id", "text_hash", "copies", "members", "tree", "block"],
            least("block", "facing").alias("left_block"),
            greatest("block", "facing").alias("right_block"),
        )
    )


def _all_columns_differ(
    codes: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that differ in every column of ``codes``."""
    all_differ = np.empty(len(left_rows), bool)
    for start in range(0, len(left_rows), _LINK_BATCH_SIZE):
        batch = slice(start, start + _LINK_BATCH_SIZE)
        all_differ[batch] = (codes[left_rows[batch]] != codes[right_rows[batch]]).all(
            axis=1
        )
    return all_differ


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent
