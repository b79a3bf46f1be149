"""Exact top-k search by integer inner product over a block-partitioned, bit-sliced index."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from doorstep.llm import arrays
from doorstep.llm.bit_slices import SlicedBlock

_QUERY_BATCH_SIZE = 16
_INDEX_SCHEMA = "block long, ids binary, base long, shape array<long>, slices binary"
_QUERY_SCHEMA = "batch long, query_ids binary, weights binary"


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` as an integer ``vector`` of ``floor(scale * x)``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """

    def is_finite(x: Column) -> Column:
        return x.isNotNull() & ~isnan(x) & (F.abs(x) != math.inf)

    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    block_rows: int = 8192,
    batch_queries: int = 2048,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows.

    Both inputs have the schema returned by ``quantise_embeddings``. A query never matches its own
    id, ties are broken by the smaller id, and all rows are returned if there are fewer than ``k``.
    Index blocks of about ``block_rows`` rows are cross joined with batches of about
    ``batch_queries`` queries. Each pair (a tile) is a bounded unit of work that emits ``k`` rows
    per query. Nothing is broadcast, so both inputs may be of any size.

    Shorter vectors are zero-padded. Duplicate ids are deduplicated, keeping the vector with the
    smallest hash. Other columns are ignored, and empty input gives no rows. If scores could
    overflow 64 bits, the job fails instead of returning incorrect results.
    """
    n_blocks = max(math.ceil(rows.count() / block_rows), 1)
    n_batches = max(math.ceil(queries.count() / batch_queries), 1)
    index = _group_by_hash_partition(rows, n_blocks).applyInArrow(
        _build_index_block, _INDEX_SCHEMA
    )
    query_batches = _group_by_hash_partition(queries, n_batches).applyInArrow(
        _build_query_batch, _QUERY_SCHEMA
    )

    def replicate_to_tiles(df: DataFrame, key_col: str, n_replicas: int) -> DataFrame:
        replica_ids = sequence(lit(0).cast("long"), lit(n_replicas - 1))
        # Tiles are small to shuffle but slow to compute, so partitions must not be coalesced.
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.withColumn(key_col, explode(replica_ids)).repartition(
            n_partitions, "block", "batch"
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicate_to_tiles(index, "batch", n_batches)
        .join(
            replicate_to_tiles(query_batches, "block", n_blocks).hint("merge"),
            ["block", "batch"],
        )
        .mapInArrow(
            lambda tiles: _search_tiles(tiles, k),
            "query_id long, vec_id long, score long",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _group_by_hash_partition(vectors: DataFrame, n_partitions: int) -> GroupedData:
    partition_id = pmod(xxhash64("vec_id"), lit(n_partitions)).alias("part")
    hashed = vectors.select(
        partition_id, "vec_id", "vector", xxhash64("vector").alias("hash")
    )
    return hashed.groupBy("part")


def _to_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a zero-padded matrix."""
    vectors = vectors.sort_by([("vec_id", "ascending"), ("hash", "ascending")])
    vectors = vectors.take(arrays.find_runs(vectors["vec_id"].to_numpy())[0])
    list_array = vectors["vector"].combine_chunks()
    sizes = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(sizes.max(), 1)), np.int64)
    matrix[arrays.expand_sizes(sizes)] = list_array.flatten().to_numpy()
    return vectors["vec_id"].to_numpy(), matrix


def _build_index_block(vectors: pa.Table) -> pa.Table:
    block = SlicedBlock.of(*_to_matrix(vectors))
    record = {
        "block": vectors["part"][0].as_py(),
        "ids": arrays.pack(block.ids),
        "base": block.base,
        "shape": block.slices.shape,
        "slices": block.slices.tobytes(),
    }
    return pa.Table.from_pylist([record])


def _build_query_batch(vectors: pa.Table) -> pa.Table:
    ids, weights = map(arrays.pack, _to_matrix(vectors))
    return pa.table(
        {"batch": vectors["part"][:1], "query_ids": [ids], "weights": [weights]}
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for tile in arrays.iter_rows(batches):
        slices = np.frombuffer(tile["slices"], np.uint64).reshape(tile["shape"])
        block = SlicedBlock(arrays.unpack(tile["ids"], np.int64), tile["base"], slices)
        query_ids = arrays.unpack(tile["query_ids"], np.int64)
        weights = arrays.unpack(tile["weights"], np.int64).reshape(len(query_ids), -1)
        n_dims = slices.shape[1]
        weights = np.pad(
            weights[:, :n_dims], ((0, 0), (0, max(n_dims - weights.shape[1], 0)))
        )
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, ids, scores = block.top(
                weights[chunk], query_ids[chunk, None] != block.ids, k
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[chunk][query_idx],
                    "vec_id": ids,
                    "score": scores,
                }
            )
