"""Distributed prefix doubling: rank suffixes by progressively longer prefixes.

Two suffixes have the same rank at length ``n`` if and only if their first ``n`` bytes are equal.
The pair of ranks at positions ``i`` and ``i + offset`` therefore identifies ``n + offset`` bytes,
and sorting all pairs gives the ranks at that length (Manber and Myers, 1993). A suffix with a
unique rank is discarded, along with any pair that includes it (Dementiev et al., 2008).

Positions are partitioned into blocks. In each step, every block sends its distinct pairs to
buckets, a shuffle co-locates equal pairs, each bucket sorts and reranks its pairs, and a second
shuffle returns the new ranks. Pairs are deduplicated per block, so repeated passages do not skew a
bucket. They are shuffled as compressed columns, a few bytes per pair. Only prefix equality is
needed, so pairs are hash-partitioned, which avoids sampling range bounds. The hash is only used
for routing, so collisions cannot make two ranks equal.

Every block writes to every bucket, so the message count is quadratic in the number of blocks.
Block size therefore grows with the corpus, up to what a task can hold, and each message is a
single small frame.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from doorstep.llm import arrays
from doorstep.llm.frames import Workspace

_BLOCK_POSITIONS = 1_000_000
_MAX_BLOCK_POSITIONS = 3_000_000
_POSITIONS_PER_MESSAGE = 4096
# Prefixes up to this many bytes are ranked directly by their integer value.
_LITERAL_BYTES = 7
_DISCARDED_RANK = 0

# A block stores its regions and, for each position, an index into its distinct ranks.
_REGION_FIELDS = ("doc_id", "text_hash", "start", "size")
_BLOCK_SCHEMA = "block long, " + ", ".join(
    f"{name} binary" for name in (*_REGION_FIELDS, "index", "ranks")
)
_REQUEST_SCHEMA = "bucket long, sender long, n_pairs long, pairs binary"
_REPLY_SCHEMA = "bucket long, sender long, answer binary"
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, stop long"


class _RankPairs(NamedTuple):
    """A block's distinct rank pairs, with ``which`` mapping each position to its pair.

    Once permuted by ``order``, the pairs are sent to ``buckets`` in consecutive slices of ``sizes``.
    """

    positions: np.ndarray
    which: np.ndarray
    left: np.ndarray
    right: np.ndarray
    order: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray

    def per_position(self, results: np.ndarray) -> np.ndarray:
        """Map per-pair results, given in bucket order, back to positions."""
        per_pair = np.empty_like(results)
        per_pair[self.order] = results
        return per_pair[self.which]


class _ExchangeStep(NamedTuple):
    """The callbacks and output schema for one distributed sort of the rank pairs.

    ``tally`` computes the partial aggregate that a block sends with each distinct pair. ``answer``
    takes the bucket id, the dense rank of each received pair, and the partial aggregates.
    ``absorb`` converts a block and the results for its pairs into rows of ``schema``.
    """

    tally: Callable[[dict, _RankPairs], np.ndarray]
    answer: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
    absorb: Callable[[dict, _RankPairs, np.ndarray], pa.Table]
    schema: str


def prefix_lengths(width: int) -> list[int]:
    """Return the prefix lengths to rank suffixes at; each is at most twice the previous one."""
    lengths = [width]
    while lengths[0] > _LITERAL_BYTES or len(lengths) == 1:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return lengths


def block_count(n_positions: int) -> int:
    """Return the number of blocks for ``n_positions``, which is also the number of buckets."""
    target = min(
        n_positions / _BLOCK_POSITIONS, math.sqrt(n_positions / _POSITIONS_PER_MESSAGE)
    )
    return math.ceil(max(target, n_positions / _MAX_BLOCK_POSITIONS))


def find_duplicate_spans(
    regions: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Find byte ranges covered by ``width``-byte windows that also occur in a lower ``doc_id``.

    ``regions`` comes from ``find_shared_regions`` and is released by this function. The ranges have
    ``doc_id``, ``text_hash``, ``start`` and an exclusive ``stop``, and may overlap.
    """
    n_positions = regions.agg(F.sum(octet_length("content"))).first()[0] or 0
    n_blocks = max(
        block_count(n_positions), regions.sparkSession.sparkContext.defaultParallelism
    )
    lengths = prefix_lengths(width)
    *offsets, last_offset = np.diff(lengths).tolist()
    blocks = workspace.store(
        regions.withColumn("block", pmod(xxhash64("affinity"), lit(n_blocks)))
        .groupBy("block")
        .applyInArrow(
            lambda rows: _compute_initial_ranks(rows, lengths[0]), _BLOCK_SCHEMA
        )
    )
    workspace.release(regions)
    rerank_step = _ExchangeStep(
        _count_occurrences, _assign_ranks, _rerank, _BLOCK_SCHEMA
    )
    for offset in offsets:
        blocks = _sort_pairs(blocks, offset, n_blocks, rerank_step, workspace)
        if blocks.select("block").isEmpty():
            break
    span_step = _ExchangeStep(
        _min_doc_id_per_pair, _flag_seen_earlier, _extract_spans, _SPAN_SCHEMA
    )
    spans = _sort_pairs(blocks, last_offset, n_blocks, span_step, workspace)
    return spans.withColumn("stop", col("stop") + (width - 1))


def _sort_pairs(
    blocks: DataFrame,
    offset: int,
    n_buckets: int,
    step: _ExchangeStep,
    workspace: Workspace,
) -> DataFrame:
    """Sort the rank pairs of all blocks, store the output of ``step``, and release ``blocks``."""
    pre_aggregate, reduce_bucket, apply_results, schema = step

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_rows(batches):
            pairs = _build_rank_pairs(block, offset, n_buckets)
            if len(pairs.order):
                payload = [
                    c[pairs.order]
                    for c in (pairs.left, pairs.right, pre_aggregate(block, pairs))
                ]
                yield pa.record_batch(
                    {
                        "bucket": pairs.buckets,
                        "sender": np.full(len(pairs.buckets), block["block"]),
                        "n_pairs": pairs.sizes,
                        "pairs": arrays.pack_parts(payload, pairs.sizes),
                    }
                )

    def sort_bucket(requests: pa.Table) -> pa.Table:
        left, right, partials = arrays.unpack_parts(requests["pairs"], [np.int64] * 3)
        pair_ranks = _dense_ranks(_dense_ranks(left) * len(right) + _dense_ranks(right))
        results = reduce_bucket(requests["bucket"][0].as_py(), pair_ranks, partials)
        replies = arrays.pack_parts([results], requests["n_pairs"].to_numpy())
        return requests.select(["bucket", "sender"]).append_column("answer", replies)

    def apply_replies(block_table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(replies):
            return pa.table({})
        (block,) = block_table.to_pylist()
        (results,) = arrays.unpack_parts(
            replies.sort_by("bucket")["answer"], [np.int64]
        )
        return apply_results(
            block, _build_rank_pairs(block, offset, n_buckets), results
        )

    requests = blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)
    replies = workspace.store(
        requests.groupBy("bucket").applyInArrow(sort_bucket, _REPLY_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("sender"))
    output = workspace.store(cogrouped.applyInArrow(apply_replies, schema))
    workspace.release(blocks, replies)
    return output


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return arrays.distinct(values)[1]


def _compute_initial_ranks(regions: pa.Table, length: int) -> pa.Table:
    """Concatenate a block's regions, with a discarded separator after each, and rank by bytes."""
    regions = regions.sort_by(
        [(name, "ascending") for name in ("affinity", "doc_id", "start")]
    )
    contents = regions["content"].to_pylist()
    sizes = np.array([len(content) + 1 for content in contents], np.int64)
    data = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    raw_ranks = arrays.byte_ngrams(data, length).view(np.int64) + 1
    raw_ranks[np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data)) <= length] = (
        _DISCARDED_RANK
    )
    ranks, index = np.unique(raw_ranks, return_inverse=True)
    columns = {
        name: regions[name].to_numpy().astype(np.int64) for name in _REGION_FIELDS[:-1]
    }
    columns |= {"size": sizes, "index": index.astype(np.int32), "ranks": ranks}
    packed = {name: arrays.pack(values) for name, values in columns.items()}
    return pa.Table.from_pylist([{"block": regions["block"][0].as_py()} | packed])


def _build_rank_pairs(block: dict, offset: int, n_buckets: int) -> _RankPairs:
    index = arrays.unpack(block["index"], np.int32)
    ranks = arrays.unpack(block["ranks"], np.int64)
    is_active = index != _DISCARDED_RANK
    positions = np.flatnonzero(
        is_active[: max(len(is_active) - offset, 0)] & is_active[offset:]
    )
    bits = len(ranks).bit_length()
    keys = index[positions].astype(np.int64) << bits | index[positions + offset]
    keys, inverse = arrays.distinct(keys)
    left = ranks[keys >> bits]
    right = ranks[keys & (1 << bits) - 1]
    hashes = arrays.mix64(
        left.view(np.uint64) * arrays.GOLDEN_GAMMA + right.view(np.uint64)
    )
    return _RankPairs(
        positions,
        inverse,
        left,
        right,
        *arrays.sort_by_bucket((hashes >> 32) * n_buckets >> 32),
    )


def _count_occurrences(block: dict, pairs: _RankPairs) -> np.ndarray:
    return np.minimum(np.bincount(pairs.which), 2)


def _assign_ranks(
    bucket: int, places: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    is_repeated = np.bincount(places, occurrences) > 1
    return np.where(
        is_repeated, (bucket << 32) + np.cumsum(is_repeated), _DISCARDED_RANK
    )[places]


def _rerank(block: dict, pairs: _RankPairs, ranks: np.ndarray) -> pa.Table:
    is_active = ranks != _DISCARDED_RANK
    if not is_active.any():
        return pa.table({})
    index = np.full(
        arrays.unpack(block["size"], np.int64).sum(), _DISCARDED_RANK, np.int32
    )
    index[pairs.positions] = pairs.per_position(np.cumsum(is_active) * is_active)
    distinct_ranks = np.concatenate([[_DISCARDED_RANK], ranks[is_active]])
    reranked = {"index": arrays.pack(index), "ranks": arrays.pack(distinct_ranks)}
    return pa.Table.from_pylist([block | reranked])


def _min_doc_id_per_pair(block: dict, pairs: _RankPairs) -> np.ndarray:
    doc_ids, sizes = (
        arrays.unpack(block[name], np.int64) for name in ("doc_id", "size")
    )
    return _min_by_group(pairs.which, np.repeat(doc_ids, sizes)[pairs.positions])


def _flag_seen_earlier(
    bucket: int, places: np.ndarray, first_docs: np.ndarray
) -> np.ndarray:
    return (_min_by_group(places, first_docs)[places] < first_docs).astype(np.int64)


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minima = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, groups, values)
    return minima


def _extract_spans(
    block: dict, pairs: _RankPairs, seen_elsewhere: np.ndarray
) -> pa.Table:
    """Return runs of window starts whose rank also occurs in an earlier document, in any block."""
    doc_ids, hashes, starts, sizes = (
        arrays.unpack(block[n], np.int64) for n in _REGION_FIELDS
    )
    region_ids = np.repeat(np.arange(len(sizes)), sizes)[pairs.positions]
    seen_in_block = (
        _min_doc_id_per_pair(block, pairs)[pairs.which] < doc_ids[region_ids]
    )
    is_duplicate = seen_in_block | (pairs.per_position(seen_elsewhere) > 0)
    positions = pairs.positions[is_duplicate]
    run_starts, run_lengths = arrays.find_runs(positions - np.arange(len(positions)))
    region_ids = region_ids[is_duplicate][run_starts]
    span_starts = (
        starts[region_ids]
        + positions[run_starts]
        - arrays.sizes_to_offsets(sizes)[region_ids]
    )
    columns = [
        doc_ids[region_ids],
        hashes[region_ids],
        span_starts,
        span_starts + run_lengths,
    ]
    return pa.table(columns, names=["doc_id", "text_hash", "start", "stop"])
