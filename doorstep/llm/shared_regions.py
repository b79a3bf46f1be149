"""Find candidate regions of a corpus that may share a byte window with another document.

Most text is unique, so sorting its suffixes is wasted work. Each window is assigned an anchor, the
minimum hash of its byte n-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows
have equal anchors, so a window whose anchor occurs in no other document cannot be a duplicate.
The filter has false positives but no false negatives. Adjacent windows usually share an anchor,
so about six entries are shuffled per window length of text.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from doorstep.llm import arrays
from doorstep.llm.frames import Workspace, join_stored, let

_ANCHORS_PER_BUCKET = 1_000_000
_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 64 << 10
_ANCHOR_MASK = np.uint64(2**48 - 1)
# A shared anchor this frequent within a batch is a hot key: flag and salt it to avoid bucket skew.
_FREQUENT_ANCHOR_COUNT = 8
# An anchor is used to co-locate regions only if it occurs at most this many times.
_MAX_COMPANIONS = 64
_NO_AFFINITY = 2**48
_WINDOWS_PER_REGION = 8192


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor."""

    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray


_ANCHOR_RUN_DTYPES = _AnchorRuns(np.uint64, np.int64, np.int32, np.int32)
_CELL_SCHEMA = "bucket long, stretches binary"
_RANGE_SCHEMA = "doc_id long, start int, stop int, affinity long"


def find_shared_regions(
    texts: DataFrame, width: int, n_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return materialised regions covering every ``width``-byte window shared between documents.

    ``texts`` has ``doc_id`` and ``text`` columns and about ``n_bytes`` of text in total. Each region
    has ``doc_id``, ``text_hash``, a ``start`` offset and ``content`` of bounded length. Duplicate
    regions tend to share an ``affinity`` key, but no more than a few dozen share the same one.
    """
    estimated_anchors = 2 * n_bytes / (width - _choose_ngram_bytes(width) + 2)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(estimated_anchors / _ANCHORS_PER_BUCKET), parallelism)
    # A run's bucket depends on its batch, so sort to keep batches deterministic on task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    ranges = workspace.store(
        sorted_texts.mapInArrow(
            lambda batches: _partition_anchors(batches, width, n_buckets), _CELL_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_runs, _RANGE_SCHEMA)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(
            lambda batches: _merge_nearby_ranges(batches, width // 2), _RANGE_SCHEMA
        )
        .withColumn(
            "cut", explode(sequence("start", col("stop") - 1, lit(_WINDOWS_PER_REGION)))
        )
        .withColumn(
            "windows", least(col("stop") - col("cut"), lit(_WINDOWS_PER_REGION))
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("cut", "windows", "affinity")).alias("ranges"))
    )

    def extract_region(data: Column, span: Column) -> Column:
        needs_own_key = (span.affinity == _NO_AFFINITY) | (
            span.windows == _WINDOWS_PER_REGION
        )
        return struct(
            span.cut.alias("start"),
            substring(data, span.cut + 1, span.windows + (width - 1)).alias("content"),
            when(needs_own_key, xxhash64("doc_id", span.cut))
            .otherwise(span.affinity)
            .alias("affinity"),
        )

    regions_col = let(
        col("text").cast("binary"),
        lambda data: transform("ranges", lambda span: extract_region(data, span)),
    )
    regions = workspace.store(
        join_stored(texts, ranges, ["doc_id"], "inner")
        .select(
            "doc_id", xxhash64("text").alias("text_hash"), regions_col.alias("regions")
        )
        .select("doc_id", "text_hash", inline_outer("regions"))
    )
    workspace.release(ranges)
    return regions


def _choose_ngram_bytes(width: int) -> int:
    """Choose the n-gram size: shorter gives fewer anchors, longer gives fewer false positives."""
    return max(width * 2 // 3, 1)


def _compute_window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    ngram_bytes = _choose_ngram_bytes(width)
    word_bytes = min(ngram_bytes, 8)
    words = arrays.byte_ngrams(data, word_bytes)
    hashes = np.zeros(max(len(data) - ngram_bytes + 1, 0), np.uint64)
    for offset in (
        *range(0, ngram_bytes - word_bytes, word_bytes),
        ngram_bytes - word_bytes,
    ):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_GAMMA
        hashes ^= hashes >> 32
    n_covered = 1
    ngrams_per_window = width - ngram_bytes + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _find_anchor_runs(batch: pa.RecordBatch, width: int) -> _AnchorRuns:
    data, offsets = arrays.flatten_bytes(batch["text"])
    anchors = _compute_window_anchors(data, width)
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    is_run_start[offsets[offsets < len(anchors)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    n_windows = np.minimum(
        np.diff(starts, append=len(anchors)), offsets[rows + 1] - width + 1 - starts
    )
    has_full_window = n_windows > 0
    starts = starts[has_full_window]
    rows = rows[has_full_window]
    return _AnchorRuns(
        anchors[starts] & _ANCHOR_MASK,
        batch["doc_id"].to_numpy()[rows],
        (starts - offsets[rows]).astype(np.int32),
        n_windows[has_full_window].astype(np.int32),
    )


def _count_anchors(runs: _AnchorRuns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's anchor index, and each anchor's count and whether documents share it."""
    _, anchor_idx, counts = np.unique(
        runs.anchor, return_inverse=True, return_counts=True
    )
    reference_doc_id = np.empty(len(counts), np.int64)
    reference_doc_id[anchor_idx] = runs.doc_id
    is_shared = np.zeros(len(counts), bool)
    is_shared[anchor_idx[runs.doc_id != reference_doc_id[anchor_idx]]] = True
    return anchor_idx, counts, is_shared


def _partition_anchors(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        chunk_runs = [
            _find_anchor_runs(chunk, width)
            for chunk in arrays.split_batches([batch], _CHUNK_BYTES)
        ]
        runs = _AnchorRuns(*map(np.concatenate, zip(*chunk_runs, strict=True)))
        anchor_idx, counts, is_shared = _count_anchors(runs)
        is_hot = (is_shared & (counts >= _FREQUENT_ANCHOR_COUNT))[anchor_idx]
        # Send one run per hot anchor to the anchor's own bucket to flag it there; salt the rest.
        run_idx = np.arange(len(anchor_idx), dtype=np.uint64)
        unsalted_idx = np.empty(len(counts), np.uint64)
        unsalted_idx[anchor_idx] = run_idx
        keys = np.where(
            is_hot & (unsalted_idx[anchor_idx] != run_idx),
            runs.anchor + run_idx,
            runs.anchor,
        )
        order, bucket_ids, sizes = arrays.sort_by_bucket(keys % np.uint64(n_buckets))
        if len(order):
            packed = arrays.pack_parts(
                [values[order] for values in (is_hot, *runs)], sizes
            )
            yield pa.record_batch({"bucket": bucket_ids, "stretches": packed})


def _find_shared_runs(cells: pa.Table) -> pa.Table:
    is_hot_run, *columns = arrays.unpack_parts(
        cells["stretches"], [np.bool_, *_ANCHOR_RUN_DTYPES]
    )
    runs = _AnchorRuns(*columns)
    anchor_idx, counts, is_shared = _count_anchors(runs)
    is_hot_anchor = np.zeros(len(counts), bool)
    is_hot_anchor[anchor_idx[is_hot_run]] = True
    is_too_frequent = is_hot_anchor | (counts > _MAX_COMPANIONS)
    shared_idx = np.flatnonzero((is_shared | is_hot_anchor)[anchor_idx])
    return pa.table(
        {
            "doc_id": runs.doc_id[shared_idx],
            "start": runs.start[shared_idx],
            "stop": runs.start[shared_idx] + runs.windows[shared_idx],
            "affinity": np.where(
                is_too_frequent[anchor_idx[shared_idx]],
                _NO_AFFINITY,
                runs.anchor[shared_idx].view(np.int64),
            ),
        }
    )


def _merge_nearby_ranges(
    batches: Iterable[pa.RecordBatch], max_gap: int
) -> Iterator[pa.RecordBatch]:
    """Merge sorted ranges within a document that are at most ``max_gap`` apart."""
    for batch in batches:
        doc_id, start, stop, affinity = (column.to_numpy() for column in batch.columns)
        is_group_start = np.ones(len(start), bool)
        is_group_start[1:] = (doc_id[1:] != doc_id[:-1]) | (
            start[1:] - max_gap > stop[:-1]
        )
        first_idx = np.flatnonzero(is_group_start)
        merged = np.maximum.reduceat(stop, first_idx), np.minimum.reduceat(
            affinity, first_idx
        )
        yield pa.record_batch(
            [doc_id[first_idx], start[first_idx], *merged], names=batch.schema.names
        )
