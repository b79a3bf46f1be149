"""Exact substring deduplication: keep each passage only in the first document that contains it."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from doorstep.llm.arrays import split_batches
from doorstep.llm.frames import (
    Workspace,
    join_stored,
    repartition_if_small,
    select_texts,
)
from doorstep.llm.prefix_doubling import find_duplicate_spans
from doorstep.llm.shared_regions import find_shared_regions
from doorstep.operators.lookup import lookup_join

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary"
)


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches never span documents and are always evaluated against
    the original input. Repeats within a single document are kept. The result has ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``stop``) and the ``kept``
    bytes, which may split a multi-byte character.

    Suffixes are ranked by prefix doubling after two lossless pruning steps: only the first of any
    identical texts is ranked, and only in the regions that may contain a duplicate.

    Each input row gives one output row, except that rows with a null ``doc_id`` are dropped. A null
    text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Rows with the same
    id are not deduplicated against each other. Other columns are ignored, and empty input gives
    no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    workspace = Workspace(docs.sparkSession, "suffixes")
    texts = repartition_if_small(select_texts(docs))
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    join_keys = ["doc_id", "text_hash"]

    digests = workspace.store(
        hashed.select(
            *join_keys,
            unhex(sha2("text", 256)).alias("digest"),
            octet_length("text").cast("long").alias("stop"),
        ).filter(col("stop") >= min_bytes)
    )
    duplicates = workspace.store(_find_exact_duplicates(digests))
    originals = join_stored(
        hashed, duplicates.select(join_keys), join_keys, "left_anti"
    ).drop("text_hash")
    n_bytes = digests.agg(F.sum("stop")).first()[0] or 0
    regions = find_shared_regions(originals, min_bytes, n_bytes, workspace)
    ranges = workspace.store(
        find_duplicate_spans(regions, min_bytes, workspace)
        .unionByName(duplicates)
        .groupBy(join_keys)
        .agg(sort_array(collect_set(array("start", "stop"))).alias("ranges"))
    )
    workspace.release(digests, duplicates)
    return (
        join_stored(hashed, ranges, join_keys)
        .select("doc_id", col("text").cast("binary"), "ranges")
        .mapInArrow(_remove_spans_in_batches, _RESULT_SCHEMA)
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return a full-length span for each text that also occurs under a smaller ``doc_id``."""
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    return (
        lookup_join(digests, duplicate_groups, ["digest"], "inner")
        .filter(col("doc_id") > col("first_id"))
        .select("doc_id", "text_hash", lit(0).cast("long").alias("start"), "stop")
    )


def _remove_spans(data: bytes, ranges: list[list[int]]) -> tuple[list[dict], bytes]:
    """Merge sorted ranges into maximal spans and remove them from ``data``."""
    spans, kept_parts, cursor = [], [], 0
    for start, stop in ranges:
        if not spans or start > cursor:
            kept_parts.append(data[cursor:start])
            spans.append({"start": start})
        cursor = spans[-1]["stop"] = max(cursor, stop)
    return spans, b"".join([*kept_parts, data[cursor:]])


def _remove_spans_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in split_batches(batches, 4 << 20):
        texts, ranges = batch["text"].to_pylist(), batch["ranges"].to_pylist()
        results = [
            _remove_spans(data, doc_ranges or [])
            for data, doc_ranges in zip(texts, ranges, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array([spans for spans, _ in results], span_type),
                "kept": pa.array([kept for _, kept in results], pa.binary()),
            }
        )
