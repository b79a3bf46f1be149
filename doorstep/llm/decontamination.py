"""Benchmark decontamination: find documents that contain exact or fuzzy matches of test items."""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    length,
    lit,
    pmod,
    split,
    xxhash64,
)

from doorstep.llm import arrays
from doorstep.llm.edit_matching import FuzzyMatcher, normalise_texts
from doorstep.llm.frames import Workspace, repartition_if_small, select_texts
from doorstep.llm.tokens import iter_text_chunks

_BATCH_BYTES = 2 << 20
_LEAK_COLUMNS = ("doc_id", "item_id", "distance")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    shard_chars: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``distance`` for each benchmark item found in a document.

    ``items`` has ``item_id`` and ``text`` columns. Texts are normalised to case-folded words
    separated by single spaces. An item of ``n`` characters matches a document if some substring is
    within Levenshtein distance ``floor(n * error_rate)``; ``distance`` is the minimum found.

    Documents are never shuffled. Items are sent to the tasks in shards of about ``shard_chars``
    characters, and each shard requires one pass over the documents.

    Items shorter than ``min_chars`` are skipped because they would match by chance. Rows with a
    null text or id are also skipped. Several texts may share an id; each id pair is returned once.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_chars at least 1."
        )
    workspace = Workspace(docs.sparkSession, "leaks")
    texts = repartition_if_small(select_texts(docs))
    items = items.select(col("item_id").cast("long"), "text").dropna()
    n_chars = items.agg(F.sum(length("text"))).first()[0] or 1
    n_shards = math.ceil(n_chars / shard_chars)

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        rows = shard_items.distinct().collect()
        normalised_items = zip(
            (row.item_id for row in rows),
            normalise_texts([row.text for row in rows]),
            strict=True,
        )
        eligible_items = [
            (item_id, text)
            for item_id, text in normalised_items
            if len(text) >= min_chars
        ]
        schema = ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
        return workspace.store(
            texts.mapInArrow(
                lambda batches: _find_leaks_in_batches(
                    batches, eligible_items, error_rate
                ),
                schema,
            )
        )

    matches = reduce(DataFrame.unionByName, map(find_shard_leaks, range(n_shards)))
    return matches.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def with_long_lines(items: DataFrame, min_chars: int = 80) -> DataFrame:
    """Add each item's long lines as extra rows with the same id, to detect partial copies."""
    long_lines = F.filter(split("text", "\n"), lambda line: length(line) >= min_chars)
    return items.select(
        "item_id", explode(array_union(array("text"), long_lines)).alias("text")
    )


def _find_leaks_in_batches(
    batches: Iterable[pa.RecordBatch], items: list[tuple[int, str]], error_rate: float
) -> Iterator[pa.RecordBatch]:
    if not items:
        return
    item_ids, patterns = zip(*items, strict=True)
    matcher = FuzzyMatcher(patterns, error_rate)
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        doc_ids = batch["doc_id"].to_pylist()
        texts = [
            text
            for chunk in iter_text_chunks(batch["text"])
            for text in normalise_texts(chunk)
        ]
        matches = [
            (doc_ids[doc_idx], item_ids[item_idx], distance)
            for doc_idx, item_idx, distance in matcher.search(texts)
        ]
        if matches:
            columns = [
                pa.array(column, pa.int64()) for column in zip(*matches, strict=True)
            ]
            yield pa.record_batch(columns, names=_LEAK_COLUMNS)
