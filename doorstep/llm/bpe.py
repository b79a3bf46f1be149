"""Byte-level byte-pair encoding (BPE), with merges implemented as Spark higher-order functions.

Texts are pre-tokenized into words, Spark applies the ranked merges to the bytes of each distinct
word, and each text then looks up the tokens of its words. Common words are encoded once per corpus
and cached in a bounded-size table in shared storage. Other words are encoded once per batch that
contains them. Texts and individual word occurrences are never shuffled, so frequent words cannot
cause data skew.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    desc,
    flatten,
    get,
    inline,
    length,
    struct,
    transform,
)

from doorstep.llm import arrays
from doorstep.llm.frames import Workspace, let, repartition_if_small, text_or_empty
from doorstep.llm.merges import MAX_IDS, large_literal, with_merger
from doorstep.llm.splitting import SPLIT_PATTERN, split_words

_BATCH_BYTES = 4 << 20
_COMMON_WORD_BYTES = 32
_COMMON_WORD_FILES = 16
_KNOWN_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "tokens": pa.list_(pa.int32())})
_BATCH_SCHEMA = (
    "words array<struct<bytes:array<smallint>,tokens:array<int>>>,"
    " docs array<struct<doc_id:long,words:array<int>>>"
)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. A token's id is its rank, and lower ranks merge first.

    Up to ``common_words`` words are pre-encoded, chosen from a sample of about ``scout_docs``
    documents. Both settings affect only performance, never the result.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    common_words: int = 600_000
    scout_docs: int = 30_000

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        if max(self.ranks.values()) >= MAX_IDS:
            raise ValueError(f"Token ids must be below {MAX_IDS}.")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line. Executors need no access to it."""
        entries = (
            line.rpartition(" ") for line in Path(path).read_text().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for every row, without special tokens.

        Null or empty texts produce no tokens, and long texts are never truncated. Duplicate rows
        and null ids are kept, other columns are ignored, and empty input returns no rows.
        """
        texts = repartition_if_small(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        )
        pattern = self.pattern
        common_uri = self._store_common_words(texts)
        vocabulary = pa.table(
            [list(self.ranks), [[n] for n in self.ranks.values()]],
            schema=_KNOWN_WORDS_SCHEMA,
        )
        pretokenized = texts.mapInArrow(
            lambda batches: _pretokenize_batches(
                batches, pattern, _load_known_words(vocabulary, common_uri)
            ),
            _BATCH_SCHEMA,
        )
        word_tokens = with_merger(
            self.ranks,
            lambda merge: transform(
                "words", lambda w: coalesce(w.tokens, merge(w.bytes))
            ),
        )

        def encode_docs(tokens: Column) -> Column:
            def encode_doc(doc: Column) -> Column:
                ids = flatten(transform(doc.words, lambda word_idx: tokens[word_idx]))
                return struct(doc.doc_id.alias("doc_id"), ids.alias("token_ids"))

            return transform("docs", encode_doc)

        return pretokenized.select(inline(let(word_tokens, encode_docs)))

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes. Null input returns null, and unknown ids are skipped."""
        return _concat_token_bytes(
            token_ids, {rank: token for token, rank in self.ranks.items()}
        )

    def serialize(self, token_ids: Column) -> Column:
        """Serialize token ids as little-endian uint32, the format training data loaders expect."""
        return _concat_token_bytes(
            token_ids, {n: n.to_bytes(4, "little") for n in self.ranks.values()}
        )

    def _store_common_words(self, texts: DataFrame) -> str:
        """Encode and store the words found in the most sampled batches; return the table's URI."""
        spark, pattern = texts.sparkSession, self.pattern
        sampled = texts.sample(
            min(self.scout_docs / max(texts.count(), 1), 1.0), seed=0
        )
        top_words = (
            sampled.mapInArrow(
                lambda batches: _extract_distinct_words(batches, pattern), "word binary"
            )
            .filter(length("word") <= _COMMON_WORD_BYTES)
            .groupBy("word")
            .count()
            .orderBy(desc("count"))
            .limit(self.common_words)
            .repartition(min(spark.sparkContext.defaultParallelism, _COMMON_WORD_FILES))
        )
        word_bytes = arrow_udf(_to_byte_lists, "array<smallint>")("word")
        tokens = with_merger(self.ranks, lambda merge: merge(col("bytes")))
        encoded = top_words.withColumn("bytes", word_bytes).select(
            "word", tokens.alias("tokens")
        )
        workspace = Workspace(spark, "words")
        return workspace.uri(workspace.store(encoded))


def _concat_token_bytes(token_ids: Column, bytes_by_id: Mapping[int, bytes]) -> Column:
    """Concatenate the bytes of each token id. Spark strings preserve arbitrary bytes unchanged."""
    token_bytes = pa.array(
        [bytes_by_id.get(n, b"") for n in range(max(bytes_by_id) + 1)]
    )
    lookup_table = large_literal(token_bytes.view(pa.string()))
    parts = transform(token_ids, lambda token_id: get(lookup_table, token_id))
    return array_join(parts, "").cast("binary")


def _dictionary_encode_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words in ``texts``, and each text as a list of indices into them."""
    words_per_text = split_words(texts, pattern)
    words = words_per_text.values.dictionary_encode()
    return words.dictionary, pa.ListArray.from_arrays(
        words_per_text.offsets, words.indices
    )


def _to_byte_lists(words: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(words)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), data.astype(np.int16))


def _extract_distinct_words(
    batches: Iterable[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        yield pa.record_batch(
            {"word": _dictionary_encode_words(batch["text"], pattern)[0]}
        )


def _load_known_words(vocabulary: pa.Table, common_uri: str) -> pa.Table:
    """Return the vocabulary (one token per word) followed by the pre-encoded common words."""
    filesystem, path = FileSystem.from_uri(common_uri)
    common_words = pq.read_table(path, filesystem=filesystem, use_threads=False)
    return pa.concat_tables([vocabulary, common_words.cast(_KNOWN_WORDS_SCHEMA)])


def _lookup_tokens(words: pa.Array, known_words: pa.Table) -> pa.Array:
    """Return each word's tokens, or null if unknown. Pre-filtering keeps the hash tables small."""
    matched = known_words.filter(pc.is_in(known_words["word"], words))
    return matched["tokens"].take(pc.index_in(words, matched["word"])).combine_chunks()


def _pretokenize_batches(
    batches: Iterable[pa.RecordBatch], pattern: str, known_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch: its distinct words, with tokens if known, and its documents."""
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        distinct_words, word_indices = _dictionary_encode_words(batch["text"], pattern)
        tokens = _lookup_tokens(distinct_words, known_words)
        bytes_to_merge = _to_byte_lists(
            pc.if_else(tokens.is_null(), distinct_words, b"")
        )
        words = pa.StructArray.from_arrays(
            [bytes_to_merge, tokens], ["bytes", "tokens"]
        )
        docs = pa.StructArray.from_arrays(
            [batch["doc_id"], word_indices], ["doc_id", "words"]
        )
        columns = [
            pa.ListArray.from_arrays([0, len(items)], items) for items in (words, docs)
        ]
        yield pa.record_batch(columns, names=["words", "docs"])
        # Release unused allocator memory: the worker now mostly waits on the JVM, which needs it.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
