"""Tests for byte-pair encoding: parity with tiktoken and round-trip decoding."""

import hashlib
import random
import struct
from dataclasses import replace

import pytest
import tiktoken
from pyspark.sql.functions import col

from doorstep.llm import queries
from doorstep.llm.bpe import Tokenizer
from doorstep.llm.tables import load_default_tokenizer
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "sample",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, library):
    rng = random.Random(1)
    alphabet = "ab E'sé中文ж🙂́\n\r\t 1٣.!\0\x1c\x85\xa0 　﻿"
    texts = [
        None,
        "",
        " ",
        "It's  we'll\n\n  x ",
        "<|endoftext|>",
        random_text(rng, 30_000),
    ]
    texts += ["a" * 300_001, " " * 3000, "ab" * 700, "=" * 513, "=" * 512, "漢字" * 400]
    texts += [random_text(rng, 150).replace(" ", "") for _ in range(5)]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = replace(tokenizer, common_words=500).encode(
        make_documents_df(spark, rows)
    )
    actual = encoded_df.withColumn(
        "decoded", tokenizer.decode(col("token_ids"))
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, token_ids, decoded in actual:
        text = dict(rows)[doc_id] or ""
        assert token_ids == library.encode_ordinary(text)
        assert decoded == text.encode()


def test_merges_lowest_rank_first_and_matches_whole_words_directly(spark):
    ranks = {bytes([n]): n for n in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"xyz": 259,
    }
    rows = [(1, "abc"), (2, "aaa"), (3, "xyz"), (4, "xyzx")]
    assert dict(Tokenizer(ranks).encode(make_documents_df(spark, rows)).collect()) == {
        1: [97, 256],
        2: [258, 97],
        3: [259],
        4: [120, 121, 122, 120],
    }
    assert Tokenizer(ranks).encode(make_documents_df(spark, [])).count() == 0


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer({b"a": 0})


def test_byte_bpe_query_matches_tiktoken_on_sample_documents(spark, small_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        token_ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(b)
            for b in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append(
            (doc_id, len(token_ids), *(digest.hexdigest() for digest in digests))
        )
    assert sorted(map(tuple, queries.byte_bpe(spark, small_dir).collect())) == sorted(
        expected
    )
