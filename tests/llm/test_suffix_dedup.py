"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from doorstep.llm import arrays, prefix_doubling, queries
from doorstep.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows


def brute_force_dedup(rows, width):
    encoded_docs = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_window, result = {}, []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduped_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append((doc_id, len(data), spans, deduped_bytes))
    return sorted(result)


def cut(spark, rows, width):
    deduped_rows = remove_duplicate_substrings(
        make_documents_df(spark, rows), width
    ).collect()
    return sorted(
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
        for r in deduped_rows
    )


def test_handles_edge_case_rows_and_duplicate_passages(spark):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 40_000)
    boundary_text = "".join(rng.choices("xyzw", k=50))
    rows = [
        (n, f"{random_text(rng, 20)} {passage} {random_text(rng, 5)}")
        for n in range(100, 200)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, passage),
        (3, "short"),
        (4, "short"),
        (-5, passage[:80]),
    ]
    rows += [
        (6, boundary_text),
        (7, f"A{boundary_text}B"),
        (8, f"C{boundary_text[:49]}D"),
        (9, boundary_text[:25]),
        (10, boundary_text[25:]),
    ]
    rows += [(11, "a" * 30_000), (12, "a" * 70), (13, "\0" * 60), (14, "\0" * 51 + "é")]
    rows += [
        (15, long_text),
        (16, long_text),
        (17, long_text[:90_001] + "#" + long_text[90_001:]),
    ]
    repeated_text = random_text(rng, 30)
    other_text = random_text(rng, 50)
    rows += [
        (18, repeated_text * 2),
        (18, repeated_text * 2),
        (18, other_text),
        (2**62, other_text[10:] + repeated_text),
    ]
    assert cut(spark, rows, 50) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("width", [1, 8, 16, 21])
def test_matches_brute_force_on_two_letter_alphabet(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(60)]
    assert cut(spark, rows, width) == brute_force_dedup(rows, width)


def test_handles_skewed_duplicates_without_broadcast(spark, as_if_huge):
    rng = random.Random(3)
    duplicate_text = random_text(rng, 50)
    rows = [
        (
            n,
            (
                duplicate_text
                if n % 3 == 1
                else f"{random_text(rng, 9)} {duplicate_text[n:]}"
            ),
        )
        for n in range(300)
    ]
    assert cut(spark, rows, 50) == brute_force_dedup(rows, 50)


def test_handles_unique_texts_and_empty_table(spark):
    rng = random.Random(2)
    rows = [(n, random_text(rng, 40)) for n in range(5)]
    assert cut(spark, rows, 50) == [
        (n, len(t.encode()), [], t.encode()) for n, t in rows
    ]
    assert cut(spark, [], 50) == []


def test_prefix_lengths_at_most_double_each_round():
    assert prefix_doubling.prefix_lengths(50) == [7, 13, 25, 50]


def test_shuffle_messages_scale_at_most_linearly_with_bounded_block_size():
    n_blocks_small, n_blocks_large = (
        prefix_doubling.block_count(n) for n in (250_000_000, 2_000_000_000)
    )
    assert n_blocks_large**2 <= 8 * n_blocks_small**2
    assert 10**11 / prefix_doubling.block_count(10**11) <= 3_000_000


def test_pack_parts_reuses_one_compressor(monkeypatch):
    calls = []
    compressor_cls = arrays.zstandard.ZstdCompressor
    monkeypatch.setattr(
        arrays.zstandard,
        "ZstdCompressor",
        lambda **kwargs: calls.append(1) or compressor_cls(**kwargs),
    )
    values = np.random.default_rng(0).integers(-(2**62), 2**62, 5000)
    order, buckets, sizes = arrays.sort_by_bucket(values % 2000)
    columns = [values[order], values[order] > 0, values[order].astype(np.int32)]
    packed = arrays.pack_parts(columns, sizes)
    dtypes = [np.int64, np.bool_, np.int32]
    assert len(calls) == 1
    assert all(map(np.array_equal, arrays.unpack_parts(packed, dtypes), columns))
    assert set(arrays.unpack_parts(packed[7:8], dtypes)[0] % 2000) == {buckets[7]}


@pytest.mark.parametrize("bits", [3, 54, 55, 62])
def test_distinct_matches_numpy_unique_at_any_bit_width(bits):
    values = np.random.default_rng(bits).integers(0, 2**bits, 500).repeat(2)
    assert all(
        map(
            np.array_equal,
            arrays.distinct(values),
            np.unique(values, return_inverse=True),
        )
    )


def test_matches_brute_force_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "block_count", lambda n_positions: 300)
    rng = random.Random(4)
    passages = [random_text(rng, 15) for _ in range(40)]
    rows = [(n, f"{random_text(rng, 9)} {rng.choice(passages)}") for n in range(120)]
    assert cut(spark, rows, 50) == brute_force_dedup(rows, 50)


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_dedup(
            read_stored_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert (
        sorted(map(tuple, queries.suffix_array_dedup(spark, small_dir).collect()))
        == expected
    )
