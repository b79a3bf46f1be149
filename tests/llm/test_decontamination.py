"""Tests for benchmark decontamination, checked against dynamic-programming edit distance."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.decontamination import find_leaks, with_long_lines
from doorstep.llm.edit_matching import FuzzyMatcher, normalise_texts, substring_distance
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows


def brute_force_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for prefix_len, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [prefix_len]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_char != text_char),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def mutate_text(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def make_items_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(st.text("ab中", min_size=1, max_size=90), st.text("ab中", max_size=120))
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert substring_distance(pattern, text) == brute_force_edit_distance(pattern, text)


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.3])
def test_candidate_filtering_has_no_false_negatives(rate):
    rng = random.Random(1)
    patterns = [
        random_text(rng, n_words, ["ab", "ba", "é", "a"])
        for n_words in (2, 5, 12, 14, 30)
    ]
    texts = [
        rng.choice(["", "ab ba "])
        + mutate_text(rng, pattern, int(len(pattern) * rate) + extra_edits)
        + suffix
        for pattern in patterns
        for extra_edits in (-1, 0, 0, 1, 3)
        for suffix in ("", " abé")
    ]
    expected = [
        (text_idx, pattern_idx, distance)
        for text_idx, text in enumerate(texts)
        for pattern_idx, pattern in enumerate(patterns)
        if (distance := brute_force_edit_distance(pattern, text))
        <= int(len(pattern) * rate)
    ]
    assert list(FuzzyMatcher(patterns, rate).search(texts)) == expected


def test_normalises_case_punctuation_and_whitespace():
    assert normalise_texts(["  Straße,\n\tIS—here!! ", "", "?", "a"]) == [
        "strasse is here",
        "",
        "",
        "a",
    ]


@pytest.mark.parametrize("shard_chars", [2_000_000, 400])
def test_find_leaks_handles_edge_case_rows(spark, shard_chars):
    rng = random.Random(2)
    first_item = random_text(rng, 30)
    second_item = random_text(rng, 30)
    filler = random_text(rng, 60_000)
    midpoint = len(first_item) // 2
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, None),
        (4, ""),
        (5, "ba"),
        (None, filler[:99]),
    ]
    rows = [
        (1, first_item.upper()),
        (1, first_item.upper()),
        (2, f"{filler} {second_item[:50]}qq{second_item[50:]}"),
    ]
    rows += [
        (3, f"{second_item}. {first_item}"),
        (4, first_item[:midpoint]),
        (5, first_item[midpoint:]),
        (6, filler),
    ]
    rows += [(7, None), (8, ""), (None, first_item)]
    leaks_df = find_leaks(
        make_documents_df(spark, rows, 1),
        make_items_df(spark, items),
        shard_chars=shard_chars,
    )
    assert sorted(map(tuple, leaks_df.collect())) == [
        (1, 1, 0),
        (2, 2, 2),
        (3, 1, 0),
        (3, 2, 0),
    ]


def test_find_leaks_handles_empty_tables(spark):
    rows = [(1, random_text(random.Random(3), 20))]
    assert (
        find_leaks(make_documents_df(spark, []), make_items_df(spark, rows)).count()
        == 0
    )
    assert (
        find_leaks(make_documents_df(spark, rows), make_items_df(spark, [])).count()
        == 0
    )


def test_single_long_line_of_item_counts_as_leak(spark):
    rng = random.Random(4)
    lines = [random_text(rng, 25), random_text(rng, 6), random_text(rng, 25)]
    items_df = with_long_lines(make_items_df(spark, [(7, "\n".join(lines))]))
    leaks_df = find_leaks(make_documents_df(spark, list(enumerate(lines))), items_df)
    assert sorted(row.doc_id for row in leaks_df.collect()) == [0, 2]


def test_query_reports_leak_of_single_long_line(spark, tmp_path):
    rng = random.Random(5)
    lines = [random_text(rng, 25), random_text(rng, 6), random_text(rng, 25)]
    make_items_df(spark, [(7, "\n".join(lines))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    make_documents_df(spark, list(enumerate(lines))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.benchmark_leaks(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.item_ids for row in actual} == {0: [7], 1: None, 2: [7]}


def test_query_finds_exactly_the_quoted_items(spark, medium_dir):
    items = read_stored_rows(medium_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: [
            item_id for item_id, item in items if item.casefold() in casefolded_text
        ]
        for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
        for casefolded_text in [text.casefold()]
    }
    actual = queries.benchmark_leaks(spark, medium_dir).collect()
    assert {
        row.doc_id: row.item_ids if row.contaminated else [] for row in actual
    } == expected
