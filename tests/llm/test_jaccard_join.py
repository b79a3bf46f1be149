"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from doorstep.llm import components, queries
from doorstep.llm.frames import Workspace
from doorstep.llm.jaccard_join import JaccardJoin
from doorstep.llm.lsh_forest import ForestConfig
from doorstep.llm.shingles import shingle_sets, jaccard_similarities
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def brute_force_jaccard_join(rows, threshold=0.8):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if (
            n_shared / (len(shingles[left_id]) + len(shingles[right_id]) - n_shared)
            >= threshold
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def mutate_words(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.random()}".replace(".", "")
    return " ".join(words)


def run_jaccard_join(spark, rows, **options):
    return sorted(
        map(
            tuple,
            JaccardJoin(**options).classes(make_documents_df(spark, rows)).collect(),
        )
    )


@pytest.mark.parametrize("block_docs", [2000, 12])
def test_handles_clusters_transitive_matches_and_edge_case_rows(spark, block_docs):
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    long_text = random_text(rng, 30_000)
    texts = [mutate_words(rng, base_text, rng.randrange(4)) for _ in range(80)] + [
        random_text(rng, 200)
    ]
    for _ in range(20):
        texts.append(mutate_words(rng, texts[-1], 3))
    texts += [random_text(rng, 50) for _ in range(20)] + [
        long_text,
        mutate_words(rng, long_text, 300),
    ]
    texts += [
        None,
        "",
        "?!",
        "?!",
        "...",
        "One two",
        "one, TWO!",
        "one two three",
        base_text.upper(),
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    rows += [rows[0], rows[85], (None, base_text)]
    assert run_jaccard_join(
        spark, rows, block_docs=block_docs
    ) == brute_force_jaccard_join(rows)


def test_handles_skewed_duplicates_without_broadcast(spark, as_if_huge):
    rng = random.Random(4)
    duplicate_text = random_text(rng, 150)
    rows = [
        (
            n,
            [
                random_text(rng, 30),
                duplicate_text,
                mutate_words(rng, duplicate_text, 2),
            ][n % 3],
        )
        for n in range(150)
    ]
    assert run_jaccard_join(spark, rows) == brute_force_jaccard_join(rows)


def test_handles_empty_table_and_duplicate_doc_id(spark):
    assert run_jaccard_join(spark, []) == []
    assert run_jaccard_join(
        spark, [(1, "one text"), (1, "another"), (2, "a third")]
    ) == [(1, 1, 0), (2, 2, 0)]


def test_finds_pair_at_threshold_alongside_high_similarity_pair(spark):
    rng = random.Random(5)
    texts = [text for _ in range(2000) for text in (random_text(rng, 54),) * 2]
    texts[1::2] = [" ".join(text.split()[:44]) for text in texts[1::2]]
    signatures = ForestConfig().signatures(shingle_sets(pa.array(texts), 5))
    shares_lsh_key = (signatures[::2] == signatures[1::2]).all(axis=2).any(axis=1)
    pair_start = 2 * np.flatnonzero(~shares_lsh_key)[0]
    duplicate_text = random_text(rng, 200)
    rows = list(
        enumerate(
            [
                *texts[pair_start : pair_start + 2],
                duplicate_text,
                f"{duplicate_text} end",
            ]
        )
    )
    assert run_jaccard_join(spark, rows) == [(0, 0, 1), (1, 0, 1), (2, 2, 1), (3, 2, 1)]


def test_lower_similarity_uses_shorter_prefix():
    forest = ForestConfig()
    assert [forest.prefix_for(s, 0.99999) for s in (0.95, 0.85, 0.8, 0.6)] == [
        8,
        7,
        5,
        2,
    ]
    with pytest.raises(ValueError, match="too few"):
        forest.prefix_for(0.1, 0.99999)


def test_prefix_collision_rate_matches_theoretical_probability():
    rng = random.Random(2)
    texts = [text for n in range(400) for text in (random_text(rng, 104),) * 2]
    texts[1::2] = [" ".join(text.split()[:84]) for text in texts[1::2]]
    shingles = shingle_sets(pa.array(texts), 5)
    assert jaccard_similarities(shingles[:1], shingles[1:3]).tolist() == [[0.8, 0]]
    signatures = ForestConfig().signatures(shingles)
    prefix_matches = np.logical_and.accumulate(
        signatures[::2] == signatures[1::2], axis=2
    )
    assert prefix_matches.mean(axis=(0, 1)) == pytest.approx(
        0.8 ** np.arange(1, 9), abs=0.015
    )


def test_long_path_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(200), 200)
    paths = nodes[:150], nodes[150:]
    edges = [
        (max(pair), min(pair))
        for path in paths
        for pair in zip(path, path[1:], strict=False)
    ]
    roots_df = components.find_component_roots(
        spark.createDataFrame(edges, "node long, parent long"), Workspace(spark, "t")
    )
    assert dict(roots_df.collect()) == {
        n: min(path) for path in paths for n in path if n != min(path)
    }


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    actual = queries.near_duplicate_classes(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_jaccard_join(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
