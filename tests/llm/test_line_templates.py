"""Tests for line template mining, using worked examples and a pure-Python reference."""

import random
import re
from collections import Counter, defaultdict

import pytest

from doorstep.llm import queries
from doorstep.llm.line_templates import VARIABLE_TOKEN_PATTERN, TemplateTree
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows


def find_leaf_templates(docs_by_line, min_support, min_constant):
    """Map each template in a leaf to its matching lines, given the document IDs for each line."""
    n_tokens = len(next(iter(docs_by_line)))
    min_matching_tokens = next(
        n for n in range(1, n_tokens + 1) if n / n_tokens >= min_constant
    )

    def count_occurrences(lines):
        return sum(len(docs_by_line[line]) for line in lines)

    def count_field_support(lines):
        return Counter(
            field
            for line in lines
            for field in enumerate(line)
            for _ in docs_by_line[line]
        )

    def find_matching_lines(constants):
        matches = {
            line
            for line in docs_by_line
            if len(constants & set(enumerate(line))) >= min_matching_tokens
        }
        return matches if count_occurrences(matches) >= min_support else set()

    templates, candidates = {}, set(docs_by_line)
    while count_occurrences(candidates) >= min_support:
        counts = count_field_support(candidates)
        anchors = {
            line: sorted(enumerate(line), key=counts.get)[-min_matching_tokens]
            for line in candidates
        }
        candidates = {line for line in candidates if counts[anchors[line]] > 1}
        for pos, token in {anchors[line] for line in candidates}:
            anchor_lines = [line for line in candidates if line[pos] == token]
            if (total := count_occurrences(anchor_lines)) >= min_support:
                majority_fields = frozenset(
                    field
                    for field, n in count_field_support(anchor_lines).items()
                    if 2 * n > total
                )
                templates[majority_fields] = find_matching_lines(majority_fields)
        if candidates == (candidates := candidates.difference(*templates.values())):
            break
    counts, groups = count_field_support(docs_by_line), defaultdict(set)
    for line in set(docs_by_line).difference(*templates.values()):
        groups[
            frozenset(
                field for field in enumerate(line) if counts[field] >= min_support
            )
        ].add(line)
    return templates | {
        fields: find_matching_lines(fields)
        for fields, lines in groups.items()
        if count_occurrences(lines) >= min_support
    }


def brute_force_remove_templates(rows, min_docs=5, depth=3, min_constant=0.7):
    def parse_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search(VARIABLE_TOKEN_PATTERN, token) else token
            for token in tokens
        ]
        return (len(tokens), *masked[:depth]), tuple(
            tokens if set(masked) == {"<*>"} else masked
        )

    leaves = defaultdict(lambda: defaultdict(set))
    for doc_id, text in rows:
        for leaf_key, line in map(parse_line, text.split("\n")):
            if line:
                leaves[leaf_key][line].add(doc_id)
    boilerplate_lines = set()
    for (n_tokens, *_), docs_by_line in leaves.items():
        min_support = 2 if n_tokens > 50 else min_docs
        for matches in find_leaf_templates(
            docs_by_line, min_support, min_constant
        ).values():
            if (
                len(set().union(*(docs_by_line[line] for line in matches)))
                >= min_support
            ):
                boilerplate_lines |= matches
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if parse_line(line)[1] not in boilerplate_lines
        )
        for doc_id, text in rows
    }


def clean_texts(spark, texts, **options):
    cleaned_df = TemplateTree().drop_lines(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return [text for _, text in sorted(cleaned_df.select("doc_id", "text").collect())]


def make_site_pages(n_pages):
    rng = random.Random(1)
    bodies = [
        f"It is the {random_text(rng, 4)}\n\n{n} {n + 1} {n + 2}"
        for n in range(n_pages)
    ]
    page_template = (
        "Page last edited by {} on 2024-01-{}\n{}\n  All  rights\treserved.\r"
    )
    return bodies, [
        (n, page_template.format("abcdefgh"[n] * 3, n, body))
        for n, body in enumerate(bodies)
    ]


def test_templates_mask_variable_fields_and_exclude_prose(spark, at_any_size):
    _, rows = make_site_pages(6)
    assert sorted(
        map(tuple, TemplateTree().templates(make_documents_df(spark, rows)).collect())
    ) == [
        ("All rights reserved.", 6, 0),
        ("Page last edited by <*> on <*>", 6, 0),
    ]


@pytest.mark.parametrize("n_docs", [100, 20_000])
def test_removes_footers_with_two_word_fields_at_any_corpus_size(spark, n_docs):
    rng = random.Random(2)
    # Synthetic author names.
    names = [random_text(rng, 3).replace(" ", "").title() for _ in range(2000)]
    bodies = [f"This page was {random_text(rng, 7)}" for _ in range(n_docs)]
    texts = [
        f"{body}\nThis page was {'first written' if n < 8 else 'last edited'} by "
        f"{rng.choice(names[:1000])} {rng.choice(names[1000:])} on 2024-01-{n % 28 + 1}"
        for n, body in enumerate(bodies)
    ]
    assert clean_texts(spark, texts) == bodies


def test_removes_variant_of_frequent_line_without_majority_tokens(spark):
    suffixes = [
        " ".join("abcdefg"[(start + step * pos) % 7] for pos in range(7))
        for start in range(7)
        for step in range(7)
    ]
    lines = [f"It is the {suffix}" for suffix in suffixes]
    texts = [*lines * 5, "It is the a a a a a y z", "It is the a a v w x y z"]
    assert clean_texts(spark, texts) == [""] * (len(texts) - 1) + texts[-1:]


def test_removes_long_line_shared_by_two_documents(spark):
    rng = random.Random(3)
    duplicate_line, edited_line, short_line, single_doc_line = (
        random_text(rng, n_words) for n_words in (51, 60, 50, 60)
    )
    unchanged_texts = [short_line] * 4 + [
        f"{single_doc_line}\n{single_doc_line}",
        f"{short_line} once more\n{short_line} and again",
    ]
    texts = [
        duplicate_line,
        duplicate_line,
        f"{edited_line} one",
        f"{edited_line} two",
        *unchanged_texts,
    ]
    assert clean_texts(spark, texts) == [""] * 4 + unchanged_texts


def test_preserves_other_lines_and_columns_for_edge_case_rows(spark):
    bodies, rows = make_site_pages(5)
    long_text = "\n".join(
        f"{random_text(random.Random(n), 6)}\nAll rights reserved."
        for n in range(20_000)
    )
    unchanged_rows = [
        (10, None),
        (11, ""),
        (None, "All rights reserved."),
        (12, "chorus line\n" * 9),
    ]
    unchanged_rows += [(13, "said in four documents")] * 5 + [
        (n, "said in four documents") for n in (14, 15, 16)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            rows[0],
            *unchanged_rows,
            (17, long_text),
            (18, "All rights reserved."),
        ],
    )
    docs_df = docs_df.withColumnRenamed("lines", "dropped").withColumnRenamed(
        "leaf", "n_lines"
    )
    cleaned_df = TemplateTree().drop_lines(docs_df)
    actual = cleaned_df.collect()

    expected = [*enumerate(bodies), (0, bodies[0]), *unchanged_rows, (18, "")]
    expected.append((17, long_text.replace("\nAll rights reserved.", "")))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    counts = {row.doc_id: (row.n_lines, row.n_dropped) for row in actual}
    assert [counts[n] for n in (0, 10, 11, 17)] == [
        (5, 2),
        (0, 0),
        (1, 0),
        (40_000, 20_000),
    ]
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    assert {(row.dropped, row.text_hash) for row in actual} == {("extra", "extra")}
    assert not re.search(
        "Python|Arrow|Pandas", cleaned_df._jdf.queryExecution().toString()
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    bodies, rows = make_site_pages(5)
    cleaned_df = TemplateTree().drop_lines(
        make_documents_df(spark, rows), keep_first=True
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == dict(
        enumerate(bodies)
    ) | dict(rows[:1])


def test_handles_empty_table(spark):
    assert TemplateTree().drop_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, medium_dir):
    actual = (
        queries.boilerplate_removed(spark, medium_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert dict(actual) == brute_force_remove_templates(
        read_stored_rows(medium_dir, "documents", "doc_id", "text")
    )
