"""Tests for vectorised word splitting, checked against per-text regex matching."""

import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from doorstep.llm.splitting import SPLIT_PATTERN, split_words

# Synthetic fragments that combine to cover every kind of token boundary.
TEXT_FRAGMENTS = [
    *"'''   strevmldSx1٣.!\n\r\t\0\x1c\x85\xa0　́é中🙂",
    "'re",
    "'ll",
    "'ve",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
)


def find_regex_matches(texts, pattern=SPLIT_PATTERN):
    return [
        [word.encode() for word in regex.findall(pattern, text or "")] for text in texts
    ]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=8))
@example(["it'", "s", "a ", "b", "", "we'l", "l", "  ", "'"])
def test_split_words_matches_regex(texts):
    assert split_words(pa.array(texts, pa.string())).to_pylist() == find_regex_matches(
        texts
    )


def test_splits_long_texts_in_sliced_array():
    texts = ["left out", "It's  é1 " * 40_000, "", "we'll\n\n go" * 30_000, None, "end"]
    assert split_words(pa.array(texts)[1:]).to_pylist() == find_regex_matches(texts[1:])


def test_supports_custom_pattern():
    actual = split_words(pa.array(["12345 é", None]), r"\d{1,3}|\D+")
    assert actual.to_pylist() == [[b"123", b"45", " é".encode()], []]
