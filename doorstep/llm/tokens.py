"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from doorstep.llm import arrays

SPACE, WORD, SYMBOL = range(3)
# Small enough to keep the working arrays in the CPU cache.
_CHUNK_BYTES = 128 << 10


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts as small lists of strings, replacing nulls with the empty string."""
    for rows in arrays.slices_by_bytes(texts, _CHUNK_BYTES):
        yield texts[rows].fill_null("").to_pylist()


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text offsets."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), arrays.sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return ``WORD`` for letters, marks and digits, ``SPACE`` for whitespace, else ``SYMBOL``."""
    lookup = np.zeros(max(codes.max(initial=0) + 1, 128), np.uint8)
    for code in (*range(128), *np.unique(codes[codes > 127]).tolist()):
        if not chr(code).isspace():
            lookup[code] = (
                WORD if unicodedata.category(chr(code))[0] in "LMN" else SYMBOL
            )
    return lookup.take(codes)


class Tokens:
    """The word tokens of a batch of texts, plus runs of symbols if ``symbols`` is set.

    The tokens of text ``n`` have indices from ``bounds[n]`` to ``bounds[n + 1]``, exclusive.
    """

    def __init__(self, texts: Sequence[str], symbols: bool = False):
        codes, text_offsets = code_points(texts)
        classes = classify_code_points(codes)
        starts, sizes = arrays.find_runs(classes)
        is_token = classes[starts] != SPACE if symbols else classes[starts] == WORD
        self._starts = starts[is_token]
        self.sizes = sizes[is_token]
        self.bounds = np.searchsorted(self._starts, text_offsets)
        # Polynomial hash modulo 2^64: a substring's hash is the difference of two prefix sums,
        # rescaled so that it does not depend on the start position.
        powers = np.cumprod(np.full(len(codes), arrays.GOLDEN_GAMMA))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(powers * codes, out=self._sums[1:])
        inverse = np.uint64(pow(int(arrays.GOLDEN_GAMMA), -len(codes), 2**64))
        self._scales = powers[len(codes) - 1 - self._starts] * inverse

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, stem_length: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``stem_length`` characters if set.

        The hash is salted with ``stem_length``, so stem hashes are independent of token hashes.
        """
        sizes = np.minimum(self.sizes, stem_length) if stem_length else self.sizes
        polynomial = (
            self._sums[self._starts + sizes] - self._sums[self._starts]
        ) * self._scales
        return arrays.mix64(polynomial + np.uint64(stem_length))
