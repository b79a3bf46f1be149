"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently."""

import numpy as np
import pyarrow as pa
import regex

from doorstep.llm import arrays

# The standard byte-level BPE split pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes and character classes used by SPLIT_PATTERN.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERN = regex.compile(
    r"(?P<space>\s)|(?P<letter>\p{L})|(?P<digit>\p{N})|(?P<symbol>.)"
)
_ASCII_CLASSES = [_CHAR_CLASS_PATTERN.match(chr(code)).lastindex for code in range(128)]
# Small enough to keep the working arrays in the CPU cache.
_CHUNK_BYTES = 128 << 10


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return each text's matches of ``pattern`` as UTF-8 bytes. A null text gives an empty list.

    The default pattern splits where the character class changes, so it has a vectorized fast path
    that is several times faster than matching one word at a time.
    """
    if pattern == SPLIT_PATTERN and len(texts):
        chunk_slices = arrays.slices_by_bytes(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_split_default_pattern(texts[rows]) for rows in chunk_slices]
        )
    matches = [regex.findall(pattern, text or "") for text in texts.to_pylist()]
    return pa.array(matches, pa.list_(pa.binary()))


def _split_default_pattern(texts: pa.Array) -> pa.ListArray:
    data, text_offsets = arrays.flatten_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True
    word_offsets = char_offsets[_find_word_boundaries(codes, is_text_boundary)].astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _find_word_boundaries(
    codes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a word boundary mask, with an entry before each character and one after the last."""
    classes = _classify_chars(codes)
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; attach it to the word if it is " ".
    is_space = classes == _CHAR_CLASS_PATTERN.groupindex["space"]
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_word_boundary[last_spaces] = True
    is_word_boundary[last_spaces + 1] = codes[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((codes == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + 1 + len(suffix)] = True
    return is_word_boundary


def _classify_chars(codes: np.ndarray) -> np.ndarray:
    lookup = np.zeros(max(codes.max(initial=0) + 1, 128), np.uint8)
    lookup[:128] = _ASCII_CLASSES
    for code in np.unique(codes[codes > 127]).tolist():
        lookup[code] = _CHAR_CLASS_PATTERN.match(chr(code)).lastindex
    return lookup.take(codes)
