"""Word shingling and exact Jaccard similarity between shingle sets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from doorstep.llm import arrays
from doorstep.llm.tokens import Tokens, iter_text_chunks

_MAX_MATRIX_CELLS = 4 << 20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are case-insensitive runs of letters, marks and digits. A text with fewer than ``width``
    words yields one shingle of all its words, and a text with no words yields its raw text's hash.
    """
    sets = []
    for chunk in iter_text_chunks(texts):
        tokens = Tokens([text.casefold() for text in chunk])
        # Zero-pad after each text so that its shingles do not extend into the next one.
        word_hashes = np.insert(tokens.hashes(), np.repeat(tokens.bounds[1:], width), 0)
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * arrays.GOLDEN_GAMMA
                + word_hashes[offset : offset + len(hashes)]
            )
        hashes = arrays.mix64(hashes)
        starts = tokens.bounds[:-1] + width * np.arange(len(chunk))
        for text, start, n_words in zip(
            chunk, starts, np.diff(tokens.bounds), strict=True
        ):
            if n_words:
                shingles = np.sort(hashes[start : start + max(n_words - width + 1, 1)])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                sets.append(
                    np.array([xxhash.xxh64_intdigest(text.encode())], np.uint64)
                )
    return sets


def jaccard_similarities(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left set with every right set.

    Intersection sizes are a product of incidence matrices, computed in column blocks and only over
    elements in at least two sets. If both arguments are the same list, the diagonal is undefined.
    """
    sets = left if right is left else [*left, *right]
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    _, counts = arrays.find_runs(elements[order])
    set_idx = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(counts > 1, counts)]
    ]
    column_idx, _ = arrays.expand_sizes(counts[counts > 1])

    overlap = np.zeros((len(left), len(right)))
    block_width = _MAX_MATRIX_CELLS // len(sets)
    for start, size in zip(*arrays.find_runs(column_idx // block_width), strict=True):
        block_columns = column_idx[start : start + size] % block_width
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[set_idx[start : start + size], block_columns] = 1
        overlap += incidence[: len(left)] @ incidence[-len(right) :].T
    overlap /= sizes[: len(left), None] + sizes[-len(right) :] - overlap
    return overlap
