"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# An odd multiplier with well-spread bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slices_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive rows that hold up to ``max_bytes`` together; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + max_bytes
        stop = max(int(np.searchsorted(ends, limit, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``text``, to bound working memory."""
    for batch in batches:
        for rows in slices_by_bytes(batch["text"], max_bytes):
            yield batch[rows]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Large rows as dictionaries, converted only when they are reached."""
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of their bounds. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(width), len(matrix), buffers).cast(
        pa.binary()
    )


def byte_ngrams(data: np.ndarray, count: int) -> np.ndarray:
    """For every position, the ``count`` (up to eight) bytes that start there, as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        (1 << 8 * count) - 1
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets at which consecutive parts of these sizes begin, and then their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of equal values."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(values))


def expand_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive parts of these sizes, its part and its place in it."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of non-negative 64-bit integers, and each one's place among them.

    Where a value and its position fit in one word, a plain sort of the words is much the quickest.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 64:
        return np.unique(values, return_inverse=True)
    words = values.view(np.uint64) << bits
    words |= np.arange(len(values), dtype=np.uint64)
    words.sort()
    order = (words & (1 << bits) - 1).view(np.int64)
    words >>= bits
    first = np.ones(len(values), bool)
    first[1:] = words[1:] != words[:-1]
    places = np.empty(len(values), np.int64)
    found = words[first].view(values.dtype)
    first[:1] = False
    places[order] = np.cumsum(first, dtype=np.min_scalar_type(len(values)))
    return found, places


def sort_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions in stable order of their buckets; each bucket that occurs; and its size."""
    narrow = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    starts, sizes = find_runs(narrow[order])
    return order, narrow[order[starts]].astype(np.int64), sizes


def iter_buckets(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket number that occurs, ascending, with the positions that hold it, ascending."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    for start, size in zip(*find_runs(buckets[order]), strict=True):
        yield int(buckets[order[start]]), order[start : start + size]


def pack(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle. Bytes of equal significance are alike, so go together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    end_plane = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(plane.copy()) + stream.flush(end_plane) for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """The integers that ``pack`` was given."""
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(width, -1)
    return np.stack(list(planes), axis=1).view(dtype).ravel()


def unpack_all(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The integers of a column of packed values, end to end."""
    return np.concatenate([unpack(packed, dtype) for packed in column.to_pylist()])


def pack_parts(columns: Sequence[np.ndarray], sizes: np.ndarray) -> pa.Array:
    """Consecutive rows of several columns, compressed into one value for each of ``sizes``.

    A part is a single frame, and all share a compressor, so that a small part costs little.
    """
    rows = (
        np.asarray(np.rec.fromarrays(columns))
        .view(np.uint8)
        .reshape(len(columns[0]), -1)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = (
        rows[start:stop] for start, stop in pairwise(sizes_to_offsets(sizes).tolist())
    )
    return pa.array([compress(part.T.copy()) for part in parts], pa.binary())


def unpack_parts(packed: pa.ChunkedArray, dtypes: Sequence[type]) -> list[np.ndarray]:
    """The columns of values that ``pack_parts`` made, each with its parts end to end."""
    row = np.dtype([("", dtype) for dtype in dtypes])
    frames = packed.to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    bounds = sizes_to_offsets(
        [zstandard.frame_content_size(frame) // row.itemsize for frame in frames]
    )
    rows = np.empty((bounds[-1], row.itemsize), np.uint8)
    for frame, (start, stop) in zip(frames, pairwise(bounds.tolist()), strict=True):
        rows[start:stop] = (
            np.frombuffer(decompress(frame), np.uint8).reshape(row.itemsize, -1).T
        )
    return [rows.view(row).ravel()[name] for name in row.names]
