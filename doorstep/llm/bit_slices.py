"""Arithmetic on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A numeric column is stored as slices: one bitmap over all rows for each bit position, least
significant first. Each operation on a machine word therefore processes 64 rows.
"""

from dataclasses import dataclass
from itertools import zip_longest

import numpy as np

_EMPTY_BITMAP = np.uint64(0)
_SCORE_BITS = 62

_Slices = list[np.ndarray]


@dataclass(frozen=True)
class SlicedBlock:
    """A block of rows sorted by ``ids``, stored as bit ``slices`` of each attribute minus ``base``.

    ``slices`` is indexed by bit position, attribute and word.
    """

    ids: np.ndarray
    base: int
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "SlicedBlock":
        """Build a block from an integer matrix with one row for each of the sorted ``ids``."""
        base = int(values.min())
        bit_positions = range(max((int(values.max()) - base).bit_length(), 1))
        shifted = np.ascontiguousarray((values - base).T)
        return cls(
            ids,
            base,
            np.stack([_pack_bitmaps(shifted >> bit & 1) for bit in bit_positions]),
        )

    def top(
        self, weights: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find the top ``k`` rows by inner product with each query (row) in ``weights``.

        ``eligible`` is a query-by-row mask of candidates, and ties go to the smaller id. Returns
        the query indices, row ids and scores, in no particular order.
        """
        max_value = 2 ** len(self.slices) - 1
        l1_bound = np.abs(weights.astype(float)).sum(axis=1).max() + 1
        if l1_bound * (max_value + abs(self.base)) >= 2**_SCORE_BITS:
            raise OverflowError(
                "These vectors' inner products may not fit 64 bits; scale them down."
            )
        sums = self._weighted_sums(weights)[:_SCORE_BITS]
        above, tied = _select_top_k(sums, _pack_bitmaps(eligible), k)
        # Tied rows all have exactly the k-th score, so fill the remaining slots in id order.
        selected = _unpack_bitmaps(above)
        tied = _unpack_bitmaps(tied)
        selected |= tied & (
            tied.cumsum(axis=1) <= k - selected.sum(axis=1, keepdims=True)
        )
        query_idx, row_idx = np.nonzero(selected)

        score_bits = (
            np.stack(sums)[:, query_idx, row_idx // 64]
            >> (row_idx % 64).astype(np.uint64)
            & 1
        )
        scores = 2 ** np.arange(len(sums)) @ score_bits.astype(np.int64)
        score_offsets = self.base * weights.sum(axis=1) + max_value * np.minimum(
            weights, 0
        ).sum(axis=1)
        return query_idx, self.ids[row_idx], scores + score_offsets[query_idx]

    def _weighted_sums(self, weights: np.ndarray) -> _Slices:
        """Score every row for every query by shift-and-add, up to a constant offset per query.

        A negative weight uses the complement of its attribute, which keeps all sums unsigned.
        """
        n_attributes, n_words = self.slices.shape[1:]
        zero = np.zeros_like(self.slices[:, :1])
        operands = np.concatenate([self.slices, ~self.slices, zero], axis=1)
        operand_idx = np.arange(n_attributes) + n_attributes * (weights < 0)
        n_shifts = max(int(np.abs(weights).max()).bit_length(), 1)
        total = [np.zeros((len(weights), n_words), np.uint64)] * n_shifts
        for shift in range(n_shifts):
            weight_bits = np.abs(weights) >> shift & 1
            if weight_bits.any():
                term_idx = np.sort(
                    np.where(weight_bits, operand_idx, 2 * n_attributes), axis=1
                )
                term_idx = term_idx[:, : weight_bits.sum(axis=1).max()].T
                total[shift:] = _add_slices(
                    total[shift:],
                    _sum_slices([bitmap[term_idx] for bitmap in operands]),
                )
        return total


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags.astype(bool), axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _add_slices(left_slices: _Slices, right_slices: _Slices) -> _Slices:
    """Add two bit-sliced numbers with a ripple-carry adder."""
    total, carry = [], _EMPTY_BITMAP
    for left, right in zip_longest(left_slices, right_slices, fillvalue=_EMPTY_BITMAP):
        half_sum = left ^ right
        total.append(half_sum ^ carry)
        carry = left & right | half_sum & carry
    return [*total, carry]


def _sum_slices(terms: _Slices) -> _Slices:
    """Sum along the first axis of the slices using a pairwise tree reduction."""
    while len(terms[0]) > 1:
        if len(terms[0]) % 2:
            terms = [
                np.concatenate([bitmap, np.zeros_like(bitmap[:1])]) for bitmap in terms
            ]
        half = len(terms[0]) // 2
        terms = _add_slices(
            [bitmap[:half] for bitmap in terms], [bitmap[half:] for bitmap in terms]
        )
    return [bitmap[0] for bitmap in terms]


def _select_top_k(
    sums: _Slices, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the rows definitely in the top ``k`` and those tied at the cutoff."""
    above, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(sums):
        candidates = above | tied & bitmap
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        above = np.where(exceeds_k, above, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    return above, tied
