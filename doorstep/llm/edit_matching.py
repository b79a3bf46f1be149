"""Approximate substring matching with a bounded edit distance.

A pattern that allows ``k`` edits is split into ``k + 1`` segments. By the pigeonhole principle,
every match contains at least one segment exactly, and an Aho-Corasick automaton finds these hits in
one pass. Hits are verified in two stages with the bit-parallel edit distance of Myers (1999). By the
same principle, some group of ``g`` adjacent segments has fewer than ``g`` edits. A group fits in one
machine word, so the first stage is a vectorised filter over all hits. The few remaining candidates
are then verified against the full pattern.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby

import ahocorasick
import numpy as np

from doorstep.llm import arrays
from doorstep.llm.tokens import WORD, code_points, classify_code_points

_WORD_BITS = 64
# The prefilter hashes characters into this many classes; collisions only add false positives.
_NUM_CHAR_CLASSES = 127
_HIT_BATCH_SIZE = 8192


def normalise_texts(texts: Sequence[str]) -> list[str]:
    """Case-fold each text and reduce it to its words, separated by single spaces."""
    codes, offsets = code_points([text.casefold() for text in texts])
    in_word = classify_code_points(codes) == WORD
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    normalised = np.where(in_word, codes, np.uint32(ord(" ")))
    keep_mask[offsets[1:] - 1], normalised[offsets[1:] - 1] = True, ord("\n")
    return [
        line.rstrip()
        for line in normalised[keep_mask].tobytes().decode("utf-32-le").split("\n")[:-1]
    ]


def myers_distances(match_masks: Iterable, length, last_bit) -> Iterator:
    """Yield the minimum edit distance of a pattern match ending at each text position.

    ``match_masks`` holds one bitmask per text position, marking the pattern characters that match
    it. Values are arbitrary-precision Python integers, or NumPy arrays for a batch of searches.
    """
    all_bits = last_bit | (last_bit - 1)
    vert_pos = all_bits
    vert_neg = all_bits ^ all_bits
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos & last_bit != 0) - (horiz_neg & last_bit != 0)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = horiz_pos & diag_zero & all_bits
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to a substring of ``text``."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = myers_distances(
        map(char_masks.__getitem__, text), len(pattern), 1 << len(pattern) - 1
    )
    return min(distances, default=len(pattern))


class FuzzyMatcher:
    """Searches for non-empty patterns, allowing up to ``error_rate`` edits per character."""

    def __init__(self, patterns: Sequence[str], error_rate: float):
        self._patterns = patterns
        self._budgets = [int(len(pattern) * error_rate) for pattern in patterns]
        groups, postings = [], defaultdict(list)
        for pattern_idx, (pattern, max_edits) in enumerate(
            zip(patterns, self._budgets, strict=True)
        ):
            boundaries = np.arange(max_edits + 2) * len(pattern) // (max_edits + 1)
            segments_per_group = max(_WORD_BITS // np.diff(boundaries).max(), 1)
            n_groups = math.ceil((max_edits + 1) / segments_per_group)
            for segments in np.array_split(np.arange(max_edits + 1), n_groups):
                for start, stop in zip(
                    boundaries[segments], boundaries[segments + 1], strict=True
                ):
                    postings[pattern[start:stop]].append((len(groups), stop))
                start = boundaries[segments[0]]
                stop = boundaries[segments[-1] + 1]
                groups.append(
                    (
                        pattern_idx,
                        start,
                        min(stop - start, _WORD_BITS),
                        len(segments) - 1,
                    )
                )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_idx, segment in enumerate(postings):
            self._automaton.add_word(segment, segment_idx)
        self._automaton.make_automaton()
        self._use_bounds = arrays.sizes_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._use_group, self._use_stop = np.array(list(chain(*postings.values()))).T
        self._pattern, self._start, self._length, self._edits = np.array(groups).T

        codes, offsets = code_points(patterns)
        group_idx, position = arrays.expand_sizes(self._length)
        char_classes = (
            codes[offsets[self._pattern[group_idx]] + self._start[group_idx] + position]
            % _NUM_CHAR_CLASSES
        )
        self._bits = np.zeros(len(groups) * _NUM_CHAR_CLASSES, np.uint64)
        np.add.at(
            self._bits,
            group_idx * _NUM_CHAR_CLASSES + char_classes,
            np.uint64(1) << position.astype(np.uint64),
        )

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, pattern index and edit distance of every match."""
        codes, offsets = code_points(texts)
        char_classes = (codes % _NUM_CHAR_CLASSES).astype(np.uint8)
        hits = [
            np.fromiter(chain.from_iterable(self._automaton.iter(t)), np.int64)
            for t in texts
        ]
        rows = np.repeat(
            np.arange(len(texts)), [len(text_hits) // 2 for text_hits in hits]
        )
        ends, segments = np.concatenate(hits).reshape(-1, 2).T
        n_postings = np.diff(self._use_bounds)[segments]

        candidates = set()
        for _, batch in arrays.iter_buckets(np.cumsum(n_postings) // _HIT_BATCH_SIZE):
            hit_idx, posting_offset = arrays.expand_sizes(n_postings[batch])
            hit_idx = batch[hit_idx]
            posting_idx = self._use_bounds[segments[hit_idx]] + posting_offset
            group_idx = self._use_group[posting_idx]
            match_starts = ends[hit_idx] + 1 - self._use_stop[posting_idx]
            passed = self._screen(
                char_classes, group_idx, offsets[rows[hit_idx]] + match_starts
            )
            batch_candidates = np.column_stack(
                [rows[hit_idx], self._pattern[group_idx], match_starts]
            )[passed]
            candidates.update(map(tuple, batch_candidates.tolist()))

        for (row, pattern_idx), pair_candidates in groupby(
            sorted(candidates), lambda candidate: candidate[:2]
        ):
            distance = self._verify(
                pattern_idx, texts[row], [start for _, _, start in pair_candidates]
            )
            if distance <= self._budgets[pattern_idx]:
                yield row, pattern_idx, distance

    def _screen(
        self, char_classes: np.ndarray, group_idx: np.ndarray, match_starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each group matches within its edit limit, given its pattern's start."""
        length = self._length[group_idx]
        max_edits = self._edits[group_idx]
        window_start = match_starts + self._start[group_idx] - max_edits
        table_offset = group_idx * _NUM_CHAR_CLASSES
        match_masks = (
            self._bits[
                table_offset + char_classes.take(window_start + step, mode="clip")
            ]
            for step in range((length + 2 * max_edits).max())
        )
        last_bit = np.uint64(1) << (length - 1).astype(np.uint64)
        return (
            reduce(np.minimum, myers_distances(match_masks, length, last_bit))
            <= max_edits
        )

    def _verify(self, pattern_idx: int, text: str, match_starts: list[int]) -> int:
        """Return the minimum distance near sorted ``match_starts``, merging overlapping windows."""
        pattern = self._patterns[pattern_idx]
        max_edits = self._budgets[pattern_idx]
        windows = []
        for match_start in match_starts:
            if not windows or match_start - max_edits > windows[-1][1]:
                windows.append([max(match_start - max_edits, 0), None])
            windows[-1][1] = match_start + len(pattern) + max_edits
        return min(
            substring_distance(pattern, text[start:stop]) for start, stop in windows
        )
