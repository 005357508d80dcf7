"""Approximate substring matching of known passages within a bounded edit distance.

A passage that allows k edits is split into k + 1 pieces, so by the pigeonhole principle any match contains at least one
piece exactly. Pieces are located with an Aho-Corasick automaton. By the same argument, some group of g adjacent pieces
has fewer than g edits (Navarro and Baeza-Yates, 1999). Each hit is therefore verified first against its group, which
fits in one machine word, and only then against the full passage. Both checks use Myers's bit-parallel edit distance
algorithm (1999).
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np

from tillroll.llm.batches import counts_to_offsets, slice_by_weight, concat_ranges

_WORD_BITS = 64
_PIECES_PER_GROUP = 4
_HITS_PER_BATCH = 2**14

# Candidate start offsets are rounded down to a multiple of this step to limit memory use on repetitive text.
_START_STEP = 32

# The group check compares code points modulo this value, which can cause false positives but never false negatives.
_NUM_CHAR_CLASSES = 127


def edit_distances(match_masks: Iterable, pattern_length) -> Iterator:
    """For each text position, yield the minimum edit distance between the pattern and any substring ending there.

    `match_masks` has one bitmask per text character, marking the pattern positions equal to it. Supports either a
    single pattern of any length using Python integers, or many patterns at once using uint64 arrays.
    """
    top_bit = pattern_length - 1
    score = pattern_length
    full_mask = ((1 << top_bit) - 1) << 1 | 1
    vert_pos, vert_neg = full_mask, full_mask & 0
    for match_mask in match_masks:
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        score = score + (horiz_pos >> top_bit & 1) - (horiz_neg >> top_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield score


class Normaliser:
    """Case-folds text and collapses each run of non-alphanumeric characters into a single space."""

    def __init__(self):
        self._is_word = np.strings.isalnum(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def joined(self, texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """Normalize and concatenate texts with a space after each word. Return (string, code points, text offsets)."""
        casefolded = [text.casefold() + " " for text in texts]
        code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), "<u4")
        is_alnum = self._is_word.take(code_points)
        drop_mask = ~(is_alnum | np.append(False, is_alnum[:-1]))
        code_points = np.where(is_alnum, code_points, np.uint32(ord(" ")))[~drop_mask]
        offsets = counts_to_offsets(list(map(len, casefolded)))
        return (
            str(code_points.data, "utf-32-le"),
            code_points,
            offsets - np.flatnonzero(drop_mask).searchsorted(offsets),
        )

    def each(self, texts: Sequence[str]) -> list[str]:
        text, _, offsets = self.joined(texts)
        return [text[start:end].rstrip() for start, end in pairwise(offsets)]


class PassageIndex:
    """Fuzzy search index over normalized, non-empty `passages`, allowing `error_percent` edits per 100 characters."""

    def __init__(self, passages: Sequence[str], error_percent: int):
        self._passages = passages
        self._budgets = [len(passage) * error_percent // 100 for passage in passages]
        postings, groups = defaultdict(list), []
        for idx, (passage, max_edits) in enumerate(zip(passages, self._budgets)):
            for pieces in _split_into_piece_groups(len(passage), max_edits + 1):
                group_start = pieces[0][0]
                for start, end in pieces:
                    postings[passage[start:end]].append(
                        (len(groups), end - 1 - group_start)
                    )
                groups.append(
                    (
                        idx,
                        group_start,
                        min(pieces[-1][1] - group_start, _WORD_BITS),
                        len(pieces) - 1,
                    )
                )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self._automaton.add_word(piece, idx)
        self._automaton.make_automaton()
        self._first_use = counts_to_offsets(list(map(len, postings.values())))
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._groups = np.array(groups)
        self._group_bits = np.zeros((len(groups), _NUM_CHAR_CLASSES), np.uint64)
        for group_masks, (idx, group_start, length, _) in zip(self._group_bits, groups):
            position_masks = _build_position_masks(
                ord(char) % _NUM_CHAR_CLASSES
                for char in passages[idx][group_start : group_start + length]
            )
            group_masks[list(position_masks)] = np.array(
                list(position_masks.values()), np.uint64
            )

    def search(
        self, text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Search the output of `Normaliser.joined`, yielding (text index, passage index, minimum edit distance)."""
        candidates = defaultdict(set)
        for group_ids, hit_ends, group_starts in self._hits(text):
            is_match = (
                self._group_distances(group_ids, group_starts, code_points)
                <= self._groups[group_ids, 3]
            )
            passage, group_offsets = self._groups[group_ids[is_match], :2].T
            text_idx = offsets.searchsorted(hit_ends[is_match], "right") - 1
            rounded_starts = (
                (group_starts[is_match] - group_offsets) // _START_STEP * _START_STEP
            )
            for key, start in zip(
                zip(text_idx.tolist(), passage.tolist()), rounded_starts.tolist()
            ):
                candidates[key].add(start)

        for (text_idx, passage_idx), starts in candidates.items():
            passage = self._passages[passage_idx]
            max_edits = self._budgets[passage_idx]
            position_masks, min_distance = _build_position_masks(passage), max_edits + 1
            for start, end in _merge_windows(
                sorted(starts), max_edits, _START_STEP + len(passage) + max_edits
            ):
                window = text[
                    max(start, offsets[text_idx]) : min(end, offsets[text_idx + 1] - 1)
                ]
                match_masks = (position_masks.get(char, 0) for char in window)
                min_distance = reduce(
                    min, edit_distances(match_masks, len(passage)), min_distance
                )
            if min_distance <= max_edits:
                yield text_idx, passage_idx, min_distance

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of exact piece matches as (group IDs, inclusive end offsets, group start offsets)."""
        hit_iter = self._automaton.iter(text)
        while len(
            hits := np.fromiter(
                chain.from_iterable(islice(hit_iter, _HITS_PER_BATCH)), np.int64
            )
        ):
            piece_ends, piece_ids = hits[::2], hits[1::2]
            counts = self._first_use[piece_ids + 1] - self._first_use[piece_ids]
            for hit_slice in slice_by_weight(counts, 2 * _HITS_PER_BATCH):
                group_ids, relative_ends = self._uses[
                    concat_ranges(
                        self._first_use[piece_ids[hit_slice]], counts[hit_slice]
                    )
                ].T
                hit_ends = np.repeat(piece_ends[hit_slice], counts[hit_slice])
                yield group_ids, hit_ends, hit_ends - relative_ends

    def _group_distances(
        self, group_ids: np.ndarray, group_starts: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        lengths = self._groups[group_ids, 2]
        max_edits = self._groups[group_ids, 3].max()
        row_offsets = group_ids * _NUM_CHAR_CLASSES
        columns = (
            code_points.take(group_starts + step, mode="clip")
            for step in range(-max_edits, lengths.max() + max_edits)
        )
        match_masks = (
            self._group_bits.take(row_offsets + column % _NUM_CHAR_CLASSES)
            for column in columns
        )
        return reduce(
            np.minimum, edit_distances(match_masks, lengths.astype(np.uint64))
        )


def _split_into_piece_groups(length: int, n_pieces: int) -> list[list[tuple[int, int]]]:
    pieces = _split_evenly(length, n_pieces)
    group_size = max(1, min(_PIECES_PER_GROUP, _WORD_BITS // -(-length // n_pieces)))
    return [
        pieces[start:end]
        for start, end in _split_evenly(n_pieces, -(-n_pieces // group_size))
    ]


def _split_evenly(length: int, n_parts: int) -> list[tuple[int, int]]:
    return list(pairwise(length * part // n_parts for part in range(n_parts + 1)))


def _build_position_masks(symbols: Iterable) -> dict:
    """Map each symbol to a bitmask of the positions where it occurs."""
    masks = {}
    for position, symbol in enumerate(symbols):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def _merge_windows(
    starts: Sequence[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the windows around the sorted `starts`, merging any that overlap."""
    first_start = starts[0]
    for start, next_start in pairwise(starts):
        if next_start - before > start + after:
            yield first_start - before, start + after
            first_start = next_start
    yield first_start - before, starts[-1] + after
