"""Approximate multi-pattern string matching with a per-pattern edit budget.

If a pattern is split into k + 1 pieces, any occurrence with at most k edits contains one piece
exactly. The pieces of all patterns are found in one pass of an Aho-Corasick automaton. Most hits
are false positives, so they are verified bottom-up (Navarro and Baeza-Yates, 1999): if n adjacent
pieces match with fewer than n edits, the same holds for one of their two halves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick


class Pattern:
    """A string preprocessed for Myers' bit-parallel edit distance algorithm."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def _places(self) -> dict[str, int]:
        char_masks: dict[str, int] = defaultdict(int)
        for position, char in enumerate(self.text):
            char_masks[char] |= 1 << position
        return char_masks

    def distance_in(self, text: str) -> int:
        """Return the minimum edit distance between the pattern and any substring of ``text``.

        Each distance matrix column is encoded as two bit vectors: its +1 and -1 vertical deltas.
        """
        get_char_mask = self._places.get
        min_distance = distance = len(self.text)
        last_row_mask = 1 << distance - 1
        vertical_pos = all_rows_mask = 2 * last_row_mask - 1
        vertical_neg = 0
        for char in text:
            match_mask = get_char_mask(char, 0)
            diagonal_zero = (
                (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
                | match_mask
                | vertical_neg
            )
            horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
            horizontal_neg = vertical_pos & diagonal_zero
            if horizontal_pos & last_row_mask:
                distance += 1
            elif horizontal_neg & last_row_mask:
                distance -= 1
                if distance < min_distance:
                    min_distance = distance
            horizontal_pos <<= 1
            vertical_pos = (
                horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
            ) & all_rows_mask
            vertical_neg = horizontal_pos & diagonal_zero & all_rows_mask
        return min_distance


class _PatternSegment(Pattern):
    """A run of n adjacent pattern pieces, with a budget of n - 1 edits."""

    def __init__(self, pattern: str, bounds: Sequence[int]):
        super().__init__(pattern[bounds[0] : bounds[-1]])
        self.start, self.end = bounds[0], bounds[-1]
        self.budget = len(bounds) - 2


class EditSearch:
    """Searches for non-empty ``patterns``, allowing ``error_rate`` edits per character."""

    def __init__(self, patterns: Sequence[str], error_rate: float):
        entries_by_piece = defaultdict(list)
        for pattern_id, pattern in enumerate(patterns):
            n_pieces = edit_budget(pattern, error_rate) + 1
            bounds = [len(pattern) * piece // n_pieces for piece in range(n_pieces + 1)]
            for piece, *ancestors in _build_segment_hierarchies(pattern, bounds):
                entries_by_piece[piece.text].append((pattern_id, piece.end, ancestors))
        self._automaton = ahocorasick.Automaton()
        for piece, entries in entries_by_piece.items():
            self._automaton.add_word(piece, entries)
        self._automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Map the index of each pattern matched within its budget to its minimum edit distance."""
        distances: dict[int, int] = {}
        checked = set()
        for end_index, entries in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            for pattern_id, piece_end, ancestors in entries:
                if distances.get(pattern_id) == 0:
                    continue
                pattern_start = end_index + 1 - piece_end
                distance = 0
                for segment in ancestors:
                    if (segment, pattern_start) in checked:
                        break
                    checked.add((segment, pattern_start))
                    start = max(pattern_start + segment.start - segment.budget, 0)
                    distance = segment.distance_in(
                        text[start : pattern_start + segment.end + segment.budget]
                    )
                    if distance > segment.budget:
                        break
                else:
                    distances[pattern_id] = min(
                        distance, distances.get(pattern_id, distance)
                    )
        return distances


def edit_budget(pattern: str, error_rate: float) -> int:
    """Return the maximum number of edits allowed in a match of ``pattern``."""
    return int(len(pattern) * error_rate)


def _build_segment_hierarchies(
    pattern: str, bounds: Sequence[int]
) -> Iterator[list[_PatternSegment]]:
    """Yield each piece's leaf-to-root path of segments, where the root spans all of ``bounds``."""
    root = _PatternSegment(pattern, bounds)
    if len(bounds) == 2:
        yield [root]
        return
    middle = len(bounds) // 2
    for half in (bounds[: middle + 1], bounds[middle:]):
        yield from ([*path, root] for path in _build_segment_hierarchies(pattern, half))
