"""Bounded Levenshtein distance check using banded bit-parallel dynamic programming.

Only the `2 * max_edits + 1` diagonals centered on the main diagonal can hold a distance within the threshold. A single
bit vector encodes a column's vertical deltas within that band and shifts down one row per column (Hyyrö, "A bit-vector
algorithm for computing Levenshtein and Damerau edit distances", 2003).
"""

import numpy as np


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether two code point arrays differ by at most `max_edits` insertions, deletions and substitutions."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    affix_length = _common_prefix_length(left, right)
    left = left[affix_length:][::-1]
    right = right[affix_length:][::-1]
    affix_length = _common_prefix_length(left, right)
    row_chars = left[affix_length:].tolist()
    column_chars = right[affix_length:].tolist()

    # Bit b represents the row b - max_edits below the main diagonal. Virtual rows above the DP matrix never match and
    # have a vertical delta of -1, so the first row of the matrix increases by one per column.
    band_mask = (1 << 2 * max_edits + 1) - 1
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask & ~vertical_neg
    final_diagonal = 1 << max_edits + len(row_chars) - len(column_chars)
    distance = abs(len(row_chars) - len(column_chars))
    # Map each character to a bitmask of the band rows containing it and the column where that mask was last updated.
    char_masks: dict[int, tuple[int, int]] = {}
    for column in range(-max_edits, len(column_chars)):
        if column + max_edits < len(row_chars):
            next_char = row_chars[column + max_edits]
            mask, last_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = (
                mask >> column - last_column | 1 << 2 * max_edits,
                column,
            )
        if column >= 0:
            mask, last_column = char_masks.get(column_chars[column], (0, column))
            matches = mask >> column - last_column
            diagonal_zero = (
                ((matches & vertical_pos) + vertical_pos ^ vertical_pos)
                | matches
                | vertical_neg
            ) & band_mask
            distance += not diagonal_zero & final_diagonal
            if distance > max_edits:
                return False
            horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
            horizontal_neg = diagonal_zero & vertical_pos
            vertical_pos = (
                horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
            ) & band_mask
            vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
