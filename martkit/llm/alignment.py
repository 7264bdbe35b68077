"""Banded edit distance, computing each column of the dynamic programming matrix bit-parallel.

Implements Myers' bit-vector algorithm (1999) on Python integers. Only the rows inside the diagonal
band are stored, and the band shifts down one row per column, as in Hyyrö (2003).
"""

from collections.abc import Hashable, Sequence

import numpy as np

_INITIAL_BAND_WIDTH = 512


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Narrow bands are tried first, so the cost for long sequences scales with their actual distance.
    """
    left, right = _strip_common_prefix(left, right)
    left, right = (
        trimmed.tolist() for trimmed in _strip_common_prefix(left[::-1], right[::-1])
    )
    band = min(limit, _INITIAL_BAND_WIDTH)
    while (
        distance := banded_edit_distance(left, right, band)
    ) > limit and band < limit:
        band = min(limit, 8 * band)
    return distance <= limit


def _strip_common_prefix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(left), len(right))
    prefix_length = np.append(left[:min_length] != right[:min_length], True).argmax()
    return left[prefix_length:], right[prefix_length:]


def banded_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], band: int
) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound on it."""
    columns, rows = sorted((left, right), key=len)
    length_diff = len(rows) - len(columns)
    if length_diff > band or not columns:
        return len(rows)
    margin = (band - length_diff) // 2
    height = length_diff + 2 * margin + 1
    band_mask = (1 << height) - 1
    last_row_bit = 1 << (height - 1)

    # Maps each symbol to a base row and a bitmask of its occurrences from that row onwards.
    symbol_masks: dict[Hashable, tuple[int, int]] = {}
    vert_pos = band_mask
    vert_neg = 0
    top_row = 0
    next_row = 0
    cost_above = 0
    for column, symbol in enumerate(columns):
        if column > margin:
            cost_above += (vert_pos & 1) - (vert_neg & 1)
            vert_pos = vert_pos >> 1 | last_row_bit
            vert_neg = vert_neg >> 1
            top_row = top_row + 1
        while next_row < min(top_row + height, len(rows)):
            base_row, mask = symbol_masks.get(rows[next_row], (next_row, 0))
            if base_row < top_row:
                base_row, mask = top_row, mask >> (top_row - base_row)
            base_row = base_row if mask else next_row
            symbol_masks[rows[next_row]] = base_row, mask | (1 << (next_row - base_row))
            next_row += 1
        base_row, mask = symbol_masks.get(symbol, (top_row, 0))
        matches = (
            mask << (base_row - top_row)
            if base_row >= top_row
            else mask >> (top_row - base_row)
        )

        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
        vert_neg = diag_zero & horiz_pos & band_mask
        cost_above += 1
    valid_rows_mask = (1 << (len(rows) - top_row)) - 1
    return (
        cost_above
        + (vert_pos & valid_rows_mask).bit_count()
        - (vert_neg & valid_rows_mask).bit_count()
    )
