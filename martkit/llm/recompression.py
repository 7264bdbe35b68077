"""Locally consistent parsing of word sequences by recompression (Jeż, 2015).

Each round collapses every run of equal symbols into one symbol, then partitions the symbols by hash
into a left and a right set and merges every adjacent left-right pair. Both steps depend only on
neighbouring symbols, so identical passages produce identical symbols except near their boundaries.

Each symbol tracks its context: the range of words that determined it. A symbol is interior to a
window that contains this range, and then appears at the same offset in every copy of that window.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from martkit.llm.words import hash_pairs, hash_windows

# Number of windows parsed per block, chosen so that all levels fit in the CPU cache.
_BLOCK_WINDOWS = 48 * 1024


@dataclass(frozen=True)
class Symbols:
    """One level of the parse. Symbol ``i`` spans the words from ``bounds[i]`` to the next bound.

    Its hash is ``names[i]``, and its context is the half-open word range ``[low[i], high[i])``.
    """

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_anchor_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor hash per sliding window of ``width`` words, equal for identical windows.

    The anchor is the maximum hash among the symbol pairs that are interior to the window and span
    more than a third of it. Adjacent windows usually share an anchor. The few windows without such
    a pair fall back to the hash of the whole window.
    """
    anchors = np.empty(max(0, len(words) - width + 1), np.uint64)
    for start in range(0, len(anchors), _BLOCK_WINDOWS):
        stop = start + _BLOCK_WINDOWS
        anchors[start:stop] = _compute_block_anchors(
            words[start : stop + width - 1], width
        )
    return anchors


def _compute_block_anchors(words: np.ndarray, width: int) -> np.ndarray:
    n_windows = len(words) - width + 1
    max_hashes = np.zeros(n_windows + 2 * width, np.uint64)
    positions = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(words, positions, positions[:-1], positions[1:])
    for level in count():
        symbols = compress_runs(symbols, words)
        low = np.minimum(symbols.low[:-1], symbols.low[1:])
        slack = width - (np.maximum(symbols.high[:-1], symbols.high[1:]) - low)
        if level == _num_levels(width) or not (slack >= 0).any():
            break
        is_long = symbols.bounds[2:] - symbols.bounds[:-2] > width // 3
        candidates = np.flatnonzero(is_long & (slack >= 0))
        pair_hashes = hash_pairs(
            symbols.names[candidates], symbols.names[candidates + 1]
        )
        _update_window_maxima(
            max_hashes, pair_hashes, low[candidates] + width, slack[candidates]
        )
        symbols = compress_pairs(symbols, level)
    max_hashes = max_hashes[width : width + n_windows]
    return np.where(max_hashes > 0, max_hashes, hash_windows(words, width))


def _num_levels(width: int) -> int:
    """Return the round limit. Symbols grow by a third per round, so few stay interior past it."""
    return int(np.log(width) / np.log(4 / 3)) - 2 if width > 3 else 0


def _update_window_maxima(
    max_hashes: np.ndarray, names: np.ndarray, last: np.ndarray, slack: np.ndarray
) -> None:
    """Update ``max_hashes`` in place with each hash, for windows ``last - slack`` to ``last``."""
    while len(names):
        np.maximum.at(max_hashes, last, names)
        remaining = np.flatnonzero(slack)
        names = names[remaining]
        last = last[remaining] - 1
        slack = slack[remaining] - 1


def compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Collapse each maximal run of equal symbols into one, hashed from the symbol and run length."""
    is_first = np.append(True, symbols.names[1:] != symbols.names[:-1])
    first = np.flatnonzero(is_first)
    last = np.append(first[1:], len(is_first)) - 1
    hashes = symbols.names[first]
    runs = np.flatnonzero(last > first)
    hashes[runs] = hash_pairs(hashes[runs], last[runs] - first[runs])
    bounds = np.append(symbols.bounds[first], symbols.bounds[-1])
    start, stop = bounds[:-1], bounds[1:]
    low = np.minimum(symbols.low[first], start - 1)
    high = np.maximum(symbols.high[first], stop + 1)

    # One word past a run is usually enough context to determine its boundary. If that word could
    # belong to another repetition, the context must include the whole neighbouring symbol.
    matching_starts = np.flatnonzero(np.diff(words[start]) == 0)
    matching_ends = np.flatnonzero(np.diff(words[stop - 1]) == 0)
    repeats = np.flatnonzero(~is_first)
    for run_indices, dependencies in (
        (repeats - np.arange(1, len(repeats) + 1), repeats),
        (matching_starts, first[matching_starts + 1]),
        (matching_ends + 1, last[matching_ends]),
    ):
        np.minimum.at(low, run_indices, symbols.low[dependencies])
        np.maximum.at(high, run_indices, symbols.high[dependencies])
    return Symbols(hashes, bounds, low, high)


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Merge each adjacent left-right pair of symbols into a single symbol."""
    n_symbols = len(symbols.names)
    is_left = (symbols.names & np.uint64(1 << level)) > 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    retained = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    # Whether a symbol merges depends on the next one if it is left, or the previous one if right.
    neighbours = np.clip(retained + 2 * is_left[retained] - 1, 0, n_symbols - 1)
    hashes = symbols.names[retained]
    pairs = np.flatnonzero(is_pair_start[retained])
    hashes[pairs] = hash_pairs(hashes[pairs], symbols.names[neighbours[pairs]])
    return Symbols(
        hashes,
        np.append(symbols.bounds[retained], symbols.bounds[-1]),
        np.minimum(symbols.low[retained], symbols.low[neighbours]),
        np.maximum(symbols.high[retained], symbols.high[neighbours]),
    )
