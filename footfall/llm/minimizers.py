"""Minimizers: sliding-window fingerprints that depend only on each window's content.

A window's minimizer is its n-gram with the smallest hash (Schleimer, Wilkerson and Aiken,
"Winnowing", SIGMOD 2003). Identical windows have the same minimizer, and adjacent windows usually
share one, so a text has far fewer fingerprints than windows.
"""

from functools import cache

import numpy as np

from footfall.llm.arrays import run_starts

# Texts are hashed in blocks, so that a position fits in 16 bits and memory stays bounded.
BLOCK_SIZE = 1 << 16
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15


def minimizer_runs(symbols: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Return ``(minimizer, start, end, n_positions)`` for each run of windows sharing a minimizer.

    The run's windows start in ``[start, end)`` and select their minimizer from ``n_positions``
    distinct positions. Two identical windows never select it from the same position.
    """
    if not 0 < gram <= window <= BLOCK_SIZE // 2:
        raise ValueError(
            f"a window has 1 to {BLOCK_SIZE // 2} units, and holds its grams"
        )
    blocks = [np.empty((0, 4), np.int64)]
    for offset in range(0, len(symbols) - window + 1, BLOCK_SIZE - window + 1):
        hashes = _gram_hashes(symbols[offset : offset + BLOCK_SIZE], gram)
        min_positions = _sliding_argmin(hashes, window - gram + 1)
        change_points = run_starts(min_positions)
        minimizers = hashes[min_positions[change_points]].view(np.int64)
        starts = run_starts(minimizers)
        ends = np.append(starts[1:], len(change_points))
        bounds = np.append(change_points, len(min_positions)) + offset
        blocks.append(
            np.array(
                [minimizers[starts], bounds[starts], bounds[ends], ends - starts]
            ).T
        )
    return np.concatenate(blocks)


def _gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Compute each n-gram's polynomial hash modulo 2^64 using prefix sums."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(1)[: len(symbols)], out=prefix_sums[1:])
    return (prefix_sums[gram:] - prefix_sums[:-gram]) * _powers(-1)[
        : len(prefix_sums) - gram
    ]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the top 16 bits."""
    packed = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype=np.uint32
    )
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        packed = np.minimum(packed[:-step], packed[step:])
        covered_width = covered_width + step
    return packed.astype(np.uint16)


@cache
def _powers(exponent: int) -> np.ndarray:
    factors = np.full(BLOCK_SIZE, pow(MULTIPLIER, exponent, 2**64), np.uint64)
    factors[0] = MULTIPLIER
    return np.cumprod(factors)
