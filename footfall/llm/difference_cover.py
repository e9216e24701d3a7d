"""Suffix arrays by the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

import numpy as np

# Three ranks are packed into 63 bits, and two thirds of a text's positions are ranked.
MAX_LENGTH = 3_000_000


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic suffix order."""
    if len(text) > MAX_LENGTH:
        raise ValueError(f"cannot sort more than {MAX_LENGTH} suffixes at once")
    return (
        _sort_suffixes(text.astype(np.int64) + 1)
        if len(text)
        else np.empty(0, np.int64)
    )


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Flag each suffix in ``order`` whose first ``length`` bytes match the preceding suffix.

    The text is treated as zero-padded. If two adjacent suffixes share a first byte and stay
    adjacent without it, their longest common prefix (LCP) is one longer than the shorter pair's
    (Kärkkäinen, Manzini and Puglisi, CPM 2009). Only the other pairs are compared directly.
    """
    positions = np.arange(len(text))
    previous = np.empty_like(order)
    previous[order] = np.roll(order, 1)
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        text[:-1] == text[previous[:-1]]
    )
    irreducible = np.flatnonzero(~np.append(is_reducible, False))
    lcp_ends = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible], length
    )
    lcp = np.repeat(lcp_ends, np.diff(irreducible, prepend=-1)) - positions
    return np.append(False, lcp[order[1:]] >= length)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    size, base = len(symbols), int(symbols.max()) + 1
    text = np.append(symbols, [0, 0, 0])

    # Sort and rank the triples at positions 1 and 2 modulo 3. An all-zero sentinel triple
    # separates the two halves of the sample when the text's padding does not.
    sample = np.append(np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3))
    triples = (text[sample] * base + text[sample + 1]) * base + text[sample + 2]
    order = np.argsort(triples)
    triple_ranks = np.empty_like(sample)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = _sort_suffixes(triple_ranks)
    sample = sample[order]
    ranks = np.zeros(len(text), np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Advancing an unsampled and a sampled suffix by one or two symbols puts both in the sample.
    def pair_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (len(sample) + 1) + ranks[starts + 1]

    def triple_key(starts: np.ndarray) -> np.ndarray:
        return (text[starts] * base + text[starts + 1]) * (len(sample) + 1) + ranks[
            starts + 2
        ]

    unsampled = 3 * np.argsort(pair_key(np.arange(0, size, 3)))
    sampled = sample[sample < size]
    is_mod1 = sampled % 3 == 1
    merge_positions = (
        np.arange(len(unsampled))
        + np.searchsorted(pair_key(sampled[is_mod1]), pair_key(unsampled))
        + np.searchsorted(triple_key(sampled[~is_mod1]), triple_key(unsampled))
    )
    merged = np.full(size, -1)
    merged[merge_positions] = unsampled
    merged[merged < 0] = sampled
    return merged


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int
) -> np.ndarray:
    """Return LCP lengths at offsets ``a`` and ``b``, capped at ``limit`` rounded up to 8 bytes."""
    padded = np.append(text, np.zeros(limit + 8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lcp = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    for offset in range(0, limit, 8):
        diff_bits = uint64_view[a[active] + offset] ^ uint64_view[b[active] + offset]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[diff_bits == 0]
    return lcp
