"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (LCP) array.

Based on Nong, Zhang and Chan (2009) and Kärkkäinen, Manzini and Puglisi (2009). The induction scan is
vectorized: all entries up to the next empty slot are processed in one NumPy step.
"""

import numpy as np

from newsloom.llm.ragged import lengths_to_offsets, concat_ranges, find_run_offsets


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if not len(text):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(text.astype(np.int16) + 1, np.int16(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a string that ends with a unique 0 sentinel."""
    buckets = _Buckets(symbols)
    lms_positions = (
        np.flatnonzero(buckets.is_smaller[1:] & ~buckets.is_smaller[:-1]) + 1
    )
    ranks = _rank_lms_substrings(2 * symbols + buckets.is_smaller, lms_positions)
    lms_order = np.empty(len(ranks), np.int64)
    lms_order[ranks] = np.arange(len(ranks))

    rank_counts = np.bincount(ranks)
    if (is_tied := (rank_counts > 1)[ranks]).any():
        # Comparisons stop at the first unique rank, so the recursion can skip a unique rank that follows another.
        recursion_mask = is_tied | np.roll(is_tied, 1)
        recursion_mask[-1] = True
        reduced_order = np.flatnonzero(recursion_mask)[
            _sort_suffixes(ranks[recursion_mask])
        ]
        lms_order[np.repeat(rank_counts > 1, rank_counts)] = reduced_order[
            is_tied[reduced_order]
        ]
    return buckets.induce(lms_positions[lms_order])


def _rank_lms_substrings(
    typed_symbols: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Sort the leftmost S-type (LMS) substrings and rank each by the number of smaller substrings.

    Each pass compares as many symbols as fit in a machine word. Reading past the end of a substring
    is harmless: it only breaks ties between some suffixes earlier.
    """
    lengths = np.diff(lms_positions, append=len(typed_symbols) - 1) + 1
    ranks = np.zeros(len(lms_positions), np.int32)
    tied = np.arange(len(lms_positions))
    depth = 0
    symbol_bits = int(typed_symbols.max()).bit_length()
    while len(tied):
        keys = ranks[tied].astype(np.int64)
        positions = lms_positions[tied]
        for _ in range((63 - int(keys[-1]).bit_length()) // symbol_bits):
            keys = keys << symbol_bits | typed_symbols.take(
                positions + depth, mode="clip"
            )
            depth += 1
        key_order = np.argsort(keys)
        tied = tied[key_order]
        old_runs = find_run_offsets(ranks[tied])
        new_runs = find_run_offsets(keys[key_order])
        run_lengths = np.diff(new_runs)
        ranks[tied] += np.repeat(new_runs[:-1], run_lengths) - np.repeat(
            old_runs[:-1], np.diff(old_runs)
        )
        tied = tied[np.repeat(run_lengths > 1, run_lengths) & (lengths[tied] > depth)]
    return ranks


class _Buckets:
    """Suffix array buckets by first symbol. In each, L-type (larger) suffixes precede S-type (smaller) ones."""

    def __init__(self, symbols: np.ndarray):
        run_offsets = find_run_offsets(symbols)
        run_symbols = symbols[run_offsets[:-1]]
        self.symbols = symbols
        self.is_smaller = np.repeat(
            np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_offsets)
        )
        sizes = np.bincount(
            2 * symbols + self.is_smaller, minlength=2 * int(run_symbols.max()) + 2
        )
        self.bounds = lengths_to_offsets(sizes)[::2]
        self.is_smaller_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # One array per type: the first symbol of each suffix's predecessor if it has that type, otherwise 0.
        prev_symbols = np.roll(symbols, 1)
        prev_is_s_type = np.roll(self.is_smaller, 1)
        self.larger_before = prev_symbols * ~prev_is_s_type
        self.smaller_before = prev_symbols * prev_is_s_type

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the full suffix array from the sorted LMS suffixes."""
        suffix_array = np.zeros(len(self.symbols), np.int32)
        run_offsets = find_run_offsets(self.symbols[sorted_lms])
        sizes = np.diff(run_offsets)
        suffix_array[
            concat_ranges(
                self.bounds[self.symbols[sorted_lms[run_offsets[:-1]]] + 1] - sizes,
                sizes,
            )
        ] = sorted_lms
        _induce_sort(
            suffix_array,
            self.larger_before,
            self.bounds[:-1].copy(),
            bytearray(~self.is_smaller_slot),
        )
        _induce_sort(
            suffix_array[:0:-1],
            self.smaller_before,
            len(suffix_array) - self.bounds[1:],
            bytearray(self.is_smaller_slot[:0:-1]),
        )
        return suffix_array


def _induce_sort(
    suffix_array: np.ndarray,
    predecessor_buckets: np.ndarray,
    next_slot: np.ndarray,
    is_empty: bytearray,
) -> None:
    """Scan `suffix_array` once, inserting each suffix's predecessor into the next free slot of its bucket."""
    empty_slots = np.frombuffer(is_empty, bool)
    indices = np.arange(len(suffix_array), dtype=np.int32)
    start = 0
    while (stop := is_empty.find(1, start)) >= 0:
        suffixes = suffix_array[start:stop]
        buckets = predecessor_buckets.take(suffixes)
        (source_indices,) = (buckets > 0).nonzero()
        keys = buckets[source_indices].astype(np.int64) << 32 | source_indices
        keys.sort()
        buckets = keys >> 32
        slots = (
            next_slot[buckets] + indices[: len(keys)] - buckets.searchsorted(buckets)
        )
        suffix_array[slots] = suffixes[keys & 0xFFFFFFFF] - 1
        empty_slots[slots] = False
        np.maximum.at(next_slot, buckets, slots + 1)
        start = stop


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length in bytes of each suffix and the preceding suffix array entry.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the
    previous position. Only irreducible positions are compared, eight bytes at a time.
    """
    size = len(text)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (prev_suffix[1:] > 0) & (text[:-1] == text[prev_suffix[1:] - 1])

    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(size + 1, "<u8", padded, strides=(1,)).copy()
    match_end = np.zeros(size, np.int32)
    positions = offsets = np.flatnonzero(~is_reducible).astype(np.int32)
    prev_offsets = prev_suffix[offsets]
    while len(positions):
        diff_bits = words[offsets] ^ words[prev_offsets]
        n_equal = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_equal = np.minimum(n_equal, size - np.maximum(offsets, prev_offsets))
        match_end[positions] = offsets + n_equal
        is_match = n_equal == 8
        positions = positions[is_match]
        offsets = offsets[is_match] + 8
        prev_offsets = prev_offsets[is_match] + 8
    return np.maximum.accumulate(match_end) - np.arange(size, dtype=np.int32)
