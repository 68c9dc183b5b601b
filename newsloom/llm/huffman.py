"""Length-limited canonical Huffman codes for token file blocks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from newsloom.errors import InvalidInputError
from newsloom.llm.ragged import Ragged, lengths_to_offsets, find_run_offsets

# A codeword can start at any bit of a byte and must still fit within a single four-byte read.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise InvalidInputError(
            f"Cannot code {len(used_ids):,} ids in {max_bits} bits (at most {MAX_CODE_BITS})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)

    levels, merged = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, merged[:-1:2] + merged[1::2]])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        levels.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical Huffman code. Codewords are assigned by length and then id, so the lengths fully define it."""

    lengths: np.ndarray

    @cached_property
    def width(self) -> int:
        """The maximum codeword length in bits."""
        return int(self.lengths.max(initial=1))

    @cached_property
    def table(self) -> np.ndarray:
        """The decoding table, which maps each `width`-bit string to the id whose codeword is its prefix."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return np.repeat(
            ids.astype(np.uint32),
            1 << (self.width - self.lengths[ids].astype(np.int64)),
        )

    @cached_property
    def words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in 64 bits."""
        starts = find_run_offsets(self.table)[:-1]
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self.table[starts]] = starts.astype(np.uint64) << np.uint64(
            64 - self.width
        )
        return codewords

    def encode(self, blocks: Ragged) -> tuple[Ragged, np.ndarray]:
        """Encode non-empty blocks of ids, MSB first. Return each block's bytes and each id's global bit offset."""
        n_bits = self.lengths[blocks.values]
        block_bits = np.add.reduceat(n_bits, blocks.offsets[:-1], dtype=np.int64)
        n_bits[blocks.offsets[1:] - 1] += (-block_bits % 8).astype(np.uint8)
        offsets = lengths_to_offsets(n_bits)
        starts = offsets[:-1]
        shifted = self.words[blocks.values] >> (starts & 31).view(np.uint64)
        # Each 32-bit unit holds the codewords that start in it plus the overflow from the previous unit.
        packed = np.bitwise_or.reduceat(shifted, find_run_offsets(starts >> 5)[:-1])
        units = np.zeros(len(packed) + 1, np.uint32)
        units[:-1] = packed >> np.uint64(32)
        units[1:] |= packed.astype(np.uint32)
        return (
            Ragged(
                units.astype(">u4").view(np.uint8)[: offsets[-1] // 8],
                offsets[blocks.offsets] // 8,
            ),
            starts,
        )

    def decode(
        self, payload: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode `counts[i]` ids from bit offset `starts[i]`, vectorized over `i`, with one table lookup per id."""
        n_steps = int(counts.max(initial=0))
        padded = np.concatenate([payload, np.zeros(4 * (n_steps + 1), np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        ids = np.empty((n_steps, len(starts)), np.uint32)
        bit_offsets = starts.astype(np.int64)
        for step_ids in ids:
            lookahead = windows[bit_offsets >> 3] >> (
                32 - self.width - (bit_offsets & 7)
            )
            self.table.take(
                lookahead & ((1 << self.width) - 1), mode="clip", out=step_ids
            )
            bit_offsets += self.lengths[step_ids]
        return ids.T[np.arange(n_steps) < counts[:, None]]
