"""Canonical, length-limited Huffman coding of integer ids held in numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BITS = 18
# A decoder can start at every so many ids of a sequence.
CHECKPOINT_IDS = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each id with none above ``max_bits``, by package-merge; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        weights = np.concatenate((leaves, packages))
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        weights = weights[order]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


@dataclass
class Codebook:
    """Codes of consecutive values per length, ordered by length and then id."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        used = np.flatnonzero(self.lengths)
        self.order = used[np.lexsort((used, self.lengths[used]))]
        sizes = self.lengths[self.order].astype(np.int64)
        self.max_bits = int(sizes[-1]) if len(sizes) else 1
        slots = 1 << (self.max_bits - sizes)
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[self.order] = (np.cumsum(slots) - slots) >> (self.max_bits - sizes)
        # Every value of max_bits bits leads to the id whose code it starts with, and the code's length.
        self.table = np.repeat(self.order << 5 | sizes, slots).astype(np.int32)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Code sequences that start at ``first``; each begins on a whole byte.

        Returns the bytes, the byte offset of each sequence plus the end, and
        the bit offset of every id.
        """
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        before = np.append(0, ends)[first]
        total = np.diff(np.append(before, ends[-1]))
        heads = np.append(0, np.cumsum(-(-total // 8)))
        at = ends - sizes + np.repeat(heads[:-1] * 8 - before, np.diff(np.append(first, len(ids))))
        cell = at >> 5
        aligned = self.codes[ids] << (64 - sizes - (at & 31)).astype(np.uint64)
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        out = np.zeros(int(heads[-1]) // 4 + 2, np.uint64)
        out[cell[starts]] += np.add.reduceat(aligned >> np.uint64(32), starts)
        out[cell[starts] + 1] += np.add.reduceat(aligned & np.uint64(0xFFFFFFFF), starts)
        return out.astype(">u4").tobytes()[: heads[-1]], heads, at

    def decode(self, data: bytes, bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of the runs that start at bit offsets ``bits`` and hold ``counts`` ids; all runs advance together."""
        padded = np.frombuffer(data + bytes(8), np.uint8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        order = np.argsort(-counts, kind="stable")
        at, left = bits[order].astype(np.int64), counts[order]
        out = np.empty(int(counts.sum()), np.int32)
        to = (np.cumsum(counts) - counts)[order]
        drop, shorter = 32 - self.max_bits, -left
        for step in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(shorter, -step, side="left"))
            here = at[:n]
            seen = windows[here >> 3].astype(np.uint32) << (here & 7).astype(np.uint32) >> np.uint32(drop)
            found = self.table[seen]
            out[to[:n] + step] = found >> 5
            at[:n] += found & 31
        return out
