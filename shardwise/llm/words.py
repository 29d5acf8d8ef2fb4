"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds the arrays of a task.
SLICE_BYTES = 8 << 20

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def word_bytes(separators: bytes) -> np.ndarray:
    """Table that is True at each byte value belonging to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and the offset of each text plus the end; null counts as empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each; one text is never cut."""
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: byte spans, a 64-bit hash each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = table[data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens[edges] |= inside[edges + 1]
        closes[edges - 1] |= inside[edges]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return cls(starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, offsets))

    @classmethod
    def of_many(cls, data: np.ndarray, offsets: np.ndarray, table: np.ndarray, size: int = SLICE_BYTES) -> Words:
        """The same for more bytes than one slice of about ``size``, a slice of texts at a time."""
        parts, start, n = [], 0, 0
        while start < len(offsets) - 1:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
            low = offsets[start]
            words = cls.of(data[low : offsets[stop]], offsets[start : stop + 1] - low, table)
            parts.append((words.starts + low, words.ends + low, words.hashes, words.first[:-1] + n))
            start, n = stop, n + len(words.starts)
        starts, ends, hashes, first = map(np.concatenate, zip(*parts))
        return cls(starts, ends, hashes, np.append(first, n))

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    heads = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    place = np.arange(int(sizes.sum())) - np.repeat(heads, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _ODD))
    letters = _BYTE_VALUES[data[place + np.repeat(starts, sizes)]]
    return mix(np.add.reduceat(letters * powers[place], heads))


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive values, by doubling; empty if there are fewer."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    done, width, power, block = None, 0, _ODD, hashes
    size = 1
    while True:
        if k & size:
            if done is None:
                done, width = block, size
            else:
                n = len(hashes) - width - size + 1
                done, width = done[:n] * power + block[width : width + n], width + size
        if size * 2 > k:
            return mix(done)
        block = block[:-size] * power + block[size:]
        power, size = np.square(np.atleast_1d(power))[0], size * 2


def sliding_min(values: np.ndarray, k: int) -> np.ndarray:
    """Minimum of every run of ``k`` consecutive values."""
    size = 1
    while size * 2 <= k:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (k - size)], values[k - size :]) if k > size else values


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of each range ``start .. start + size``, end to end."""
    heads = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - heads, sizes)


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Distinct pieces of bytes cut at ``starts``, the first of which is 0, and for each piece its place among them."""
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, edges, pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """Table that is True at each byte value of the inclusive spans."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


class Remembered:
    """Values found for the keys met most lately: at least ``size`` of them, at most about twice as many."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.young: dict = {}
        self.old: dict = {}

    def look_up(self, keys: list, find: Callable[[list], Iterable]) -> list:
        """The value of each key; ``find`` gives those of keys that aren't remembered."""
        if len(self.young) > self.size:
            self.old, self.young = self.young, {}
        values = list(map(self.young.get, keys))
        missing = [i for i, value in enumerate(values) if value is None]
        new = []
        for i in missing:
            value = self.old.get(keys[i])
            if value is None:
                new.append(i)
            else:
                values[i] = self.young[keys[i]] = value
        for i, value in zip(new, find([keys[i] for i in new])):
            values[i] = self.young[keys[i]] = value
        return values
