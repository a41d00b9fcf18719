"""64-bit hashes of the words of many texts at once, straight from their UTF-8 bytes.

Words are what lies between ASCII white space, with A to Z lower-cased.  A
word's hash is a polynomial over its bytes, taken as the difference of two
running sums, so hashing costs a few vector operations per byte and no Python
object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_STEP, -1, 1 << 64))
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of one odd number modulo 2**64, extended when a longer block comes."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.values = np.ones(1, dtype=np.uint64)

    def up_to(self, size: int) -> np.ndarray:
        if len(self.values) < size:
            values = np.full(1 << (size - 1).bit_length(), self.base)
            values[0] = 1
            self.values = np.multiply.accumulate(values)
        return self.values[:size]


_POWERS, _INVERSES = _Powers(np.uint64(_STEP)), _Powers(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, end to end, and the number of words per text (null: 0)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    # A word begins or ends at white space or where one text meets the next.
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | edge[1:]))
    sums = _BYTE[data]
    sums *= _POWERS.up_to(len(data))
    np.cumsum(sums, out=sums)
    hashes = sums[ends]
    later = starts > 0
    hashes[later] -= sums[starts[later] - 1]
    hashes *= _INVERSES.up_to(len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.diff(np.searchsorted(starts, offsets))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each (more only if one text alone is longer)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > max_bytes:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
