"""Words, shingles and their hashes over whole Arrow string columns.

Everything works on the UTF-8 bytes of a record batch with numpy, so no Python
string is made per word. Separators are ASCII, which UTF-8 never uses inside a
longer character, so a byte table says what belongs to a word. A-Z count as
a-z; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
ALPHANUMERIC = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | ((_BYTES >= ord("A")) & (_BYTES <= ord("Z")))
    | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | (_BYTES >= 0x80)
)

# Odd multipliers of the polynomial hashes, and bytes hashed at a time.
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE = 1 << 20
#: Text that an operator has in memory at once; its arrays take up to 50 times as much.
PART_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted. On hashes a sort is many times faster than the table that numpy's `unique` fills."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)
_CODES = mix((_LOWER + 1).astype(np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(slices: int) -> tuple[np.ndarray, np.ndarray]:
    n = slices * _SLICE + 1
    made = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        made.append(np.multiply.accumulate(powers))
    return made[0], made[1]


def in_parts(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of at most `size` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch[column])[1])
        begin, total = 0, 0
        for row, own in enumerate(sizes.tolist()):
            if total + own > size and row > begin:
                yield batch.slice(begin, row - begin)
                begin, total = row, 0
            total += own
        yield batch.slice(begin)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    capital = (data - np.uint8(ord("A"))) < 26
    return data | (capital.view(np.uint8) << np.uint8(5))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text begins and ends (a null counts as empty)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data if data is not None else b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of member bytes, never across two texts: starts, ends, and each text's bounds among them."""
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    begins = begins[begins > 0] - 1
    last[begins] = inside[begins]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, A-Z as a-z. Starts and ends must ascend; spans may overlap."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _SLICE, "right")))
        size = int(ends[j - 1] - low)
        powers, inverse = _powers(-(-size // _SLICE) or 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[low : low + size]] * powers[:size], out=sums[1:])
        begin = starts[i:j] - low
        hashes[i:j] = (sums[ends[i:j] - low] - sums[begin]) * inverse[begin]
        i = j
    return mix(hashes)


def hash_windows(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin no character, and a raw hash of the `size` characters from each character on.

    The hashes are equal for equal windows, but `mix` has yet to spread their bits.
    """
    codes, inside = _CODES[data], (data & 0xC0) == 0x80
    later = np.flatnonzero(inside)
    if len(later):
        longer = later[later > 0] - 1
        longer = longer[data[longer] >= 0xC0]
        for place in range(1, 4):
            longer = longer[longer + place < len(data)]
            longer = longer[inside[longer + place]]
            codes[longer] = codes[longer] * _STEP + codes[longer + place]
        codes = codes[~inside]
    n = max(0, len(codes) - size + 1)
    hashes = codes[:n].copy()
    for place in range(1, size):
        hashes *= np.uint64(_BASE)
        hashes += codes[place : place + n]
    return later, hashes


def hash_words(texts: pa.Array, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each text's bounds among the words."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = spans(data, offsets, member)
    return hash_spans(data, starts, ends), bounds


def hash_phrase(words: str, member: np.ndarray = ALPHANUMERIC) -> np.ndarray:
    """Hashes of the words of one short text."""
    return hash_words(pa.array([words]), member)[0]


def word_shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `size` words; fewer words count as one run."""
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= size:
            sets.append(distinct(rolled[begin : end - size + 1]))
        elif end > begin:
            whole = np.uint64(end - begin)
            with np.errstate(over="ignore"):
                for h in hashes[begin:end]:
                    whole = whole * _STEP + h
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
