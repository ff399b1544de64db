"""Sets of word shingles as arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 21

_SIGNS = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)
_SIGNS[65:91] = _SIGNS[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The shingle hashes of every text in order, repeats included."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _FACTOR, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    solid = np.flatnonzero(~space)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(solid)) - np.repeat(first, lengths)
    words = _mix(np.add.reduceat(_SIGNS[data[solid]] * powers[place], first) + lengths.astype(np.uint64))
    bounds = np.concatenate(([0], np.searchsorted(starts, ends_of_texts)))
    joined = words.copy()
    for i in range(1, SHINGLE_WORDS):
        joined[:-i] = _mix(joined[:-i] * _FACTOR + words[i:])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(joined[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            whole = words[a:a + 1]
            for i in range(a + 1, b):
                whole = _mix(whole * _FACTOR + words[i:i + 1])
            out.append(_mix(whole + np.uint64(b - a)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Every text's distinct shingles, ascending.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than five words has its whole sequence as one shingle; one
    without words has none.
    """
    out, part, held = [], [], 0
    for text in texts:
        body = (text or "").encode()
        if part and held + len(body) > SLICE_BYTES:
            out += _hashes(part)
            part, held = [], 0
        part.append(body)
        held += len(body)
    if part:
        out += _hashes(part)
    return [np.unique(h) for h in out]
