"""Hashes of words and of word windows, computed for many texts at once with numpy.

A text is a byte array; words are runs of anything but ASCII white space.  A
word's hash is a polynomial over random byte values, read off a running sum, so
hashing costs a few vector operations per megabyte and no step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count - 1, base, np.uint64))]).astype(np.uint64)


_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _rng.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWER = _powers(_BASE, SLICE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut ``data`` after white space into slices of at most SLICE_BYTES; a longer word is a slice of its own."""
    at = 0
    while len(data) - at > SLICE_BYTES:
        end = at + SLICE_BYTES
        blanks = np.flatnonzero(BLANK[data[at:end]])
        if len(blanks):
            end = at + int(blanks[-1]) + 1
        else:
            while end < len(data) and not len(blanks := np.flatnonzero(BLANK[data[end : end + SLICE_BYTES]])):
                end += SLICE_BYTES
            end = end + int(blanks[0]) if len(blanks) else len(data)
        yield data[at:end]
        at = end
    yield data[at:]


def _hash_slice(data: np.ndarray) -> np.ndarray:
    word = ~BLANK[data]
    edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUE[data] * _POWER[: len(data)])])
    return mix((total[ends] - total[starts]) * _INVERSE[starts] + (ends - starts).astype(np.uint64))


def _hash_long_word(data: np.ndarray) -> np.ndarray:
    """The hash of one word of any length, as _hash_slice would give it."""
    total = len(data)
    for at in range(0, len(data), SLICE_BYTES):
        part = data[at : at + SLICE_BYTES]
        total += int((_BYTE_VALUE[part] * _POWER[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2**64)
    return mix(np.array([total % 2**64], np.uint64))


def word_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of a text's bytes, in order; ``lower`` treats A-Z as a-z."""
    parts = [(_hash_slice if len(s) <= SLICE_BYTES else _hash_long_word)(_LOWER[s] if lower else s) for s in _slices(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive values; empty if there are fewer."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    # Windows of doubling length, put together by the binary digits of size.
    out, done, power, length = None, 0, hashes, 1
    while True:
        if size & length:
            if out is None:
                out = power
            else:
                n = len(power) - done
                out = mix(out[:n] * np.uint64(0xD6E8FEB86659FD93)) + power[done : done + n]
            done += length
        if done == size:
            return mix(out)
        power = mix(power[:-length] * np.uint64(0xA0761D6478BD642F)) + power[length:]
        length *= 2


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text; a NULL is empty."""
    for text in texts.cast(pa.binary()):
        yield np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def minima(values: np.ndarray, window: int) -> np.ndarray:
    """For every window of ``window`` consecutive values, the position of its smallest; the leftmost of equals."""
    if len(values) < window:
        return np.empty(0, np.int64)
    best = np.arange(len(values))
    span = 1
    while span < window:
        step = min(span, window - span)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best
