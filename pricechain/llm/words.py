"""Words of a text as byte ranges, and 64-bit hashes of every run of k words.

A word is a run of bytes other than ASCII white space. All steps are array
operations over the whole text, so no Python object is made for each word.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LEFT = np.uint64(0xC2B2AE3D27D4EB4F)
_RIGHT = np.uint64(0x165667B19E3779F9)
_S32, _S29 = np.uint64(32), np.uint64(29)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    out = values ^ (values >> _S32)
    out *= _ODD
    out ^= out >> _S29
    out *= _LEFT
    out ^= out >> _S32
    return out


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


def _places(length: int) -> np.ndarray:
    global _PLACE
    if length > len(_PLACE):
        _PLACE = mix(np.arange(1000, 1000 + 2 * length, dtype=np.uint64)) | np.uint64(1)
    return _PLACE


class Words:
    """The words of one text: `data` holds each word followed by one space."""

    def __init__(self, text: bytes | None, lower: bool = False):
        raw = np.frombuffer(text or b"", dtype=np.uint8)
        blank = np.append(SPACE[raw], True)
        previous = np.empty_like(blank)
        previous[0], previous[1:] = True, blank[:-1]
        keep = ~(blank & previous)
        raw = np.append(raw, np.uint8(32))[keep]
        ends = np.flatnonzero(blank[keep])
        if lower:
            raw = LOWER[raw]
        raw[ends] = 32
        self.data = raw
        self.count = len(ends)
        self.starts = np.empty(self.count + 1, dtype=np.int64)
        self.starts[0], self.starts[1:] = 0, ends + 1

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        if not self.count:
            return np.empty(0, dtype=np.uint64)
        lengths = np.diff(self.starts)
        place = np.arange(len(self.data)) - np.repeat(self.starts[:-1], lengths)
        values = _BYTE[self.data] * _places(int(lengths.max()))[place]
        return mix(np.add.reduceat(values, self.starts[:-1]))

    def join(self, keep: np.ndarray) -> bytes:
        """The words where `keep` is true, joined by one space."""
        return self.data[np.repeat(keep, np.diff(self.starts))].tobytes()[:-1]


def _combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _LEFT + (right ^ _RIGHT))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words; a run's hash is put together from runs of doubled lengths."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out, done, power, span = None, 0, words, 1
    while True:
        if size & span:
            part = power[done:done + count]
            out = part if out is None else _combine(out, part)
            done += span
        if done == size:
            return mix(out + np.uint64(size))
        power = _combine(power[:-span], power[span:])
        span *= 2
