"""Fingerprints of all fixed-length byte windows of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, dtype="u8")
    powers[0] = 1
    return np.cumprod(powers, dtype="u8")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Windows:
    """The windows of ``length`` bytes in ``texts``, fingerprinted and split into runs.

    ``at``: where the windows start in the joined texts, ``text``: each one's text.
    The smallest fingerprint among the ``grain``-byte pieces of a window is its
    anchor.  Neighbouring windows mostly share it, and equal windows always do,
    wherever they stand.  A run is a stretch of windows with one anchor."""

    def __init__(self, texts: list[bytes], length: int, grain: int):
        self.length = length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(text) for text in texts], dtype="i8")
        self.starts = np.cumsum(sizes) - sizes
        size = 1 << int(len(self.data) + 1).bit_length()
        letters = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype="u8")
        self.sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(
            letters[self.data] * _powers(size, _BASE)[:len(self.data)], dtype="u8")])
        self.inverse = _powers(size, pow(_BASE, -1, 1 << 64))
        counts = np.maximum(sizes - length + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.at = np.arange(counts.sum()) + np.repeat(self.starts - np.cumsum(counts) + counts, counts)
        lowest = self.prints(np.arange(max(0, len(self.data) - grain + 1)), grain)
        reach, wanted = 1, length - grain + 1
        while reach < wanted:  # the minimum over ever longer stretches
            step = min(reach, wanted - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
            reach += step
        self.anchors = lowest[self.at]
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (self.anchors[1:] != self.anchors[:-1]) | (self.text[1:] != self.text[:-1])
        self.runs = np.flatnonzero(new)  # first window of each run
        self.run_sizes = np.diff(self.runs, append=len(self.at))

    def prints(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Fingerprints of the stretches of bytes at ``starts``."""
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])

    def run_prints(self) -> np.ndarray:
        """Fingerprint of all the bytes under each run."""
        return self.prints(self.at[self.runs], self.run_sizes + self.length - 1)
