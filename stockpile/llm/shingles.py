"""64-bit hashes of runs of consecutive words.

Words are separated by ASCII white space, with A-Z lower-cased. The hash of a
run is a polynomial over its bytes, taken from prefix sums over the whole text,
so that all runs of a text cost a few array operations.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BASE = 0x9E3779B97F4A7C15


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes evenly over all 64 bits; different ones stay different."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return hashes ^ (hashes >> np.uint64(33))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, computed as far as a text needs them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < n:
            have = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, have, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_BASE, -have, 1 << 64))])
        return cls.up, cls.down


def run_hashes(text: str, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, in order; a shorter text is one run, one without words none."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _Powers.to(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_CODES[joined] * up[: len(joined)], out=sums[1:])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(size, len(words))
    first, last = starts[: len(words) - size + 1], ends[size - 1 :]
    return mixed((sums[last] - sums[first]) * down[first])
