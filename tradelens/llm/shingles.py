"""Words and word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
FACTORS = np.array([pow(0xD6E8FEB86659FD93, i + 1, 2 ** 64) for i in range(16)], np.uint64)
MIX = np.uint64(0xBF58476D1CE4E5B9)
# A letter's place in the data counts by a power of this odd number, which the inverse takes back.
PLACE = 0x9E3779B97F4A7C15
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTES = np.random.default_rng(1).integers(0, 2 ** 64, 256, np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of each text's first word (one end more).

    Words stand between space and control white space.
    """
    data = np.frombuffer(b"".join([b"\n", *(part for text in texts for part in (text, b"\n"))]), np.uint8)
    space = WHITE_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), PLACE, np.uint64)
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers, out=sums[1:])
    np.cumprod(np.full(len(data), pow(PLACE, -1, 2 ** 64), np.uint64), out=powers)
    begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return _mixed((sums[ends] - sums[starts]) * powers[starts]), np.searchsorted(starts, begins)


def hash_runs(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words, given the words' hashes."""
    n = max(0, len(values) - size + 1)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += values[i:i + n] * FACTORS[i]
    return _mixed(total)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes, with A-Z in lower case.

    A text of fewer than WORDS words has its whole sequence as one shingle, a
    text without words none.
    """
    values, starts = hash_words([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts])
    runs = hash_runs(values, WORDS)
    sets = []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        own = np.sort(runs[start:end - WORDS + 1] if end - start >= WORDS else hash_runs(values[start:end], end - start)[:end - start])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets
