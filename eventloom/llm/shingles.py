"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

Words are the runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; the letters A to Z count as a to z.  A
text's set holds its distinct runs of ``width`` words; a text with fewer words
has its whole word sequence as the only element, one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_WORDS_AT_ONCE = 200_000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``n`` at least."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = both[0], both[1]
    return _powers


def _hash_runs(groups: list[list[bytes]], width: int) -> list[np.ndarray]:
    """Hashes of every run of ``width`` words of each word list, in order."""
    counts = np.array([len(g) for g in groups])
    joined = b" ".join(b" ".join(g) for g in groups if g)
    if not joined:
        return [np.empty(0, np.uint64) for _ in groups]
    data = np.frombuffer(joined, np.uint8)
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(data)]])
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first_word = np.cumsum(counts) - counts
    first_run = np.cumsum(runs) - runs
    word = np.arange(runs.sum()) + np.repeat(first_word - first_run, runs)
    last = word + np.repeat(np.minimum(counts, width) - 1, runs)
    begin = starts[word]
    hashes = mix((sums[ends[last]] - sums[begin]) * inverse[begin])
    return np.split(hashes, np.cumsum(runs)[:-1])


def shingle_sets(texts: Iterable[bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each UTF-8 text, in order.

    Very long texts are hashed piece by piece; every run is still covered.
    """
    pieces: list[list[bytes]] = []
    owners: list[int] = []  # number of pieces of each text
    held = 0
    for text in texts:
        words = text.lower().split() if text else []
        cut = range(0, max(len(words) - width + 1, 1), _WORDS_AT_ONCE)
        pieces += [words[i : i + _WORDS_AT_ONCE + width - 1] for i in cut]
        owners.append(len(cut))
        held += len(words)
        if held >= _WORDS_AT_ONCE:
            yield from _sets(pieces, owners, width)
            pieces, owners, held = [], [], 0
    yield from _sets(pieces, owners, width)


def _sets(pieces: list[list[bytes]], owners: list[int], width: int) -> Iterator[np.ndarray]:
    if not pieces:
        return
    if max(owners) == 1:
        hashed = _hash_runs(pieces, width)
    else:
        hashed = [h for p in pieces for h in _hash_runs([p], width)]
    at = 0
    for n in owners:
        values = hashed[at] if n == 1 else np.concatenate(hashed[at : at + n])
        at += n
        if len(values) > 1:
            values = np.sort(values)
            values = values[np.concatenate([[True], values[1:] != values[:-1]])]
        yield values
