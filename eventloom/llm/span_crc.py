"""CRC-32 of many stretches of one byte array at once.

A CRC is linear in the message's bits, apart from a constant that only depends
on the length.  Each byte therefore adds a value that follows from the byte and
its distance from the end; a table holds these values for the last ``REACH``
bytes, and XOR joins them.  Longer stretches are taken block by block: what the
blocks so far have given is moved on by a block's length, then the next joins.
"""

from __future__ import annotations

import zlib

import numpy as np

REACH = 256


def _moved_on(values: np.ndarray, steps: int = 1) -> np.ndarray:
    """What values become when ``steps`` zero bytes follow."""
    for _ in range(steps):
        values = (values >> np.uint32(8)) ^ _BYTE[values & np.uint32(255)]
    return values


_BYTE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_BY_DISTANCE = np.empty((REACH, 256), np.uint32)
_BY_DISTANCE[0] = _BYTE
for _d in range(1, REACH):
    _BY_DISTANCE[_d] = _moved_on(_BY_DISTANCE[_d - 1])
_BLOCK_ON = [_moved_on(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), REACH) for i in range(4)]  # for each byte of a value
_OF_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each pair of bounds; stretches hold a byte at least and may overlap."""
    if not len(starts):
        return np.empty(0, np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // REACH)
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(starts)), blocks)
    left = first[span] + blocks[span] - 1 - np.arange(len(span))  # blocks that follow in the same stretch
    block_ends = ends[span] - REACH * left
    sizes = np.minimum(block_ends - starts[span], REACH)
    at = np.cumsum(sizes) - sizes
    distance = np.repeat(at + sizes, sizes) - 1 - np.arange(sizes.sum())
    place = np.repeat(block_ends, sizes) - 1 - distance
    values = np.bitwise_xor.reduceat(_BY_DISTANCE[distance, data[place]], at)
    crcs, constants = values[first], _OF_ZEROS[np.minimum(lengths, REACH)]
    for k in range(1, blocks.max()):
        longer = np.flatnonzero(blocks > k)
        crc = crcs[longer]
        moved = np.bitwise_xor.reduce([_BLOCK_ON[i][crc >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])
        crcs[longer] = moved ^ values[first[longer] + k]
    for i in np.flatnonzero(lengths > REACH):
        constants[i] = zlib.crc32(bytes(int(lengths[i])))
    return crcs ^ constants
