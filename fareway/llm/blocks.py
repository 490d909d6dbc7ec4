"""Columns of numbers that move between tasks in packed blocks.

Three small numbers take some 13 bytes as a row of a shuffle, and 3 or 4 in a block:
the bytes of a column are compressed by their place, so that those that are nearly
always the same take no room.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = "part long, kind long, length long, packed binary"
BLOCK_FIELDS = [("part", pa.int64()), ("kind", pa.int64()), ("length", pa.int64()), ("packed", pa.binary())]
#: Numbers from here on are hashes or doubles, whose bytes don't compress.
LARGE = np.uint64(1 << 40)


def by_place(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: first the lowest byte of each, then the next."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).reshape(-1), codec="zstd", asbytes=True)


def numbers_of(packed: bytes, length: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 8 * length, codec="zstd"), np.uint8)
    return np.ascontiguousarray(places.reshape(8, length).T).reshape(-1).view(np.uint64)


def pack(columns: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed.  Each large number is kept once, and then told by its rank."""
    numbers = columns.reshape(-1).view(np.uint64).copy()
    large = np.flatnonzero(numbers >= LARGE)
    names, ranks = np.unique(numbers[large], return_inverse=True)
    numbers[large] = LARGE + ranks.astype(np.uint64)
    named = by_place(np.diff(names, prepend=np.uint64(0)))
    return np.array([len(names), len(named)], np.int64).tobytes() + named + by_place(numbers)


def unpack(packed: pa.Buffer, width: int, length: int) -> np.ndarray:
    kinds, size = np.frombuffer(packed[:16], np.int64).tolist()
    names, numbers = np.cumsum(numbers_of(packed[16 : 16 + size], kinds), dtype=np.uint64), numbers_of(packed[16 + size :], width * length)
    large = np.flatnonzero(numbers >= LARGE)
    numbers[large] = names[numbers[large] - LARGE]
    return numbers.view(np.int64).reshape(width, length)


def dealt(parts: int, keys: np.ndarray, kind: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A block for each part that has any of the keys; equal keys share a part.

    Columns of doubles are kept bit by bit.
    """
    part = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    values = np.stack([np.ascontiguousarray(c).view(np.int64)[order] for c in columns])
    bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64)).tolist()
    found = [(p, kind, end - start, pack(np.ascontiguousarray(values[:, start:end]))) for p, (start, end) in enumerate(pairwise(bounds)) if end > start]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*found), BLOCK_FIELDS)], schema=pa.schema(BLOCK_FIELDS))


def taken(blocks: pa.Table, kind: int, width: int) -> np.ndarray:
    """The columns of all blocks of a kind, as integers."""
    blocks = blocks.filter(pc.equal(blocks["kind"], kind))
    found = [unpack(p.as_buffer(), width, n) for p, n in zip(blocks["packed"], blocks["length"].to_pylist())]
    return np.concatenate(found, axis=1) if found else np.empty((width, 0), np.int64)


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each block alone, so that a task unpacks no more than one at a time."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield pa.Table.from_batches([batch.slice(row, 1)])
